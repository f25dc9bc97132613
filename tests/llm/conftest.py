import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int, size long, score string, id string"


@pytest.fixture
def documents(spark):
    """Documents from texts (or texts with a source), with columns whose names operators use themselves."""
    def build(texts, langs=None):
        rows = []
        for k, text in enumerate(texts):
            text, source = text if isinstance(text, tuple) else (text, "web")
            rows.append((k, text, langs[k] if langs else "en", source, len(text or ""), -1, "x", "y"))
        return spark.createDataFrame(rows, DOCUMENTS)

    return build
