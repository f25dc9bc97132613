"""Language identification by known words, backing off to character n-grams for unseen words.

Learning counts words per language. A known word scores by its log frequency in each language. An
unseen word scores by its longest character n-grams that are known, four characters first, then
fewer. A text's scores are the sums over its words.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.documents import bounded_sample, held_out, read_documents
from eventide.llm.tokens import TokenSums, kept_in_worker

UNDETERMINED = "und"
LONGEST_GRAM = 4
_letters = regex.compile(r"\p{L}+")


@dataclass
class LanguageModel:
    """Log frequencies per language, in the order of ``languages``."""

    languages: list[str]
    words: dict[str, tuple[float, ...]]
    grams: dict[str, tuple[float, ...]]
    key: str = field(default_factory=lambda: uuid.uuid4().hex)

    def word_scores(self, word: str) -> tuple[float, ...]:
        """Those of a known word, else the mean of those of its longest known n-grams."""
        if word in self.words:
            return self.words[word]
        for size in range(min(LONGEST_GRAM, len(word)), 0, -1):
            known = [self.grams[g] for k in range(len(word) - size + 1) if (g := word[k: k + size]) in self.grams]
            if known:
                return tuple([sum(column) / len(known) for column in zip(*known, strict=True)])
        return (0.0,) * len(self.languages)

    def token_scores(self, token: str) -> tuple[float, ...]:
        """Scores of the letter runs of a token, then their number."""
        words = _letters.findall(token)
        if len(words) == 1:
            return *self.word_scores(words[0]), 1
        return *(sum(column) for column in zip((0.0,) * len(self.languages), *map(self.word_scores, words), strict=True)), len(words)


def _log_frequencies(counts: DataFrame, item: str, languages: list[str], most: int) -> dict[str, tuple[float, ...]]:
    """The ``most`` frequent items with the log of each language's smoothed share of them."""
    wide = counts.groupBy(item).agg(*[
        F.coalesce(F.sum(F.when(F.col("lang") == language, F.col("n"))), F.lit(0)).alias(f"n{k}")
        for k, language in enumerate(languages)])
    rows = wide.orderBy(F.desc(sum(F.col(f"n{k}") for k in range(len(languages)))), item).limit(most).collect()
    if not rows:
        return {}
    table = np.array([row[1:] for row in rows], float) + 0.1
    return dict(zip((row[0] for row in rows), map(tuple, np.log(table / table.sum(axis=0)).tolist()), strict=True))


def learn_languages(rows: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                    most_documents: int = 6_000, most_words: int = 60_000, most_grams: int = 60_000) -> LanguageModel:
    """Learn from the rows of ``rows`` that have a language.

    ``most_documents`` bounds the sample learned from, ``most_words`` and ``most_grams`` the model.
    Rows without text or language are ignored; without any other row the model knows no language.
    """
    rows = rows.select(F.col(key).alias("key"), F.col(lang).alias("lang"), F.col(text).alias("text")).dropna(subset=["lang"])
    sample = bounded_sample(rows, "key", most_documents)
    words = (sample.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), 1)).alias("word"))
             .groupBy("lang", "word").agg(F.count("*").alias("n")).persist())
    languages = sorted(row[0] for row in words.select("lang").distinct().collect())
    if not languages:
        return LanguageModel([], {}, {})
    sizes = F.explode(F.sequence(F.lit(1), F.least(F.lit(LONGEST_GRAM), F.length("word")))).alias("size")
    grams = (words.select("*", sizes)
             .select("lang", "n", F.explode(F.transform(
                 F.sequence(F.lit(1), F.length("word") - F.col("size") + 1),
                 lambda at: F.substring(F.col("word"), at, F.col("size")))).alias("gram"))
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    model = LanguageModel(languages, _log_frequencies(words, "word", languages, most_words),
                          _log_frequencies(grams, "gram", languages, most_grams))
    words.unpersist()
    return model


def language_of(model: LanguageModel, text: Column) -> Column:
    """Struct of ``lang`` and ``score``, the share of belief in it (0 to 1), for whole texts.

    ``und`` with score 0 if the text is null or has no letter, or the model knows no language. Equally
    likely languages give the first by name.
    """
    @F.pandas_udf("lang string, score double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        count = len(model.languages)
        table = kept_in_worker(model.key, lambda: TokenSums(count + 1, model.token_scores))
        for batch in texts:
            out = []
            for text in batch:
                *scores, words = table.total(text.lower()) if text else [0]
                if not words or not scores:
                    out.append((UNDETERMINED, 0.0))
                    continue
                best = int(np.argmax(scores))
                out.append((model.languages[best], float(1 / np.exp(np.array(scores) - scores[best]).sum())))
            yield pd.DataFrame(out, columns=["lang", "score"])

    # Spark repeats a deterministic function below a filter on its result; each text is to be read once.
    return predict.asNondeterministic()(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    documents = read_documents(spark, data_dir)
    model = learn_languages(documents.where(~held_out()))
    return (documents.select("doc_id", held_out().alias("held_out"), language_of(model, F.col("text")).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))
