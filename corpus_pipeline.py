"""From raw documents to token ids: the stages that prepare a training corpus, in order.

Each stage takes ``(spark, docs, data_dir)`` and returns what it keeps of ``docs``; its result is written as
Parquet and read again as the next one's input. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.byte_bpe import ByteBPE
from eventide.llm.documents import read_documents
from eventide.llm.language import UNDETERMINED, language_of, learn_languages
from eventide.llm.mixing import mix_sources
from eventide.llm.private_data import private_spans, redacted, span_cuts
from eventide.llm.shingle_join import similar_texts
from eventide.llm.storage import keeps_result_only, saved

#: Belief in a language from which it replaces the one that a document came with.
LITTLE_DOUBT = 0.99


def _new_name(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` has it."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number for each row, and that column's name: ``doc_id`` may be null or repeated.

    Written once, since the numbers would change if the rows were read in other parts.
    """
    row = _new_name(docs, "row")
    return saved(docs.withColumn(row, F.monotonically_increasing_id()), "rows"), row


def _content() -> Column:
    """A hash that only rows of equal id, source and text share; it doesn't depend on how rows are read."""
    return F.xxhash64("doc_id", "source", "text")


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without any letter; tell the language of every other one from its text.

    What the text says replaces a missing language, and a wrong one if the text leaves little doubt. Languages
    that weren't learned can't be recognised, so documents of these keep theirs.
    """
    found = _new_name(docs, "found")
    model = learn_languages(docs)
    told = docs.where(F.col("text").rlike(r"\p{L}")).withColumn(found, language_of(model, F.col("text")))
    language = F.nullif(F.col(found)["lang"], F.lit(UNDETERMINED))
    kept = F.col("lang").isNotNull() & (~F.col("lang").isin(model.languages) | (F.col(found)["score"] < LITTLE_DOUBT))
    return told.withColumn("lang", F.when(kept, F.col("lang")).otherwise(F.coalesce(language, "lang"))).select(*docs.columns)


@keeps_result_only
def one_of_each_class(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document of the smallest ``doc_id`` of each class of near-duplicates."""
    keyed, row = _keyed(docs)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", _content(), row)
    firsts = (similar_texts(keyed, row).join(keyed.select(row, order.alias("order")), row)
              .groupBy("component_id").agg(F.min("order")[row].alias(row)))
    return keyed.join(firsts, row, "left_semi").select(*docs.columns)


@keeps_result_only
def without_private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind, such as ``<EMAIL>``; ``n_chars`` follows the text."""
    keyed, row = _keyed(docs)
    spans = _new_name(keyed, "spans")
    found = span_cuts(private_spans(keyed, row), row, spans)
    clean = keyed.join(found, row, "left").withColumn(
        "text", F.when(F.col(spans).isNull(), F.col("text")).otherwise(redacted(F.col("text"), F.col(spans))))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


@keeps_result_only
def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their target shares of words."""
    keyed, row = _keyed(docs)
    copies = _new_name(keyed, "copies")
    taken = mix_sources(keyed.withColumn("doc_id", _content()), row, order="doc_id").select(row, F.col("copies").alias(copies)).where(F.col(copies) > 0)
    return keyed.join(taken, row).withColumn(copies, F.explode(F.sequence(F.lit(1), F.col(copies)))).select(*docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document as little-endian unsigned 32-bit integers."""
    return (docs.select("doc_id", "lang", "source", ByteBPE().encode(F.col("text")).alias("ids"))
            .withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long")))


STAGES = [
    ("known_languages", known_languages),
    ("one_of_each_class", one_of_each_class),
    ("without_private_data", without_private_data),
    ("mixed_sources", mixed_sources),
    ("encoded", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name)
    return docs
