"""Mixing sources to target weights by entropy balancing.

Each source gets a target number of words. Among all ways to weigh its words that meet the target, the
one that departs least from the corpus (in relative entropy) tilts every word by ``exp(multiplier)``.
Newton's iterations on the convex dual find the multipliers, for all sources side by side. The rates
are then rounded into whole copies of documents.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.documents import WORD, read_documents
from eventide.llm.storage import saved

NEWTON_STEPS = 60


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """One row per source: its number, documents, size, target and rate.

    Sources in order of name (null last) take ``weights`` in turn and share ``share`` times all words.
    A target stops at ``most`` times its source's size; the others take the excess by weight. That
    level is the highest of those found by stopping sources one after another, scarcest first.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    scarcest = Window.orderBy("room", "number").rowsBetween(Window.unboundedPreceding, -1)
    earlier = lambda column: F.coalesce(F.sum(column).over(scarcest), F.lit(0.0))
    rates = F.array(*[F.lit(float(w)) for w in weights])
    step = lambda at, _: at + F.col("target") / (F.col("source_size") * F.exp(at)) - 1
    return (sizes.groupBy("source").agg(F.count("*").alias("documents"), F.sum("size").alias("source_size"))
            .withColumn("number", F.row_number().over(by_name))
            .withColumn("weight", F.get(rates, F.pmod(F.col("number") - 1, F.lit(len(weights)))))
            .withColumn("cap", most * F.col("source_size"))
            .withColumn("room", F.col("cap") / F.col("weight"))
            .withColumn("level", (share * F.sum("source_size").over(everything) - earlier("cap"))
                        / (F.sum("weight").over(everything) - earlier("weight")))
            .withColumn("target", F.least("cap", F.col("weight") * F.max("level").over(everything)))
            .withColumn("rate", F.when(F.col("target") > 0, F.exp(F.aggregate(
                F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), F.lit(0.0), step))).otherwise(0.0))
            .select("source", "number", "documents", "source_size", "target", "rate"))


def mix_sources(rows: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: int = 2, block: int = 4_000,
                order: str | None = None) -> DataFrame:
    """Copies of each row that the mix takes: ``key``, size, source_size, target, copies.

    Sizes are numbers of words; a null text has none, and a text without words stays once. Copies are
    rounded within blocks of about ``block`` documents of a source, longest first, each making up for
    the words that those before it took too few or too many. Blocks and ties follow ``order``, or else
    ``key``, so that equal input gives equal copies. An empty table gives no rows.
    """
    sizes = saved(rows.select(F.col(key).alias("key"), F.col(source).alias("source"), F.col(order or key).alias("order"),
                              F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    targets = saved(source_targets(sizes, weights, share, most), "targets")
    blocks = F.pmod(F.xxhash64("order"), F.ceil(F.col("documents") / block)).alias("block")
    dealt = sizes.join(targets, sizes.source.eqNullSafe(targets.source)).select(
        "key", "order", "size", "source_size", "target", "rate", "number", blocks)

    def rounded(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["size", "order"], ascending=[False, True], kind="stable")
        due, copies = 0.0, []
        for size, rate in zip(part["size"].tolist(), part["rate"].tolist(), strict=True):
            due += size * rate
            copies.append(min(most, max(0, round(due / size))) if size else 1)
            due -= size * copies[-1]
        return part.assign(copies=copies)[["key", "size", "source_size", "target", "copies"]]

    kind = sizes.schema["key"].dataType.simpleString()
    return (dealt.groupBy("number", "block")
            .applyInPandas(rounded, f"key {kind}, size long, source_size long, target double, copies int")
            .withColumnRenamed("key", key))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document, repeats counted."""
    return mix_sources(read_documents(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
