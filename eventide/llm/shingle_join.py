"""Similarity join of texts by the Jaccard similarity of their word n-grams (shingles), exact.

Two sets of similarity t or more share a shingle among the first few of each, in any common order: of
``n`` shingles, the first ``n - ceil(t * n) + 1`` (the prefix). Texts with equal prefixes and sizes form
one group, groups meet by the shingles of their prefixes, and only pairs that can still be similar are
expanded and verified on whole texts.

The order puts shingles that many texts have last, so that common passages link no strangers. It comes
from counts of all shingles in a table of fixed size; a coarse count costs time, never a link.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.arrow_rows import map_texts
from eventide.llm.components import linked_classes
from eventide.llm.documents import read_documents
from eventide.llm.hashing import mix, shingles, text_bytes
from eventide.llm.storage import saved

CELL_BITS = 18


@dataclass(frozen=True)
class Similarity:
    """At least ``percent`` of the distinct runs of ``words`` words of two texts are common."""

    words: int = 5
    percent: int = 80

    def least(self, size):
        """Fewest shingles that a set of ``size`` shares with a similar one, also for columns."""
        return (size * self.percent + 99) // 100

    def prefix(self, size):
        return size - self.least(size) + 1


def _cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def common_cells(rows: DataFrame, text: str, like: Similarity) -> np.ndarray:
    """For each cell of shingle hashes 0, or the more, the more texts have one and the same shingle in it.

    Cells hold many shingles each; one stands out by six standard deviations above the mean.
    """
    def counted(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << CELL_BITS, np.int64)
        for batch in source:
            for value in batch.column(0):
                np.add.at(counts, _cells(shingles(text_bytes(value.as_py()), like.words)), 1)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"cell": used.astype(np.int32), "n": counts[used]})

    counts = rows.select(text).mapInArrow(counted, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    counts = saved(counts, "cells")
    mean = counts.agg(F.sum("n")).first()[0] or 0
    mean /= 1 << CELL_BITS
    limit = mean + 6 * mean ** 0.5 + 4
    table = np.zeros(1 << CELL_BITS, np.uint8)
    for cell, n in counts.where(F.col("n") > limit).collect():
        table[cell] = int(np.log2(n - mean)) + 1
    return table


def shingle_sets(rows: DataFrame, key: str, text: str, like: Similarity, common: np.ndarray) -> DataFrame:
    """``id``, ``size``, ``whole`` (a hash of the set), ``prefix`` and ``group`` (a hash of prefix and size)."""
    def described(keys: list, texts: list) -> dict:
        sizes, wholes, prefixes, groups = [], [], [], []
        for value in texts:
            hashes = shingles(text_bytes(value), like.words)
            first = hashes[np.lexsort((hashes, common[_cells(hashes)]))][: like.prefix(len(hashes))] if len(hashes) else hashes
            digest = lambda part, n=len(hashes): int(mix(np.sum(mix(part + np.uint64(1)), keepdims=True) + np.uint64(n)).view(np.int64)[0])
            sizes.append(len(hashes))
            wholes.append(digest(hashes))
            groups.append(digest(first))
            prefixes.append(first.view(np.int64))
        return {"id": keys, "size": pa.array(sizes, pa.int64()), "whole": wholes, "group": groups,
                "prefix": pa.array(prefixes, pa.list_(pa.int64()))}

    kind = rows.schema[key].dataType.simpleString()
    return map_texts(rows, key, text, described, f"id {kind}, size long, whole long, group long, prefix array<long>")


def verified(pairs: DataFrame, texts: DataFrame, like: Similarity) -> DataFrame:
    """The pairs ``a``, ``b`` of ids whose whole texts are similar."""
    def similar(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, last_set = None, None
        for batch in source:
            keep = []
            for one, other in zip(batch.column(2), batch.column(3), strict=True):
                if (value := other.as_py()) != last:
                    last, last_set = value, shingles(text_bytes(value), like.words)
                own = shingles(text_bytes(one.as_py()), like.words)
                both = len(np.intersect1d(own, last_set, assume_unique=True))
                keep.append(100 * both >= like.percent * (len(own) + len(last_set) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    kind = pairs.schema["a"].dataType.simpleString()
    joined = (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
              .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b"))
    return joined.select("a", "b", "text_a", "text_b").mapInArrow(similar, f"a {kind}, b {kind}")


def _possible(like: Similarity, shared: Column) -> Column:
    """Whether sizes and the number of ``shared`` prefix shingles allow similarity.

    Common shingles outside both prefixes can't outnumber what the larger set has after its prefix.
    """
    larger, smaller = F.greatest("size_a", "size_b"), F.least("size_a", "size_b")
    needed = F.ceil(like.percent * (larger + smaller) / (100 + like.percent))
    return (smaller * 100 >= larger * like.percent) & (shared + F.floor((larger * like.percent + 99) / 100) - 1 >= needed)


def most_shared(posts: DataFrame) -> DataFrame:
    """For each ``shingle`` and ``band`` the ``hub``: the group that shares most of its shingles with others.

    Edited copies resemble the text they come from more than one another, so that text connects most of them.
    """
    share = F.count("*").over(Window.partitionBy("lead")) / F.col("size")
    return (posts.withColumn("own", 1 - share).groupBy("shingle", "band")
            .agg(F.min(F.struct("own", "lead", "size")).alias("hub")))


def similar_texts(rows: DataFrame, key: str = "doc_id", text: str = "text", like: Similarity = Similarity()) -> DataFrame:
    """``key``, n_shingles and component_id of every row: the smallest key that links reach, itself included.

    Texts with fewer words than a shingle count as one shingle; null and blank texts link with nothing.
    ``key`` must be unique. Links are found in two steps, so that a group of copies isn't paired up:
    first each group meets one neighbour of like size for each shingle, then only groups that are not
    connected yet meet each other.
    """
    texts = rows.select(F.col(key).alias("id"), F.col(text).alias("text"))
    common = common_cells(texts, "text", like)
    sets = saved(shingle_sets(texts, "id", "text", like, common), "shingles")
    some = sets.where(F.col("size") > 0)

    # Equal sets are copies of one another: the first of them stands for all.
    firsts = some.groupBy("group", "whole", "size").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    again = saved(firsts.where(F.col("n") > 1).select("group", "whole", "first"), "copied")
    later = saved(some.join(again, ["group", "whole"]).where(F.col("id") != F.col("first")).select("id", "first"), "copies")
    members = some.join(later.select("id"), "id", "left_anti")

    # Equal prefixes and sizes make a group, which its first member leads.
    leads = members.groupBy("group").agg(F.min("id").alias("lead"))
    grouped = saved(members.select("id", "size", "group").join(leads, "group").select("id", "size", "lead"), "groups")
    led = grouped.where(F.col("id") == F.col("lead")).select("id")
    band = F.floor(F.log("size") / F.log(F.lit(100 / like.percent))).cast("int")
    posts = members.join(led, "id", "left_semi").select(F.col("id").alias("lead"), "size", band.alias("band"), F.explode("prefix").alias("shingle"))
    shared = posts.groupBy("shingle").agg(F.count("*").alias("n")).where(F.col("n") > 1).select("shingle")
    posts = saved(posts.join(shared, "shingle"), "posts")

    # First step: each group meets one group of its band of sizes, and one of the band below, for each shingle.
    hubs = most_shared(posts)
    near = hubs.select("shingle", F.explode(F.array("band", F.col("band") + 1)).alias("band"), F.col("hub.lead").alias("b"), F.col("hub.size").alias("size_b"))
    stars = (posts.withColumnRenamed("lead", "a").withColumnRenamed("size", "size_a").join(near, ["shingle", "band"])
             .where(F.col("a") != F.col("b")).groupBy("a", "b", "size_a", "size_b").agg(F.count("*").alias("n"))
             .where(_possible(like, F.col("n"))).select("a", "b"))
    inside = grouped.where(F.col("id") != F.col("lead")).select(F.col("id").alias("a"), F.col("lead").alias("b"))
    links = saved(verified(stars.unionByName(inside), texts, like), "links")

    # Second step: groups whose members aren't all connected yet meet for every shingle.
    placed = saved(grouped.join(linked_classes(links, "a", "b"), "id", "left").withColumn("component", F.coalesce("component", "id")), "placed")
    spans = placed.groupBy("lead").agg(F.min("component").alias("least"), F.max("component").alias("most"))
    posts = saved(posts.join(spans, "lead").select("shingle", "lead", "size", "least", "most"), "spans")
    undecided = posts.groupBy("shingle").agg(F.min("least").alias("least"), F.max("most").alias("most")).where("least != most").select("shingle")
    rest = saved(posts.join(undecided, "shingle"), "undecided")
    side = lambda name: rest.select("shingle", *[F.col(c).alias(f"{c}_{name}") for c in ("lead", "size", "least", "most")])
    fits = lambda x, y: F.col(f"size_{x}") * 100 >= F.col(f"size_{y}") * like.percent
    apart = (side("a").join(side("b"), "shingle")
             .where((F.col("lead_a") < F.col("lead_b")) & fits("a", "b") & fits("b", "a")
                    & (F.least("least_a", "least_b") != F.greatest("most_a", "most_b")))
             .groupBy("lead_a", "lead_b", "size_a", "size_b").agg(F.count("*").alias("n"))
             .where(_possible(like, F.col("n"))).select("lead_a", "lead_b"))
    split = spans.where("least != most").select(F.col("lead").alias("lead_a"), F.col("lead").alias("lead_b"))
    member = lambda name: placed.select(*[F.col(c).alias(f"{c}_{name}") for c in ("id", "lead", "component")])
    pairs = (apart.unionByName(split).join(member("a"), "lead_a").join(member("b"), "lead_b")
             .where((F.col("component_a") != F.col("component_b")) & ((F.col("lead_a") < F.col("lead_b")) | (F.col("id_a") < F.col("id_b"))))
             .select(F.col("id_a").alias("a"), F.col("id_b").alias("b")))
    more = saved(verified(pairs, texts, like), "links")
    classes = linked_classes(links.unionByName(more).unionByName(later.select(F.col("id").alias("a"), F.col("first").alias("b"))), "a", "b")
    return sets.select("id", "size").join(classes, "id", "left").select(
        F.col("id").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of near-duplicate documents: five words a shingle, similarity 0.8 or more."""
    return similar_texts(read_documents(spark, data_dir))
