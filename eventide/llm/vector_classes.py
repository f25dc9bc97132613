"""Near-duplicate vectors by cosine, found with a small-world graph for each shard.

Equal vectors become one node with a weight, so that copies don't crowd others out of a search. Nodes of
one label are dealt into shards of bounded size, and every two shards are searched with each other's
nodes. Some nodes that have links are compared with the whole other shard, and the beam doubles until
nearly all links of each are found, at worst until it holds the whole shard.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.components import linked_classes
from eventide.llm.small_world import BLOCK, SmallWorld
from eventide.llm.storage import saved
from eventide.sources.tables import read_table

AUDITED = 128


def _roots(one: np.ndarray, other: np.ndarray, count: int) -> np.ndarray:
    """The smallest number that links reach, for each of ``count`` numbers."""
    root = np.arange(count)
    while True:
        least = np.minimum(root[one], root[other])
        new = root.copy()
        np.minimum.at(new, root[one], least)
        np.minimum.at(new, root[other], least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _true_links(one: np.ndarray, other: np.ndarray, own: bool, least: float) -> tuple[np.ndarray, np.ndarray]:
    """All links of rows of ``one`` drawn at random, until ``AUDITED`` of them have any or all are drawn."""
    order = np.random.default_rng(len(other)).permutation(len(one))
    found, linked = [], 0
    for k in range(0, len(order), AUDITED):
        drawn = order[k: k + AUDITED]
        near = one[drawn] @ other.T >= least
        if own:
            near[np.arange(len(drawn)), drawn] = False
        at, to = np.nonzero(near)
        found.append((drawn[at], to))
        linked += near.any(axis=1).sum()
        if linked >= AUDITED:
            break
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _found_links(graph: SmallWorld, queries: np.ndarray, least: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Links from ``queries`` to rows of ``graph`` that a search with ``beam`` finds; all if it holds every row."""
    links = []
    for k in range(0, len(queries), BLOCK):
        part = queries[k: k + BLOCK]
        if beam >= len(graph.vectors):
            query, row = np.nonzero(part @ graph.vectors.T >= least)
        else:
            found = graph.search(part, beam)[0]
            query, row = np.nonzero(found >= 0)[0], found[found >= 0]
            near = np.einsum("nd,nd->n", part[query], graph.vectors[row]) >= least
            query, row = query[near], row[near]
        links.append((query + k, row))
    return tuple(np.concatenate(x) for x in zip(*links, strict=True))


def shard_links(one: SmallWorld, other: SmallWorld, weights: tuple[np.ndarray, np.ndarray], own: bool,
                least: float, recall: float, beam: int = 32) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links between the unit vectors of two shards; ``own`` if they are the same.

    Returns links of each row of ``one``, of each row of ``other``, and the class of both, ``one`` first.
    A row counts as many times as its weight says. Each shard is searched with the other's rows. Classes
    come from verified neighbours; all pairs within a class are then verified, in blocks.
    """
    queries, rows = one.vectors, other.vectors
    count = len(queries)
    shift = 0 if own else count
    audits = [_true_links(queries, rows, own, least)]
    if not own:
        audits.append(_true_links(rows, queries, own, least)[::-1])
    while True:
        query, row = _found_links(other, queries, least, beam)
        if not own:
            back_row, back_query = _found_links(one, rows, least, beam)
            query, row = np.concatenate([query, back_query]), np.concatenate([row, back_row])
        root = _roots(query, row + shift, count + (0 if own else len(rows)))
        shares = []
        for side, (true_query, true_row) in enumerate(audits):
            audited = (true_query, true_row)[side]
            reached = np.bincount(audited, root[true_query] == root[true_row + shift])
            shares.append((reached / np.maximum(np.bincount(audited), 1)).sum() / max(len(np.unique(audited)), 1) if len(audited) else 1.0)
        if beam >= max(count, len(rows)) or min(shares) >= recall:
            break
        beam *= 2
    true_query, true_row = (np.concatenate(x) for x in zip(*audits, strict=True))
    root = _roots(np.concatenate([query, true_query]), np.concatenate([row, true_row]) + shift, len(root))
    if own:
        root = np.concatenate([root, root])
    of_query, of_row = np.full(count, -int(own), np.int64), np.zeros(len(rows), np.int64)
    order = np.argsort(root, kind="stable")
    for members in np.split(order, np.flatnonzero(np.diff(root[order])) + 1):
        left, right = members[members < count], members[members >= count] - count
        if len(left) and len(right):
            for k in range(0, len(left), BLOCK):
                part = left[k: k + BLOCK]
                near = queries[part] @ rows[right].T >= least
                if own:
                    near |= part[:, None] == right
                of_query[part] += near @ weights[1][right]
                of_row[right] += weights[0][part] @ near
    return of_query, of_row, root


def linked_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                   least: float = 0.93, recall: float = 0.99, shard: int = 8_192) -> DataFrame:
    """``key``, n_links, component_id and kept of every row.

    Rows link when labels are equal and not null and the cosine is ``least`` or more, in double precision.
    Vectors that are null, empty or zero, or hold null or non-finite numbers, link with nothing, as do
    vectors of different lengths. ``key`` must be unique.
    """
    plain = rows.select(F.col(key).alias("id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = plain.where(F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0)).withColumn("width", F.size("vector"))
    same = ["label", "width", "vector"]
    nodes = saved(usable.groupBy(*same).agg(F.min("id").alias("id"), F.count("*").alias("weight")), "nodes")
    again = nodes.where("weight > 1").select(*same, F.col("id").alias("first"))
    copies = saved(usable.join(again, same).where(F.col("id") != F.col("first")).select("id", "first"), "copies")
    sizes = nodes.groupBy("label", "width").agg(F.ceil(F.count("*") / shard).alias("shards"))
    dealt = nodes.join(sizes, ["label", "width"]).withColumn("shard", F.pmod(F.xxhash64("id"), F.col("shards")))

    def indexed(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("id")
        vectors = np.stack(part["vector"].to_list())
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        graph = SmallWorld(vectors)
        return part[["label", "width", "shard"]].head(1).assign(
            ids=[part["id"].to_list()], weights=[part["weight"].to_list()], vectors=[vectors.tobytes()], layers=[pickle.dumps(graph.layers)])

    kinds = {name: usable.schema[name].dataType.simpleString() for name in ("id", "label")}
    blocks = saved(dealt.groupBy("label", "width", "shard").applyInPandas(
        indexed, f"label {kinds['label']}, width int, shard long, ids array<{kinds['id']}>, weights array<long>, vectors binary, layers binary"), "shards")

    def searched(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for row in (batch.slice(k, 1).to_pylist()[0] for k in range(batch.num_rows)):
                graphs = []
                for side in ("query_", ""):
                    graphs.append(SmallWorld.__new__(SmallWorld))
                    graphs[-1].vectors = np.frombuffer(row[f"{side}vectors"]).reshape(-1, row["width"])
                    graphs[-1].layers = pickle.loads(row[f"{side}layers"])
                own = row["query_shard"] == row["shard"]
                weights = np.array(row["query_weights"]), np.array(row["weights"])
                of_query, of_row, root = shard_links(*graphs, weights, own, least, recall)
                ids = np.array(row["query_ids"] + row["ids"])
                links = np.concatenate([of_query, np.zeros_like(of_row) if own else of_row])
                keep = links > 0
                yield pa.RecordBatch.from_pydict({"id": ids[keep], "n": links[keep], "via": ids[root[keep]]})

    queries = blocks.select("label", "width", *[F.col(x).alias(f"query_{x}") for x in ("shard", "ids", "weights", "vectors", "layers")])
    pairs = blocks.join(queries, ["label", "width"]).where("query_shard >= shard").repartition("label", "width", "shard", "query_shard")
    links = saved(pairs.mapInArrow(searched, f"id {kinds['id']}, n long, via {kinds['id']}"), "links")
    counts = links.groupBy("id").agg(F.sum("n").alias("n"))
    found = counts.join(linked_classes(links, "id", "via"), "id")
    of_copies = copies.join(found.withColumnRenamed("id", "first"), "first").select("id", "n", "component")
    component = F.coalesce("component", "id")
    return plain.select("id").join(found.select("id", "n", "component").unionByName(of_copies), "id", "left").select(
        F.col("id").alias(key), F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (component == F.col("id")).alias("kept"))


def embedding_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and classes of all embeddings; one vector of each class is kept."""
    return linked_vectors(read_table(spark, data_dir, "embeddings"))
