"""Connected components of a bipartite graph by min-label propagation with pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame, node_col: str, via_col: str) -> DataFrame:
    """Label every ``node_col`` value with the smallest node of its component, where two nodes
    are connected when they share a ``via_col`` value (directly or through other nodes).

    Each round moves labels node -> via -> node with two aggregations (partial aggregation keeps
    a very shared ``via`` value cheap), then jumps pointers: a node whose label is another node
    takes that node's label. Labels only decrease and always name a node of the same component,
    so the fixed point is the component minimum; pointer jumping halves label chains, so the
    number of rounds grows with the logarithm of the diameter rather than the diameter.

    Each round's labels are checkpointed to the shared checkpoint folder, which cuts the lineage
    and lets a lost executor's work be re-read rather than recomputed from the first round.
    Returns ``node_col, label``.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    edges = edges.select(node_col, via_col).distinct().checkpoint()
    labels = edges.select(node_col).distinct().withColumn("label", F.col(node_col))
    while True:
        via_label = edges.join(labels, node_col).groupBy(via_col).agg(F.min("label").alias("_vl"))
        proposed = edges.join(via_label, via_col).groupBy(node_col).agg(F.min("_vl").alias("_nl"))
        moved = labels.join(proposed, node_col, "left").select(
            node_col, F.least(F.col("label"), F.coalesce(F.col("_nl"), F.col("label"))).alias("label"),
            F.coalesce(F.col("_nl") < F.col("label"), F.lit(False)).alias("_changed"),
        )
        parents = moved.select(F.col(node_col).alias("label"), F.col("label").alias("_parent_label"))
        jumped = moved.join(parents, "label", "left").select(
            node_col,
            F.least(F.col("label"), F.coalesce(F.col("_parent_label"), F.col("label"))).alias("label"),
            (F.col("_changed") | F.coalesce(F.col("_parent_label") < F.col("label"), F.lit(False))).alias("_changed"),
        ).checkpoint()
        changed = jumped.where(F.col("_changed")).limit(1).count()
        labels = jumped.select(node_col, "label")
        if changed == 0:
            return labels
