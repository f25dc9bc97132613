"""Document fingerprints from closed syncmers.

A run of 16 characters is an anchor if the least of its inner runs of 8, by hash, is the first or the
last. That depends on the run alone, so a passage gives the same anchors wherever it stands and
however long the text is. Texts are as alike as the share of anchors they have in common; a
fingerprint is the 64 least anchor hashes. Everything is DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from eventide.llm.documents import read_documents

KEPT = 64
RUN, INNER = 16, 8


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, also where ``use`` needs it for each element."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def anchors(text: Column) -> Column:
    """All anchors in order: structs of ``at``, the code point where the run starts from 0, and ``hash``.

    Spaces are added after the end, so that short texts have anchors too. Runs of spaces only are none, and
    neither has a null text any.
    """
    blank = F.xxhash64(F.lit(" " * INNER))
    padded = F.concat(F.coalesce(text, F.lit("")), F.lit(" " * (RUN - 1)))
    inner = F.transform(F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{INNER}}}))."), 1), lambda x: F.xxhash64(x))

    def chosen(runs: Column) -> Column:
        def anchor(first: Column, at: Column) -> Column:
            last = F.get(runs, at + RUN - INNER)
            # Runs rank by falling hash, in which blanks come late, so that the added spaces make few anchors.
            # Comparisons stop at the first run between the ends that ranks lower, mostly after two or three.
            least = lambda end: reduce(and_, [end >= F.get(runs, at + k) for k in range(1, RUN - INNER)])
            return F.when((least(first) | least(last)) & ((first != blank) | (last != blank)),
                          F.struct(at.alias("at"), F.hash(first, last).alias("hash")))

        return F.array_compact(F.transform(F.slice(runs, F.lit(1), F.size(runs) - (RUN - INNER)), anchor))

    return _let(inner, chosen)


def hashes(found: Column) -> Column:
    """The distinct hashes of anchors."""
    return F.array_distinct(found["hash"])


def fingerprint(marks: Column) -> Column:
    """The ``KEPT`` least of distinct hashes, ascending."""
    return F.slice(F.array_sort(marks), 1, KEPT)


def likeness(one: Column, other: Column) -> Column:
    """Share of distinct hashes in common, 0 to 1; two texts without any are alike."""
    shared = F.size(F.array_intersect(one, other))
    every = F.size(one) + F.size(other)
    return F.when(every == 0, 1.0).otherwise(shared / (every - shared))


def as_text(marks: Column) -> Column:
    return F.array_join(F.transform(marks, lambda x: F.lpad(F.hex(x.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0")), "")


def beside_next(rows: DataFrame, key: str) -> tuple[DataFrame, WindowSpec]:
    """``rows`` in ranges of the unique ``key``, and the window in which each row is followed by the next.

    The first row of each range is there again at the end of the range before, and the very first at the end of
    the last, with ``again`` true; only the first keys of the ranges reach the driver.
    """
    # A given number of ranges stays as it is; keys alone are so small that Spark would put all into one.
    # Several for each task even out what the tasks get.
    ranges = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.select(key).repartitionByRange(ranges, key).groupBy(F.spark_partition_id()).agg(F.min(key).alias("first"))
    firsts = sorted(row["first"] for row in ranged.collect())
    part = F.size(F.filter(F.array(*map(F.lit, firsts)), lambda first: first <= F.col(key)))
    before = F.when(part > 1, part - 1).otherwise(len(firsts))
    parts = F.when(F.col(key).isin(firsts), F.array(part, before)).otherwise(F.array(part))
    placed = rows.select("*", F.posexplode(parts).alias("copy", "part")).withColumn("again", F.col("copy") == 1).drop("copy")
    return placed, Window.partitionBy("part").orderBy("again", key)


def with_next(ids: DataFrame, key: str) -> DataFrame:
    """``ids`` with ``next_key``: the next greater ``key``, and after the last the first."""
    placed, in_order = beside_next(ids, key)
    return placed.withColumn("next_key", F.lead(key).over(in_order)).where(~F.col("again")).drop("part", "again")


def edited_documents(documents: DataFrame) -> DataFrame:
    """Every document with its end replaced by the start of the next: doc_id, text, edited, and their marks.

    The last quarter of the code points gives way to as many of the next document, or to all it has.
    ``marks``, ``edited_marks`` and ``next_marks`` are the distinct anchor hashes of the document, of its
    edited text and of the next document. Anchors before the edit stay; only those after it are sought anew.
    Texts are shuffled once, and anchors are sought after that, since they take more room than the text.
    """
    placed, in_order = beside_next(documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), "doc_id")
    quarter = F.floor(F.length("text") / 4).cast("int")
    kept = F.length("text") - quarter
    head = F.substring(F.lead("text").over(in_order), F.lit(1), quarter)
    unedited = _let(kept, lambda end: F.filter("anchors", lambda x: x["at"] + RUN <= end))
    marked = placed.withColumn("head", head).withColumn("anchors", anchors(F.col("text"))).select(
        "doc_id", "part", "again", "text", "head", hashes(F.col("anchors")).alias("marks"), F.size(hashes(unedited)).alias("stay"))
    border = F.greatest(kept - RUN + 2, F.lit(1))
    changed = F.concat(F.substring("text", border, kept - border + 1), "head")
    return marked.withColumn("next_marks", F.lead("marks").over(in_order)).where(~F.col("again")).select(
        "doc_id", "text", F.concat(F.substring("text", F.lit(1), kept), "head").alias("edited"), "marks",
        F.array_distinct(F.concat(F.slice("marks", F.lit(1), F.col("stay")), hashes(anchors(changed)))).alias("edited_marks"), "next_marks")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how alike they and the next one's are."""
    return edited_documents(read_documents(spark, data_dir)).select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        as_text(fingerprint(F.col("marks"))).alias("fingerprint"), as_text(fingerprint(F.col("edited_marks"))).alias("edited_fingerprint"),
        likeness(F.col("marks"), F.col("edited_marks")).alias("near_edited"),
        likeness(F.col("marks"), F.col("next_marks")).alias("near_next"))
