"""URL filtering by allow and block rules, and by boosted trees for URLs that no rule covers.

The URLs that rules cover are the labelled examples. The trees see lexical features only: lengths, depth,
digits, entropy, parameters, and how often labelled URLs with the same ending of the host or the same
first folder are blocked.
"""

from __future__ import annotations

import string

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.documents import bounded_sample
from eventide.llm.storage import saved
from eventide.sources.tables import read_table

#: Verdict, host, start of the path.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
FEATURES = ("url_length", "host_length", "labels", "hyphens", "depth", "digits", "entropy", "parameters", "suffix_blocked", "folder_blocked")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Both empty if ``url`` is null or has no ``://``; the host is in lower case (A-Z)."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def longest_rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...]) -> Column:
    """Struct of ``rule`` and ``verdict`` of the longest rule for this host or a parent, else null."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, domain, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(start)
        out = F.when(fits, F.struct(F.lit(domain + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def _entropy(text: Column) -> Column:
    shares = F.transform(F.array_distinct(F.split(text, "")), lambda c: (F.length(text) - F.length(F.replace(text, c, F.lit("")))) / F.length(text))
    return F.aggregate(shares, F.lit(0.0), lambda total, p: total - F.when(p > 0, p * F.log2(p)).otherwise(0.0))


def with_features(rows: DataFrame) -> DataFrame:
    """Adds the features that a URL has by itself, and the keys of its suffix statistics."""
    url, host, path = F.coalesce("url", F.lit("")), F.col("host"), F.col("path")
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    return rows.withColumns({
        "url_length": F.length(url), "host_length": F.length(host), "labels": F.regexp_count(host, F.lit(r"\.")),
        "hyphens": F.regexp_count(host, F.lit("-")), "depth": F.regexp_count(path, F.lit("/[^/]")),
        "digits": F.regexp_count(url, F.lit("[0-9]")) / F.greatest(F.length(url), F.lit(1)),
        "entropy": F.when(F.length(url) > 0, _entropy(url)).otherwise(0.0),
        "parameters": F.when(query == "", 0).otherwise(F.regexp_count(query, F.lit("&")) + 1),
        "suffix": F.substring_index(host, ".", -1), "folder": F.regexp_extract(path, r"(?s)^/([^/]*)/", 1),
    })


def judge_urls(pages: DataFrame, key: str = "page_id", url: str = "url", rules: tuple[tuple[str, str, str], ...] = RULES,
               most_labelled: int = 20_000, trees: int = 15, depth: int = 4, seed: int = 5) -> DataFrame:
    """``key``, host, path, rule and verdict of every row.

    The trees learn from about ``most_labelled`` URLs that rules cover; the statistics by suffix count all
    of them. If the rules give one verdict only, the rest gets that one; if they cover nothing, ``allow``.
    """
    host, path = host_and_path(F.col(url))
    parsed = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), host.alias("host"), path.alias("path"))
    ruled = parsed.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules)).select(
        "*", "found.rule", "found.verdict", (F.col("found.verdict") == "block").cast("double").alias("blocked")).drop("found")
    rows = with_features(ruled)
    for name in ("suffix", "folder"):
        share = (F.coalesce(F.sum("blocked"), F.lit(0.0)) + 0.5) / (F.count("blocked") + 1)
        rates = rows.groupBy(name).agg(share.alias(f"{name}_blocked"))
        rows = rows.join(rates, name)
    rows = saved(rows.select("key", "host", "path", "rule", "verdict", "blocked", *FEATURES), "urls")
    labelled = rows.where(F.col("rule").isNotNull())
    verdicts = [row[0] for row in labelled.select("verdict").distinct().collect()]
    if len(verdicts) == 2:
        gather = VectorAssembler(inputCols=[*FEATURES], outputCol="features")
        learner = GBTClassifier(labelCol="blocked", maxIter=trees, maxDepth=depth, seed=seed)
        model = learner.fit(gather.transform(bounded_sample(labelled, "key", most_labelled)))
        rows = model.transform(gather.transform(rows))
        judged = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    else:
        judged = F.lit(verdicts[0] if verdicts else "allow")
    return rows.select(F.col("key").alias(key), "host", "path", "rule", F.coalesce("verdict", judged).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return judge_urls(read_table(spark, data_dir, "pages"))
