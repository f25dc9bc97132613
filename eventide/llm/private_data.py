"""Personal data in texts: fixed formats first, then identifiers found by the words before them.

Spans of fixed formats (email, ip, card, phone) are certain. Numbers of these formats, and codes that a
text itself calls a password or the like, are the seeds of a bootstrap: the words before them become
patterns, patterns that mostly introduce known identifiers are trusted, and what trusted patterns
introduce becomes known itself, which strengthens further patterns. Everything is DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.documents import read_documents
from eventide.llm.storage import saved

#: Kind, what a text must contain, and the format. Possessive groups keep long matches off Java's stack, and
#: no format starts inside a run that it has tried already, so that the time grows with the text's length.
FORMATS = {
    "email": ("@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": (".", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": ("", r"[0-9](?:[\x20-]?[0-9])++"),
    "phone": ("+", r"\+[0-9][\x20().0-9-]+[0-9]"),
    "number": ("", r"(?<![A-Za-z0-9@.+(-])[0-9(][0-9().\x20-]{5,36}[0-9](?![A-Za-z0-9@-])"),
    "code": ("", r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])[A-Za-z0-9_+/-]{8,}+"),
}
KINDS = ("email", "ip", "card", "phone")
_DIGIT = "[0-9]"
#: What stands before a code that is a secret by its own text's account.
_SECRET_NAME = r"""(?i)(?:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key)["']?\s?[:=]\s?["']?$"""


@dataclass(frozen=True)
class Trust:
    """When the words before a number or code are trusted to introduce identifiers of a kind.

    They introduce ``least`` known ones or more, which are ``share`` or more of all that they introduce
    and ``lift`` times the share of known ones elsewhere. Words that may stand before anything fail the last.
    """

    least: int = 5
    share: float = 0.4
    lift: float = 2.0


def _is_valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, r"[^0-9]", "")
    long = lambda least, most: F.length(digits).between(least, most)
    return (F.when(kind == "email", True)
            .when(kind == "ip", ~F.exists(F.split(value, r"\."), lambda p: ~p.rlike("^0*([0-9]{1,2}|1[0-9][0-9]|2[0-4][0-9]|25[0-5])$")))
            .when(kind == "card", long(14, 19) & F.call_function("luhn_check", digits))
            .when(kind == "phone", long(10, 15)).when(kind == "number", long(7, 19)).otherwise(True))


def format_spans(rows: DataFrame, key: str, text: str) -> DataFrame:
    """Leftmost non-overlapping matches per kind that pass their check: key, kind, start, end, before.

    Offsets are code points, ``end`` exclusive. ``before`` is up to 60 characters before the match.
    Kinds ``number`` and ``code`` (letters and digits) hold what else may be an identifier.
    """
    content = F.col("content")

    def matches(kind: str, needs: str, pattern: str) -> Column:
        pairs = F.arrays_zip(F.split(content, pattern, -1).alias("gap"), F.regexp_extract_all(content, F.lit(pattern), 0).alias("value"))
        told = F.transform(pairs, lambda x, at: F.struct(
            F.lit(kind).alias("kind"), at.alias("at"), F.length(x["gap"]).alias("skipped"),
            F.right(x["gap"], F.lit(60)).alias("before"), x["value"].alias("value")))
        found = F.contains(content, F.lit(needs)) & (content.rlike(_DIGIT) if kind != "email" else F.lit(True))
        return F.when(found, F.filter(told, lambda x: x["value"].isNotNull())).otherwise(F.array().cast(
            "array<struct<kind:string,at:int,skipped:int,before:string,value:string>>"))

    so_far = Window.partitionBy("key", "kind").orderBy("at")
    every = F.concat(*[matches(kind, *rule) for kind, rule in FORMATS.items()])
    end = F.sum(F.col("skipped") + F.length("value")).over(so_far)
    return (rows.select(F.col(key).alias("key"), F.col(text).alias("content"))
            .where(content.rlike("[0-9@]"))
            .select("key", F.inline(every))
            .select("key", "kind", (end - F.length("value")).alias("start"), end.alias("end"), "before", "value")
            .where(_is_valid(F.col("kind"), F.col("value"))))


def _contexts(spans: DataFrame) -> DataFrame:
    """Numbers and codes with the last one, two and three words before each, and its kind where that is known."""
    certain = F.col("kind").isin(*KINDS)
    before = Window.partitionBy("key").orderBy("start").rangeBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy("key").orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, 0)
    taken = ((F.coalesce(F.max(F.when(certain, F.col("end"))).over(before), F.lit(0)) > F.col("start"))
             | F.coalesce(F.min(F.when(certain, F.col("start"))).over(after) < F.col("end"), F.lit(False)))
    words = F.slice(F.reverse(F.split(F.trim(F.lower("before")), r"\s+")), 1, 3)
    patterns = F.transform(F.sequence(F.lit(1), F.size("words")), lambda n: F.struct(
        n.alias("n_words"), F.array_join(F.reverse(F.slice("words", 1, n)), " ").alias("pattern")))
    known = (F.when(F.col("kind").isin("card", "phone"), F.col("kind"))
             .when((F.col("kind") == "code") & F.col("before").rlike(_SECRET_NAME), "secret"))
    return (spans.where(F.col("key").isNotNull()).withColumn("taken", taken)
            .where(F.col("kind").isin("card", "phone") | (~certain & ~F.col("taken")))
            .select("key", "start", "end", (F.col("kind") == "code").alias("code"), known.alias("known"),
                    (~certain).alias("free"), words.alias("words"))
            .select("key", "start", "end", "code", "known", "free", F.inline(patterns)))


def discovered_spans(spans: DataFrame, trust: Trust = Trust()) -> DataFrame:
    """Numbers and codes that the words before them give away: key, kind, start, end.

    The graph links each span to the last one, two and three words before it. A pattern's score is the
    share of known identifiers among its spans. What trusted patterns introduce is known in the next
    round, until a round finds nothing new. Patterns are counted, never gathered, so a frequent one is cheap.
    """
    links = saved(_contexts(spans), "patterns")
    sizes = saved(links.groupBy("code", "pattern").agg(F.count("*").alias("size")), "sizes")
    every = links.where("n_words = 1").groupBy("code").agg(F.count("*").alias("every"))
    span, link = ["key", "start", "end"], ["code", "pattern", "n_words"]
    seeds = links.where("known is not null")
    votes = saved(seeds.groupBy(*link, F.col("known").alias("kind")).agg(F.count("*").alias("sure")), "votes")
    found = seeds.where("free and n_words = 1").select(*span, F.col("known").alias("kind"))
    unsure = links.where("known is null")
    while True:
        all_sure = votes.where("n_words = 1").groupBy("code", "kind").agg(F.sum("sure").alias("all_sure"))
        elsewhere = (F.col("all_sure") - F.col("sure")) / F.greatest(F.col("every") - F.col("size"), F.lit(1))
        score = F.col("sure") / F.col("size")
        trusted = (votes.join(sizes, ["code", "pattern"]).join(F.broadcast(all_sure.join(every, "code")), ["code", "kind"])
                   .where((F.col("pattern") != "") & (F.col("sure") >= trust.least) & (score >= trust.share) & (score >= trust.lift * elsewhere))
                   .select(*link, "kind", score.alias("score")))
        new = saved(unsure.join(trusted, link).groupBy(*span).agg(F.max_by("kind", F.struct("score", "kind")).alias("kind")), "found")
        if new.isEmpty():
            return found
        found = found.unionByName(new)
        more = unsure.join(new, span).groupBy(*link, "kind").agg(F.count("*").alias("sure"))
        votes = saved(votes.unionByName(more).groupBy(*link, "kind").agg(F.sum("sure").alias("sure")), "votes")
        unsure = saved(unsure.join(new, span, "left_anti"), "unsure")


def private_spans(rows: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All personal data of all texts: key, kind, start, end, and ``found`` for spans of no fixed format.

    ``key`` must tell texts apart. Null and empty texts have none, and texts of a null key only fixed formats.
    """
    spans = saved(format_spans(rows, key, text), "spans")
    fixed = spans.where(F.col("kind").isin(*KINDS)).select("key", "kind", "start", "end", F.lit(False).alias("found"))
    return fixed.unionByName(discovered_spans(spans).withColumn("found", F.lit(True))).withColumnRenamed("key", key)


def span_cuts(spans: DataFrame, key: str, name: str) -> DataFrame:
    """``key`` and ``name``, the spans of one text in order, each with the place that earlier ones reach (``reached``)."""
    earlier = Window.partitionBy(key).orderBy("start", "end", "kind").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.coalesce(F.max("end").over(earlier), F.lit(0)).alias("reached")
    return spans.select(key, F.struct("start", "end", "kind", reached).alias("cut")).groupBy(key).agg(
        F.sort_array(F.collect_list("cut")).alias(name))


def redacted(text: Column, cuts: Column) -> Column:
    """``text`` with each span of ``cuts`` (see ``span_cuts``) replaced by its kind.

    Overlapping spans leave one mark for each span that adds characters.
    """
    part = lambda start, length: F.substring(text, (start + 1).cast("int"), length.cast("int"))
    piece = lambda x: F.when(x["end"] > x["reached"], F.concat(
        part(x["reached"], F.greatest(x["start"] - x["reached"], F.lit(0))), F.lit("<"), F.upper(x["kind"]), F.lit(">"))).otherwise("")
    return F.concat(F.array_join(F.transform(cuts, piece), ""), part(F.array_max(F.transform(cuts, lambda x: x["end"])), F.length(text)))


def document_private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document; the counts and the digest cover fixed formats only."""
    documents = read_documents(spark, data_dir)
    order = F.array_position(F.array(*[F.lit(kind) for kind in (*KINDS, "secret")]), F.col("kind"))
    told = F.struct("start", order.alias("order"), F.concat_ws(":", "kind", F.col("start").cast("string"), F.col("end").cast("string")).alias("span"), "found")
    joined = lambda spans: F.array_join(F.transform(spans, lambda x: x["span"]), ",")
    found = private_spans(documents).groupBy("doc_id").agg(
        F.sort_array(F.collect_list(told)).alias("all"),
        F.count("*").alias("n_spans"), *[F.count(F.when((F.col("kind") == kind) & ~F.col("found"), 1)).alias(f"n_{kind}") for kind in KINDS])
    return documents.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", *[F.coalesce(f"n_{kind}", F.lit(0)).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(F.coalesce(joined(F.filter("all", lambda x: ~x["found"])), F.lit("")), 256).alias("base_sha256"),
        F.coalesce(joined(F.col("all")), F.lit("")).alias("spans"), F.coalesce("n_spans", F.lit(0)).alias("n_spans"))
