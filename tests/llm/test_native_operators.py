"""Fingerprints, private data, URL verdicts, source mixing and the pipeline."""

import random
import re

import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from eventide.llm.fingerprints import anchors, edited_documents, hashes, likeness, with_next
from eventide.llm.mixing import mix_sources
from eventide.llm.private_data import private_spans, redacted, span_cuts
from eventide.llm.url_filter import judge_urls

WORDS = [f"word{k * k}" for k in range(300)]


def test_fingerprints(documents):
    texts = [" ".join(WORDS), " ".join(WORDS), " ".join(WORDS[:250]), " ".join(reversed(WORDS)), None, "  ", "one", "x" * 100_000]
    rows = documents(texts).select("doc_id", hashes(anchors(F.col("text"))).alias("p"))
    pairs = rows.crossJoin(rows.where("doc_id in (0, 4)").selectExpr("doc_id other", "p q"))
    near = {(r[0], r[1]): r[2] for r in pairs.select("doc_id", "other", likeness(F.col("p"), F.col("q"))).collect()}
    assert near[0, 0] == near[1, 0] == near[5, 4] == 1
    assert 0.65 < near[2, 0] < 1 and near[3, 0] < 0.1 and near[4, 0] == near[6, 0] == near[7, 0] == 0


def test_anchors_equal_a_plain_version(documents):
    """An anchor is a run of 16 characters whose least inner run of 8, by falling hash, is the first or the last."""
    rng = random.Random(4)
    texts = ["".join(rng.choices("abc \nçß東🙂", k=length)) for length in (0, 1, 7, 8, 15, 16, 17, 40, 400)]
    value = lambda run: (xxhash.xxh64_intdigest(run.encode(), seed=42) + (1 << 63)) % (1 << 64)
    for text, row in zip(texts, documents(texts).orderBy("doc_id").select(anchors(F.col("text")).alias("found")).collect(), strict=True):
        padded, expected = text + " " * 15, []
        for at in range(len(text)):
            inner = [value(padded[k: k + 8]) for k in range(at, at + 9)]
            ends = {padded[at: at + 8], padded[at + 8: at + 16]}
            if max(inner) in (inner[0], inner[-1]) and ends != {" " * 8}:
                expected.append(at)
        assert [a["at"] for a in row.found] == expected


def test_anchors_of_short_texts_and_shared_passages(documents):
    """A text and its near copy of fewer than 20 words are alike; a passage is found again at its place."""
    passage = " ".join(WORDS[:12])
    texts = [" ".join(WORDS[:20]), " ".join(WORDS[:19]), "é🙂" * 2_000 + passage, " ".join(f"other{k}" for k in range(5_000)) + passage, "a"]
    rows = documents(texts).select("doc_id", anchors(F.col("text")).alias("found"))
    got = {r.doc_id: {a.hash: a.at for a in r.found} for r in rows.collect()}
    assert len(got[0].keys() & got[1].keys()) > 0.7 * len(got[0].keys() | got[1].keys())
    shared = got[2].keys() & got[3].keys()
    places = {got[3][x] - got[2][x] for x in shared}
    assert len(shared) > 5 and places == {len(texts[3]) - len(texts[2])} and got[4].keys()


def test_next_and_edited_texts(spark, documents):
    ids = spark.createDataFrame([(k,) for k in (5, -3, 9, 70)], "k long")
    assert {tuple(r) for r in with_next(ids, "k").collect()} == {(-3, 5), (5, 9), (9, 70), (70, -3)}
    got = {r.doc_id: r.edited for r in edited_documents(documents(["abcdefgh", "é", None, "12345678"])).collect()}
    assert got == {0: "abcdefé", 1: "é", 2: "", 3: "123456ab"}
    rows = edited_documents(documents([" ".join(WORDS), None, "   ", "ab" * 50 + " " * 60, " ".join(WORDS[50:])]))
    assert all(set(r.edited_marks) == set(r.sought) for r in rows.withColumn("sought", hashes(anchors(F.col("edited")))).collect())


def test_texts_are_shuffled_once(documents):
    """Neighbours meet where their texts are, so that neither texts nor anchors are written again."""
    plan = edited_documents(documents(["abc", "def"]))._jdf.queryExecution().sparkPlan().toString()
    assert "Join" not in plan and "Scan parquet" not in plan


PLAIN_FORMATS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _is_valid(kind, value):
    digits = [int(c) for c in value if c.isdigit()]
    doubled = [2 * d - 9 * (d > 4) if k % 2 else d for k, d in enumerate(reversed(digits))]
    return {"email": True, "ip": kind == "ip" and max(map(int, value.split("."))) <= 255,
            "card": 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0, "phone": 10 <= len(digits) <= 15}[kind]


def test_private_data_of_fixed_formats(documents):
    """Addresses and numbers are made up for the test."""
    texts = [None, "", "é jo@a.b.c. or 1.2.3.4.5.6.7.8, 300.1.1.1", "4111 1111-1111 1111; 4111 1111 1111 1112 4111111111111111", "+1 (555) 010-9999 and +12",
             "x.@a.b@c.d 🙂 q@r.s.@t.u", "1 2 " * 5_000, "a" * 30_000 + "@b.co", "+4111111111111111 1.1.1.1@x.y"]
    got = {(r.doc_id, r.kind, r.start, r.end) for r in private_spans(documents(texts)).where("not found").collect()}
    assert got == {(k, kind, m.start(), m.end()) for k, text in enumerate(texts) for kind, plain in PLAIN_FORMATS.items()
                   for m in re.finditer(plain, text or "") if _is_valid(kind, m[0])}


def _found(rows, texts):
    return {(r.kind, texts[r.doc_id][r.start: r.end]) for r in private_spans(rows).where("found").collect()}


def test_words_before_known_numbers_give_others_away(documents):
    """Telephone numbers are made up for the test."""
    known = [f"word{k} call me: +1 (555) 010-{1000 + k} bye" for k in range(60)]
    unseen = [f"please call me: 555-010-{7000 + k} now" for k in range(60)]
    others = [f"about 555-010-{8000 + k} things" for k in range(60)]
    texts = [*known, *unseen, *others]
    assert _found(documents(texts), texts) == {("phone", f"555-010-{7000 + k}") for k in range(60)}


def test_words_before_anything_give_nothing_away(documents):
    """Telephone numbers are made up for the test."""
    texts = [f"a{k} the +1 (555) 010-{1000 + k}" for k in range(30)] + [f"b{k} the 20260{1000 + k}" for k in range(60)]
    assert _found(documents(texts), texts) == set()


def test_named_secrets_give_others_away(documents):
    """Credentials are made up for the test."""
    named = [f'login with token = "a1b2c3d4e{k}"' for k in range(8)]
    texts = [*named, 'login with "f6e5d4c3b2"', "commit f6e5d4c3b2a1", "Password: hunter2hunter2, a@b.co"]
    expected = {("secret", f"a1b2c3d4e{k}") for k in range(8)} | {("secret", "hunter2hunter2")}
    assert _found(documents(texts), texts) == expected


def test_private_data_in_very_long_texts(documents):
    """Each text would take hours if the time grew with the square of its length."""
    texts = ["1" * 1_000_000 + ".", "( " * 500_000, "a1-" * 300_000 + "@", "1.1.1 " * 150_000]
    kinds = {r.kind for r in private_spans(documents(texts)).collect()}
    assert kinds <= {"card"}


def test_redaction_marks_spans_once(documents):
    cuts = [(2, 5, "card"), (4, 7, "phone"), (5, 6, "ip"), (8, 9, "ip")]
    spans = documents(["0123456789"]).sparkSession.createDataFrame([(0, *cut) for cut in cuts], "doc_id long, start long, end long, kind string")
    rows = documents(["0123456789"]).join(span_cuts(spans, "doc_id", "cuts"), "doc_id")
    assert rows.select(redacted(F.col("text"), F.col("cuts"))).first()[0] == "01<CARD><PHONE>7<IP>9"


def test_url_verdicts(spark):
    urls = [None, "no scheme", "http://A.Com/x?y", "http://example.com/en/1", "http://www.example.com/en/1", "https://a.net/es/1#t", "http://b.net/fr/", "http://c.org/en/1", "http://example.com"]
    rows = spark.createDataFrame([(k, url, "z") for k, url in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: r for r in judge_urls(rows).collect()}
    assert [got[k].rule for k in range(9)] == [None, None, "com/", "example.com/en/", "www.example.com/en/", "net/es/", "net/fr/", None, None]
    assert (got[0].host, got[0].path, got[2].host, got[2].path) == ("", "", "a.com", "/x")
    assert [got[k].verdict for k in range(2, 7)] == ["allow", "block", "allow", "block", "block"]
    assert {r.verdict for r in got.values()} == {"allow", "block"}
    assert judge_urls(rows.limit(2)).select("verdict").distinct().collect() == [("allow",)]
    assert judge_urls(rows.limit(0)).count() == 0


def test_mix_meets_targets(documents):
    texts = [(" ".join(["w"] * (k % 37)), source) for source, n in (("a", 300), ("b", 40), (None, 200)) for k in range(n)] + [(None, "d")]
    rows = mix_sources(documents(texts)).collect()
    total = sum(r["size"] for r in rows)
    targets = {r.source_size: r.target for r in rows}
    assert len(rows) == len(texts) and abs(sum(targets.values()) - 1.5 * total) < 1e-6 * total
    for size, target in targets.items():
        taken = sum(r["size"] * r.copies for r in rows if r.source_size == size)
        assert target <= 2 * size and abs(taken - target) <= 20
    assert all(0 <= r.copies <= 2 for r in rows)
    assert mix_sources(documents(texts[:0])).count() == 0


def test_pipeline_stages(spark, documents, tmp_dir):
    """The address is made up for the test."""
    texts = [" ".join(WORDS), " ".join(WORDS[:290]), None, "123 ...", "", " ".join(WORDS[::-1]) + " jo@a.example"]
    docs = documents(texts)
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, tmp_dir)
        assert docs.columns == documents([]).columns
    kept = {r.doc_id: r for r in docs.collect()}
    assert set(kept) == {0, 5} and kept[0].text == texts[0] and kept[5].text.endswith(" <EMAIL>")
    assert kept[5].n_chars == len(kept[5].text)
    docs.write.parquet(f"{tmp_dir}/documents.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, tmp_dir).collect()} <= {0, 5}


def test_documents_stay_when_no_language_is_named(spark, documents, tmp_dir):
    texts = ["some words", "123 ...", None, "", "é"]
    kept = corpus_pipeline.known_languages(spark, documents(texts, [None] * 5), tmp_dir).collect()
    assert {(r.doc_id, r.text, r.lang) for r in kept} == {(0, "some words", None), (4, "é", None)}


def test_wrong_languages_are_put_right(spark, documents, tmp_dir):
    """The languages are made up for the test. The last text is of both: it keeps the one it came with, if any."""
    one, other = "balo mitu loba tumi " * 5, "kresch orgund schorg undkre " * 5
    texts, langs = [one, other] * 20 + [one, other, "balo kresch", "balo kresch"], ["aa", "bb"] * 20 + ["bb", None, "bb", None]
    kept = {r.doc_id: r.lang for r in corpus_pipeline.known_languages(spark, documents(texts, langs), tmp_dir).collect()}
    assert [kept[k] for k in range(len(texts) - 1)] == ["aa", "bb"] * 20 + ["aa", "bb", "bb"] and kept[len(texts) - 1] in ("aa", "bb")


def test_pipeline_tells_rows_apart_without_ids(spark, documents, tmp_dir):
    """Ids are repeated or null; the addresses are made up for the test."""
    texts = ["write to jo@a.example today", "write to jo@a.example today", "other words, then a long way on kim@b.example", "no address at all here", "null id and al@c.example"]
    ids = F.when(F.col("doc_id") < 3, 7).when(F.col("doc_id") == 3, 8).cast("long")
    docs = documents(texts).withColumn("doc_id", ids)
    masked = ["write to <EMAIL> today", "other words, then a long way on <EMAIL>", "no address at all here", "null id and <EMAIL>"]
    every = corpus_pipeline.without_private_data(spark, docs, tmp_dir)
    assert sorted(r.text for r in every.collect()) == sorted([masked[0], *masked])
    firsts = corpus_pipeline.one_of_each_class(spark, docs, tmp_dir)
    assert sorted((r.doc_id or 0, r.text) for r in firsts.collect()) == sorted(zip((7, 7, 8, 0), (texts[k] for k in (0, 2, 3, 4)), strict=True))
    taken = [r.text for r in corpus_pipeline.mixed_sources(spark, docs, tmp_dir).collect()]
    assert set(taken) <= set(texts) and max(taken.count(t) for t in texts[2:]) <= 2 and texts[4] in taken
