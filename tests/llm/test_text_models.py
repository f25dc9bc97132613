"""Language, quality and token ids: held-out accuracy, exact round trips, and odd texts."""

import base64
import hashlib
import os
import random

import numpy as np
import tiktoken
from pyspark.sql import functions as F

from eventide.llm.byte_bpe import PATTERN, RANKS_FILE, ByteBPE, PerfectHash
from eventide.llm.documents import sampled
from eventide.llm.language import language_of, learn_languages
from eventide.llm.quality import learn_quality, quality_of

SYLLABLES = {"aa": ["ba", "lo", "mi", "tu"], "bb": ["kre", "sch", "org", "und"]}


def _prose(lang, rng, count=40):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count))


def test_language_of_unseen_words_and_odd_texts(documents):
    rng = random.Random(1)
    langs = [*"aa bb".split()] * 30
    model = learn_languages(documents([_prose(lang, rng) for lang in langs] + ["balo", None], [*langs, None, "aa"]))
    odd = [None, "", "123 !!", "schundorgkre" * 9, "BALOmitumiloba,"]
    got = documents([_prose(lang, rng) for lang in langs] + odd).select("doc_id", language_of(model, F.col("text")).alias("f")).orderBy("doc_id").collect()
    assert [r.f.lang for r in got] == [*langs, "und", "und", "und", "bb", "aa"]
    assert all(0 <= r.f.score <= 1 for r in got)


def test_a_sample_of_a_very_large_table(spark):
    """Of 20 billion rows, 1 in 4,000 is wanted; those seen here keep to that share."""
    found = spark.range(4_000_000).where(sampled("id", 5_000_000, 20_000_000_000)).count()
    assert 800 < found < 1_200


def test_no_language_to_learn(documents):
    model = learn_languages(documents(["some words"], [None]))
    assert documents(["some words"]).select(language_of(model, F.col("text")).alias("f")).first().f.lang == "und"


def test_a_filter_on_the_language_reads_texts_once(documents):
    rows = documents(["balo mitu", None], ["aa", "aa"])
    found = rows.select("doc_id", language_of(learn_languages(rows), F.col("text")).alias("f"))
    kept = found.where(F.col("f.lang") != "und").select("doc_id", "f.lang")
    assert kept._jdf.queryExecution().optimizedPlan().toString().count("predict(") == 1
    assert kept.count() == 1


def test_quality_on_held_out_texts(spark, documents):
    rng = random.Random(2)
    label = lambda k: int(k % 3 > 0)
    text = lambda k: _prose("aa", rng) if label(k) else _prose("aa", rng).replace(" ", "$$ ##")
    rows = spark.createDataFrame([(text(k), label(k)) for k in range(60)] + [(None, 1), ("a b", None)], "text string, quality int")
    model = learn_quality(rows)
    scores = [r[0] for r in documents([text(k) for k in range(30)] + [None, "", "x" * 100_000]).orderBy("doc_id").select(quality_of(model, F.col("text"))).collect()]
    assert [int(s >= 0.5) for s in scores[:30]] == [label(k) for k in range(30)]
    assert scores[30] == scores[31] and all(0 <= s <= 1 for s in scores)


def test_perfect_hash_has_no_gaps():
    keys = [str(k).encode() for k in range(5_000)]
    table = PerfectHash(keys)
    assert sorted(map(table.find, keys)) == [*range(5_000)]
    assert table.find(b"5000") == -1


def test_ids_equal_the_public_library_and_decode_to_the_text(documents):
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, RANKS_FILE), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    public = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [None, "", " ", "it's  2,000\r\n\t", "naïve 東京 🙂🙂", "aaaaaaaa" * 40, "zqxj" * 500, "<|endoftext|>", "two words " * 3_000]
    bpe = ByteBPE(folder)
    rows = documents(texts).select("doc_id", bpe.encode(F.col("text")).alias("ids")).withColumn("back", bpe.decode(F.col("ids"))).orderBy("doc_id").collect()
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == [public.encode_ordinary(t or "") for t in texts]
    assert [bytes(r.back).decode() for r in rows] == [t or "" for t in texts]
    digests = documents(texts).select("doc_id", bpe.digests(F.col("text")).alias("d")).orderBy("doc_id").select("d.*").collect()
    hashed = lambda data: hashlib.sha256(data).hexdigest()
    assert [tuple(r) for r in digests] == [(len(r.ids) // 4, hashed(r.ids), hashed((t or "").encode())) for r, t in zip(rows, texts, strict=True)]


def test_empty_table(documents):
    assert documents([]).select(ByteBPE().encode(F.col("text"))).count() == 0
