"""Quality rules from tokeniser fertility: how well a public vocabulary fits a text.

A vocabulary made from clean prose needs few tokens for clean prose. Markup, encoded data and shouted
or broken words take more tokens for the same characters, rare symbols fall back to bytes, and
repetitive texts use few different tokens. Each language gets its own bands, since vocabularies fit
some languages better than others.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.documents import read_documents
from eventide.llm.storage import saved
from eventide.llm.tokens import kept_in_worker

VOCABULARY = "piece_bpe_32k.model"
#: Characters of text handled at once, which bounds the memory; a longer text is handled alone.
CHARS_AT_ONCE = 1_000_000
#: Tokens whose entropy is taken together, so that long and short texts compare.
BLOCK = 64
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens")
#: For each measure, the least distance from the quartiles at which a text is rejected, and the sides that count.
BANDS = {"chars_per_token": (0.5, "both"), "byte_share": (0.05, "above"), "token_entropy": (0.08, "below")}


class Vocabulary:
    """Pieces of distinct words, as one flat array with the start and length of each word's part."""

    def __init__(self, model: bytes):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.is_byte = np.array([self.pieces.is_byte(k) for k in range(self.pieces.vocab_size())])

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found = self.pieces.encode(words, num_threads=1) if words else []
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter(chain.from_iterable(found), np.int64, int(lengths.sum()))
        return flat, np.cumsum(lengths) - lengths, lengths


def _numbered(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A number for each pair of numbers, equal for equal pairs only."""
    return pd.factorize(first * (int(second.max(initial=0)) + 1) + second)[0]


def _flat(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The text that each item belongs to, each item's number, and the distinct items."""
    items = lists.flatten().dictionary_encode()
    owner = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    return owner, items.indices.to_numpy().astype(np.int64), items.dictionary


def repeated_words(owner: np.ndarray, word: np.ndarray, texts: int) -> np.ndarray:
    """Per text, the words inside runs of 8 words that the text holds twice or more."""
    run = word
    for step in (1, 2, 4):
        run = _numbered(run[:-step], run[step:]) if len(run) > step else run[:0]
    if not len(run):
        return np.zeros(texts, np.int64)
    inside = owner[: len(run)] == owner[7: 7 + len(run)]
    place = _numbered(owner[: len(run)], run)
    twice = inside & (np.bincount(place[inside], minlength=place.max() + 1)[place] > 1)
    edges = np.zeros(len(word) + 1, np.int64)
    edges[: len(run)] += twice
    edges[8: 8 + len(run)] -= twice[: len(edges) - 8]
    return np.bincount(owner[np.cumsum(edges[:-1]) > 0], minlength=texts)


def mean_entropy(owner: np.ndarray, token: np.ndarray, texts: int) -> np.ndarray:
    """Per text, the mean entropy of its blocks of tokens, as a share of the most that a block can have."""
    size = np.bincount(owner, minlength=texts)
    blocks = np.maximum(size // BLOCK, 1)
    place = np.arange(len(owner)) - (np.cumsum(size) - size)[owner]
    block = (np.cumsum(blocks) - blocks)[owner] + place * blocks[owner] // np.maximum(size, 1)[owner]
    kind = _numbered(block, token)
    count = np.bincount(kind)
    length = np.bincount(block, minlength=int(blocks.sum()))
    lost = np.bincount(block, np.log2(count)[kind], minlength=len(length)) / np.maximum(length, 1)
    share = 1 - lost / np.log2(np.maximum(length, 2))
    return np.bincount(np.repeat(np.arange(texts), blocks), share, minlength=texts) / blocks


def measured(texts: pa.Array, vocabulary: Vocabulary) -> dict[str, np.ndarray]:
    """Every count and measure of each text, all texts side by side; a null text has no words."""
    texts, n = pc.fill_null(texts, ""), len(texts)
    owner, word, distinct = _flat(pc.ascii_split_whitespace(texts))
    chars = pc.utf8_length(distinct).to_numpy().astype(np.int64)
    real = chars[word] > 0
    owner, word = owner[real], word[real]
    line_owner, line, lines = _flat(pc.split_pattern(texts, "\n"))
    worded = pc.match_substring_regex(lines, r"[^\x20\x09-\x0D]").to_numpy(zero_copy_only=False)[line]
    first_lines = ~pd.Series(_numbered(line_owner, line)).duplicated().to_numpy()

    flat, start, length = vocabulary.encode(distinct.to_pylist())
    tokens = length[word]
    ends = np.cumsum(tokens)
    token = flat[np.repeat(start[word] - (ends - tokens), tokens) + np.arange(int(tokens.sum()))]
    token_owner = np.repeat(owner, tokens)
    n_tokens = np.bincount(token_owner, minlength=n)
    word_chars = np.bincount(owner, chars[word], minlength=n).astype(np.int64)
    return {
        "n_words": np.bincount(owner, minlength=n), "word_chars": word_chars,
        "n_symbols": pc.count_substring_regex(texts, r"[#*$%&|<>]").to_numpy().astype(np.int64),
        "n_dup_lines": np.bincount(line_owner[worded & ~first_lines], minlength=n),
        "n_repeat_words": repeated_words(owner, word, n), "n_tokens": n_tokens,
        "chars_per_token": word_chars / np.maximum(n_tokens, 1),
        "byte_share": np.bincount(token_owner[vocabulary.is_byte[token]], minlength=n) / np.maximum(n_tokens, 1),
        "token_entropy": mean_entropy(token_owner, token, n),
    }


def text_measures(rows: DataFrame, model: bytes, key: str, text: str, language: str) -> DataFrame:
    """``key``, ``language`` and what ``measured`` finds in each whole text."""
    name = f"vocabulary-{hash(model)}"

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = kept_in_worker(name, lambda: Vocabulary(model))
        for batch in batches:
            size = np.cumsum(pc.fill_null(pc.utf8_length(batch.column(2)), 0).to_numpy())
            start = 0
            while start < batch.num_rows:
                before = size[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(size, before + CHARS_AT_ONCE, "right")))
                part = batch.slice(start, stop - start)
                columns = {k: pa.array(v) for k, v in measured(part.column(2), vocabulary).items()}
                yield pa.RecordBatch.from_pydict({"key": part.column(0), "language": part.column(1)} | columns)
                start = stop

    source = rows.select(F.col(key).alias("key"), F.col(language).alias("language"), F.col(text).cast("string"))
    kinds = [f"{f.name} {f.dataType.simpleString()}" for f in source.schema.fields[:2]]
    kinds += [f"{c} long" for c in COUNTS] + [f"{c} double" for c in BANDS]
    return source.mapInArrow(work, ", ".join(kinds))


def language_bands(measures: DataFrame, width: float) -> DataFrame:
    """Per language, the ``lowest`` and ``highest`` accepted value of each measure.

    Bands reach ``width`` times the middle half beyond the quartiles, and at least what ``BANDS`` says, so
    that a language with few or equal texts doesn't reject ordinary variation.
    """
    quartiles = measures.groupBy("language").agg(
        *[F.percentile_approx(c, F.array(F.lit(0.25), F.lit(0.75)), F.lit(10_000)).alias(c) for c in BANDS])
    columns = []
    for name, (least, sides) in BANDS.items():
        low, high = F.col(name)[0], F.col(name)[1]
        reach = F.greatest(width * (high - low), F.lit(least))
        columns += [(low - reach if sides != "above" else F.lit(float("-inf"))).alias(f"{name}_lowest"),
                    (high + reach if sides != "below" else F.lit(float("inf"))).alias(f"{name}_highest")]
    return quartiles.select(F.col("language").alias("band_language"), *columns)


def base_failed() -> Column:
    """True for texts under 20 words, or with over 30% of their words in repeated runs."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def fertility_rules(rows: DataFrame, vocabulary: str | None = None, key: str = "doc_id", text: str = "text",
                    language: str = "lang", width: float = 5.0) -> DataFrame:
    """One row per input row: ``key``, its counts and measures, ``base_failed``, ``kept`` and ``reasons``.

    ``reasons`` names the measures outside the bands of the row's language. Bands come from all texts that pass
    the base rules; rows without a language share one band. Null and empty texts have no words and fail.
    Equal rows are judged alike, each on its own; an empty table gives no rows. ``vocabulary`` is the path
    of a SentencePiece model with byte fallback, by default the one in the folder TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    with open(path, "rb") as file:
        model = file.read()
    measures = saved(text_measures(rows, model, key, text, language).withColumn("base_failed", base_failed()), "fertility")
    bands = saved(language_bands(measures.where(~F.col("base_failed")), width), "fertility-bands")
    outside = [F.when((F.col(c) < F.col(f"{c}_lowest")) | (F.col(c) > F.col(f"{c}_highest")), F.lit(c)) for c in BANDS]
    judged = measures.join(bands, measures.language.eqNullSafe(bands.band_language), "left")
    reasons = F.when(F.col("base_failed"), F.array(F.lit("base"))).otherwise(F.array_compact(F.array(*outside)))
    return (judged.withColumn("reasons", reasons).withColumn("kept", F.size("reasons") == 0)
            .select(F.col("key").alias(key), *COUNTS, *BANDS, "base_failed", "kept", "reasons"))


def document_fertility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality rules for every document, with bands per language."""
    return fertility_rules(read_documents(spark, data_dir))
