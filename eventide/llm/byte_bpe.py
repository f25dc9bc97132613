"""Byte-level BPE encoding and decoding with a public tokenizer's ranks.

A minimal perfect hash finds pre-tokens that are whole vocabulary entries. Any other pre-token is
merged pair by pair: a heap yields the pair of lowest rank, and linked byte positions join it.
"""

from __future__ import annotations

import base64
import heapq
import os
import uuid
from collections.abc import Iterator
from hashlib import sha256
from pathlib import Path
from struct import pack

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from eventide.llm.documents import read_documents
from eventide.llm.tokens import kept_in_worker

#: How texts are split before merging, as the vocabulary's publisher defines it.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Pre-tokens whose ids a worker remembers; it works out any further ones whenever they occur.
REMEMBERED = 200_000


class PerfectHash:
    """Maps ``n`` distinct keys to 0..n-1 without gaps; any other key is told apart by comparison.

    On each level the keys that hash to a slot of their own stay there; the rest go to the next level.
    """

    def __init__(self, keys: list[bytes]):
        self.levels, self.keys, left = [], [], keys
        while left:
            size = len(left) * 5 // 4 + 1
            slots = [xxh3_64_intdigest(key, len(self.levels)) % size for key in left]
            taken = np.bincount(slots, minlength=size)
            places, rest = [-1] * size, []
            for key, slot in zip(left, slots, strict=True):
                if taken[slot] == 1:
                    places[slot] = len(self.keys)
                    self.keys.append(key)
                else:
                    rest.append(key)
            self.levels.append((size, places))
            left = rest

    def find(self, key: bytes) -> int:
        """The key's number, or -1 if it isn't one of the keys."""
        for level, (size, places) in enumerate(self.levels):
            at = places[xxh3_64_intdigest(key, level) % size]
            if at >= 0:
                return at if self.keys[at] == key else -1
        return -1


class Encoder:
    """Encodes texts to little-endian ids; those of up to ``REMEMBERED`` pre-tokens are remembered."""

    def __init__(self, ranks: bytes):
        pairs = [line.split() for line in ranks.splitlines() if line]
        self.ids = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.whole = PerfectHash([*self.ids])
        self.numbers = [self.ids[key] for key in self.whole.keys]
        self.split = regex.compile(PATTERN).findall
        self.known: dict[str, bytes] = {}

    def packed(self, piece: str) -> bytes:
        data = piece.encode()
        at = self.whole.find(data)
        ids = [self.numbers[at]] if at >= 0 else self.merged(data)
        return pack(f"<{len(ids)}I", *ids)

    def merged(self, data: bytes) -> list[int]:
        """Ids after joining the neighbours of lowest rank, leftmost first, while any pair has a rank."""
        count, ranks = len(data), self.ids
        end, before, heap = [*range(1, count + 1)], [*range(-1, count)], []
        for start in range(count - 1):
            if (rank := ranks.get(data[start: start + 2])) is not None:
                heap.append((rank, start, start + 2))
        heapq.heapify(heap)
        while heap:
            _, start, stop = heapq.heappop(heap)
            middle = end[start]
            if middle <= start or middle >= count or end[middle] != stop:
                continue
            end[start], end[middle] = stop, -1
            before[stop] = start
            if stop < count and (rank := ranks.get(data[start: end[stop]])) is not None:
                heapq.heappush(heap, (rank, start, end[stop]))
            if start and (rank := ranks.get(data[before[start]: stop])) is not None:
                heapq.heappush(heap, (rank, before[start], stop))
        out, at = [], 0
        while at < count:
            out.append(ranks[data[at: end[at]]])
            at = end[at]
        return out

    def encode(self, text: str) -> bytes:
        pieces = self.split(text)
        new = set(pieces).difference(self.known)
        self.known.update((piece, self.packed(piece)) for piece in new)
        ids = b"".join(map(self.known.__getitem__, pieces))
        if len(self.known) > REMEMBERED:
            for piece in new:
                del self.known[piece]
        return ids


class Decoder:
    """The bytes of each id, and nothing else."""

    def __init__(self, ranks: bytes):
        pairs = [line.split() for line in ranks.splitlines() if line]
        self.bytes = {int(rank): base64.b64decode(token) for token, rank in pairs}

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))


class ByteBPE:
    """Column functions for one vocabulary; ``folder`` defaults to ``TOKENIZER_DIR``.

    The driver reads the rank file, whose size doesn't depend on the data, and sends it to the tasks.
    """

    def __init__(self, folder: str | None = None, file: str = RANKS_FILE):
        self.ranks = Path(folder or os.environ["TOKENIZER_DIR"], file).read_bytes()
        self.key = uuid.uuid4().hex

    def _encoder(self) -> Encoder:
        return kept_in_worker(self.key, lambda: Encoder(self.ranks))

    def encode(self, text: Column) -> Column:
        """Ids of whole texts as little-endian unsigned 32-bit integers in binary; null gives none."""
        @F.pandas_udf("binary")
        def encoded(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            encoder = self._encoder()
            for batch in texts:
                yield pd.Series([encoder.encode(text or "") for text in batch], dtype=object)

        return encoded(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that ids stand for; null gives none."""
        @F.pandas_udf("binary")
        def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            decoder = kept_in_worker(f"{self.key}-bytes", lambda: Decoder(self.ranks))
            for batch in batches:
                yield pd.Series([decoder.decode(ids or b"") for ids in batch], dtype=object)

        return decoded(ids)

    def digests(self, text: Column) -> Column:
        """Number of ids, and SHA-256 of the ids and of the bytes they decode to, without passing either on."""
        @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
        def compared(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            encoder, decoder = kept_in_worker(f"{self.key}-both", lambda: (Encoder(self.ranks), Decoder(self.ranks)))
            for batch in texts:
                rows = []
                for one in batch:
                    ids = encoder.encode(one or "")
                    rows.append((len(ids) // 4, sha256(ids).hexdigest(), sha256(decoder.decode(ids)).hexdigest()))
                yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

        return compared(text)


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; digests let two runs or tools be compared."""
    found = ByteBPE(tokenizer_dir).digests(F.col("text")).alias("found")
    return read_documents(spark, data_dir).select("doc_id", found).select("doc_id", "found.*")
