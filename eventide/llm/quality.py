"""Text quality by supervised subword embeddings.

Each token contributes learned vectors for itself and its character n-grams, found by hash. A text is
the average of these vectors, and a softmax layer turns it into the probability of good quality.
Averaging and the layer before the softmax are linear, so a trained model is kept as one number for
each hash bucket.
"""

from __future__ import annotations

import uuid
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.documents import bounded_sample, held_out, read_documents
from eventide.llm.tokens import TokenSums, kept_in_worker
from eventide.sources.tables import read_table

BUCKETS = 1 << 17
GRAM_SIZES = (2, 3)
LONGEST_TOKEN = 64


def parts(token: str) -> list[str]:
    """A token, with its ends marked, and its character n-grams.

    Tokens over ``LONGEST_TOKEN`` characters are cut into pieces of that length, all of them used.
    """
    out = []
    for start in range(0, len(token), LONGEST_TOKEN):
        marked = f"<{token[start: start + LONGEST_TOKEN]}>"
        out.append(marked)
        for n in GRAM_SIZES:
            out += [marked[k: k + n] for k in range(len(marked) - n + 1)]
    return out


class Buckets(dict):
    """What stands in a part's hash bucket, remembered for up to ``most`` parts."""

    def __init__(self, values: Sequence, most: int = 300_000):
        super().__init__()
        self.values_by_bucket, self.most = values, most

    def __missing__(self, part: str):
        if len(self) > self.most:
            self.clear()
        self[part] = value = self.values_by_bucket[zlib.crc32(part.encode()) % BUCKETS]
        return value


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float
    key: str = field(default_factory=lambda: uuid.uuid4().hex)

    def table(self) -> TokenSums:
        """For each token the sum of the weights of its parts, and their number."""
        weigh = Buckets(self.weights.tolist()).__getitem__
        return TokenSums(2, lambda token: (sum(map(weigh, found := parts(token))), len(found)))


def train(texts: list[str], labels: list[int], width: int = 12, epochs: int = 12, rate: float = 0.5, seed: int = 7) -> QualityModel:
    """Fit vectors and the softmax layer by stochastic gradient descent, one text at a time."""
    rng = np.random.default_rng(seed)
    vectors, layer, bias = rng.normal(0, 1 / width, (BUCKETS, width)), np.zeros((width, 2)), np.zeros(2)
    bags, bucket = [], Buckets(range(BUCKETS)).__getitem__
    for text in texts:
        bag = Counter()
        for token, times in Counter(text.split()).items():
            for part in parts(token):
                bag[bucket(part)] += times
        ids, counts = np.array([*bag], int), np.array([*bag.values()], float)
        bags.append((ids, counts / max(counts.sum(), 1)))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for k in rng.permutation(len(bags)):
            ids, shares = bags[k]
            mean = shares @ vectors[ids]
            logits = mean @ layer + bias
            wrong = np.exp(logits - logits.max())
            wrong /= wrong.sum()
            wrong[labels[k]] -= 1
            back = layer @ wrong
            layer -= step * np.outer(mean, wrong)
            bias -= 0.1 * step * wrong
            vectors[ids] -= step * len(ids) ** 0.5 * np.outer(shares, back)
    return QualityModel(vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0]))


def learn_quality(rows: DataFrame, text: str = "text", label: str = "quality") -> QualityModel:
    """Train on all ``rows``, which must be few enough for one machine: take a bounded sample first.

    Rows whose label is null are ignored; without any other row every text scores one half.
    """
    found = rows.where(F.col(label).isNotNull()).select(F.coalesce(F.col(text), F.lit("")), F.col(label).cast("int")).collect()
    return train([row[0] for row in found], [row[1] for row in found])


def quality_of(model: QualityModel, text: Column) -> Column:
    """Probability of good quality of whole texts; a text without words gets the learned prior."""
    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = kept_in_worker(model.key, model.table)
        for batch in texts:
            totals = np.array([table.total(text or "") for text in batch]).reshape(-1, 2)
            yield pd.Series(1 / (1 + np.exp(-(totals[:, 0] / np.maximum(totals[:, 1], 1) + model.bias))))

    return score(text)


def document_quality(spark: SparkSession, data_dir: str, most_labelled: int = 4_000, threshold: float = 0.3) -> DataFrame:
    """Score every document, learning from at most about ``most_labelled`` labelled ones.

    A document is dropped by users of ``predicted`` only when bad quality is clearly likelier.
    """
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality").where(F.col("quality").isNotNull() & ~held_out())
    sample = F.broadcast(bounded_sample(labels, "doc_id", most_labelled))
    model = learn_quality(documents.join(sample, "doc_id"))
    scored = documents.select("doc_id", held_out().alias("held_out"), quality_of(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
