"""Text quality by supervised subword embeddings.

Words, word pairs and character n-grams are hashed to rows of an embedding
table; a document is the mean of its rows, each kind counting the same, and a softmax layer on that mean gives the
probability of each label. Table and layer are trained together by stochastic
gradient descent in numpy on a bounded sample of labelled documents. As both
steps after the lookup are linear, scoring needs one number per table row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from segmenta.llm.text import mix, slices, span_hashes, word_spans
from segmenta.llm.training import labelled_sample

BUCKETS = 1 << 17
TRAINING_ROWS = 6_000
NGRAMS = (2, 3, 4)
KINDS = 2 + len(NGRAMS)


def subwords(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row, bucket) arrays: of the words, of word pairs, then of the character n-grams (over bytes) of each length.

    A pair is hashed by the difference of its words' hashes, so a word that
    repeats itself is the same feature whatever the word.
    """
    starts, ends, rows = word_spans(data, offsets)
    words, owner = span_hashes(data, starts, ends), np.repeat(np.arange(len(offsets) - 1), np.diff(rows))
    yield owner, (words % np.uint64(BUCKETS)).astype(np.int64)
    pairs = mix(words[1:] - words[:-1] + np.uint64(1)) % np.uint64(BUCKETS)
    together = owner[1:] == owner[:-1]
    yield owner[1:][together], pairs[together].astype(np.int64)
    row_of = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    code = data.astype(np.uint32)
    for n in range(2, max(NGRAMS) + 1):
        code = (code[:-1] << np.uint32(8)) | data[n - 1:]
        if n in NGRAMS:
            inside = row_of[:len(code)] == row_of[n - 1:]
            mixed = (code * np.uint32(0x9E3779B1) + np.uint32(n * 0x05EBCA6B)) >> np.uint32(15)
            yield row_of[:len(code)][inside], mixed[inside].astype(np.int64)


def document_shares(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first entry of each row and the total, buckets, their shares of the row's mean)."""
    n, keys, shares = len(offsets) - 1, [], []
    for rows, buckets in subwords(data, offsets):
        found, counts = np.unique(rows * BUCKETS + buckets, return_counts=True)
        keys.append(found)
        shares.append(counts / np.bincount(rows, minlength=n)[found // BUCKETS] / KINDS)
    keys, shares = np.concatenate(keys), np.concatenate(shares)
    order = np.argsort(keys, kind="stable")
    return np.searchsorted(keys[order], np.arange(n + 1) * BUCKETS), keys[order] % BUCKETS, shares[order]


@dataclass
class SubwordClassifier:
    """`margin` is, for each table row, what it adds to the difference of the two labels' scores."""

    margin: np.ndarray
    bias: float

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row; an empty text gets the bias alone."""
        n = len(offsets) - 1
        total = np.zeros(n)
        for rows, buckets in subwords(data, offsets):
            total += np.bincount(rows, self.margin[buckets], n) / np.maximum(np.bincount(rows, minlength=n), 1)
        return 1 / (1 + np.exp(-np.clip(total / KINDS + self.bias, -30, 30)))


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, dims: int = 8, epochs: int = 5,
        rate: float = 1.0, batch: int = 32, seed: int = 7) -> SubwordClassifier:
    """Train on (buckets, shares of the document) per row and labels 0 or 1, both weighing the same in all.

    Without rows, or with one label only, the model returns that label's share everywhere.
    """
    share = (float(labels.sum()) + 0.5) / (len(labels) + 1) if len(labels) else 0.5
    bias = np.array([0.0, np.log(share / (1 - share))])
    if len(np.unique(labels)) < 2:
        return SubwordClassifier(np.zeros(BUCKETS), float(bias[1]))
    weight = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))[:, None]
    bias = np.zeros(2)
    random = np.random.RandomState(seed)
    table = random.uniform(-1 / dims, 1 / dims, (BUCKETS, dims)).astype(np.float32)
    layer = np.zeros((dims, 2))
    past_t, past_l = np.full((BUCKETS, 1), 1e-8, np.float32), np.full((dims, 2), 1e-4)
    target = np.stack([1 - labels, labels], 1)
    for _ in range(epochs):
        order = random.permutation(len(rows))
        for first in range(0, len(order), batch):
            chosen = order[first:first + batch]
            buckets = np.concatenate([rows[i][0] for i in chosen])
            shares = np.concatenate([rows[i][1] for i in chosen])
            owner = np.repeat(np.arange(len(chosen)), [len(rows[i][0]) for i in chosen])
            mean = np.stack([np.bincount(owner, table[buckets, k] * shares, len(chosen)) for k in range(dims)], 1)
            logit = mean @ layer + bias
            odds = np.exp(logit - logit.max(1, keepdims=True))
            error = weight[chosen] * (odds / odds.sum(1, keepdims=True) - target[chosen])
            back = error @ layer.T
            slope = mean.T @ error / len(chosen)
            past_l += slope ** 2
            layer -= rate * 0.2 * slope / np.sqrt(past_l)
            bias -= 0.05 * error.mean(0)
            step, inverse = np.unique(buckets, return_inverse=True)
            slopes = np.stack([np.bincount(inverse, back[owner, k] * shares) for k in range(dims)], 1).astype(np.float32)
            past_t[step] += (slopes ** 2).mean(1, keepdims=True)
            table[step] -= rate * 0.2 * slopes / np.sqrt(past_t[step])
    return SubwordClassifier((table @ (layer[:, 1] - layer[:, 0])).astype(np.float64), float(bias[1] - bias[0]))


def train(docs: DataFrame, labels: DataFrame, label: str = "quality",
          max_rows: int = TRAINING_ROWS) -> SubwordClassifier:
    """Fit on at most `max_rows` labelled documents; only their shares per bucket reach the driver."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in slices(batch):
                cuts, buckets, shares = document_shares(data, offsets)
                buckets, shares = buckets.astype("<i4"), shares.astype("<f4")
                cut = lambda x: pa.array([x[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())
                yield pa.record_batch({"buckets": cut(buckets), "shares": cut(shares), "label": part.column("label")})

    sample = (labelled_sample(docs, labels, label, max_rows)
              .mapInArrow(counted, "buckets binary, shares binary, label int"))
    found = sorted((bytes(r.buckets), bytes(r.shares), r.label) for r in sample.toLocalIterator())
    return fit([(np.frombuffer(b, "<i4"), np.frombuffer(w, "<f4")) for b, w, _ in found],
               np.array([y for *_, y in found], float))


def score(docs: DataFrame, model: SubwordClassifier) -> DataFrame:
    """(doc_id, score) of every row, over its whole text; a null text counts as empty."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in slices(batch):
                yield pa.record_batch({"doc_id": part.column("doc_id"), "score": model.scores(data, offsets)})

    return docs.select(docs.doc_id.cast("long").alias("doc_id"), "text").mapInArrow(scored, "doc_id long, score double")
