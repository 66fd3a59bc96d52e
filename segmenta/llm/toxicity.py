"""Toxic documents found by a factorization machine over hashed terms.

A document is the set of its terms. Besides one weight per term, the model
learns a short factor vector per term; the dot product of two terms' factors is
the weight of seeing both, such as an insult together with a group's name.
It is trained on a bounded sample of labelled documents and scores all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from segmenta.llm.text import lower_ascii, slices, span_hashes, word_spans
from segmenta.llm.training import labelled_sample

BUCKETS = 1 << 20
TRAINING_ROWS = 20_000
# Inflected and compound forms of a word share its first bytes.
STEM_BYTES = (4, 5, 6)

# Terms are runs of ASCII letters and digits and of any character outside ASCII.
_GAP = np.ones(256, bool)
_GAP[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


def document_terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, term bucket) of every word and, for longer words, of their stems."""
    data = lower_ascii(data)
    starts, ends, word_rows = word_spans(data, offsets, _GAP)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(word_rows))
    hashes, owners = [span_hashes(data, starts, ends)], [rows]
    for n in STEM_BYTES:
        longer = ends - starts > n
        hashes.append(span_hashes(data, starts[longer], starts[longer] + n) + np.uint64(n))
        owners.append(rows[longer])
    return np.concatenate(owners), (np.concatenate(hashes) % np.uint64(BUCKETS)).astype(np.int64)


@dataclass
class FactorizationMachine:
    """bias + sum of term weights + sum over term pairs of the dot products of their factors."""

    bias: float
    place: np.ndarray    # bucket -> row in weights and factors, or -1
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of each row being toxic; a text without known terms gets the bias alone."""
        rows, terms = document_terms(data, offsets)
        n, known = len(offsets) - 1, self.place[terms]
        rows, known = rows[known >= 0], known[known >= 0]
        pairs = np.unique(rows * len(self.weights) + known)
        rows, known = np.divmod(pairs, max(len(self.weights), 1))
        logit = self.bias + np.bincount(rows, self.weights[known], n)
        for factor in self.factors.T:
            value = factor[known]
            logit += 0.5 * (np.bincount(rows, value, n) ** 2 - np.bincount(rows, value * value, n))
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def fit(term_sets: list[np.ndarray], labels: np.ndarray, dims: int = 4, epochs: int = 12, rate: float = 0.1,
        penalty: float = 2e-4, sparsity: float = 1e-3, least_documents: int = 5, batch: int = 128, seed: int = 7) -> FactorizationMachine:
    """Train by AdaGrad steps on the logistic loss, both labels weighing the same in all.

    `sparsity` pulls the weights of terms that tell nothing to zero, so that
    the many neutral terms of a long text don't add up. Terms in fewer than `least_documents` rows are ignored.

    Without rows, or with one label only, the model returns that label's share everywhere.
    """
    place = np.full(BUCKETS, -1, np.int32)
    share = (float(labels.sum()) + 0.5) / (len(labels) + 1) if len(labels) else 0.01
    bias = float(np.log(share / (1 - share)))
    if len(np.unique(labels)) < 2:
        return FactorizationMachine(bias, place, np.zeros(0), np.zeros((0, dims)))
    weight = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    bias = 0.0
    used = np.flatnonzero(np.bincount(np.concatenate(term_sets), minlength=BUCKETS) >= least_documents)
    place[used] = np.arange(len(used))
    sets = [place[t][place[t] >= 0] for t in term_sets]
    random = np.random.RandomState(seed)
    weights, factors = np.zeros(len(used)), random.normal(0, 0.01, (len(used), dims))
    past_w, past_f, past_b = np.full(len(used), 1e-2), np.full((len(used), dims), 1e-2), 1e-2
    for _ in range(epochs):
        order = random.permutation(len(sets))
        for first in range(0, len(order), batch):
            chosen = order[first:first + batch]
            sizes = np.array([len(sets[i]) for i in chosen])
            terms = np.concatenate([sets[i] for i in chosen])
            rows = np.repeat(np.arange(len(chosen)), sizes)
            values = factors[terms]
            sums = np.stack([np.bincount(rows, v, len(chosen)) for v in values.T], 1)
            squares = np.bincount(rows, (values ** 2).sum(1), len(chosen))
            logit = bias + np.bincount(rows, weights[terms], len(chosen)) + 0.5 * ((sums ** 2).sum(1) - squares)
            error = weight[chosen] * (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels[chosen])
            step, inverse = np.unique(terms, return_inverse=True)
            slope_w = np.bincount(inverse, error[rows]) / len(chosen) + penalty * weights[step]
            slope_f = np.stack([np.bincount(inverse, error[rows] * (sums[rows, k] - values[:, k]))
                                for k in range(dims)], 1) / len(chosen) + penalty * factors[step]
            past_w[step] += slope_w ** 2
            past_f[step] += slope_f ** 2
            past_b += error.mean() ** 2
            weights[step] -= rate * slope_w / np.sqrt(past_w[step])
            shrink = rate * sparsity / np.sqrt(past_w[step])
            weights[step] = np.sign(weights[step]) * np.maximum(np.abs(weights[step]) - shrink, 0)
            factors[step] -= rate * slope_f / np.sqrt(past_f[step]) * 0.1
            bias -= rate * error.mean() / np.sqrt(past_b)
    return FactorizationMachine(float(bias), place, weights, factors)


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic",
          max_rows: int = TRAINING_ROWS) -> FactorizationMachine:
    """Fit on at most `max_rows` labelled documents; only their term sets reach the driver."""

    def term_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in slices(batch):
                rows, terms = document_terms(data, offsets)
                pairs = np.unique(rows * BUCKETS + terms)
                cuts = np.searchsorted(pairs, np.arange(part.num_rows + 1) * BUCKETS)
                buckets = (pairs % BUCKETS).astype("<i4")
                yield pa.record_batch({
                    "terms": pa.array([buckets[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()),
                    "label": part.column("label")})

    sample = labelled_sample(docs, labels, label, max_rows).mapInArrow(term_sets, "terms binary, label int")
    rows = sorted((bytes(r.terms), r.label) for r in sample.toLocalIterator())
    return fit([np.frombuffer(t, "<i4") for t, _ in rows], np.array([y for _, y in rows], float))


def score(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """(doc_id, score) of every row, over its whole text; a null text counts as empty."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in slices(batch):
                yield pa.record_batch({"doc_id": part.column("doc_id"), "score": model.scores(data, offsets)})

    return docs.select(docs.doc_id.cast("long").alias("doc_id"), "text").mapInArrow(scored, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: FactorizationMachine, limit: float = 0.5) -> DataFrame:
    """The rows that score below `limit`, with all their columns as they were."""

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in slices(batch):
                yield part.filter(pa.array(model.scores(data, offsets) < limit))

    return docs.mapInArrow(kept, docs.schema)
