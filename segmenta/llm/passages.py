"""Passages that repeat across documents, found with compact windows.

Near copies of a passage differ in so few words that a long run of words is the same in
both. Such runs are told by their roots: the smallest hash of a dozen words in
a stretch of text is the root of the Cartesian tree over the stretch, and
neighbouring stretches mostly share their root. A compact window is a run of
stretches with one root, its signature. Stretches are as short as the run that
near copies surely share, so near copies have a common signature, and exact ones
too. Only one row per window is shuffled, each document meets the first one with
its signature, and the two are compared. Where the first one lacks the passage, the
surroundings of the root are held against those in all other documents with the signature.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmenta.llm.text import SHINGLE_WORDS, distinct_sorted, lower_ascii, mix, shingles, slices, span_hashes, word_spans
from segmenta.session import materialize

LEAST_WORDS = 50
# Stretches of equal length have a Jaccard similarity of 0.75 when 6 of 7 shingles are shared.
SHARED = 6 / 7
PART_MEMBERS = 200
BROADCAST_ROWS = 200_000


def _sequences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    data = lower_ascii(data)
    starts, ends, rows = word_spans(data, offsets)
    return shingles(span_hashes(data, starts, ends), rows)


def common_run(width: int) -> int:
    """Shingles in a row that a stretch of `width` surely shares with a near copy.

    A word changed, added or removed, or a cut between parts, takes at least SHINGLE_WORDS - 1
    shingles away, which leaves room for few of them. The shared shingles lie between those.
    """
    shared = math.ceil(SHARED * width)
    return -(-shared // ((width - shared) // (SHINGLE_WORDS - 1) + 1))


def root_length(width: int) -> int:
    """Shingles that are hashed together to one root: longer ones are rarer, shorter ones make fewer windows."""
    return max(2 * common_run(width) // 5, 1)


def compact_windows(tokens: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, signature, first token of the root) of every compact window; rows of less than `width` tokens have none."""
    run, length = common_run(width), root_length(width)
    n, reach = len(tokens) - run + 1, run - length + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashes = np.zeros(len(tokens) - length + 1, np.uint64)
    for k in range(length):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + tokens[k:k + len(hashes)]
    hashes = mix(hashes)
    roots, done = hashes, 1
    while done < reach:
        step = min(done, reach - done)
        roots = np.minimum(roots[:-step], roots[step:])
        done += step
    sizes = np.diff(bounds)
    row = np.repeat(np.arange(len(sizes)), sizes)
    new = np.ones(n, bool)
    new[1:] = (roots[1:] != roots[:-1]) | (row[1:n] != row[:n - 1])
    chosen = np.flatnonzero((row[:n] == row[run - 1:]) & new & (sizes[row[:n]] >= width))
    places = chosen + hashes[chosen[:, None] + np.arange(reach)].argmin(axis=1)
    return row[chosen], roots[chosen], places


def shared_stretches(tokens: np.ndarray, other: np.ndarray, width: int) -> list[tuple[int, int]]:
    """[(first, end)] runs of tokens in stretches of `width` of which enough stand in `other` (sorted)."""
    if len(tokens) < width or not len(other):
        return []
    at = np.searchsorted(other, tokens)
    shared = np.concatenate([[0], np.cumsum(other[np.minimum(at, len(other) - 1)] == tokens)])
    full = np.flatnonzero(shared[width:] - shared[:-width] >= SHARED * width)
    if not len(full):
        return []
    breaks = np.flatnonzero(np.diff(full) > width)
    return list(zip(full[np.append(0, breaks + 1)].tolist(), (full[np.append(breaks, len(full) - 1)] + width).tolist()))


def _compared(docs: DataFrame, pairs: DataFrame, width: int) -> DataFrame:
    """(doc_id, other_id, first_word, end_word, signature) of the distinct `pairs` (leader, doc_id).

    A row is a passage, or a signature that both have though doc_id's passage there isn't in the leader.
    """
    # A leader with many members is compared in several parts, and visits each.
    parts = pairs.groupBy("leader").agg(F.ceil(F.count(F.lit(1)) / PART_MEMBERS).cast("long").alias("parts"))
    placed = (pairs.join(parts, "leader")
              .select("leader", F.pmod(F.xxhash64("doc_id"), F.col("parts")).alias("part"), F.lit(1).alias("role"), "doc_id")
              .unionByName(parts.select("leader", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"),
                                        F.lit(0).alias("role"), F.col("leader").alias("doc_id"))))
    placed = materialize(placed, "compared")
    few = placed.count() <= BROADCAST_ROWS
    length = root_length(width)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leader, tokens, known, signed = None, None, None, None
        for batch in batches:
            for part, data, offsets in slices(batch):
                found, bounds = _sequences(data, offsets)
                rows, signatures, places = compact_windows(found, bounds, width)
                windows = np.searchsorted(rows, np.arange(len(bounds)))
                out = []
                for k, (doc, role) in enumerate(zip(part.column("doc_id").to_pylist(), part.column("role").to_pylist())):
                    a, b = bounds[k], bounds[k + 1]
                    own, at = signatures[windows[k]:windows[k + 1]], places[windows[k]:windows[k + 1]] - a
                    if role == 0:
                        leader, tokens = doc, found[a:b]
                        known, signed = distinct_sorted(tokens), distinct_sorted(own)
                        continue
                    passages = shared_stretches(found[a:b], known, width)
                    out += [(doc, leader, x, y + SHINGLE_WORDS - 1, None) for x, y in passages]
                    out += [(leader, doc, x, y + SHINGLE_WORDS - 1, None)
                            for x, y in shared_stretches(tokens, distinct_sorted(found[a:b]), width)]
                    lacking = np.isin(own, signed)
                    for x, y in passages:
                        lacking &= (at < x) | (at + length > y)
                    out += [(doc, leader, None, None, s) for s in distinct_sorted(own[lacking]).view(np.int64).tolist()]
                if out:
                    yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*out)],
                                          ["doc_id", "other_id", "first_word", "end_word", "signature"])

    return (docs.join(F.broadcast(placed) if few else placed, "doc_id")
            .repartition("leader", "part").sortWithinPartitions("leader", "part", "role")
            .select("doc_id", "role", "text")
            .mapInArrow(compare, "doc_id long, other_id long, first_word long, end_word long, signature long"))


def first_matches(ids: list[int], surroundings: list[np.ndarray], lacking: list[bool], width: int) -> list[tuple[int, int]]:
    """[(k, other)] for each lacking k the first place in another document that holds a near copy of a stretch of k's."""
    known = [distinct_sorted(s) for s in surroundings]
    owners = np.repeat(np.arange(len(known)), [len(s) for s in known])
    tokens = np.concatenate(known)
    order = np.argsort(tokens, kind="stable")
    tokens, owners = tokens[order], owners[order]
    out = []
    for k in np.flatnonzero(lacking).tolist():
        # A stretch may repeat its own tokens, so that many fewer distinct ones may be shared.
        least = SHARED * width - (len(surroundings[k]) - len(known[k]))
        firsts, ends = np.searchsorted(tokens, known[k]), np.searchsorted(tokens, known[k], side="right")
        shared = np.bincount(np.concatenate([owners[a:b] for a, b in zip(firsts.tolist(), ends.tolist())]))
        other = next((o for o in np.flatnonzero(shared >= max(least, 1)).tolist()
                      if ids[o] != ids[k] and shared_stretches(surroundings[k], known[o], width)), None)
        if other is not None:
            out.append((k, other))
    return out


def _regrouped(docs: DataFrame, shared: DataFrame, lacking: DataFrame, width: int) -> DataFrame:
    """(leader, doc_id): for each `lacking` (signature, doc_id) the first other document with the passage there."""
    wanted = (shared.join(lacking.select("signature").distinct(), "signature")
              .join(lacking.withColumn("lacking", F.lit(True)), ["signature", "doc_id"], "left")
              .groupBy("doc_id").agg(F.collect_list(F.struct("signature", F.coalesce("lacking", F.lit(False)).alias("lacking")))
                                     .alias("wanted")))
    wanted = materialize(wanted.select("doc_id", F.col("wanted.signature").alias("signatures"),
                                       F.col("wanted.lacking").alias("lacking")), "regrouped")
    length = root_length(width)

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in slices(batch):
                found, bounds = _sequences(data, offsets)
                rows, signatures, places = compact_windows(found, bounds, width)
                asked = [dict(zip(s, x)) for s, x in zip(part.column("signatures").to_pylist(), part.column("lacking").to_pylist())]
                ids, out = part.column("doc_id").to_pylist(), []
                for row, signature, place in zip(rows.tolist(), signatures.view(np.int64).tolist(), places.tolist()):
                    if signature in asked[row]:
                        a, b = max(place + length - width, bounds[row]), min(place + width, bounds[row + 1])
                        out.append((signature, ids[row], asked[row][signature], found[a:b].tobytes()))
                if out:
                    yield pa.record_batch([pa.array(c, k) for c, k in zip(
                        zip(*out), (pa.int64(), pa.int64(), pa.bool_(), pa.binary()))],
                        ["signature", "doc_id", "lacking", "tokens"])

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for _, group in itertools.groupby(rows, lambda row: row[0]):
            _, ids, lacks, tokens = zip(*group)
            pairs = first_matches(ids, [np.frombuffer(t, np.uint64) for t in tokens], lacks, width)
            if pairs:
                yield pa.record_batch({"leader": pa.array([min(ids[k], ids[o]) for k, o in pairs], pa.int64()),
                                       "doc_id": pa.array([max(ids[k], ids[o]) for k, o in pairs], pa.int64())})

    return (docs.join(wanted, "doc_id").select("doc_id", "text", "signatures", "lacking")
            .mapInArrow(surroundings, "signature long, doc_id long, lacking boolean, tokens binary")
            .repartition("signature").sortWithinPartitions("signature", "doc_id")
            .mapInArrow(matched, "leader long, doc_id long").distinct())


def repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """(doc_id, other_id, first_word, end_word): passages of `least_words` or more that another document has too.

    Every document of a repeated passage is reported against the smallest id
    that shares a signature, and that one against them; where that one lacks the
    passage, against the smallest id that has it. Null and shorter texts
    and rows without an id have no passages.
    """
    width = least_words - SHINGLE_WORDS + 1
    docs = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in slices(batch):
                rows, signatures, _ = compact_windows(*_sequences(data, offsets), width)
                pairs = np.unique(np.stack([rows.astype(np.uint64), signatures]), axis=1) if len(rows) else None
                if pairs is not None:
                    yield pa.record_batch({"signature": pairs[1].view(np.int64),
                                           "doc_id": part.column("doc_id").take(pa.array(pairs[0].astype(np.int64)))})

    signed = docs.mapInArrow(windows, "signature long, doc_id long")
    first = (signed.groupBy("signature").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last"))
             .where(F.col("leader") != F.col("last")).select("signature", "leader"))
    shared = materialize(signed.join(first, "signature"), "members")
    pairs = shared.where(F.col("doc_id") != F.col("leader")).select("leader", "doc_id").distinct()
    found = materialize(_compared(docs, pairs, width), "passages")
    # A signature counts as lacking only where its own first document was compared.
    lacking = materialize(found.where(F.col("signature").isNotNull())
                          .join(shared.withColumnRenamed("leader", "other_id"), ["signature", "doc_id", "other_id"])
                          .select("signature", "doc_id").distinct(), "lacking")
    more = materialize(_regrouped(docs, shared, lacking, width).join(pairs, ["leader", "doc_id"], "left_anti"), "pairs")
    return (found.unionByName(_compared(docs, more, width)).where(F.col("signature").isNull()).drop("signature"))
