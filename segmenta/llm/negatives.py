"""Hard negatives of anchor vectors, ranked by exact inner products that are looked up, not multiplied.

Vectors are scaled to integers, and every row is kept as packed bit planes: one
byte holds the same bit of eight dimensions. For an anchor, the sums of all subsets
of eight of its components are tabulated once (the method of the Four Russians). A
row's score is then one look-up per byte, shifted by the plane and added up, and
is exact for every row.

Anchors and rows are dealt to a grid of tasks, each with one part of both, so no task
holds all anchors or all rows, whatever the share of one label.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmenta.session import materialize

GROUP = 8                 # dimensions of one table
ANCHORS_PER_PART = 1 << 16
ROWS_PER_PART = 1 << 18
ANCHOR_BLOCK, ROW_BLOCK = 256, 512
NONE = np.iinfo(np.int64).min

_BITS_BELOW = np.arange(GROUP)


def bit_planes(numbers: np.ndarray, planes: int) -> np.ndarray:
    """(row, plane, group) bytes of signed integers (row, dimension); the last plane holds the signs."""
    rows, dims = numbers.shape
    padded = np.zeros((rows, -(-dims // GROUP) * GROUP), np.int64)
    padded[:, :dims] = numbers
    bits = (padded[:, None, :] >> np.arange(planes)[:, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little")


def from_bit_planes(packed: np.ndarray) -> np.ndarray:
    """The integers (row, dimension) behind `bit_planes`, with zeros up to a whole group."""
    weights = np.int64(1) << np.arange(packed.shape[1], dtype=np.int64)
    weights[-1:] = -weights[-1:]
    return np.einsum("rpd,p->rd", np.unpackbits(packed, axis=2, bitorder="little").astype(np.int64), weights)


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """(group, subset, anchor): the sum of each subset of the eight components that a group has."""
    narrow = np.abs(anchors).sum(1).max(initial=0) < 1 << 15
    parts = anchors.T.reshape(-1, GROUP, len(anchors)).astype(np.int16 if narrow else np.int64)
    sums = np.zeros((len(parts), 1 << GROUP, len(anchors)), parts.dtype)
    for bit in _BITS_BELOW:
        sums[:, 1 << bit:2 << bit] = sums[:, :1 << bit] + parts[:, bit, None]
    return sums


def looked_up_scores(sums: np.ndarray, packed: np.ndarray) -> np.ndarray:
    """(anchor, row) inner products of the anchors behind `sums` with rows given as bit planes."""
    rows, planes, groups = packed.shape
    out = np.zeros((sums.shape[2], rows), np.int64)
    for first in range(0, rows, ROW_BLOCK):
        places = packed[first:first + ROW_BLOCK].transpose(1, 2, 0).astype(np.intp)
        total = np.zeros((places.shape[2], sums.shape[2]), np.int64)
        found = np.empty(total.shape, sums.dtype)
        for plane in range(planes - 1, -1, -1):
            part = np.zeros(total.shape, sums.dtype)
            for group in range(groups):
                part += np.take(sums[group], places[plane, group], axis=0, out=found, mode="clip")
            total = -part.astype(np.int64) if plane == planes - 1 else (total << 1) + part
        out[:, first:first + ROW_BLOCK] = total.T
    return out


class _Best:
    """For each anchor and each of its score windows, the `most` best rows so far; earlier rows win ties."""

    def __init__(self, low: np.ndarray, high: np.ndarray, most: int):
        self.low, self.high, self.most = low, high, most
        self.scores = np.full((*low.shape, most), NONE)
        self.ids = np.zeros((*low.shape, most), np.int64)

    def add(self, anchors: slice, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in scores (anchor, row) of rows that come after all earlier ones; NONE bars a pair."""
        for window in range(self.low.shape[1]):
            last = self.scores[anchors, window, -1]
            least = np.where(last == NONE, self.low[anchors, window], last + 1)[:, None]
            fits = (scores >= least) & (scores <= self.high[anchors, window, None]) & (scores != NONE)
            some = np.flatnonzero(fits.any(1))
            if not len(some):
                continue
            left, at = np.where(fits[some], scores[some], NONE), some + anchors.start
            new_scores, new_ids = [self.scores[at, window]], [self.ids[at, window]]
            for _ in range(self.most):
                best = left.argmax(1)
                new_scores.append(left[np.arange(len(some)), best][:, None])
                new_ids.append(ids[best][:, None])
                left[np.arange(len(some)), best] = NONE
            new_scores, new_ids = np.concatenate(new_scores, 1), np.concatenate(new_ids, 1)
            order = np.argsort(~new_scores, axis=1, kind="stable")[:, :self.most]   # ~ reverses the order
            self.scores[at, window] = np.take_along_axis(new_scores, order, 1)
            self.ids[at, window] = np.take_along_axis(new_ids, order, 1)

    def rows(self) -> tuple[np.ndarray, ...]:
        """(anchor, window, id, score) of all rows kept."""
        anchor, window, place = np.nonzero(self.scores != NONE)
        return anchor, window, self.ids[anchor, window, place], self.scores[anchor, window, place]


def _packed(vectors: DataFrame, scale: int) -> DataFrame:
    """Written rows (vec_id, label, planes): one per id, without rows that lack a label or a finite vector."""
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(whole, F.lit(False)))
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                    F.transform("embedding", lambda x: F.floor(scale * x.cast("double"))).alias("numbers")))
    width = rows.agg(F.max(F.size("numbers")).alias("dims"), F.max(F.array_max("numbers")).alias("most"),
                     F.min(F.array_min("numbers")).alias("least")).first()
    dims = max(width.dims or 0, 1)
    planes = 1 + max(int(width.most or 0).bit_length(), int(~min(width.least or 0, -1)).bit_length())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = batch.column("numbers")
            sizes = np.diff(numbers.offsets.to_numpy())
            wide = np.zeros((batch.num_rows, dims), np.int64)
            row = np.repeat(np.arange(batch.num_rows), sizes)
            wide[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = numbers.flatten().to_numpy()
            packed = bit_planes(wide, planes)
            yield pa.record_batch({"vec_id": batch.column("vec_id"), "label": batch.column("label"),
                                   "planes": pa.array([p.tobytes() for p in packed], pa.binary())})

    one = rows.mapInArrow(pack, "vec_id long, label long, planes binary").groupBy("vec_id").agg(
        F.min(F.struct("label", "planes")).alias("row"))
    return materialize(one.select("vec_id", "row.label", "row.planes",
                                  F.lit(planes).alias("n_planes")), "bit_planes")


def _best_rows(anchors: DataFrame, rows: DataFrame, same_label: bool, most: int) -> DataFrame:
    """(anchor_id, window, vec_id, score): the best `most` rows of each anchor's windows, first in every part of the rows.

    `anchors` have arrays `low` and `high`, the bounds of their windows. Rows of the
    anchor's own label count if `same_label`, else only the others.
    """
    spark = rows.sparkSession
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    down = -(-anchors.count() // ANCHORS_PER_PART) or 1
    across = max(-(-rows.count() // ROWS_PER_PART), -(-least // down))
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    columns = ["vec_id", "label", "planes", "n_planes"]
    dealt = (anchors.select(*columns, "low", "high", F.lit(0).alias("role"), part(down).alias("own"),
                            F.explode(F.sequence(F.lit(0), F.lit(across - 1))).alias("other"))
             .withColumn("cell", F.col("own") * across + F.col("other"))
             .unionByName(rows.select(*columns, F.lit(1).alias("role"), part(across).alias("own"),
                                      F.explode(F.sequence(F.lit(0), F.lit(down - 1))).alias("other"))
                          .withColumn("cell", F.col("other") * across + F.col("own")), allowMissingColumns=True)
             .drop("own", "other"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        best = None
        for batch in batches:
            first = int(np.searchsorted(batch.column("role").to_numpy(), 1))
            if first:
                held.append(batch.slice(0, first))
            batch = batch.slice(first)
            if not batch.num_rows or not held:
                continue
            if best is None:
                table = pa.Table.from_batches(held).combine_chunks()
                read = lambda name: table.column(name).to_numpy()
                anchor_ids, labels = read("vec_id"), read("label")
                numbers = from_bit_planes(_planes(table))
                bounds = [np.array(table.column(c).to_pylist(), np.int64).reshape(len(labels), -1) for c in ("low", "high")]
                best = _Best(*bounds, most)
            packed, ids, own = _planes(batch), batch.column("vec_id").to_numpy(), batch.column("label").to_numpy()
            # For rows of the same label both sides are sorted by it, so each label is a run.
            cuts = [0, *np.flatnonzero(np.diff(own)) + 1, len(own)] if same_label else [0, len(own)]
            for a, b in zip(cuts[:-1], cuts[1:]):
                start, stop = 0, len(labels)
                if same_label:
                    start, stop = (int(np.searchsorted(labels, own[a], side)) for side in ("left", "right"))
                for at in range(start, stop, ANCHOR_BLOCK):
                    some = slice(at, min(at + ANCHOR_BLOCK, stop))
                    scores = looked_up_scores(subset_sums(numbers[some]), packed[a:b])
                    if same_label:
                        _, left, right = np.intersect1d(anchor_ids[some], ids[a:b], return_indices=True)
                        scores[left, right] = NONE
                    else:
                        scores[labels[some, None] == own] = NONE
                    best.add(some, scores, ids[a:b])
        if best is not None:
            anchor, window, found, score = best.rows()
            yield pa.record_batch({"anchor_id": anchor_ids[anchor], "window": window, "vec_id": found, "score": score})

    order = ["role", "label", "vec_id"] if same_label else ["role", "vec_id"]
    found = (dealt.repartitionById(down * across, F.col("cell").cast("int")).drop("cell").sortWithinPartitions(*order)
             .mapInArrow(search, "anchor_id long, window long, vec_id long, score long"))
    place = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("place", place).where(F.col("place") <= most)


def _planes(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    """(row, plane, group) bytes of the rows' bit planes."""
    raw = np.frombuffer(b"".join(rows.column("planes").to_pylist()), np.uint8)
    return raw.reshape(rows.num_rows, rows.column("n_planes")[0].as_py(), -1)


def hard_negatives(vectors: DataFrame, anchor_every: int = 50, positives: int = 5, negatives: int = 3,
                   lower: int = 50, upper: int = 95, scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) of every anchor and positive.

    `vectors` has vec_id, label (whole numbers) and embedding. Anchors are the rows whose vec_id is divisible by
    `anchor_every`. Their positives are the `positives` best rows of the same label; each
    positive's negatives are the `negatives` best rows of other labels that score `lower` to
    `upper` percent of the positive. Scores are inner products of the components times
    `scale`, rounded down, in 64-bit arithmetic; the smaller vec_id wins a tie.

    Rows without an id, a label or a vector, or with a null or non-finite component, take no
    part. Of several rows with one id, the least by label and vector counts. Missing
    components of shorter vectors are zero. Anchors without a positive or a negative have no row.
    """
    rows = _packed(vectors, scale)
    anchors = rows.where(F.col("vec_id") % anchor_every == 0)
    low, high = np.iinfo(np.int64).min + 1, np.iinfo(np.int64).max
    alike = materialize(_best_rows(anchors.select("*", F.array(F.lit(low)).alias("low"), F.array(F.lit(high)).alias("high")),
                                   rows, True, positives), "positives")
    # Windows in the order of the positives; unused ones admit no score.
    listed = alike.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("place", "score"))).alias("found"))
    whole = lambda hundreds: ((hundreds - F.pmod(hundreds, F.lit(100))) / 100).cast("long")   # rounded down
    bound = lambda value, none: F.transform(F.sequence(F.lit(0), F.lit(positives - 1)), lambda i: F.coalesce(
        value(F.get("found", i)["score"]), F.lit(none)))
    windows = listed.select(F.col("anchor_id").alias("vec_id"),
                            bound(lambda s: -whole(-s * lower), high).alias("low"),
                            bound(lambda s: whole(s * upper), low).alias("high"))
    unlike = _best_rows(anchors.join(windows, "vec_id"), rows, False, negatives)
    pairs = alike.select("anchor_id", (F.col("place") - 1).cast("long").alias("window"), F.col("vec_id").alias("positive_id"),
                         F.col("score").alias("positive_score"))
    return (unlike.join(pairs, ["anchor_id", "window"])
            .select("anchor_id", "positive_id", F.col("place").alias("rank"), F.col("vec_id").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))
