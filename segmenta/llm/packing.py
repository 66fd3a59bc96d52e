"""Best-two-fit packing of documents into training sequences.

Pieces are packed by length alone, and there are only as many lengths as a
sequence has tokens. So the number of pieces of each length, a table of bounded
size whatever the corpus, is all that planning needs. The plan is a list of
fillings, each used many times: fill a sequence greedily with the longest
lengths that fit, then replace its shortest piece by two unpacked pieces if they fill the
widened gap more tightly.

Most sequences can be filled to the last token with pieces that lie together, so each task
packs what it has just tokenized, and these token ids are never shuffled. The pieces
left over are packed together: each finds its place from its rank among the
pieces of its length, without any task seeing all pieces of one length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmenta.llm.text import slices
from segmenta.llm.tokens import encoder, tokenizer_path
from segmenta.session import materialize

SEQUENCE_TOKENS = 2048
PACKED_TOGETHER = 1 << 20   # tokens that a task packs at once
PIECE = "doc_id long, piece int, start long, length long, ids array<int>"


def token_pieces(batches: Iterator[pa.RecordBatch], tokenizer: str, size: int) -> Iterator[pa.RecordBatch]:
    """(doc_id, piece, start, length, ids): every document's ids and its end id, cut only beyond `size`.

    A longer document is cut into pieces of `size` tokens; what is over comes first.
    A null text counts as empty and has its end id alone.
    """
    encode = encoder(tokenizer).encode
    for batch in batches:
        for part, data, offsets in slices(batch, size=1 << 20):
            ids, firsts = encode(data, offsets)
            counts = np.diff(firsts)
            pieces = -(-counts // size)
            owner = np.repeat(np.arange(len(counts)), pieces)
            piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            ends = counts[owner] - (pieces[owner] - 1 - piece) * size
            starts = np.maximum(ends - size, 0)
            # The pieces of a slice follow each other without gaps.
            bounds = np.append(firsts[owner] + starts, firsts[-1]).astype(np.int32)
            yield pa.record_batch({"doc_id": part.column("doc_id").take(pa.array(owner)),
                                   "piece": pa.array(piece, pa.int32()), "start": starts, "length": ends - starts,
                                   "ids": pa.ListArray.from_arrays(bounds, ids.astype(np.int32))})


def plan_fillings(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[tuple[int, ...], int]]:
    """[(lengths of one sequence in order, number of such sequences)] that use up `counts` pieces per length."""
    left = np.zeros(size + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan = []
    while left.any():
        free = left.copy()  # what this sequence has not taken

        def longest(room: int) -> int:
            fitting = np.flatnonzero(free[:room + 1])
            return int(fitting[-1]) if len(fitting) else 0

        filling, gap = [], size
        while gap and (length := longest(gap)):
            take = min(gap // length, int(free[length]))
            filling += [length] * take
            free[length] -= take
            gap -= take * length
        if gap and len(filling) > 1:
            shortest = filling[-1]
            room = gap + shortest
            available = np.flatnonzero(free[:room + 1])
            upto = np.zeros(room + 1, np.int64)
            upto[available] = available
            upto = np.maximum.accumulate(upto)
            second = upto[room - available] if len(available) else available
            second = np.where((second == available) & (free[available] < 2),
                              upto[np.maximum(available - 1, 0)], second)
            both = np.where(second > 0, available + second, 0)
            if len(both) and both.max() > shortest:
                best = int(both.argmax())
                filling[-1:] = sorted((int(available[best]), int(second[best])), reverse=True)
        uses = Counter(filling)
        times = min(int(left[length]) // n for length, n in uses.items())
        for length, n in uses.items():
            left[length] -= n * times
        plan.append((tuple(filling), times))
    return plan


def _fill_whole(held: list[pa.RecordBatch], size: int, first: int) -> tuple[pa.Table, int]:
    """The pieces with sequence_id (from `first` on) and offset, in that order, and the next free sequence.

    Only sequences without a gap are made; the pieces left over come last, without a sequence.
    """
    table = pa.Table.from_batches(held)
    lengths = table.column("length").to_numpy()
    order = np.argsort(lengths, kind="stable")
    next_of = np.searchsorted(lengths[order], np.arange(size + 1))
    chosen, sequences, offsets = [], [], []
    counts = np.bincount(lengths)
    for filling, times in plan_fillings({k: int(counts[k]) for k in np.flatnonzero(counts)}, size):
        if sum(filling) == size:
            at = 0
            for length in filling:
                chosen.append(order[next_of[length]:next_of[length] + times])
                next_of[length] += times
                sequences.append(np.arange(first, first + times))
                offsets.append(np.full(times, at))
                at += length
            first += times
    none = np.zeros(0, np.int64)
    chosen, sequences, offsets = (np.concatenate([*x, none]) for x in (chosen, sequences, offsets))
    place = np.lexsort((offsets, sequences))
    left = np.setdiff1d(np.arange(len(lengths)), chosen)
    fill = lambda x: pa.array(np.append(x[place], np.zeros(len(left), np.int64)),
                              mask=np.arange(len(lengths)) >= len(place))
    return (table.take(pa.array(np.append(chosen[place], left)))
            .append_column("sequence_id", fill(sequences)).append_column("offset", fill(offsets))), first


def _packed_where_they_lie(docs: DataFrame, tokenizer: str, size: int) -> DataFrame:
    """The pieces of all documents with sequence_id and offset, both null for those that fill no whole sequence of their task."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, tokens, sequence = [], 0, TaskContext.get().partitionId() + 1 << 40   # smaller numbers are for the rest
        for pieces in token_pieces(batches, tokenizer, size):
            held.append(pieces)
            tokens += len(pieces.column("ids").values)
            if tokens >= PACKED_TOGETHER:
                table, sequence = _fill_whole(held, size, sequence)
                held, tokens = [], 0
                yield from table.to_batches(max_chunksize=500)
        if held:
            yield from _fill_whole(held, size, sequence)[0].to_batches(max_chunksize=500)

    return (docs.select(docs.doc_id.cast("long").alias("doc_id"), "text")
            .mapInArrow(fill, f"{PIECE}, sequence_id long, offset long"))


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """`pieces` with sequence_id and offset: no sequence over `size` tokens, each filled from 0 without gaps.

    `pieces` has the columns of `token_pieces`; rows equal in doc_id and piece are packed
    each on its own. It is read more than once, so it should be a written table.
    """
    spark = pieces.sparkSession
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `size` rows
    slots, sequence = [], 0
    for filling, times in plan_fillings(counts, size):
        at = 0
        for length, n in Counter(filling).items():
            slots.append((length, n, times, sequence, at))
            at += n * length
        sequence += times
    # Ranks run on from one filling to the next that uses the same length.
    used: Counter = Counter()
    rows = []
    for length, n, times, first, at in slots:
        rows.append((length, used[length], used[length] + n * times, n, first, at))
        used[length] += n * times
    plan = spark.createDataFrame(rows, "length long, rank_from long, rank_to long, per_sequence long, "
                                       "first_sequence long, first_offset long")

    # The rank within a length: pieces before its bucket, then its place in the bucket.
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    spread = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    sizes = spread.groupBy("length", "bucket").agg(F.count(F.lit(1)).alias("n"))
    before = sizes.select("length", "bucket", (F.sum("n").over(
        Window.partitionBy("length").orderBy("bucket")) - F.col("n")).alias("before"))
    place = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("doc_id", "piece"))
    ranked = (spread.withColumn("place", place).join(before, ["length", "bucket"])
              .withColumn("rank", F.col("before") + F.col("place") - 1))
    inside = F.col("rank") - F.col("rank_from")
    return (ranked.join(F.broadcast(plan), "length")
            .where((F.col("rank") >= F.col("rank_from")) & (F.col("rank") < F.col("rank_to")))
            .select(*[ranked[c] for c in pieces.columns],
                    (F.col("first_sequence") + F.floor(inside / F.col("per_sequence"))).alias("sequence_id"),
                    (F.col("first_offset") + inside % F.col("per_sequence") * F.col("length")).alias("offset")))


def packed_documents(docs: DataFrame, tokenizer: str | None = None, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize, cut and pack all documents; one row per piece with its ids, its sequence and place there.

    The pieces of a sequence follow each other in order, so their `ids` in a row are the sequence.
    Null texts count as empty and have their end id alone; rows with equal ids are packed each on its own.
    """
    pieces = materialize(_packed_where_they_lie(docs, tokenizer_path(tokenizer), size), "pieces")
    rest = pieces.where("sequence_id is null").drop("sequence_id", "offset")
    return pieces.where("sequence_id is not null").unionByName(
        pack(rest, size).repartition("sequence_id").sortWithinPartitions("sequence_id", "offset"))
