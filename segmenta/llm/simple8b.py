"""Token ids in Simple-8b words: files of blocks that decode without loops over ids.

Each 64-bit word has a 4-bit selector and 60 bits of payload that hold as many
ids as the widest of them allows: 60 ids of one bit, and so on to one of 60.
An id of 15 bits or more would leave room for three ids only; it is stored as the
escape value, and its true value goes to a list beside the words. Ids are coded in blocks
of a fixed number, each starting a new word, and the place of every block's
first word is kept, so a reader can start anywhere and decode all blocks together.

The files are Parquet tables of such chunks, written by Spark in document order.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmenta.llm.text import slices
from segmenta.llm.tokens import encoder, tokenizer_path

BLOCK_IDS = 1024
# Ids per word for each selector; a selector's width is 60 // count bits.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS
ESCAPE = (1 << 15) - 1
# The most crowded selector that holds each code.
_SELECTOR = np.searchsorted(WIDTHS, np.maximum([int(x).bit_length() for x in range(ESCAPE + 1)], 1)).astype(np.uint8)

FILE_SCHEMA = ("first_doc long, doc_ids array<long>, doc_tokens array<long>, n_ids long, "
               "words binary, block_words binary, escapes binary")


def encode(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words, first word of each block, escaped ids in order) for an array of ids below 2^32."""
    n = len(ids)
    codes = np.minimum(ids, ESCAPE).astype(np.uint64)
    escapes = ids[codes == ESCAPE].astype("<u4")
    blocks = -(-n // BLOCK_IDS)
    ends = np.minimum((np.arange(blocks) + 1) * BLOCK_IDS, n)
    # widest[i]: the selector that the widest of the next `span` ids from place i of a block needs.
    needs = np.zeros((blocks, BLOCK_IDS + COUNTS[0]), np.uint8)
    flat = np.zeros(blocks * BLOCK_IDS, np.uint8)
    flat[:n] = _SELECTOR[codes]
    needs[:, :BLOCK_IDS] = flat.reshape(blocks, BLOCK_IDS)
    choice = np.full((blocks, BLOCK_IDS), len(COUNTS) - 1, np.uint8)
    widest, span = needs, 1
    for s in range(len(COUNTS) - 1, -1, -1):
        while 2 * span <= COUNTS[s]:
            widest = np.maximum(widest[:, :-span], widest[:, span:])
            span *= 2
        rest = COUNTS[s] - span
        most = np.maximum(widest[:, :BLOCK_IDS], widest[:, rest:rest + BLOCK_IDS])
        np.minimum(choice, s, out=choice, where=most <= s)
    choice = choice.reshape(-1)
    # Every block advances by one word a step, all blocks at once.
    at, active = np.arange(blocks) * BLOCK_IDS, np.arange(blocks)
    firsts, owners = [], []
    while len(active):
        firsts.append(at[active])
        owners.append(active)
        at[active] += COUNTS[choice[at[active]]]
        active = active[at[active] < ends[active]]
    if not firsts:
        return np.zeros(0, "<u8"), np.zeros(0, "<u4"), escapes
    first, owner = np.concatenate(firsts), np.concatenate(owners)
    order = np.argsort(first)
    first, owner = first[order], owner[order]
    selector = choice[first]
    words = selector.astype(np.uint64) << np.uint64(60)
    for k in range(COUNTS[0]):
        rows = np.flatnonzero((COUNTS[selector] > k) & (first + k < ends[owner]))
        if not len(rows):
            break
        words[rows] |= codes[first[rows] + k] << (WIDTHS[selector[rows]] * k).astype(np.uint64)
    return words.astype("<u8"), np.searchsorted(owner, np.arange(blocks)).astype("<u4"), escapes


def decode(words: np.ndarray, block_words: np.ndarray, escapes: np.ndarray, n: int) -> np.ndarray:
    """The `n` ids that `encode` was given."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    block = np.searchsorted(block_words, np.arange(len(words)), side="right") - 1
    before = np.cumsum(COUNTS[selector]) - COUNTS[selector]
    first = block * BLOCK_IDS + before - before[block_words][block] if len(words) else before
    end = np.minimum((block + 1) * BLOCK_IDS, n)
    out = np.zeros(n, np.uint32)
    for s in np.unique(selector):
        rows = np.flatnonzero(selector == s)
        mask = np.uint64((1 << int(WIDTHS[s])) - 1)
        for k in range(COUNTS[s]):
            inside = rows[first[rows] + k < end[rows]]
            out[first[inside] + k] = (words[inside] >> np.uint64(WIDTHS[s] * k)) & mask
    out[out == ESCAPE] = escapes
    return out


def write_tokens(docs: DataFrame, path: str, tokenizer: str | None = None) -> None:
    """Tokenize every whole text, append the end id, and write the coded ids to `path` in doc_id order.

    Rows of a chunk and chunks of a file ascend by doc_id, and so do the files.
    A null text counts as empty; rows with equal ids stay, each with its own tokens.
    """
    tokenizer_file = tokenizer_path(tokenizer)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = encoder(tokenizer_file).encode
        for batch in batches:
            for part, data, offsets in slices(batch):
                ids, firsts = ids_of(data, offsets)
                words, block_words, escapes = encode(ids)
                doc_ids = part.column("doc_id").to_pylist()
                yield pa.record_batch({
                    "first_doc": pa.array(doc_ids[:1], pa.int64()),
                    "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                    "doc_tokens": pa.array([np.diff(firsts)], pa.list_(pa.int64())),
                    "n_ids": pa.array([len(ids)], pa.int64()),
                    "words": pa.array([words.tobytes()], pa.binary()),
                    "block_words": pa.array([block_words.tobytes()], pa.binary()),
                    "escapes": pa.array([escapes.tobytes()], pa.binary())})

    (docs.select(docs.doc_id.cast("long").alias("doc_id"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(coded, FILE_SCHEMA).write.parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the files at `path`.

    `start` is the number of ids of all documents before it. Only one count per
    file is summed up in a single task; the ids are decoded in parallel.
    """
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    file, row = F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")
    chunks = files.select(file, row, "first_doc", "n_ids")
    # Ids before each file, then before each chunk of the file.
    totals = chunks.groupBy("file").agg(F.min(F.struct("first_doc", "file")).alias("place"), F.sum("n_ids").alias("n"))
    before = totals.select("file", (F.sum("n").over(Window.orderBy("place")) - F.col("n")).alias("before"))
    within = F.sum("n_ids").over(Window.partitionBy("file").orderBy("row")) - F.col("n_ids")
    starts = (chunks.withColumn("within", within).join(before, "file")
              .select("file", "row", (F.col("before") + F.col("within")).alias("chunk_start")))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                get = lambda name, kind: np.frombuffer(batch.column(name)[row].as_py(), kind)
                sizes = np.array(batch.column("doc_tokens")[row].as_py(), np.int64)
                ids = decode(get("words", "<u8"), get("block_words", "<u4"), get("escapes", "<u4"), int(sizes.sum()))
                raw, ends = memoryview(ids.astype("<u4").tobytes()), np.cumsum(sizes)
                yield pa.record_batch({
                    "doc_id": pa.array(batch.column("doc_ids")[row].as_py(), pa.int64()),
                    "start": ends - sizes + batch.column("chunk_start")[row].as_py(), "n_tokens": sizes,
                    "ids_crc32": pa.array([zlib.crc32(raw[a * 4:b * 4]) for a, b in
                                           zip((ends - sizes).tolist(), ends.tolist())], pa.int64())})

    return (files.select("*", file, row).join(starts, ["file", "row"])
            .select("chunk_start", "doc_ids", "doc_tokens", "words", "block_words", "escapes")
            .mapInArrow(decoded, "doc_id long, start long, n_tokens long, ids_crc32 long"))
