"""Benchmark passages in documents, with few edits, by q-gram counting and banded alignment.

By the q-gram lemma, a passage of m characters that occurs with at most k edits
shares at least m + 1 - q (k + 1) of its q-grams with the place, all on at most
k + 1 neighbouring diagonals (text position minus passage position). So shared
q-grams are counted in overlapping bands of diagonals; only bands that reach the
bound are aligned, and only inside the band.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmenta.llm.text import lower_ascii, slices, span_hashes, word_spans

Q = 10
EDIT_SHARE = 0.08
BLOCK_BYTES = 4 << 20   # benchmark text searched for in one pass over the documents
TABLE_BITS = 22

_PLAIN = np.full(256, 0x20, np.uint8)
_PLAIN[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = \
    [*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]


def normalized(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case bytes with every run of white space and ASCII punctuation as one space."""
    plain = _PLAIN[lower_ascii(data)]
    keep = np.ones(len(plain), bool)
    keep[1:] = (plain[1:] != 0x20) | (plain[:-1] != 0x20)
    kept = np.zeros(len(plain) + 1, np.int64)
    np.cumsum(keep, out=kept[1:])
    return plain[keep], kept[offsets]


def _grams(text: np.ndarray) -> np.ndarray:
    """A hash of the q bytes from each position on."""
    n = len(text) - Q + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    loads = np.ndarray((len(text) - 7,), "<u8", np.ascontiguousarray(text), strides=(1,))
    return loads[:n] * np.uint64(0x9E3779B97F4A7C15) + loads[Q - 8:n + Q - 8] * np.uint64(0xC2B2AE3D27D4EB4F)


class PassageIndex:
    """The q-grams of a block of passages."""

    def __init__(self, items: list[tuple[int, str]]):
        texts = [normalized(t := np.frombuffer(text.encode(), np.uint8), np.array([0, len(t)]))[0].tobytes().strip()
                 for _, text in items]
        used = [k for k, t in enumerate(texts) if len(t) >= 2 * Q]
        short = [k for k, t in enumerate(texts) if 0 < len(t) < 2 * Q]
        self.ids = np.array([items[k][0] for k in used + short], np.int64)
        # Short passages by their number of words: (hashes, place in ids).
        self.short: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for words in {texts[k].count(b" ") + 1 for k in short}:
            some = [j for j, k in enumerate(short) if texts[k].count(b" ") + 1 == words]
            joined = np.frombuffer(b"".join(texts[short[j]] for j in some), np.uint8)
            ends = np.cumsum([len(texts[short[j]]) for j in some])
            hashes = span_hashes(joined, np.append(0, ends[:-1]), ends)
            order = np.argsort(hashes, kind="stable")
            self.short[words] = hashes[order], len(used) + np.array(some)[order]
        self.texts = [np.frombuffer(texts[k], np.uint8) for k in used]
        self.sizes = np.array([len(t) for t in self.texts], np.int64)
        # At least one shared q-gram must be left to find a passage by.
        self.edits = np.minimum((self.sizes * EDIT_SHARE).astype(np.int64), (self.sizes - Q) // Q)
        self.bounds = self.sizes + 1 - Q * (self.edits + 1)
        grams = [_grams(t) for t in self.texts]
        every = np.concatenate([*grams, np.zeros(0, np.uint64)])
        order = np.argsort(every, kind="stable")
        self.grams = every[order]
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.place = np.concatenate([*(np.arange(len(g)) for g in grams), np.zeros(0, np.int64)]).astype(np.int64)[order]
        self.table = np.zeros(1 << TABLE_BITS, bool)
        self.table[self.grams >> np.uint64(64 - TABLE_BITS)] = True

    def search(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int]]:
        """(row, item, edits) of every passage found in each text, with its fewest edits."""
        text, offsets = normalized(data, offsets)
        return self._search_short(text, offsets) + (self._search_long(text, offsets) if self.texts else [])

    def _search_short(self, text: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int]]:
        """Short passages where they stand word for word, between other words."""
        found = set()
        starts, ends, rows = word_spans(text, offsets) if self.short else (np.zeros(0, np.int64),) * 3
        row_of = np.repeat(np.arange(len(rows) - 1), np.diff(rows)) if self.short else rows
        for words, (hashes, items) in self.short.items():
            together = np.flatnonzero(row_of[words - 1:] == row_of[:len(row_of) - words + 1])
            spans = span_hashes(text, starts[together], ends[together + words - 1])
            first, last = np.searchsorted(hashes, spans), np.searchsorted(hashes, spans, side="right")
            for at in np.flatnonzero(last > first):
                found |= {(int(row_of[together[at]]), int(item), 0) for item in items[first[at]:last[at]]}
        return sorted(found)

    def _search_long(self, text: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int]]:
        grams = _grams(text)
        at = np.flatnonzero(self.table[grams >> np.uint64(64 - TABLE_BITS)])
        first = np.searchsorted(self.grams, grams[at])
        count = np.searchsorted(self.grams, grams[at], side="right") - first
        at, first, count = at[count > 0], first[count > 0], count[count > 0]
        if not len(at):
            return []
        posting = np.arange(count.sum()) + np.repeat(first - (np.cumsum(count) - count), count)
        at = np.repeat(at, count)
        item, row = self.item[posting], np.searchsorted(offsets, at, side="right") - 1
        # Diagonals over the whole slice, moved past zero; a band spans 2 (k + 1) of them and starts every k + 1.
        shift = int(self.sizes.max())
        step = self.edits[item] + 1
        band = (at - self.place[posting] + shift) // step
        scale = len(text) + 2 * shift + 2
        keys = (row * len(self.ids) + item) * scale
        keys = np.concatenate([keys + band, keys + band - 1])
        keys, shared = np.unique(keys[keys >= 0], return_counts=True)
        pair, band = np.divmod(keys, scale)
        row, item = np.divmod(pair, len(self.ids))
        likely = shared >= self.bounds[item]
        row, item, band = row[likely], item[likely], band[likely]
        least: dict[tuple[int, int], int] = {}
        for some in range(0, len(row), 512):
            r, i = row[some:some + 512], item[some:some + 512]
            edits = self._align(text, offsets, r, i, band[some:some + 512] * (self.edits[i] + 1) - shift)
            for a, b, e in zip(r.tolist(), i.tolist(), edits.tolist()):
                if e <= self.edits[b]:
                    least[a, b] = min(e, least.get((a, b), e))
        return [(a, b, e) for (a, b), e in least.items()]

    def _align(self, text: np.ndarray, offsets: np.ndarray, row: np.ndarray, item: np.ndarray,
               diagonal: np.ndarray) -> np.ndarray:
        """Fewest edits that turn each passage into a part of its row on the band's diagonals."""
        if not len(row):
            return row
        width = 2 * (int(self.edits[item].max()) + 1) + 1
        across = np.arange(width)
        longest = int(self.sizes[item].max())
        passages = np.zeros((len(item), longest), np.uint8)
        for k, i in enumerate(item):
            passages[k, :self.sizes[i]] = self.texts[i]
        begin, end = offsets[row][:, None], offsets[row + 1][:, None]
        places = diagonal[:, None] + across
        far = np.int64(1 << 30)
        cost = np.where((places >= begin) & (places <= end), 0, far)
        result = np.full(len(item), far)
        for j in range(longest):
            at = places + j   # text position that passage position j meets on each diagonal
            inside = (at >= begin) & (at < end)
            same = text[np.clip(at, 0, len(text) - 1)] == passages[:, j:j + 1]
            skipped = np.concatenate([cost[:, 1:] + 1, np.full((len(item), 1), far)], 1)
            cost = np.minimum(np.where(inside, cost + ~same, far), skipped)
            cost = np.minimum.accumulate(cost - across, 1) + across
            done = self.sizes[item] == j + 1
            result[done] = cost[done].min(1)
        return result


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's passages in blocks of bounded text; a null or repeated passage is left out."""
    block, held = [], 0
    for r in benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct().toLocalIterator():
        block.append((r.item_id, r.text))
        held += len(r.text)
        if held >= BLOCK_BYTES:
            yield block
            block, held = [], 0
    if block:
        yield block


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, edits): each benchmark passage found in each document, whatever its case and punctuation.

    Up to 8 % of a passage's characters may differ; passages under 20 characters must stand
    word for word. Null texts and passages without words are in no document, and clean
    documents have no row.
    """
    texts = docs.select(docs.doc_id.cast("long").alias("doc_id"), "text")
    schema = "doc_id long, item_id long, edits long"
    found = docs.sparkSession.createDataFrame([], schema)
    for block in _blocks(benchmark):
        index = PassageIndex(block)
        if not len(index.ids):
            continue

        def searched(batches: Iterator[pa.RecordBatch], index: PassageIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part, data, offsets in slices(batch, size=1 << 20):
                    hits = index.search(data, offsets)
                    if hits:
                        rows, items, edits = map(np.array, zip(*hits))
                        yield pa.record_batch({"doc_id": part.column("doc_id").take(pa.array(rows)),
                                               "item_id": index.ids[items], "edits": edits})

        found = found.unionByName(texts.mapInArrow(searched, schema))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows in which no benchmark passage is found, with all columns as they were."""
    for block in _blocks(benchmark):
        index = PassageIndex(block)
        if not len(index.ids):
            continue

        def clean(batches: Iterator[pa.RecordBatch], index: PassageIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part, data, offsets in slices(batch, size=1 << 20):
                    keep = np.ones(part.num_rows, bool)
                    keep[[row for row, *_ in index.search(data, offsets)]] = False
                    yield part.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
