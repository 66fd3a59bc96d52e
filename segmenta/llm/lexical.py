"""Ranked lexical search: the best documents for each query text, through K2-treaps of term impacts.

What a term adds to a document's score, its impact, is a cell of a grid of terms and
documents. The grid of a block of documents is kept as a quadtree without empty
cells: a node has four bits for its quarters, its children are found by counting the bits
before them, and each node knows the largest impact below it. A query follows the
paths of its terms together, halving the documents each step, and the largest impacts bound
what any document of a range can reach. The most promising ranges are opened
first, and those that can't reach the best documents found so far never are.

Blocks are searched in parallel, and each gives its best documents for every query, so
the result is that of scoring all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmenta.llm.text import lower_ascii, slices, span_hashes, utf8, word_spans
from segmenta.session import materialize

QUERY_BYTES = 8 << 20      # query text searched for in one pass over the documents
BLOCK_POSTINGS = 1 << 21   # grid cells of one tree
OPENED = 512               # ranges opened in one step

# Terms are runs of ASCII letters and digits and of all characters outside ASCII.
_GAP = np.ones(256, bool)
_GAP[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
_BITS_SET = np.array([bin(x).count("1") for x in range(16)])


def terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(term hashes in text order, first term of each row and the total)."""
    data = lower_ascii(data)
    starts, ends, rows = word_spans(data, offsets, _GAP)
    return span_hashes(data, starts, ends), rows


def _spread(x: np.ndarray) -> np.ndarray:
    """Every bit of 32-bit numbers moved to twice its place."""
    x = x.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | (x << np.uint64(shift))) & np.uint64(mask)
    return x


class ImpactTree:
    """The K2-treap of a grid: `impacts` above 0 at distinct places (row, column)."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray):
        self.height = int(max(rows.max(initial=0), columns.max(initial=0))).bit_length()
        codes = (_spread(rows) << np.uint64(1)) | _spread(columns)
        order = np.argsort(codes)
        codes, most = codes[order], impacts[order]
        levels = [(np.zeros(len(codes), np.uint8), most)]
        for _ in range(self.height):
            parents = codes >> np.uint64(2)
            begins = np.flatnonzero(np.concatenate([[True], parents[1:] != parents[:-1]]))[:len(codes)]
            quarters = np.left_shift(1, (codes & np.uint64(3)).astype(np.uint8), dtype=np.uint8)
            levels.append((np.bitwise_or.reduceat(quarters, begins), np.maximum.reduceat(most, begins)))
            codes, most = parents[begins], levels[-1][1]
        levels.reverse()
        # A last node without anything stands for every empty quarter.
        self.quarters = np.concatenate([*(q for q, _ in levels), np.zeros(1, np.uint8)])
        self.most = np.concatenate([*(m for _, m in levels), np.zeros(1, np.int64)])
        children = _BITS_SET[self.quarters]
        self.first_child = 1 + np.cumsum(children) - children
        self.empty = len(self.quarters) - 1

    def search(self, rows: np.ndarray, weights: np.ndarray, most: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """(columns, scores) of at least the `most` best columns, ties included, of those that score `least` or more.

        A column's score is the sum of its impacts in `rows` times their `weights`.
        """
        inside = rows < 1 << self.height
        rows, weights = rows[inside], weights[inside]
        cells, ranges, depths = np.zeros((1, len(rows)), np.int64), np.zeros(1, np.int64), np.zeros(1, np.int64)
        bounds = self.most[cells] @ weights
        columns, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        while True:
            done = depths == self.height
            if done.any():
                columns, scores = np.append(columns, ranges[done]), np.append(scores, bounds[done])
                if len(scores) > most:
                    least = max(least, int(np.partition(scores, -most)[-most]))
                    columns, scores = columns[scores >= least], scores[scores >= least]
            open_ = ~done & (bounds >= least)
            cells, ranges, depths, bounds = cells[open_], ranges[open_], depths[open_], bounds[open_]
            if not len(bounds):
                return columns[scores >= least], scores[scores >= least]
            order = np.argpartition(-bounds, OPENED) if len(bounds) > OPENED else np.arange(len(bounds))
            best, rest = order[:OPENED], order[OPENED:]
            parents, quarters = cells[best], self.quarters[cells[best]]
            half = 2 * (rows >> (self.height - 1 - depths[best])[:, None] & 1)
            parts = [(cells[rest], ranges[rest], depths[rest], bounds[rest])]
            for right in (0, 1):
                quarter = half + right
                before = quarters & ((1 << quarter) - 1)
                child = np.where(quarters >> quarter & 1, self.first_child[parents] + _BITS_SET[before], self.empty)
                parts.append((child, 2 * ranges[best] + right, depths[best] + 1, self.most[child] @ weights))
            cells, ranges, depths, bounds = (np.concatenate(p) for p in zip(*parts))


def _postings(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Written rows (doc_id, n, terms, counts): the number of all terms, and which of the vocabulary occur how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        likely = np.zeros(1 << 20, bool)
        likely[vocabulary >> np.uint64(44)] = True
        for batch in batches:
            for part, data, offsets in slices(batch):
                found, rows = terms(data, offsets)
                owner = np.repeat(np.arange(part.num_rows), np.diff(rows))
                some = np.flatnonzero(likely[found >> np.uint64(44)])
                place = np.minimum(np.searchsorted(vocabulary, found[some]), max(len(vocabulary) - 1, 0))
                known = vocabulary[place] == found[some]
                keys, counts = np.unique(owner[some[known]] * len(vocabulary) + place[known], return_counts=True)
                cuts = np.searchsorted(keys, np.arange(part.num_rows + 1) * len(vocabulary)).astype(np.int32)
                lists = lambda x: pa.ListArray.from_arrays(cuts, x.astype(np.int32))
                yield pa.record_batch({"doc_id": part.column("doc_id"), "n": np.diff(rows),
                                       "terms": lists(keys % max(len(vocabulary), 1)), "counts": lists(counts)})

    return materialize(docs.mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<int>"), "postings")


def _documents_with(postings: DataFrame, size: int) -> np.ndarray:
    """How many documents hold each of the `size` terms; every task counts its own first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=size)
        some = np.flatnonzero(total)
        yield pa.record_batch({"term": some, "n": total[some]})

    out = np.zeros(size, np.int64)
    found = (postings.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
             .toArrow())   # at most `size` rows
    out[found.column("term").to_numpy()] = found.column("n").to_numpy()
    return out


def _search_block(docs: DataFrame, queries: pa.Table, most: int) -> DataFrame:
    """(item_id, doc_id, score): candidates for the best `most` documents of some queries, all of them included."""
    found, rows = terms(*utf8(queries.column("text")))
    vocabulary = np.unique(found)
    postings = _postings(docs, vocabulary)
    corpus = postings.agg(F.count(F.when(F.col("n") > 0, 1)).alias("n"), F.sum("n").alias("terms")).first()
    n_docs, n_terms = corpus.n, corpus.terms or 1
    holding = _documents_with(postings, len(vocabulary))
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
    # Frequent terms stand side by side, where their impacts are alike.
    order = np.argsort(-holding, kind="stable")
    row_of = np.empty(len(order), np.int64)
    row_of[order] = np.arange(len(order))
    wanted = []
    for item, a, b in zip(queries.column("item_id").to_pylist(), rows[:-1], rows[1:]):
        term, times = np.unique(np.searchsorted(vocabulary, found[a:b]), return_counts=True)
        some = (weight[term] > 0) & (holding[term] > 0)
        if some.any():
            wanted.append((item, row_of[term[some]], (weight[term] * times)[some]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(wanted)   # (documents, scores) of each query

        def search_tree(held: list[pa.RecordBatch]) -> None:
            table = pa.Table.from_batches(held).combine_chunks().sort_by("doc_id")
            ids, n = table.column("doc_id").to_numpy(), table.column("n").to_numpy()
            flat = lambda name: table.column(name).combine_chunks().flatten().to_numpy().astype(np.int64)
            term, times = flat("terms"), flat("counts")
            column = np.repeat(np.arange(len(ids)), table.column("terms").combine_chunks().value_lengths().to_numpy())
            length = 100 - 25 + 25 * n * n_docs // n_terms
            tree = ImpactTree(row_of[term], column, 1_000_000_000 * times // (1000 * times + 12 * length[column]))
            for k, (_, query_rows, weights) in enumerate(wanted):
                docs_before, scores_before = best[k]
                least = int(scores_before.min()) if len(scores_before) == most else 1
                columns, scores = tree.search(query_rows, weights, most, least)
                docs_now, scores = np.append(docs_before, ids[columns]), np.append(scores_before, scores)
                first = np.lexsort((docs_now, -scores))[:most]
                best[k] = docs_now[first], scores[first]

        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch.column("terms").flatten())
            if size >= BLOCK_POSTINGS:
                search_tree(held)
                held, size = [], 0
        if held:
            search_tree(held)
        for (item, *_), (found_docs, scores) in zip(wanted, best):
            yield pa.record_batch({"item_id": np.full(len(scores), item), "doc_id": found_docs, "score": scores})

    return postings.where(F.size("terms") > 0).mapInArrow(search, "item_id long, doc_id long, score long")


def best_documents(docs: DataFrame, queries: DataFrame, most: int = 20) -> DataFrame:
    """(item_id, rank, doc_id, score): the `most` highest-scoring documents of each query text, if above 0.

    Terms are runs of letters and digits, whatever the case of A-Z. With N documents that
    have terms and L terms in all, a term found in df of them weighs w = floor(1000 ln((2 N + 2) / (2 df + 1))).
    A document of n terms scores the sum of w (10^9 tf div (1000 tf + 12 m)) over the query's
    terms, repeats included, where m = 75 + 25 n N div L. Equal scores rank by doc_id.

    Null texts have no terms. Rows without an id are left out of the result; documents with equal ids
    rank each on their own, and of queries with equal ids the least text counts.
    """
    texts = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = (queries.where(F.col("item_id").isNotNull() & F.col("text").isNotNull())
             .groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.min("text").alias("text")))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // QUERY_BYTES)
    found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for block in range(blocks):
        some = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()
        if some.num_rows:
            found = found.unionByName(_search_block(texts, some, most))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")
