"""Groups of nearly equal vectors, by spherical k-means cells and blocks of cosine products.

Every vector belongs to the cell of its nearest centre, and is compared with the other
vectors of that cell. Two near vectors can still lie on both sides of a border. The chord
between them crosses it, so one of them is no further from the border than half the
longest chord: each vector therefore also visits the cells whose borders are that
near, and no link is lost, whatever the centres are. Equal vectors are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmenta.operators.graph import connected_components
from segmenta.session import materialize

CELLS = 64                # at most 64, as the cells that a vector visits are the bits of a long
SAMPLE_ROWS = 20_000      # vectors that the centres are fitted to
PART_ROWS = 1 << 15       # a cell with more is split into parts, which are compared in pairs
BLOCK_ROWS = 1024


def unit_vectors(column: pa.ChunkedArray | pa.Array, dims: int) -> np.ndarray:
    """Rows of length 1 in double precision; shorter vectors are filled up with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), dims))
    row = np.repeat(np.arange(len(column)), sizes)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = column.flatten().to_numpy()
    # Scaled first, so that very small or large components don't vanish or overflow in the squares.
    out /= np.abs(out).max(1, keepdims=True, initial=0)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def fit_centres(vectors: np.ndarray, cells: int = CELLS, rounds: int = 12, seed: int = 5) -> np.ndarray:
    """Spherical k-means: unit centres that each are the direction of the mean of their nearest vectors."""
    cells = max(min(cells, len(vectors) // 32), 1)
    if not len(vectors):
        return np.zeros((1, vectors.shape[1]))
    centres = vectors[np.random.RandomState(seed).permutation(len(vectors))[:cells]]
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(1)
        sums = np.stack([np.bincount(nearest, vectors[:, d], cells) for d in range(vectors.shape[1])], 1)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 0, sums / np.where(size > 0, size, 1), centres)
    return centres


def visited_cells(vectors: np.ndarray, centres: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """(cell of each vector, whether it visits each cell): its own cell and those whose border is near."""
    nearness = vectors @ centres.T
    home = nearness.argmax(1)
    apart = np.linalg.norm(centres[:, None] - centres, axis=2)
    reach = np.sqrt(2 - 2 * least) / 2 + 1e-9
    return home, nearness.max(1, keepdims=True) - nearness <= reach * apart[home] + 1e-12


def merge(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of each pair (a, b); `roots` holds the smallest member of everyone's group."""
    while True:
        differ = roots[a] != roots[b]
        if not differ.any():
            return roots
        a, b = a[differ], b[differ]
        np.minimum.at(roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b]))
        while (roots[roots] != roots).any():
            roots = roots[roots]


def _compared(dims: int, least: float):
    def compare(group: pa.Table) -> pa.Table:
        """(vec_id, links, other): rows linked with, counting copies, and an edge to the smallest id of the group."""
        group = group.sort_by([("side", "ascending"), ("vec_id", "ascending")])
        read = lambda name: group.column(name).to_numpy()
        ids, copies, home, visits, cell = read("vec_id"), read("copies"), read("home"), read("visits"), int(read("cell")[0])
        units = unit_vectors(group.column("embedding"), dims)
        alone = read("low")[0] == read("high")[0]
        split = int(np.searchsorted(read("side"), 1))
        own = home == cell
        links, roots = np.zeros(len(ids)), np.arange(len(ids))
        for first in range(0, split, BLOCK_ROWS):
            last = min(first + BLOCK_ROWS, split)
            # Within one part each pair is met once; between two parts only pairs across them count.
            for start in range(first if alone else split, len(ids), BLOCK_ROWS):
                a, b = np.nonzero(units[first:last] @ units[start:start + BLOCK_ROWS].T >= least)
                a, b = a + first, b + start
                # One of a pair is at home here. If the other's cell sees both too, the lower cell counts them.
                guest = np.where(own[a], b, a)
                host = np.where(own[a], a, b)
                elsewhere = (home[guest] < cell) & ((visits[host] >> home[guest]) & 1 == 1)
                keep = (a < b) & (own[a] | own[b]) & ~elsewhere
                a, b = a[keep], b[keep]
                links += np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
                roots = merge(roots, a, b)
        some = np.flatnonzero(links)
        return pa.table({"vec_id": ids[some], "links": links[some].astype(np.int64), "other": ids[roots[some]]})

    return compare


def vector_groups(vectors: DataFrame, least: float = 0.93, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every vector, linked with those of its label with a cosine of `least` or more.

    `vectors` has vec_id, label and embedding. n_links counts the other vectors linked directly,
    component_id is the smallest id reachable over links, and the vector with that id is kept.

    Rows without an id are left out; of several rows with one id, the least by label and vector
    counts. Vectors without a label, null or zero vectors and those with null or non-finite
    components link with nothing. Missing components of shorter vectors are zero.
    """
    one = (vectors.where(F.col("vec_id").isNotNull()).groupBy(F.col("vec_id").cast("long").alias("vec_id"))
           .agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.label", "row.embedding"))
    whole = (F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
             & F.exists("embedding", lambda x: x != 0))
    rows = materialize(one.withColumn("valid", F.coalesce(whole & F.col("label").isNotNull(), F.lit(False))), "vectors")
    distinct = materialize(rows.where("valid").groupBy("label", "embedding")
                           .agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")), "distinct_vectors")

    dims = distinct.agg(F.max(F.size("embedding"))).first()[0] or 1
    sample = distinct.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("embedding").toArrow()
    centres = fit_centres(unit_vectors(sample.column("embedding"), dims))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            home, visits = visited_cells(unit_vectors(batch.column("embedding"), dims), centres, least)
            row, cell = np.nonzero(visits)
            bits = (visits.astype(np.uint64) << np.arange(len(centres), dtype=np.uint64)).sum(1, dtype=np.uint64)
            names = ["label", "vec_id", "copies", "embedding"]
            yield pa.record_batch([*batch.select(names).take(pa.array(row)).columns, pa.array(cell),
                                   pa.array(home[row]), pa.array(bits[row].view(np.int64))],
                                  [*names, "cell", "home", "visits"])

    kinds = {f.name: f.dataType.simpleString() for f in distinct.schema}
    placed = materialize(distinct.mapInArrow(assign, f"label {kinds['label']}, vec_id long, copies long, embedding "
                                                     f"{kinds['embedding']}, cell long, home long, visits long"), "cells")
    parts = placed.groupBy("label", "cell").agg(F.ceil(F.count(F.lit(1)) / PART_ROWS).alias("parts"))
    part = F.pmod(F.xxhash64("vec_id"), F.col("parts"))
    pairs = (placed.join(parts, ["label", "cell"]).withColumn("part", part)
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .withColumn("low", F.least("part", "with")).withColumn("high", F.greatest("part", "with"))
             .withColumn("side", (F.col("part") > F.col("low")).cast("int")).drop("parts", "part", "with"))
    found = materialize(pairs.groupBy("label", "cell", "low", "high")
                        .applyInArrow(_compared(dims, least), "vec_id long, links long, other long"), "vector_links")

    edges = found.where(F.col("vec_id") != F.col("other")).select(F.col("vec_id").alias("src"), F.col("other").alias("dst"))
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    labels = connected_components(both).select(F.col("vertex").alias("vec_id"), F.col("label").alias("component_id"))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = (distinct.join(links, "vec_id", "left").join(labels, "vec_id", "left")
              .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component_id", "vec_id").alias("component_id")))
    linked = rows.where("valid").join(groups, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where("not valid").select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                           F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
