"""Searches over vectors against brute force. All vectors are made up for the tests."""

import numpy as np
import pytest

from segmenta.llm import negatives, vector_groups

VECTORS = "vec_id long, embedding array<float>, label int, score string, planes string"


def vector_rows(seed=1, n=700, dims=12, labels=4):
    """Clustered vectors with copies, ties, nulls, odd components and columns whose names clash with results."""
    r = np.random.RandomState(seed)
    centres = r.normal(size=(6, dims))
    rows = []
    for i in range(n):
        v = (centres[i % 6] + r.normal(size=dims) * 0.4 * (i % 3)).round(2)
        rows.append([i, (v / np.linalg.norm(v)).tolist(), int(r.randint(labels)), "x", None])
    for i in (7, 50):
        rows[i][1] = None
    rows[100][1] = [None, *rows[100][1][1:]]
    rows[101][1] = [float("nan"), *rows[101][1][1:]]
    rows[102][1] = [float("inf"), *rows[102][1][1:]]
    rows[103][2] = rows[200][2] = None
    rows[104][1] = [0.0] * dims
    rows[105][1] = rows[105][1][:5]
    rows[106][1] = []
    rows[107][1] = [9.0] * dims
    return [tuple(r) for r in rows]


def brute_force_negatives(rows):
    dims = max(len(v or ()) for _, v, *_ in rows)
    used = {i: (y, np.array([int(np.floor(256 * float(np.float32(x)))) for x in v] + [0] * (dims - len(v))))
            for i, v, y, *_ in rows if v is not None and y is not None and all(x is not None and np.isfinite(x) for x in v)}
    out = set()
    for a, (label, x) in used.items():
        if a % 50:
            continue
        ranked = sorted((-int(x @ z), i, y) for i, (y, z) in used.items() if i != a)
        for positive, i, _ in [r for r in ranked if r[2] == label][:5]:
            fits = [(s, j) for s, j, y in ranked if y != label and 50 * -positive <= 100 * -s <= 95 * -positive]
            out |= {(a, i, k, j, -positive, -s) for k, (s, j) in enumerate(fits[:3], 1)}
    return out


@pytest.mark.parametrize("batch", [10000, 64])
def test_hard_negatives_equal_brute_force(spark, batch):
    rows = vector_rows()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        found = negatives.hard_negatives(spark.createDataFrame([*rows, rows[150]], VECTORS)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    expected = brute_force_negatives(rows)
    assert len(expected) > 50
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_hard_negatives_of_no_rows(spark):
    assert negatives.hard_negatives(spark.createDataFrame([], VECTORS)).collect() == []


def test_looked_up_scores_are_inner_products():
    r = np.random.RandomState(3)
    for size in (100, 1 << 40):
        anchors, rows = r.randint(-size, size, (5, 16)), r.randint(-300, 300, (1200, 16))
        packed = negatives.bit_planes(rows, 10)
        assert (negatives.from_bit_planes(packed) == rows).all()
        assert (negatives.looked_up_scores(negatives.subset_sums(anchors), packed) == anchors @ rows.T).all()


def brute_force_groups(rows, least=0.93):
    """{vec_id: (links, smallest id reachable)} from all pairs."""
    dims = max(len(v or ()) for _, v, *_ in rows)
    used = [(i, y, np.array([*v, *[0] * (dims - len(v))], np.float32).astype(float)) for i, v, y, *_ in rows
            if v and y is not None and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    links = {i: {j for j, z, b in used if j != i and z == y and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= least}
             for i, y, a in used}
    out = {}
    for i, *_ in rows:
        reached, new = {i}, [i]
        while new:
            new = [k for j in new for k in links.get(j, ()) if k not in reached and not reached.add(k)]
        out[i] = len(links.get(i, ())), min(reached)
    return out


@pytest.mark.parametrize("part_rows", [vector_groups.PART_ROWS, 20])
def test_vector_groups_equal_brute_force(spark, monkeypatch, part_rows):
    monkeypatch.setattr(vector_groups, "PART_ROWS", part_rows)
    rows = vector_rows(seed=4, n=900, dims=6)
    found = vector_groups.vector_groups(spark.createDataFrame([*rows, rows[5]], VECTORS)).collect()
    expected = brute_force_groups(rows)
    assert len({c for _, c in expected.values()}) > 20 and len(found) == len(rows)
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == expected
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_vector_groups_of_no_rows(spark):
    assert vector_groups.vector_groups(spark.createDataFrame([], VECTORS)).collect() == []


def test_near_vectors_share_a_cell_whatever_the_centres():
    r = np.random.RandomState(2)
    a = r.normal(size=(4000, 16))
    b = a / np.linalg.norm(a, axis=1, keepdims=True) + 0.09 * r.normal(size=a.shape)
    a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (a, b))
    near = (a * b).sum(1) >= 0.93
    centres = vector_groups.fit_centres(a[:2000])
    (home_a, sees_a), (home_b, sees_b) = (vector_groups.visited_cells(x, centres, 0.93) for x in (a, b))
    row = np.arange(len(a))
    assert near.sum() > 1000 and (home_a != home_b)[near].any()
    assert (sees_a[row, home_b] | sees_b[row, home_a])[near].all()
