"""Ranked search against scoring every document. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from segmenta.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def term_list(text):
    return TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def scored_all(docs, items, most=20):
    lists = [(i, Counter(t), len(t)) for i, t in ((i, term_list(text)) for i, text in docs)]
    n_docs, n_terms = sum(n > 0 for *_, n in lists), sum(n for *_, n in lists)
    df = Counter(t for _, c, _ in lists for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, counts, n in lists:
            m = 100 - 25 + 25 * n * n_docs // max(n_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (1_000_000_000 * counts[t] // (1000 * counts[t] + 12 * m)) for t in term_list(text) if t in counts)
            if score > 0:
                scores.append((-score, i))
        out += [(item, k, i, -s) for k, (s, i) in enumerate(sorted(scores)[:most], 1)]
    return sorted(out)


def texts(n=400):
    r = random.Random(3)
    words = ["".join(r.choices("abcdeÉéß7", k=r.randint(1, 4))) for _ in range(300)]
    draw = lambda k: " ".join(words[min(int(r.expovariate(0.02)), 299)] for _ in range(k))
    docs = [draw(r.choice([1, 5, 30, 200])) for _ in range(n)] + [None, "", " .,- ", "x" * 70000, draw(30000)]
    docs += [docs[3]] * 60 + [docs[5].upper() + "!"]
    items = [draw(12) for _ in range(12)] + [docs[3], "", None, "nowhere-to-be-found", docs[5] + " " + docs[5]]
    return list(enumerate(docs)), list(enumerate(items))


@pytest.mark.parametrize("postings,query_bytes", [(lexical.BLOCK_POSTINGS, lexical.QUERY_BYTES), (500, 300)])
def test_search_equals_scoring_all_documents(spark, monkeypatch, postings, query_bytes):
    monkeypatch.setattr(lexical, "BLOCK_POSTINGS", postings)
    monkeypatch.setattr(lexical, "QUERY_BYTES", query_bytes)
    docs, items = texts()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50 if postings == 500 else 10000)
    found = lexical.best_documents(
        spark.createDataFrame([(*d, "x", 1) for d in docs] + [(None, "a b", "x", 1)], "doc_id long, text string, terms string, n int"),
        spark.createDataFrame([*items, (None, "a")], "item_id int, text string")).collect()
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    expected = scored_all(docs, items)
    assert len(expected) > 200 and sorted(map(tuple, found)) == expected


def test_search_in_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical.best_documents(docs, items).collect() == []
    assert lexical.best_documents(docs, items.limit(0)).collect() == []


def test_tree_finds_the_best_columns():
    r = np.random.RandomState(1)
    grid = r.randint(0, 1000, (37, 3000)) * (r.rand(37, 3000) < 0.1)
    rows, columns = np.nonzero(grid)
    tree = lexical.ImpactTree(rows, columns, grid[rows, columns])
    wanted, weights = np.array([0, 5, 20, 36]), np.array([3, 1, 7, 2])
    scores = weights @ grid[wanted]
    least = np.sort(scores)[-10]
    found, values = tree.search(wanted, weights, 10)
    assert set(found) == set(np.flatnonzero(scores >= least)) and (scores[found] == values).all()
