"""Test helpers: run reference SQL in DuckDB and compare results as multisets."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import duckdb

TABLES = ["estabelecimentos", "empresas", "simples", "socios", "municipios", "cnaes",
          "naturezas_juridicas", "qualificacoes", "motivos", "rais", "rais_2022", "snapshot", "planos", "paises"]


def data_dir(name: str) -> str:
    """Folder of one test-data set (sf0.001, sf0.01, sf0.1, odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and v != v:
        return None
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()[:10]
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same_rows(spark_df, sql: str, folder: str) -> int:
    """Assert the Spark result equals the DuckDB result: columns in order and row multiset."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duck_rows(sql, folder)
    assert s_cols == d_cols, f"columns differ:\n{s_cols}\n{d_cols}"
    d_rows = [tuple(_norm(v) for v in r) for r in d_rows]
    sc, dc = Counter(s_rows), Counter(d_rows)
    if sc != dc:
        extra = list((sc - dc).elements())[:3]
        missing = list((dc - sc).elements())[:3]
        raise AssertionError(f"{len(s_rows)} spark rows vs {len(d_rows)} reference rows\n"
                             f"only in spark: {extra}\nonly in reference: {missing}")
    return len(s_rows)
