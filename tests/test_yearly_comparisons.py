"""Headcount comparisons, id repair and cohort survival against plain recomputation."""

import datetime as dt

import pandas as pd
import pytest

from helpers import data_dir
from segmenta import queries as q
from segmenta.operators.headcount import headcount_change
from segmenta.operators.scope import plans_from_definitions
from segmenta.plans.dashboards import cohort_survival


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_headcount_ids_are_repaired(spark, folder):
    rais = pd.read_parquet(f"{data_dir(folder)}/rais.parquet")
    known = set(pd.read_parquet(f"{data_dir(folder)}/estabelecimentos.parquet").cnpj.dropna())
    branches = {}
    for cnpj in known:
        branches.setdefault(cnpj[:12], []).append(cnpj)
    expected = {}
    for cnpj in rais.cnpj.dropna().unique():
        near = branches.get(cnpj[:12], [])
        expected[cnpj] = (("exato", cnpj) if cnpj in known else
                          ("corrigido", near[0]) if len(cnpj) == 14 and len(near) == 1 else ("sem_registro", None))
    rows = [r for r in q.headcount_id_repair(spark, data_dir(folder)).collect() if r.cnpj is not None]
    assert {r.cnpj: (r.achado, r.cnpj_registro) for r in rows} == expected and len(rows) == len(expected)


def test_headcount_change_counts_unknown_years_apart(spark):
    scope = spark.createDataFrame([("p", c, "1") for c in "abcd"], "nome_plano string, cnpj string, cnae_fiscal string")
    year = lambda rows: spark.createDataFrame(rows, "cnpj string, qtd_vinculos_ativos long")
    got = headcount_change(scope, year([("a", 3), ("a", 5), ("b", 2)]), year([("a", 4), ("c", 7)])).collect()
    assert [tuple(r) for r in got] == [("p", "1", 2, 2, 7, 11, 1, -1)]


def test_cohort_survival_counts_by_year_end(spark):
    rows = [("1", "SP", "ATIVA", "20200105", None), ("2", "SP", "BAIXADA", "20200301", "20211231"),
            ("3", "SP", "BAIXADA", "20200301", "00000000"), ("2", "SP", "BAIXADA", "20200301", "20211231")]
    estab = spark.createDataFrame(rows, "cnpj string, uf string, situacao string, data_inicio_ativ string, data_situacao string")
    got = sorted(tuple(r) for r in cohort_survival(estab, dt.date(2023, 5, 1)).collect())
    assert got == [("SP", 2020, 2020, 2, 2, 1.0), ("SP", 2020, 2021, 2, 1, 0.5), ("SP", 2020, 2022, 2, 1, 0.5)]


def test_a_single_activity_may_be_plain_text(spark):
    got = plans_from_definitions(spark, [{"nome_plano": "0415", "cidades": ["A", "A"], "cnaes": "0111", "uf": "SP"}])
    assert [tuple(r) for r in got.collect()] == [("0415", ["A", "A"], ["0111"], "SP")]
