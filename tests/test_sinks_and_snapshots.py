"""Partitioned sinks, the snapshot store, staging and file scans: round trips and reruns."""

import os
import tempfile
from dataclasses import fields

import pandas as pd
import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from segmenta import queries as q
from segmenta.plans import snapshots as snap
from segmenta.plans.sinks import read_report, replace_plan_partitions
from segmenta.sources.headcount import read_headcount
from segmenta.sources.jdbc import root_range_predicates
from segmenta.sources.registry import MissingColumnError, load_registry, read_table
from segmenta.sources.staging import stage_registry


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def fresh_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_rerun_replaces_plans_and_empties_a_plan_without_rows(spark):
    # Made-up report rows for three plans; leading zeros and accents must survive.
    schema = "nome_plano string, cnpj string, municipio string, uf_plano string"
    path = fresh_dir() + "/bi"
    first = spark.createDataFrame([("0415", "001", "São João", "ba"), ("0415", "002", "Lençóis", "ba"),
                                   ("unico", "003", "X", "mg"), ("outro", "004", "Y", "sp")], schema)
    covered = spark.createDataFrame([("0415", "ba"), ("unico", "mg"), ("outro", "sp")],
                                    "nome_plano string, uf_plano string")
    replace_plan_partitions(first, path, ["uf_plano", "nome_plano"], covered)
    second = spark.createDataFrame([("0415", "009", "Xique-Xique", "ba")], schema)
    counts = replace_plan_partitions(second, path, ["uf_plano", "nome_plano"],
                                     covered.where(F.col("nome_plano").isin("0415", "unico")))
    assert {(r.nome_plano, r.rows) for r in counts.collect()} == {("0415", 1), ("unico", 0)}
    back = read_report(spark, path, first.schema).select(*first.columns)
    assert sorted(tuple(r) for r in back.collect()) == [("0415", "009", "Xique-Xique", "ba"),
                                                       ("outro", "004", "Y", "sp")]


def test_full_report_write_round_trip(spark):
    d = data_dir("sf0.01")
    back = q.full_report_write(spark, d)
    full = q.full_report(spark, d)
    assert back.count() == full.count()
    assert back.select("nome_plano").distinct().where(F.col("nome_plano") == "0415").count() == 1
    assert {r.run_month for r in back.select("run_month").distinct().collect()} == {"2024-10"}
    left = back.drop("uf_plano", "run_month")
    assert left.exceptAll(full).count() == 0 and full.exceptAll(left).count() == 0


def test_snapshot_publish_replaces_the_month(spark):
    d = data_dir("sf0.01")
    got = q.snapshot_publish(spark, d)
    full = q.full_report(spark, d)
    assert got.count() == full.select("nome_plano", "cnpj").distinct().count()
    assert got.groupBy("nome_plano", "cnpj").count().where("count > 1").count() == 0


def test_snapshot_store_keeps_other_months(spark):
    # Made-up statuses for two months.
    rows = spark.createDataFrame([("1", "Ativa", "p", "2024-08"), ("2", "Baixada", "p", "2024-09")],
                                 "cnpj string, situacao string, nome_plano string, run_month string")
    store = fresh_dir() + "/store"
    snap.init_store(rows, store)
    report = spark.createDataFrame([("p", "3", "Ativa")], "nome_plano string, cnpj string, situacao string")
    snap.publish(report, store, "2024-09")
    snap.publish(report, store, "2024-09")
    got = sorted(tuple(r) for r in snap.read_store(spark, store).collect())
    assert got == [("1", "Ativa", "p", "2024-08"), ("3", "Ativa", "p", "2024-09")]


def test_merge_latest_matches_pandas(spark):
    d = data_dir("odd")
    s = pd.read_parquet(f"{d}/snapshot.parquet")
    exp = {}
    for (plan, cnpj), g in s.groupby(["nome_plano", "cnpj"]):
        last = g.run_month.max()
        statuses = g[g.run_month == last].situacao.dropna()
        exp[(plan, cnpj)] = (min(statuses) if len(statuses) else None, last)
    got = {(r.nome_plano, r.cnpj): (r.situacao, r.run_month) for r in q.snapshot_merge_latest(spark, d).collect()}
    assert got == exp


def test_staging_fails_on_a_missing_column(spark):
    path = fresh_dir() + "/empresas"
    spark.createDataFrame([("00000001", "X")], "cnpj_basico string, razao_social string").write.parquet(path)
    with pytest.raises(MissingColumnError):
        read_table(spark, path, "empresas", verify=True)


def test_registry_staging_keeps_every_stored_value(spark):
    d = data_dir("odd")
    staged = q.registry_staging(spark, d)
    raw = spark.read.parquet(f"{d}/estabelecimentos.parquet").distinct()
    assert staged.count() == raw.count() == raw.select("cnpj").distinct().count()
    assert staged.select(*raw.columns).exceptAll(raw).count() == 0
    assert staged.where("data_inicio_ativ = '00000000'").count() > 0


def test_staging_writes_every_table(spark, tmp_path):
    reg = load_registry(spark, data_dir("sf0.001"))
    paths = stage_registry(reg, str(tmp_path))
    assert set(paths) == {f.name for f in fields(reg)}
    assert sorted(os.listdir(paths["estabelecimentos"]))[-1].startswith("uf=")
    for name in ("paises", "motivos", "rais"):
        assert same_rows(spark.read.parquet(paths[name]), getattr(reg, name))


def test_headcount_csv_scan_keeps_leading_zeros(spark):
    # A made-up headcount file with an extra column and repeated rows.
    folder = fresh_dir()
    with open(os.path.join(folder, "rais.csv"), "w") as f:
        f.write("ano,cnpj,cnpj_raiz,qtd_vinculos_ativos\n2021,00012345000167,00012345,7\n"
                "2021,00012345000167,00012345,7\n2021,00000001000191,,x\n")
    df = read_headcount(spark, os.path.join(folder, "rais.csv"), fmt="csv")
    assert df.columns == ["cnpj_raiz", "cnpj", "qtd_vinculos_ativos"]
    assert sorted((tuple(r) for r in df.collect()), key=str) == sorted(
        [("00012345", "00012345000167", 7), ("00012345", "00012345000167", 7), (None, "00000001000191", None)],
        key=str)


def test_jdbc_ranges_cover_every_root_once():
    preds = root_range_predicates(7)
    roots = ["00000000", "14285714", "14285713", "99999999", "5", "abc", None, "00000001"]

    def holds(pred, v):
        if v is None:
            return pred.endswith("IS NULL")
        if pred.endswith("IS NULL"):
            return False
        ok = True
        for part in pred.split(" AND "):
            col, op, lit = part.split(" ", 2)
            lit = lit.strip("'")
            ok &= (v >= lit) if op == ">=" else (v < lit) if op == "<" else True
        return ok

    for v in roots:
        assert sum(holds(p, v) for p in preds) == 1, v


def test_emptying_handles_escaped_partition_values(spark):
    # Made-up plan names holding characters that partition paths escape.
    schema = "nome_plano string, cnpj string, uf_plano string"
    names = ["a/b=c", "d'e f", "São-João%"]
    path = fresh_dir() + "/r"
    first = spark.createDataFrame([(n, str(i), "ba") for i, n in enumerate(names)], schema)
    covered = spark.createDataFrame([(n, "ba") for n in names], "nome_plano string, uf_plano string")
    replace_plan_partitions(first, path, ["uf_plano", "nome_plano"], covered)
    second = spark.createDataFrame([("d'e f", "9", "ba")], schema)
    replace_plan_partitions(second, path, ["uf_plano", "nome_plano"], covered)
    back = read_report(spark, path, first.schema).select(*first.columns)
    assert [tuple(r) for r in back.collect()] == [("d'e f", "9", "ba")]


def test_publishing_a_month_again_without_rows_empties_it(spark, tmp_path):
    store = str(tmp_path / "store")
    report = spark.createDataFrame([("1", "Ativa", "a")], "cnpj string, situacao string, nome_plano string")
    snap.publish(report, store, "2024-08")
    snap.publish(report, store, "2024-09")
    snap.publish(report.limit(0), store, "2024-09")
    assert [r.run_month for r in snap.read_store(spark, store).collect()] == ["2024-08"]


def test_statuses_of_some_plans_leave_the_other_plans_alone(spark, tmp_path):
    # Made-up statuses of two plans; the second run covers only plan "a", now without rows.
    store = str(tmp_path / "store")
    report = spark.createDataFrame([("1", "Ativa", "a"), ("2", "Ativa", "b")],
                                   "cnpj string, situacao string, nome_plano string")
    plans = report.select("nome_plano")
    snap.publish(report, store, "2024-09", plans)
    snap.publish(report.limit(0), store, "2024-09", plans.where("nome_plano = 'a'"))
    assert [(r.nome_plano, r.cnpj) for r in snap.read_store(spark, store).collect()] == [("b", "2")]


def test_a_table_without_a_declared_column_is_refused(spark, tmp_path):
    for name in ["estabelecimentos", "empresas", "simples", "socios", "municipios", "cnaes",
                 "naturezas_juridicas", "qualificacoes", "motivos"]:
        table = spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet")
        table.drop("uf").write.parquet(f"{tmp_path}/{name}.parquet")
    with pytest.raises(MissingColumnError):
        load_registry(spark, str(tmp_path))
