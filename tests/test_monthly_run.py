"""The monthly run: stops inside a report folder, reruns, and reports written per plan and month."""

import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from helpers import assert_same_rows, data_dir
from segmenta import queries as q
from segmenta.operators import scope_sql
from segmenta.plans.monthly_run import MONTHLY_PARTITIONS, REPORT_KINDS, run_plan_reports
from segmenta.plans.sinks import read_report, replace_plan_partitions


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def partitions(folder):
    """Partition folders with data files, those that Spark had only staged left out."""
    return {d for d, _, files in os.walk(folder) if any(f.endswith(".parquet") for f in files) and "/." not in d}


@pytest.fixture(scope="module")
def clean(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("clean"))
    run_plan_reports(q.registry(spark, data_dir("sf0.001")), out)
    return out


@pytest.mark.parametrize("kind", ["full", "bi"])
def test_a_run_stopped_inside_a_folder_is_finished_by_a_restart(spark, tmp_path, clean, kind):
    reg, out = q.registry(spark, data_dir("sf0.001")), str(tmp_path)
    # An earlier run with other rows, so that both old and new partitions are there after the stop.
    earlier = reg.estabelecimentos.where(F.col("uf") != "PE").withColumn("bairro", F.lit("old"))
    run_plan_reports(reg.replace(estabelecimentos=earlier), out)
    before = partitions(f"{out}/{kind}")
    obstacle = f"{out}/{kind}/uf_plano=pe"   # a file where the commit needs a folder
    open(obstacle, "w").close()
    with pytest.raises(Py4JJavaError):
        run_plan_reports(reg, out)
    left = read_report(spark, f"{out}/{kind}/uf_plano=ba", spark.read.parquet(f"{clean}/{kind}").schema)
    assert left.where("bairro = 'old'").count() == 0 and partitions(f"{out}/{kind}") <= before
    os.remove(obstacle)
    run_plan_reports(reg, out)
    for folder in REPORT_KINDS:
        expected = spark.read.parquet(f"{clean}/{folder}")
        assert same_rows(spark.read.schema(expected.schema).parquet(f"{out}/{folder}"), expected), folder


@pytest.mark.parametrize("written,report", [(q.new_companies_write, q.new_companies),
                                            (q.newly_inactive_write, q.newly_inactive)])
def test_monthly_reports_are_read_back_as_they_were(spark, written, report):
    d = data_dir("sf0.01")
    back, expected = written(spark, d), report(spark, d)
    assert back.count() > 0 and back.columns == [*expected.columns, "uf_plano", "run_month"]
    assert back.where("run_month != '2024-10' or uf_plano != lower(uf)").count() == 0
    assert same_rows(back.drop("uf_plano", "run_month"), expected)


def test_plans_without_rows_are_emptied_for_their_month_only(spark, tmp_path):
    # Made-up reports of 30 plans in two months; the second run of a month has rows for one plan.
    rows = [(f"p{i}", str(i), "ba", month) for i in range(30) for month in ("2024-09", "2024-10")]
    report = spark.createDataFrame(rows, "nome_plano string, cnpj string, uf_plano string, run_month string")
    covered, path = report.select(*MONTHLY_PARTITIONS), str(tmp_path)
    replace_plan_partitions(report, path, MONTHLY_PARTITIONS, covered)
    october = covered.where("run_month = '2024-10'")
    counts = replace_plan_partitions(report.where("run_month = '2024-10' and nome_plano = 'p3'"), path,
                                     MONTHLY_PARTITIONS, october)
    assert sorted(r.rows for r in counts.collect()) == [0] * 29 + [1]
    assert same_rows(read_report(spark, path, report.schema).select(*report.columns), report.where("run_month = '2024-09' or nome_plano = 'p3'"))


def test_only_the_runs_own_partitions_are_looked_up(spark, tmp_path, monkeypatch):
    from segmenta.plans import sinks
    rows = [(f"p{i}", "1", "ba", "2024-09") for i in range(20)]   # made up
    report = spark.createDataFrame(rows, "nome_plano string, cnpj string, uf_plano string, run_month string")
    replace_plan_partitions(report, str(tmp_path), MONTHLY_PARTITIONS, report.select(*MONTHLY_PARTITIONS))
    asked, existing = [], sinks.existing_folders
    monkeypatch.setattr(sinks, "existing_folders", lambda spark, folders: asked.extend(folders) or existing(spark, folders))
    one = report.where("nome_plano = 'p1'")
    replace_plan_partitions(one.limit(0), str(tmp_path), MONTHLY_PARTITIONS, one.select(*MONTHLY_PARTITIONS))
    assert asked == [f"{tmp_path}/uf_plano=ba/nome_plano=p1/run_month=2024-09"]


def test_headcount_and_reason_scans_return_the_stored_rows(spark):
    d = data_dir("odd")
    assert_same_rows(q.headcount_scan(spark, d), "SELECT cnpj_raiz, cnpj, qtd_vinculos_ativos FROM rais", d)
    assert_same_rows(q.reason_lookup_scan(spark, d), "SELECT motivo_situacao, descricao FROM motivos", d)


def test_country_names_by_code(spark):
    # Made-up countries; one code is unknown.
    from segmenta.operators.enrich import decode_countries
    rows = spark.createDataFrame([("1", "105"), ("2", "999"), ("3", None)], "cnpj string, cod_pais string")
    countries = spark.createDataFrame([("105", "BRASILIA"), ("013", "X")], "id string, descricao string")
    assert {r.cnpj: r.pais for r in decode_countries(rows, countries).collect()} == {"1": "BRASILIA", "2": None, "3": None}
    decoded = q.country_decode(spark, data_dir("odd")).select("cnpj", "cod_pais", "nm_cidade_exterior", "pais")
    assert_same_rows(decoded, scope_sql.COUNTRY_DECODE_SQL, data_dir("odd"))


def test_partner_rows_equal_a_plain_join(spark):
    d = data_dir("odd")
    n = assert_same_rows(q.partner_rows(spark, d), scope_sql.PARTNER_ROWS_SQL, d)
    assert n > 0 and q.partner_rows(spark, d).where("nome_socio is null").count() > 0
