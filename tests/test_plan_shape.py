"""Physical plan checks: no Python evaluation, no pair-producing joins, filters at the scan."""

import contextlib
import io

import pytest

from helpers import data_dir
from segmenta import queries as q


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", [q.full_report, q.bi_report, q.registry_wide_enrichment, q.partner_rows,
                                 q.secondary_activity_scope, q.top_activities_per_plan])
def test_no_python_udf_and_no_pair_joins(spark, job):
    text = plan_text(job(spark, data_dir("sf0.01")))
    for bad in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert bad not in text, bad


def test_plan_filters_reach_the_establishments_scan(spark):
    text = plan_text(q.multi_plan_scope(spark, data_dir("sf0.01")))
    scans = [block for block in text.split("\n\n") if "estabelecimentos.parquet" in block]
    assert scans and any("PushedFilters: [In(uf," in block and "In(cnae_fiscal," in block for block in scans)


def test_scan_reads_only_needed_columns(spark):
    text = plan_text(q.plan_scope(spark, data_dir("sf0.01")))
    scans = [block for block in text.split("\n\n") if "estabelecimentos.parquet" in block]
    assert scans and all("nome_fantasia" not in block for block in scans)


def test_plan_summary_reads_no_company_tables(spark):
    text = plan_text(q.plan_summary(spark, data_dir("sf0.01")))
    for table in ["empresas", "simples", "socios", "rais"]:
        assert f"{table}.parquet" not in text, table
    assert text.count("/estabelecimentos.parquet") == 1
