"""The Spark reports equal the reference SQL run in DuckDB over the same tables."""

import pytest

from helpers import assert_same_rows, data_dir
from segmenta import queries as q
from segmenta.plans import reports_sql

CASES = [
    (q.full_report, reports_sql.FULL_REPORT_SQL),
    (q.bi_report, reports_sql.BI_REPORT_SQL),
    (q.new_companies, reports_sql.NEW_COMPANIES_SQL),
    (q.newly_inactive, reports_sql.NEWLY_INACTIVE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_equals_reference_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert assert_same_rows(job(spark, d), sql, d) > 0
