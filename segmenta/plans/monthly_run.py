"""The monthly run: every plan in one job, four reports written to partitioned folders.

The enriched table is computed once and written to the shared work folder;
the four reports are then cut from that written table. Writing it cuts the
lineage, so a lost executor during a report write re-reads Parquet instead
of recomputing the registry joins, and the registry is scanned once per run.

Folders (under `out_dir`):

* ``full``, ``new_companies``, ``newly_inactive``: partitioned by uf_plano,
  nome_plano, run_month; a run replaces its month's partitions of its plans.
* ``bi``: partitioned by uf_plano, nome_plano, no month; a run replaces its
  plans' partitions.

A run that stops part-way is finished by running it again with the same
arguments: every write replaces whole partitions, so nothing is doubled and
nothing partial is left visible.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmenta.functions.dates import month_label, report_window
from segmenta.plans import reports as rep
from segmenta.plans import snapshots as snap
from segmenta.plans.enriched import enriched_establishments
from segmenta.plans.sinks import replace_plan_partitions
from segmenta.schemas import BI_REPORT_COLUMNS, FULL_REPORT_COLUMNS, TABLE_SCHEMAS
from segmenta.session import new_output_dir
from segmenta.sources.registry import Registry

MONTHLY_PARTITIONS = ["uf_plano", "nome_plano", "run_month"]
BI_PARTITIONS = ["uf_plano", "nome_plano"]
REPORT_KINDS = ["full", "bi", "new_companies", "newly_inactive"]


def _covered(planos: DataFrame, run_month: str | None) -> DataFrame:
    plans = planos.select("nome_plano", F.lower("uf").alias("uf_plano")).distinct()
    if run_month is not None:
        plans = plans.withColumn("run_month", F.lit(run_month))
    return plans


def _with_keys(report: DataFrame, run_month: str | None) -> DataFrame:
    out = report.withColumn("uf_plano", F.lower("uf_plano_src")).drop("uf_plano_src")
    if run_month is not None:
        out = out.withColumn("run_month", F.lit(run_month))
    return out


def _report_counts(enriched: DataFrame, snapshot: DataFrame, as_of) -> DataFrame:
    """Rows of each report per plan, all four counted in one pass over the enriched table."""
    lo, hi = report_window(as_of)
    previous = rep.previously_active(snapshot, month_label(as_of, -1)).withColumn("before", F.lit(True))
    flagged = enriched.select("nome_plano", "cnpj", "situacao", "data_inicio_ativ",
                              F.lower("uf_plano_src").alias("uf_plano")) \
        .join(previous, ["nome_plano", "cnpj"], "left")
    per_plan = flagged.groupBy("uf_plano", "nome_plano").agg(
        F.count(F.lit(1)).alias("full"),
        F.count(F.when(rep.is_active(), 1)).alias("bi"),
        F.count(F.when(F.col("data_inicio_ativ").between(F.lit(lo), F.lit(hi)), 1)).alias("new_companies"),
        F.count(F.when(~rep.is_active() & F.col("before"), 1)).alias("newly_inactive"))
    stacked = F.explode(F.array(*[F.struct(F.lit(k).alias("report"), F.col(k).alias("rows"))
                                  for k in REPORT_KINDS]))
    return per_plan.select("uf_plano", "nome_plano", stacked.alias("c")) \
        .select("c.report", "uf_plano", "nome_plano", "c.rows")


def run_plan_reports(reg: Registry, out_dir: str, as_of: dt.date | str = rep.DEFAULT_AS_OF,
                     planos: DataFrame | None = None,
                     on_written: Callable[[str], None] | None = None,
                     snapshot_store: str | None = None) -> DataFrame:
    """Run all plans at once and write the four reports under `out_dir`.

    Returns one row per report kind and plan: report, nome_plano, uf_plano,
    run_month ('yyyy-MM' of `as_of`, null for 'bi') and rows written. A
    plan with no rows counts 0 and its partition is emptied. `on_written`,
    when given, is called with each report kind once its folder is committed.
    `snapshot_store` is a folder kept from run to run: last month's statuses
    are read from it, besides the registry's snapshot table, and this run's
    statuses are published there for the next one.
    """
    spark = reg.estabelecimentos.sparkSession
    planos = planos if planos is not None else reg.planos
    month = month_label(as_of)

    staged = new_output_dir(spark, "enriched")
    enriched_establishments(reg, planos).write.parquet(staged)
    enriched = spark.read.parquet(staged).withColumnRenamed("uf_plano", "uf_plano_src")

    full = enriched.select("nome_plano", *FULL_REPORT_COLUMNS, "uf_plano_src")
    snapshot = reg.snapshot if reg.snapshot is not None else \
        spark.createDataFrame([], TABLE_SCHEMAS["snapshot"])
    if snapshot_store is not None:
        snapshot = snap.with_store(snapshot, snap.read_store(spark, snapshot_store))
    reports = {
        "full": (_with_keys(full, month), MONTHLY_PARTITIONS, month),
        "bi": (_with_keys(enriched.where(rep.is_active())
                          .select("nome_plano", *BI_REPORT_COLUMNS, "uf_plano_src"), None),
               BI_PARTITIONS, None),
        "new_companies": (_with_keys(rep.new_companies(full, as_of), month), MONTHLY_PARTITIONS, month),
        "newly_inactive": (_with_keys(rep.newly_inactive(full, snapshot, as_of), month),
                           MONTHLY_PARTITIONS, month),
    }
    counted = _report_counts(enriched, snapshot, as_of)
    # One small job; the result has four rows per plan.
    counts = spark.createDataFrame(counted.collect(), counted.schema)
    results = []
    for kind in REPORT_KINDS:
        df, parts, run_month = reports[kind]
        kind_counts = counts.where(F.col("report") == kind).select("uf_plano", "nome_plano", "rows")
        if run_month is not None:
            kind_counts = kind_counts.withColumn("run_month", F.lit(run_month))
        written = replace_plan_partitions(df, f"{out_dir}/{kind}", parts, _covered(planos, run_month),
                                          counts=kind_counts)
        if run_month is None:
            written = written.withColumn("run_month", F.lit(None).cast("string"))
        results.append(written.select(F.lit(kind).alias("report"), "nome_plano", "uf_plano",
                                      "run_month", "rows"))
        if on_written is not None:
            on_written(kind)
    if snapshot_store is not None:
        snap.publish(full, snapshot_store, month, planos)
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out
