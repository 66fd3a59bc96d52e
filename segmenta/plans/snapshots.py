"""The snapshot store: each month's plan statuses, kept for next month's comparison."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenta.plans.sinks import replace_plan_partitions, write_partitions
from segmenta.schemas import TABLE_SCHEMAS
from segmenta.session import materialize

STATUS_COLUMNS = ["cnpj", "situacao", "nome_plano"]
SNAPSHOT_COLUMNS = [*STATUS_COLUMNS, "run_month"]
PARTITIONS = ["run_month", "nome_plano"]


def snapshot_rows(report: DataFrame, run_month: str) -> DataFrame:
    """(cnpj, situacao, nome_plano, run_month) per full-report row, one per (plan, cnpj)."""
    return (report.select(*STATUS_COLUMNS)
            .dropDuplicates(["nome_plano", "cnpj"])
            .withColumn("run_month", F.lit(run_month)))


def init_store(snapshot: DataFrame, store: str) -> None:
    """Create a store at `store` from existing snapshot rows, partitioned by month and plan."""
    write_partitions(snapshot.select(*SNAPSHOT_COLUMNS), store, PARTITIONS)


def publish(report: DataFrame, store: str, run_month: str, plans: DataFrame | None = None) -> None:
    """Write this run's statuses as month `run_month`, replacing that month if present, also by no rows.

    With `plans` (nome_plano), only those plans' statuses are replaced; the
    month's other plans and all other months are left as they are.
    """
    rows = materialize(snapshot_rows(report, run_month), "statuses")
    if plans is None:
        stored = read_store(report.sparkSession, store).where(F.col("run_month") == run_month)
        plans = stored.select("nome_plano").unionByName(rows.select("nome_plano"))
    covered = (plans.where(F.col("nome_plano").isNotNull())
               .select(F.lit(run_month).alias("run_month"), "nome_plano").distinct())
    counts = rows.groupBy(*PARTITIONS).agg(F.count(F.lit(1)).alias("rows"))
    replace_plan_partitions(rows, store, PARTITIONS, covered, counts)


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """All months of the store, partition values kept as text; no rows before anything was published."""
    try:
        return spark.read.schema(TABLE_SCHEMAS["snapshot"]).parquet(store).select(*SNAPSHOT_COLUMNS)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], TABLE_SCHEMAS["snapshot"]).select(*SNAPSHOT_COLUMNS)


def with_store(snapshot: DataFrame, store: DataFrame) -> DataFrame:
    """Statuses of both; where both hold a plan's month, the store's count."""
    return (snapshot.select(*SNAPSHOT_COLUMNS).join(store.select(*PARTITIONS).distinct(), PARTITIONS, "left_anti")
            .select(*SNAPSHOT_COLUMNS).unionByName(store))


def merge_latest(snapshot: DataFrame) -> DataFrame:
    """Latest known status of every (plan, cnpj) across all months.

    The latest month wins ('yyyy-MM' text order). Within that month the
    smallest non-null status is taken, null only when all are null. Both
    steps are combinable aggregations, so a pair seen in many months or a
    heavily repeated row is reduced map-side.
    """
    per_month = snapshot.groupBy("nome_plano", "cnpj", "run_month").agg(
        F.min("situacao").alias("situacao"))
    latest = per_month.groupBy("nome_plano", "cnpj").agg(
        F.max(F.struct("run_month", "situacao")).alias("last"))
    return latest.select("nome_plano", "cnpj", F.col("last.situacao").alias("situacao"),
                         F.col("last.run_month").alias("run_month"))
