"""The monthly plan reports and the comparisons with the previous month.

All reports are projections and filters of the enriched establishments, so
one enriched table (persisted or written once) feeds all of them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmenta.functions.dates import day_first_text, month_label, report_window
from segmenta.schemas import BI_REPORT_COLUMNS, FULL_REPORT_COLUMNS

ACTIVE = "Ativa"
DEFAULT_AS_OF = dt.date(2024, 10, 20)


def is_active(c: str = "situacao") -> F.Column:
    """True only for the exact title-cased status 'Ativa'; null is not active."""
    return F.col(c).eqNullSafe(ACTIVE)


def full_report(enriched: DataFrame) -> DataFrame:
    """nome_plano and the 55 report columns, every status."""
    return enriched.select("nome_plano", *FULL_REPORT_COLUMNS)


def bi_report(enriched: DataFrame) -> DataFrame:
    """nome_plano and the 38 BI columns, active establishments only."""
    return enriched.where(is_active()).select("nome_plano", *BI_REPORT_COLUMNS)


def new_companies(report: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF,
                  cutoff_day: int = 15) -> DataFrame:
    """Full-report rows opened in the reporting window, with the date as 'dd-MM-yyyy' text.

    The window runs from day `cutoff_day` two months before `as_of` to the same
    day of last month, both ends inclusive; rows without a date drop out.
    """
    lo, hi = report_window(as_of, cutoff_day)
    opened = report.where(F.col("data_inicio_ativ").between(F.lit(lo), F.lit(hi)))
    return opened.withColumn("data_inicio_ativ", day_first_text("data_inicio_ativ"))


def previous_statuses(snapshot: DataFrame, run_month: str) -> DataFrame:
    """Distinct (nome_plano, cnpj, situacao) of the snapshot month `run_month`."""
    return (snapshot.where(F.col("run_month") == run_month)
            .select("nome_plano", "cnpj", "situacao").distinct())


def previously_active(snapshot: DataFrame, run_month: str) -> DataFrame:
    """Distinct (nome_plano, cnpj) that were exactly 'Ativa' in month `run_month`."""
    return (snapshot.where((F.col("run_month") == run_month) & is_active())
            .select("nome_plano", "cnpj").distinct())


def newly_inactive(report: DataFrame, snapshot: DataFrame,
                   as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Report rows not active now whose (plan, cnpj) was active in last month's report.

    A semi-join, so repeated snapshot rows add nothing; null ids never match.
    """
    previous = previously_active(snapshot, month_label(as_of, -1))
    return report.where(~is_active()).join(previous, ["nome_plano", "cnpj"], "left_semi")


def status_transitions(report: DataFrame, snapshot: DataFrame,
                       as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Per plan, establishments by previous and current status (nulls form their own group)."""
    previous = previous_statuses(snapshot, month_label(as_of, -1)) \
        .withColumnRenamed("situacao", "situacao_anterior")
    current = report.select("nome_plano", "cnpj", F.col("situacao").alias("situacao_atual"))
    return (previous.join(current, ["nome_plano", "cnpj"], "inner")
            .groupBy("nome_plano", "situacao_anterior", "situacao_atual")
            .agg(F.countDistinct("cnpj").alias("estabelecimentos")))


def reactivated_establishments(report: DataFrame, snapshot: DataFrame,
                               as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Active now, and last month known with a status other than 'Ativa'."""
    previous = previous_statuses(snapshot, month_label(as_of, -1)) \
        .where(F.col("situacao").isNotNull() & ~is_active()) \
        .withColumnRenamed("situacao", "situacao_anterior")
    active_now = report.where(is_active()).select("nome_plano", "cnpj")
    return previous.join(active_now, ["nome_plano", "cnpj"], "left_semi") \
        .select("nome_plano", "cnpj", "situacao_anterior")


def vanished_establishments(report: DataFrame, snapshot: DataFrame,
                            as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Last month's report rows whose (plan, cnpj) is missing from this month's report."""
    previous = previous_statuses(snapshot, month_label(as_of, -1)) \
        .withColumnRenamed("situacao", "situacao_anterior")
    return previous.join(report.select("nome_plano", "cnpj"), ["nome_plano", "cnpj"], "left_anti") \
        .select("nome_plano", "cnpj", "situacao_anterior")


def plan_summary(planos: DataFrame, report: DataFrame, snapshot: DataFrame,
                 as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """One line per plan: sizes of its four reports and its number of company roots.

    All four counts come from one aggregation over the full report plus one
    semi-join for the newly inactive flag, instead of four separate scans.
    """
    lo, hi = report_window(as_of)
    previous = previously_active(snapshot, month_label(as_of, -1)).withColumn("ativa_antes", F.lit(True))
    flagged = report.select("nome_plano", "cnpj", "cnpj_basico", "situacao", "data_inicio_ativ") \
        .join(previous, ["nome_plano", "cnpj"], "left")
    counts = flagged.groupBy("nome_plano").agg(
        F.count(F.lit(1)).alias("estabelecimentos"),
        F.count(F.when(is_active(), 1)).alias("ativos"),
        F.count(F.when(F.col("data_inicio_ativ").between(F.lit(lo), F.lit(hi)), 1)).alias("novas"),
        F.count(F.when(~is_active() & F.col("ativa_antes"), 1)).alias("recem_inativas"),
        F.countDistinct("cnpj_basico").alias("raizes"))
    zero = F.lit(0).cast("bigint")
    return (planos.select("nome_plano", "uf").join(counts, "nome_plano", "left")
            .select("nome_plano", "uf",
                    *[F.coalesce(F.col(c).cast("bigint"), zero).alias(c)
                      for c in ["estabelecimentos", "ativos", "novas", "recem_inativas", "raizes"]]))
