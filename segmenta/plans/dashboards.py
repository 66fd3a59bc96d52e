"""Dashboard breakdowns, rankings and quick approximate figures over the reports.

Rankings use ``row_number() <= k`` over a per-plan window, which Spark plans
as a group limit applied in every map task before the shuffle, so a plan
with millions of candidates still sends at most k rows per task.
Approximate figures use mergeable sketches (HyperLogLog, quantile
summaries) that are combined map-side and never shuffle the raw values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmenta.functions.capital import capital_band, capital_band_rank, rank_of_band_label, truncate_capital
from segmenta.functions.dates import parse_opening_date
from segmenta.functions.labels import is_active_text
from segmenta.functions.mei import mei_flag
from segmenta.plans.reports import is_active


def bi_capital_band_counts(bi: DataFrame) -> DataFrame:
    """Active establishments and total capital per plan and capital band."""
    return (bi.groupBy("nome_plano", "faixa_capital_social")
            .agg(F.count(F.lit(1)).alias("estabelecimentos"),
                 F.sum("capital_social").cast("bigint").alias("capital_total"))
            .select("nome_plano", "faixa_capital_social",
                    rank_of_band_label("faixa_capital_social").alias("ordenando_capital_social"),
                    "estabelecimentos", "capital_total"))


def bi_headcount_band_counts(bi: DataFrame) -> DataFrame:
    """Per plan and size-based band: rows, rows with a yearly count, and the counts' sum."""
    return (bi.groupBy("nome_plano", "empregados_porte_BI")
            .agg(F.count(F.lit(1)).alias("estabelecimentos"),
                 F.count("numero_empregados_rais_2021").alias("com_rais"),
                 F.sum("numero_empregados_rais_2021").cast("bigint").alias("empregados_rais")))


def bi_city_activity_counts(bi: DataFrame) -> DataFrame:
    """Active establishments per plan, city and main activity, and how many are MEI."""
    return (bi.groupBy("nome_plano", "municipio", "cnae_fiscal")
            .agg(F.count(F.lit(1)).alias("estabelecimentos"),
                 F.count(F.when(F.col("mei") == "Sim", 1)).alias("mei")))


def monthly_openings(report: DataFrame) -> DataFrame:
    """Openings per plan and calendar month, and how many of them are active now."""
    return (report.where(F.col("data_inicio_ativ").isNotNull())
            .groupBy("nome_plano", F.date_format("data_inicio_ativ", "yyyy-MM").alias("mes"))
            .agg(F.count(F.lit(1)).alias("aberturas"),
                 F.count(F.when(is_active(), 1)).alias("ativas")))


def top_activities_per_plan(bi: DataFrame, k: int = 10) -> DataFrame:
    """The k main activities with the most active establishments in each plan."""
    counts = bi.groupBy("nome_plano", "cnae_fiscal").agg(
        F.count(F.lit(1)).alias("estabelecimentos"), F.max("cnae").alias("cnae"))
    w = Window.partitionBy("nome_plano").orderBy(F.col("estabelecimentos").desc(),
                                                 F.col("cnae_fiscal").asc_nulls_last())
    return (counts.withColumn("posicao", F.row_number().over(w).cast("int"))
            .where(F.col("posicao") <= k)
            .select("nome_plano", "posicao", "cnae_fiscal", "cnae", "estabelecimentos"))


def largest_companies_per_plan(report: DataFrame, k: int = 20) -> DataFrame:
    """The k company roots with the largest share capital among each plan's report rows."""
    roots = (report.groupBy("nome_plano", "cnpj_basico")
             .agg(F.max("capital_social").alias("capital_social"),
                  F.max(F.when(F.col("capital_social").isNotNull(), F.col("razao_social"))).alias("razao_social"),
                  F.count(F.lit(1)).alias("estabelecimentos"))
             .where(F.col("capital_social").isNotNull()))
    w = Window.partitionBy("nome_plano").orderBy(F.col("capital_social").desc(),
                                                 F.col("cnpj_basico").asc())
    return (roots.withColumn("posicao", F.row_number().over(w).cast("int")).where(F.col("posicao") <= k)
            .select("nome_plano", "posicao", "cnpj_basico", "razao_social", "capital_social",
                    "estabelecimentos"))


def state_capital_band_distribution(estabelecimentos: DataFrame, empresas: DataFrame) -> DataFrame:
    """Active establishments per state and capital band of their company, registry-wide.

    Establishments are first reduced to (root, state, count of distinct ids),
    so the join with the companies carries one row per root and state rather
    than one per branch.
    """
    active = estabelecimentos.where(is_active_text("situacao"))
    per_root = (active.select("cnpj_basico", "uf", "cnpj").distinct()
                .groupBy("cnpj_basico", "uf").agg(F.count(F.lit(1)).alias("n")))
    capital = empresas.select("cnpj_basico", truncate_capital("capital_social").alias("capital"))
    joined = per_root.join(capital, "cnpj_basico", "left")
    return (joined.groupBy("uf", capital_band("capital").alias("faixa_capital_social"),
                           capital_band_rank("capital").alias("ordenando_capital_social"))
            .agg(F.sum("n").cast("bigint").alias("estabelecimentos")))


def mei_status_consistency(empresas: DataFrame, simples: DataFrame) -> DataFrame:
    """Companies per (name-based MEI flag, tax-regime MEI option)."""
    return (empresas.select("cnpj_basico", mei_flag("razao_social").alias("mei"))
            .join(simples.select("cnpj_basico", "opcao_mei"), "cnpj_basico", "left")
            .groupBy("mei", "opcao_mei").agg(F.count(F.lit(1)).alias("empresas")))


def approx_plan_counts(planos: DataFrame, report: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct establishments and roots per plan (HyperLogLog), 0 for an empty plan."""
    est = report.groupBy("nome_plano").agg(
        F.approx_count_distinct("cnpj", rsd).alias("e"),
        F.approx_count_distinct("cnpj_basico", rsd).alias("r"))
    return (planos.select("nome_plano").join(est, "nome_plano", "left")
            .select("nome_plano",
                    F.coalesce(F.col("e"), F.lit(0)).cast("double").alias("estabelecimentos_aprox"),
                    F.coalesce(F.col("r"), F.lit(0)).cast("double").alias("raizes_aprox")))


def approx_capital_quantiles(bi: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact row count and approximate median and 90th percentile of capital per plan."""
    rows = bi.where(F.col("capital_social").isNotNull())
    q = F.percentile_approx("capital_social", [0.5, 0.9], accuracy)
    return (rows.groupBy("nome_plano")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("nome_plano", "n", F.col("q")[0].cast("bigint").alias("mediana"),
                    F.col("q")[1].cast("bigint").alias("p90")))


def approx_city_heavy_hitters(estabelecimentos: DataFrame, share: float = 0.01) -> DataFrame:
    """Cities holding at least `share` of all distinct establishments, with their shares.

    The shares are exact: (city, cnpj) pairs are de-duplicated map-side and
    shuffled on both columns (a hot city spreads over many tasks), then
    counted per city. A sketch per city would ship more bytes than the ids
    once there are thousands of cities, so counting ids is the cheaper way.
    """
    per_city = (estabelecimentos.select("cod_municipio", "cnpj").distinct()
                .groupBy("cod_municipio").agg(F.count(F.lit(1)).alias("n")))
    # Rows sharing a cnpj are copies, so every id lies in one city and the
    # total is the sum over cities (a few thousand rows).
    total = F.sum("n").over(Window.partitionBy())
    return (per_city.select("cod_municipio", (F.col("n") / total).alias("participacao"))
            .where(F.col("participacao") >= share))


def cohort_survival(estabelecimentos: DataFrame, as_of: dt.date) -> DataFrame:
    """Per state and opening year, how many establishments were still active at the end of each later year.

    One that isn't active ended on the date of its status; without a real
    date there, it is left out. Establishments are first counted per state,
    opening year and year of their end, so only a few rows are spread over years.
    """
    opened, ended = parse_opening_date("data_inicio_ativ"), F.col("data_situacao")
    ended = F.when(ended.rlike(r"^[0-9]{8}\z"), parse_opening_date("data_situacao"))
    rows = (estabelecimentos.select("cnpj", "uf", "situacao", "data_inicio_ativ", "data_situacao")
            .dropDuplicates(["cnpj"])
            .where(F.col("situacao").isNotNull() & (opened <= F.lit(as_of)))
            .select("uf", F.year(opened).alias("ano_abertura"), is_active_text("situacao").alias("active"),
                    F.year(ended).alias("fim"))
            .where(F.col("active") | F.col("fim").isNotNull()))
    counts = (rows.groupBy("uf", "ano_abertura", F.when(~F.col("active"), F.col("fim")).alias("fim"))
              .agg(F.count(F.lit(1)).alias("n")))
    years = F.explode(F.sequence("ano_abertura", F.lit(as_of.year - 1))).alias("ano")
    return (counts.where(F.col("ano_abertura") < as_of.year).select("*", years)
            .groupBy("uf", "ano_abertura", "ano")
            .agg(F.sum("n").alias("abertas"),
                 F.coalesce(F.sum(F.when(F.col("fim").isNull() | (F.col("fim") > F.col("ano")), F.col("n"))),
                            F.lit(0)).alias("ativas"))
            .withColumn("taxa", F.col("ativas") / F.col("abertas")))
