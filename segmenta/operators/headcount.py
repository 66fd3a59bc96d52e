"""Yearly headcount (RAIS): one count per establishment, and per-root totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedup_headcount(rais: DataFrame) -> DataFrame:
    """One row per cnpj: the largest count among its rows, not a sum.

    Rows of one establishment conflict and repeat, and their order means
    nothing, so the largest count is the deterministic choice. `max` is
    combined map-side before the shuffle on cnpj.
    """
    return rais.groupBy("cnpj").agg(F.max("qtd_vinculos_ativos").alias("qtd_vinculos_ativos"))


def attach_headcount(df: DataFrame, rais: DataFrame,
                     column: str = "numero_empregados_rais_2021", narrow: bool = True) -> DataFrame:
    """Left-join the de-duplicated count on the full cnpj, as `column` (null when absent).

    With `narrow`, RAIS is first semi-joined to the ids present in `df`, so
    only matching headcount rows reach the aggregation.
    """
    if narrow:
        rais = rais.join(df.select("cnpj").distinct(), "cnpj", "left_semi")
    counts = dedup_headcount(rais).withColumnRenamed("qtd_vinculos_ativos", column)
    return df.join(counts, "cnpj", "left")


def root_headcount_sum(rais: DataFrame) -> DataFrame:
    """Per root (first 8 characters of cnpj): establishments and the sum of their counts."""
    per_id = dedup_headcount(rais)
    return (per_id.groupBy(F.substring("cnpj", 1, 8).alias("cnpj_raiz_calc"))
            .agg(F.count(F.lit(1)).alias("estabelecimentos"),
                 F.sum("qtd_vinculos_ativos").alias("empregados")))


def headcount_conflicts(rais: DataFrame) -> DataFrame:
    """Establishments whose headcount rows disagree: distinct rows, smallest and largest count."""
    rows = rais.select("cnpj_raiz", "cnpj", "qtd_vinculos_ativos").distinct()
    return (rows.groupBy("cnpj")
            .agg(F.count(F.lit(1)).alias("linhas"),
                 F.min("qtd_vinculos_ativos").alias("minimo"),
                 F.max("qtd_vinculos_ativos").alias("maximo"))
            .where(F.col("minimo") != F.col("maximo")))


def headcount_change(scope: DataFrame, rais: DataFrame, later: DataFrame) -> DataFrame:
    """Employees per plan and main activity in two years, and the change where both are known.

    An establishment without a row in a year's file is unknown there, not 0.
    """
    counted = attach_headcount(attach_headcount(scope, rais, "a"), later, "b")
    both = F.col("a").isNotNull() & F.col("b").isNotNull()
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    return (counted.where(F.col("a").isNotNull() | F.col("b").isNotNull())
            .groupBy("nome_plano", "cnae_fiscal")
            .agg(F.count("a").alias("estabelecimentos_2021"), F.count("b").alias("estabelecimentos_2022"),
                 total("a").alias("empregados_2021"), total("b").alias("empregados_2022"),
                 F.count(F.when(both, 1)).alias("em_ambos"),
                 total(F.when(both, F.col("b") - F.col("a"))).alias("variacao")))


def repair_headcount_ids(rais: DataFrame, estabelecimentos: DataFrame) -> DataFrame:
    """The registered establishment behind each headcount id, also where only its check digits are mistyped.

    achado is 'exato', 'corrigido' (one establishment shares root and branch) or 'sem_registro'.
    """
    counts = dedup_headcount(rais)
    # One row per root and branch: the registered ids, of which there are rarely two.
    known = (estabelecimentos.where(F.col("cnpj").isNotNull()).select("cnpj").distinct()
             .groupBy(F.substring("cnpj", 1, 12).alias("branch")).agg(F.collect_list("cnpj").alias("ids")))
    found = counts.withColumn("branch", F.substring("cnpj", 1, 12)).join(known, "branch", "left")
    exact = F.coalesce(F.array_contains("ids", F.col("cnpj")), F.lit(False))
    repaired = (F.length("cnpj") == 14) & (F.size("ids") == 1)
    return found.select(
        "cnpj", F.when(exact, "exato").when(repaired, "corrigido").otherwise("sem_registro").alias("achado"),
        F.when(exact, F.col("cnpj")).when(repaired, F.element_at("ids", 1)).alias("cnpj_registro"),
        "qtd_vinculos_ativos")
