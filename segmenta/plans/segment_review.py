"""Reviewing a plan: activities it may lack, and what happened at its establishments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmenta.functions.dates import parse_compact_date, parse_opening_date
from segmenta.functions.labels import is_active_text, title_case
from segmenta.operators.scope import in_plan_cities, plan_activities, secondary_items
from segmenta.session import materialize


def plan_activity_suggestions(scope: DataFrame, estabelecimentos: DataFrame, planos: DataFrame,
                              municipios: DataFrame, cnaes: DataFrame) -> DataFrame:
    """Secondary activities of each plan's establishments that the plan doesn't select, and what it would gain.

    `scope` has a row per plan and establishment. The suggestions are as few as there are
    activity codes, so the registry is narrowed to them before repeated rows are taken out.
    """
    cited = (scope.select("nome_plano", F.explode(F.array_distinct(secondary_items())).alias("cnae_sugerido"))
             .groupBy("nome_plano", "cnae_sugerido").agg(F.count(F.lit(1)).alias("citacoes"))
             .join(plan_activities(planos).withColumnRenamed("cnae", "cnae_sugerido"),
                   ["nome_plano", "cnae_sugerido"], "left_anti"))
    cited = materialize(cited, "suggestions")
    gained = (in_plan_cities(estabelecimentos.select("cnpj", "uf", "cod_municipio", "cnae_fiscal", "situacao"),
                             planos, municipios)
              .withColumnRenamed("cnae_fiscal", "cnae_sugerido")
              .join(cited, ["nome_plano", "cnae_sugerido"], "left_semi")
              .dropDuplicates(["nome_plano", "cnpj"])
              .groupBy("nome_plano", "cnae_sugerido")
              .agg(F.count(F.lit(1)).alias("ganho"),
                   F.count(F.when(is_active_text("situacao"), 1)).alias("ganho_ativas")))
    names = cnaes.select(F.col("id").alias("cnae_sugerido"), "descricao")
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return (cited.join(gained, ["nome_plano", "cnae_sugerido"], "left").join(names, "cnae_sugerido", "left")
            .select("nome_plano", "cnae_sugerido", "descricao", "citacoes", count("ganho"), count("ganho_ativas")))


def _events(rows: DataFrame, keys: list[str], events: list[tuple[str, Column, Column | None]]) -> DataFrame:
    """A row per `keys` and event of (name, date, detail) that has a date."""
    items = F.array(*[F.struct(day.alias("data"), F.lit(name).alias("evento"),
                               (F.lit(None) if detail is None else detail).cast("string").alias("detalhe"))
                      for name, day, detail in events])
    return rows.select(*keys, F.inline(items)).where(F.col("data").isNotNull())


def plan_timeline(scope: DataFrame, simples: DataFrame, socios: DataFrame) -> DataFrame:
    """Dated events of each plan's establishments: opening, status, tax regime and new partners.

    `scope` has a row per plan and establishment and is read more than once. Events of a
    company appear at each of its establishments; they are made distinct before that.
    """
    own = _events(scope, ["nome_plano", "cnpj"], [
        ("abertura", parse_opening_date("data_inicio_ativ"), None),
        ("situacao", parse_compact_date("data_situacao"), title_case("situacao")),
        ("situacao_especial", parse_compact_date("data_sit_especial"), F.col("sit_especial"))])
    roots = scope.select("cnpj_basico").distinct()
    regime = _events(simples.join(roots, "cnpj_basico", "left_semi"), ["cnpj_basico"], [
        ("opcao_simples", parse_compact_date("data_opcao"), None),
        ("exclusao_simples", parse_compact_date("data_exclusao"), None),
        ("opcao_mei", parse_compact_date("data_opcao_mei"), None),
        ("exclusao_mei", parse_compact_date("data_exclusao_mei"), None)])
    partners = _events(socios.join(roots, "cnpj_basico", "left_semi"), ["cnpj_basico"], [
        ("socio", parse_compact_date("data_entrada"), F.col("nome_socio"))])
    company = regime.unionByName(partners).distinct()
    return own.unionByName(scope.select("nome_plano", "cnpj", "cnpj_basico").join(company, "cnpj_basico")
                           .drop("cnpj_basico"))
