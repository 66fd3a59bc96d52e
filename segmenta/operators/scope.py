"""Plan scope: which establishments each plan (segment) covers.

A plan names a state, a list of city names and a list of main activity codes.
City names resolve to city ids by exact text; an establishment is in a plan's
scope when its state, city id and main activity all match. The registry is
joined to the plans' cities first and to their activities second, so the
product of both lists is never built. Both key tables are written once: Spark
knows their size and broadcasts them under its own threshold.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenta.session import materialize


def plans_from_definitions(spark: SparkSession, definitions: Iterable[dict]) -> DataFrame:
    """A plan table from records with nome_plano, cidades, cnaes and uf; a single activity may be plain text."""
    rows = [(d["nome_plano"], list(d["cidades"]), [d["cnaes"]] if isinstance(d["cnaes"], str) else list(d["cnaes"]),
             d["uf"]) for d in definitions]
    return spark.createDataFrame(rows, "nome_plano string, cidades array<string>, cnaes array<string>, uf string")


def plan_items(planos: DataFrame) -> DataFrame:
    """One row per distinct (nome_plano, uf, cidade, cnae): every pair of list items.

    Values are kept exactly; a plan with an empty or null list gives no rows.
    """
    return (planos
            .select("nome_plano", "uf", F.explode("cidades").alias("cidade"), "cnaes")
            .select("nome_plano", "uf", "cidade", F.explode("cnaes").alias("cnae"))
            .distinct())


def plan_cities(planos: DataFrame) -> DataFrame:
    """Distinct (nome_plano, uf, cidade) items of each plan's city list."""
    return planos.select("nome_plano", "uf", F.explode("cidades").alias("cidade")).distinct()


def plan_activities(planos: DataFrame) -> DataFrame:
    """Distinct (nome_plano, cnae) items of each plan's activity list."""
    return planos.select("nome_plano", F.explode("cnaes").alias("cnae")).distinct()


def resolve_cities(planos: DataFrame, municipios: DataFrame) -> DataFrame:
    """(nome_plano, cidade, id) for every city id whose name equals a plan city exactly.

    There is no state test here, so a name used in several states gives
    several ids; the scope's state test separates them later.
    """
    cities = plan_cities(planos)
    return (cities.join(municipios.select(F.col("descricao").alias("cidade"), "id"), "cidade", "inner")
            .select("nome_plano", "cidade", "id")
            .distinct())


def plan_city_keys(planos: DataFrame, municipios: DataFrame) -> DataFrame:
    """Distinct (nome_plano, uf, cod_municipio) of the plans' resolved cities."""
    cities = plan_cities(planos)
    return (cities.join(municipios.select(F.col("descricao").alias("cidade"),
                                          F.col("id").alias("cod_municipio")), "cidade", "inner")
            .select("nome_plano", "uf", "cod_municipio")
            .distinct())


def in_plan_cities(estabelecimentos: DataFrame, planos: DataFrame, municipios: DataFrame) -> DataFrame:
    """Establishments in the cities of each plan, with nome_plano; the plans' states are filtered in the scan."""
    states = [r.uf for r in planos.where(F.col("uf").isNotNull()).select("uf").distinct().collect()]
    cities = materialize(plan_city_keys(planos, municipios), "plan-cities")
    return estabelecimentos.where(F.col("uf").isin(states)).join(cities, ["uf", "cod_municipio"])


def select_scope(estabelecimentos: DataFrame, planos: DataFrame, municipios: DataFrame,
                 columns: list[str] | None = None) -> DataFrame:
    """Every (plan, establishment) pair in scope: nome_plano and the stored `columns` (all if None).

    One row per (nome_plano, cnpj): repeated input rows count once (rows that
    share a cnpj are copies). An establishment in two overlapping plans gives
    two rows. The registry is scanned once, with the plans' states and
    activities filtered in the scan; only in-scope rows with the wanted
    columns are shuffled for the de-duplication.
    """
    columns = columns or estabelecimentos.columns
    activities = materialize(plan_activities(planos).withColumnRenamed("cnae", "cnae_fiscal"), "plan-activities")
    codes = [r.cnae_fiscal for r in activities.select("cnae_fiscal").distinct().dropna().collect()]
    scoped = (in_plan_cities(estabelecimentos, planos, municipios).where(F.col("cnae_fiscal").isin(codes))
              .join(activities, ["nome_plano", "cnae_fiscal"]))
    return scoped.select("nome_plano", *columns).dropDuplicates(["nome_plano", "cnpj"])


def multi_plan_scope(estabelecimentos: DataFrame, planos: DataFrame, municipios: DataFrame) -> DataFrame:
    """nome_plano and the stored cnpj, cnpj_basico, cod_municipio, cnae_fiscal, uf per scope row."""
    return select_scope(estabelecimentos, planos, municipios,
                        ["cnpj", "cnpj_basico", "cod_municipio", "cnae_fiscal", "uf"])


def plan_scope(estabelecimentos: DataFrame, planos: DataFrame, municipios: DataFrame,
               nome_plano: str) -> DataFrame:
    """The scope of one plan: stored cnpj, cnpj_basico, cod_municipio, cnae_fiscal, uf, situacao."""
    one = planos.where(F.col("nome_plano") == nome_plano)
    return select_scope(estabelecimentos, one, municipios,
                        ["cnpj", "cnpj_basico", "cod_municipio", "cnae_fiscal", "uf", "situacao"]).drop("nome_plano")


def secondary_items(c: str = "cnae_fiscal_secundaria") -> F.Column:
    """A secondary-activity list split on commas, blanks around items removed, empties dropped."""
    parts = F.transform(F.split(F.col(c), ","), lambda x: F.trim(x))
    return F.coalesce(F.filter(parts, lambda x: x != ""), F.array().cast("array<string>"))


def secondary_activity_scope(estabelecimentos: DataFrame, planos: DataFrame,
                             municipios: DataFrame) -> DataFrame:
    """Scope widened to establishments whose secondary activities include a plan code.

    Rows are first narrowed to the plans' cities, so only candidate
    establishments have their lists exploded.
    """
    acts = materialize(plan_activities(planos).withColumnRenamed("cnae", "code"), "plan-activities")
    cand = in_plan_cities(estabelecimentos, planos, municipios)
    codes = cand.select(
        "nome_plano", "cnpj",
        F.explode(F.array_union(
            F.array(F.struct(F.col("cnae_fiscal").alias("code"), F.lit(True).alias("primary"))),
            F.transform(secondary_items(), lambda x: F.struct(x.alias("code"), F.lit(False).alias("primary"))),
        )).alias("item"))
    matched = (codes.select("nome_plano", "cnpj", "item.code", "item.primary")
               .join(acts, ["nome_plano", "code"], "inner"))
    return (matched.groupBy("nome_plano", "cnpj")
            .agg(F.max(F.col("primary")).alias("by_primary"),
                 F.max(~F.col("primary")).alias("by_secondary")))


def plan_overlap(scope: DataFrame) -> DataFrame:
    """Establishments in the scope of two or more plans, with the sorted plan names."""
    return (scope.groupBy("cnpj")
            .agg(F.array_sort(F.collect_set("nome_plano")).alias("planos_cobertos"))
            .withColumn("n_planos", F.size("planos_cobertos").cast("bigint"))
            .where(F.col("n_planos") >= 2))


def plan_validation(planos: DataFrame, municipios: DataFrame, cnaes: DataFrame) -> DataFrame:
    """Plan items that cannot select anything, one row per (nome_plano, tipo, item).

    tipo is 'cidade_desconhecida' (no city has that exact name),
    'cnae_desconhecido' (no activity has that code), 'item_repetido' (an item
    repeated within one list) or 'lista_vazia' (item names the empty list).
    """
    cities = planos.select("nome_plano", F.explode("cidades").alias("item"))
    acts = planos.select("nome_plano", F.explode("cnaes").alias("item"))
    unknown_city = (cities.join(municipios.select(F.col("descricao").alias("item")), "item", "left_anti")
                    .select("nome_plano", F.lit("cidade_desconhecida").alias("tipo"), "item"))
    unknown_act = (acts.join(cnaes.select(F.col("id").alias("item")), "item", "left_anti")
                   .select("nome_plano", F.lit("cnae_desconhecido").alias("tipo"), "item"))
    repeated = (cities.withColumn("lista", F.lit("cidades"))
                .unionByName(acts.withColumn("lista", F.lit("cnaes")))
                .groupBy("nome_plano", "lista", "item").count()
                .where(F.col("count") > 1)
                .select("nome_plano", F.lit("item_repetido").alias("tipo"), "item"))
    empty = planos.select(
        "nome_plano",
        F.explode(F.array_compact(F.array(
            F.when(F.coalesce(F.size("cidades"), F.lit(0)) <= 0, F.lit("cidades")),
            F.when(F.coalesce(F.size("cnaes"), F.lit(0)) <= 0, F.lit("cnaes"))))).alias("item"),
    ).select("nome_plano", F.lit("lista_vazia").alias("tipo"), "item")
    return unknown_city.unionByName(unknown_act).unionByName(repeated).unionByName(empty).distinct()
