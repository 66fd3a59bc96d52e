"""Establishment enrichment: company, tax-regime and lookup descriptions.

Company-level tables are joined to each other first, one row per company, and
written; the establishments then join that table once. A chain with a large
share of all establishments is split over tasks there by adaptive execution,
which it doesn't do for several joins in a row on the same key. Fixed-size
lookups are joined without hints, so Spark broadcasts them under its threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmenta.schemas import ESTABELECIMENTOS_COLUMNS, SIMPLES_COLUMNS
from segmenta.session import materialize
from segmenta.sources.registry import Registry


def company_columns(empresas: DataFrame) -> DataFrame:
    """empresas with its codes renamed so descriptions can take the report names."""
    return empresas.select(
        "cnpj_basico", "razao_social",
        F.col("natureza_juridica").alias("natureza_juridica_codigo"),
        "qualif_resp",
        F.col("capital_social").alias("capital_social_texto"),
        F.col("porte").alias("porte_texto"),
        "ente_federativo")


def describe(df: DataFrame, lookup: DataFrame, code: str, name: str) -> DataFrame:
    """Left-join `lookup`'s descricao as column `name`, matching its id to `code` exactly."""
    return df.join(lookup.select(F.col("id").alias(code), F.col("descricao").alias(name)), code, "left")


def company_table(reg: Registry, roots: DataFrame | None = None, partners: DataFrame | None = None) -> DataFrame:
    """One written row per company: its stored columns, tax regime and, if given, `partners` columns.

    With `roots` (cnpj_basico and any more columns, such as a plan and its
    branches) there is one row for each of its rows; else one per company in any table.
    """
    tables = [company_columns(reg.empresas), reg.simples.select(*SIMPLES_COLUMNS)] + ([partners] if partners else [])
    how = "full" if roots is None else "left"
    if roots is None:
        out = tables.pop(0)
    else:
        # Narrowed first, so a plan of a few cities doesn't shuffle every company.
        out, wanted = roots, roots.select("cnpj_basico").distinct()
        tables = [t.join(wanted, "cnpj_basico", "left_semi") for t in tables]
    for table in tables:
        out = out.join(table, "cnpj_basico", how)
    return materialize(out, "companies")


def establishment_enrichment(scope: DataFrame, reg: Registry, companies: DataFrame | None = None) -> DataFrame:
    """Raw enrichment of scope rows: one output row per input row, nothing decoded.

    Adds the company's stored columns, the six simples columns, and the descriptions
    cnae, natureza_juridica, municipio, qualificacao_responsavel and pais (null
    without a country table). Every value is stored text, dates too. `companies` is
    a `company_table`, by plan if it has nome_plano; its further columns come last.
    """
    companies = company_table(reg) if companies is None else companies
    keys = [c for c in ("nome_plano", "cnpj_basico") if c in companies.columns]
    out = scope.join(companies, keys, "left")
    out = describe(out, reg.cnaes, "cnae_fiscal", "cnae")
    out = describe(out, reg.naturezas_juridicas, "natureza_juridica_codigo", "natureza_juridica")
    out = describe(out, reg.municipios, "cod_municipio", "municipio")
    out = describe(out, reg.qualificacoes, "qualif_resp", "qualificacao_responsavel")
    out = decode_countries(out, reg.paises)
    lead = ["nome_plano"] if "nome_plano" in scope.columns else []
    # Columns the caller added to the scope or company rows are carried through at the end.
    named = {"nome_plano", *ESTABELECIMENTOS_COLUMNS, *company_columns(reg.empresas).columns, *SIMPLES_COLUMNS}
    carried = [c for c in dict.fromkeys(scope.columns + companies.columns) if c not in named]
    return out.select(
        *lead, *ESTABELECIMENTOS_COLUMNS,
        "razao_social", "natureza_juridica_codigo", "qualif_resp", "capital_social_texto",
        "porte_texto", "ente_federativo", *SIMPLES_COLUMNS[1:],
        "cnae", "natureza_juridica", "municipio", "qualificacao_responsavel", "pais", *carried)


def decode_countries(df: DataFrame, paises: DataFrame | None, column: str = "pais") -> DataFrame:
    """Add the country name of cod_pais from a (id, descricao) lookup; null without one."""
    if paises is None:
        return df.withColumn(column, F.lit(None).cast("string"))
    return describe(df, paises, "cod_pais", column)
