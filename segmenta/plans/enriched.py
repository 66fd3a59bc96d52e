"""Enriched establishments: every plan's in-scope establishments with all report columns.

This is the table the four reports are cut from. It is built as one lazy plan:

1. scope: the registry joined to the plans' cities and activities (map-only), then
   de-duplicated per (plan, cnpj) and materialized once in the shared work
   folder, since the final join, the branch counts and the semi-joins all read it;
2. company, tax-regime and partner data and the branch counts joined to one
   written table with a row per plan and company;
3. the yearly headcount joined on cnpj after de-duplication, then the company table once;
4. reason, city, activity, legal-form and role descriptions from fixed-size
   lookups, which Spark broadcasts under its size threshold;
5. label decoding and classification as native column expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmenta.functions.capital import capital_band, capital_band_rank, truncate_capital
from segmenta.functions.codes import reason_code
from segmenta.functions.dates import parse_opening_date
from segmenta.functions.headcount import best_headcount, headcount_band
from segmenta.functions.labels import decode_yes_no, title_case
from segmenta.functions.mei import mei_flag
from segmenta.operators.enrich import company_columns, company_table, establishment_enrichment
from segmenta.operators.headcount import attach_headcount
from segmenta.operators.partners import branches_per_root, partner_summary, report_partner_count
from segmenta.operators.scope import select_scope
from segmenta.schemas import FULL_REPORT_COLUMNS
from segmenta.session import materialize
from segmenta.sources.registry import Registry

# Columns the enriched table carries beyond the full report's 55.
EXTRA_COLUMNS = ["faixa_capital_social", "ordenando_capital_social",
                 "numero_empregados_por_porte", "empregados_both_BI", "pais", "uf_plano"]

PARTNER_COLUMNS = ["tipo_socio", "nome_socio", "cnpj_cpf_socio", "qualificacao_socio",
                   "data_entrada", "cpf_representante_legal", "nome_representante_legal",
                   "qualificacao_rep_legal", "faixa_etaria"]


def _reasons(motivos: DataFrame) -> DataFrame:
    return motivos.select(F.col("motivo_situacao").alias("motivo_int"),
                          F.col("descricao").alias("motivo_descricao"))


def _roles(qualificacoes: DataFrame) -> DataFrame:
    return qualificacoes.select(F.col("id").alias("qualificacao_socio"),
                                F.col("descricao").alias("qualificacao_socio_descricao"))


def decode_labels(df: DataFrame, motivos: DataFrame) -> DataFrame:
    """Decode and classify an enriched table in place (columns keep report names).

    Expects the raw enrichment columns with city names decoded; parses the opening date and adds
    mei, capital band and rank, headcount band and status-reason description.
    """
    out = df.withColumn("motivo_int", reason_code("motivo_situacao")) \
        .join(_reasons(motivos), "motivo_int", "left")
    # Values used by several columns are computed once in their own projection.
    out = out.withColumns({"capital_num": truncate_capital("capital_social_texto"),
                           "porte_tc": title_case("porte_texto"),
                           "mei_flag": mei_flag("razao_social")})
    capital, porte, mei = F.col("capital_num"), F.col("porte_tc"), F.col("mei_flag")
    return out.withColumns({
        "situacao": title_case("situacao"),
        "data_inicio_ativ": parse_opening_date("data_inicio_ativ"),
        "matriz_filial": title_case("matriz_filial"),
        "porte": porte,
        "opcao_simples": decode_yes_no("opcao_simples"),
        "mei": mei,
        "motivo_situacao": F.col("motivo_descricao"),
        "capital_social": capital,
        "faixa_capital_social": capital_band(capital),
        "ordenando_capital_social": capital_band_rank(capital),
        "empregados_porte_BI": headcount_band(mei, porte),
        "numero_empregados_por_porte": F.lit(""),
    })


def _partner_columns(summary: DataFrame, qualificacoes: DataFrame) -> DataFrame:
    """Per-root partner columns of the reports: the representative row, role decoded."""
    return (summary.join(_roles(qualificacoes), "qualificacao_socio", "left")
            .select("cnpj_basico", "qtd_socios_real",
                    *[F.col("qualificacao_socio_descricao").alias("qualificacao_socio")
                      if c == "qualificacao_socio" else F.col(c) for c in PARTNER_COLUMNS]))


def enrich(scope: DataFrame, reg: Registry, partner_count: str = "report",
           narrow: bool = True) -> DataFrame:
    """Enrich scope rows (one row per input row) into the full report's columns and more.

    partner_count 'report' gives the reports' qtd_socios (branches in the
    plan x max(partners, 1)); 'exact' gives the root's true partner count.
    `narrow` semi-joins the partner and headcount tables to the scope's keys
    first, which pays off when the scope is a small part of the registry.
    """
    socios = reg.socios
    if narrow:
        socios = socios.join(scope.select("cnpj_basico").distinct(), "cnpj_basico", "left_semi")
    summary = _partner_columns(partner_summary(socios), reg.qualificacoes)
    roots = branches_per_root(scope) if partner_count == "report" else None
    companies = company_table(reg, roots, summary)

    # The headcount joins on cnpj first: a scope de-duplicated on cnpj is
    # already partitioned that way, so the wide rows are shuffled once more
    # only, for the company table.
    if reg.rais is not None:
        counted = attach_headcount(scope, reg.rais, narrow=narrow)
    else:
        counted = scope.withColumn("numero_empregados_rais_2021", F.lit(None).cast("bigint"))
    cities = reg.municipios.withColumn("descricao", title_case("descricao"))
    out = establishment_enrichment(counted, reg.replace(municipios=cities), companies)
    if partner_count == "report":
        out = out.withColumn("qtd_socios", report_partner_count(F.col("estabelecimentos"), F.col("qtd_socios_real")))
    else:
        out = out.withColumn("qtd_socios", F.coalesce("qtd_socios_real", F.lit(0)).cast("bigint"))
    out = decode_labels(out, reg.motivos)
    out = out.withColumn("empregados_both_BI",
                         best_headcount("numero_empregados_rais_2021", "empregados_porte_BI"))
    return out


def plan_establishments(reg: Registry, planos: DataFrame | None = None) -> DataFrame:
    """What reports know of in-scope establishments from the registry alone, for summaries.

    nome_plano, cnpj, cnpj_basico, cod_municipio, cnae_fiscal, situacao in
    title case and the parsed data_inicio_ativ; no company-level table is read.
    """
    columns = ["cnpj", "cnpj_basico", "cod_municipio", "cnae_fiscal", "situacao", "data_inicio_ativ"]
    scope = select_scope(reg.estabelecimentos, reg.planos if planos is None else planos, reg.municipios, columns)
    return scope.withColumns({"situacao": title_case("situacao"),
                              "data_inicio_ativ": parse_opening_date("data_inicio_ativ")})


def with_company(establishments: DataFrame, reg: Registry) -> DataFrame:
    """`establishments` with the reports' company columns that need no other table than empresas."""
    decoded = company_columns(reg.empresas).select(
        "cnpj_basico", "razao_social", truncate_capital("capital_social_texto").alias("capital_social"),
        mei_flag("razao_social").alias("mei"), title_case("porte_texto").alias("porte"))
    return (establishments.join(decoded, "cnpj_basico", "left")
            .withColumns({"faixa_capital_social": capital_band("capital_social"),
                          "empregados_porte_BI": headcount_band("mei", "porte")}))


def enriched_establishments(reg: Registry, planos: DataFrame | None = None) -> DataFrame:
    """One row per plan and in-scope establishment, every status, with all report columns.

    Columns: nome_plano, the full report's 55 columns, then faixa_capital_social,
    ordenando_capital_social, numero_empregados_por_porte, empregados_both_BI,
    pais and uf_plano (the plan's state in lower case).
    """
    planos = planos if planos is not None else reg.planos
    scope = materialize(select_scope(reg.estabelecimentos, planos, reg.municipios))
    out = enrich(scope, reg).withColumn("uf_plano", F.lower("uf"))
    return out.select("nome_plano", *FULL_REPORT_COLUMNS, *EXTRA_COLUMNS)


def registry_wide_enrichment(reg: Registry) -> DataFrame:
    """Every distinct establishment of the registry in the full report's 55 columns.

    No plan filter; qtd_socios is the root's true partner count, since a
    branch multiplier needs a plan.
    """
    estab = reg.estabelecimentos.dropDuplicates(["cnpj"])
    out = enrich(estab, reg, partner_count="exact", narrow=False)
    return out.select(*FULL_REPORT_COLUMNS)
