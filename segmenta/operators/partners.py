"""Partners: expansion, the reports' partner count and the representative partner.

Everything here aggregates before it joins. A company with many partners or
many in-scope branches is reduced by partial (map-side) aggregation, so no
single task receives a whole hot group, and no branch x partner product is
ever built except in `partner_rows`, whose output is that product by definition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmenta.schemas import SOCIOS_COLUMNS

# Order that picks the representative partner: earliest entry date first,
# then the other columns, each ascending by text with nulls last.
REPRESENTATIVE_ORDER = [
    "data_entrada", "nome_socio", "cnpj_cpf_socio", "tipo_socio", "qualificacao_socio",
    "cod_pais", "cpf_representante_legal", "nome_representante_legal",
    "qualificacao_rep_legal", "faixa_etaria", "cnpj",
]


def distinct_partners(socios: DataFrame) -> DataFrame:
    """socios without exact repeated rows."""
    return socios.select(*SOCIOS_COLUMNS).distinct()


def _first_row_key() -> F.Column:
    # Struct ordering compares fields left to right; (is null, value) pairs put
    # nulls last for every column of the order.
    parts = []
    for c in REPRESENTATIVE_ORDER:
        parts += [F.col(c).isNull().alias(f"{c}__null"), F.col(c).alias(c)]
    return F.struct(*parts)


def partner_summary(socios: DataFrame) -> DataFrame:
    """One row per company root with partners: qtd_socios_real and the representative row.

    `min` over an ordered struct is a combinable aggregate, so each map task
    keeps only its local first row per root before the shuffle.
    """
    rows = distinct_partners(socios)
    agg = rows.groupBy("cnpj_basico").agg(
        F.count(F.lit(1)).alias("qtd_socios_real"),
        F.min(_first_row_key()).alias("first"))
    return agg.select("cnpj_basico", "qtd_socios_real",
                      *[F.col(f"first.{c}").alias(c) for c in REPRESENTATIVE_ORDER])


def representative_partner(socios: DataFrame) -> DataFrame:
    """The whole first partner row of every root, in the stored column order."""
    return partner_summary(socios).select(*SOCIOS_COLUMNS)


def partner_count_exact(empresas: DataFrame, socios: DataFrame) -> DataFrame:
    """Every company's number of distinct partner rows, 0 when it has none."""
    counts = distinct_partners(socios).groupBy("cnpj_basico").agg(
        F.count(F.lit(1)).alias("qtd_socios_real"))
    return (empresas.select("cnpj_basico")
            .join(counts, "cnpj_basico", "left")
            .select("cnpj_basico", F.coalesce("qtd_socios_real", F.lit(0)).cast("bigint")
                    .alias("qtd_socios_real")))


def branches_per_root(scope: DataFrame) -> DataFrame:
    """(nome_plano, cnpj_basico, estabelecimentos): in-scope establishments per plan and root."""
    return scope.groupBy("nome_plano", "cnpj_basico").agg(
        F.count(F.lit(1)).alias("estabelecimentos"))


def report_partner_count(branches: F.Column, partners: F.Column) -> F.Column:
    """The reports' qtd_socios: branches x max(partners, 1).

    The reports count the rows of the branch x partner expansion, so a root
    with no partner counts its branches, and two branches with three partners
    count 6.
    """
    return (branches * F.greatest(F.coalesce(partners, F.lit(0)), F.lit(1))).cast("bigint")


def partner_count(scope: DataFrame, socios: DataFrame) -> DataFrame:
    """qtd_socios per plan and root with in-scope establishments."""
    roots = scope.select("cnpj_basico").distinct()
    per_root = distinct_partners(socios.join(roots, "cnpj_basico", "left_semi")) \
        .groupBy("cnpj_basico").agg(F.count(F.lit(1)).alias("p"))
    return (branches_per_root(scope)
            .join(per_root, "cnpj_basico", "left")
            .select("nome_plano", "cnpj_basico",
                    report_partner_count(F.col("estabelecimentos"), F.col("p")).alias("qtd_socios")))


def partner_rows(scope: DataFrame, socios: DataFrame, qualificacoes: DataFrame) -> DataFrame:
    """One row per plan, in-scope establishment and distinct partner of its company.

    A root without partners gives one row with null partner columns. The
    partner's role is decoded as qualificacao_socio_descricao. Partners are
    narrowed to the scope's roots before they are de-duplicated.
    """
    roots = scope.select("cnpj_basico").distinct()
    partners = distinct_partners(socios.join(roots, "cnpj_basico", "left_semi")).drop("cnpj")
    roles = qualificacoes.select(F.col("id").alias("qualificacao_socio"),
                                 F.col("descricao").alias("qualificacao_socio_descricao"))
    out = (scope.select("nome_plano", "cnpj", "cnpj_basico")
           .join(partners, "cnpj_basico", "left")
           .join(roles, "qualificacao_socio", "left"))
    return out.select("nome_plano", "cnpj", "cnpj_basico", *[c for c in SOCIOS_COLUMNS if c not in
                                                             ("cnpj", "cnpj_basico")],
                      "qualificacao_socio_descricao")


def roots_without_partner(scope: DataFrame, socios: DataFrame) -> DataFrame:
    """Roots in a plan's scope with no partner on record, with their in-scope branch count."""
    return branches_per_root(scope).join(socios.select("cnpj_basico"), "cnpj_basico", "left_anti") \
        .select("nome_plano", "cnpj_basico", F.col("estabelecimentos").cast("bigint"))


def multi_branch_roots(scope: DataFrame, socios: DataFrame) -> DataFrame:
    """Roots with two or more in-scope establishments in one plan, with both partner counts."""
    multi = branches_per_root(scope).where(F.col("estabelecimentos") >= 2)
    roots = multi.select("cnpj_basico").distinct()
    real = distinct_partners(socios.join(roots, "cnpj_basico", "left_semi")) \
        .groupBy("cnpj_basico").agg(F.count(F.lit(1)).alias("socios_reais"))
    return (multi.join(real, "cnpj_basico", "left")
            .select("nome_plano", "cnpj_basico",
                    F.col("estabelecimentos").cast("bigint"),
                    F.coalesce("socios_reais", F.lit(0)).cast("bigint").alias("socios_reais"),
                    report_partner_count(F.col("estabelecimentos"), F.col("socios_reais"))
                    .alias("qtd_socios")))
