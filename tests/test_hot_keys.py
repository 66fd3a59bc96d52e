"""Hot groups: one company holding most establishments and partners stays exact."""

from pyspark.sql import functions as F

from registry_fixture import golden_registry
from segmenta.operators.enrich import company_table
from segmenta.operators.partners import partner_count, representative_partner
from segmenta.operators.scope import select_scope
from segmenta.plans.enriched import enriched_establishments
from segmenta.session import materialize

BRANCHES = 3000
PARTNERS = 400


def hot_registry(spark):
    # Made-up rows: root "99" has BRANCHES in-scope branches and PARTNERS partners,
    # each partner row repeated twice; the small hand-made registry is kept too.
    reg = golden_registry(spark)
    branches = (spark.range(BRANCHES)
                .select(F.lit("99").alias("cnpj_basico"),
                        F.format_string("99%06d", "id").alias("cnpj"),
                        F.lit("ATIVA").alias("situacao"), F.lit("00").alias("motivo_situacao"),
                        F.lit("20200101").alias("data_inicio_ativ"), F.lit("7500100").alias("cnae_fiscal"),
                        F.lit("0001").alias("cod_municipio"), F.lit("BA").alias("uf")))
    estab = reg.estabelecimentos.unionByName(branches, allowMissingColumns=True)
    estab = estab.unionByName(estab.where(F.col("cnpj_basico") == "99"))
    partners = (spark.range(PARTNERS)
                .select(F.format_string("P%05d", "id").alias("cnpj"), F.lit("99").alias("cnpj_basico"),
                        F.lit("2").alias("tipo_socio"), F.format_string("SOCIO %05d", "id").alias("nome_socio"),
                        F.format_string("2019%04d", (F.col("id") % 12 + 1) * 100 + 1).alias("data_entrada")))
    socios = reg.socios.unionByName(partners, allowMissingColumns=True)
    socios = socios.unionByName(socios.where(F.col("cnpj_basico") == "99"))
    empresas = reg.empresas.unionByName(
        spark.createDataFrame([("99", "REDE NACIONAL SA", "5000000", "DEMAIS")],
                              "cnpj_basico string, razao_social string, capital_social string, porte string"),
        allowMissingColumns=True)
    rais = reg.rais.unionByName(branches.select("cnpj", F.lit(5).cast("bigint").alias("qtd_vinculos_ativos"))
                                .union(branches.select("cnpj", F.lit(9).cast("bigint"))),
                                allowMissingColumns=True)
    return reg.replace(estabelecimentos=estab, socios=socios, empresas=empresas, rais=rais)


def test_hot_root_counts_are_exact(spark):
    reg = hot_registry(spark)
    scope = select_scope(reg.estabelecimentos, reg.planos, reg.municipios)
    counts = {r.cnpj_basico: r.qtd_socios for r in partner_count(scope, reg.socios).collect()}
    assert counts["99"] == BRANCHES * PARTNERS
    assert counts["01"] == 6
    first = {r.cnpj_basico: r.nome_socio for r in representative_partner(reg.socios).collect()}
    assert first["99"] == "SOCIO 00000"


def test_hot_root_report_rows(spark):
    reg = hot_registry(spark)
    rows = enriched_establishments(reg).where(F.col("cnpj_basico") == "99")
    agg = rows.agg(F.count(F.lit(1)).alias("n"), F.countDistinct("cnpj").alias("ids"),
                   F.min("qtd_socios").alias("lo"), F.max("qtd_socios").alias("hi"),
                   F.min("numero_empregados_rais_2021").alias("h")).first()
    assert (agg.n, agg.ids) == (BRANCHES, BRANCHES)
    assert agg.lo == agg.hi == BRANCHES * PARTNERS
    assert agg.h == 9


def test_the_join_with_the_company_table_is_split_for_a_hot_root(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "20",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20KB",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB"}
    before = {k: spark.conf.get(k) for k in settings}
    reg = hot_registry(spark)
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        # Made-up rows: many small companies beside the hot one, over several input files.
        small = spark.range(4000).select(
            F.format_string("S%05d", "id").alias("cnpj_basico"), F.format_string("S%08d", "id").alias("cnpj"))
        rows = reg.estabelecimentos.unionByName(small, allowMissingColumns=True).repartition(16)
        rows = materialize(rows, "establishments")
        companies = company_table(reg)
        joined = rows.join(companies, "cnpj_basico", "left")
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
