"""The four reports on a tiny hand-made registry with hand-derived expected values."""

from pyspark.sql import functions as F

from registry_fixture import EXPECTED, golden_registry
from segmenta.operators.partners import partner_count_exact
from segmenta.plans import reports as rep
from segmenta.plans.enriched import enriched_establishments
from segmenta.schemas import BI_REPORT_COLUMNS, FULL_REPORT_COLUMNS


def test_enriched_values(spark):
    reg = golden_registry(spark)
    rows = {r.cnpj: r for r in enriched_establishments(reg).collect()}
    assert set(rows) == set(EXPECTED)
    for cnpj, exp in EXPECTED.items():
        r = rows[cnpj]
        got = (r.motivo_situacao, r.mei, r.capital_social, r.ordenando_capital_social, r.qtd_socios,
               r.nome_socio, r.empregados_porte_BI, r.empregados_both_BI)
        assert got == exp, cnpj
    assert rows["0101"].municipio == "Andarai" and rows["0102"].matriz_filial == "Filial"
    assert rows["0101"].numero_empregados_rais_2021 == 7 and rows["0102"].numero_empregados_rais_2021 is None


def test_reports(spark):
    reg = golden_registry(spark)
    e = enriched_establishments(reg)
    full = rep.full_report(e)
    assert full.columns == ["nome_plano"] + FULL_REPORT_COLUMNS
    bi = rep.bi_report(e)
    assert bi.columns == ["nome_plano"] + BI_REPORT_COLUMNS
    assert sorted(r.cnpj for r in bi.collect()) == ["0101", "0201", "0401", "0501"]
    assert {r.numero_empregados_por_porte for r in bi.collect()} == {""}
    new = rep.new_companies(full, "2024-10-20")
    assert sorted((r.cnpj, r.data_inicio_ativ) for r in new.collect()) == \
        [("0101", "15-08-2024"), ("0102", "15-09-2024")]
    gone = rep.newly_inactive(full, reg.snapshot, "2024-10-20")
    assert [r.cnpj for r in gone.collect()] == ["0102"]


def test_true_partner_counts(spark):
    reg = golden_registry(spark)
    got = {r.cnpj_basico: r.qtd_socios_real for r in partner_count_exact(reg.empresas, reg.socios).collect()}
    assert got == {"01": 3, "02": 0, "03": 1, "04": 0, "05": 0}


def test_null_status_counts_as_not_active(spark):
    reg = golden_registry(spark)
    estab = reg.estabelecimentos.withColumn(
        "situacao", F.when(F.col("cnpj") == "0101", F.lit(None)).otherwise(F.col("situacao")))
    full = rep.full_report(enriched_establishments(reg.replace(estabelecimentos=estab)))
    gone = rep.newly_inactive(full, reg.snapshot, "2024-10-20")
    assert sorted(r.cnpj for r in gone.collect()) == ["0101", "0102"]


def test_empty_plan_gives_empty_report_with_full_schema(spark):
    reg = golden_registry(spark)
    planos = reg.planos.withColumn("cnaes", F.array(F.lit("0000000")))
    full = rep.full_report(enriched_establishments(reg, planos))
    assert full.count() == 0
    assert full.columns == ["nome_plano"] + FULL_REPORT_COLUMNS
