"""A tiny hand-made registry (plan 760 of state BA) with hand-derived expected values.

Every row here is made up for the tests; ids are shortened for reading.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from segmenta.schemas import TABLE_SCHEMAS
from segmenta.sources.registry import Registry

PLAN_CITIES = ["ANDARAI", "CASTRO ALVES", "LENCOIS", "MUCUGE", "RAFAEL JAMBEIRO", "RUY BARBOSA"]
PLAN_CNAES = ["0159802", "4771704", "4789004", "7500100", "8011102", "9609207", "9609208"]

# (cnpj, cnpj_basico, situacao, motivo, data_inicio_ativ, cnae_fiscal, cod_municipio, uf)
ESTABLISHMENTS = [
    ("0101", "01", "ATIVA", "00", "2024-08-15", "7500100", "0001", "BA"),
    ("0102", "01", "BAIXADA", "01", "2024-09-15", "4789004", "0002", "BA"),
    ("0103", "01", "ATIVA", "00", "2024-09-01", "7500100", "0004", "BA"),
    ("0201", "02", "ATIVA", "00", "2024-09-16", "0159802", "0001", "BA"),
    ("0301", "03", "INAPTA", "99", "2024-08-14", "9609208", "0002", "BA"),
    ("0401", "04", "ATIVA", "00", "2019-05-05", "8011102", "0001", "BA"),
    ("0501", "05", "ATIVA", "00", "2020-01-10", "4771704", "0002", "BA"),
    ("0601", "06", "ATIVA", "00", "2024-09-01", "7500100", "0003", "SP"),
    ("0701", "07", "ATIVA", "00", "2024-09-01", "4530704", "0001", "BA"),
]

# Expected values of the enriched rows:
# cnpj -> (motivo_situacao, mei, capital_social, ordenando, qtd_socios, nome_socio,
#          empregados_porte_BI, empregados_both_BI)
EXPECTED = {
    "0101": ("SEM MOTIVO", "Não", 10000, 1, 6, "SOCIO B", "01 a 09 (Micro Empresa)", "7"),
    "0102": ("EXTINCAO", "Não", 10000, 1, 6, "SOCIO B", "01 a 09 (Micro Empresa)", "01 a 09 (Micro Empresa)"),
    "0201": ("SEM MOTIVO", "Sim", 0, 1, 1, None, "00 (MEI)", "00 (MEI)"),
    "0301": (None, "Não", 10000000001, 12, 1, "SOCIO D", "acima de 50 (Demais)", "0"),
    "0401": ("SEM MOTIVO", "Não", None, 13, 1, None, None, None),
    "0501": ("SEM MOTIVO", "Não", 10001, 2, 1, None, "10 a 49 (Pequeno porte)", "10 a 49 (Pequeno porte)"),
}


def _frame(spark: SparkSession, name: str, rows: list[dict]):
    schema = TABLE_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def golden_registry(spark: SparkSession) -> Registry:
    estab = []
    for cnpj, root, sit, motivo, opened, cnae, city, uf in ESTABLISHMENTS:
        estab.append(dict(cnpj=cnpj, cnpj_basico=root, cnpj_ordem=cnpj[2:], cnpj_dv="00",
                          matriz_filial="FILIAL" if cnpj in ("0102", "0103") else "MATRIZ",
                          situacao=sit, motivo_situacao=motivo, data_inicio_ativ=opened,
                          cnae_fiscal=cnae, cod_municipio=city, uf=uf))
    empresas = [
        dict(cnpj_basico="01", razao_social="CLINICA ALFA LTDA", capital_social="10000.99", porte="MICRO EMPRESA"),
        dict(cnpj_basico="02", razao_social="PESSOA EXEMPLO 12345678901", capital_social="0",
             porte="MICRO EMPRESA"),
        dict(cnpj_basico="03", razao_social="CANIL BETA SA", capital_social="10000000001", porte="DEMAIS"),
        dict(cnpj_basico="04", razao_social="GAMA LTDA", capital_social=None, porte="NAO INFORMADO"),
        dict(cnpj_basico="05", razao_social="DELTA LTDA", capital_social="10001", porte="PEQUENO PORTE"),
    ]
    socios = [
        dict(cnpj="0101", cnpj_basico="01", tipo_socio="2", nome_socio="SOCIO C", data_entrada="2021-01-01"),
        dict(cnpj="0101", cnpj_basico="01", tipo_socio="2", nome_socio="SOCIO B", data_entrada="2020-01-01"),
        dict(cnpj="0101", cnpj_basico="01", tipo_socio="2", nome_socio="SOCIO A", data_entrada=None),
        dict(cnpj="0301", cnpj_basico="03", tipo_socio="2", nome_socio="SOCIO D", data_entrada="2018-03-01"),
    ]
    municipios = [dict(id="0001", descricao="ANDARAI"), dict(id="0002", descricao="LENCOIS"),
                  dict(id="0003", descricao="LENCOIS"), dict(id="0004", descricao="SALVADOR")]
    motivos = [dict(motivo_situacao=0, descricao="SEM MOTIVO"), dict(motivo_situacao=1, descricao="EXTINCAO")]
    rais = [dict(cnpj_raiz="01", cnpj="0101", qtd_vinculos_ativos=7),
            dict(cnpj_raiz="01", cnpj="0101", qtd_vinculos_ativos=3),
            dict(cnpj_raiz="01", cnpj="0103", qtd_vinculos_ativos=40),
            dict(cnpj_raiz="03", cnpj="0301", qtd_vinculos_ativos=0)]
    snapshot = [dict(cnpj=c, situacao=s, nome_plano="760", run_month="2024-09")
                for c, s in [("0101", "Ativa"), ("0102", "Ativa"), ("0301", "Inapta"), ("0901", "Ativa")]]
    planos = [dict(nome_plano="760", cidades=PLAN_CITIES, cnaes=PLAN_CNAES, uf="BA")]
    return Registry(
        estabelecimentos=_frame(spark, "estabelecimentos", estab),
        empresas=_frame(spark, "empresas", empresas),
        simples=_frame(spark, "simples", []),
        socios=_frame(spark, "socios", socios),
        municipios=_frame(spark, "municipios", municipios),
        cnaes=_frame(spark, "cnaes", []),
        naturezas_juridicas=_frame(spark, "naturezas_juridicas", []),
        qualificacoes=_frame(spark, "qualificacoes", []),
        motivos=_frame(spark, "motivos", motivos),
        rais=_frame(spark, "rais", rais),
        snapshot=_frame(spark, "snapshot", snapshot),
        planos=_frame(spark, "planos", planos),
    )
