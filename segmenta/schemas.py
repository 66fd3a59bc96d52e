"""Declared schemas of the registry tables and the column layouts of the reports.

Every id, code and date of the registry is text: leading zeros matter and no
type is ever inferred. Tables are bound to these schemas by column name.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()


def _text(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, S, True) for n in names])


ESTABELECIMENTOS_COLUMNS = [
    "cnpj_basico", "cnpj_ordem", "cnpj_dv", "matriz_filial", "nome_fantasia",
    "situacao", "data_situacao", "motivo_situacao", "nm_cidade_exterior", "cod_pais",
    "data_inicio_ativ", "cnae_fiscal", "cnae_fiscal_secundaria", "tipo_logradouro",
    "logradouro", "numero", "complemento", "bairro", "cep", "uf", "cod_municipio",
    "ddd_1", "telefone_1", "ddd_2", "telefone_2", "ddd_fax", "num_fax", "email",
    "sit_especial", "data_sit_especial", "cnpj",
]
EMPRESAS_COLUMNS = [
    "cnpj_basico", "razao_social", "natureza_juridica", "qualif_resp",
    "capital_social", "porte", "ente_federativo",
]
SIMPLES_COLUMNS = [
    "cnpj_basico", "opcao_simples", "data_opcao", "data_exclusao", "opcao_mei",
    "data_opcao_mei", "data_exclusao_mei",
]
SOCIOS_COLUMNS = [
    "cnpj", "cnpj_basico", "tipo_socio", "nome_socio", "cnpj_cpf_socio",
    "qualificacao_socio", "data_entrada", "cod_pais", "cpf_representante_legal",
    "nome_representante_legal", "qualificacao_rep_legal", "faixa_etaria",
]

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "estabelecimentos": _text(*ESTABELECIMENTOS_COLUMNS),
    "empresas": _text(*EMPRESAS_COLUMNS),
    "simples": _text(*SIMPLES_COLUMNS),
    "socios": _text(*SOCIOS_COLUMNS),
    "municipios": _text("id", "descricao"),
    "cnaes": _text("id", "descricao"),
    "naturezas_juridicas": _text("id", "descricao"),
    "qualificacoes": _text("id", "descricao"),
    "paises": _text("id", "descricao"),
    "motivos": T.StructType([
        T.StructField("motivo_situacao", L, True),
        T.StructField("descricao", S, True),
    ]),
    "rais": T.StructType([
        T.StructField("cnpj_raiz", S, True),
        T.StructField("cnpj", S, True),
        T.StructField("qtd_vinculos_ativos", L, True),
    ]),
    "snapshot": _text("cnpj", "situacao", "nome_plano", "run_month"),
    "planos": T.StructType([
        T.StructField("nome_plano", S, True),
        T.StructField("cidades", T.ArrayType(S, True), True),
        T.StructField("cnaes", T.ArrayType(S, True), True),
        T.StructField("uf", S, True),
    ]),
}

# The full report's 55 columns, in report order.
FULL_REPORT_COLUMNS = [
    "cnpj", "nome_fantasia", "razao_social", "mei", "data_inicio_ativ", "situacao",
    "motivo_situacao", "capital_social", "cnae", "cnae_fiscal", "cnae_fiscal_secundaria",
    "natureza_juridica", "matriz_filial", "porte", "empregados_porte_BI",
    "numero_empregados_rais_2021", "municipio", "tipo_logradouro", "logradouro", "numero",
    "complemento", "bairro", "cep", "uf", "ddd_1", "telefone_1", "ddd_2", "telefone_2",
    "ddd_fax", "num_fax", "email", "data_situacao", "opcao_simples", "data_opcao",
    "data_exclusao", "opcao_mei", "data_opcao_mei", "data_exclusao_mei",
    "qualificacao_responsavel", "cnpj_basico", "cnpj_ordem", "cnpj_dv", "nm_cidade_exterior",
    "sit_especial", "data_sit_especial", "qtd_socios", "tipo_socio", "nome_socio",
    "cnpj_cpf_socio", "qualificacao_socio", "data_entrada", "cpf_representante_legal",
    "nome_representante_legal", "qualificacao_rep_legal", "faixa_etaria",
]

# The BI report's 38 columns, in report order.
BI_REPORT_COLUMNS = [
    "cnpj", "nome_fantasia", "razao_social", "mei", "data_inicio_ativ", "situacao",
    "capital_social", "cnae", "cnae_fiscal", "cnae_fiscal_secundaria", "natureza_juridica",
    "matriz_filial", "porte", "numero_empregados_rais_2021", "faixa_capital_social",
    "numero_empregados_por_porte", "empregados_both_BI", "empregados_porte_BI", "municipio",
    "tipo_logradouro", "logradouro", "numero", "complemento", "bairro", "uf", "cep", "email",
    "telefone_1", "telefone_2", "data_situacao", "opcao_simples", "data_opcao",
    "data_exclusao", "opcao_mei", "data_opcao_mei", "data_exclusao_mei", "qtd_socios",
    "nome_socio",
]

# Typed (non-text) report columns; every other report column is text.
REPORT_TYPES: dict[str, T.DataType] = {
    "data_inicio_ativ": T.DateType(),
    "capital_social": L,
    "numero_empregados_rais_2021": L,
    "qtd_socios": L,
}


def report_schema(columns: list[str], overrides: dict[str, T.DataType] | None = None,
                  extra: list[str] = ()) -> T.StructType:
    """Schema of a report made of `columns` plus text columns `extra`."""
    types = dict(REPORT_TYPES)
    types.update(overrides or {})
    fields = [T.StructField(c, types.get(c, S), True) for c in columns]
    fields += [T.StructField(c, S, True) for c in extra]
    return T.StructType(fields)
