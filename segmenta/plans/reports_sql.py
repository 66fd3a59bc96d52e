"""Reference SQL (DuckDB dialect) for the plan reports, used to test the Spark jobs.

Each constant is one standalone query over views named like the registry
tables. The SQL is written the plain way, independent of the Spark plans: it
expands branches x partners and counts the rows for qtd_socios, and picks the
representative partner with a ranking window.
"""

from __future__ import annotations


def _title(expr: str) -> str:
    # Title case per maximal letter run, as the reports show labels.
    return (f"array_to_string(list_transform(regexp_extract_all({expr}, '(\\p{{L}}+|\\P{{L}}+)'), "
            f"lambda x: upper(x[1]) || lower(x[2:])), '')")


def _date(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match({expr}, '[0-9]{{8}}') THEN try_strptime({expr}, '%Y%m%d')::DATE "
            f"WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN try_strptime({expr}, '%Y-%m-%d')::DATE END")


def _capital(expr: str) -> str:
    pat = "'^([+-]?)([0-9]*)(\\.[0-9]*)?$'"
    whole = f"regexp_extract({expr}, {pat}, 2)"
    frac = f"regexp_extract({expr}, {pat}, 3)"
    sign = f"regexp_extract({expr}, {pat}, 1)"
    return (f"CASE WHEN regexp_matches({expr}, {pat}) AND (length({whole}) > 0 OR length({frac}) > 1) "
            f"THEN (CASE WHEN {sign} = '-' THEN -1 ELSE 1 END) * "
            f"TRY_CAST(CASE WHEN length({whole}) > 0 THEN {whole} ELSE '0' END AS BIGINT) END")


_BANDS = [(10_000, "Até R$10 mil"), (20_000, "R$10 mil - 20 mil"), (30_000, "R$20 mil - 30 mil"),
          (40_000, "R$30 mil - 40 mil"), (50_000, "R$40 mil - 50 mil"),
          (100_000, "R$50 mil - 100 mil"), (1_000_000, "R$100 mil - R$1 mi"),
          (10_000_000, "R$1 mi - R$10 mi"), (100_000_000, "R$10 mi - R$100 mi"),
          (1_000_000_000, "R$100 mi - R$1 bi"), (10_000_000_000, "R$1 bi - R$10 bi")]


def _band(expr: str) -> str:
    whens = " ".join(f"WHEN {expr} <= {b} THEN '{label}'" for b, label in _BANDS)
    return f"CASE WHEN {expr} IS NULL THEN 'Não informado' {whens} ELSE 'Acima de R$10 bi' END"


def _band_rank(expr: str) -> str:
    whens = " ".join(f"WHEN {expr} <= {b} THEN {i}" for i, (b, _) in enumerate(_BANDS, start=1))
    return f"CAST(CASE WHEN {expr} IS NULL THEN 13 {whens} ELSE 12 END AS INTEGER)"


_ORDER = ["data_entrada", "nome_socio", "cnpj_cpf_socio", "tipo_socio", "qualificacao_socio",
          "cod_pais", "cpf_representante_legal", "nome_representante_legal",
          "qualificacao_rep_legal", "faixa_etaria", "cnpj"]

ENRICHED_ESTABLISHMENTS_CTE = f"""
WITH plan_city AS (
    SELECT DISTINCT nome_plano, uf, unnest(cidades) AS cidade FROM planos
), plan_act AS (
    SELECT DISTINCT nome_plano, unnest(cnaes) AS cnae FROM planos
), plan_keys AS (
    SELECT DISTINCT c.nome_plano, c.uf, m.id AS cod_municipio, a.cnae AS cnae_fiscal
    FROM plan_city c JOIN municipios m ON m.descricao = c.cidade
    JOIN plan_act a ON a.nome_plano = c.nome_plano
), scope AS (
    SELECT DISTINCT k.nome_plano, e.*
    FROM estabelecimentos e JOIN plan_keys k
      ON e.uf = k.uf AND e.cod_municipio = k.cod_municipio AND e.cnae_fiscal = k.cnae_fiscal
), partners AS (
    SELECT DISTINCT * FROM socios
), expanded AS (
    SELECT s.nome_plano, s.cnpj_basico FROM scope s LEFT JOIN partners p ON p.cnpj_basico = s.cnpj_basico
), qtd AS (
    SELECT nome_plano, cnpj_basico, count(*) AS qtd_socios FROM expanded GROUP BY ALL
), rep AS (
    SELECT * FROM (
        SELECT p.*, row_number() OVER (PARTITION BY cnpj_basico ORDER BY
            {", ".join(c + " ASC NULLS LAST" for c in _ORDER)}) AS rn
        FROM partners p) WHERE rn = 1
), rais_one AS (
    SELECT cnpj, max(qtd_vinculos_ativos) AS n FROM rais GROUP BY cnpj
), joined AS (
    SELECT s.*, em.razao_social, em.natureza_juridica AS nj_code, em.qualif_resp,
           em.capital_social AS capital_text, em.porte AS porte_text,
           si.opcao_simples, si.data_opcao, si.data_exclusao, si.opcao_mei, si.data_opcao_mei,
           si.data_exclusao_mei,
           c.descricao AS cnae, nj.descricao AS natureza_juridica, m.descricao AS municipio_raw,
           q.descricao AS qualificacao_responsavel, mo.descricao AS motivo_desc,
           qtd.qtd_socios, r.tipo_socio, r.nome_socio, r.cnpj_cpf_socio,
           qs.descricao AS qualificacao_socio, r.data_entrada, r.cpf_representante_legal,
           r.nome_representante_legal, r.qualificacao_rep_legal, r.faixa_etaria,
           ro.n AS numero_empregados_rais_2021
    FROM scope s
    LEFT JOIN empresas em ON em.cnpj_basico = s.cnpj_basico
    LEFT JOIN simples si ON si.cnpj_basico = s.cnpj_basico
    LEFT JOIN cnaes c ON c.id = s.cnae_fiscal
    LEFT JOIN naturezas_juridicas nj ON nj.id = em.natureza_juridica
    LEFT JOIN municipios m ON m.id = s.cod_municipio
    LEFT JOIN qualificacoes q ON q.id = em.qualif_resp
    LEFT JOIN motivos mo ON mo.motivo_situacao =
        CASE WHEN regexp_full_match(s.motivo_situacao, '[0-9]+') THEN TRY_CAST(s.motivo_situacao AS BIGINT) END
    LEFT JOIN qtd ON qtd.nome_plano = s.nome_plano AND qtd.cnpj_basico = s.cnpj_basico
    LEFT JOIN rep r ON r.cnpj_basico = s.cnpj_basico
    LEFT JOIN qualificacoes qs ON qs.id = r.qualificacao_socio
    LEFT JOIN rais_one ro ON ro.cnpj = s.cnpj
), decoded AS (
    SELECT *,
        CASE WHEN regexp_matches(razao_social, '...[0-9]{{3}}.[0-9]{{3}}') THEN 'Sim' ELSE 'Não' END AS mei,
        {_title("porte_text")} AS porte,
        {_capital("capital_text")} AS capital_num
    FROM joined
), enriched AS (
    SELECT nome_plano, cnpj, nome_fantasia, razao_social, mei,
        {_date("data_inicio_ativ")} AS data_inicio_ativ,
        {_title("situacao")} AS situacao, motivo_desc AS motivo_situacao,
        capital_num AS capital_social, cnae, cnae_fiscal, cnae_fiscal_secundaria, natureza_juridica,
        {_title("matriz_filial")} AS matriz_filial, porte,
        CASE WHEN mei = 'Sim' THEN '00 (MEI)' WHEN porte = 'Micro Empresa' THEN '01 a 09 (Micro Empresa)'
             WHEN porte = 'Pequeno Porte' THEN '10 a 49 (Pequeno porte)'
             WHEN porte = 'Demais' THEN 'acima de 50 (Demais)' END AS empregados_porte_BI,
        numero_empregados_rais_2021, {_title("municipio_raw")} AS municipio,
        tipo_logradouro, logradouro, numero, complemento, bairro, cep, uf, ddd_1, telefone_1, ddd_2,
        telefone_2, ddd_fax, num_fax, email, data_situacao,
        CASE WHEN opcao_simples = 'S' THEN 'Sim' WHEN opcao_simples = 'N' THEN 'Não' ELSE opcao_simples END
            AS opcao_simples,
        data_opcao, data_exclusao, opcao_mei, data_opcao_mei, data_exclusao_mei,
        qualificacao_responsavel, cnpj_basico, cnpj_ordem, cnpj_dv, nm_cidade_exterior, sit_especial,
        data_sit_especial, qtd_socios, tipo_socio, nome_socio, cnpj_cpf_socio, qualificacao_socio,
        data_entrada, cpf_representante_legal, nome_representante_legal, qualificacao_rep_legal,
        faixa_etaria,
        {_band("capital_num")} AS faixa_capital_social,
        {_band_rank("capital_num")} AS ordenando_capital_social,
        '' AS numero_empregados_por_porte,
        lower(uf) AS uf_plano
    FROM decoded
), enriched_bi AS (
    SELECT *, coalesce(CAST(numero_empregados_rais_2021 AS VARCHAR), empregados_porte_BI)
        AS empregados_both_BI
    FROM enriched
)
"""

_FULL = ("nome_plano, cnpj, nome_fantasia, razao_social, mei, data_inicio_ativ, situacao, "
         "motivo_situacao, capital_social, cnae, cnae_fiscal, cnae_fiscal_secundaria, "
         "natureza_juridica, matriz_filial, porte, empregados_porte_BI, "
         "numero_empregados_rais_2021, municipio, tipo_logradouro, logradouro, numero, "
         "complemento, bairro, cep, uf, ddd_1, telefone_1, ddd_2, telefone_2, ddd_fax, num_fax, "
         "email, data_situacao, opcao_simples, data_opcao, data_exclusao, opcao_mei, "
         "data_opcao_mei, data_exclusao_mei, qualificacao_responsavel, cnpj_basico, cnpj_ordem, "
         "cnpj_dv, nm_cidade_exterior, sit_especial, data_sit_especial, qtd_socios, tipo_socio, "
         "nome_socio, cnpj_cpf_socio, qualificacao_socio, data_entrada, cpf_representante_legal, "
         "nome_representante_legal, qualificacao_rep_legal, faixa_etaria")

_BI = ("nome_plano, cnpj, nome_fantasia, razao_social, mei, data_inicio_ativ, situacao, "
       "capital_social, cnae, cnae_fiscal, cnae_fiscal_secundaria, natureza_juridica, "
       "matriz_filial, porte, numero_empregados_rais_2021, faixa_capital_social, "
       "numero_empregados_por_porte, empregados_both_BI, empregados_porte_BI, municipio, "
       "tipo_logradouro, logradouro, numero, complemento, bairro, uf, cep, email, telefone_1, "
       "telefone_2, data_situacao, opcao_simples, data_opcao, data_exclusao, opcao_mei, "
       "data_opcao_mei, data_exclusao_mei, qtd_socios, nome_socio")

FULL_REPORT_SQL = ENRICHED_ESTABLISHMENTS_CTE + f"SELECT {_FULL} FROM enriched_bi"

BI_REPORT_SQL = ENRICHED_ESTABLISHMENTS_CTE + f"SELECT {_BI} FROM enriched_bi WHERE situacao = 'Ativa'"

NEW_COMPANIES_SQL = ENRICHED_ESTABLISHMENTS_CTE + (
    "SELECT " + _FULL.replace("data_inicio_ativ,", "strftime(data_inicio_ativ, '%d-%m-%Y') AS data_inicio_ativ,", 1)
    + " FROM enriched_bi WHERE data_inicio_ativ BETWEEN DATE '2024-08-15' AND DATE '2024-09-15'")

NEWLY_INACTIVE_SQL = ENRICHED_ESTABLISHMENTS_CTE + (
    f"SELECT {_FULL} FROM enriched_bi e WHERE situacao IS DISTINCT FROM 'Ativa' AND EXISTS ("
    "SELECT 1 FROM snapshot s WHERE s.run_month = '2024-09' AND s.situacao = 'Ativa' "
    "AND s.nome_plano = e.nome_plano AND s.cnpj = e.cnpj)")

_PREVIOUS = ("(SELECT DISTINCT nome_plano, cnpj, situacao FROM snapshot WHERE run_month = '2024-09')")

PREVIOUS_SNAPSHOT_SCAN_SQL = f"SELECT nome_plano, cnpj, situacao FROM {_PREVIOUS}"

SNAPSHOT_MERGE_LATEST_SQL = """
WITH last AS (SELECT nome_plano, cnpj, max(run_month) AS run_month FROM snapshot GROUP BY ALL)
SELECT l.nome_plano, l.cnpj, min(s.situacao) AS situacao, l.run_month
FROM last l JOIN snapshot s USING (nome_plano, cnpj, run_month)
GROUP BY l.nome_plano, l.cnpj, l.run_month
"""

STATUS_TRANSITIONS_SQL = ENRICHED_ESTABLISHMENTS_CTE + f"""
SELECT p.nome_plano, p.situacao AS situacao_anterior, e.situacao AS situacao_atual,
       count(DISTINCT p.cnpj) AS estabelecimentos
FROM {_PREVIOUS} p JOIN enriched_bi e ON e.nome_plano = p.nome_plano AND e.cnpj = p.cnpj
GROUP BY ALL
"""

REACTIVATED_ESTABLISHMENTS_SQL = ENRICHED_ESTABLISHMENTS_CTE + f"""
SELECT p.nome_plano, p.cnpj, p.situacao AS situacao_anterior
FROM {_PREVIOUS} p
WHERE p.situacao IS NOT NULL AND p.situacao <> 'Ativa' AND EXISTS (
    SELECT 1 FROM enriched_bi e WHERE e.nome_plano = p.nome_plano AND e.cnpj = p.cnpj AND e.situacao = 'Ativa')
"""

VANISHED_ESTABLISHMENTS_SQL = ENRICHED_ESTABLISHMENTS_CTE + f"""
SELECT p.nome_plano, p.cnpj, p.situacao AS situacao_anterior
FROM {_PREVIOUS} p
WHERE NOT EXISTS (SELECT 1 FROM enriched_bi e WHERE e.nome_plano = p.nome_plano AND e.cnpj = p.cnpj)
"""

PLAN_SUMMARY_SQL = ENRICHED_ESTABLISHMENTS_CTE + """
, prev AS (SELECT DISTINCT nome_plano, cnpj FROM snapshot WHERE run_month = '2024-09' AND situacao = 'Ativa')
SELECT p.nome_plano, p.uf,
    (SELECT count(*) FROM enriched_bi e WHERE e.nome_plano = p.nome_plano) AS estabelecimentos,
    (SELECT count(*) FROM enriched_bi e WHERE e.nome_plano = p.nome_plano AND e.situacao = 'Ativa') AS ativos,
    (SELECT count(*) FROM enriched_bi e WHERE e.nome_plano = p.nome_plano
        AND e.data_inicio_ativ BETWEEN DATE '2024-08-15' AND DATE '2024-09-15') AS novas,
    (SELECT count(*) FROM enriched_bi e JOIN prev v ON v.nome_plano = e.nome_plano AND v.cnpj = e.cnpj
        WHERE e.nome_plano = p.nome_plano AND e.situacao IS DISTINCT FROM 'Ativa') AS recem_inativas,
    (SELECT count(DISTINCT cnpj_basico) FROM enriched_bi e WHERE e.nome_plano = p.nome_plano) AS raizes
FROM planos p
"""

MONTHLY_OPENINGS_SQL = ENRICHED_ESTABLISHMENTS_CTE + """
SELECT nome_plano, strftime(data_inicio_ativ, '%Y-%m') AS mes, count(*) AS aberturas,
       count(*) FILTER (WHERE situacao = 'Ativa') AS ativas
FROM enriched_bi WHERE data_inicio_ativ IS NOT NULL GROUP BY ALL
"""

BI_CAPITAL_BAND_COUNTS_SQL = ENRICHED_ESTABLISHMENTS_CTE + """
SELECT nome_plano, faixa_capital_social, min(ordenando_capital_social) AS ordenando_capital_social,
       count(*) AS estabelecimentos, sum(capital_social) AS capital_total
FROM enriched_bi WHERE situacao = 'Ativa' GROUP BY nome_plano, faixa_capital_social
"""

BI_HEADCOUNT_BAND_COUNTS_SQL = ENRICHED_ESTABLISHMENTS_CTE + """
SELECT nome_plano, empregados_porte_BI, count(*) AS estabelecimentos,
       count(numero_empregados_rais_2021) AS com_rais, sum(numero_empregados_rais_2021) AS empregados_rais
FROM enriched_bi WHERE situacao = 'Ativa' GROUP BY ALL
"""

BI_CITY_ACTIVITY_COUNTS_SQL = ENRICHED_ESTABLISHMENTS_CTE + """
SELECT nome_plano, municipio, cnae_fiscal, count(*) AS estabelecimentos,
       count(*) FILTER (WHERE mei = 'Sim') AS mei
FROM enriched_bi WHERE situacao = 'Ativa' GROUP BY ALL
"""

TOP_ACTIVITIES_PER_PLAN_SQL = ENRICHED_ESTABLISHMENTS_CTE + """
SELECT nome_plano, posicao, cnae_fiscal, cnae, estabelecimentos FROM (
    SELECT nome_plano, cnae_fiscal, max(cnae) AS cnae, count(*) AS estabelecimentos,
           CAST(row_number() OVER (PARTITION BY nome_plano
                ORDER BY count(*) DESC, cnae_fiscal ASC NULLS LAST) AS INTEGER) AS posicao
    FROM enriched_bi WHERE situacao = 'Ativa' GROUP BY nome_plano, cnae_fiscal)
WHERE posicao <= 10
"""

LARGEST_COMPANIES_PER_PLAN_SQL = ENRICHED_ESTABLISHMENTS_CTE + """
, roots AS (
    SELECT nome_plano, cnpj_basico, max(razao_social) AS razao_social, max(capital_social) AS capital_social
    FROM enriched_bi WHERE capital_social IS NOT NULL GROUP BY ALL),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY nome_plano ORDER BY capital_social DESC, cnpj_basico)
           AS INTEGER) AS posicao FROM roots),
rows_per_root AS (SELECT nome_plano, cnpj_basico, count(*) AS estabelecimentos FROM enriched_bi GROUP BY ALL)
SELECT r.nome_plano, r.posicao, r.cnpj_basico, r.razao_social, r.capital_social, c.estabelecimentos
FROM ranked r JOIN rows_per_root c USING (nome_plano, cnpj_basico)
WHERE r.posicao <= 20
"""


def _registry_wide_cte() -> str:
    """The enriched CTE without plans: every distinct establishment, true partner counts."""
    cte = ENRICHED_ESTABLISHMENTS_CTE
    swaps = [
        ("""    SELECT DISTINCT k.nome_plano, e.*
    FROM estabelecimentos e JOIN plan_keys k
      ON e.uf = k.uf AND e.cod_municipio = k.cod_municipio AND e.cnae_fiscal = k.cnae_fiscal""",
         """    SELECT DISTINCT CAST(NULL AS VARCHAR) AS nome_plano, e.* FROM estabelecimentos e"""),
        ("""    SELECT nome_plano, cnpj_basico, count(*) AS qtd_socios FROM expanded GROUP BY ALL""",
         """    SELECT cnpj_basico, count(*) AS qtd_socios FROM partners GROUP BY cnpj_basico"""),
        ("""    LEFT JOIN qtd ON qtd.nome_plano = s.nome_plano AND qtd.cnpj_basico = s.cnpj_basico""",
         """    LEFT JOIN qtd ON qtd.cnpj_basico = s.cnpj_basico"""),
        ("""           qtd.qtd_socios, r.tipo_socio""", """           coalesce(qtd.qtd_socios, 0) AS qtd_socios, r.tipo_socio"""),
    ]
    for old, new in swaps:
        assert old in cte, old
        cte = cte.replace(old, new)
    return cte


REGISTRY_WIDE_ENRICHMENT_SQL = _registry_wide_cte() + "SELECT " + _FULL.replace("nome_plano, ", "", 1) \
    + " FROM enriched_bi"
