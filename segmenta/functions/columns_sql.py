"""Reference SQL (DuckDB dialect) for the whole-table decoding jobs, used in tests."""

from segmenta.plans.reports_sql import _band, _band_rank, _capital, _date, _title

OPENING_DATE_PARSE_SQL = f"""
SELECT DISTINCT cnpj, data_inicio_ativ AS data_inicio_ativ_texto, {_date("data_inicio_ativ")} AS data_inicio_ativ
FROM estabelecimentos
"""

CAPITAL_BANDS_SQL = f"""
SELECT cnpj_basico, c AS capital_social, {_band("c")} AS faixa_capital_social,
       {_band_rank("c")} AS ordenando_capital_social
FROM (SELECT cnpj_basico, {_capital("capital_social")} AS c FROM empresas)
"""

_MEI = "CASE WHEN regexp_matches(razao_social, '...[0-9]{3}.[0-9]{3}') THEN 'Sim' ELSE 'Não' END"

HEADCOUNT_BAND_SQL = f"""
SELECT cnpj_basico, mei, porte,
       CASE WHEN mei = 'Sim' THEN '00 (MEI)' WHEN porte = 'Micro Empresa' THEN '01 a 09 (Micro Empresa)'
            WHEN porte = 'Pequeno Porte' THEN '10 a 49 (Pequeno porte)'
            WHEN porte = 'Demais' THEN 'acima de 50 (Demais)' END AS empregados_porte_BI
FROM (SELECT cnpj_basico, {_MEI} AS mei, {_title("porte")} AS porte FROM empresas)
"""

LABEL_NORMALIZATION_SQL = f"""
SELECT e.cnpj, {_title("e.situacao")} AS situacao, {_title("e.matriz_filial")} AS matriz_filial,
       {_title("em.porte")} AS porte, {_title("m.descricao")} AS municipio
FROM (SELECT DISTINCT cnpj, cnpj_basico, situacao, matriz_filial, cod_municipio FROM estabelecimentos) e
LEFT JOIN empresas em ON em.cnpj_basico = e.cnpj_basico
LEFT JOIN municipios m ON m.id = e.cod_municipio
"""

ROOT_BRANCH_SUMMARY_SQL = f"""
SELECT cnpj_basico, count(*) AS filiais_total,
       count(*) FILTER (WHERE {_title("situacao")} = 'Ativa') AS ativas,
       count(DISTINCT uf) AS ufs, bool_or(coalesce(cnpj_ordem = '0001', false)) AS tem_matriz
FROM (SELECT DISTINCT cnpj, cnpj_basico, cnpj_ordem, situacao, uf FROM estabelecimentos)
GROUP BY cnpj_basico
"""

STATE_CAPITAL_BAND_DISTRIBUTION_SQL = f"""
SELECT uf, {_band("c")} AS faixa_capital_social, {_band_rank("c")} AS ordenando_capital_social,
       count(DISTINCT cnpj) AS estabelecimentos
FROM (SELECT e.uf, e.cnpj, {_capital("em.capital_social")} AS c
      FROM estabelecimentos e LEFT JOIN empresas em ON em.cnpj_basico = e.cnpj_basico
      WHERE {_title("e.situacao")} = 'Ativa')
GROUP BY ALL
"""
