"""Reference SQL (DuckDB dialect) for the scope, partner and headcount jobs, used in tests.

Each constant is one standalone query over views named like the registry tables.
"""

_PLAN_KEYS = """
WITH plan_city AS (SELECT DISTINCT nome_plano, uf, unnest(cidades) AS cidade FROM planos),
plan_act AS (SELECT DISTINCT nome_plano, unnest(cnaes) AS cnae FROM planos),
scope AS (
    SELECT DISTINCT a.nome_plano, e.cnpj, e.cnpj_basico, e.cod_municipio, e.cnae_fiscal, e.uf, e.situacao
    FROM estabelecimentos e
    JOIN municipios m ON m.id = e.cod_municipio
    JOIN plan_city c ON c.cidade = m.descricao AND c.uf = e.uf
    JOIN plan_act a ON a.nome_plano = c.nome_plano AND a.cnae = e.cnae_fiscal
)
"""

PLAN_SOURCE_SQL = """
SELECT DISTINCT nome_plano, uf, cidade, cnae FROM (
    SELECT nome_plano, uf, cidade, unnest(cnaes) AS cnae
    FROM (SELECT nome_plano, uf, unnest(cidades) AS cidade, cnaes FROM planos))
"""

CITY_RESOLUTION_SQL = """
SELECT DISTINCT c.nome_plano, c.cidade, m.id
FROM (SELECT nome_plano, unnest(cidades) AS cidade FROM planos) c
JOIN municipios m ON m.descricao = c.cidade
"""

MULTI_PLAN_SCOPE_SQL = _PLAN_KEYS + """
SELECT nome_plano, cnpj, cnpj_basico, cod_municipio, cnae_fiscal, uf FROM scope
"""

PLAN_SCOPE_SQL = _PLAN_KEYS + """
SELECT cnpj, cnpj_basico, cod_municipio, cnae_fiscal, uf, situacao FROM scope WHERE nome_plano = '0415'
"""

PLAN_OVERLAP_SQL = _PLAN_KEYS + """
SELECT cnpj, list_sort(list(DISTINCT nome_plano)) AS planos_cobertos, count(DISTINCT nome_plano) AS n_planos
FROM scope GROUP BY cnpj HAVING count(DISTINCT nome_plano) >= 2
"""

PARTNER_COUNT_SQL = _PLAN_KEYS + """
, partners AS (SELECT DISTINCT * FROM socios)
SELECT s.nome_plano, s.cnpj_basico, count(*) AS qtd_socios
FROM scope s LEFT JOIN partners p ON p.cnpj_basico = s.cnpj_basico
GROUP BY s.nome_plano, s.cnpj_basico
"""

PARTNER_COUNT_EXACT_SQL = """
WITH partners AS (SELECT DISTINCT * FROM socios)
SELECT e.cnpj_basico, count(p.cnpj_basico) AS qtd_socios_real
FROM empresas e LEFT JOIN partners p ON p.cnpj_basico = e.cnpj_basico
GROUP BY e.cnpj_basico
"""

ROOTS_WITHOUT_PARTNER_SQL = _PLAN_KEYS + """
SELECT nome_plano, cnpj_basico, count(*) AS estabelecimentos
FROM scope s WHERE NOT EXISTS (SELECT 1 FROM socios p WHERE p.cnpj_basico = s.cnpj_basico)
GROUP BY nome_plano, cnpj_basico
"""

MULTI_BRANCH_ROOTS_SQL = _PLAN_KEYS + """
, partners AS (SELECT cnpj_basico, count(*) AS n FROM (SELECT DISTINCT * FROM socios) GROUP BY cnpj_basico),
branches AS (SELECT nome_plano, cnpj_basico, count(*) AS b FROM scope GROUP BY ALL HAVING count(*) >= 2)
SELECT b.nome_plano, b.cnpj_basico, b.b AS estabelecimentos, coalesce(p.n, 0) AS socios_reais,
       b.b * greatest(coalesce(p.n, 0), 1) AS qtd_socios
FROM branches b LEFT JOIN partners p ON p.cnpj_basico = b.cnpj_basico
"""

HEADCOUNT_DEDUP_SQL = """
SELECT cnpj, max(qtd_vinculos_ativos) AS qtd_vinculos_ativos FROM rais GROUP BY cnpj
"""

HEADCOUNT_CONFLICTS_SQL = """
SELECT cnpj, count(*) AS linhas, min(qtd_vinculos_ativos) AS minimo, max(qtd_vinculos_ativos) AS maximo
FROM (SELECT DISTINCT cnpj_raiz, cnpj, qtd_vinculos_ativos FROM rais)
GROUP BY cnpj HAVING min(qtd_vinculos_ativos) <> max(qtd_vinculos_ativos)
"""

ROOT_HEADCOUNT_SUM_SQL = """
SELECT substr(cnpj, 1, 8) AS cnpj_raiz_calc, count(*) AS estabelecimentos, sum(n) AS empregados
FROM (SELECT cnpj, max(qtd_vinculos_ativos) AS n FROM rais GROUP BY cnpj)
GROUP BY substr(cnpj, 1, 8)
"""

HEADCOUNT_ENRICHMENT_SQL = _PLAN_KEYS + """
SELECT s.nome_plano, s.cnpj, r.n AS numero_empregados_rais_2021
FROM scope s LEFT JOIN (SELECT cnpj, max(qtd_vinculos_ativos) AS n FROM rais GROUP BY cnpj) r ON r.cnpj = s.cnpj
"""

SIMPLES_FLAG_DECODE_SQL = """
SELECT cnpj_basico,
       CASE WHEN opcao_simples = 'S' THEN 'Sim' WHEN opcao_simples = 'N' THEN 'Não' ELSE opcao_simples END
           AS opcao_simples,
       opcao_mei
FROM simples
"""

MEI_FLAG_SQL = """
SELECT cnpj_basico,
       CASE WHEN regexp_matches(razao_social, '...[0-9]{3}.[0-9]{3}') THEN 'Sim' ELSE 'Não' END AS mei
FROM empresas
"""

STATUS_REASON_SQL = """
SELECT DISTINCT e.cnpj, e.motivo_situacao AS motivo_codigo, m.descricao AS motivo_situacao
FROM estabelecimentos e LEFT JOIN motivos m ON m.motivo_situacao =
    CASE WHEN regexp_full_match(e.motivo_situacao, '[0-9]+') THEN TRY_CAST(e.motivo_situacao AS BIGINT) END
"""

MEI_STATUS_CONSISTENCY_SQL = """
SELECT CASE WHEN regexp_matches(e.razao_social, '...[0-9]{3}.[0-9]{3}') THEN 'Sim' ELSE 'Não' END AS mei,
       s.opcao_mei, count(*) AS empresas
FROM empresas e LEFT JOIN simples s ON s.cnpj_basico = e.cnpj_basico
GROUP BY ALL
"""

BEST_HEADCOUNT_SQL = _PLAN_KEYS + """
, bands AS (
    SELECT cnpj_basico,
        CASE WHEN regexp_matches(razao_social, '...[0-9]{3}.[0-9]{3}') THEN '00 (MEI)'
             WHEN tc = 'Micro Empresa' THEN '01 a 09 (Micro Empresa)'
             WHEN tc = 'Pequeno Porte' THEN '10 a 49 (Pequeno porte)'
             WHEN tc = 'Demais' THEN 'acima de 50 (Demais)' END AS band
    FROM (SELECT cnpj_basico, razao_social,
                 array_to_string(list_transform(regexp_extract_all(porte, '(\\p{L}+|\\P{L}+)'),
                     lambda x: upper(x[1]) || lower(x[2:])), '') AS tc FROM empresas))
SELECT s.nome_plano, s.cnpj, b.band AS empregados_porte_BI, r.n AS numero_empregados_rais_2021,
       coalesce(CAST(r.n AS VARCHAR), b.band) AS empregados_both_BI
FROM scope s LEFT JOIN bands b ON b.cnpj_basico = s.cnpj_basico
LEFT JOIN (SELECT cnpj, max(qtd_vinculos_ativos) AS n FROM rais GROUP BY cnpj) r ON r.cnpj = s.cnpj
"""

SECONDARY_ACTIVITY_EXPLODE_SQL = """
WITH items AS (
    SELECT cnpj, cnae_fiscal, trim(x.item) AS code, x.pos
    FROM (SELECT DISTINCT cnpj, cnae_fiscal, cnae_fiscal_secundaria FROM estabelecimentos),
         LATERAL (SELECT unnest(string_split(cnae_fiscal_secundaria, ',')) AS item,
                         generate_subscripts(string_split(cnae_fiscal_secundaria, ','), 1) AS pos) x
), kept AS (
    SELECT cnpj, cnae_fiscal, code, row_number() OVER (PARTITION BY cnpj ORDER BY pos) AS position
    FROM items WHERE code <> ''
)
SELECT cnpj, code AS cnae_secundario, CAST(min(position) AS INTEGER) AS posicao,
       coalesce(max(code = cnae_fiscal), false) AS principal
FROM kept GROUP BY cnpj, code
"""

PLAN_VALIDATION_SQL = """
WITH c AS (SELECT nome_plano, unnest(cidades) AS item FROM planos),
a AS (SELECT nome_plano, unnest(cnaes) AS item FROM planos)
SELECT DISTINCT nome_plano, 'cidade_desconhecida' AS tipo, item FROM c
    WHERE item NOT IN (SELECT descricao FROM municipios)
UNION SELECT DISTINCT nome_plano, 'cnae_desconhecido', item FROM a WHERE item NOT IN (SELECT id FROM cnaes)
UNION SELECT nome_plano, 'item_repetido', item FROM c GROUP BY ALL HAVING count(*) > 1
UNION SELECT nome_plano, 'item_repetido', item FROM a GROUP BY ALL HAVING count(*) > 1
UNION SELECT nome_plano, 'lista_vazia', 'cidades' FROM planos WHERE coalesce(len(cidades), 0) = 0
UNION SELECT nome_plano, 'lista_vazia', 'cnaes' FROM planos WHERE coalesce(len(cnaes), 0) = 0
"""

DUPLICATE_ROWS_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS tabela, (SELECT count(*) FROM {t}) AS linhas, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distintas, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repetidas"
    for t in ["estabelecimentos", "empresas", "simples", "socios", "rais", "snapshot"])

_ESTAB_COLUMNS = ["cnpj_basico", "cnpj_ordem", "cnpj_dv", "matriz_filial", "nome_fantasia", "situacao",
                  "data_situacao", "motivo_situacao", "nm_cidade_exterior", "cod_pais", "data_inicio_ativ",
                  "cnae_fiscal", "cnae_fiscal_secundaria", "tipo_logradouro", "logradouro", "numero",
                  "complemento", "bairro", "cep", "uf", "cod_municipio", "ddd_1", "telefone_1", "ddd_2",
                  "telefone_2", "ddd_fax", "num_fax", "email", "sit_especial", "data_sit_especial", "cnpj"]

ESTABLISHMENT_ENRICHMENT_SQL = f"""
WITH plan_city AS (SELECT DISTINCT nome_plano, uf, unnest(cidades) AS cidade FROM planos),
plan_act AS (SELECT DISTINCT nome_plano, unnest(cnaes) AS cnae FROM planos),
scope AS (
    SELECT DISTINCT a.nome_plano, e.*
    FROM estabelecimentos e
    JOIN municipios m ON m.id = e.cod_municipio
    JOIN plan_city c ON c.cidade = m.descricao AND c.uf = e.uf
    JOIN plan_act a ON a.nome_plano = c.nome_plano AND a.cnae = e.cnae_fiscal
)
SELECT s.nome_plano, {", ".join(f"s.{c}" for c in _ESTAB_COLUMNS)},
       em.razao_social, em.natureza_juridica AS natureza_juridica_codigo, em.qualif_resp,
       em.capital_social AS capital_social_texto, em.porte AS porte_texto, em.ente_federativo,
       si.opcao_simples, si.data_opcao, si.data_exclusao, si.opcao_mei, si.data_opcao_mei, si.data_exclusao_mei,
       cn.descricao AS cnae, nj.descricao AS natureza_juridica, mu.descricao AS municipio,
       q.descricao AS qualificacao_responsavel, pa.descricao AS pais
FROM scope s
LEFT JOIN paises pa ON pa.id = s.cod_pais
LEFT JOIN empresas em ON em.cnpj_basico = s.cnpj_basico
LEFT JOIN simples si ON si.cnpj_basico = s.cnpj_basico
LEFT JOIN cnaes cn ON cn.id = s.cnae_fiscal
LEFT JOIN naturezas_juridicas nj ON nj.id = em.natureza_juridica
LEFT JOIN municipios mu ON mu.id = s.cod_municipio
LEFT JOIN qualificacoes q ON q.id = em.qualif_resp
"""

UNMATCHED_CODES_SQL = """
SELECT 'estabelecimentos.cnae_fiscal' AS fonte, cnae_fiscal AS codigo, count(DISTINCT cnpj) AS linhas
FROM estabelecimentos WHERE cnae_fiscal <> '' AND cnae_fiscal NOT IN (SELECT id FROM cnaes) GROUP BY ALL
UNION ALL
SELECT 'estabelecimentos.cod_municipio', cod_municipio, count(DISTINCT cnpj)
FROM estabelecimentos WHERE cod_municipio <> '' AND cod_municipio NOT IN (SELECT id FROM municipios)
GROUP BY ALL
UNION ALL
SELECT 'estabelecimentos.motivo_situacao', motivo_situacao, count(DISTINCT cnpj)
FROM estabelecimentos
WHERE motivo_situacao <> '' AND coalesce(
    (CASE WHEN regexp_full_match(motivo_situacao, '[0-9]+') THEN TRY_CAST(motivo_situacao AS BIGINT) END)
    NOT IN (SELECT motivo_situacao FROM motivos), true)
GROUP BY ALL
UNION ALL
SELECT 'empresas.natureza_juridica', natureza_juridica, count(DISTINCT cnpj_basico)
FROM empresas WHERE natureza_juridica <> '' AND natureza_juridica NOT IN (SELECT id FROM naturezas_juridicas)
GROUP BY ALL
UNION ALL
SELECT 'empresas.qualif_resp', qualif_resp, count(DISTINCT cnpj_basico)
FROM empresas WHERE qualif_resp <> '' AND qualif_resp NOT IN (SELECT id FROM qualificacoes) GROUP BY ALL
UNION ALL
SELECT 'socios.qualificacao_socio', qualificacao_socio, count(*)
FROM (SELECT DISTINCT * FROM socios)
WHERE qualificacao_socio <> '' AND qualificacao_socio NOT IN (SELECT id FROM qualificacoes) GROUP BY ALL
"""


def _check_digit(expr: str, n: int, weights: list[int]) -> str:
    w = "[" + ", ".join(str(x) for x in weights) + "]"
    total = f"list_sum(list_transform(generate_series(1, {n}), lambda i: CAST(substr({expr}, i, 1) AS INTEGER) * {w}[i]))"
    return f"(CASE WHEN {total} % 11 < 2 THEN 0 ELSE 11 - {total} % 11 END)"


def _failure(expr: str, parts_ok: str) -> str:
    d13 = _check_digit(expr, 12, [5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2])
    d14 = _check_digit(expr, 13, [6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2])
    return (f"CASE WHEN NOT coalesce(regexp_full_match({expr}, '[0-9]{{14}}'), false) THEN 'length' "
            f"WHEN NOT ({parts_ok}) THEN 'parts' "
            f"WHEN {d13} <> CAST(substr({expr}, 13, 1) AS INTEGER) "
            f"OR {d14} <> CAST(substr({expr}, 14, 1) AS INTEGER) THEN 'check_digits' END")


CNPJ_CHECK_DIGIT_VALIDATION_SQL = f"""
SELECT DISTINCT 'estabelecimentos' AS tabela, cnpj,
       {_failure("cnpj", "cnpj IS NOT DISTINCT FROM cnpj_basico || cnpj_ordem || cnpj_dv")} AS motivo
FROM estabelecimentos
WHERE {_failure("cnpj", "cnpj IS NOT DISTINCT FROM cnpj_basico || cnpj_ordem || cnpj_dv")} IS NOT NULL
UNION ALL
SELECT 'rais', cnpj, {_failure("cnpj", "true")} FROM (SELECT DISTINCT cnpj FROM rais)
WHERE {_failure("cnpj", "true")} IS NOT NULL
"""

COUNTRY_DECODE_SQL = """
SELECT DISTINCT e.cnpj, e.cod_pais, e.nm_cidade_exterior, p.descricao AS pais
FROM estabelecimentos e LEFT JOIN paises p ON p.id = e.cod_pais WHERE e.cod_pais IS NOT NULL
"""

_PARTNER_COLUMNS = ("tipo_socio", "nome_socio", "cnpj_cpf_socio", "qualificacao_socio", "data_entrada", "cod_pais",
                    "cpf_representante_legal", "nome_representante_legal", "qualificacao_rep_legal", "faixa_etaria")

PARTNER_ROWS_SQL = f"""
WITH plan_item AS (SELECT nome_plano, uf, cidade, unnest(cnaes) AS cnae
                   FROM (SELECT nome_plano, uf, cnaes, unnest(cidades) AS cidade FROM planos)),
scope AS (SELECT DISTINCT i.nome_plano, e.cnpj, e.cnpj_basico
          FROM estabelecimentos e JOIN municipios m ON m.id = e.cod_municipio
          JOIN plan_item i ON i.cidade = m.descricao AND i.uf = e.uf AND i.cnae = e.cnae_fiscal),
partner AS (SELECT DISTINCT * FROM socios)
SELECT s.nome_plano, s.cnpj, s.cnpj_basico, {", ".join(f"p.{c}" for c in _PARTNER_COLUMNS)},
       q.descricao AS qualificacao_socio_descricao
FROM scope s LEFT JOIN partner p ON p.cnpj_basico = s.cnpj_basico LEFT JOIN qualificacoes q ON q.id = p.qualificacao_socio
"""
