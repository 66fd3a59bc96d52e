"""Scope, partner and headcount operators against brute-force pandas versions."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from segmenta import queries as q
from segmenta.operators import scope
from segmenta.sources.registry import load_registry


def frames(folder):
    d = data_dir(folder)
    return {t: pd.read_parquet(f"{d}/{t}.parquet") for t in
            ["estabelecimentos", "municipios", "planos", "socios", "rais", "empresas", "cnaes"]}


def brute_scope(t):
    rows = []
    estab = t["estabelecimentos"].drop_duplicates("cnpj")
    for p in t["planos"].itertuples():
        ids = set(t["municipios"][t["municipios"].descricao.isin(list(p.cidades))].id)
        m = estab[(estab.uf == p.uf) & estab.cnae_fiscal.isin(list(p.cnaes)) & estab.cod_municipio.isin(ids)]
        rows += [(p.nome_plano, r.cnpj, r.cnpj_basico) for r in m.itertuples()]
    return rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_multi_plan_scope_matches_brute_force(spark, folder):
    t = frames(folder)
    got = sorted((r.nome_plano, r.cnpj, r.cnpj_basico) for r in q.multi_plan_scope(spark, data_dir(folder)).collect())
    assert got == sorted(brute_scope(t))


def test_plan_scope_law_one_plan_equals_its_multi_rows(spark):
    d = data_dir("sf0.01")
    multi = q.multi_plan_scope(spark, d).where(F.col("nome_plano") == "0415").select("cnpj")
    one = q.plan_scope(spark, d).select("cnpj")
    assert sorted(multi.collect()) == sorted(one.collect())


def test_multi_plan_run_equals_separate_runs(spark):
    reg = load_registry(spark, data_dir("sf0.01"))
    together = scope.multi_plan_scope(reg.estabelecimentos, reg.planos, reg.municipios)
    names = [r.nome_plano for r in reg.planos.select("nome_plano").collect()]
    apart = []
    for n in names:
        one = reg.planos.where(F.col("nome_plano") == n)
        apart += scope.multi_plan_scope(reg.estabelecimentos, one, reg.municipios).collect()
    assert sorted(together.collect()) == sorted(apart)


def test_city_resolution_edge_cases(spark):
    # Made-up plans: one city, a repeated city, an unknown and a lower-case name.
    municipios = spark.createDataFrame([("0001", "ANDARAI"), ("0002", "LENCOIS"), ("0003", "LENCOIS")],
                                       "id string, descricao string")
    planos = spark.createDataFrame(
        [("a", ["ANDARAI"], ["1"], "BA"), ("b", ["LENCOIS", "LENCOIS", "NOWHERE", "andarai"], ["1"], "BA")],
        "nome_plano string, cidades array<string>, cnaes array<string>, uf string")
    got = sorted(tuple(r) for r in scope.resolve_cities(planos, municipios).collect())
    assert got == [("a", "ANDARAI", "0001"), ("b", "LENCOIS", "0002"), ("b", "LENCOIS", "0003")]


def test_plan_validation(spark):
    # Made-up plans with every kind of problem.
    municipios = spark.createDataFrame([("0001", "ANDARAI")], "id string, descricao string")
    cnaes = spark.createDataFrame([("1111111", "X")], "id string, descricao string")
    planos = spark.createDataFrame(
        [("ok", ["ANDARAI"], ["1111111"], "BA"),
         ("bad", ["ANDARAI", "ANDARAI", "andarai"], ["9999999"], "BA"),
         ("empty", [], None, "BA")],
        "nome_plano string, cidades array<string>, cnaes array<string>, uf string")
    got = sorted(tuple(r) for r in scope.plan_validation(planos, municipios, cnaes).collect())
    assert got == [("bad", "cidade_desconhecida", "andarai"), ("bad", "cnae_desconhecido", "9999999"),
                   ("bad", "item_repetido", "ANDARAI"), ("empty", "lista_vazia", "cidades"),
                   ("empty", "lista_vazia", "cnaes")]


def test_partner_count_is_branches_times_partners(spark):
    folder = "sf0.01"
    t = frames(folder)
    partners = t["socios"].astype(str).drop_duplicates().groupby("cnpj_basico").size()
    sc = pd.DataFrame(brute_scope(t), columns=["nome_plano", "cnpj", "cnpj_basico"])
    branches = sc.groupby(["nome_plano", "cnpj_basico"]).size()
    expected = {k: v * max(int(partners.get(k[1], 0)), 1) for k, v in branches.items()}
    got = {(r.nome_plano, r.cnpj_basico): r.qtd_socios for r in q.partner_count(spark, data_dir(folder)).collect()}
    assert got == expected


def _sort_key(row, cols):
    return tuple((v is None or v != v, "" if (v is None or v != v) else v) for v in (row[c] for c in cols))


def test_representative_partner_matches_sorted_first_row(spark):
    folder = "odd"
    order = ["data_entrada", "nome_socio", "cnpj_cpf_socio", "tipo_socio", "qualificacao_socio", "cod_pais",
             "cpf_representante_legal", "nome_representante_legal", "qualificacao_rep_legal", "faixa_etaria",
             "cnpj"]
    s = frames(folder)["socios"]
    s = s.where(pd.notnull(s), None).drop_duplicates()
    expected = {}
    for root, g in s.groupby("cnpj_basico"):
        rows = g.to_dict("records")
        expected[root] = min(rows, key=lambda r: _sort_key(r, order))
    got = q.representative_partner(spark, data_dir(folder)).collect()
    assert len(got) == len(expected)
    for r in got:
        e = expected[r.cnpj_basico]
        assert r.asDict() == {k: e[k] for k in r.asDict()}


def test_headcount_dedup_and_conflicts(spark):
    folder = "odd"
    r = frames(folder)["rais"]
    got = {x.cnpj: x.qtd_vinculos_ativos for x in q.headcount_dedup(spark, data_dir(folder)).collect()}
    assert got == r.groupby("cnpj").qtd_vinculos_ativos.max().to_dict()
    conflicts = {x.cnpj: (x.linhas, x.minimo, x.maximo) for x in q.headcount_conflicts(spark, data_dir(folder)).collect()}
    rd = r.astype(str).drop_duplicates()
    exp = {}
    for cnpj, g in r.groupby("cnpj"):
        if g.qtd_vinculos_ativos.nunique() > 1:
            exp[cnpj] = (len(rd[rd.cnpj == cnpj]), g.qtd_vinculos_ativos.min(), g.qtd_vinculos_ativos.max())
    assert conflicts == exp


def test_root_headcount_sum(spark):
    folder = "odd"
    per = frames(folder)["rais"].groupby("cnpj").qtd_vinculos_ativos.max().reset_index()
    per["root"] = per.cnpj.str[:8]
    exp = {k: (len(g), g.qtd_vinculos_ativos.sum()) for k, g in per.groupby("root")}
    got = {x.cnpj_raiz_calc: (x.estabelecimentos, x.empregados) for x in q.root_headcount_sum(spark, data_dir(folder)).collect()}
    assert got == exp


def test_secondary_activity_explode_matches_python(spark):
    folder = "odd"
    e = frames(folder)["estabelecimentos"].drop_duplicates("cnpj")
    exp = set()
    for r in e.itertuples():
        if r.cnae_fiscal_secundaria is None:
            continue
        items = [x.strip() for x in r.cnae_fiscal_secundaria.split(",")]
        items = [x for x in items if x]
        seen = {}
        for i, x in enumerate(items, start=1):
            seen.setdefault(x, i)
        for x, pos in seen.items():
            exp.add((r.cnpj, x, pos, r.cnae_fiscal is not None and x == r.cnae_fiscal))
    got = {tuple(x) for x in q.secondary_activity_explode(spark, data_dir(folder)).collect()}
    assert got == exp


def test_partner_groups_match_union_find(spark):
    folder = "sf0.01"
    s = frames(folder)["socios"]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in s.itertuples():
        c = r.cnpj_cpf_socio
        if r.tipo_socio == "1" and isinstance(c, str) and len(c) == 14 and c.isascii() and c.isdigit() \
                and c[:8] != r.cnpj_basico:
            a, b = find(r.cnpj_basico), find(c[:8])
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for v in list(parent):
        comps.setdefault(find(v), []).append(v)
    exp = {v: (min(m), len(m)) for m in comps.values() if len(m) >= 2 for v in m}
    got = {x.cnpj_basico: (x.grupo, x.tamanho) for x in q.partner_company_groups(spark, data_dir(folder)).collect()}
    assert got == exp


def test_a_plan_of_all_cities_and_activities_takes_the_whole_state(spark):
    reg = load_registry(spark, data_dir("sf0.01"))
    t = frames("sf0.01")
    everything = spark.createDataFrame(
        [("tudo", sorted(set(t["municipios"].descricao)), sorted(set(t["cnaes"].id)), "SP")],
        "nome_plano string, cidades array<string>, cnaes array<string>, uf string")
    estab = t["estabelecimentos"]
    expected = set(estab[(estab.uf == "SP") & estab.cod_municipio.isin(set(t["municipios"].id))
                         & estab.cnae_fiscal.isin(set(t["cnaes"].id))].cnpj)
    got = [r.cnpj for r in scope.select_scope(reg.estabelecimentos, everything, reg.municipios, ["cnpj"]).collect()]
    assert expected and sorted(got) == sorted(expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_secondary_activity_scope_matches_brute_force(spark, folder):
    t = frames(folder)
    estab = t["estabelecimentos"].drop_duplicates("cnpj")
    exp = {}
    for p in t["planos"].itertuples():
        ids = set(t["municipios"][t["municipios"].descricao.isin(list(p.cidades))].id)
        codes = set(p.cnaes)
        rows = estab[(estab.uf == p.uf) & estab.cod_municipio.isin(ids)]
        for r in rows.itertuples():
            items = [] if r.cnae_fiscal_secundaria is None else \
                [x.strip() for x in r.cnae_fiscal_secundaria.split(",") if x.strip()]
            primary = r.cnae_fiscal in codes
            secondary = any(x in codes for x in items)
            if primary or secondary:
                exp[(p.nome_plano, r.cnpj)] = (primary, secondary)
    got = {(r.nome_plano, r.cnpj): (r.by_primary, r.by_secondary)
           for r in q.secondary_activity_scope(spark, data_dir(folder)).collect()}
    assert got == exp
