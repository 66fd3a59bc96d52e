"""Audits, dashboards, rankings and approximations against exact pandas answers."""

import math

import pandas as pd
import pytest

from helpers import data_dir
from segmenta import queries as q


def test_duplicate_rows_audit(spark):
    d = data_dir("odd")
    got = {r.tabela: (r.linhas, r.distintas, r.repetidas) for r in q.duplicate_rows_audit(spark, d).collect()}
    for t in ["estabelecimentos", "empresas", "simples", "socios", "rais", "snapshot"]:
        df = pd.read_parquet(f"{d}/{t}.parquet").astype(str)
        assert got[t] == (len(df), len(df.drop_duplicates()), len(df) - len(df.drop_duplicates())), t


def test_unmatched_codes(spark):
    d = data_dir("odd")
    e = pd.read_parquet(f"{d}/estabelecimentos.parquet").drop_duplicates("cnpj")
    cnaes = set(pd.read_parquet(f"{d}/cnaes.parquet").id)
    exp = {}
    for code, g in e[e.cnae_fiscal.notna() & (e.cnae_fiscal != "")].groupby("cnae_fiscal"):
        if code not in cnaes:
            exp[code] = len(g)
    got = {r.codigo: r.linhas for r in q.unmatched_codes(spark, d).collect()
           if r.fonte == "estabelecimentos.cnae_fiscal"}
    assert got == exp
    motivos = set(pd.read_parquet(f"{d}/motivos.parquet").motivo_situacao)
    exp = {}
    for code, g in e[e.motivo_situacao.notna() & (e.motivo_situacao != "")].groupby("motivo_situacao"):
        ok = code.isascii() and code.isdigit() and int(code) in motivos
        if not ok:
            exp[code] = len(g)
    got = {r.codigo: r.linhas for r in q.unmatched_codes(spark, d).collect()
           if r.fonte == "estabelecimentos.motivo_situacao"}
    assert got == exp


def test_cnpj_validation_matches_python(spark):
    d = data_dir("odd")

    def check(c):
        if c is None or len(c) != 14 or not (c.isascii() and c.isdigit()):
            return "length"
        def dig(n, w):
            r = sum(int(a) * b for a, b in zip(n, w)) % 11
            return 0 if r < 2 else 11 - r
        ok = c[12] == str(dig(c[:12], [5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2])) and \
            c[13] == str(dig(c[:13], [6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2]))
        return None if ok else "check_digits"

    e = pd.read_parquet(f"{d}/estabelecimentos.parquet").drop_duplicates("cnpj")
    exp = set()
    for r in e.itertuples():
        m = check(r.cnpj)
        if m != "length" and r.cnpj != f"{r.cnpj_basico}{r.cnpj_ordem}{r.cnpj_dv}":
            m = "parts"
        if m:
            exp.add(("estabelecimentos", r.cnpj, m))
    for c in pd.read_parquet(f"{d}/rais.parquet").cnpj.unique():
        m = check(c)
        if m:
            exp.add(("rais", c, m))
    got = {tuple(r) for r in q.cnpj_check_digit_validation(spark, d).collect()}
    assert got == exp


def test_top_activities_and_largest_companies(spark):
    d = data_dir("sf0.01")
    bi = q.bi_report(spark, d).toPandas()
    top = q.top_activities_per_plan(spark, d).toPandas()
    for plan, g in bi.groupby("nome_plano"):
        counts = g.groupby("cnae_fiscal", dropna=False).size().reset_index(name="n")
        counts["null"] = counts.cnae_fiscal.isna()
        counts = counts.sort_values(["n", "null", "cnae_fiscal"], ascending=[False, True, True]).head(10)
        mine = top[top.nome_plano == plan].sort_values("posicao")
        assert list(mine.cnae_fiscal) == list(counts.cnae_fiscal)
        assert list(mine.estabelecimentos) == list(counts.n)
    full = q.full_report(spark, d).toPandas()
    largest = q.largest_companies_per_plan(spark, d).toPandas()
    for plan, g in full[full.capital_social.notna()].groupby("nome_plano"):
        roots = g.groupby("cnpj_basico").capital_social.max().reset_index()
        roots = roots.sort_values(["capital_social", "cnpj_basico"], ascending=[False, True]).head(20)
        mine = largest[largest.nome_plano == plan].sort_values("posicao")
        assert list(mine.cnpj_basico) == list(roots.cnpj_basico)


def test_approximations_within_their_bounds(spark):
    d = data_dir("sf0.01")
    full = q.full_report(spark, d).toPandas()
    for r in q.approx_plan_counts(spark, d).collect():
        g = full[full.nome_plano == r.nome_plano]
        for est, exact in [(r.estabelecimentos_aprox, g.cnpj.nunique()), (r.raizes_aprox, g.cnpj_basico.nunique())]:
            assert abs(est - exact) <= 0.05 * exact
    bi = q.bi_report(spark, d).toPandas()
    for r in q.approx_capital_quantiles(spark, d).collect():
        vals = sorted(bi[(bi.nome_plano == r.nome_plano) & bi.capital_social.notna()].capital_social)
        assert r.n == len(vals)
        tol = max(1, math.ceil(0.01 * len(vals)))
        for v, p in [(r.mediana, 0.5), (r.p90, 0.9)]:
            target = math.ceil(p * len(vals))
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= tol
    e = pd.read_parquet(f"{d}/estabelecimentos.parquet").drop_duplicates("cnpj")
    share = e.groupby("cod_municipio").size() / len(e)
    got = {r.cod_municipio: r.participacao for r in q.approx_city_heavy_hitters(spark, d).collect()}
    for city, s in share.items():
        if s >= 0.01:
            assert city in got and abs(got[city] - s) <= 0.05 * s
        if s < 0.009:
            assert city not in got


@pytest.mark.parametrize("job", ["bi_capital_band_counts", "bi_headcount_band_counts", "bi_city_activity_counts"])
def test_bi_breakdowns_add_up_to_the_bi_report(spark, job):
    d = data_dir("sf0.01")
    total = q.bi_report(spark, d).count()
    rows = getattr(q, job)(spark, d).collect()
    assert sum(r.estabelecimentos for r in rows) == total


def test_plan_summary_matches_reports(spark):
    d = data_dir("sf0.01")
    got = {r.nome_plano: r for r in q.plan_summary(spark, d).collect()}
    for name, job, col in [("full", q.full_report, "estabelecimentos"), ("bi", q.bi_report, "ativos"),
                           ("new", q.new_companies, "novas"), ("gone", q.newly_inactive, "recem_inativas")]:
        counts = {r.nome_plano: r["count"] for r in job(spark, d).groupBy("nome_plano").count().collect()}
        for plan, r in got.items():
            assert r[col] == counts.get(plan, 0), (name, plan)
