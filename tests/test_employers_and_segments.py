"""Employer groups, partner chains, successors, activity suggestions and timelines against plain recomputation."""

import datetime as dt
import re
from collections import Counter, defaultdict, deque

import pandas as pd
import pytest

from helpers import data_dir, spark_rows
from segmenta import queries as q
from segmenta.operators.ownership import partner_chains, ultimate_partners
from segmenta.operators.successors import successor_establishments

FOLDERS = ["sf0.01", "odd"]


def table(folder, name):
    """Rows of a table as dictionaries, null values as None."""
    frame = pd.read_parquet(f"{data_dir(folder)}/{name}.parquet").astype(object)
    return frame.where(frame.notna(), None).to_dict("records")


def compact(text):
    try:
        return dt.datetime.strptime(text, "%Y%m%d").date() if re.fullmatch("[0-9]{8}", text or "") else None
    except ValueError:
        return None


def opening(text):
    return compact(text.replace("-", "")) if re.fullmatch("[0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2}", text or "") else None


def title(text):
    return text and re.sub(r"[^\W\d_]+", lambda m: m[0][0].upper() + m[0][1:].lower(), text)


def establishments(folder):
    return {e["cnpj"]: e for e in table(folder, "estabelecimentos")}


def in_cities(folder):
    """(plan, establishment) for each plan whose city and state tests the establishment meets."""
    names = {m["id"]: m["descricao"] for m in table(folder, "municipios")}
    plans = [(p, set(p["cidades"]), set(p["cnaes"])) for p in table(folder, "planos")
             if p["cidades"] is not None and p["cnaes"] is not None]
    for e in establishments(folder).values():
        for plan, cities, codes in plans:
            if e["uf"] == plan["uf"] and names.get(e["cod_municipio"]) in cities:
                yield plan["nome_plano"], codes, e


def scope(folder):
    return [(plan, e) for plan, codes, e in in_cities(folder) if e["cnae_fiscal"] in codes]


def links(folder):
    found = defaultdict(set)
    for s in table(folder, "socios"):
        if s["tipo_socio"] == "1" and re.fullmatch("[0-9]{14}", s["cnpj_cpf_socio"] or ""):
            if s["cnpj_cpf_socio"][:8] != s["cnpj_basico"]:
                found[s["cnpj_basico"]].add(s["cnpj_cpf_socio"][:8])
    return found


def levels(start, following):
    seen, waiting = {start: 1}, deque([start])
    while waiting:
        at = waiting.popleft()
        for b in following.get(at, ()):
            if b not in seen:
                seen[b] = seen[at] + 1
                waiting.append(b)
    return seen


def assert_rows(df, expected):
    got, expected = Counter(spark_rows(df)[1]), Counter(expected)
    assert got == expected, (list((got - expected).items())[:3], list((expected - got).items())[:3])
    assert expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_ultimate_partners_follow_every_chain(spark, folder):
    persons, roots = defaultdict(set), set()
    for s in table(folder, "socios"):
        roots.add(s["cnpj_basico"])
        if s["tipo_socio"] in ("2", "3"):
            persons[s["cnpj_basico"]].add((s["nome_socio"], s["cnpj_cpf_socio"]))
    following, expected = links(folder), []
    for root in roots:
        nearest = {}
        for company, level in levels(root, following).items():  # nearest companies come first
            for person in persons.get(company, ()):
                nearest.setdefault(person, level)
        expected += [(root, *person, level) for person, level in nearest.items()]
    assert_rows(q.ultimate_partners(spark, data_dir(folder)), expected)


def test_long_chains_and_circles(spark):
    """Made-up companies: a chain of 21 that ends in a circle of three."""
    company = lambda i: f"{i:08d}"
    rows = [(company(i), "1", None, company(i + 1) + "000100") for i in range(20)]
    rows += [(company(20), "1", None, company(18) + "000100"), (company(20), "2", "ANA", "***1**")] * 2
    socios = spark.createDataFrame(rows, "cnpj_basico string, tipo_socio string, nome_socio string, cnpj_cpf_socio string")
    got = {r.cnpj_basico: r.nivel for r in ultimate_partners(socios).collect()}
    assert got == {company(i): 21 - i for i in range(21)}
    assert partner_chains(socios.limit(0)).count() == 0 and ultimate_partners(socios.limit(0)).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_employer_groups_add_up_linked_companies(spark, folder):
    both = defaultdict(set)
    for a, following in links(folder).items():
        for b in following:
            both[a].add(b)
            both[b].add(a)
    group = {}
    for a in sorted(both):
        if a not in group:
            group |= dict.fromkeys(levels(a, both), a)
    staff = {}
    for r in table(folder, "rais"):
        staff[r["cnpj"]] = max(staff.get(r["cnpj"], 0), r["qtd_vinculos_ativos"] or 0)
    totals, inside = defaultdict(lambda: [0, 0]), defaultdict(lambda: [set(), 0, 0])
    for e in establishments(folder).values():
        total = totals[group.get(e["cnpj_basico"], e["cnpj_basico"])]
        total[0] += 1
        total[1] += staff.get(e["cnpj"], 0)
    for plan, e in scope(folder):
        part = inside[plan, group.get(e["cnpj_basico"], e["cnpj_basico"])]
        part[0].add(e["cnpj_basico"])
        part[1] += 1
        part[2] += staff.get(e["cnpj"], 0)
    assert_rows(q.employer_groups(spark, data_dir(folder)),
                [(plan, g, len(companies), n, employees, *totals[g])
                 for (plan, g), (companies, n, employees) in inside.items()])


@pytest.mark.parametrize("folder", FOLDERS)
def test_activity_suggestions(spark, folder):
    cited, gained, active, chosen = Counter(), Counter(), Counter(), {}
    for plan, codes, e in in_cities(folder):
        chosen[plan] = codes
        gained[plan, e["cnae_fiscal"]] += 1
        active[plan, e["cnae_fiscal"]] += title(e["situacao"]) == "Ativa"
    for plan, e in scope(folder):
        cited.update((plan, c) for c in {c.strip(" ") for c in (e["cnae_fiscal_secundaria"] or "").split(",")} - {""})
    names = {c["id"]: c["descricao"] for c in table(folder, "cnaes")}
    assert_rows(q.plan_activity_suggestions(spark, data_dir(folder)),
                [(*key, names.get(key[1]), n, gained[key], active[key]) for key, n in cited.items()
                 if key[1] not in chosen[key[0]]])


@pytest.mark.parametrize("folder", FOLDERS)
def test_timeline_has_every_dated_event(spark, folder):
    company = defaultdict(set)
    for s in table(folder, "simples"):
        for name in ("opcao", "exclusao"):
            company[s["cnpj_basico"]].add((compact(s[f"data_{name}"]), f"{name}_simples", None))
            company[s["cnpj_basico"]].add((compact(s[f"data_{name}_mei"]), f"{name}_mei", None))
    for s in table(folder, "socios"):
        company[s["cnpj_basico"]].add((compact(s["data_entrada"]), "socio", s["nome_socio"]))
    expected = set()
    for plan, e in scope(folder):
        own = {(opening(e["data_inicio_ativ"]), "abertura", None),
               (compact(e["data_situacao"]), "situacao", title(e["situacao"])),
               (compact(e["data_sit_especial"]), "situacao_especial", e["sit_especial"])}
        expected |= {(plan, e["cnpj"], day.isoformat(), *event)
                     for day, *event in own | company.get(e["cnpj_basico"], set()) if day}
    assert_rows(q.plan_timeline(spark, data_dir(folder)), expected)


def brute_successors(rows, dias):
    contacts, places = {}, defaultdict(set)
    for e in rows.values():
        email = (e["email"] or "").strip(" ").lower()
        phones = {(a, b) for a, b in ((e["ddd_1"], e["telefone_1"]), (e["ddd_2"], e["telefone_2"]))
                  if (a or "").strip(" ") and (b or "").strip(" ")}
        contacts[e["cnpj"]] = ({email} - {""}, phones)
        for contact in contacts[e["cnpj"]][0] | phones:
            places[contact].add(e["cnpj"])
    for e in rows.values():
        closed = compact(e["data_situacao"])
        if not closed or e["situacao"] is None or title(e["situacao"]) == "Ativa":
            continue
        emails, phones = contacts[e["cnpj"]]
        found = []
        for other in set().union(*(places[c] for c in emails | phones)):
            o = rows[other]
            opened = opening(o["data_inicio_ativ"])
            if o["cnpj_basico"] != e["cnpj_basico"] and opened and abs((opened - closed).days) <= dias:
                same = e["cnae_fiscal"] is not None and e["cnae_fiscal"] == o["cnae_fiscal"]
                found.append((not same, abs((opened - closed).days), other, (opened - closed).days))
        if found:
            other_activity, _, other, days = min(found)
            yield (e["cnpj"], other, days, not other_activity, bool(emails & contacts[other][0]),
                   bool(phones & contacts[other][1]))


@pytest.mark.parametrize("folder", FOLDERS)
def test_successors_in_the_registry(spark, folder):
    assert_rows(q.successor_establishments(spark, data_dir(folder)),
                list(brute_successors(establishments(folder), 180)))


def test_successors_behind_one_shared_contact(spark):
    """Made-up establishments that nearly all share an accountant's e-mail or telephone."""
    names = ["cnpj", "cnpj_basico", "cnae_fiscal", "situacao", "data_situacao", "data_inicio_ativ", "email",
             "ddd_1", "telefone_1", "ddd_2", "telefone_2"]
    day = lambda n: (dt.date(2020, 1, 1) + dt.timedelta(n)).strftime("%Y%m%d")
    rows = []
    for i in range(400):
        root = f"{i // 3:08d}"
        rows.append((f"{root}{i % 3:06d}", root, [None, "1", "2", "3"][i % 4], ["ATIVA", "BAIXADA", None][i * 7 % 3],
                     day(i * 37 % 300), day(i * 53 % 300), [" Conta@x.br", "conta@X.br ", " ", None][i % 4],
                     "11", ["5", " ", None][i % 3], ["11", None][i % 2], "5"))
    estab = spark.createDataFrame(rows + rows[:50], ", ".join(f"{n} string" for n in names))
    for dias in (0, 20):
        expected = list(brute_successors({r[0]: dict(zip(names, r)) for r in rows}, dias))
        assert_rows(successor_establishments(estab, dias), expected)
