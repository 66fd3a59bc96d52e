"""Column functions against hand-computed values and plain-Python equivalents."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from segmenta.functions.capital import CAPITAL_BANDS, capital_band, capital_band_rank, truncate_capital
from segmenta.functions.cnpj import check_digits_valid, well_formed
from segmenta.functions.codes import is_ascii_digits, reason_code
from segmenta.functions.dates import month_label, parse_opening_date, report_window
from segmenta.functions.headcount import best_headcount, headcount_band
from segmenta.functions.labels import decode_yes_no, is_active_text, title_case
from segmenta.functions.mei import mei_flag


def one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_title_case_restarts_after_non_letters(spark):
    got = one_col(spark, ["XIQUE-XIQUE", "DIAS D'AVILA", "SÃO JOÃO", None, "ATIVA ", "", "lençóis"],
                  title_case)
    assert got == ["Xique-Xique", "Dias D'Avila", "São João", None, "Ativa ", "", "Lençóis"]


def test_title_case_is_idempotent_and_matches_python(spark):
    words = ["MICRO EMPRESA", "NAO INFORMADO", "demais ", "  pequeno   porte", "ÁGUA-BRANCA D'OESTE"]
    once = one_col(spark, words, title_case)
    twice = one_col(spark, once, title_case)
    assert once == twice
    assert once == [w.title() for w in words]


def test_active_text_equals_title_case_test(spark):
    values = ["ATIVA", "ativa", "Ativa", "ATIVA ", " ATIVA", "ATIVAS", None, "BAIXADA", "aTiVa"]
    a = one_col(spark, values, lambda c: title_case(c) == "Ativa")
    b = one_col(spark, values, is_active_text)
    assert [bool(x) for x in a] == b


def test_yes_no_decode(spark):
    assert one_col(spark, ["S", "N", "X", None, "s", " S"], decode_yes_no) == \
        ["Sim", "Não", "X", None, "s", " S"]


def test_mei_flag(spark):
    got = one_col(spark, ["12.345.678 EXEMPLO", "LOJA 1234567 LTDA", "NAME SURNAME 12345678901",
                          "1234567 LTDA", "PET 123456 LTDA", None, "AB\n123.456"], mei_flag)
    assert got == ["Sim", "Sim", "Sim", "Não", "Não", "Não", "Não"]


def test_opening_date_parse(spark):
    got = one_col(spark, ["2024-09-15", "20240915", "00000000", "20241301", "20230229", " 20240915",
                          "2024-9-15", None, "20240229"], parse_opening_date)
    d = dt.date(2024, 9, 15)
    assert got == [d, d, None, None, None, None, None, None, dt.date(2024, 2, 29)]


def test_truncate_capital(spark):
    got = one_col(spark, ["10000.999", "-0.5", "1000,50", "10000", "", None, "12345.67", "-12.9",
                          ".5", "7.", "abc", "99999999999999999999"], truncate_capital)
    assert got == [10000, 0, None, 10000, None, None, 12345, -12, 0, 7, None, None]


def test_capital_bands_at_every_edge(spark):
    bounds = [b for b, _ in CAPITAL_BANDS if b is not None]
    texts, expected = [], []
    for rank, b in enumerate(bounds, start=1):
        texts += [str(b), f"{b}.99", str(b + 1)]
        expected += [rank, rank, rank + 1]
    texts += ["0", "-5", None]
    expected += [1, 1, 13]
    ranks = one_col(spark, texts, lambda c: capital_band_rank(truncate_capital(c)))
    assert ranks == expected
    labels = one_col(spark, texts, lambda c: capital_band(truncate_capital(c)))
    names = [label for _, label in CAPITAL_BANDS] + ["Não informado"]
    assert labels == [names[r - 1] for r in expected]


def test_headcount_band_and_best(spark):
    df = spark.createDataFrame(
        [("Sim", "Demais", None), ("Não", "Micro Empresa", 12), ("Não", "Pequeno Porte", 0),
         ("Não", "Demais", None), ("Não", "Demais ", None), ("Não", None, None), ("Não", "Nao Informado", 3)],
        "mei string, porte string, n bigint")
    out = df.select(headcount_band("mei", "porte").alias("b")).collect()
    assert [r.b for r in out] == ["00 (MEI)", "01 a 09 (Micro Empresa)", "10 a 49 (Pequeno porte)",
                                  "acima de 50 (Demais)", None, None, None]
    best = df.select(best_headcount("n", headcount_band("mei", "porte")).alias("x")).collect()
    assert [r.x for r in best] == ["00 (MEI)", "12", "0", "acima de 50 (Demais)", None, None, "3"]


def test_reason_code(spark):
    assert one_col(spark, ["01", "00", "", None, "X1", " 1", "63"], reason_code) == [1, 0, None, None, None, None, 63]


@pytest.mark.parametrize("as_of,lo,hi", [("2024-10-20", "2024-08-15", "2024-09-15"),
                                         ("2025-01-31", "2024-11-15", "2024-12-15"),
                                         ("2025-02-01", "2024-12-15", "2025-01-15")])
def test_report_window(as_of, lo, hi):
    assert report_window(as_of) == (dt.date.fromisoformat(lo), dt.date.fromisoformat(hi))


def test_month_label():
    assert month_label("2024-10-20") == "2024-10"
    assert month_label("2024-01-05", -1) == "2023-12"


def _python_check(cnpj: str) -> bool:
    def digit(nums, weights):
        r = sum(int(n) * w for n, w in zip(nums, weights)) % 11
        return 0 if r < 2 else 11 - r
    d1 = digit(cnpj[:12], [5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2])
    d2 = digit(cnpj[:13], [6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2])
    return cnpj[12] == str(d1) and cnpj[13] == str(d2)


def test_check_digits_match_python(spark):
    ids = ["11222333000181", "11222333000182", "00000000000191", "12345678000195", "00038719000111"]
    got = one_col(spark, ids, check_digits_valid)
    assert got == [_python_check(i) for i in ids]
    assert got[0] is True and got[1] is False
    assert one_col(spark, ["1122233300018", "1122233300018A", None, "11222333000181"], well_formed) == \
        [False, False, False, True]


def test_fast_title_case_equals_run_by_run_version(spark):
    from segmenta.functions.labels import title_case_by_runs
    # Made-up labels covering separators, digits, blanks, accents and non-Latin-1 letters.
    words = ["XIQUE-XIQUE", "(abc", "1ABC", "a\tb", "ǆemal", "ß", "--x--y", "İSTANBUL", "o'neil-smith d'arc",
             "日本語 text", "SANTA BÁRBARA D'OESTE", "x y", "Ⅻ roman", None, "", "   "]
    df = spark.createDataFrame([(w,) for w in words], "v string")
    rows = df.select(title_case("v").alias("a"), title_case_by_runs("v").alias("b")).collect()
    assert all(r.a == r.b for r in rows)


def test_patterns_reject_a_trailing_line_break(spark):
    df = spark.createDataFrame([("01\n", "10000\n", "11222333000181\n")], "code string, capital string, cnpj string")
    row = df.select(is_ascii_digits("code").alias("code"), truncate_capital("capital").alias("capital"),
                    is_ascii_digits("cnpj", 14).alias("cnpj")).first()
    assert tuple(row) == (False, None, False)
