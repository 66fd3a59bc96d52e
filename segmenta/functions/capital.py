"""Share capital: truncation to whole reais and the reports' capital bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The reports' capital bands: (inclusive upper bound in reais, label), in rank
# order 1-12. The last band has no upper bound. Labels are the exact report texts.
CAPITAL_BANDS: list[tuple[int | None, str]] = [
    (10_000, "Até R$10 mil"),
    (20_000, "R$10 mil - 20 mil"),
    (30_000, "R$20 mil - 30 mil"),
    (40_000, "R$30 mil - 40 mil"),
    (50_000, "R$40 mil - 50 mil"),
    (100_000, "R$50 mil - 100 mil"),
    (1_000_000, "R$100 mil - R$1 mi"),
    (10_000_000, "R$1 mi - R$10 mi"),
    (100_000_000, "R$10 mi - R$100 mi"),
    (1_000_000_000, "R$100 mi - R$1 bi"),
    (10_000_000_000, "R$1 bi - R$10 bi"),
    (None, "Acima de R$10 bi"),
]
# Band of a missing or unreadable capital, ranked 13.
UNKNOWN_BAND = "Não informado"
UNKNOWN_RANK = 13

_DECIMAL = r"^([+-]?)([0-9]*)(\.[0-9]*)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def truncate_capital(c: Column | str) -> Column:
    """Capital text read as a decimal with '.' as point, truncated toward zero.

    '10000.999' gives 10000 and '-0.5' gives 0. The integer part is taken from
    the text itself, so no floating-point rounding can push a value over a band
    edge. Null, empty, comma-decimal ('1000,50') and other text give null.
    """
    c = _col(c)
    sign = F.regexp_extract(c, _DECIMAL, 1)
    whole = F.regexp_extract(c, _DECIMAL, 2)
    frac = F.regexp_extract(c, _DECIMAL, 3)
    valid = c.rlike(_DECIMAL) & ((F.length(whole) > 0) | (F.length(frac) > 1))
    magnitude = F.when(F.length(whole) > 0, whole).otherwise(F.lit("0")).try_cast("bigint")
    return F.when(valid, F.when(sign == "-", -magnitude).otherwise(magnitude))


def capital_band(c: Column | str) -> Column:
    """Band label of a truncated capital; null gives 'Não informado'."""
    c = _col(c)
    expr = F.when(c.isNull(), F.lit(UNKNOWN_BAND))
    for bound, label in CAPITAL_BANDS:
        expr = expr.when(c <= bound, F.lit(label)) if bound is not None else expr.otherwise(F.lit(label))
    return expr


def capital_band_rank(c: Column | str) -> Column:
    """Rank 1-13 of a truncated capital's band (13 for null)."""
    c = _col(c)
    expr = F.when(c.isNull(), F.lit(UNKNOWN_RANK))
    for rank, (bound, _) in enumerate(CAPITAL_BANDS, start=1):
        expr = expr.when(c <= bound, F.lit(rank)) if bound is not None else expr.otherwise(F.lit(rank))
    return expr.cast("int")


def rank_of_band_label(c: Column | str) -> Column:
    """Rank 1-13 of a band label, as the reports sort bands."""
    c = _col(c)
    expr = F.when(c == UNKNOWN_BAND, F.lit(UNKNOWN_RANK))
    for rank, (_, label) in enumerate(CAPITAL_BANDS, start=1):
        expr = expr.when(c == label, F.lit(rank))
    return expr.otherwise(F.lit(UNKNOWN_RANK)).cast("int")
