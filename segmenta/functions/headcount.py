"""Headcount labels: the size-based band and the BI's best headcount."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Size-based headcount bands, checked in order; the first match wins.
MEI_BAND = "00 (MEI)"
SIZE_BANDS: list[tuple[str, str]] = [
    ("Micro Empresa", "01 a 09 (Micro Empresa)"),
    ("Pequeno Porte", "10 a 49 (Pequeno porte)"),
    ("Demais", "acima de 50 (Demais)"),
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def headcount_band(mei: Column | str, porte: Column | str) -> Column:
    """Band from the micro-entrepreneur flag and the title-cased size class.

    'Sim' gives the MEI band; otherwise the size decides; any other size,
    null included, gives null.
    """
    mei, porte = _col(mei), _col(porte)
    expr = F.when(mei == "Sim", F.lit(MEI_BAND))
    for size, label in SIZE_BANDS:
        expr = expr.when(porte == size, F.lit(label))
    return expr


def best_headcount(count: Column | str, band: Column | str) -> Column:
    """The yearly count as decimal text when known (0 included), else the band."""
    return F.coalesce(_col(count).cast("string"), _col(band))
