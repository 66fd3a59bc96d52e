"""CNPJ id checks: layout, parts and the two modulo-11 check digits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weights of the first check digit (over digits 1-12) and of the second
# (over digits 1-13), as the CNPJ standard defines them.
FIRST_WEIGHTS = [5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2]
SECOND_WEIGHTS = [6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _digit(c: Column, pos: int) -> Column:
    return F.substring(c, pos, 1).cast("int")


def _check_digit(c: Column, weights: list[int]) -> Column:
    total = sum((_digit(c, i + 1) * w for i, w in enumerate(weights)), F.lit(0))
    r = total % 11
    return F.when(r < 2, F.lit(0)).otherwise(11 - r)


def well_formed(c: Column | str) -> Column:
    """True when the id is exactly 14 ASCII digits."""
    return F.coalesce(_col(c).rlike(r"^[0-9]{14}\z"), F.lit(False))


def check_digits_valid(c: Column | str) -> Column:
    """True when both check digits of a well-formed id are right."""
    c = _col(c)
    return (_check_digit(c, FIRST_WEIGHTS) == _digit(c, 13)) & \
        (_check_digit(c, SECOND_WEIGHTS) == _digit(c, 14))
