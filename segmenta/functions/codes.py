"""Code parsing: status-reason codes and digit-only ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def reason_code(c: Column | str) -> Column:
    """The stored reason text as a base-10 integer ('01' is 1, '00' is 0).

    Only text made of ASCII digits converts; null, empty or other text gives null.
    """
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("bigint"))


def is_ascii_digits(c: Column | str, length: int | None = None) -> Column:
    """True when the text is made of ASCII digits only (of `length` digits if given)."""
    n = "+" if length is None else "{%d}" % length
    return _col(c).rlike(rf"^[0-9]{n}\z")
