"""Dates: opening-date parsing, report windows and month labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_opening_date(c: Column | str) -> Column:
    """Parse text that is exactly 'yyyyMMdd' or 'yyyy-MM-dd' and names a real date.

    '00000000', impossible dates (month 13, 30 February), blanks around the
    text, other layouts and null all give null.
    """
    c = _col(c)
    compact = F.when(c.rlike("^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))
    dashed = F.when(c.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))
    return F.coalesce(compact, dashed)


def parse_compact_date(c: Column | str) -> Column:
    """Parse text that is exactly 'yyyyMMdd' and names a real date; anything else gives null."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{8}\z"), F.try_to_date(c, "yyyyMMdd"))


def day_first_text(c: Column | str) -> Column:
    """A date as 'dd-MM-yyyy' text, as the new-companies report shows it."""
    return F.date_format(_col(c), "dd-MM-yyyy")


def as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def add_months(day: dt.date, months: int) -> dt.date:
    """Calendar month offset of the first of `day`'s month."""
    index = day.year * 12 + (day.month - 1) + months
    return dt.date(index // 12, index % 12 + 1, 1)


def report_window(as_of: dt.date | str, cutoff_day: int = 15) -> tuple[dt.date, dt.date]:
    """The new-companies window for a run on `as_of`, both ends inclusive.

    From day `cutoff_day` of the month two months before `as_of` to the same
    day of the month before: a run on 2024-10-20 covers 2024-08-15 to 2024-09-15.
    """
    day = as_date(as_of)
    lo = add_months(day, -2).replace(day=cutoff_day)
    hi = add_months(day, -1).replace(day=cutoff_day)
    return lo, hi


def month_label(as_of: dt.date | str, offset: int = 0) -> str:
    """'yyyy-MM' of the month `offset` months from `as_of` ('2024-10' for 2024-10-20)."""
    return add_months(as_date(as_of), offset).strftime("%Y-%m")
