"""Label normalization: title case and yes/no flag decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Marker put before every letter that follows a non-letter, so that ``initcap``
# (which starts words only after a blank) also starts them there. A private-use
# character followed by a blank, outside Latin-1, so text holding it takes the
# exact path below.
_MARK = "\uf8ff"
_OUTSIDE_FAST_PATH = r"[^\x00-\xDE\xE0-\xFF]"


def title_case_by_runs(c: Column | str) -> Column:
    """Title case computed run by run: reference version of `title_case`."""
    runs = F.regexp_extract_all(_col(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)),
                                                 F.lower(F.substring(r, 2, 1 << 30))))
    return F.array_join(cased, "")


def title_case(c: Column | str) -> Column:
    """Title-case text the way the reports show labels.

    In each maximal run of letters (any script) the first letter becomes
    upper case and the rest lower case; other characters are kept. So a word
    restarts after a hyphen or apostrophe: 'XIQUE-XIQUE' gives 'Xique-Xique'
    (``initcap`` alone would give 'Xique-xique'). Blanks are kept as they are;
    null stays null. Built from ``regexp_replace`` and ``initcap``, which stay
    inside generated code, instead of a per-run lambda.
    """
    c = _col(c)
    marked = F.regexp_replace(c, r"(\P{L})(\p{L})", "$1" + _MARK + " $2")
    fast = F.replace(F.initcap(marked), F.lit(_MARK + " "), F.lit(""))
    # Within Latin-1 every letter's title case is its upper case, except ß;
    # text with other characters takes the exact run-by-run path.
    exact = c.rlike(_OUTSIDE_FAST_PATH)
    return F.when(exact, title_case_by_runs(c)).otherwise(fast)


def decode_yes_no(c: Column | str) -> Column:
    """'S' gives 'Sim', 'N' gives 'Não'; any other value, null included, is kept."""
    c = _col(c)
    return F.when(c == "S", F.lit("Sim")).when(c == "N", F.lit("Não")).otherwise(c)


def is_active_text(c: Column | str) -> Column:
    """True when the stored status title-cases to exactly 'Ativa'.

    That holds exactly when the text lower-cases to 'ativa' (five letters, any
    case), which is cheaper to test on a whole registry than title casing.
    """
    return F.coalesce(F.lower(_col(c)) == "ativa", F.lit(False))
