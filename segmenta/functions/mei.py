"""Micro-entrepreneur detection from the company's legal name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Three characters of any kind, three ASCII digits, one character, three ASCII
# digits, anywhere in the name: the tail of 'NAME 12345678901' or the head of
# '12.345.678 NAME'. A name ending in 11 digits always contains this shape.
MEI_PATTERN = r"...[0-9]{3}.[0-9]{3}"


def mei_flag(razao_social: Column | str) -> Column:
    """'Sim' when the legal name contains the micro-entrepreneur digit shape, else 'Não'.

    A null name gives 'Não'. The match is unanchored, so names such as
    'LOJA 1234567 LTDA' also count, as in the reports.
    """
    c = F.col(razao_social) if isinstance(razao_social, str) else razao_social
    return F.when(c.rlike(MEI_PATTERN), F.lit("Sim")).otherwise(F.lit("Não"))
