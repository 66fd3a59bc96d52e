"""Headcount file scan and the status-reason lookup scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from segmenta.sources.registry import read_table


def read_headcount(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The yearly headcount file: cnpj_raiz, cnpj (text) and qtd_vinculos_ativos (bigint).

    Columns are picked by header name; with CSV nothing is type-inferred, so
    ids keep their leading zeros and the count is converted with ``try_cast``.
    Every row is kept, repeats included.
    """
    return read_table(spark, path, "rais", fmt=fmt)


def read_reasons(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The status-reason lookup: motivo_situacao (integer code) and descricao."""
    return read_table(spark, path, "motivos", fmt=fmt)
