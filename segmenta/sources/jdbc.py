"""Registry scan from a relational database, split into parallel ranges of cnpj_basico."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from segmenta.sources.registry import conform


def root_range_predicates(partitions: int, column: str = "cnpj_basico", width: int = 8) -> list[str]:
    """WHERE clauses that split a text root column into `partitions` disjoint ranges.

    Roots are `width`-digit text, so equal-width digit ranges compare as
    text. The first and last ranges are open, and a last clause takes null
    roots, so together the clauses cover every row exactly once.
    """
    if partitions < 1:
        raise ValueError("partitions must be at least 1")
    top = 10 ** width
    bounds = [str(top * i // partitions).zfill(width) for i in range(1, partitions)]
    preds = []
    lower = None
    for b in bounds + [None]:
        parts = []
        if lower is not None:
            parts.append(f"{column} >= '{lower}'")
        if b is not None:
            parts.append(f"{column} < '{b}'")
        preds.append(" AND ".join(parts) if parts else f"{column} IS NOT NULL")
        lower = b
    preds.append(f"{column} IS NULL")
    return preds


def read_registry_jdbc(spark: SparkSession, url: str, table: str, name: str,
                       partitions: int = 16, properties: dict[str, str] | None = None,
                       column: str = "cnpj_basico") -> DataFrame:
    """Read registry table `table` over JDBC in `partitions` parallel root ranges.

    Each range is one task and one query; Spark pushes column selection and
    simple filters into each query. The result is bound to the declared
    schema of registry table `name`.
    """
    preds = root_range_predicates(partitions, column)
    df = spark.read.jdbc(url, table, predicates=preds, properties=properties or {})
    return conform(df, name)
