"""Secondary activities: one row per establishment and secondary activity code."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmenta.operators.scope import secondary_items


def secondary_activity_explode(estabelecimentos: DataFrame) -> DataFrame:
    """(cnpj, cnae_secundario, posicao, principal) per distinct establishment and code.

    posicao is the 1-based position of the code's first occurrence among the
    list's non-empty items; principal tells whether it equals cnae_fiscal.
    The explode runs map-side and one aggregation on (cnpj, code) removes
    both repeated items and copies of a row, with partial aggregation first.
    """
    items = estabelecimentos.select(
        "cnpj", "cnae_fiscal", F.posexplode(secondary_items()).alias("pos", "cnae_secundario"))
    return (items.groupBy("cnpj", "cnae_secundario")
            .agg(F.min("pos").alias("pos"), F.max("cnae_fiscal").alias("cnae_fiscal"))
            .select("cnpj", "cnae_secundario", (F.col("pos") + 1).cast("int").alias("posicao"),
                    F.coalesce(F.col("cnae_secundario") == F.col("cnae_fiscal"), F.lit(False))
                    .alias("principal")))
