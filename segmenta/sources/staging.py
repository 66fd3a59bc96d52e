"""Registry staging: raw tables written once as typed Parquet, establishments by state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmenta.schemas import ESTABELECIMENTOS_COLUMNS, TABLE_SCHEMAS
from segmenta.sources.registry import OPTIONAL, REQUIRED, Registry


def staged_establishments(estabelecimentos: DataFrame) -> DataFrame:
    """One row per distinct cnpj, stored text kept byte for byte, dates too.

    Rows sharing a cnpj are copies, so de-duplicating on cnpj alone keeps
    every value; the shuffle carries the id hash only once per distinct row
    because copies are dropped map-side first.
    """
    return estabelecimentos.dropDuplicates(["cnpj"]).select(*ESTABELECIMENTOS_COLUMNS)


def stage_registry(reg: Registry, out_dir: str) -> dict[str, str]:
    """Write every registry table under `out_dir` with its declared schema.

    Establishments are de-duplicated and partitioned by uf, so a plan's
    state filter prunes whole folders. Rows are regrouped by state before the
    write: a small state gets one file, and one holding a third of the registry
    is split over as many tasks as its size asks for. Returns table name -> staged path.
    """
    paths = {}
    for name in REQUIRED + OPTIONAL:
        df = getattr(reg, name)
        if df is None:
            continue
        path = f"{out_dir}/{name}"
        if name == "estabelecimentos":
            (staged_establishments(df).hint("rebalance", F.col("uf"))
             .write.mode("overwrite").partitionBy("uf").parquet(path))
        else:
            df.write.mode("overwrite").parquet(path)
        paths[name] = path
    return paths


def read_staged_establishments(spark, path: str) -> DataFrame:
    """Staged establishments in the stored column order (the uf partition value kept as text)."""
    return spark.read.schema(TABLE_SCHEMAS["estabelecimentos"]).parquet(path).select(*ESTABELECIMENTOS_COLUMNS)
