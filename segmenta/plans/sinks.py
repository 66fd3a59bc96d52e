"""Report sinks: partitioned Parquet folders whose partitions are replaced per run.

A run replaces exactly the partitions of the plans it covers. Plans with rows
are written with dynamic partition overwrite: Spark stages all files first and
then swaps whole partition folders, so a stopped job leaves no partial partition
and a rerun never doubles rows. Dynamic overwrite leaves the partition of a covered
plan without rows as it was, so its folder is overwritten with an empty table.

Only folders of the run's own plans and month are looked up, each by its name. The
cost doesn't depend on how many months and plans the report folder holds.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmenta.session import materialize

EMPTIED_TOGETHER = 16


def write_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write `df` under `path`, replacing only the partitions present in `df`.

    Rows are regrouped by partition first: small partitions get one file, and
    large ones are split over tasks by size.
    """
    (df.hint("rebalance", *map(F.col, partition_by)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by)
     .parquet(path))


def partition_folder(spark: SparkSession, path: str, spec: dict[str, str]) -> str:
    """The folder under `path` that holds one partition (column -> value, in folder order)."""
    names = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    return "/".join([path.rstrip("/"), *(names.getPartitionPathString(c, v) for c, v in spec.items())])


def existing_folders(spark: SparkSession, folders: list[str]) -> list[str]:
    """Those of the `folders` that exist, each asked for by name; nothing is listed."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()

    def exists(folder: str) -> bool:
        place = spark._jvm.org.apache.hadoop.fs.Path(folder)
        return place.getFileSystem(conf).exists(place)

    with ThreadPoolExecutor(EMPTIED_TOGETHER) as pool:
        return [f for f, there in zip(folders, pool.map(exists, folders)) if there]


def empty_partitions(spark: SparkSession, path: str, schema: T.StructType,
                     partition_by: list[str], specs: list[dict[str, str]]) -> None:
    """Empty the partitions named by `specs` (partition column -> value) under `path`, all at once.

    Partitions that don't exist are left out, so a folder's first run writes nothing here.
    """
    folders = existing_folders(spark, [partition_folder(spark, path, {c: spec[c] for c in partition_by})
                                       for spec in specs])
    nothing = spark.createDataFrame([], T.StructType([f for f in schema.fields if f.name not in partition_by]))
    with ThreadPoolExecutor(EMPTIED_TOGETHER) as pool:
        list(pool.map(lambda folder: nothing.write.mode("overwrite").parquet(folder), folders))


def replace_plan_partitions(report: DataFrame, path: str, partition_by: list[str],
                            covered: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Write `report` so every covered plan's partition is replaced, also when it has no rows.

    `covered` holds one row per plan of the run with the partition values
    (every column of `partition_by`). Returns per covered plan the number of
    rows written, as (partition columns..., rows). The counts come from the
    report itself, which is computed once into the work folder for that, unless
    the caller passes them as `counts` (same columns).
    """
    spark = report.sparkSession
    if counts is None:
        report = materialize(report, "report")
        counts = report.groupBy(*partition_by).agg(F.count(F.lit(1)).alias("rows"))
    per_plan = covered.select(*partition_by).distinct().join(counts, partition_by, "left") \
        .select(*partition_by, F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))
    counted = per_plan.collect()
    write_partitions(report, path, partition_by)
    empty = [{c: r[c] for c in partition_by} for r in counted if r["rows"] == 0]
    empty_partitions(spark, path, report.schema, partition_by, empty)
    return spark.createDataFrame(counted, per_plan.schema)


def read_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a report folder back with its declared schema, partition values kept as text."""
    return spark.read.schema(schema).parquet(path)
