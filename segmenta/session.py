"""Session helpers: the shared work folder and the settings the jobs are tuned for."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed around. AQE re-plans joins from measured sizes,
# splits skewed join partitions and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
}

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession, size: int = 4 << 20) -> None:
    """Hand rows to Python in batches of about `size` bytes, unless the session has a bound of its own.

    Without one, 10,000 rows make a batch however long their texts are, and both Spark and
    the Python worker of every running task hold it outside the heap.
    """
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, str(size))


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Intermediate tables and lineage cuts go there, so they survive the loss of
    an executor. When the setting is absent on a local session (tests, a laptop),
    a fresh folder is created and registered; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="segmenta-")
    sc.setCheckpointDir(folder)
    return folder


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder under the work folder, for one run of `name`."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write `df` once as Parquet under the shared work folder and return a DataFrame reading it.

    Used where one intermediate (such as a plan scope) feeds several
    branches of a plan: the source tables are scanned once instead of once
    per branch, and the lineage is cut, so a lost executor re-reads the
    written files rather than recomputing from the registry. A single write
    computes `df` exactly once (a reliable RDD checkpoint would compute it
    twice: once for the action and once for the checkpoint files).
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
