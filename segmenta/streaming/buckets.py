"""Bucketed Parquet tables that can be upserted one group of buckets at a time.

Rows carry a bucket number, a hash of a key column modulo a fixed count. Every
change writes its rows to a version folder of its own, and then a commit that says
which versions each bucket now has:

    data/version=7/bucket=12/...     rows that version 7 brought to bucket 12
    commits/version=7/...            (bucket, data_version, keys) of every bucket, several if it was upserted

An upsert writes only the rows that arrived. Readers keep the latest row of each key, and
a bucket with many versions or many outdated rows is written anew as one.

Readers go by the last commit, a single file that appears at once. So a stop at any
moment leaves the table as it was before the change, and nothing is ever
overwritten. A stream that is restarted replays its last batch, which gives the same rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET = "bucket"
COMMIT = "bucket int, data_version long, keys array<string>"
VERSION = "version"      # the folder column that says which version a row came with
MOST_VERSIONS = 8        # a bucket with so many is written anew by its next upsert,
OUTDATED = 0.25          # and so is one of whose rows this part is replaced


def bucket_of(key: str, buckets: int) -> F.Column:
    """Bucket number of a key column: a stable 64-bit hash modulo `buckets`."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


class BucketTable:
    """A table at `path` with columns `schema`, among them BUCKET."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self._keys: list[str] = []                    # of the last upsert, as its commit says
        self._made: set[tuple[int, int]] = set()      # (bucket, version) that this object wrote
        self._replaced: list[str] = []       # folders of such versions that the last commit no longer names

    def _folder(self, version: int, bucket: int) -> str:
        return f"{self.path}/data/version={version}/{BUCKET}={bucket}"

    def _hadoop(self, folder: str):
        place = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        return place.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), place

    def _versions(self, kind: str, mark: str = "") -> list[int]:
        """Numbers of the version folders of a kind, those without the file `mark` left out."""
        files, place = self._hadoop(f"{self.path}/{kind}")
        if not files.exists(place):
            return []
        names = [s.getPath().getName() for s in files.listStatus(place)]
        found = sorted(int(n.removeprefix("version=")) for n in names if n.startswith("version="))
        while mark and found and not files.exists(self._hadoop(f"{self.path}/{kind}/version={found[-1]}/{mark}")[1]):
            found.pop()
        return found

    def current(self) -> dict[int, list[int]]:
        """The versions of every bucket that has rows, by the last whole commit."""
        whole = self._versions("commits", "_SUCCESS")
        found: dict[int, list[int]] = {}
        if whole:
            for r in self.spark.read.schema(COMMIT).parquet(f"{self.path}/commits/version={whole[-1]}").collect():
                found.setdefault(r.bucket, []).append(r.data_version)
                self._keys = r["keys"] or self._keys
        return found

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """Rows of the table, optionally of some buckets only; just their folders are looked at."""
        current = {b: v for b, v in self.current().items() if buckets is None or b in buckets}
        single = [self._folder(v[0], b) for b, v in current.items() if len(v) == 1]
        several = [self._folder(v, b) for b, versions in current.items() if len(versions) > 1 for v in versions]
        parts = [self._latest(self._rows(several))] if several else []
        parts += [self._rows(single).select(*self.schema.fieldNames())] if single else []
        return reduce(DataFrame.unionByName, parts) if parts else self.spark.createDataFrame([], self.schema)

    def _rows(self, folders: list[str]) -> DataFrame:
        schema = T.StructType([*self.schema.fields, T.StructField(VERSION, T.LongType())])
        return self.spark.read.schema(schema).option("basePath", f"{self.path}/data").parquet(*folders)

    def _latest(self, rows: DataFrame) -> DataFrame:
        """The latest row of each key; rows with a null in their key replace nothing and all stay."""
        last = F.rank().over(Window.partitionBy(*self._keys).orderBy(F.desc(VERSION)))
        partly_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in self._keys])
        return (rows.withColumn("place", last).where((F.col("place") == 1) | partly_null)
                .select(*self.schema.fieldNames()))

    def replace(self, rows: DataFrame, buckets: list[int]) -> None:
        """Make `rows` the new content of the `buckets`; one without rows is empty from then on."""
        self._write(rows.hint("rebalance", F.col(BUCKET)), buckets)

    def _write(self, rows: DataFrame, replaced: list[int]) -> None:
        """Add `rows` as a new version, the only one of the `replaced` buckets."""
        version = 1 + max([0, *self._versions("data"), *self._versions("commits")])
        data = f"{self.path}/data/version={version}"
        rows.write.partitionBy(BUCKET).parquet(data)
        files, place = self._hadoop(data)
        names = [s.getPath().getName() for s in files.listStatus(place)]
        written = {int(n.removeprefix(f"{BUCKET}=")) for n in names if n.startswith(f"{BUCKET}=")}
        before = {(b, v) for b, versions in self.current().items() for v in versions}
        gone = {(b, v) for b, v in before if b in replaced}
        now = before - gone | {(b, version) for b in written}
        (self.spark.createDataFrame([(*place, self._keys) for place in sorted(now)], COMMIT).coalesce(1).write
         .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
         .parquet(f"{self.path}/commits/version={version}"))
        self._forget(gone, {(b, version) for b in written})

    def _forget(self, gone: set[tuple[int, int]], written: set[tuple[int, int]]) -> None:
        """Delete what this object wrote and two commits have replaced since; readers of the last one go on."""
        for folder in self._replaced:
            files, place = self._hadoop(folder)
            files.delete(place, True)
        self._replaced = [self._folder(v, b) for b, v in gone & self._made]
        self._made |= written

    def upsert(self, batch: DataFrame, keys: list[str]) -> list[int]:
        """Insert or replace `batch` rows by `keys`, the same ones every time; returns the buckets touched.

        Within the batch, rows with equal keys are copies, so any one is kept.
        """
        # Copies lie in one bucket, so rows are shuffled once, by bucket, for both this and the write.
        incoming = batch.repartition(BUCKET).dropDuplicates([BUCKET, *keys]).select(*self.schema.fieldNames())
        buckets = sorted(r[0] for r in batch.select(BUCKET).distinct().collect())   # at most the bucket count
        if buckets:
            current = self.current()
            self._keys = keys
            arrived = incoming.select(*keys)
            # Only keys are compared here, so this moves little of the table.
            rows = (self.read(buckets).select(BUCKET, *keys).join(arrived.withColumn("again", F.lit(1)), keys, "left")
                    .groupBy(BUCKET).agg((F.count("again") / F.count(F.lit(1))).alias("outdated")))
            anew = [r[0] for r in rows.where(F.col("outdated") >= OUTDATED).collect()]
            anew = sorted({*anew, *(b for b in buckets if len(current.get(b, [])) >= MOST_VERSIONS)})
            if anew:
                incoming = (self.read(anew).join(arrived, keys, "left_anti").unionByName(incoming)
                            .hint("rebalance", F.col(BUCKET)))
            self._write(incoming, anew)
        return buckets
