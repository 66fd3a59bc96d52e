"""Streaming jobs over establishment rows arriving as a stream.

Three jobs share one mechanism (`segmenta.streaming.buckets`):

* registry upsert: each micro-batch is merged by cnpj into a bucketed
  staged establishments table;
* new companies and newly inactive: each micro-batch's in-scope rows are
  merged into a bucketed plan-scope table keyed by company root, and the
  report rows of the touched roots' buckets are recomputed from that state
  plus the static tables and replaced. The report of a root depends on all of
  its in-scope branches (the reports' partner count multiplies by them), so
  recomputing whole roots keeps every row exact whatever the arrival order.

State lives in versioned Parquet tables and the stream's checkpoint, both in shared
folders, so a restart resumes where the last committed batch ended.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from segmenta.operators.scope import select_scope
from segmenta.plans import reports as rep
from segmenta.plans.enriched import enrich
from segmenta.schemas import ESTABELECIMENTOS_COLUMNS, TABLE_SCHEMAS
from segmenta.sources.registry import Registry
from segmenta.streaming.buckets import BUCKET, BucketTable, bucket_of

DEFAULT_BUCKETS = 64


def _with_bucket(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField(BUCKET, T.IntegerType(), True)])


def registry_table(spark: SparkSession, table: str) -> BucketTable:
    """The staged establishments at `table`, every value as stored."""
    return BucketTable(spark, table, _with_bucket(TABLE_SCHEMAS["estabelecimentos"]))


def start_registry_upsert(stream: DataFrame, table: str, checkpoint: str,
                          buckets: int = DEFAULT_BUCKETS, trigger: dict | None = None) -> StreamingQuery:
    """Start merging a stream of establishment rows into the staged table at `table`."""
    staged = registry_table(stream.sparkSession, table)

    def merge(batch: DataFrame, _: int) -> None:
        staged.upsert(batch.withColumn(BUCKET, bucket_of("cnpj", buckets)), ["cnpj"])

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_registry_table(spark, table: str) -> DataFrame:
    """The staged establishments in stored column order."""
    return registry_table(spark, table).read().select(*ESTABELECIMENTOS_COLUMNS)


ReportFn = Callable[[DataFrame], DataFrame]


def new_companies_report(as_of: dt.date | str) -> ReportFn:
    """Report function: new companies of the window for `as_of` from enriched rows."""
    return lambda enriched: rep.new_companies(rep.full_report(enriched), as_of)


def newly_inactive_report(snapshot: DataFrame, as_of: dt.date | str) -> ReportFn:
    """Report function: newly inactive establishments against `snapshot` from enriched rows."""
    return lambda enriched: rep.newly_inactive(rep.full_report(enriched), snapshot, as_of)


class ReportStream:
    """Keeps a plan report current as establishment rows arrive.

    `state` and `report` are folder paths for the scope state and the report
    table; `reg` supplies the static tables (its estabelecimentos is unused).
    """

    def __init__(self, reg: Registry, planos: DataFrame, report_fn: ReportFn, state: str,
                 report: str, buckets: int = DEFAULT_BUCKETS):
        spark = planos.sparkSession
        self.reg, self.planos, self.report_fn, self.buckets = reg, planos, report_fn, buckets
        self.state = BucketTable(spark, state, _with_bucket(T.StructType(
            [T.StructField("nome_plano", T.StringType(), True)] + TABLE_SCHEMAS["estabelecimentos"].fields)))
        self.report = BucketTable(spark, report, self._report_rows(self.state.read([])).schema)

    def _report_rows(self, scope: DataFrame) -> DataFrame:
        out = self.report_fn(enrich(scope.drop(BUCKET), self.reg).withColumn("uf_plano", F.lower("uf")))
        return out.withColumn(BUCKET, bucket_of("cnpj_basico", self.buckets))

    def process(self, batch: DataFrame, batch_id: int | None = None) -> None:
        """Merge one batch into the scope state and refresh the touched buckets' report rows."""
        scoped = select_scope(batch.select(*ESTABELECIMENTOS_COLUMNS), self.planos, self.reg.municipios)
        touched = self.state.upsert(scoped.withColumn(BUCKET, bucket_of("cnpj_basico", self.buckets)),
                                    ["nome_plano", "cnpj"])
        if touched:
            self.report.replace(self._report_rows(self.state.read(touched)), touched)

    def start(self, stream: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        writer = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        return writer.trigger(**(trigger or {"availableNow": True})).start()

    def result(self) -> DataFrame:
        """The report table as it stands, without the bucket column."""
        return self.report.read().drop(BUCKET)
