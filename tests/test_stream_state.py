"""Bucketed stream tables: upserts, and stops at any moment of a change. All rows are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmenta.streaming.buckets import BUCKET, BucketTable, bucket_of

SCHEMA = T.StructType([T.StructField("id", T.StringType()), T.StructField("value", T.StringType()),
                       T.StructField(BUCKET, T.IntegerType())])


def batch(spark, **values):
    return spark.createDataFrame(list(values.items()), "id string, value string").withColumn(BUCKET, bucket_of("id", 4))


def content(table):
    return {r.id: r.value for r in table.read().collect()}


def test_upserts_replace_by_key_and_keep_the_rest(spark, tmp_path):
    table = BucketTable(spark, str(tmp_path / "t"), SCHEMA)
    assert content(table) == {}
    table.upsert(batch(spark, a="1", b="2", c="3"), ["id"])
    table.upsert(batch(spark, b="4", d="5"), ["id"])
    table.upsert(batch(spark, b="4", d="5"), ["id"])
    assert content(table) == {"a": "1", "b": "4", "c": "3", "d": "5"}
    assert content(BucketTable(spark, str(tmp_path / "t"), SCHEMA)) == content(table)


def test_a_bucket_without_rows_is_emptied(spark, tmp_path):
    table = BucketTable(spark, str(tmp_path / "t"), SCHEMA)
    table.upsert(batch(spark, a="1", b="2", c="3"), ["id"])
    table.replace(batch(spark, a="1").limit(0), [0, 1, 2, 3])
    assert content(table) == {}
    table.upsert(batch(spark, c="6"), ["id"])
    assert content(table) == {"c": "6"}


@pytest.mark.parametrize("moment", ["while rows are written", "before the commit", "while it is committed"])
def test_a_stop_leaves_earlier_rows_and_the_batch_can_be_replayed(spark, tmp_path, monkeypatch, moment):
    table = BucketTable(spark, str(tmp_path / "t"), SCHEMA)
    table.upsert(batch(spark, a="1", b="2", c="3"), ["id"])
    new = batch(spark, a="7", d="8")
    with pytest.raises(Exception):
        if moment == "while rows are written":
            table.replace(new.withColumn("value", F.raise_error(F.lit("stopped"))), [0, 1, 2, 3])
        elif moment == "before the commit":
            with monkeypatch.context() as m:
                m.setattr(BucketTable, "current", lambda self: 1 / 0)
                table.replace(new, [0, 1, 2, 3])
        else:
            # A commit folder without its mark is what a stop between its files leaves.
            table.replace(new, [0, 1, 2, 3])
            os.remove(tmp_path / "t/commits/version=2/_SUCCESS")
            raise RuntimeError("stopped")
    again = BucketTable(spark, str(tmp_path / "t"), SCHEMA)
    assert content(again) == {"a": "1", "b": "2", "c": "3"}
    again.upsert(new, ["id"])
    assert content(again) == {"a": "7", "b": "2", "c": "3", "d": "8"}


def test_replaced_versions_of_a_run_are_deleted(spark, tmp_path):
    table = BucketTable(spark, str(tmp_path / "t"), SCHEMA)
    for value in "12345":
        table.upsert(batch(spark, a=value), ["id"])
    kept = [d for d, _, files in os.walk(tmp_path / "t/data") if any(f.endswith(".parquet") for f in files)]
    assert len(kept) == 2 and content(table) == {"a": "5"}


def test_an_upsert_writes_only_what_arrives(spark, tmp_path):
    path = str(tmp_path / "t")
    one_bucket = lambda **values: batch(spark, **values).withColumn(BUCKET, F.lit(0))
    table = BucketTable(spark, path, SCHEMA)
    table.upsert(one_bucket(**dict.fromkeys("abcdefgh", "1")), ["id"])
    table.upsert(one_bucket(a="2", z="2"), ["id"])
    assert spark.read.parquet(f"{path}/data/version=2").count() == 2
    assert content(BucketTable(spark, path, SCHEMA)) == dict.fromkeys("bcdefgh", "1") | {"a": "2", "z": "2"}
    assert table.read().count() == 9
