"""The training-data operators as functions of (spark, folder) over the folder's tables."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenta.llm import (contamination, lexical, lines, packing, pages, passages, quality, secrets, similar, simple8b,
                          toxicity, vector_groups)
from segmenta.llm.training import fold
from segmenta.session import new_output_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _verdicts(scores: DataFrame, folds: int, held_out: int) -> DataFrame:
    return scores.select("doc_id", (fold(F.col("doc_id"), folds) == held_out).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels outside fold 1 of 3."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = quality.train(docs, labels.where(fold(F.col("doc_id"), 3) != 1))
    return _verdicts(quality.score(docs, model), 3, 1)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside fold 0 of 5."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = toxicity.train(docs, labels.where(fold(F.col("doc_id"), 5) != 0))
    return _verdicts(toxicity.score(docs, model), 5, 0)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents, written as Simple-8b files in document order and read back."""
    path = new_output_dir(spark, "tokens")
    simple8b.write_tokens(_table(spark, folder, "documents"), path)
    return simple8b.read_tokens(spark, path)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens, with a digest of each piece's ids."""

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            raw = memoryview(ids.values.to_numpy().astype("<i4", copy=False)).cast("B")   # no copy of the ids
            ends = ids.offsets.to_pylist()
            sums = [zlib.crc32(raw[a * 4:b * 4]) for a, b in zip(ends, ends[1:])]
            yield batch.set_column(batch.schema.get_field_index("ids"), "ids_crc32", pa.array(sums, pa.int64()))

    return packing.packed_documents(_table(spark, folder, "documents")).mapInArrow(
        digested, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, with a digest of those found by form alone."""
    found = secrets.scan(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex",
                        F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages found in any document."""
    return contamination.find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's component under links of five-word shingle similarity of 0.75 or more."""
    return similar.link_components(_table(spark, folder, "documents"))


def line_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word, line and repetition counts of every document, and whether it passes the quality rules."""
    return lines.judge(lines.without_common_lines(_table(spark, folder, "documents")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return pages.extract(_table(spark, folder, "pages"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that stand in several documents."""
    return passages.repeated_passages(_table(spark, folder, "documents"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest-scoring documents of every benchmark item."""
    return lexical.best_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def grouped_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's group of nearly equal ones, and whether it is the one to keep."""
    return vector_groups.vector_groups(_table(spark, folder, "embeddings"))
