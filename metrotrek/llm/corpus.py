"""Shared operator helpers for document ids, training samples, and limiting disk and memory usage."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    max_by,
    struct,
    to_json,
    xxhash64,
)

from metrotrek.session import temporary_settings


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Return one row per id, as required by operators that use the id as a key.

    Rows with a null id are dropped. Rows that share an id are treated as versions of one record, and the one with
    the greatest ``content_col`` value is kept. Ids are checked first to avoid shuffling full rows if already unique.
    """
    df = df.filter(col(id_col).isNotNull())
    if df.groupBy(id_col).count().filter("count > 1").isEmpty():
        return df
    row = struct("*")
    return (
        df.groupBy(id_col)
        .agg(max_by(row, struct(content_col, to_json(row))).alias("row"))
        .select("row.*")
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether a row's ``doc_id`` hashes to the given fold. Returns false for a null id."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_training_data(
    docs: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    """Return the ``text`` and ``label`` of up to ``sample_size`` labelled documents, sampled by id hash.

    ``labels`` has ``doc_id`` and ``label`` columns. Labels other than 0 and 1 are ignored; conflicts resolve to 1.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    sampled_labels = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .join(docs, "doc_id", "semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(sample_size)
    )
    return docs.join(broadcast(sampled_labels), "doc_id").select("text", "label")


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that makes Spark delete a write's shuffle files as soon as it completes.

    Otherwise they remain until garbage collection, and a multi-step job needs disk space for all of them at once.
    """
    return temporary_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at 2 MB for the rest of the session, unless a limit is already set.

    The JVM and Python each hold several off-heap copies of a batch, and a batch of 10,000 documents is large.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.set(config_key, spark.conf.get(config_key, "2m"))
