"""Helpers for writing Parquet tables and truncating lineage through shared scratch storage."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from metrotrek.sources.folders import Folder

T = TypeVar("T")

_MAX_CONCURRENT_JOBS = 8


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder accessible to all executors. It is deleted when the application exits."""
    folder = _get_unique_folder(spark, label)
    folder.create_temporary()
    return folder.path


def _get_unique_folder(spark: SparkSession, label: str) -> Folder:
    return Folder(
        spark, f"{_get_shared_root(spark)}/metrotrek-{label}-{uuid.uuid4().hex}"
    )


def _get_shared_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] == "local":
        return f"file:{os.path.abspath(tempfile.gettempdir())}"
    raise RuntimeError("Set spark.checkpoint.dir to a folder that all executors share.")


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return the job's output folder, defaulting to a new scratch folder."""
    return output.rstrip("/") if output else create_scratch_folder(spark, "output")


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back."""
    rows.write.parquet(path, mode="overwrite", partitionBy=list(partition_by) or None)
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored_df.select(rows.columns) if partition_by else stored_df


def replace_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrame:
    """Overwrite only the partitions present in ``rows`` and return the full table."""
    writer = rows.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by))
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(rows.columns)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so that it is computed only once.

    The result survives executor loss and gives Spark accurate size statistics for choosing broadcast joins.
    """
    return write_table(rows, create_scratch_folder(rows.sparkSession, "step"))


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame until the context exits. Results needed afterwards must be written before then."""
    with _get_unique_folder(rows.sparkSession, "step").for_a_while() as path:
        yield write_table(rows, path)


@contextmanager
def disk_cache() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that lazily persists DataFrames to executor disk, and unpersist them on exit.

    This avoids a round trip to shared storage for data used by several outputs. Spark recomputes lost partitions.
    """
    cached_dfs: list[DataFrame] = []

    def persist(rows: DataFrame) -> DataFrame:
        cached_dfs.append(rows)
        return rows.persist(StorageLevel.DISK_ONLY)

    try:
        yield persist
    finally:
        for df in reversed(cached_dfs):
            df.unpersist()


def write_with_metrics(
    rows: DataFrame,
    write_fn: Callable[[DataFrame], DataFrame] = materialize,
    **metrics: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Write a DataFrame and collect aggregate ``metrics`` in the same pass."""
    observation = Observation()
    stored_df = write_fn(
        rows.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        )
    )
    return stored_df, observation.get


class RollingTable:
    """Double-buffered state for an iterative job. Versions alternate between two paths to bound storage use."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = create_scratch_folder(spark, "iteration")
        self._versions = 0

    def store(self, rows: DataFrame) -> DataFrame:
        """Write the next version, which may depend on the current version but not on older ones."""
        self._versions += 1
        path = f"{self._folder}/{self._versions % 2}"
        rows.write.parquet(path, mode="overwrite")
        return self._spark.read.schema(rows.schema).parquet(path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave executors idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
