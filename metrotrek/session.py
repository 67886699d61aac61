"""Spark session setup and temporary configuration overrides."""

from __future__ import annotations

import sys
import threading
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

SPARK_CONF = {
    # Adaptive query execution chooses broadcast joins from runtime statistics and splits skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Batches and iterations repeat stages. These settings let identical stages reuse one JIT-warmed codegen class.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording the Python call site of every column costs more than planning a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Target task size for limit_task_size, in rows and in compressed bytes of file or shuffle input.
_ROWS_PER_TASK = 500_000
_BYTES_PER_TASK = 4 << 20
# Gives a Bloom filter false positive rate of about 1 in 2,000.
_BITS_PER_KEY = 16

# Maps (session, config key) to the original value, followed by the active overrides in the order they were entered.
_overrides: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_overrides_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("metrotrek").config(
        map={**SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block.

    Contexts from concurrent jobs may overlap. The most recently entered active context takes precedence, and the
    last to exit restores the original value.
    """
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.enter_context(_override_conf(spark, key, value))
        yield


def limit_task_size(spark: SparkSession, num_rows: int) -> AbstractContextManager[None]:
    """Temporarily size partitions so that per-task memory does not grow with ``num_rows``.

    Spark sizes tasks by compressed bytes and never exceeds the session's partition count. Short keys take about
    20 times their compressed size in a hash table or sort, so they need more, smaller tasks.
    """
    initial_partitions_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    num_partitions = int(
        spark.conf.get(initial_partitions_key, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )
    settings = {
        initial_partitions_key: max(num_partitions, num_rows // _ROWS_PER_TASK + 1),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": _BYTES_PER_TASK,
        "spark.sql.files.maxPartitionBytes": _BYTES_PER_TASK,
    }
    return temporary_settings(
        spark, {key: str(value) for key, value in settings.items()}
    )


def estimate_rows_from_size(df: DataFrame) -> int:
    """Estimate the row count to pass to :func:`limit_task_size` for an aggregation, from file sizes without a scan.

    This gives one task per full input split, so each task receives about as many groups as one split contains.
    """
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    size_bytes = sum(
        int(scans.apply(index).computeStats().sizeInBytes())
        for index in range(scans.size())
    )
    return size_bytes * _ROWS_PER_TASK // _BYTES_PER_TASK + 1


def bloom_filtered_joins(
    spark: SparkSession, num_keys: int
) -> AbstractContextManager[None]:
    """Temporarily use runtime Bloom filters for joins against roughly ``num_keys`` stored keys.

    The filter drops non-matching rows at scan time. Spark injects it when the keys come from a filtered scan, but by
    default only if that side is small and the other is very large. The session's maximum filter size (8 MB by
    default) still applies.
    """
    num_keys = max(num_keys, 1)
    settings = {
        "applicationSideScanSizeThreshold": 0,
        "creationSideThreshold": sys.maxsize,
        "expectedNumItems": num_keys,
        "maxNumItems": num_keys,
        "numBits": num_keys * _BITS_PER_KEY,
    }
    prefix = "spark.sql.optimizer.runtime.bloomFilter"
    return temporary_settings(
        spark, {f"{prefix}.{name}": str(value) for name, value in settings.items()}
    )


@contextmanager
def _override_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    token = object()
    with _overrides_lock:
        previous_value = spark.conf.get(key, None)
        spark.conf.set(key, value)
        values = _overrides.setdefault((spark, key), {None: previous_value})
        values[token] = value
    try:
        yield
    finally:
        with _overrides_lock:
            del values[token]
            if len(values) == 1:
                del _overrides[spark, key]
            if (effective_value := next(reversed(values.values()))) is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, effective_value)
