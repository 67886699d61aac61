"""Ranks, running totals and lead values for groups that may be too large for one task.

A standard window processes each group in a single task. These operators range-partition the rows into slices,
apply the window within each slice, and combine results across slices using one summary row per group and slice.
Without group keys, Spark warns about a single-partition window; that window contains only the summary rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lead,
    lit,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from metrotrek.sources.storage import materialize

_SLICE_COLUMN = "_slice"

Order = Sequence[Column | str]


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Order, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based ``position``.

    For limits up to 1,000, Spark also applies the limit before the shuffle, so skewed groups stay small.
    """
    position = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= limit)


def with_running_totals(
    df: DataFrame, group_by: Sequence[str], order_by: Order, **measures: Column
) -> DataFrame:
    """Add an inclusive running sum ``<name>`` and a total ``<name>_total`` per group for each of ``measures``."""
    partitioned = _range_partition(df, group_by, order_by)
    summary_window = Window.partitionBy(*group_by).orderBy(_SLICE_COLUMN)
    preceding_window = summary_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = summary_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    summary = (
        partitioned.groupBy(*group_by, _SLICE_COLUMN)
        .agg(*[F.sum(measure).alias(name) for name, measure in measures.items()])
        .select(
            *group_by,
            _SLICE_COLUMN,
            *[F.sum(name).over(preceding_window).alias(name) for name in measures],
            *[
                F.sum(name).over(full_window).alias(f"{name}_total")
                for name in measures
            ],
        )
    )
    running_window = (
        Window.partitionBy(*group_by, _SLICE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: zeroifnull(name) + zeroifnull(F.sum(measure).over(running_window))
        for name, measure in measures.items()
    }
    return (
        _with_summary(partitioned, summary, group_by)
        .withColumns(totals)
        .drop(_SLICE_COLUMN)
    )


def with_row_number(
    df: DataFrame, group_by: Sequence[str], order_by: Order
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group and the ``group_size``."""
    return with_running_totals(
        df, group_by, order_by, position=lit(1)
    ).withColumnRenamed("position_total", "group_size")


def lower_medians(
    df: DataFrame, group_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute the exact median of each column per group, using the lower middle value for even counts."""
    values = df.unpivot(list(group_by), list(columns), "_column", "_value").filter(
        "_value IS NOT NULL"
    )
    counts = values.groupBy(*group_by, "_column", "_value").count()
    upper_half = with_running_totals(
        counts, [*group_by, "_column"], ["_value"], seen=col("count")
    ).filter("2 * seen >= seen_total")
    return upper_half.groupBy(*group_by).agg(
        *[
            F.min(when(col("_column") == name, col("_value"))).alias(name)
            for name in columns
        ]
    )


def with_lead(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value_column: str,
    output_column: str,
) -> DataFrame:
    """Add ``output_column`` with the group's next ``value_column`` in ascending order, or null for its last row."""
    partitioned = _range_partition(df, group_by, order_by)
    summary = (
        partitioned.groupBy(*group_by, _SLICE_COLUMN)
        .agg(min_by(value_column, struct(*order_by)).alias("_first"))
        .withColumn(
            "_after",
            lead("_first").over(Window.partitionBy(*group_by).orderBy(_SLICE_COLUMN)),
        )
    )
    slice_window = Window.partitionBy(*group_by, _SLICE_COLUMN).orderBy(*order_by)
    next_value = expr(f"lead(`{value_column}`, 1, _after)").over(slice_window)
    return (
        _with_summary(partitioned, summary, group_by)
        .withColumn(output_column, next_value)
        .drop(_SLICE_COLUMN, "_first", "_after")
    )


def sort_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort by ``keys``, nulls last. Ties are broken by input partition ID to keep hot keys spread across tasks."""
    order_by = [col(key).asc_nulls_last() for key in keys]
    return (
        df.withColumn(_SLICE_COLUMN, spark_partition_id())
        .orderBy(*order_by, _SLICE_COLUMN)
        .drop(_SLICE_COLUMN)
    )


def _range_partition(
    df: DataFrame, group_by: Sequence[str], order_by: Order
) -> DataFrame:
    """Range-partition into slices, materialized because bounds are sampled and all readers need the same slices."""
    return materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            _SLICE_COLUMN, spark_partition_id()
        )
    )


def _with_summary(
    partitioned: DataFrame, summary: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Join the slice summaries, which also partitions the rows for the next window. Group keys must not be null."""
    return partitioned.join(summary, [*group_by, _SLICE_COLUMN])
