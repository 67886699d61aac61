"""Reshape twelve month columns into monthly arrays, and unpivot those arrays to one row per month."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit, sequence

from metrotrek.functions.dates import MONTHS, month_name
from metrotrek.functions.years import FINITE_VALUE_TEMPLATE, build_monthly_array
from metrotrek.operators.joins import has_key, union_all


def unpivot_months(df: DataFrame, *array_cols: str) -> DataFrame:
    """Unpivot monthly arrays to twelve rows per input row, adding ``month`` and ``month_num``. Nulls are kept."""
    id_cols = [name for name in df.columns if name not in array_cols]
    exploded_df = df.select("*", explode(sequence(lit(1), lit(12))).alias("month_num"))
    values = [expr(f"get({name}, month_num - 1) AS {name}") for name in array_cols]
    return exploded_df.select(
        *id_cols, month_name("month_num").alias("month"), "month_num", *values
    )


def max_by_month(tables: Mapping[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """Return one row per non-null key in any table, with a monthly array of each table's maximum finite values.

    Each array is named after its table. A single shuffle both aggregates duplicate keys and aligns the tables.
    """

    def select_prefixed_months(name: str, df: DataFrame) -> DataFrame:
        month_exprs = [
            f"{FINITE_VALUE_TEMPLATE.format(month=month)} AS {name}_{month}"
            for month in MONTHS
        ]
        return df.filter(has_key(keys)).selectExpr(*keys, *month_exprs)

    combined_df = union_all(
        select_prefixed_months(name, df) for name, df in tables.items()
    )
    return combined_df.groupBy(*keys).agg(
        *[build_monthly_array(f"max({name}_{{month}})").alias(name) for name in tables]
    )
