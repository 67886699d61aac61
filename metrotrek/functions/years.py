"""Helpers for monthly arrays: twelve values from January to December, with null for missing months."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_position,
    coalesce,
    expr,
    lit,
    size,
)

from metrotrek.functions.dates import MONTHS, month_name

FINITE_VALUE_TEMPLATE = "if(abs({month}) < double('inf'), {month}, NULL)"


def build_monthly_array(template: str = "{month}") -> Column:
    """Build a monthly array from a SQL template with ``{month}`` (name) and ``{index}`` (0-based) placeholders."""
    month_exprs = (
        template.format(month=month, index=index) for index, month in enumerate(MONTHS)
    )
    return expr(f"array({', '.join(month_exprs)})")


def month_columns(array_expr: str) -> list[str]:
    """Return SQL expressions that expand a monthly array into twelve month columns."""
    return [f"{array_expr}[{index}] AS `{month}`" for index, month in enumerate(MONTHS)]


def count_non_null_months(monthly_values: Column | str) -> Column:
    """Count the non-null values in a monthly array."""
    return size(array_compact(monthly_values))


def sum_months(monthly_values: Column | str) -> Column:
    """Sum the non-null values in a monthly array."""
    return aggregate(
        monthly_values, lit(0.0), lambda total, value: total + coalesce(value, lit(0.0))
    )


def first_month_with_value(monthly_values: Column | str, value: Column) -> Column:
    """Return the name of the first month matching ``value``, or null if there is no match."""
    return month_name(array_position(monthly_values, value))
