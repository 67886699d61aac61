"""Data quality checks for duplicate rows, duplicate keys and null values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, inline, lit

from metrotrek.functions.cells import quoted
from metrotrek.operators.joins import union_all


class DuplicateRowsError(ValueError):
    """Raised when a table violates a uniqueness constraint."""


def deduplicate_with_counts(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """Return the distinct rows with their occurrence counts, treating nulls as equal."""
    return df.groupBy(*map(quoted, df.columns)).agg(count("*").alias(count_col))


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each duplicate key with its ``row_count`` and number of ``distinct_rows``."""
    return (
        deduplicate_with_counts(df)
        .groupBy(*keys)
        .agg(F.sum("copies").alias("row_count"), count("*").alias("distinct_rows"))
        .filter("row_count > 1")
    )


def find_duplicate_keys_by_sheet(
    tables: Mapping[str, DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Return the duplicate keys per ``sheet``, with their counts as ``copies``. Only key columns are read."""
    keys_df = union_all(
        df.select(lit(name).alias("sheet"), *keys) for name, df in tables.items()
    )
    return deduplicate_with_counts(keys_df).filter("copies > 1")


def require_no_duplicates(duplicates_df: DataFrame, description: str) -> None:
    """Raise ``DuplicateRowsError`` with a count and an example row if ``duplicates_df`` is not empty."""
    example = duplicates_df.head()
    if example is not None:
        raise DuplicateRowsError(
            f"Found {duplicates_df.count()} repeated {description}, for example {example.asDict()}"
        )


def require_unique_keys(tables: Mapping[str, DataFrame], keys: Sequence[str]) -> None:
    """Raise ``DuplicateRowsError`` with an example sheet and key if any table has duplicate keys."""
    require_no_duplicates(find_duplicate_keys_by_sheet(tables, keys), "keys")


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its ``column_type``, ``row_count`` and ``null_count``, in a single pass."""
    profile_exprs = (
        f"named_struct('column_name', '{name}', 'column_type', '{dtype}', "
        f"'row_count', count(*), 'null_count', count(*) - count(`{name}`))"
        for name, dtype in df.dtypes
    )
    return df.selectExpr(f"array({', '.join(profile_exprs)}) AS profile").select(
        inline("profile")
    )
