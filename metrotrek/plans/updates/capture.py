"""Change data capture by diffing two full exports of the sheets, which have no change log."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, least, lit

from metrotrek.operators.joins import skew_safe_lookup, union_all
from metrotrek.sources.schemas import METRO_KEY, METRO_DETAIL_SHEETS
from metrotrek.sources.sheets import Sheets
from metrotrek.sources.storage import (
    run_concurrently,
    materialize,
    resolve_output_folder,
    write_table,
)

# Duplicates are expanded in chunks of this size so that a heavily duplicated row does not skew a single task.
_CHUNK_SIZE = 10_000


def capture_sheet_changes(
    spark: SparkSession, old: str, new: str, output: str | None = None
) -> DataFrame:
    """Diff two exports of the metro sheets and return the metros added, removed or changed in each sheet.

    Values are compared with exact, null-safe equality, treating NaN as null. Duplicate counts matter; row order does
    not. ``changed_columns`` lists the columns whose values differ for a changed metro. Writes ``SHEET/remove`` and
    ``SHEET/add``, the rows that turn the old version into the new. A sheet present in only one export raises an
    error, since an accidentally omitted tab would otherwise look like the deletion of all its rows.
    """
    exports = Sheets(spark, old), Sheets(spark, new)
    sheet_names = [
        name
        for name in ["msa_roster", *METRO_DETAIL_SHEETS]
        if any(name in sheets for sheets in exports)
    ]
    if not sheet_names:
        raise FileNotFoundError(f"Neither {old} nor {new} holds a sheet of metros")
    for sheets in exports:
        sheets.check(sheet_names)
    output = resolve_output_folder(spark, output)

    def diff_sheet(name: str) -> DataFrame:
        row_counts = materialize(
            _get_rows_for_changed_keys(*[sheets[name] for sheets in exports])
        )
        write_table(
            _explode_surplus_rows(row_counts, "old_rows - new_rows"),
            f"{output}/{name}/remove",
        )
        write_table(
            _explode_surplus_rows(row_counts, "new_rows - old_rows"),
            f"{output}/{name}/add",
        )
        return _summarize_changes(row_counts).select(lit(name).alias("sheet"), "*")

    return union_all(
        run_concurrently(spark, *[partial(diff_sheet, name) for name in sheet_names])
    )


def _get_rows_for_changed_keys(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the distinct rows of each changed key, with their occurrence counts in both versions."""
    combined = union_all(
        [old.withColumn("old_rows", lit(1)), new.withColumn("new_rows", lit(1))]
    )
    row_counts = combined.groupBy(*old.columns).agg(
        *[count(name).alias(name) for name in ("old_rows", "new_rows")]
    )
    return skew_safe_lookup(
        row_counts,
        row_counts.filter("old_rows != new_rows").select(*METRO_KEY).distinct(),
        METRO_KEY,
        "semi",
        null_safe=True,
    )


def _explode_surplus_rows(df: DataFrame, count_sql: str) -> DataFrame:
    chunks = df.filter(f"{count_sql} > 0").selectExpr(
        "*", f"explode(sequence({count_sql}, 1, -{_CHUNK_SIZE})) AS left_over"
    )
    exploded = chunks.hint("rebalance").selectExpr(
        "*", f"explode(sequence(1, least(left_over, {_CHUNK_SIZE}))) AS copy"
    )
    return exploded.drop("old_rows", "new_rows", "left_over", "copy")


def _summarize_changes(row_counts: DataFrame) -> DataFrame:
    """Return the change type, row counts and changed columns for each key.

    Unpivoting counts each row once per column, so any column's totals equal the totals for its key.
    """
    count_cols = ["old_rows", "new_rows"]
    value_cols = row_counts.drop(*METRO_KEY, *count_cols).columns
    sum_exprs = [F.sum(name).alias(name) for name in count_cols]
    return (
        row_counts.withColumns({name: col(name).cast("string") for name in value_cols})
        .unpivot([*METRO_KEY, *count_cols], value_cols, "column_name", "value")
        .groupBy(*METRO_KEY, "column_name", "value")
        .agg(*sum_exprs)
        .groupBy(*METRO_KEY, "column_name")
        .agg(*sum_exprs, bool_or(least(*count_cols) == 0).alias("differs"))
        .groupBy(*METRO_KEY, *count_cols)
        .agg(
            expr(
                "collect_list(column_name) FILTER (WHERE differs AND old_rows > 0 AND new_rows > 0) AS names"
            )
        )
        .selectExpr(
            *METRO_KEY,
            "CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'changed' END AS change",
            *count_cols,
            "sort_array(names) AS changed_columns",
        )
    )
