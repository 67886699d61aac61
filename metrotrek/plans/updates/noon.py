"""Backfill missing values in the noon sheet from the climate file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metrotrek.functions.years import (
    count_non_null_months,
    month_columns,
    build_monthly_array,
)
from metrotrek.operators.reshape import max_by_month
from metrotrek.operators.weather import build_climate_normals
from metrotrek.sources.batch_table import BatchTable
from metrotrek.sources.schemas import METRO_KEY
from metrotrek.sources.sheets import Sheets
from metrotrek.sources.storage import resolve_output_folder


def weather_backfill_merge(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the noon sheet to ``noon_backfilled`` and upsert daily maxima into it, preserving existing values."""
    sheets = Sheets(spark, source)
    table = BatchTable(
        spark, f"{resolve_output_folder(spark, output)}/noon_backfilled", METRO_KEY
    )
    noon_df = max_by_month({"noon": sheets["weather_noon"]}, METRO_KEY)
    table.replace(
        noon_df.selectExpr(
            *METRO_KEY, *month_columns("noon"), "0 AS filled_cells", "false AS inserted"
        )
    )
    table.apply(get_backfilled_rows(table.read(), sheets["city_climate"]))
    return table.read()


def get_backfilled_rows(existing: DataFrame, climate: DataFrame) -> DataFrame:
    """Return the rows to upsert from the climate file: existing metros with nulls it can fill, and new metros."""
    normals = build_climate_normals(
        climate.filter("variable = 'daily_max'"), ["daily_max"]
    )
    merged = build_monthly_array("coalesce({month}, daily_max[{index}])")
    return (
        normals.join(existing, METRO_KEY, "left")
        .withColumns(
            {
                "merged": merged,
                "gained": count_non_null_months(merged)
                - count_non_null_months(build_monthly_array()),
            }
        )
        .filter("gained > 0")
        .selectExpr(
            *METRO_KEY,
            *month_columns("merged"),
            "zeroifnull(filled_cells) + gained AS filled_cells",
            "coalesce(inserted, true) AS inserted",
        )
    )
