"""Publish outputs for downstream tools: a long-format temperature table and a map layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metrotrek.functions.dates import MONTHS
from metrotrek.functions.geo import POINT_COLUMNS
from metrotrek.operators import metros
from metrotrek.operators.reshape import unpivot_months
from metrotrek.operators.weather import readings
from metrotrek.sources import geojson
from metrotrek.sources.schemas import METRO_KEY, to_ddl
from metrotrek.sources.sheets import Sheets
from metrotrek.sources.storage import (
    resolve_output_folder,
    replace_partitions,
    write_table,
)

_GEOJSON_PROPERTIES = {
    "state_id": "string",
    "msa_id": "string",
    "msa_name": "string",
    "region_id": "string",
    "is_visited": "boolean",
}


def weather_long_publish(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    reload_month: str = "jul",
) -> DataFrame:
    """Publish noon and dusk readings as ``weather_long``, partitioned by month, then reload one partition."""
    sheets = Sheets(spark, source)
    output = resolve_output_folder(spark, output)
    long_df = unpivot_months(
        readings(sheets["weather_noon"], sheets["weather_dusk"]), "noon", "dusk"
    )
    write_table(long_df, f"{output}/weather_long", partition_by=["month"])
    return weather_month_reload(spark, source, output, month=reload_month)


def weather_month_reload(
    spark: SparkSession, source: str, output: str, *, month: str = "jul"
) -> DataFrame:
    """Overwrite one partition of ``weather_long``, reading only that month's columns, and return the full table."""
    month_index = MONTHS.index(month)
    sheets = Sheets(spark, source)
    partition_df = readings(sheets["weather_noon"], sheets["weather_dusk"]).selectExpr(
        *METRO_KEY,
        f"'{month}' AS month",
        f"{month_index + 1} AS month_num",
        f"noon[{month_index}] AS noon",
        f"dusk[{month_index}] AS dusk",
    )
    return replace_partitions(partition_df, f"{output}/weather_long", ["month"])


def map_layer_export(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export the goals as GeoJSON points to ``map_layer``, partitioned by region, and return the exported rows."""
    sheets = Sheets(spark, source)
    path = f"{resolve_output_folder(spark, output)}/map_layer"
    goals = metros.with_visited(
        metros.get_goal_metros(sheets["msa_roster"]), sheets["msa_visit"]
    )
    goal_points = goals.join(metros.get_metro_points(sheets["msa_lonlat"]), METRO_KEY)
    features = metros.with_region(
        goal_points, sheets["area_state"], metros.UNKNOWN
    ).select(*_GEOJSON_PROPERTIES, *POINT_COLUMNS)
    geojson.write_points(features, path, folder_by="region_id")
    return geojson.read_points(spark, path, to_ddl(_GEOJSON_PROPERTIES))
