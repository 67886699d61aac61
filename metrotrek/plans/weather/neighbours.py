"""Nearest-neighbour weather jobs: spatial imputation and climate similarity search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, struct

from metrotrek.operators.joins import skew_safe_lookup
from metrotrek.operators.metros import get_metro_points
from metrotrek.operators.nearest import with_nearest
from metrotrek.operators.ordering import with_row_number
from metrotrek.operators.reshape import unpivot_months
from metrotrek.operators.twins import approximate_neighbours
from metrotrek.operators.weather import (
    build_complete_profiles,
    has_all_readings,
    readings,
)
from metrotrek.sources.schemas import METRO_KEY
from metrotrek.sources.sheets import Sheets
from metrotrek.sources.storage import materialize


def weather_from_neighbours(
    spark: SparkSession, source: str, *, donors: int = 3
) -> DataFrame:
    """Impute missing readings for metros with coordinates, using the mean of the nearest metros with complete data."""
    sheets = Sheets(spark, source)
    readings_df = readings(sheets["weather_noon"], sheets["weather_dusk"])
    metros = get_metro_points(sheets["msa_lonlat"]).join(readings_df, METRO_KEY, "left")
    metros = materialize(metros.withColumn("is_donor", has_all_readings()))
    complete = metros.filter("is_donor")
    incomplete = metros.filter("NOT is_donor").withColumnsRenamed(
        {"noon": "own_noon", "dusk": "own_dusk"}
    )
    donor_readings = complete.select(struct(*METRO_KEY).alias("near"), "noon", "dusk")
    neighbours = skew_safe_lookup(
        with_nearest(incomplete, complete, METRO_KEY, donors), donor_readings, ["near"]
    )
    unpivot_sql = "stack(2, 'weather_noon', own_noon, noon, 'weather_dusk', own_dusk, dusk) AS (sheet, own, donated)"
    return (
        unpivot_months(neighbours, "own_noon", "own_dusk", "noon", "dusk")
        .selectExpr("*", unpivot_sql)
        .filter("own IS NULL")
        .groupBy(*METRO_KEY, "sheet", "month")
        .agg(avg("donated").alias("estimate"), F.max("miles").alias("farthest_miles"))
    )


def climate_twins(spark: SparkSession, source: str, *, count: int = 5) -> DataFrame:
    """For each metro with all 24 readings, find the other metros with the most similar annual weather profile.

    Distances are exact. Neighbour selection is approximate and is validated against an exact search on a sample.
    """
    sheets = Sheets(spark, source)
    profiles = build_complete_profiles(
        readings(sheets["weather_noon"], sheets["weather_dusk"])
    )
    metros = materialize(
        with_row_number(profiles, [], METRO_KEY).selectExpr(
            *METRO_KEY, "profile AS vector", "position AS id"
        )
    )
    key_lookup = metros.select("id", *METRO_KEY)
    neighbours = approximate_neighbours(metros, count).join(key_lookup, "id")
    neighbours = skew_safe_lookup(
        neighbours,
        key_lookup.toDF("twin", "twin_state_id", "twin_msa_id"),
        ["twin"],
        "inner",
    )
    return neighbours.select(
        *METRO_KEY, "position", "twin_state_id", "twin_msa_id", "distance"
    )
