"""Data quality audits for metro coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, isnull, struct, when

from metrotrek.functions.geo import (
    POINT_COLUMNS,
    great_circle_miles,
    is_valid_coordinate,
)
from metrotrek.operators.joins import has_key, skew_safe_lookup
from metrotrek.operators.ordering import lower_medians
from metrotrek.sources.schemas import METRO_KEY
from metrotrek.sources.sheets import Sheets

OUTLIER_THRESHOLD_MILES = 500.0

_CENTRE_COLUMNS = ["centre_longitude", "centre_latitude"]
# Common data entry errors, mapped to SQL expressions for the corrected longitude and latitude.
_COORDINATE_CORRECTIONS = {
    "swapped": ("latitude", "longitude"),
    "longitude_sign": ("-longitude", "latitude"),
    "latitude_sign": ("longitude", "-latitude"),
    "both_signs": ("-longitude", "-latitude"),
}


def coordinate_outliers(
    spark: SparkSession, source: str, *, far_miles: float = OUTLIER_THRESHOLD_MILES
) -> DataFrame:
    """Find coordinates that are incomplete, out of range, at (0, 0) or far from their state's median point."""
    return _find_outliers(Sheets(spark, source)["msa_lonlat"], far_miles).drop(
        *_CENTRE_COLUMNS
    )


def coordinate_repair(
    spark: SparkSession, source: str, *, far_miles: float = OUTLIER_THRESHOLD_MILES
) -> DataFrame:
    """Suggest axis swaps or sign flips that bring outliers within ``far_miles`` of their state's median point.

    If several corrections qualify, the one nearest to the median point is returned.
    """
    corrected_cols = ["meant_longitude", "meant_latitude"]
    return (
        find_coordinate_corrections(Sheets(spark, source)["msa_lonlat"], far_miles)
        .groupBy(*METRO_KEY, *POINT_COLUMNS)
        .agg(F.min(struct("miles_from_centre", "slip", *corrected_cols)).alias("best"))
        .select(
            *METRO_KEY,
            *POINT_COLUMNS,
            *[
                f"best.{name}"
                for name in ["slip", *corrected_cols, "miles_from_centre"]
            ],
        )
    )


def find_coordinate_corrections(
    coordinates_df: DataFrame, far_miles: float
) -> DataFrame:
    """Return one row per outlier and error type (``slip``) whose corrected point is near the state's centre."""
    stack_args = ", ".join(
        f"'{error_type}', {longitude}, {latitude}"
        for error_type, (longitude, latitude) in _COORDINATE_CORRECTIONS.items()
    )
    corrected_cols = ["meant_longitude", "meant_latitude"]
    return (
        _find_outliers(coordinates_df, far_miles)
        .filter("problem IN ('out_of_range', 'far')")
        .selectExpr(
            "*",
            f"stack({len(_COORDINATE_CORRECTIONS)}, {stack_args}) AS (slip, meant_longitude, meant_latitude)",
        )
        .withColumn(
            "miles_from_centre", great_circle_miles(*corrected_cols, *_CENTRE_COLUMNS)
        )
        .filter(
            is_valid_coordinate(*corrected_cols)
            & (col("miles_from_centre") <= far_miles)
        )
    )


def _find_outliers(coordinates_df: DataFrame, far_miles: float) -> DataFrame:
    """Return the distinct invalid or outlying points, with their ``problem`` type and their state's centre."""
    problem_type = (
        when(~has_key(POINT_COLUMNS), "incomplete")
        .when(~is_valid_coordinate(*POINT_COLUMNS), "out_of_range")
        .when(expr("longitude = 0 AND latitude = 0"), "origin")
    )
    points_df = (
        coordinates_df.filter(has_key(METRO_KEY))
        .select(*METRO_KEY, *POINT_COLUMNS)
        .distinct()
        .withColumn("problem", problem_type)
    )
    centres_df = lower_medians(
        points_df.filter("problem IS NULL"), ["state_id"], POINT_COLUMNS
    ).toDF("state_id", *_CENTRE_COLUMNS)
    return (
        skew_safe_lookup(points_df, centres_df, ["state_id"])
        .withColumn(
            "miles_from_centre",
            when(
                isnull("problem"), great_circle_miles(*POINT_COLUMNS, *_CENTRE_COLUMNS)
            ),
        )
        .filter(isnotnull("problem") | (col("miles_from_centre") > far_miles))
        .fillna({"problem": "far"})
    )
