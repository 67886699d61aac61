"""Annual climate profiles, temperature quantiles and seasonal curve fitting."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    count,
    element_at,
    expr,
    hypot,
    lit,
    size,
    sqrt,
    transform,
    when,
)

from metrotrek.functions.years import (
    FINITE_VALUE_TEMPLATE,
    count_non_null_months,
    first_month_with_value,
    build_monthly_array,
    sum_months,
)
from metrotrek.operators.joins import union_all
from metrotrek.operators.metros import UNKNOWN, with_region
from metrotrek.operators.reshape import unpivot_months
from metrotrek.operators.weather import (
    unpivot_readings,
    build_climate_normals,
    readings,
)
from metrotrek.sources.schemas import METRO_KEY, WEATHER_SHEETS
from metrotrek.sources.sheets import Sheets

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
# SQL templates for the cosine and sine of a month's phase angle in the annual cycle.
_FOURIER_TERMS = {
    "cos": "cos(pi() * ({index} + 1) / 6)",
    "sin": "sin(pi() * ({index} + 1) / 6)",
}


def climate_annual_profile(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate the climate file's three variables into one annual profile per city.

    The mean and total are null unless all twelve months are present; the maxima use the available months.
    """
    normals = build_climate_normals(
        Sheets(spark, source)["city_climate"],
        ["daily_max", "daily_mean", "precipitation"],
    )
    return normals.select(
        col("state_id").alias("id_state"),
        col("msa_id").alias("id_city"),
        when(
            count_non_null_months("daily_mean") == 12, sum_months("daily_mean") / 12
        ).alias("mean_temperature"),
        when(
            count_non_null_months("precipitation") == 12, sum_months("precipitation")
        ).alias("total_precipitation"),
        array_max("daily_max").alias("peak_temperature"),
        first_month_with_value("daily_max", array_max("daily_max")).alias(
            "hottest_month"
        ),
        first_month_with_value("precipitation", array_max("precipitation")).alias(
            "wettest_month"
        ),
    )


def approx_temperature_quantiles(
    spark: SparkSession, source: str, *, rank_error: float = 0.002
) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of noon and dusk temperatures by region and month.

    Each task keeps one mergeable sketch per region, sheet and month, and only the sketches are shuffled.
    """
    sheets = Sheets(spark, source)
    weather_df = union_all(
        sheets[name].withColumn("sheet", lit(name)) for name in WEATHER_SHEETS
    )
    percentile_template = f"percentile_approx({FINITE_VALUE_TEMPLATE}, array{tuple(QUANTILES.values())}, {math.ceil(1 / rank_error)})"
    region_stats = (
        with_region(weather_df, sheets["area_state"], UNKNOWN)
        .groupBy("region_id", "sheet")
        .agg(
            build_monthly_array(f"count({FINITE_VALUE_TEMPLATE})").alias("readings"),
            build_monthly_array(percentile_template).alias("quantiles"),
        )
    )
    quantile_exprs = [
        f"quantiles[{index}] AS {name}" for index, name in enumerate(QUANTILES)
    ]
    monthly_stats = unpivot_months(region_stats, "readings", "quantiles").filter(
        "readings > 0"
    )
    return monthly_stats.selectExpr(
        "region_id", "sheet", "month", "readings", *quantile_exprs
    )


def seasonal_curve_fit(
    spark: SparkSession,
    source: str,
    *,
    min_readings: int = 6,
    suspect_degrees: float = 15.0,
) -> DataFrame:
    """Fit an annual sine curve to each metro's noon and dusk readings, and count the outliers.

    The least-squares fit of level + b cos + c sin has a closed form in terms of means and covariances. Their
    aggregation reuses the existing partitioning of the readings, so the fit adds no shuffle.
    """
    if min_readings < 3:
        raise ValueError("A curve with three parameters needs at least three readings")
    sheets = Sheets(spark, source)
    yearly_readings = unpivot_readings(
        readings(sheets["weather_noon"], sheets["weather_dusk"])
    )
    covariance_pairs = [
        ("cos", "cos"),
        ("cos", "sin"),
        ("sin", "sin"),
        ("cos", "reading"),
        ("sin", "reading"),
    ]
    moments = (
        unpivot_months(yearly_readings, "reading")
        .filter("reading IS NOT NULL")
        .withColumns(
            {
                name: element_at(build_monthly_array(template), col("month_num"))
                for name, template in _FOURIER_TERMS.items()
            }
        )
        .groupBy(*METRO_KEY, "sheet")
        .agg(
            count("*").cast("int").alias("readings"),
            build_monthly_array(
                "max(if(month_num = {index} + 1, reading, NULL))"
            ).alias("observed"),
            *[avg(name).alias(f"mean_{name}") for name in ["reading", *_FOURIER_TERMS]],
            *[
                (avg(col(a) * col(b)) - avg(a) * avg(b)).alias(f"{a}_{b}")
                for a, b in covariance_pairs
            ],
        )
        .filter(col("readings") >= min_readings)
    )
    determinant = expr("cos_cos * sin_sin - cos_sin * cos_sin")
    return (
        moments.withColumn(
            "b", expr("cos_reading * sin_sin - sin_reading * cos_sin") / determinant
        )
        .withColumn(
            "c", expr("sin_reading * cos_cos - cos_reading * cos_sin") / determinant
        )
        .withColumn("level", expr("mean_reading - b * mean_cos - c * mean_sin"))
        .withColumn(
            "misses",
            build_monthly_array(
                f"observed[{{index}}] - level - b * {_FOURIER_TERMS['cos']} - c * {_FOURIER_TERMS['sin']}"
            ),
        )
        .select(
            *METRO_KEY,
            "sheet",
            "readings",
            "level",
            hypot("b", "c").alias("amplitude"),
            sqrt(
                sum_months(transform("misses", lambda residual: residual * residual))
                / col("readings")
            ).alias("rmse"),
            size(
                F.filter("misses", lambda residual: F.abs(residual) > suspect_degrees)
            ).alias("suspect_months"),
        )
    )
