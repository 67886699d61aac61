"""Regression models that impute missing metro temperatures. Each writes ``model``, ``fit`` and ``quality``."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, col

from metrotrek.operators import regression
from metrotrek.operators.joins import has_key
from metrotrek.operators.metros import get_metro_sites
from metrotrek.operators.reshape import unpivot_months, max_by_month
from metrotrek.operators.weather import build_climate_normals
from metrotrek.plans.models.reporting import report_fit, report_quality
from metrotrek.sources.schemas import METRO_KEY
from metrotrek.sources.sheets import Sheets
from metrotrek.sources.storage import (
    run_concurrently,
    materialize,
    resolve_output_folder,
)

# Valid temperature range in degrees Fahrenheit. Values outside it are data entry errors: such labels are counted
# but excluded from training, and such features are clipped.
_COLDEST, _HOTTEST = -130, 150

_SEASONAL_FEATURES = ["cos(pi() * month_num / 6)", "sin(pi() * month_num / 6)"]
# Use only the magnitude of the coordinates, because their signs are often mistyped.
_LOCATION_FEATURES = [
    "abs(latitude)",
    "latitude * latitude",
    "abs(longitude)",
    "least(greatest(zeroifnull(elevation), -1500), 30000)",
    "int(elevation IS NULL)",
]
_GEOGRAPHY_FEATURES = [
    *_SEASONAL_FEATURES,
    *_LOCATION_FEATURES,
    *[
        f"{location} * {season}"
        for location in _LOCATION_FEATURES
        for season in _SEASONAL_FEATURES
    ],
]
_CLIMATE_NORMAL_COLUMNS = ["daily_max", "daily_mean"]
_CLIMATE_FEATURES = [
    *_SEASONAL_FEATURES,
    *[
        f"least(greatest({name}, {_COLDEST}), {_HOTTEST})"
        for name in _CLIMATE_NORMAL_COLUMNS
    ],
]


def temperature_from_geography(
    spark: SparkSession, source: str, output: str | None = None, *, seed: int = 1
) -> DataFrame:
    """Model monthly noon temperature from location and elevation, and predict it for every metro with coordinates.

    The baseline is each month's mean over the training metros.
    """
    sheets = Sheets(spark, source)
    noon = max_by_month({"noon": sheets["weather_noon"]}, METRO_KEY)
    monthly = unpivot_months(
        _assign_holdout(
            get_metro_sites(sheets["msa_lonlat"]).join(noon, METRO_KEY, "left"), seed
        ),
        "noon",
    )

    def evaluate(training: DataFrame, holdout: DataFrame) -> DataFrame:
        monthly_means = training.groupBy("month_num").agg(avg("noon").alias("mean"))
        return holdout.join(broadcast(monthly_means), "month_num", "left").selectExpr(
            "'mean absolute error' AS metric",
            "avg(abs(noon - predicted)) AS model",
            "avg(abs(noon - mean)) AS baseline",
        )

    return _fit_and_predict(
        monthly,
        "noon",
        _GEOGRAPHY_FEATURES,
        evaluate,
        resolve_output_folder(spark, output),
    )


def dusk_from_climate(
    spark: SparkSession, source: str, output: str | None = None, *, seed: int = 1
) -> DataFrame:
    """Model dusk temperature from the climate file's daily maximum and mean, and predict it for the file's cities.

    The baseline is the daily mean, offset by its mean difference from dusk over the training metros.
    """
    sheets = Sheets(spark, source)
    dusk = max_by_month({"dusk": sheets["weather_dusk"]}, METRO_KEY)
    cities = _assign_holdout(
        build_climate_normals(sheets["city_climate"], _CLIMATE_NORMAL_COLUMNS).join(
            dusk, METRO_KEY, "left"
        ),
        seed,
    )
    monthly = unpivot_months(cities, *_CLIMATE_NORMAL_COLUMNS, "dusk").filter(
        has_key(_CLIMATE_NORMAL_COLUMNS)
    )

    def evaluate(training: DataFrame, holdout: DataFrame) -> DataFrame:
        mean_offset = training.selectExpr("avg(dusk - daily_mean)").scalar()
        return holdout.withColumn("shift", mean_offset).selectExpr(
            "'median absolute error' AS metric",
            "percentile_approx(abs(dusk - predicted), 0.5) AS model",
            "percentile_approx(abs(dusk - daily_mean - shift), 0.5) AS baseline",
        )

    return _fit_and_predict(
        monthly,
        "dusk",
        _CLIMATE_FEATURES,
        evaluate,
        resolve_output_folder(spark, output),
    )


def _assign_holdout(metros: DataFrame, seed: int) -> DataFrame:
    return materialize(
        metros.withColumn("is_holdout", regression.is_holdout(METRO_KEY, seed))
    )


def _fit_and_predict(
    monthly: DataFrame,
    label: str,
    features: Sequence[str],
    evaluate: Callable[[DataFrame, DataFrame], DataFrame],
    output: str,
) -> DataFrame:
    spark = monthly.sparkSession
    training = monthly.filter("NOT is_holdout")
    is_valid_label = col(label).between(_COLDEST, _HOTTEST)
    model = regression.fit(training.filter(is_valid_label), label, features)
    predictions = monthly.withColumn("predicted", model.prediction())
    run_concurrently(
        spark,
        lambda: model.save(spark, f"{output}/model"),
        lambda: report_fit(
            spark,
            output,
            model.iterations,
            model.converged,
            training.filter(~is_valid_label).count(),
        ),
        lambda: report_quality(
            evaluate(training, predictions.filter("is_holdout")), output
        ),
    )
    return predictions.select(*METRO_KEY, "month", label, "predicted", "is_holdout")
