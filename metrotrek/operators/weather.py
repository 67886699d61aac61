"""Combine noon and dusk temperatures and derive climate profiles, comfort scores and penalties."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    concat,
    isnotnull,
    transform,
    when,
    zip_with,
)

from metrotrek.functions import comfort
from metrotrek.functions.cells import finite, typed_number
from metrotrek.functions.dates import MONTHS
from metrotrek.functions.years import (
    FINITE_VALUE_TEMPLATE,
    month_columns,
    build_monthly_array,
)
from metrotrek.operators.joins import has_key, many_to_many_join
from metrotrek.operators.ordering import lower_medians
from metrotrek.operators.reshape import unpivot_months, max_by_month
from metrotrek.sources.schemas import METRO_KEY


def readings(
    noon_df: DataFrame, dusk_df: DataFrame, keys: Sequence[str] = METRO_KEY
) -> DataFrame:
    """Return one row per metro in either sheet, with monthly ``noon`` and ``dusk`` arrays of maximum finite values."""
    return max_by_month({"noon": noon_df, "dusk": dusk_df}, keys)


def unpivot_readings(readings_df: DataFrame) -> DataFrame:
    """Unpivot ``noon`` and ``dusk`` into two rows, each with the ``sheet`` name and its monthly ``reading`` array."""
    stack_expr = (
        "stack(2, 'weather_noon', noon, 'weather_dusk', dusk) AS (sheet, reading)"
    )
    return readings_df.selectExpr("*", stack_expr).drop("noon", "dusk")


def median_monthly_readings(
    readings_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return each group's lower median ``reading`` per month as the array ``usual``."""
    medians_df = lower_medians(
        readings_df.selectExpr(*group_cols, *month_columns("reading")),
        group_cols,
        MONTHS,
    )
    return medians_df.select(*group_cols, build_monthly_array().alias("usual"))


def has_all_readings() -> Column:
    """Return whether ``noon`` and ``dusk`` have values for all twelve months. The result is never null."""
    return array_min(
        build_monthly_array("noon[{index}] IS NOT NULL AND dusk[{index}] IS NOT NULL")
    )


def build_complete_profiles(readings_df: DataFrame) -> DataFrame:
    """Keep metros with all 24 readings and concatenate their ``noon`` and ``dusk`` arrays into ``profile``."""
    return (
        readings_df.filter(has_all_readings())
        .withColumn("profile", concat("noon", "dusk"))
        .drop("noon", "dusk")
    )


def compute_score_arrays(readings_df: DataFrame) -> DataFrame:
    """Compute the monthly ``score`` array for metros with at least one plausible month (noon > dusk)."""
    score = zip_with(
        "noon", "dusk", lambda high, low: comfort.plausible_score(high, low)
    )
    has_score = array_max(build_monthly_array("noon[{index}] > dusk[{index}]"))
    return readings_df.filter(has_score).withColumn("score", score).drop("noon", "dusk")


def compute_monthly_scores(readings_df: DataFrame) -> DataFrame:
    """Return one row per plausible month (noon > dusk), with ``noon``, ``dusk`` and ``score``."""
    noon, dusk = col("noon"), col("dusk")
    monthly_df = unpivot_months(readings_df, "noon", "dusk").filter(noon > dusk)
    return monthly_df.withColumn("score", comfort.comfort_score(noon, dusk))


def build_score_matrix(
    noon_df: DataFrame,
    dusk_df: DataFrame,
    cold_threshold: float = comfort.SCORE_COLD,
    hot_threshold: float = comfort.SCORE_HOT,
) -> DataFrame:
    """Compute twelve comfort scores per row of a null-safe join of the sheets, without deduplicating keys."""
    score = zip_with(
        "noon",
        "dusk",
        lambda high, low: comfort.comfort_score(
            high, low, cold_threshold, hot_threshold
        ),
    )
    scores_df = _join_noon_and_dusk(noon_df, dusk_df, null_safe=True).select(
        *METRO_KEY, score.alias("score")
    )
    return scores_df.selectExpr(*METRO_KEY, *month_columns("score"))


def build_penalty_table(
    noon_df: DataFrame,
    dusk_df: DataFrame,
    cold_threshold: float = comfort.PENALTY_COLD,
    hot_threshold: float = comfort.PENALTY_HOT,
    *,
    missing_as_ideal: bool = True,
) -> DataFrame:
    """Compute monthly discomfort penalties, in degrees, for each row of the joined sheets. Null keys stay unmatched.

    A missing reading has zero penalty, or a null penalty if ``missing_as_ideal`` is false. The sheets are joined
    before unpivoting, so each key is shuffled once instead of twelve times.
    """
    penalties = {
        "dusk": comfort.cold_penalty(col("dusk"), cold_threshold),
        "noon": comfort.heat_penalty(col("noon"), hot_threshold),
    }
    if not missing_as_ideal:
        penalties = {
            name: when(isnotnull(name), penalty) for name, penalty in penalties.items()
        }
    return (
        unpivot_months(
            _join_noon_and_dusk(noon_df, dusk_df, null_safe=False), "noon", "dusk"
        )
        .select(
            "msa_id",
            "state_id",
            "month",
            *[value.alias(f"weather_{name}") for name, value in penalties.items()],
        )
        .withColumn("weather", col("weather_dusk") + col("weather_noon"))
    )


def build_climate_normals(climate_df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Pivot the climate data to one row per city, keyed by ``METRO_KEY``, with a monthly array per variable.

    Duplicate rows are reduced to the maximum for each month. Non-numeric cells become null.
    """
    monthly_values = transform(build_monthly_array(), lambda cell: typed_number(cell))
    cities_df = climate_df.select(
        col("id_state").alias("state_id"),
        col("id_city").alias("msa_id"),
        "variable",
        when(col("variable").isin(*variables), transform(monthly_values, finite)).alias(
            "numbers"
        ),
    )
    max_exprs = [
        build_monthly_array(
            f"max(if(variable = '{name}', numbers[{{index}}], NULL))"
        ).alias(name)
        for name in variables
    ]
    return cities_df.filter(has_key(METRO_KEY)).groupBy(*METRO_KEY).agg(*max_exprs)


def _join_noon_and_dusk(
    noon_df: DataFrame, dusk_df: DataFrame, *, null_safe: bool
) -> DataFrame:
    monthly_values = build_monthly_array(FINITE_VALUE_TEMPLATE)
    noon_df = noon_df.select(*METRO_KEY, monthly_values.alias("noon"))
    dusk_df = dusk_df.select(*METRO_KEY, monthly_values.alias("dusk"))
    return many_to_many_join(
        noon_df, [dusk_df], METRO_KEY, null_safe=null_safe, full=True
    )
