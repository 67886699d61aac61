"""Comfort score analysis by month and location. A month is scored only if noon is warmer than dusk."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    desc,
    explode,
    expr,
    instr,
    least,
    length,
    lit,
    repeat,
    rint,
    split,
    stddev_pop,
    transform,
    try_divide,
    when,
)

from metrotrek.functions import comfort
from metrotrek.functions.dates import MONTHS, month_name
from metrotrek.functions.years import (
    count_non_null_months,
    first_month_with_value,
    sum_months,
)
from metrotrek.operators.metros import get_goal_metros, get_unvisited_goals, with_region
from metrotrek.operators.ordering import top_per_group
from metrotrek.operators.reshape import unpivot_months
from metrotrek.operators.weather import (
    readings,
    compute_monthly_scores,
    compute_score_arrays,
)
from metrotrek.sources.schemas import METRO_KEY
from metrotrek.sources.sheets import Sheets


def best_month_per_metro(spark: SparkSession, source: str) -> DataFrame:
    """Return each metro's most and least comfortable month, breaking ties by earliest month."""
    best_score = array_max("score")
    worst_score = array_min("score")
    return _load_yearly_scores(Sheets(spark, source)).select(
        *METRO_KEY,
        count_non_null_months("score").alias("scored_months"),
        first_month_with_value("score", best_score).alias("best_month"),
        best_score.alias("best_score"),
        first_month_with_value("score", worst_score).alias("worst_month"),
        worst_score.alias("worst_score"),
        (sum_months("score") / count_non_null_months("score")).alias("mean_score"),
    )


def comfort_season(
    spark: SparkSession, source: str, *, good_score: float = 0.8
) -> DataFrame:
    """Find each metro's longest run of consecutive months scoring at least ``good_score``.

    A run may wrap around the year boundary. Ties are broken by earliest start month.
    """
    # Encode the year as 12 flag characters and repeat it, so a run that wraps around is a contiguous substring.
    month_flags = transform(
        "score", lambda score: when(score >= good_score, "+").otherwise(" ")
    )
    longest_run = length(array_max(split("two_years", " ")))
    start_month = instr("two_years", repeat(lit("+"), "season_months"))
    return (
        _load_yearly_scores(Sheets(spark, source))
        .filter(array_max("score") >= good_score)
        .withColumn("two_years", repeat(array_join(month_flags, ""), 2))
        .withColumn("season_months", least(longest_run, lit(12)))
        .select(
            *METRO_KEY,
            F.size(F.filter("score", lambda score: score >= good_score)).alias(
                "good_months"
            ),
            "season_months",
            month_name(start_month).alias("first_month"),
            month_name((start_month + col("season_months") - 2) % 12 + 1).alias(
                "last_month"
            ),
        )
    )


def monthly_destination_shortlist(
    spark: SparkSession, source: str, *, size: int = 5
) -> DataFrame:
    """Return the most comfortable unvisited goals per region and month, breaking ties by largest population."""
    sheets = Sheets(spark, source)
    goals = get_unvisited_goals(sheets["msa_roster"], sheets["msa_visit"]).join(
        _load_readings(sheets), METRO_KEY
    )
    candidates = compute_monthly_scores(
        with_region(goals, sheets["area_state"]).filter("region_id IS NOT NULL")
    )
    shortlist = top_per_group(
        candidates,
        ["region_id", "month"],
        [desc("score"), desc("population"), *METRO_KEY],
        size,
    )
    return shortlist.select(
        "region_id", "month", "position", *METRO_KEY, "score", "population"
    )


def state_month_comfort(spark: SparkSession, source: str) -> DataFrame:
    """Compute the population-weighted comfort score of each state's goal metros, pivoted by month."""
    sheets = Sheets(spark, source)
    goals = get_goal_metros(sheets["msa_roster"]).join(
        _load_readings(sheets), METRO_KEY, "left"
    )
    score = comfort.plausible_score(col("noon"), col("dusk"))
    weight = expr("if(population > 0 AND noon > dusk, double(population), NULL)")
    return (
        unpivot_months(goals, "noon", "dusk")
        .groupBy("state_id", "month")
        .agg(
            count("*").alias("goals"),
            (F.sum(weight * score) / F.sum(weight)).alias("score"),
        )
        .groupBy("state_id", "goals")
        .agg(
            *[
                expr(f"max(if(month = '{month}', score, NULL))").alias(month)
                for month in MONTHS
            ]
        )
    )


def comfort_threshold_sweep(
    spark: SparkSession,
    source: str,
    *,
    cold_limits: Sequence[int] = (40, 45, 50),
    hot_limits: Sequence[int] = (75, 79, 85),
) -> DataFrame:
    """Summarize comfort scores by month for every combination of cold and hot thresholds, in a single pass."""
    score = comfort.comfort_score(col("noon"), col("dusk"), col("cold"), col("hot"))
    # Scores scaled to whole numbers sum without floating-point error, so the mean is independent of row order.
    mean_score = avg(rint(col("score") * 100)) / 100
    return (
        compute_monthly_scores(_load_readings(Sheets(spark, source)))
        .withColumn("cold", explode(lit(list(cold_limits))))
        .withColumn("hot", explode(lit(list(hot_limits))))
        .withColumn("score", score)
        .groupBy("cold", "hot", "month_num")
        .agg(
            month_name("month_num").alias("month"),
            count("*").alias("scored"),
            count_if(col("score") == 1).alias("ideal"),
            count_if(col("score") == 0).alias("hopeless"),
            mean_score.alias("mean_score"),
        )
        .drop("month_num")
    )


def score_penalty_agreement(spark: SparkSession, source: str) -> DataFrame:
    """Compare the comfort score with the legacy penalty by state: ideal-month counts and their correlation."""
    penalty = comfort.cold_penalty(col("dusk")) + comfort.heat_penalty(col("noon"))
    both_have_variance = expr("min(score) < max(score) AND min(penalty) < max(penalty)")
    # The built-in correlation raises an error for a constant column.
    correlation = try_divide(
        covar_pop("score", "penalty"), stddev_pop("score") * stddev_pop("penalty")
    )
    return (
        compute_monthly_scores(_load_readings(Sheets(spark, source)))
        .withColumn("penalty", penalty)
        .groupBy("state_id")
        .agg(
            count("*").alias("metro_months"),
            count_if(col("score") == 1).alias("score_ideal"),
            count_if(col("penalty") == 0).alias("penalty_ideal"),
            when(both_have_variance, correlation).alias("correlation"),
        )
    )


def _load_readings(sheets: Sheets) -> DataFrame:
    return readings(sheets["weather_noon"], sheets["weather_dusk"])


def _load_yearly_scores(sheets: Sheets) -> DataFrame:
    return compute_score_arrays(_load_readings(sheets))
