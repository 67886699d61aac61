"""Time-based trip analysis: dates, concurrent trips, photo attribution and weather fit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    count_distinct,
    date_format,
    datediff,
    element_at,
    explode,
    expr,
    lag,
    lead,
    lit,
    min_by,
    month,
    sequence,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    transform,
    trunc,
    unix_date,
    when,
    xxhash64,
    year,
    zeroifnull,
)

from metrotrek.functions.cells import flag
from metrotrek.functions.dates import iso_date, month_name
from metrotrek.functions.years import first_month_with_value, build_monthly_array
from metrotrek.operators.joins import has_key, skew_safe_lookup
from metrotrek.operators.trips import dated_trips, trip_spans, trip_starts, trip_stops
from metrotrek.operators.weather import readings, compute_score_arrays
from metrotrek.sources.schemas import METRO_KEY
from metrotrek.sources.sheets import Sheets
from metrotrek.sources.storage import resolve_output_folder, write_table

# Mean scores within this tolerance count as a tie.
_FIT_TOLERANCE = 1e-9


def trip_summary(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build the ``trip`` table from the three trip sheets: each trip with its dates, duration and goals reached."""
    sheets = Sheets(spark, source)
    goal_ids = (
        sheets["msa_roster"]
        .filter(flag("is_goal"))
        .select("msa_id")
        .distinct()
        .withColumn("goal", lit(1))
    )
    segment_counts = (
        sheets["trip_route"]
        .groupBy("trip_id")
        .agg(count_distinct("segment_id").alias("segments"))
    )
    visit_counts = (
        skew_safe_lookup(trip_stops(sheets["trip_visit"]), goal_ids, ["msa_id"])
        .groupBy("trip_id")
        .agg(count("*").alias("metros"), count("goal").alias("goals"))
    )
    trips = (
        trip_spans(sheets["trip_roster"])
        .withColumn(
            "days",
            expr(
                "if(start_date <= end_date, datediff(end_date, start_date) + 1, NULL)"
            ),
        )
        .join(segment_counts, "trip_id", "left")
        .join(visit_counts, "trip_id", "left")
        .fillna(0, ["segments", "metros", "goals"])
    )
    return write_table(trips, f"{resolve_output_folder(spark, output)}/trip")


def metro_revisit_history(spark: SparkSession, source: str) -> DataFrame:
    """Return each metro's trip count, first and last trip start dates, and longest gap between trips."""
    sheets = Sheets(spark, source)
    # Pre-aggregate by start date so that even the busiest metro's window partition has at most one row per day.
    daily_trips = (
        skew_safe_lookup(
            trip_stops(sheets["trip_visit"]),
            trip_starts(sheets["trip_roster"]),
            ["trip_id"],
        )
        .groupBy("msa_id", "start_date")
        .agg(count("*").alias("trips"), F.min("trip_id").alias("trip_id"))
    )
    previous_start = lag("start_date").over(
        Window.partitionBy("msa_id").orderBy("start_date")
    )
    same_day_start = when(col("trips") > 1, col("start_date"))
    return (
        daily_trips.withColumn(
            "gap", datediff("start_date", coalesce(previous_start, same_day_start))
        )
        .groupBy("msa_id")
        .agg(
            F.sum("trips").alias("trips"),
            F.sum(expr("if(start_date IS NULL, 0, trips)")).alias("dated_trips"),
            F.min("start_date").alias("first_start"),
            F.max("start_date").alias("last_start"),
            min_by("trip_id", "start_date").alias("first_trip_id"),
            F.max("gap").alias("longest_gap_days"),
        )
    )


def trip_weather_fit(spark: SparkSession, source: str) -> DataFrame:
    """Score each trip's start month by the mean comfort of its metros, and find the highest-scoring month."""
    sheets = Sheets(spark, source)
    metro_scores = compute_score_arrays(
        readings(sheets["weather_noon"], sheets["weather_dusk"], ["msa_id"])
    )
    trip_scores = (
        skew_safe_lookup(
            trip_stops(sheets["trip_visit"]), metro_scores, ["msa_id"], "inner"
        )
        .groupBy("trip_id")
        .agg(build_monthly_array("avg(score[{index}])").alias("fit"))
        .withColumn("best_fit", array_max("fit"))
    )
    is_best = transform("fit", lambda score: col("best_fit") - score <= _FIT_TOLERANCE)
    return trip_scores.join(trip_starts(sheets["trip_roster"]), "trip_id").select(
        "trip_id",
        month_name(month("start_date")).alias("start_month"),
        element_at("fit", month("start_date")).alias("start_fit"),
        first_month_with_value(is_best, lit(True)).alias("best_month"),
        "best_fit",
    )


def active_trips_per_day(spark: SparkSession, source: str) -> DataFrame:
    """Count the active, starting and ending trips for every day with at least one active trip.

    Trips are not exploded into days. Each emits one increment and one decrement per calendar year it spans,
    and the running sum of these deltas is partitioned by year.
    """
    spans = (
        dated_trips(Sheets(spark, source)["trip_roster"])
        .groupBy("start_date", "end_date")
        .count()
    )
    deltas = (
        spans.withColumn(
            "year", explode(sequence(year("start_date"), year("end_date")))
        )
        .withColumn("first_day", expr("greatest(start_date, make_date(year, 1, 1))"))
        .withColumn("last_day", expr("least(end_date, make_date(year, 12, 31))"))
        .selectExpr(
            "*",
            "stack(2, first_day, count, 0L, last_day, 0L, count) AS (day, up, down)",
        )
        .groupBy("year", "day")
        .agg(
            F.sum("up").alias("up"),
            F.sum("down").alias("down"),
            F.sum(expr("if(day = start_date, up, 0)")).alias("starting"),
            F.sum(expr("if(day = end_date, down, 0)")).alias("ending"),
        )
    )
    year_window = Window.partitionBy("year").orderBy("day")
    gap_days = zeroifnull(datediff(lead("day").over(year_window), "day") - 1)
    return (
        deltas.withColumns(
            {
                "overnight": F.sum(col("up") - col("down")).over(year_window),
                "quiet_days": gap_days,
            }
        )
        .withColumn(
            "later", expr("explode(sequence(0, if(overnight > 0, quiet_days, 0)))")
        )
        .selectExpr(
            "date_add(day, later) AS day",
            "if(later = 0, overnight + down, overnight) AS active",
            "if(later = 0, starting, 0) AS starting",
            "if(later = 0, ending, 0) AS ending",
        )
    )


def photo_trip_attribution(spark: SparkSession, source: str) -> DataFrame:
    """Attribute each metro's latest photo to the latest-starting trip to that metro whose dates cover the photo.

    Trips with identical dates are pre-aggregated, then joined to photo dates on metro and calendar month.
    This avoids a Cartesian product of photos and trips for a frequently visited metro.
    """
    sheets = Sheets(spark, source)
    photos = sheets["msa_visit"].select(
        *METRO_KEY, iso_date("photo_latest").alias("photo_date")
    )
    photos = photos.filter(has_key(photos.columns)).distinct()
    months = sequence(
        trunc("start_date", "month"), col("end_date"), expr("INTERVAL 1 MONTH")
    )
    visit_intervals = (
        skew_safe_lookup(
            trip_stops(sheets["trip_visit"]),
            dated_trips(sheets["trip_roster"]),
            ["trip_id"],
            "inner",
        )
        .groupBy("msa_id", "start_date", "end_date")
        .agg(count("*").alias("trips"), F.min("trip_id").alias("trip_id"))
        .withColumn("month", explode(months))
    )
    photo_dates = (
        photos.drop("state_id")
        .distinct()
        .withColumn("month", trunc("photo_date", "month"))
    )
    attributed = (
        skew_safe_lookup(visit_intervals, photo_dates, ["msa_id", "month"], "inner")
        .filter("photo_date BETWEEN start_date AND end_date")
        .groupBy("msa_id", "photo_date")
        .agg(
            F.sum("trips").alias("candidates"),
            min_by("trip_id", struct(-unix_date("start_date"), "trip_id")).alias(
                "trip_id"
            ),
        )
    )
    return skew_safe_lookup(photos, attributed, ["msa_id", "photo_date"]).fillna(
        {"candidates": 0}
    )


def approx_metros_reached(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    sketch_bits: int = 14,
) -> DataFrame:
    """Estimate the number of distinct metros visited per month, per year and overall.

    Writes one theta sketch per month to ``monthly_reach`` and merges those for each period. A sketch
    keeps the 2 ** sketch_bits smallest hashes, so row order and duplicates do not affect it; at 14 bits the
    standard error is 0.8%.
    """
    sheets = Sheets(spark, source)
    visits = sheets["trip_visit"].filter("msa_id IS NOT NULL")
    # Hash the id first, because the sketch ignores empty strings.
    sketch = theta_sketch_agg(xxhash64("msa_id"), sketch_bits)
    monthly_sketches = (
        skew_safe_lookup(
            visits, trip_starts(sheets["trip_roster"]), ["trip_id"], "inner"
        )
        .groupBy(trunc("start_date", "month").alias("month"))
        .agg(count("*").alias("visit_rows"), sketch.alias("metros"))
    )
    periods = array(
        date_format("month", "yyyy-MM"), date_format("month", "yyyy"), lit("all")
    )
    return (
        write_table(
            monthly_sketches, f"{resolve_output_folder(spark, output)}/monthly_reach"
        )
        .withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("visit_rows").alias("visit_rows"),
            theta_sketch_estimate(theta_union_agg("metros", sketch_bits)).alias(
                "metros"
            ),
        )
    )
