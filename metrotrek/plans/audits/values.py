"""Data quality audits of cell values: visits, temperatures, dates and markers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    last_day,
    least,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from metrotrek.functions.cells import flag
from metrotrek.functions.dates import (
    iso_date,
    parse_iso_month,
    parse_us_date,
    typed_date,
)
from metrotrek.functions.years import (
    count_non_null_months,
    build_monthly_array,
    sum_months,
)
from metrotrek.operators.joins import has_key, skew_safe_lookup
from metrotrek.operators.metros import get_goal_metros, aggregate_roster_metros
from metrotrek.operators.ordering import top_per_group
from metrotrek.operators.reshape import unpivot_months
from metrotrek.operators.weather import (
    unpivot_readings,
    readings,
    median_monthly_readings,
)
from metrotrek.sources.schemas import METRO_KEY
from metrotrek.sources.sheets import Sheets
from metrotrek.sources.storage import materialize


def visited_definitions_reconcile(spark: SparkSession, source: str) -> DataFrame:
    """Compare the definitions of visited and pictured by state, counting each goal once.

    The city table uses the legacy flag, the place table uses the photo count, and the stage counters sum legacy
    visits and visits with a photo date. ``disputed`` goals meet some of the three conditions but not all.
    """
    sheets = Sheets(spark, source)
    conditions = {
        "by_flag": isnotnull("is_legacy"),
        "by_photo_count": isnotnull("photo_count"),
        "by_photo_date": isnotnull("photo_latest"),
        "legacy": flag("is_legacy", blank=False),
    }
    visit_flags = (
        sheets["msa_visit"]
        .groupBy(*METRO_KEY)
        .agg(
            *[bool_or(condition).alias(name) for name, condition in conditions.items()]
        )
    )
    return (
        get_goal_metros(sheets["msa_roster"])
        .join(visit_flags, METRO_KEY, "left")
        .groupBy("state_id")
        .agg(
            count("*").alias("goals"),
            *[count_if(name).alias(name) for name in conditions],
            (count_if("legacy") + count_if("by_photo_date")).alias("by_counter"),
            (count_if("by_flag") - count_if("legacy")).alias("pictured_by_difference"),
            count_if(
                expr("by_flag != by_photo_count OR by_flag != by_photo_date")
            ).alias("disputed"),
        )
    )


def weather_alignment_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count missing, equal and inverted readings by state and month to explain missing or inflated comfort scores."""
    sheets = Sheets(spark, source)
    conditions = {
        "both_missing": "noon IS NULL AND dusk IS NULL",
        "noon_missing": "noon IS NULL AND dusk IS NOT NULL",
        "dusk_missing": "noon IS NOT NULL AND dusk IS NULL",
        "flat": "noon = dusk",
        "inverted": "noon < dusk",
        "normal": "noon > dusk",
    }
    return (
        unpivot_months(
            readings(sheets["weather_noon"], sheets["weather_dusk"]), "noon", "dusk"
        )
        .groupBy("state_id", "month")
        .agg(
            count("*").alias("metros"),
            *[
                count_if(expr(condition)).alias(name)
                for name, condition in conditions.items()
            ],
        )
    )


def temperature_unit_audit(
    spark: SparkSession, source: str, *, min_gap: float = 20.0
) -> DataFrame:
    """Find metros whose noon or dusk temperatures appear to have been entered in Celsius.

    The gap is the mean absolute deviation in degrees from the state medians, which are robust to outliers. A metro
    is reported if its original gap exceeds ``min_gap`` and converting to Fahrenheit more than halves the gap.
    """
    sheets = Sheets(spark, source)
    monthly_readings = materialize(
        unpivot_readings(readings(sheets["weather_noon"], sheets["weather_dusk"]))
    )
    state_medians = median_monthly_readings(monthly_readings, ["state_id", "sheet"])

    def mean_abs_deviation(temperature_sql: str) -> Column:
        return try_divide(
            sum_months(
                build_monthly_array(f"abs({temperature_sql} - usual[{{index}}])")
            ),
            count_non_null_months("reading"),
        )

    deviations = skew_safe_lookup(
        monthly_readings, state_medians, ["state_id", "sheet"]
    ).select(
        *METRO_KEY,
        "sheet",
        count_non_null_months("reading").alias("readings"),
        mean_abs_deviation("reading[{index}]").alias("gap_as_typed"),
        mean_abs_deviation("reading[{index}] * 1.8d + 32").alias("gap_converted"),
    )
    return deviations.filter(col("gap_as_typed") > min_gap).filter(
        "2 * gap_converted < gap_as_typed"
    )


def photo_date_audit(spark: SparkSession, source: str) -> DataFrame:
    """Check whether each state's lexicographically greatest photo date is also its chronologically latest."""
    return (
        Sheets(spark, source)["msa_visit"]
        .filter(has_key(["state_id", "photo_latest"]))
        .withColumn("photo_date", typed_date("photo_latest"))
        .groupBy("state_id")
        .agg(
            count("*").alias("photo_rows"),
            count_if(isnull("photo_date")).alias("unreadable_rows"),
            F.max("photo_latest").alias("latest_text"),
            F.max("photo_date").alias("latest_date"),
        )
        .withColumn(
            "text_is_latest",
            coalesce(typed_date("latest_text") == col("latest_date"), lit(False)),
        )
    )


def trip_date_audit(spark: SparkSession, source: str) -> DataFrame:
    """List trips that the calendar jobs exclude for invalid dates, with the ``problem`` and a suggested repair.

    The first matching problem is reported: a date is missing, unparseable or not in yyyy-MM-dd format, or the
    dates are swapped. For the last two, ``start_date`` and ``end_date`` hold the suggestions. Two full dates are
    sorted chronologically. A month-only value resolves to its first day as a start date and its last day as an end
    date. It never changes the other date, and its own suggestion is null if the two conflict.
    """
    start_column = "trip_start"
    end_column = "trip_end"
    trips = (
        Sheets(spark, source)["trip_roster"]
        .filter("trip_id IS NOT NULL")
        .groupBy("trip_id")
        .agg(
            least(count(start_column), count(end_column)).alias("entries"),
            (F.min(iso_date(start_column)) <= F.max(iso_date(end_column))).alias(
                "is_in_order"
            ),
            coalesce(
                F.min(iso_date(start_column)), F.min(parse_us_date(start_column))
            ).alias("first_day"),
            coalesce(
                F.max(iso_date(end_column)), F.max(parse_us_date(end_column))
            ).alias("last_day"),
            F.min(parse_iso_month(start_column)).alias("first_month"),
            last_day(F.max(parse_iso_month(end_column))).alias("last_month"),
        )
    )
    start_date = coalesce("first_day", "first_month")
    end_date = coalesce("last_day", "last_month")
    problem = (
        when(col("entries") == 0, "missing")
        .when(start_date.isNull() | end_date.isNull(), "unreadable")
        .when(isnull("is_in_order"), "other_format")
        .otherwise("swapped")
    )

    def suggest_date(
        parsed_date: Column, date_column: str, other_date_column: str
    ) -> Column:
        reordered_date = when(
            isnotnull(date_column), coalesce(other_date_column, date_column)
        )
        return when(start_date <= end_date, parsed_date).when(
            start_date > end_date, reordered_date
        )

    return trips.filter("is_in_order IS NOT TRUE").select(
        "trip_id",
        problem.alias("problem"),
        suggest_date(start_date, "first_day", "last_day").alias("start_date"),
        suggest_date(end_date, "last_day", "first_day").alias("end_date"),
    )


def state_marker_audit(spark: SparkSession, source: str) -> DataFrame:
    """Validate the manually maintained capital and largest-city markers against the state list and populations."""
    sheets = Sheets(spark, source)
    population_desc = bitwise_not("population")
    marker_stats = (
        aggregate_roster_metros(
            sheets["msa_roster"], ["state_capital", "state_largest"]
        )
        .groupBy("state_id")
        .agg(
            count_if("state_capital").alias("capitals_marked"),
            F.max(when(col("state_capital"), col("msa_id"))).alias("marked_capital"),
            count_if("state_largest").alias("largest_marked"),
            F.min(struct(population_desc, "msa_id", "state_largest")).alias("largest"),
        )
    )
    return (
        sheets["area_state"]
        .join(marker_stats, "state_id", "left")
        .selectExpr(
            "state_id",
            "zeroifnull(capitals_marked) AS capitals_marked",
            "(capitals_marked = 1 AND marked_capital = capital_msa) IS TRUE AS capital_ok",
            "zeroifnull(largest_marked) AS largest_marked",
            "largest.msa_id AS largest_msa",
            "(largest_marked = 1 AND largest.state_largest) IS TRUE AS largest_ok",
        )
    )


def spot_check_sample(
    spark: SparkSession, source: str, *, size: int = 5, seed: int = 1
) -> DataFrame:
    """Sample ``size`` metros per state for manual review. ``weight`` is the number of metros each one represents.

    Metros are ordered by a seeded hash of their key, so the sample does not depend on row order or duplicates.
    """
    metros = (
        Sheets(spark, source)["msa_roster"]
        .filter(has_key(METRO_KEY))
        .select(*METRO_KEY)
        .distinct()
    )
    sampled_metros = top_per_group(
        metros, ["state_id"], [xxhash64(lit(seed), *METRO_KEY), "msa_id"], size
    ).drop("position")
    metro_counts = metros.groupBy("state_id").agg(count("*").alias("state_metros"))
    weight = col("state_metros") / least("state_metros", lit(size))
    return sampled_metros.join(metro_counts, "state_id").withColumn("weight", weight)
