"""Progress reports on visits to the goal metros."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    trunc,
)

from metrotrek.operators.joins import skew_safe_lookup
from metrotrek.operators.metros import (
    UNKNOWN,
    get_goal_metros,
    get_metro_points,
    aggregate_roster_metros,
    with_visited,
)
from metrotrek.operators.ordering import with_running_totals
from metrotrek.operators.trips import trip_starts
from metrotrek.sources.schemas import GOAL_CRITERIA, METRO_KEY
from metrotrek.sources.sheets import Sheets


def region_progress_totals(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate goals and visits by state, by region, by contiguous or outlying area, and overall."""
    sheets = Sheets(spark, source)
    aggregations = {
        "goals": count("*"),
        "visited": count_if("is_visited"),
        "population": F.sum("population"),
        "visited_population": F.sum(F.expr("if(is_visited, population, 0)")),
    }
    state_totals = (
        _load_goals(sheets)
        .groupBy("state_id")
        .agg(*[expr.alias(name) for name, expr in aggregations.items()])
    )
    areas = (
        sheets["area_state"]
        .join(sheets["area_region"], "region_id")
        .selectExpr(
            "state_id",
            "region_id AS region",
            "if(is_contiguous = 0, 'outlying', 'contiguous') AS landmass",
        )
    )
    return (
        state_totals.join(areas, "state_id", "left")
        .fillna(UNKNOWN, ["region", "landmass"])
        .withColumns({"state": col("state_id"), "all": lit("all")})
        .unpivot(
            list(aggregations),
            ["state", "region", "landmass", "all"],
            "level",
            "area_id",
        )
        .groupBy("level", "area_id")
        .agg(*[F.sum(name).alias(name) for name in aggregations])
        .withColumn("visited_share", col("visited") / col("goals"))
    )


def goal_criteria_progress(spark: SparkSession, source: str) -> DataFrame:
    """Count metros, goals and visited goals for each combination of the four inclusion criteria."""
    sheets = Sheets(spark, source)
    return (
        with_visited(
            aggregate_roster_metros(sheets["msa_roster"], GOAL_CRITERIA),
            sheets["msa_visit"],
        )
        .groupBy(*GOAL_CRITERIA)
        .agg(
            count("*").alias("metros"),
            count_if("is_goal").alias("goals"),
            count_if(F.expr("is_goal AND is_visited")).alias("visited_goals"),
        )
    )


def population_coverage_targets(
    spark: SparkSession, source: str, *, percent: int = 90
) -> DataFrame:
    """List the fewest unvisited goals, largest first, needed to cover ``percent`` of each state's goal population."""
    goals = (
        _load_goals(Sheets(spark, source))
        .filter("population > 0")
        .select(*METRO_KEY, "population", "is_visited")
    )
    ranked = with_running_totals(
        goals,
        ["state_id"],
        [desc("is_visited"), desc("population"), "msa_id"],
        position=(~col("is_visited")).cast("long"),
        covered=col("population").cast("decimal(20, 0)"),
    )
    is_needed = (col("covered") - col("population")) * 100 < col(
        "covered_total"
    ) * percent
    return ranked.filter(~col("is_visited") & is_needed).selectExpr(
        *METRO_KEY,
        "position",
        "population",
        "double(covered) / double(covered_total) AS covered_share",
    )


def map_grid_cells(
    spark: SparkSession, source: str, *, cell_sizes: Sequence[float] = (4.0, 1.0, 0.25)
) -> DataFrame:
    """Aggregate goals into grid cells at several zoom levels, for maps too dense to render as individual points."""
    sheets = Sheets(spark, source)
    return (
        _load_goals(sheets)
        .join(get_metro_points(sheets["msa_lonlat"]), METRO_KEY)
        .withColumn("cell_size", explode(lit([float(size) for size in cell_sizes])))
        .groupBy(
            "cell_size",
            F.expr("int(floor(longitude / cell_size))").alias("cell_x"),
            F.expr("int(floor(latitude / cell_size))").alias("cell_y"),
        )
        .agg(
            count("*").alias("goals"),
            count_if("is_visited").alias("visited"),
            F.sum("population").alias("population"),
        )
    )


def goal_progress_timeline(spark: SparkSession, source: str) -> DataFrame:
    """Compute new and cumulative goals visited by state and month, based on trips with a start date."""
    sheets = Sheets(spark, source)
    first_visits = (
        skew_safe_lookup(
            sheets["trip_visit"],
            trip_starts(sheets["trip_roster"]),
            ["trip_id"],
            "inner",
        )
        .groupBy("msa_id")
        .agg(trunc(F.min("start_date"), "month").alias("month_start"))
    )
    # After this aggregation, each state has one row per month, plus a null-month row for goals with no dated visit.
    monthly_counts = (
        skew_safe_lookup(
            get_goal_metros(sheets["msa_roster"]), first_visits, ["msa_id"]
        )
        .groupBy("state_id", "month_start")
        .agg(count("*").alias("new_goals"))
    )
    state_window = Window.partitionBy("state_id")
    return (
        monthly_counts.withColumn(
            "reached_goals",
            F.sum("new_goals").over(
                state_window.orderBy(asc_nulls_last("month_start"))
            ),
        )
        .withColumn(
            "reached_share",
            col("reached_goals") / F.sum("new_goals").over(state_window),
        )
        .filter("month_start IS NOT NULL")
    )


def _load_goals(sheets: Sheets) -> DataFrame:
    return with_visited(get_goal_metros(sheets["msa_roster"]), sheets["msa_visit"])
