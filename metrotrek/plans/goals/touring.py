"""Route and trip planning for unvisited goal metros."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    expr,
    get,
    isnotnull,
    lit,
    struct,
)

from metrotrek.functions.dates import month_name
from metrotrek.functions.geo import POINT_COLUMNS
from metrotrek.functions.years import build_monthly_array
from metrotrek.operators.joins import skew_safe_lookup, union_all
from metrotrek.operators.metros import get_metro_points, get_unvisited_goals
from metrotrek.operators.nearest import with_nearest
from metrotrek.operators.ordering import with_row_number
from metrotrek.operators.tours import build_closed_tours, plan_trips_from_home
from metrotrek.operators.weather import readings, compute_score_arrays
from metrotrek.sources.schemas import HOME_METRO, METRO_KEY, METRO_DETAIL_SHEETS
from metrotrek.sources.sheets import Sheets
from metrotrek.sources.storage import (
    run_concurrently,
    materialize,
    resolve_output_folder,
    write_table,
)

log = logging.getLogger(__name__)


def nearest_open_goals(
    spark: SparkSession, source: str, *, count: int = 3
) -> DataFrame:
    """For each unvisited goal with coordinates, find the nearest other unvisited goals to combine in one trip."""
    goals = materialize(_load_open_goal_points(Sheets(spark, source)))
    # Each goal also matches itself. Drop the self-match and decrement the position of the neighbours ranked after it.
    goal_key = struct(*METRO_KEY)
    is_after_self_match = (col("miles") > 0) | (col("near") > goal_key)
    return (
        with_nearest(goals, goals, METRO_KEY, count + 1)
        .withColumn("position", col("position") - is_after_self_match.cast("int"))
        .filter((col("near") != goal_key) & (col("position") <= count))
        .selectExpr(
            *METRO_KEY,
            "position",
            *[f"near.{key} AS near_{key}" for key in METRO_KEY],
            "miles",
        )
    )


def goal_tour_order(spark: SparkSession, source: str) -> DataFrame:
    """Order each state's unvisited goals into one short round trip, starting at its lowest metro id."""
    return build_closed_tours(
        _load_open_goal_points(Sheets(spark, source)), "state_id", "msa_id"
    )


def seasonal_trip_plan(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    home: str = HOME_METRO,
    max_stops: int = 10,
) -> DataFrame:
    """Plan trips from home that cover every unvisited goal once, each with a short route and its best month.

    Writes ``trip_plan`` with one row per goal: its ``trip_id`` and ``stop``, the ``leg_miles`` to reach it, the
    round-trip ``trip_miles``, and the ``month`` with the highest mean comfort score (``trip_score``).
    Goals without coordinates are grouped into trips by state and have null miles, as do all goals if ``home`` has
    no coordinates. An unknown ``home`` raises ``ValueError``. When computing the mean, a missing ``score`` is
    imputed with the state average. A trip with no weather data has a null month.
    """
    sheets = Sheets(spark, source).check(["msa_roster", *METRO_DETAIL_SHEETS])
    goals, scores = run_concurrently(
        spark,
        lambda: materialize(_load_open_goal_points(sheets, "left")),
        lambda: materialize(
            compute_score_arrays(
                readings(sheets["weather_noon"], sheets["weather_dusk"])
            )
        ),
    )
    home_point = None if goals.isEmpty() else _get_home_point(sheets, home)
    is_routable = isnotnull("longitude") & lit(home_point is not None)

    def plan_routed_trips() -> DataFrame:
        trips = plan_trips_from_home(
            goals.filter(is_routable), METRO_KEY, home_point, max_stops
        )
        return trips.withColumn("trip_id", expr("concat('route-', trip)"))

    def plan_unrouted_trips() -> DataFrame:
        return with_row_number(
            goals.filter(~is_routable), ["state_id"], ["msa_id"]
        ).selectExpr(
            *METRO_KEY,
            f"concat('state-', state_id, '-', (position - 1) div {max_stops} + 1) AS trip_id",
            f"int((position - 1) % {max_stops} + 1) AS stop",
        )

    plan = _with_best_month(
        union_all(run_concurrently(spark, plan_routed_trips, plan_unrouted_trips)),
        scores,
    )
    columns = [
        "trip_id",
        "stop",
        *METRO_KEY,
        "month",
        "score",
        "leg_miles",
        "trip_miles",
        "trip_score",
    ]
    return write_table(
        plan.select(columns), f"{resolve_output_folder(spark, output)}/trip_plan"
    )


def _load_open_goal_points(sheets: Sheets, how: str = "inner") -> DataFrame:
    goals = get_unvisited_goals(sheets["msa_roster"], sheets["msa_visit"])
    return goals.join(get_metro_points(sheets["msa_lonlat"]), METRO_KEY, how).select(
        *METRO_KEY, *POINT_COLUMNS
    )


def _get_home_point(sheets: Sheets, home: str) -> tuple[float, float] | None:
    roster_rows, coordinates = (
        sheets[name].filter(col("msa_id") == home)
        for name in ("msa_roster", "msa_lonlat")
    )
    point = get_metro_points(coordinates, ["msa_id"]).select(*POINT_COLUMNS).first()
    if point is not None:
        return point[0], point[1]
    if roster_rows.isEmpty() and coordinates.isEmpty():
        raise ValueError(
            f"Home metro {home} is neither in the roster nor among the coordinates"
        )
    log.warning(
        "Home metro %s has no coordinates, so trips are planned by state and without routes",
        home,
    )
    return None


def _with_best_month(stops: DataFrame, scores: DataFrame) -> DataFrame:
    """Add each trip's best month. Months with no score for any stop are skipped; otherwise nulls count as 0."""
    state_scores = scores.groupBy("state_id").agg(
        build_monthly_array("avg(score[{index}])").alias("usual")
    )
    stops = skew_safe_lookup(
        stops.join(scores, METRO_KEY, "left"), state_scores, ["state_id"]
    )
    total_sql = (
        "sum(coalesce(score[{index}], usual[{index}])) OVER (PARTITION BY trip_id)"
    )
    monthly_means = build_monthly_array(
        f"rint({total_sql} / count(*) OVER (PARTITION BY trip_id) * 1e6) / 1e6"
    )
    best_month = array_position("means", array_max("means")).cast("int")
    return stops.withColumn("means", monthly_means).withColumns(
        {
            "month": month_name(best_month),
            "score": get("score", best_month - 1),
            "trip_score": array_max("means"),
        }
    )
