"""Build the goal-city table and its state-level rollup.

Sheet rows are not deduplicated: a duplicate key in the coordinates or visits fans out its city's rows.
These joins are null-safe, so null keys match each other.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    try_divide,
    zeroifnull,
)

from metrotrek.functions.cells import flag, quoted
from metrotrek.operators.joins import skew_safe_lookup, many_to_many_join, union_all
from metrotrek.operators.metros import with_region
from metrotrek.sources.schemas import SHEET_SCHEMAS, MARKER_COLUMNS, METRO_KEY

STATE_MEASURES = [
    "msa_large",
    "msa_population",
    "msa_total",
    "msa_max_elevation",
    "msa_latest",
    "msa_visited",
    "msa_legacy",
    "msa_pictured",
    "msa_pop_pct",
]
_CITY_SHEETS = ["msa_roster", "msa_lonlat", "msa_visit"]


def cast_roster_flags(roster: DataFrame) -> DataFrame:
    """Cast roster flags to booleans: a null ``is_goal`` defaults to true, and a marker is true if it is not null."""
    return roster.withColumns(
        {
            "is_goal": flag("is_goal"),
            **{name: isnotnull(name) for name in MARKER_COLUMNS},
        }
    )


def filter_goal_rows(roster: DataFrame) -> DataFrame:
    """Return the roster's goal rows with boolean flags, keeping duplicates."""
    return cast_roster_flags(roster.filter("is_goal IS NULL OR is_goal != 0")).drop(
        "is_goal"
    )


def build_city_table(
    goals: DataFrame, coordinates: DataFrame, visits: DataFrame, states: DataFrame
) -> DataFrame:
    """Enrich goal rows with coordinates, visit details, an ``is_visited`` flag and a region."""
    goals, coordinates, visits = _disambiguate_columns(
        [goals, coordinates, visits], _CITY_SHEETS, ["is_visited", "region_id"]
    )
    cities = many_to_many_join(
        goals, [coordinates, visits], METRO_KEY, null_safe=True
    ).withColumns(
        {
            "is_visited": isnotnull("is_legacy"),
            "is_legacy": flag("is_legacy", blank=False),
        }
    )
    return with_region(
        cities.select(*METRO_KEY, *map(quoted, cities.drop(*METRO_KEY).columns)), states
    )


def build_state_table(cities: DataFrame, states: DataFrame) -> DataFrame:
    """Left-join city aggregates onto every state. All measures are null for a state with no cities."""
    (states,) = _disambiguate_columns([states], ["area_state"], STATE_MEASURES)
    totals = cities.groupBy("state_id").agg(
        count_if("mega_city").alias("msa_large"),
        zeroifnull(F.sum("population")).alias("msa_population"),
        count("*").alias("msa_total"),
        F.max("elevation").alias("msa_max_elevation"),
        F.max("photo_latest").alias("msa_latest"),
        count_if("is_visited").alias("msa_visited"),
        count_if("is_legacy").alias("msa_legacy"),
        count_if(col("is_visited") & ~col("is_legacy")).alias("msa_pictured"),
    )
    return states.join(totals, "state_id", "left").withColumns(
        {
            "is_state": flag("is_state"),
            "msa_pop_pct": try_divide("msa_population", "metro_population"),
        }
    )


def stage_counters(
    roster: DataFrame,
    goals: DataFrame,
    coordinates: DataFrame,
    visits: DataFrame,
    states: DataFrame,
) -> DataFrame:
    """Return one row with the roster size and the row count after each stage of :func:`build_city_table`.

    ``visited`` is the sum of legacy and pictured rows, so a legacy city with a photo counts twice. Join cardinalities
    are computed by multiplying each sheet's per-key row counts rather than by running the joins. ``final`` therefore
    reflects duplicate states: a state listed twice doubles its city count.
    """
    partial_counts = union_all(
        [
            roster.selectExpr("count(*) AS listed"),
            goals.selectExpr(*METRO_KEY, "1 AS goals"),
            coordinates.selectExpr(
                *METRO_KEY, "1 AS sites", "int(longitude IS NOT NULL) AS located"
            ),
            visits.selectExpr(
                *METRO_KEY,
                "1 AS visits",
                "int(photo_latest IS NOT NULL) AS photos",
                "int(is_legacy != 0) AS legacy",
            ),
        ]
    )
    counts_by_key = partial_counts.groupBy(*METRO_KEY).agg(
        *[
            zeroifnull(F.sum(name)).alias(name)
            for name in partial_counts.columns
            if name not in METRO_KEY
        ]
    )
    counter_exprs = {
        "msa": "listed",
        "goal": "goals",
        "coord": "goals * located",
        "visited": "goals * greatest(sites, 1) * (photos + legacy)",
        "pictured": "goals * greatest(sites, 1) * photos",
        "final": "goals * greatest(sites, 1) * greatest(visits, 1) * greatest(listings, 1)",
    }
    counts_by_key = skew_safe_lookup(
        counts_by_key,
        states.groupBy("state_id").agg(count("*").alias("listings")),
        ["state_id"],
    )
    return counts_by_key.selectExpr(
        *[f"zeroifnull(sum({expr})) AS {name}" for name, expr in counter_exprs.items()]
    )


def _disambiguate_columns(
    tables: Sequence[DataFrame], sheets: Sequence[str], derived_columns: Collection[str]
) -> list[DataFrame]:
    """Rename user-added sheet columns to resolve case-insensitive name collisions.

    When two such columns collide, the first gets the suffix ``_x`` and the second ``_y``. Columns declared in the
    schema and ``derived_columns``, which come last, keep their names, so downstream consumers are unaffected.
    """
    column_names = [table.columns for table in tables]
    positions_by_name: dict[str, tuple[int, int] | None] = {}

    def register_column(
        name: str, position: tuple[int, int] | None, suffix: str = ""
    ) -> None:
        if position is not None:
            table_index, column_index = position
            name = column_names[table_index][column_index] = (
                column_names[table_index][column_index] + suffix
            )
        if name.lower() not in positions_by_name:
            positions_by_name[name.lower()] = position
        elif position or positions_by_name[name.lower()]:
            register_column(name, positions_by_name.pop(name.lower()), "_x")
            register_column(name, position, "_y")

    for table_index, (table, sheet) in enumerate(zip(tables, sheets)):
        for column_index, name in enumerate(table.columns):
            register_column(
                name,
                None if name in SHEET_SCHEMAS[sheet] else (table_index, column_index),
            )
    for name in derived_columns:
        register_column(name, None)
    return [
        table if new_names == table.columns else table.toDF(*new_names)
        for table, new_names in zip(tables, column_names)
    ]
