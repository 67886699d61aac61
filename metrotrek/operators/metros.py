"""Aggregate sheets with duplicate rows and keys to one row per metro.

Rows with a null key column are ignored. Deduplication uses aggregation, so duplicates are combined map-side
before the shuffle and the results join one-to-one without another shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, lit, struct, when, zeroifnull

from metrotrek.functions.cells import finite, flag, is_marked
from metrotrek.functions.geo import POINT_COLUMNS, is_valid_coordinate
from metrotrek.operators.joins import has_key, skew_safe_lookup
from metrotrek.sources.schemas import METRO_KEY

UNKNOWN = "unknown"


def aggregate_roster_metros(
    roster: DataFrame, criteria: Sequence[str] = ()
) -> DataFrame:
    """Return one row per metro with ``is_goal``, maximum ``population`` (0 if null) and minimum ``msa_name``.

    Each column in ``criteria`` becomes a flag that is true if any of the metro's rows has that marker.
    """
    return (
        roster.filter(has_key(METRO_KEY))
        .groupBy(*METRO_KEY)
        .agg(
            bool_or(flag("is_goal")).alias("is_goal"),
            zeroifnull(F.max("population")).alias("population"),
            F.min("msa_name").alias("msa_name"),
            *[bool_or(is_marked(name)).alias(name) for name in criteria],
        )
    )


def get_goal_metros(roster: DataFrame) -> DataFrame:
    """Return metros flagged as a goal in any roster row, with ``population`` and ``msa_name``."""
    return aggregate_roster_metros(roster).filter("is_goal").drop("is_goal")


def get_visited_metros(visits: DataFrame) -> DataFrame:
    """Return the distinct keys of visited metros. Any non-null ``is_legacy`` value counts as a visit."""
    return (
        visits.filter(has_key([*METRO_KEY, "is_legacy"])).select(*METRO_KEY).distinct()
    )


def with_visited(metros: DataFrame, visits: DataFrame) -> DataFrame:
    """Add a non-null ``is_visited`` flag."""
    visited = get_visited_metros(visits).withColumn("is_visited", lit(True))
    return metros.join(visited, METRO_KEY, "left").fillna({"is_visited": False})


def get_unvisited_goals(roster: DataFrame, visits: DataFrame) -> DataFrame:
    """Return goal metros that have not been visited."""
    return get_goal_metros(roster).join(get_visited_metros(visits), METRO_KEY, "anti")


def get_metro_points(
    coordinates: DataFrame, keys: Sequence[str] = METRO_KEY
) -> DataFrame:
    """Return the smallest valid (``longitude``, ``latitude``) pair for each metro."""
    return (
        coordinates.filter(has_key(keys) & is_valid_coordinate(*POINT_COLUMNS))
        .groupBy(*keys)
        .agg(F.min(struct(*POINT_COLUMNS)).alias("point"))
        .select(*keys, "point.*")
    )


def get_metro_sites(coordinates: DataFrame) -> DataFrame:
    """Return the same points as :func:`get_metro_points`, plus the maximum finite ``elevation`` of all rows per metro."""
    return (
        coordinates.filter(has_key(METRO_KEY))
        .groupBy(*METRO_KEY)
        .agg(
            F.min(
                when(is_valid_coordinate(*POINT_COLUMNS), struct(*POINT_COLUMNS))
            ).alias("point"),
            F.max(finite("elevation")).alias("elevation"),
        )
        .filter("point IS NOT NULL")
        .select(*METRO_KEY, "point.*", "elevation")
    )


def with_region(
    df: DataFrame, states: DataFrame, default: str | None = None
) -> DataFrame:
    """Add the ``region_id`` of each row's state, using ``default`` if the state is unmatched or has no region."""
    df = skew_safe_lookup(df, states.select("state_id", "region_id"), ["state_id"])
    return df if default is None else df.fillna({"region_id": default})
