"""Enrich the full roster, including non-goal rows, and clean the state and region tables.

Unlike in the goal-city table, null join keys never match and only rows with ``is_goal`` equal to 1 are goals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull

from metrotrek.functions.cells import flag, marker_text, nullify_sentinel
from metrotrek.operators.joins import has_key, many_to_many_join, union_all
from metrotrek.sources.schemas import GOAL_CRITERIA, METRO_KEY

# Placeholder statehood year for areas that are not states.
STATEHOOD_SENTINEL = -1


def clean_states(states: DataFrame) -> DataFrame:
    """Replace the ``statehood`` sentinel value with null."""
    return states.withColumn(
        "statehood", nullify_sentinel("statehood", STATEHOOD_SENTINEL)
    )


def cast_region_flags(regions: DataFrame) -> DataFrame:
    """Cast ``is_contiguous`` to boolean, treating blanks as true."""
    return regions.withColumn("is_contiguous", flag("is_contiguous"))


def enrich_places(
    roster: DataFrame, visits: DataFrame, coordinates: DataFrame
) -> DataFrame:
    """Clean roster markers, join visits and coordinates, and add ``msa_visit`` (1 if ``photo_count`` is non-null)."""
    visit_columns = ["miles_walked", "photo_count", "photo_latest"]
    places = many_to_many_join(
        roster.withColumns({name: marker_text(name) for name in GOAL_CRITERIA}),
        [
            visits.select(*METRO_KEY, *visit_columns),
            coordinates.select(*METRO_KEY, "longitude", "latitude"),
        ],
        METRO_KEY,
        null_safe=False,
    )
    has_visit = isnotnull("photo_count").cast("int").alias("msa_visit")
    return places.select(
        *roster.columns, *visit_columns, has_visit, "longitude", "latitude"
    )


def count_missing_coordinates(
    roster: DataFrame, visits: DataFrame, coordinates: DataFrame
) -> DataFrame:
    """Count, per key, the goal rows of :func:`enrich_places` with a null longitude, as ``gap_rows``.

    Avoids running the joins by multiplying each sheet's row counts for the key.
    """
    indicators = union_all(
        [
            roster.filter("is_goal = 1").selectExpr(*METRO_KEY, "1 AS goal"),
            visits.filter(has_key(METRO_KEY)).selectExpr(*METRO_KEY, "1 AS visit"),
            coordinates.filter(has_key(METRO_KEY)).selectExpr(
                *METRO_KEY, "int(longitude IS NULL) AS blank"
            ),
        ]
    )
    missing_count = expr(
        "count(goal) * greatest(count(visit), 1) * coalesce(sum(blank), 1)"
    )
    return (
        indicators.groupBy(*METRO_KEY)
        .agg(missing_count.alias("gap_rows"))
        .filter("gap_rows > 0")
    )
