"""Metro co-occurrence and trip similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct

from metrotrek.operators.overlap import count_co_visits, find_similar_trip_pairs
from metrotrek.operators.trips import trip_stops
from metrotrek.sources.sheets import Sheets


def co_visited_metros(
    spark: SparkSession, source: str, *, min_shared: int = 3
) -> DataFrame:
    """Find the pairs of metros that share at least ``min_shared`` trips, and compute their ``lift``."""
    stops = trip_stops(Sheets(spark, source)["trip_visit"])
    total_trips = stops.select(count_distinct("trip_id").cast("double")).scalar()
    lift = (
        col("shared_trips")
        * total_trips
        / (col("trips_a").cast("double") * col("trips_b"))
    )
    return count_co_visits(stops, min_shared).withColumn("lift", lift)


def similar_trips(
    spark: SparkSession,
    source: str,
    *,
    min_similarity: float = 0.8,
    min_metros: int = 3,
) -> DataFrame:
    """Find every pair of trips that visit nearly the same metros."""
    return find_similar_trip_pairs(
        trip_stops(Sheets(spark, source)["trip_visit"]), min_similarity, min_metros
    )
