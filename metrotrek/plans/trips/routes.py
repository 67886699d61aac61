"""Trip route analysis: leg distances, itineraries, visit reconciliation and origin-destination flows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    element_at,
    explode,
    expr,
    flatten,
    get,
    inline,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from metrotrek.functions.geo import great_circle_miles, is_valid_coordinate
from metrotrek.operators.joins import has_key, union_all
from metrotrek.operators.metros import UNKNOWN, get_metro_points
from metrotrek.operators.trips import trip_segments, with_both_ends
from metrotrek.sources.sheets import Sheets

# Segment ids that differ only in this many trailing characters are sorted in the same chunk.
_CHUNK_DIGITS = 3


def trip_route_legs(spark: SparkSession, source: str) -> DataFrame:
    """Compute the distance of each distinct route segment, via its waypoint if any, skipping missing coordinates."""
    sheets = Sheets(spark, source)
    legs = with_both_ends(
        sheets.with_nan("trip_route").distinct(),
        get_metro_points(sheets["msa_lonlat"], ["msa_id"]),
    )
    start = ["start_longitude", "start_latitude"]
    end = ["end_longitude", "end_latitude"]
    waypoint = ["alt_lon", "alt_lat"]
    has_waypoint = coalesce(is_valid_coordinate(*waypoint), lit(False))
    num_points = (
        has_key(start).cast("int") + has_waypoint.cast("int") + has_key(end).cast("int")
    )
    via_miles = zeroifnull(great_circle_miles(*start, *waypoint)) + zeroifnull(
        great_circle_miles(*waypoint, *end)
    )
    miles = when(~has_waypoint, great_circle_miles(*start, *end)).when(
        num_points > 1, via_miles
    )
    return legs.select(
        "trip_id",
        "segment_id",
        "msa_start",
        "msa_end",
        "alt_name",
        num_points.alias("points"),
        miles.alias("miles"),
    )


def trip_itineraries(spark: SparkSession, source: str) -> DataFrame:
    """Sort each trip's segments into an array of ``stops``, and count the discontinuities (``breaks``) between them.

    Long trips are split into chunks of consecutive segment ids, which are sorted and pre-aggregated in separate
    tasks. Only the chunks' stop arrays, which make up the result, are collected into one row.
    """
    routes = Sheets(spark, source)["trip_route"].filter(
        has_key(["trip_id", "segment_id"])
    )
    id_length = length("segment_id")
    chunk = struct(
        id_length.alias("digits"),
        left(col("segment_id"), id_length - _CHUNK_DIGITS).alias("lead"),
    )
    segment = struct(
        "segment_id", isnull("msa_start"), "msa_start", isnull("msa_end"), "msa_end"
    )
    endpoints = flatten(
        transform("parts", lambda part: array(part["msa_start"], part["msa_end"]))
    )
    chunks = (
        routes.groupBy("trip_id", chunk.alias("stretch"))
        .agg(sort_array(collect_set(segment)).alias("parts"))
        .withColumn("ends", array_compact(endpoints))
        .select(
            "trip_id",
            "stretch",
            element_at("parts", 1)["msa_start"].alias("msa_start"),
            element_at("parts", -1)["msa_end"].alias("msa_end"),
            _drop_consecutive_duplicates("ends").alias("stops"),
            size("parts").alias("segments"),
            _count_discontinuities("parts").alias("breaks"),
        )
    )
    return (
        chunks.groupBy("trip_id")
        .agg(
            sort_array(
                collect_list(struct("stretch", "msa_start", "msa_end", "stops"))
            ).alias("parts"),
            F.sum("segments").alias("segments"),
            F.sum("breaks").alias("breaks"),
        )
        .withColumn("ends", flatten("parts.stops"))
        .select(
            "trip_id",
            "segments",
            _drop_consecutive_duplicates("ends").alias("stops"),
            (col("breaks") + _count_discontinuities("parts")).alias("breaks"),
        )
        .withColumn(
            "is_round_trip",
            expr("size(stops) > 1 AND get(stops, 0) = try_element_at(stops, -1)"),
        )
    )


def trip_visit_reconcile(spark: SparkSession, source: str) -> DataFrame:
    """Compare the metros on each trip's route with those logged as visited on it, and list the differences."""
    sheets = Sheets(spark, source)
    tagged_rows = union_all(
        [
            sheets["trip_route"].selectExpr(
                "trip_id", "explode(array(msa_start, msa_end)) AS msa_id", "1 AS routed"
            ),
            sheets["trip_visit"].selectExpr("trip_id", "msa_id", "1 AS logged"),
            sheets["trip_roster"].selectExpr("trip_id", "1 AS listed"),
        ]
    )
    return (
        tagged_rows.filter("trip_id IS NOT NULL")
        .groupBy("trip_id", "msa_id")
        .agg(
            *[(count(name) > 0).alias(name) for name in ("routed", "logged", "listed")]
        )
        .groupBy("trip_id")
        .agg(
            bool_or("listed").alias("in_roster"),
            expr("count(msa_id) FILTER (WHERE routed AND logged)").alias("in_both"),
            expr("sort_array(collect_list(msa_id) FILTER (WHERE NOT logged))").alias(
                "route_only"
            ),
            expr("sort_array(collect_list(msa_id) FILTER (WHERE NOT routed))").alias(
                "log_only"
            ),
        )
    )


def state_flow_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Count the segments and trips between every pair of states, and each pair's share of the departures."""
    sheets = Sheets(spark, source)
    metro_states = (
        sheets["msa_roster"].groupBy("msa_id").agg(F.min("state_id").alias("state"))
    )
    segments = with_both_ends(
        trip_segments(sheets["trip_route"].filter("trip_id IS NOT NULL")), metro_states
    )
    return (
        segments.fillna(UNKNOWN, ["start_state", "end_state"])
        .groupBy(
            col("start_state").alias("from_state"), col("end_state").alias("to_state")
        )
        .agg(count("*").alias("segments"), count_distinct("trip_id").alias("trips"))
        .withColumn(
            "share",
            col("segments") / F.sum("segments").over(Window.partitionBy("from_state")),
        )
    )


def approx_busiest_departures(
    spark: SparkSession, source: str, *, share: float = 0.002
) -> DataFrame:
    """Find the hubs from which at least ``share`` of all route segments depart.

    A frequent-items sketch returns at most 2 / share candidates with no false negatives. Only those are counted
    individually, so the long tail of metros is never shuffled.
    """
    origins = Sheets(spark, source)["trip_route"].select("msa_start").dropna()
    candidates = origins.freqItems(["msa_start"], share / 2).select(
        explode("msa_start_freqItems").alias("msa_id")
    )
    counts = (
        origins.join(broadcast(candidates), expr("msa_start = msa_id"), "left")
        .groupBy("msa_id")
        .count()
    )
    hubs = collect_list(struct("msa_id", col("count").alias("departures")))
    return (
        counts.agg(hubs.alias("hubs"), F.sum("count").alias("total_departures"))
        .select(inline("hubs"), "total_departures")
        .filter(
            isnotnull("msa_id") & (col("departures") / col("total_departures") >= share)
        )
    )


def _drop_consecutive_duplicates(stops_col: str) -> Column:
    """Return the array with consecutive duplicates collapsed into one element."""
    return F.filter(
        stops_col, lambda stop, index: ~stop.eqNullSafe(get(stops_col, index - 1))
    )


def _count_discontinuities(parts_col: str) -> Column:
    """Count the segments or chunks in a sorted array that do not start where the previous one ended."""

    def is_discontinuity(part: Column, index: Column) -> Column:
        return (index > 0) & ~part["msa_start"].eqNullSafe(
            get(parts_col, index - 1)["msa_end"]
        )

    return size(F.filter(parts_col, is_discontinuity))
