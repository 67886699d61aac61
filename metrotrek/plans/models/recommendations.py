"""Recommendations of additional stops for a trip, based on similar trips.

Trips are clustered by label propagation between trips and their metros; ``kind`` is the cluster label. The model
counts how many trips in each cluster visit each metro. No step generates pairs of stops within a trip or of trips
within a metro, so the cost is linear in the number of stops regardless of trip length or metro popularity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_union,
    col,
    collect_list,
    count_if,
    desc,
    expr,
    lit,
    max_by,
    shiftrightunsigned,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from metrotrek.operators.joins import has_key, narrow_lookup
from metrotrek.operators.keyed import Join, KeyedWork
from metrotrek.operators.ordering import with_row_number, top_per_group
from metrotrek.operators.trips import trip_stops
from metrotrek.plans.models.reporting import report_quality
from metrotrek.sources.sheets import Sheets
from metrotrek.sources.storage import (
    materialize,
    write_with_metrics,
    resolve_output_folder,
    write_table,
)

_MIN_METROS_FOR_HOLDOUT = 4
# Two sentinel clusters that contain every trip and differ only in tie-breaking. Real labels are non-negative.
_ALL_TRIPS, _BASELINE = -1, -2
_EXPLODE_KINDS_SQL = f"explode(array(kind, {_ALL_TRIPS}, {_BASELINE}))"
# A metro on more trips than this is less informative about each trip's cluster and is down-weighted proportionally.
_MIN_SUPPORT_TRIPS = 20
# Maximum number of stops collected into one row.
_STOPS_PER_ROW = 500
# For longer trips, the ranked metro lists are joined in pages of this size.
_PAGE_SIZE = 16


def trip_stop_recommendations(
    spark: SparkSession, source: str, output: str | None = None, *, count: int = 5
) -> DataFrame:
    """Recommend ``count`` additional stops for every trip with at least four metros, holding out one of its stops.

    Writes ``model/trip_kinds``, ``model/kind_metros`` and ``quality``: the hit rate on the held-out metro,
    compared with a baseline that recommends the most visited metros.
    """
    output = resolve_output_folder(spark, output)
    visits = Sheets(spark, source)["trip_visit"].filter(has_key(["trip_id", "msa_id"]))
    stops = materialize(
        KeyedWork(visits, "trip_id").run(visits, _build_leave_one_out_stops)
    )
    held_out_stops = stops.filter("is_held_out").selectExpr(
        "trip_id", "msa_id AS held_out_msa_id"
    )
    holdout, metrics = write_with_metrics(held_out_stops, trips=F.count("*"))
    training = stops.filter("NOT is_held_out").drop("is_held_out")

    trip_clusters, cluster_metros = train(training, f"{output}/model")
    recommendations = materialize(
        recommend(
            trip_clusters.join(holdout, "trip_id"), cluster_metros, training, count
        )
    )

    def hit_rate(column: str) -> Column:
        return try_divide(
            count_if(array_contains(column, col("held_out_msa_id"))),
            lit(metrics["trips"]),
        )

    hit_rates = hit_rate("suggested").alias("model"), hit_rate("popular").alias(
        "baseline"
    )
    report_quality(
        recommendations.select(lit("hit rate").alias("metric"), *hit_rates), output
    )
    exploded = recommendations.selectExpr(
        "*", "posexplode(suggested) AS (index, msa_id)"
    )
    return exploded.selectExpr(
        "trip_id", "index + 1 AS position", "msa_id", "held_out_msa_id"
    )


def train(stops: DataFrame, model_path: str) -> tuple[DataFrame, DataFrame]:
    """Write and return each trip's cluster (``kind``) and ``size``, and each cluster's metros ranked by popularity."""
    # Spark infers part of this filter for each join. Applying all of it up front lets the joins reuse shuffles.
    stops = stops.filter(has_key(["trip_id", "msa_id"]))
    seeds = stops.groupBy("msa_id").agg(
        shiftrightunsigned(xxhash64("msa_id"), 1).alias("kind"),
        expr(f"1000000 div greatest(count(*), {_MIN_SUPPORT_TRIPS}) + 1").alias(
            "weight"
        ),
    )
    by_trip = KeyedWork(stops, "trip_id")
    by_metro = KeyedWork(stops, "msa_id")
    initial_clusters = by_trip.run(
        narrow_lookup(stops, seeds, ["msa_id"], "inner"), _assign_trip_kinds
    ).drop("size")
    metro_clusters = by_metro.run(
        narrow_lookup(stops, initial_clusters, ["trip_id"], "inner"),
        _assign_metro_kinds,
    )
    trip_clusters = by_trip.run(
        narrow_lookup(stops, metro_clusters, ["msa_id"], "inner"), _assign_trip_kinds
    )
    trip_clusters = write_table(trip_clusters, f"{model_path}/trip_kinds")
    popularity = (
        narrow_lookup(stops, trip_clusters, ["trip_id"], "inner")
        .selectExpr("msa_id", f"explode(array(kind, {_ALL_TRIPS})) AS kind")
        .groupBy("kind", "msa_id")
        .agg(F.count("*").alias("trips"))
        .withColumn(
            "kind",
            expr(
                f"explode(if(kind = {_ALL_TRIPS}, array(kind, {_BASELINE}), array(kind)))"
            ),
        )
    )
    # Only the baseline breaks ties by id: id order must not leak into the model.
    tiebreaker = when(col("kind") != _BASELINE, xxhash64("msa_id"))
    ranked = with_row_number(
        popularity, ["kind"], [desc("trips"), tiebreaker, "msa_id"]
    ).drop("group_size")
    return trip_clusters, write_table(ranked, f"{model_path}/kind_metros")


def recommend(
    trips: DataFrame, cluster_metros: DataFrame, stops: DataFrame, count: int
) -> DataFrame:
    """Add two arrays of ``count`` metros not yet on each trip. ``trips`` must have ``kind`` and ``size`` columns.

    ``popular`` holds the most visited metros overall. ``suggested`` holds those of the trip's cluster, padded from
    the overall ranking. A trip with n stops excludes at most n metros, so only the top n + count are needed.
    """
    is_short = col("size") <= _STOPS_PER_ROW
    long_trips = materialize(trips.filter(~is_short))
    recommendations = _recommend_per_trip(
        trips.filter(is_short), cluster_metros, stops, count
    )
    if long_trips.isEmpty():
        return recommendations
    long_trip_stops = narrow_lookup(
        stops, long_trips.select("trip_id"), ["trip_id"], "inner"
    )
    return recommendations.unionByName(
        _recommend_per_candidate(long_trips, cluster_metros, long_trip_stops, count)
    )


def _recommend_per_trip(
    trips: DataFrame, cluster_metros: DataFrame, stops: DataFrame, count: int
) -> DataFrame:
    """Recommend the top metros not on each trip, using one row per trip to avoid shuffling trip-candidate pairs."""
    top_metros = materialize(
        cluster_metros.filter(col("position") <= _STOPS_PER_ROW + count)
        .groupBy("kind")
        .agg(
            sort_array(collect_list(struct("position", "msa_id")))["msa_id"].alias(
                "head"
            )
        )
    )

    def collect_visited(df: DataFrame, join: Join) -> DataFrame:
        visited = collect_list("msa_id").alias("visited")
        return (
            join(df, trips, ["trip_id"], "inner").groupBy(*trips.columns).agg(visited)
        )

    joined = narrow_lookup(
        KeyedWork(stops, "trip_id").run(stops, collect_visited),
        top_metros,
        ["kind"],
        "inner",
    )

    def top_unvisited(ranked_metros: Column) -> Column:
        candidates = F.slice(ranked_metros, 1, col("size").cast("int") + count)
        return F.slice(array_except(candidates, "visited"), 1, count)

    fallback, popular = (
        top_unvisited(top_metros.filter(col("kind") == k).select("head").scalar())
        for k in (_ALL_TRIPS, _BASELINE)
    )
    suggested = F.slice(array_union(top_unvisited(col("head")), fallback), 1, count)
    return joined.select(
        *trips.drop("kind").columns,
        suggested.alias("suggested"),
        popular.alias("popular"),
    )


def _recommend_per_candidate(
    trips: DataFrame, rankings: DataFrame, stops: DataFrame, count: int
) -> DataFrame:
    """Recommend using one row per trip and candidate, which distributes a trip of any length across tasks."""
    needed = trips.withColumn("kind", expr(_EXPLODE_KINDS_SQL))
    needed = needed.withColumn(
        "page", expr(f"explode(sequence(0, (size + {count} - 1) div {_PAGE_SIZE}))")
    )
    pages = rankings.selectExpr(
        "kind",
        f"(position - 1) div {_PAGE_SIZE} AS page",
        "position AS popularity",
        "msa_id",
    )
    joined = narrow_lookup(needed, pages, ["kind", "page"], "inner").filter(
        col("popularity") <= col("size") + count
    )
    unvisited = narrow_lookup(joined, stops, ["trip_id", "msa_id"], "anti")

    def collect_ranked(condition: Column) -> Column:
        return sort_array(collect_list(when(condition, struct("position", "msa_id"))))[
            "msa_id"
        ]

    in_cluster, fallback, popular = map(
        collect_ranked,
        [col("kind") >= 0, col("kind") == _ALL_TRIPS, col("kind") == _BASELINE],
    )
    return (
        top_per_group(unvisited, ["trip_id", "kind"], ["popularity"], count)
        .groupBy(*trips.drop("kind").columns)
        .agg(
            F.slice(array_union(in_cluster, fallback), 1, count).alias("suggested"),
            popular.alias("popular"),
        )
    )


def _build_leave_one_out_stops(visits: DataFrame, join: Join) -> DataFrame:
    """Return the stops, setting ``is_held_out`` on the lowest metro id of each trip that has enough metros."""
    stops = trip_stops(visits)
    trip_stats = stops.groupBy("trip_id").agg(
        F.min("msa_id").alias("smallest"), F.count("*").alias("metros")
    )
    is_held_out = (
        f"metros >= {_MIN_METROS_FOR_HOLDOUT} AND msa_id = smallest AS is_held_out"
    )
    return join(stops, trip_stats, ["trip_id"], "inner").selectExpr(
        "trip_id", "msa_id", is_held_out
    )


def _assign_trip_kinds(stops: DataFrame, _: Join) -> DataFrame:
    """Assign each trip the cluster label (``kind``) with the highest total ``weight`` among its stops."""
    return (
        stops.groupBy("trip_id", "kind")
        .agg(F.sum("weight").alias("weight"), F.count("*").alias("size"))
        .groupBy("trip_id")
        .agg(
            max_by("kind", struct("weight", "kind")).alias("kind"),
            F.sum("size").alias("size"),
        )
    )


def _assign_metro_kinds(stops: DataFrame, _: Join) -> DataFrame:
    """Assign each metro the most frequent cluster label (``kind``) among its stops."""
    return (
        stops.groupBy("msa_id", "kind")
        .count()
        .groupBy("msa_id")
        .agg(
            max_by("kind", struct("count", "kind")).alias("kind"),
            expr(f"1000000 div greatest(sum(count), {_MIN_SUPPORT_TRIPS}) + 1").alias(
                "weight"
            ),
        )
    )
