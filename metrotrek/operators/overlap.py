"""Exact set-overlap joins on distinct trip stops (``trip_id``, ``msa_id``).

Both joins use prefix filtering (Chaudhuri, Ganti and Kaushik, 2006): under a global element ordering, two sets
with enough overlap must share an element in their prefixes. The longest trips and most visited metros sort last,
so they count towards the overlap without generating candidate pairs.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from metrotrek.operators.joins import skew_safe_lookup
from metrotrek.operators.ordering import with_row_number, top_per_group
from metrotrek.session import limit_task_size
from metrotrek.sources.storage import materialize, write_with_metrics

_ROWS_PER_TILE = 256
# Trips with at most this many stops have under 16 pairs per stop, so enumerating is cheaper than the pruning joins.
_SHORT_TRIP_THRESHOLD = 32
# Target rows per task for short trips: stops to sort plus pairs to count.
_ROWS_PER_TASK = 250_000


def count_co_visits(stops: DataFrame, min_shared: int) -> DataFrame:
    """Return metro pairs with at least ``min_shared`` common trips, with ``shared_trips`` and per-metro trip counts.

    Short trips generate all their pairs as candidates. A metro's long trips generate candidates only if they sort
    below its ``cutoff``, the shortest of its min_shared - 1 longest trips. This finds every qualifying pair and
    counts its common trips below the lower of the two cutoffs. If both metros have a cutoff, any remaining common
    trips are among the few longest of the metro with the lower one, and are counted with a lookup join.
    """
    if min_shared < 2:
        raise ValueError(
            "Metros must share at least two trips; one would pair all stops of every trip"
        )
    stops = materialize(stops)
    long_trips, metrics = write_with_metrics(
        stops.groupBy("trip_id").agg(count("*").alias("size")),
        lambda trips: materialize(trips.filter(col("size") > _SHORT_TRIP_THRESHOLD)),
        stops_and_pairs=expr(
            f"zeroifnull(sum(if(size <= {_SHORT_TRIP_THRESHOLD}, size * (size + 1) div 2, 0)))"
        ),
    )
    long_stops = materialize(skew_safe_lookup(stops, long_trips, ["trip_id"], "inner"))
    metros = materialize(_find_frequent_metros(stops, long_stops, min_shared))
    metro_keys = metros.select("msa_id", "metro", "cutoff")
    short_stops = skew_safe_lookup(
        skew_safe_lookup(stops, long_trips, ["trip_id"], "anti"),
        metro_keys,
        ["msa_id"],
        "inner",
    ).drop("msa_id")
    long_stops = materialize(
        skew_safe_lookup(
            long_stops, metro_keys.filter("cutoff IS NOT NULL"), ["msa_id"], "inner"
        ).drop("msa_id")
    )

    in_prefix = struct("size", "trip_id") < col("cutoff")
    candidates = _generate_candidate_pairs(
        short_stops,
        long_stops.filter(in_prefix),
        min_shared,
        metrics["stops_and_pairs"],
    )
    suffix_stops = long_stops.filter(~in_prefix).select("trip_id", "metro")
    unverified = skew_safe_lookup(
        candidates.filter("is_open"), suffix_stops, ["metro"], "inner"
    )
    verified = (
        skew_safe_lookup(
            unverified,
            long_stops.selectExpr("trip_id", "metro AS partner", "1 AS is_shared"),
            ["trip_id", "partner"],
        )
        .groupBy("metro", "partner")
        .agg((F.max("shared_trips") + count("is_shared")).alias("shared_trips"))
        .filter(col("shared_trips") >= min_shared)
    )
    pairs = candidates.filter("NOT is_open").drop("is_open").unionByName(verified)
    for side in ("metro", "partner"):
        metro_lookup = metros.select("metro", "msa_id", "trips").toDF(
            side, f"{side}_id", f"{side}_trips"
        )
        pairs = skew_safe_lookup(pairs, metro_lookup, [side])
    return pairs.selectExpr(
        "least(metro_id, partner_id) AS msa_a",
        "greatest(metro_id, partner_id) AS msa_b",
        "shared_trips",
        "if(metro_id < partner_id, metro_trips, partner_trips) AS trips_a",
        "if(metro_id < partner_id, partner_trips, metro_trips) AS trips_b",
    )


def find_similar_trip_pairs(
    stops: DataFrame, min_similarity: float, min_metros: int
) -> DataFrame:
    """Return all trip pairs with a Jaccard ``similarity`` of at least ``min_similarity``.

    Only trips with at least ``min_metros`` metros are considered. Identical metro sets, identified by size and a
    128-bit fingerprint, are deduplicated for the search.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("The similarity must be above 0 and at most 1")
    fingerprint_columns = [
        bit_xor(xxhash64(lit(name), "msa_id")).alias(name) for name in ("low", "high")
    ]
    trips = stops.groupBy("trip_id").agg(
        struct(count("*").alias("size"), *fingerprint_columns).alias("set")
    )
    trips = trips.filter(col("set.size") >= min_metros)
    distinct_sets = trips.groupBy("set").agg(
        F.min("trip_id").alias("first"), count("*").alias("copies")
    )
    trips = materialize(
        skew_safe_lookup(trips, distinct_sets, ["set"], "inner").select(
            "trip_id", "first", "copies", "set.size"
        )
    )
    canonical_trips = trips.filter("trip_id = first")

    similar_pairs = _set_similarity_join(
        skew_safe_lookup(stops, canonical_trips.select("trip_id"), ["trip_id"], "semi"),
        Fraction(str(min_similarity)),
    )
    identical_pairs = canonical_trips.filter("copies > 1").selectExpr(
        "first", "first AS second", "size AS shared", "1d AS similarity"
    )
    second_trips = trips.selectExpr("first AS second", "trip_id AS other", "copies")
    pairs = skew_safe_lookup(
        similar_pairs.unionByName(identical_pairs),
        canonical_trips.selectExpr("first AS second", "copies"),
        ["second"],
        "inner",
    )
    pairs = skew_safe_lookup(
        pairs, trips.select("first", "trip_id"), ["first"], "inner"
    )
    return (
        _tiled_join(pairs, second_trips, "second", "copies", "other")
        .filter("first != second OR trip_id < other")
        .selectExpr(
            "least(trip_id, other) AS trip_a",
            "greatest(trip_id, other) AS trip_b",
            "shared AS shared_metros",
            "similarity",
        )
    )


def _find_frequent_metros(
    stops: DataFrame, long_stops: DataFrame, min_shared: int
) -> DataFrame:
    """Return metros with at least ``min_shared`` trips, with a surrogate key ``metro`` to reduce shuffle size.

    Only metros on long trips have a ``cutoff``. The surrogate keys are not stable until materialized.
    """
    frequent = (
        stops.groupBy("msa_id")
        .agg(count("*").alias("trips"))
        .filter(col("trips") >= min_shared)
    )
    cutoffs = (
        top_per_group(
            long_stops, ["msa_id"], [desc("size"), desc("trip_id")], min_shared - 1
        )
        .groupBy("msa_id")
        .agg(F.min(struct("size", "trip_id")).alias("cutoff"))
    )
    return skew_safe_lookup(frequent, cutoffs, ["msa_id"]).withColumn(
        "metro", monotonically_increasing_id()
    )


def _generate_candidate_pairs(
    short_stops: DataFrame, prefix_stops: DataFrame, min_shared: int, row_count: int
) -> DataFrame:
    """Return (``metro``, ``partner``) pairs with enough ``shared_trips`` below their cutoffs, or a partial count.

    ``is_open`` marks a partial count: both metros have a cutoff, and ``metro`` has the lower one. ``prefix_stops``
    holds the long-trip stops below their metro's cutoff; ``row_count`` is the number of short-trip stops and pairs.
    """
    spark = short_stops.sparkSession
    partner_aliases = {"metro": "partner", "cutoff": "partner_cutoff"}
    # Short trips are never hot keys, so both sides of the self-join can reuse one shuffle, sized for the join output.
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        row_count // _ROWS_PER_TASK + 1,
    )
    short_stops = short_stops.repartition(num_partitions, "trip_id")
    short_trip_pairs = short_stops.join(
        short_stops.withColumnsRenamed(partner_aliases), "trip_id"
    )
    long_trip_pairs = _tiled_join(
        prefix_stops,
        prefix_stops.withColumnsRenamed(partner_aliases),
        "trip_id",
        "size",
        "partner",
    )
    pairs = (
        short_trip_pairs.unionByName(long_trip_pairs.drop("size"))
        .filter(
            "if(cutoff != partner_cutoff, cutoff < partner_cutoff, metro < partner)"
        )
        .groupBy(
            "metro",
            "partner",
            (isnotnull("cutoff") & isnotnull("partner_cutoff")).alias("is_open"),
        )
        .agg(count("*").alias("shared_trips"))
    )
    with limit_task_size(spark, row_count):
        return materialize(
            pairs.filter(col("is_open") | (col("shared_trips") >= min_shared))
        )


def _set_similarity_join(stops: DataFrame, threshold: Fraction) -> DataFrame:
    """Return trip pairs meeting ``threshold``, smaller trip ``first``, with ``shared`` count and ``similarity``."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    frequency = stops.groupBy("msa_id").agg(count("*").alias("frequency"))
    ranked = with_row_number(
        skew_safe_lookup(stops, frequency, ["msa_id"], "inner"),
        ["trip_id"],
        ["frequency", "msa_id"],
    )
    # ``remaining`` is an upper bound on the overlap when this is the first metro two trips have in common.
    ranked = materialize(
        ranked.filter("frequency > 1").selectExpr(
            "trip_id",
            "msa_id",
            "group_size AS size",
            "group_size - position + 1 AS remaining",
        )
    )
    smaller_prefixes = ranked.filter(
        f"remaining * {numerator + denominator} >= 2 * size * {numerator}"
    )
    larger_prefixes = ranked.filter(f"remaining * {denominator} >= size * {numerator}")
    key_counts = materialize(
        larger_prefixes.groupBy("msa_id").agg(count("*").alias("crowd"))
    )
    left_df = skew_safe_lookup(
        smaller_prefixes.withColumnRenamed("trip_id", "first"),
        key_counts,
        ["msa_id"],
        "inner",
    )
    right_df = skew_safe_lookup(
        larger_prefixes.toDF("second", "msa_id", "second_size", "second_remaining"),
        key_counts,
        ["msa_id"],
        "inner",
    )
    candidates = (
        _tiled_join(left_df, right_df, "msa_id", "crowd", "second")
        .filter("size < second_size OR (size = second_size AND first < second)")
        .filter(
            f"least(remaining, second_remaining) * {numerator + denominator} >= (size + second_size) * {numerator}"
        )
        .selectExpr("first", "second", "size + second_size AS sizes")
        .distinct()
    )
    candidate_stops = skew_safe_lookup(
        candidates, ranked.selectExpr("trip_id AS first", "msa_id"), ["first"], "inner"
    )
    return (
        skew_safe_lookup(
            candidate_stops,
            ranked.selectExpr("trip_id AS second", "msa_id"),
            ["second", "msa_id"],
            "semi",
        )
        .groupBy("first", "second", "sizes")
        .agg(count("*").alias("shared"))
        .filter(f"shared * {numerator + denominator} >= sizes * {numerator}")
        .selectExpr(
            "first", "second", "shared", "shared / (sizes - shared) AS similarity"
        )
    )


def _tiled_join(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    size_column: str,
    salt_column: str,
) -> DataFrame:
    """Inner-join on ``key``, salting hot keys into tiles to distribute them across tasks.

    On both sides, ``size_column`` must hold the key's row count in ``right_df``, or an upper bound on it.
    """
    num_tiles = ceil(col(size_column) / _ROWS_PER_TILE)
    left_df = left_df.withColumn("tile", explode(sequence(lit(0), num_tiles - 1)))
    right_df = right_df.withColumn("tile", pmod(xxhash64(salt_column), num_tiles)).drop(
        size_column
    )
    return skew_safe_lookup(left_df, right_df, [key, "tile"], "inner").drop("tile")
