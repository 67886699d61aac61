"""Skew-tolerant equi-joins that distribute hot keys across tasks.

These joins use no broadcast hints: Spark broadcasts a side when its size is under the session's threshold and
shuffles it otherwise.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from metrotrek.functions.cells import quoted
from metrotrek.sources.storage import materialize

_ROUTE_COLUMN = "_route"
# Approximate number of output rows per tile of a skewed key.
_TILE_SIZE = 65_536


def has_key(keys: Sequence[str]) -> Column:
    """Return a predicate that is true when all key columns are non-null."""
    return expr(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def skew_safe_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Join ``lookup_df`` to ``df``, whose join keys may be skewed.

    ``how`` is left, inner, semi or anti. With ``null_safe``, null keys match each other. Adaptive query execution
    (AQE) splits a skewed join only if both sides come directly from a shuffle, so a key hash is prepended to the
    join columns. This forces dedicated shuffles, even when a side was just grouped by the same key, and lets a
    sort-merge join order most rows by a single integer.
    """
    return _routed_join(
        df, lookup_df, [_ROUTE_COLUMN, *keys], xxhash64(*keys), how, null_safe
    )


def narrow_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join like :func:`skew_safe_lookup`, for narrow rows where a hash column would inflate the shuffle.

    Dedicated shuffles are forced by a flag that is almost always false and therefore compresses very well.
    """
    return _routed_join(
        df,
        lookup_df,
        [*keys, _ROUTE_COLUMN],
        xxhash64(*keys) == 0,
        how,
        null_safe=False,
    )


def many_to_many_join(
    df: DataFrame,
    other_dfs: Sequence[DataFrame],
    keys: Sequence[str],
    *,
    null_safe: bool,
    full: bool = False,
) -> DataFrame:
    """Outer-join DataFrames that may all have duplicate keys, producing the Cartesian product for each key.

    Uses a left join, or a full outer join with ``full``. A few thousand duplicates of a key produce millions of
    output rows, which input size statistics do not reveal. Keys are therefore counted first, each input's rows
    for a skewed key are salted into buckets, and each combination of buckets is joined as a separate tile.
    The salt depends on row position, so inputs must be read from storage, not directly from a shuffle.
    """
    null_key_dfs = []
    if not null_safe:
        null_key_dfs = (
            [other_df.filter(~has_key(keys)) for other_df in other_dfs] if full else []
        )
        other_dfs = [other_df.filter(has_key(keys)) for other_df in other_dfs]
    dfs = [df, *other_dfs]
    _require_no_column_collisions(dfs, keys)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    skewed_keys = materialize(_find_skewed_keys(dfs, keys, 4 * num_partitions))
    left_df, *right_dfs = [
        _replicate_to_tiles(input_df, side, skewed_keys, keys)
        for side, input_df in enumerate(dfs)
    ]
    # All joins share this partitioning. Set it explicitly so AQE does not coalesce partitions based on input size.
    joined = left_df.repartition(num_partitions, _ROUTE_COLUMN, "_tile")
    for right_df in right_dfs:
        joined = joined.join(
            right_df, [_ROUTE_COLUMN, "_tile"], "full" if full else "left"
        )
    # A salt bucket can be empty. Its tiles must not be mistaken for a key that is missing from that input.
    validity_conditions = [
        f"(_has_{side} OR zeroifnull(_tile._parts_{side}) = 0)"
        for side in range(len(dfs))
    ]
    column_names = [name for input_df in dfs for name in input_df.columns]
    columns = [
        col("_tile")[name].alias(name) if name in keys else quoted(name)
        for name in dict.fromkeys(column_names)
    ]
    return union_all(
        [
            joined.filter(" AND ".join(validity_conditions)).select(columns),
            *null_key_dfs,
        ]
    )


def _routed_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    routing_key: Column,
    how: str,
    null_safe: bool,
) -> DataFrame:
    if how in ("left", "inner"):
        _require_no_column_collisions([left_df, right_df], keys)
    key_aliases = {key: f"_other_{key}" for key in keys}
    equality_op = "<=>" if null_safe else "="
    condition = expr(
        " AND ".join(
            f"`{key}` {equality_op} `{alias}`" for key, alias in key_aliases.items()
        )
    )
    right_df = right_df.withColumn(_ROUTE_COLUMN, routing_key).withColumnsRenamed(
        key_aliases
    )
    return (
        left_df.withColumn(_ROUTE_COLUMN, routing_key)
        .join(right_df, condition, how)
        .drop(_ROUTE_COLUMN, *key_aliases.values())
    )


def _require_no_column_collisions(
    dfs: Sequence[DataFrame], keys: Sequence[str]
) -> None:
    column_counts = Counter(name for df in dfs for name in set(df.columns) - set(keys))
    if collisions := sorted(name for name, count in column_counts.items() if count > 1):
        raise ValueError(f"Both sides of the join have column {', '.join(collisions)}")


def _find_skewed_keys(
    dfs: Sequence[DataFrame], keys: Sequence[str], max_buckets: int
) -> DataFrame:
    """Return keys that need multiple tiles, with the salt bucket count per input (0 where the key is absent)."""
    bucket_size = round(_TILE_SIZE ** (1 / len(dfs)))
    tagged_keys = union_all(
        df.select(*keys, lit(side).alias("side")) for side, df in enumerate(dfs)
    )
    bucket_counts = {
        f"_parts_{side}": expr(
            f"least(ceil(count_if(side = {side}) / {bucket_size}), {max_buckets})"
        )
        for side in range(len(dfs))
    }
    return (
        tagged_keys.groupBy(*keys)
        .agg(*[count.alias(name) for name, count in bucket_counts.items()])
        .filter(greatest(*bucket_counts) > 1)
    )


def _replicate_to_tiles(
    df: DataFrame, side: int, skewed_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replicate each row to every ``_tile`` of its salt bucket.

    The tile struct includes the join key. Null struct fields compare equal, so joining on it is null-safe.
    """
    count_columns = [name for name in skewed_keys.columns if name not in keys]
    bucket_counts = [f"greatest({name}, 1)" for name in count_columns]
    num_buckets = bucket_counts.pop(side)
    stride = " * ".join(["1", *bucket_counts[:side]])
    # The tile index is mixed-radix, one digit per input. The salt fixes this input's digit; the others are enumerated.
    tile_index = f"_others % ({stride}) + {stride} * (pmod(_place, {num_buckets}) + {num_buckets} * (_others div ({stride})))"
    return (
        skew_safe_lookup(
            df.withColumn("_place", xxhash64(monotonically_increasing_id())),
            skewed_keys,
            keys,
            null_safe=True,
        )
        .withColumn(
            "_others", expr(f"explode(sequence(0, {' * '.join(bucket_counts)} - 1))")
        )
        .withColumn(
            "_tile", struct(*keys, *count_columns, expr(tile_index).alias("number"))
        )
        .withColumns({_ROUTE_COLUMN: xxhash64("_tile"), f"_has_{side}": lit(True)})
        .drop(*keys, *count_columns, "_place", "_others")
    )
