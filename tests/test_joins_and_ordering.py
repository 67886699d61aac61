"""Tests for the skew-safe join and window operators."""

import itertools
import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, spark_partition_id, zeroifnull

from metrotrek.operators import joins
from metrotrek.operators.joins import skew_safe_lookup, many_to_many_join
from metrotrek.operators.ordering import (
    lower_medians,
    with_row_number,
    with_running_totals,
    top_per_group,
    with_lead,
)
from tests.support import assert_rows_equal, get_final_plan, collect_rows


@pytest.fixture
def left(spark):
    return spark.sql("VALUES ('x', 1), ('x', 2), (NULL, 3), ('alone', 4)").toDF(
        "key", "a"
    )


@pytest.fixture
def right(spark):
    return spark.sql("VALUES ('x', 7), ('x', 8), (NULL, 9), ('other', 10)").toDF(
        "key", "b"
    )


@pytest.fixture
def hot(spark):
    """Return a skewed DataFrame in which half of the rows have key 0."""
    return spark.range(40_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )


@pytest.fixture
def small_partitions(configure, many_tasks):
    config_keys = [
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    ]
    configure({f"spark.sql.adaptive.{key}": "16k" for key in config_keys})
    configure({"spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3"})


@pytest.fixture
def grouped(spark):
    rng = random.Random(3)
    rows = [
        (rng.choice("aaaabcd"), row_id, rng.choice([None, *range(9)]))
        for row_id in range(400)
    ]
    return spark.createDataFrame(rows, "group string, id int, value int")


EXPECTED_JOIN_ROWS = [("x", a, b) for a, b in itertools.product([1, 2], [7, 8])] + [
    ("alone", 4, None)
]


@pytest.mark.parametrize(("null_safe", "partner"), [(True, 9), (False, None)])
def test_left_joins_fan_out_duplicate_keys_and_match_nulls_only_if_null_safe(
    left, right, null_safe, partner
):
    assert_rows_equal(
        skew_safe_lookup(left, right, ["key"], null_safe=null_safe),
        [*EXPECTED_JOIN_ROWS, (None, 3, partner)],
    )
    assert_rows_equal(
        many_to_many_join(left, [right], ["key"], null_safe=null_safe),
        [*EXPECTED_JOIN_ROWS, (None, 3, partner)],
    )


def test_full_outer_join_keeps_unmatched_rows_from_both_sides(left, right):
    non_null_key_rows = [*EXPECTED_JOIN_ROWS, ("other", None, 10)]
    assert_rows_equal(
        many_to_many_join(left, [right], ["key"], null_safe=True, full=True),
        [*non_null_key_rows, (None, 3, 9)],
    )
    null_key_rows = [(None, 3, None), (None, None, 9)]
    assert_rows_equal(
        many_to_many_join(left, [right], ["key"], null_safe=False, full=True),
        [*non_null_key_rows, *null_key_rows],
    )


def test_lookup_rejects_overlapping_non_key_columns(left):
    with pytest.raises(ValueError, match="column a"):
        skew_safe_lookup(left, left, ["key"])


def test_skewed_key_is_split_when_other_side_is_aggregated(hot, small_partitions):
    assert "skew=true" in get_final_plan(
        skew_safe_lookup(hot, hot.groupBy("key").count(), ["key"])
    )


def count_rows_per_partition(df):
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


@pytest.mark.parametrize("full", [False, True])
def test_skewed_key_is_split_on_nullable_side_of_outer_join(
    spark, hot, many_tasks, full
):
    joined_df = many_to_many_join(
        spark.range(100).toDF("key"), [hot], ["key"], null_safe=True, full=full
    )
    partition_sizes = count_rows_per_partition(joined_df.where("key = 0"))
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 0.4 * sum(
        partition_sizes
    )


@pytest.mark.parametrize(
    ("full", "broadcast_limit"), [(True, "-1"), (False, "-1"), (False, "10m")]
)
def test_many_to_many_key_spans_partitions_with_default_thresholds(
    spark, configure, full, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    dfs = [
        spark.range(1500, numPartitions=1).selectExpr("'hot' AS key", f"1 AS {name}")
        for name in "ab"
    ]
    partition_sizes = count_rows_per_partition(
        many_to_many_join(dfs[0], dfs[1:], ["key"], null_safe=True, full=full)
    )
    assert sum(partition_sizes) == 1500**2 and max(partition_sizes) < 0.4 * sum(
        partition_sizes
    )


@pytest.mark.parametrize("full", [False, True])
def test_tiled_join_emits_each_combination_once_even_with_unmatched_keys(
    spark, monkeypatch, many_tasks, full
):
    monkeypatch.setattr(joins, "_TILE_SIZE", 1)
    key_counts = dict(zip([None, *range(26)], itertools.product([3, 1, 0], repeat=3)))
    left_df, *right_dfs = [
        spark.createDataFrame(
            [(key, n) for key in key_counts for n in range(key_counts[key][side])],
            f"key int, {name} int",
        )
        for side, name in enumerate("abc")
    ]
    expected = [
        (key, *combination)
        for key, counts in key_counts.items()
        if (any(counts) if full else counts[0])
        for combination in itertools.product(
            *[range(count) or [None] for count in counts]
        )
    ]
    assert_rows_equal(
        many_to_many_join(left_df, right_dfs, ["key"], null_safe=True, full=full),
        expected,
    )


def test_top_per_group_applies_partial_limit_before_shuffle(hot):
    assert "3, Partial" in get_final_plan(top_per_group(hot, ["key"], ["payload"], 3))


def test_row_number_splits_skewed_group_across_tasks(hot, many_tasks):
    ranked_pdf = (
        with_row_number(hot, ["key"], ["payload"])
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    skewed_group = ranked_pdf[ranked_pdf["key"] == 0].sort_values("payload")
    assert skewed_group["position"].tolist() == list(range(1, 20_001))
    assert skewed_group["task"].nunique() > 1


def test_running_totals_match_window_sum(grouped, many_tasks):
    window = Window.partitionBy("group")
    expected_df = grouped.select(
        "id",
        zeroifnull(F.sum("value").over(window.orderBy("id"))),
        F.sum("value").over(window),
    )
    totals_df = with_running_totals(grouped, ["group"], ["id"], sum=col("value"))
    assert_rows_equal(
        totals_df.select("id", "sum", "sum_total"), collect_rows(expected_df)
    )


def test_with_lead_matches_window_lead(grouped, many_tasks):
    expected_df = grouped.select(
        "id", lead("value").over(Window.partitionBy("group").orderBy("id"))
    )
    assert_rows_equal(
        with_lead(grouped, ["group"], ["id"], "value", "next").select("id", "next"),
        collect_rows(expected_df),
    )


def test_lower_medians_match_median_low(grouped, many_tasks):
    rows = grouped.dropna().collect()
    expected = [
        (name, statistics.median_low(row.value for row in rows if row.group == name))
        for name in "abcd"
    ]
    assert_rows_equal(lower_medians(grouped, ["group"], ["value"]), expected)
