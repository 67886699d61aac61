"""Tests for job read volume, shuffle volume and per-task load. All IDs are synthetic."""

import random

import pytest

from metrotrek.catalog import JOBS
from tests import support
from tests.costs import costs


@pytest.fixture(autouse=True)
def one_partition_and_no_broadcasts(configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "1",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


def make_segments(pairs):
    return [
        {"trip_id": "T", "msa_start": f"M{start}", "msa_end": f"M{end}"}
        for start, end in pairs
    ]


def test_recommendations_do_not_shuffle_one_row_per_candidate(spark, sheets, tmp_path):
    rng = random.Random(1)
    stops = [
        support.stop(f"T{trip}", f"M{i}")
        for trip in range(1000)
        for i in rng.sample(range(100), 5)
    ]
    with costs(spark, tmp_path) as metrics:
        assert (
            len(
                JOBS["trip_stop_recommendations"](
                    spark, sheets(trip_visit=stops)
                ).collect()
            )
            == 5000
        )
    assert metrics.shuffled_rows < 15 * len(stops)


def test_uniqueness_audit_parallelism_scales_with_sheet_size(spark, sheets, tmp_path):
    source = sheets()
    stops_df = spark.range(700_001).selectExpr(
        "hex(xxhash64(id % 700000)) AS trip_id", "'M' AS msa_id"
    )
    stops_df.write.parquet(f"{source}/trip_visit.parquet", mode="overwrite")
    with costs(spark, tmp_path) as metrics:
        duplicates_df = JOBS["key_uniqueness_audit"](spark, source).drop("key_1")
        support.assert_rows_equal(duplicates_df, [("trip_visit", "M", 2, 1, False)])
    assert metrics.most_rows_received < 500_000


def test_fuzzy_join_parallelism_scales_with_roster_size(spark, sheets, tmp_path):
    roster = [support.metro(f"Township number {i:05} AA") for i in range(30_000)]
    source = sheets(
        msa_roster=roster, msa_visit=[support.metro("Townshp number 00007 AA")]
    )
    with costs(spark, tmp_path) as metrics:
        repairs_df = JOBS["metro_key_repair"](spark, source)
        support.assert_rows_equal(
            repairs_df,
            [("Townshp number 00007 AA", 1, "Township number 00007 AA", 1, 1)],
        )
    assert metrics.most_rows_received < 500_000


def test_sheet_repair_is_computed_once_for_output_and_change_log(
    spark, sheets, tmp_path
):
    routes = make_segments((i % 10, 0) for i in range(3000))
    stops = [support.stop(f"T{i}", "M0") for i in range(3000)]
    source = sheets(
        msa_roster=[support.metro("m0")], trip_route=routes, trip_visit=stops
    )
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    with costs(spark, tmp_path) as metrics:
        assert [
            row.id_rows for row in JOBS["sheet_repair_apply"](spark, source).collect()
        ] == [6000]
    # Each sheet is read once for repair, stops are read again for their IDs, and changed rows feed two outputs.
    assert metrics.rows_read < len(routes) + 2 * len(stops) + 2 * 6000 + 100
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids


def test_short_trip_pairs_are_shuffled_once_as_numeric_ids(spark, sheets, tmp_path):
    rng = random.Random(1)
    msa_ids = [f"{rng.getrandbits(96):x}" for _ in range(1000)]
    stops = [
        support.stop(f"T{trip}", msa_id)
        for trip in range(2000)
        for msa_id in rng.sample(msa_ids, 6)
    ]
    source = sheets(trip_visit=stops)
    job = JOBS["co_visited_metros"]
    with costs(spark, tmp_path) as metrics:
        support.assert_matches_job_sql(job(spark, source), job, source)
    assert metrics.shuffled_rows < 10 * len(stops)
    assert metrics.shuffled_bytes < 300 * len(stops)


def test_full_rows_are_shuffled_only_for_duplicate_keys(spark, sheets, tmp_path):
    rng = random.Random(1)
    trips = [
        support.trip(f"T{i}", trip_name=f"{rng.getrandbits(400):x}")
        for i in range(10_000)
    ]
    source = sheets(trip_roster=[*trips, *[trips[0]] * 2500, support.trip("T1")])
    with costs(spark, tmp_path) as metrics:
        duplicates_df = JOBS["key_uniqueness_audit"](spark, source).drop(
            "sheet", "key_2"
        )
        support.assert_rows_equal(
            duplicates_df, [("T0", 2501, 1, False), ("T1", 2, 2, True)]
        )
    assert metrics.shuffled_bytes < 20 * len(trips)
    assert metrics.shuffled_rows < 1.1 * len(trips)
