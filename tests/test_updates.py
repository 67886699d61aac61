"""Tests that merges produce the same table regardless of edit order, batching or replays."""

import datetime as dt
import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from metrotrek.operators.edits import split_by_arrival
from metrotrek.plans.updates import capture, noon, state_counts, visits
from metrotrek.sources.batch_table import BatchTable
from metrotrek.sources.sheets import Sheets
from tests.support import (
    assert_matches_job_sql,
    assert_rows_equal,
    list_data_files,
    edit,
    metro,
    collect_rows,
)

MINUTES_PER_DAY = 24 * 60


def make_reversed_batches_with_replay(spark, source):
    first, second, third = split_by_arrival(Sheets(spark, source)["visit_edits"], 3)
    return [third, second, first, second]


def test_visit_table_is_independent_of_batch_order(spark, awkward, output):
    visits.VisitTable(spark, output).load(Sheets(spark, awkward)["msa_visit"])
    for batch_df in make_reversed_batches_with_replay(spark, awkward):
        visits.VisitTable(spark, output).merge(batch_df)
    assert_matches_job_sql(
        visits.VisitTable(spark, output).read(), visits.visit_sheet_merge, awkward
    )


def test_visit_history_is_independent_of_batch_order(spark, awkward, output):
    for batch_df in make_reversed_batches_with_replay(spark, awkward):
        visits.VisitHistory(spark, output).merge(batch_df)
    assert_matches_job_sql(
        visits.VisitHistory(spark, output).read(),
        visits.visit_history_versions,
        awkward,
    )


def test_merge_preserves_delete_after_late_edit_and_quarantines_null_keys(
    spark, sheets, output
):
    edits = [
        edit(1, "A", 0, delay=MINUTES_PER_DAY, photo_count=1),
        edit(2, "A", 5, "delete"),
        edit(3, None, 9),
    ]
    merged_df = visits.visit_sheet_merge(
        spark, sheets(msa_visit=[metro("A")] * 2, visit_edits=edits), output
    )
    assert merged_df.isEmpty()
    assert collect_rows(
        spark.read.parquet(f"{output}/quarantine/edits").select("edit_id")
    ) == [(3,)]


def test_state_counts_resume_mid_month_and_ignore_replay(spark, sheets, output):
    early_july = [edit(1, "A", 10, is_legacy=0), edit(2, "No goal", 10, is_legacy=0)]
    late_july = [edit(3, "C", 20 * MINUTES_PER_DAY, is_legacy=1)]
    august = [
        edit(4, "A", 5, "delete", delay=40 * MINUTES_PER_DAY),
        edit(5, "B", 40 * MINUTES_PER_DAY, "delete"),
    ]
    base_sheets = {
        "msa_roster": [metro("A"), metro("B"), metro("C")],
        "msa_visit": [metro("B", is_legacy=1)],
    }
    state_counts.state_progress_refresh(
        spark, sheets(visit_edits=early_july, **base_sheets), output
    )
    source = sheets(visit_edits=early_july + late_july + august, **base_sheets)
    expected = [
        (dt.date(2025, 7, 1), "AA", 3, 3, 2),
        (dt.date(2025, 8, 1), "AA", 3, 2, -1),
    ]
    assert_rows_equal(
        state_counts.state_progress_refresh(spark, source, output), expected
    )
    files_before = list_data_files(output)
    assert_rows_equal(
        state_counts.state_progress_refresh(spark, source, output), expected
    )
    assert list_data_files(output) == files_before


@pytest.mark.parametrize(
    "arrival", [5 * MINUTES_PER_DAY, 40 * MINUTES_PER_DAY - 1, 40 * MINUTES_PER_DAY]
)
def test_incremental_refresh_matches_full_recompute(spark, sheets, output, arrival):
    initial_edits = [
        edit(1, "A", 0, delay=40 * MINUTES_PER_DAY, is_legacy=0),
        edit(2, "C", 0, delay=40 * MINUTES_PER_DAY, is_legacy=0),
    ]
    new_edits = [
        edit(3, "B", 0, delay=arrival, is_legacy=0),
        edit(4, "C", 1, "delete", delay=arrival - 1),
    ]
    roster = [metro("A"), metro("B"), metro("C"), metro("Z", "BB")]
    job = state_counts.state_progress_refresh
    job(spark, sheets(msa_roster=roster, visit_edits=initial_edits), output)
    for appended_edits in (new_edits[:1], new_edits):
        updated_source = sheets(
            msa_roster=roster, visit_edits=initial_edits + appended_edits
        )
        assert_matches_job_sql(job(spark, updated_source, output), job, updated_source)


def test_state_counts_recover_from_failure_between_table_writes(
    spark, sheets, output, monkeypatch
):
    source = sheets(msa_roster=[metro("A")], visit_edits=[edit(1, "A", 0, is_legacy=0)])
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(state_counts, "_with_effects", None)
        state_counts.state_progress_refresh(spark, source, output)
    assert_rows_equal(
        state_counts.state_progress_refresh(spark, source, output),
        [(dt.date(2025, 7, 1), "AA", 1, 1, 1)],
    )


def test_single_key_batch_reads_and_compacts_only_its_bucket(spark, output):
    table = BatchTable(spark, output, ["key"], compact_after=2, bucket_by=["key"])
    table.replace(spark.range(400).selectExpr("id AS key", "0 AS value"))
    target_key_df, other_key_df = (
        spark.range(key, key + 1).toDF("key") for key in (7, 8)
    )
    # Deliberately corrupt all other buckets so that reading any of them would fail.
    other_files = [
        file
        for file in list_data_files(output)
        if 7 not in pq.ParquetFile(file).read()["key"].to_pylist()
    ]
    original_contents = [file.read_bytes() for file in other_files]
    for file in other_files:
        file.write_bytes(b"junk")
    for value in (1, 2, 3):
        assert collect_rows(table.read(matching=target_key_df)) == [(7, value - 1)]
        table.apply(target_key_df.withColumn("value", lit(value)))
    assert len(other_files) == 7 and len(list_data_files(f"{output}/compacted")) == 1
    for file, content in zip(other_files, original_contents):
        file.write_bytes(content)
    for value in (4, 5, 6):
        table.apply(other_key_df.withColumn("value", lit(value)))
    assert_rows_equal(
        table.read(), [(key, {7: 3, 8: 6}.get(key, 0)) for key in range(400)]
    )


def test_change_capture_counts_duplicates_and_lists_changed_columns(
    spark, sheets, output
):
    base_rows = [metro("Same", miles_walked=math.nan), metro(None, photo_count=1)]
    old_rows = [
        *base_rows,
        metro("Gone"),
        metro("Pasted"),
        metro("Edited", photo_count=1, is_legacy=0),
    ]
    new_rows = [
        metro("Same"),
        metro(None),
        metro("gone"),
        *[metro("Pasted")] * 3,
        metro("Edited", photo_count=2),
    ]
    changes_df = capture.capture_sheet_changes(
        spark, sheets(msa_visit=old_rows), sheets(msa_visit=new_rows), output
    )
    assert_rows_equal(
        changes_df.drop("sheet", "state_id"),
        [
            (None, "changed", 1, 1, ["photo_count"]),
            ("Gone", "removed", 1, 0, []),
            ("gone", "added", 0, 1, []),
            ("Pasted", "changed", 1, 3, []),
            ("Edited", "changed", 1, 1, ["is_legacy", "photo_count"]),
        ],
    )
    before_df, after_df = (
        Sheets(spark, sheets(msa_visit=rows))["msa_visit"]
        for rows in (old_rows, new_rows)
    )
    removed_df, added_df = (
        spark.read.parquet(f"{output}/msa_visit/{name}") for name in ("remove", "add")
    )
    assert_rows_equal(
        before_df.exceptAll(removed_df).union(added_df), collect_rows(after_df)
    )


def test_identical_exports_have_no_changes(spark, awkward):
    assert capture.capture_sheet_changes(spark, awkward, awkward).isEmpty()


def test_backfill_is_idempotent(spark, awkward):
    merged_df = noon.weather_backfill_merge(spark, awkward)
    assert merged_df.agg(F.sum("filled_cells")).first()[0] > 0
    assert noon.get_backfilled_rows(
        merged_df, Sheets(spark, awkward)["city_climate"]
    ).isEmpty()
