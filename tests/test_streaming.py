"""Tests for late-arriving data and failure recovery in the streaming jobs."""

import datetime as dt
import itertools
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from metrotrek.sources.batch_table import BatchTable
from metrotrek.streaming import edits, weather
from tests.support import (
    LOG_START,
    make_arrow_table,
    edit,
    metro,
    get_physical_plan,
    collect_rows,
    year,
)

MINUTES_PER_MONTH = 31 * 24 * 60


@pytest.fixture
def deliver(spark, tmp_path, output):
    """Return a helper that writes one landing file per table, then runs a stream over all available data."""
    file_ids = itertools.count()

    def run_stream(stream_job, **tables):
        for name, rows in tables.items():
            folder = tmp_path / "landing" / name
            folder.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                make_arrow_table(name, rows), folder / f"{next(file_ids)}.parquet"
            )
        return stream_job(spark, landing=str(tmp_path / "landing"), output=output)

    return run_stream


def timestamp_at(minute):
    return (LOG_START + dt.timedelta(minutes=minute)).replace(tzinfo=None)


@pytest.mark.parametrize(
    ("track", "total", "expected"),
    [
        (edits.land_edits, "count(*)", 4),
        (edits.track_latest_visits, "sum(edits)", 3),
        (edits.track_daily_activity, "sum(edits)", 3),
        (edits.track_edit_sessions, "sum(edits)", 3),
    ],
)
def test_exactly_once_after_failure_between_write_and_checkpoint(
    deliver, monkeypatch, track, total, expected
):
    original_apply = BatchTable.apply

    def apply_and_fail(table, df, batch):
        original_apply(table, df, batch)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(BatchTable, "apply", apply_and_fail)
        deliver(track, visit_edits=[edit(1, "A", 0), edit(2, "A", 1), edit(3, None, 1)])
    result_df = deliver(track, visit_edits=[edit(2, "A", 1), edit(4, "A", 2)])
    assert result_df.selectExpr(total).first()[0] == expected


def test_late_older_edit_does_not_restore_deleted_metro(deliver):
    deliver(edits.track_latest_visits, visit_edits=[edit(2, "A", 5, "delete")])
    result_df = deliver(
        edits.track_latest_visits,
        visit_edits=[edit(9, "A", 0, delay=MINUTES_PER_MONTH, photo_count=3)],
    )
    assert collect_rows(
        result_df.select("edits", "edit_id", "is_deleted", "photo_count")
    ) == [(2, 2, True, None)]


def test_late_edits_merge_sessions_and_update_start_time(deliver):
    deliver(
        edits.track_edit_sessions,
        visit_edits=[edit(1, "A", 10), edit(2, "A", 70), edit(3, "A", 100.5)],
    )
    deliver(
        edits.track_edit_sessions,
        visit_edits=[edit(4, "A", 40, delay=MINUTES_PER_MONTH, photo_count=7)],
    )
    result_df = deliver(
        edits.track_edit_sessions,
        visit_edits=[edit(5, "A", 0, delay=MINUTES_PER_MONTH), edit(6, "A", 70)],
    )
    assert set(collect_rows(result_df.drop("state_id", "msa_id"))) == {
        (timestamp_at(0), timestamp_at(70), 5, 7),
        (timestamp_at(100.5), timestamp_at(100.5), 1, None),
    }


def test_emitted_first_visit_is_updated_but_never_retracted(deliver, sheets):
    source = sheets(
        msa_roster=[metro("Open"), metro("Seen")],
        msa_visit=[metro("Seen", is_legacy=0)],
    )
    stream_job = partial(edits.track_new_goal_visits, source=source)
    deliver(
        stream_job,
        visit_edits=[
            edit(5, "Open", 60, is_legacy=0),
            edit(6, "Seen", 60, is_legacy=0),
        ],
    )
    result_df = deliver(
        stream_job,
        visit_edits=[
            edit(7, "Open", 0, delay=MINUTES_PER_MONTH, is_legacy=0),
            edit(8, "Open", 90, "delete"),
        ],
    )
    assert collect_rows(result_df) == [("AA", "Open", None, 7, timestamp_at(0))]


def test_open_goals_are_not_recomputed_per_micro_batch(deliver, sheets, monkeypatch):
    plans, original_apply = [], BatchTable.apply

    def record_plan_and_apply(table, df, batch):
        plans.append(get_physical_plan(df))
        original_apply(table, df, batch)

    monkeypatch.setattr(BatchTable, "apply", record_plan_and_apply)
    stream_job = partial(
        edits.track_new_goal_visits, source=sheets(msa_roster=[metro("A")])
    )
    assert deliver(stream_job, visit_edits=[edit(1, "A", 0, is_legacy=0)]).count() == 1
    assert plans and not [
        plan for plan in plans if "is_goal" in plan or "Aggregate" in plan
    ]


def test_uses_rocksdb_state_store_regardless_of_session_config(spark, deliver, output):
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    deliver(edits.track_latest_visits, visit_edits=[edit(1, "A", 0)])
    assert "RocksDB" in Path(output, "_checkpoints/latest_visit/offsets/0").read_text()
    assert "RocksDB" not in spark.conf.get(provider_key)


def test_comfort_score_requires_noon_and_dusk_and_updates_on_higher_reading(deliver):
    stream_job = weather.track_comfort_scores
    assert deliver(
        stream_job, weather_noon=[], weather_dusk=[metro("A", **year([40.0]))]
    ).isEmpty()
    assert collect_rows(
        deliver(stream_job, weather_noon=[metro("A", **year([50.0]))])
    ) == [("AA", "A", "jan", 50.0, 40.0, 0.5)]
    assert collect_rows(
        deliver(stream_job, weather_noon=[metro("A", **year([70.0]))])
    ) == [("AA", "A", "jan", 70.0, 40.0, 0.83)]
