"""Incrementally update tables from the stream of visit edits.

Each job reads the unprocessed files in ``landing/visit_edits``, updates its table in ``output`` and returns
the table. No watermark is set: duplicates must be detected and late edits counted however late they arrive,
so keys are never evicted from state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    isnotnull,
    lit,
    struct,
    when,
)

from metrotrek.functions.dates import utc_day
from metrotrek.operators.edits import (
    EDIT_ORDER,
    get_latest_edits,
    is_delete,
    is_late,
    records_visit,
)
from metrotrek.operators.joins import has_key
from metrotrek.operators.metros import get_unvisited_goals, with_region
from metrotrek.operators.sessions import (
    SESSION_KEY,
    get_session_upserts,
    build_session_fragments,
)
from metrotrek.sources.batch_table import BatchTable
from metrotrek.sources.schemas import METRO_KEY, VISIT_FIELDS
from metrotrek.sources.sheets import Sheets
from metrotrek.sources.storage import materialize
from metrotrek.streaming.runner import read_stream, stream_to_table, stream_to_handler


def land_edits(spark: SparkSession, landing: str, output: str) -> DataFrame:
    """Append each edit and its status exactly once to ``edits``, or to ``quarantine/edits`` if its key is missing."""
    status = (
        when(~has_key(METRO_KEY), "rejected")
        .when(col("synced_at") < col("edited_at"), "clock_ahead")
        .when(is_late(), "late")
        .otherwise("on_time")
    )
    edits_df = _read_deduplicated_edits(spark, landing).withColumns(
        {"edit_day": utc_day("edited_at"), "status": status}
    )
    accepted_table = BatchTable(spark, f"{output}/edits")
    rejected_table = BatchTable(spark, f"{output}/quarantine/edits")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        accepted_table.apply(batch_df.filter("status != 'rejected'"), batch_id)
        rejected_table.apply(batch_df.filter("status = 'rejected'"), batch_id)

    stream_to_handler(edits_df, write_batch, f"{output}/_checkpoints/edits")
    stored_df = accepted_table.read().unionByName(rejected_table.read())
    return stored_df.select(
        "edit_id", *METRO_KEY, "edit_kind", "edited_at", "edit_day", "status"
    )


def track_latest_visits(spark: SparkSession, landing: str, output: str) -> DataFrame:
    """Update ``latest_visit`` with each metro's edit count and latest visit record, including deleted records."""
    table = BatchTable(spark, f"{output}/latest_visit", METRO_KEY)
    stream_to_table(
        get_latest_edits(_read_deduplicated_edits(spark, landing)),
        table,
        f"{output}/_checkpoints/latest_visit",
    )
    return table.read().select(
        *METRO_KEY, "edits", "edit_id", "edited_at", "is_deleted", *VISIT_FIELDS
    )


def track_daily_activity(spark: SparkSession, landing: str, output: str) -> DataFrame:
    """Update ``daily_activity`` with counts of edits, deletes, late edits and distinct metros by state and UTC edit day.

    Streaming aggregations do not support distinct counts, so each edit also emits a marker row for its metro
    and day with a null ``edit_id``. A single step deduplicates both edit and marker rows before aggregation.
    """
    edits_df = read_stream(spark, landing, "visit_edits").filter(has_key(METRO_KEY))
    exploded_df = edits_df.select(
        *METRO_KEY,
        utc_day("edited_at").alias("day"),
        explode(array("edit_id", lit(None))).alias("edit_id"),
        is_delete().alias("is_delete"),
        is_late().alias("is_late"),
    )
    is_edit = isnotnull("edit_id")
    daily_counts_df = (
        exploded_df.dropDuplicates([*METRO_KEY, "day", "edit_id"])
        .groupBy("state_id", "day")
        .agg(
            count_if(is_edit).alias("edits"),
            count_if(is_edit & col("is_delete")).alias("deletes"),
            count_if(~is_edit).alias("metros"),
            count_if(is_edit & col("is_late")).alias("late_edits"),
        )
    )
    table = BatchTable(spark, f"{output}/daily_activity", ["state_id", "day"])
    stream_to_table(daily_counts_df, table, f"{output}/_checkpoints/daily_activity")
    return table.read()


def track_edit_sessions(
    spark: SparkSession, landing: str, output: str, *, pause_minutes: int = 30
) -> DataFrame:
    """Sessionize each metro's edits into ``edit_sessions``, splitting on gaps longer than ``pause_minutes``.

    The table serves as state: each batch is merged with its metros' existing sessions. A late edit may merge two.
    """
    table = BatchTable(
        spark, f"{output}/edit_sessions", SESSION_KEY, bucket_by=METRO_KEY
    )
    gap_seconds = pause_minutes * 60

    def upsert_sessions(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = (
            table.read(matching=batch_df.select(*METRO_KEY).distinct())
            if batch_id
            else None
        )
        table.apply(
            get_session_upserts(
                build_session_fragments(batch_df, gap_seconds), existing_df, gap_seconds
            ),
            batch_id,
        )

    valid_df = _read_deduplicated_edits(spark, landing).filter(has_key(METRO_KEY))
    stream_to_handler(valid_df, upsert_sessions, f"{output}/_checkpoints/edit_sessions")
    return table.read().filter("NOT is_absorbed").drop("is_absorbed")


def track_new_goal_visits(
    spark: SparkSession, source: str, landing: str, output: str
) -> DataFrame:
    """Update ``new_goal_visits`` with the first edit recording a visit to each goal the sheets list as unvisited.

    The stream is aggregated to one row per metro before the join to avoid skew from frequently edited metros.
    Unvisited goals are materialized once per run and reused across micro-batches.
    """
    sheets = Sheets(spark, source)
    goals_df = get_unvisited_goals(sheets["msa_roster"], sheets["msa_visit"]).select(
        *METRO_KEY
    )
    goals_df = materialize(with_region(goals_df, sheets["area_state"]))
    first_visits_df = (
        read_stream(spark, landing, "visit_edits")
        .filter(has_key(METRO_KEY) & records_visit())
        .groupBy(*METRO_KEY)
        .agg(F.min(struct(*EDIT_ORDER)).alias("first"))
    )
    table = BatchTable(spark, f"{output}/new_goal_visits", METRO_KEY)

    def upsert_goal_visits(batch_df: DataFrame, batch_id: int) -> None:
        table.apply(
            batch_df.join(goals_df, METRO_KEY).select(
                *METRO_KEY, "region_id", "first.edit_id", "first.edited_at"
            ),
            batch_id,
        )

    stream_to_handler(
        first_visits_df, upsert_goal_visits, f"{output}/_checkpoints/new_goal_visits"
    )
    return table.read()


def _read_deduplicated_edits(spark: SparkSession, landing: str) -> DataFrame:
    return read_stream(spark, landing, "visit_edits").dropDuplicates(["edit_id"])
