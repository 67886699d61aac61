"""Incrementally maintain each state's count of visited goals from monthly batches of edits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    trunc,
    xxhash64,
    zeroifnull,
)

from metrotrek.functions.dates import utc_day
from metrotrek.operators.edits import EDIT_ORDER, records_visit
from metrotrek.operators.joins import has_key, union_all
from metrotrek.operators.metros import get_goal_metros, with_visited
from metrotrek.sources.batch_table import BatchTable
from metrotrek.sources.folders import Folder
from metrotrek.sources.schemas import METRO_KEY
from metrotrek.sources.sheets import Sheets
from metrotrek.sources.storage import run_concurrently, resolve_output_folder


class StateProgress:
    """Maintains each goal's ``history`` and the month-end counts per state.

    A history lists the edit in effect from each month onward. It starts with the baseline entry from the sheet, which
    has a null month and sorts before any edit. A batch rewrites only the histories it changes and adds their deltas
    (``effects``) to the counts of the affected months, so batches can be out of order, partial or replayed.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._status = BatchTable(
            spark, f"{folder}/goal_status", METRO_KEY, bucket_by=METRO_KEY
        )
        self._counts = BatchTable(
            spark, f"{folder}/state_progress", ["batch_month", "state_id"]
        )
        self._applied = Folder(spark, f"{folder}/_applied")

    def start(self, roster: DataFrame, visits: DataFrame) -> None:
        """Write the baseline histories and counts from the sheets, unless already initialized."""
        baseline_sql = "struct(timestamp(NULL) AS edited_at, bigint(NULL) AS edit_id, int(is_visited) AS visited)"
        history_sql = (
            f"array(struct(date(NULL) AS month, {baseline_sql} AS edit)) AS history"
        )
        goals = with_visited(get_goal_metros(roster), visits).selectExpr(
            *METRO_KEY, history_sql
        )
        self._status.apply(
            goals.withColumn("effects", expr(_build_count_deltas_sql("history", 1))), 0
        )
        visited_count = F.sum(expr("history[0].edit.visited"))
        counts = (
            self._status.read()
            .groupBy("state_id")
            .agg(count("*").alias("goals"), visited_count.alias("visited"))
        )
        self._counts.apply(
            counts.selectExpr(
                "date(NULL) AS batch_month", "*", "visited AS visited_change"
            ),
            0,
        )

    def refresh(self, edits: DataFrame, month: dt.date, checksum: str) -> None:
        """Apply the edits that arrived in the month starting on ``month``, unless ``checksum`` was already applied."""
        if self._applied.holds(f"{month}_{checksum}"):
            return
        existing = self._status.read(matching=edits.select(*METRO_KEY).distinct())
        self._status.apply(_get_changed_goals(existing, edits, month))
        # A previous run may have failed between the two commits, so apply every batch missing from the counts.
        deltas = self._status.changes(self._counts.last_batch + 1).select(
            "state_id", inline("effects")
        )
        self._counts.apply(
            _with_effects(self._latest_counts(), deltas, month), self._status.last_batch
        )
        self._applied.mark(f"{month}_{checksum}")

    def read(self) -> DataFrame:
        """Return the month-end counts per state."""
        return self._latest_counts().filter("batch_month IS NOT NULL")

    def _latest_counts(self) -> DataFrame:
        """Read the latest batch of counts. Every batch covers all months, so this is the full table."""
        return self._counts.changes(self._counts.last_batch)


def state_progress_refresh(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Refresh each state's count of visited goals for every UTC month in which edits arrived.

    Writes ``goal_status`` and ``state_progress``. Each month is tracked by a checksum of its edit IDs, so a rerun on
    the same folder processes only the months with new edits, regardless of their position in the log.
    """
    sheets = Sheets(spark, source)
    edits = sheets["visit_edits"].filter(has_key(METRO_KEY))
    progress = StateProgress(spark, resolve_output_folder(spark, output))
    checksum_expr = F.sum(xxhash64("edit_id").cast("decimal(38)")).cast("string")
    monthly_checksums, _ = run_concurrently(
        spark,
        edits.groupBy(trunc(utc_day("synced_at"), "month")).agg(checksum_expr).collect,
        lambda: progress.start(sheets["msa_roster"], sheets["msa_visit"]),
    )
    for month, checksum in sorted(monthly_checksums):
        progress.refresh(_filter_by_arrival_month(edits, month), month, checksum)
    return progress.read()


def _get_changed_goals(
    existing: DataFrame, edits: DataFrame, month: dt.date
) -> DataFrame:
    """Return the updated histories and count deltas of the goals that this month's edits change.

    A goal changes if its latest edit is newer than all stored edits that had arrived by the end of the month.
    That edit also supersedes older edits that arrived in later months.
    """
    latest_edit = F.max(
        struct(*EDIT_ORDER, records_visit().cast("int").alias("visited"))
    )
    candidates = edits.groupBy(*METRO_KEY).agg(
        struct(lit(month).alias("month"), latest_edit.alias("edit")).alias("new")
    )
    retained_sql = "filter(history, old -> (old.month >= new.month AND old.edit <= new.edit) IS NOT TRUE)"
    return (
        existing.join(candidates, METRO_KEY)
        .filter("forall(history, old -> old.edit < new.edit OR old.month > new.month)")
        .withColumn("revised", expr(f"sort_array(array_append({retained_sql}, new))"))
        .selectExpr(
            *METRO_KEY,
            "revised AS history",
            f"concat({_build_count_deltas_sql('revised', 1)}, {_build_count_deltas_sql('history', -1)}) AS effects",
        )
    )


def _build_count_deltas_sql(history_col: str, sign: int) -> str:
    """Build SQL for a history's monthly deltas to its state's visited count, multiplied by ``sign``."""
    delta_sql = f"{sign} * (entry.edit.visited - zeroifnull(get({history_col}, place - 1).edit.visited))"
    return f"transform({history_col}, (entry, place) -> struct(entry.month AS batch_month, {delta_sql} AS visited_change))"


def _with_effects(counts: DataFrame, deltas: DataFrame, month: dt.date) -> DataFrame:
    month_placeholders = counts.filter("batch_month IS NULL").select(
        lit(month).alias("batch_month"), "state_id"
    )
    running_window = Window.partitionBy("state_id").orderBy("batch_month")
    return (
        union_all([counts, deltas, month_placeholders])
        .groupBy("batch_month", "state_id")
        .agg(
            F.max("goals").alias("goals"),
            zeroifnull(F.sum("visited_change")).alias("visited_change"),
        )
        .withColumns(
            {
                "goals": F.max("goals").over(running_window),
                "visited": F.sum("visited_change").over(running_window),
            }
        )
        .select(counts.columns)
    )


def _filter_by_arrival_month(edits: DataFrame, month: dt.date) -> DataFrame:
    """Return the edits synced in the given UTC month, using a plain timestamp range to allow predicate pushdown."""
    start = dt.datetime(month.year, month.month, 1, tzinfo=dt.timezone.utc)
    end = (start + dt.timedelta(days=31)).replace(day=1)
    return edits.filter((col("synced_at") >= start) & (col("synced_at") < end))
