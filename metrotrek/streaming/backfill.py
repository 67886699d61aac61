"""Backfill the streaming tables from historical data.

Each job replays historical rows, unchanged, into a landing folder in ``deliveries`` batches. After each batch
the stream resumes from its checkpoint, processes the available data and stops, as in a scheduled run. The live
feed can then continue with the same output folder.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from metrotrek.operators.edits import split_by_arrival
from metrotrek.sources.schemas import WEATHER_SHEETS
from metrotrek.sources.sheets import Sheets
from metrotrek.sources.storage import run_concurrently, resolve_output_folder
from metrotrek.streaming import edits, weather

Tracker = Callable[..., DataFrame]


def stream_edit_ingest(
    spark: SparkSession, source: str, output: str | None = None, *, deliveries: int = 2
) -> DataFrame:
    """Ingest the edit log exactly once, quarantining edits with missing keys and flagging late arrivals."""
    return _replay_edits(spark, source, output, deliveries, edits.land_edits)


def stream_latest_visit(
    spark: SparkSession, source: str, output: str | None = None, *, deliveries: int = 2
) -> DataFrame:
    """Backfill each metro's latest visit record from the edit log."""
    return _replay_edits(spark, source, output, deliveries, edits.track_latest_visits)


def stream_daily_state_activity(
    spark: SparkSession, source: str, output: str | None = None, *, deliveries: int = 2
) -> DataFrame:
    """Backfill edit and metro counts by state and day from the edit log."""
    return _replay_edits(spark, source, output, deliveries, edits.track_daily_activity)


def stream_edit_sessions(
    spark: SparkSession, source: str, output: str | None = None, *, deliveries: int = 2
) -> DataFrame:
    """Backfill each metro's edit sessions, in which consecutive edits are at most 30 minutes apart."""
    return _replay_edits(spark, source, output, deliveries, edits.track_edit_sessions)


def stream_new_goal_visits(
    spark: SparkSession, source: str, output: str | None = None, *, deliveries: int = 2
) -> DataFrame:
    """Backfill first visits to previously unvisited goal metros from the edit log."""
    return _replay_edits(
        spark,
        source,
        output,
        deliveries,
        partial(edits.track_new_goal_visits, source=source),
    )


def stream_comfort_scores(
    spark: SparkSession, source: str, output: str | None = None, *, deliveries: int = 2
) -> DataFrame:
    """Backfill monthly comfort scores. Noon and dusk rows have no arrival order, so they are batched by hash."""
    sheets = Sheets(spark, source).check(WEATHER_SHEETS)
    batch_index = pmod(xxhash64("*"), lit(deliveries))
    batches = [
        {name: sheets[name].filter(batch_index == i) for name in WEATHER_SHEETS}
        for i in range(deliveries)
    ]
    return _replay(spark, output, batches, weather.track_comfort_scores)


def _replay_edits(
    spark: SparkSession,
    source: str,
    output: str | None,
    deliveries: int,
    run_stream: Tracker,
) -> DataFrame:
    batches = split_by_arrival(Sheets(spark, source)["visit_edits"], deliveries)
    return _replay(
        spark, output, [{"visit_edits": batch} for batch in batches], run_stream
    )


def _replay(
    spark: SparkSession,
    output: str | None,
    batches: Sequence[Mapping[str, DataFrame]],
    run_stream: Tracker,
) -> DataFrame:
    if not batches:
        raise ValueError("At least one delivery is needed")
    output = resolve_output_folder(spark, output)
    landing = f"{output}/landing"
    for batch in batches:
        writes = [
            partial(df.write.parquet, f"{landing}/{name}", mode="append")
            for name, df in batch.items()
        ]
        run_concurrently(spark, *writes)
        result_df = run_stream(spark, landing=landing, output=output)
    return result_df
