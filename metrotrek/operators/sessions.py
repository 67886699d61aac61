"""Incremental sessionization of edits, using fragments that can be merged in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnull, lit, when

from metrotrek.functions.dates import seconds_between, time_bucket
from metrotrek.sources.schemas import METRO_KEY

SESSION_KEY = [*METRO_KEY, "session_start"]


def build_session_fragments(edits_df: DataFrame, gap_seconds: int) -> DataFrame:
    """Aggregate deduplicated edits into one fragment per metro and time bucket of ``gap_seconds``.

    Edits in the same bucket always share a session, so even a high-volume metro has only one fragment per bucket.
    """
    return (
        edits_df.groupBy(
            *METRO_KEY, time_bucket("edited_at", gap_seconds).alias("slot")
        )
        .agg(
            F.min("edited_at").alias("session_start"),
            F.max("edited_at").alias("session_end"),
            count("*").alias("edits"),
            F.max("photo_count").alias("max_photo_count"),
        )
        .drop("slot")
    )


def get_session_upserts(
    fragments_df: DataFrame, existing_df: DataFrame | None, gap_seconds: int
) -> DataFrame:
    """Merge new fragments with their metros' existing sessions and return the rows to upsert.

    The result contains new and updated sessions, plus existing sessions that were merged into an earlier one,
    which are flagged ``is_absorbed``.
    """
    intervals_df = fragments_df.withColumn("is_new", lit(True))
    if existing_df is not None:
        intervals_df = intervals_df.unionByName(
            existing_df.filter("NOT is_absorbed").withColumnRenamed(
                "is_absorbed", "is_new"
            )
        )
    metro_window = Window.partitionBy(*METRO_KEY).orderBy("session_start", "is_new")
    max_previous_end = F.max("session_end").over(
        metro_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_session = isnull("reached") | (
        seconds_between("reached", "session_start") > gap_seconds
    )
    intervals_df = intervals_df.withColumn("reached", max_previous_end)
    intervals_df = intervals_df.withColumn(
        "opened", F.max(when(starts_session, col("session_start"))).over(metro_window)
    )
    sessions_df = (
        intervals_df.groupBy(*METRO_KEY, col("opened").alias("session_start"))
        .agg(
            F.max("session_end").alias("session_end"),
            F.sum("edits").alias("edits"),
            F.max("max_photo_count").alias("max_photo_count"),
            bool_or("is_new").alias("is_new"),
        )
        .filter("is_new")
        .select(*fragments_df.columns, lit(False).alias("is_absorbed"))
    )
    if existing_df is None:
        return sessions_df
    absorbed_df = intervals_df.filter("NOT is_new AND opened < session_start")
    return sessions_df.unionByName(
        absorbed_df.select(*fragments_df.columns, lit(True).alias("is_absorbed"))
    )
