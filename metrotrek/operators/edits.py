"""Operators for the visit sheet's change log. Merge results are independent of arrival order and batching."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from metrotrek.functions.dates import seconds_between
from metrotrek.operators.joins import has_key, union_all
from metrotrek.operators.ordering import with_lead
from metrotrek.sources.schemas import METRO_KEY, VISIT_FIELDS

LATE_AFTER_SECONDS = 24 * 3600
EDIT_ORDER = ["edited_at", "edit_id"]


def is_delete() -> Column:
    """Return whether the edit is a delete. All other edit kinds are upserts."""
    return col("edit_kind") == "delete"


def records_visit() -> Column:
    """Return whether the edit marks its metro as visited."""
    return ~is_delete() & isnotnull("is_legacy")


def is_late() -> Column:
    """Return whether the edit arrived in the log more than a day after it was made."""
    return seconds_between("edited_at", "synced_at") > LATE_AFTER_SECONDS


def split_by_arrival(edits: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split the log into ``num_batches`` batches of roughly equal size, in arrival order."""
    quantiles = [index / num_batches for index in range(1, num_batches)]
    if not quantiles:
        return [edits]
    cutoff_micros = edits.agg(
        percentile_approx(unix_micros("synced_at"), quantiles, 100)
    ).first()[0] or [0] * len(quantiles)
    cutoff_filters = [
        col("synced_at") <= timestamp_micros(lit(cutoff)) for cutoff in cutoff_micros
    ]
    return [
        edits.filter(current & ~previous)
        for previous, current in zip(
            [lit(False), *cutoff_filters], [*cutoff_filters, lit(True)]
        )
    ]


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return each metro's latest edit and ``edits`` count. Deletes become ``is_deleted`` tombstones with null fields."""
    fields = [when(~is_delete(), col(name)).alias(name) for name in VISIT_FIELDS]
    latest = F.max(struct(*EDIT_ORDER, is_delete().alias("is_deleted"), *fields))
    return (
        edits.filter(has_key(METRO_KEY))
        .groupBy(*METRO_KEY)
        .agg(count("*").alias("edits"), latest.alias("latest"))
        .select(*METRO_KEY, "edits", "latest.*")
    )


def filter_newer_edits(latest_edits: DataFrame, target: DataFrame) -> DataFrame:
    """Keep edits that are newer than the last edit, if any, applied to their metro's row in ``target``."""
    applied_edits = target.filter("edit_id IS NOT NULL").select(
        *METRO_KEY, struct(*EDIT_ORDER).alias("applied")
    )
    is_newer = isnull("applied") | (struct(*EDIT_ORDER) > col("applied"))
    return (
        latest_edits.join(applied_edits, METRO_KEY, "left")
        .filter(is_newer)
        .drop("applied")
    )


def edits_to_versions(edits: DataFrame) -> DataFrame:
    """Convert edits to SCD Type 2 versions with a null ``valid_to``. Deletes are included to close the prior version."""
    return edits.filter(has_key(METRO_KEY)).select(
        "edit_id",
        *METRO_KEY,
        *VISIT_FIELDS,
        is_delete().alias("is_deleted"),
        col("edited_at").alias("valid_from"),
        lit(None).cast("timestamp").alias("valid_to"),
    )


def get_version_upserts(
    incoming_versions: DataFrame, stored_versions: DataFrame
) -> DataFrame:
    """Return the rows to upsert: new versions, plus stored versions of the same metros whose ``valid_to`` changes."""
    group_columns = [name for name in incoming_versions.columns if name != "valid_to"]
    versions = (
        union_all(
            [incoming_versions, stored_versions.withColumn("is_stored", lit(True))]
        )
        .groupBy(*group_columns)
        .agg(
            F.max("valid_to").alias("stored_to"), F.max("is_stored").alias("is_stored")
        )
    )
    end_dated_versions = with_lead(
        versions, METRO_KEY, ["valid_from", "edit_id"], "valid_from", "valid_to"
    )
    return end_dated_versions.filter(
        "is_stored IS NULL OR valid_to IS DISTINCT FROM stored_to"
    ).select(*incoming_versions.columns)
