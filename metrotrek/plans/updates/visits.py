"""Incrementally update the visit table and its history from the edit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from metrotrek.operators.edits import (
    split_by_arrival,
    edits_to_versions,
    get_version_upserts,
    get_latest_edits,
    filter_newer_edits,
)
from metrotrek.operators.joins import has_key
from metrotrek.sources.batch_table import BatchTable
from metrotrek.sources.schemas import METRO_KEY, VISIT_FIELDS
from metrotrek.sources.sheets import Sheets
from metrotrek.sources.storage import (
    run_concurrently,
    resolve_output_folder,
    write_table,
)


class VisitTable:
    """The persisted visit sheet. Deletes leave a tombstone so a late-arriving older edit cannot restore the row."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = BatchTable(spark, path, METRO_KEY, bucket_by=METRO_KEY)

    def load(self, sheet: DataFrame) -> None:
        """Overwrite the table with the contents of the sheet."""
        default_exprs = [
            "timestamp(NULL) AS edited_at",
            "bigint(NULL) AS edit_id",
            "false AS is_deleted",
        ]
        self._table.replace(sheet.selectExpr(*METRO_KEY, *default_exprs, *VISIT_FIELDS))

    def merge(self, edits: DataFrame) -> None:
        """Merge a batch of edits, ignoring any that are not newer than the existing row."""
        latest_edits = get_latest_edits(edits).drop("edits")
        self._table.apply(
            filter_newer_edits(
                latest_edits,
                self._table.read(matching=edits.select(*METRO_KEY).distinct()),
            )
        )

    def read(self) -> DataFrame:
        """Return the current rows, each with the ``edit_id`` that wrote it (null if never edited)."""
        return (
            self._table.read()
            .filter("NOT is_deleted")
            .select(*METRO_KEY, *VISIT_FIELDS, "edit_id")
        )


class VisitHistory:
    """SCD Type 2 history: every version of each metro's visit record, with its validity period."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = BatchTable(
            spark, path, [*METRO_KEY, "edit_id"], bucket_by=METRO_KEY
        )

    def merge(self, edits: DataFrame) -> None:
        """Merge a batch of edits, rewriting only the existing versions whose validity periods they shorten."""
        incoming = edits_to_versions(edits)
        is_first_batch = self._table.last_batch < 0
        existing = (
            incoming.limit(0)
            if is_first_batch
            else self._table.read(matching=incoming.select(*METRO_KEY).distinct())
        )
        self._table.apply(get_version_upserts(incoming, existing))

    def read(self) -> DataFrame:
        """Return one version per edit, excluding deletes."""
        versions = self._table.read().filter("NOT is_deleted").drop("is_deleted")
        return versions.withColumn("is_current", isnull("valid_to"))


def visit_sheet_merge(
    spark: SparkSession, source: str, output: str | None = None, *, batches: int = 2
) -> DataFrame:
    """Write the visit sheet to ``visit`` and merge the log of upserts and deletes into it in batches.

    Edits with an incomplete key are written to ``quarantine/edits``.
    """
    sheets = Sheets(spark, source)
    output = resolve_output_folder(spark, output)
    edits = sheets["visit_edits"]
    table = VisitTable(spark, f"{output}/visit")
    edit_batches, *_ = run_concurrently(
        spark,
        lambda: split_by_arrival(edits, batches),
        lambda: table.load(sheets["msa_visit"]),
        lambda: write_table(
            edits.filter(~has_key(METRO_KEY)), f"{output}/quarantine/edits"
        ),
    )
    for batch in edit_batches:
        table.merge(batch)
    return table.read()


def visit_history_versions(
    spark: SparkSession, source: str, output: str | None = None, *, batches: int = 2
) -> DataFrame:
    """Build ``visit_history`` from the edit log in arrival order, correcting validity periods for late edits."""
    history = VisitHistory(
        spark, f"{resolve_output_folder(spark, output)}/visit_history"
    )
    for batch in split_by_arrival(Sheets(spark, source)["visit_edits"], batches):
        history.merge(batch)
    return history.read()
