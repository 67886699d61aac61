"""Ingest sheets and CSV exports into tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, lit, trim, when

from metrotrek.functions.cells import typed_number
from metrotrek.functions.dates import MONTHS
from metrotrek.operators.cities import cast_roster_flags
from metrotrek.operators.joins import union_all
from metrotrek.operators.quality import profile_columns
from metrotrek.sources.csv_files import read_csv, write_csv
from metrotrek.sources.schemas import MAIN_JOB_COLUMNS, WORKBOOK_SHEETS
from metrotrek.sources.sheets import Sheets, find_invalid_cells, conform
from metrotrek.sources.storage import (
    run_concurrently,
    resolve_output_folder,
    temporary_table,
    write_table,
)


def sheet_import(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the ten sheets as typed tables, and report each column's data type, row count and null count.

    Cells that cannot be cast to their column's type become null and are written to ``quarantine/cells``.
    """
    sheets = Sheets(spark, source, without=MAIN_JOB_COLUMNS).check(WORKBOOK_SHEETS)
    output = resolve_output_folder(spark, output)
    sheets.protect_from(output)

    def write_and_profile(name: str) -> DataFrame:
        written_df = write_table(sheets[name], f"{output}/{name}.parquet")
        return profile_columns(written_df).select(lit(name).alias("sheet"), "*")

    quarantine_task = partial(sheets.quarantine_bad_cells, output)
    return union_all(
        run_concurrently(
            spark,
            *[partial(write_and_profile, name) for name in WORKBOOK_SHEETS],
            quarantine_task,
        )[:-1]
    )


def load_climate_csv(
    spark: SparkSession, files: str, output: str | None = None
) -> DataFrame:
    """Load wide climate CSV files and unpivot to one observation per row and month, with status ok, blank or bad.

    Writes ``climate_observation``, and the invalid cells with their raw text to ``quarantine/climate_cells``.
    """
    output = resolve_output_folder(spark, output)
    wide_df = conform(read_csv(spark, files), "city_climate")
    status = (
        when(isnotnull("value"), "ok")
        .when(trim("text") != "", "bad")
        .otherwise("blank")
    )
    long_df = (
        wide_df.unpivot(
            ["id_city", "id_state", "variable"], list(MONTHS), "month", "text"
        )
        .withColumn("value", typed_number("text"))
        .withColumn("status", status)
    )
    # Keep the raw text of invalid cells in the output table to avoid parsing the files twice.
    observations = long_df.withColumn("text", when(col("status") == "bad", col("text")))
    written_df = write_table(observations, f"{output}/climate_observation")
    write_table(
        written_df.filter("status = 'bad'").drop("value", "status"),
        f"{output}/quarantine/climate_cells",
    )
    return written_df.drop("text")


def load_roster_csv(
    spark: SparkSession, files: str, output: str | None = None
) -> DataFrame:
    """Load roster CSV files, preserving text values and casting flags to boolean.

    Writes rows with a complete key to ``roster`` and the rest to ``quarantine/roster``, and returns both.
    Unparseable numbers become null and are written to ``quarantine/cells``. The files are parsed only once.
    """
    output = resolve_output_folder(spark, output)
    with temporary_table(read_csv(spark, files, keep_empty_text=True)) as raw_df:
        roster = cast_roster_flags(conform(raw_df, "msa_roster"))
        flagged_df = roster.withColumn(
            "accepted", expr("(msa_id != '' AND state_id != '') IS TRUE")
        )
        accepted, rejected, _ = run_concurrently(
            spark,
            partial(write_table, flagged_df.filter("accepted"), f"{output}/roster"),
            partial(
                write_table,
                flagged_df.filter("NOT accepted"),
                f"{output}/quarantine/roster",
            ),
            partial(
                write_table,
                find_invalid_cells(raw_df, "msa_roster"),
                f"{output}/quarantine/cells",
            ),
        )
    return union_all([accepted, rejected])


def climate_csv_ingest(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export the climate table as spreadsheet-style CSV files and load them as monthly observations."""
    output = resolve_output_folder(spark, output)
    files = f"{output}/export/city_climate.csv"
    write_csv(Sheets(spark, source)["city_climate"], files, spreadsheet_style=True)
    return load_climate_csv(spark, files, output)


def roster_csv_ingest(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export the roster as CSV files and load them, quarantining rows with an incomplete key."""
    output = resolve_output_folder(spark, output)
    files = f"{output}/export/msa_roster.csv"
    write_csv(Sheets(spark, source)["msa_roster"], files)
    return load_roster_csv(spark, files, output)
