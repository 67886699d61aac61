"""Build the main dataset in resumable stages, so an interrupted run loses only the stage in progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from metrotrek.operators.cities import build_state_table
from metrotrek.operators.joins import union_all
from metrotrek.operators.weather import build_score_matrix
from metrotrek.plans.datasets.main import (
    MAIN_SHEETS,
    deduplicate_goals,
    build_sorted_cities,
    quarantine_duplicate_goals,
)
from metrotrek.sources.sheets import Sheets
from metrotrek.sources.stages import Stage, StageStore
from metrotrek.sources.storage import run_concurrently, resolve_output_folder


def build_main_stages(
    spark: SparkSession, source: str, output: str | None = None, strict: bool = False
) -> list[Stage]:
    """Return the main dataset's stages in order. The city stage also writes the quarantine tables to ``output``."""
    sheets = Sheets(spark, source).check(MAIN_SHEETS)

    def validate_and_build_cities() -> DataFrame:
        goals = deduplicate_goals(sheets, strict)
        output_folder = resolve_output_folder(spark, output)
        run_concurrently(
            spark,
            lambda: quarantine_duplicate_goals(goals, output_folder),
            lambda: sheets.quarantine_bad_cells(output_folder),
        )
        return build_sorted_cities(sheets, goals)

    return [
        Stage(
            "weather_score",
            lambda: build_score_matrix(sheets["weather_noon"], sheets["weather_dusk"]),
        ),
        Stage("city", validate_and_build_cities),
        Stage(
            "state",
            lambda cities: build_state_table(cities, sheets["area_state"]),
            needs=["city"],
        ),
    ]


def main_dataset_resume(
    spark: SparkSession, source: str, output: str | None = None, *, strict: bool = False
) -> DataFrame:
    """Build the main dataset tables that are missing from the output folder.

    Returns each table's row count by state, with the number of the run that completed it. Completed tables are
    not rebuilt even if the sheets have changed, so new input needs a new output folder. Duplicate goal rows are
    written to ``quarantine/goal_copies`` or, with ``strict``, fail the run before the city table is built.
    """
    output = resolve_output_folder(spark, output)
    store = StageStore(spark, output)
    stages = build_main_stages(spark, source, output, strict)
    store.run(stages)
    stage_rows = union_all(
        store.read(stage.product).select(
            lit(stage.product).alias("product"),
            "state_id",
            lit(store.completed_in(stage.product)).alias("built_in_run"),
        )
        for stage in stages
    )
    return stage_rows.groupBy("product", "state_id").agg(
        count("*").alias("row_count"), F.max("built_in_run").alias("built_in_run")
    )
