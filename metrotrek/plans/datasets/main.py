"""The main dataset: weather scores, goal cities and their state-level rollup.

Duplicate join keys in the sheets are not removed, so they cause join fan-out. Two optional checks can fail a job
before it writes any output: ``strict`` for duplicate goal rows and ``unique_keys`` for duplicate keys.

With ``added_columns``, user-added columns in the roster, coordinate and visit sheets pass through to the city
table, and those in the state list pass through to the state table. Disable ``multi_line`` for large CSV exports
without embedded line breaks to make the files splittable.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from metrotrek.functions.comfort import SCORE_COLD, SCORE_HOT
from metrotrek.operators import cities
from metrotrek.operators.joins import union_all
from metrotrek.operators.ordering import sort_by_key
from metrotrek.operators.places import cast_region_flags
from metrotrek.operators.quality import (
    find_duplicate_keys_by_sheet,
    require_no_duplicates,
    require_unique_keys,
    deduplicate_with_counts,
)
from metrotrek.operators.weather import build_score_matrix
from metrotrek.sources.schemas import METRO_KEY, METRO_DETAIL_SHEETS, WEATHER_SHEETS
from metrotrek.sources.sheets import Sheets
from metrotrek.sources.storage import (
    run_concurrently,
    materialize,
    resolve_output_folder,
    write_table,
)

log = logging.getLogger(__name__)

MAIN_SHEETS = ["area_region", "area_state", "msa_roster", *METRO_DETAIL_SHEETS]
_CITY_SHEETS = ["msa_roster", "msa_lonlat", "msa_visit", "area_state"]


def main_dataset_build(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    strict: bool = False,
    unique_keys: bool = False,
    added_columns: bool = False,
    multi_line: bool = True,
) -> DataFrame:
    """Build the main dataset from seven sheets and return the state table.

    Writes ``weather_score``, ``city``, ``state``, ``region``, ``stage_counters``, ``repeated_weather_keys``,
    ``quarantine/goal_copies`` and ``quarantine/cells`` (unparseable cells), overwriting any previous versions.
    """
    sheets = _validate_sheets(
        Sheets(spark, source, keep_added=added_columns, multi_line=multi_line),
        MAIN_SHEETS,
        unique_keys,
    )
    goals = deduplicate_goals(sheets, strict)
    output = resolve_output_folder(spark, output)

    def report_counters() -> None:
        counters = write_table(
            _compute_stage_counters(sheets, goals), f"{output}/stage_counters"
        )
        log.info("City compilation: %s", counters.first().asDict())

    states, *_ = run_concurrently(
        spark,
        lambda: _write_states(sheets, goals, output),
        report_counters,
        lambda: _write_scores(sheets, output, SCORE_COLD, SCORE_HOT),
        lambda: write_table(
            cast_region_flags(sheets["area_region"]), f"{output}/region"
        ),
        lambda: sheets.quarantine_bad_cells(output),
    )
    return states


def city_and_state_tables(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    strict: bool = False,
    added_columns: bool = False,
) -> DataFrame:
    """Write the main job's ``city`` and ``state`` tables and return the latter. Requires no weather data."""
    sheets = Sheets(spark, source, keep_added=added_columns).check(_CITY_SHEETS)
    return _write_states(
        sheets, deduplicate_goals(sheets, strict), resolve_output_folder(spark, output)
    )


def comfort_score_matrix(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    cold: float = SCORE_COLD,
    hot: float = SCORE_HOT,
    unique_keys: bool = False,
) -> DataFrame:
    """Score each metro and month by the fraction of the noon-to-dusk range that lies within the comfort limits.

    Writes ``weather_score`` and ``repeated_weather_keys``, the duplicate keys that cause join fan-out in the scores.
    """
    sheets = _validate_sheets(Sheets(spark, source), WEATHER_SHEETS, unique_keys)
    return _write_scores(sheets, resolve_output_folder(spark, output), cold, hot)


def goal_city_table(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    strict: bool = False,
    unique_keys: bool = False,
) -> DataFrame:
    """Build the goal city table with coordinates, visit details, visited flags and region.

    Writes ``city`` sorted by key. Identical goal rows are deduplicated and recorded in ``quarantine/goal_copies``.
    """
    sheets = _validate_sheets(Sheets(spark, source), _CITY_SHEETS, unique_keys)
    return _write_cities(
        sheets, deduplicate_goals(sheets, strict), resolve_output_folder(spark, output)
    )


def city_stage_counters(spark: SparkSession, source: str) -> DataFrame:
    """Return row counts for each stage of the city table build as a data quality report."""
    sheets = Sheets(spark, source).check(_CITY_SHEETS)
    return _compute_stage_counters(
        sheets, cities.filter_goal_rows(sheets["msa_roster"]).distinct()
    )


def roster_duplicate_gate(
    spark: SparkSession, source: str, output: str | None = None, *, strict: bool = False
) -> DataFrame:
    """Check the goal roster for duplicate rows.

    Writes duplicates and their counts to ``repeated_goals``. With ``strict``, the job then fails if any exist.
    """
    goals = cities.filter_goal_rows(Sheets(spark, source)["msa_roster"])
    duplicates = write_table(
        deduplicate_with_counts(goals).filter("copies > 1"),
        f"{resolve_output_folder(spark, output)}/repeated_goals",
    )
    if strict:
        require_no_duplicates(duplicates, "goal rows")
    return union_all(
        [goals.selectExpr("1 AS goal"), duplicates.select("copies")]
    ).selectExpr(
        "count(goal) AS goal_rows",
        "count(goal) - zeroifnull(sum(copies - 1)) AS distinct_rows",
        "count(copies) AS repeated_groups",
        "count(copies) = 0 AS passed",
    )


def deduplicate_goals(sheets: Sheets, strict: bool) -> DataFrame:
    """Return distinct goal rows with a ``_copies`` count, materialized so that full rows are shuffled only once."""
    goals = materialize(
        deduplicate_with_counts(
            cities.filter_goal_rows(sheets["msa_roster"]), "_copies"
        )
    )
    if strict:
        require_no_duplicates(goals.filter("_copies > 1"), "goal rows")
    return goals


def quarantine_duplicate_goals(goals: DataFrame, output: str) -> None:
    """Write goals that had duplicates to quarantine, with their ``surplus_copies`` count."""
    duplicates = (
        goals.filter("_copies > 1")
        .withColumn("surplus_copies", col("_copies") - 1)
        .drop("_copies")
    )
    write_table(duplicates, f"{output}/quarantine/goal_copies")


def build_sorted_cities(sheets: Sheets, goals: DataFrame) -> DataFrame:
    """Build the city table from the deduplicated goals, sorted by metro key for writing."""
    city_table = cities.build_city_table(
        goals.drop("_copies"),
        sheets["msa_lonlat"],
        sheets["msa_visit"],
        sheets["area_state"],
    )
    return sort_by_key(city_table, METRO_KEY)


def _validate_sheets(
    sheets: Sheets, sheet_names: Sequence[str], unique_keys: bool
) -> Sheets:
    sheets.check(sheet_names)
    if unique_keys:
        require_unique_keys(
            {name: sheets[name] for name in sheet_names if name in METRO_DETAIL_SHEETS},
            METRO_KEY,
        )
    return sheets


def _write_cities(sheets: Sheets, goals: DataFrame, output: str) -> DataFrame:
    city_table, _ = run_concurrently(
        sheets.spark,
        lambda: write_table(build_sorted_cities(sheets, goals), f"{output}/city"),
        lambda: quarantine_duplicate_goals(goals, output),
    )
    return city_table


def _write_states(sheets: Sheets, goals: DataFrame, output: str) -> DataFrame:
    city_table = _write_cities(sheets, goals, output)
    return write_table(
        cities.build_state_table(city_table, sheets["area_state"]), f"{output}/state"
    )


def _write_scores(sheets: Sheets, output: str, cold: float, hot: float) -> DataFrame:
    def report_duplicate_keys() -> None:
        path = f"{output}/repeated_weather_keys"
        if count := write_table(
            find_duplicate_keys_by_sheet(
                {name: sheets[name] for name in WEATHER_SHEETS}, METRO_KEY
            ),
            path,
        ).count():
            log.warning(
                "%d keys repeat in the weather sheets and multiply their scores; see %s",
                count,
                path,
            )

    def write_score_matrix() -> DataFrame:
        scores = build_score_matrix(
            sheets["weather_noon"], sheets["weather_dusk"], cold, hot
        )
        return write_table(scores, f"{output}/weather_score")

    return run_concurrently(sheets.spark, write_score_matrix, report_duplicate_keys)[0]


def _compute_stage_counters(sheets: Sheets, goals: DataFrame) -> DataFrame:
    roster, *lookup_tables = (sheets[name] for name in _CITY_SHEETS)
    return cities.stage_counters(roster, goals, *lookup_tables)
