"""The place and weather report: enriched places, monthly comfort penalties and top-ranked months."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc, lit, zeroifnull

from metrotrek.functions.cells import flag
from metrotrek.functions.comfort import PENALTY_COLD, PENALTY_HOT
from metrotrek.functions.dates import month_number
from metrotrek.operators import places
from metrotrek.operators.ordering import with_row_number
from metrotrek.operators.weather import build_penalty_table
from metrotrek.sources.schemas import (
    HOME_METRO,
    MAIN_JOB_COLUMNS,
    METRO_KEY,
    TRIP_SHEETS,
    WORKBOOK_SHEETS,
)
from metrotrek.sources.sheets import Sheets
from metrotrek.sources.storage import (
    run_concurrently,
    write_with_metrics,
    resolve_output_folder,
    write_table,
)

log = logging.getLogger(__name__)

_MAX_IDS_IN_WARNING = 20


def place_weather_report_build(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    metro: str = HOME_METRO,
    top: int = 20,
) -> DataFrame:
    """Build place and weather tables from ten sheets, and report the best months overall and all months for one metro.

    Writes ``state``, ``place``, ``coordinate_gaps``, ``weather_penalty``, and the region and trip sheets as imported.
    Unparseable cells are written to ``quarantine/cells``.
    """
    sheets = Sheets(spark, source, without=MAIN_JOB_COLUMNS).check(WORKBOOK_SHEETS)
    output = resolve_output_folder(spark, output)

    def build_report() -> DataFrame:
        penalties, metrics = write_with_metrics(
            build_penalty_table(sheets["weather_noon"], sheets["weather_dusk"]),
            partial(write_table, path=f"{output}/weather_penalty"),
            size=count("*"),
        )
        log.info(
            "The penalty table has %d rows of %s",
            metrics["size"],
            penalties.schema.simpleString(),
        )
        return _build_weather_report(penalties, metro, top).withColumn(
            "total_rows", lit(metrics["size"]).cast("long")
        )

    import_tasks = [
        partial(write_table, sheets[name], f"{output}/{name}")
        for name in ["area_region", *TRIP_SHEETS]
    ]
    quarantine_task = partial(sheets.quarantine_bad_cells, output)
    return run_concurrently(
        spark,
        build_report,
        lambda: _write_places(sheets, output),
        *import_tasks,
        quarantine_task,
    )[0]


def place_refinement(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Clean the full roster's markers, join visits and coordinates, and flag metros with a photo count.

    Writes ``place``, ``state`` and ``coordinate_gaps``, and logs a warning if any goals are missing coordinates.
    """
    sheets = Sheets(spark, source, without=MAIN_JOB_COLUMNS)
    sheets.check(["area_state", "msa_roster", "msa_visit", "msa_lonlat"])
    return _write_places(sheets, resolve_output_folder(spark, output))


def comfort_penalty_table(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    cold: float = PENALTY_COLD,
    hot: float = PENALTY_HOT,
    missing_as_ideal: bool = True,
) -> DataFrame:
    """Compute the comfort penalty in degrees for each metro and month, and write it to ``weather_penalty``."""
    sheets = Sheets(spark, source)
    penalties = build_penalty_table(
        sheets["weather_noon"],
        sheets["weather_dusk"],
        cold,
        hot,
        missing_as_ideal=missing_as_ideal,
    )
    return write_table(
        penalties, f"{resolve_output_folder(spark, output)}/weather_penalty"
    )


def coordinate_coverage_gaps(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """List and count goal metros with missing coordinates, write them to ``coordinate_gaps``, and warn if any exist."""
    return _write_gaps(
        Sheets(spark, source, without=MAIN_JOB_COLUMNS),
        resolve_output_folder(spark, output),
    )


def area_tables_clean(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Cast state and region flags to boolean, remove the statehood sentinel and join each state to its region.

    Writes ``state`` and ``region`` and returns the state table.
    """
    sheets = Sheets(spark, source)
    output = resolve_output_folder(spark, output)
    regions = places.cast_region_flags(sheets["area_region"])
    states = (
        places.clean_states(sheets["area_state"])
        .join(regions, "region_id", "left")
        .select(
            "state_id",
            "state_name",
            "region_id",
            "capital_msa",
            "metro_population",
            "statehood",
            flag("is_state").alias("is_state"),
            "region_name",
            "is_contiguous",
        )
    )
    return run_concurrently(
        spark,
        partial(write_table, states, f"{output}/state"),
        partial(write_table, regions, f"{output}/region"),
    )[0]


def _write_places(sheets: Sheets, output: str) -> DataFrame:
    def write_place_table() -> DataFrame:
        enriched_places = places.enrich_places(
            sheets["msa_roster"], sheets["msa_visit"], sheets["msa_lonlat"]
        )
        return write_table(enriched_places, f"{output}/place")

    return run_concurrently(
        sheets.spark,
        write_place_table,
        lambda: write_table(
            places.clean_states(sheets["area_state"]), f"{output}/state"
        ),
        lambda: _write_gaps(sheets, output),
    )[0]


def _write_gaps(sheets: Sheets, output: str) -> DataFrame:
    path = f"{output}/coordinate_gaps"
    gaps, metrics = write_with_metrics(
        places.count_missing_coordinates(
            sheets["msa_roster"], sheets["msa_visit"], sheets["msa_lonlat"]
        ),
        partial(write_table, path=path),
        total=zeroifnull(F.sum("gap_rows")),
    )
    if metrics["total"] > 0:
        sample_ids = [
            row.msa_id
            for row in gaps.orderBy(*map(asc_nulls_last, METRO_KEY)).take(
                _MAX_IDS_IN_WARNING
            )
        ]
        log.warning(
            "%d goal rows have no coordinates, among them %s; all are in %s",
            metrics["total"],
            sample_ids,
            path,
        )
    return gaps.withColumn("total_gap_rows", lit(metrics["total"]).cast("long"))


def _build_weather_report(penalties: DataFrame, metro: str, top: int) -> DataFrame:
    """Rank the mildest months overall (section 'top', best first) and one metro's months ('spot', worst first)."""
    tiebreakers = [
        asc_nulls_last("msa_id"),
        asc_nulls_last("state_id"),
        month_number("month"),
        col("weather_dusk"),
    ]
    top_months = (
        penalties.orderBy(desc("weather"), *tiebreakers)
        .limit(top)
        .selectExpr("'top' AS section", "-weather AS key", "*")
    )
    metro_months = penalties.filter(col("msa_id") == metro).selectExpr(
        "'spot' AS section", "weather AS key", "*"
    )
    ranked = with_row_number(
        top_months.unionByName(metro_months), ["section"], ["key", *tiebreakers]
    )
    return ranked.select("section", col("position").cast("int"), *penalties.columns)
