"""Repair common data entry errors in a copy of the sheets and report the impact on the state table."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    coalesce,
    col,
    count_if,
    expr,
    inline,
    lit,
    min_by,
    size,
    struct,
    when,
    zip_with,
)

from metrotrek.functions.cells import finite
from metrotrek.functions.dates import MONTHS, iso_date, parse_us_date
from metrotrek.functions.geo import POINT_COLUMNS
from metrotrek.functions.years import (
    FINITE_VALUE_TEMPLATE,
    count_non_null_months,
    build_monthly_array,
)
from metrotrek.operators import cities
from metrotrek.operators.joins import skew_safe_lookup, union_all
from metrotrek.operators.weather import median_monthly_readings
from metrotrek.plans.audits.coordinates import (
    OUTLIER_THRESHOLD_MILES,
    find_coordinate_corrections,
)
from metrotrek.plans.audits.keys import match_unknown_ids_to_roster
from metrotrek.sources.schemas import (
    SHEET_SCHEMAS,
    METRO_KEY,
    METRO_DETAIL_SHEETS,
    TRIP_SHEETS,
    WEATHER_SHEETS,
    get_sheet_key_pair,
)
from metrotrek.sources.sheets import Sheets, conform
from metrotrek.sources.storage import (
    run_concurrently,
    disk_cache,
    materialize,
    resolve_output_folder,
    write_table,
)

# Columns that each repair type may modify, in any sheet whose schema includes them.
_REPAIR_COLUMNS = {
    "id": ["msa_id", "msa_start", "msa_end"],
    "point": POINT_COLUMNS,
    "unit": MONTHS,
    "date": ["photo_latest", "trip_start", "trip_end"],
}
_REPAIRED = [*METRO_DETAIL_SHEETS, *TRIP_SHEETS]
_TRUSTED = ["area_state", "msa_roster"]
# Coordinate corrections applied automatically, most likely first. Flipping both signs is only ever suggested.
_SAFE_CORRECTIONS = ["swapped", "longitude_sign", "latitude_sign"]


def sheet_repair_apply(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Repair incorrect IDs, coordinates, units and dates, and compare each state's totals before and after.

    Repairs run in order: an ID with exactly one close roster match is replaced by it; outlier coordinates are
    swapped or sign-flipped if that moves them back to their state; a weather row is converted from Celsius if that
    moves most readings closer to the state medians; month/day/yyyy is normalized to yyyy-MM-dd; and reversed trip
    dates are swapped. No rows are dropped.

    Writes the repaired copies to ``sheets``, which other jobs can use as a source, and each changed cell with its
    original row key to ``changed_cells``. Returns changed row counts by state and repair type. Changes to trip
    sheets and unlisted states are counted in a single row with a null state.
    """
    sheets = Sheets(spark, source, keep_added=True).check([*_TRUSTED, *_REPAIRED])
    output = resolve_output_folder(spark, output)
    sheets.protect_from(f"{output}/sheets")
    id_mapping = materialize(
        match_unknown_ids_to_roster(sheets)
        .filter("candidates = 1")
        .select("typed_id", "roster_id")
    )

    def write_sheet(name: str, df: DataFrame) -> None:
        write_table(df, f"{output}/sheets/{name}.parquet")

    def repair_sheet(name: str, cache: Callable[[DataFrame], DataFrame]) -> DataFrame:
        df = cache(_apply_repairs(sheets.with_nan(name), name, id_mapping, cache))
        write_sheet(name, df.drop("_typed"))
        return _get_changed_rows(df, name)

    run_concurrently(
        spark, *[partial(write_sheet, name, sheets.with_nan(name)) for name in _TRUSTED]
    )
    with disk_cache() as cache:
        changed_rows = materialize(
            union_all(
                run_concurrently(
                    spark, *[partial(repair_sheet, name, cache) for name in _REPAIRED]
                )
            )
        )
    changed_cells = changed_rows.select("sheet", "key_1", "key_2", inline("cells"))
    repaired_sheets = Sheets(spark, f"{output}/sheets")
    # The roster is written unchanged, so the same goals apply before and after the repairs.
    goals = materialize(
        cities.filter_goal_rows(repaired_sheets["msa_roster"]).distinct()
    )
    before, after, _ = run_concurrently(
        spark,
        partial(_compute_state_measures, Sheets(spark, source), goals, "before"),
        partial(_compute_state_measures, repaired_sheets, goals, "after"),
        partial(write_table, changed_cells, f"{output}/changed_cells"),
    )
    counts = _count_changes_by_state(changed_rows, sheets["area_state"])
    measures = [
        f"{name}_{suffix}"
        for name in cities.STATE_MEASURES
        for suffix in ("before", "after")
    ]
    return (
        counts.join(before, "state_id", "left")
        .join(after, "state_id", "left")
        .select(*counts.columns, *measures)
    )


def _apply_repairs(
    original_df: DataFrame,
    sheet: str,
    id_mapping: DataFrame,
    cache: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply all repairs. ``_typed`` holds the original schema columns for changed rows and is null otherwise."""
    df = _repair_ids(original_df, sheet, id_mapping)
    if sheet == "msa_lonlat":
        df = _repair_coordinates(cache(df))
    if sheet in WEATHER_SHEETS:
        df = _convert_to_fahrenheit(df, original_df)
    for name in _get_repair_columns("date", sheet):
        df = df.withColumn(name, coalesce(parse_us_date(name).cast("string"), name))
    if sheet == "trip_roster":
        is_reversed = iso_date("trip_start") > iso_date("trip_end")
        column_swaps = {"trip_start": "trip_end", "trip_end": "trip_start"}
        df = df.withColumns(
            {
                a: when(is_reversed, col(b)).otherwise(col(a))
                for a, b in column_swaps.items()
            }
        )
    unchanged_sql = " AND ".join(
        f"_typed.{name} <=> {name}"
        for repair_type in _REPAIR_COLUMNS
        for name in _get_repair_columns(repair_type, sheet)
    )
    return df.withColumn("_typed", expr(f"if({unchanged_sql}, NULL, _typed)"))


def _get_repair_columns(repair_type: str, sheet: str) -> list[str]:
    return [
        name for name in _REPAIR_COLUMNS[repair_type] if name in SHEET_SCHEMAS[sheet]
    ]


def _repair_ids(df: DataFrame, sheet: str, id_mapping: DataFrame) -> DataFrame:
    """Replace mistyped IDs with their roster matches. Add ``_typed`` after the joins to avoid shuffling cells twice."""
    match_columns = {
        name: f"_meant_{name}" for name in _get_repair_columns("id", sheet)
    }
    for name, match_column in match_columns.items():
        df = skew_safe_lookup(df, id_mapping.toDF(name, match_column), [name])
    df = df.withColumn("_typed", struct(*SHEET_SCHEMAS[sheet]))
    return df.withColumns(
        {
            name: coalesce(match_column, name)
            for name, match_column in match_columns.items()
        }
    ).drop(*match_columns.values())


def _repair_coordinates(coordinates: DataFrame) -> DataFrame:
    priority = array_position(lit(_SAFE_CORRECTIONS), col("slip"))
    corrections = (
        find_coordinate_corrections(
            conform(coordinates, "msa_lonlat"), OUTLIER_THRESHOLD_MILES
        )
        .filter(priority > 0)
        .groupBy(*METRO_KEY, *POINT_COLUMNS)
        .agg(
            min_by(struct("meant_longitude", "meant_latitude"), priority).alias(
                "_meant"
            )
        )
    )
    corrected_columns = {
        axis: coalesce(f"_meant.meant_{axis}", axis) for axis in POINT_COLUMNS
    }
    return (
        skew_safe_lookup(
            coordinates, materialize(corrections), [*METRO_KEY, *POINT_COLUMNS]
        )
        .withColumns(corrected_columns)
        .drop("_meant")
    )


def _convert_to_fahrenheit(weather: DataFrame, original_df: DataFrame) -> DataFrame:
    """Convert likely Celsius rows. State medians do not depend on metro IDs, so they come from ``original_df``."""
    monthly_readings = original_df.filter("state_id IS NOT NULL").select(
        "state_id", build_monthly_array(FINITE_VALUE_TEMPLATE).alias("reading")
    )
    state_medians = materialize(
        median_monthly_readings(monthly_readings, ["state_id"]).withColumnRenamed(
            "usual", "_usual"
        )
    )
    closer_flags = zip_with(
        build_monthly_array(FINITE_VALUE_TEMPLATE),
        "_usual",
        lambda value, median: F.abs(1.8 * value + 32 - median) < F.abs(value - median),
    )
    is_celsius = 2 * size(
        F.filter(closer_flags, lambda is_closer: is_closer)
    ) > count_non_null_months(build_monthly_array(FINITE_VALUE_TEMPLATE))
    converted_columns = {
        month: coalesce(when(col("_is_celsius"), 1.8 * finite(month) + 32), month)
        for month in MONTHS
    }
    flagged_df = skew_safe_lookup(weather, state_medians, ["state_id"]).withColumn(
        "_is_celsius", is_celsius
    )
    return flagged_df.withColumns(converted_columns).drop("_usual", "_is_celsius")


def _get_changed_rows(df: DataFrame, sheet: str) -> DataFrame:
    """Return the state, original key and changed ``cells`` of each changed row."""
    change_exprs = [
        f"if(_typed.{name} <=> {name}, NULL, named_struct('repair', '{repair_type}', 'column_name', '{name}', "
        f"'old_value', string(_typed.{name}), 'new_value', string({name})))"
        for repair_type in _REPAIR_COLUMNS
        for name in _get_repair_columns(repair_type, sheet)
    ]
    state_expr = (
        "state_id" if "state_id" in SHEET_SCHEMAS[sheet] else "string(NULL) AS state_id"
    )
    changed_rows = df.filter("_typed IS NOT NULL")
    changed_rows = changed_rows.selectExpr(
        "_typed.*", f"array_compact(array({', '.join(change_exprs)})) AS cells"
    )
    return changed_rows.selectExpr(
        f"'{sheet}' AS sheet", state_expr, *get_sheet_key_pair(sheet), "cells"
    )


def _count_changes_by_state(changed_rows: DataFrame, states: DataFrame) -> DataFrame:
    known_states = states.selectExpr("state_id", "state_id AS listed").distinct()
    null_state = states.sparkSession.range(1).selectExpr("string(NULL) AS listed")
    counts = [
        count_if(array_contains("cells.repair", repair_type)).alias(
            f"{repair_type}_rows"
        )
        for repair_type in _REPAIR_COLUMNS
    ]
    combined_df = union_all(
        [
            skew_safe_lookup(changed_rows, known_states, ["state_id"]),
            known_states,
            null_state,
        ]
    )
    return combined_df.groupBy(col("listed").alias("state_id")).agg(*counts)


def _compute_state_measures(sheets: Sheets, goals: DataFrame, moment: str) -> DataFrame:
    city_table = cities.build_city_table(
        goals, sheets["msa_lonlat"], sheets["msa_visit"], sheets["area_state"]
    )
    measures = [col(name).alias(f"{name}_{moment}") for name in cities.STATE_MEASURES]
    return cities.build_state_table(city_table, sheets["area_state"]).select(
        "state_id", *measures
    )
