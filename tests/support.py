"""Test helpers for building input data and comparing results."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from metrotrek.functions.dates import MONTHS
from metrotrek.plans.statements import get_job_sql, with_shared_ctes
from metrotrek.sources.schemas import SHEET_SCHEMAS, METRO_KEY

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER", "array<string>": "VARCHAR[]"}
_UNSCALABLE_OPERATORS = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
]
LOG_START = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


def make_arrow_table(sheet_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the sheet's schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            {
                column: _ARROW_TYPES[dtype]
                for column, dtype in SHEET_SCHEMAS[sheet_name].items()
            }
        ),
    )


def write_sheets(directory: Path, **rows_by_sheet: list[dict]) -> str:
    assert set(rows_by_sheet) <= set(SHEET_SCHEMAS)
    for name in SHEET_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows_by_sheet.get(name, [])),
            directory / f"{name}.parquet",
        )
    return str(directory)


def metro(msa_id: str | None, state_id: str | None = "AA", **cells) -> dict:
    return {"msa_id": msa_id, "state_id": state_id, **cells}


def year(values) -> dict:
    """Build month columns from a scalar (used for every month) or a list starting in January."""
    return dict(zip(MONTHS, values if isinstance(values, list) else [values] * 12))


def point(msa_id: str, longitude: float, latitude: float, **cells) -> dict:
    return metro(msa_id, longitude=float(longitude), latitude=float(latitude), **cells)


def make_weather_sheets(scores_by_metro: dict[str, list]) -> dict[str, list[dict]]:
    """Build weather sheets that yield the given monthly comfort scores, starting in January, over a 25-degree range."""

    def make_rows(base_temperature: float) -> list[dict]:
        return [
            metro(
                msa_id,
                **year(
                    [
                        None if score is None else base_temperature + 25 * score
                        for score in scores
                    ]
                ),
            )
            for msa_id, scores in scores_by_metro.items()
        ]

    return {"weather_noon": make_rows(45.0), "weather_dusk": make_rows(20.0)}


def trip(
    trip_id: str, start: str | None = None, end: str | None = None, **cells
) -> dict:
    return {"trip_id": trip_id, "trip_start": start, "trip_end": end, **cells}


def stop(trip_id: str | None, msa_id: str | None) -> dict:
    return {"trip_id": trip_id, "msa_id": msa_id}


def edit(
    edit_id: int,
    msa_id: str | None,
    offset_minutes: float,
    kind: str = "upsert",
    delay: float = 0,
    **cells,
) -> dict:
    """Build an edit event made ``offset_minutes`` after ``LOG_START`` and synced ``delay`` minutes later."""
    edited_at = LOG_START + dt.timedelta(minutes=offset_minutes)
    timestamps = {
        "edited_at": edited_at,
        "synced_at": edited_at + dt.timedelta(minutes=delay),
    }
    return metro(msa_id, edit_id=edit_id, edit_kind=kind, **timestamps, **cells)


def haversine(a: tuple[float, float], b: tuple[float, float]) -> float:
    (lon_a, lat_a), (lon_b, lat_b) = map(math.radians, a), map(math.radians, b)
    h = (
        math.sin((lat_b - lat_a) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    )
    return 2 * 3958.8 * math.asin(math.sqrt(min(h, 1.0)))


def connect_duckdb(source: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with one view per sheet."""
    connection = duckdb.connect()
    for name in SHEET_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{source}/{name}.parquet'")
    return connection


def run_query(source: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the sheets and shared CTEs and return its rows."""
    with connect_duckdb(source) as connection:
        return connection.sql(with_shared_ctes(sql)).fetchall()


def load_weather_profiles(source: str) -> pd.DataFrame:
    """Load the 12 noon and 12 dusk readings for each metro with no missing readings."""
    query = """
        SELECT state_id, msa_id, list(noon ORDER BY month_num) || list(dusk ORDER BY month_num)
        FROM readings GROUP BY state_id, msa_id HAVING count(noon + dusk) = 12
    """
    *keys, readings = zip(*run_query(source, query))
    return pd.DataFrame(
        list(readings), pd.MultiIndex.from_arrays(keys, names=METRO_KEY)
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows in a deterministic order, converting timestamps to naive UTC datetimes."""

    def normalize(value):
        return (
            value.astimezone(dt.timezone.utc).replace(tzinfo=None)
            if isinstance(value, dt.datetime)
            else value
        )

    columns = [
        [normalize(value) for value in column.to_pylist()]
        for column in df.toArrow().columns
    ]
    return sort_rows(zip(*columns))


def sort_rows(rows) -> list[tuple]:
    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            (index, round(value, 6))
            for index, value in enumerate(row)
            if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows_equal(df: DataFrame, expected) -> None:
    """Assert that ``df`` contains exactly the expected rows in any order, with a float tolerance of 1e-9."""

    def values_match(a, b) -> bool:
        return (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            if isinstance(a, float) and b is not None
            else a == b
        )

    actual = collect_rows(df)
    expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} should be {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows should be {len(expected)}"


def assert_matches_job_sql(df: DataFrame, job, source: str) -> None:
    """Assert that the schema and rows of ``df`` match the result of the job's SQL definition."""
    with connect_duckdb(source) as connection:
        expected = connection.sql(get_job_sql(job))
        actual_schema = [
            (name, _DUCKDB_TYPES.get(dtype, dtype.upper())) for name, dtype in df.dtypes
        ]
        expected_schema = list(zip(expected.columns, map(str, expected.types)))
        assert (
            actual_schema == expected_schema
        ), f"{actual_schema} should be {expected_schema}"
        assert_rows_equal(df, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the current physical plan as a string."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def assert_scalable(df: DataFrame) -> None:
    """Assert that the plan has no Cartesian products, nested loop joins or row-at-a-time Python UDFs."""
    plan = get_physical_plan(df)
    assert not [
        operator for operator in _UNSCALABLE_OPERATORS if operator in plan
    ], plan


def get_final_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return get_physical_plan(df)


def list_data_files(directory: str | Path) -> list[Path]:
    """List the Spark part files under a directory in partition order."""
    return sorted(Path(directory).rglob("part-*"))
