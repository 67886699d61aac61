"""Schemas and keys of the input tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from metrotrek.functions.dates import MONTHS

METRO_KEY = ["state_id", "msa_id"]
HOME_METRO = "Quillmere ZQ"

_METRO_COLUMNS = {"msa_id": "string", "state_id": "string"}
_VISIT_COLUMNS = {
    "miles_walked": "double",
    "photo_count": "bigint",
    "photo_latest": "string",
    "is_legacy": "bigint",
}
_WEATHER_COLUMNS = {**_METRO_COLUMNS, **dict.fromkeys(MONTHS, "double")}

VISIT_FIELDS = list(_VISIT_COLUMNS)
# Roster columns that qualify a metro as a goal; all but the last are yes/no flags.
GOAL_CRITERIA = ["mega_city", "state_capital", "state_largest", "special_interest"]
MARKER_COLUMNS = GOAL_CRITERIA[:3]

SHEET_SCHEMAS: dict[str, dict[str, str]] = {
    "area_region": {
        "region_id": "string",
        "region_name": "string",
        "is_contiguous": "bigint",
    },
    "area_state": {
        "state_id": "string",
        "region_id": "string",
        "state_name": "string",
        "statehood": "bigint",
        "is_state": "bigint",
        "capital_msa": "string",
        "metro_population": "bigint",
    },
    "msa_roster": {
        **_METRO_COLUMNS,
        "msa_name": "string",
        "is_goal": "bigint",
        **dict.fromkeys(GOAL_CRITERIA, "string"),
        "population": "bigint",
    },
    "msa_visit": {**_METRO_COLUMNS, **_VISIT_COLUMNS},
    "msa_lonlat": {
        **_METRO_COLUMNS,
        "longitude": "double",
        "latitude": "double",
        "elevation": "double",
    },
    "weather_noon": _WEATHER_COLUMNS,
    "weather_dusk": _WEATHER_COLUMNS,
    "trip_roster": {
        "trip_id": "string",
        "trip_name": "string",
        "trip_start": "string",
        "trip_end": "string",
    },
    "trip_route": {
        "trip_id": "string",
        "segment_id": "string",
        "msa_start": "string",
        "msa_end": "string",
        "alt_lon": "double",
        "alt_lat": "double",
        "alt_name": "string",
    },
    "trip_visit": {"trip_id": "string", "msa_id": "string"},
    "city_climate": dict.fromkeys(
        ["id_city", "id_state", "variable", *MONTHS], "string"
    ),
    "visit_edits": {
        "edit_id": "bigint",
        "edited_at": "timestamp",
        "synced_at": "timestamp",
        "edit_kind": "string",
        **_METRO_COLUMNS,
        **_VISIT_COLUMNS,
    },
}

# Tables that come from tabs of the manually maintained workbook.
WORKBOOK_SHEETS = [
    name for name in SHEET_SCHEMAS if name not in ("city_climate", "visit_edits")
]
WEATHER_SHEETS = ["weather_noon", "weather_dusk"]
TRIP_SHEETS = ["trip_roster", "trip_route", "trip_visit"]
# Sheets that enrich the roster with per-metro attributes.
METRO_DETAIL_SHEETS = ["msa_visit", "msa_lonlat", *WEATHER_SHEETS]
# Columns added to the workbook later; the place report and its import do not require them.
MAIN_JOB_COLUMNS = ["metro_population", "is_legacy", "elevation"]

# Logical primary keys. The source sheets do not enforce them.
SHEET_KEYS: dict[str, list[str]] = {
    **{name: METRO_KEY for name in ["msa_roster", *METRO_DETAIL_SHEETS]},
    "trip_roster": ["trip_id"],
    "trip_route": ["trip_id", "segment_id"],
    "trip_visit": ["trip_id", "msa_id"],
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def as_key_pair(columns: Sequence[str]) -> list[str]:
    """Return SQL that selects one or two key columns as ``key_1`` and ``key_2``, so sheets can be unioned."""
    first, second = [*columns, "NULL"][:2]
    return [f"string({first}) AS key_1", f"string({second}) AS key_2"]


def get_sheet_key_pair(sheet: str) -> list[str]:
    """Return the :func:`as_key_pair` expressions for a sheet's key, which defaults to its first column."""
    return as_key_pair(SHEET_KEYS.get(sheet, list(SHEET_SCHEMAS[sheet])[:1]))
