"""Tests that the repair audits detect injected errors. All corrupted values are synthetic."""

import datetime as dt
import math

import pytest

from metrotrek.plans.audits.coordinates import coordinate_repair
from metrotrek.plans.audits.keys import metro_key_repair
from metrotrek.plans.audits.repairs import sheet_repair_apply
from metrotrek.plans.audits.values import temperature_unit_audit, trip_date_audit
from metrotrek.sources.schemas import SHEET_SCHEMAS
from tests.support import (
    assert_rows_equal,
    metro,
    point,
    run_query,
    collect_rows,
    stop,
    trip,
    year,
)


def test_matches_ids_to_roster_within_edit_distance_one(spark, sheets):
    expected = [
        (" OAK\u00a0 aa", "Oak AA", 0, 1),
        ("ak AA", "Oak AA", 1, 1),
        ("Oak AAA", "Oak AA", 1, 1),
        ("Oak A", "Oak AA", 1, 1),
        ("Oa\U0001f600 AA", "Oak AA", 1, 2),
        ("Oka AA", None, None, 0),
    ]
    source = sheets(
        msa_roster=[metro("Oak AA"), metro("Oat AA")],
        msa_visit=[metro(row[0]) for row in expected],
    )
    assert_rows_equal(metro_key_repair(spark, source).drop("row_count"), expected)


def test_repairs_swapped_and_sign_flipped_coordinates(spark, sheets):
    points = {f"Sound {i}": (-97.0 + i / 10, 40.0) for i in range(9)}
    points |= {
        "Swapped": (41.0, -98.0),
        "East": (96.0, 39.0),
        "South": (-96.0, -39.0),
        "Elsewhere": (10.0, 50.0),
    }
    source = sheets(
        msa_lonlat=[
            metro(name, longitude=lon, latitude=lat)
            for name, (lon, lat) in points.items()
        ]
    )
    assert_rows_equal(
        coordinate_repair(spark, source).select(
            "msa_id", "slip", "meant_longitude", "meant_latitude"
        ),
        [
            ("Swapped", "swapped", -98.0, 41.0),
            ("East", "longitude_sign", -96.0, 39.0),
            ("South", "latitude_sign", -96.0, 39.0),
        ],
    )


@pytest.mark.parametrize("wild_rows", [[], [metro("Wild", **year(-999.0))]])
def test_unit_audit_distinguishes_celsius_from_cold_climate(spark, sheets, wild_rows):
    noon_rows = [
        metro(f"Sound {i}", **year([50.0, 68.0, 86.0])) for i in range(20)
    ] + wild_rows
    noon_rows += [
        metro("Celsius", **year([10.0, None, 30.0])),
        metro("Summit", **year([25.0, 43.0, 61.0])),
    ]
    flagged_df = temperature_unit_audit(spark, sheets(weather_noon=noon_rows))
    assert_rows_equal(
        flagged_df.select("msa_id", "sheet", "readings"),
        [("Celsius", "weather_noon", 2)],
    )


def test_date_audit_classifies_errors_and_reorders_swapped_dates(spark, sheets):
    dates = {
        "sound": ("2021-03-01", "2021-03-09"),
        "missing": ("2021-03-01", None),
        "unreadable": ("2021?", "2021-03-09"),
        "other_format": ("2021-03", "3/9/2021"),
        "swapped": ("2021-03-09", "2021-03-01"),
    }
    trips = [
        {"trip_id": name, "trip_start": start, "trip_end": end}
        for name, (start, end) in dates.items()
    ]
    expected = [(name, name, None, None) for name in ("missing", "unreadable")]
    expected += [
        (name, name, dt.date(2021, 3, 1), dt.date(2021, 3, 9))
        for name in ("other_format", "swapped")
    ]
    assert_rows_equal(trip_date_audit(spark, sheets(trip_roster=trips)), expected)


def test_date_audit_preserves_full_date_paired_with_month_only_date(spark, sheets):
    cases = [
        ("2024-10-09", "2024-10", dt.date(2024, 10, 9), dt.date(2024, 10, 31)),
        ("2024-10-09", "2024-09", dt.date(2024, 10, 9), None),
        ("2024-11", "2024-10-09", None, dt.date(2024, 10, 9)),
        ("2024-02", "2024-02", dt.date(2024, 2, 1), dt.date(2024, 2, 29)),
        ("2024-03", "2024-02", None, None),
        ("10/9/2024", "2024-10-01", dt.date(2024, 10, 1), dt.date(2024, 10, 9)),
    ]
    source = sheets(
        trip_roster=[trip(str(i), *case[:2]) for i, case in enumerate(cases)]
    )
    expected = [(str(i), "other_format", *case[2:]) for i, case in enumerate(cases)]
    assert_rows_equal(trip_date_audit(spark, source), expected)


def test_proposed_repairs_preserve_valid_dates_in_sample(spark, sample):
    valid_dates = {
        trip_id: dates
        for trip_id, *dates in run_query(
            sample, "SELECT trip_id, start_date, end_date FROM trips"
        )
    }
    for trip_id, problem, *proposed_dates in trip_date_audit(spark, sample).collect():
        assert problem in ("missing", "unreadable") or set(valid_dates[trip_id]) - {
            None
        } <= set(proposed_dates)


def test_sheet_repair_fixes_injected_errors_and_is_idempotent(spark, sheets, tmp_path):
    base_sheets = {
        "area_state": [{"state_id": "AA"}],
        "msa_roster": [metro("Oak AA"), metro("Elm AA"), metro("Elk AA")],
    }
    points = [point(f"Sound {i}", -97, 40) for i in range(3)]
    noon_rows = [metro(f"Sound {i}", **year([50.0, 68.0, 86.0])) for i in range(3)]
    ambiguous_stop = stop("T", "Ely AA")
    expected_sheets = {
        "msa_visit": [metro("Oak AA", is_legacy=0, photo_latest="2021-03-09")],
        "msa_lonlat": [
            *points,
            point("Oak AA", -98, 41, elevation=7.0),
            point("Elm AA", -96, 39),
        ],
        "weather_noon": [*noon_rows, metro("Elm AA", **year([50.0, math.inf, 86.0]))],
        "trip_roster": [
            trip("T", "2021-03-01", "2021-03-09 00:00:00"),
            trip("U", "2/30/2021", "2020-01"),
        ],
        "trip_route": [
            {
                "trip_id": "T",
                "segment_id": "1",
                "msa_start": "Oak AA",
                "msa_end": "Oak AA",
            }
        ],
        "trip_visit": [stop("T", "Oak AA"), stop("T", "Oak AA"), ambiguous_stop],
    }
    corrupted_sheets = {
        "msa_visit": [metro("oak aa", is_legacy=0, photo_latest="3/9/2021")],
        "msa_lonlat": [
            *points,
            point("Oakk AA", 41, -98, elevation=7.0),
            point("Elm AA", 96, 39),
        ],
        "weather_noon": [*noon_rows, metro("Elm AA", **year([10.0, math.inf, 30.0]))],
        "trip_roster": [
            trip("T", "2021-03-09 00:00:00", "3/1/2021"),
            trip("U", "2/30/2021", "2020-01"),
        ],
        "trip_route": [
            {
                "trip_id": "T",
                "segment_id": "1",
                "msa_start": "oak aa",
                "msa_end": "Oakk AA",
            }
        ],
        "trip_visit": [stop("T", "oak aa"), stop("T", "oak aa"), ambiguous_stop],
    }
    count_columns = ["state_id", "id_rows", "point_rows", "unit_rows", "date_rows"]
    report_df = sheet_repair_apply(
        spark, sheets(**base_sheets, **corrupted_sheets), f"{tmp_path}/once"
    )
    assert_rows_equal(
        report_df.select(
            *count_columns,
            report_df.colRegex("`msa_(visited|latest|max_elevation)_.*`"),
        ),
        [
            ("AA", 2, 2, 1, 1, None, 7.0, None, "2021-03-09", 0, 1),
            (None, 3, 0, 0, 1, *[None] * 6),
        ],
    )
    for name, rows in expected_sheets.items():
        expected = [[row.get(column) for column in SHEET_SCHEMAS[name]] for row in rows]
        assert_rows_equal(
            spark.read.parquet(f"{tmp_path}/once/sheets/{name}.parquet"), expected
        )
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/once/changed_cells")
        .filter("sheet = 'msa_visit'")
        .drop("sheet")
    ) == [
        ("AA", "oak aa", "date", "photo_latest", "3/9/2021", "2021-03-09"),
        ("AA", "oak aa", "id", "msa_id", "oak aa", "Oak AA"),
    ]
    rerun_df = sheet_repair_apply(spark, f"{tmp_path}/once/sheets", f"{tmp_path}/twice")
    assert_rows_equal(
        rerun_df.select(count_columns), [("AA", 0, 0, 0, 0), (None, 0, 0, 0, 0)]
    )
    with pytest.raises(ValueError, match="source folder"):
        sheet_repair_apply(spark, f"{tmp_path}/once/sheets", f"{tmp_path}/once")


def test_sheet_repair_handles_null_and_duplicate_rows(
    spark, sheets, output, many_tasks
):
    noon_rows = [metro(f"Sound {i}", jan=50.0) for i in range(5)]
    source = sheets(
        area_state=[{"state_id": "AA"}],
        msa_roster=[metro("Oak AA"), metro("Oak AA"), metro(None)],
        msa_visit=[
            *[metro("oak aa", is_legacy=1)] * 2,
            metro(None, None, photo_latest="3/9/2021"),
            metro(""),
            {},
        ],
        msa_lonlat=[
            point("Oak AA", -97, 40),
            point(None, 40, -97),
            metro("oak aa", "ZZ", longitude=math.nan),
            {},
        ],
        weather_noon=[
            *noon_rows,
            metro(None, jan=10.0, feb=math.nan),
            metro("Lost", None, jan=10.0),
            {},
        ],
        trip_route=[{"msa_end": "oak aa"}, {}],
    )
    report_df = sheet_repair_apply(spark, source, output)
    assert_rows_equal(
        report_df.select(
            "state_id", report_df.colRegex("`.*_rows|msa_(total|visited)_.*`")
        ),
        [("AA", 2, 0, 1, 0, 2, 3, 0, 2), (None, 2, 0, 0, 1, *[None] * 4)],
    )
    assert_rows_equal(
        spark.read.parquet(f"{output}/changed_cells"),
        [
            *[("msa_visit", "AA", "oak aa", "id", "msa_id", "oak aa", "Oak AA")] * 2,
            ("msa_visit", None, None, "date", "photo_latest", "3/9/2021", "2021-03-09"),
            ("msa_lonlat", "ZZ", "oak aa", "id", "msa_id", "oak aa", "Oak AA"),
            ("weather_noon", "AA", None, "unit", "jan", "10.0", "50.0"),
            ("trip_route", None, None, "id", "msa_end", "oak aa", "Oak AA"),
        ],
    )
    for name, count in {
        "msa_visit": 5,
        "msa_lonlat": 4,
        "weather_noon": 8,
        "weather_dusk": 0,
        "trip_route": 2,
    }.items():
        repaired_df = spark.read.parquet(f"{output}/sheets/{name}.parquet")
        assert (repaired_df.columns, repaired_df.count()) == (
            list(SHEET_SCHEMAS[name]),
            count,
        )
