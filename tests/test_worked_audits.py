"""Tests for the audits and progress reports, using small inputs with hand-calculated results."""

import datetime as dt
import math

from metrotrek.plans.audits import coordinates, keys, values
from metrotrek.plans.datasets.places import area_tables_clean
from metrotrek.plans.goals import progress, walks
from tests.support import assert_rows_equal, haversine, metro, point, stop, trip, year


def test_null_flags_default_to_true_and_unmatched_region_yields_nulls(spark, sheets):
    source = sheets(
        area_region=[
            {"region_id": "R", "region_name": "Ridge"},
            {"region_id": "Stateless", "is_contiguous": 0},
        ],
        area_state=[
            {"state_id": "AA", "region_id": "R", "statehood": -1},
            {"state_id": "BB", "region_id": "r", "statehood": 1850, "is_state": 0},
        ],
    )
    states = area_tables_clean(spark, source).select(
        "state_id", "statehood", "is_state", "region_name", "is_contiguous"
    )
    assert_rows_equal(
        states, [("AA", None, True, "Ridge", True), ("BB", 1850, False, None, None)]
    )


def test_key_audit_distinguishes_exact_duplicates_from_conflicts(spark, sheets):
    source = sheets(
        msa_visit=[
            *[metro("Copy", photo_count=1)] * 3,
            metro("Clash"),
            metro("Clash", photo_count=2),
            metro("Once"),
        ],
        trip_visit=[stop("T", "A")] * 2,
    )
    assert_rows_equal(
        keys.key_uniqueness_audit(spark, source),
        [
            ("msa_visit", "AA", "Copy", 3, 1, False),
            ("msa_visit", "AA", "Clash", 2, 2, True),
            ("trip_visit", "T", "A", 2, 1, False),
        ],
    )


def test_key_audit_detects_duplicate_null_keys_and_compares_values_exactly(
    spark, sheets, many_tasks
):
    source = sheets(
        msa_lonlat=[
            *[
                metro(None, None, longitude=value)
                for value in (math.nan, math.nan, None)
            ],
            *[metro("", longitude=value) for value in (0.0, -0.0)],
            *[metro("Shifted", **{axis: 1.0}) for axis in ("longitude", "latitude")],
        ],
        trip_roster=[trip(None), trip(None), trip("")],
        # Hashing skips nulls, so keys that differ only in the position of a null collide.
        trip_visit=[
            stop("A", None),
            stop(None, "A"),
            stop("B", None),
            stop(None, "B"),
            stop(None, "B"),
        ],
    )
    assert_rows_equal(
        keys.key_uniqueness_audit(spark, source),
        [
            ("msa_lonlat", None, None, 3, 2, True),
            ("msa_lonlat", "AA", "", 2, 1, False),
            ("msa_lonlat", "AA", "Shifted", 2, 2, True),
            ("trip_roster", None, None, 2, 1, False),
            ("trip_visit", None, "B", 2, 1, False),
        ],
    )


def test_orphan_counts_ignore_null_foreign_keys_and_duplicate_parent_rows(
    spark, sheets
):
    visits = [metro("A"), metro("A", "BB"), metro("a"), metro("a"), metro("A", None)]
    source = sheets(
        msa_roster=[metro("A")] * 2, msa_visit=visits, trip_visit=[stop("T", "A")]
    )
    findings = keys.orphan_reference_audit(spark, source)
    assert findings.count() == 11
    assert_rows_equal(
        findings.filter("row_count > 0"),
        [
            ("msa_roster", "state_id", 2, 0, 2, 1),
            ("msa_visit", "metro", 5, 1, 3, 2),
            ("trip_visit", "trip_id", 1, 0, 1, 1),
            ("trip_visit", "msa_id", 1, 0, 0, 0),
        ],
    )


def test_only_counter_definition_double_counts_legacy_visit_with_photo(spark, sheets):
    full_visit = metro("Full", is_legacy=1, photo_count=2, photo_latest="2020-01-01")
    visits = [
        full_visit,
        full_visit,
        metro("Flag", is_legacy=0),
        metro("Count", photo_count=0),
        metro("No goal", is_legacy=1),
    ]
    roster = [
        *map(metro, ["Full", "Flag", "Count", "Open"]),
        metro("No goal", is_goal=0),
    ]
    counts = values.visited_definitions_reconcile(
        spark, sheets(msa_roster=roster, msa_visit=visits)
    )
    assert_rows_equal(counts, [("AA", 4, 2, 2, 1, 1, 2, 1, 2)])


def test_weather_audit_assigns_one_category_per_metro_month_using_max_readings(
    spark, sheets
):
    source = sheets(
        weather_noon=[
            metro("A", **year([math.nan, None, 60.0, 50.0, 40.0, 40.0])),
            metro("A", jun=70.0),
        ],
        weather_dusk=[metro("A", **year([None, 50.0, math.inf, 50.0, 50.0, 50.0]))],
    )
    months = ["jan", "feb", "mar", "apr", "may", "jun"]
    audit = values.weather_alignment_audit(spark, source)
    expected = [
        ("AA", month, 1, *[int(category == index) for category in range(6)])
        for index, month in enumerate(months)
    ]
    assert_rows_equal(audit.filter(audit.month.isin(months)), expected)


def test_max_date_string_can_differ_from_latest_parsed_date(spark, sheets):
    raw_dates = {
        "AA": ["9/1/2019", "2021-03", "2021-02-30"],
        "BB": ["2020-05-06 00:00:00", "2020-05"],
        "CC": ["2021?"],
    }
    source = sheets(
        msa_visit=[
            metro("M", state, photo_latest=text)
            for state in raw_dates
            for text in raw_dates[state]
        ]
    )
    assert_rows_equal(
        values.photo_date_audit(spark, source),
        [
            ("AA", 3, 1, "9/1/2019", dt.date(2021, 3, 1), False),
            ("BB", 2, 0, "2020-05-06 00:00:00", dt.date(2020, 5, 6), True),
            ("CC", 1, 1, "2021?", None, False),
        ],
    )


def test_marker_audit_requires_exact_metro_match_and_breaks_ties_by_id(spark, sheets):
    source = sheets(
        area_state=[
            {"state_id": state, "capital_msa": "B"} for state in ("AA", "BB", "CC")
        ],
        msa_roster=[
            metro("A", population=5, state_largest="x", state_capital="nan"),
            metro("B", population=5, state_capital=" "),
            metro("B", "BB", state_capital="x", state_largest="x"),
            metro("C", "BB", state_capital="x", population=1),
        ],
    )
    expected = [
        ("AA", 1, True, 1, "A", True),
        ("BB", 2, False, 1, "C", False),
        ("CC", 0, False, 0, None, False),
    ]
    assert_rows_equal(values.state_marker_audit(spark, source), expected)


def test_outlier_distance_uses_lower_median_of_valid_coordinates(spark, sheets):
    valid_points = [
        point("A", 10, 0),
        point("B", 11, 0),
        point("C", 18, 0),
        point("Far", 19, 0),
        point("Far", 19, 0),
    ]
    invalid_points = [
        point("Blank", math.nan, 95),
        point("Off", 181, 0),
        point("Zero", 0, 0),
    ]
    outliers = coordinates.coordinate_outliers(
        spark, sheets(msa_lonlat=valid_points + invalid_points)
    )
    assert_rows_equal(
        outliers.select("msa_id", "problem", "miles_from_centre"),
        [
            ("Far", "far", haversine((11, 0), (19, 0))),
            ("Blank", "incomplete", None),
            ("Off", "out_of_range", None),
            ("Zero", "origin", None),
        ],
    )


def test_tied_walk_distances_share_a_rank_and_skip_the_next(spark, sheets):
    visits = [
        metro("A", miles_walked=4.0),
        metro("A", miles_walked=math.inf, photo_count=10),
        metro("B", "BB", miles_walked=4.0),
        metro("C", miles_walked=0.0, photo_count=1),
        metro("Unwalked", photo_count=3),
    ]
    assert_rows_equal(
        walks.metro_walk_rankings(spark, sheets(msa_visit=visits)),
        [
            ("AA", "A", 4.0, 10, 2.5, 1, 1),
            ("BB", "B", 4.0, None, None, 1, 1),
            ("AA", "C", 0.0, 1, None, 3, 2),
        ],
    )


def test_progress_rolls_up_at_every_level_with_unmatched_states_as_unknown(
    spark, sheets
):
    source = sheets(
        area_region=[{"region_id": "Isles", "is_contiguous": 0}],
        area_state=[{"state_id": "AA", "region_id": "Isles"}],
        msa_roster=[
            metro("A", population=1),
            metro("A", population=3),
            metro("B"),
            metro("C", "??", population=5),
        ],
        msa_visit=[metro("A", is_legacy=0), metro("B", photo_count=9)],
    )
    matched = (2, 1, 3, 3, 0.5)
    unmatched = (1, 0, 5, 0, 0.0)
    expected = [
        ("state", "AA", *matched),
        ("region", "Isles", *matched),
        ("landmass", "outlying", *matched),
    ]
    expected += [
        ("state", "??", *unmatched),
        ("region", "unknown", *unmatched),
        ("landmass", "unknown", *unmatched),
    ]
    assert_rows_equal(
        progress.region_progress_totals(spark, source),
        [*expected, ("all", "all", 3, 1, 8, 3, 1 / 3)],
    )


def test_goal_criteria_are_merged_across_duplicate_metro_rows(spark, sheets):
    roster = [
        metro("A", mega_city="x", is_goal=0),
        metro("A", special_interest="NaN"),
        metro("B", state_capital="nan", state_largest="", is_goal=0),
    ]
    source = sheets(
        msa_roster=roster, msa_visit=[metro("A", is_legacy=0), metro("B", is_legacy=0)]
    )
    expected = [
        (True, False, False, True, 1, 1, 1),
        (False, False, False, False, 1, 0, 0),
    ]
    assert_rows_equal(progress.goal_criteria_progress(spark, source), expected)


def test_state_at_exactly_90_percent_coverage_has_no_targets(spark, sheets):
    populations = {
        "AA": {"Seen": 90, "Open": 10},
        "BB": {"Seen": 60, "B": 15, "A": 15, "C": 10, "Minus": -50},
    }
    source = sheets(
        msa_roster=[
            metro(name, state, population=size)
            for state in populations
            for name, size in populations[state].items()
        ],
        msa_visit=[metro("Seen", state, is_legacy=1) for state in populations],
    )
    assert_rows_equal(
        progress.population_coverage_targets(spark, source),
        [("BB", "A", 1, 15, 0.75), ("BB", "B", 2, 15, 0.9)],
    )


def test_grid_cells_floor_positive_and_negative_coordinates(spark, sheets):
    source = sheets(
        msa_roster=[
            metro("A", population=1),
            metro("B", population=2),
            metro("Nowhere", population=4),
        ],
        msa_lonlat=[point("A", -0.1, 4), point("B", -1, 4.3)],
        msa_visit=[metro("A", is_legacy=0)],
    )
    expected = [
        (4.0, -1, 1, 2, 1, 3),
        (1.0, -1, 4, 2, 1, 3),
        (0.25, -1, 16, 1, 1, 1),
        (0.25, -4, 17, 1, 0, 2),
    ]
    assert_rows_equal(progress.map_grid_cells(spark, source), expected)


def test_timeline_counts_each_goal_once_at_its_earliest_dated_trip(spark, sheets):
    source = sheets(
        msa_roster=list(map(metro, "ABCD")),
        trip_roster=[
            trip("Early", "2020-01-31"),
            trip("Late", "2020-03-01"),
            trip("Undated", "2019-06"),
        ],
        trip_visit=[
            stop("Early", "A"),
            stop("Late", "A"),
            stop("Late", "B"),
            stop("Late", "C"),
            stop("Undated", "D"),
        ],
    )
    expected = [
        ("AA", dt.date(2020, 1, 1), 1, 1, 0.25),
        ("AA", dt.date(2020, 3, 1), 2, 3, 0.75),
    ]
    assert_rows_equal(progress.goal_progress_timeline(spark, source), expected)
