"""Tests for the trip reports, using small inputs with hand-calculated results."""

import datetime as dt

from metrotrek.plans.trips import routes, timing
from tests.support import (
    assert_rows_equal,
    haversine,
    metro,
    point,
    make_weather_sheets,
    stop,
    trip,
)


def segment(segment_id, start, end, trip_id="T", **waypoint):
    return {
        "trip_id": trip_id,
        "segment_id": str(segment_id),
        "msa_start": start,
        "msa_end": end,
        **waypoint,
    }


def march_date(day):
    return dt.date(2021, 3, day)


def test_leg_distance_includes_waypoint_and_skips_invalid_or_missing_points(
    spark, sheets
):
    legs = [
        *[segment(1, "A", "B", alt_lon=0.0, alt_lat=10.0)] * 2,
        segment(2, "A", "B", alt_lon=0.0, alt_lat=91.0),
        segment(3, "B", "Unplaced"),
    ]
    source = sheets(
        msa_lonlat=[point("A", 0, 0), point("A", 5, 5), point("B", 0, 4)],
        trip_route=legs,
    )
    miles_per_degree = haversine((0, 0), (0, 1))
    distances = routes.trip_route_legs(spark, source).select(
        "segment_id", "points", "miles"
    )
    assert_rows_equal(
        distances,
        [
            ("1", 3, 16 * miles_per_degree),
            ("2", 2, 4 * miles_per_degree),
            ("3", 1, None),
        ],
    )


def test_itinerary_sorts_segments_numerically_and_counts_discontinuities(spark, sheets):
    legs = [
        segment(10, "C", "A"),
        segment(1, "A", None),
        segment(2, None, "B"),
        segment(1, "A", "A", "Stay"),
    ]
    itineraries = routes.trip_itineraries(spark, sheets(trip_route=legs))
    assert_rows_equal(
        itineraries,
        [("T", 3, ["A", "B", "C", "A"], 1, True), ("Stay", 1, ["A"], 0, False)],
    )


def test_route_and_visit_log_are_compared_as_case_sensitive_sets(spark, sheets):
    source = sheets(
        trip_roster=[trip("Planned")],
        trip_route=[segment(1, "C", "A"), segment(2, "B", None)],
        trip_visit=[stop("T", "A"), stop("T", "A"), stop("T", "b"), stop(None, "C")],
    )
    expected = [("Planned", True, 0, [], []), ("T", False, 1, ["B", "C"], ["b"])]
    assert_rows_equal(routes.trip_visit_reconcile(spark, source), expected)


def test_flows_use_first_state_per_metro_and_shares_sum_to_one(spark, sheets):
    legs = [
        *[segment(1, "A", "B")] * 2,
        segment(2, "A", "B"),
        segment(1, "A", "B", "U"),
        segment(3, "A", None),
    ]
    source = sheets(
        msa_roster=[metro("A"), metro("A", "ZZ"), metro("B", "BB")], trip_route=legs
    )
    assert_rows_equal(
        routes.state_flow_matrix(spark, source),
        [("AA", "BB", 3, 2, 0.75), ("AA", "unknown", 1, 1, 0.25)],
    )


def test_busiest_departures_include_two_per_thousand_share_and_exclude_singletons(
    spark, sheets
):
    origins = (
        ["Home"] * 996 + ["Gate"] * 4 + [f"M{i}" for i in range(1000)] + [None] * 50
    )
    hubs = routes.approx_busiest_departures(
        spark, sheets(trip_route=[segment(1, origin, "X") for origin in origins])
    )
    assert_rows_equal(hubs, [("Home", 996, 2000), ("Gate", 4, 2000)])


def test_trip_summary_merges_date_ranges_and_reversed_dates_yield_null_duration(
    spark, sheets
):
    source = sheets(
        trip_roster=[
            trip("T", "2021-03-02", "2021-03-04", trip_name="b"),
            trip("T", "2021-03-01", "2021-03-32", trip_name="B"),
            trip("Reversed", "2021-03-09", "2021-03-01"),
        ],
        trip_route=[segment(1, "A", "B"), segment(1, "A", "C")],
        trip_visit=[stop("T", "A"), stop("T", "A"), stop("T", "B"), stop("T", None)],
        msa_roster=[metro("A"), metro("A", "BB"), metro("B", is_goal=0)],
    )
    expected = [
        ("T", "B", march_date(1), march_date(4), 4, 1, 2, 1),
        ("Reversed", None, march_date(9), march_date(1), None, 0, 0, 0),
    ]
    assert_rows_equal(timing.trip_summary(spark, source), expected)


def test_longest_revisit_gap_uses_consecutive_start_dates(spark, sheets):
    start_dates = {
        "T2": "2021-03-01",
        "T1": "2021-03-01",
        "T3": "2021-03-21",
        "T4": "2021-03-25",
    }
    visits = {
        "Often": [*start_dates, "Unlisted"],
        "Together": ["T1", "T2"],
        "Once": ["T3"],
        "Undated": ["Unlisted"],
    }
    source = sheets(
        trip_roster=[trip(trip_id, start) for trip_id, start in start_dates.items()],
        trip_visit=[
            stop(trip_id, msa_id)
            for msa_id, trip_ids in visits.items()
            for trip_id in trip_ids
        ],
    )
    assert_rows_equal(
        timing.metro_revisit_history(spark, source),
        [
            ("Often", 5, 4, march_date(1), march_date(25), "T1", 20),
            ("Together", 2, 2, march_date(1), march_date(1), "T1", 0),
            ("Once", 1, 1, march_date(21), march_date(21), "T3", None),
            ("Undated", 1, 0, None, None, None, None),
        ],
    )


def test_trip_weather_fit_averages_non_null_metro_scores(spark, sheets):
    source = sheets(
        trip_roster=[trip("T", "2021-01-15"), trip("Unscored start", "2021-12-01")],
        trip_visit=[
            stop("T", "A"),
            stop("T", "A"),
            stop("T", "B"),
            stop("Unscored start", "B"),
        ],
        **make_weather_sheets({"A": [0.2, 0.9, 0.8], "B": [0.4, None, 1]}),
    )
    expected = [
        ("T", "jan", 0.3, "feb", 0.9),
        ("Unscored start", "dec", None, "mar", 1.0),
    ]
    assert_rows_equal(timing.trip_weather_fit(spark, source), expected)


def test_active_trips_use_inclusive_date_ranges_and_omit_inactive_days(spark, sheets):
    day_ranges = {"A": (1, 2), "B": (2, 3), "Day out": (6, 6), "Reversed": (9, 4)}
    source = sheets(
        trip_roster=[
            trip(trip_id, str(march_date(start)), str(march_date(end)))
            for trip_id, (start, end) in day_ranges.items()
        ]
        * 2
    )
    expected = [
        (march_date(1), 1, 1, 0),
        (march_date(2), 2, 1, 1),
        (march_date(3), 1, 0, 1),
        (march_date(6), 1, 1, 1),
    ]
    assert_rows_equal(timing.active_trips_per_day(spark, source), expected)


def test_photo_is_attributed_to_most_recently_started_active_trip(spark, sheets):
    day_ranges = {"Long": (1, 30), "B": (5, 9), "A": (5, 12), "Over": (6, 8)}
    source = sheets(
        trip_roster=[
            trip(trip_id, str(march_date(start)), str(march_date(end)))
            for trip_id, (start, end) in day_ranges.items()
        ],
        trip_visit=[stop(trip_id, "M") for trip_id in day_ranges],
        msa_visit=[
            metro("M", photo_latest=text)
            for text in ("2021-03-09", "2021-03-31", "2021-03")
        ],
    )
    expected = [
        ("AA", "M", march_date(9), 3, "A"),
        ("AA", "M", march_date(31), 0, None),
    ]
    assert_rows_equal(timing.photo_trip_attribution(spark, source), expected)
