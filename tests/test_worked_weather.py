"""Tests for the weather reports, using small inputs with hand-calculated results."""

import math

from metrotrek.plans.weather import climate, comfort, neighbours
from tests.support import (
    assert_rows_equal,
    haversine,
    metro,
    point,
    make_weather_sheets,
    year,
)


def test_best_month_breaks_ties_by_earliest_month_and_ignores_null_scores(
    spark, sheets
):
    source = sheets(
        **make_weather_sheets({"A": [None, 0.5, 1, 0.5, 1], "Unscored": [None]})
    )
    assert_rows_equal(
        comfort.best_month_per_metro(spark, source),
        [("AA", "A", 4, "mar", 1.0, "feb", 0.5, 0.75)],
    )


def test_comfort_season_wraps_year_boundary_and_breaks_ties_by_earliest_start(
    spark, sheets
):
    scores = {
        "Winter": [1, 0.8, 0.79, 1, 1, 1, 0, 0, 0, None, 1, 1],
        "Tied": [1, 0, 1, 1, 0, 0, 0, 0, 0, 0, 0, 1],
        "Always": [1] * 12,
        "Never": [0.79] * 12,
    }
    assert_rows_equal(
        comfort.comfort_season(spark, sheets(**make_weather_sheets(scores))).drop(
            "state_id"
        ),
        [
            ("Winter", 7, 4, "nov", "feb"),
            ("Tied", 4, 2, "mar", "apr"),
            ("Always", 12, 12, "jan", "dec"),
        ],
    )


def test_shortlist_ranks_by_score_then_population_then_id_and_excludes_visited_goals(
    spark, sheets
):
    populations = {
        "Best": 1,
        "Large": 9,
        "A": 5,
        "B": 5,
        "C": 5,
        "Sixth": 5,
        "Seen": 99,
    }
    source = sheets(
        area_state=[{"state_id": "AA", "region_id": "R"}],
        msa_roster=[metro(name, population=size) for name, size in populations.items()],
        msa_visit=[metro("Seen", is_legacy=0)],
        **make_weather_sheets(
            {name: [1 if name == "Best" else 0.5] for name in populations}
        ),
    )
    shortlist = comfort.monthly_destination_shortlist(spark, source).select(
        "region_id", "month", "position", "msa_id"
    )
    assert_rows_equal(
        shortlist,
        [
            ("R", "jan", *entry)
            for entry in enumerate(["Best", "Large", "A", "B", "C"], 1)
        ],
    )


def test_state_comfort_weights_only_scored_goals_with_positive_population(
    spark, sheets
):
    source = sheets(
        msa_roster=[
            metro("A", population=3),
            metro("B", population=1),
            metro("Empty", population=0),
        ],
        **make_weather_sheets({"A": [1, None], "B": [0.2, 0.4], "Empty": [0, 0, 1]}),
    )
    assert_rows_equal(
        comfort.state_month_comfort(spark, source), [("AA", 3, 0.8, 0.4, *[None] * 10)]
    )


def test_wider_thresholds_increase_comfort_score(spark, sheets):
    source = sheets(
        weather_noon=[metro("A", jan=85.0)], weather_dusk=[metro("A", jan=45.0)]
    )
    expected_scores = {
        40: [0.75, 0.85, 1.0],
        45: [0.75, 0.85, 1.0],
        50: [0.62, 0.72, 0.88],
    }
    assert_rows_equal(
        comfort.comfort_threshold_sweep(spark, source),
        [
            (cold_threshold, hot_threshold, "jan", 1, int(score == 1), 0, score)
            for cold_threshold in expected_scores
            for hot_threshold, score in zip(
                [75, 79, 85], expected_scores[cold_threshold]
            )
        ],
    )


def test_penalty_is_stricter_than_score_and_constant_series_has_null_correlation(
    spark, sheets
):
    source = sheets(
        weather_noon=[
            metro("A", **year([70.0, 89.0])),
            metro("B", "BB", **year([70.0, 78.0])),
        ],
        weather_dusk=[
            metro("A", **year([60.0, 69.0])),
            metro("B", "BB", **year([60.0, 46.0])),
        ],
    )
    assert_rows_equal(
        comfort.score_penalty_agreement(spark, source),
        [("AA", 2, 1, 1, 1.0), ("BB", 2, 2, 1, None)],
    )


def test_annual_totals_require_all_months_but_peaks_do_not(spark, sheets):
    normals = {
        "daily_mean": ["−12", " 36.0 ", *["0"] * 10],
        "precipitation": ["1", "T", "2.5", "2.5"],
        "daily_max": ["70", "80", "80"],
        "DAILY_MAX": ["99"],
    }
    rows = [
        {"id_state": "AA", "id_city": "A", "variable": name, **year(values)}
        for name, values in normals.items()
    ]
    profile = climate.climate_annual_profile(spark, sheets(city_climate=rows))
    assert_rows_equal(profile, [("AA", "A", 2.0, None, 80.0, "feb", "mar")])


def test_seasonal_fit_recovers_sinusoid_and_flags_outlier(spark, sheets):
    sinusoid = [
        50 + 3 * math.cos(math.pi * month / 6) + 4 * math.sin(math.pi * month / 6)
        for month in range(1, 13)
    ]
    readings_by_metro = {
        "Wave": sinusoid[:7],
        "Slip": [50.0] * 11 + [86.0],
        "Too few": sinusoid[:5],
    }
    source = sheets(
        weather_dusk=[
            metro(name, **year(readings))
            for name, readings in readings_by_metro.items()
        ]
    )
    fits = climate.seasonal_curve_fit(spark, source).selectExpr(
        "msa_id", "readings", "level", "amplitude", "round(rmse, 5)", "suspect_months"
    )
    assert_rows_equal(
        fits, [("Wave", 7, 50.0, 5.0, 0.0, 0), ("Slip", 12, 53.0, 6.0, 9.0, 1)]
    )


def test_imputation_uses_three_nearest_complete_metros_and_breaks_ties_by_id(
    spark, sheets
):
    donors = {"A": (1, 50.0), "B": (2, 60.0), "C": (3, 100.0), "D": (3, 0.0)}
    weather = [
        metro(name, **year(temperature)) for name, (_, temperature) in donors.items()
    ]
    source = sheets(
        msa_lonlat=[
            point("Gap", 0, 0),
            *[point(name, longitude, 0) for name, (longitude, _) in donors.items()],
        ],
        weather_noon=[*weather, metro("Gap", **year([9.0] * 11))],
        weather_dusk=[*weather, metro("Gap", **year(9.0))],
    )
    expected = [("AA", "Gap", "weather_noon", "dec", 70.0, haversine((0, 0), (3, 0)))]
    assert_rows_equal(neighbours.weather_from_neighbours(spark, source), expected)
