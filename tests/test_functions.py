"""Tests for scalar functions against known values and Python reference implementations."""

import datetime as dt
import itertools
import math
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from metrotrek.functions import cells, comfort, dates, geo, routing, text
from metrotrek.functions.forests import label_connected_components
from tests.support import haversine

POINTS = st.lists(
    st.tuples(st.floats(-180, 180), st.floats(-90, 90)), min_size=2, max_size=9
)


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates a column function, given one list of values per argument."""

    def apply(func, *columns):
        df = spark.createDataFrame(
            pa.table(
                {f"c{index}": list(values) for index, values in enumerate(columns)}
            )
        )
        return df.select(func(*map(col, df.columns))).toArrow().column(0).to_pylist()

    return apply


def test_comfort_score_matches_known_values(evaluate):
    cases = {
        (70.0, 50.0): 1.0,
        (70.0, 40.0): 0.83,
        (95.0, 70.0): 0.36,
        (30.0, 10.0): 0.0,
        (40.0, 42.0): 2.5,
        (46.0, 38.0): 0.12,
        (48.0, 40.0): 0.38,
        (60.0, 60.0): None,
        (40.0, 40.0): None,
        (None, 50.0): None,
        (50.0, None): None,
    }
    assert repr(evaluate(comfort.comfort_score, *zip(*cases))) == repr(
        list(cases.values())
    )


def test_comfort_score_matches_numpy_on_temperature_grid(evaluate):
    noon, dusk = (
        grid.ravel()
        for grid in np.meshgrid(
            np.arange(200, 1100, 7) / 10, np.arange(100, 900, 9) / 10
        )
    )
    noon, dusk = noon[noon > dusk], dusk[noon > dusk]
    penalty = np.minimum(dusk - 45, 0) + np.minimum(79 - noon, 0)
    expected = np.clip((noon - dusk + penalty) / (noon - dusk), 0, 1).round(2)
    assert evaluate(comfort.plausible_score, noon, dusk) == expected.tolist()


def test_penalties_match_known_values(evaluate):
    dusk = [40.0, 60.0, 50.0, None, 45.25, 49.96]
    noon = [95.0, 70.0, 75.0, 80.0, None, 75.01]
    assert (
        repr(evaluate(comfort.cold_penalty, dusk))
        == "[-10.0, 0.0, 0.0, 0.0, -4.8, 0.0]"
    )
    assert (
        repr(evaluate(comfort.heat_penalty, noon))
        == "[-20.0, 0.0, 0.0, -5.0, 0.0, 0.0]"
    )


def test_penalty_rounding_matches_decimal_half_up(evaluate):
    dusk = [hundredths / 100 for hundredths in range(-6000, 5100)] + [
        -1e15 - 0.125,
        -1e20,
    ]
    expected = [
        float(Decimal(repr(min(value - 50, 0))).quantize(Decimal("0.1"), ROUND_HALF_UP))
        for value in dusk
    ]
    assert evaluate(comfort.cold_penalty, dusk) == expected


def test_null_flag_defaults_to_true_unless_overridden(evaluate):
    assert evaluate(cells.flag, [0, 1, 2, None]) == [False, True, True, True]
    assert evaluate(lambda column: cells.flag(column, blank=False), [0, 1, None]) == [
        False,
        True,
        False,
    ]


def test_only_null_and_lowercase_nan_are_blank_markers(evaluate):
    assert evaluate(cells.marker_text, ["nan", None, "NaN", " ", "k"]) == [
        "",
        "",
        "NaN",
        " ",
        "k",
    ]


def test_parses_numeric_strings(evaluate):
    valid = {"41": 41.0, " 41.0 ": 41.0, "\u22128.3": -8.3, "+3.27": 3.27}
    invalid = [
        None,
        "",
        "T",
        "NaN",
        "3,5",
        "1e3",
        "4.",
        ".5",
        "7\n",
        "\u2212",
        "\u0663",
        "1d",
    ]
    assert evaluate(cells.typed_number, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_parses_date_strings(evaluate):
    day = dt.date(2021, 3, 9)
    date_strings = [
        "2021-03-09",
        "2021-03-09 00:00:00",
        "3/9/2021",
        "2021-03",
        "2021-02-30",
        "2021?",
        " 2021-03-09",
    ]
    assert evaluate(dates.iso_date, date_strings) == [
        day,
        day,
        None,
        None,
        None,
        None,
        None,
    ]
    assert evaluate(dates.typed_date, date_strings) == [
        day,
        day,
        day,
        day.replace(day=1),
        None,
        None,
        None,
    ]


def test_extracts_date_in_utc(evaluate):
    just_after_midnight = dt.datetime(2025, 7, 1, 0, 0, 1, tzinfo=dt.timezone.utc)
    assert evaluate(dates.utc_day, [just_after_midnight]) == [dt.date(2025, 7, 1)]


def test_normalizes_id_case_whitespace_and_unicode_form(evaluate):
    # Synthetic IDs with deliberately inconsistent formatting.
    assert evaluate(text.fold_id, ["An\u0303il  AA", "\u00a0A\u00d1IL\taa ", None]) == [
        *["a\u00f1il aa"] * 2,
        None,
    ]


def test_distance_handles_antimeridian_and_antipodal_points(evaluate):
    pairs = [
        (179.5, 10.0, -179.5, 10.0),
        (-97.0, 40.0, 83.0, -40.0),
        (5.0, 5.0, 5.0, 5.0),
        (0.0, 90.0, 77.0, 89.0),
    ]
    expected = [haversine(pair[:2], pair[2:]) for pair in pairs]
    assert evaluate(geo.great_circle_miles, *zip(*pairs)) == pytest.approx(expected)


def test_space_filling_curve_visits_adjacent_cells_within_hemisphere(evaluate):
    grid = np.array(list(itertools.product(range(16), repeat=2)))
    positions = evaluate(
        geo.curve_position,
        (grid[:, 0] + 0.5) * 11.25 - 180,
        (grid[:, 1] + 0.5) * 11.25 - 90,
    )
    assert set(np.abs(np.diff(grid[np.argsort(positions)], axis=0)).sum(axis=1)) == {1}


@settings(deadline=None, database=None)
@given(POINTS)
def test_tsp_path_preserves_endpoints_and_visits_each_point_once(points):
    path = routing.solve_tsp_path(routing.haversine_matrix(*np.array(points).T))
    assert (path[0], path[-1], sorted(path)) == (
        0,
        len(points) - 1,
        list(range(len(points))),
    )


@settings(deadline=None, database=None)
@given(POINTS, st.integers(1, 4))
def test_optimal_split_cost_matches_brute_force(points, max_stops):
    distances = routing.haversine_matrix(*np.array(points).T)
    home_miles = distances[0, 1:]
    leg_miles = np.diag(distances, 1)[1:]

    def compute_cost(starts):
        trips = list(itertools.pairwise([*starts, len(home_miles)]))
        if max(end - start for start, end in trips) > max_stops:
            return math.inf
        return sum(
            home_miles[start] + leg_miles[start : end - 1].sum() + home_miles[end - 1]
            for start, end in trips
        )

    candidates = range(1, len(home_miles))
    min_cost = min(
        compute_cost([0, *splits])
        for n in range(len(home_miles))
        for splits in itertools.combinations(candidates, n)
    )
    assert compute_cost(
        routing.find_optimal_splits(leg_miles, home_miles, max_stops)
    ) == pytest.approx(min_cost, abs=1e-6)


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 11), st.integers(0, 11)), min_size=1))
def test_connected_components_match_transitive_closure(edges):
    src, dst = np.array(edges).T
    adjacency = np.eye(12, dtype=bool)
    adjacency[src, dst] = adjacency[dst, src] = True
    assert (
        label_connected_components(src, dst, 12).tolist()
        == np.linalg.matrix_power(adjacency, 12).argmax(axis=1).tolist()
    )
