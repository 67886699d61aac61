"""Tests for nearest-neighbour searches, tours and trip overlaps against brute-force results."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from metrotrek.functions.geo import POINT_COLUMNS
from metrotrek.functions.routing import haversine_matrix
from metrotrek.operators.twins import approximate_neighbours
from metrotrek.plans.goals import touring
from metrotrek.plans.trips import overlaps
from metrotrek.plans.weather.neighbours import climate_twins
from metrotrek.sources.schemas import HOME_METRO, METRO_KEY
from tests.support import (
    assert_matches_job_sql,
    assert_rows_equal,
    haversine,
    metro,
    load_weather_profiles,
    run_query,
    collect_rows,
    year,
)

pytestmark = pytest.mark.usefixtures("scalable_writes")

OPEN_GOALS_SQL = """
    SELECT state_id, msa_id, longitude, latitude FROM goals LEFT JOIN points USING (state_id, msa_id)
    WHERE NOT is_visited
"""


def make_goal_sheets(points):
    names = [f"M{i}" for i in range(len(points))]
    coordinate_rows = [
        metro(name, **dict(zip(POINT_COLUMNS, point)))
        for name, point in zip(names, points)
    ]
    return {
        "msa_roster": [metro(name) for name in names],
        "msa_lonlat": coordinate_rows,
    }


def load_open_goal_points(source):
    return {
        (state, name): point
        for state, name, *point in run_query(source, OPEN_GOALS_SQL)
    }


def spanning_tree_miles(points):
    distances = haversine_matrix(*np.array(points).T)
    unvisited = np.arange(1, len(distances))
    min_distances = distances[0]
    total = 0.0
    while len(unvisited):
        nearest = unvisited[min_distances[unvisited].argmin()]
        total += min_distances[nearest]
        unvisited = unvisited[unvisited != nearest]
        min_distances = np.minimum(min_distances, distances[nearest])
    return total


@pytest.fixture
def coast(sheets):
    """Several blocks of goals on one meridian, where the optimal tour is twice the minimum spanning tree length."""
    rng = random.Random(8)
    return sheets(
        **make_goal_sheets([(-97.0, rng.uniform(20, 50)) for _ in range(3500)])
    )


@pytest.fixture
def uneven(sheets):
    """Skewed goals in one state: a dense cluster, duplicate points, antimeridian and polar points, and outliers."""
    rng = random.Random(4)
    points = [(rng.gauss(-97, 0.01), rng.gauss(40, 0.01)) for _ in range(900)] + [
        (12.0, 34.0)
    ] * 300
    points += [
        (rng.choice([-1, 1]) * rng.uniform(179, 180), rng.uniform(50, 52))
        for _ in range(150)
    ]
    points += [
        (rng.uniform(-180, 180), rng.uniform(min_lat, 90))
        for min_lat in [89] * 60 + [-90] * 60
    ]
    return sheets(**make_goal_sheets(points))


def test_nearest_goals_are_exact_on_skewed_data(spark, uneven, many_tasks):
    assert_matches_job_sql(
        touring.nearest_open_goals(spark, uneven), touring.nearest_open_goals, uneven
    )


@pytest.mark.parametrize("size", [1, 3])
def test_nearest_goals_with_fewer_neighbours_than_requested(spark, sheets, size):
    source = sheets(**make_goal_sheets([(10.0 * i**2, 0.0) for i in range(size)]))
    assert_matches_job_sql(
        touring.nearest_open_goals(spark, source), touring.nearest_open_goals, source
    )


@pytest.mark.parametrize("folder", ["sample", "awkward", "uneven", "coast"])
def test_tours_are_closed_and_within_spanning_tree_bound(spark, request, folder):
    source = request.getfixturevalue(folder)
    points = {
        key: point
        for key, point in load_open_goal_points(source).items()
        if point[0] is not None
    }
    tours_pdf = (
        touring.goal_tour_order(spark, source).toPandas().sort_values("position")
    )
    assert sorted(zip(tours_pdf["state_id"], tours_pdf["msa_id"])) == sorted(points)
    for state, tour in tours_pdf.groupby("state_id"):
        stops = [points[state, name] for name in tour["msa_id"]]
        assert tour["position"].tolist() == list(range(1, len(tour) + 1))
        assert tour["msa_id"].iat[0] == tour["msa_id"].min()
        assert tour["next_miles"].tolist() == pytest.approx(
            list(map(haversine, stops, stops[1:] + stops[:1]))
        )
        assert tour["next_miles"].sum() <= 2.5 * spanning_tree_miles(stops)


@pytest.mark.parametrize("folder", ["sample", "awkward"])
def test_trip_plan_visits_each_open_goal_once_with_correct_mileage(
    spark, request, folder
):
    source = request.getfixturevalue(folder)
    points = load_open_goal_points(source)
    (home,) = run_query(
        source,
        f"SELECT longitude, latitude FROM points_by_id WHERE msa_id = '{HOME_METRO}'",
    )
    plan_pdf = (
        touring.seasonal_trip_plan(spark, source, max_stops=6)
        .toPandas()
        .sort_values("stop")
    )
    assert sorted(zip(plan_pdf["state_id"], plan_pdf["msa_id"])) == sorted(points)
    scored_states = {
        state for (state,) in run_query(source, "SELECT DISTINCT state_id FROM scored")
    }
    for _, trip in plan_pdf.groupby("trip_id"):
        assert trip["stop"].tolist() == list(range(1, len(trip) + 1)) and len(trip) <= 6
        has_weather = bool(scored_states & set(trip["state_id"]))
        assert (
            trip["month"].nunique(dropna=False) == 1
            and trip["month"].notna().all() == has_weather
        )
        stops = [points[key] for key in zip(trip["state_id"], trip["msa_id"])]
        if stops[0][0] is not None:
            leg_miles = list(map(haversine, [home, *stops], [*stops, home]))
            assert trip["leg_miles"].tolist() == pytest.approx(leg_miles[:-1])
            assert trip["trip_miles"].to_numpy() == pytest.approx(sum(leg_miles))


def test_trip_plan_groups_nearby_goals_and_selects_best_month(spark, sheets):
    tables = make_goal_sheets(
        [
            (longitude + step / 10, 40.0)
            for longitude in (-120, -75)
            for step in range(3)
        ]
    )
    tables["msa_lonlat"].append(metro("Home", longitude=-97.0, latitude=40.0))
    dusk_readings = [[60.0, 20.0]] * 3 + [[20.0, 60.0]] * 3
    noon_rows = [metro(f"M{i}", **year(70.0)) for i in range(6)]
    dusk_rows = [
        metro(f"M{i}", **year(readings)) for i, readings in enumerate(dusk_readings)
    ]
    source = sheets(weather_noon=noon_rows, weather_dusk=dusk_rows, **tables)
    plan_pdf = touring.seasonal_trip_plan(
        spark, source, home="Home", max_stops=4
    ).toPandas()
    trips = (
        plan_pdf.groupby(["month", "trip_id"])["msa_id"]
        .agg(sorted)
        .droplevel("trip_id")
    )
    assert trips.to_dict() == {"jan": ["M0", "M1", "M2"], "feb": ["M3", "M4", "M5"]}


def test_trip_plan_rejects_unknown_home_and_returns_nulls_for_missing_data(
    spark, sheets
):
    tables = make_goal_sheets([(179.0, 51.0), (-179.0, 51.0)])
    with pytest.raises(ValueError, match="Hoem"):
        touring.seasonal_trip_plan(spark, sheets(**tables), home="Hoem")
    tables["msa_roster"].append(metro("Home", is_goal=0))
    plan_df = touring.seasonal_trip_plan(spark, sheets(**tables), home="Home")
    assert_rows_equal(
        plan_df.select("msa_id", "trip_miles", "month", "trip_score"),
        [(f"M{n}", *[None] * 3) for n in (0, 1)],
    )


def test_climate_twins_are_independent_of_partitioning(
    spark, sheets, configure, many_tasks
):
    rng = np.random.default_rng(3)
    readings = rng.random((2, 9000, 2)) @ rng.random((2, 12))
    noon_rows, dusk_rows = (
        [metro(f"M{i}", **year(row)) for i, row in enumerate(rows)]
        for rows in readings.tolist()
    )
    source = sheets(weather_noon=noon_rows, weather_dusk=dusk_rows)
    results = []
    for num_partitions in ("2", "5"):
        configure({"spark.sql.shuffle.partitions": num_partitions})
        results.append(collect_rows(climate_twins(spark, source)))
    assert results[0] == results[1]


def assert_approximate_neighbours(
    vectors, query_ids, neighbour_ids, ranks, distances, count
):
    squared_norms = (vectors**2).sum(axis=1)
    distance_matrix = np.sqrt(
        np.maximum(squared_norms[:, None] + squared_norms - 2 * vectors @ vectors.T, 0)
    )
    assert sorted(zip(query_ids, ranks)) == [
        (row, i + 1) for row in range(len(vectors)) for i in range(count)
    ]
    assert (query_ids != neighbour_ids).all() and len(
        set(zip(query_ids, neighbour_ids))
    ) == len(query_ids)
    assert distances == pytest.approx(
        np.linalg.norm(vectors[query_ids] - vectors[neighbour_ids], axis=1)
    )
    assert (
        np.diff(distances[np.lexsort([ranks, query_ids])].reshape(-1, count)) >= 0
    ).all()
    assert (
        distances <= 1.2 * np.sort(distance_matrix)[query_ids, ranks] + 1e-4
    ).mean() >= 0.9


@pytest.mark.parametrize("folder", ["sample", "awkward"])
def test_climate_twins_approximate_exact_nearest_neighbours(spark, request, folder):
    source = request.getfixturevalue(folder)
    profiles_pdf = load_weather_profiles(source)
    neighbours_pdf = climate_twins(spark, source).toPandas()
    query_ids = profiles_pdf.index.get_indexer(
        pd.MultiIndex.from_frame(neighbours_pdf[METRO_KEY])
    )
    neighbour_ids = profiles_pdf.index.get_indexer(
        pd.MultiIndex.from_frame(neighbours_pdf[["twin_state_id", "twin_msa_id"]])
    )
    ranks_and_distances = (
        neighbours_pdf["position"].to_numpy(),
        neighbours_pdf["distance"].to_numpy(),
    )
    assert_approximate_neighbours(
        profiles_pdf.to_numpy(),
        query_ids,
        neighbour_ids,
        *ranks_and_distances,
        count=min(5, len(profiles_pdf) - 1),
    )


def test_vector_search_adds_passes_until_accuracy_target_is_met(spark, caplog):
    caplog.set_level("INFO", "metrotrek")
    vectors = np.vstack(
        [np.random.default_rng(1).normal(size=(2000, 8)), np.ones((1000, 8))]
    )
    vectors_df = spark.createDataFrame(
        enumerate(vectors.tolist()), "id bigint, vector array<double>"
    )
    neighbours = (
        approximate_neighbours(vectors_df, 3, reach=64)
        .select("id", "twin", "position", "distance")
        .toArrow()
    )
    assert_approximate_neighbours(
        vectors, *[column.to_numpy() for column in neighbours.columns], count=3
    )
    assert "After 2 passes" in caplog.text


@pytest.mark.parametrize("job", [overlaps.co_visited_metros, overlaps.similar_trips])
def test_overlaps_are_complete_with_hot_key_and_long_or_duplicate_trips(
    spark, sheets, job
):
    rng = random.Random(6)
    trips = [
        range(start, start + rng.randint(2, 9))
        for start in rng.choices(range(60), k=150)
    ]
    trips += [range(600), range(40, 640), range(550, 900), *[range(3)] * 270]
    stop_rows = [
        {"trip_id": f"T{trip}", "msa_id": f"M{stop}"}
        for trip, stops in enumerate(trips)
        for stop in [-1, *stops]
    ]
    source = sheets(trip_visit=stop_rows)
    assert_matches_job_sql(job(spark, source), job, source)


@pytest.mark.parametrize("min_shared", [2, 3, 5])
def test_co_visit_counts_aggregate_across_short_and_long_trips(
    spark, sheets, many_tasks, min_shared
):
    rng = random.Random(min_shared)
    names = ["", *[f"M{i}" for i in range(120)]]
    sizes = [*rng.choices(range(1, 12), k=200), 31, 32, 32, 33, 33, 33, 34, 60, 60]
    trips = {f"T{i}": sorted(rng.sample(names, size)) for i, size in enumerate(sizes)}
    stop_rows = [
        {"trip_id": trip, "msa_id": name}
        for trip, visited in trips.items()
        for name in visited
    ]
    null_key_rows = [
        *[{"msa_id": name} for name in names],
        {"trip_id": "T0"},
        {"trip_id": "Nowhere"},
        {},
    ]
    trip_counts = Counter(row["msa_id"] for row in stop_rows)
    pair_counts = Counter(
        pair for visited in trips.values() for pair in combinations(visited, 2)
    )
    assert_rows_equal(
        overlaps.co_visited_metros(
            spark,
            sheets(trip_visit=stop_rows + stop_rows[::3] + null_key_rows),
            min_shared=min_shared,
        ),
        [
            (
                a,
                b,
                count,
                trip_counts[a],
                trip_counts[b],
                count * len(trips) / (trip_counts[a] * trip_counts[b]),
            )
            for (a, b), count in pair_counts.items()
            if count >= min_shared
        ],
    )
