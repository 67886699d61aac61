"""Tests that sketches and samples stay within their documented error bounds."""

from collections import Counter

import numpy as np
import pytest

from metrotrek.plans.audits.values import spot_check_sample
from metrotrek.plans.trips.timing import approx_metros_reached
from metrotrek.plans.weather.climate import QUANTILES, approx_temperature_quantiles
from tests.support import metro, run_query, collect_rows

REACH_SQL = """
    SELECT period, count(*), count(DISTINCT msa_id)
    FROM (SELECT msa_id, unnest([strftime(start_date, '%Y-%m'), strftime(start_date, '%Y'), 'all']) AS period
          FROM trip_visit JOIN trips USING (trip_id) WHERE msa_id IS NOT NULL AND start_date IS NOT NULL)
    GROUP BY period
"""
TEMPERATURES_SQL = """
    SELECT coalesce(region_id, 'unknown'), sheet, month, list(value)
    FROM weather_cells LEFT JOIN area_state USING (state_id) WHERE value IS NOT NULL GROUP BY ALL
"""


@pytest.fixture
def wide_ranging(sheets):
    """Write two months of trips with overlapping stops and more distinct metros than a sketch can retain."""
    trips = [
        {"trip_id": month, "trip_start": f"2021-{month}-01"} for month in ("01", "02")
    ]
    metros_by_trip = {"01": range(50_000), "02": range(30_000, 90_000)}
    stops = [
        {"trip_id": trip, "msa_id": str(msa_id)}
        for trip, msa_ids in metros_by_trip.items()
        for msa_id in msa_ids
    ]
    return sheets(trip_roster=trips, trip_visit=stops)


@pytest.mark.parametrize("folder", ["sample", "awkward", "wide_ranging"])
def test_approx_distinct_metro_counts_are_within_five_percent(
    spark, request, output, folder
):
    source = request.getfixturevalue(folder)
    estimates = collect_rows(approx_metros_reached(spark, source, output))
    exact = sorted(run_query(source, REACH_SQL))
    assert [row[:2] for row in sorted(estimates)] == [row[:2] for row in exact]
    assert [row[2] for row in sorted(estimates)] == pytest.approx(
        [row[2] for row in exact], rel=0.05
    )
    assert spark.read.parquet(f"{output}/monthly_reach").count() == sum(
        "-" in period for period, *_ in exact
    )


@pytest.mark.parametrize("folder", ["sample", "awkward"])
def test_quantile_rank_error_is_within_one_percent(spark, request, folder):
    source = request.getfixturevalue(folder)
    readings_by_group = {
        tuple(key): np.array(values)
        for *key, values in run_query(source, TEMPERATURES_SQL)
    }
    rows = approx_temperature_quantiles(spark, source).collect()
    assert sorted(row[:3] for row in rows) == sorted(readings_by_group)
    for row in rows:
        values = readings_by_group[row[:3]]
        assert row.readings == len(values)
        for name, quantile in QUANTILES.items():
            assert row[name] in values
            assert (values < row[name]).mean() <= quantile + 0.01 and (
                values <= row[name]
            ).mean() >= quantile - 0.01


def test_sample_depends_on_seed_but_not_row_order_or_duplicates(spark, sheets):
    roster = [metro(f"M{i}") for i in range(40)] + [
        metro("Only", "BB"),
        metro(None),
        metro("Lost", None),
    ]
    sampled_rows = collect_rows(spot_check_sample(spark, sheets(msa_roster=roster)))
    assert Counter((state, *stats) for state, _, *stats in sampled_rows) == {
        ("AA", 40, 8.0): 5,
        ("BB", 1, 1.0): 1,
    }
    assert (
        collect_rows(
            spot_check_sample(spark, sheets(msa_roster=roster[::-1] + roster[:9] * 5))
        )
        == sampled_rows
    )
    assert (
        collect_rows(spot_check_sample(spark, sheets(msa_roster=roster), seed=2))
        != sampled_rows
    )


def test_metros_are_sampled_uniformly(spark, sheets):
    roster = [
        metro(f"M{i}", f"S{state}") for state in range(2000) for i in [*range(10), 0, 0]
    ]
    sample_counts = Counter(
        row.msa_id
        for row in spot_check_sample(spark, sheets(msa_roster=roster)).collect()
    )
    assert list(sample_counts.values()) == pytest.approx([1000] * 10, abs=90)
