"""Test that the models outperform their baselines on holdout data and handle malformed rows."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from metrotrek.operators.regression import Model, fit
from metrotrek.plans.models.propensity import visit_propensity
from metrotrek.plans.models.recommendations import trip_stop_recommendations
from metrotrek.plans.models.temperature import (
    dusk_from_climate,
    temperature_from_geography,
)
from metrotrek.plans.models.zones import climate_zones
from metrotrek.sources.schemas import METRO_KEY
from tests.support import (
    assert_rows_equal,
    metro,
    load_weather_profiles,
    run_query,
    collect_rows,
    year,
)

pytestmark = pytest.mark.usefixtures("scalable_writes")

LABELLED_ROWS_SQL = {
    temperature_from_geography: """
        SELECT state_id, msa_id, month, noon
        FROM (SELECT *, unnest((SELECT list(month) FROM months)) AS month FROM points)
        LEFT JOIN readings USING (state_id, msa_id, month)
    """,
    dusk_from_climate: """
        SELECT state_id, msa_id, month, dusk FROM normals LEFT JOIN readings USING (state_id, msa_id, month)
        WHERE daily_max IS NOT NULL AND daily_mean IS NOT NULL
    """,
    visit_propensity: "SELECT state_id, msa_id, is_visited FROM metros",
}


def split(df):
    pdf = df.toPandas()
    assert (pdf.groupby(METRO_KEY)["is_holdout"].nunique() == 1).all()
    assert pdf["is_holdout"].mean() == pytest.approx(0.2, abs=0.04)
    return pdf[~pdf["is_holdout"]].dropna(), pdf[pdf["is_holdout"]].dropna()


def read_quality_metrics(spark, output):
    return {
        metric: values
        for metric, *values in collect_rows(spark.read.parquet(f"{output}/quality"))
    }


def compute_roc_auc(scores, labels):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


@pytest.mark.parametrize("job", LABELLED_ROWS_SQL)
def test_every_row_has_expected_label_and_finite_prediction(spark, awkward, job):
    df = job(spark, awkward)
    *key_and_label_cols, prediction_col, _ = df.columns
    assert_rows_equal(
        df.select(key_and_label_cols), run_query(awkward, LABELLED_ROWS_SQL[job])
    )
    assert np.isfinite(df.toPandas()[prediction_col]).all()


def test_geography_model_halves_mae_of_monthly_mean_baseline(spark, sample, output):
    training, holdout = split(temperature_from_geography(spark, sample, output))
    model_error = (holdout["noon"] - holdout["predicted"]).abs().mean()
    baseline_error = (
        (
            holdout["noon"]
            - holdout["month"].map(training.groupby("month")["noon"].mean())
        )
        .abs()
        .mean()
    )
    assert model_error <= baseline_error / 2
    assert read_quality_metrics(spark, output) == {
        "mean absolute error": pytest.approx([model_error, baseline_error])
    }


def test_dusk_model_outperforms_bias_corrected_daily_mean(spark, sample, output):
    columns = [*METRO_KEY, "month", "daily_mean"]
    daily_means = pd.DataFrame(
        run_query(sample, f"SELECT {', '.join(columns)} FROM normals"), columns=columns
    )
    training, holdout = (
        pdf.merge(daily_means)
        for pdf in split(dusk_from_climate(spark, sample, output))
    )
    offset = (training["dusk"] - training["daily_mean"]).mean()
    model_error = (holdout["dusk"] - holdout["predicted"]).abs().median()
    baseline_error = (holdout["dusk"] - holdout["daily_mean"] - offset).abs().median()
    assert model_error <= 0.8 * baseline_error
    assert read_quality_metrics(spark, output) == {
        "median absolute error": pytest.approx([model_error, baseline_error], rel=0.01)
    }


def test_propensity_model_outperforms_base_rate_and_matches_population_auc(
    spark, sample, output
):
    populations = pd.DataFrame(
        run_query(sample, "SELECT state_id, msa_id, population FROM metros"),
        columns=[*METRO_KEY, "people"],
    )
    training, holdout = (
        pdf.merge(populations) for pdf in split(visit_propensity(spark, sample, output))
    )
    labels = holdout["is_visited"]
    mse_scores = [
        ((labels - y_pred) ** 2).mean()
        for y_pred in (holdout["probability"], training["is_visited"].mean())
    ]
    auc_scores = [
        compute_roc_auc(holdout[score_col], labels)
        for score_col in ("probability", "people")
    ]
    assert (
        mse_scores[0] <= 0.92 * mse_scores[1] and auc_scores[0] >= auc_scores[1] - 0.01
    )
    expected = {
        "mean squared error": pytest.approx(mse_scores),
        "area under the ROC curve": pytest.approx(auc_scores),
    }
    assert read_quality_metrics(spark, output) == expected


def test_holdout_labels_do_not_leak_into_training(spark, sheets):
    sites = [metro(f"M{i}", longitude=-97.0, latitude=float(i)) for i in range(40)]

    def predictions(altered):
        noon = [
            metro(
                site["msa_id"],
                **year(9.0 if site["msa_id"] in altered else site["latitude"]),
            )
            for site in sites
        ]
        return temperature_from_geography(
            spark, sheets(msa_lonlat=sites, weather_noon=noon)
        ).drop("noon")

    original_rows = collect_rows(predictions(altered=set()))
    holdout_ids = {msa_id for _, msa_id, *_, is_holdout in original_rows if is_holdout}
    assert holdout_ids
    assert_rows_equal(predictions(altered=holdout_ids), original_rows)


def test_model_save_and_load_round_trip(spark, output):
    model = fit(
        spark.range(50).selectExpr("id", "3 + 2 * id - id * id AS y"),
        "y",
        ["id", "id * id"],
    )
    assert model.weights == pytest.approx({"1": 3, "id": 2, "id * id": -1}, abs=0.01)
    model.save(spark, output)
    assert Model.load(spark, output) == model


def compute_centroid_distances(readings, cluster_labels):
    return np.linalg.norm(
        readings - readings.groupby(np.asarray(cluster_labels)).transform("mean"),
        axis=1,
    )


def test_zones_have_lower_inertia_than_mean_temperature_bins(spark, sample, output):
    readings = load_weather_profiles(sample)
    assignments = (
        climate_zones(spark, sample, output)
        .toPandas()
        .set_index(METRO_KEY)
        .loc[readings.index]
    )
    bins = pd.qcut(readings.mean(axis=1).rank(method="first"), 8, labels=False)
    assert set(assignments["zone"]) == set(range(8))
    assert (assignments["distance"] ** 2).sum() <= 0.95 * (
        compute_centroid_distances(readings, bins) ** 2
    ).sum()
    centroids = [
        row.noon + row.dusk
        for row in spark.read.parquet(f"{output}/zone_means").orderBy("zone").collect()
    ]
    assert np.array(centroids) == pytest.approx(
        readings.groupby(assignments["zone"]).mean().to_numpy()
    )


def test_computes_centroid_distance_for_every_metro_with_complete_readings(
    spark, awkward
):
    readings = load_weather_profiles(awkward)
    assignments = climate_zones(spark, awkward, zones=3).toPandas().set_index(METRO_KEY)
    assert sorted(assignments.index) == sorted(readings.index)
    expected = compute_centroid_distances(
        readings.loc[assignments.index], assignments["zone"]
    )
    assert assignments["distance"].to_numpy() == pytest.approx(expected)


def test_identical_climates_share_a_zone_with_fewer_profiles_than_zones(spark, sheets):
    weather = [
        metro(msa_id, **year(temperature))
        for msa_id, temperature in zip("ABC", [50.0, 50.0, 80.0])
    ]
    assignments = (
        climate_zones(spark, sheets(weather_noon=weather, weather_dusk=weather))
        .toPandas()
        .set_index("msa_id")
    )
    assert (
        assignments["zone"]["A"] == assignments["zone"]["B"] != assignments["zone"]["C"]
    )
    assert not assignments["distance"].any()


def validate_and_get_hit_rates(df, source):
    """Validate the recommendations' structure and return the hit rates of the model and the popularity baseline."""
    trips = dict(
        run_query(
            source,
            "SELECT trip_id, list(msa_id ORDER BY msa_id) FROM stops GROUP BY trip_id",
        )
    )
    holdout_stops = {
        trip_id: stops.pop(0) for trip_id, stops in trips.items() if len(stops) >= 4
    }
    visit_counts = Counter(stop for stops in trips.values() for stop in stops)
    popular_stops = sorted(
        visit_counts, key=lambda msa_id: (-visit_counts[msa_id], msa_id)
    )
    recommendations = df.toPandas().sort_values("position").groupby("trip_id").agg(list)
    assert sorted(recommendations.index) == sorted(holdout_stops)
    hits = []
    for trip_id, positions, recommended, holdout_ids in recommendations.itertuples():
        baseline = [
            msa_id
            for msa_id in popular_stops[: len(trips[trip_id]) + 5]
            if msa_id not in trips[trip_id]
        ][:5]
        assert positions == list(range(1, len(baseline) + 1)) and set(holdout_ids) == {
            holdout_stops[trip_id]
        }
        assert len(
            {
                msa_id
                for msa_id in recommended
                if msa_id in visit_counts and msa_id not in trips[trip_id]
            }
        ) == len(baseline)
        hits.append(
            [holdout_stops[trip_id] in recommended, holdout_stops[trip_id] in baseline]
        )
    return np.mean(hits, axis=0).tolist()


def test_recommendations_double_hit_rate_of_popularity_baseline(spark, sample, output):
    model_hit_rate, baseline_hit_rate = validate_and_get_hit_rates(
        trip_stop_recommendations(spark, sample, output), sample
    )
    assert model_hit_rate >= 2 * baseline_hit_rate
    assert read_quality_metrics(spark, output) == {
        "hit rate": pytest.approx([model_hit_rate, baseline_hit_rate])
    }


def test_recommendations_are_valid_for_malformed_trips(
    spark, awkward, output, many_tasks
):
    hit_rates = validate_and_get_hit_rates(
        trip_stop_recommendations(spark, awkward, output), awkward
    )
    assert read_quality_metrics(spark, output) == {"hit rate": pytest.approx(hit_rates)}


def test_recommendations_are_unchanged_when_trips_exceed_stops_per_row(
    spark, awkward, monkeypatch
):
    expected = collect_rows(trip_stop_recommendations(spark, awkward))
    monkeypatch.setattr("metrotrek.plans.models.recommendations._STOPS_PER_ROW", 3)
    assert collect_rows(trip_stop_recommendations(spark, awkward)) == expected


def test_fit_reports_convergence_status(spark, sample, output, caplog):
    climate_zones(spark, sample, output, max_iterations=1)
    assert (
        collect_rows(spark.read.parquet(f"{output}/fit")) == [(1, False, 0)]
        and "not converged" in caplog.text
    )
    climate_zones(spark, sample, output)
    assert spark.read.parquet(f"{output}/fit").first().converged
    training_df = spark.range(200).selectExpr(
        "id AS x", "id % 7 + id / 50 > 5 AS label"
    )
    unconverged_model, converged_model = (
        fit(training_df, "label", ["x"], logistic=True, max_iterations=max_iter)
        for max_iter in (1, 100)
    )
    assert converged_model.converged and not unconverged_model.converged


def test_fit_counts_excluded_out_of_range_labels(spark, sheets, output):
    msa_ids = [f"M{i}" for i in range(20)]
    source = sheets(
        msa_lonlat=[metro(msa_id, longitude=1.0, latitude=2.0) for msa_id in msa_ids],
        weather_noon=[metro(msa_id, **year([60.0, 999.0])) for msa_id in msa_ids],
    )
    invalid_training_df = temperature_from_geography(spark, source, output).where(
        "month = 'feb' AND NOT is_holdout"
    )
    assert (
        spark.read.parquet(f"{output}/fit").first().labels_left_out
        == invalid_training_df.count()
        > 0
    )
