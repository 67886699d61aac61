"""Tests for the outputs, reporting and input validation of the two end-to-end jobs."""

import logging
import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from metrotrek.__main__ import main as command_line
from metrotrek.operators.quality import DuplicateRowsError
from metrotrek.plans.datasets import main, places
from metrotrek.plans.datasets.resumable import main_dataset_resume, build_main_stages
from metrotrek.sources.stages import Stage, StageStore, UnfinishedStageError
from tests.support import (
    make_arrow_table,
    assert_matches_job_sql,
    assert_rows_equal,
    list_data_files,
    metro,
    run_query,
    collect_rows,
    year,
)


def test_main_job_overwrites_all_outputs(
    spark, sheets, awkward, output, many_tasks, caplog
):
    caplog.set_level(logging.INFO, "metrotrek")
    main.main_dataset_build(
        spark,
        sheets(msa_roster=[metro("Earlier")] * 2, weather_noon=[metro("Earlier")]),
        output,
    )
    main.main_dataset_build(spark, awkward, output)
    jobs_by_output = {
        "weather_score": main.comfort_score_matrix,
        "city": main.goal_city_table,
        "stage_counters": main.city_stage_counters,
        "state": main.main_dataset_build,
    }
    for output_name, job in jobs_by_output.items():
        assert_matches_job_sql(
            spark.read.parquet(f"{output}/{output_name}"), job, awkward
        )
    duplicate_count = run_query(
        awkward, "SELECT count(*) - count(DISTINCT goal_rows) FROM goal_rows"
    )
    assert_rows_equal(
        spark.read.parquet(f"{output}/quarantine/goal_copies").agg(
            F.sum("surplus_copies")
        ),
        duplicate_count,
    )
    cities = [
        row
        for file in list_data_files(f"{output}/city")
        for row in pq.read_table(file).to_pylist()
    ]
    sort_keys = [
        [(row[key] is None, row[key] or "") for key in ("state_id", "msa_id")]
        for row in cities
    ]
    assert sort_keys == sorted(sort_keys)
    assert (
        "City compilation" in caplog.text
        and "keys repeat in the weather sheets" in caplog.text
    )


def test_state_aggregates_match_known_values(spark, sheets):
    source = sheets(
        area_state=[
            {"state_id": state, "metro_population": population}
            for state, population in zip("abc", [4, 0, 9])
        ],
        msa_roster=[
            metro("X", "a", mega_city="", population=1),
            metro("Y", "a"),
            metro("Z", "b"),
            metro("Q", None),
        ],
        msa_lonlat=[metro("X", "a", elevation=1.0), metro("Y", "a", elevation=2.0)],
        msa_visit=[
            metro("X", "a", photo_latest="2024-01", is_legacy=1),
            metro("Y", "a", photo_latest="2023-12", is_legacy=0),
            metro("Z", "b", photo_count=5),
        ],
    )
    states_df = main.main_dataset_build(spark, source)
    assert collect_rows(
        states_df.select("state_id", states_df.colRegex("`msa_.*`"))
    ) == [
        ("a", 1, 1, 2, 2.0, "2024-01", 2, 1, 1, 0.25),
        ("b", 0, 0, 1, None, None, 0, 0, 0, None),
        ("c", *[None] * 9),
    ]


def test_csv_cells_are_parsed_or_quarantined(spark, sheets, output, caplog):
    source = sheets(
        area_state=[{"state_id": "AA"}], msa_roster=[metro("A"), metro("B")]
    )
    Path(source, "msa_lonlat.parquet").unlink()
    # The malformed values are synthetic test data.
    lines = [
        "state_id,msa_id,longitude,latitude,elevation",
        "AA,A,west,nan,\u22128.3",
        'AA,B, 2 , ,"1,5"',
    ]
    Path(source, "msa_lonlat.csv").write_text("\n".join(lines), encoding="utf-8")
    assert (
        main.main_dataset_build(spark, source, output).first().msa_max_elevation == -8.3
    )
    assert collect_rows(spark.read.parquet(f"{output}/quarantine/cells")) == [
        ("msa_lonlat", "AA", "A", "longitude", "west"),
        ("msa_lonlat", "AA", "B", "elevation", "1,5"),
    ]
    assert "2 cells could not be read" in caplog.text


def test_final_count_includes_fan_out_from_duplicate_state(spark, sheets):
    source = sheets(
        area_state=[{"state_id": "AA"}] * 2, msa_roster=[metro("A"), metro("B", "??")]
    )
    assert (
        main.city_stage_counters(spark, source).first().final
        == main.goal_city_table(spark, source).count()
        == 3
    )


def test_extra_columns_are_opt_in_and_suffixed_on_name_collision(spark, sheets, output):
    rows = {
        "area_state": [{"state_id": "AA"}],
        "msa_roster": [metro("A", population=5)] * 2,
        "msa_lonlat": [metro("A")],
    }
    extra_columns = {
        "area_state": {"motto": ["Onward"], "msa_total": [-1]},
        "msa_roster": {
            "note": ["first", "second"],
            "No. of `parks`": [[1], [2]],
            "region_id": [8, 9],
        },
        "msa_lonlat": {"Note": [math.nan], "population": [True]},
    }
    source = sheets(**rows)
    for sheet_name, columns in extra_columns.items():
        table = make_arrow_table(sheet_name, rows[sheet_name])
        for column_name, values in columns.items():
            table = table.append_column(column_name, [values])
        pq.write_table(table, f"{source}/{sheet_name}.parquet")
    (state,) = main.main_dataset_build(
        spark, source, output, added_columns=True
    ).collect()
    assert (state.motto, state.msa_total_x, state.msa_total, state.msa_population) == (
        "Onward",
        -1,
        2,
        10,
    )
    column_names = [
        "note_x",
        "No. of `parks`",
        "region_id_x",
        "Note_y",
        "population_y",
        "population",
    ]
    cities = sorted(
        [row[name] for name in column_names]
        for row in spark.read.parquet(f"{output}/city").collect()
    )
    assert cities == [
        ["first", [1], 8, None, True, 5],
        ["second", [2], 9, None, True, 5],
    ]
    (default_state,) = main.city_and_state_tables(spark, source).collect()
    assert default_state.msa_total == 1 and "motto" not in default_state


def test_resumable_job_quarantines_duplicates_like_main_job(spark, sheets, output):
    main_dataset_resume(spark, sheets(msa_roster=[metro("A")] * 3), output)
    duplicates_df = spark.read.parquet(f"{output}/quarantine/goal_copies")
    assert collect_rows(duplicates_df.select("msa_id", "surplus_copies")) == [("A", 2)]


@pytest.mark.parametrize(
    "job",
    [
        main.main_dataset_build,
        main.goal_city_table,
        main.roster_duplicate_gate,
        main_dataset_resume,
    ],
)
def test_strict_mode_raises_on_duplicate_goal_rows_after_type_conversion(
    spark, sheets, output, job
):
    source = sheets(
        msa_roster=[metro("A", is_goal=1, mega_city="x"), metro("A", mega_city="yes")]
    )
    with pytest.raises(DuplicateRowsError, match="1 repeated goal rows"):
        job(spark, source, output, strict=True)
    assert not Path(output, "city").exists()


def test_strict_mode_allows_duplicate_non_goals_and_conflicting_goals(spark, sheets):
    source = sheets(
        msa_roster=[
            *[metro("A", is_goal=0)] * 2,
            metro("B", population=1),
            metro("B", population=2),
        ]
    )
    assert collect_rows(main.roster_duplicate_gate(spark, source, strict=True)) == [
        (2, 2, 0, True)
    ]


def test_unique_keys_option_raises_on_duplicate_key(spark, sheets, output):
    source = sheets(
        msa_roster=[metro("A")],
        msa_visit=[metro("A", photo_count=1), metro("A", photo_count=2)],
    )
    with pytest.raises(DuplicateRowsError, match="msa_visit"):
        main.main_dataset_build(spark, source, output, unique_keys=True)
    assert not Path(output).exists()
    assert main.comfort_score_matrix(spark, source, unique_keys=True).isEmpty()


def test_failed_run_resumes_from_last_completed_stage(spark, awkward, output):
    score_stage, city_stage, state_stage = build_main_stages(spark, awkward)
    failing_stage = Stage(
        "city",
        lambda: city_stage.build().withColumn(
            "fault", raise_error("stopped").cast("int")
        ),
    )
    store = StageStore(spark, output)
    with pytest.raises(SparkRuntimeException, match="stopped"):
        store.run([score_stage, failing_stage, state_stage])
    city_stage.build().limit(3).write.parquet(f"{output}/city/run-1", mode="append")
    with pytest.raises(UnfinishedStageError, match="city"):
        store.run([state_stage])

    report_df = main_dataset_resume(spark, awkward, output)
    assert_rows_equal(
        report_df.select("product", "built_in_run").distinct(),
        [("weather_score", 1), ("city", 3), ("state", 3)],
    )
    assert_matches_job_sql(store.read("city"), main.goal_city_table, awkward)
    assert_matches_job_sql(store.read("state"), main.main_dataset_build, awkward)
    files = list_data_files(output)
    assert store.run([score_stage, city_stage, state_stage]) == []
    assert list_data_files(output) == files


def test_place_report_writes_tables_and_spot_checks_requested_metro(
    spark, sheets, output, caplog
):
    caplog.set_level(logging.INFO, "metrotrek")
    source = sheets(
        area_state=[{"state_id": "AA", "statehood": -1}],
        msa_roster=[metro("Lost", is_goal=1)],
        weather_noon=[metro("Mild", **year(70.0)), metro("Hot", **year([80.0, 95.0]))],
        trip_visit=[{"trip_id": "T", "msa_id": None}] * 2,
    )
    report_df = places.place_weather_report_build(
        spark, source, output, metro="Hot", top=1
    )
    assert collect_rows(
        report_df.filter("position <= 2").select(
            "section", "msa_id", "month", "weather", "total_rows"
        )
    ) == [
        ("spot", "Hot", "feb", -20.0, 24),
        ("spot", "Hot", "jan", -5.0, 24),
        ("top", "Hot", "mar", 0.0, 24),
    ]
    assert spark.read.parquet(f"{output}/state").first().statehood is None
    assert collect_rows(spark.read.parquet(f"{output}/trip_visit")) == [("T", None)] * 2
    assert_matches_job_sql(
        spark.read.parquet(f"{output}/place"), places.place_refinement, source
    )
    assert "1 goal rows have no coordinates, among them ['Lost']" in caplog.text
    assert "24 rows of struct<msa_id:string" in caplog.text


def test_no_warning_when_every_goal_has_longitude(spark, sheets, caplog):
    source = sheets(
        msa_roster=[metro("A", is_goal=1), metro("Maybe")],
        msa_lonlat=[metro("A", longitude=1.0)],
    )
    assert places.coordinate_coverage_gaps(spark, source).isEmpty()
    assert "no coordinates" not in caplog.text


def test_missing_as_ideal_can_be_disabled(spark, sheets):
    source = sheets(
        weather_noon=[metro("A", **year(90.0))],
        weather_dusk=[metro("A", **year([55.0]))],
    )
    penalties_df = places.comfort_penalty_table(
        spark, source, cold=60.0, hot=80.0, missing_as_ideal=False
    )
    assert collect_rows(penalties_df.dropna().select("month", "weather")) == [
        ("jan", -15.0)
    ]


def test_cli_forwards_options_and_prints_result(
    spark, sheets, output, monkeypatch, capsys
):
    monkeypatch.setattr("metrotrek.__main__.build_session", lambda: spark)
    source = sheets(msa_roster=[metro(f"A rather long name {i}") for i in range(9)])
    command_line(
        [
            "spot_check_sample",
            source,
            "--size",
            "3",
            "--truncate",
            "16",
            "--result",
            output,
        ]
    )
    stdout = capsys.readouterr().out
    assert (
        "weight: double" in stdout
        and "A rather long..." in stdout
        and stdout.endswith("3 rows\n")
    )
    assert spark.read.parquet(output).count() == 3
