"""Tests for reading sheets and files and for writing tables."""

import json
import math
import random
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from metrotrek.plans.exchange import ingest, publish
from metrotrek.sources.batch_table import BatchTable
from metrotrek.sources.csv_files import read_csv, write_csv
from metrotrek.sources.schemas import SHEET_SCHEMAS
from metrotrek.sources.sheets import MissingColumnError, Sheets
from metrotrek.sources.storage import materialize, create_scratch_folder
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    list_data_files,
    metro,
    get_physical_plan,
    collect_rows,
    year,
)


def test_selects_columns_by_name_and_converts_nan_to_null(spark, tmp_path):
    table = make_arrow_table(
        "msa_lonlat", [metro("A", longitude=math.nan, latitude=2.0)]
    )
    reordered_table = table.select(table.column_names[::-1]).append_column(
        "remark", [["ignored"]]
    )
    pq.write_table(reordered_table, tmp_path / "msa_lonlat.parquet")
    assert collect_rows(Sheets(spark, str(tmp_path))["msa_lonlat"]) == [
        ("A", "AA", None, 2.0, None)
    ]


def test_reads_sheet_from_csv_export(spark, tmp_path):
    header = "state_id,msa_id,is_legacy,photo_count,miles_walked,photo_latest"
    lines = [header, "AA,A,,120.0,1.5,2021-03", "AA,B,1,10,,"]
    (tmp_path / "msa_visit.csv").write_text("\r\n".join(lines), encoding="utf-8-sig")
    visits_df = Sheets(spark, str(tmp_path))["msa_visit"]
    assert dict(visits_df.dtypes) == SHEET_SCHEMAS["msa_visit"]
    assert collect_rows(visits_df) == [
        ("A", "AA", 1.5, 120, "2021-03", None),
        ("B", "AA", None, 10, None, 1),
    ]


def test_csv_is_splittable_when_multi_line_is_disabled(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "4k"})
    (tmp_path / "trip_visit.csv").write_text(
        "\n".join(["trip_id,msa_id", *[f'T{n},"A, B"' for n in range(2000)]])
    )
    unsplit_df, split_df = (
        Sheets(spark, str(tmp_path), multi_line=enabled)["trip_visit"]
        for enabled in (True, False)
    )
    assert collect_rows(split_df) == collect_rows(unsplit_df)
    assert split_df.select(spark_partition_id()).distinct().count() > 1


def test_import_reports_missing_column_before_writing(spark, sheets, output):
    source = sheets()
    pq.write_table(
        make_arrow_table("weather_dusk", []).drop_columns("mar"),
        f"{source}/weather_dusk.parquet",
    )
    with pytest.raises(MissingColumnError, match="weather_dusk lacks column mar"):
        ingest.sheet_import(spark, source, output)
    assert not Path(output).exists()


def test_import_rejects_source_folder_as_output(spark, sheets):
    source = sheets()
    with pytest.raises(ValueError, match="source folder"):
        ingest.sheet_import(spark, source, f"file://{source}/")


def test_missing_sheet_error_includes_sheet_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="trip_visit"):
        Sheets(spark, str(tmp_path)).check(["trip_visit"])


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample):
    plan = get_physical_plan(
        Sheets(spark, sample)["weather_noon"].filter("msa_id = 'A'").select("jul")
    )
    assert "EqualTo(msa_id,A)" in plan
    assert "ReadSchema: struct<msa_id:string,jul:double>" in plan


@pytest.mark.parametrize("spreadsheet_style", [False, True])
def test_csv_round_trip_preserves_arbitrary_text(spark, output, spreadsheet_style):
    # Synthetic test strings, deliberately garbled.
    rng = random.Random(5)
    tokens = [
        '"',
        '""',
        "\\",
        ",",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "a",
        "null",
        "\u00a0",
        "\U0001f600",
    ]
    texts = [
        None,
        "",
        "long " * 30_000,
        *["".join(rng.choices(tokens, k=rng.randint(1, 4))) for _ in range(900)],
    ]
    rows = [(None, None), *zip(texts, texts[::-1])]
    write_csv(
        spark.createDataFrame(rows, "a string, b string"),
        output,
        spreadsheet_style=spreadsheet_style,
    )
    assert_rows_equal(read_csv(spark, output, keep_empty_text=True), rows)


def test_climate_ingest_exports_spreadsheet_csv_and_quarantines_raw_invalid_cells(
    spark, sheets, output
):
    city = {
        "id_city": "A",
        "id_state": "AA",
        "variable": "daily_mean",
        **year(["\u22128.3", " T ", "", "3,5"]),
    }
    observations_df = ingest.climate_csv_ingest(
        spark, sheets(city_climate=[city]), output
    )
    assert collect_rows(
        observations_df.filter("status = 'ok'").select("month", "value")
    ) == [("jan", -8.3)]
    quarantined_df = spark.read.parquet(f"{output}/quarantine/climate_cells")
    assert collect_rows(quarantined_df.select("month", "text")) == [
        ("apr", "3,5"),
        ("feb", " T "),
    ]
    (content,) = [file.read_bytes() for file in list_data_files(f"{output}/export")]
    assert (
        content.startswith(b"\xef\xbb\xbfid_city,")
        and content.count(b"\r\n") == content.count(b"\n") == 2
    )


def test_roster_ingest_quarantines_rows_with_missing_keys(spark, sheets, output):
    ingest.roster_csv_ingest(
        spark, sheets(msa_roster=[metro("A"), metro(""), metro("B", None)]), output
    )
    assert collect_rows(spark.read.parquet(f"{output}/roster").select("msa_id")) == [
        ("A",)
    ]
    assert collect_rows(
        spark.read.parquet(f"{output}/quarantine/roster").select("msa_id")
    ) == [("",), ("B",)]


def test_month_reload_overwrites_only_target_partition(spark, sheets, output):
    publish.weather_long_publish(
        spark, sheets(weather_noon=[metro("A", **year(70.0))]), output
    )
    files_before = set(list_data_files(output))
    result_df = publish.weather_month_reload(
        spark, sheets(weather_noon=[metro("A", **year(80.0))]), output, month="feb"
    )
    assert {
        file.parent.name for file in files_before ^ set(list_data_files(output))
    } == {"month=feb"}
    assert [row.noon for row in result_df.orderBy("month_num").collect()] == [
        70.0,
        80.0,
        *[70.0] * 10,
    ]


def test_map_layer_export_partitions_geojson_by_region_and_overwrites_on_rerun(
    spark, sheets, output
):
    goal_sheets = {
        "msa_roster": [metro("A")],
        "msa_lonlat": [metro("A", longitude=-97.0, latitude=40.0)],
    }
    for region in ("Old", "New"):
        publish.map_layer_export(
            spark,
            sheets(area_state=[{"state_id": "AA", "region_id": region}], **goal_sheets),
            output,
        )
    (file,) = list_data_files(output)
    assert file.parent.name == "region_id=New"
    assert json.loads(file.read_text()) == {
        "type": "Feature",
        "geometry": {"type": "Point", "coordinates": [-97.0, 40.0]},
        "properties": metro("A", msa_name=None, region_id="New", is_visited=False),
    }


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster_session, "step")


def make_key_value_df(spark, values):
    return spark.sql(f"VALUES {values}").toDF("key", "value")


@pytest.mark.parametrize("compact_after", [2, 16])
def test_later_batches_replace_all_rows_with_matching_keys(
    spark, output, compact_after
):
    table = BatchTable(spark, output, ["key"], compact_after)
    table.replace(
        make_key_value_df(spark, "('a', 0), ('a', 0), ('b', 0), ('b', 0), (NULL, 0)")
    )
    for values in ["('a', 1), ('c', 1)", "('c', 2)", "('d', 3)"]:
        table.apply(make_key_value_df(spark, values))
    expected = [("a", 1), ("b", 0), ("b", 0), ("c", 2), ("d", 3), (None, 0)]
    assert_rows_equal(BatchTable(spark, output, ["key"]).read(), expected)


def test_batch_writes_are_idempotent_and_atomic(spark, output):
    table = BatchTable(spark, output)
    table.apply(make_key_value_df(spark, "('a', 0)"), 0)
    table.apply(make_key_value_df(spark, "('again', 0)"), 0)
    make_key_value_df(spark, "('unfinished', 1)").write.parquet(
        f"{output}/changes/_batch=1"
    )
    assert collect_rows(table.read()) == [("a", 0)]
    table.apply(make_key_value_df(spark, "('b', 1)"), 1)
    assert collect_rows(table.read()) == [("a", 0), ("b", 1)]
