"""Incrementally update comfort scores from separate noon and dusk weather streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import zip_with

from metrotrek.functions.comfort import comfort_score
from metrotrek.operators.joins import has_key
from metrotrek.operators.reshape import unpivot_months
from metrotrek.operators.weather import readings
from metrotrek.sources.batch_table import BatchTable
from metrotrek.sources.schemas import METRO_KEY
from metrotrek.streaming.runner import read_stream, stream_to_table


def track_comfort_scores(spark: SparkSession, landing: str, output: str) -> DataFrame:
    """Update ``comfort_scores`` from ``landing/weather_noon`` and ``landing/weather_dusk``; return monthly scores.

    Both streams feed a single aggregation instead of a stream-stream join. State holds one row per metro
    regardless of which side arrives first, and a metro is rescored whenever it receives a new row.
    """
    readings_df = readings(
        read_stream(spark, landing, "weather_noon"),
        read_stream(spark, landing, "weather_dusk"),
    )
    scored_df = readings_df.withColumn(
        "score", zip_with("noon", "dusk", lambda noon, dusk: comfort_score(noon, dusk))
    )
    table = BatchTable(spark, f"{output}/comfort_scores", METRO_KEY)
    stream_to_table(scored_df, table, f"{output}/_checkpoints/comfort_scores")
    return (
        unpivot_months(table.read(), "noon", "dusk", "score")
        .filter(has_key(["noon", "dusk"]))
        .drop("month_num")
    )
