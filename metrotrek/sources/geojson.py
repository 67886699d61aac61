"""Read and write point features as newline-delimited GeoJSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, struct

from metrotrek.functions.geo import POINT_COLUMNS


def write_points(points_df: DataFrame, path: str, folder_by: str) -> None:
    """Write one feature per row, partitioned by ``folder_by``, overwriting any existing output.

    Every column except longitude and latitude becomes a property. Large partitions are split across tasks.
    """
    features_df = points_df.hint("rebalance", folder_by).select(
        lit("Feature").alias("type"),
        struct(
            lit("Point").alias("type"), array(*POINT_COLUMNS).alias("coordinates")
        ).alias("geometry"),
        struct(
            *[name for name in points_df.columns if name not in POINT_COLUMNS]
        ).alias("properties"),
        folder_by,
    )
    features_df.write.partitionBy(folder_by).json(
        path, mode="overwrite", ignoreNullFields=False
    )


def read_points(spark: SparkSession, path: str, properties_ddl: str) -> DataFrame:
    """Read features into the columns declared in ``properties_ddl``, plus longitude and latitude."""
    schema = f"geometry struct<coordinates: array<double>>, properties struct<{properties_ddl}>"
    features_df = spark.read.json(
        path, schema=schema, mode="FAILFAST", recursiveFileLookup=True
    )
    coordinates = col("geometry.coordinates")
    return features_df.select(
        "properties.*",
        *[coordinates[axis].alias(name) for axis, name in enumerate(POINT_COLUMNS)],
    )
