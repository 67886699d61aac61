"""Clustering of metros into climate zones by monthly temperature."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    concat,
    count,
    lit,
    sqrt,
    zip_with,
)

from metrotrek.functions.years import build_monthly_array
from metrotrek.operators.weather import build_complete_profiles, readings
from metrotrek.plans.models.reporting import report_fit
from metrotrek.sources.schemas import METRO_KEY
from metrotrek.sources.sheets import Sheets
from metrotrek.sources.storage import (
    write_with_metrics,
    resolve_output_folder,
    write_table,
)

# K-means has converged once every centroid moves less than this many degrees.
_CONVERGENCE_TOLERANCE_DEGREES = 0.5


def climate_zones(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    zones: int = 8,
    seed: int = 1,
    max_iterations: int = 1000,
) -> DataFrame:
    """Cluster the metros that have all 24 readings by k-means, with each one's ``distance`` from its zone centroid.

    Writes each zone's size and mean readings to ``zone_means``, and the convergence status to ``fit``.
    """
    sheets = Sheets(spark, source)
    output = resolve_output_folder(spark, output)
    profiles = build_complete_profiles(
        readings(sheets["weather_noon"], sheets["weather_dusk"])
    )
    profiles, metrics = write_with_metrics(profiles, metros=count("*"))
    if metrics["metros"]:
        vectors = profiles.withColumn("features", array_to_vector("profile"))
        # The default solver fails if there are fewer distinct profiles than zones.
        k_means = KMeans(
            k=zones,
            seed=seed,
            tol=_CONVERGENCE_TOLERANCE_DEGREES,
            solver="row",
            predictionCol="zone",
        )
        model = k_means.setMaxIter(max_iterations).fit(vectors)
        clustered = model.transform(vectors)
        iterations = model.summary.numIter
    else:
        clustered = profiles.withColumn("zone", lit(0))
        iterations = 0
    report_fit(spark, output, iterations, iterations < max_iterations)
    centroids = clustered.groupBy("zone").agg(
        count("*").alias("metros"),
        build_monthly_array("avg(profile[{index}])").alias("noon"),
        build_monthly_array("avg(profile[12 + {index}])").alias("dusk"),
    )
    centroids = write_table(centroids, f"{output}/zone_means")
    squared_diffs = zip_with(
        "profile",
        concat("noon", "dusk"),
        lambda reading, mean: F.pow(reading - mean, 2),
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    # Safe to broadcast: there is one centroid per zone, regardless of the number of metros.
    return clustered.join(broadcast(centroids), "zone").select(
        *METRO_KEY, "zone", distance.alias("distance")
    )
