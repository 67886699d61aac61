"""Rankings of visited metros by miles walked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from metrotrek.functions.cells import finite
from metrotrek.operators.joins import has_key, skew_safe_lookup
from metrotrek.operators.ordering import with_running_totals
from metrotrek.sources.schemas import METRO_KEY
from metrotrek.sources.sheets import Sheets


def metro_walk_rankings(spark: SparkSession, source: str) -> DataFrame:
    """Rank all metros by miles walked, overall and within their state, with photos per mile. Ties share a rank.

    Only distinct mileages are sorted, so large numbers of ties do not cause skew.
    """
    metros = (
        Sheets(spark, source)["msa_visit"]
        .filter(has_key(METRO_KEY))
        .groupBy(*METRO_KEY)
        .agg(
            F.max(finite("miles_walked")).alias("miles_walked"),
            F.max("photo_count").alias("photo_count"),
        )
        .filter("miles_walked IS NOT NULL")
        .withColumn(
            "photos_per_mile",
            expr("if(miles_walked > 0, photo_count / miles_walked, NULL)"),
        )
    )
    scoped_miles = metros.selectExpr(
        "stack(2, true, '', false, state_id) AS (is_overall, state_id)", "miles_walked"
    )
    counts = scoped_miles.groupBy(*scoped_miles.columns).count()
    ranks = with_running_totals(
        counts, ["is_overall", "state_id"], [desc("miles_walked")], through=col("count")
    )
    rank = col("through") - col("count") + 1
    overall = ranks.filter("is_overall").select(
        "miles_walked", rank.alias("overall_rank")
    )
    by_state = ranks.filter("NOT is_overall").select(
        "state_id", "miles_walked", rank.alias("state_rank")
    )
    return skew_safe_lookup(
        skew_safe_lookup(metros, overall, ["miles_walked"]),
        by_state,
        ["state_id", "miles_walked"],
    )
