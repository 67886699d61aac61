"""Logistic regression model of each metro's propensity to be visited."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, lit

from metrotrek.functions.geo import POINT_COLUMNS, unit_vector
from metrotrek.operators import regression
from metrotrek.operators.metros import (
    get_metro_points,
    aggregate_roster_metros,
    with_visited,
)
from metrotrek.operators.ordering import with_running_totals
from metrotrek.plans.models.reporting import report_fit, report_quality
from metrotrek.sources.schemas import GOAL_CRITERIA, METRO_KEY
from metrotrek.sources.sheets import Sheets
from metrotrek.sources.storage import (
    run_concurrently,
    materialize,
    resolve_output_folder,
)

# A linear combination of the unit vector's components decreases with distance from one point on the globe, so
# the model can learn the traveller's home location.
_FEATURES = [
    "log1p(greatest(population, 0))",
    "population <= 0",
    "is_goal",
    *GOAL_CRITERIA,
    "longitude IS NULL",
    *[f"zeroifnull({axis})" for axis in "xyz"],
]


def visit_propensity(
    spark: SparkSession, source: str, output: str | None = None, *, seed: int = 1
) -> DataFrame:
    """Predict each roster metro's ``probability`` of being visited from its population, goal flags and location.

    Writes ``model``, ``fit`` and ``quality``. The baselines are the training set's visit rate for mean squared
    error, and ranking by population alone for ROC AUC.
    """
    sheets = Sheets(spark, source)
    output = resolve_output_folder(spark, output)
    metros = materialize(
        with_visited(
            aggregate_roster_metros(sheets["msa_roster"], GOAL_CRITERIA).drop(
                "msa_name"
            ),
            sheets["msa_visit"],
        )
        .join(get_metro_points(sheets["msa_lonlat"]), METRO_KEY, "left")
        .withColumns(
            {
                **unit_vector(*POINT_COLUMNS),
                "is_holdout": regression.is_holdout(METRO_KEY, seed),
            }
        )
    )
    training = metros.filter("NOT is_holdout")
    model = regression.fit(training, "is_visited", _FEATURES, logistic=True)
    scored = metros.withColumn("probability", model.prediction())
    holdout = scored.filter("is_holdout")
    run_concurrently(
        spark,
        lambda: model.save(spark, f"{output}/model"),
        lambda: report_fit(spark, output, model.iterations, model.converged),
        lambda: report_quality(
            _compute_mse(training, holdout).unionByName(_compute_roc_auc(holdout)),
            output,
        ),
    )
    return scored.select(*METRO_KEY, "is_visited", "probability", "is_holdout")


def _compute_mse(training: DataFrame, holdout: DataFrame) -> DataFrame:
    return holdout.withColumn(
        "share", training.selectExpr("avg(int(is_visited))").scalar()
    ).selectExpr(
        "'mean squared error' AS metric",
        "avg(pow(int(is_visited) - probability, 2)) AS model",
        "avg(pow(int(is_visited) - share, 2)) AS baseline",
    )


def _compute_roc_auc(holdout: DataFrame) -> DataFrame:
    """Compute ROC AUC: the probability that a visited metro outranks an unvisited one, counting ties as half."""
    score_counts = (
        holdout.selectExpr(
            "is_visited", "probability AS model", "double(population) AS baseline"
        )
        .unpivot("is_visited", ["model", "baseline"], "by", "score")
        .groupBy("by", "score")
        .agg(
            count_if("is_visited").alias("visited"),
            count_if(~col("is_visited")).alias("unvisited"),
        )
    )
    auc = expr(
        "try_divide(sum(visited * try_divide(outranked - unvisited / 2, outranked_total)), sum(visited))"
    )
    return (
        with_running_totals(score_counts, ["by"], ["score"], outranked=col("unvisited"))
        .groupBy(lit("area under the ROC curve").alias("metric"))
        .pivot("by", ["model", "baseline"])
        .agg(auc)
    )
