"""Reporting of a model's training summary and of its holdout metrics against a simple baseline."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from metrotrek.sources.storage import write_table

log = logging.getLogger(__name__)


def report_quality(metrics: DataFrame, output: str) -> None:
    """Write a small DataFrame of ``metric``, ``model`` and ``baseline`` to ``quality``, and log each row."""
    for row in write_table(metrics, f"{output}/quality").collect():
        log.info(
            "Held-out %s: model %s, baseline %s", row.metric, row.model, row.baseline
        )


def report_fit(
    spark: SparkSession,
    output: str,
    iterations: int,
    converged: bool,
    num_excluded: int = 0,
) -> None:
    """Write a one-row training summary to ``fit``, and warn if training did not converge or excluded labels."""
    summary = {
        "iterations": iterations,
        "converged": converged,
        "labels_left_out": num_excluded,
    }
    columns = [lit(value).alias(name) for name, value in summary.items()]
    write_table(spark.range(1, numPartitions=1).select(columns), f"{output}/fit")
    if not converged:
        log.warning("The model had not converged after %d iterations", iterations)
    if num_excluded:
        log.warning("%d impossible labels were left out of the training", num_excluded)
