"""Linear and logistic regression models, fitted with MLlib and saved as a small, human-readable table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    exp,
    explode,
    expr,
    lit,
    map_from_arrays,
    pmod,
    xxhash64,
)

from metrotrek.sources.storage import write_table

# Minimal L2 regularization to keep the fit well-posed with collinear terms or separable labels.
_RIDGE = 1e-5


@dataclass(frozen=True)
class Model:
    """Regression weights keyed by term, where a term is a SQL expression over the input columns."""

    weights: dict[str, float]
    logistic: bool = False
    # Training diagnostics. Linear models are solved directly, without iterations.
    iterations: int = field(default=0, compare=False)
    converged: bool = field(default=True, compare=False)

    def prediction(self) -> Column:
        """Return the predicted value, or the probability if the model is logistic."""
        score = expr(
            " + ".join(
                f"{weight!r}d * double({term})" for term, weight in self.weights.items()
            )
        )
        return 1 / (1 + exp(-score)) if self.logistic else score

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a table with one row per term."""
        weights = map_from_arrays(
            lit(list(self.weights)), lit(list(self.weights.values()))
        )
        terms_df = spark.range(1, numPartitions=1).select(
            explode(weights).alias("term", "weight")
        )
        write_table(terms_df.withColumn("logistic", lit(self.logistic)), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Model:
        """Load a saved model. Its terms are executed as SQL, so only load from a trusted source."""
        rows = spark.read.parquet(path).collect()
        return cls({row.term: row.weight for row in rows}, rows[0].logistic)


def is_holdout(keys: Sequence[str], seed: int) -> Column:
    """Return a predicate that selects a deterministic, hash-based 20% sample of the keys."""
    return pmod(xxhash64(lit(seed), *keys), lit(5)) == 0


def fit(
    train_df: DataFrame,
    label_col: str,
    terms: Sequence[str],
    *,
    logistic: bool = False,
    max_iterations: int = 1000,
) -> Model:
    """Regress ``label_col`` on ``terms``, which must be non-null. Empty input yields a zero-weight model."""
    features = array_to_vector(
        expr(f"array({', '.join(f'double({term})' for term in terms)})")
    )
    examples_df = train_df.select(
        features.alias("features"), col(label_col).cast("double").alias("label")
    )
    if train_df.isEmpty():
        return Model({"1": 0.0}, logistic)
    if logistic:
        fitted = LogisticRegression(
            family="binomial", regParam=_RIDGE, tol=1e-4, maxIter=max_iterations
        ).fit(examples_df)
    else:
        fitted = LinearRegression(solver="normal", regParam=_RIDGE).fit(examples_df)
    # Clamp the intercept, which is infinite when a logistic model is trained on a single class.
    intercept = min(max(fitted.intercept, -1e6), 1e6)
    weights = {
        "1": intercept,
        **dict(zip(terms, fitted.coefficients.toArray().tolist())),
    }
    iterations = fitted.summary.totalIterations
    return Model(weights, logistic, iterations, iterations < max_iterations)
