"""Shared model training helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, lit

from cityflow.session import run_concurrently

# Minimal L2 regularization to keep the normal equations solvable when features are collinear.
_RIDGE_PENALTY = 1e-6


def feature_vector(columns: Sequence[Column | str]) -> Column:
    """Assemble numeric columns into an MLlib ``features`` vector."""
    return array_to_vector(array(*columns).cast("array<double>")).alias("features")


def fit_linear(
    train_df: DataFrame, features: Sequence[Column], label: Column, default: Column
) -> Column:
    """Fit a linear regression and return its prediction column, or ``default`` for empty input."""
    if train_df.isEmpty():
        return default
    examples = train_df.select(feature_vector(features), label.alias("label"))
    model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(examples)
    weights = model.coefficients.toArray().tolist()
    terms = (feature * weight for feature, weight in zip(features, weights))
    return sum(terms, lit(model.intercept))


def fit_kmeans(
    train_df: DataFrame, k: int, attempts: int, max_steps: int
) -> KMeansModel:
    """Fit k-means with several seeds to avoid poor local optima; return the lowest-cost model."""

    def fit(seed: int) -> KMeansModel:
        # The block solver fails when there are fewer distinct points than clusters.
        return KMeans(k=k, seed=seed, maxIter=max_steps, solver="row").fit(train_df)

    models = run_concurrently(train_df.sparkSession, fit, range(attempts))
    return min(models, key=lambda model: model.summary.trainingCost)
