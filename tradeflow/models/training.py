"""Helpers for fitting MLlib models reproducibly, even with little or no training data."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.session import checkpointed, get_shuffle_partitions

# Score precision, coarse enough to hide floating-point noise from task completion order.
SCORE_DECIMALS = 9
# MLlib requires an iteration limit. With this value, only the convergence tolerance stops a fit.
UNLIMITED_ITERATIONS = 2**31 - 1
_RIDGE_PENALTY = 1e-3


def feature_vector(features: Iterable[Column]) -> Column:
    """Assemble the MLlib ``features`` vector column, replacing nulls with 0."""
    return array_to_vector(_feature_array(features)).alias("features")


def repartition_deterministically(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition and sort so that row placement and order depend only on the unique ``keys``."""
    return df.repartition(
        get_shuffle_partitions(df.sparkSession), *keys
    ).sortWithinPartitions(*keys)


def fit_linear(examples: DataFrame, features: Sequence[Column], label: Column) -> Model:
    """Fit a linear regression with weak L2 regularisation."""
    estimator = LinearRegression(
        regParam=_RIDGE_PENALTY, weightCol="count", solver="normal"
    )
    return estimator.fit(_prepare_training_data(examples, features, label))


def fit_logistic(
    examples: DataFrame, features: Sequence[Column], label: Column
) -> Model:
    """Fit a logistic regression with weak L2 regularisation."""
    estimator = LogisticRegression(
        regParam=_RIDGE_PENALTY, weightCol="count", maxIter=UNLIMITED_ITERATIONS
    )
    return estimator.fit(_prepare_training_data(examples, features, label))


def predicted_probability() -> Column:
    """Return a logistic model's probability of label 1, clipped to lie strictly between 0 and 1."""
    epsilon = 10.0**-SCORE_DECIMALS
    probability = F.round(vector_to_array(F.col("probability"))[1], SCORE_DECIMALS)
    return F.least(F.greatest(probability, F.lit(epsilon)), F.lit(1 - epsilon))


def _prepare_training_data(
    examples: DataFrame, features: Sequence[Column], label: Column
) -> DataFrame:
    """Build a weighted training set with ``features``, ``label`` and ``count`` columns.

    Identical examples are aggregated into one weighted row, so low-cardinality features keep the
    fit cheap regardless of input size. Two all-zero examples, labelled 0 and 1, act as a weak
    prior, so a period with no examples or only one class still produces a model.
    """
    prior = examples.sparkSession.range(2).select(
        _feature_array(F.lit(0) for _ in features), "id"
    )
    weighted = (
        examples.select(_feature_array(features), label.cast("double"))
        .union(prior)
        .toDF("values", "label")
        .groupBy("values", "label")
        .count()
    )
    training_data = repartition_deterministically(weighted, ["values", "label"]).select(
        array_to_vector(F.col("values")).alias("features"), "label", "count"
    )
    return checkpointed(training_data)


def _feature_array(features: Iterable[Column]) -> Column:
    return F.array(
        *(F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features)
    )
