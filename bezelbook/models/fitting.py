"""Helpers for fitting MLlib estimators reproducibly, regardless of input partitioning."""

from collections.abc import Sequence
from math import ceil

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Round fitted values to this precision to remove floating-point noise from summation order.
STABLE_DECIMALS = 6

_ROWS_PER_PARTITION = 200_000


def feature_vector(features: Sequence[Column | str]) -> Column:
    return array_to_vector(F.array(*features).cast("array<double>"))


def fit_linear(
    estimator: Estimator, train_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a linear model and return its linear predictor as an expression over the features."""
    examples = train_df.select(feature_vector(features), label.cast("double"))
    model = estimator.fit(examples.toDF("features", "label"))
    weights = [round(float(weight), STABLE_DECIMALS) for weight in model.coefficients]
    terms = [feature * weight for feature, weight in zip(features, weights)]
    return sum(terms, F.lit(round(model.intercept, STABLE_DECIMALS)))


def repartition_deterministically(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition and sort by `keys` alone so that seeded sampling is reproducible."""
    return df.repartition(
        ceil(row_count / _ROWS_PER_PARTITION), *keys
    ).sortWithinPartitions(*keys)
