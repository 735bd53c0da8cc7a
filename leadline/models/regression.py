"""Shared helpers to fit, load and apply generalized linear models."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, lit, log

from leadline.cluster import materialize

RIDGE_PENALTY = 0.002

# Round predictions so that they do not depend on the floating-point summation order across tasks.
PREDICTION_DIGITS = 6


def fit(
    examples: DataFrame,
    features: list[Column],
    label: Column,
    family: str,
    cases: Column | None = None,
) -> GeneralizedLinearRegressionModel:
    """Fit a ``binomial`` or ``gaussian`` model. For pre-aggregated rows, ``label`` is summed over ``cases`` observations.

    Examples with identical features are aggregated first, which speeds up each iteration without changing
    the fit. One neutral observation is added as a prior, so fitting also succeeds without training data.
    """
    weight = F.sum(lit(1.0) if cases is None else cases.cast("double"))
    aggregated = examples.groupBy(_assemble_features(features).alias("numbers")).agg(
        (F.sum(label.cast("double")) / weight).alias("label"), weight.alias("weight")
    )
    prior = examples.sparkSession.range(1, numPartitions=1).select(
        lit([0.0] * len(features)), lit(0.5 if family == "binomial" else 0.0), lit(1.0)
    )
    penalty = RIDGE_PENALTY if family == "binomial" else 0.0
    estimator = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=penalty, tol=1e-4
    )
    return estimator.fit(
        materialize(aggregated.union(prior)).withColumn(
            "features", array_to_vector("numbers")
        )
    )


def load(path: str) -> GeneralizedLinearRegressionModel:
    return GeneralizedLinearRegressionModel.load(path)


def predict(
    model: GeneralizedLinearRegressionModel,
    df: DataFrame,
    features: list[Column],
    output_col: str,
) -> DataFrame:
    """Add the model's prediction to ``df`` as ``output_col``."""
    scored = model.transform(
        df.withColumn("features", array_to_vector(_assemble_features(features)))
    )
    return scored.select(
        *df.columns, F.round("prediction", PREDICTION_DIGITS).alias(output_col)
    )


def smoothed_log_odds(successes: Column, cases: Column) -> Column:
    return log((successes + 1) / (cases - successes + 1))


def _assemble_features(features: list[Column]) -> Column:
    """Combine the features into an array of doubles, imputing zero for nulls caused by missing history."""
    return array(*[coalesce(feature.cast("double"), lit(0.0)) for feature in features])
