"""Logistic regression that returns the fitted model as a plain column expression."""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit

from daybrief.functions.measures import sum_where
from daybrief.storage.scratch import durable

REGULARIZATION = 1e-4
# Features are rounded to this many decimals so that identical examples can be aggregated into weighted rows.
FEATURE_DECIMALS = 1
# Coefficients are rounded because their last digits depend on task completion order.
COEFFICIENT_DECIMALS = 6


def fit_logistic_regression(
    examples: DataFrame,
    features: Mapping[str, Column],
    label_col: str,
    decimals: int = FEATURE_DECIMALS,
) -> Column:
    """Fit a model for the boolean ``label_col`` and return its probability as an expression over ``features``.

    Features are rounded to ``decimals`` for both training and scoring. The examples are read once and aggregated to
    counts per feature combination and label; the optimizer iterates only over those counts. If either class has no
    examples, the smoothed base rate is returned instead.
    """
    features = {
        name: F.round(value.cast("double"), decimals)
        for name, value in features.items()
    }
    feature_cols = [value.alias(name) for name, value in features.items()]
    counts = durable(
        examples.groupBy(
            *feature_cols, col(label_col).cast("double").alias("label")
        ).count()
    )
    total, positives = (
        n or 0
        for n in counts.agg(
            F.sum("count"), sum_where(col("label") == 1, "count")
        ).first()
    )
    if positives in (0, total):
        return lit((positives + 1) / (total + 2))

    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        counts
    )
    model = LogisticRegression(weightCol="count", regParam=REGULARIZATION).fit(vectors)
    log_odds = lit(round(model.intercept, COEFFICIENT_DECIMALS))
    for coefficient, value in zip(model.coefficients, features.values(), strict=True):
        log_odds += round(float(coefficient), COEFFICIENT_DECIMALS) * value
    return 1 / (1 + exp(-log_odds))
