"""Logistic regression model of the next price move, used to benchmark the rule-based signals."""

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.functions.clock import timestamp_lit
from wickwork.session import materialize
from wickwork.warehouse import silver

logger = logging.getLogger(__name__)

FEATURES = {
    "momentum": "rsi_14 / 100",
    "fast_distance": "1000 * (close_price / sma_5 - 1)",
    "slow_distance": "1000 * (close_price / sma_20 - 1)",
}
FEATURE_LIMIT = 5

_MIN_PROBABILITY = 1e-15


class Forecast(NamedTuple):
    """All examples scored with ``p_up``, and the mean log loss on the holdout set.

    ``constant_log_loss`` is the baseline loss from always predicting the training positive rate.
    """

    predictions: DataFrame
    log_loss: float | None = None
    constant_log_loss: float | None = None


def move_examples(staged_df: DataFrame, training_end: datetime) -> DataFrame:
    """Build features and labels for traded minutes whose next minute traded to a new close."""
    feature_exprs = [
        f"least(greatest({expr}, -{FEATURE_LIMIT}), {FEATURE_LIMIT}) AS {name}"
        for name, expr in FEATURES.items()
    ]
    return (
        silver.traded_minutes(staged_df, closes_after=[1])
        .filter("trades_go_on AND close_after_1 != close_price")
        .filter("close_price > 0 AND close_after_1 > 0 AND sma_5 > 0 AND sma_20 > 0")
        .withColumn("is_training", F.col("window_start") < timestamp_lit(training_end))
        .selectExpr(
            "symbol",
            "window_start",
            "is_training",
            "close_after_1 > close_price AS went_up",
            *feature_exprs,
        )
    )


def forecast_moves(examples_df: DataFrame) -> Forecast:
    """Fit a model on the training set and score all examples. Fitting requires both classes."""
    examples_df = materialize(examples_df, "examples")
    train_df = examples_df.filter("is_training").withColumn(
        "label", F.expr("double(went_up)")
    )
    positive_rate = train_df.agg(F.avg("label")).first()[0]
    if positive_rate in (None, 0, 1):
        logger.warning(
            "no model was fitted, because the training examples lack an outcome"
        )
        return Forecast(
            examples_df.selectExpr("*", "double(NULL) AS p_up").drop(*FEATURES)
        )

    vectors_df = train_df.select(
        "label", array_to_vector(F.array(*FEATURES)).alias("features")
    )
    model = LogisticRegression(family="binomial").fit(vectors_df)
    terms = [
        F.col(name) * float(weight)
        for name, weight in zip(FEATURES, model.coefficients)
    ]
    p_up = 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    predictions_df = examples_df.withColumn("p_up", p_up).drop(*FEATURES)

    holdout_df = predictions_df.filter("NOT is_training")
    losses = holdout_df.agg(
        _log_loss(F.col("p_up")), _log_loss(F.lit(positive_rate))
    ).first()
    logger.info(
        "log loss on the later examples: %s, against %s for a constant guess", *losses
    )
    return Forecast(predictions_df, *losses)


def _log_loss(p_up: Column) -> Column:
    likelihood = F.when(F.col("went_up"), p_up).otherwise(1 - p_up)
    return -F.avg(F.log(F.greatest(likelihood, F.lit(_MIN_PROBABILITY))))
