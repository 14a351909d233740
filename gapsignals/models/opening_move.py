"""Predict the price move of the first 30 minutes from data available before 09:30."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapsignals.models import linear
from gapsignals.operators.reversion import compute_opening_moves
from gapsignals.sources.schemas import DAY_KEY
from gapsignals.sources.scratch import checkpoint
from gapsignals.sources.table import Table

# The gap, plus the pre-market returns from open to VWAP and from VWAP to close.
FEATURES = {
    "gap": "gap_percentage",
    "open_to_vwap": "(try_divide(premarket_vwap, pre_market_open) - 1) * 100",
    "vwap_to_last": "(try_divide(premarket_close, premarket_vwap) - 1) * 100",
}

# Features and training labels are clipped to this percentage.
LIMIT_PCT = 3
L2_PENALTY = 0.001
SHRINKAGE_FACTORS = (0.0, 0.25, 0.5, 0.75, 1.0)


def train(examples: DataFrame) -> linear.Coefficients:
    """Fit a ridge regression, then apply the shrinkage factor with the lowest mean absolute error.

    Moves are heavy-tailed, so least squares alone tends to overshoot on a typical day. The factors
    include 0, so the model is never worse on the training set than predicting no move.
    """
    if examples.filter("move_pct <> 0").isEmpty():
        return dict.fromkeys([linear.INTERCEPT, *FEATURES], 0.0)
    labelled = examples.withColumn("label", linear.clipped("move_pct", LIMIT_PCT))
    # Add a sign-flipped copy of each row so the model is symmetric and learns no drift.
    augmented = labelled.withColumn("sign", F.expr("explode(array(1, -1))")).selectExpr(
        *(f"sign * {column} AS {column}" for column in ("label", *FEATURES))
    )
    estimator = LinearRegression(
        solver="normal", regParam=L2_PENALTY, fitIntercept=False
    )
    fitted = estimator.fit(linear.with_feature_vector(augmented, FEATURES))
    model = {
        linear.INTERCEPT: 0.0,
        **dict(zip(FEATURES, fitted.coefficients.toArray().tolist())),
    }
    prediction = linear.linear_score(model, FEATURES)
    errors = examples.agg(
        *(F.avg(F.abs(F.col("move_pct") - s * prediction)) for s in SHRINKAGE_FACTORS)
    )
    _, shrinkage = min(zip(errors.first(), SHRINKAGE_FACTORS))
    return {term: shrinkage * value for term, value in model.items()}


def train_and_predict(
    bars: DataFrame, model_table: Table, test_from: dt.date
) -> DataFrame:
    """Train on the days before `test_from`, save and reload the model, then predict all days."""
    days = compute_opening_moves(bars).filter("premarket_vwap IS NOT NULL")
    examples = checkpoint(
        days.select(
            *DAY_KEY,
            linear.data_split(test_from).alias("data_split"),
            "move_pct",
            *(
                linear.clipped(sql, LIMIT_PCT).alias(name)
                for name, sql in FEATURES.items()
            ),
        )
    )
    linear.save_model(train(examples.filter("data_split = 'TRAIN'")), model_table)
    prediction = linear.linear_score(linear.load_model(model_table), FEATURES)
    return examples.withColumn("predicted_move_pct", prediction).drop(*FEATURES)
