"""Classifier that estimates the probability of an opening gap filling on the same day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapsignals.functions.numeric import to_int_flag
from gapsignals.models import linear
from gapsignals.sources.schemas import DAY_KEY
from gapsignals.sources.scratch import checkpoint
from gapsignals.sources.table import Table

# All features are known at the open. They have roughly unit scale and are clipped to FEATURE_LIMIT.
FEATURES = {
    "log_gap_size": "ln(abs(gap_percentage) + 0.25)",
    "gap_up": "int(gap_value > 0)",
    "above_ma": "is_above_ma_20",
    "upward": "int(daily_trend = 'UPWARD')",
    "with_trend": "int((gap_value > 0) = (daily_trend = 'UPWARD'))",
    "log_volume": "log10(greatest(prev_daily_vol_ma_20, 1)) / 2",
}
FEATURE_LIMIT = 10
L2_PENALTY = 0.001


def _model_probability(model: linear.Coefficients) -> Column:
    return linear.logistic(linear.linear_score(model, FEATURES))


def train(examples: DataFrame) -> linear.Coefficients:
    """Fit a logistic regression and a weight (`trust`) for blending it with the base fill rate.

    The weight minimises squared error, so the blend is never worse than `base_rate` alone on the
    training set. If either class is missing, no model is fitted and the weight is 0.
    """
    base_rate = examples.agg(F.avg("gap_filled_flag")).first()[0]
    if base_rate in (None, 0.0, 1.0):
        zero_coefficients = dict.fromkeys([linear.INTERCEPT, *FEATURES, "trust"], 0.0)
        return {
            **zero_coefficients,
            "base_rate": 0.5 if base_rate is None else base_rate,
        }
    model = linear.fit_logistic(examples, FEATURES, "gap_filled_flag", L2_PENALTY)
    lift = _model_probability(model) - base_rate
    residual = F.col("gap_filled_flag") - base_rate
    blend_weight = examples.agg(
        F.try_divide(F.sum(lift * residual), F.sum(lift * lift))
    ).first()[0]
    return {
        **model,
        "trust": min(max(blend_weight or 0.0, 0.0), 1.0),
        "base_rate": base_rate,
    }


def fill_probability(model: linear.Coefficients) -> Column:
    """Return the blended fill probability as an expression over the feature columns."""
    return model["base_rate"] + model["trust"] * (
        _model_probability(model) - model["base_rate"]
    )


def with_features(gold: DataFrame) -> DataFrame:
    """Add the clipped, non-null feature columns."""
    features = {
        name: linear.clipped(sql, FEATURE_LIMIT) for name, sql in FEATURES.items()
    }
    return gold.withColumns(features)


def train_and_score(
    gold: DataFrame, model_table: Table, test_from: dt.date
) -> DataFrame:
    """Train on the gaps before `test_from`, save and reload the model, then score all gaps."""
    output_columns = [*DAY_KEY, "data_split", "gap_filled_flag"]
    gaps = gold.filter("gap_percentage <> 0").withColumn(
        "data_split", linear.data_split(test_from)
    )
    examples = checkpoint(with_features(gaps).select(*output_columns, *FEATURES))
    linear.save_model(train(examples.filter("data_split = 'TRAIN'")), model_table)
    probability = fill_probability(linear.load_model(model_table))
    scored = examples.select(*output_columns, probability.alias("fill_probability"))
    return scored.withColumn("predicted_flag", to_int_flag("fill_probability >= 0.5"))
