"""Walk-forward validation of a gap fill model, retrained monthly and evaluated out of sample."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapsignals.models import linear
from gapsignals.sources.schemas import TableSpec
from gapsignals.sources.scratch import checkpoint

FEATURES = {
    "gap_size": "least(abs(gap_percentage), 10)",
    "gap_up": "int(gap_value > 0)",
    "above_ma": "is_above_ma_20",
    "upward": "int(daily_trend = 'UPWARD')",
}
L2_PENALTY = 0.005
CONCURRENT_FITS = 8

_MONTHLY_MODELS_SCHEMA = TableSpec(
    "monthly_models",
    {
        "month_start": "date",
        "train_rows": "bigint",
        "train_rate": "double",
        linear.INTERCEPT: "double",
        **{f"w_{feature}": "double" for feature in FEATURES},
    },
)


def _find_trainable_months(examples: DataFrame) -> DataFrame:
    """Return months whose prior data has both classes, with that data's row count and fill rate."""
    prior_months = Window.orderBy("month_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    row_count, fill_count = (
        F.sum(column).over(prior_months) for column in ("rows", "filled")
    )
    return (
        examples.groupBy("month_start")
        .agg(F.count("*").alias("rows"), F.sum("gap_filled_flag").alias("filled"))
        .select(
            "month_start",
            row_count.alias("train_rows"),
            (fill_count / row_count).alias("train_rate"),
        )
        .filter("train_rate > 0 AND train_rate < 1")
    )


def _fit_monthly_models(examples: DataFrame) -> DataFrame:
    @inheritable_thread_target(examples.sparkSession)
    def fit_on_prior_months(month_start: dt.date) -> linear.Coefficients:
        training_set = examples.filter(F.col("month_start") < month_start)
        return linear.fit_logistic(
            training_set, FEATURES, "gap_filled_flag", L2_PENALTY
        )

    months = _find_trainable_months(examples).collect()
    with ThreadPoolExecutor(CONCURRENT_FITS) as pool:
        models = pool.map(fit_on_prior_months, (month.month_start for month in months))
        rows = [(*month, *model.values()) for month, model in zip(months, models)]
    return _MONTHLY_MODELS_SCHEMA.of(examples.sparkSession, rows)


def _mean_log_loss(probability: Column) -> Column:
    likelihood = F.when(F.expr("gap_filled_flag = 1"), probability).otherwise(
        1 - probability
    )
    return -F.avg(F.log(likelihood))


def backtest_fill_model(gold: DataFrame) -> DataFrame:
    """Fit a logistic model per month on all prior gaps and compare log loss with the base rate."""
    examples = checkpoint(
        gold.filter("gap_percentage <> 0").selectExpr(
            "trunc(trading_date, 'month') AS month_start",
            "gap_filled_flag",
            *(f"{sql} AS {name}" for name, sql in FEATURES.items()),
        )
    )
    weights = {
        linear.INTERCEPT: F.col(linear.INTERCEPT),
        **{f: F.col(f"w_{f}") for f in FEATURES},
    }
    probability = linear.logistic(linear.linear_score(weights, FEATURES))
    return (
        # The models are small enough to broadcast: one row per calendar month.
        examples.join(F.broadcast(_fit_monthly_models(examples)), "month_start")
        .groupBy("month_start", "train_rows")
        .agg(
            F.count("*").alias("test_rows"),
            F.first(linear.INTERCEPT).alias(linear.INTERCEPT),
            *(F.first(f"w_{feature}").alias(f"w_{feature}") for feature in FEATURES),
            F.avg(probability).alias("mean_probability"),
            F.avg("gap_filled_flag").alias("fill_rate"),
            _mean_log_loss(probability).alias("log_loss"),
            _mean_log_loss(F.col("train_rate")).alias("baseline_log_loss"),
        )
    )
