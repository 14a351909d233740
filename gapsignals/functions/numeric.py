"""Arithmetic helpers that return null instead of failing on division by zero or decimal overflow.

The functions take column names or SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pct_change(value: str, base: str) -> Column:
    """Return the percentage change from `base` to `value`."""
    return F.expr(f"try_divide(({value}) - ({base}), {base}) * 100")


def add_known(left: str, right: str) -> Column:
    """Add two partial sums, ignoring nulls like `sum`. The result is null only if both are null."""
    return F.expr(f"coalesce({left} + {right}, {left}, {right})")


def round_to_decimal(value: str, scale: int = 2, precision: int = 18) -> Column:
    """Convert a number to a decimal, rounding once with ties away from zero (HALF_UP).

    Spark casts doubles to decimals via strings, which costs more than a window function. Only very
    large values and near-ties need that cast; the rest take an arithmetic fast path.
    """
    decimal_type = f"DECIMAL({precision}, {scale})"
    scaled = f"(({value}) * 1e{scale}D)"
    use_fast_path = f"abs({scaled}) < 1e9D AND abs({scaled} - rint({scaled})) < 0.4999D"
    rounded = f"int(rint({scaled})) * 1e-{scale}BD"
    return F.expr(
        f"IF({use_fast_path}, try_cast({rounded} AS {decimal_type}), try_cast({value} AS {decimal_type}))"
    )


def share_pct(count: str, total: str) -> Column:
    """Return `count` as a percentage of `total`. Decimal arithmetic keeps rounding ties exact."""
    return round_to_decimal(
        f"try_divide(CAST({count} AS DECIMAL(18, 0)) * 100, {total})"
    )


def weighted_mean(value: str, weight: str, where: str = "true") -> Column:
    """Aggregate: `sum(value * weight) / sum(weight)` over the rows matching `where`."""
    return F.expr(
        f"try_divide(sum(IF({where}, {value} * {weight}, NULL)), sum(IF({where}, {weight}, NULL)))"
    )


def earliest_value(value: str, where: str = "true", order: str = "bar_time") -> Column:
    """Aggregate: the first value by `order` among the rows matching `where`, even if null."""
    return F.expr(f"min_by({value}, IF({where}, {order}, NULL))")


def latest_value(value: str, where: str = "true", order: str = "bar_time") -> Column:
    """Aggregate: the last value by `order` among the rows matching `where`, even if null."""
    return F.expr(f"max_by({value}, IF({where}, {order}, NULL))")


def null_as_false(condition: str) -> Column:
    """Evaluate a condition, treating null as false."""
    return F.expr(f"coalesce({condition}, false)")


def to_int_flag(condition: str) -> Column:
    """Convert a condition to 1 or 0, treating null as 0."""
    return F.expr(f"IF({condition}, 1, 0)")
