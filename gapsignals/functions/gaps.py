"""Signal and fill rules for the gap strategy."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SIGNAL_THRESHOLD_PCT = 1.0
BAR_GAP_THRESHOLD_PCT = 0.5

# Report labels for full, partial and failed fills.
FILL_LABELS = ("✅ FULL FILL", "📈 PARTIAL FILL", "❌ FAILED (Trend Continued)")

FILL_RATIO = (
    "try_divide(open_price - exit_price, open_price - double(prev_candle_close))"
)


def is_signal(threshold_pct: float = SIGNAL_THRESHOLD_PCT) -> Column:
    """Return whether an opening gap is large enough to trade."""
    return F.abs("gap_percentage") > threshold_pct


def signal_side() -> Column:
    """Return the trade side that profits if the opening gap closes."""
    return F.expr("IF(gap_value > 0, 'SHORT', 'LONG')")


def reaches_target_sql(
    low: str, high: str, target: str = "prev_regular_close", gap: str = "gap_value"
) -> str:
    """Return an SQL predicate: the price range retraces to `target` against the gap direction."""
    return f"(({gap} > 0 AND {low} <= {target}) OR ({gap} < 0 AND {high} >= {target}))"


def fill_ratio() -> Column:
    """Return the fraction of a bar gap filled at `exit_price`, which is 1 at the previous close."""
    return F.expr(FILL_RATIO)


def fill_outcome(labels: tuple[str, str, str] = FILL_LABELS) -> Column:
    """Map the `fill_ratio` column to an outcome label. A null ratio counts as failed."""
    full, partial, failed = labels
    ratio = F.col("fill_ratio")
    return F.when(ratio >= 1, full).when(ratio > 0, partial).otherwise(failed)
