"""Exponential moving averages (EMA) computed with window sums instead of row-by-row iteration.

The recurrence `ema = alpha * price + (1 - alpha) * previous` expands to a sum of prices weighted by
powers of `1 - alpha`. Within a block of prices, this is a running sum with weights relative to the
block's end. Earlier blocks contribute through their final sums. When a hot symbol is split into
segments, each is reduced to a count and a weighted sum, and those few rows are folded in order.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gapsignals.functions.clock import floor_time
from gapsignals.operators.bars import build_bar_series
from gapsignals.operators.series import Segments, Series
from gapsignals.operators.trades import build_trade_series
from gapsignals.sources.schemas import BAR_KEY

EMA_PERIODS = 20

# Weights decay by a factor of exp(_DECAY_PER_BLOCK) over one block.
_DECAY_PER_BLOCK = 100

# Number of blocks until the largest double underflows to zero, in both the recurrence and the sums.
_DOUBLE_RANGE = math.log(sys.float_info.max) - math.log(math.ulp(0))
_BLOCKS_TO_ZERO = math.ceil(_DOUBLE_RANGE / _DECAY_PER_BLOCK)


def _decay_sql(value: str, decay: str, steps: str) -> str:
    """Build SQL for `value * decay ** steps`, splitting the power to avoid premature underflow."""
    return f"{value} * pow({decay}, {steps} / 2) * pow({decay}, {steps} / 2)"


def _compute_segment_seeds(
    hot_rows: DataFrame, order_cols: Sequence[str], price_col: str, alpha: float
) -> DataFrame:
    """Compute `_before`, the EMA preceding the first row of each hot symbol's `_segment`."""
    decay = f"{1 - alpha}D"
    prev_ema = "element_at(averages, -1)"
    latest_first = Window.partitionBy("symbol", "_home").orderBy(
        *map(F.desc, order_cols)
    )
    segment_aggs = (
        hot_rows.withColumn("age", F.count(price_col).over(latest_first) - 1)
        .groupBy("symbol", "_home")
        .agg(
            F.count(price_col).alias("prices"),
            F.expr(f"sum({_decay_sql(f'{alpha}D * {price_col}', decay, 'age')})").alias(
                "total"
            ),
            F.expr(f"max_by({price_col}, IF({price_col} IS NULL, NULL, age))").alias(
                "opening"
            ),
        )
    )
    next_ema = f"{_decay_sql(f'coalesce({prev_ema}, part.opening)', decay, 'part.prices')} + part.total"
    merge_fn = f"(averages, part) -> array_append(averages, IF(part.prices = 0, {prev_ema}, {next_ema}))"
    seeds = f"aggregate(parts, array(double(NULL)), {merge_fn})"
    return (
        segment_aggs.groupBy("symbol")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(_home, prices, total, opening))) AS parts"
            )
        )
        .selectExpr(
            "symbol", f"inline(arrays_zip(parts._home, {seeds})) AS (_segment, _before)"
        )
    )


def _sum_previous_blocks(
    column: str, offsets: range, factor: float, window: WindowSpec
) -> Column:
    """Sum lags of a column set only on each block's last row, decaying by `factor` per term."""
    total = F.lit(0.0)
    for offset in reversed(offsets):
        lagged = F.expr(f"lag({column}, {offset}) IGNORE NULLS").over(window)
        total = F.zeroifnull(lagged) + total * factor
    return total


def with_ema(series: Series, price_col: str, periods: int = EMA_PERIODS) -> Segments:
    """Add `ema`, seeded with each symbol's first price and carried forward over null prices.

    Also adds a `sequence` number that increases monotonically within each symbol.
    """
    if periods < 2:
        raise ValueError("an exponential average needs at least two periods")
    alpha = 2 / (periods + 1)
    decay = f"{1 - alpha}D"
    block_size = math.ceil(_DECAY_PER_BLOCK / -math.log(1 - alpha))
    segments = series.segments()
    if segments.hot_rows is None:
        segments = segments.with_columns(_before=F.expr("double(NULL)"))
    else:
        hot_rows = series.spread(segments.hot_rows, "symbol", "_home")
        seeds = _compute_segment_seeds(hot_rows, segments.order, price_col, alpha)
        segments = segments.with_carries(seeds)
    running_window = segments.so_far()
    block_window = segments.so_far("_block")
    # Reuse the sort order of the per-block sums to avoid another sort.
    lag_window = segments.window("_block")
    block_decay = (1 - alpha) ** block_size
    # Summing runs of consecutive blocks first needs far fewer lag expressions than one per block.
    run_length = math.isqrt(_BLOCKS_TO_ZERO) + 1
    prior_block_sum = block_decay * _sum_previous_blocks(
        "_block_sum", range(1, run_length), block_decay, lag_window
    )
    offsets = range(1, _BLOCKS_TO_ZERO + 1, run_length)
    ema_sql = f"""zeroifnull(_sum / _scale) + zeroifnull(_inherited) * pow({decay}, _step)
        + {_decay_sql("coalesce(_before, _first)", decay, "_seen")}"""
    return (
        segments.with_columns(
            sequence=segments.sequence(),
            _seen=F.count(price_col).over(running_window),
            _first=F.first(price_col, ignorenulls=True).over(running_window),
        )
        .with_columns(
            _block=F.expr(f"(_seen - int({price_col} IS NOT NULL)) div {block_size}")
        )
        .with_columns(_step=F.expr(f"_seen - _block * {block_size}"))
        .with_columns(_scale=F.expr(f"pow({decay}, {block_size} - _step)"))
        .with_columns(
            _sum=F.expr(f"sum({alpha}D * {price_col} * _scale)").over(block_window)
        )
        .with_columns(_block_sum=F.expr(f"IF(_step = {block_size}, _sum, NULL)"))
        .with_columns(_run_sum=F.col("_block_sum") + prior_block_sum)
        .with_columns(
            _inherited=_sum_previous_blocks(
                "_run_sum", offsets, block_decay**run_length, lag_window
            )
        )
        .with_columns(
            ema=F.expr(f"IF(_seen = 1 AND _before IS NULL, _first, {ema_sql})")
        )
    )


def compute_bar_ema(bronze: DataFrame, periods: int = EMA_PERIODS) -> DataFrame:
    """Compute the EMA of each symbol's close price over its full history."""
    ema_df = with_ema(build_bar_series(bronze), "close_price", periods).result()
    return ema_df.selectExpr(*BAR_KEY, "close_price", f"ema AS ema_{periods}")


def compute_trade_ema(ticks: DataFrame, periods: int = EMA_PERIODS) -> DataFrame:
    """Compute the EMA over all trades and return its last value in each five-minute interval."""
    series = build_trade_series(ticks)
    intervals = (
        with_ema(series, "price", periods)
        .result()
        .groupBy("symbol", floor_time("trade_time").alias("bar_time"))
        .agg(
            F.count("*").alias("trades"),
            F.max_by("price", "sequence").alias("last_price"),
            F.max_by("ema", "sequence").alias(f"ema_{periods}"),
        )
    )
    # Safe to partition by symbol: the date range bounds its intervals, regardless of trade count.
    intervals = series.spread(intervals, "symbol")
    running_count = F.sum("trades").over(
        Window.partitionBy("symbol").orderBy("bar_time")
    )
    return intervals.select(
        *BAR_KEY, running_count.alias("trades_so_far"), "last_price", f"ema_{periods}"
    )
