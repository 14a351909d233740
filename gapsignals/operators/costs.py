"""Transaction costs: the prevailing bid-ask spread at each trade, and borrow fees for shorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapsignals.functions.clock import DAY_PHASE, to_local_date, market_time_of_day
from gapsignals.functions.numeric import weighted_mean
from gapsignals.operators.as_of import join_as_of
from gapsignals.operators.backtest import compute_exit_performance
from gapsignals.operators.skew import find_hot_symbols
from gapsignals.operators.trades import filter_valid_trades
from gapsignals.sources.schemas import DAY_KEY
from gapsignals.sources.scratch import checkpoint

_STRATEGY_KEY = ["exit_rule", "signal"]


def _union_quotes(df: DataFrame, quotes: DataFrame) -> DataFrame:
    """Union `df` with the valid quotes, each as a timestamped `fact` for the as-of join."""
    valid_quotes = quotes.filter(
        "symbol IS NOT NULL AND quote_time IS NOT NULL AND bid > 0 AND bid <= ask"
    )
    facts = valid_quotes.selectExpr(
        "symbol",
        "quote_time AS at",
        "quote_id AS id",
        "struct(quote_time, quote_id, bid, ask) AS fact",
    )
    return df.unionByName(facts, allowMissingColumns=True)


def effective_spreads(ticks: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute the mean quoted and effective spreads of trades per symbol, date and session.

    Each trade is as-of joined to the latest valid quote on the same date. The effective spread is
    twice the distance between the trade price and the quote midpoint. Both spreads are
    share-weighted and expressed as a percentage of the midpoint.
    """
    trades = filter_valid_trades(ticks).withColumnsRenamed(
        {"trade_time": "at", "trade_id": "id"}
    )
    hot_symbols = find_hot_symbols(
        ticks.select("symbol").union(quotes.select("symbol"))
    )
    events = _union_quotes(trades, quotes)
    matched = join_as_of(
        events, hot_symbols, ["id"], period={"trading_date": to_local_date("at")}
    )
    midpoint = "((fact.bid + fact.ask) / 2)"
    has_quote = "fact IS NOT NULL"
    quoted_spread = f"((fact.ask - fact.bid) / {midpoint} * 100)"
    effective_spread = f"(2 * abs(price - {midpoint}) / {midpoint} * 100)"
    return (
        matched.withColumn("clock", market_time_of_day("at"))
        .groupBy(*DAY_KEY, F.expr(DAY_PHASE).alias("day_phase"))
        .agg(
            F.count("*").alias("trade_count"),
            F.count("fact").alias("matched_trades"),
            F.expr("count_if(price < fact.bid OR price > fact.ask)").alias(
                "outside_trades"
            ),
            weighted_mean(quoted_spread, "double(shares)", has_quote).alias(
                "quoted_spread_pct"
            ),
            weighted_mean(effective_spread, "double(shares)", has_quote).alias(
                "effective_spread_pct"
            ),
        )
    )


def _with_spread_cost(positions: DataFrame, quotes: DataFrame) -> DataFrame:
    """Add `spread_pct`, the sum of the entry and exit half-spreads, or null if either is missing."""
    position_columns = [*DAY_KEY, *_STRATEGY_KEY, "return_pct"]
    legs = positions.selectExpr(
        *position_columns, "posexplode(array(opened_at, exit_time)) AS (leg, at)"
    )
    hot_symbols = find_hot_symbols(quotes)
    events = _union_quotes(hot_symbols.reusable(legs), quotes)
    half_spread_sum = "sum((fact.ask - fact.bid) / (fact.ask + fact.bid) * 100)"
    grouped_legs = join_as_of(events, hot_symbols, ["id", "exit_rule", "leg"]).groupBy(
        *position_columns
    )
    return grouped_legs.agg(
        F.expr(f"IF(count(fact) = 2, {half_spread_sum}, NULL)").alias("spread_pct")
    )


def _with_borrowing_cost(positions: DataFrame, fees: DataFrame) -> DataFrame:
    """Add `borrow_pct`: the latest known fee for short positions and 0 for long positions."""
    daily_fees = (
        fees.filter("daily_fee_pct >= 0")
        .groupBy("symbol", F.col("fee_date").alias("trading_date"))
        .agg(F.max_by("daily_fee_pct", "fee_id").alias("fee"))
    )
    # Each date has one fee and a few positions, so the number of dates bounds the partition size.
    window = Window.partitionBy("symbol").orderBy("trading_date")
    latest_fee = F.last("fee", ignorenulls=True).over(window)
    return (
        positions.unionByName(daily_fees, allowMissingColumns=True)
        .withColumn(
            "borrow_pct", F.when(F.col("signal") == "SHORT", latest_fee).otherwise(0.0)
        )
        .filter("fee IS NULL")
    )


def net_exit_performance(
    positions: DataFrame, quotes: DataFrame, fees: DataFrame
) -> DataFrame:
    """Return `compute_exit_performance` net of spread and borrow costs, with the mean of each cost.

    Positions missing a required quote or fee are counted as unpriced and excluded from the metrics.
    """
    with_costs = _with_borrowing_cost(_with_spread_cost(positions, quotes), fees)
    with_costs = checkpoint(
        with_costs.withColumn("net", F.expr("return_pct - spread_pct - borrow_pct"))
    )
    components = {"gross": "return_pct", "spread": "spread_pct", "borrow": "borrow_pct"}
    cost_summary = with_costs.groupBy(*_STRATEGY_KEY).agg(
        F.count("*").alias("signal_count"),
        F.count_if(F.isnull("net")).alias("unpriced_count"),
        *(
            F.expr(f"avg(nvl2(net, {column}, NULL)) mean_{name}_pct")
            for name, column in components.items()
        ),
    )
    net_returns = with_costs.filter("net IS NOT NULL").withColumn(
        "return_pct", F.col("net")
    )
    return cost_summary.join(
        compute_exit_performance(net_returns).drop("signal_count"),
        _STRATEGY_KEY,
        "left",
    )
