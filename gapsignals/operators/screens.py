"""Screens that filter gap days by size, trend and volume."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapsignals.operators.daily import compute_daily_summary, previous_days_window
from gapsignals.operators.gold import compute_opening_gaps, premarket_volume
from gapsignals.operators.skew import fits_broadcast, get_shuffle_parallelism
from gapsignals.sources.schemas import DAY_KEY
from gapsignals.sources.scratch import checkpoint

# Rules and gaps are joined on 1% buckets. Gaps beyond this limit go in the outermost buckets.
MAX_GAP_BUCKET = 25


@dataclass(frozen=True)
class GapRule:
    """Filter conditions for a gap day. Bounds are signed and inclusive; None disables a check."""

    min_gap_pct: float | None = None
    max_gap_pct: float | None = None
    needs_above_ma: bool = False
    min_volume_ratio: float | None = None


GAP_UP_RULE = GapRule(
    min_gap_pct=2.0, max_gap_pct=5.0, needs_above_ma=True, min_volume_ratio=1.2
)


def _meets_rule(volume_col: str, avg_volume_col: str) -> Column:
    return F.expr(
        f"""(min_gap_pct IS NULL OR gap_percentage >= min_gap_pct)
        AND (max_gap_pct IS NULL OR gap_percentage <= max_gap_pct)
        AND (needs_above_ma IS NOT TRUE OR is_above_ma_20 = 1)
        AND (min_volume_ratio IS NULL OR {volume_col} > min_volume_ratio * {avg_volume_col})"""
    )


def screen_gaps(
    gold: DataFrame,
    rule: GapRule = GAP_UP_RULE,
    volume_col: str = "daily_total_volume",
    avg_volume_col: str = "prev_daily_vol_ma_20",
) -> DataFrame:
    """Filter gold rows by `rule` and add `volume_ratio` (`volume_col` / `avg_volume_col`)."""
    rule_cols = {name: F.lit(value) for name, value in vars(rule).items()}
    return (
        gold.withColumns(rule_cols)
        .filter(_meets_rule(volume_col, avg_volume_col))
        .drop(*rule_cols)
        .withColumn("volume_ratio", F.try_divide(volume_col, avg_volume_col))
    )


def screen_before_open(bars: DataFrame, rule: GapRule = GAP_UP_RULE) -> DataFrame:
    """Screen gaps without look-ahead bias by comparing pre-market volume with its 20-day mean."""
    daily_summary = compute_daily_summary(bars, premarket_volume=premarket_volume())
    avg_volume = F.avg("premarket_volume").over(previous_days_window())
    gold = compute_opening_gaps(daily_summary.withColumn("usual_volume", avg_volume))
    return screen_gaps(gold, rule, "premarket_volume", "usual_volume").select(
        *DAY_KEY,
        "gap_percentage",
        "premarket_volume",
        "volume_ratio",
        "gap_filled_flag",
    )


def _band(gap_pct: str) -> str:
    return f"floor(least(greatest({gap_pct}, -{MAX_GAP_BUCKET}), {MAX_GAP_BUCKET}))"


def _join_on_gap_buckets(gaps: DataFrame, rules: DataFrame) -> DataFrame:
    """Join gaps to rules by bucket.

    The join key is skewed because most gaps fall into two buckets. Broadcast the rules if they are
    small enough; otherwise salt the gaps and replicate the rules across the salts.
    """
    rules = checkpoint(rules)
    if fits_broadcast(rules):
        return gaps.join(F.broadcast(rules), "band")
    num_salts = get_shuffle_parallelism(gaps.sparkSession)
    salted_gaps = gaps.withColumn(
        "salt", F.pmod(F.xxhash64(*DAY_KEY), F.lit(num_salts))
    )
    replicated_rules = salted_gaps.select("band", "salt").distinct().join(rules, "band")
    return salted_gaps.join(replicated_rules, ["band", "salt"])


def score_rules(gold: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute the number of matching gap days and their fill rate for each rule."""
    min_bucket = _band(f"coalesce(min_gap_pct, -{MAX_GAP_BUCKET})")
    max_bucket = _band(f"coalesce(max_gap_pct, {MAX_GAP_BUCKET})")
    bucketed_rules = rules.withColumn(
        "band", F.expr(f"explode(sequence({min_bucket}, {max_bucket}))")
    )
    gaps = gold.filter("gap_percentage IS NOT NULL")
    scores = (
        _join_on_gap_buckets(
            gaps.withColumn("band", F.expr(_band("gap_percentage"))), bucketed_rules
        )
        .filter(_meets_rule("daily_total_volume", "prev_daily_vol_ma_20"))
        .groupBy("rule_id")
        .agg(
            F.count("*").alias("matched_days"),
            F.count_distinct("symbol").alias("symbol_count"),
            F.sum("gap_filled_flag").alias("filled_days"),
            F.avg("gap_filled_flag").alias("fill_rate"),
            F.max("trading_date").alias("last_match"),
        )
    )
    all_rules = rules.select("rule_id").join(scores, "rule_id", "left")
    return all_rules.fillna(0, ["matched_days", "symbol_count", "filled_days"])
