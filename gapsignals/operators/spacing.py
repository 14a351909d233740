"""Greedy selection of gaps with non-overlapping holding periods.

Selection is sequential: each selected gap determines the next. To avoid scanning a symbol's full
history in one task, its gaps are indexed and split into fixed-size blocks. Each block's transition
is computed for every possible entry point. The transitions are then composed by pointer doubling,
so the number of passes is logarithmic in the length of the longest chain of blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapsignals.functions.clock import HOUR
from gapsignals.functions.gaps import BAR_GAP_THRESHOLD_PCT
from gapsignals.operators.bar_gaps import is_large_gap
from gapsignals.operators.series import Series
from gapsignals.operators.skew import HotSymbols, find_hot_symbols, lookup_join
from gapsignals.sources.scratch import checkpoint

BLOCK_GAPS = 1000


def _build_gap_blocks(gaps: DataFrame, hold: int, hot: HotSymbols) -> DataFrame:
    """Group each symbol's gaps into blocks, keyed by the index of their first gap (`start`).

    Holding period start and end events are sorted together. At each end event, the running count
    of ends gives the gap's index (`place`), and the running count of starts gives the index of the
    next eligible gap (`next`).
    """
    events_sql = f"stack(2, micros, 1, micros + {hold}, 0) AS (moment, opens)"
    gap_times = gaps.selectExpr("symbol", "gap_pct", "unix_micros(bar_time) AS micros")
    return (
        Series.of_events(
            gap_times.selectExpr("*", events_sql), ["moment", "opens"], hot
        )
        .segments()
        .with_running_sums(ended=1 - F.col("opens"), next=F.col("opens"))
        .result()
        .filter("opens = 0")
        .withColumn("place", F.col("ended") - 1)
        .groupBy("symbol", F.expr(f"place - place % {BLOCK_GAPS}").alias("start"))
        .agg(
            F.expr(
                "sort_array(collect_list(struct(place, next, micros, gap_pct)))"
            ).alias("gaps")
        )
    )


def _compute_block_transitions(blocks: DataFrame, hold: int) -> DataFrame:
    """Map each possible block entry index (`place`) to the entry index of a later block (`target`).

    A chain enters from an earlier gap, so its entry index is at most the `next` of the block's
    first gap.
    """
    entry_indices = (
        "slice(gaps, 1, int(least(gaps[0].next - start + 1, size(gaps)))).place"
    )
    max_steps = f"least(size(gaps), (element_at(gaps, -1).micros - gaps[0].micros) div {hold} + 1)"
    step_sql = (
        "(here, _) -> IF(here - start < size(gaps), gaps[int(here - start)].next, here)"
    )
    transition_sql = f"struct(entry AS place, aggregate(sequence(1, {max_steps}), entry, {step_sql}) AS target)"
    full_blocks = blocks.filter(f"size(gaps) = {BLOCK_GAPS}")
    return full_blocks.selectExpr(
        "symbol", f"inline(transform({entry_indices}, entry -> {transition_sql}))"
    )


def _find_block_entry_points(blocks: DataFrame, hold: int) -> DataFrame:
    """Find the block entry indices (`place`) reachable from each symbol's first gap."""
    reachable = blocks.filter("start = 0").selectExpr("symbol", "start AS place")
    transitions = checkpoint(_compute_block_transitions(blocks, hold))
    while not transitions.isEmpty():
        targets = transitions.join(reachable, ["symbol", "place"], "semi").select(
            "symbol", "target"
        )
        reachable = checkpoint(reachable.union(targets))
        two_hop = lookup_join(
            transitions,
            transitions.toDF("symbol", "target", "further"),
            ["symbol", "target"],
        )
        transitions = checkpoint(
            two_hop.selectExpr("symbol", "place", "further AS target")
        )
    return reachable


def non_overlapping_gaps(
    gaps: DataFrame,
    threshold_pct: float = BAR_GAP_THRESHOLD_PCT,
    hold: int = HOUR,
    hot: HotSymbols | None = None,
) -> DataFrame:
    """Select each symbol's first large gap, then repeatedly the next one at least `hold` later."""
    if hold <= 0:
        raise ValueError("the holding time must be positive")
    large_gaps = gaps.filter(is_large_gap(threshold_pct))
    blocks = checkpoint(
        _build_gap_blocks(large_gaps, hold, hot or find_hot_symbols(gaps))
    )
    entry_points = _find_block_entry_points(blocks, hold).withColumn(
        "start", F.expr(f"place - place % {BLOCK_GAPS}")
    )
    step_sql = "(taken, gap) -> IF(gap.place = taken[0].next, array_prepend(taken, gap), taken)"
    selection_sql = f"aggregate(gaps, array(get(gaps, int(place - start))), {step_sql})"
    reachable_blocks = blocks.join(entry_points, ["symbol", "start"]).filter(
        "place - start < size(gaps)"
    )
    selected_gaps = reachable_blocks.selectExpr("symbol", f"inline({selection_sql})")
    # At most one gap is selected per holding period, so the time range bounds the partition size.
    symbol_window = Window.partitionBy("symbol").orderBy("place")
    return selected_gaps.select(
        "symbol",
        F.timestamp_micros("micros").alias("bar_time"),
        "gap_pct",
        F.row_number().over(symbol_window).cast("bigint").alias("entry_number"),
        F.expr("next - place - 1").alias("skipped_gaps"),
    )
