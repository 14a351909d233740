"""Scheduled daily pipeline: vendor feed -> bronze -> silver -> gold -> signals."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapsignals.functions.gaps import SIGNAL_THRESHOLD_PCT
from gapsignals.jobs.bronze import load_feed, read_watermarks
from gapsignals.jobs.layers import rebuild_gold, rebuild_silver
from gapsignals.operators.signals import scan_signals
from gapsignals.operators.skew import find_hot_symbols_from_counts
from gapsignals.sources.scratch import checkpoint
from gapsignals.sources.table import Table

logger = logging.getLogger(__name__)


class StageError(RuntimeError):
    """Raised when a stage exhausts its retries. Downstream stages are not run."""


@dataclass(frozen=True)
class DailyRun:
    """Tables and settings for one pipeline run.

    `run_id` is the idempotency key: use the scheduled date. A restart with the same id does not
    reload the feed, and reports the bars appended by the first attempt.
    """

    run_id: str
    bronze: Table
    silver: Table
    gold: Table
    threshold_pct: float = SIGNAL_THRESHOLD_PCT
    retries: int = 1
    retry_delay_seconds: float = 300

    def run(self, feed: DataFrame) -> DataFrame:
        """Run the four stages and return the row counts, watermark and signal for each symbol."""
        appended = self._stage(
            "load", lambda: load_feed(feed, self.bronze, f"run-{self.run_id}")
        )
        silver = self._stage("silver", self._rebuild_silver)
        gold = self._stage("gold", lambda: rebuild_gold(silver, self.gold))
        signals = self._stage(
            "scan", lambda: checkpoint(scan_signals(gold, self.threshold_pct))
        )
        return _build_run_summary(appended, silver, gold, signals)

    def _rebuild_silver(self) -> DataFrame:
        return rebuild_silver(
            self.bronze.read(),
            self.silver,
            find_hot_symbols_from_counts(read_watermarks(self.bronze)),
        )

    def _stage(self, name: str, stage_fn: Callable[[], DataFrame]) -> DataFrame:
        logger.info("run %s: stage %s", self.run_id, name)
        for _ in range(self.retries):
            try:
                return stage_fn()
            except Exception:
                logger.exception(
                    "stage %s failed; retry in %s s", name, self.retry_delay_seconds
                )
                time.sleep(self.retry_delay_seconds)
        try:
            return stage_fn()
        except Exception as error:
            raise StageError(f"stage {name} of run {self.run_id} failed") from error


def _build_run_summary(
    appended: DataFrame, silver: DataFrame, gold: DataFrame, signals: DataFrame
) -> DataFrame:
    combined = (
        silver.select("symbol", "bar_time")
        .unionByName(
            appended.selectExpr("symbol", "true AS appended"), allowMissingColumns=True
        )
        .unionByName(
            gold.selectExpr("symbol", "true AS gold"), allowMissingColumns=True
        )
    )
    counts = combined.groupBy("symbol").agg(
        F.count("appended").alias("appended_bars"),
        F.count("bar_time").alias("silver_rows"),
        F.count("gold").alias("gold_rows"),
        F.max("bar_time").alias("high_water_mark"),
    )
    return counts.join(signals.drop("gap_value", "message"), "symbol", "left")
