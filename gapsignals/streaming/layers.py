"""Streaming jobs that incrementally update the bronze, silver and gold layers.

Row-based windows are not supported on streams, and corrections can update much older rows. These
jobs therefore delegate each micro-batch to the incremental batch jobs, with tables as the only state.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gapsignals.jobs.bronze import with_load_time
from gapsignals.jobs.layers import IncrementalGold, IncrementalSilver
from gapsignals.operators.day_index import filter_by_overlapping_days
from gapsignals.operators.ingest import clean_feed
from gapsignals.sources.schemas import QUARANTINED_FEED, STREAMED_BRONZE
from gapsignals.sources.table import Table, TableStore
from gapsignals.streaming.runner import StreamRunner


@dataclass(frozen=True)
class BronzeIngest:
    """Appends feed bars not yet in bronze, including late ones, keeping each bar's first arrival."""

    bronze: Table
    quarantine: Table

    @classmethod
    def stored_in(
        cls, store: TableStore, base: DataFrame | None = None
    ) -> BronzeIngest:
        """Create the job with its tables in `store`. `base` provides the initial bronze bars."""
        return cls(store.table(STREAMED_BRONZE, base), store.table(QUARANTINED_FEED))

    def start(self, feed_df: DataFrame, runner: StreamRunner) -> list[StreamingQuery]:
        return [runner.start("bronze", feed_df, self._append)]

    def _append(self, feed_df: DataFrame, label: str) -> None:
        self.quarantine.append(feed_df.filter("bar_time IS NULL"), label)
        key_columns = ["bar_time", "symbol"]
        arrival_rank = F.row_number().over(
            Window.partitionBy(*key_columns).orderBy("fetched_at", "row_id")
        )
        deduplicated_df = (
            clean_feed(feed_df)
            .withColumn("arrival", arrival_rank)
            .filter("arrival = 1")
        )
        existing_df = filter_by_overlapping_days(
            self.bronze.read(self.bronze.days_of(feed_df)), feed_df
        )
        new_bars_df = deduplicated_df.join(
            existing_df.select(*key_columns).distinct(), key_columns, "anti"
        )
        self.bronze.append(with_load_time(new_bars_df), label)


class SilverRefresh(IncrementalSilver):
    """Incrementally updates silver to match a full rebuild. Expects bronze rows in load order."""

    def start(self, bronze_df: DataFrame, runner: StreamRunner) -> list[StreamingQuery]:
        return [runner.start("silver", bronze_df, self.refresh)]


class GoldRefresh(IncrementalGold):
    """Incrementally updates gold to match a full rebuild. Expects bronze rows in load order."""

    def start(self, bronze_df: DataFrame, runner: StreamRunner) -> list[StreamingQuery]:
        return [runner.start("gold", bronze_df, self._store_and_refresh)]

    def _store_and_refresh(self, bronze_df: DataFrame, label: str) -> None:
        self.refresh(bronze_df, label)
        self.bronze.append(bronze_df, label)
