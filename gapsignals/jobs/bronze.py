"""Jobs that load vendor data into bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapsignals.functions.clock import DAY, floor_time
from gapsignals.operators import ingest
from gapsignals.operators.day_index import filter_by_overlapping_days
from gapsignals.operators.skew import lookup_join
from gapsignals.sources import vendor_csv
from gapsignals.sources.schemas import BAR_KEY, BRONZE, BRONZE_MARKS, FEED, FETCH_KEY
from gapsignals.sources.scratch import checkpoint
from gapsignals.sources.table import Table


def with_load_time(bars: DataFrame) -> DataFrame:
    """Set `load_time` to the current timestamp."""
    return bars.withColumn("load_time", F.current_timestamp())


def _get_watermark_table(bronze: Table) -> Table:
    return Table(
        bronze.spark, f"{bronze.path}/_summary/{BRONZE_MARKS.name}", BRONZE_MARKS
    )


def _compute_watermarks(
    bars: DataFrame, prev_watermarks: DataFrame | None = None
) -> DataFrame:
    bar_stats = bars.selectExpr(
        "symbol", "bar_time AS high_water_mark", "1L AS row_count"
    )
    return (
        (
            bar_stats
            if prev_watermarks is None
            else bar_stats.unionByName(prev_watermarks)
        )
        .groupBy("symbol")
        .agg(
            F.expr("max(high_water_mark) high_water_mark"),
            F.sum("row_count").alias("row_count"),
        )
    )


def read_watermarks(bronze: Table) -> DataFrame:
    """Return each symbol's `high_water_mark` and `row_count`.

    `load_feed` persists these with the table. Bronze is scanned only if another writer has
    modified it since, or if that load was interrupted.
    """
    watermark_table = _get_watermark_table(bronze)
    is_current = watermark_table.has_write(f"revision-{bronze.revision()}")
    return (
        watermark_table.read()
        if is_current
        else checkpoint(_compute_watermarks(bronze.read()))
    )


def load_feed(feed: DataFrame, bronze: Table, label: str = "") -> DataFrame:
    """Append feed bars newer than each symbol's watermark and return them as read from bronze.

    A missing table has no watermarks and is created. Any other read error fails the job, since
    treating it as an empty table would load 60 days twice. Nothing is written if no bar is new.
    """
    watermarks = read_watermarks(bronze)
    revision = bronze.revision()
    appended = bronze.append(
        with_load_time(ingest.filter_bars_after_watermarks(feed, watermarks)), label
    )
    if bronze.revision() > revision:
        _get_watermark_table(bronze).replace(
            _compute_watermarks(appended, watermarks), f"revision-{revision + 1}"
        )
    return appended


def read_overlapping_bars(feed: DataFrame, bronze: Table) -> DataFrame:
    """Read all bronze rows for the feed's symbols and days, scanning each input once."""
    feed_days = checkpoint(
        feed.select("symbol", floor_time("bar_time", DAY)).toDF(*BAR_KEY).distinct()
    )
    return checkpoint(
        filter_by_overlapping_days(bronze.read(bronze.days_of(feed_days)), feed_days)
    )


def get_pending_changes(
    feed: DataFrame, bronze: Table, overlap: DataFrame | None = None
) -> DataFrame:
    """Return the feed bars that a merge would insert or update, with `load_time` and `change_kind`.

    Pass the result of `read_overlapping_bars` as `overlap` to avoid reading bronze again.
    """
    existing_bars = bronze.read(bronze.days_of(feed)) if overlap is None else overlap
    changes = ingest.detect_feed_changes(
        feed, existing_bars, narrowed=overlap is not None
    )
    return checkpoint(with_load_time(changes).select(*BRONZE.columns, "change_kind"))


def upsert_feed(feed: DataFrame, bronze: Table) -> DataFrame:
    """Upsert new, late and corrected bars and return them as read from bronze."""
    return bronze.merge(get_pending_changes(feed, bronze))


def load_pending_fetches(feed: DataFrame, bronze: Table, fetch_log: Table) -> DataFrame:
    """Load pending fetches as if sequentially and return the log, with one row per fetch.

    The fetch log is a write-ahead log that determines which bars are appended. If the job fails
    between the two writes, a rerun finds its fetches logged and appends only the missing bars.
    """
    feed = FEED.conform(feed)
    watermarks = read_watermarks(bronze).drop("row_count")
    _log_new_fetches(feed, watermarks, fetch_log)
    candidate_bars = lookup_join(
        ingest.get_new_bars_per_fetch(feed, fetch_log.read()),
        watermarks,
        ["symbol"],
        "left",
    )
    bronze.append(
        with_load_time(
            candidate_bars.filter(
                "high_water_mark IS NULL OR bar_time > high_water_mark"
            )
        )
    )
    return fetch_log.read()


def _log_new_fetches(feed: DataFrame, watermarks: DataFrame, fetch_log: Table) -> None:
    logged_fetches = fetch_log.read()
    known_watermarks = (
        logged_fetches.select("symbol", "mark_after")
        .union(watermarks)
        .toDF("symbol", "bar_time")
    )
    pending_bars = lookup_join(
        feed, logged_fetches.select(*FETCH_KEY), FETCH_KEY, "anti"
    )
    fetches = checkpoint(
        ingest.compute_fetch_watermarks(
            pending_bars, ingest.high_water_marks(known_watermarks)
        )
    )
    new_bars_by_fetch = ingest.get_new_bars_per_fetch(feed, fetches).groupBy(*FETCH_KEY)
    entries = fetches.join(
        new_bars_by_fetch.agg(F.count("*").alias("appended_bars")),
        list(FETCH_KEY),
        "left",
    )
    fetch_log.append(entries.fillna(0, "appended_bars"))


def load_files(
    files: DataFrame, bronze: Table, quarantine: Table, label: str = ""
) -> DataFrame:
    """Append valid lines from vendor files to bronze and quarantine the invalid ones."""
    lines = checkpoint(
        vendor_csv.parse_lines(files)
        .withColumn("line", F.expr("IF(is_good, NULL, line)"))
        .drop("missing_columns", "extra_columns")
    )
    quarantine.append(lines.filter("NOT is_good"), label)
    return bronze.append(with_load_time(vendor_csv.get_latest_valid_bars(lines)), label)
