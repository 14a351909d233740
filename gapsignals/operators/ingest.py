"""Incremental ingestion: determine which vendor bars to fetch and store.

A symbol's high-water mark is the timestamp of its latest stored bar. A fetch is the set of feed
rows with the same symbol and `fetched_at`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapsignals.functions.clock import (
    DAY,
    HOUR,
    to_local_date,
    elapsed_between,
    shift_time,
)
from gapsignals.functions.numeric import earliest_value, latest_value, pct_change
from gapsignals.operators.day_index import filter_by_overlapping_days
from gapsignals.operators.skew import lookup_join, deduplicate_by_version
from gapsignals.sources.schemas import (
    BAR_KEY,
    BAR_VALUE_COLUMNS,
    BARS,
    FEED,
    FETCH_KEY,
    LOAD_KEY,
    PRICE_COLUMNS,
)

# How far back the vendor serves five-minute bars.
VENDOR_RETENTION = 60 * DAY


def clean_feed(feed: DataFrame) -> DataFrame:
    """Drop extra vendor columns and rows with a null `bar_time`, and convert NaN prices to null."""
    valid_rows = FEED.conform(feed).filter("bar_time IS NOT NULL")
    return valid_rows.withColumns(
        {column: F.expr(f"nanvl({column}, NULL)") for column in PRICE_COLUMNS}
    )


def get_latest_feed_bars(feed: DataFrame) -> DataFrame:
    """Deduplicate the feed, keeping the last row of the latest fetch for each bar."""
    return deduplicate_by_version(
        feed, ["bar_time", "symbol"], ["fetched_at", "row_id"]
    )


def high_water_marks(bronze: DataFrame) -> DataFrame:
    """Return the latest stored bar time for each symbol."""
    return bronze.groupBy("symbol").agg(F.max("bar_time").alias("high_water_mark"))


def get_watermarks_before_loads(bronze: DataFrame) -> DataFrame:
    """Return `mark_before` per symbol and load: the latest bar time across all earlier loads."""
    load_window = Window.partitionBy("symbol").orderBy("load_time")
    watermark = F.max(F.max("bar_time")).over(
        load_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return bronze.groupBy(*LOAD_KEY).agg(watermark.alias("mark_before"))


def filter_bars_after_watermarks(
    feed: DataFrame, watermarks: DataFrame, retention: int = VENDOR_RETENTION
) -> DataFrame:
    """Return the deduplicated feed bars after each symbol's high-water mark.

    Symbols without a high-water mark start `retention` before their first fetch.
    """
    start_times = (
        FEED.conform(feed)
        .select(*FETCH_KEY)
        .unionByName(
            watermarks.select("symbol", "high_water_mark"), allowMissingColumns=True
        )
        .groupBy("symbol")
        .agg(
            *(
                F.min(column).alias(column)
                for column in ("fetched_at", "high_water_mark")
            )
        )
        .select(
            "symbol", _ingest_start_time("high_water_mark", retention).alias("start")
        )
    )
    new_rows = lookup_join(clean_feed(feed), start_times, ["symbol"]).filter(
        "bar_time >= start"
    )
    return BARS.conform(get_latest_feed_bars(new_rows))


def _ingest_start_time(watermark_col: str, retention: int) -> Column:
    return F.coalesce(
        shift_time(watermark_col, 1), shift_time("fetched_at", -retention)
    )


def detect_feed_changes(
    feed: DataFrame, bronze: DataFrame, narrowed: bool = False
) -> DataFrame:
    """Return feed bars that are missing from bronze (INSERTED) or differ from it (UPDATED).

    The `stored` column holds the existing bar's values and load time. Set `narrowed` if bronze is
    already filtered to the feed's symbols and days.
    """
    value_cols_sql = ", ".join(BAR_VALUE_COLUMNS)
    overlapping_bars = bronze if narrowed else filter_by_overlapping_days(bronze, feed)
    stored_bars = deduplicate_by_version(
        overlapping_bars, ["bar_time", "symbol"], ["load_time"]
    ).selectExpr(*BAR_KEY, f"struct({value_cols_sql}, load_time) AS stored")
    is_unchanged = " AND ".join(
        f"{column} <=> stored.{column}" for column in BAR_VALUE_COLUMNS
    )
    return (
        get_latest_feed_bars(clean_feed(feed))
        .join(stored_bars, ["bar_time", "symbol"], "left")
        .filter(f"stored IS NULL OR NOT ({is_unchanged})")
        .withColumn("change_kind", F.expr("IF(stored IS NULL, 'INSERTED', 'UPDATED')"))
    )


def find_skipped_bars(changes: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Return the late and corrected bars that an incremental load by high-water mark skips.

    `changes` is the output of `detect_feed_changes`.
    """
    return (
        lookup_join(changes, watermarks, ["symbol"])
        .filter("bar_time <= high_water_mark")
        .selectExpr(
            *BAR_KEY,
            "IF(stored IS NULL, 'LATE', 'CORRECTED') AS finding",
            "stored.close_price AS stored_close",
            "close_price AS feed_close",
            "stored.volume AS stored_volume",
            "volume AS feed_volume",
            "fetched_at",
        )
    )


def build_move_report(new_bars: DataFrame) -> DataFrame:
    """Report the time range and first-to-last close change for symbols with multiple new bars."""
    return (
        new_bars.groupBy("symbol")
        .agg(
            F.count("*").alias("new_bars"),
            F.min("bar_time").alias("loaded_from"),
            F.max("bar_time").alias("loaded_until"),
            earliest_value("close_price").alias("start_close"),
            latest_value("close_price").alias("end_close"),
        )
        .filter("new_bars > 1")
        .withColumn("move_pct", pct_change("end_close", "start_close"))
    )


def preview_fetches(feed: DataFrame, num_rows: int = 3) -> DataFrame:
    """Return the first `num_rows` rows of each fetch, along with its captured row count."""
    feed_rows = clean_feed(feed).select(
        *FETCH_KEY, "row_id", "bar_time", "open_price", "close_price", "volume"
    )
    feed_rows = feed_rows.distinct()
    row_counts = feed_rows.groupBy(*FETCH_KEY).agg(F.count("*").alias("captured_rows"))
    rank = F.row_number().over(
        Window.partitionBy(*FETCH_KEY).orderBy("bar_time", "row_id")
    )
    first_rows = feed_rows.select(
        *FETCH_KEY,
        rank.alias("preview_rank"),
        "bar_time",
        "open_price",
        "close_price",
        "volume",
    ).filter(F.col("preview_rank") <= num_rows)
    return first_rows.join(row_counts, list(FETCH_KEY))


def fetch_plan(
    bronze: DataFrame, watchlist: DataFrame, retention: int = VENDOR_RETENTION
) -> DataFrame:
    """Return the mode and start time of each symbol's next fetch, as of the latest load.

    A symbol is STALE if its missing bars extend beyond the vendor's retention period.
    """
    watermark = F.col("high_water_mark")
    retention_start = shift_time("now", -retention)
    fetch_mode = (
        F.when(F.col("delisted_on") <= to_local_date("now", "UTC"), "SKIP")
        .when(watermark.isNull(), "FIRST_LOAD")
        .when(watermark < retention_start, "STALE")
        .otherwise("RESUME")
    )
    return (
        high_water_marks(bronze)
        .join(watchlist, "symbol", "full")
        .withColumn("now", bronze.agg(F.max("load_time")).scalar())
        .select(
            "symbol",
            watermark,
            F.floor(elapsed_between("high_water_mark", "now") / HOUR).alias(
                "hours_behind"
            ),
            fetch_mode.alias("fetch_mode"),
            F.when(fetch_mode != "SKIP", F.greatest(watermark, retention_start)).alias(
                "fetch_from"
            ),
        )
    )


def compute_fetch_watermarks(
    feed: DataFrame, watermarks: DataFrame, retention: int = VENDOR_RETENTION
) -> DataFrame:
    """Compute the high-water mark before and after each fetch, as if loaded sequentially.

    No iteration is needed: once a symbol has any stored bar, its high-water mark is the running
    maximum of the bar times received.
    """
    fetch_window = Window.partitionBy("symbol").orderBy("fetched_at")
    can_start = F.isnotnull("high_water_mark") | (
        F.col("last_bar") >= shift_time("fetched_at", -retention)
    )
    max_bar_time = F.expr("max(IF(has_started, last_bar, NULL))").over(fetch_window)
    prev_watermark = F.coalesce(
        F.lag("mark_after").over(fetch_window), "high_water_mark"
    )
    return (
        feed.groupBy(*FETCH_KEY)
        .agg(
            F.count_distinct("row_id").alias("received_rows"),
            F.max("bar_time").alias("last_bar"),
        )
        .join(watermarks, "symbol", "left")
        .withColumn("has_started", F.max(can_start).over(fetch_window))
        .withColumn("mark_after", F.greatest("high_water_mark", max_bar_time))
        .withColumn("mark_before", prev_watermark)
        .select(*FETCH_KEY, "received_rows", "mark_before", "mark_after")
    )


def get_new_bars_per_fetch(
    feed: DataFrame, fetches: DataFrame, retention: int = VENDOR_RETENTION
) -> DataFrame:
    """Return the bars that each fetch adds, given its `mark_before` watermark."""
    start_times = fetches.select(
        *FETCH_KEY, _ingest_start_time("mark_before", retention).alias("start")
    )
    new_rows = lookup_join(clean_feed(feed), start_times, FETCH_KEY).filter(
        "bar_time >= start"
    )
    return get_latest_feed_bars(new_rows)
