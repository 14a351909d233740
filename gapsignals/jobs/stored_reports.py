"""Analyst reports built from the stored silver and gold tables, without reading bronze."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapsignals.operators.candidates import format_candidate_report, gap_candidates
from gapsignals.operators.gold import build_gold_report
from gapsignals.operators.skew import deduplicate_by_version
from gapsignals.operators.snapshots import compute_sma_deviation
from gapsignals.sources.inputs import read_files
from gapsignals.sources.schemas import GOLD, SILVER, TableSpec
from gapsignals.sources.table import Table, TableStore


def write_reports(
    silver_path: str,
    gold_path: str,
    store: TableStore,
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Overwrite the four reports in `store` and return a summary with one row per symbol.

    Silver and gold are Parquet directories, such as those written by the daily run. Their columns
    are renamed using `renames` and cast as in `inputs.conform_to_schema`. Fails before writing
    anything if a directory or column is missing, or if a table has a write in progress.
    """

    def read_table(path: str, spec: TableSpec) -> DataFrame:
        table = Table(store.spark, path, spec, read_only=True).settled()
        return read_files(store.spark, table.path, spec, renames=renames)

    def write_report(name: str, df: DataFrame) -> DataFrame:
        return store.table(TableSpec(name, dict(df.dtypes))).replace(df)

    silver = read_table(silver_path, SILVER)
    gold = read_table(gold_path, GOLD)
    # Silver is already deduplicated, so treat it as a single load with a constant load_time.
    single_load = silver.withColumn("load_time", F.timestamp_micros(F.lit(0)))
    return _summarize_reports(
        write_report(
            "latest_bar", deduplicate_by_version(silver, ["symbol"], ["bar_time"])
        ),
        write_report("sma_deviation", compute_sma_deviation(single_load)),
        write_report("gold_report", build_gold_report(gold)),
        write_report("gap_candidates", format_candidate_report(gap_candidates(silver))),
    )


def _summarize_reports(
    latest_bars: DataFrame,
    deviations: DataFrame,
    gaps: DataFrame,
    candidates: DataFrame,
) -> DataFrame:
    summary = latest_bars.select("symbol", "bar_time", "close_price", "vwap_20")
    for symbol_stats in (
        deviations.groupBy("symbol").agg(
            F.expr("avg(abs(deviation_pct)) mean_abs_deviation_pct")
        ),
        gaps.groupBy("symbol").agg(
            F.count("*").alias("gold_rows"),
            F.sum("gap_filled_flag").alias("filled_gaps"),
            F.min_by("trading_date", "recency").alias("trading_date"),
            F.min_by("gap_percentage", "recency").alias("gap_percentage"),
        ),
        candidates.groupBy("symbol").agg(
            F.count("*").alias("candidate_count"),
            F.max("bar_time").alias("last_candidate_time"),
        ),
    ):
        summary = summary.join(symbol_stats, "symbol", "left")
    return summary.fillna(0, ["gold_rows", "filled_gaps", "candidate_count"])
