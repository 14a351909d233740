"""Tests for persistent views and stored reports as used by other sessions and external tools."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from gapsignals.jobs.gap_views import publish_gap_views
from gapsignals.jobs.layers import rebuild_gold
from gapsignals.jobs.stored_reports import write_reports
from gapsignals.operators.indicators import silver_indicators
from gapsignals.sources.inputs import conform_to_schema
from gapsignals.sources.schemas import BARS, BRONZE, GOLD, SchemaError
from gapsignals.sources.table import TableStore
from tests.compare import values
from tests.market import make_bar, make_bronze_df, ny_time


def test_conform_to_schema_renames_and_casts_external_columns(spark):
    external_df = spark.sql(
        """SELECT 'A' AS Symbol, TIMESTAMP_NTZ '2026-01-05 14:30:00' AS DATETIME, 1.5F AS OPEN,
        2.25BD AS High, 1 AS low, 2D AS last, 7 AS VOLUME, 'x' AS remark"""
    )
    bars_df = conform_to_schema(external_df, BARS, {"last": "close_price"})
    assert bars_df.dtypes == list(BARS.types.items())
    assert values(bars_df, *BARS.columns) == [
        ("A", ny_time("2026-01-05 09:30"), 1.5, 2.25, 1, 2, 7)
    ]
    with pytest.raises(SchemaError, match="close_price should be double but is string"):
        conform_to_schema(external_df, BARS, {"remark": "close_price"})


def test_reports_require_only_silver_and_gold_and_overwrite_previous_output(
    spark, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    report_store = TableStore(spark, f"{tmp_path}/reports")
    rows = make_bar("2026-01-05 10:00", 100), make_bar(
        "2026-01-06 10:00", 104, open=102, low=100
    )
    silver_df = silver_indicators(
        make_bronze_df(spark, *rows, make_bar("2026-01-05", None, symbol="B"))
    )
    gold = store.table(GOLD)
    rebuild_gold(silver_df, gold)
    cast_exprs = "float(close_price) AS px", "int(volume)"
    external_df = silver_df.selectExpr("* EXCEPT (close_price, volume)", *cast_exprs)
    external_df.write.parquet(f"{tmp_path}/silver")
    for _ in range(2):
        digest_df = write_reports(
            f"{tmp_path}/silver", gold.path, report_store, {"px": "close_price"}
        )
    last_bar_time = ny_time("2026-01-06 10:00")
    trading_date = dt.date(2026, 1, 6)
    assert values(digest_df, *digest_df.columns) == [
        (
            "A",
            last_bar_time,
            104,
            102,
            4,
            1,
            1,
            trading_date,
            Decimal("2.00"),
            1,
            last_bar_time,
        ),
        ("B", ny_time("2026-01-05"), None, None, None, 0, 0, None, None, 0, None),
    ]
    assert spark.read.parquet(f"{report_store.path}/sma_deviation").count() == 3
    with pytest.raises(SchemaError, match="close_price .* is missing"):
        write_reports(f"{tmp_path}/silver", gold.path, report_store)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        write_reports(f"{tmp_path}/absent", gold.path, report_store)
