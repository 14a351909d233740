"""Tests for table storage, file I/O, the catalog and the shared scratch directory."""

from __future__ import annotations

import csv
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from gapsignals.jobs.reports import export_recent_bars
from gapsignals.sources import catalog
from gapsignals.sources.csv_export import CsvExport
from gapsignals.sources.inputs import read_files
from gapsignals.sources.schemas import (
    BAR_EXPORT,
    BARS,
    BRONZE,
    DATED_BRONZE,
    SchemaError,
)
from gapsignals.sources.scratch import get_shared_folder
from gapsignals.sources.table import Table, TableStore
from gapsignals.sources.vendor_csv import normalize_vendor_bars
from tests.compare import assert_same_rows, values
from tests.faults import InjectedFailure, crashing_after_moves
from tests.market import make_bar, make_bronze_df, ny_time


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, f"{tmp_path}/bars", DATED_BRONZE)


def make_closes_df(spark, **close_by_symbol):
    return make_bronze_df(
        spark,
        *(make_bar("2026-01-05", c, symbol=s) for s, c in close_by_symbol.items()),
    )


def stored(table):
    return dict(values(table.read(), "symbol", "close_price"))


def test_missing_table_reads_as_empty(table):
    assert not table.exists()
    assert table.read().isEmpty()
    assert table.read().columns == BRONZE.columns


def test_write_rejects_schema_mismatch(spark, table):
    invalid_df = (
        make_closes_df(spark, A=1).withColumn("volume", F.lit("many")).drop("load_time")
    )
    with pytest.raises(
        SchemaError, match="volume should be bigint.*load_time .* is missing"
    ):
        table.replace(invalid_df)


def test_labelled_write_is_idempotent(spark, table):
    table.append(make_closes_df(spark, A=1), "run 2026/01/05")
    retry_df = table.append(make_closes_df(spark, B=2), "run 2026/01/05")
    assert values(retry_df, "symbol") == values(table.read(), "symbol") == ["A"]


def test_unpartitioned_table_requires_rewrite_before_partitioned_merge(spark, table):
    Table(spark, table.path, BRONZE).append(make_closes_df(spark, A=1))
    with pytest.raises(SchemaError, match="not stored by date"):
        table.merge(make_closes_df(spark, B=2))
    table.replace(table.read())
    table.merge(make_closes_df(spark, B=2))
    assert stored(table) == {"A": 1, "B": 2}


@pytest.mark.parametrize(
    "layout", [BRONZE, DATED_BRONZE], ids=["in one piece", "by date"]
)
def test_merge_applies_upserts_and_deletes_over_base_data(spark, tmp_path, layout):
    table = Table(
        spark, str(tmp_path), layout, base=make_closes_df(spark, A=1, B=2, C=3)
    )
    table.merge(make_closes_df(spark, A=10, B=0, C=0, D=4), delete_if="close_price = 0")
    table.append(make_closes_df(spark, E=5))
    table.merge(make_closes_df(spark, C=30, E=50))
    assert stored(table) == {"A": 10, "C": 30, "D": 4, "E": 50}
    assert dict(
        values(spark.read.parquet(table.path), "symbol", "close_price")
    ) == stored(table)
    table.truncate()
    assert stored(table) == {}


def test_read_by_date_prunes_partitions(spark, table):
    table.append(
        make_bronze_df(spark, *(make_bar(f"2026-01-0{day}", day) for day in (5, 6, 7)))
    )
    middle_day_df = table.read(
        table.days_of(make_bronze_df(spark, make_bar("2026-01-06 15:00", 0)))
    )
    assert values(middle_day_df, "close_price") == [6]
    assert len(middle_day_df.inputFiles()) == 1


def test_date_filter_is_pushed_down_to_base_scan(spark, odd_dir, tmp_path, capsys):
    base_df = read_files(spark, f"{odd_dir}/bronze_bars.parquet", BRONZE)
    df = Table(spark, str(tmp_path), DATED_BRONZE, base_df).read(
        ["2025-10-20", "2025-10-22"]
    )
    assert {bar_time.day for bar_time in values(df, "bar_time")} == {20, 22}
    df.explain("formatted")
    assert "GreaterThanOrEqual(bar_time" in capsys.readouterr().out


def test_merge_interrupted_between_file_moves_is_recovered_by_next_job(spark, table):
    def make_two_day_df(close):
        return make_bronze_df(
            spark, make_bar("2026-01-05", close), make_bar("2026-01-06", close)
        )

    table.replace(make_two_day_df(0))
    read_only_table = Table(spark, table.path, BRONZE, read_only=True)
    for num_moves in range(6):
        with crashing_after_moves(num_moves), pytest.raises(InjectedFailure):
            table.merge(make_two_day_df(num_moves))
        if num_moves:
            with pytest.raises(BlockingIOError):
                read_only_table.read()
        assert values(table.read(), "close_price") == [num_moves, num_moves]
    assert read_only_table.read().count() == 2
    with pytest.raises(PermissionError):
        read_only_table.truncate()


def test_unregistering_view_preserves_table_data(spark, table):
    table.append(make_closes_df(spark, A=1))
    catalog.create_namespace(spark, "desk")
    catalog.register_view(table, "desk", "bars")
    assert_same_rows(spark.sql("SELECT * FROM desk.bars"), table.read())
    catalog.unregister_view(spark, "desk", "bars")
    assert not spark.catalog.tableExists("desk.bars")
    assert stored(table) == {"A": 1}


@pytest.mark.parametrize("file_format", ["csv", "json", "orc"])
def test_reads_bars_from_non_parquet_formats(spark, tmp_path, file_format):
    df = make_closes_df(spark, A=1.5, B=None)
    df.write.save(f"{tmp_path}/files", file_format)
    assert_same_rows(read_files(spark, f"{tmp_path}/files", BRONZE, file_format), df)


def test_vendor_data_is_normalized_to_bars_schema(spark):
    vendor_df = spark.sql(
        "SELECT '2026-01-05 09:30:00-05:00' AS Datetime, 1 AS open, double('NaN') AS Close,"
        " 7 AS Volume, 0.0 AS `Stock Splits`"
    )
    bars = values(normalize_vendor_bars(vendor_df, "A"), *BARS.columns)
    assert bars == [("A", ny_time("2026-01-05 09:30"), 1, None, None, None, 7)]
    with pytest.raises(SchemaError, match="no DATETIME"):
        normalize_vendor_bars(vendor_df.drop("Datetime"), "A")


def test_csv_export_round_trip_is_lossless(spark, tmp_path):
    symbols = [
        "",
        " padded ",
        "#1",
        'a,"b"',
        "back\\slash",
        "null",
        "two\nlines",
        "Ünï",
    ]
    latest_bars = [
        make_bar("2026-03-09 10:00:00.000001", 0.1 + 0.2, symbol=s, low=None)
        for s in symbols
    ]
    boundary_bar = make_bar("2026-01-08 09:00:00.000001", 1e-300)
    expired_bar = make_bar("2026-01-08 09:00", 1)
    export = CsvExport(TableStore(spark, str(tmp_path)), BAR_EXPORT)
    export_recent_bars(make_bronze_df(spark, expired_bar), export)
    export_recent_bars(
        make_bronze_df(spark, expired_bar, boundary_bar, *latest_bars, *latest_bars),
        export,
    )
    assert values(export.read(), "line_number", *BARS.columns, by="line_number") == [
        (line_number, *row[:-1])
        for line_number, row in enumerate([*latest_bars, boundary_bar], start=1)
    ]


def test_external_reader_sees_only_latest_export_and_malformed_csv_raises(
    spark, tmp_path
):
    export = CsvExport(TableStore(spark, str(tmp_path)), BAR_EXPORT)
    export_recent_bars(make_closes_df(spark, X=1, Y=2), export)
    export_recent_bars(make_closes_df(spark, C=1, A=2, B=3), export)
    export_dir = Path(export.path)
    lines = [
        line
        for file in export_dir.rglob("*.csv")
        for line in file.read_text().splitlines()
    ]
    numbered_symbols = [
        (row["line_number"], row["symbol"]) for row in csv.DictReader(lines)
    ]
    assert numbered_symbols == [("1", "A"), ("2", "B"), ("3", "C")]
    # Simulate a corrupt file by writing a malformed record.
    (export_dir / "damaged.csv").write_text(f"{lines[0]}\nD,noon\n")
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        export.read().collect()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "/shared"}
    )
    assert get_shared_folder(configured_session) == "/shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
