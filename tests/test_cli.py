"""End-to-end CLI tests, from feed ingestion to signal output."""

from __future__ import annotations

from pathlib import Path

import pytest

from gapsignals.cli import main
from gapsignals.plans.registry import QUERIES
from tests.compare import assert_same_rows, get_expected_rows


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert list(dict(lines)) == list(QUERIES)


def test_readme_lists_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in QUERIES if f"| `{name}` |" not in readme] == []


def test_query_writes_to_new_output_directory(spark, odd_dir, tmp_path):
    main(["query", "daily_vwap", f"--data={odd_dir}", f"--output={tmp_path}/out"])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out"), get_expected_rows("daily_vwap", odd_dir)
    )


def test_daily_run_output_supports_scan_views_and_reports(
    spark, odd_dir, tmp_path, capsys
):
    tables_arg = f"--tables={tmp_path}/tables"
    input_args = (
        f"--feed={odd_dir}/feed_bars.parquet",
        f"--history={odd_dir}/bronze_bars.parquet",
    )
    main(
        ["daily-run", tables_arg, "--run-id=2025-11-26", "--retry-delay=0", *input_args]
    )
    assert "high_water_mark" in capsys.readouterr().out
    main(["scan", tables_arg, f"--output={tmp_path}/calls"])
    expected_signals = get_expected_rows("scan_signals_over_loaded_bronze", odd_dir)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/calls"), expected_signals)
    bronze = spark.read.parquet(f"{tmp_path}/tables/bronze_bars")
    assert bronze.count() == get_expected_rows("loaded_bronze", odd_dir).num_rows
    main(["publish-views", tables_arg, "--namespace=daily"])
    gaps = spark.newSession().table("daily.bar_gaps")
    assert_same_rows(gaps, get_expected_rows("bar_gaps_over_loaded_bronze", odd_dir))
    layer_args = (
        f"--silver={tmp_path}/tables/silver_bars",
        f"--gold={tmp_path}/tables/gold_gap_signals",
    )
    main(
        [
            "report",
            *layer_args,
            f"--reports={tmp_path}/reports",
            f"--output={tmp_path}/digest",
        ]
    )
    candidates = spark.read.parquet(f"{tmp_path}/reports/gap_candidates").drop(
        "day", "write"
    )
    assert_same_rows(
        candidates, get_expected_rows("gap_candidates_over_loaded_bronze", odd_dir)
    )


def test_refresh_merges_corrections_and_blocks_daily_run_on_same_tables(
    spark, odd_dir, tmp_path
):
    tables_arg = f"--tables={tmp_path}/tables"
    input_args = (
        f"--feed={odd_dir}/feed_bars.parquet",
        f"--history={odd_dir}/bronze_bars.parquet",
    )
    main(["refresh", tables_arg, *input_args, f"--output={tmp_path}/calls"])
    expected_signals = get_expected_rows("scan_signals_over_merged_bronze", odd_dir)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/calls"), expected_signals)
    with pytest.raises(SystemExit, match="kept by refreshes"):
        main(["daily-run", tables_arg, "--run-id=2025-11-26", *input_args])


def test_stream_processes_available_files_and_stops(spark, odd_dir, tmp_path):
    tables_arg = f"--tables={tmp_path}/tables"
    spark.read.parquet(f"{odd_dir}/trade_ticks.parquet").write.parquet(
        f"{tmp_path}/inbox"
    )
    main(["stream", "session-board", tables_arg, f"--inbox={tmp_path}/inbox"])
    main(["read", "session_board", tables_arg, f"--output={tmp_path}/board"])
    actual = spark.read.parquet(f"{tmp_path}/board").drop("last_trade")
    assert_same_rows(actual, get_expected_rows("stream_session_vwap", odd_dir))


def test_scan_fails_on_missing_table(spark, tmp_path):
    with pytest.raises(SystemExit, match="holds no table gold_gap_signals"):
        main(["scan", f"--tables={tmp_path}"])
