"""Command-line interface: `gapsignals COMMAND` or `spark-submit gapsignals/__main__.py COMMAND`."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from gapsignals.functions.gaps import SIGNAL_THRESHOLD_PCT
from gapsignals.jobs.daily_run import DailyRun
from gapsignals.jobs.gap_views import publish_gap_views
from gapsignals.jobs.indexed import IndexedTable
from gapsignals.jobs.layers import IncrementalGold, IncrementalSilver, merge_feed
from gapsignals.jobs.stored_reports import write_reports
from gapsignals.jobs.warehouse_sync import sync_silver
from gapsignals.operators.signals import scan_signals
from gapsignals.plans.registry import QUERIES
from gapsignals.session import get_or_create_session
from gapsignals.sources import schemas
from gapsignals.sources.inputs import read_files
from gapsignals.sources.table import Table, TableStore
from gapsignals.sources.warehouse import Warehouse
from gapsignals.streaming import bars, layers, runner, trades

# Streaming job name -> (input table spec, factory that builds the job from a table store).
STREAMS: dict[
    str, tuple[schemas.TableSpec, Callable[[TableStore], runner.StreamJob]]
] = {
    "bronze": (schemas.FEED, layers.BronzeIngest.stored_in),
    "silver": (schemas.BRONZE, layers.SilverRefresh.stored_in),
    "gold": (schemas.BRONZE, layers.GoldRefresh.stored_in),
    "ema": (schemas.BRONZE, bars.RunningEma.stored_in),
    "gap-exits": (schemas.BRONZE, bars.GapExits.stored_in),
    "trade-bars": (schemas.TICKS, trades.TradeBars.stored_in),
    "session-board": (schemas.TICKS, trades.SessionBoard.stored_in),
    "gap-alerts": (schemas.TICKS, trades.GapAlerts.stored_in),
}

LAYOUTS = {
    v.name: v for v in vars(schemas).values() if isinstance(v, schemas.TableSpec)
}


def _require_existing_table(store: TableStore, spec: schemas.TableSpec) -> Table:
    table = store.table(spec, read_only=True)
    if not table.exists():
        raise FileNotFoundError(f"{store.path} holds no table {spec.name}")
    return table


def _is_indexed_table(store: TableStore) -> bool:
    specs = schemas.SILVER, schemas.DAILY
    return any(IndexedTable.stored_in(store, spec, True).exists() for spec in specs)


def _import_history(history_path: str | None, bronze: Table) -> None:
    if history_path:
        bronze.append(read_files(bronze.spark, history_path, schemas.BRONZE), "history")


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=False)


def list_queries(_: argparse.Namespace) -> None:
    """List the available queries and their descriptions."""
    for name, query_fn in QUERIES.items():
        print(f"{name:28}{inspect.getdoc(query_fn).splitlines()[0]}")


def query(options: argparse.Namespace) -> None:
    """Run a query against a data directory."""
    _write_or_show(
        QUERIES[options.name](get_or_create_session(), options.data), options
    )


def daily_run(options: argparse.Namespace) -> None:
    """Append a feed's new bars to bronze, rebuild silver and gold, and scan for signals."""
    store = TableStore(get_or_create_session(), options.tables)
    if _is_indexed_table(store):
        raise SystemExit(
            f"{store.path} is kept by refreshes; use refresh or another folder"
        )
    bronze, silver, gold = map(
        store.table, (schemas.BRONZE, schemas.SILVER, schemas.GOLD)
    )
    _import_history(options.history, bronze)
    job = DailyRun(
        options.run_id,
        bronze,
        silver,
        gold,
        threshold_pct=options.threshold,
        retry_delay_seconds=options.retry_delay,
    )
    _write_or_show(
        job.run(read_files(store.spark, options.feed, schemas.FEED)), options
    )


def refresh(options: argparse.Namespace) -> None:
    """Merge a feed into bronze, incrementally refresh silver and gold, and scan for signals."""
    store = TableStore(get_or_create_session(), options.tables)
    feed = read_files(store.spark, options.feed, schemas.FEED)
    silver = IncrementalSilver.stored_in(store)
    gold = IncrementalGold.stored_in(store)
    if not all(table.exists() for table in (silver.silver, gold.daily, gold.gold)):
        if gold.bronze.exists():
            # The daily run writes bronze unpartitioned, but merges need it partitioned by date.
            gold.bronze.replace(gold.bronze.read())
        _import_history(options.history, gold.bronze)
        silver.rebuild(gold.bronze.read())
        gold.rebuild()
    merge_feed(feed, gold.bronze, silver, gold)
    _write_or_show(scan_signals(gold.gold.read(), options.threshold), options)


def scan(options: argparse.Namespace) -> None:
    """Generate SHORT, LONG or NO TRADE signals from a stored gold table."""
    gold = _require_existing_table(
        TableStore(get_or_create_session(), options.tables), schemas.GOLD
    )
    _write_or_show(scan_signals(gold.read(), options.threshold, options.as_of), options)


def stream(options: argparse.Namespace) -> None:
    """Run a streaming job on Parquet files as they arrive in a directory."""
    store = TableStore(get_or_create_session(), options.tables)
    spec, job_factory = STREAMS[options.job]
    input_stream = runner.read_stream(store.spark, options.inbox, spec)
    job = job_factory(store)
    runner.run(
        job,
        input_stream,
        runner.StreamRunner(f"{store.path}/progress", options.interval),
    )
    if options.finish and isinstance(job, trades.TradeBars):
        job.finish()


def read(options: argparse.Namespace) -> None:
    """Show or export the current rows of a stored table."""
    table = _require_existing_table(
        TableStore(get_or_create_session(), options.tables), LAYOUTS[options.table]
    )
    _write_or_show(table.read(), options)


def report(options: argparse.Namespace) -> None:
    """Write the analyst reports from stored silver and gold, and summarize them per symbol."""
    report_store = TableStore(get_or_create_session(), options.reports)
    _write_or_show(
        write_reports(options.silver, options.gold, report_store, dict(options.rename)),
        options,
    )


def publish_views(options: argparse.Namespace) -> None:
    """Publish catalog views of bronze, bar gaps and gap fills. The views reflect later loads."""
    bronze = _require_existing_table(
        TableStore(get_or_create_session(), options.tables), schemas.BRONZE
    )
    publish_gap_views(bronze, options.namespace)


def sync_warehouse(options: argparse.Namespace) -> None:
    """Reload the silver table of a relational warehouse from its bronze table."""
    properties = (
        json.loads(options.properties.read_text()) if options.properties else {}
    )
    warehouse = Warehouse(
        get_or_create_session(), options.url, properties, options.connections
    )
    sync_silver(warehouse, options.bronze, options.silver)


def _build_parser() -> argparse.ArgumentParser:
    output_args, table_args, feed_args, signal_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    output_args.add_argument(
        "--output", help="write all rows to this new Parquet folder"
    )
    output_args.add_argument(
        "--rows", type=int, default=20, help="without --output: rows to show"
    )
    table_args.add_argument(
        "--tables", required=True, help="the folder that holds the stored tables"
    )
    feed_args.add_argument(
        "--feed", required=True, help="Parquet files with the vendor's bars"
    )
    feed_args.add_argument(
        "--history", help="earlier bronze rows for the first run to take over"
    )
    signal_args.add_argument(
        "--threshold",
        type=float,
        default=SIGNAL_THRESHOLD_PCT,
        help="signal above this gap in %%",
    )
    parser = argparse.ArgumentParser(
        prog="gapsignals", description="Opening-gap analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> Callable:
        help_text = handler.__doc__
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(action=handler)
        return subparser.add_argument

    add_command("list", list_queries)

    add_argument = add_command("query", query, output_args)
    add_argument(
        "name",
        choices=QUERIES,
        metavar="NAME",
        help="a name that the list command shows",
    )
    add_argument("--data", required=True, help="the folder with the input tables")

    add_argument = add_command(
        "daily-run", daily_run, table_args, feed_args, signal_args, output_args
    )
    add_argument(
        "--run-id", required=True, help="the scheduled date; repeat it to restart a run"
    )
    add_argument(
        "--retry-delay",
        type=float,
        default=DailyRun.retry_delay_seconds,
        help="in seconds",
    )

    add_command("refresh", refresh, table_args, feed_args, signal_args, output_args)

    add_argument = add_command("scan", scan, table_args, signal_args, output_args)
    add_argument(
        "--as-of", type=dt.date.fromisoformat, help="leave out the days after this date"
    )

    add_argument = add_command("stream", stream, table_args)
    add_argument("job", choices=STREAMS)
    add_argument("--inbox", required=True, help="the folder in which the files arrive")
    add_argument(
        "--interval",
        help="such as '1 minute'; without it, handle what is there and stop",
    )
    add_argument(
        "--finish",
        action="store_true",
        help="no trades will follow: append all closed bars",
    )

    add_argument = add_command("read", read, table_args, output_args)
    add_argument(
        "table", choices=LAYOUTS, metavar="TABLE", help="a folder name within --tables"
    )

    add_argument = add_command("report", report, output_args)
    add_argument(
        "--silver", required=True, help="the Parquet folder of the silver table"
    )
    add_argument("--gold", required=True, help="the Parquet folder of the gold table")
    add_argument(
        "--reports", required=True, help="the folder in which the reports are replaced"
    )
    add_argument(
        "--rename", nargs=2, action="append", default=[], metavar=("STORED", "DECLARED")
    )

    add_argument = add_command("publish-views", publish_views, table_args)
    add_argument(
        "--namespace", required=True, help="where in the catalog the views are kept"
    )

    add_argument = add_command("sync-warehouse", sync_warehouse)
    add_argument("--url", required=True, help="the JDBC URL")
    add_argument(
        "--properties",
        type=Path,
        help="a JSON file with JDBC properties: user, password, ...",
    )
    add_argument("--bronze", required=True, help="the name of the bronze table")
    add_argument("--silver", required=True, help="the name of the silver table")
    add_argument(
        "--connections",
        type=int,
        default=Warehouse.connections,
        help="at most this many",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. On an invalid path or table, exit with a message instead of a traceback."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    try:
        options.action(options)
    except (
        AnalysisException,
        BlockingIOError,
        FileNotFoundError,
        schemas.SchemaError,
    ) as error:
        raise SystemExit(f"gapsignals: {error}") from error
