"""Run streaming jobs and replay stored tables through them."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gapsignals.sources.files import Folder
from gapsignals.sources.schemas import TableSpec
from gapsignals.sources.scratch import create_scratch_folder

# Minimum number of batches in a replay. A job's state may have to hold a whole batch in memory,
# so large replays are split into more batches based on the cluster size.
MIN_REPLAY_BATCHES = 3
DELIVERY_ROWS_PER_CORE = 1_000_000

# A replay batch has one file per core, unless the files would have fewer rows than this.
MIN_FILE_ROWS = 30_000

BatchHandler = Callable[[DataFrame, str], object]

_SETTING_LOCK = threading.Lock()


def read_stream(
    spark: SparkSession, path: str, layout: TableSpec, **options: str
) -> DataFrame:
    """Stream Parquet files from `path` and its subfolders using the declared schema."""
    reader = spark.readStream.schema(layout.ddl).options(
        recursiveFileLookup="true", **options
    )
    return reader.parquet(path)


@contextmanager
def _override_shuffle_partitions(
    spark: SparkSession, count: int | None
) -> Iterator[None]:
    """Temporarily set the shuffle partition count. Streams started here keep a copy of the config."""
    config_key = "spark.sql.shuffle.partitions"
    with _SETTING_LOCK:
        original_count = spark.conf.get(config_key)
        spark.conf.set(config_key, count or original_count)
        try:
            yield
        finally:
            spark.conf.set(config_key, original_count)


@dataclass(frozen=True)
class StreamRunner:
    """Starts a job's streaming queries with a checkpoint location and trigger.

    Without an `interval`, such as "1 minute", a job processes the available data and stops.
    Micro-batches are small, so `partitions` can lower the session's shuffle partition count per job.
    """

    progress_dir: str
    interval: str | None = None
    partitions: int | None = None

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        handler: BatchHandler,
        mode: str = "append",
    ) -> StreamingQuery:
        """Pass each micro-batch to `handler`, with a label that is stable across retries."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            handler(batch_df, f"{query_id}-{batch_id}")

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with _override_shuffle_partitions(stream_df.sparkSession, self.partitions):
            return (
                stream_df.writeStream.outputMode(mode)
                .foreachBatch(process_batch)
                .option("checkpointLocation", f"{self.progress_dir}/{name}")
                .trigger(**trigger)
                .start()
            )


class StreamJob(Protocol):
    """Common interface for streaming jobs."""

    def start(
        self, stream_df: DataFrame, runner: StreamRunner, /
    ) -> Sequence[StreamingQuery]:
        """Start the job's queries on a stream."""


def run(job: StreamJob, stream_df: DataFrame, runner: StreamRunner) -> None:
    """Start a job and wait for its queries to terminate. If one fails, stop the others."""
    queries = job.start(stream_df, runner)
    try:
        while not all([query.awaitTermination(timeout=1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def _write_replay_batches(
    rows: DataFrame, arrival_column: str, path: str, num_cores: int
) -> int:
    """Write similarly sized `delivery=N` partitions, split by arrival time. Return the batch count."""
    row_count = rows.count()
    num_batches = max(
        MIN_REPLAY_BATCHES, math.ceil(row_count / (DELIVERY_ROWS_PER_CORE * num_cores))
    )
    arrival_micros = F.unix_micros(arrival_column)
    quantiles = [index / num_batches for index in range(1, num_batches)]
    upper_bounds = rows.agg(
        F.percentile_approx(arrival_micros, quantiles, 20 * num_batches)
    ).first()[0] or [0]
    batched_df = rows.withColumn(
        "delivery",
        F.size(F.filter(F.lit(upper_bounds), lambda bound: bound < arrival_micros)),
    )
    rows_per_file = max(MIN_FILE_ROWS, row_count // (num_batches * num_cores))
    batched_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "delivery"
    ).parquet(path)
    return num_batches


def replay(
    job: StreamJob, rows: DataFrame, layout: TableSpec, arrival_column: str
) -> None:
    """Replay stored rows through a streaming job in `arrival_column` order, e.g. for a backfill.

    Rows are split into similarly sized batches, and the job resumes from its checkpoint for each.
    """
    spark = rows.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    folder = Folder(spark, create_scratch_folder(spark, "replay"))
    num_batches = _write_replay_batches(
        layout.conform(rows), arrival_column, f"{folder.path}/waiting", num_cores
    )
    stream_df = read_stream(spark, folder.create("inbox"), layout)
    for batch_index in range(num_batches):
        if folder.exists(f"waiting/delivery={batch_index}"):
            folder.rename(f"waiting/delivery={batch_index}", f"inbox/{batch_index}")
            run(
                job,
                stream_df,
                StreamRunner(f"{folder.path}/progress", partitions=num_cores),
            )
