"""Parquet-backed tables whose merges rewrite only the affected date partitions."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gapsignals.sources.files import Folder
from gapsignals.sources.footprint import ChangeScope
from gapsignals.sources.publishing import (
    ADDED,
    WHOLE,
    finish_pending_commit,
    commit_staged_write,
)
from gapsignals.sources.schemas import (
    HIGH_CARDINALITY_COLUMNS,
    UNDATED_PARTITION,
    TableSpec,
    SchemaError,
)
from gapsignals.sources.scratch import checkpoint, create_scratch_folder

Validator = Callable[[DataFrame], None]

# Placeholder partition where an empty date-partitioned table stores a schema-only file for readers.
_NULL_DAY_PARTITION = "none"

# A merge compacts a date partition if its average file size is below this threshold.
SMALL_FILE_BYTES = 2_000_000

_PARQUET_OPTIONS = {
    f"parquet.enable.dictionary#{column}": "false"
    for column in HIGH_CARDINALITY_COLUMNS
}


def _generate_write_id(label: str) -> str:
    return (uuid.uuid5(uuid.NAMESPACE_URL, label) if label else uuid.uuid4()).hex


class Table:
    """A single-writer table defined by a `TableSpec` and stored under `path`.

    `base` provides the initial rows. They are read in place and never modified, which gives a
    writable shallow clone of a large table. Jobs other than the writer open the table with
    `read_only`. A write's `label` is its idempotency key: retries are committed only once.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: TableSpec,
        base: DataFrame | None = None,
        read_only: bool = False,
    ):
        self.spark = spark
        self.layout = layout
        self._read_only = read_only
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self.has_base = base is not None
        self._base = None if base is None else layout.conform(base)

    @classmethod
    def scratch(
        cls, spark: SparkSession, layout: TableSpec, base: DataFrame | None = None
    ) -> Table:
        """Create a temporary table that lasts until the application ends."""
        return cls(spark, create_scratch_folder(spark, layout.name), layout, base)

    def exists(self) -> bool:
        """Return whether the table has a base or a committed write."""
        return self.has_base or self.settled().exists("_done")

    def has_write(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return self.settled().exists(f"_done/{_generate_write_id(label)}")

    def revision(self) -> int:
        """Return the number of committed writes."""
        return self.settled().count("_done/*")

    def days_of(self, rows: DataFrame) -> list[str]:
        """Return the partition dates of `rows`. Dates are low-cardinality, so safe to collect."""
        if not self.layout.time_column:
            return [UNDATED_PARTITION, *self.settled().values("day=*")]
        return [
            str(day)
            for (day,) in rows.select(self.layout.day()).dropna().distinct().collect()
        ]

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read all partitions, or only `days`. The result is valid until they are written again."""
        folder = self.settled()
        if (
            days is not None
            and self.layout.time_column
            and folder.count(f"day={UNDATED_PARTITION}/*/part-*")
        ):
            raise SchemaError(
                f"{self.path} is not stored by date; replace it with its own rows"
            )
        days = days if self.layout.time_column else None
        stored_df = self._scan(
            folder.names("day=*") if days is None else (f"day={d}" for d in days)
        )
        if self._base is None:
            return stored_df
        overwritten_days = set(folder.values(f"day=*/write={WHOLE}-*")) - {
            _NULL_DAY_PARTITION
        }
        base = self._base.filter(~self.layout.is_on(overwritten_days))
        return stored_df.unionByName(
            base if days is None else base.filter(self.layout.is_on(days))
        )

    def replace(
        self, rows: DataFrame, label: str = "", check: Validator | None = None
    ) -> DataFrame:
        """Overwrite the table and read it back. If `check` raises, the table is left unchanged."""
        base_days = [] if self._base is None else self.days_of(self._base)
        days = {*self.settled().values("day=*"), *base_days}
        self._write(WHOLE, _generate_write_id(label), rows, days, check)
        return self.read()

    def append(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Append rows and read them back. Empty input is a no-op."""
        write_id = _generate_write_id(label)
        self._write(ADDED, write_id, rows)
        days = self._folder.values(f"_done/{write_id}/new/day=*")
        return self._scan(f"day={day}/write={ADDED}-{write_id}" for day in days)

    def merge(
        self,
        rows: DataFrame,
        label: str = "",
        delete_if: str = "false",
        nearby: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert or delete one row per key, rewriting only the affected date partitions.

        Returns the upserted rows as read back. Pass already loaded table rows as `nearby` to avoid
        a scan. They must include all rows of each changed symbol and date.
        """
        merge_keys = list(self.layout.key)
        changes_df = checkpoint(
            rows.selectExpr(*self.layout.columns, f"({delete_if}) IS TRUE gone")
        )
        days = self.days_of(changes_df)
        upserts_df = changes_df.filter("NOT gone").drop("gone")
        scope = ChangeScope.of(changes_df, self.layout)
        if days:
            uncompacted_df, compacted_df = self._read_by_file_size(days)
            if nearby is None or scope.dates is None:
                nearby = uncompacted_df.unionByName(compacted_df)
            unchanged_df = scope.inside(nearby).join(changes_df, merge_keys, "anti")
            merged_df = (
                scope.outside(uncompacted_df)
                .unionByName(unchanged_df)
                .unionByName(upserts_df)
            )
            self._write(
                WHOLE,
                _generate_write_id(label),
                merged_df,
                days,
                gathered=scope.outside(compacted_df),
            )
        return self.layout.conform(
            scope.inside(self.read(days)).join(upserts_df, merge_keys, "semi")
        )

    def truncate(self) -> None:
        """Delete all rows."""
        self.replace(self.layout.empty(self.spark))

    def settled(self) -> Folder:
        """Return the table's folder after finishing any commit interrupted by a crash."""
        if not self._read_only:
            finish_pending_commit(self._folder)
        elif self._folder.count("_pending/*"):
            raise BlockingIOError(
                f"{self.path} is being written; wait, or restart its job"
            )
        return self._folder

    def _read_by_file_size(self, days: Collection[str]) -> tuple[DataFrame, DataFrame]:
        """Read `days` as two DataFrames: partitions to compact, and those already in large files."""
        if self.has_base or not self.layout.time_column:
            return self.read(days), self.layout.empty(self.spark)
        mean_file_bytes = self.settled().mean_file_bytes
        compacted_days = {
            day
            for day in days
            if mean_file_bytes(f"day={day}/*/part-*") >= SMALL_FILE_BYTES
        }
        return self.read(sorted(set(days) - compacted_days)), self.read(
            sorted(compacted_days)
        )

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self.path}/{name}" for name in folders if self._folder.exists(name)]
        if not paths:
            return self.layout.empty(self.spark)
        reader = self.spark.read.schema(self.layout.ddl).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(*paths)

    def _write(
        self,
        mode: str,
        write_id: str,
        rows: DataFrame,
        overwrite_days: Collection[str] = (),
        check: Validator | None = None,
        gathered: DataFrame | None = None,
    ) -> None:
        """Stage and commit rows. Partitions in `overwrite_days` are cleared even without new rows.

        A date-partitioned table also accepts `gathered`: already compacted rows that skip the shuffle.
        """
        if self._read_only:
            raise PermissionError(f"{self.path} was opened for reading only")
        if self.settled().exists(f"_done/{write_id}"):
            return
        rows = self.layout.conform(rows)
        write_name = f"{mode}-{write_id}"
        with self._folder.staging() as staging_dir:
            output_folder = Folder(self.spark, f"{self.path}/{staging_dir}/new")
            if self.layout.time_column:
                partitioned_df = rows.withColumn("day", self.layout.day()).hint(
                    "rebalance", "day"
                )
                if gathered is not None:
                    partitioned_df = partitioned_df.unionByName(
                        gathered.withColumn("day", self.layout.day())
                    )
                writer = partitioned_df.withColumn(
                    "write", F.lit(write_name)
                ).write.partitionBy("day", "write")
                writer.options(**_PARQUET_OPTIONS).parquet(output_folder.path)
                is_empty_append = mode == ADDED and output_folder.count("day=*") == 0
            else:
                write_metrics = Observation()
                writer = rows.observe(write_metrics, F.count("*").alias("rows")).write
                writer.options(**_PARQUET_OPTIONS).parquet(
                    f"{output_folder.path}/day={UNDATED_PARTITION}/write={write_name}"
                )
                is_empty_append = mode == ADDED and write_metrics.get["rows"] == 0
            if check:
                check(self._scan([f"{staging_dir}/new"]))
            if is_empty_append:
                return
            if not output_folder.count("day=*"):
                rows.limit(0).write.parquet(
                    f"{output_folder.path}/day={_NULL_DAY_PARTITION}/write={write_name}"
                )
            for day in set(overwrite_days) - set(output_folder.values("day=*")):
                output_folder.create(f"day={day}/write={write_name}")
            commit_staged_write(self._folder, staging_dir, write_name)


class TableStore(NamedTuple):
    """The root folder for one job's tables, each stored under its `TableSpec` name."""

    spark: SparkSession
    path: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> TableStore:
        """Create a temporary store that lasts until the application ends."""
        return cls(spark, create_scratch_folder(spark, "tables"))

    def table(
        self, layout: TableSpec, base: DataFrame | None = None, read_only: bool = False
    ) -> Table:
        """Return the table for this spec, whether or not it has been written yet."""
        return Table(self.spark, f"{self.path}/{layout.name}", layout, base, read_only)
