"""A date-partitioned table with an index to prune reads to a symbol's neighbouring rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapsignals.operators.day_index import (
    build_day_index,
    get_surrounding_days,
    merge_indexes,
    pack_index,
)
from gapsignals.operators.skew import lookup_join
from gapsignals.sources.schemas import DAY_INDEX, TableSpec
from gapsignals.sources.scratch import checkpoint
from gapsignals.sources.table import Table, TableStore


@dataclass(frozen=True)
class IndexedTable:
    """A table of bars or daily rows, with one `index` row per symbol listing its dates with data.

    Write only through this class, so that the data and index tables stay in sync.
    """

    rows: Table
    index: Table

    @classmethod
    def stored_in(
        cls, store: TableStore, spec: TableSpec, read_only: bool = False
    ) -> IndexedTable:
        """Open the data table and its index in `store`."""
        specs = spec, DAY_INDEX.extended(f"{spec.name}_index")
        return cls(
            *(store.table(table_spec, read_only=read_only) for table_spec in specs)
        )

    def exists(self) -> bool:
        """Return whether both data and index exist. The index is always written last."""
        return self.index.exists()

    def read(self) -> DataFrame:
        """Read all rows of the data table."""
        return self.rows.read()

    def entries_of(self, rows: DataFrame) -> DataFrame:
        """Compute index entries for new or changed rows, with each symbol's `row_count` for bars.

        Pass the result as `entries` to the methods below to avoid rescanning the rows.
        """
        return checkpoint(self._index_of(rows.filter("symbol IS NOT NULL")))

    def around(
        self, changes: DataFrame, num_rows: int, entries: DataFrame | None = None
    ) -> DataFrame:
        """Read the rows for the changed symbols and dates, plus at least `num_rows` on each side."""
        entries = self._index_of(changes) if entries is None else entries
        days = checkpoint(get_surrounding_days(self.index.read(), entries, num_rows))
        existing_rows = self.rows.read(
            [str(day) for (day,) in days.select("day").distinct().collect()]
        )
        rows_with_day = existing_rows.withColumn("day", self.rows.layout.day())
        return lookup_join(rows_with_day, days, ["symbol", "day"], "semi").drop("day")

    def replace(
        self, rows: DataFrame, label: str = "", entries: DataFrame | None = None
    ) -> DataFrame:
        """Overwrite all rows and return them as read from the table."""
        written = self.rows.replace(rows, label)
        self.index.replace(
            self._index_of(written) if entries is None else entries, label
        )
        return written

    def merge(
        self,
        rows: DataFrame,
        label: str = "",
        entries: DataFrame | None = None,
        nearby: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert one row per key with `Table.merge` and return those rows as read from the table."""
        written = self.rows.merge(rows, label, nearby=nearby)
        entries = self._index_of(written) if entries is None else entries
        self.index.replace(merge_indexes(self.index.read(), entries), label)
        return written

    def _index_of(self, rows: DataFrame) -> DataFrame:
        if self.rows.layout.time_column == "bar_time":
            return pack_index(
                build_day_index(rows), F.sum("row_count").alias("row_count")
            )
        return pack_index(
            rows.selectExpr("symbol", "trading_date AS day", "1L AS slots")
        )
