"""Identify the existing rows that an upsert may replace, without shuffling them.

One late bar makes a merge rewrite a whole date partition, but it can only replace a row with the
same symbol. The changes are often too large to broadcast, so the much smaller set of changed dates
per symbol is broadcast instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapsignals.sources.schemas import TableSpec
from gapsignals.sources.scratch import checkpoint

MAX_BROADCAST_BYTES = 64_000_000

# Estimated broadcast size per symbol and per date.
_SYMBOL_BYTES, _DATE_BYTES = 128, 4


@dataclass(frozen=True)
class ChangeScope:
    """A table's changed dates per symbol. If `dates` is None, any row may be affected."""

    layout: TableSpec
    dates: DataFrame | None = None

    @classmethod
    def of(cls, changes_df: DataFrame, spec: TableSpec) -> ChangeScope:
        """Build the scope of a set of changes.

        Fall back to all rows unless the key includes both the symbol and the time column, and the
        changed dates are small enough to broadcast.
        """
        if not {"symbol", spec.time_column} <= set(spec.key):
            return cls(spec)
        by_symbol_df = changes_df.groupBy("symbol").agg(F.collect_set(spec.day()))
        dates_df = checkpoint(by_symbol_df.toDF("_symbol", "_dates"))
        estimated_bytes = (
            dates_df.agg(F.sum(_SYMBOL_BYTES + _DATE_BYTES * F.size("_dates"))).first()[
                0
            ]
            or 0
        )
        return cls(spec, dates_df if estimated_bytes <= MAX_BROADCAST_BYTES else None)

    def inside(self, existing_df: DataFrame) -> DataFrame:
        """Return the rows whose key may match a change."""
        return existing_df if self.dates is None else self._join(existing_df, "semi")

    def outside(self, existing_df: DataFrame) -> DataFrame:
        """Return the rows outside the scope, whose key cannot match a change."""
        return (
            existing_df.limit(0)
            if self.dates is None
            else self._join(existing_df, "anti")
        )

    def _join(self, existing_df: DataFrame, how: str) -> DataFrame:
        join_condition = F.expr("symbol = _symbol") & F.array_contains(
            "_dates", self.layout.day()
        )
        return existing_df.join(F.broadcast(self.dates), join_condition, how)
