"""Portable CSV exports that round-trip without data loss."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame

from gapsignals.sources.files import Folder
from gapsignals.sources.schemas import TableSpec
from gapsignals.sources.table import TableStore

CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


@dataclass(frozen=True)
class CsvExport:
    """CSV files with headers, stored in a subfolder of `parent` named after the table spec."""

    parent: TableStore
    layout: TableSpec

    @property
    def path(self) -> str:
        return f"{self.parent.path}/{self.layout.name}"

    def read(self) -> DataFrame:
        """Read the export, failing on malformed records or a header mismatch."""
        df = (
            self.parent.spark.read.schema(self.layout.ddl)
            .options(**CSV_OPTIONS)
            .csv(self.path)
        )
        # Spark reads empty strings as null. Restore them in key columns, which are never null.
        return df.fillna("", list(self.layout.key))

    def replace(self, rows: DataFrame) -> DataFrame:
        """Replace the export with `rows` and read it back.

        Any previous export is archived to `_replaced` in the parent once the staged write succeeds.
        """
        parent = Folder(*self.parent)
        with parent.staging() as staging_dir:
            writer = self.layout.conform(rows).write.options(**CSV_OPTIONS)
            writer.csv(f"{parent.path}/{staging_dir}/files")
            if parent.exists(self.layout.name):
                parent.rename(
                    self.layout.name, f"_replaced/{self.layout.name}-{uuid.uuid4().hex}"
                )
            parent.rename(f"{staging_dir}/files", self.layout.name)
        return self.read()
