"""Read file and catalog inputs and validate them against their declared schemas."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapsignals.sources.schemas import VENDOR_COLUMNS, TableSpec

# Common aliases for the bar columns, in upper case.
_COLUMN_ALIASES = {**VENDOR_COLUMNS, "TIMESTAMP": "bar_time", "TICKER": "symbol"}

# Source types that are cast to each declared type on read.
_TYPE_WIDENING_PATTERNS = {
    "double": r"float|decimal\(\d+,\d+\)|(tiny|small|big)?int",
    "bigint": r"decimal\(\d+,0\)|(tiny|small)?int",
    "int": r"(tiny|small)int",
}


def conform_to_schema(
    df: DataFrame, spec: TableSpec, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Conform external data to a table spec. Raise if a column is missing or incompatible.

    Missing columns are resolved through `renames`, case-insensitive matching or common aliases
    such as CLOSE. Compatible numeric types are cast, and timestamps without a time zone are
    interpreted as UTC.
    """
    df = df.withColumnsRenamed(dict(renames)) if renames else df
    missing = {
        column.upper(): column for column in spec.columns if column not in df.columns
    }
    missing |= {
        alias: column
        for alias, column in _COLUMN_ALIASES.items()
        if column.upper() in missing
    }
    if missing:
        df = df.toDF(*(missing.get(column.upper(), column) for column in df.columns))
    casts = {}
    for column, actual_type in df.dtypes:
        expected_type = spec.types.get(column)
        if expected_type in _TYPE_WIDENING_PATTERNS and re.fullmatch(
            _TYPE_WIDENING_PATTERNS[expected_type], actual_type
        ):
            casts[column] = F.col(column).cast(expected_type)
        elif (actual_type, expected_type) == ("timestamp_ntz", "timestamp"):
            micros = f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', {column})"
            casts[column] = F.expr(f"timestamp_micros({micros})")
    return spec.conform(df.withColumns(casts) if casts else df)


def read_files(
    spark: SparkSession,
    path: str,
    spec: TableSpec,
    file_format: str = "parquet",
    renames: Mapping[str, str] | None = None,
    **options: str,
) -> DataFrame:
    """Read files in any Spark format. CSV and JSON have no schema, so use the declared one."""
    reader = spark.read.format(file_format)
    if file_format in ("csv", "json"):
        reader = reader.schema(spec.ddl).options(mode="FAILFAST", enforceSchema="false")
    return conform_to_schema(reader.options(**options).load(path), spec, renames)


def input_path(data_dir: str, spec: TableSpec) -> str:
    """Return the Parquet path of an input table in `data_dir`."""
    return f"{data_dir}/{spec.name}.parquet"


def read_input(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read an input table from `data_dir`."""
    return read_files(spark, input_path(data_dir, spec), spec)


def read_catalog_table(spark: SparkSession, name: str, spec: TableSpec) -> DataFrame:
    """Read a catalog table or view and conform it to the table spec."""
    return conform_to_schema(spark.table(name), spec)


def register_temp_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace a session-scoped temporary view and return it as a DataFrame."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


@dataclass(frozen=True)
class TimeRange:
    """An inclusive timestamp range in epoch microseconds, used to prune scans."""

    first: int
    last: int

    @classmethod
    def of(cls, df: DataFrame, time_column: str | Column, margin: int = 0) -> TimeRange:
        """Return the range of `time_column` padded by `margin`, or an empty range for no rows."""
        micros = F.unix_micros(time_column)
        start, end = df.agg(F.min(micros), F.max(micros)).first()
        return cls(1, 0) if start is None else cls(start - margin, end + margin)

    def contains(self, time_column: str) -> Column:
        start = f"timestamp_micros({self.first})"
        end = f"timestamp_micros({self.last})"
        return F.expr(f"{time_column} >= {start} AND {time_column} <= {end}")
