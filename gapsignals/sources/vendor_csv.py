"""Parse vendor CSV exports, stored one file per row, whose headers vary between files.

Spark's CSV reader applies one schema to all files. Here, column positions come from each file's
header and fields are cast with built-in expressions, so a malformed line or file affects no others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapsignals.operators.skew import deduplicate_by_version
from gapsignals.sources.schemas import (
    BAR_VALUE_COLUMNS,
    BARS,
    VENDOR_COLUMNS,
    SchemaError,
)

# The regex a field must match, by data type.
FIELD_PATTERNS = {
    "timestamp": r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d[+-]\d\d:\d\d",
    "double": r"[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?",
    "bigint": r"[+-]?\d++",
}

# Strings accepted as null in numeric fields.
NULL_VALUES = ("", "NaN")


def normalize_name(name: str) -> str:
    """Uppercase a header name and replace spaces with underscores."""
    return name.upper().replace(" ", "_")


def normalize_vendor_bars(df: DataFrame, symbol: str) -> DataFrame:
    """Convert one symbol's parsed vendor table to bars. Drop extra columns; null-fill missing ones."""
    renamed_df = df.toDF(*map(normalize_name, df.columns))
    if "DATETIME" not in renamed_df.columns:
        raise SchemaError(
            f"vendor table of {symbol}: no DATETIME among {renamed_df.columns}"
        )
    typed_columns = (
        F.expr(name if name in renamed_df.columns else "NULL")
        .cast(BARS.types[column])
        .alias(column)
        for name, column in VENDOR_COLUMNS.items()
    )
    bars_df = renamed_df.select(F.lit(symbol).alias("symbol"), *typed_columns)
    return bars_df.replace(float("nan"), None)


def _split_files_into_lines(files_df: DataFrame) -> DataFrame:
    """Add each file's `lines` and normalized header `names` as array columns."""
    return (
        # A row can hold a megabyte of text, so repartition before splitting and exploding it.
        files_df.repartition("file_id")
        .withColumn("lines", F.split("csv_text", r"\r?\n"))
        .withColumn(
            "names",
            F.expr(
                "IF(csv_text <> '', split(replace(upper(lines[0]), ' ', '_'), ','), array())"
            ),
        )
    )


def _cast_field(column: str) -> str:
    data_type = BARS.types[column]
    raw_field = f"text.{column}"
    cast_expr = f"IF({raw_field} RLIKE r'\\A{FIELD_PATTERNS[data_type]}\\z', try_cast({raw_field} AS {data_type}), NULL)"
    return (
        f"IF(abs({cast_expr}) < double('inf'), {cast_expr}, NULL)"
        if data_type == "double"
        else cast_expr
    )


def parse_lines(files_df: DataFrame) -> DataFrame:
    """Parse each line into a typed row. `is_good` flags validity and is null for headers and blanks.

    A file with no text yields one placeholder row so that it can still be reported.
    """
    expected_columns = f"array({', '.join(map(repr, VENDOR_COLUMNS))})"
    extra_columns = (
        f"filter(names, name -> NOT array_contains({expected_columns}, name))"
    )
    lines_df = _split_files_into_lines(files_df).selectExpr(
        "file_id",
        "symbol",
        "fetched_at",
        "lines",
        "size(names) AS width",
        f"transform({expected_columns}, name -> int(array_position(names, name)) - 1) AS places",
        f"array_join(array_except({expected_columns}, names), ',') AS missing_columns",
        f"array_join({extra_columns}, ',') AS extra_columns",
    )
    raw_fields = ", ".join(
        f"get(fields, places[{index}]) AS {column}"
        for index, column in enumerate(VENDOR_COLUMNS.values())
    )
    has_valid_values = " AND ".join(
        f"({column} IS NOT NULL OR coalesce(text.{column}, '') IN {NULL_VALUES})"
        for column in BAR_VALUE_COLUMNS
    )
    is_valid = f"size(fields) = width AND bar_time IS NOT NULL AND {has_valid_values}"
    return (
        lines_df.selectExpr(
            "* EXCEPT (lines)", "posexplode_outer(lines) AS (position, line)"
        )
        .withColumns(
            {"line_number": F.col("position") + 1, "fields": F.split("line", ",")}
        )
        .withColumn("text", F.expr(f"struct({raw_fields})"))
        .withColumns(
            {column: F.expr(_cast_field(column)) for column in VENDOR_COLUMNS.values()}
        )
        .withColumn(
            "is_good", F.expr(f"IF(line_number > 1 AND line <> '', {is_valid}, NULL)")
        )
        .drop("position", "width", "places", "fields", "text")
    )


def get_latest_valid_bars(lines_df: DataFrame) -> DataFrame:
    """Deduplicate valid lines per bar, keeping the latest by fetch time, file ID and line number."""
    valid_df = lines_df.filter("is_good")
    return deduplicate_by_version(
        valid_df, ["bar_time", "symbol"], ["fetched_at", "file_id", "line_number"]
    )


def audit_files(files_df: DataFrame) -> DataFrame:
    """Report each file's missing and extra columns, valid and invalid line counts, and status."""
    status_expr = """CASE
        WHEN good_lines + bad_lines = 0 THEN 'EMPTY'
        WHEN good_lines = 0 THEN 'REJECTED'
        WHEN bad_lines > 0 THEN 'DAMAGED'
        ELSE 'OK'
    END"""
    return (
        parse_lines(files_df)
        .groupBy("file_id", "symbol", "missing_columns", "extra_columns")
        .agg(
            F.expr("count_if(is_good)").alias("good_lines"),
            F.expr("count_if(NOT is_good)").alias("bad_lines"),
        )
        .withColumn("status", F.expr(status_expr))
    )
