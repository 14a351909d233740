"""Expose stored tables to SQL users as persistent catalog views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gapsignals.sources.table import Table


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_namespace(
    spark: SparkSession, namespace: str, location: str | None = None
) -> None:
    """Create a namespace if it does not exist, at `location` or the catalog's default location."""
    location_clause = f" LOCATION {_quote_literal(location)}" if location else ""
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {_quote_identifier(namespace)}{location_clause}"
    )


def qualify_name(namespace: str, name: str) -> str:
    """Return the quoted, namespace-qualified SQL identifier."""
    return f"{_quote_identifier(namespace)}.{_quote_identifier(name)}"


def create_view(spark: SparkSession, namespace: str, name: str, query: str) -> None:
    """Create or replace a persistent catalog view for a query."""
    spark.sql(f"CREATE OR REPLACE VIEW {qualify_name(namespace, name)} AS {query}")


def register_view(table: Table, namespace: str, name: str) -> DataFrame:
    """Create or replace a catalog view over a table.

    The view reads the table's path, so it reflects later writes and dropping it deletes no data.
    """
    if table.has_base or not table.exists():
        # Materialize the table: the view needs files at its path, if only for schema inference.
        table.replace(table.read())
    query = f"SELECT {', '.join(table.layout.columns)} FROM parquet.{_quote_identifier(table.path)}"
    create_view(table.spark, namespace, name, query)
    return table.spark.table(qualify_name(namespace, name))


def unregister_view(spark: SparkSession, namespace: str, name: str) -> None:
    """Drop a catalog view if it exists."""
    spark.sql(f"DROP VIEW IF EXISTS {qualify_name(namespace, name)}")
