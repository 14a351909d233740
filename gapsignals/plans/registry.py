"""Registry that maps query names to functions for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gapsignals.plans import (
    indicators,
    intraday,
    loading,
    opening,
    quality,
    streams,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (loading, warehouse, quality, indicators, intraday, opening, streams)
    for name, function in vars(module).items()
    if inspect.isfunction(function) and function.__module__ == module.__name__
    if not name.startswith("_")
}
