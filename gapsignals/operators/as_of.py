"""As-of join that matches each row to its symbol's latest fact at or before the row's timestamp."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapsignals.operators.series import Series
from gapsignals.operators.skew import HotSymbols


def join_as_of(
    events: DataFrame,
    hot_symbols: HotSymbols,
    id_columns: Sequence[str] = (),
    period: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return the probe rows (`events` with a null `fact`), filled with the latest fact as of `at`.

    A fact is a struct whose first field is its timestamp, followed by any tie-breakers. Facts and
    probe rows are sorted together, so the join costs one sort regardless of how many facts a row
    could match. Hot symbols are split into segments, each of which carries one fact forward.

    Events are deduplicated by symbol, timestamp, row type (fact or probe) and `id_columns`. If a
    `period` such as the date is given, a fact only matches rows in the same period.
    """
    flagged = events.withColumn("_asks", F.isnull("fact"))
    series = Series(flagged, ["at", "_asks", *id_columns], version=[], hot=hot_symbols)
    forward_filled = (
        series.segments(period=period)
        .with_running_maxima(_latest=F.col("fact"))
        .result()
    )
    return (
        forward_filled.filter("_asks")
        .drop("_asks", "fact")
        .withColumnRenamed("_latest", "fact")
    )
