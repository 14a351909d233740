"""Filtering captured URLs by a block list as it stood when each was fetched. Built-ins only.

The list is a log of dated entries (`rule`, `action`, `category`, `listed_on`). A rule is a domain,
which covers its subdomains, with an optional path, which covers everything below it. The action is
`block`, `allow` (an exception to a wider block) or `remove`. Days start at midnight UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapsignals.llm.tables import (
    deterministic_salt,
    salted_join,
    materialize,
    unique_column_name,
)
from gapsignals.operators.skew import lookup_join, get_shuffle_parallelism

# If a rule has several entries on one day, the action named last here wins.
ACTIONS = ("remove", "allow", "block")

# An optional scheme and user, the host (group 1), an optional port, and the path (group 2).
_URL_PATTERN = (
    r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/?#]*@)?"
    r"(\[[^\]/]*\]|[^/?#:\s]*)(?::\d*)?(/[^?#\s]*)?"
)

_ENTRY_COLUMNS = ("rule", "action", "category", "valid_from", "valid_to")


def _host_labels(url: str) -> Column:
    return F.array_remove(
        F.split(F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), r"\."), ""
    )


def _path_segments(url: str) -> Column:
    return F.array_remove(F.split(F.regexp_extract(url, _URL_PATTERN, 2), "/"), "")


def _array_tail(items: Column, count: Column) -> Column:
    return F.reverse(F.slice(F.reverse(items), 1, count))


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """The days on which each block or allow entry holds: from `valid_from` until before `valid_to`.

    An entry holds until the next one for its rule, and the last has a null `valid_to`. Rules are
    read like URLs, so scheme, port, query and the host's case do not matter. Entries with no host,
    no date or no known action are ignored. Ties are settled by `ACTIONS`, then by the last
    category. That leaves a rule at most one entry a day, so the calendar bounds its window.
    """
    if dict(entries.dtypes).get("listed_on") != "date":
        raise ValueError("list entries need a column listed_on of type date")
    action = F.lower(F.trim("action"))
    parsed = entries.select(
        _host_labels("rule").alias("labels"),
        _path_segments("rule").alias("segments"),
        F.col("listed_on").alias("valid_from"),
        F.struct(
            F.array_position(F.lit(list(ACTIONS)), action).alias("precedence"),
            action.alias("action"),
            "category",
        ).alias("entry"),
    ).filter("size(labels) > 0 AND valid_from IS NOT NULL AND entry.precedence > 0")
    daily = parsed.groupBy(
        F.array_join("labels", ".").alias("domain"),
        F.concat_ws("/", F.array_join("labels", "."), "segments").alias("rule"),
        F.size("labels").alias("n_labels"),
        F.size("segments").alias("n_segments"),
        "valid_from",
    ).agg(F.max("entry").alias("entry"))
    valid_to = F.lead("valid_from").over(
        Window.partitionBy("rule").orderBy("valid_from")
    )
    closed = daily.select(
        "*", "entry.action", "entry.category", valid_to.alias("valid_to")
    )
    return closed.filter("action != 'remove'").select(
        *_ENTRY_COLUMNS, "domain", "n_labels", "n_segments"
    )


def _find_candidate_rules(
    probes: DataFrame, probe: str, intervals: DataFrame
) -> DataFrame:
    """Each `rule` that could cover an address: a listed domain with a leading part of the path."""
    labels = F.col(probe)["labels"]
    segments = F.col(probe)["segments"]
    parents = F.transform(
        labels, lambda _, index: F.array_join(_array_tail(labels, index + 1), ".")
    )
    spread = probes.repartition(
        get_shuffle_parallelism(probes.sparkSession), F.hash(probe)
    )
    on_domains = spread.withColumn("domain", F.explode(parents))
    listed = lookup_join(
        on_domains, intervals.select("domain").distinct(), ["domain"], "semi"
    )
    rule = F.concat_ws("/", "domain", F.slice(segments, 1, F.col("depth")))
    at_depths = listed.withColumn(
        "depth", F.explode(F.sequence(F.lit(0), F.size(segments)))
    )
    return at_depths.select(probe, f"{probe}.day", rule.alias("rule"))


def _join_entries_as_of(wanted: DataFrame, intervals: DataFrame) -> DataFrame:
    """For distinct pairs of `rule` and `day`, the rule's latest `entry`, if that still holds."""
    entry = F.struct("n_labels", "n_segments", *_ENTRY_COLUMNS).alias("opened")
    opened = intervals.select("rule", F.col("valid_from").alias("day"), entry)
    in_time = Window.partitionBy("rule").orderBy("day", F.col("opened").isNull())
    latest = F.last("opened", True).over(
        in_time.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        opened.unionByName(wanted, allowMissingColumns=True)
        .withColumn("entry", latest)
        .filter(
            "opened IS NULL AND entry IS NOT NULL AND coalesce(day < entry.valid_to, true)"
        )
        .drop("opened")
    )


def apply_url_rules(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Evaluate each capture's `url` against the entries that were active at its `fetched_at`.

    Adds `blocked`, `n_active` (the active entries that cover the URL) and the deciding entry's
    `rule`, `action`, `category`, `valid_from` and `valid_to`. The longest domain decides, then the
    longest path. A capture without host or time matches nothing and is not blocked, like every
    capture if the list is empty. Each input row, repeated or not, gives one output row.

    Captures are first reduced to distinct addresses and days, cut to the depth of the deepest rule.
    Only those under a domain that was ever listed go on. Both joins back are salted, so a host with
    most of the captures is spread over all tasks.
    """
    intervals = materialize(build_validity_intervals(entries), "list-intervals")
    n_labels, n_segments = intervals.agg(F.max("n_labels"), F.max("n_segments")).first()
    probe = unique_column_name(captures, "probe")
    verdict = unique_column_name(captures, "verdict")
    day = F.date_from_unix_date(
        F.floor(F.unix_seconds("fetched_at") / 86_400).cast("int")
    )
    address = F.struct(
        _array_tail(_host_labels("url"), F.lit(n_labels or 0)).alias("labels"),
        F.slice(_path_segments("url"), 1, n_segments or 0).alias("segments"),
        day.alias("day"),
    )
    probes = captures.select(address.alias(probe)).distinct()
    asked = materialize(
        _find_candidate_rules(probes, probe, intervals), "listed-addresses"
    )
    active = _join_entries_as_of(asked.select("rule", "day").distinct(), intervals)
    matches = salted_join(
        asked, active, ["rule", "day"], deterministic_salt(asked, probe)
    )
    verdicts = matches.groupBy(probe).agg(
        F.struct(F.max("entry").alias("entry"), F.count("*").alias("n_active")).alias(
            verdict
        )
    )
    salt = deterministic_salt(captures, "url", "fetched_at")
    judged = salted_join(
        captures.withColumn(probe, address), verdicts, [probe], salt, "left"
    )
    entry = F.col(verdict)["entry"]
    added = {
        "blocked": entry["action"].eqNullSafe("block"),
        "n_active": F.coalesce(F.col(verdict)["n_active"], F.lit(0)),
    }
    return judged.withColumns(
        added | {name: entry[name] for name in _ENTRY_COLUMNS}
    ).drop(probe, verdict)
