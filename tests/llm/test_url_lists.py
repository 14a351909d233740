"""Test point-in-time URL rule matching against a change log replay. All hosts are synthetic."""

from __future__ import annotations

import datetime as dt
import random

from gapsignals.llm.url_lists import ACTIONS, apply_url_rules, build_validity_intervals
from tests.compare import values
from tests.llm import corpus


def day(day_of_month):
    return dt.date(2025, 1, day_of_month)


def make_timestamp(day_of_month, microseconds=0):
    return dt.datetime(2025, 1, day_of_month, tzinfo=dt.UTC) + dt.timedelta(
        microseconds=microseconds
    )


def entries_of(spark, *rows):
    schema = "rule string, action string, category string, listed_on date"
    return spark.createDataFrame(rows, schema)


def make_captures_df(spark, *rows):
    rows_with_ids = [(page_id, *row) for page_id, row in enumerate(rows)]
    return spark.createDataFrame(
        rows_with_ids, "page_id bigint, url string, fetched_at timestamp"
    )


def test_validity_interval_ends_at_next_entry_for_same_rule(spark):
    entries = entries_of(
        spark,
        ("Bad.Example", "block", "spam", day(2)),
        ("Bad.Example", "block", "spam", day(2)),
        ("https://bad.example./", "remove", None, day(4)),
        ("bad.example", "remove", None, day(6)),
        ("bad.example", " BLOCK ", "malware", day(6)),
        ("never.example", "remove", None, day(1)),
        ("odd.example", "ponder", None, day(1)),
        ("odd.example", None, None, day(1)),
        ("odd.example", "block", None, None),
        (None, "block", None, day(1)),
        ("/path", "block", None, day(1)),
    )
    intervals = build_validity_intervals(entries)
    assert values(
        intervals, "rule", "category", "valid_from", "valid_to", by="valid_from"
    ) == [
        ("bad.example", "spam", day(2), day(4)),
        ("bad.example", "malware", day(6), None),
    ]


def test_interval_bounds_rule_scopes_and_edge_case_urls(spark):
    entries = entries_of(
        spark,
        ("bad.example", "block", "spam", day(2)),
        ("bad.example", "remove", None, day(4)),
        ("bad.example/Docs", "allow", None, day(1)),
    )
    cases = {
        ("http://bad.example", make_timestamp(2, -1)): False,
        ("http://bad.example", make_timestamp(2)): True,
        ("http://bad.example", make_timestamp(4, -1)): True,
        ("http://bad.example", make_timestamp(4)): False,
        (" HTTPS://user@WWW.Bad.Example.:8080/x?y#z", make_timestamp(3)): True,
        (
            "http://" + "a." * 20_000 + "bad.example" + "/b" * 20_000,
            make_timestamp(3),
        ): True,
        ("http://notbad.example", make_timestamp(3)): False,
        ("http://bad.example@good.example/?bad.example", make_timestamp(3)): False,
        ("bad.example//Docs/page", make_timestamp(3)): False,
        ("bad.example/docs", make_timestamp(3)): True,
        ("bad.example/Docs2", make_timestamp(3)): True,
        ("http://bad.example", None): False,
        ("", make_timestamp(3)): False,
        (None, make_timestamp(3)): False,
    }
    result = apply_url_rules(make_captures_df(spark, *cases), entries)
    assert values(result, "blocked") == list(cases.values())
    assert not corpus.uses_python_udf(result)


def test_results_match_log_replay_for_each_capture(spark):
    rng = random.Random(0)
    hosts = ["hot.example"] * 3 + [
        "a.hot.example",
        "b.a.hot.example",
        "cold.example",
        "example",
    ]

    def sample_host_and_path():
        return rng.choice(hosts), rng.choice(["", "/x", "/x/y", "/z"])

    log = [
        (*sample_host_and_path(), rng.choice(ACTIONS), rng.randint(1, 28))
        for _ in range(150)
    ]
    fetches = [(*sample_host_and_path(), rng.randint(1, 28)) for _ in range(1500)]

    def replay_log(host, path, fetch_day):
        active_rules = {}
        sorted_log = sorted(log, key=lambda entry: (entry[3], ACTIONS.index(entry[2])))
        for domain, path_prefix, action, listed_day in sorted_log:
            matches = f".{host}".endswith(f".{domain}") and f"{path}/".startswith(
                f"{path_prefix}/"
            )
            if matches and listed_day <= fetch_day:
                active_rules[len(domain), len(path_prefix), domain + path_prefix] = (
                    action
                )
        active_rules = {
            rule: action for rule, action in active_rules.items() if action != "remove"
        }
        longest_match = max(active_rules, default=(0, 0, None))
        return (
            active_rules.get(longest_match) == "block",
            len(active_rules),
            longest_match[2],
        )

    entries = entries_of(
        spark, *((h + p, action, None, day(d)) for h, p, action, d in log)
    )
    captures = make_captures_df(
        spark, *((f"https://{h}{p}", make_timestamp(d, 10**9)) for h, p, d in fetches)
    )
    actual = values(apply_url_rules(captures, entries), "blocked", "n_active", "rule")
    assert actual == [replay_log(*fetch) for fetch in fetches]


def test_handles_duplicates_clashing_columns_and_empty_inputs(spark):
    capture = make_captures_df(spark, ("http://bad.example", make_timestamp(3)))
    entries = entries_of(spark, ("bad.example", "block", None, day(1)))
    clashing_inputs = map(
        corpus.with_clashing_columns, (capture.union(capture), entries)
    )
    result = apply_url_rules(*clashing_inputs)
    assert values(result, "blocked") == [True, True]
    corpus.assert_input_columns_preserved(result)
    assert values(
        apply_url_rules(capture, entries.limit(0)), "blocked", "n_active"
    ) == [(False, 0)]
    assert apply_url_rules(capture.limit(0), entries).isEmpty()
