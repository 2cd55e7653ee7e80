"""Test the temporal join of captures to URL allow/block lists, using synthetic data."""

import random
import re
from collections import Counter
from datetime import datetime

from heatfeat.llm.url_lists import build_validity_intervals, with_list_verdict
from heatfeat.operators.frames import create_local_df
from tests.llm.corpus import get_physical_plan, with_colliding_columns

ENTRY_SCHEMA = """domain string, path string, action string, category string,
    listed_at timestamp_ntz, expires_at timestamp_ntz"""
CAPTURE_SCHEMA = "url string, fetched_at timestamp_ntz"


def day(day_of_month):
    return day_of_month and datetime(2024, 3, day_of_month, 2, 30)


def make_entries(spark, entries):
    rows = [(*entry[:3], "test", day(entry[3]), day(entry[4])) for entry in entries]
    return create_local_df(spark, rows, ENTRY_SCHEMA)


def make_captures(spark, captures):
    return create_local_df(
        spark,
        [(url, day(fetch_day)) for url, fetch_day, *_ in captures],
        CAPTURE_SCHEMA,
    )


def reference_verdict(host, path, fetch_day, entries):
    """Replay entries through the fetch day and return the most specific active rule's action."""
    action_order = ["remove", "allow", "block"]
    latest_entries = {}
    for entry in sorted(
        entries, key=lambda e: (e[3], action_order.index(e[2]), e[4] or 99)
    ):
        if entry[3] <= fetch_day:
            latest_entries[entry[:2]] = entry
    active_rules = [
        (len(domain), len(prefix), action)
        for domain, prefix, action, _, expiry_day in latest_entries.values()
        if f".{host}".endswith(f".{domain}") and f"{path}/".startswith(f"{prefix}/")
        if action != "remove" and fetch_day < (expiry_day or 99)
    ]
    return max(active_rules)[2] if active_rules else "unlisted"


def test_entry_is_valid_until_expired_or_superseded(spark):
    entries = [
        ("A.test.", "/x/", "block", 1, None),
        ("a.test", "x", "allow", 5, 20),
        ("a.test", "/x", "remove", 9, None),
        ("a.test", "/x", " BLOCK", 12, 15),
        ("*.b.test", None, "allow", 3, None),
        ("b.test", "", "block", 3, None),
        ("c.test", "", "block", 8, 8),
        (None, "", "block", 1, None),
        ("d.test", "", None, 1, None),
        ("d.test", "", "block", None, None),
    ]
    intervals_df = build_validity_intervals(
        with_colliding_columns(make_entries(spark, entries * 2))
    )
    assert sorted(
        intervals_df.select("rule", "valid_from", "valid_to", "action").collect()
    ) == [
        ("a.test/x", day(1), day(5), "block"),
        ("a.test/x", day(5), day(9), "allow"),
        ("a.test/x", day(12), day(15), "block"),
        ("b.test", day(3), None, "block"),
    ]


def test_frequently_updated_list_matches_reference(spark, strained):
    choice = random.Random(4).choice
    hosts = ["a.test", "www.a.test", "x.www.a.test", "ba.test", "b.test"]
    paths = ["", "/en", "/en/news", "/english"]
    days = range(1, 32)
    actions = ["block", "allow", "remove"]
    expiries = [*days, *[None] * 30]
    entries = [
        (
            choice(hosts[:3]),
            choice(paths),
            choice(actions),
            choice(days),
            choice(expiries),
        )
        for _ in range(90)
    ]
    captures = [(choice(hosts), choice(paths), choice(days)) for _ in range(1500)]
    expected = [
        (f"http://{h}{p}", t, reference_verdict(h, p, t, entries))
        for h, p, t in captures
    ]
    result_df = with_list_verdict(
        make_captures(spark, expected), make_entries(spark, entries)
    )
    rows = result_df.collect()
    assert Counter(
        (row.url, row.fetched_at.day, row.verdict) for row in rows
    ) == Counter(expected)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(result_df)
    )


def test_edge_case_urls_and_interval_boundaries(spark):
    entries = [
        ("bad.test", "", "block", 10, 20),
        ("10.0.0.1", "", "block", 1, None),
        ("0.1", "", "block", 1, None),
        ("fine.test", "/a b+c", "block", 1, None),
    ]
    expected = [
        ("http://bad.test", 9, "unlisted"),
        ("http://bad.test", 10, "block"),
        ("http://bad.test", 20, "unlisted"),
        ("http://bad.test", None, "unlisted"),
        (" HTTPS://someone@Deep.Sub.BAD.test.:8080/p?q#r", 19, "block"),
        ("http://bad.test@fine.test/?next=//bad.test", 15, "unlisted"),
        ("//fine.test//a%20b+c/more", 15, "block"),
        ("http://fine.test/%zz" + "/deep" * 5000, 15, "unlisted"),
        ("http://10.0.0.1/", None, "block"),
        ("http://127.0.0.1/", 15, "unlisted"),
        ("http://[::1]:80/", 15, "unlisted"),
        ("no address", 15, "invalid"),
        ("", 15, "invalid"),
        (None, None, "invalid"),
    ]
    captures_df = with_colliding_columns(make_captures(spark, expected))
    rows = with_list_verdict(captures_df, make_entries(spark, entries)).collect()
    actual = [
        (row.url, row.fetched_at and row.fetched_at.day, row.verdict) for row in rows
    ]
    assert Counter(actual) == Counter(expected)
    assert all(
        row.kept == (row.verdict == "unlisted") and row.time == "extra" for row in rows
    )


def test_handles_empty_list_and_empty_captures(spark):
    captures_df = make_captures(spark, [("http://a.test", 1)])
    empty_entries_df = make_entries(spark, [])
    assert [
        row.verdict
        for row in with_list_verdict(captures_df, empty_entries_df).collect()
    ] == ["unlisted"]
    assert with_list_verdict(make_captures(spark, []), empty_entries_df).collect() == []
