"""Tests for point-in-time URL list matching, checked against a per-capture changelog replay."""

from __future__ import annotations

import random
from datetime import datetime

from pyspark.sql import functions as F

from feedtone.llm.url_lists import apply_url_lists, build_validity_intervals
from feedtone.sources.tables import create_local_table
from tests.llm.support import bag, keeps_clashing_columns, with_clashing_columns

CHANGES_SCHEMA = (
    "list_name string, entry string, action string, effective_at timestamp_ntz"
)
CAPTURES_SCHEMA = "url string, fetched_at timestamp_ntz"
ACTIONS = ["remove", "allow", "block"]


def day(day_of_month: int) -> datetime:
    return datetime(2025, 1, day_of_month)


def replay_changes(url: str, fetched_at: datetime, changes: list[tuple]) -> tuple:
    state = {}
    for name, entry, action, effective_at in sorted(
        changes, key=lambda c: (c[3], ACTIONS.index(c[2]))
    ):
        if effective_at <= fetched_at:
            state[name, entry] = action
    host, _, path = f"{url}/".partition("/")
    matches = []
    for (name, entry), action in state.items():
        domain, _, path_prefix = f"{entry}/".partition("/")
        if (
            action != "remove"
            and f".{host}".endswith(f".{domain}")
            and path.startswith(path_prefix)
        ):
            matches.append(
                (len(domain), len(path_prefix), action == "block", name, entry)
            )
    *_, blocked, name, entry = max(matches, default=(False, None, None))
    return url, fetched_at, blocked, len(matches), name, entry


def test_builds_validity_intervals_from_changes(spark):
    changes = [
        ("x", "A.example.", "block", day(1)),
        ("x", "a.example", "block", day(2)),
        ("x", "a.example/", "remove", day(3)),
        ("x", "a.example", "remove", day(4)),
        ("x", "a.example", "allow", day(5)),
        ("x", "a.example", "remove", day(5)),
        ("x", None, "block", day(1)),
        ("x", "", "block", day(1)),
        ("x", "b.example", None, day(1)),
        ("x", "b.example", "block", None),
        (None, "b.example", " Block", day(9)),
    ]
    assert bag(
        build_validity_intervals(
            create_local_table(spark, changes, CHANGES_SCHEMA)
        ).collect()
    ) == bag(
        [
            ("x", "a.example", "block", day(1), day(3)),
            ("x", "a.example", "allow", day(5), None),
            (None, "b.example", "block", day(9), None),
        ]
    )


def test_url_list_results_match_changelog_replay(spark, as_if_large):
    rng = random.Random(7)

    def random_url() -> str:
        hosts = ["a.example"] * 2 + [
            "x.a.example",
            "xa.example",
            "y.x.a.example",
            "b.example",
        ]
        return rng.choice(hosts) + rng.choice(["", "", "/p", "/pq", "/p/q", "/p/q/r"])

    changes = [
        (rng.choice("xy"), random_url(), rng.choice(ACTIONS), day(rng.randint(2, 20)))
        for _ in range(90)
    ]
    captures = [(random_url(), day(rng.randint(1, 21))) for _ in range(400)]
    result = apply_url_lists(
        create_local_table(spark, captures, CAPTURES_SCHEMA),
        create_local_table(spark, changes, CHANGES_SCHEMA),
    )
    expected = [replay_changes(*capture, changes) for capture in captures]
    assert bag(row[:6] for row in result.collect()) == bag(expected)


def test_handles_edge_case_captures(spark):
    blocked_by_url = {
        "HTTPS://me:pw@WWW.Bad.Example.:8080//ads/x?y#z": True,
        "bad.example/ads": True,
        "http://" + "a." * 5000 + "bad.example/ads" + "/x" * 5000: True,
        "http://bad.example/Ads": False,
        "http://good.example/?to=bad.example/ads": False,
        "http://bad.example@good.example/ads": False,
        "not a url": False,
        "": False,
        None: False,
    }
    rows = [(url, day(2)) for url in blocked_by_url] + [("bad.example/ads", None)]
    captures = with_clashing_columns(create_local_table(spark, rows, CAPTURES_SCHEMA))
    captures = captures.withColumn("entry", F.lit(1))
    changes = create_local_table(
        spark, [("x", "bad.example/ads", "block", day(2))], CHANGES_SCHEMA
    )
    actual = apply_url_lists(captures, with_clashing_columns(changes)).collect()
    assert keeps_clashing_columns(actual)
    expected = [*blocked_by_url.items(), ("bad.example/ads", False)]
    assert bag((row.url, row.blocked) for row in actual) == bag(expected)
    assert apply_url_lists(captures, changes.limit(0)).filter(
        "NOT blocked"
    ).count() == len(rows)
    assert apply_url_lists(captures.limit(0), changes).isEmpty()
