"""Test the temporal URL list join against a per-capture replay of list history. All hosts and lists are synthetic."""

import random
from datetime import datetime, timedelta

from barcast.cluster.limits import BLOCK_ROWS, BROADCAST_ROWS
from barcast.cluster.results import create_small_df
from barcast.llm.url_filters import classify_captures
from tests.llm.corpus import collect_by_key, with_clashing_columns

CAPTURES_SCHEMA = "capture_id bigint, url string, fetched_at timestamp_ntz"
ENTRIES_SCHEMA = (
    "list_name string, pattern string, action string, dated_at timestamp_ntz"
)
ACTIONS = ["remove", "allow", "block"]


def day(offset: float) -> datetime:
    return datetime(2023, 3, 1) + timedelta(days=offset)


def run_url_filters(spark, captures, entries):
    captures_df = with_clashing_columns(
        create_small_df(spark, captures, CAPTURES_SCHEMA),
        "rule",
        "time",
        "capture",
        "entry",
        "blocked",
    )
    return classify_captures(
        captures_df,
        with_clashing_columns(
            create_small_df(spark, entries, ENTRIES_SCHEMA), "rule", "start"
        ),
    )


def test_classification_matches_hand_computed_results(spark):
    entries = [
        ("spam", "Bad.example.", "block", day(1)),
        ("spam", "bad.example", "block", day(1)),
        ("spam", "bad.example", "remove", day(1)),
        ("spam", "bad.example", "remove", day(50)),
        (None, "https://bad.example/open/", "allow", day(3)),
        ("spam", "old.example", "block", datetime(1960, 1, 1)),
        *[
            ("spam", None, "block", day(0)),
            ("spam", "", "block", day(0)),
            ("spam", "ok.example", "block", None),
        ],
        *[
            ("spam", "ok.example", None, day(0)),
            ("spam", "ok.example", "ponder", day(0)),
        ],
    ]
    cases = [
        ("http://bad.example/", day(0.999), False),
        ("HTTPS://me:pw@www.BAD.example.:8080/x?y#z", day(1), True),
        ("bad.example:80/open/door", day(2), True),
        ("http://bad.example/open/door", day(3), False),
        ("http://bad.example/opener", day(3), True),
        ("http://bad.example/" + "a/" * 50_000, day(49.9), True),
        ("http://bad.example/", day(50), False),
        ("http://notbad.example/bad.example?bad.example", day(2), False),
        ("//old.example", datetime(1965, 1, 1), True),
        ("old.example", datetime(9999, 1, 1), True),
        *[
            ("ok.example", day(2), False),
            (None, day(2), False),
            ("", day(2), False),
            ("bad.example", None, False),
        ],
    ]
    captures = [
        (capture_id, url, fetched_at)
        for capture_id, (url, fetched_at, _) in enumerate(cases)
    ]
    actual = sorted(
        run_url_filters(spark, captures * 2, entries).collect(),
        key=lambda row: row.capture_id,
    )
    assert (
        [row.blocked for row in actual[::2]]
        == [row.blocked for row in actual[1::2]]
        == [case[2] for case in cases]
    )
    assert (actual[2].rule, actual[2].valid_from, actual[2].valid_to) == (
        "bad.example",
        day(1),
        day(50),
    )
    assert (
        actual[6].list_name,
        actual[6].active_rules,
        actual[6].valid_to,
        actual[6].time,
    ) == ("", 2, None, "mine")


def test_long_histories_match_replay_without_broadcast_joins(spark, set_limit):
    rng = random.Random(0)
    patterns = ["a.example", "a.example/x", "w.a.example", "b.example"]

    def random_timestamp() -> datetime:
        return day(rng.randrange(40) * rng.choice([1e-6, 0.01, 1, 30]))

    entries = [
        (
            rng.choice("pq"),
            rng.choice(patterns),
            rng.choice(ACTIONS),
            random_timestamp(),
        )
        for _ in range(400)
    ]
    patterns_by_url = {
        "w.a.example/x/1": patterns[:3],
        "a.example/y": patterns[:1],
        "b.example": patterns[3:],
        "c.example": [],
    }
    captures = [
        (capture_id, rng.choice(list(patterns_by_url)), random_timestamp())
        for capture_id in range(500)
    ]
    set_limit(BROADCAST_ROWS, 2)
    set_limit(BLOCK_ROWS, 50)
    actual = collect_by_key(run_url_filters(spark, captures, entries), "capture_id")
    for capture_id, url, fetched_at in captures:
        history = sorted(
            (dated_at, ACTIONS.index(action), name, rule)
            for name, rule, action, dated_at in entries
            if dated_at <= fetched_at
        )
        latest_actions = {
            (name, rule): action
            for _, action, name, rule in history
            if rule in patterns_by_url[url]
        }
        active = sorted(
            (patterns.index(rule), action)
            for (_, rule), action in latest_actions.items()
            if action
        )
        assert (actual[capture_id]["active_rules"], actual[capture_id]["blocked"]) == (
            len(active),
            bool(active) and active[-1][1] == 2,
        )


def test_handles_empty_inputs(spark):
    assert [
        row.blocked
        for row in run_url_filters(spark, [(1, "a.example", day(0))], []).collect()
    ] == [False]
    assert (
        run_url_filters(spark, [], [("spam", "a.example", "block", day(0))]).count()
        == 0
    )
