"""Tests for the temporal join between captures and URL lists. All hosts and lists are synthetic."""

import random
from datetime import datetime, timedelta

from crosstally.llm.url_lists import classify_captures, build_validity_intervals
from tests.llm.corpora import with_clashing_columns
from tests.support.tables import to_multiset, executed_plan, make_df, to_tuples

ENTRY_SCHEMA = (
    "list_name string, pattern string, action string, effective_at timestamp_ntz"
)
CAPTURE_SCHEMA = "url string, fetched_at timestamp_ntz"


def day(offset):
    return datetime(2024, 1, 1) + timedelta(days=offset)


def judge(spark, entries, captures):
    input_df = with_clashing_columns(make_df(spark, CAPTURE_SCHEMA, captures))
    result_df = classify_captures(
        input_df,
        build_validity_intervals(make_df(spark, ENTRY_SCHEMA, entries)),
        ["trusted"],
    )
    assert result_df.columns == [*input_df.columns, "lists", "rule", "blocked"]
    return result_df.select("url", "fetched_at", "lists", "rule", "blocked")


def test_builds_validity_intervals_from_entries(spark):
    actions = zip(
        ["remove", "add", "add", "remove", "remove", "remove", "add", "drop"],
        [0, 1, 2, 3, 4, 5, 5, 6],
    )
    entries = [
        ("spam", "A.example./x/", action, day(offset)) for action, offset in actions
    ] * 2
    entries += [
        (None, "b.example", "add", day(0)),
        ("spam", "", "add", day(0)),
        ("spam", "b.example", "add", None),
    ]
    intervals_df = build_validity_intervals(
        with_clashing_columns(make_df(spark, ENTRY_SCHEMA, entries))
    )
    assert to_multiset(intervals_df) == to_multiset(
        ("spam", "a.example", ["x"], *span)
        for span in [(day(1), day(3)), (day(5), None)]
    )


def test_slicing_skewed_rule_history_preserves_intervals(spark):
    entries = [
        ("spam", "hot.example", "add" if n % 10 < 7 else "remove", day(n))
        for n in range(2_000)
    ]
    intervals_df = build_validity_intervals(
        make_df(spark, ENTRY_SCHEMA, entries), slice_rows=50
    ).select("valid_from", "valid_to")
    assert "_slice" in executed_plan(intervals_df)
    assert to_multiset(intervals_df) == to_multiset(
        (day(n), day(n + 7)) for n in range(0, 2_000, 10)
    )


def test_most_specific_active_rule_takes_precedence(spark):
    entries = [
        ("spam", "bad.example", "add", day(1)),
        ("spam", "bad.example", "remove", day(5)),
        ("trusted", "bad.example/docs", "add", day(2)),
        ("ads", "bad.example/docs", "add", day(2)),
        ("ads", "cdn.bad.example", "add", datetime(1, 1, 2)),
    ]
    blocked = (["spam"], "bad.example", True)
    unmatched = ([], None, False)
    expected = [
        ("http://bad.example/", day(1) - timedelta(microseconds=1), *unmatched),
        ("http://bad.example/", day(1), *blocked),
        ("http://bad.example/", day(1), *blocked),
        ("http://bad.example/", day(5), *unmatched),
        ("HTTPS://someone@WWW.Bad.Example.:8080?q=/docs", day(3), *blocked),
        ("http://bad.example/docs2", day(3), *blocked),
        (
            "http://bad.example/docs/a#b",
            day(3),
            ["ads", "spam", "trusted"],
            "bad.example/docs",
            False,
        ),
        (
            "//cdn.bad.example/docs",
            datetime(9999, 1, 1),
            ["ads", "trusted"],
            "cdn.bad.example",
            True,
        ),
        ("http://notbad.example/bad.example", day(3), *unmatched),
        ("http://" + "a." * 20_000 + "bad.example" + "/b" * 20_000, day(3), *blocked),
        ("http://bad.example/", None, *unmatched),
        (None, day(3), *unmatched),
        ("", day(3), *unmatched),
    ]
    assert to_multiset(
        judge(spark, entries, [row[:2] for row in expected])
    ) == to_multiset(expected)


def test_temporal_join_matches_event_replay_across_time_scales(spark):
    rng = random.Random(0)

    def sample_timestamp():
        return day(0) + timedelta(
            seconds=rng.choice([-1, 1]) * 10 ** rng.uniform(-1, 9)
        )

    hosts = ["hot.example"] * 3 + [f"h{n}.example" for n in range(6)]
    entries = [
        (*map(rng.choice, ("ab", hosts, ["add", "remove"])), sample_timestamp())
        for _ in range(400)
    ]
    captures = [(rng.choice(hosts), sample_timestamp()) for _ in range(1_000)] + [
        (host, ts) for _, host, _, ts in entries
    ]
    entries.sort(key=lambda entry: entry[3])
    result_rows = to_tuples(judge(spark, entries, captures))
    assert len(result_rows) == len(captures)
    for url, fetched_at, lists, _, _ in result_rows:
        latest_actions = {
            name: action
            for name, host, action, ts in entries
            if host == url and ts <= fetched_at
        }
        assert lists == sorted(
            name for name, action in latest_actions.items() if action == "add"
        )


def test_empty_tables(spark):
    assert to_tuples(judge(spark, [], [("http://a.example", day(0))])) == [
        ("http://a.example", day(0), [], None, False)
    ]
    assert judge(spark, [("spam", "a.example", "add", day(0))], []).isEmpty()
