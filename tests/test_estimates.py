"""Tests that sketch estimates stay within their error bounds compared with exact results."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from crosstally.functions.months import with_month
from crosstally.operators import sketches
from crosstally.operators.views import HISTORY, FeedView
from crosstally.queries import estimates, ledgers
from crosstally.queries.definitions import with_ctes
from crosstally.queries.snapshot import SETTLEMENTS
from tests.support.tables import to_multiset, parametrize_queries, to_tuples

SNAPSHOTS = ("awkward", "medium", "empty")
KEY_COLUMNS = {
    "invoice_history": "waybill_no",
    "invoice_rows": "waybill_no",
    "settlement_history": "tracking_no",
    "settlement_rows": "tracking_no",
}


def count_keys(sql, table):
    return Counter(
        key
        for (key,) in sql(f"SELECT {KEY_COLUMNS[table]} FROM {table}").fetchall()
        if key is not None
    )


def numbered_keys(spark, start, stop):
    return spark.range(start, stop).select(
        F.concat(F.lit("QX"), "id").alias("tracking_no")
    )


@parametrize_queries(estimates.approx_distinct_keys, *SNAPSHOTS)
def test_distinct_keys(answer, sql):
    keys_by_group = defaultdict(list)
    for feed, key, date, _ in sql(with_ctes("SELECT * FROM both_histories")).fetchall():
        for period in (f"{date:%Y-%m}", f"{date:%Y}", "all"):
            keys_by_group[feed, period].append(key)
    assert to_multiset(answer.drop_columns("distinct_keys")) == to_multiset(
        (*group, len(keys)) for group, keys in keys_by_group.items()
    )
    for feed, period, _, estimate in to_tuples(answer):
        assert estimate == pytest.approx(
            len(set(keys_by_group[feed, period])), rel=0.05, abs=2
        )


@parametrize_queries(estimates.approx_ledger_overlap, *SNAPSHOTS)
def test_ledger_overlap(answer, sql):
    assert to_multiset(answer.select(["left_table", "right_table"])) == to_multiset(
        combinations(KEY_COLUMNS, 2)
    )
    for (
        left_table,
        right_table,
        left_estimate,
        right_estimate,
        overlap_estimate,
    ) in to_tuples(answer):
        left_keys = set(count_keys(sql, left_table))
        right_keys = set(count_keys(sql, right_table))
        assert (left_estimate, right_estimate) == pytest.approx(
            (len(left_keys), len(right_keys)), rel=0.05, abs=2
        )
        assert abs(overlap_estimate - len(left_keys & right_keys)) <= max(
            2, 0.03 * len(left_keys | right_keys)
        )
        assert 0 <= overlap_estimate <= min(left_estimate, right_estimate)


@parametrize_queries(estimates.frequent_keys, *SNAPSHOTS)
def test_frequent_keys(answer, sql):
    for feed, table in (
        ("settlements", "settlement_rows"),
        ("invoices", "invoice_rows"),
    ):
        counts = count_keys(sql, table)
        row_count = counts.total()
        reported = {
            key: (feed_row_count, estimate)
            for name, key, feed_row_count, estimate in to_tuples(answer)
            if name == feed
        }
        assert {key for key, n in counts.items() if n >= 0.01 * row_count} <= set(
            reported
        )
        for key, (feed_row_count, estimate) in reported.items():
            assert feed_row_count == row_count
            assert counts[key] >= 0.005 * row_count >= abs(estimate - counts[key])


@parametrize_queries(estimates.approx_difference_quantiles, *SNAPSHOTS)
def test_difference_quantiles(answer, sql):
    mismatches_sql = (
        f"({ledgers.RECONCILIATION_LEDGER_SQL}) WHERE difference_cents <> 0"
    )
    abs_diffs = dict(
        sql(
            f"SELECT carrier, list_sort(list(abs(difference_cents))) FROM {mismatches_sql} GROUP BY 1"
        ).fetchall()
    )
    assert to_multiset(answer.drop_columns("size_cents")) == to_multiset(
        (c, p, len(abs_diffs[c])) for c in abs_diffs for p in (50, 90, 99)
    )
    for carrier, percentile, n, estimate in to_tuples(answer):
        ranks = [
            rank
            for rank, value in enumerate(abs_diffs[carrier], 1)
            if value == estimate
        ]
        assert any(abs(rank - n * percentile / 100) <= 0.01 * n + 1 for rank in ranks)


@parametrize_queries(estimates.screen_incoming_invoices, *SNAPSHOTS)
def test_invoice_screening_has_no_false_negatives(answer, sql):
    settled_keys = count_keys(sql, "settlement_history") + count_keys(
        sql, "settlement_rows"
    )
    assert to_multiset(answer.select(["waybill_no", "n"])) == to_multiset(
        count_keys(sql, "invoice_rows").items()
    )
    assert all(passed for key, _, passed in to_tuples(answer) if key in settled_keys)
    false_positive_flags = [
        passed for key, _, passed in to_tuples(answer) if key not in settled_keys
    ]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 5


def test_error_bounds_hold_when_cardinality_far_exceeds_sketch_size(spark):
    left_df = numbered_keys(spark, 0, 300_000)
    right_df = numbered_keys(spark, 200_000, 400_000)
    [(_, _, *overlap)] = to_tuples(
        sketches.estimate_overlaps({"ours": left_df, "theirs": right_df})
    )
    assert overlap == pytest.approx([300_000, 200_000, 100_000], rel=0.05)

    dated_df = left_df.withColumn(
        "settled_on",
        F.explode(F.array(F.to_date(F.lit("2025-01")), F.to_date(F.lit("2026-01")))),
    )
    monthly_sketches = sketches.monthly_key_sketches(
        FeedView(SETTLEMENTS, with_month(dated_df, "settled_on"), HISTORY)
    )
    distinct_counts = [
        count
        for _, _, count in to_tuples(sketches.distinct_keys_by_period(monthly_sketches))
    ]
    assert distinct_counts == pytest.approx([300_000] * 5, rel=0.05)

    repeated_keys_df = spark.range(4_600).select(
        F.when(F.col("id") < 3_100, "frequent").otherwise("rare")
    )
    [(key, row_count, estimate)] = to_tuples(
        sketches.find_heavy_hitters(left_df.union(repeated_keys_df))
    )
    assert (key, row_count, estimate) == (
        "frequent",
        304_600,
        pytest.approx(3_100, abs=300),
    )

    screened_df = sketches.KeyFilter.of(left_df).screen(
        right_df, F.col("tracking_no"), "passed"
    )
    assert 100_000 <= screened_df.filter("passed").count() <= 101_000
