"""Tests that data skew (hot keys, large blocks, high fan-in) neither changes results nor overloads a task."""

import random

import pytest
from pyspark.sql import functions as F

from crosstally.operators import (
    billing,
    corrections,
    extract_quality,
    key_repair,
    reissues,
    statuses,
)
from crosstally.operators.attribute_matching import find_nearest_invoices
from crosstally.operators.ordered_groups import (
    OrderedGroups,
    next_non_null,
    group_aggregate,
    position,
    previous_non_null,
)
from crosstally.operators.reconciliation import find_gap_rows
from crosstally.operators.routing import match_feed
from crosstally.queries import ledgers, matching, quality
from crosstally.queries.corrections import (
    SETTLEMENT_VERSIONS_SQL,
    STATUS_TRANSITIONS_SQL,
)
from crosstally.queries.snapshot import INVOICES, LOAD_ORDER, SETTLEMENTS, Snapshot
from tests.support.tables import to_multiset, make_df, to_tuples

ATTRIBUTES = ["service", "dest_zone", "weight_g"]


@pytest.fixture
def snapshot():
    return "awkward"


def sliced_versions(data):
    tracked_columns = ["expense_status", "amount_cents"]
    return corrections.build_scd2_history(
        data.valid(SETTLEMENTS),
        SETTLEMENTS,
        tracked_columns,
        LOAD_ORDER,
        "arrived_at",
        slice_rows=2,
    )


def sliced_transitions(data):
    history_df = data.history(SETTLEMENTS).rows
    valid_df = data.valid(SETTLEMENTS)
    return statuses.transitions(
        history_df, valid_df, SETTLEMENTS, "expense_status", LOAD_ORDER, slice_rows=2
    )


def sliced_header_changes(data):
    files_df = data.table("extract_files").withColumn(
        "feed", match_feed(F.col("file_name"), data.workbook_feeds())
    )
    return extract_quality.detect_header_changes(files_df, slice_rows=2)


def sliced_rebills(data):
    return billing.find_duplicate_billings(
        data.history(INVOICES).rows, INVOICES, "amount_cents", slice_rows=2
    )


def sliced_plain_keys(data):
    return key_repair.match_normalized_keys(
        key_repair.find_unmatched_keys(*data.histories()),
        slice_rows=1,
        pairs_per_task=1,
    )


def sliced_nearest_invoices(data):
    gaps_df = find_gap_rows(*data.masters(), [*ATTRIBUTES, "amount_cents"])
    return find_nearest_invoices(gaps_df, ATTRIBUTES, "amount_cents", slice_rows=1)


@pytest.mark.parametrize(
    ("job", "definition"),
    [
        (sliced_versions, SETTLEMENT_VERSIONS_SQL),
        (sliced_transitions, STATUS_TRANSITIONS_SQL),
        (sliced_header_changes, quality.HEADER_DRIFT_SQL),
        (sliced_rebills, ledgers.REBILLED_WAYBILLS_SQL),
        (sliced_plain_keys, matching.NEAR_MISS_KEYS_SQL),
        (sliced_nearest_invoices, matching.MATCH_GAPS_BY_ATTRIBUTES_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_results_match_reference_sql_when_most_groups_are_sliced(
    spark, snapshot_folders, sql, job, definition
):
    expected = sql(definition)
    assert to_multiset(
        job(Snapshot(spark, snapshot_folders["awkward"])).select(expected.columns)
    ) == to_multiset(expected.fetchall())


@pytest.mark.parametrize("slice_rows", [7, 10**9])
def test_window_functions_match_python_reference(spark, slice_rows):
    rng = random.Random(2)
    group_sizes = {
        None: 150,
        "hot": 300,
        "blank": 40,
        **{f"cold {n}": 2 for n in range(30)},
    }
    values_by_group = {
        group: [
            rng.randint(1, 99) if group != "blank" and rng.random() < 0.1 else None
            for _ in range(size)
        ]
        for group, size in group_sizes.items()
    }
    rows = [
        (group, i, value)
        for group, series in values_by_group.items()
        for i, value in enumerate(series)
    ]
    ordered_groups = OrderedGroups.of(
        make_df(spark, "`a.b` string, at int, value int", rows),
        ["a.b"],
        ["at"],
        slice_rows,
    )
    annotated = ordered_groups.annotate(
        place=position(),
        before=previous_non_null("value"),
        after=next_non_null("value"),
        all=group_aggregate(F.sum, "value"),
    )

    def first_non_null(series):
        return next(filter(None, series), None)

    assert (ordered_groups.hot is not None) == (slice_rows == 7)
    assert to_multiset(annotated.rows) == to_multiset(
        (
            group,
            i,
            value,
            i + 1,
            first_non_null(series[:i][::-1]),
            first_non_null(series[i + 1 :]),
            sum(filter(None, series)) or None,
        )
        for group, series in values_by_group.items()
        for i, value in enumerate(series)
    )


def test_hot_key_is_split_into_small_slices(spark):
    skewed_df = spark.range(300_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    )
    hot_df = OrderedGroups.of(skewed_df, ["key"], ["id"], slice_rows=1_000).hot
    slice_sizes = [size for _, size in to_tuples(hot_df.groupBy("_slice").count())]
    assert sum(slice_sizes) == 100_000 and max(slice_sizes) < 3_000


def test_nearest_invoices_handles_large_block_without_pairwise_join(spark):
    is_settlement = F.col("id") % 2 == 1
    gaps_df = spark.range(1, 400_000).select(
        F.when(is_settlement, "settlement_only").otherwise("invoice_only").alias("gap"),
        F.lpad("id", 6, "0").alias("shipment_no"),
        F.to_date(F.lit("2026-03-01")).alias("business_date"),
        F.lit("express").alias("service"),
        F.col("id").alias("cents"),
    )
    matches_df = find_nearest_invoices(gaps_df, ["service"], "cents")
    key_offset = F.col("waybill_no").cast("long") - F.col("tracking_no").cast("long")
    assert set(
        to_tuples(
            matches_df.groupBy(key_offset, "amount_distance", "candidates").count()
        )
    ) == {
        (-1, 1, 199_999, 199_999),
        (1, 1, 199_999, 1),
    }


def test_one_edit_pairs_among_dense_keys_match_brute_force(spark):
    rng = random.Random(4)
    settled_by_key = {
        "".join(rng.choices("0a📦", k=rng.randint(3, 6))): rng.random() < 0.5
        for _ in range(500)
    }
    expected = set()
    for key in (
        key
        for key, is_settled in settled_by_key.items()
        if is_settled and len(key) >= 4
    ):
        for i in range(len(key) + 1):
            edits = [(key[:i] + key[i + 1 :], "deleted")]
            edits += [(key[:i] + char + key[i:], "inserted") for char in "0a📦"]
            edits += [
                (key[:i] + char + key[i + 1 :], "substituted")
                for char in "0a📦"
                if i < len(key)
            ]
            expected |= {
                (key, candidate, edit)
                for candidate, edit in edits
                if settled_by_key.get(candidate) is False and len(candidate) >= 4
            }
    unmatched_df = make_df(spark, "key string, settled boolean", settled_by_key.items())
    assert to_multiset(
        key_repair.match_keys_one_edit_apart(unmatched_df, min_length=4)
    ) == to_multiset(expected)


def test_long_keys_are_compared_without_truncation(spark):
    key = "".join(random.Random(6).choices("0123456789", k=10_000))
    unmatched_df = make_df(
        spark,
        "key string, settled boolean",
        [(key, True), (key + "x", False), (key + "xx", False)],
    )
    assert to_tuples(key_repair.match_keys_one_edit_apart(unmatched_df)) == [
        (key, key + "x", "inserted")
    ]


def test_long_chains_high_fan_in_and_cycles_match_reference_traversal(spark):
    rng = random.Random(5)
    nodes = [f"{n:04d}" for n in rng.sample(range(10_000), 1_500)]
    edges = {nodes[i]: nodes[i + 1] for i in range(200)}
    edges |= {nodes[i]: nodes[i + 1] for i in range(300, 370)} | {
        nodes[370]: nodes[338]
    }
    edges |= {nodes[i]: nodes[rng.randrange(400, 720)] for i in range(400, 700)}
    edges |= {nodes[i]: nodes[rng.randrange(800, 900)] for i in range(800, 900)}
    edges |= {nodes[i]: nodes[100] for i in range(1_000, 1_500)}

    def traverse(node):
        visited = []
        while node in edges and node not in visited:
            visited.append(node)
            node = edges[node]
        return (
            (node, len(visited))
            if node not in edges
            else (min(visited[visited.index(node) :]), None)
        )

    edges_df = make_df(spark, "number string, target string", edges.items())
    resolved_df = (
        reissues.resolve_chains(edges_df)
        .filter("ended")
        .select("number", "target", "hops")
    )
    assert to_multiset(resolved_df) == to_multiset(
        (node, *traverse(node)) for node in edges if traverse(node)[1]
    )
    assert to_multiset(reissues.find_connected_components(edges_df)) == to_multiset(
        (node, traverse(node)[0]) for node in {*edges, *edges.values()}
    )
