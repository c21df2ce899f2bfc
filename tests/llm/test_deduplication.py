"""Test substring and near-duplicate removal against brute-force references on synthetic texts."""

import itertools
import random
from dataclasses import replace
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from crosstally.llm import crowds, words
from crosstally.llm.components import connected_components
from crosstally.llm.jaccard import drop_near_duplicates, jaccard_join
from crosstally.llm.parcels import BucketPartitioner
from crosstally.llm.substrings import remove_repeated_windows
from crosstally.workspace import scratch_tables
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    generate_text,
    with_clashing_columns,
)
from tests.support.tables import to_multiset, make_df, to_tuples


def reference_kept_words(rows, window_size):
    def get_windows(text):
        tokens = text.split()
        return [
            tuple(tokens[start : start + window_size])
            for start in range(len(tokens) - window_size + 1)
        ]

    first_doc_ids = {
        window: doc_id
        for doc_id, text in sorted(rows, reverse=True)
        for window in get_windows(text)
    }
    for doc_id, text in rows:
        removed_positions = {
            start + offset
            for start, window in enumerate(get_windows(text))
            if first_doc_ids[window] < doc_id
            for offset in range(window_size)
        }
        yield doc_id, [
            word
            for position, word in enumerate(text.split())
            if position not in removed_positions
        ], len(removed_positions)


@pytest.mark.parametrize(
    ("window", "bucket_bytes"), [(1, 1 << 20), (6, 2_000), (13, 1 << 20)]
)
def test_repeated_window_removal_matches_reference_including_skewed_buckets(
    spark, window, bucket_bytes
):
    rng = random.Random(window)
    texts = [
        " ".join(rng.choices("abc", [8, 1, 1], k=rng.randrange(80))) for _ in range(200)
    ]
    rows = list(
        enumerate(
            texts
            + [f"{generate_text(n, 20)} {generate_text('hot', 30)}" for n in range(100)]
        )
    )
    deduped_df = remove_repeated_windows(
        make_documents_df(spark, rows).repartition(5), window, bucket_bytes
    )
    actual = [
        (doc_id, text.split(), n)
        for doc_id, text, n in to_tuples(
            deduped_df.select("doc_id", "text", "n_removed")
        )
    ]
    assert to_multiset(actual) == to_multiset(reference_kept_words(rows, window))


def test_repeated_window_removal_preserves_whitespace_and_other_columns(spark):
    rows = [
        (1, " a b c a b c "),
        (2, "x\n\na b\tc y\nz a b c"),
        (2, "a b"),
        (3, None),
        (None, "a b c"),
    ]
    input_df = with_clashing_columns(make_documents_df(spark, rows))
    deduped_df = remove_repeated_windows(input_df, 3)
    assert deduped_df.columns == [*input_df.columns, "n_removed", "removed"]
    actual = [
        (row.text, row.n_words, list(map(tuple, row.removed)), row._spans["_spans"])
        for row in deduped_df.collect()
    ]
    unchanged = [
        (" a b c a b c ", 6, []),
        ("a b", 2, []),
        (None, 0, []),
        ("a b c", 3, []),
    ]
    expected = [("x\n\ny\nz", 9, [(1, 3), (6, 3)]), *unchanged]
    assert to_multiset(actual) == to_multiset((*row, 1) for row in expected)


def test_hash_collisions_do_not_merge_windows(monkeypatch):
    hashers = iter([lambda values: np.zeros(len(values), np.uint64), words.scramble])
    monkeypatch.setattr(words, "scramble", lambda values: next(hashers)(values))
    window_ids = words.TokenizedTexts.split(pa.array(["a b a b c"])).number_windows(
        np.arange(4), 2
    )
    assert (window_ids[0], len(set(window_ids))) == (window_ids[2], 3)


def test_multi_stage_shuffle_routes_records_to_buckets_and_splits_hot_key(spark):
    def pack_batches(partitioner, batches):
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            yield partitioner.pack(
                [ids, batch["doc_id"].cast(pa.string())], np.where(ids % 3 == 0, 0, ids)
            )

    schema = pa.schema({"doc_id": pa.int64(), "name": pa.string()})
    partitioner = replace(
        BucketPartitioner.sized(spark, schema, 600_000, 20_000), fan_out=4
    )
    waves = [
        wave.toArrow()
        for wave in partitioner.deal(spark.range(30_000).toDF("doc_id"), pack_batches)
    ]
    packed_blocks = pa.concat_tables(waves)
    assert len(waves) == 3 and all(
        sum(wave["n"].to_pylist()) < 15_000 for wave in waves
    )
    assert sum(len(wave["bucket"].unique()) for wave in waves) == len(
        packed_blocks["bucket"].unique()
    )
    records = partitioner.unpack(packed_blocks).to_pandas()
    assert sorted(records.doc_id) == list(range(30_000))
    assert list(records.name) == list(map(str, records.doc_id))
    assert list(records.target) == list(
        np.repeat(packed_blocks["bucket"], packed_blocks["n"])
    )
    assert records.target.value_counts().max() < 2_000
    assert all(map(partitioner.is_slice, records.target[records.doc_id % 3 == 0]))


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


@pytest.fixture(scope="module")
def near_copies():
    """Return texts with distinct 2-word shingle sets and similarities on both sides of 0.7, plus all matching pairs."""
    texts = [
        apply_random_edits(generate_text(size, size), n, n % (size // 9 + 2))
        for size in (6, 12, 25, 60, 150)
        for n in range(25)
    ]
    texts += [generate_text(60, size) for size in range(3, 70)]
    texts += [
        f"{generate_text('shared', 40)} {generate_text(n, n % 20)}" for n in range(40)
    ]
    texts = list(
        {frozenset(itertools.pairwise(text.split())): text for text in texts}.values()
    )
    random.Random(0).shuffle(texts)
    shingle_sets = [set(itertools.pairwise(text.split())) for text in texts]
    pairs = itertools.combinations(enumerate(shingle_sets), 2)
    return texts, [
        (i, j, len(a & b), len(a | b))
        for (i, a), (j, b) in pairs
        if 10 * len(a & b) >= 7 * len(a | b)
    ]


@pytest.mark.parametrize("boundary", [0, 24, 1_000])
def test_jaccard_join_finds_all_edges_for_any_boundary(spark, near_copies, boundary):
    texts, edges = near_copies
    result = jaccard_join(
        make_documents_df(spark, enumerate(texts)),
        2,
        0.7,
        crowded_list=None,
        boundary=boundary,
    )
    assert to_multiset(result.links) == to_multiset(edges)


def test_skew_handling_preserves_connected_components(spark, near_copies, monkeypatch):
    monkeypatch.setattr(crowds, "BLOCK_SETS", 20)
    texts, edges = near_copies
    result = jaccard_join(
        make_documents_df(spark, enumerate(texts)),
        2,
        0.7,
        crowded_list=3,
        bucket_bytes=2_000,
    )
    expected = reference_connected_components(
        range(len(texts)), (edge[:2] for edge in edges)
    )
    assert dict(to_tuples(result.members.select("doc_id", "component_id"))) == expected
    assert set(to_tuples(result.links)) < set(edges)


def test_multi_stage_shuffle_preserves_edges_and_removed_windows(
    spark, near_copies, monkeypatch
):
    monkeypatch.setattr("crosstally.llm.parcels.FAN_OUT", 6)
    texts, edges = near_copies
    rows = list(enumerate(texts))
    result = jaccard_join(
        make_documents_df(spark, rows), 2, 0.7, crowded_list=None, bucket_bytes=15_000
    )
    assert to_multiset(result.links) == to_multiset(edges)
    deduped_df = remove_repeated_windows(
        make_documents_df(spark, rows), 6, bucket_bytes=15_000
    )
    actual = [
        (doc_id, text.split(), n)
        for doc_id, text, n in to_tuples(
            deduped_df.select("doc_id", "text", "n_removed")
        )
    ]
    assert to_multiset(actual) == to_multiset(reference_kept_words(rows, 6))


def test_large_duplicate_groups_are_not_expanded_into_all_pairs(spark):
    texts = [
        apply_random_edits(generate_text("near", 200), n, 1) for n in range(600)
    ] + [generate_text("exact")] * 600
    result = jaccard_join(make_documents_df(spark, enumerate(texts)))
    assert to_multiset(result.members.select("component_id")) == to_multiset(
        [(0,), (600,)] * 600
    )
    assert result.links.count() < 6 * 600


def test_blockwise_hot_group_comparison_matches_all_pairs_components(
    spark, near_copies, monkeypatch
):
    monkeypatch.setattr(crowds, "BLOCK_SETS", 40)
    monkeypatch.setattr(crowds, "_LISTS_AT_ONCE", 30)
    texts, edges = near_copies
    expected = reference_connected_components(
        range(len(texts)), (edge[:2] for edge in edges)
    )
    connected_ids = [n for n in expected if expected[n] == expected[edges[0][0]]][:30]
    shingle_sets = [
        {hash(pair) for pair in itertools.pairwise(text.split())} for text in texts
    ]
    shingles_df = make_df(
        spark, "set_id long, shingles array<long>", enumerate(map(list, shingle_sets))
    )
    member_rows = [
        (0, n, connected_ids[0] if n in connected_ids else n) for n in expected
    ]
    members_df = make_df(spark, "crowd long, set_id long, group long", member_rows)
    with scratch_tables(spark) as checkpoint_fn:
        actual = to_tuples(
            crowds.link_hot_groups(
                members_df,
                shingles_df.selectExpr("*", "size(shingles) size"),
                Fraction(7, 10),
                checkpoint_fn,
            )
        )
    assert set(actual) < set(edges)
    assert (
        reference_connected_components(
            expected,
            [*itertools.pairwise(connected_ids), *(edge[:2] for edge in actual)],
        )
        == expected
    )


def test_finds_sparse_matches_in_hot_group_just_below_threshold(spark):
    texts = [
        apply_random_edits(generate_text("template", 250), n, 3) for n in range(2_500)
    ]
    shingle_sets = [
        set(zip(*(text.split()[offset:] for offset in range(4)))) for text in texts
    ]
    vocabulary = sorted(set().union(*shingle_sets[:50]))
    incidence = np.array(
        [[s in shingles for s in vocabulary] for shingles in shingle_sets], float
    )
    sizes = np.array(list(map(len, shingle_sets)))
    overlaps = incidence @ incidence.T
    edges = np.argwhere(
        np.triu(100 * overlaps >= 90 * (sizes[:, None] + sizes - overlaps), 1)
    )
    expected = reference_connected_components(range(len(texts)), edges.tolist())
    members_df = jaccard_join(
        make_documents_df(spark, enumerate(texts)), 4, 0.9
    ).members
    assert 1 < len(set(expected.values())) < len(texts)
    assert dict(to_tuples(members_df.select("doc_id", "component_id"))) == expected


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_text(1, 200)
    rows = [
        (5, text),
        (5, text),
        (7, apply_random_edits(text, 0, 1)),
        (8, generate_text(2)),
        (1, None),
        (2, " "),
        *[(None, text)] * 2,
    ]
    input_df = with_clashing_columns(make_documents_df(spark, rows)).select(
        "text", "_rank", "`a.b`", "doc_id"
    )
    deduped_df = drop_near_duplicates(input_df)
    assert deduped_df.columns == input_df.columns
    assert to_multiset(deduped_df.select("doc_id")) == to_multiset(
        [(5,), (8,), (1,), (2,), (None,), (None,)]
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = list(itertools.pairwise(rng.sample(range(100), 100)))
    edges += [(500, n) for n in range(300, 600)]
    edges += [(rng.randrange(700, 900), rng.randrange(700, 900)) for _ in range(150)]
    with scratch_tables(spark) as checkpoint_fn:
        actual = to_tuples(
            connected_components(
                make_df(spark, "left_id long, right_id long", edges), checkpoint_fn
            )
        )
    assert to_multiset(actual) == to_multiset(
        pair
        for pair in reference_connected_components(range(900), edges).items()
        if pair[0] != pair[1]
    )
