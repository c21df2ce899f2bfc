"""Tests comparing dual-tree search with a brute-force reference."""

import math

import numpy as np
import pytest

from crosstally.llm.cover_tree import CoverTree
from crosstally.llm.neighbours import DualTreeSearch, top_inner_products
from tests.llm.corpora import with_clashing_columns
from tests.support.tables import to_multiset, make_df


def brute_force_search(queries, vectors, k):
    for query_id, query in queries:
        scores = [
            (-math.sumprod(query[: len(v)], v[: len(query)]), n)
            for n, v in vectors
            if n != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


def generate_clustered_vectors(seed, size, dimensions, noise):
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 100, (12, dimensions))
    return (
        centres[rng.integers(12, size=size)] + rng.normal(0, noise, (size, dimensions))
    ).round()


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = CoverTree.build(np.arange(500), generate_clustered_vectors(0, 500, 3, 5))
    assert sorted(tree.ids) == list(range(500))
    for node in np.flatnonzero(tree.size > 1):
        subtree_points = tree.points[tree.start[node] :][: tree.size[node]]
        children = np.arange(tree.children[node]) + tree.first_child[node]
        assert (
            np.linalg.norm(subtree_points - subtree_points[0], axis=1).max()
            == tree.radius[node]
        )
        assert (tree.start[children[0]], tree.size[children].sum()) == (
            tree.start[node],
            tree.size[node],
        )
        centres = tree.points[tree.start[children]]
        distances = np.linalg.norm(centres[:, None] - centres, axis=2)[
            np.triu_indices(len(centres), 1)
        ]
        assert distances.min() > tree.radius[children].max() or tree.radius[node] == 0


@pytest.mark.parametrize(
    ("dimensions", "noise", "most_scored"), [(2, 0.4, 0.3), (8, 5, 0.3), (64, 300, 1)]
)
def test_search_is_exact_and_prunes_clustered_data(dimensions, noise, most_scored):
    points = generate_clustered_vectors(1, 3_000, dimensions, noise)
    ids = np.arange(3_000)
    search = DualTreeSearch(
        CoverTree.build(ids[::5], points[::5]), CoverTree.build(ids, points), 4
    )
    scores = search.queries.points @ points.T
    scores[np.arange(600), search.queries.ids] = -np.inf
    assert np.array_equal(search.ids, np.argsort(-scores, axis=1, kind="stable")[:, :4])
    assert search.scored <= most_scored * scores.size


@pytest.mark.parametrize("kind", ["long", "double"])
def test_blockwise_search_is_exact_with_duplicate_vectors(spark, kind):
    points = generate_clustered_vectors(2, 300, 4, 30).astype(int).tolist()
    vectors = [
        (n - 100, [500, 0, 0, 0] if n % 3 == 0 else point)
        for n, point in enumerate(points)
    ]
    schema = f"vec_id long, embedding array<{kind}>"
    queries_df, vectors_df = (
        with_clashing_columns(make_df(spark, schema, rows))
        for rows in (vectors[::7], vectors)
    )
    result_df = top_inner_products(
        queries_df, vectors_df, 5, query_block=20, vector_block=70
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force_search(vectors[::7], vectors, 5)
    )


def test_handles_edge_case_and_invalid_vectors(spark):
    valid_rows = [
        (1, [2**30 + 1, 3]),
        (2, [2**30 + 3]),
        (3, []),
        (4, [0, 0, 0]),
        (5, [-1, 2, 7]),
    ]
    invalid_rows = [(5, [-2]), (6, None), (7, [1, None]), (8, [2**62]), (None, [1])]
    df = make_df(spark, "vec_id long, embedding array<long>", valid_rows + invalid_rows)
    assert to_multiset(top_inner_products(df, df, 9)) == to_multiset(
        brute_force_search(valid_rows, valid_rows, 9)
    )
