"""Exact matching within hot groups: many sets, such as templated pages, just below the similarity threshold.

No filter can prune their pairs. Instead of producing a row per pair, each hot group is split into blocks. Tasks compute
the overlaps between two blocks as a matrix product of their inverted lists and return only a spanning forest of links.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosstally.workspace import CheckpointFn

LINKS = "left_id long, right_id long, overlap long, `union` long"

# Target number of sets per block. Blocks hold fewer when the sets have more than this many shingles.
BLOCK_SETS = 1024

_LISTS_AT_ONCE = 2048


def meets_threshold[N: (Column, np.ndarray)](
    threshold: Fraction, overlap: N, size: N, other_size: N
) -> N:
    """Check whether sets with these sizes and overlap meet the Jaccard threshold, using integer arithmetic."""
    return (
        overlap * threshold.denominator
        >= (size + other_size - overlap) * threshold.numerator
    )


def link_hot_groups(
    members: DataFrame, sets: DataFrame, threshold: Fraction, checkpoint: CheckpointFn
) -> DataFrame:
    """Return enough links to connect all similar sets within each hot group (``crowd``) of ``members``.

    Each member has a ``set_id`` and its current connected component, ``group``. ``sets`` provides their ``size`` and
    ``shingles``. Blocks of a hot group's largest component are numbered last and never compared with each other.
    """
    block_fraction = F.greatest("size", F.lit(BLOCK_SETS)) / BLOCK_SETS**2
    members = members.join(sets, "set_id")
    groups = members.groupBy("crowd", "group").agg(
        F.sum(block_fraction).alias("blocks")
    )
    block_counts = groups.groupBy("crowd").agg(
        F.max(F.struct("blocks", "group"))["group"].alias("largest"),
        F.ceil(F.max("blocks")).alias("inner"),
        F.ceil(F.sum("blocks") - F.max("blocks")).alias("outer"),
    )
    inner = F.col("inner")
    outer = F.col("outer")
    set_hash = F.xxhash64("set_id")
    block = F.when(
        F.col("group") == F.col("largest"), outer + F.pmod(set_hash, inner)
    ).otherwise(F.pmod(set_hash, outer))
    joined = members.join(checkpoint(block_counts), "crowd")
    cols = ["crowd", "set_id", "group", "size", "shingles"]
    left = joined.filter(block < outer).select(
        *cols, block, F.explode(F.sequence(block, outer + inner - 1))
    )
    right = joined.select(
        *cols, F.explode(F.sequence(F.lit(0), F.least(block, outer - 1))), block
    )
    left, right = (
        side.toDF(*cols, "row", "column").groupBy("crowd", "row", "column")
        for side in (left, right)
    )

    def link_block_pair(left_block: pa.Table, right_block: pa.Table) -> pa.Table:
        return _link_blocks(left_block, right_block, threshold)

    return left.cogroup(right).applyInArrow(link_block_pair, LINKS)


def _link_blocks(left: pa.Table, right: pa.Table, threshold: Fraction) -> pa.Table:
    (left_ids, left_groups, left_sizes), (right_ids, right_groups, right_sizes) = (
        [block[name].to_numpy() for name in ("set_id", "group", "size")]
        for block in (left, right)
    )
    overlaps = _pairwise_overlaps(
        left["shingles"].combine_chunks(), right["shingles"].combine_chunks()
    )
    linked = meets_threshold(threshold, overlaps, left_sizes[:, None], right_sizes) & (
        left_groups[:, None] != right_groups
    )
    rows, columns = np.array(list(_spanning_forest(linked)), int).reshape(-1, 2).T
    endpoints = np.sort([left_ids[rows], right_ids[columns]], axis=0)
    overlap = overlaps[rows, columns]
    union = left_sizes[rows] + right_sizes[columns] - overlap
    return pa.table(
        {
            "left_id": endpoints[0],
            "right_id": endpoints[1],
            "overlap": overlap,
            "union": union,
        }
    )


def _pairwise_overlaps(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the intersection size of each list in ``left`` with each list in ``right``."""
    shared = pa.array(
        np.intersect1d(left.flatten().to_numpy(), right.flatten().to_numpy())
    )

    def iter_incidence_matrices(lists: pa.ListArray) -> Iterator[np.ndarray]:
        rows = lists.value_parent_indices().to_numpy()
        value_indices = pc.index_in(lists.flatten(), shared).fill_null(-1)
        chunk_ids, columns = np.divmod(value_indices.to_numpy(), _LISTS_AT_ONCE)
        for chunk_id, start in enumerate(range(0, len(shared), _LISTS_AT_ONCE)):
            matrix = np.zeros(
                (len(lists), min(len(shared) - start, _LISTS_AT_ONCE)), np.float32
            )
            matrix[rows[chunk_ids == chunk_id], columns[chunk_ids == chunk_id]] = 1
            yield matrix

    products = (
        (a @ b.T).astype(np.int64)
        for a, b in zip(iter_incidence_matrices(left), iter_incidence_matrices(right))
    )
    return sum(products, np.zeros((len(left), len(right)), np.int64))


def _spanning_forest(adjacency: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield the (row, column) edges of a spanning forest of a bipartite graph, using breadth-first search."""
    matrices = (adjacency, adjacency.T)
    unvisited = (adjacency.any(1), adjacency.any(0))
    while unvisited[0].any():
        side = 0
        frontier = np.flatnonzero(unvisited[0])[:1]
        while len(frontier):
            unvisited[side][frontier] = False
            edges = matrices[side][frontier] & unvisited[1 - side]
            reached = np.flatnonzero(edges.any(0))
            parents = frontier[edges[:, reached].argmax(0)]
            yield from zip(reached, parents) if side else zip(parents, reached)
            side, frontier = 1 - side, reached
