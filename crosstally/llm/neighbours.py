"""Exact top-k inner product search using dual cover trees (Curtin and Ram 2014).

Spark cogroups every query block with every vector block and merges the results. For each block pair, both blocks are
indexed, and a pair of nodes is pruned once its covering radii show that it cannot beat the lowest k-th score among
the query node's points.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from crosstally.llm.cover_tree import BASE, CoverTree
from crosstally.llm.ragged import concat_ranges

# Groups of up to this many queries are not split further, since scoring them together is one matrix product.
_SMALL_GROUP = 32

# Maximum number of scores held in memory at once.
_SCORE_BATCH_SIZE = 1 << 21

# Relative tolerance added to the bounds so that rounding errors never prune a top-k result or a tie.
_TOLERANCE = 1e-9


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    *,
    query_block: int = 4096,
    vector_block: int = 8192,
) -> DataFrame:
    """Find the ``k`` vectors with the highest inner product for each query, or all vectors if there are fewer.

    Both inputs have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``,
    which is an exact long if both inputs have integer elements. Ties are broken by the smaller id, and a query never
    matches its own id.

    Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the lexicographically greatest vector. A row
    is dropped if its id, vector or any element is null, or if its squared norm is non-finite or could overflow a score.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (queries, vectors)
    )
    is_integral = all(
        isinstance(element_type, IntegralType) for element_type in element_types
    )
    score_type = "long" if is_integral else "double"
    queries, vectors = _clean_embeddings(queries, score_type), _clean_embeddings(
        vectors, score_type
    )
    grid_rows = max(1, math.ceil(queries.count() / query_block))
    grid_cols = max(1, math.ceil(vectors.count() / vector_block))

    def assign_block(num_blocks: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")

    def explode_blocks(num_blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))

    def search(query_table: pa.Table, vector_table: pa.Table) -> pa.Table:
        return _search_blocks(query_table, vector_table, k, is_integral)

    query_groups = queries.select(
        assign_block(grid_rows).alias("row"),
        explode_blocks(grid_cols).alias("column"),
        "*",
    ).groupBy("row", "column")
    vector_groups = vectors.select(
        explode_blocks(grid_rows).alias("row"),
        assign_block(grid_cols).alias("column"),
        "*",
    ).groupBy("row", "column")
    candidates = query_groups.cogroup(vector_groups).applyInArrow(
        search, f"query_id long, vec_id long, score {score_type}"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class DualTreeSearch:
    """Top-k search of ``data`` for each point in ``queries``.

    Results are stored in ``scores`` and ``ids``; unfilled slots score -inf. ``scored`` is the number of inner products
    computed.
    """

    def __init__(self, queries: CoverTree, data: CoverTree, k: int) -> None:
        self.queries, self.data, self.k = queries, data, k
        self.scores = np.full((len(queries.ids), k), -np.inf, queries.points.dtype)
        self.ids = np.zeros(self.scores.shape, np.int64)
        self.scored = 0
        self._norms = np.linalg.norm(data.points, axis=1)
        root = np.zeros(1, int)
        self._score(slice(0, len(queries.ids)), root)
        stack = [(0, root)]
        while stack:
            stack += self._descend(*stack.pop())

    def _descend(
        self, query_node: int, nodes: np.ndarray
    ) -> list[tuple[int, np.ndarray]]:
        """Prune and expand the data ``nodes`` until none remain or they are a level below ``query_node``.

        Returns the (query child, data nodes) pairs left to visit. The centres of ``nodes`` must already have been
        scored against every query under ``query_node``.
        """
        queries, data = self.queries, self.data
        query_slice = slice(
            queries.start[query_node],
            queries.start[query_node] + queries.size[query_node],
        )
        centre = queries.points[query_slice.start]
        query_radius = queries.radius[query_node]
        max_norm = np.linalg.norm(centre) + query_radius
        while True:
            nodes = nodes[data.size[nodes] > 1]
            norms = self._norms[data.start[nodes]]
            radii = data.radius[nodes]
            upper_bounds = (
                data.points[data.start[nodes]] @ centre
                + query_radius * norms
                + max_norm * radii
            )
            nodes = nodes[
                upper_bounds + _TOLERANCE * max_norm * (norms + radii)
                >= self.scores[query_slice, -1].min()
            ]
            if not len(nodes):
                return []
            if (
                queries.size[query_node] > _SMALL_GROUP
                and query_radius > BASE * data.radius[nodes].max() > 0
            ):
                return [
                    (queries.first_child[query_node] + i, nodes)
                    for i in range(queries.children[query_node])
                ]
            new_centres = data.start[
                concat_ranges(data.first_child[nodes] + 1, data.children[nodes] - 1)
            ]
            num_batches = math.ceil(
                len(new_centres) * queries.size[query_node] / _SCORE_BATCH_SIZE
            )
            for batch in np.array_split(new_centres, num_batches):
                self._score(query_slice, batch)
            nodes = concat_ranges(data.first_child[nodes], data.children[nodes])

    def _score(self, query_slice: slice, point_indices: np.ndarray) -> None:
        """Score data points against a slice of queries and merge them into each query's top k."""
        ids = self.data.ids[point_indices]
        new_scores = (
            self.queries.points[query_slice] @ self.data.points[point_indices].T
        )
        new_scores[self.queries.ids[query_slice, None] == ids] = -np.inf
        self.scored += new_scores.size
        scores = np.hstack([self.scores[query_slice], new_scores])
        rows, columns = np.nonzero(
            scores >= np.partition(scores, -self.k, axis=1)[:, [-self.k]]
        )
        ids = np.hstack([self.ids[query_slice], np.broadcast_to(ids, new_scores.shape)])
        scores = scores[rows, columns]
        ids = ids[rows, columns]
        row_starts = np.searchsorted(rows, np.arange(len(new_scores)))
        top_k = np.lexsort((ids, -scores, rows))[
            row_starts[:, None] + np.arange(self.k)
        ]
        self.scores[query_slice], self.ids[query_slice] = scores[top_k], ids[top_k]


def _clean_embeddings(df: DataFrame, dtype: str) -> DataFrame:
    typed_df = df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{dtype}>")
    )
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid_df = typed_df.filter(
        F.col("vec_id").isNotNull()
        & (squared_norm < 2.0 ** (63 if dtype == "long" else 1000))
    )
    return valid_df.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _search_blocks(
    query_table: pa.Table, vector_table: pa.Table, k: int, is_integral: bool
) -> pa.Table:
    score_type = np.int64 if is_integral else np.float64
    if not (len(query_table) and len(vector_table)):
        empty = np.empty(0, np.int64)
        return pa.table(
            {"query_id": empty, "vec_id": empty, "score": empty.astype(score_type)}
        )
    embeddings = pa.concat_arrays(
        [table["embedding"].combine_chunks() for table in (query_table, vector_table)]
    )
    lengths = embeddings.value_lengths().to_numpy()
    points = np.zeros((len(embeddings), lengths.max()))
    points[np.arange(lengths.max()) < lengths[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    if is_integral and np.square(points).sum(1).max() >= 2.0**52:
        # Use extended precision, as float64 cannot represent sums this large exactly.
        points = points.astype(np.longdouble)
    queries = CoverTree.build(
        query_table["vec_id"].to_numpy(), points[: len(query_table)]
    )
    top_k = DualTreeSearch(
        queries,
        CoverTree.build(vector_table["vec_id"].to_numpy(), points[len(query_table) :]),
        k,
    )
    filled = np.nonzero(top_k.scores > -np.inf)
    scores = top_k.scores[filled].astype(score_type)
    return pa.table(
        {
            "query_id": queries.ids[filled[0]],
            "vec_id": top_k.ids[filled],
            "score": scores,
        }
    )
