"""Traverse the ``replaces_no`` graph of reissued waybills to any depth, handling branches and cycles.

A master table has one row per waybill number, so each node has at most one outgoing edge. Paths can therefore
be resolved by pointer jumping: each iteration joins every path to the one that starts at its target, so a
chain of n edges takes log2(n) iterations. Many paths can share a target; both sides of the join are
materialized, so Spark broadcasts a small table and splits the skewed key in a large one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstally.functions.columns import column, total
from crosstally.operators.schemas import union_all
from crosstally.operators.views import FeedView
from crosstally.workspace import CheckpointFn, materialize, scratch_tables


def build_reissue_edges(invoices: FeedView, replaces_col: str) -> DataFrame:
    """Build an edge from ``number`` to ``target`` for each master row that replaces another waybill."""
    edges_df = invoices.rows.select(
        invoices.key_text.alias("number"), column(replaces_col).alias("target")
    )
    return materialize(edges_df.filter(F.col("target").isNotNull()))


def _join_next_path(paths_df: DataFrame, known_paths_df: DataFrame) -> DataFrame:
    """Add an ``onward`` struct with the known path that starts at the row's target, or null if there is none."""
    next_paths_df = known_paths_df.select(
        F.col("number").alias("target"),
        F.struct(*known_paths_df.columns).alias("onward"),
    )
    return paths_df.join(next_paths_df, "target", "left")


def resolve_chains(edges_df: DataFrame) -> DataFrame:
    """Follow the edges from each ``number`` to the end of its chain.

    If ``ended`` is true, ``target`` is the terminal node and ``hops`` the path length. Otherwise the path enters a cycle.
    """
    with scratch_tables(edges_df.sparkSession) as checkpoint:
        return materialize(_run_pointer_jumping(edges_df, checkpoint))


def _run_pointer_jumping(edges_df: DataFrame, checkpoint: CheckpointFn) -> DataFrame:
    active_df = edges_df.withColumns(
        {"hops": F.lit(1).cast("long"), "ended": F.lit(False)}
    )
    resolved_dfs: list[DataFrame] = []
    active_count = edges_df.count()
    while active_count:
        extended_df = checkpoint(
            _join_next_path(active_df, union_all([active_df, *resolved_dfs])).select(
                "number",
                F.coalesce("onward.target", "target").alias("target"),
                (F.col("hops") + F.coalesce("onward.hops", F.lit(0))).alias("hops"),
                F.coalesce("onward.ended", F.lit(True)).alias("ended"),
            )
        )
        resolved_dfs.append(extended_df.filter("ended"))
        active_df = extended_df.filter("NOT ended")
        # While acyclic paths remain, each iteration resolves at least one. If none resolved, the rest all enter cycles.
        previous_count = active_count
        active_count = active_df.count()
        if active_count == previous_count:
            break
    return union_all([active_df, *resolved_dfs])


def _label_cycles(edges_df: DataFrame) -> DataFrame:
    """Label each ``number`` with the smallest node of the cycle it reaches. All edges must lead into cycles.

    ``lowest`` is the smallest node visited so far and ``root`` is the smallest in the latest path segment.
    Once both converge, every such segment lies on a cycle and covers all of it.
    """
    paths_df = edges_df.withColumns(
        {"lowest": F.col("target"), "root": F.lit(None).cast("string")}
    )
    min_node = F.least("lowest", "onward.lowest")
    root = F.col("onward.lowest")
    converged = (min_node == F.col("lowest")) & root.eqNullSafe(F.col("root"))
    next_cols = [
        "number",
        "onward.target",
        min_node.alias("lowest"),
        root.alias("root"),
        converged.alias("steady"),
    ]
    with scratch_tables(edges_df.sparkSession) as checkpoint:
        while True:
            extended_df = checkpoint(
                _join_next_path(paths_df, paths_df).select(next_cols)
            )
            if extended_df.filter("NOT steady").isEmpty():
                return materialize(extended_df.select("number", "root"))
            paths_df = extended_df.drop("steady")


def trace_origins(edges_df: DataFrame, settlements: FeedView) -> DataFrame:
    """Return each reissued waybill's original number, the hop count to it, and whether the original was settled."""
    ended = F.col("ended")
    origins_df = resolve_chains(edges_df).select(
        F.col("number").alias("waybill_no"),
        F.when(ended, F.col("target")).alias("origin_no"),
        F.when(ended, F.col("hops")).cast("int").alias("hops"),
        (~ended).alias("looped"),
    )
    settled_df = settlements.rows.select(settlements.key_text.alias("target"))
    settled_targets_df = materialize(
        settled_df.join(
            edges_df.select("target").distinct(), "target", "left_semi"
        ).distinct()
    )
    return origins_df.join(
        settled_targets_df, F.col("origin_no") == F.col("target"), "left"
    ).select(*origins_df.columns, F.col("target").isNotNull().alias("origin_settled"))


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Return every ``number`` in the graph with a ``root`` that identifies its connected component."""
    paths_df = resolve_chains(edges_df)
    acyclic_df = paths_df.filter("ended").select(
        "number", F.col("target").alias("root")
    )
    member_dfs = [
        acyclic_df,
        acyclic_df.select(F.col("root").alias("number"), "root").distinct(),
    ]
    cyclic_df = paths_df.filter("NOT ended").select("number")
    if not cyclic_df.isEmpty():
        member_dfs.append(
            _label_cycles(edges_df.join(cyclic_df, "number", "left_semi"))
        )
    return union_all(member_dfs)


def reconcile_groups(
    edges_df: DataFrame, settlements: FeedView, invoices: FeedView, amount_col: str
) -> DataFrame:
    """Aggregate both master tables' row counts and amounts per connected component, labelled by its smallest number."""
    members_df = find_connected_components(edges_df)
    for side, view in (("settled", settlements), ("invoiced", invoices)):
        amount_struct = F.struct(column(amount_col).alias("cents")).alias(side)
        members_df = members_df.join(
            view.rows.select(view.key_text.alias("number"), amount_struct),
            "number",
            "left",
        )
    groups_df = members_df.groupBy("root").agg(
        F.min("number").alias("group_no"),
        F.count("*").alias("numbers"),
        F.count("settled").alias("settlements"),
        F.count("invoiced").alias("invoices"),
        total("settled.cents").alias("settled_cents"),
        total("invoiced.cents").alias("invoiced_cents"),
    )
    return groups_df.drop("root")
