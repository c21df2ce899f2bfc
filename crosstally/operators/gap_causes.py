"""Separate the gaps between two ledgers that are caused by join key mismatches from those that need investigation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstally.functions.columns import total
from crosstally.functions.months import MONTH_COLUMNS
from crosstally.operators import key_repair, reissues
from crosstally.operators.reconciliation import SETTLEMENT_ONLY, find_gap_rows
from crosstally.operators.schemas import union_all
from crosstally.operators.views import FeedView
from crosstally.session import run_concurrently
from crosstally.workspace import checkpoint

# Ordered by decreasing confidence. A gap with several causes is attributed to the first.
CAUSES = ("reissued", "damaged_key", "mistyped_key")


def gaps_by_cause(
    settlements: FeedView, invoices: FeedView, amount_col: str, replaces_col: str
) -> DataFrame:
    """Count the gaps between two masters and sum their amounts by gap type, month and ``cause``.

    The cause is one of `CAUSES` or ``unexplained``. A key is ``reissued`` if its reissue chain leads to a settled
    number, or if it is the settled number that an invoice's chain leads to. It is damaged or mistyped if
    `key_repair` matches it to a gap in the other ledger.
    """
    gaps_df = checkpoint(find_gap_rows(settlements, invoices, [amount_col]))
    unmatched_df = gaps_df.select(
        F.col("shipment_no").alias("key"),
        (F.col("gap") == SETTLEMENT_ONLY).alias("settled"),
    )

    def match_reissued_keys() -> DataFrame:
        origins_df = reissues.trace_origins(
            reissues.build_reissue_edges(invoices, replaces_col), settlements
        )
        return origins_df.filter("origin_settled").withColumnRenamed(
            "origin_no", "tracking_no"
        )

    matches_by_cause = run_concurrently(
        gaps_df.sparkSession,
        match_reissued_keys,
        lambda: key_repair.match_normalized_keys(unmatched_df),
        lambda: key_repair.match_keys_one_edit_apart(unmatched_df),
    )
    exploded_key = F.explode(F.array("tracking_no", "waybill_no")).alias("shipment_no")
    candidates_df = union_all(
        matches_df.select(exploded_key, F.lit(rank).alias("rank"))
        for rank, matches_df in enumerate(matches_by_cause)
    )
    cause = F.coalesce(F.get(F.lit(list(CAUSES)), "rank"), F.lit("unexplained"))
    return (
        gaps_df.join(
            candidates_df.groupBy("shipment_no").agg(F.min("rank").alias("rank")),
            "shipment_no",
            "left",
        )
        .groupBy("gap", *MONTH_COLUMNS, cause.alias("cause"))
        .agg(F.count("*").alias("n"), total(amount_col).alias(amount_col))
    )
