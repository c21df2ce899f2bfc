"""Gap analysis over time and by seller: match rates, aging, backlog, changes per load, rankings and audit samples.

Every window here runs over daily or monthly aggregates, so its size is bounded by the date range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosstally.functions.columns import column, total
from crosstally.functions.months import (
    MONTH_COLUMNS,
    month_label,
    month_number,
    period_label,
)
from crosstally.operators.consolidation import top_per_group
from crosstally.operators.reconciliation import INVOICE_ONLY, MATCHED, SETTLEMENT_ONLY
from crosstally.operators.schemas import union_all
from crosstally.operators.views import FeedView
from crosstally.workspace import checkpoint

# Inclusive upper bound, in days, of each aging bucket except the open-ended one.
AGE_LIMITS = (30, 60, 90)


def match_rates(ledger_df: DataFrame) -> DataFrame:
    """Compute match rates per feed and month, counting matches in an earlier, the same or a later month."""
    month_pairs = ledger_df.groupBy(
        month_number("settled_on").alias("settlements"),
        month_number("invoiced_on").alias("invoices"),
    )
    feed_structs = [
        F.struct(
            F.lit(feed).alias("feed"),
            F.col(feed).alias("own"),
            F.col(other_feed).alias("other"),
        )
        for feed, other_feed in (
            ("settlements", "invoices"),
            ("invoices", "settlements"),
        )
    ]
    feed_month = F.col("own")
    match_month = F.col("other")
    row_count = F.col("count")
    return (
        month_pairs.count()
        .select(F.inline(F.array(*feed_structs)), row_count)
        .filter(feed_month.isNotNull())
        .groupBy(
            "feed",
            F.floor(feed_month / 12).cast("int").alias("year"),
            (feed_month % 12 + 1).alias("month"),
        )
        .agg(
            total(row_count).alias("n"),
            total(F.when(match_month < feed_month, row_count)).alias("matched_earlier"),
            total(F.when(match_month == feed_month, row_count)).alias("matched_same"),
            total(F.when(match_month > feed_month, row_count)).alias("matched_later"),
            total(F.when(match_month.isNull(), row_count)).alias("unmatched"),
        )
        .withColumn("match_rate", (F.col("n") - F.col("unmatched")) / F.col("n"))
    )


def age_gaps(ledger_df: DataFrame) -> DataFrame:
    """Count open gaps and sum their amounts by aging bucket, as of the latest date in either ledger."""
    daily_df = ledger_df.groupBy(
        F.col("state").alias("gap"),
        F.greatest("settled_on", "invoiced_on").cast("date").alias("day"),
    ).agg(
        F.count("*").alias("n"),
        total(F.coalesce("settled_cents", "invoiced_cents")).alias("amount_cents"),
    )
    aged_df = daily_df.withColumn(
        "age", F.datediff(F.max("day").over(Window.partitionBy()), "day")
    )
    bucket_starts = (0, *(limit + 1 for limit in AGE_LIMITS))
    bucket_labels = (
        F.when(F.col("age") <= limit, f"{start}-{limit}")
        for start, limit in zip(bucket_starts, AGE_LIMITS)
    )
    return (
        aged_df.filter(F.col("gap") != MATCHED)
        .groupBy(
            "gap",
            F.coalesce(*bucket_labels, F.lit(f"{bucket_starts[-1]}+")).alias("bucket"),
        )
        .agg(
            total("n").alias("n"),
            total("amount_cents").alias("amount_cents"),
            F.max("age").alias("oldest_days"),
        )
    )


def compute_monthly_backlog(settlements: FeedView, invoices: FeedView) -> DataFrame:
    """Count gaps opened, closed and still open in every month of two histories, including months with no activity.

    A gap opens in the month its key first appears in one ledger, and closes when it first appears in the other.
    """
    key_months_df = union_all(
        view.rows.select(
            view.key_text.alias("key"), month_number(column(view.feed.date)).alias(side)
        )
        for side, view in (("settled", settlements), ("invoiced", invoices))
    )
    per_key_df = key_months_df.groupBy("key").agg(
        F.min("settled").alias("settled"),
        F.min("invoiced").alias("invoiced"),
        F.max(F.coalesce("settled", "invoiced")).alias("last"),
    )
    cohorts_df = per_key_df.groupBy("settled", "invoiced").agg(
        F.count("*").alias("n"), F.max("last").alias("last")
    )

    def build_event(
        gap_type: Column, month: Column, opened: Column, closed: Column
    ) -> Column:
        return F.struct(
            gap_type.alias("gap"),
            month.alias("month"),
            opened.alias("opened"),
            closed.alias("closed"),
        )

    settled_month = F.col("settled")
    invoiced_month = F.col("invoiced")
    zero = F.lit(0).cast("long")
    first_month = F.least(settled_month, invoiced_month)
    is_settled_first = settled_month.eqNullSafe(first_month)
    gap_type = F.when(is_settled_first, SETTLEMENT_ONLY).otherwise(INVOICE_ONLY)
    gap_count = F.when(settled_month == invoiced_month, zero).otherwise(F.col("n"))
    events = [
        build_event(gap_type, first_month, gap_count, zero),
        build_event(
            gap_type,
            F.when(is_settled_first, invoiced_month).otherwise(settled_month),
            zero,
            gap_count,
        ),
    ]
    # Add zero-count events so that both gap types span the full date range.
    boundary_months = (first_month, F.col("last"))
    events += [
        build_event(F.lit(name), boundary, zero, zero)
        for name in (SETTLEMENT_ONLY, INVOICE_ONLY)
        for boundary in boundary_months
    ]
    monthly_df = (
        cohorts_df.select(F.inline(F.array(*events)))
        .filter(F.col("month").isNotNull())
        .groupBy("gap", "month")
        .agg(total("opened").alias("opened"), total("closed").alias("closed"))
    )
    window = Window.partitionBy("gap").orderBy("month")
    month = F.col("month")
    balances_df = monthly_df.withColumns(
        {
            "open_at_end": F.sum(F.col("opened") - F.col("closed")).over(window),
            "quiet_until": F.coalesce(F.lead(month).over(window) - 1, month),
        }
    )
    return balances_df.withColumn(
        "shown", F.explode(F.sequence(month, "quiet_until"))
    ).select(
        "gap",
        month_label(F.col("shown")).alias("period"),
        *(
            F.when(F.col("shown") == month, F.col(name)).otherwise(0).alias(name)
            for name in ("opened", "closed")
        ),
        "open_at_end",
    )


def find_gap_changes(
    stored_settlements: FeedView,
    stored_invoices: FeedView,
    new_settlements: FeedView,
    new_invoices: FeedView,
) -> DataFrame:
    """Return the gaps that a load opens or closes, using a single pre-aggregated shuffle of all keys."""
    sources = {
        "was_settled": stored_settlements,
        "was_invoiced": stored_invoices,
        "gets_settled": new_settlements,
        "gets_invoiced": new_invoices,
    }
    source_bits_df = union_all(
        view.rows.select(
            view.key_text.alias("shipment_no"), F.lit(1 << bit).alias("seen")
        )
        for bit, view in enumerate(sources.values())
    )
    flags = {
        name: F.col("seen").bitwiseAND(1 << bit) != 0
        for bit, name in enumerate(sources)
    }
    is_settled = flags["was_settled"] | flags["gets_settled"]
    is_invoiced = flags["was_invoiced"] | flags["gets_invoiced"]
    gap_before = flags["was_settled"] != flags["was_invoiced"]
    gap_after = is_settled != is_invoiced
    is_settlement_only = F.when(gap_after, is_settled).otherwise(flags["was_settled"])
    return (
        source_bits_df.groupBy("shipment_no")
        .agg(F.bit_or("seen").alias("seen"))
        .filter(gap_before != gap_after)
        .select(
            "shipment_no",
            F.when(is_settlement_only, SETTLEMENT_ONLY)
            .otherwise(INVOICE_ONLY)
            .alias("gap"),
            F.when(gap_after, "opened").otherwise("closed").alias("change"),
        )
    )


def rank_sellers(settlement_gaps_df: DataFrame, top_n: int) -> DataFrame:
    """Return each month's ``top_n`` sellers by total amount in the given settlements; ties go to the smaller ID."""
    per_seller_df = (
        settlement_gaps_df.filter(F.col("seller_id").isNotNull())
        .groupBy(*MONTH_COLUMNS, "seller_id")
        .agg(F.count("*").alias("n"), total("amount_cents").alias("amount_cents"))
    )
    ranked_df = top_per_group(
        per_seller_df,
        MONTH_COLUMNS,
        [F.desc("amount_cents"), F.asc("seller_id")],
        top_n,
        "place",
    )
    return ranked_df.select(*MONTH_COLUMNS, "place", "seller_id", "n", "amount_cents")


def sample_gaps_for_audit(gaps_df: DataFrame, samples_per_stratum: int) -> DataFrame:
    """Return a deterministic sample stratified by gap type and month, with a ``weight`` for extrapolating findings.

    The keys with the smallest SHA-256 digests are selected, so an auditor can reproduce the sample with any tool.
    """
    stratum_cols = ["gap", "period"]
    population_df = checkpoint(
        gaps_df.select("gap", period_label().alias("period"), "shipment_no")
    )
    sizes_df = population_df.groupBy(*stratum_cols).agg(
        F.count("*").alias("stratum_size")
    )
    sample_df = top_per_group(
        population_df,
        stratum_cols,
        [F.sha2("shipment_no", 256)],
        samples_per_stratum,
        "_draw",
    ).drop("_draw")
    stratum_size = F.col("stratum_size")
    return sample_df.join(sizes_df, stratum_cols).withColumn(
        "weight", stratum_size / F.least(stratum_size, F.lit(samples_per_stratum))
    )
