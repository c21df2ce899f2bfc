"""Queries that train models on older rows to triage recent ones. Labels of scored rows are never used in training."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosstally.functions.dates import timestamp_ntz_literal
from crosstally.models.linkage import PairProfile, link_gaps
from crosstally.models.outcomes import OutcomeModel
from crosstally.models.pricing import PriceModel, flag_overpriced
from crosstally.operators.reconciliation import NO_DIFFERENCE, find_gap_rows
from crosstally.queries.snapshot import INVOICES, SETTLEMENTS, Snapshot
from crosstally.workspace import checkpoint

_ROUTE_COLUMNS = ["service", "dest_zone"]
_PARCEL_COLUMNS = [*_ROUTE_COLUMNS, "weight_g", "amount_cents"]


def predict_expense_difference(
    spark: SparkSession, snapshot_dir: str, cutoff: datetime = datetime(2026, 1, 1)
) -> DataFrame:
    """Predict the ``probability`` that a settlement has an expense difference, to prioritize review.

    Trains on the labeled master rows before ``cutoff`` and scores the rest, including rows without a status.
    """
    label = (F.col("expense_status") != NO_DIFFERENCE).alias("label")
    master_df = Snapshot(spark, snapshot_dir).master(SETTLEMENTS).rows
    df = checkpoint(
        master_df.select(
            "tracking_no", "settled_on", "seller_id", *_PARCEL_COLUMNS, label
        )
    )
    is_train = F.col("label").isNotNull() & (
        F.col("settled_on") < timestamp_ntz_literal(cutoff)
    )
    price_model = PriceModel.fit(df.filter(is_train & ~F.col("label")), _ROUTE_COLUMNS)
    model = OutcomeModel.fit(
        df.filter(is_train), "label", [*_ROUTE_COLUMNS, "seller_id"], price_model
    )
    return model.score(df.filter(~is_train), "probability").select(
        "tracking_no", "label", "probability"
    )


def predict_gap_risk(
    spark: SparkSession, snapshot_dir: str, cutoff: datetime = datetime(2025, 10, 1)
) -> DataFrame:
    """Predict the ``risk`` that a settlement on or after ``cutoff`` is never invoiced, training on earlier ones.

    ``unmatched`` flags settlements that have no invoice yet.
    """
    snapshot = Snapshot(spark, snapshot_dir)
    waybills_df = snapshot.history(INVOICES).rows.select("waybill_no").distinct()
    joined_df = snapshot.master(SETTLEMENTS).rows.join(
        waybills_df, F.col("tracking_no") == F.col("waybill_no"), "left"
    )
    label = F.col("waybill_no").isNull().alias("unmatched")
    df = checkpoint(
        joined_df.select(
            "tracking_no",
            "settled_on",
            "seller_id",
            "expense_status",
            *_PARCEL_COLUMNS,
            label,
        )
    )
    is_train = F.col("settled_on") < timestamp_ntz_literal(cutoff)
    price_model = PriceModel.fit(df.filter(is_train), _ROUTE_COLUMNS)
    model = OutcomeModel.fit(
        df.filter(is_train),
        "unmatched",
        [*_ROUTE_COLUMNS, "seller_id", "expense_status"],
        price_model,
    )
    return model.score(df.filter(~is_train), "risk").select(
        "tracking_no", "settled_on", "unmatched", "risk"
    )


def flag_overpriced_invoices(
    spark: SparkSession, snapshot_dir: str, cutoff: datetime = datetime(2026, 1, 1)
) -> DataFrame:
    """Predict ``expected_cents`` for each invoice on or after ``cutoff``, using a price model fit on earlier invoices.

    An invoice is ``overpriced`` if its amount exceeds three times the prediction.
    """
    master_df = Snapshot(spark, snapshot_dir).master(INVOICES).rows
    is_train = F.col("invoiced_on") < timestamp_ntz_literal(cutoff)
    scored_df = flag_overpriced(
        master_df.filter(~is_train),
        PriceModel.fit(master_df.filter(is_train), [*_ROUTE_COLUMNS, "carrier"]),
    )
    return scored_df.select(
        "waybill_no", "amount_cents", "expected_cents", "overpriced"
    )


def link_gaps_learned(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Link unmatched settlements and invoices that are likely the same parcel, using exact matches as training data.

    Returns one row per link with its ``confidence`` and ``evidence``. Each gap appears in at most one link.
    """
    masters = Snapshot(spark, snapshot_dir).masters()
    return link_gaps(
        find_gap_rows(*masters, _PARCEL_COLUMNS),
        PairProfile.learn(*masters, _PARCEL_COLUMNS),
    )
