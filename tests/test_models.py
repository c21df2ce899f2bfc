"""Tests for the trained models, evaluated on held-out data."""

import hashlib
import itertools
import math
import statistics
from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from crosstally.models.linkage import PairProfile, link_gaps
from crosstally.models.outcomes import OutcomeModel
from crosstally.models.pricing import PriceModel, flag_overpriced
from crosstally.queries import predictions
from crosstally.queries.definitions import with_ctes
from crosstally.queries.snapshot import Snapshot
from tests.support import snapshots
from tests.support.tables import (
    to_multiset,
    parametrize_queries,
    make_df,
    shuffled_bytes,
    to_tuples,
)

SNAPSHOTS = ("awkward", "medium", "empty")


def area_under_roc(labels_and_scores):
    scores_pdf = pd.DataFrame(labels_and_scores, columns=["outcome", "score"])
    positives = scores_pdf["outcome"].sum()
    rank_sum = scores_pdf["score"].rank()[scores_pdf["outcome"]].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (
        positives * (len(scores_pdf) - positives)
    )


@parametrize_queries(predictions.predict_expense_difference, *SNAPSHOTS)
def test_every_recent_or_unlabelled_settlement_gets_a_probability(answer, sql):
    expected_sql = """SELECT tracking_no, expense_status <> 'No Difference' FROM settlement_master
                  WHERE expense_status IS NULL OR settled_on >= '2026-01-01'"""
    assert to_multiset(answer.select(["tracking_no", "label"])) == to_multiset(
        sql(with_ctes(expected_sql)).fetchall()
    )
    assert all(
        0 <= probability <= 1 for probability in answer["probability"].to_pylist()
    )


@parametrize_queries(predictions.predict_expense_difference, "medium")
def test_expense_difference_auc_exceeds_threshold(answer):
    assert (
        area_under_roc(
            [
                (label, score)
                for _, label, score in to_tuples(answer)
                if label is not None
            ]
        )
        > 0.9
    )


@parametrize_queries(predictions.predict_gap_risk, *SNAPSHOTS)
def test_every_recent_settlement_gets_a_risk_score(answer, sql):
    expected_sql = """SELECT tracking_no, settled_on, tracking_no NOT IN (SELECT waybill_no FROM invoice_history)
                  FROM settlement_master WHERE settled_on >= '2025-10-01'"""
    assert to_multiset(answer.drop_columns("risk")) == to_multiset(
        sql(with_ctes(expected_sql)).fetchall()
    )
    assert all(0 <= risk <= 1 for risk in answer["risk"].to_pylist())


@parametrize_queries(predictions.predict_gap_risk, "medium")
def test_gap_risk_auc_exceeds_threshold(answer):
    assert (
        area_under_roc(
            [
                (is_gap, risk)
                for _, date, is_gap, risk in to_tuples(answer)
                if date.year < 2026
            ]
        )
        > 0.6
    )


@parametrize_queries(predictions.flag_overpriced_invoices, *SNAPSHOTS)
def test_every_recent_invoice_gets_a_predicted_price(answer, sql):
    expected_sql = "SELECT waybill_no, amount_cents FROM invoice_master WHERE invoiced_on >= '2026-01-01'"
    assert to_multiset(answer.select(["waybill_no", "amount_cents"])) == to_multiset(
        sql(with_ctes(expected_sql)).fetchall()
    )
    for _, amount, price, overpriced in to_tuples(answer):
        assert 0 < price < math.inf
        assert overpriced == (amount is not None and amount > 3 * price)


@parametrize_queries(predictions.flag_overpriced_invoices, "medium")
def test_median_price_error_is_below_five_percent(answer):
    relative_errors = [
        abs(price - amount) / amount
        for _, amount, price, _ in to_tuples(answer)
        if (amount or 0) > 0
    ]
    assert statistics.median(relative_errors) < 0.05


def test_price_for_unseen_and_missing_features_stays_within_training_range(spark):
    schema = "service string, weight_g long, amount_cents long"
    train_rows = [
        (service, grams, base + grams)
        for service, base in (("a", 100), ("b", 900))
        for grams in range(100, 5000, 70)
    ]
    model = PriceModel.fit(make_df(spark, schema, train_rows), ["service"])
    test_rows = [
        ("a", 1000, 3500),
        ("b", 1000, 3500),
        ("new", 1000, None),
        (None, None, 0),
        ("a", 2**62, -1),
        ("b", -5, 1),
    ]
    scored_rows = to_tuples(flag_overpriced(make_df(spark, schema, test_rows), model))
    assert [row[3] for row in scored_rows[:2]] == pytest.approx([1100, 1900], rel=0.06)
    assert scored_rows[0][3] < scored_rows[2][3] < scored_rows[1][3]
    assert all(199 < price < 5900 for *_, price, _ in scored_rows)
    assert [row[4] for row in scored_rows] == [True, False, False, False, False, False]


@parametrize_queries(
    [predictions.predict_expense_difference, predictions.flag_overpriced_invoices],
    "small",
)
def test_scores_have_no_target_leakage(spark, tmp_path, query, answer, sql):
    status_expr = "if(settled_on >= '2026-01-01', 'Overcharged', expense_status) AS expense_status"
    amount_expr = "if(invoiced_on >= '2026-01-01', 1, amount_cents) AS amount_cents"
    modified_tables = {
        "settlement_history": sql(
            f"SELECT * REPLACE ({status_expr}) FROM settlement_history"
        ).fetchall(),
        "invoice_history": sql(
            f"SELECT * REPLACE ({amount_expr}) FROM invoice_history"
        ).fetchall(),
    }
    rescored_df = query(spark, snapshots.write(tmp_path, modified_tables))
    assert {row[0]: row[2] for row in to_tuples(rescored_df)} == pytest.approx(
        {row[0]: row[2] for row in to_tuples(answer)}
    )


@parametrize_queries(predictions.link_gaps_learned, *SNAPSHOTS)
def test_gaps_are_linked_one_to_one(answer, sql):
    gaps = dict(sql(with_ctes("SELECT shipment_no, gap FROM all_gaps")).fetchall())
    for tracking_no, waybill_no, confidence, _ in to_tuples(answer):
        assert (gaps.pop(tracking_no), gaps.pop(waybill_no)) == (
            "settlement_only",
            "invoice_only",
        )
        assert 0.5 < confidence <= 1


@pytest.mark.parametrize("snapshot", ["medium"])
def test_linkage_recovers_pairs_with_masked_join_keys(spark, tmp_path, sql):
    def hash_key(key):
        return hashlib.md5(key.encode()).hexdigest()

    settlements, invoices = (
        sql(f"FROM {side}_history").fetchall() for side in ("settlement", "invoice")
    )
    matched_keys = {row[0] for row in settlements} & {row[0] for row in invoices}
    masked_keys = {key: hash_key(key) for key in matched_keys if hash_key(key) < "1"}
    orphan_keys = {key for key in matched_keys if hash_key(key) > "f"}
    tables = {
        "settlement_history": settlements,
        "invoice_history": [
            (masked_keys.get(key, key), *rest)
            for key, *rest in invoices
            if key not in orphan_keys
        ],
    }
    links = to_tuples(
        predictions.link_gaps_learned(spark, snapshots.write(tmp_path, tables))
    )
    is_correct = [
        masked_keys[tracking_no] == waybill_no
        for tracking_no, waybill_no, *_ in links
        if tracking_no in masked_keys
    ]
    assert sum(is_correct) > 0.95 * len(is_correct)
    assert sum(is_correct) > 0.8 * len(masked_keys)
    assert sum(tracking_no in orphan_keys for tracking_no, *_ in links) < 0.05 * len(
        orphan_keys
    )


def test_large_block_of_ambiguous_candidates_stays_unlinked(spark):
    gaps_df = spark.range(30_000).select(
        F.when(F.col("id") % 2 == 0, "settlement_only")
        .otherwise("invoice_only")
        .alias("gap"),
        F.md5(F.col("id").cast("string")).alias("shipment_no"),
        F.lit(datetime(2026, 3, 15).date()).alias("business_date"),
        F.when(F.col("id") < 20_000, F.floor(F.col("id") / 2))
        .otherwise(-1)
        .alias("weight_g"),
    )
    links_df = link_gaps(
        gaps_df, PairProfile({("weight_g",): 0.99, (): 0.01}, {0: 1.0})
    )
    weights = dict(to_tuples(gaps_df.select("shipment_no", "weight_g")))
    linked_weights = [
        (weights[tracking_no], weights[waybill_no])
        for tracking_no, waybill_no, *_ in to_tuples(links_df)
    ]
    assert sorted(linked_weights) == [(weight, weight) for weight in range(10_000)]


def make_mistyped_pairs(spark, num_pairs):
    """Return same-parcel gap pairs whose keys differ in the last character, and a profile of all agreement patterns."""
    cardinalities = {"service": 3, "zone": 8, "grams": 500, "cents": 5_000}
    gaps_df = spark.range(2 * num_pairs, numPartitions=2).selectExpr(
        "if(id % 2 = 0, 'settlement_only', 'invoice_only') AS gap",
        "concat(left(md5(string(id div 2)), 11), id % 2) AS shipment_no",
        "make_date(2026, 1 + (id div 2) % 3 + int(id % 10 = 1), 1) AS business_date",
        *(
            f"if(hash(id, {n}) % 9 = 0, null, pmod(hash(id div 2, {n}), {n})) AS {name}"
            for name, n in cardinalities.items()
        ),
    )
    patterns = [
        columns
        for size in range(len(cardinalities) + 1)
        for columns in itertools.combinations(cardinalities, size)
    ]
    return gaps_df, PairProfile(
        {columns: i / 136 for i, columns in enumerate(patterns, 1)}, {0: 0.8, 1: 0.2}
    )


def test_gaps_are_not_shuffled_once_per_blocking_rule(spark):
    gaps_df, profile = make_mistyped_pairs(spark, 2_000)
    assert (
        0
        < shuffled_bytes(spark, lambda: link_gaps(gaps_df, profile).collect())
        < 1_500 * gaps_df.count()
    )


def test_links_do_not_depend_on_block_size_limit(spark):
    gaps_df, profile = make_mistyped_pairs(spark, 300)
    baseline, *other_results = (
        to_multiset(link_gaps(gaps_df, profile, max_block_rows))
        for max_block_rows in (0, 20, 1_000)
    )
    assert len(baseline) > 250 and other_results == [baseline] * 2


def test_rare_agreement_patterns_keep_their_own_frequency(spark, snapshot_folders):
    masters = Snapshot(spark, snapshot_folders["medium"]).masters()
    frequencies = PairProfile.learn(
        *masters, ["service", "dest_zone", "weight_g", "amount_cents"]
    ).agreements
    assert sum(frequencies.values()) == pytest.approx(1, abs=0.001)
    assert (
        min(frequency for columns, frequency in frequencies.items() if columns) < 0.005
    )


@parametrize_queries(predictions.predict_gap_risk, "small")
def test_gap_risk_has_no_target_leakage(spark, tmp_path, query, answer, sql):
    recent_keys_sql = (
        "SELECT tracking_no FROM settlement_history WHERE settled_on >= '2025-10-01'"
    )
    modified_tables = {
        "settlement_history": sql("FROM settlement_history").fetchall(),
        "invoice_history": sql(
            f"FROM invoice_history WHERE waybill_no NOT IN ({recent_keys_sql})"
        ).fetchall(),
    }
    rescored_rows = to_tuples(query(spark, snapshots.write(tmp_path, modified_tables)))
    assert all(row[2] for row in rescored_rows)
    assert {row[0]: row[3] for row in rescored_rows} == pytest.approx(
        {row[0]: row[3] for row in to_tuples(answer)}
    )


def test_price_model_handles_high_cardinality_zones_and_carriers(spark):
    cardinalities = {"service": 3, "zone": 200, "carrier": 200, "grams": 5_000}
    feature_exprs = (
        f"pmod(hash(id, '{name}'), {n}) AS {name}" for name, n in cardinalities.items()
    )
    df = spark.range(44_000).selectExpr("id", *feature_exprs)
    price_expr = "bigint((300 + 200 * service + grams / 4) * pow(1.012, zone) * pow(1.006, carrier)) AS amount_cents"
    df = df.selectExpr("*", "grams + 50 AS weight_g", price_expr)
    model = PriceModel.fit(df.where("id < 40000"), ["service", "zone", "carrier"])
    holdout_df = flag_overpriced(df.where("id >= 40000"), model)
    metric_exprs = [
        "median(abs(expected_cents / amount_cents - 1))",
        "count_if(overpriced)",
    ]
    median_error, flagged_count = holdout_df.selectExpr(metric_exprs).first()
    assert median_error < 0.02 and flagged_count == 0


def test_outcome_model_handles_high_cardinality_seller_ids(spark):
    parcel_exprs = ["'air' AS service", "100L AS weight_g", "500L AS amount_cents"]
    df = spark.range(1_020_000).selectExpr(
        "id", "id % 200000 AS seller_id", *parcel_exprs
    )
    df = df.selectExpr(
        "*", "pmod(hash(id), 10) < if(pmod(hash(seller_id, 1), 4) = 0, 9, 1) AS bad"
    )
    train_df = df.where("id < 1000000")
    model = OutcomeModel.fit(
        train_df, "bad", ["service", "seller_id"], PriceModel.fit(train_df, ["service"])
    )
    assert (
        area_under_roc(
            to_tuples(
                model.score(df.where("id >= 1000000"), "chance").select("bad", "chance")
            )
        )
        > 0.83
    )
