"""One-to-one linkage of unmatched settlements and invoices, trained on exactly matched pairs.

Implements probabilistic record linkage (Fellegi and Sunter, 1969) without enumerating pairs. A *rule*
specifies what two records agree on: a blocking key (the ``clue`` column) and a set of attributes. Records
with equal values under a rule form a *cell*. Within a cell, the pairs with the same settlement month and
invoice month form a *match group* and share one likelihood ratio, so each record's evidence can be summed
from counts, regardless of cell size. Only a pair that is unique in its group can outweigh all competing
pairs, so only those pairs are candidates.

A record belongs to dozens of cells, but these nest in a few *blocks*: the records that share a blocking key or,
for oversized blocks, the key and one attribute. A record is shuffled once per block, and a single task scores
that block's cells. Only blocks that are still oversized after splitting are aggregated across tasks.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosstally.functions.columns import (
    all_of,
    array_literal,
    column,
    quote_identifier,
    total,
)
from crosstally.functions.months import month_number
from crosstally.functions.text import normalize_key
from crosstally.operators.reconciliation import (
    MATCHED,
    SETTLEMENT_ONLY,
    full_outer_join_masters,
)
from crosstally.operators.schemas import union_all
from crosstally.operators.views import FeedView
from crosstally.workspace import checkpoint, materialize

# The part of a corrupted key that may still match: the full normalized key, either half, or none of it.
BLOCKING_KEYS = ("whole_key", "first_half", "second_half", "no_key")

# Maximum number of records in a block scored by a single task.
BLOCK_ROWS = 20_000

# Target number of records per bucket. A bucket holds complete blocks and is scored by one task.
_BUCKET_ROWS = 60_000

# ``mass`` is the sum of likelihood ratios for a record or candidate pair under the blocking key of ``rule``. For a
# pair, ``rule`` is its strongest rule with that key and ``ratio`` is that rule's likelihood ratio.
_WEIGHTS_SCHEMA = "shipment_no string, settled boolean, paired boolean, partner string, rule int, ratio double, mass double"

_MATCH_GROUP_COLUMNS = ["cell", "settled_at", "invoiced_at"]
_ESTIMATION_TOLERANCE = 1e-3


class MatchRule(NamedTuple):
    """A blocking key and agreement pattern, with the pattern's ``share`` of the true matches that have that key."""

    clue: str
    attributes: tuple[str, ...]
    share: float

    def __str__(self) -> str:
        return ", ".join(
            self.attributes if self.clue == "no_key" else (self.clue, *self.attributes)
        )


@dataclass(frozen=True)
class PairProfile:
    """Distributions of attribute agreement and invoice delay among true matches.

    Attributes:
        agreements: Fraction of true matches by the exact set of attributes they agree on.
        delays: Fraction of true matches by the number of months from settlement to invoice.
    """

    agreements: Mapping[tuple[str, ...], float]
    delays: Mapping[int, float]

    @classmethod
    def learn(
        cls, settlements: FeedView, invoices: FeedView, attributes: Sequence[str]
    ) -> PairProfile:
        """Estimate both distributions from all pairs whose keys match exactly."""

        def column_pair(settlement_col: str, invoice_col: str) -> tuple[Column, Column]:
            return F.col(f"settlement.{quote_identifier(settlement_col)}"), F.col(
                f"invoice.{quote_identifier(invoice_col)}"
            )

        settlement_date, invoice_date = column_pair(
            settlements.feed.date, invoices.feed.date
        )
        agreement_exprs = [
            left == right
            for left, right in (column_pair(name, name) for name in attributes)
        ]
        matched_df = full_outer_join_masters(settlements, invoices).where(
            F.col("_state") == MATCHED
        )
        patterns_df = matched_df.groupBy(
            month_number(invoice_date) - month_number(settlement_date), *agreement_exprs
        ).count()
        agreement_counts = Counter()
        delay_counts = Counter()
        for delay, *agreement_flags, n in patterns_df.collect():
            agreement_counts[
                tuple(
                    name
                    for name, is_equal in zip(attributes, agreement_flags)
                    if is_equal
                )
            ] += n
            delay_counts[delay] += n
        num_pairs = delay_counts.total()
        shares = {names: n / num_pairs for names, n in sorted(agreement_counts.items())}
        # Give the empty agreement pattern a nonzero probability, even if it was never observed.
        shares.setdefault((), 1 / (num_pairs + 1))
        return cls(
            shares,
            {delay: n / num_pairs for delay, n in sorted(delay_counts.items())}
            or {0: 1.0},
        )

    @property
    def rules(self) -> list[MatchRule]:
        """The match rules. ``whole_key`` requires no matching attributes, and ``no_key`` requires at least one."""
        candidate_rules = (
            MatchRule(key, *agreement)
            for key in BLOCKING_KEYS[1:]
            for agreement in self.agreements.items()
        )
        return [
            MatchRule("whole_key", (), 1.0),
            *(
                rule
                for rule in candidate_rules
                if rule.attributes or rule.clue != "no_key"
            ),
        ]


class _ChanceMatchRates(NamedTuple):
    """The chance match rate of singleton invoices per rule, and the fraction of all invoices in each month."""

    coincidence: list[float]
    month_shares: dict[int, float]


def link_gaps(
    gaps_df: DataFrame, profile: PairProfile, max_block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return the pairs of unmatched rows whose match probability (``confidence``) exceeds 0.5.

    A link must outweigh all competing pairs of both its records combined, so each record is linked at most once.
    ``evidence`` lists what the pair agrees on under its strongest rule. ``max_block_rows`` affects how the work
    is distributed, not the result.
    """
    attributes = dict.fromkeys(
        name for rule in profile.rules for name in rule.attributes
    )
    records_df = materialize(
        gaps_df.select(
            "shipment_no",
            (F.col("gap") == SETTLEMENT_ONLY).alias("settled"),
            month_number("business_date").alias("at"),
            *(column(name).alias(f"_{name}") for name in attributes),
        )
    )
    weights_df = _compute_match_weights(records_df, profile, max_block_rows)

    # A record's evidence per blocking key is the sum of the likelihood ratios of all its possible matches.
    blocking_key = _lookup_by_rule([rule.clue for rule in profile.rules])
    evidence_aggs = (
        total(F.when(blocking_key == name, F.col("mass"))).alias(name)
        for name in BLOCKING_KEYS
    )
    evidence_df = checkpoint(
        weights_df.where("NOT paired")
        .groupBy("shipment_no", "settled")
        .agg(*evidence_aggs)
    )
    prior = _estimate_prior(
        evidence_df.where("settled"), records_df.where("settled").count()
    )
    likelihoods_df = evidence_df.select("shipment_no", _mixture_likelihood(prior))

    rule_prior = _lookup_by_rule([prior[rule.clue] for rule in profile.rules])
    best_rule = F.max_by("rule", F.struct(F.col("ratio") * rule_prior, "rule"))
    candidates_df = (
        weights_df.where("paired")
        .withColumnsRenamed({"shipment_no": "tracking_no", "partner": "waybill_no"})
        .join(likelihoods_df.toDF("tracking_no", "settlement_claims"), "tracking_no")
        .groupBy("tracking_no", "waybill_no", "settlement_claims")
        .agg(F.sum(F.col("mass") * rule_prior).alias("weight"), best_rule.alias("rule"))
        # Prune pairs already outweighed on the settlement side to avoid shuffling them for the invoice join.
        .where("2 * weight >= settlement_claims")
        .join(likelihoods_df.toDF("waybill_no", "invoice_claims"), "waybill_no")
    )
    normalizer = (
        (1 - sum(prior.values()))
        + F.col("settlement_claims")
        + F.col("invoice_claims")
        - F.col("weight")
    )
    return candidates_df.select(
        "tracking_no",
        "waybill_no",
        F.least(F.col("weight") / normalizer, F.lit(1.0)).alias("confidence"),
        _lookup_by_rule([str(rule) for rule in profile.rules]).alias("evidence"),
    ).where("confidence > 0.5")


def _lookup_by_rule(values: list) -> Column:
    return F.get(F.lit(values), "rule")


def _lookup(mapping: Mapping[int, float], key: Column) -> Column:
    map_col = F.create_map(
        *(F.lit(part) for entry in mapping.items() for part in entry)
    )
    return F.try_element_at(map_col.cast("map<int, double>"), key.cast("int"))


def _attribute(name: str) -> Column:
    return column(f"_{name}")


def _mixture_likelihood(prior: Mapping[str, float]) -> Column:
    return sum(
        (F.col(key) * probability for key, probability in prior.items()), F.lit(0.0)
    )


def _compute_match_weights(
    records_df: DataFrame, profile: PairProfile, max_block_rows: int
) -> DataFrame:
    """Compute record and pair weights as `_WEIGHTS_SCHEMA` rows. Each may have several additive rows per blocking key."""
    rules = profile.rules
    ranked_attributes = _rank_attributes_by_cardinality(records_df, profile.rules)
    blocks_df = _assign_blocks(records_df, ranked_attributes, max_block_rows)
    small_df = blocks_df.where("NOT crowded")
    oversized_df = _assign_cells(blocks_df.where("crowded"), rules, ranked_attributes)
    num_buckets = max(1, math.ceil(small_df.count() / _BUCKET_ROWS))

    def bucket_and_assign_cells(df: DataFrame) -> DataFrame:
        bucketed_df = df.withColumn(
            "bucket", F.pmod("block", F.lit(num_buckets)).cast("int")
        ).drop("block")
        return _assign_cells(
            bucketed_df.repartitionById(num_buckets, "bucket"), rules, ranked_attributes
        )

    counts_df = materialize(_count_cells(oversized_df))
    invoice_count_dfs = [
        bucket_and_assign_cells(small_df.where("NOT settled"))
        .groupBy("bucket", "rule", "cell")
        .agg(F.count("*").alias("invoices")),
        counts_df.groupBy("rule", "cell").agg(F.sum("invoices").alias("invoices")),
    ]
    chance_rates = _estimate_chance_match_rates(
        records_df, union_all(invoice_count_dfs), len(rules)
    )
    match_groups_df = materialize(_meetings(counts_df, profile, chance_rates))
    small_weights_df = (
        bucket_and_assign_cells(small_df)
        .groupBy("bucket")
        .applyInPandas(
            lambda pdf: _compute_cell_weights(pdf, profile, chance_rates),
            _WEIGHTS_SCHEMA,
        )
    )
    return materialize(
        union_all(
            [
                small_weights_df,
                _compute_match_group_weights(oversized_df, match_groups_df),
            ]
        )
    )


def _rank_attributes_by_cardinality(
    records_df: DataFrame, rules: Sequence[MatchRule]
) -> list[str]:
    attributes = sorted({name for rule in rules for name in rule.attributes})
    cardinalities = records_df.agg(
        F.array(*(F.approx_count_distinct(_attribute(name)) for name in attributes))
    ).first()[0]
    return [name for _, name in sorted(zip(cardinalities, attributes), reverse=True)]


def _assign_blocks(
    records_df: DataFrame, ranked_attributes: Sequence[str], max_block_rows: int
) -> DataFrame:
    """Return one row per record and ``block``, with the blocking key, its value and an oversized flag (``crowded``).

    An oversized block is split once by each of ``ranked_attributes``, and also kept whole for the rule without attributes.
    ``split`` numbers these from 1, and is 0 for a block that covers all rules of its blocking key.
    """

    def flag_oversized_blocks(df: DataFrame) -> DataFrame:
        oversized_df = materialize(
            df.groupBy("block").count().where(F.col("count") > max_block_rows)
        )
        return (
            df.join(oversized_df, "block", "left")
            .withColumn("crowded", F.col("count").isNotNull())
            .drop("count")
        )

    key = F.col("whole_key")
    half_length = F.greatest((F.length(key) / 2).cast("int"), F.lit(1))
    blocking_keys = F.posexplode(
        F.array(key, F.left(key, half_length), F.right(key, half_length), F.lit(""))
    ).alias("clue", "clue_value")
    blocks_df = flag_oversized_blocks(
        records_df.withColumn(
            "whole_key", F.nullif(normalize_key(F.col("shipment_no")), F.lit(""))
        )
        .select(*map(column, records_df.columns), blocking_keys)
        .dropna(subset="clue_value")
        .withColumn("block", F.xxhash64("clue", "clue_value"))
    )
    split_values = [*map(_attribute, ranked_attributes), F.lit("")]
    sub_block_ids = (
        F.when(value.isNotNull(), F.xxhash64("block", F.lit(i), value))
        for i, value in enumerate(split_values)
    )
    splits = F.posexplode(F.array(F.lit(None), *sub_block_ids)).alias("split", "block")
    split_df = blocks_df.where("crowded").select(
        *map(column, records_df.columns), "clue", "clue_value", splits
    )
    unsplit_df = blocks_df.where("NOT crowded").withColumn("split", F.lit(0))
    return materialize(
        union_all([unsplit_df, flag_oversized_blocks(split_df.dropna(subset="block"))])
    )


def _assign_cells(
    blocks_df: DataFrame, rules: Sequence[MatchRule], ranked_attributes: Sequence[str]
) -> DataFrame:
    """Explode each record into one row per ``rule`` covered by its block, and assign its ``cell``.

    A rule is skipped if any of its attributes is null. In a split block, each rule is covered by the split on its
    highest-cardinality attribute.
    """
    rule_ids = [[[] for _ in range(len(ranked_attributes) + 2)] for _ in BLOCKING_KEYS]
    for rule_id, rule in enumerate(rules):
        for split in (
            0,
            1
            + min(
                map(ranked_attributes.index, rule.attributes),
                default=len(ranked_attributes),
            ),
        ):
            rule_ids[BLOCKING_KEYS.index(rule.clue)][split].append(rule_id)
    block_rules = F.get(
        F.get(array_literal(rule_ids, "array<array<int>>"), "clue"), "split"
    )
    attribute_usage = [
        (_lookup_by_rule([name in rule.attributes for rule in rules]), _attribute(name))
        for name in ranked_attributes
    ]
    return (
        blocks_df.withColumn("rule", F.explode(block_rules))
        .where(
            all_of(~is_used | value.isNotNull() for is_used, value in attribute_usage)
        )
        .withColumn(
            "cell",
            F.xxhash64(
                "rule",
                "clue_value",
                *(F.when(is_used, value) for is_used, value in attribute_usage),
            ),
        )
        .drop("clue_value", "split", "crowded", *map(_attribute, ranked_attributes))
    )


def _estimate_chance_match_rates(
    records_df: DataFrame, invoice_counts_df: DataFrame, num_rules: int
) -> _ChanceMatchRates:
    # Good-Turing: a singleton's chance match rate is the ratio of invoices in doubleton cells to those in singleton cells.
    in_singletons, in_doubletons = (
        n * F.count_if(F.col("invoices") == n) + 1 for n in (1, 2)
    )
    rates_by_rule = dict(
        invoice_counts_df.groupBy("rule").agg(in_doubletons / in_singletons).collect()
    )
    monthly_counts = Counter(
        dict(records_df.where("NOT settled").groupBy("at").count().collect())
    )
    month_shares = {
        month: n / monthly_counts.total()
        for month, n in monthly_counts.items()
        if month is not None
    }
    return _ChanceMatchRates(
        [rates_by_rule.get(rule_id, 1.0) for rule_id in range(num_rules)], month_shares
    )


def _compute_cell_weights(
    pdf: pd.DataFrame, profile: PairProfile, chance_rates: _ChanceMatchRates
) -> pd.DataFrame:
    """Compute weights for complete cells in pandas, mirroring `_meetings` and `_compute_match_group_weights`."""
    record_ids, shipment_nos = pd.factorize(pdf["shipment_no"], use_na_sentinel=False)
    pdf = pdf.drop(columns="shipment_no").assign(
        record=record_ids, invoiced=~pdf["settled"]
    )
    pdf["lookalikes"] = pdf.groupby("cell", sort=False)["invoiced"].transform("sum") - 1
    pdf = pdf[pdf["lookalikes"] >= 0].dropna(subset="at")
    # ``party`` is the group ID for a cell, side (settlement or invoice) and month.
    pdf["party"] = pdf.groupby(["cell", "settled", "at"], sort=False).ngroup()
    pdf["n"] = pdf.groupby("party")["party"].transform("size")
    side_groups = pdf.drop_duplicates("party")
    invoice_groups = side_groups.loc[
        side_groups["invoiced"], ["cell", "at", "party", "n", "record"]
    ]
    match_groups = side_groups[side_groups["settled"]].merge(
        invoice_groups, on="cell", suffixes=("", "_offered")
    )
    chance_rate = match_groups["rule"].map(pd.Series(chance_rates.coincidence))
    chance_matches = (match_groups["lookalikes"] + chance_rate) * match_groups[
        "at_offered"
    ].map(chance_rates.month_shares)
    rule_share = match_groups["rule"].map(
        pd.Series([rule.share for rule in profile.rules])
    )
    match_groups["ratio"] = (
        (match_groups["at_offered"] - match_groups["at"]).map(dict(profile.delays))
        * rule_share
        / chance_matches
    )
    match_groups = match_groups.dropna(subset="ratio")

    sides = (("party", "n_offered"), ("party_offered", "n"))
    ratio_sums = pd.concat(
        [
            (match_groups["ratio"] * match_groups[count_col])
            .groupby(match_groups[group_col])
            .sum()
            for group_col, count_col in sides
        ]
    )
    scored_records = pdf.assign(mass=pdf["party"].map(ratio_sums)).dropna(subset="mass")
    record_weights = scored_records.groupby(
        ["record", "settled", "clue"], as_index=False
    ).agg({"rule": "max", "mass": "sum"})
    one_to_one = match_groups[
        (match_groups["n"] == 1) & (match_groups["n_offered"] == 1)
    ].sort_values(["ratio", "rule"])
    pair_weights = one_to_one.groupby(
        ["record", "settled", "clue", "record_offered"], as_index=False
    ).agg(rule=("rule", "last"), ratio=("ratio", "last"), mass=("ratio", "sum"))
    waybill_nos = shipment_nos.take(pair_weights.pop("record_offered"))
    weights = pd.concat(
        [
            record_weights.assign(paired=False),
            pair_weights.assign(paired=True, partner=waybill_nos),
        ],
        ignore_index=True,
    )
    return weights.assign(shipment_no=shipment_nos.take(weights["record"])).drop(
        columns=["record", "clue"]
    )


def _count_cells(records_df: DataFrame) -> DataFrame:
    """Count settlements and invoices per cell and month. Pre-aggregating avoids skew in the window and later joins."""
    is_settlement = F.col("settled")
    return (
        records_df.groupBy("rule", "cell", "at")
        .agg(
            F.count_if(is_settlement).alias("settlements"),
            F.count_if(~is_settlement).alias("invoices"),
        )
        .withColumn(
            "lookalikes", F.sum("invoices").over(Window.partitionBy("cell")) - 1
        )
    )


def _meetings(
    counts_df: DataFrame, profile: PairProfile, chance_rates: _ChanceMatchRates
) -> DataFrame:
    """Build a match group per cell, settlement month and invoice month, with both counts and the likelihood ``ratio``."""
    chance_matches = (
        F.col("lookalikes") + _lookup_by_rule(chance_rates.coincidence)
    ) * _lookup(chance_rates.month_shares, F.col("at"))
    invoice_cells_df = counts_df.where("invoices > 0")
    invoice_groups_df = invoice_cells_df.select(
        "cell",
        F.col("at").alias("invoiced_at"),
        "invoices",
        chance_matches.alias("by_chance"),
    )
    settlement_groups_df = counts_df.where("settlements > 0").select(
        "rule", "cell", F.col("at").alias("settled_at"), "settlements"
    )
    delay_share = _lookup(profile.delays, F.col("invoiced_at") - F.col("settled_at"))
    likelihood_ratio = (
        delay_share
        * _lookup_by_rule([rule.share for rule in profile.rules])
        / F.col("by_chance")
    )
    return (
        settlement_groups_df.join(invoice_groups_df, "cell")
        .withColumn("ratio", likelihood_ratio)
        .dropna(subset="ratio")
    )


def _join_match_groups(records_df: DataFrame, match_groups_df: DataFrame) -> DataFrame:
    """Join each record to its match groups. ``partners`` counts the records on the opposite side of the group."""
    sides = [
        F.struct(
            F.lit(is_settlement).alias("settled"),
            F.col(month_col).alias("at"),
            F.col(count_col).alias("partners"),
        )
        for is_settlement, month_col, count_col in (
            (True, "settled_at", "invoices"),
            (False, "invoiced_at", "settlements"),
        )
    ]
    return records_df.join(
        match_groups_df.select(
            *_MATCH_GROUP_COLUMNS, "ratio", F.inline(F.array(*sides))
        ),
        ["cell", "settled", "at"],
    )


def _compute_match_group_weights(
    records_df: DataFrame, match_groups_df: DataFrame
) -> DataFrame:
    """Compute `_WEIGHTS_SCHEMA` rows for the records in the match groups and the pairs in one-to-one groups."""
    weight_aggs = F.max("rule").alias("rule"), F.sum(
        F.col("ratio") * F.col("partners")
    ).alias("mass")
    record_weights_df = (
        _join_match_groups(records_df, match_groups_df)
        .groupBy("shipment_no", "settled", "clue")
        .agg(*weight_aggs)
    )
    shipment_no = F.col("shipment_no")
    is_settlement = F.col("settled")
    pair_weights_df = (
        _join_match_groups(
            records_df, match_groups_df.where("settlements = 1 AND invoices = 1")
        )
        .groupBy(*_MATCH_GROUP_COLUMNS, "rule", "ratio")
        .agg(
            F.max(F.when(is_settlement, shipment_no)).alias("shipment_no"),
            F.max(F.when(~is_settlement, shipment_no)).alias("partner"),
        )
        .withColumns(
            {"settled": F.lit(True), "paired": F.lit(True), "mass": F.col("ratio")}
        )
    )
    return union_all(
        [
            record_weights_df.drop("clue").withColumn("paired", F.lit(False)),
            pair_weights_df.drop(*_MATCH_GROUP_COLUMNS),
        ]
    )


def _estimate_prior(evidence_df: DataFrame, num_settlements: int) -> dict[str, float]:
    """Estimate the fraction of unmatched settlements with a true match per blocking key, by expectation-maximisation."""
    prior = dict.fromkeys(BLOCKING_KEYS, 0.05)
    while True:
        normalizer = (1 - sum(prior.values())) + _mixture_likelihood(prior)
        expected_counts = evidence_df.agg(
            *(total(F.col(key) * prior[key] / normalizer) for key in BLOCKING_KEYS)
        ).first()
        previous_prior, prior = prior, {
            key: (n + 1) / (num_settlements + len(BLOCKING_KEYS) + 1)
            for key, n in zip(BLOCKING_KEYS, expected_counts)
        }
        if all(
            abs(prior[key] - previous_prior[key]) < _ESTIMATION_TOLERANCE
            for key in BLOCKING_KEYS
        ):
            return prior
