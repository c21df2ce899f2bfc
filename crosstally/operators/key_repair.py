"""Find false gaps caused by corrupted join keys: spreadsheet formatting, typos and strings coerced to numbers.

Keys are compared only through equi-joins in which every match is a result, so the cost scales with the output size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstally.functions.columns import column
from crosstally.functions.text import as_text, normalize_key
from crosstally.operators.ordered_groups import (
    SLICE_ROWS,
    OrderedGroups,
    group_aggregate,
)
from crosstally.operators.schemas import union_all
from crosstally.operators.views import FeedView
from crosstally.workspace import checkpoint

# Shorter keys are placeholders such as "PENDING", for which an edit distance of 1 is meaningless.
MIN_REAL_KEY_LENGTH = 8

# Spreadsheets keep 15 significant digits, so a longer key loses precision when read as a number.
EXACT_NUMBER_DIGITS = 15

_PAIRS_PER_TASK = 1_000_000


def find_unmatched_keys(settlements: FeedView, invoices: FeedView) -> DataFrame:
    """Return each distinct ``key`` found in only one of two histories, and whether it is ``settled`` or invoiced."""
    keys_df = union_all(
        view.rows.select(view.key_text.alias("key"), F.lit(is_settled).alias("settled"))
        for is_settled, view in ((True, settlements), (False, invoices))
    )
    per_key_df = keys_df.groupBy("key").agg(
        F.max("settled").alias("settled"), F.min("settled").alias("only_settled")
    )
    return per_key_df.filter(F.col("settled") == F.col("only_settled")).select(
        "key", "settled"
    )


def match_normalized_keys(
    unmatched_df: DataFrame,
    slice_rows: int = SLICE_ROWS,
    pairs_per_task: int = _PAIRS_PER_TASK,
) -> DataFrame:
    """Pair the keys from `find_unmatched_keys` that are equal after normalization, and flag one-to-one matches."""
    is_settled = F.col("settled")
    normalized_df = unmatched_df.withColumns(
        {
            "plain_key": normalize_key(F.col("key")),
            "ours": is_settled.cast("int"),
            "theirs": (~is_settled).cast("int"),
        }
    )
    groups = OrderedGroups.of(
        checkpoint(normalized_df.filter(F.col("plain_key") != "")),
        ["plain_key"],
        ["key"],
        slice_rows,
    )
    with_counts_df = groups.annotate(
        settlements=group_aggregate(F.sum, "ours"),
        invoices=group_aggregate(F.sum, "theirs"),
    ).rows
    matched_df = with_counts_df.withColumn(
        "pairs", F.col("settlements").cast("double") * F.col("invoices")
    ).filter("pairs > 0")
    # Salt normalized keys that produce very many pairs, to spread the join across tasks.
    num_salts = F.least(F.ceil(F.col("pairs") / pairs_per_task), F.col("settlements"))
    left_df = matched_df.filter(is_settled).select(
        "plain_key",
        F.pmod(F.xxhash64("key"), num_salts).alias("salt"),
        F.col("key").alias("tracking_no"),
        "pairs",
    )
    right_df = matched_df.filter(~is_settled).select(
        "plain_key",
        F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("salt"),
        F.col("key").alias("waybill_no"),
    )
    return left_df.join(right_df, ["plain_key", "salt"]).select(
        "tracking_no",
        "waybill_no",
        "plain_key",
        (F.col("pairs") == 1).alias("one_to_one"),
    )


def match_keys_one_edit_apart(
    unmatched_df: DataFrame, min_length: int = MIN_REAL_KEY_LENGTH
) -> DataFrame:
    """Pair the keys from `find_unmatched_keys` that differ by one code point (Levenshtein distance 1).

    ``edit`` is the operation that turns the tracking number into the waybill number. Two such keys share
    a signature: the text that remains after deleting the edited position.
    """
    eligible_df = checkpoint(unmatched_df.filter(F.length("key") >= min_length))
    settlement_keys_df = eligible_df.filter("settled").select("key")
    invoice_keys_df = eligible_df.filter("NOT settled").select("key")
    left_df = _edit_signatures(
        settlement_keys_df, "our_hash", as_shorter=-1, as_longer=-2
    )
    right_df = _edit_signatures(
        invoice_keys_df, "their_hash", as_shorter=-2, as_longer=-1
    )
    length_diff = F.length("waybill_no") - F.length("tracking_no")
    edit_type = (
        F.when(length_diff > 0, "inserted")
        .when(length_diff < 0, "deleted")
        .otherwise("substituted")
    )
    return (
        left_df.join(right_df, "signature")
        .select("our_hash", "their_hash")
        .distinct()
        .join(
            settlement_keys_df.toDF("tracking_no"),
            F.xxhash64("tracking_no") == F.col("our_hash"),
        )
        .join(
            invoice_keys_df.toDF("waybill_no"),
            F.xxhash64("waybill_no") == F.col("their_hash"),
        )
        .filter(F.levenshtein("tracking_no", "waybill_no", 1) == 1)
        .select("tracking_no", "waybill_no", edit_type.alias("edit"))
    )


def _edit_signatures(
    keys_df: DataFrame, hash_col: str, as_shorter: int, as_longer: int
) -> DataFrame:
    """Generate each key's signatures as the shorter, longer or equal-length member of a pair.

    Equal-length signatures include the deleted position. A key has two signatures per character, so rows
    carry the key's hash instead of its text to keep the shuffle small.
    """
    key, pos = F.col("key"), F.col("at")
    deletion_variant = F.overlay(key, F.lit(""), pos, F.lit(1))
    signatures = F.when(
        pos == 0, F.array(F.xxhash64(F.lit(as_shorter), key))
    ).otherwise(
        F.array(
            F.xxhash64(F.lit(as_longer), deletion_variant),
            F.xxhash64(pos, deletion_variant),
        )
    )
    hashed_df = keys_df.withColumn(hash_col, F.xxhash64(key))
    positions_df = hashed_df.withColumn(
        "at", F.explode(F.sequence(F.lit(0), F.length(key)))
    )
    return positions_df.select(hash_col, F.explode(signatures).alias("signature"))


def match_numbers_to_text(
    df: DataFrame, number_col: str, text_keys_df: DataFrame
) -> DataFrame:
    """Return each whole number in ``number_col`` as ``key_text``, with its row count ``n`` and a ``settled`` flag.

    A key is settled if it appears in ``text_keys_df``. Numbers are cast to strings, never the reverse,
    so 123 matches "123" but not "0123".
    """
    value = column(number_col)
    counts_df = (
        df.filter((value >= 0) & (value < 10**EXACT_NUMBER_DIGITS) & (value % 1 == 0))
        .groupBy(value)
        .count()
    )
    numbers_df = counts_df.select(
        as_text(value, df.schema[number_col].dataType).alias("key_text"),
        F.col("count").alias("n"),
    )
    digit_keys_df = text_keys_df.toDF("key_text").filter(
        F.col("key_text").rlike(rf"\A[0-9]{{1,{EXACT_NUMBER_DIGITS}}}\z")
    )
    settled_keys_df = digit_keys_df.distinct().withColumn("settled", F.lit(True))
    return numbers_df.join(settled_keys_df, "key_text", "left").fillna(
        {"settled": False}
    )
