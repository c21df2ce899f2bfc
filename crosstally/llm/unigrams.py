"""A word-level unigram model with add-one smoothing, used as the baseline for other language models.

A text's *tokens* are its ASCII-lowercased words followed by one end token.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstally.functions.columns import total
from crosstally.llm.ragged import to_list_array, lengths_to_row_indices
from crosstally.llm.tables import (
    Batches,
    top_by_frequency,
    unique_column_name,
    text_batches,
    sanitized_text,
    with_computed_columns,
)
from crosstally.llm.words import TokenizedTexts
from crosstally.workspace import materialize, scratch_tables

# Words are never empty, so the empty string is a safe end-of-text sentinel.
_END_TOKEN = ""

_SHORT_WORD_BYTES = 64


@dataclass(frozen=True)
class UnigramModel:
    """Token ``counts`` (columns ``token`` and ``n``), their total (``tokens``) and vocabulary size (``distinct``)."""

    counts: DataFrame
    tokens: int
    distinct: int

    @classmethod
    def fit(cls, documents: DataFrame) -> UnigramModel:
        """Count token frequencies across all rows."""
        partial_counts = documents.select(sanitized_text()).mapInArrow(
            _count_tokens, "token string, n long"
        )
        counts = materialize(partial_counts.groupBy("token").agg(F.sum("n").alias("n")))
        return cls(counts, *counts.agg(total("n"), F.count("*")).first())

    def score(self, documents: DataFrame, common_tokens: int = 1 << 18) -> DataFrame:
        """Replace ``text`` with ``n_tokens``, ``n_known`` (seen in training) and ``base_score`` (log10 probability).

        The end token and up to ``common_tokens`` of the most frequent short words are broadcast to avoid join skew.
        All other words are joined to the counts table. Every row is returned; null or blank text is scored as the
        end token alone.
        """
        spark = documents.sparkSession
        short_words = self.counts.filter(
            F.octet_length("token").between(1, _SHORT_WORD_BYTES)
        )
        end_token = self.counts.filter(F.col("token") == _END_TOKEN)
        common = (
            top_by_frequency(short_words, self.tokens, common_tokens)
            .union(end_token)
            .toArrow()
        )
        score_common = partial(
            _score_common_tokens, spark.sparkContext.broadcast(common)
        )
        row_id_col, rare_col, rare_totals_col = (
            unique_column_name(documents, name) for name in ("_row", "_rare", "_extra")
        )
        schema = (
            f"n_tokens long, n_known long, base_score double, {rare_col} array<string>"
        )
        with scratch_tables(spark) as stage:
            partial_scores = with_computed_columns(
                documents, [sanitized_text()], score_common, schema
            ).drop("text")
            partial_scores = stage(
                partial_scores.withColumn(row_id_col, F.monotonically_increasing_id())
            )
            rare_by_row = (
                partial_scores.select(row_id_col, F.explode(rare_col).alias("token"))
                .join(self.counts, "token")
                .groupBy(row_id_col)
            )
            rare_totals = F.struct(
                F.count("*").alias("known"),
                F.sum(F.log10(F.col("n") + 1)).alias("score"),
            ).alias(rare_totals_col)
            log_normalizer = F.col("n_tokens") * math.log10(
                self.tokens + self.distinct + 1
            )
            final_columns = {
                "n_known": F.col("n_known")
                + F.zeroifnull(F.col(rare_totals_col)["known"]),
                "base_score": F.col("base_score")
                + F.zeroifnull(F.col(rare_totals_col)["score"])
                - log_normalizer,
            }
            return materialize(
                partial_scores.join(rare_by_row.agg(rare_totals), row_id_col, "left")
                .withColumns(final_columns)
                .drop(row_id_col, rare_col, rare_totals_col)
            )


def _count_tokens(batches: Batches) -> Batches:
    for batch in text_batches(batches):
        words = TokenizedTexts.split(batch["text"], lower=True)
        yield pa.record_batch({"token": words.vocabulary, "n": np.bincount(words.ids)})
        yield pa.record_batch({"token": [_END_TOKEN], "n": [len(batch)]})


def _score_common_tokens(common: Broadcast, batches: Batches) -> Batches:
    """Yield each text's token count, the count and partial score of its common tokens, and its remaining words."""
    for batch in text_batches(batches):
        tokens = common.value["token"].combine_chunks()
        scores = np.log10(common.value["n"].to_numpy() + 1.0)
        words = TokenizedTexts.split(batch["text"], lower=True)
        vocabulary = pa.concat_arrays([words.vocabulary, pa.array([_END_TOKEN])])
        log_counts = np.append(scores, 0.0)[
            pc.index_in(vocabulary, tokens).fill_null(-1).to_numpy()
        ]
        row_indices = lengths_to_row_indices(words.counts)
        is_rare = log_counts[words.ids] == 0
        rare_counts = np.bincount(row_indices[is_rare], minlength=len(batch))
        known_counts = words.counts - rare_counts + (log_counts[-1] > 0)
        score = (
            np.bincount(row_indices, log_counts[words.ids], len(batch)) + log_counts[-1]
        )
        rare_words = to_list_array(
            words.vocabulary.take(words.ids[is_rare]), rare_counts
        )
        yield pa.record_batch(
            [words.counts + 1, known_counts, score, rare_words],
            ["tokens", "known", "score", "rare"],
        )
