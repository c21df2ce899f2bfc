"""Toxicity scoring with a classifier chain (Read et al. 2011): one linear model per category, applied in sequence.

Each model takes the probabilities of the preceding categories as features. Training uses out-of-fold predictions for
these, so they are as uncertain as they will be on unseen documents and the model does not over-rely on them.
"""

from __future__ import annotations

import re
import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosstally.functions.columns import column, quote_identifier
from crosstally.llm.logistic import LogisticModel, SparseRows
from crosstally.llm.ragged import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    find_run_offsets,
)
from crosstally.llm.tables import (
    BATCH_BYTES,
    Batches,
    sample_labelled_documents,
    text_batches,
    sanitized_text,
    with_computed_columns,
)
from crosstally.llm.words import TokenizedTexts
from crosstally.workspace import scratch_tables

# Common English abusive words by category, in chain order. Only used to categorize documents already labelled toxic.
SEED_WORDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "garbage",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "vile",
        "worthless",
    ),
}

# Lengths of the word prefixes used as terms. This acts as language-independent stemming.
_STEM_LENGTHS = (4, 5, 6, 7, 8)

# Minimum number of positive examples, and minimum odds ratio over the base rate, for a term to be a category's marker.
_MIN_MARKER_EXAMPLES = 2
_MIN_MARKER_ODDS = 8

# Term counts in longer texts are normalized to this many words, so an isolated occurrence carries less weight.
_SATURATION_WORDS = 300


@dataclass(frozen=True)
class ClassifierChain:
    """One logistic model per category, using the ``terms`` and the preceding categories' probabilities as features."""

    categories: Sequence[str]
    terms: pa.Array
    models: Sequence[LogisticModel]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        categories: Sequence[str],
        *,
        folds: int = 4,
        markers: int = 1000,
        penalty: float = 0.3,
    ) -> ClassifierChain:
        """Fit the ``categories`` in order, on `sample_labelled_documents` output with a boolean column for each.

        Spark counts all terms in all examples and selects the top ``markers`` terms per category and held-out fold.
        Models are fitted on those features with an L1 ``penalty``. A category with no positive examples, including
        when the input is empty, gets a probability near zero.
        """
        if folds < 2:
            raise ValueError("Out-of-fold predictions need at least two folds")
        fold = F.pmod("example", F.lit(folds)).cast("int").alias("fold")
        label_array = F.array(*map(column, categories)).alias("truths")
        with scratch_tables(examples.sparkSession) as stage:
            examples = stage(examples.select("example", "text", fold, label_array))
            selected_terms = (
                _select_marker_terms(examples, len(categories), folds, markers)
                .toArrow()
                .sort_by("term")
            )
            terms = selected_terms["term"].combine_chunks().dictionary_encode()
            vectorize = partial(_vectorize_batches, terms.dictionary)
            vectorized = with_computed_columns(
                examples,
                [F.col("text")],
                vectorize,
                "terms array<long>, values array<double>",
            )
            table = vectorized.drop("text").toArrow().sort_by("example")
        feature_lists = (table[name].combine_chunks() for name in ("terms", "values"))
        features = SparseRows.of_lists(*feature_lists, len(terms.dictionary))
        labels = (
            table["truths"]
            .combine_chunks()
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, len(categories))
        )
        fold_ids, models = table["fold"].to_numpy(), []
        for category_index in range(len(categories)):
            oof_predictions = np.zeros(features.height)
            # The last fold is empty, so the final model trains on all rows. Only that model is added to the chain.
            for held_out in range(folds + 1):
                feature_mask = np.arange(features.width) >= len(terms.dictionary)
                term_mask = (selected_terms["link"].to_numpy() == category_index) & (
                    selected_terms["held_out"].to_numpy() == held_out
                )
                feature_mask[terms.indices.to_numpy()[term_mask]] = True
                model = LogisticModel.fit(
                    features.only(feature_mask),
                    labels[:, category_index],
                    fold_ids != held_out,
                    penalty,
                )
                oof_predictions = np.where(
                    fold_ids == held_out, model.predict(features), oof_predictions
                )
            models.append(model)
            features = features.with_column(oof_predictions)
        return cls(list(categories), terms.dictionary, models)

    def predict(self, documents: DataFrame) -> DataFrame:
        """Add each category's probability as ``<category>_score``.

        Scores depend only on the row's text, so null and duplicate ids have no effect. Null or empty text gets the
        same score as any text without marker terms.
        """
        score_columns = [f"{category}_score" for category in self.categories]
        schema = ", ".join(f"{quote_identifier(name)} double" for name in score_columns)
        predict_batches = partial(
            _predict_chain, self.terms, dict(zip(score_columns, self.models))
        )
        return with_computed_columns(
            documents, [sanitized_text()], predict_batches, schema
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    seed_words: Mapping[str, Sequence[str]] = SEED_WORDS,
) -> ClassifierChain:
    """Fit a chain from binary ``toxic`` labels, on up to ``max_examples`` documents from `sample_labelled_documents`.

    A toxic example is assigned to each category whose ``seed_words`` it uses. The chain predicts those categories and
    then ``toxic`` itself, for which it also learns marker terms in other languages. If the labels already include
    categories, use `ClassifierChain.fit`.
    """

    def build_category_label(words: Sequence[str]) -> Column:
        return F.col("toxic") & F.col("text").rlike(
            rf"(?iU)\b({'|'.join(map(re.escape, words))})\b"
        )

    examples = sample_labelled_documents(documents, labels, ["toxic"], max_examples)
    categorized = examples.withColumns(
        {
            category: build_category_label(words)
            for category, words in seed_words.items()
        }
    )
    return ClassifierChain.fit(categorized, [*seed_words, "toxic"])


def flag_toxic(
    documents: DataFrame, chain: ClassifierChain, threshold: float = 0.3
) -> DataFrame:
    """Add the chain's scores and a ``toxic`` flag that is true when the last category's score exceeds ``threshold``.

    The default treats a false negative as about twice as costly as a false positive.
    """
    return chain.predict(documents).withColumn(
        "toxic", column(f"{chain.categories[-1]}_score") > threshold
    )


def _select_marker_terms(
    examples: DataFrame, num_categories: int, num_folds: int, max_markers: int
) -> DataFrame:
    """Select the top terms by z-score for each category (``link``) and fold, excluding the ``held_out`` fold's rows."""
    labels = [
        *(F.col("truths")[category_index] for category_index in range(num_categories)),
        F.lit(True),
    ]
    count_exprs = [
        F.count_if(label & (F.col("fold") != held_out)).alias(
            f"n_{category_index}_{held_out}"
        )
        for category_index, label in enumerate(labels)
        for held_out in range(num_folds + 1)
    ]
    totals = examples.agg(*count_exprs).first()

    def score_term(category_index: int, held_out: int) -> Column:
        positives = f"n_{category_index}_{held_out}"
        support = f"n_{num_categories}_{held_out}"
        base_rate = (totals[positives] + 1) / (totals[support] + 2)
        positives = F.col(positives)
        support = F.col(support)
        is_marker = (positives >= _MIN_MARKER_EXAMPLES) & (
            positives * (1 - base_rate)
            >= _MIN_MARKER_ODDS * base_rate * (support - positives)
        )
        score = F.when(
            is_marker, (positives - support * base_rate) / F.sqrt(support)
        ).alias("score")
        return F.struct(
            F.lit(category_index).alias("link"),
            F.lit(held_out).alias("held_out"),
            score,
        )

    with_terms = with_computed_columns(
        examples, [F.col("text")], _extract_terms, "terms array<string>"
    )
    term_counts = (
        with_terms.select("fold", "truths", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(*count_exprs)
    )
    scores = F.array(
        *(
            score_term(category_index, held_out)
            for category_index in range(num_categories)
            for held_out in range(num_folds + 1)
        )
    )
    scored = term_counts.select("term", F.inline(scores)).filter("score IS NOT NULL")
    rank = F.row_number().over(
        Window.partitionBy("link", "held_out").orderBy(F.desc("score"), "term")
    )
    return scored.withColumn("rank", rank).filter(F.col("rank") <= max_markers)


def _build_term_matrix(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> tuple[SparseRows, pa.Array]:
    """Return a sparse document-term matrix and its ``vocabulary``, which defaults to all terms in ``texts``.

    Words are lowercased and stripped of surrounding punctuation. A word's terms are its prefixes and the full word
    with a trailing space.
    """
    words = TokenizedTexts.split(texts)
    normalized = pc.utf8_lower(pc.ascii_trim(words.vocabulary, string.punctuation))
    lengths = pc.utf8_length(normalized).to_numpy()
    word_ids = [np.flatnonzero(lengths >= length) for length in (*_STEM_LENGTHS, 1)]
    stems = [
        pc.utf8_slice_codeunits(normalized.take(ids), 0, length)
        for ids, length in zip(word_ids, _STEM_LENGTHS)
    ]
    terms = pa.concat_arrays(
        [*stems, pc.binary_join_element_wise(normalized.take(word_ids[-1]), "", " ")]
    )
    vocabulary = terms.unique() if vocabulary is None else vocabulary
    term_ids, word_ids = pc.index_in(terms, vocabulary).fill_null(
        -1
    ).to_numpy(), np.concatenate(word_ids)
    term_ids, word_ids = term_ids[term_ids >= 0], word_ids[term_ids >= 0]

    terms_per_word = np.bincount(word_ids, minlength=len(normalized))
    occurrences = term_ids[np.argsort(word_ids, kind="stable")][
        concat_ranges(
            lengths_to_offsets(terms_per_word)[words.ids], terms_per_word[words.ids]
        )
    ]
    cell_keys = np.sort(
        np.repeat(lengths_to_row_indices(words.counts), terms_per_word[words.ids]) << 32
        | occurrences
    )
    run_offsets = find_run_offsets(cell_keys)
    rows, columns = np.divmod(cell_keys[run_offsets[:-1]], 1 << 32)
    values = np.sqrt(
        np.diff(run_offsets) * np.minimum(_SATURATION_WORDS / words.counts[rows], 1)
    )
    return SparseRows(len(texts), len(vocabulary), rows, columns, values), vocabulary


def _extract_terms(batches: Batches) -> Batches:
    for batch in text_batches(batches, BATCH_BYTES // len(_STEM_LENGTHS)):
        matrix, terms = _build_term_matrix(batch["text"])
        yield pa.record_batch(
            {"terms": to_list_array(terms.take(matrix.columns), matrix.row_lengths)}
        )


def _vectorize_batches(terms: pa.Array, batches: Batches) -> Batches:
    for batch in text_batches(batches):
        matrix = _build_term_matrix(batch["text"], terms)[0]
        lengths = matrix.row_lengths
        yield pa.record_batch(
            {
                "terms": to_list_array(matrix.columns, lengths),
                "values": to_list_array(matrix.values, lengths),
            }
        )


def _predict_chain(
    terms: pa.Array, models: Mapping[str, LogisticModel], batches: Batches
) -> Batches:
    for batch in text_batches(batches):
        features = _build_term_matrix(batch["text"], terms)[0]
        scores = {}
        for name, model in models.items():
            scores[name] = model.predict(features)
            features = features.with_column(scores[name])
        yield pa.record_batch(scores)
