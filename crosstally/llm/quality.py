"""Document quality filtering with two heuristic rules and boosted trees over per-document text statistics."""

from __future__ import annotations

import itertools
import string
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstally.llm.boosting import BoostingParams, Forest
from crosstally.llm.ragged import (
    to_byte_buffers,
    lengths_to_row_indices,
    find_run_offsets,
)
from crosstally.llm.tables import (
    Batches,
    sample_labelled_documents,
    text_batches,
    sanitized_text,
    with_computed_columns,
)
from crosstally.llm.words import TokenizedTexts

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Model features and their constraint on the score: non-decreasing (1), non-increasing (-1) or unconstrained (0).
MONOTONE_CONSTRAINTS = {
    "words": 1,
    "word_length": 0,
    "line_length": 0,
    "letter_share": 1,
    "capital_share": -1,
    "digit_share": -1,
    "punctuation_share": 0,
    "symbol_share": -1,
    "dup_line_share": -1,
    "repeat_share": -1,
    "distinct_word_share": 0,
    "top_word_share": -1,
}


@dataclass(frozen=True)
class QualityFilter:
    """Rejects a document with under ``min_words`` words, over ``max_repeat_percent`` repeated words or a low score."""

    forest: Forest
    min_words: int = 10
    max_repeat_percent: int = 20
    min_score: float = 0.5

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        *,
        max_examples: int = 20_000,
        monotone_constraints: Mapping[str, int] = MONOTONE_CONSTRAINTS,
        boosting: BoostingParams = BoostingParams(),
    ) -> QualityFilter:
        """Train on ``labels.quality`` (1 is good) for at most ``max_examples`` rows from `sample_labelled_documents`.

        Features missing from ``monotone_constraints`` are unconstrained. With no training examples every score is 0.5,
        so only the heuristic rules reject documents.
        """
        sample = sample_labelled_documents(documents, labels, ["quality"], max_examples)
        schema = ", ".join(f"{name} double" for name in MONOTONE_CONSTRAINTS)
        examples = (
            with_computed_columns(sample, [sanitized_text()], _extract_features, schema)
            .drop("text")
            .toArrow()
        )
        examples = examples.sort_by("example")
        features = np.column_stack(
            [examples[name].to_numpy() for name in MONOTONE_CONSTRAINTS]
        )
        constraints = np.array(
            [monotone_constraints.get(name, 0) for name in MONOTONE_CONSTRAINTS]
        )
        return cls(
            Forest.fit(
                features,
                examples["quality"].to_numpy().astype(float),
                constraints,
                boosting,
            )
        )

    def judge(self, documents: DataFrame) -> DataFrame:
        """Add ``quality_score``, ``base_failed`` (rejected by a heuristic rule), ``kept`` and the following counts.

        * ``n_words`` and ``word_chars``: words and the code points in them.
        * ``n_symbols``: characters in `SYMBOLS`.
        * ``n_dup_lines``: non-blank lines that duplicate an earlier line.
        * ``n_repeat_words``: words covered by a 5-gram that occurs more than once in the text.

        Each row is scored on its text alone, so null and duplicate ids have no effect. Null or empty text has
        zero counts and is rejected.
        """
        schema = ", ".join(
            [*(f"{name} long" for name in COUNT_COLUMNS), "quality_score double"]
        )
        num_words = F.col("n_words")
        failed = (num_words < self.min_words) | (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * num_words
        )
        scored = with_computed_columns(
            documents, [sanitized_text()], partial(_score_batches, self.forest), schema
        )
        return scored.withColumns(
            {
                "base_failed": failed,
                "kept": ~failed & (F.col("quality_score") >= self.min_score),
            }
        )


def compute_text_statistics(
    texts: pa.Array,
) -> tuple[dict[str, np.ndarray], dict[str, np.ndarray]]:
    """Return each text's counts (keyed by `COUNT_COLUMNS`) and features (keyed as in `MONOTONE_CONSTRAINTS`)."""
    words = TokenizedTexts.split(texts)
    data, offsets = to_byte_buffers(texts)
    byte_counts = np.stack(
        [
            np.bincount(data[start:stop], minlength=256)
            for start, stop in itertools.pairwise(offsets)
        ]
    )

    def count_chars(characters: str) -> np.ndarray:
        return byte_counts[:, list(characters.encode())].sum(1)

    def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    # In UTF-8, each non-ASCII character has exactly one byte >= 0xC0.
    num_non_ascii = byte_counts[:, 0xC0:].sum(1)
    num_chars = (
        byte_counts[:, :0x80].sum(1) + num_non_ascii - count_chars(string.whitespace)
    )
    lines, distinct_lines = _count_lines(texts)
    distinct_words, top_word_count = _distinct_and_max_counts(
        lengths_to_row_indices(words.counts), words.ids, len(texts)
    )
    symbols = count_chars(SYMBOLS)
    repeats = _count_repeat_words(words)
    features = {
        "words": words.counts.astype(float),
        "word_length": safe_divide(num_chars, words.counts),
        "line_length": safe_divide(words.counts, lines),
        "letter_share": safe_divide(
            count_chars(string.ascii_letters) + num_non_ascii, num_chars
        ),
        "capital_share": safe_divide(count_chars(string.ascii_uppercase), num_chars),
        "digit_share": safe_divide(count_chars(string.digits), num_chars),
        "punctuation_share": safe_divide(count_chars(string.punctuation), num_chars),
        "symbol_share": safe_divide(symbols, num_chars),
        "dup_line_share": safe_divide(lines - distinct_lines, lines),
        "repeat_share": safe_divide(repeats, words.counts),
        "distinct_word_share": safe_divide(distinct_words, words.counts),
        "top_word_share": safe_divide(top_word_count, words.counts),
    }
    return (
        dict(
            zip(
                COUNT_COLUMNS,
                (words.counts, num_chars, symbols, lines - distinct_lines, repeats),
            )
        ),
        features,
    )


def _extract_features(batches: Batches) -> Batches:
    for batch in text_batches(batches):
        yield pa.record_batch(compute_text_statistics(batch["text"])[1])


def _score_batches(forest: Forest, batches: Batches) -> Batches:
    for batch in text_batches(batches):
        counts, features = compute_text_statistics(batch["text"])
        scores = forest.predict(
            np.column_stack([features[name] for name in MONOTONE_CONSTRAINTS])
        )
        yield pa.record_batch({**counts, "quality_score": scores})


def _distinct_and_max_counts(
    text_indices: np.ndarray, ids: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of distinct ids and the count of the most frequent id for each text."""
    pairs = np.sort(text_indices << 32 | ids)
    offsets = find_run_offsets(pairs)
    run_text_indices = pairs[offsets[:-1]] >> 32
    max_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(max_counts, run_text_indices, np.diff(offsets))
    return np.bincount(run_text_indices, minlength=num_texts), max_counts


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines for each text."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    non_blank = pc.not_equal(pc.ascii_trim_whitespace(lines), "")
    text_indices = lengths_to_row_indices(line_lists.value_lengths().to_numpy())[
        non_blank.to_numpy(zero_copy_only=False)
    ]
    ids = lines.filter(non_blank).dictionary_encode().indices.to_numpy()
    return (
        np.bincount(text_indices, minlength=len(texts)),
        _distinct_and_max_counts(text_indices, ids, len(texts))[0],
    )


def _count_repeat_words(words: TokenizedTexts) -> np.ndarray:
    starts, text_indices = words.windows(REPEAT_WINDOW)
    ngram_ids = words.number_windows(starts, REPEAT_WINDOW, scopes=text_indices)
    is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
    # Count only the words not covered by the previous repeated n-gram, to avoid double-counting overlaps.
    new_word_counts = np.minimum(
        np.diff(starts[is_repeated], prepend=-REPEAT_WINDOW), REPEAT_WINDOW
    )
    return np.bincount(
        text_indices[is_repeated], new_word_counts, len(words.counts)
    ).astype(np.int64)
