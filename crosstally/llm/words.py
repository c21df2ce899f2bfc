"""Tokenize batches of text into integer word ids and build sliding windows (n-grams) over them."""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from crosstally.llm.ragged import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
)

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def scramble(values: np.ndarray) -> np.ndarray:
    """Return a well-mixed unsigned 64-bit hash of each integer (SplitMix64)."""
    hashes = values.astype(np.uint64) + _GOLDEN_RATIO
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(factor)
    return hashes ^ (hashes >> np.uint64(31))


def window_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the window of ``width`` words starting at each position. Windows can cross text boundaries."""
    hashes = word_hashes.copy()
    for offset in range(1, width):
        hashes *= _GOLDEN_RATIO
        hashes[:-offset] += word_hashes[offset:]
    return hashes


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts, split on ASCII whitespace and dictionary-encoded.

    Attributes:
        vocabulary: The distinct words.
        ids: The vocabulary index of every word, in order, flattened across texts.
        counts: The number of words in each text.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, lower: bool = False) -> TokenizedTexts:
        """Tokenize ``texts``, lowercasing ASCII letters first if ``lower`` is set."""
        word_lists = split_words(pc.ascii_lower(texts) if lower else texts)
        encoded = word_lists.flatten().dictionary_encode()
        counts = word_lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
        return cls(encoded.dictionary, encoded.indices.to_numpy(), counts)

    @property
    def firsts(self) -> np.ndarray:
        """The offset of each text's first word in ``ids``."""
        return lengths_to_offsets(self.counts)[:-1]

    def hashes(self) -> np.ndarray:
        """Return a hash of each word. Unlike word ids, hashes are stable across batches."""
        vocabulary_bytes = self.vocabulary.cast(pa.binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary_bytes),
            np.uint64,
            len(vocabulary_bytes),
        )[self.ids]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and text index of every window that fits within a single text."""
        window_counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.firsts, window_counts), lengths_to_row_indices(
            window_counts
        )

    def phrases(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return each span of words as a string joined with single spaces."""
        return pc.binary_join(
            to_list_array(
                self.vocabulary.take(self.ids[concat_ranges(starts, lengths)]), lengths
            ),
            " ",
        )

    def number_windows(
        self, starts: np.ndarray, width: int, scopes: np.ndarray | None = None
    ) -> np.ndarray:
        """Assign window ids that are equal if and only if the windows' words, and ``scopes`` if given, are equal.

        Sorting by hash groups identical windows. Adjacent windows with the same hash are then compared word by
        word, and on a hash collision the sort is retried with a new seed.
        """
        for attempt in itertools.count(1):
            word_hashes = scramble(np.arange(len(self.vocabulary)) + (attempt << 32))
            hashes = window_hashes(word_hashes[self.ids], width)[starts]
            if scopes is not None:
                hashes += scopes.astype(np.uint64)
            order = np.argsort(hashes)
            duplicate_indices = np.flatnonzero(np.diff(hashes[order]) == 0)
            left_starts, right_starts = (
                starts[order[duplicate_indices]],
                starts[order[duplicate_indices + 1]],
            )
            if all(
                np.array_equal(
                    self.ids[offset:][left_starts], self.ids[offset:][right_starts]
                )
                for offset in range(width)
            ):
                break
        is_new = np.ones(len(starts), np.int32)
        is_new[duplicate_indices + 1] = 0
        window_ids = np.empty_like(is_new)
        window_ids[order] = np.cumsum(is_new, dtype=np.int32) - 1
        return window_ids


def split_words(texts: pa.Array) -> pa.Array:
    """Split each text into a list of words, returning null for texts with no words."""
    trimmed = pc.ascii_trim_whitespace(texts.cast(pa.string()))
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
