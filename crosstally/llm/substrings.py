"""Cross-document substring deduplication using super-k-mer partitioning.

This adapts the method of disk-based k-mer counters (Li et al. 2013, "Memory efficient minimum substring
partitioning"), with words in place of bases. A window's *minimiser* is the minimum hash of its short word n-grams,
so identical windows share a minimiser, as do most adjacent windows. Adjacent windows that share one form a
*super-k-mer*, which is shuffled to the minimiser's bucket as a single string. The shuffle is about three times the
text size regardless of window width, and each bucket receives the actual words, so its window counts are exact.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterable
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from crosstally.llm.parcels import BUCKET_BYTES, BucketPartitioner
from crosstally.llm.tables import (
    Batches,
    unique_column_name,
    text_batches,
    count_text_bytes,
    sanitized_text,
    with_computed_columns,
)
from crosstally.llm.words import TokenizedTexts, scramble, window_hashes
from crosstally.workspace import materialize, scratch_tables

# Fewer words would turn common phrases into hot keys; more would shorten the super-k-mers.
_MINIMISER_WORDS = 3

# A span of words. ``variant`` is a hash of the text that distinguishes rows with the same id.
_SPAN_FIELDS = [
    ("doc_id", pa.int64()),
    ("variant", pa.int32()),
    ("start", pa.int32()),
    ("length", pa.int32()),
]
_PHRASE_SCHEMA = pa.schema([*_SPAN_FIELDS, ("words", pa.string())])

_WORD_AND_SPACE = re.compile(rb"\S+\s*")
_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start: int, length: int>>"


def remove_repeated_windows(
    documents: DataFrame, window: int = 13, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove from ``text`` every window of ``window`` words that also occurs in a document with a smaller id.

    Adds ``n_words`` (before removal), ``n_removed`` and the ``removed`` word spans. Windows are matched exactly
    against the original input, so the first document containing a passage keeps all its occurrences. Words are removed
    with their trailing whitespace. Texts with nothing to remove, including null or short ones, are unchanged.

    All rows are returned. Rows with the same id are not deduplicated against each other, and rows with a null id are
    excluded from matching.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    spans_col = unique_column_name(documents, "_spans")
    repeats = _find_repeated_spans(documents, window, bucket_bytes).select(
        F.struct("*").alias(spans_col)
    )
    join_condition = (F.col("doc_id") == F.col(spans_col)["doc_id"]) & (
        F.hash(sanitized_text()) == F.col(spans_col)["variant"]
    )
    inputs = [
        F.col("text").cast("string").alias("text"),
        F.col(spans_col)["spans"].alias("spans"),
    ]
    return with_computed_columns(
        documents.join(repeats, join_condition, "left"),
        inputs,
        _remove_spans_from_batches,
        _RESULT_SCHEMA,
    ).drop(spans_col)


def _find_repeated_spans(
    documents: DataFrame, window: int, bucket_bytes: int
) -> DataFrame:
    """Return the repeated ``spans`` of each affected text, encoded as ``start * 2**32 + length``. Spans may overlap."""
    spark = documents.sparkSession
    texts = (
        documents.select(F.col("doc_id").cast("long"), sanitized_text())
        .dropna()
        .withColumn("variant", F.hash("text"))
    )
    buckets = BucketPartitioner.sized(
        spark, _PHRASE_SCHEMA, 3 * count_text_bytes(texts), bucket_bytes
    )

    def process_bucket(packed: pa.Table) -> pa.Table:
        return _find_bucket_repeats(
            buckets.unpack(packed),
            window,
            buckets.is_slice(packed["bucket"][0].as_py()),
        )

    with scratch_tables(spark) as materialize_temp:
        passes = buckets.deal(texts, partial(_pack_super_kmers, window))
        pass_results = [
            materialize_temp(
                pass_df.groupBy("bucket").applyInArrow(
                    process_bucket, from_arrow_schema(_PHRASE_SCHEMA)
                )
            )
            for pass_df in passes
        ]
        candidates = reduce(DataFrame.union, pass_results)
        repeats, unresolved = candidates.where("words IS NULL"), candidates.where(
            "words IS NOT NULL"
        )
        if not unresolved.isEmpty():
            min_doc_ids = materialize_temp(
                unresolved.groupBy("words").agg(F.min("doc_id").alias("first_id"))
            )
            repeats = repeats.unionByName(
                unresolved.join(min_doc_ids, "words")
                .where("doc_id > first_id")
                .drop("first_id")
            )
        encoded_span = F.shiftleft(F.col("start").cast("long"), 32) + F.col("length")
        return materialize(
            repeats.groupBy("doc_id", "variant").agg(
                F.collect_list(encoded_span).alias("spans")
            )
        )


def _pack_super_kmers(
    window: int, buckets: BucketPartitioner, batches: Batches
) -> Batches:
    """Pack super-k-mers for the shuffle, omitting the words of any that also occur in the batch under a smaller id."""
    for batch in text_batches(batches):
        words = TokenizedTexts.split(batch["text"])
        starts, row_indices = words.windows(window)
        minimisers = _minimisers(words.hashes(), window)[starts]
        run_starts, run_lengths = _find_runs(
            (np.diff(minimisers) == 0) & (np.diff(row_indices) == 0), len(starts)
        )
        starts = starts[run_starts]
        row_indices = row_indices[run_starts]
        lengths = run_lengths + window - 1
        doc_ids = batch["doc_id"].to_numpy()[row_indices]
        phrases = words.phrases(starts, lengths)
        phrases = pc.if_else(
            _occurs_in_earlier_doc(
                phrases.dictionary_encode().indices.to_numpy(), doc_ids
            ),
            "",
            phrases,
        )
        columns = [
            doc_ids,
            batch["variant"].take(row_indices),
            starts - words.firsts[row_indices],
            lengths,
            phrases,
        ]
        yield buckets.pack(columns, scramble(minimisers[run_starts]))


def _minimisers(word_hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the minimiser of the window starting at each position."""
    ngram_size = min(_MINIMISER_WORDS, window)
    ngram_hashes = scramble(window_hashes(word_hashes, ngram_size))
    min_hashes = ngram_hashes.copy()
    for shift in range(1, window - ngram_size + 1):
        np.minimum(min_hashes[:-shift], ngram_hashes[shift:], out=min_hashes[:-shift])
    return min_hashes


def _find_bucket_repeats(
    super_kmers: pa.RecordBatch, window: int, is_slice: bool
) -> pa.Table:
    """Return the repeated spans in a bucket, with ``words`` set to null.

    A slice of a skewed bucket cannot rule out duplicates in other slices, so it also emits its remaining windows with
    their words, to be resolved downstream.
    """
    words = TokenizedTexts.split(super_kmers["words"])
    starts, source_rows = words.windows(window)
    is_repeat = _occurs_in_earlier_doc(
        words.number_windows(starts, window),
        super_kmers["doc_id"].to_numpy()[source_rows],
    )
    doc_offsets = super_kmers["start"].to_numpy() - words.firsts

    def build_spans(
        rows: np.ndarray,
        span_starts: np.ndarray,
        lengths: np.ndarray,
        with_words: bool = False,
    ) -> pa.RecordBatch:
        key_cols = super_kmers.select(["doc_id", "variant"]).take(rows).columns
        phrases = (
            words.phrases(span_starts, lengths)
            if with_words
            else pa.nulls(len(rows), pa.string())
        )
        return pa.record_batch(
            [*key_cols, span_starts + doc_offsets[rows], lengths, phrases],
            schema=_PHRASE_SCHEMA,
        )

    known_repeat_rows = np.flatnonzero(words.counts == 0)
    repeat_starts = starts[is_repeat]
    repeat_rows = source_rows[is_repeat]
    run_starts, run_lengths = _find_runs(
        (np.diff(repeat_starts) == 1) & (np.diff(repeat_rows) == 0), len(repeat_starts)
    )
    span_batches = [
        build_spans(
            known_repeat_rows,
            words.firsts[known_repeat_rows],
            super_kmers["length"].to_numpy()[known_repeat_rows],
        ),
        build_spans(
            repeat_rows[run_starts], repeat_starts[run_starts], run_lengths + window - 1
        ),
    ]
    if is_slice:
        span_batches.append(
            build_spans(
                source_rows[~is_repeat],
                starts[~is_repeat],
                np.full(len(starts) - len(repeat_starts), window),
                True,
            )
        )
    return pa.Table.from_batches(span_batches)


def _find_runs(continues_run: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run, given whether each element after the first continues a run."""
    run_starts = np.flatnonzero(np.concatenate([[size > 0], ~continues_run]))
    return run_starts, np.diff(run_starts, append=size)


def _occurs_in_earlier_doc(phrase_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the elements whose phrase id also occurs with a smaller document id."""
    min_doc_ids = np.full(len(phrase_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, phrase_ids, doc_ids)
    return doc_ids > min_doc_ids[phrase_ids]


def _remove_spans_from_batches(batches: Batches) -> Batches:
    spans_type = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())]))
    for batch in text_batches(batches):
        texts = batch["text"].cast(pa.binary()).to_pylist()
        removed = [
            _merge_spans(divmod(span, 1 << 32) for span in spans or ())
            for spans in batch["spans"].to_pylist()
        ]
        yield pa.record_batch(
            {
                "text": pa.array(
                    map(_remove_word_spans, texts, removed), pa.binary()
                ).view(pa.string()),
                "n_words": pa.array(
                    [len((text or b"").split()) for text in texts], pa.int64()
                ),
                "n_removed": pa.array(
                    [sum(length for _, length in spans) for spans in removed],
                    pa.int64(),
                ),
                "removed": pa.array(removed, spans_type),
            }
        )


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sort ``(start, length)`` spans and merge those that overlap or are adjacent."""
    merged = []
    for start, length in sorted(spans):
        if merged and start <= sum(merged[-1]):
            prev_start, prev_length = merged.pop()
            start, length = prev_start, max(prev_length, start + length - prev_start)
        merged.append((start, length))
    return merged


def _remove_word_spans(text: bytes | None, runs: list[tuple[int, int]]) -> bytes | None:
    if not runs:
        return text
    words = _WORD_AND_SPACE.findall(text)
    span_pairs = itertools.pairwise([(0, 0), *runs, (len(words), 0)])
    return b"".join(
        b"".join(words[sum(prev_span) : next_span[0]])
        for prev_span, next_span in span_pairs
    ).rstrip()
