"""Tests comparing corpus queries with SQL or Python references on generated, edge-case and empty corpora."""

import math
import struct
import zlib
from collections import defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from crosstally.llm import queries
from tests.support.tables import to_multiset, parametrize_queries, to_tuples

CORPORA = ("small", "awkward", "empty")

SQL_BY_QUERY = {
    queries.archive_pages: queries.ARCHIVED_PAGES_SQL,
    queries.dedupe_substrings: queries.KEPT_WORDS_SQL,
    queries.search_embeddings: queries.TOP_INNER_PRODUCTS_SQL,
    queries.judge_quality: queries.QUALITY_COUNTS_SQL,
    queries.group_near_duplicates: queries.NEAR_DUPLICATE_GROUPS_SQL,
}


@parametrize_queries(list(SQL_BY_QUERY), *CORPORA)
def test_query_matches_reference_sql(outcome, corpus_sql, query):
    expected = corpus_sql(SQL_BY_QUERY[query])
    assert outcome.column_names[: len(expected.columns)] == expected.columns
    assert to_multiset(outcome.select(expected.columns)) == to_multiset(
        expected.fetchall()
    )


@parametrize_queries(queries.score_language, *CORPORA)
def test_baseline_language_scores_match_reference_sql(outcome, corpus_sql):
    expected = corpus_sql(queries.UNIGRAM_SCORES_SQL)
    actual_rows, expected_rows = (
        sorted(rows, key=repr)
        for rows in (to_tuples(outcome.select(expected.columns)), expected.fetchall())
    )
    assert [row[:-1] for row in actual_rows] == [row[:-1] for row in expected_rows]
    assert [row[-1] for row in actual_rows] == pytest.approx(
        [row[-1] for row in expected_rows], rel=1e-9
    )
    assert all(-math.inf < score <= 0 for score in outcome["score"].to_pylist())


@parametrize_queries(queries.sample_subwords, *CORPORA)
def test_samples_round_trip_through_sentencepiece(outcome, given):
    model = SentencePieceProcessor(
        model_file=queries.resolve_tokenizer_path("piece_bpe_32k.model")
    )
    decoded = [
        (row["doc_id"], model.decode(row["ids"]) or "", row["sample"])
        for row in outcome.to_pylist()
    ]
    texts = [(row["doc_id"], row["text"] or "") for row in given("documents")]
    assert to_multiset(row[:2] for row in decoded if row[2] == 0) == to_multiset(texts)
    assert {row[:2] for row in decoded} == set(texts)
    assert all(outcome["round_trip"].to_pylist())


@parametrize_queries([queries.judge_toxicity, queries.judge_quality], *CORPORA)
def test_classifies_every_document(outcome, given):
    assert to_multiset(outcome.select(["doc_id"])) == to_multiset(
        (row["doc_id"],) for row in given("documents")
    )
    assert not any(
        column.null_count for column in outcome.drop_columns("doc_id").columns
    )


@parametrize_queries(queries.pack_sequences, "medium", "awkward", "empty")
def test_packed_chunks_match_tokenizer_with_minimal_padding(outcome, given):
    tokenizer = Tokenizer.from_file(queries.resolve_tokenizer_path("byte_bpe_50k.json"))
    expected = []
    for row in given("documents"):
        ids = [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 0]
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -2048))):
            chunk = ids[max(end - 2048, 0) : end]
            checksum = zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk))
            expected.append(
                (row["doc_id"], chunk_index, end - len(chunk), len(chunk), checksum)
            )
    assert to_multiset(outcome.drop_columns(["sequence_id", "offset"])) == to_multiset(
        expected
    )
    assert (
        count_gapless_sequences(outcome)
        <= 1.01 * sum(row[3] for row in expected) / 2048 + 1
    )


@parametrize_queries(corpus_pipeline.run, *CORPORA)
def test_pipeline_packs_subset_of_input_documents(outcome, given):
    packed_ids = set(outcome["doc_id"].to_pylist())
    input_ids = {row["doc_id"] for row in given("documents")}
    assert packed_ids <= input_ids
    assert len(input_ids) / 2 <= len(packed_ids) <= len(input_ids) * 0.9
    assert count_gapless_sequences(outcome) <= len(outcome)


def count_gapless_sequences(chunks):
    sequence_lengths = defaultdict(int)
    for row in chunks.sort_by("offset").to_pylist():
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert all(length <= 2048 for length in sequence_lengths.values())
    return len(sequence_lengths)
