"""Tests comparing segmentation sampling, tokenization and sequence packing with reference implementations."""

import itertools
import math
import random
import struct
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from crosstally.llm.lattice import Vocabulary
from crosstally.llm.packing import (
    SumOfSquaresPacker,
    assemble_sequences,
    pack_documents,
)
from crosstally.llm.queries import resolve_tokenizer_path
from crosstally.llm.segmentations import decode_segmentations, sample_segmentations
from crosstally.llm.token_ids import tokenize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support.tables import make_df, to_tuples

ALPHA = 0.15


@pytest.fixture(scope="module")
def piece_model():
    return resolve_tokenizer_path("piece_bpe_32k.model")


def all_segmentations(model_path, text):
    """Return the probability of every segmentation of ``text``, which must not require byte fallback."""
    vocabulary = Vocabulary.load(model_path, ALPHA)
    piece_ids = {
        vocabulary.texts[piece_id].as_py(): int(piece_id)
        for piece_id in vocabulary.spelt
        if piece_id >= 0
    }

    def segment(rest):
        prefixes = (
            rest[:size] for size in range(1, len(rest) + 1) if rest[:size] in piece_ids
        )
        return (
            [
                (piece_ids[prefix], *tail)
                for prefix in prefixes
                for tail in segment(rest[len(prefix) :])
            ]
            if rest
            else [()]
        )

    weights = {
        ids: math.exp(vocabulary.log_probs[list(ids)].sum())
        for ids in segment(f" {text}".encode())
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def draw_samples(spark, model_path, rows, num_samples, **options):
    sampled_df = sample_segmentations(
        make_documents_df(spark, rows), model_path, num_samples, alpha=ALPHA, **options
    )
    return sampled_df.toArrow()["samples"].to_pylist()


def test_requesting_too_many_samples_returns_each_segmentation_once(spark, piece_model):
    expected = all_segmentations(piece_model, "thé in")
    for samples in draw_samples(
        spark, piece_model, [(n, "thé in") for n in range(5)], len(expected) + 2
    ):
        assert len(samples) == len(expected)
        assert {
            tuple(sample["ids"]): math.exp(sample["log_prob"]) for sample in samples
        } == pytest.approx(expected)
        assert {sample["log_inclusion"] for sample in samples} == {0.0}


def test_samples_are_drawn_without_replacement_and_inclusion_scores_are_unbiased(
    spark, piece_model
):
    probs = all_segmentations(piece_model, "the a")
    num_rows = 8_000
    samples_per_row = draw_samples(
        spark, piece_model, [(n, "the a") for n in range(num_rows)], 3
    )
    expected = Counter()
    observed = Counter()
    estimates = Counter()
    for a, b, c in itertools.permutations(probs, 3):
        joint_prob = (
            probs[a] * probs[b] / (1 - probs[a]) * probs[c] / (1 - probs[a] - probs[b])
        )
        expected.update(dict.fromkeys(enumerate((a, b, c)), joint_prob))
    for rank, sample in itertools.chain.from_iterable(map(enumerate, samples_per_row)):
        observed[rank, tuple(sample["ids"])] += 1 / num_rows
        estimates[tuple(sample["ids"])] += (
            math.exp(sample["log_prob"] - sample["log_inclusion"]) / num_rows
        )
    assert dict.fromkeys(expected, 0) | dict(observed) == pytest.approx(
        dict(expected), abs=0.02
    )
    assert dict(estimates) == pytest.approx(probs, abs=0.02)


def test_samples_depend_on_key_and_seed_but_not_on_other_rows(spark, piece_model):
    text = generate_text(0, 300)
    baseline, other_key_samples = draw_samples(
        spark, piece_model, [(7, text), (8, text)], 4
    )
    assert (
        draw_samples(spark, piece_model, [*enumerate(EDGE_CASE_TEXTS), (7, text)], 4)[
            -1
        ]
        == baseline
    )
    assert (
        other_key_samples
        != baseline
        != draw_samples(spark, piece_model, [(7, text)], 4, seed=1)[0]
    )
    assert len({tuple(sample["ids"]) for sample in baseline}) == 4


def test_decoding_matches_sentencepiece(spark, piece_model):
    model = SentencePieceProcessor(model_file=piece_model)
    id_lists = [
        *model.encode([text for text in EDGE_CASE_TEXTS if text]),
        [1, *model.encode("hello"), 2],
        [3 + 0xFF],
    ]
    df = with_clashing_columns(
        make_df(
            spark, "ids array<int>", zip([*id_lists, [], None, [None], [-1], [32_000]])
        )
    )
    texts = decode_segmentations(df, piece_model).toArrow()["text"].to_pylist()
    assert texts == [*model.decode(id_lists), "", None, None, None, None]


@pytest.mark.parametrize(
    ("name", "special"),
    [
        ("byte_bpe_50k.json", True),
        ("byte_bpe_50k.json", False),
        ("word_bpe_49k.json", True),
    ],
)
def test_token_ids_match_full_text_encoding(spark, name, special):
    # Generate strings that cover every pair of adjacent character classes.
    parts = [
        *"aZé1,.'s\n\t\x1c\x85  　梦😀 ",
        " ",
        "'ll",
        "the",
        "...",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=30)) for _ in range(2_000)),
    ]
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    tokenizer.encode_special_tokens = not special
    result_df = tokenize(
        make_documents_df(spark, enumerate(texts)),
        resolve_tokenizer_path(name),
        parse_special_tokens=special,
    )
    for text, ids in to_tuples(result_df.select("text", "token_ids")):
        assert (
            np.frombuffer(ids, "<u4").tolist()
            == tokenizer.encode(text or "", add_special_tokens=False).ids
        )


@pytest.mark.parametrize("opening_cost", [0, 5])
def test_each_placement_minimizes_sum_of_squares(opening_cost):
    def compute_cost(gaps):
        return sum(
            n**2 for gap, n in Counter(gaps).items() if gap
        ) + opening_cost * len(gaps)

    rng, packer, gaps = random.Random(0), SumOfSquaresPacker(20, opening_cost), []
    for length in rng.choices(range(1, 21), k=300):
        candidates = (entry for entry in enumerate([*gaps, 20]) if entry[1] >= length)
        options = {
            i: [*gaps[:i], gap - length, *gaps[i + 1 :]] for i, gap in candidates
        }
        sequence_id, offset = packer.place(length)
        gaps = options[sequence_id]
        assert (compute_cost(gaps), offset + length) == (
            min(map(compute_cost, options.values())),
            20 - gaps[sequence_id],
        )


def test_documents_round_trip_through_multi_shard_packing(spark):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    texts = [generate_text(n, n % 20) for n in range(300)]
    chunks_df = pack_documents(
        make_documents_df(spark, enumerate(texts)),
        path,
        128,
        end_id=50_256,
        shard_bytes=4_000,
    )
    tokenizer, decoded = Tokenizer.from_file(path), {}
    for row in assemble_sequences(chunks_df).collect():
        ids = struct.unpack(f"<{len(row.token_ids) // 4}I", row.token_ids)
        assert len(ids) <= 128
        for doc_id, (start, end) in zip(
            row.doc_ids, itertools.pairwise([*row.offsets, len(ids)])
        ):
            decoded[doc_id] = tokenizer.decode(
                ids[start:end], skip_special_tokens=False
            )
    assert decoded == {n: f"{text}<|endoftext|>" for n, text in enumerate(texts)}
