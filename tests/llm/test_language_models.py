"""Tests for the context and unigram language models on synthetic text."""

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from crosstally.llm.context_model import ContextModel
from crosstally.llm.mixing import BitCounts, Mixer, compute_code_lengths
from crosstally.llm.unigrams import UnigramModel
from tests.llm.corpora import make_documents_df, generate_text, with_clashing_columns
from tests.support.tables import make_df, to_tuples


@pytest.fixture(scope="module")
def training(spark):
    return make_documents_df(spark, [(n, generate_text(n, 150)) for n in range(300)])


@pytest.fixture(scope="module")
def model(training):
    return ContextModel.fit(training, shard_grams=2_000)


def bits_per_byte(spark, model, *texts, **options):
    scored_df = model.score(make_documents_df(spark, enumerate(texts)), **options)
    return [
        bits
        for _, bits in sorted(to_tuples(scored_df.select("doc_id", "bits_per_byte")))
    ]


def test_next_byte_probabilities_sum_to_one_and_match_document_score(spark, model):
    def extract_ngrams(data):
        return [int.from_bytes((b"\n" * 5 + data)[i : i + 6]) for i in range(len(data))]

    def compute_bits(data):
        ngrams = np.array(extract_ngrams(data))
        odds = np.array([np.frombuffer(predictions[ngram], "<f2") for ngram in ngrams])
        return compute_code_lengths(
            odds, fallback[ngrams % 256**2], np.arange(len(data)), np.array([len(data)])
        )[0]

    text = generate_text("new", 60).encode()
    fallback = BitCounts(model.short.value).fallback()
    continuations = {
        prefix: [prefix + bytes([byte]) for byte in range(256)]
        for prefix in (text[:1], text[:20], text)
    }
    ngram_rows = {
        (ngram,)
        for texts in continuations.values()
        for data in texts
        for ngram in extract_ngrams(data)
    }
    predictions = dict(
        to_tuples(model.predict(make_df(spark, "gram long", ngram_rows)))
    )
    for prefix, texts in continuations.items():
        assert sum(
            2 ** (compute_bits(prefix) - compute_bits(data)) for data in texts
        ) == pytest.approx(1, abs=0.01)
    scored_row = model.score(make_documents_df(spark, [(1, text.decode())])).first()
    assert scored_row.score == pytest.approx(
        -compute_bits(text + b"\n") * math.log10(2)
    )


def test_fluent_text_has_lower_bits_per_byte_than_shuffled_text(spark, model):
    text = generate_text("new", 200)
    shuffled = "".join(random.Random(0).sample(text, len(text)))
    texts = [text, shuffled, f" {text.title()}\t".replace(" ", "\n "), None]
    scored_df = model.score(
        with_clashing_columns(make_documents_df(spark, enumerate(texts)))
    )
    fluent, garbled, reformatted, empty = sorted(
        scored_df.collect(), key=lambda row: row.doc_id
    )
    assert fluent.bits_per_byte < 2 < 5 < garbled.bits_per_byte
    assert fluent.score == reformatted.score
    assert (fluent.n_bytes, empty.n_bytes) == (len(text.encode()) + 1, 1)


def test_trained_mixer_outperforms_equal_weights(spark, model):
    text = generate_text("new", 1_000)
    assert bits_per_byte(spark, model, text) < bits_per_byte(
        spark, replace(model, mixer=Mixer.untrained()), text
    )


def test_model_adapts_within_document(spark, model):
    noise = "".join(random.Random(0).choices("aeiouklmn", k=512))
    single_bpb, repeated_bpb = bits_per_byte(spark, model, noise, noise * 8)
    assert repeated_bpb < 0.9 * single_bpb


def test_scores_are_independent_of_partitioning_and_broadcast_size(
    spark, training, model
):
    other_model = ContextModel.fit(training.repartition(7), shard_grams=2_000)
    texts = [generate_text("new", 100), "qq", "qq", ""]
    assert model.shards > 1
    assert bits_per_byte(spark, other_model, *texts, common_grams=10) == pytest.approx(
        bits_per_byte(spark, model, *texts)
    )


def test_empty_training_set_yields_eight_bits_per_byte(spark, training):
    assert bits_per_byte(
        spark, ContextModel.fit(training.limit(0)), "any text"
    ) == pytest.approx([8], abs=1e-3)


def test_unigram_scores_match_reference_for_joined_and_broadcast_tokens(spark):
    texts = [generate_text(n, 40) for n in range(50)] + ["y" * 100] * 3
    counts = Counter(token for text in texts[10:] for token in [*text.split(), None])
    df = make_documents_df(spark, enumerate(texts))
    scored_df = UnigramModel.fit(df.filter("doc_id >= 10")).score(
        with_clashing_columns(df), common_tokens=5
    )
    for doc_id, n_known, score in to_tuples(
        scored_df.select("doc_id", "n_known", "base_score")
    ):
        frequencies = [counts[token] for token in [*texts[doc_id].split(), None]]
        assert n_known == np.count_nonzero(frequencies)
        assert score == pytest.approx(
            sum(
                math.log10((n + 1) / (counts.total() + len(counts) + 1))
                for n in frequencies
            )
        )
