"""Test the quality and toxicity models on held-out data. The abusive words in the texts generated here are made up."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from crosstally.llm.boosting import Forest
from crosstally.llm.quality import QualityFilter
from crosstally.llm.queries import read_corpus_table
from crosstally.llm.tables import sample_labelled_documents
from crosstally.llm.toxicity import ClassifierChain, fit_toxicity, flag_toxic
from tests.llm.corpora import make_documents_df, generate_text
from tests.support.tables import to_multiset, make_df, to_tuples


@pytest.fixture(scope="module")
def split(spark, data_dir):
    """Return all documents, the training labels, and the held-out documents with their labels in ``truth``."""
    documents_df, labels_df = (
        read_corpus_table(spark, str(data_dir / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    test_labels_df = labels_df.filter("doc_id % 3 = 0").select(
        "doc_id", F.struct("quality", "toxic").alias("truth")
    )
    return (
        documents_df,
        labels_df.filter("doc_id % 3 > 0"),
        documents_df.join(test_labels_df, "doc_id"),
    )


def test_quality_filter_classifies_held_out_documents(split):
    documents_df, train_labels_df, test_df = split
    predictions_df = QualityFilter.fit(documents_df, train_labels_df).judge(test_df)
    keep_rates = dict(
        to_tuples(
            predictions_df.groupBy("truth.quality").agg(
                F.avg(F.col("kept").cast("int"))
            )
        )
    )
    assert keep_rates[0] < 0.03
    assert keep_rates[1] > 0.95


def test_classifier_chain_flags_held_out_toxic_documents(split):
    documents_df, train_labels_df, test_df = split
    flagged_df = flag_toxic(test_df, fit_toxicity(documents_df, train_labels_df))
    flag_rates = dict(
        to_tuples(
            flagged_df.groupBy(F.col("truth.toxic").alias("label")).agg(
                F.avg(F.col("toxic").cast("int"))
            )
        )
    )
    assert flag_rates[0] < 0.01
    # About 7% of the documents labelled toxic contain no abusive words.
    assert flag_rates[1] > 0.85


def test_forest_respects_monotonic_constraints():
    rng = np.random.default_rng(0)
    features = rng.uniform(-2, 2, (3_000, 3))
    signal = (
        features[:, 0]
        + np.sin(5 * features[:, 0])
        - features[:, 1]
        + np.cos(3 * features[:, 2])
    )
    labels = (signal > rng.normal(0, 0.3, 3_000)) * 1.0
    grid = np.array(list(itertools.product(np.linspace(-3, 3, 25), repeat=3)))
    constrained, unconstrained = (
        Forest.fit(features[:2_000], labels[:2_000], np.array(constraints))
        for constraints in ([1, -1, 0], [0, 0, 0])
    )
    surface = constrained.predict(grid).reshape(25, 25, 25)
    assert np.diff(surface, axis=0).min() >= 0 >= np.diff(surface, axis=1).max()
    assert np.diff(surface, axis=2).min() < 0 < np.diff(surface, axis=2).max()
    assert np.diff(unconstrained.predict(grid).reshape(25, 25, 25), axis=0).min() < 0
    assert (
        (constrained.predict(features[2_000:]) > 0.5) == labels[2_000:]
    ).mean() > 0.85


def test_quality_filter_applies_only_fixed_rules_without_labels(spark):
    repeated_text = "a b c d e " * 2
    borderline_texts = [
        generate_text(0, 9),
        generate_text(0, 10),
        repeated_text + generate_text(0, 39),
        repeated_text + generate_text(0, 40),
    ]
    documents_df = make_documents_df(spark, enumerate([*borderline_texts, None]))
    predictions_df = QualityFilter.fit(
        documents_df, make_df(spark, "doc_id long, quality int", [])
    ).judge(documents_df)
    assert predictions_df.toArrow()["kept"].to_pylist() == [
        False,
        True,
        False,
        True,
        False,
    ]


def test_sample_respects_size_limit_and_deduplicates_texts(spark):
    documents_df = make_documents_df(
        spark,
        [
            (1, "a"),
            (1, "a"),
            (2, "b"),
            (3, "b"),
            (4, "b"),
            (5, None),
            (6, "c"),
            (None, "d"),
        ],
    )
    label_rows = [(1, 0), (1, 1), (2, 1), (3, 0), (4, 0), (5, 0), (6, None), (None, 1)]
    labels_df = make_df(spark, "doc_id long, bad int", label_rows)
    sample_df = sample_labelled_documents(documents_df, labels_df, ["bad"], 100)
    assert to_multiset(sample_df.drop("example")) == to_multiset(
        [("a", True), ("b", False), ("", False)]
    )
    assert (
        0 < sample_labelled_documents(documents_df, labels_df, ["bad"], 2).count() <= 2
    )


def test_classifier_chain_uses_earlier_predictions_as_features(spark):
    # "severe" means both insult and threat. Neither word alone implies it, so it can only be learned through the chain.
    flags = ((n, n % 2, n // 2 % 2) for n in range(600))
    rows = [
        (
            n,
            f"{generate_text(n, 30)} {'zork' * insult} {'blarg' * threat}",
            insult,
            threat,
            insult * threat,
        )
        for n, insult, threat in flags
    ]
    labelled_df = make_df(
        spark, "doc_id long, text string, insult int, threat int, severe int", rows
    )
    categories = ["insult", "threat", "severe"]
    chain = ClassifierChain.fit(
        sample_labelled_documents(
            labelled_df, labelled_df.filter("doc_id < 400"), categories, 1_000
        ),
        categories,
    )
    assert chain.models[2].weights[-2:].min() > 2
    predictions = chain.predict(labelled_df.filter("doc_id >= 400")).collect()
    assert all(
        round(row[f"{name}_score"]) == row[name]
        for row in predictions
        for name in categories
    )


def test_out_of_fold_predictions_downweight_overfitted_classifier(spark):
    # Each pair of rows shares a word and a label. Holding one row out leaves too few examples to learn that word.
    rows = [
        (n, f"{n // 2:03} row{n:03}", n // 2 % 3 == 0, n // 2 % 3 == 0)
        for n in range(300)
    ]
    labelled_df = make_df(
        spark, "doc_id long, text string, first boolean, second boolean", rows
    )
    chain = ClassifierChain.fit(
        sample_labelled_documents(labelled_df, labelled_df, ["first", "second"], 1_000),
        ["first", "second"],
    )
    assert all(
        (row.first_score > 0.5) == row.first
        for row in chain.predict(labelled_df).collect()
    )
    assert chain.models[1].weights[-1] < 0.5
