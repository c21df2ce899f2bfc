"""Tests for each pipeline stage, using handcrafted cases mixed with generated documents."""

import pytest

import corpus_pipeline
from crosstally.llm.queries import read_corpus_table
from tests.llm.corpora import apply_random_edits, with_clashing_columns
from tests.support.tables import make_df, to_tuples


@pytest.fixture(scope="module")
def clean(spark, corpus_folders):
    """Return four unrelated, high-quality, non-toxic English texts."""
    docs_df, labels_df = (
        read_corpus_table(spark, corpus_folders["medium"], name)
        for name in ("documents", "labels")
    )
    clean_df = docs_df.join(labels_df, "doc_id").filter(
        "quality = 1 AND toxic = 0 AND lang = 'en' AND n_chars > 1500"
    )
    return [row.text for row in clean_df.orderBy("doc_id").take(4)]


@pytest.fixture
def apply(spark, corpus_folders):
    def run_stage(stage, texts):
        rows = [(n, text, "en", None, len(text or "")) for n, text in enumerate(texts)]
        schema = "doc_id long, text string, lang string, source string, n_chars long"
        input_df = with_clashing_columns(make_df(spark, schema, rows))
        result_df = stage(spark, input_df, corpus_folders["medium"])
        assert result_df.dtypes == input_df.dtypes
        result_rows = to_tuples(result_df.select("doc_id", "text", "n_chars"))
        assert all(n_chars == len(text or "") for _, text, n_chars in result_rows)
        return {doc_id: text for doc_id, text, _ in result_rows}

    return run_stage


def test_drops_low_quality_documents(apply, clean):
    low_quality = [
        clean[0].replace(" ", "### "),
        "buy now " * 80,
        "too short",
        "",
        None,
    ]
    assert apply(corpus_pipeline.drop_junk, clean + low_quality) == dict(
        enumerate(clean)
    )


def test_drops_toxic_documents(apply, clean):
    toxic_text = (
        clean[0].replace(" the ", " stupid ", 3).replace(" of ", " worthless ", 3)
    )
    assert apply(corpus_pipeline.drop_toxic, [*clean, None, toxic_text]) == dict(
        enumerate([*clean, None])
    )


def test_drops_exact_and_near_duplicates(apply, clean):
    expected = [*clean, None, None]
    assert apply(
        corpus_pipeline.drop_copies,
        [*expected, clean[1], apply_random_edits(clean[2], 0, 2)],
    ) == dict(enumerate(expected))


def test_removes_duplicate_passages(apply, clean):
    passage = " ".join(clean[0].split()[20:80])
    actual = apply(
        corpus_pipeline.cut_repeats,
        [clean[0], f"Opening {passage} closing.", passage, None],
    )
    assert actual == {0: clean[0], 1: "Opening closing.", 3: None}


def test_run_preserves_arrow_batch_size_config(spark, corpus_folders, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    session = spark.newSession()
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session.conf.set(config_key, "48m")
    assert corpus_pipeline.run(session, corpus_folders["empty"]).isEmpty()
    assert session.conf.get(config_key) == "48m"
