"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last preserve the input columns. Both classifiers
are trained on the labelled documents in the corpus folder, regardless of the DataFrame being filtered.

The stages share executors, whose heaps and Python workers retain the peak memory used by any stage. Each stage
therefore lowers the session's Arrow batch size, and does not restore it because its result is evaluated lazily.
`run` materializes every result and restores the batch size on exit.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosstally.functions.columns import columns
from crosstally.llm.jaccard import drop_near_duplicates
from crosstally.llm.packing import pack_documents
from crosstally.llm.quality import QualityFilter
from crosstally.llm.queries import read_corpus_table, resolve_tokenizer_path
from crosstally.llm.substrings import remove_repeated_windows
from crosstally.llm.toxicity import fit_toxicity, flag_toxic
from crosstally.session import temporary_settings
from crosstally.sources import paths
from crosstally.workspace import materialize, scratch_folder, write_table

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = "2m"

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_small_batches(stage: Stage) -> Stage:
    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
        return stage(spark, docs, sf_dir)

    return wrapper


@_with_small_batches
def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules and tree classifier. Null and empty texts are dropped."""
    quality_filter = QualityFilter.fit(
        read_corpus_table(spark, sf_dir, "documents"),
        read_corpus_table(spark, sf_dir, "labels"),
    )
    return quality_filter.judge(_wrap_rows(docs)).filter("kept").select("row.*")


@_with_small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier chain flags as toxic. Null and empty texts are kept."""
    classifier_chain = fit_toxicity(
        read_corpus_table(spark, sf_dir, "documents"),
        read_corpus_table(spark, sf_dir, "labels"),
    )
    return (
        flag_toxic(_wrap_rows(docs), classifier_chain)
        .filter("NOT toxic")
        .select("row.*")
    )


@_with_small_batches
def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping one row with the smallest id per group. Rows with no id or no words are kept."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


@_with_small_batches
def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents that are entirely duplicated.

    ``n_chars`` is updated to match. Rows with nothing removed, such as those with no id or no words, are unchanged.
    """
    deduplicated_df = remove_repeated_windows(_wrap_rows(docs), window=13).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    updated_columns = {
        "text": F.col("text"),
        "n_chars": F.expr("if(n_removed > 0, length(text), row.n_chars)"),
    }
    return deduplicated_df.select(
        *(
            updated_columns.get(name, F.col("row")[name]).alias(name)
            for name in docs.columns
        )
    )


@_with_small_batches
def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences, returning one row per chunk with its token ids and position."""
    return pack_documents(
        docs, resolve_tokenizer_path("byte_bpe_50k.json"), capacity=2048
    )


STAGES = [
    ("quality_rules", drop_junk),
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", drop_copies),
    ("substring_dedup", cut_repeats),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a corpus folder's documents. Each result is written as Parquet and read by the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with scratch_folder(spark) as scratch_dir, temporary_settings(
        spark, {ARROW_BATCH_SETTING: ARROW_BATCH_BYTES}
    ):
        for name, stage in cleaning_stages:
            docs = write_table(
                stage(spark, docs, sf_dir), paths.join(scratch_dir, name)
            )
        return materialize(final_stage(spark, docs, sf_dir))


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the operator inputs, and nest the original columns in ``row`` so operators cannot overwrite them."""
    return docs.select("doc_id", "text", F.struct(*columns(docs.columns)).alias("row"))
