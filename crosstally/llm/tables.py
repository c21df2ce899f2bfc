"""Spark DataFrame and Arrow batch helpers shared by all operators."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crosstally.functions.columns import (
    reserve_unique_name,
    column,
    columns,
    row_hash,
    total,
)

# Approximate text bytes per batch, which bounds a task's array sizes. A longer text is never split.
BATCH_BYTES = 4 << 20

_CANDIDATES_PER_RESULT = 32

Batches = Iterator[pa.RecordBatch]


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def count_text_bytes(documents: DataFrame) -> int:
    """Return the total text size in bytes, plus one terminator byte per row."""
    return documents.agg(
        total(F.octet_length(F.col("text").cast("string"))) + F.count("*")
    ).first()[0]


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    return reserve_unique_name(base_name, {name.lower() for name in df.columns})


def release_memory() -> None:
    """Release unused Arrow memory. Python workers are reused across jobs and would otherwise retain peak usage."""
    pa.default_memory_pool().release_unused()


def text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BATCH_BYTES
) -> Batches:
    """Split batches into non-empty slices of about ``target_bytes`` bytes of ``text``."""
    for batch in batches:
        release_memory()
        slice_ids = (
            np.cumsum(
                pc.binary_length(batch["text"]).fill_null(0).to_numpy(), dtype=np.int64
            )
            // target_bytes
        )
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, stop in itertools.pairwise([*starts, len(batch)]):
            yield batch.slice(start, stop - start)


def with_computed_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    compute: Callable[[Batches], Batches],
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to each partition's ``inputs``.

    ``compute`` must yield one output row per input row, in order. Only the inputs leave the JVM, so other columns may
    have any name and type.
    """
    result_type = StructType.fromDDL(schema)
    result_col = unique_column_name(df, "_computed")

    def compute_structs(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in compute(map(pa.RecordBatch.from_struct_array, structs)):
            yield batch.rename_columns(result_type.names).to_struct_array()

    # Mark the UDF nondeterministic, or Spark would inline and re-evaluate it in every filter on its output.
    computed = df.withColumn(
        result_col,
        F.arrow_udf(compute_structs, result_type).asNondeterministic()(
            F.struct(*inputs)
        ),
    )
    return computed.withColumns(
        {name: F.col(result_col)[name] for name in result_type.names}
    ).drop(result_col)


def top_by_frequency(counts: DataFrame, total_count: int, limit: int) -> DataFrame:
    """Return up to ``limit`` rows with the highest ``n``, where ``total_count`` is the sum of ``n`` over all rows.

    Low-frequency rows are filtered out first, so at most a fixed multiple of ``limit`` rows need to be sorted.
    """
    return (
        counts.filter(F.col("n") >= total_count / (_CANDIDATES_PER_RESULT * limit))
        .orderBy(F.desc("n"))
        .limit(limit)
    )


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Keep the row with the greatest ``text`` per ``doc_id``. Texts are shuffled only if there are duplicate ids."""
    if (
        documents.groupBy("doc_id")
        .count()
        .filter("count > 1 AND doc_id IS NOT NULL")
        .isEmpty()
    ):
        return documents
    rank_col = unique_column_name(documents, "_rank")
    window_spec = Window.partitionBy("doc_id").orderBy(
        F.desc("text"), row_hash(documents.schema)
    )
    ranked = documents.filter("doc_id IS NOT NULL").withColumn(
        rank_col, F.row_number().over(window_spec)
    )
    return (
        ranked.filter(F.col(rank_col) == 1)
        .drop(rank_col)
        .union(documents.filter("doc_id IS NULL"))
    )


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    label_cols: Sequence[str],
    max_examples: int,
) -> DataFrame:
    """Sample up to ``max_examples`` labelled documents by id hash and deduplicate them by text.

    Returns ``text``, its hash ``example`` and a boolean for each of ``label_cols``. Rows with a null id or label are
    dropped. Conflicting labels for the same id or text are resolved by majority vote, with ties resolving to true.
    """

    def majority_vote(df: DataFrame, key: str, *extra_aggs: Column) -> DataFrame:
        votes = (
            (F.avg(column(name).cast("boolean").cast("int")) >= 0.5).alias(name)
            for name in label_cols
        )
        return df.groupBy(key).agg(*votes, *extra_aggs)

    valid_labels = labels.select("doc_id", *columns(label_cols)).dropna()
    sample_fraction = (
        2
        * max_examples
        / max(valid_labels.agg(F.approx_count_distinct("doc_id")).first()[0], 1)
    )
    sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5
    sampled_labels = (
        majority_vote(valid_labels.filter(sample_key <= sample_fraction), "doc_id")
        .orderBy(sample_key, "doc_id")
        .limit(max_examples)
    )
    labelled_texts = documents.select("doc_id", sanitized_text()).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    deduplicated = majority_vote(labelled_texts, "doc_id", F.max("text").alias("text"))
    return majority_vote(deduplicated, "text").withColumn("example", F.xxhash64("text"))
