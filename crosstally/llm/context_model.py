"""A byte-level context-mixing language model whose size scales with its corpus.

Spark counts every n-gram in the corpus and shards the n-grams by the three bytes preceding their last byte. Each shard
therefore holds all observations of its higher-order contexts and builds their hashed bit counts independently; the few
low-order contexts are broadcast. Each shard trains a mixer online, and the mixers are averaged.

For scoring, predictions for the most frequent n-grams are broadcast, and the rest are looked up in their shards.
Texts are normalized by lowercasing A-Z, joining words with single spaces and appending a line feed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstally.functions.columns import total
from crosstally.llm.mixing import (
    ORDERS,
    PARAMETERS,
    SHORT_ORDER,
    BitCounts,
    Mixer,
    GramCounts,
    compute_code_lengths,
)
from crosstally.llm.parcels import PARCEL_SCHEMA, BucketPartitioner
from crosstally.llm.ragged import to_binary_array, to_byte_buffers, find_run_offsets
from crosstally.llm.tables import (
    Batches,
    top_by_frequency,
    unique_column_name,
    text_batches,
    count_text_bytes,
    sanitized_text,
    with_computed_columns,
)
from crosstally.llm.words import scramble, split_words
from crosstally.workspace import materialize, scratch_tables

_END_MARKER = "\n"

_GRAM_COUNTS_SCHEMA = pa.schema([("gram", pa.int64()), ("n", pa.int64())])

# Conservative estimate of the bytes of n-gram counts shuffled per byte of text.
_GRAM_COUNT_BYTES = 2

# A task flushes its buffered counts once they exceed this many distinct n-grams.
_COUNT_BATCH_GRAMS = 1 << 21

# Approximate maximum number of n-grams that one task predicts at a time.
_LOOKUP_BATCH_GRAMS = 1 << 20


@dataclass(frozen=True)
class ContextModel:
    """A trained context-mixing model.

    Attributes:
        grams: Every ``gram`` of the training text with its count ``n``.
        short: The `GramCounts` of the n-grams' last three bytes. Its size is bounded by the alphabet.
    """

    grams: DataFrame
    shards: int
    short: Broadcast
    mixer: Mixer

    @classmethod
    def fit(cls, documents: DataFrame, shard_grams: int = 1 << 17) -> ContextModel:
        """Train on every byte of all texts, including duplicates. An empty corpus yields a uniform model."""
        grams = materialize(_count_grams(documents))
        suffix = F.col("gram") % 256 ** (SHORT_ORDER + 1)
        suffix_counts = (
            grams.groupBy(suffix.alias("gram")).agg(F.sum("n").alias("n")).toArrow()
        )
        short_counts = documents.sparkSession.sparkContext.broadcast(
            _to_gram_counts(suffix_counts)
        )
        if not len(suffix_counts):
            return cls(grams, 1, short_counts, Mixer.untrained())

        def train_shard(shard: pa.Table) -> pa.Table:
            gram_counts = _to_gram_counts(shard)
            mixer = Mixer.learn(gram_counts, BitCounts(short_counts.value, gram_counts))
            return pa.table({"at": np.arange(PARAMETERS), "value": mixer.parameters})

        num_shards = math.ceil(grams.count() / shard_grams)
        shard_params = (
            _with_shard(grams, num_shards)
            .groupBy("shard")
            .applyInArrow(train_shard, "at long, value float")
        )
        avg_params = (
            shard_params.groupBy("at")
            .agg(F.avg("value").cast("float").alias("value"))
            .toArrow()
            .sort_by("at")
        )
        return cls(
            grams, num_shards, short_counts, Mixer(avg_params["value"].to_numpy())
        )

    def predict(self, query_grams: DataFrame) -> DataFrame:
        """Return the predicted ``odds`` for the eight bits of each ``gram``'s last byte, packed as float16."""
        short_counts, mixer = self.short, self.mixer

        def predict_shard(queries: pa.Table, shard: pa.Table) -> pa.Table:
            grams = queries["gram"].to_numpy()
            odds = mixer.predict(
                grams, BitCounts(short_counts.value, _to_gram_counts(shard))
            ).astype("<f2")
            packed = to_binary_array(
                odds.view(np.uint8).ravel(),
                8 * odds.itemsize * np.arange(len(grams) + 1),
            )
            return pa.table({"gram": grams, "odds": packed})

        # Salt each shard's lookups to limit group size when the corpus is much larger than the training text.
        num_parts = query_grams.count() // (self.shards * _LOOKUP_BATCH_GRAMS) + 1
        salted_queries = _with_shard(query_grams, self.shards).withColumn(
            "part", F.pmod(F.hash("gram"), F.lit(num_parts))
        )
        part_ids = F.explode(F.sequence(F.lit(0), F.lit(num_parts - 1)))
        replicated_counts = _with_shard(self.grams, self.shards).withColumn(
            "part", part_ids
        )
        cogrouped = salted_queries.groupBy("shard", "part").cogroup(
            replicated_counts.groupBy("shard", "part")
        )
        return cogrouped.applyInArrow(predict_shard, "gram long, odds binary")

    def score(self, documents: DataFrame, common_grams: int = 1 << 19) -> DataFrame:
        """Add ``score`` (the text's log10 probability), ``n_bytes`` (its normalized length) and ``bits_per_byte``.

        ``common_grams`` limits the broadcast size and does not affect scores. Each row is scored on its text alone, so
        null and duplicate ids do not matter. A null or blank text is scored as just the one-byte end marker.
        """
        spark = documents.sparkSession
        top_grams = top_by_frequency(
            self.grams, self.grams.agg(total("n")).first()[0], common_grams
        )
        top_predictions = self.predict(top_grams).toArrow().sort_by("gram")
        fallback = BitCounts(self.short.value).fallback()
        odds = _unpack_odds(top_predictions["odds"].combine_chunks())
        common = spark.sparkContext.broadcast(
            (top_predictions["gram"].to_numpy(), odds, fallback)
        )
        # Texts with the same join key share their lookup results, so hash collisions are harmless.
        join_key = F.xxhash64(sanitized_text())
        lookup_col = unique_column_name(documents, "_fetched")
        with scratch_tables(spark) as checkpoint:
            texts = documents.select(join_key.alias("key"), sanitized_text())
            requests = checkpoint(
                texts.mapInArrow(
                    partial(_list_rare_grams, common), "key long, gram long"
                )
            )
            predictions = checkpoint(
                self.predict(checkpoint(requests.select("gram").distinct()))
            )
            results = requests.distinct().join(predictions, "gram")
            rare = materialize(
                results.groupBy("key").agg(
                    F.collect_list(F.struct("gram", "odds")).alias("rare")
                )
            )
        joined = documents.join(
            rare.select(F.struct("*").alias(lookup_col)),
            join_key == F.col(lookup_col)["key"],
            "left",
        )
        inputs = [sanitized_text(), F.col(lookup_col)["rare"].alias("rare")]
        schema = "score double, n_bytes long, bits_per_byte double"
        return with_computed_columns(
            joined, inputs, partial(_score, common), schema
        ).drop(lookup_col)


def _with_shard(grams: DataFrame, num_shards: int) -> DataFrame:
    """Add a ``shard`` column. Existing columns are re-aliased to avoid ambiguous references in a self-cogroup."""
    context = F.shiftright("gram", 8) % 256 ** (SHORT_ORDER + 1)
    return grams.toDF(*grams.columns).withColumn(
        "shard", F.pmod(F.xxhash64(context), F.lit(num_shards))
    )


def _count_grams(documents: DataFrame) -> DataFrame:
    """Count each distinct n-gram. Map-side aggregation keeps frequent n-grams from becoming hot keys."""
    partitioner = BucketPartitioner.sized(
        documents.sparkSession,
        _GRAM_COUNTS_SCHEMA,
        _GRAM_COUNT_BYTES * count_text_bytes(documents),
    )

    def pack_partial_counts(batches: Batches) -> Batches:
        for grams, counts in _count_partition_grams(batches):
            yield partitioner.pack([grams, counts], scramble(grams))

    def merge_counts(bucket: pa.Table) -> pa.Table:
        return pa.table(
            list(_merge_gram_counts(_to_gram_counts(partitioner.unpack(bucket)))),
            schema=_GRAM_COUNTS_SCHEMA,
        )

    packed_counts = partitioner.deliver(
        documents.select(sanitized_text()).mapInArrow(
            pack_partial_counts, PARCEL_SCHEMA
        )
    )
    return packed_counts.groupBy("bucket").applyInArrow(
        merge_counts, "gram long, n long"
    )


def _extract_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each normalized byte's n-gram, in order, and the count per text. Texts are left-padded with end markers."""
    normalized = pc.binary_join(split_words(pc.ascii_lower(texts)), " ").fill_null("")
    data, offsets = to_byte_buffers(
        pc.binary_join_element_wise(_END_MARKER * 7, normalized, _END_MARKER, "")
    )
    windows = np.ndarray(len(data) - 7, ">i8", data, strides=1)
    # Drop windows that end in the padding before a text, since they belong to no text.
    grams = np.delete(windows, (offsets[1:-1, None] - np.arange(1, 8)).ravel()).astype(
        np.int64
    )
    grams &= 256 ** (max(ORDERS) + 1) - 1
    return grams, np.diff(offsets) - 7


def _extract_distinct_grams(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Dictionary-encode `_extract_grams`: return the distinct n-grams, each byte's index and each text's length."""
    grams, lengths = _extract_grams(texts)
    encoded = pa.array(grams).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy(), lengths


def _to_gram_counts(table: pa.Table | pa.RecordBatch) -> GramCounts:
    return table["gram"].to_numpy(), table["n"].to_numpy()


def _unpack_odds(packed: pa.Array) -> np.ndarray:
    return to_byte_buffers(packed)[0].view("<f2").reshape(-1, 8)


def _merge_gram_counts(*partial_counts: GramCounts) -> GramCounts:
    """Sum the counts per n-gram, in n-gram order. Presorted inputs are merged rather than sorted again."""
    grams, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(grams, kind="stable")
    grams = grams[order]
    run_starts = find_run_offsets(grams)[:-1]
    return grams[run_starts], np.add.reduceat(counts[order], run_starts)


def _count_partition_grams(batches: Batches) -> Iterator[GramCounts]:
    buffered = []
    for batch in text_batches(batches):
        grams = _extract_grams(batch["text"])[0]
        grams.sort()
        offsets = find_run_offsets(grams)
        buffered = [
            _merge_gram_counts(*buffered, (grams[offsets[:-1]], np.diff(offsets)))
        ]
        if len(buffered[0][0]) > _COUNT_BATCH_GRAMS:
            yield buffered.pop()
    yield from buffered


def _list_rare_grams(common: Broadcast, batches: Batches) -> Batches:
    for batch in text_batches(batches):
        distinct_grams, gram_indices, lengths = _extract_distinct_grams(batch["text"])
        is_rare = ~pc.is_in(distinct_grams, pa.array(common.value[0])).to_numpy(
            zero_copy_only=False
        )
        positions = np.flatnonzero(is_rare[gram_indices])
        text_indices = np.searchsorted(np.cumsum(lengths), positions, "right")
        requests = pa.table(
            {
                "key": batch["key"].take(text_indices),
                "gram": distinct_grams[gram_indices[positions]],
            }
        )
        yield from requests.group_by(["key", "gram"], use_threads=False).aggregate(
            []
        ).to_batches()


def _score(common: Broadcast, batches: Batches) -> Batches:
    for batch in text_batches(batches):
        (common_grams, common_odds, fallback), rare = (
            common.value,
            batch["rare"].flatten(),
        )
        distinct_grams, gram_indices, lengths = _extract_distinct_grams(batch["text"])
        rows = pc.index_in(
            distinct_grams,
            pa.concat_arrays([pa.array(common_grams), rare.field("gram")]),
        ).to_numpy()
        odds = np.concatenate([common_odds, _unpack_odds(rare.field("odds"))]).take(
            rows, axis=0
        )
        bits = compute_code_lengths(
            odds,
            fallback.take(distinct_grams % len(fallback), axis=0),
            gram_indices,
            lengths,
        )
        yield pa.record_batch(
            {
                "score": -bits * math.log10(2),
                "n_bytes": lengths,
                "bits_per_byte": bits / lengths,
            }
        )
