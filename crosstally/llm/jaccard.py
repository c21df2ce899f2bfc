"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Implements the size-aware join of Deng, Tao and Li (2018). With shingles in a global order, rarest first, two similar
sets share at least two shingles of their *prefixes*. *Light* (small) sets generate candidates by enumerating the
two-shingle subsets of their prefix. *Heavy* (large) sets have too many subsets, so they scan the inverted lists of
their prefix instead. The size boundary minimises the estimated cost. Candidates are then verified on their full sets.

The cost of a group of duplicates is linear in its size. Identical sets are deduplicated before the join. Members of a
hot inverted list are first compared with a single leader, and sets connected this way are not compared again. If many
remain unconnected, they are compared block by block (see `crowds`) to avoid materializing a row per pair.
"""

from __future__ import annotations

import itertools
import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosstally.functions.columns import columns, with_pushdown_barrier, total
from crosstally.llm.components import connected_components
from crosstally.llm.crowds import link_hot_groups, meets_threshold
from crosstally.llm.parcels import BUCKET_BYTES, PARCEL_SCHEMA, BucketPartitioner
from crosstally.llm.ragged import to_list_array, concat_ranges, find_run_offsets
from crosstally.llm.tables import (
    Batches,
    deduplicate_by_id,
    text_batches,
    sanitized_text,
)
from crosstally.llm.words import TokenizedTexts, scramble, window_hashes
from crosstally.workspace import CheckpointFn, materialize, scratch_tables

logger = logging.getLogger(__name__)

# Distinct sets with a similarity above 0.5 share at least this many shingles.
SUBSET_SIZE = 2

_POSTING_SCHEMA = pa.schema([("shingle", pa.uint64()), ("doc_id", pa.int64())])
_POSTING_BYTES = 20

# The high bits of a shared shingle's hash store its frequency class, so sorting puts the rarest first.
_CLASS_BITS = 7
_MAX_FREQUENCY_CLASS = 63

_SIZE_STEPS_PER_DOUBLING = 4


class JaccardJoinResult(NamedTuple):
    """The result of `jaccard_join`.

    Attributes:
        members: Per document: ``doc_id``, ``n_shingles``, ``set_id`` (the smallest id with an identical set) and
            ``component_id`` (the smallest id in its connected component).
        links: Pairs of ``set_id``: ``left_id``, ``right_id``, and the sizes of their ``overlap`` and ``union``.
    """

    members: DataFrame
    links: DataFrame


def jaccard_join(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    *,
    crowded_list: int | None = 16,
    boundary: float | None = None,
    bucket_bytes: int = BUCKET_BYTES,
) -> JaccardJoinResult:
    """Link documents whose shingle sets have a similarity of at least ``threshold``, and find connected components.

    A-Z are lowercased, and shingles are compared by hash. A text shorter than a shingle yields a single shingle of all
    its words. A null or blank text has no shingles and matches nothing. Rows with a null id are dropped, and for
    duplicate ids the greatest text is used.

    Args:
        crowded_list: Inverted lists longer than this are compared with a leader first. Components are always exact,
            but ``links`` then omits pairs that are already connected. Pass ``None`` to get every pair, without limit.
        boundary: The minimum size of a heavy set. Defaults to the lowest-cost size and does not affect components.
    """
    if shingle_words < 1 or not 0.5 < threshold <= 1:
        raise ValueError(
            "A shingle needs at least one word, and the threshold must be above 0.5 and at most 1"
        )
    texts = deduplicate_by_id(
        documents.select(F.col("doc_id").cast("long"), sanitized_text()).dropna()
    )
    with scratch_tables(documents.sparkSession) as checkpoint:
        fingerprint_fn = partial(_fingerprint_shingle_sets, shingle_words)
        fingerprints = checkpoint(
            texts.mapInArrow(
                fingerprint_fn, "doc_id long, size long, fingerprint binary"
            )
        )
        by_fingerprint = fingerprints.filter("size > 0").groupBy("fingerprint", "size")
        distinct_sets = checkpoint(by_fingerprint.agg(F.min("doc_id").alias("set_id")))
        min_similarity = Fraction(threshold).limit_denominator()
        search = _SimilaritySearch(
            checkpoint(
                _find_shared_shingles(
                    texts,
                    distinct_sets,
                    shingle_words,
                    min_similarity,
                    bucket_bytes,
                    checkpoint,
                )
            ),
            min_similarity,
            checkpoint,
        )
        links = materialize(search.links(crowded_list or math.inf, boundary))
        roots = connected_components(links, checkpoint).withColumnRenamed(
            "node", "set_id"
        )
        members = fingerprints.join(distinct_sets, ["fingerprint", "size"], "left")
        members = members.withColumn("set_id", F.coalesce("set_id", "doc_id"))
        members = members.join(roots, "set_id", "left").select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            "set_id",
            F.coalesce("root", "set_id").alias("component_id"),
        )
        return JaccardJoinResult(materialize(members), links)


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each `jaccard_join` component, plus all rows with a null id."""
    documents = deduplicate_by_id(documents)
    duplicates = jaccard_join(documents, shingle_words, threshold).members.filter(
        "doc_id != component_id"
    )
    return documents.join(duplicates, "doc_id", "left_anti").select(
        *columns(documents.columns)
    )


@dataclass(frozen=True)
class _SimilaritySearch:
    """Finds similar pairs among ``sets``, which have ``set_id``, ``size`` and their sorted shared ``shingles``.

    A *posting* is one shingle of a set's prefix. Its ``reach`` is an upper bound on the set's overlap with another
    set, assuming the shingle is among the first two that they share.
    """

    sets: DataFrame
    threshold: Fraction
    keep: CheckpointFn

    def links(self, crowded_list: float, boundary: float | None) -> DataFrame:
        postings = self.keep(self._postings())
        followers = postings.filter(
            (F.col("listed") > crowded_list) & (F.col("set_id") != F.col("leader"))
        )
        leader_links = self.keep(
            self._verified(
                followers.select(*_ordered_pair("leader", "set_id")).distinct()
            )
        )
        postings = self.keep(
            self._contested(postings, connected_components(leader_links, self.keep))
        )
        is_hot = F.col("outsiders") > crowded_list
        links = leader_links.unionByName(
            self._verified(self._candidates(postings.filter(~is_hot), boundary))
        )
        hot_groups = postings.filter(is_hot).select(
            F.col("leader").alias("crowd"), "set_id", "group"
        )
        if hot_groups.isEmpty():
            return links
        return links.union(
            link_hot_groups(
                self.keep(hot_groups.distinct()), self.sets, self.threshold, self.keep
            )
        ).distinct()

    def _candidates(self, postings: DataFrame, boundary: float | None) -> DataFrame:
        boundary = _choose_size_boundary(postings) if boundary is None else boundary
        light_pairs = self._by_subsets(postings.filter(F.col("size") < boundary))
        return light_pairs.unionByName(self._by_scanning(postings, boundary)).distinct()

    def _postings(self) -> DataFrame:
        """Return postings that could match their list's smallest set, with list length (``listed``) and ``leader``."""
        size, max_overlap = F.col("size"), F.col("reach")
        min_overlap = F.ceil(
            size * self.threshold.numerator / self.threshold.denominator
        )
        initial_bound = F.array_size("shingles") + SUBSET_SIZE - 1
        prefix = F.slice("shingles", 1, (initial_bound - min_overlap + 1).cast("int"))
        postings = self.sets.select(
            "*",
            initial_bound.alias("reach"),
            F.posexplode(prefix).alias("at", "shingle"),
        )
        postings = postings.select(
            "shingle",
            "set_id",
            "size",
            (max_overlap - F.col("at")).cast("long").alias("reach"),
        )
        # Pick the set with the fewest rarer shingles as leader, since it is the most similar to all the others.
        leader = F.max_by(
            "set_id", F.struct(max_overlap / size, F.bitwise_not("set_id"))
        ).alias("leader")
        list_stats = postings.groupBy("shingle").agg(
            F.count("*").alias("listed"), F.min("size").alias("smallest"), leader
        )
        joined = postings.join(self.keep(list_stats.filter("listed > 1")), "shingle")
        return joined.filter(
            meets_threshold(self.threshold, max_overlap, size, F.col("smallest"))
        )

    def _contested(self, postings: DataFrame, roots: DataFrame) -> DataFrame:
        """Return the postings whose inverted list spans multiple connected components (``group``).

        Adds whether the posting is in its list's ``largest`` component, the number of postings outside that component
        (``outsiders``), and the number it could be paired with on that list (``rivals``).
        """
        grouped = postings.join(roots, F.col("set_id") == F.col("node"), "left").select(
            "shingle",
            "set_id",
            "size",
            "reach",
            "leader",
            F.coalesce("root", "set_id").alias("group"),
        )
        group_counts = grouped.groupBy("shingle", "group").count()
        top_group = F.max(F.struct("count", "group")).alias("top")
        list_stats = group_counts.groupBy("shingle").agg(
            F.sum("count").alias("listed"), top_group
        )
        in_largest = F.col("group") == F.col("top.group")
        num_outside = F.col("listed") - F.col("top.count")
        num_candidates = F.when(in_largest, num_outside).otherwise(F.col("listed") - 1)
        joined = grouped.join(
            self.keep(list_stats.filter("listed > top.count")), "shingle"
        )
        return joined.withColumns(
            {"largest": in_largest, "outsiders": num_outside, "rivals": num_candidates}
        ).drop("top")

    def _by_subsets(self, postings: DataFrame) -> DataFrame:
        """Return candidate pairs of light sets that share a two-shingle subset."""
        prefix = F.array_sort(
            F.collect_list(F.struct("shingle", "reach", "largest"))
        ).alias("prefix")
        prefixes = postings.groupBy("set_id", "size", "group").agg(prefix)
        exploded = prefixes.select("*", F.posexplode("prefix").alias("at", "first"))
        subsets = exploded.withColumn(
            "second",
            F.explode(F.slice("prefix", F.col("at") + 2, F.array_size("prefix"))),
        )
        join_key = F.xxhash64("first.shingle", "second.shingle").alias("subset")
        entries = self.keep(
            subsets.select(
                join_key, "set_id", "size", "group", "first.largest", "second.reach"
            )
        )
        return self._meetings(entries, "subset").select(
            *_ordered_pair("ours.set_id", "theirs.set_id")
        )

    def _by_scanning(self, postings: DataFrame, boundary: float) -> DataFrame:
        """Return candidate pairs that include a heavy set and co-occur on at least two inverted lists."""
        matches = self._meetings(postings, "shingle").filter(
            F.greatest("ours.size", "theirs.size") >= boundary
        )
        pair_counts = matches.groupBy(
            *_ordered_pair("ours.set_id", "theirs.set_id")
        ).count()
        return pair_counts.filter(F.col("count") >= SUBSET_SIZE).drop("count")

    def _meetings(self, entries: DataFrame, join_key: str) -> DataFrame:
        """Self-join entries across components, once per pair. The largest component appears only on the right side."""
        is_canonical_pair = F.expr("theirs.largest OR ours.group < theirs.group")
        max_overlap = F.least("ours.reach", "theirs.reach", "ours.size", "theirs.size")
        pairs = (
            entries.filter("NOT largest")
            .alias("ours")
            .join(entries.alias("theirs"), join_key)
        )
        return pairs.filter(
            is_canonical_pair
            & meets_threshold(
                self.threshold, max_overlap, F.col("ours.size"), F.col("theirs.size")
            )
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        for side in ("left", "right"):
            pairs = pairs.join(
                self.sets.toDF(f"{side}_id", f"{side}_size", side), f"{side}_id"
            )
        overlap = F.col("overlap")
        left_size = F.col("left_size")
        right_size = F.col("right_size")
        intersection_size = F.array_size(F.array_intersect("left", "right")).cast(
            "long"
        )
        with_overlap = pairs.withColumn(
            "overlap", with_pushdown_barrier(intersection_size)
        )
        matches = with_overlap.filter(
            meets_threshold(self.threshold, overlap, left_size, right_size)
        )
        return matches.select(
            "left_id",
            "right_id",
            "overlap",
            (left_size + right_size - overlap).alias("union"),
        )


def _ordered_pair(col_a: str, col_b: str) -> list[Column]:
    return [
        F.least(col_a, col_b).alias("left_id"),
        F.greatest(col_a, col_b).alias("right_id"),
    ]


def _choose_size_boundary(postings: DataFrame) -> float:
    """Return the size that minimises subsets enumerated by light sets plus list entries scanned by heavy sets."""
    per_set = postings.groupBy("set_id", "size").agg(
        F.count("*").alias("n"), F.sum("rivals").alias("rivals")
    )
    per_step = per_set.groupBy(F.floor(F.log2("size") * _SIZE_STEPS_PER_DOUBLING))
    costs = sorted(
        per_step.agg(F.expr("sum(n * (n - 1) / 2 - (n + rivals))")).collect()
    )
    cumulative_costs = itertools.accumulate((cost for _, cost in costs), initial=0)
    boundary = 2 ** (
        min(zip(cumulative_costs, [0, *(step + 1 for step, _ in costs)]))[1]
        / _SIZE_STEPS_PER_DOUBLING
    )
    logger.info("Sets of %.0f shingles or more scan inverted lists", boundary)
    return boundary


def _find_shared_shingles(
    texts: DataFrame,
    distinct_sets: DataFrame,
    width: int,
    threshold: Fraction,
    bucket_bytes: int,
    checkpoint: CheckpointFn,
) -> DataFrame:
    """Return each distinct set's ``shingles`` shared with other documents, rarest first, if it has enough to match.

    A single shuffle by shingle computes document frequencies. Most shingles are unique and are not shuffled back.
    """
    shuffle_bytes = _POSTING_BYTES * distinct_sets.agg(total("size")).first()[0]
    buckets = BucketPartitioner.sized(
        texts.sparkSession, _POSTING_SCHEMA, shuffle_bytes, bucket_bytes
    )

    def rank_bucket(packed: pa.Table) -> pa.Table:
        shingles, doc_ids = _rank_shared_shingles(
            buckets.unpack(packed), buckets.is_slice(packed["bucket"][0].as_py())
        )
        return pa.table(buckets.pack([shingles, doc_ids], _id_hash(doc_ids)))

    def build_sets(packed: pa.Table, sets: pa.Table) -> pa.Table:
        return _build_shingle_sets(buckets.unpack(packed), sets, threshold)

    waves = buckets.deal(texts, partial(_pack_shingles, width))
    *earlier_waves, last_wave = (
        wave.groupBy("bucket").applyInArrow(rank_bucket, PARCEL_SCHEMA)
        for wave in waves
    )
    by_set = buckets.deliver(
        reduce(DataFrame.union, map(checkpoint, earlier_waves), last_wave)
    ).groupBy("bucket")
    sets = distinct_sets.select(
        (_id_hash(F.col("set_id")) % buckets.count).alias("bucket"), "set_id", "size"
    )
    return by_set.cogroup(sets.groupBy("bucket")).applyInArrow(
        build_sets, "set_id long, size long, shingles array<long>"
    )


def _id_hash[Ids: (Column, np.ndarray)](ids: Ids) -> Ids:
    """Hash ids identically in Spark and NumPy, using one step of a Lehmer generator."""
    prime = 2**31 - 1
    return (ids % prime + prime) * 48_271 % prime


def _shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    words = TokenizedTexts.split(texts, lower=True)
    word_hashes = words.hashes()
    hashes = scramble(window_hashes(word_hashes, width))
    for start, count in zip(words.firsts, words.counts):
        if count < width:
            yield scramble(window_hashes(word_hashes[start : start + count], count)[:1])
        else:
            shingles = np.sort(hashes[start : start + count - width + 1])
            yield shingles[find_run_offsets(shingles)[:-1]]


def _fingerprint_shingle_sets(width: int, batches: Batches) -> Batches:
    for batch in text_batches(batches):
        sets = list(_shingle_sets(batch["text"], width))
        sizes = list(map(len, sets))
        fingerprints = list(map(xxhash.xxh3_128_digest, sets))
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "size": sizes, "fingerprint": fingerprints}
        )


def _pack_shingles(width: int, buckets: BucketPartitioner, batches: Batches) -> Batches:
    for batch in text_batches(batches):
        sets = list(_shingle_sets(batch["text"], width))
        shingles = np.concatenate(sets)
        yield buckets.pack(
            [shingles, np.repeat(batch["doc_id"].to_numpy(), list(map(len, sets)))],
            shingles,
        )


def _rank_shared_shingles(
    postings: pa.RecordBatch, is_slice: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Drop shingles that occur in only one document, and prefix the rest with their frequency class.

    A slice of a skewed bucket has incomplete counts, so it keeps all shingles and ranks them last. Any order is correct.
    """
    shingles = postings["shingle"].to_numpy()
    doc_ids = postings["doc_id"].to_numpy()
    freq_classes = np.uint64(_MAX_FREQUENCY_CLASS)
    if not is_slice:
        order = np.argsort(shingles)
        counts = np.diff(find_run_offsets(shingles[order]))
        frequencies = np.repeat(counts, counts)
        shared_indices = order[frequencies > 1]
        freq_classes = np.minimum(
            2 * np.log2(frequencies[frequencies > 1]), _MAX_FREQUENCY_CLASS
        ).astype(np.uint64)
        shingles = shingles[shared_indices]
        doc_ids = doc_ids[shared_indices]
    return (
        freq_classes << np.uint64(64 - _CLASS_BITS)
        | shingles >> np.uint64(_CLASS_BITS),
        doc_ids,
    )


def _build_shingle_sets(
    postings: pa.RecordBatch, sets: pa.Table, threshold: Fraction
) -> pa.Table:
    postings = postings.sort_by([("doc_id", "ascending"), ("shingle", "ascending")])
    set_ids = sets["set_id"].to_numpy()
    sizes = sets["size"].to_numpy()
    doc_ids = postings["doc_id"].to_numpy()
    starts = np.searchsorted(doc_ids, set_ids)
    num_shared = np.searchsorted(doc_ids, set_ids, "right") - starts
    eligible = num_shared * threshold.denominator >= sizes * threshold.numerator
    shingles = (
        postings["shingle"]
        .to_numpy()
        .view(np.int64)[concat_ranges(starts[eligible], num_shared[eligible])]
    )
    return pa.table(
        {
            "set_id": set_ids[eligible],
            "size": sizes[eligible],
            "shingles": to_list_array(shingles, num_shared[eligible]),
        }
    )
