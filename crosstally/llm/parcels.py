"""Reduce shuffle overhead by batching many small records into a few large rows.

Shuffling one row per shingle or phrase costs several times the size of the corpus. Instead, each task sorts its
records by bucket and emits one compressed block, a *parcel*, per bucket. Spark then groups the parcels as usual.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosstally.llm.ragged import (
    to_binary_array,
    lengths_to_offsets,
    to_byte_buffers,
    find_run_offsets,
)
from crosstally.llm.tables import Batches, release_memory
from crosstally.llm.words import scramble

PARCEL_SCHEMA = "bucket long, n long, size long, parcel binary"

# Target uncompressed size of a bucket, which one task holds in memory.
BUCKET_BYTES = 8 << 20

FAN_OUT = 4096

# Document sampling rate (1 in N) for skew detection, and the maximum number of skewed buckets to split, largest first.
# Both affect only partitioning, never results.
_SAMPLE_ONE_IN = 16
_MAX_SPLIT_BUCKETS = 100_000


@dataclass(frozen=True)
class BucketPartitioner:
    """A hash partitioner for keyed records with non-null integer and string columns.

    A record's bucket depends only on that record, so task retries produce the same partitioning.

    Attributes:
        slices: Maps each skewed bucket to the extra buckets across which its records are salted by ``doc_id``.
        fan_out: Maximum number of parcels per batch. With more buckets than this, records are routed through
            multiple shuffle stages, so that parcels stay large regardless of corpus size.
        wave: Index of the current pass. Only records with ``bucket % waves == wave`` are packed.
    """

    schema: pa.Schema
    count: int
    bucket_bytes: int = BUCKET_BYTES
    slices: Mapping[int, range] = field(default_factory=dict)
    fan_out: int = FAN_OUT
    wave: int = 0
    waves: int = 1

    @classmethod
    def sized(
        cls,
        spark: SparkSession,
        schema: pa.Schema,
        total_bytes: int,
        bucket_bytes: int = BUCKET_BYTES,
    ) -> BucketPartitioner:
        """Create a partitioner with enough buckets for ``total_bytes`` of records, and at least one per core."""
        num_buckets = max(
            math.ceil(total_bytes / bucket_bytes), spark.sparkContext.defaultParallelism
        )
        return cls(schema, num_buckets, bucket_bytes, fan_out=FAN_OUT)

    def is_slice(self, bucket: int) -> bool:
        """Return whether this is a salted bucket, whose keys may also appear in other buckets."""
        return bucket >= self.count

    def deal(
        self,
        documents: DataFrame,
        pack_fn: Callable[[BucketPartitioner, Batches], Batches],
    ) -> list[DataFrame]:
        """Pack documents into parcels with ``pack_fn``, splitting skewed buckets, and return one DataFrame per wave.

        Each wave holds complete buckets. Every shuffle stage writes another copy to disk, so there is one wave per
        stage. Materialising each wave's result before running the next limits disk usage to the size of one copy,
        at the cost of rereading the documents.
        """

        def build_parcels(partitioner: BucketPartitioner, df: DataFrame) -> DataFrame:
            return partitioner.deliver(
                df.mapInArrow(partial(pack_fn, partitioner), PARCEL_SCHEMA)
            )

        sample = build_parcels(
            self, documents.filter(F.xxhash64("doc_id") % _SAMPLE_ONE_IN == 0)
        )
        loads = sample.groupBy("bucket").agg(
            F.ceil(F.sum("size") * _SAMPLE_ONE_IN / self.bucket_bytes).alias("load")
        )
        skewed = (
            loads.filter("load > 2")
            .orderBy(F.desc("load"), "bucket")
            .limit(_MAX_SPLIT_BUCKETS)
            .collect()
        )
        offsets = itertools.accumulate((load for _, load in skewed), initial=self.count)
        slices = {
            row.bucket: range(*span)
            for row, span in zip(skewed, itertools.pairwise(offsets))
        }
        salted = replace(self, slices=slices)
        num_waves = len(salted._strides())
        return [
            build_parcels(replace(salted, wave=wave, waves=num_waves), documents)
            for wave in range(num_waves)
        ]

    def deliver(self, parcels: DataFrame) -> DataFrame:
        """Route newly packed parcels through any intermediate shuffles, so that ``bucket`` is their final bucket."""
        for stride in self._strides()[1:]:
            sorted_parcels = parcels.hint("rebalance", "bucket").sortWithinPartitions(
                "bucket"
            )
            parcels = sorted_parcels.mapInArrow(
                partial(self._repack, stride), PARCEL_SCHEMA
            )
        return parcels

    def pack(
        self, columns: list[np.ndarray | pa.Array], key_hashes: np.ndarray
    ) -> pa.RecordBatch:
        """Assign columnar records to buckets by key hash and pack them into parcels."""
        records = pa.record_batch(columns, schema=self.schema)
        targets = (key_hashes % self.count).astype(np.int32)
        skewed = np.flatnonzero(np.isin(targets, list(self.slices)))
        if len(skewed):
            buckets, inverse = np.unique(targets[skewed], return_inverse=True)
            starts, counts = np.array(
                [(self.slices[b].start, len(self.slices[b])) for b in buckets],
                np.uint64,
            ).T
            targets[skewed] = (
                starts[inverse]
                + scramble(records["doc_id"].to_numpy()[skewed]) % counts[inverse]
            )
        records = records.append_column("target", pa.array(targets))
        if self.waves > 1:
            records = records.filter(targets % self.waves == self.wave)
        return _pack_parcels(records, self._strides()[0])

    def unpack(self, parcels: pa.Table | pa.RecordBatch) -> pa.RecordBatch:
        """Decompress parcels into a single record batch, which is empty if there are none."""
        release_memory()
        schema = self.schema.append(pa.field("target", pa.int32()))
        decompressor = zstandard.ZstdDecompressor()
        contents = zip(parcels["n"].to_pylist(), parcels["parcel"].to_pylist())
        batches = [
            _decode(schema, num_rows, decompressor.decompress(parcel))
            for num_rows, parcel in contents
        ]
        return pa.concat_batches(batches or [pa.RecordBatch.from_pylist([], schema)])

    def _strides(self) -> list[int]:
        """Return the number of consecutive buckets that share a parcel at each shuffle stage."""
        strides = [1]
        num_buckets = self.count + sum(map(len, self.slices.values()))
        while strides[0] * self.fan_out < num_buckets:
            strides.insert(0, strides[0] * self.fan_out)
        return strides

    def _repack(self, stride: int, batches: Batches) -> Batches:
        for batch in batches:
            chunk_ids = np.cumsum(batch["size"].to_numpy()) // self.bucket_bytes
            for start, stop in itertools.pairwise(find_run_offsets(chunk_ids)):
                yield _pack_parcels(self.unpack(batch[start:stop]), stride)


def _pack_parcels(records: pa.RecordBatch, stride: int) -> pa.RecordBatch:
    buckets = records["target"].to_numpy() // stride
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    records = records.take(order)
    buckets = buckets[order].astype(np.int64)
    offsets = find_run_offsets(buckets)
    compressor = zstandard.ZstdCompressor(level=1)
    sizes, parcels = [], []
    for start, stop in itertools.pairwise(offsets):
        payload = b"".join(map(_encode, records[start:stop].columns))
        sizes.append(len(payload))
        parcels.append(compressor.compress(payload))
    columns = [
        buckets[offsets[:-1]],
        np.diff(offsets),
        pa.array(sizes, pa.int64()),
        pa.array(parcels, pa.binary()),
    ]
    return pa.record_batch(columns, ["bucket", "n", "size", "parcel"])


def _encode(values: pa.Array) -> bytes:
    """Encode integers as byte planes, so that their high bytes compress well, and strings as lengths then data."""
    if pa.types.is_string(values.type):
        data, offsets = to_byte_buffers(values)
        return _encode(pa.array(np.diff(offsets), pa.int32())) + data.tobytes()
    return values.to_numpy().view(np.uint8).reshape(len(values), -1).T.tobytes()


def _decode(schema: pa.Schema, num_rows: int, payload: bytes) -> pa.RecordBatch:
    buffer = np.frombuffer(payload, np.uint8)
    columns = []
    for dtype in schema.types:
        storage_type = pa.int32() if pa.types.is_string(dtype) else dtype
        planes = buffer[: num_rows * storage_type.byte_width]
        buffer = buffer[num_rows * storage_type.byte_width :]
        values = pa.Array.from_buffers(
            storage_type,
            num_rows,
            [None, pa.py_buffer(planes.reshape(-1, num_rows).T.copy())],
        )
        if pa.types.is_string(dtype):
            offsets = lengths_to_offsets(values.to_numpy())
            values = to_binary_array(buffer, offsets).view(dtype)
            buffer = buffer[offsets[-1] :]
        columns.append(values)
    return pa.record_batch(columns, schema=schema)
