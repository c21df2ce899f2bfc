"""Pack documents into training sequences using sum-of-squares bin packing (Csirik et al. 2006).

Let ``N[g]`` be the number of open sequences with a gap (remaining capacity) of ``g`` tokens. Each piece is placed to
minimise the sum of ``N[g] ** 2``. This keeps gaps of all sizes available, so that later pieces can find an exact fit.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstally.functions.columns import columns
from crosstally.llm.tables import Batches, count_text_bytes, with_computed_columns
from crosstally.llm.token_ids import ID_BYTES, tokenize

# Bytes of text packed by one task. Each shard leaves about one sequence partly empty.
SHARD_BYTES = 32 << 20

# Extra penalty for opening a sequence. At 0, the packer opens sequences just to diversify gap sizes, which helps
# on an unbounded stream but leaves them underfilled at the end of a shard.
OPENING_COST = 64


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 0,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and pack it into sequences of at most ``capacity`` tokens.

    Only documents longer than ``capacity`` are split: the first piece may be shorter and the rest are full. Returns
    one row per piece: ``doc_id``, ``piece`` (0-based), ``start`` in the document, ``length``, ``token_ids`` (as in
    `tokenize`), ``sequence_id`` and ``offset`` in the sequence.

    Null or empty text yields only ``end_id``. Every row is packed, including those with null or duplicate ids.
    """
    if capacity < 1:
        raise ValueError("A sequence needs room for at least one token")
    terminated_ids = F.concat("token_ids", F.lit(end_id.to_bytes(ID_BYTES, "little")))
    tokens = tokenize(documents.select("doc_id", "text"), tokenizer_path).select(
        "doc_id", terminated_ids.alias("ids")
    )
    num_tokens = (F.octet_length("ids") / ID_BYTES).cast("int")
    exploded = tokens.select(
        "*",
        F.posexplode(
            F.sequence((num_tokens - 1) % capacity + 1, num_tokens, F.lit(capacity))
        ),
    )
    start = F.greatest(F.col("col") - capacity, F.lit(0))
    length = F.col("col") - start
    pieces = exploded.select(
        "doc_id",
        F.col("pos").alias("piece"),
        start.cast("long").alias("start"),
        length.cast("long").alias("length"),
        F.substring("ids", start * ID_BYTES + 1, length * ID_BYTES).alias("token_ids"),
    )
    return place_pieces(
        pieces, capacity, max(1, math.ceil(count_text_bytes(documents) / shard_bytes))
    )


def place_pieces(
    pieces: DataFrame, capacity: int, num_shards: int, opening_cost: int = OPENING_COST
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Rows are hash-partitioned on all columns to avoid skew from any one source or group of duplicates. Each shard is
    sorted by descending length, with the other columns as tie-breakers. Only the lengths are streamed to the packer.
    """
    all_columns = columns(pieces.columns)
    sorted_df = pieces.repartition(
        num_shards, F.xxhash64(*all_columns)
    ).sortWithinPartitions(F.desc("length"), *all_columns)
    pack_fn = partial(_pack_shard, capacity, opening_cost)
    return with_computed_columns(
        sorted_df, [F.col("length")], pack_fn, "sequence_id long, offset long"
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``token_ids`` and the ordered ``doc_ids`` and ``offsets`` of its pieces."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    return pieces.groupBy("sequence_id").agg(
        F.aggregate(
            sorted_pieces["token_ids"], F.lit(b""), lambda acc, x: F.concat(acc, x)
        ).alias("token_ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


class SumOfSquaresPacker:
    """An online bin packer that indexes one shard's open sequences by remaining capacity."""

    def __init__(self, capacity: int, opening_cost: int = OPENING_COST) -> None:
        self.capacity = capacity
        self.opening_cost = opening_cost
        self.opened = 0
        self._with_gap: list[list[int]] = [[] for _ in range(capacity)]
        self._counts = np.zeros(capacity, np.int64)

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a sequence and return the sequence index and the piece's offset in it."""
        gap = self._best_gap(length)
        if gap == self.capacity:
            sequence, self.opened = self.opened, self.opened + 1
        else:
            sequence = self._with_gap[gap].pop()
            self._counts[gap] -= 1
        if gap > length:
            self._with_gap[gap - length].append(sequence)
            self._counts[gap - length] += 1
        return sequence, self.capacity - gap

    def _best_gap(self, length: int) -> int:
        """Return the gap that minimises the sum of squares (smallest on ties), or ``capacity`` for a new sequence."""
        counts = self._counts
        remainders = np.flatnonzero(counts[length:])
        if not len(remainders):
            return self.capacity
        cost_deltas = (2 * counts[remainders] + (remainders > 0)) - (
            2 * counts[remainders + length] - 1
        )
        best = cost_deltas.argmin()
        if (
            cost_deltas[best]
            > 2 * counts[self.capacity - length] + 1 + self.opening_cost
        ):
            return self.capacity
        return int(remainders[best]) + length


def _pack_shard(capacity: int, opening_cost: int, batches: Batches) -> Batches:
    packer = SumOfSquaresPacker(capacity, opening_cost)
    base_id = TaskContext.get().partitionId() << 32
    for batch in batches:
        placements = np.array(
            [packer.place(length) for length in batch["length"].to_pylist()], np.int64
        ).reshape(-1, 2)
        yield pa.record_batch(
            {"sequence_id": base_id + placements[:, 0], "offset": placements[:, 1]}
        )
