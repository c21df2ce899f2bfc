"""Tokenize text with a `tokenizers` file, caching per task so that cost scales with the number of distinct words."""

from __future__ import annotations

import json
import os
import struct
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from crosstally.llm.ragged import to_binary_array, to_byte_buffers
from crosstally.llm.tables import (
    Batches,
    text_batches,
    sanitized_text,
    with_computed_columns,
)

ID_BYTES = 4

# A task clears its cache of encoded chunks once the estimated size exceeds this limit.
_MAX_CACHE_BYTES = 64 << 20
_CACHE_ENTRY_BYTES = 130

_BLANKS, _MARKS = b" \n", b",."


def tokenize(
    documents: DataFrame, tokenizer_path: str, *, parse_special_tokens: bool = True
) -> DataFrame:
    """Add ``token_ids``: the ids of the full text packed as little-endian uint32 values, empty for a null text.

    No special tokens are added. If ``parse_special_tokens`` is false, those in the text are encoded as ordinary text.
    The tokenizer file is read on the driver and shipped to executors in the task closure.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    encode = partial(
        _encode,
        definition,
        _splits_at_words(json.loads(definition)),
        parse_special_tokens,
    )
    return with_computed_columns(
        documents, [sanitized_text()], encode, "token_ids binary"
    )


def _splits_at_words(definition: dict) -> bool:
    """Return whether this is a plain byte-level tokenizer whose tokens never cross a `_chunk_bounds` boundary."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        definition["normalizer"] is None
        and pre_tokenizer.items()
        >= {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
        and not any(
            token["rstrip"]
            or token["single_word"]
            or set(token["content"].encode()) & set(_BLANKS + _MARKS)
            for token in definition["added_tokens"]
        )
    )


def _chunk_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of chunks that can be tokenized independently.

    Splits before a space or newline that follows a visible character, and before a comma or period after a letter.
    """

    def matches_any(characters: bytes) -> np.ndarray:
        return np.logical_or.reduce([data == character for character in characters])

    is_whitespace = matches_any(_BLANKS)
    lowercased = data | 0x20
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_whitespace[1:] & ((data > 0x20) & (data < 0x7F))[:-1]
    is_boundary[1:-1] |= (
        matches_any(_MARKS)[1:]
        & ((lowercased >= ord("a")) & (lowercased <= ord("z")))[:-1]
    )
    # All two-byte UTF-8 whitespace characters have the lead byte 0xC2.
    is_boundary[2:-1] |= is_whitespace[2:] & (data[:-2] > 0xC2)
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _encode(
    definition: str, in_chunks: bool, parse_special_tokens: bool, batches: Batches
) -> Batches:
    # Default to a single thread, since Spark allocates the other cores to other tasks.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer, cache, cache_bytes = None, {}, 0
    for batch in text_batches(batches):
        tokenizer = tokenizer or _load_tokenizer(definition, parse_special_tokens)
        if cache_bytes > _MAX_CACHE_BYTES:
            cache, cache_bytes = {}, 0
        data, text_offsets = to_byte_buffers(batch["text"])
        chunk_offsets = (
            _chunk_bounds(data, text_offsets) if in_chunks else np.unique(text_offsets)
        )
        chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
        distinct_chunks = chunks.dictionary.to_numpy(zero_copy_only=False)
        uncached_chunks = [chunk for chunk in distinct_chunks if chunk not in cache]
        for chunk in uncached_chunks:
            ids = tokenizer.encode(chunk.decode(), add_special_tokens=False).ids
            cache[chunk] = struct.pack(f"<{len(ids)}I", *ids)
            cache_bytes += _CACHE_ENTRY_BYTES + len(chunk) + ID_BYTES * len(ids)
        encoded = pa.array([cache[chunk] for chunk in distinct_chunks], pa.binary())
        packed, packed_offsets = to_byte_buffers(encoded.take(chunks.indices))
        yield pa.record_batch(
            {
                "token_ids": to_binary_array(
                    packed, packed_offsets[np.searchsorted(chunk_offsets, text_offsets)]
                )
            }
        )


def _load_tokenizer(definition: str, parse_special_tokens: bool) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = not parse_special_tokens
    return tokenizer
