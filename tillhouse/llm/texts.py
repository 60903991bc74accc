"""Vectorised text processing in byte-bounded slices that never split a text."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from tillhouse.llm.arrays import GOLDEN_GAMMA, expand_runs, lengths_to_offsets, mix64

# Small enough for a slice's working arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 19

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def sanitize_text(column_name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column_name).cast("string")), lit(""))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the byte offsets of each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of up to `max_bytes`. A longer text gets its own slice and is never split."""
    _, offsets = text_bytes(texts)
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def map_texts(
    func: Callable[[pa.Array], pa.Array], column_name: str, return_type: str
) -> Column:
    """Apply `func` to slices of a text column as an Arrow UDF. `func` must return one value per text."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[text_slice]) for text_slice in iter_text_slices(texts)]
        )

    # Marked nondeterministic only so that a downstream filter on the result does not evaluate the UDF again.
    return arrow_udf(apply_in_slices, return_type).asNondeterministic()(
        sanitize_text(column_name)
    )


def hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte range, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = mix64(
        (uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]) + GOLDEN_GAMMA
    ) + lengths.astype(np.uint64)
    if len(long_idx := np.flatnonzero(lengths > 8)):
        extra_chunk_counts = (lengths[long_idx] - 1) // 8
        range_idx, chunk_idx = expand_runs(extra_chunk_counts)
        offsets = 8 * (chunk_idx + 1)
        chunks = (
            uint64_view[starts[long_idx][range_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[long_idx][range_idx] - offsets, 8)]
        )
        chunks = mix64(chunks + GOLDEN_GAMMA * offsets.astype(np.uint64))
        hashes[long_idx] += np.add.reduceat(
            chunks, lengths_to_offsets(extra_chunk_counts)[:-1]
        )
    return mix64(hashes)


def find_words(
    is_word_byte: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and length of each run of word bytes, and each text's offsets into those arrays."""
    word_before = np.concatenate([[False], is_word_byte])
    word_after = np.concatenate([is_word_byte, [False]])
    mid_word = word_before & word_after
    mid_word[offsets] = False
    starts = np.flatnonzero(word_after ^ mid_word)
    return (
        starts,
        np.flatnonzero(word_before ^ mid_word) - starts,
        np.searchsorted(starts, offsets),
    )


def is_ascii_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase A-Z, split on ASCII whitespace, and return the word hashes with each text's offsets into them."""
    data, offsets = text_bytes(texts)
    lowercased = data | (
        ((data >= ord("A")) & (data <= ord("Z"))).view(np.uint8) * np.uint8(0x20)
    )
    starts, lengths, word_offsets = find_words(~is_ascii_space(data), offsets)
    return hash_ranges(lowercased, starts, lengths), word_offsets
