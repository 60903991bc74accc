"""Pre-tokenize texts into the words that byte-level BPE encodes independently.

The output is equivalent to matching `PATTERN`. It is computed with vectorised operations on character classes, which
is several times faster than regex matching and avoids creating a Python object per word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex

from tillhouse.llm.arrays import to_list_array, lengths_to_offsets
from tillhouse.llm.texts import text_bytes

# The pre-tokenization regex for GPT-2-style vocabularies, and the contraction suffixes it treats as separate words.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_LETTER, _NUMBER, _WHITE = 1, 2, 3


def character_classes() -> np.ndarray:
    """Build a lookup table classifying every code point as a letter, number, whitespace or other (0)."""
    all_chars = (
        np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "surrogatepass")
    )
    class_table = np.zeros(len(all_chars), np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_WHITE, r"\p{White_Space}+"),
    ):
        for match in regex.finditer(pattern, all_chars):
            class_table[match.start() : match.end()] = char_class
    return class_table


def split_words(texts: pa.Array, class_table: np.ndarray) -> pa.ListArray:
    """Split each text into a list of words as bytes, using the lookup table from `character_classes`."""
    strings = texts.to_pylist()
    text_offsets = lengths_to_offsets(np.array(list(map(len, strings))))
    code_points = np.frombuffer(
        "".join([*strings, "\0\0\0"]).encode("utf-32-le"), np.uint32
    )
    is_text_start = np.zeros(len(code_points), bool)
    is_text_start[text_offsets] = True
    char_classes = class_table.take(code_points)
    is_word_start = is_text_start | (char_classes != np.roll(char_classes, 1))

    # Split off the last whitespace character before a word. If it is a plain space, it becomes that word's prefix.
    precedes_word = (char_classes == _WHITE) & np.roll(
        (char_classes != _WHITE) & ~is_text_start, -1
    )
    is_word_start = (is_word_start | precedes_word) & ~np.roll(
        precedes_word & (code_points == ord(" ")), 1
    )

    apostrophes = np.flatnonzero(is_word_start & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        indices = apostrophes[:, None] + np.arange(1, len(suffix) + 1)
        matches = apostrophes[
            (
                (code_points[indices] == list(map(ord, suffix)))
                & ~is_text_start[indices]
            ).all(axis=1)
        ]
        is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )

    data, _ = text_bytes(texts)
    word_offsets = np.flatnonzero(is_word_start)
    byte_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))[
        word_offsets
    ].astype(np.int32)
    words = pa.Array.from_buffers(
        pa.binary(),
        len(word_offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
    )
    return to_list_array(np.searchsorted(word_offsets, text_offsets), words)
