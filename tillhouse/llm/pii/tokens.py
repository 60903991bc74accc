"""Split texts into the tokens used to build candidate segments."""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np

from tillhouse.llm.arrays import lengths_to_offsets
from tillhouse.llm.texts import hash_ranges

MAX_SPAN_TOKENS = 14
CONTEXT_TOKENS = 3

# Character class bit flags. Whitespace other than a line break has no flags and is not part of any token.
_LOWER, _UPPER, _DIGIT, _SIGN = 1, 2, 4, 8
_SYMBOLS = "\n" + string.punctuation
# Inclusive upper bounds of the word length bins.
_LENGTH_BIN_EDGES = (1, 2, 3, 4, 5, 8, 15)
_NUM_WORD_SHAPES = 16 * (len(_LENGTH_BIN_EDGES) + 1)
NUM_SHAPES = 2 * (_NUM_WORD_SHAPES + len(_SYMBOLS) + 1)


class CharacterTable:
    """Lookup tables mapping each Basic Multilingual Plane character to its flags and a case-folded byte for hashing."""

    def __init__(self) -> None:
        characters = list(map(chr, range(0x10000)))
        self.traits = np.array(list(map(self._traits, characters)), np.uint8)
        lowercase_codes = np.array(
            [ord(character.lower()[0]) for character in characters]
        )
        self.folded = np.where(
            lowercase_codes < 0x80, lowercase_codes, 0x80 | lowercase_codes
        ).astype(np.uint8)
        self.sign_numbers = np.array(
            [_SYMBOLS.find(character) + 1 for character in characters[:0x100]]
        )
        self.length_steps = np.searchsorted(
            _LENGTH_BIN_EDGES, np.arange(_LENGTH_BIN_EDGES[-1] + 2)
        )

    @staticmethod
    def _traits(character: str) -> int:
        if character.isalnum():
            return (
                _DIGIT
                if character.isdigit()
                else _UPPER if character.isupper() else _LOWER
            )
        return 0 if character.isspace() and character != "\n" else _SIGN


class Tokens:
    """A flat token sequence for a batch of texts: alphanumeric runs, single symbols, and line breaks.

    Texts are padded with line breaks so that a token's context never extends into another text. A token's shape encodes
    its case and digit pattern and length bin (or which symbol it is), and whether it is adjacent to the previous token.
    """

    def __init__(self, texts: Sequence[str], char_table: CharacterTable):
        padding = "\n" * CONTEXT_TOKENS
        joined = padding + padding.join(texts) + "\n" * (MAX_SPAN_TOKENS + 1)
        self.text_starts = lengths_to_offsets(
            np.array([len(text) + len(padding) for text in texts])
        )[:-1] + len(padding)
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(
            np.intp
        )
        flags, folded = (
            table.take(code_points, mode="clip")
            for table in (char_table.traits, char_table.folded)
        )

        in_word = (flags & (_SIGN - 1)) != 0
        continues_word = in_word & np.roll(in_word, 1)
        self.starts = np.flatnonzero((flags != 0) & ~continues_word)
        self.ends = np.flatnonzero((flags != 0) & ~np.roll(continues_word, -1)) + 1
        lengths = self.ends - self.starts
        first_flags = flags[self.starts]
        self.words = hash_ranges(folded, self.starts, lengths)
        self.is_break = folded[self.starts] == ord("\n")
        digit_token_indices = (
            np.searchsorted(self.starts, np.flatnonzero(flags == _DIGIT), "right") - 1
        )
        self.digits = np.bincount(digit_token_indices, minlength=len(lengths))

        token_flags = np.bitwise_or.reduceat(flags, self.starts) + 8 * (
            first_flags == _UPPER
        )
        word_shapes = token_flags + 16 * char_table.length_steps.take(
            lengths, mode="clip"
        )
        base_shapes = np.where(
            first_flags == _SIGN,
            _NUM_WORD_SHAPES + char_table.sign_numbers[folded[self.starts]],
            word_shapes,
        )
        self.shapes = 2 * base_shapes + (self.starts == np.roll(self.ends, 1))

    def __len__(self) -> int:
        return len(self.starts)

    def covering(self, text_index: int, start: int, end: int) -> tuple[int, int]:
        """Return the range of tokens that overlap a code point range in the given text."""
        offset = self.text_starts[text_index]
        return int(np.searchsorted(self.ends, offset + start, "right")), int(
            np.searchsorted(self.starts, offset + end)
        )
