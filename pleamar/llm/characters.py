"""Vectorized tokenization and hashing of texts stored as code point arrays."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Sequence

import numpy as np

from pleamar.llm.batches import lengths_to_offsets

# The odd 64-bit constants of SplitMix64: its increment and its two finalizer multipliers.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_MIX_CONSTANTS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


class CodePointBuffer:
    """The concatenated code points of one or more texts, each followed by a newline."""

    def __init__(self, texts: Sequence[str]):
        encoded = "\n".join([*texts, ""]).encode("utf-32-le")
        self.points = np.frombuffer(encoded, "<u4").astype(np.intp)
        self.starts = lengths_to_offsets([len(text) + 1 for text in texts])
        self._alphabet = np.flatnonzero(np.bincount(self.points))

    def mapped(self, func: Callable[[str], int], dtype: type) -> np.ndarray:
        """Map ``func`` over all characters, calling it once per distinct character."""
        lookup_table = np.zeros(self._alphabet[-1] + 1, dtype)
        lookup_table[self._alphabet] = [
            func(chr(code_point)) for code_point in self._alphabet
        ]
        return lookup_table[self.points]

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position."""
        return np.searchsorted(self.starts, positions, side="right") - 1

    def folded_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a case-insensitive 64-bit hash of each span."""
        return hash_spans(self.mapped(fold, np.uint64), starts, ends)


def fold(character: str) -> int:
    """Case-fold a character to a single code point."""
    folded = character.casefold()
    return ord(folded if len(folded) == 1 else character.lower()[0])


def is_word_character(character: str) -> bool:
    """Return whether the character is a Unicode letter or combining mark."""
    return unicodedata.category(character)[0] in "LM"


def find_token_spans(char_classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return token start and end offsets, given the class of each character.

    A run of the same positive class is one token, and each character of a negative class is its
    own token. Class 0 marks separators.
    """
    split_indices = (
        np.flatnonzero((char_classes[1:] != char_classes[:-1]) | (char_classes[1:] < 0))
        + 1
    )
    bounds = np.concatenate([[0], split_indices, [len(char_classes)]])
    is_token = char_classes[bounds[:-1]] != 0
    return bounds[:-1][is_token], bounds[1:][is_token]


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a position-independent 64-bit polynomial hash of each span of uint64 values."""
    size = len(values)
    powers = np.cumprod(np.full(size + 1, HASH_MULTIPLIER, np.uint64))
    prefix_sums = np.zeros(size + 1, np.uint64)
    np.cumsum(values * powers[:-1], out=prefix_sums[1:])
    inverse_powers = powers[size - starts] * np.uint64(
        pow(HASH_MULTIPLIER, -size, 1 << 64)
    )
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_CONSTANTS[0])
    values = (values ^ (values >> 27)) * np.uint64(_MIX_CONSTANTS[1])
    return values ^ (values >> 31)


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: float
) -> np.ndarray:
    """Return the value for each query key, or ``default`` if absent. ``keys`` must be sorted."""
    indices = np.searchsorted(keys, query_keys).clip(max=len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], default)
