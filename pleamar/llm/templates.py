"""Text templates: token sequences with numbers, names and units replaced by typed placeholders."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from pleamar.llm.batches import expand_ranges, lengths_to_offsets
from pleamar.llm.characters import (
    CodePointBuffer,
    is_word_character,
    mix64,
    hash_spans,
    find_token_spans,
)

LITERAL, NUMBER, NAME, UNIT = range(4)

# Spelled-out English numbers.
NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen "
    "sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety "
    "hundred thousand million billion dozen"
)
# Units of length, mass, volume, time, speed, money and proportion. Only matched after a number.
UNIT_WORDS = (
    "mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres inch inches "
    "ft foot feet yard yards mile miles mg g kg gram grams kilogram kilograms oz ounce ounces "
    "lb lbs pound pounds ton tons ml l liter liters litre litres cup cups gallon gallons "
    "second seconds minute minutes hour hours day days week weeks month months year years mph kph "
    "cent cents dollar dollars euro euros peso pesos yen percent degree degrees"
)
# English function words. Never treated as names, even when capitalised at the start of a sentence.
FUNCTION_WORDS = (
    "a an the this that these those there it if in on at by for from of to with and but or then "
    "after before each every how what when where which who why is are was were do does did"
)

_LETTER, _DIGIT, _SIGN, _IDEOGRAPH = 1, 2, -1, -2


@dataclass(frozen=True)
class TermSequence:
    """Texts as a sequence of terms. Term ``i`` spans the tokens ``bounds[i]:bounds[i + 1]``."""

    values: np.ndarray
    kinds: np.ndarray
    bounds: np.ndarray


class TokenizedTexts:
    """The concatenated tokens of a batch of texts. Token hashes ignore case and punctuation.

    Any capitalised word other than a function word is a name, regardless of position, so a passage
    is tokenised the same way mid-sentence as at the start of a sentence. A multi-word name or
    number, such as "Mary Ann" or "twenty-five", fills one slot and has one index in ``places``.
    """

    def __init__(self, texts: Sequence[str]):
        characters = CodePointBuffer(texts)
        classes = characters.mapped(_character_class, np.int8)
        between_digits = (
            np.flatnonzero((classes[:-2] == _DIGIT) & (classes[2:] == _DIGIT)) + 1
        )
        is_separator = np.isin(characters.points[between_digits], [ord("."), ord(",")])
        classes[between_digits[is_separator]] = _DIGIT
        starts, ends = find_token_spans(classes)

        token_hashes = characters.folded_hashes(starts, ends)
        self.owners = characters.text_at(starts)
        self.firsts = np.searchsorted(starts, characters.starts)
        has_previous = np.diff(self.owners, prepend=-1) == 0
        is_upper = characters.mapped(str.isupper, np.bool_)
        is_number_word = np.isin(token_hashes, _hashes(NUMBER_WORDS))
        is_number = (classes[starts] == _DIGIT) | is_number_word
        is_unit = _word_membership_mask(
            UNIT_WORDS, token_hashes, np.roll(is_number, 1) & has_previous
        )
        is_name = is_upper[starts] & ~is_upper[starts + 1]
        is_name &= ~_word_membership_mask(FUNCTION_WORDS, token_hashes, is_name)
        conditions = [is_number, is_unit | (classes[starts] == _SIGN), is_name]
        kinds = np.select(conditions, [NUMBER, UNIT, NAME], LITERAL).astype(np.int8)
        self._tokens = TermSequence(
            token_hashes, kinds, np.arange(len(token_hashes) + 1)
        )

        is_continuation = (
            has_previous
            & (kinds == np.roll(kinds, 1))
            & (is_number_word | (kinds == NAME))
        )
        is_continuation &= starts - np.roll(ends, 1) == 1
        is_continuation &= np.isin(characters.points[starts - 1], [ord(" "), ord("-")])
        slot_starts = np.flatnonzero(~is_continuation)
        self.places = np.cumsum(~is_continuation) - 1
        bounds = np.append(slot_starts, len(token_hashes))
        self._slots = TermSequence(
            np.add.reduceat(token_hashes, slot_starts), kinds[slot_starts], bounds
        )

    def windows(
        self, width: int, min_literals: int
    ) -> Iterator[tuple[TermSequence, np.ndarray, np.ndarray]]:
        """Yield the term sequence, window starts and window hashes for tokens, then for templates.

        Each sliding window within a text is hashed verbatim, which finds case-insensitive copies.
        Windows with placeholders are also hashed as templates. A template needs ``min_literals``
        literals to avoid chance matches, so a window with fewer is hashed once for each surrounding
        context that supplies the rest.
        """
        starts = self._window_starts(self._tokens, width)
        yield self._tokens, starts, _hash_windows(self._tokens.values, starts, width)

        starts = self._window_starts(self._slots, width)
        kinds = self._slots.kinds
        placeholders_before = lengths_to_offsets(kinds != LITERAL)
        starts = starts[
            placeholders_before[starts + width] > placeholders_before[starts]
        ]
        starts, context_starts, context_ends = self._contexts(
            starts, width, min_literals
        )
        placeholders = mix64(np.arange(UNIT + 1, dtype=np.uint64))
        template = np.where(kinds == LITERAL, self._slots.values, placeholders[kinds])
        # Margins distinguish windows that share a context. Zero margins leave the hash unchanged.
        margins = (
            (starts - context_starts) << 32 | (context_ends - starts - width)
        ).astype(np.uint64)
        keys = hash_spans(template, context_starts, context_ends) + mix64(margins)
        yield self._slots, starts, keys.view(np.int64)

    def _contexts(
        self, starts: np.ndarray, width: int, min_literals: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the window start and context bounds for each context with enough literals.

        A window is extended to the nearest literals in the same text. Every left/right split of the
        missing literals is generated, since a copied passage may begin or end anywhere. A window
        that already has enough literals is its own context.
        """
        is_literal = self._slots.kinds == LITERAL
        literal_positions = np.flatnonzero(is_literal)
        literals_before = lengths_to_offsets(is_literal)
        n_missing = np.maximum(
            min_literals - (literals_before[starts + width] - literals_before[starts]),
            0,
        )
        window_indices, n_left = expand_ranges(np.zeros_like(n_missing), n_missing + 1)
        starts = starts[window_indices]
        n_right = n_missing[window_indices] - n_left
        literal_starts = literals_before[starts] - n_left
        literal_ends = literals_before[starts + width] + n_right

        text_bounds = literals_before[np.searchsorted(self._slots.bounds, self.firsts)]
        text_indices = self.owners[self._slots.bounds[starts]]
        in_bounds = (literal_starts >= text_bounds[text_indices]) & (
            literal_ends <= text_bounds[text_indices + 1]
        )
        starts = starts[in_bounds]
        literal_starts = literal_starts[in_bounds]
        literal_ends = literal_ends[in_bounds]
        context_starts = np.minimum(
            starts, np.append(literal_positions, len(is_literal))[literal_starts]
        )
        context_ends = np.maximum(
            starts + width, np.append(0, literal_positions + 1)[literal_ends]
        )
        return starts, context_starts, context_ends

    def _window_starts(self, terms: TermSequence, width: int) -> np.ndarray:
        text_indices = self.owners[terms.bounds[:-1]]
        return np.flatnonzero(
            text_indices[: max(len(text_indices) - width + 1, 0)]
            == text_indices[width - 1 :]
        )


def _hash_windows(terms: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    return hash_spans(terms, starts, starts + width).view(np.int64)


def _word_membership_mask(
    words: str, token_hashes: np.ndarray, is_candidate: np.ndarray
) -> np.ndarray:
    is_member = np.zeros_like(is_candidate)
    is_member[is_candidate] = np.isin(token_hashes[is_candidate], _hashes(words))
    return is_member


def _character_class(character: str) -> int:
    if is_word_character(character):
        # Scripts that use wide characters do not separate words with spaces.
        return _IDEOGRAPH if unicodedata.east_asian_width(character) == "W" else _LETTER
    if character in "%°" or unicodedata.category(character) == "Sc":
        return _SIGN
    return _DIGIT if character.isdecimal() else 0


def _hashes(words: str) -> np.ndarray:
    characters = CodePointBuffer(words.split())
    return characters.folded_hashes(characters.starts[:-1], characters.starts[1:] - 1)
