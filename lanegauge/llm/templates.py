"""Template tokenization that replaces numbers, units, names and pronouns with typed placeholders.

"Ana drove 12 km to see her aunt" and "Li Wei drove 7.5 miles to see his aunt" both normalise to
``NAME drove NUMBER UNIT to see PRONOUN aunt``. Matching ignores case and punctuation.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lanegauge.llm import ragged
from lanegauge.llm.words import hash_strings, split_terms

WORD, PRONOUN, NUMBER, UNIT, NAME = range(5)

# Numbers that are written as words.
_NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen "
    "sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety "
    "hundred thousand million billion dozen"
)
# Words treated as units when they follow a number.
_UNIT_WORDS = (
    "mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres inch inches "
    "foot feet ft yard yards mile miles mph mg g kg gram grams kilogram kilograms ton tons tonne "
    "tonnes ounce ounces oz pound pounds lb lbs ml l liter liters litre litres cup cups gallon "
    "gallons second seconds minute minutes hour hours day days week weeks month months year years "
    "cent cents dollar dollars euro euros peso pesos percent degree degrees"
)
# Gendered pronouns, which may change when a name is substituted.
_PRONOUNS = "he she him her his hers himself herself"
# Common sentence-initial words, which are not treated as names even when capitalised.
_SENTENCE_STARTERS = (
    "a after all an and answer as assume at before but by calculate can compute determine did do "
    "does each every explain find for from given how i if in is it its let of on question so solve "
    "some suppose that the their then there these they this to we what when where which while who "
    "why with write you"
)


class TokenizedTexts(NamedTuple):
    """Ragged array of tokens, each with a match key, a hash of its literal value and a kind."""

    keys: np.ndarray
    values: np.ndarray
    kinds: np.ndarray
    offsets: np.ndarray


def read_both_ways(texts: pa.Array) -> tuple[TokenizedTexts, TokenizedTexts]:
    """Return the literal and template tokenizations. A multi-word name or number is one slot."""
    words = split_terms(texts)
    lowercased = pc.utf8_lower(words.vocabulary)
    hashes = hash_strings(lowercased)[words.ids]
    kinds = _classify_tokens(words.vocabulary, lowercased)[words.ids]

    prev_kinds = np.where(ragged.is_run_start(words.owners), WORD, np.roll(kinds, 1))
    kinds[(kinds == UNIT) & (prev_kinds != NUMBER)] = WORD
    is_slot_start = (kinds != prev_kinds) | ((kinds != NAME) & (kinds != NUMBER))
    slot_starts = np.flatnonzero(is_slot_start)
    placeholders = hash_strings(pa.array([f"<{kind}>" for kind in range(NAME + 1)]))
    slot_kinds = kinds[slot_starts]
    template = TokenizedTexts(
        keys=np.where(
            slot_kinds == WORD, hashes[slot_starts], placeholders[slot_kinds]
        ),
        values=np.diff(
            np.cumsum(hashes)[np.roll(is_slot_start, -1)], prepend=np.uint64(0)
        ),
        kinds=slot_kinds,
        offsets=np.searchsorted(slot_starts, words.offsets),
    )
    return TokenizedTexts(hashes, hashes, np.zeros_like(kinds), words.offsets), template


def _classify_tokens(words: pa.Array, lowercased: pa.Array) -> np.ndarray:
    def to_numpy(mask: pa.Array) -> np.ndarray:
        return mask.to_numpy(zero_copy_only=False)

    def is_in(word_list: str) -> np.ndarray:
        return to_numpy(
            pc.is_in(lowercased, pa.array(word_list.split(), lowercased.type))
        )

    initials = pc.utf8_slice_codeunits(words, 0, 1)
    is_capitalised = to_numpy(pc.utf8_is_upper(initials)) & ~to_numpy(
        pc.utf8_is_upper(words)
    )
    masks_by_kind = {
        NUMBER: to_numpy(pc.utf8_is_digit(initials)) | is_in(_NUMBER_WORDS),
        PRONOUN: is_in(_PRONOUNS),
        UNIT: is_in(_UNIT_WORDS),
        NAME: is_capitalised & ~is_in(_SENTENCE_STARTERS),
    }
    return np.select(list(masks_by_kind.values()), list(masks_by_kind), WORD).astype(
        np.int8
    )
