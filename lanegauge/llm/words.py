"""Vectorised tokenisation and hashing for a batch of texts, with no per-token Python loop."""

from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash

from lanegauge.llm import ragged


class Words:
    """The tokens of a batch of texts, stored as a ragged array in text order.

    Attributes:
        data, bounds: The UTF-8 byte buffer and the byte offsets of the texts within it.
        starts, ends: The byte range of each token.
        offsets, counts: The token offsets and token count of each text.
    """

    def __init__(
        self, data: np.ndarray, bounds: np.ndarray, token_mask: np.ndarray
    ) -> None:
        continues_token = np.zeros(len(data) + 1, bool)
        continues_token[1:-1] = token_mask[1:] & token_mask[:-1]
        continues_token[bounds] = False
        self.data, self.bounds = data, bounds
        self.starts = np.flatnonzero(token_mask & ~continues_token[:-1])
        self.ends = np.flatnonzero(token_mask & ~continues_token[1:]) + 1
        self.offsets = np.searchsorted(self.starts, bounds)
        self.counts = np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each token."""
        return ragged.lengths_to_segment_ids(self.counts)

    @property
    def vocabulary(self) -> pa.Array:
        """The distinct tokens. Run expensive operations on these rather than on every token."""
        return self._encoded.dictionary

    @cached_property
    def ids(self) -> np.ndarray:
        """The vocabulary index of each token."""
        return self._encoded.indices.to_numpy().astype(np.intp)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each token that is stable across machines."""
        return hash_strings(self.vocabulary, seed)[self.ids]

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        byte_offsets = np.append(
            np.column_stack((self.starts, self.ends)), len(self.data)
        )
        tokens_and_gaps = ragged.from_bytes(self.data, byte_offsets)
        return tokens_and_gaps.take(
            np.arange(0, len(tokens_and_gaps), 2)
        ).dictionary_encode()


def split_words(texts: pa.Array) -> Words:
    """Tokenise texts on ASCII whitespace."""
    data, bounds = ragged.to_bytes(texts)
    return Words(data, bounds, (data != 0x20) & ((data < 0x09) | (data > 0x0D)))


def split_terms(texts: pa.Array) -> Words:
    """Tokenise texts into alphanumeric runs, keeping periods and commas between digits.

    The only non-ASCII separators are Unicode's Latin-1, general and CJK punctuation blocks.
    """
    data, bounds = ragged.to_bytes(texts)
    is_digit = (data >= ord("0")) & (data <= ord("9"))
    lowercased = data | 0x20
    token_mask = (
        is_digit
        | (data >= 0x80)
        | ((lowercased >= ord("a")) & (lowercased <= ord("z")))
    )

    infixes = np.flatnonzero(is_digit[:-2] & is_digit[2:]) + 1
    infixes = infixes[~np.isin(infixes, bounds) & ~np.isin(infixes + 1, bounds)]
    token_mask[infixes[(data[infixes] == ord(".")) | (data[infixes] == ord(","))]] = (
        True
    )

    latin1_punct = np.flatnonzero(data == 0xC2)
    wide_punct = np.flatnonzero((data | 1) == 0xE3)
    wide_punct = wide_punct[data[wide_punct + 1] == 0x80]
    token_mask[
        np.concatenate(
            (latin1_punct, latin1_punct + 1, wide_punct, wide_punct + 1, wide_punct + 2)
        )
    ] = False
    return Words(data, bounds, token_mask)


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = map(xxhash.xxh3_64_intdigest, encoded, repeat(seed))
    return np.fromiter(hashes, np.uint64, len(encoded))


def window_starts(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return the start index of every ``width``-item sliding window within a single sequence."""
    return ragged.concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0)
    )


def hash_windows(hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Combine each window of ``width`` hashes into a single order-sensitive hash."""
    combined = np.zeros(len(starts), np.uint64)
    for position, multiplier in enumerate(odd_constants(width)):
        combined += hashes[position:].take(starts) * multiplier
    return splitmix64_finalize(combined)


def odd_constants(count: int) -> np.ndarray:
    """Return a deterministic sequence of pseudorandom odd 64-bit integers."""
    return splitmix64_finalize(np.arange(1, count + 1, dtype=np.uint64)) | 1


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer with full avalanche."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
