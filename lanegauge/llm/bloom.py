"""A size-bounded Bloom filter for dropping most non-matching rows before a join."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    call_function,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

# Keys are already hashed: the low bits select a word, and these shifts select bit positions in it.
_BIT_INDEX_SHIFTS = (40, 46, 52, 58)
_WORDS_PER_KEY = 2


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter: a power-of-two array of 64-bit words, with one word used per key."""

    words: np.ndarray

    def might_contain(self, keys: np.ndarray) -> np.ndarray:
        """Return a membership mask, with no false negatives and few false positives."""
        words = self.words[(keys & (len(self.words) - 1)).view(np.int64)]
        all_bits_set = np.ones(len(keys), np.uint64)
        for shift in _BIT_INDEX_SHIFTS:
            all_bits_set &= words >> (keys >> shift & 63)
        return all_bits_set.astype(bool)


def build_bloom_filter(df: DataFrame, key: str, max_bytes: int) -> BloomFilter:
    """Build a filter from 64-bit hashes. Hitting ``max_bytes`` only adds false positives."""
    max_words = min(2 * _WORDS_PER_KEY * df.count(), max_bytes // 8)
    n_words = 1 << max(max_words.bit_length() - 1, 0)
    bitmask = lit(0).cast("long")
    for shift in _BIT_INDEX_SHIFTS:
        bit_index = shiftrightunsigned(key, shift).bitwiseAND(63).cast("int")
        bitmask = bitmask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), bit_index)
        )
    word_index = col(key).bitwiseAND(n_words - 1).alias("word")
    nonzero_words = df.groupBy(word_index).agg(bit_or(bitmask).alias("bits")).toArrow()
    words = np.zeros(n_words, np.uint64)
    words[nonzero_words["word"].to_numpy()] = (
        nonzero_words["bits"].to_numpy().view(np.uint64)
    )
    return BloomFilter(words)


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, key: str, max_bytes: int
) -> DataFrame:
    """Keep rows whose ``key`` is in ``keys_df``, plus false positives, without shuffling ``df``."""
    bloom = build_bloom_filter(keys_df.select(xxhash64(key).alias(key)), key, max_bytes)
    broadcast_words = df.sparkSession.sparkContext.broadcast(bloom.words)

    def might_match(hashes: pa.Array) -> pa.Array:
        return pa.array(
            BloomFilter(broadcast_words.value).might_contain(
                hashes.to_numpy().view(np.uint64)
            )
        )

    return df.filter(arrow_udf(might_match, "boolean")(xxhash64(key)))
