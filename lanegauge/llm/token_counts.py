"""Exact byte-level BPE token counts, vectorised over batches of pre-tokens.

Each batch slice is split into pre-tokens, and the distinct ones form a ragged array of symbols.
Each pass merges the lowest-ranked pair of every sequence at once, and the symbols left at the end
are counted. Token strings are never materialised, and no shuffle is needed.

A long sequence needs one pass per merge rank it contains, so sequences are first split between any
two bytes that no merge joins. This preserves the tokenization and keeps even a megabyte of text
without spaces cheap to process.
"""

import json
import os
from base64 import b64decode
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, octet_length
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from lanegauge.llm import ragged
from lanegauge.llm.batches import map_text
from lanegauge.llm.corpus import sanitize_text

# The pre-tokenization pattern that byte-level BPE vocabularies are trained with.
_PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Below this code point, all recent Unicode versions classify letters and numbers identically.
_STABLE_CODEPOINT_LIMIT = "\u0530"
_NO_MERGE = np.iinfo(np.int32).max


@dataclass(frozen=True)
class MergeTable:
    """The parts of a byte-level BPE vocabulary needed to count tokens."""

    byte_ids: np.ndarray
    #: Mergeable pairs packed as ``left << 32 | right`` in ascending order, and their ranks.
    pairs: np.ndarray
    pair_ranks: np.ndarray
    #: Id of the symbol produced by each merge, indexed by rank.
    merged_ids: np.ndarray
    #: Whether any merge joins two adjacent bytes, indexed by left and right byte.
    joinable: np.ndarray
    special_tokens: tuple[str, ...]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each symbol pair, or ``_NO_MERGE`` if it has none."""
        pair_keys = left << 32 | right
        indices = np.minimum(
            np.searchsorted(self.pairs, pair_keys), len(self.pairs) - 1
        )
        return np.where(
            self.pairs[indices] == pair_keys, self.pair_ranks[indices], _NO_MERGE
        )


def load_merge_table(file_name: str, directory: str | None = None) -> MergeTable:
    """Load a vocabulary from ``directory``, which defaults to ``$TOKENIZER_DIR``.

    Accepts a ``tokenizers`` JSON file or a ``.tiktoken`` rank file. A rank file defines neither
    special tokens nor a pattern, so it must have been trained with the standard byte-level pattern.
    The table is serialised with the tasks, so executors do not need a copy of the file.

    Raises:
        ValueError: If the file does not describe a plain byte-level BPE tokenizer.
    """
    with open(
        os.path.join(directory or os.environ["TOKENIZER_DIR"], file_name), "rb"
    ) as file:
        if file_name.endswith(".tiktoken"):
            return _merge_table_from_ranks(file)
        tokenizer = json.load(file)
    if not _is_plain_byte_bpe(tokenizer):
        raise ValueError(f"{file_name} is not a plain byte-level BPE tokenizer")
    pairs = [
        m.split(" ") if isinstance(m, str) else m for m in tokenizer["model"]["merges"]
    ]
    merges = [(rank, left, right) for rank, (left, right) in enumerate(pairs)]
    specials = [token["content"] for token in tokenizer["added_tokens"]]
    return _build_merge_table(
        tokenizer["model"]["vocab"], merges, _byte_alphabet(), specials
    )


def count_tokens(docs: DataFrame, table: MergeTable, limit: int = 1024) -> DataFrame:
    """Return ``doc_id``, UTF-8 ``n_bytes``, ``n_tokens`` and an ``over_limit`` flag for each row.

    A special token in the text counts as one token; none are added. Null or empty text has zero
    tokens, and long texts are never truncated. A row with exactly ``limit`` tokens is not over the
    limit. Rows are counted independently, including duplicates and rows with a null id. Extra
    columns are ignored, and empty input returns an empty DataFrame.
    """
    counts = docs.select(
        "doc_id",
        octet_length(sanitize_text()).cast("long").alias("n_bytes"),
        token_count("text", table).alias("n_tokens"),
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def token_count(text: Column | str, table: MergeTable) -> Column:
    """Return a column with the number of tokens in ``text``."""
    return map_text(
        text, lambda texts: pa.array(_count_text_tokens(texts, table, 0)), "long"
    )


def merge_and_count(
    symbols: np.ndarray, lengths: np.ndarray, table: MergeTable
) -> np.ndarray:
    """Apply all merges to a ragged array of non-empty sequences, and return their final lengths."""
    counts = lengths.copy()
    active = np.arange(len(lengths))
    ranks = table.ranks(symbols, np.roll(symbols, -1))
    while len(active):
        offsets = ragged.lengths_to_offsets(lengths)
        ranks[offsets[1:] - 1] = _NO_MERGE
        min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
        can_merge = min_ranks < _NO_MERGE
        keep_mask = np.repeat(can_merge, lengths)
        left = _drop_overlapping_pairs(
            np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, lengths)))
        )

        symbols[left] = table.merged_ids[ranks[left]]
        keep_mask[left + 1] = False
        is_merged = np.zeros(len(symbols), bool)
        is_merged[left] = True
        lengths = lengths - np.diff(np.searchsorted(left, offsets))
        counts[active] = lengths

        symbols = symbols[keep_mask]
        ranks = ranks[keep_mask]
        is_merged = is_merged[keep_mask]
        active = active[can_merge]
        lengths = lengths[can_merge]
        changed = np.flatnonzero(is_merged[:-1] | is_merged[1:])
        ranks[changed] = table.ranks(symbols[changed], symbols[changed + 1])
    return counts


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep the first, third, etc. pair in each overlapping run, such as a repeated letter."""
    is_start = ragged.is_run_start(positions - np.arange(len(positions)))
    run_starts = np.maximum.accumulate(np.where(is_start, positions, 0))
    return positions[(positions - run_starts) % 2 == 0]


def _count_text_tokens(
    texts: pa.Array, table: MergeTable, special_index: int
) -> np.ndarray:
    if special_index < len(table.special_tokens):
        pieces = pc.split_pattern(texts, table.special_tokens[special_index])
        offsets = pieces.offsets.to_numpy()
        piece_counts = _count_text_tokens(pieces.flatten(), table, special_index + 1)
        return ragged.segment_sums(piece_counts, offsets) + np.diff(offsets) - 1

    # A pre-token never spans a visible character followed by a space. Split there first so the
    # regex only has to run on distinct chunks.
    data, text_offsets = ragged.to_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == 0x20) & (data[:-1] > 0x20) & (data[:-1] < 0x7F)
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    chunks = ragged.from_bytes(data, chunk_offsets).dictionary_encode()
    chunk_counts = _count_chunk_tokens(chunks.dictionary, table)
    return ragged.segment_sums(
        chunk_counts[chunks.indices.to_numpy()],
        np.searchsorted(chunk_offsets, text_offsets),
    )


def _count_chunk_tokens(chunks: pa.Array, table: MergeTable) -> np.ndarray:
    fast_regex = regex.compile(_PRE_TOKEN_PATTERN)
    exact_splitter = Split(Regex(_PRE_TOKEN_PATTERN), "isolated")
    pieces = [
        (
            fast_regex.findall(chunk)
            if chunk.isascii() or max(chunk) < _STABLE_CODEPOINT_LIMIT
            else [piece for piece, _ in exact_splitter.pre_tokenize_str(chunk)]
        )
        for chunk in chunks.to_numpy(zero_copy_only=False)
    ]
    pre_tokens = pa.array(
        list(chain.from_iterable(pieces)), pa.large_string()
    ).dictionary_encode()
    counts = _count_bpe_tokens(pre_tokens.dictionary, table)
    offsets = ragged.lengths_to_offsets(
        np.fromiter(map(len, pieces), np.int64, len(pieces))
    )
    return ragged.segment_sums(counts[pre_tokens.indices.to_numpy()], offsets)


def _count_bpe_tokens(pre_tokens: pa.Array, table: MergeTable) -> np.ndarray:
    data, offsets = ragged.to_bytes(pre_tokens)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ~table.joinable[data[:-1], data[1:]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    counts = merge_and_count(table.byte_ids[data], np.diff(boundaries), table)
    return ragged.segment_sums(counts, np.searchsorted(boundaries, offsets))


def _merge_table_from_ranks(lines: Iterable[bytes]) -> MergeTable:
    """Infer merges from a rank file: two tokens that concatenate to a third merge at its rank."""
    vocab = {
        b64decode(token).decode("latin-1"): int(rank)
        for token, rank in map(bytes.split, lines)
    }
    merges = [
        (rank, token[:split_at], token[split_at:])
        for token, rank in vocab.items()
        for split_at in range(1, len(token))
        if token[:split_at] in vocab and token[split_at:] in vocab
    ]
    return _build_merge_table(
        vocab, merges, bytes(range(0x100)).decode("latin-1"), specials=[]
    )


def _build_merge_table(
    vocab: dict[str, int],
    merges: list[tuple[int, str, str]],
    alphabet: Sequence[str],
    specials: list[str],
) -> MergeTable:
    """Index ``(rank, left, right)`` merges. ``alphabet`` maps each byte to its character."""
    ranks = np.array([rank for rank, _, _ in merges], np.int32)
    pairs = np.array([vocab[left] << 32 | vocab[right] for _, left, right in merges])
    order = np.argsort(pairs)
    char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
    merged_ids = np.zeros(ranks.max() + 1, np.int32)
    joinable = np.zeros((len(alphabet), len(alphabet)), bool)
    for rank, left, right in merges:
        merged_ids[rank] = vocab[left + right]
        joinable[char_to_byte[left[-1]], char_to_byte[right[0]]] = True
    return MergeTable(
        byte_ids=np.array([vocab[char] for char in alphabet]),
        pairs=pairs[order],
        pair_ranks=ranks[order],
        merged_ids=merged_ids,
        joinable=joinable,
        special_tokens=tuple(sorted(specials, key=len, reverse=True)),
    )


def _byte_alphabet() -> list[str]:
    """Map bytes to vocabulary characters: visible Latin-1 as is, the rest from U+0100 onwards."""
    substitutes = map(chr, range(0x100, 0x200))
    chars = map(chr, range(0x100))
    return [c if c.isprintable() and c != " " else next(substitutes) for c in chars]


def _is_plain_byte_bpe(tokenizer: dict) -> bool:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    model_options = [
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    ]
    token_options = ["single_word", "lstrip", "rstrip"]
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not tokenizer["normalizer"]
        and not any(model.get(option) for option in model_options)
        and not any(
            t.get(option) for t in tokenizer["added_tokens"] for option in token_options
        )
    )
