"""Cross-document passage deduplication using difference-cover anchors.

A *difference cover* is a small set of residues modulo a period whose pairwise differences produce
every residue. For any shift between two texts, a match therefore reaches a cover position in both
texts at once within one period. With 50-word windows and a period of 31, it is enough to hash
20-word *anchors* at 6 of every 31 positions.

1. Shuffle anchors by hash to find those shared by multiple documents.
2. Extend only the shared anchors to the full windows that contain them. Shuffle these by a 128-bit
   fingerprint to find the ones that also occur in a document with a smaller ``doc_id``.
3. Remove the words covered by repeated windows from each document.

No step generates document pairs. Each batch slice resolves duplicate hashes locally and salts all
but the first document per hash, so even a passage in a third of the corpus creates no hot key.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count

from lanegauge.cluster import materialize, scratch_tables, eager_shuffle_cleanup
from lanegauge.llm import ragged
from lanegauge.llm.batches import map_slices
from lanegauge.llm.corpus import sanitize_text
from lanegauge.llm.words import (
    Words,
    hash_windows,
    splitmix64_finalize,
    split_words,
    window_starts,
)

_SLICE_BYTES = 4 << 20
_ANCHOR_SCHEMA = "hash long, salt long, doc_id long, shared boolean"
_WINDOW_SCHEMA = "hash long, check long, salt long, doc_id long"
_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, removed array<struct<start: long, end: long>>, "
    "text string"
)


@dataclass(frozen=True)
class PassageRules:
    """Minimum length of a repeated passage and the difference cover used to detect it."""

    window_words: int = 50
    period: int = 31
    cover: tuple[int, ...] = (0, 1, 3, 8, 12, 18)

    def __post_init__(self) -> None:
        differences = {(a - b) % self.period for a in self.cover for b in self.cover}
        if len(differences) < self.period or not set(self.cover) <= set(
            range(self.period)
        ):
            raise ValueError(
                f"{self.cover} is no difference cover modulo {self.period}"
            )
        if self.period > self.window_words:
            raise ValueError("The period must not be longer than a window")

    @property
    def anchor_words(self) -> int:
        """Maximum anchor length that fits in a window from any start offset in the period."""
        return self.window_words - self.period + 1


def remove_repeated_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Remove words covered by any window that also occurs under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalisation. Windows are matched
    against the original input, before any removal.

    Returns:
        One row per input row with ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` word
        ranges (0-based, end exclusive) and the remaining ``text`` with its formatting preserved.

    Null text is treated as empty. Texts shorter than a window are unchanged, and long texts are
    never truncated. Passages repeated only within one document are kept. Rows with the same id
    each produce a result and are not deduplicated against each other. Rows with a null id are
    excluded from matching. Extra columns are ignored, and empty input returns an empty DataFrame.
    """
    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    texts_with_id = texts.filter(col("doc_id").isNotNull())
    with scratch_tables(docs.sparkSession) as store, eager_shuffle_cleanup(
        docs.sparkSession
    ):
        candidates = texts_with_id.join(
            store(_find_shared_anchors(texts_with_id, rules)), "doc_id"
        )
        repeated_windows = materialize(_find_repeated_windows(candidates, rules))
    joined = texts.join(repeated_windows, "doc_id", "left")
    return map_slices(
        joined, partial(_remove_spans, width=rules.window_words), _RESULT_SCHEMA
    )


def _find_shared_anchors(texts: DataFrame, rules: PassageRules) -> DataFrame:
    anchors = map_slices(
        texts, partial(_build_anchor_rows, rules=rules), _ANCHOR_SCHEMA, _SLICE_BYTES
    )
    is_duplicate = count("*").over(Window.partitionBy("hash", "salt")) > 1
    return _collect_hashes_by_document(
        anchors.withColumn("wanted", col("shared") | is_duplicate)
    )


def _find_repeated_windows(candidates: DataFrame, rules: PassageRules) -> DataFrame:
    windows = map_slices(
        candidates,
        partial(_build_window_rows, rules=rules),
        _WINDOW_SCHEMA,
        _SLICE_BYTES,
    )
    is_repeat = col("doc_id") > F.min("doc_id").over(
        Window.partitionBy("hash", "check", "salt")
    )
    return _collect_hashes_by_document(
        windows.withColumn("wanted", col("salt").isNotNull() | is_repeat)
    )


def _collect_hashes_by_document(df: DataFrame) -> DataFrame:
    """Collect the ``wanted`` hashes per document. Each list is bounded by the word count."""
    return (
        df.filter("wanted").groupBy("doc_id").agg(collect_set("hash").alias("hashes"))
    )


def _compute_anchors(
    words: Words, rules: PassageRules
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word index and the hash of each anchor."""
    starts = window_starts(words.offsets, rules.anchor_words)
    is_cover = np.isin(np.arange(rules.period), rules.cover)
    starts = starts[
        is_cover[(starts - words.offsets[words.owners[starts]]) % rules.period]
    ]
    return starts, hash_windows(words.hashes(), starts, rules.anchor_words)


def _build_anchor_rows(batch: pa.RecordBatch, rules: PassageRules) -> dict:
    words = split_words(batch["text"])
    starts, hashes = _compute_anchors(words, rules)
    return _deduplicate_and_salt(
        batch["doc_id"].to_numpy()[words.owners[starts]], hash=hashes
    )


def _build_window_rows(batch: pa.RecordBatch, rules: PassageRules) -> dict:
    """Extend each shared anchor to all the windows that contain it."""
    words = split_words(batch["text"])
    anchor_starts, hashes = _compute_anchors(words, rules)
    is_shared = np.zeros(len(words.starts), bool)
    is_shared[anchor_starts] = _isin_per_row(
        hashes, words.owners[anchor_starts], batch["hashes"]
    )
    shared_cumsum = ragged.lengths_to_offsets(is_shared)
    starts = window_starts(words.offsets, rules.window_words)
    starts = starts[shared_cumsum[starts + rules.period] > shared_cumsum[starts]]
    return _deduplicate_and_salt(
        batch["doc_id"].to_numpy()[words.owners[starts]],
        hash=hash_windows(words.hashes(), starts, rules.window_words),
        check=hash_windows(words.hashes(seed=1), starts, rules.window_words),
    )


def _deduplicate_and_salt(doc_ids: np.ndarray, **keys: np.ndarray) -> dict:
    """Keep one row per key and document. Salt all but each key's first row as known duplicates."""
    order = np.lexsort((doc_ids, *keys.values()))
    order = order[
        ragged.is_run_start(doc_ids[order], *(key[order] for key in keys.values()))
    ]
    keys = {name: key[order].view(np.int64) for name, key in keys.items()}
    is_first = ragged.is_run_start(*keys.values())
    return keys | {
        "salt": pa.array(doc_ids[order], mask=is_first),
        "doc_id": doc_ids[order],
        "shared": ~(is_first & np.roll(is_first, -1)),
    }


def _isin_per_row(
    hashes: np.ndarray, row_ids: np.ndarray, hash_lists: pa.Array
) -> np.ndarray:
    """Check whether each hash appears in the hash list for its row."""
    list_row_ids = ragged.lengths_to_segment_ids(
        hash_lists.value_lengths().fill_null(0).to_numpy()
    )
    row_keys = splitmix64_finalize(np.arange(len(hash_lists), dtype=np.uint64))
    lookup_keys = (
        hash_lists.flatten().to_numpy().view(np.uint64) + row_keys[list_row_ids]
    )
    is_match = pc.is_in(pa.array(hashes + row_keys[row_ids]), pa.array(lookup_keys))
    return is_match.to_numpy(zero_copy_only=False)


def _remove_spans(batch: pa.RecordBatch, width: int) -> dict:
    words = split_words(batch["text"])
    has_repeats = batch["hashes"].is_valid().to_numpy(zero_copy_only=False)
    starts = window_starts(words.offsets, width)
    starts = starts[has_repeats[words.owners[starts]]]
    hashes = hash_windows(words.hashes(), starts, width)
    starts = starts[_isin_per_row(hashes, words.owners[starts], batch["hashes"])]

    is_span_start = ragged.is_run_start(words.owners[starts])
    is_span_start[1:] |= np.diff(starts) > width
    span_starts = starts[is_span_start]
    span_ends = starts[np.roll(is_span_start, -1)] + width
    row_ids = words.owners[span_starts]

    # Extend each span to the start of the next word, so only the whitespace before the span is kept.
    from_byte = words.starts[span_starts]
    to_byte = np.minimum(
        np.append(words.starts, len(words.data))[span_ends], words.bounds[row_ids + 1]
    )
    edges = np.concatenate(
        ([0], np.column_stack((from_byte, to_byte)).ravel(), [len(words.data)])
    )
    keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
    span_offsets = ragged.lengths_to_offsets(np.bincount(row_ids, minlength=len(batch)))
    text_offsets = (
        words.bounds - ragged.lengths_to_offsets(to_byte - from_byte)[span_offsets]
    )
    doc_starts = words.offsets[row_ids]
    return {
        "doc_id": batch["doc_id"],
        "n_words": words.counts,
        "n_removed": ragged.segment_sums(span_ends - span_starts, span_offsets),
        "removed": ragged.to_lists(
            row_ids,
            len(batch),
            start=span_starts - doc_starts,
            end=span_ends - doc_starts,
        ),
        "text": ragged.from_bytes(words.data[keep_mask], text_offsets),
    }
