"""Detect benchmark items in documents, either verbatim or with different numbers, names and units.

Items and documents are each tokenized twice, literally and as templates, and their token windows
are joined by hash. A Bloom filter of the item windows drops nearly all of the corpus before that
shuffle. :mod:`lanegauge.llm.alignments` then checks the template slots and decides which items a
document contains.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from lanegauge.cluster import materialize, scratch_tables
from lanegauge.llm import ragged
from lanegauge.llm.alignments import LeakRules, find_best_alignments
from lanegauge.llm.batches import map_slices
from lanegauge.llm.bloom import BloomFilter, build_bloom_filter
from lanegauge.llm.corpus import sanitize_text, anti_join_null_safe
from lanegauge.llm.templates import PRONOUN, TokenizedTexts, read_both_ways
from lanegauge.llm.words import hash_windows, window_starts

_WINDOW_SCHEMA = (
    "id long, text_hash long, is_template boolean, hash long, start long, width long, "
    "n_tokens long, slots array<long>"
)


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Flag each row of ``docs`` that contains an item (``item_id``, ``text``) from ``benchmark``.

    Returns:
        ``doc_id``, ``contaminated`` and ``n_items``, plus details of the best match (null if there
        is none): ``item_id``, ``coverage`` (the fraction of its tokens matched) and whether it was
        ``reparameterised``. Ties prefer a literal match, then the smaller item.

    Null and empty texts never match, and long texts are not truncated. Items are deduplicated by
    text, keeping the smallest id. Each row is evaluated on its own text, even if its id is
    duplicated or null. Other columns are ignored. An empty benchmark flags no documents.
    """
    keys_df = docs.select("doc_id", _row_key(docs).alias("row"))
    return keys_df.join(
        find_contamination(docs, benchmark, rules), "row", "left"
    ).select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        *["item_id", "coverage", "reparameterised"],
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop the rows that :func:`flag_contamination` flags, leaving all columns unchanged."""
    return anti_join_null_safe(
        docs, _row_key(docs), find_contamination(docs, benchmark, rules).select("row")
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return the matches for each contaminated ``row``, a struct of document id and text hash."""
    spark = docs.sparkSession
    items_df = benchmark.groupBy(sanitize_text().alias("text")).agg(
        F.min("item_id").alias("id")
    )
    texts_df = docs.select(_row_key(docs).alias("row"), sanitize_text().alias("text"))
    with scratch_tables(spark) as store:
        item_windows_df = store(
            _build_item_windows(
                items_df.withColumn("text_hash", xxhash64("text")), rules
            )
        )
        widths = sorted(
            row.width for row in item_windows_df.select("width").distinct().collect()
        )
        bloom_filter = build_bloom_filter(
            item_windows_df, "hash", rules.max_filter_bytes
        )
        doc_windows_df = _build_document_windows(
            texts_df.select("row.*", "text"), widths or [1], bloom_filter
        )
        return materialize(
            find_best_alignments(store(doc_windows_df), item_windows_df, rules, store)
        )


def _row_key(docs: DataFrame) -> Column:
    doc_id = docs["doc_id"].cast("long")
    return struct(doc_id.alias("id"), xxhash64(docs["text"]).alias("text_hash"))


def _build_item_windows(items_df: DataFrame, rules: LeakRules) -> DataFrame:
    def select_windows(tokenized: TokenizedTexts) -> Iterator[tuple[int, np.ndarray]]:
        yield rules.window_tokens, window_starts(tokenized.offsets, rules.window_tokens)
        for width in range(rules.min_item_tokens, rules.window_tokens):
            yield width, tokenized.offsets[:-1][np.diff(tokenized.offsets) == width]

    return map_slices(
        items_df,
        lambda batch: _build_window_rows(batch, select_windows),
        _WINDOW_SCHEMA,
    )


def _build_document_windows(
    texts_df: DataFrame, widths: list[int], bloom_filter: BloomFilter
) -> DataFrame:
    broadcast_bits = texts_df.sparkSession.sparkContext.broadcast(bloom_filter.words)

    def select_windows(tokenized: TokenizedTexts) -> Iterator[tuple[int, np.ndarray]]:
        for width in widths:
            starts = window_starts(tokenized.offsets, width)
            hashes = hash_windows(tokenized.keys, starts, width)
            yield width, starts[BloomFilter(broadcast_bits.value).might_contain(hashes)]

    return map_slices(
        texts_df,
        lambda batch: _build_window_rows(batch, select_windows),
        _WINDOW_SCHEMA,
    )


def _build_window_rows(
    batch: pa.RecordBatch,
    select_windows: Callable[[TokenizedTexts], Iterator[tuple[int, np.ndarray]]],
) -> dict:
    window_batches = [
        _build_window_batch(batch, tokenized, bool(is_template), starts, width)
        for is_template, tokenized in enumerate(read_both_ways(batch["text"]))
        for width, starts in select_windows(tokenized)
    ]
    windows = pa.concat_batches(window_batches)
    return dict(zip(windows.column_names, windows.columns, strict=True))


def _build_window_batch(
    batch: pa.RecordBatch,
    tokenized: TokenizedTexts,
    is_template: bool,
    starts: np.ndarray,
    width: int,
) -> pa.RecordBatch:
    """Build a record batch of the hashed windows that begin at ``starts``.

    Windows that are mostly slots, as in a numeric table, cannot identify an item and are dropped.
    """
    token_indices = starts[:, None] + np.arange(width)
    is_slot = tokenized.kinds[token_indices] > PRONOUN
    is_informative = 3 * is_slot.sum(axis=1) < 2 * width
    starts = starts[is_informative]
    token_indices = token_indices[is_informative]
    is_slot = is_slot[is_informative]
    row_indices = np.searchsorted(tokenized.offsets, starts, "right") - 1
    slot_values = tokenized.values[token_indices[is_slot]].view(np.int64)
    return pa.record_batch(
        {
            "id": batch["id"].take(row_indices),
            "text_hash": batch["text_hash"].take(row_indices),
            "is_template": np.full(len(row_indices), is_template),
            "hash": hash_windows(tokenized.keys, starts, width).view(np.int64),
            "start": starts - tokenized.offsets[row_indices],
            "width": np.full(len(row_indices), width),
            "n_tokens": np.diff(tokenized.offsets)[row_indices],
            "slots": pa.LargeListArray.from_arrays(
                ragged.lengths_to_offsets(is_slot.sum(axis=1)), slot_values
            ),
        }
    )
