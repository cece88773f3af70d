"""Near-duplicate detection using MinHash LSH, with odd sketches to filter candidates.

1. Each text is converted to a set of word shingles and then to a MinHash signature. Documents with
   identical sets are deduplicated.
2. Documents that match on an entire band of the signature become candidates.
3. Each signature is also compressed into an *odd sketch*: each sample flips one bit of a bitmap.
   Shared samples cancel in the XOR of two sketches, so its popcount estimates how many differ,
   most precisely when few do (Mitzenmacher, Pagh and Pham, 2014). Candidates that pass this filter
   form clusters.
4. Texts are fetched only for clustered documents, and every edge is verified on the full sets. A
   large cluster whose members are similar only to their neighbours is searched band by band.

There are no false positives. With the default rules, banding or the sketch filter misses a pair
exactly at the threshold with probability about 3e-6, and a pair at 0.8 with probability below 1e-8.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from lanegauge.cluster import (
    Materializer,
    materialize,
    scratch_tables,
    eager_shuffle_cleanup,
)
from lanegauge.llm import ragged
from lanegauge.llm.batches import map_slices, limit_arrow_batch_size
from lanegauge.llm.bloom import bloom_prefilter
from lanegauge.llm.corpus import quoted, sanitize_text
from lanegauge.llm.group_links import LinkPredicate, find_spanning_edges
from lanegauge.llm.words import (
    hash_windows,
    odd_constants,
    splitmix64_finalize,
    split_words,
    window_starts,
)
from lanegauge.scale.components import connected_components
from lanegauge.scale.skew import aggregate_for_skew_join

_SIGNATURE_SCHEMA = "doc_id long, n_shingles long, n_bytes long, digest binary, bands array<long>, sketch binary"
# Minimum bytes a text counts for in a block, which also bounds the number of pairs per tile.
_MIN_TEXT_WEIGHT = 4096


@dataclass(frozen=True)
class NearDuplicateRules:
    """Similarity threshold and search parameters for near-duplicate detection."""

    shingle_words: int = 5
    min_similarity_percent: int = 75
    bands: int = 48
    band_samples: int = 5
    #: Must be a multiple of 64.
    sketch_bits: int = 1024
    #: How far below the threshold an estimate may fall and still pass; over five standard errors.
    sketch_margin: float = 0.17
    #: Block size within a group, in sketches or in bytes of text.
    block_sketches: int = 4096
    block_bytes: int = 2 << 20
    #: Maximum size of the Bloom filter used to avoid shuffling unclustered texts.
    max_filter_bytes: int = 32 << 20

    @property
    def samples(self) -> int:
        """The MinHash signature length."""
        return self.bands * self.band_samples

    @property
    def max_differing_bits(self) -> float:
        """The expected Hamming distance at the lowest similarity that passes the sketch filter."""
        similarity = self.min_similarity_percent / 100 - self.sketch_margin
        num_flips = 2 * self.samples * (1 - similarity)
        return -self.sketch_bits / 2 * math.expm1(-2 * num_flips / self.sketch_bits)


def near_duplicate_classes(
    docs: DataFrame, rules: NearDuplicateRules = NearDuplicateRules()
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Words are split on ASCII whitespace, with A-Z lower-cased. Two documents share an edge if their
    Jaccard similarity is at or above the threshold. ``component_id`` is the smallest id in the
    connected component, and the document with that id is kept.

    A text shorter than one shingle becomes a single shingle, and long texts are never truncated.
    Null texts and texts with no words match nothing. Rows with a null id also match nothing, and
    are kept with a null component. Rows that share an id are treated as one document with the edges
    of all its texts, but each gets its own output row. Other columns are ignored. Empty input
    returns an empty DataFrame.
    """
    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    spark = docs.sparkSession
    with scratch_tables(spark) as store, eager_shuffle_cleanup(
        spark
    ), limit_arrow_batch_size(spark):
        signatures = store(
            map_slices(
                texts,
                partial(_build_signature_rows, rules=rules),
                _SIGNATURE_SCHEMA,
                1 << 20,
            )
        )
        distinct, duplicate_edges = _deduplicate_shingle_sets(signatures, store)
        search = _SimilaritySearch(texts, distinct, rules, store)
        edges = search.confirmed_links(search.screened_clusters())
        components = connected_components(edges.union(duplicate_edges))
        component_id = coalesce("component", "doc_id")
        return materialize(
            signatures.join(components, col("doc_id") == col("node"), "left").select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                component_id.eqNullSafe(col("doc_id")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, rules: NearDuplicateRules = NearDuplicateRules()
) -> DataFrame:
    """Keep one row per cluster from :func:`near_duplicate_classes`, preserving all columns.

    If several rows share the kept id, the one whose text sorts last is retained. Rows with a null
    id are always retained.
    """
    duplicate_ids = (
        near_duplicate_classes(docs, rules).filter(~col("kept")).select("doc_id")
    )
    rows = docs.select("doc_id", struct(*map(quoted, docs.columns)).alias("row"))
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("row.text"))
    )
    retained = rows.filter(col("doc_id").isNotNull()).join(
        duplicate_ids, "doc_id", "left_anti"
    )
    deduplicated = retained.select("row", row_number.alias("place")).filter(
        col("place") == 1
    )
    return deduplicated.select("row.*").union(docs.filter(col("doc_id").isNull()))


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a ragged array and its offsets."""
    words = split_words(pc.ascii_lower(texts))
    padding = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
    lengths = words.counts + padding
    hashes = hash_windows(
        padded, window_starts(ragged.lengths_to_offsets(lengths), width), width
    )
    counts = np.maximum(lengths - width + 1, 0)
    offsets = ragged.lengths_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_first = ragged.is_run_start(hashes, ragged.lengths_to_segment_ids(counts))
    return hashes[is_first], ragged.lengths_to_offsets(is_first)[offsets]


def compute_minhash_signatures(
    shingles: np.ndarray, offsets: np.ndarray, num_samples: int
) -> np.ndarray:
    """Return one signature per set from its minimum (0 if empty) under each permutation."""
    non_empty = np.flatnonzero(np.diff(offsets))
    starts = offsets[non_empty]
    values = (shingles >> 32).astype(np.uint32) | 1
    min_hashes = np.zeros((len(offsets) - 1, num_samples), np.uint64)
    permuted = np.empty_like(values)
    for sample, multiplier in enumerate(odd_constants(num_samples).astype(np.uint32)):
        np.multiply(values, multiplier, out=permuted)
        min_hashes[non_empty, sample] = np.minimum.reduceat(permuted, starts)
    return splitmix64_finalize(
        min_hashes | np.arange(num_samples, dtype=np.uint64) << 32
    )


def compute_odd_sketches(signatures: np.ndarray, num_bits: int) -> np.ndarray:
    """Return one packed bitmap per signature, in which each sample flips one bit."""
    bit_indices = (signatures % num_bits).astype(np.intp) + num_bits * np.arange(
        len(signatures)
    )[:, None]
    parity = np.bincount(bit_indices.ravel(), minlength=num_bits * len(signatures)) & 1
    return np.packbits(parity).reshape(len(signatures), num_bits // 8)


def _build_signature_rows(batch: pa.RecordBatch, rules: NearDuplicateRules) -> dict:
    shingles, offsets = compute_shingle_sets(batch["text"], rules.shingle_words)
    signatures = compute_minhash_signatures(shingles, offsets, rules.samples)
    band_starts = np.arange(0, signatures.size, rules.band_samples)
    bands = hash_windows(signatures.ravel(), band_starts, rules.band_samples).view(
        np.int64
    )
    return {
        "doc_id": batch["doc_id"],
        "n_shingles": np.diff(offsets),
        "n_bytes": pc.binary_length(batch["text"]),
        "digest": _compute_digests(shingles, offsets),
        "bands": pa.FixedSizeListArray.from_arrays(bands, rules.bands),
        "sketch": [
            row.tobytes() for row in compute_odd_sketches(signatures, rules.sketch_bits)
        ],
    }


def _build_shingle_rows(batch: pa.RecordBatch, width: int) -> dict:
    shingles, offsets = compute_shingle_sets(batch["text"], width)
    shingle_lists = pa.LargeListArray.from_arrays(offsets, shingles.view(np.int64))
    return {"digest": _compute_digests(shingles, offsets), "shingles": shingle_lists}


def _compute_digests(shingles: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    return [
        xxhash.xxh3_128_digest(shingles[start:stop])
        for start, stop in pairwise(offsets.tolist())
    ]


def _deduplicate_shingle_sets(
    signatures: DataFrame, store: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the lowest-id document per distinct shingle set, and edges to it from duplicates."""
    valid = signatures.filter(col("doc_id").isNotNull() & (col("n_shingles") > 0))
    representative = F.min(
        struct("doc_id", "n_shingles", "n_bytes", "bands", "sketch")
    ).alias("first")
    distinct = store(
        valid.groupBy("digest")
        .agg(representative, count("*").alias("copies"))
        .select("digest", "copies", "first.*")
    )
    duplicate_roots = distinct.filter(col("copies") > 1).select(
        "digest", col("doc_id").alias("root")
    )
    return distinct, valid.join(duplicate_roots, "digest").select("doc_id", "root")


@dataclass(frozen=True)
class _SimilaritySearch:
    """Candidate generation and verification over the signatures of ``distinct`` shingle sets."""

    texts: DataFrame
    distinct: DataFrame
    rules: NearDuplicateRules
    store: Materializer

    def screened_clusters(self) -> DataFrame:
        """Assign a ``group`` to each ``doc_id`` that shares a band and passes the sketch filter."""
        bands = self.distinct.select(explode("bands").alias("group"), "doc_id")
        edges = find_spanning_edges(
            bands.withColumn("weight", lit(1)),
            self.distinct.select("doc_id", col("sketch").alias("payload")),
            partial(_make_sketch_predicate, max_bits=self.rules.max_differing_bits),
            self._linkable,
            self.rules.block_sketches,
            self.store,
        )
        endpoints = explode(array("node", "component"))
        members = connected_components(edges).select("component", endpoints)
        return members.toDF("group", "doc_id").distinct()

    def confirmed_links(self, clusters: DataFrame) -> DataFrame:
        """Return spanning edges within each cluster, verified by exact Jaccard similarity."""
        max_weight = lit(self.rules.block_bytes // 2)
        weight = least(greatest("n_bytes", lit(_MIN_TEXT_WEIGHT)), max_weight).alias(
            "weight"
        )
        members = self.store(
            clusters.join(self.distinct.select("doc_id", weight), "doc_id")
        )
        return find_spanning_edges(
            members,
            self._probable_texts(members).withColumnRenamed("text", "payload"),
            partial(_make_exact_predicate, rules=self.rules),
            self._linkable,
            self.rules.block_bytes,
            self.store,
            self.distinct.select("doc_id", explode("bands").alias("bucket")),
        )

    def _linkable(self, members: DataFrame) -> DataFrame:
        """Prune, in linear time, members with too many unique shingles to reach the threshold.

        This removes texts that share only boilerplate, and the most heavily edited copies in a
        large cluster. The similarity upper bound assumes a match that contains all the member's
        shared shingles and is as small as the smallest set in the group.
        """
        member_texts = self._probable_texts(members).join(
            members, "doc_id", "left_semi"
        )
        build_shingles = partial(_build_shingle_rows, width=self.rules.shingle_words)
        set_id = xxhash64("digest").alias("holder")
        unique_counts = (
            map_slices(
                member_texts, build_shingles, "digest binary, shingles array<long>"
            )
            .select(set_id, explode("shingles").alias("shingle"))
            .groupBy("shingle")
            .agg(F.min("holder").alias("holder"), F.max("holder").alias("other"))
            .filter(col("holder") == col("other"))
            .groupBy("holder")
            .agg(count("*").alias("private"))
        )
        set_stats = members.join(
            self.distinct.select("doc_id", "n_shingles", set_id), "doc_id"
        )
        set_stats = self.store(
            set_stats.join(unique_counts, "holder", "left").fillna(0, ["private"])
        )
        min_sizes = aggregate_for_skew_join(
            set_stats, "group", F.min("n_shingles").alias("smallest")
        )
        max_intersection = col("n_shingles") - col("private")
        min_union = col("private") + greatest(max_intersection, "smallest")
        can_match = (
            100 * max_intersection >= self.rules.min_similarity_percent * min_union
        )
        return set_stats.join(min_sizes, "group").filter(can_match)

    def _probable_texts(self, members: DataFrame) -> DataFrame:
        return bloom_prefilter(
            self.texts, members, "doc_id", self.rules.max_filter_bytes
        )


def _make_sketch_predicate(sketches: pa.Array, max_bits: float) -> LinkPredicate:
    bitmaps = ragged.to_bytes(sketches)[0].view(np.uint64).reshape(len(sketches), -1)
    return (
        lambda row, candidates: np.bitwise_count(
            bitmaps[candidates] ^ bitmaps[row]
        ).sum(1)
        <= max_bits
    )


def _make_exact_predicate(texts: pa.Array, rules: NearDuplicateRules) -> LinkPredicate:
    shingles, offsets = compute_shingle_sets(texts, rules.shingle_words)
    sizes = np.diff(offsets)
    min_percent = rules.min_similarity_percent
    shingle_ids = (
        pa.array(shingles).dictionary_encode().indices.to_numpy().astype(np.intp)
    )
    last_seen_row = np.full(shingle_ids.max(initial=0) + 1, -1, np.int32)

    def is_similar(row: int, candidates: np.ndarray) -> np.ndarray:
        candidate_sizes = sizes[candidates]
        smaller = np.minimum(candidate_sizes, sizes[row])
        larger = np.maximum(candidate_sizes, sizes[row])
        lengths = np.where(100 * smaller >= min_percent * larger, candidate_sizes, 0)
        last_seen_row[shingle_ids[offsets[row] : offsets[row + 1]]] = row
        is_shared = (
            last_seen_row[
                shingle_ids[ragged.concat_ranges(offsets[candidates], lengths)]
            ]
            == row
        )
        intersection = ragged.segment_sums(
            is_shared, ragged.lengths_to_offsets(lengths)
        )
        return (intersection > 0) & (
            100 * intersection >= min_percent * (smaller + larger - intersection)
        )

    return is_similar
