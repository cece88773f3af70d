"""Detect benchmark items in documents from shared token windows, without an all-pairs comparison.

Matches at the same offset between a document and an item form an *alignment*. An alignment counts
only if its template slots are consistent: a value repeated in the item is repeated in the document,
and distinct values stay distinct. This separates the same question with new parameters from a
different question with similar wording.

A shared prompt may prefix every item and appear in a third of the corpus, so both sides are
deduplicated before the join:

* Documents with the same windows at the same relative positions form one *case*.
* Windows used by many items are *frequent* (see ``stock_uses``), and items with the same frequent
  windows form one *family*. A case is compared with an individual item only if they share an
  infrequent window. It is compared with the rest of a family just once, since it aligns with all
  of those items identically.

The result is equivalent to aligning every document with every item.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from lanegauge.cluster import Materializer
from lanegauge.scale.ranking import with_global_rank
from lanegauge.scale.skew import join_lookup

_WINDOW_KEY = ["hash", "is_template", "width"]
_FAMILY_KEY = ["family", "is_template"]


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for how much of an item a document must contain to be flagged as contaminated."""

    window_tokens: int = 8
    #: Items shorter than a window must match in full. Below this length they are too common to flag.
    min_item_tokens: int = 5
    min_coverage: float = 0.7
    #: Number of matched tokens that flags a document regardless of item length.
    min_literal_tokens: int = 13
    min_template_tokens: int = 25
    min_slot_consistency: float = 0.75
    max_filter_bytes: int = 32 << 20
    #: Windows with more occurrences across items are frequent. Affects performance, never results.
    stock_uses: int = 32

    @property
    def enough_tokens(self) -> Column:
        """The matched-token threshold for a row's match mode (literal or template)."""
        template_threshold = when(col("is_template"), self.min_template_tokens)
        return template_threshold.otherwise(self.min_literal_tokens)


def find_best_alignments(
    doc_windows: DataFrame,
    item_windows: DataFrame,
    rules: LeakRules,
    materialize: Materializer,
) -> DataFrame:
    """Align document windows with benchmark item windows and return each document's best match.

    Returns:
        One record per contaminated document: ``row`` (a struct of ``id`` and ``text_hash``),
        ``n_items``, and the best match's ``item_id``, ``coverage`` and ``reparameterised`` flag.
    """
    window_counts = materialize(item_windows.groupBy(_WINDOW_KEY).count())
    matched_windows = join_lookup(
        doc_windows, window_counts.select(_WINDOW_KEY), _WINDOW_KEY, "left_semi"
    )
    row_cases, case_windows = _deduplicate_cases(matched_windows, materialize)
    items = item_windows.withColumn("item", struct("id", "text_hash"))
    frequent_keys = window_counts.filter(col("count") > rules.stock_uses).select(
        _WINDOW_KEY
    )
    if frequent_keys.isEmpty():
        matches = _match_items(_join_shared_windows(case_windows, items), rules)
    else:
        frequent_windows = materialize(
            join_lookup(items, frequent_keys, _WINDOW_KEY, "left_semi")
        )
        infrequent_hits = materialize(
            _join_shared_windows(
                case_windows,
                join_lookup(items, frequent_keys, _WINDOW_KEY, "left_anti"),
            )
        )
        pairs = materialize(infrequent_hits.select("case", "item").distinct())
        frequent_hits = _join_shared_windows(
            case_windows, pairs.join(frequent_windows, "item"), "case"
        )
        matches = _match_items(infrequent_hits.union(frequent_hits), rules).union(
            _match_families(case_windows, frequent_windows, pairs, rules, materialize)
        )
    totals = matches.groupBy("case").agg(F.sum("n_items"), F.min("best"))
    return join_lookup(
        row_cases, totals.toDF("case", "n_items", "best"), ["case"]
    ).select(
        *["row", "n_items"],
        col("best.id").alias("item_id"),
        (-col("best.gap")).alias("coverage"),
        col("best.is_template").alias("reparameterised"),
    )


def _deduplicate_cases(
    windows: DataFrame, materialize: Materializer, *extra_cols: str
) -> tuple[DataFrame, DataFrame]:
    """Return each ``row``'s ``case`` (a 128-bit window fingerprint) and each case's windows.

    Positions are relative to the first window in each match mode, so preceding text is ignored.
    """
    fingerprint_cols = [*_WINDOW_KEY, "start", "slots", *extra_cols]
    distinct_windows = windows.select(
        struct("id", "text_hash").alias("row"), *fingerprint_cols
    ).distinct()
    min_start = F.min("start").over(Window.partitionBy("row", "is_template"))
    hash_halves = [
        bit_xor(xxhash64(lit(half), *fingerprint_cols))
        .over(Window.partitionBy("row"))
        .alias(half)
        for half in ("high", "low")
    ]
    normalized = distinct_windows.repartition("row").withColumn(
        "start", col("start") - min_start
    )
    cases = materialize(normalized.withColumn("case", struct(*hash_halves)))
    return cases.select("row", "case").distinct(), materialize(
        cases.drop("row").distinct()
    )


def _join_shared_windows(
    case_windows: DataFrame, item_windows: DataFrame, *extra_keys: str
) -> DataFrame:
    """Join cases to items on shared windows, with item token positions and both sides' slots."""
    joined = case_windows.alias("d").join(
        item_windows.alias("i"), [*_WINDOW_KEY, *extra_keys]
    )
    return joined.select(
        *["case", "item", "is_template", "n_tokens"],
        (col("d.start") - col("i.start")).alias("shift"),
        sequence("i.start", col("i.start") + col("width") - 1).alias("places"),
        arrays_zip(col("i.slots").alias("old"), col("d.slots").alias("new")).alias(
            "slots"
        ),
    )


def _covering(hits: DataFrame, rules: LeakRules) -> DataFrame:
    """Return each case, item and match mode whose consistent alignments cover enough tokens.

    The collected sets hold positions within one item, so their size is bounded by its length.
    """
    keys = ["case", "item", "is_template", "n_tokens"]
    alignments = hits.groupBy(*keys, "shift").agg(
        *[array_distinct(flatten(collect_set(c))).alias(c) for c in ("places", "slots")]
    )
    n_item_values, n_doc_values = (
        size(array_distinct(f"slots.{side}")) for side in ("old", "new")
    )
    consistent = alignments.filter(
        least(n_item_values, n_doc_values) >= rules.min_slot_consistency * size("slots")
    )
    positions = consistent.select(*keys, explode("places").alias("place"))
    totals = positions.groupBy(*keys).agg(size(collect_set("place")).alias("covered"))
    meets_token_threshold = col("covered") >= rules.enough_tokens
    return totals.filter(meets_token_threshold | (_coverage() >= rules.min_coverage))


def _match_items(hits: DataFrame, rules: LeakRules) -> DataFrame:
    """Return one row per matching case and item."""
    best_matches = _covering(hits, rules).groupBy("case", "item").agg(_best_match())
    return best_matches.select("case", lit(1).cast("long").alias("n_items"), "best")


def _match_families(
    case_windows: DataFrame,
    frequent_windows: DataFrame,
    pairs: DataFrame,
    rules: LeakRules,
    materialize: Materializer,
) -> DataFrame:
    """Return one row per matching case and family, excluding items already compared in ``pairs``.

    Item length is part of the family fingerprint only for items short enough that coverage can
    decide the match. Members are ranked shortest first, so the first remaining member has the
    highest coverage. The pairs per case are bounded by its window count times ``stock_uses``.
    """
    is_short = col("n_tokens") * rules.min_coverage <= rules.enough_tokens
    length_masked = frequent_windows.withColumn(
        "n_tokens", when(is_short, col("n_tokens"))
    )
    item_families, family_windows = _deduplicate_cases(
        length_masked, materialize, "n_tokens"
    )
    item_lengths = frequent_windows.select("item", "is_template", "n_tokens").distinct()
    members = item_families.toDF("item", "family").join(item_lengths, "item")
    ranked = materialize(
        with_global_rank(members, [*_FAMILY_KEY, "n_tokens", "item"], "rank")
    )
    rank_ranges = ranked.groupBy(_FAMILY_KEY).agg(
        F.min("rank").alias("first"), count("*").alias("size")
    )
    paired_ranks = (
        join_lookup(pairs, ranked, ["item"])
        .groupBy("case", *_FAMILY_KEY)
        .agg(sort_array(collect_list("rank")).alias("ranks"))
    )

    family_coverage = _covering(
        _join_shared_windows(
            case_windows, family_windows.withColumnRenamed("case", "item")
        ),
        rules,
    )
    matches = family_coverage.select(
        "case", col("item").alias("family"), "is_template", "covered"
    )
    matches = join_lookup(matches, rank_ranges, _FAMILY_KEY).join(
        paired_ranks, ["case", *_FAMILY_KEY], "left"
    )
    excluded_ranks = coalesce("ranks", array().cast("array<long>"))
    excluded_prefix = F.filter(
        excluded_ranks, lambda rank, index: rank == col("first") + index
    )
    remaining = matches.select(
        *["case", "covered"],
        (col("size") - size(excluded_ranks)).alias("n_items"),
        (col("first") + size(excluded_prefix)).alias("rank"),
    )
    best_members = join_lookup(remaining.filter(col("n_items") > 0), ranked, ["rank"])
    return (
        best_members.groupBy("case", "family", "n_items")
        .agg(_best_match())
        .drop("family")
    )


def _coverage() -> Column:
    return col("covered") / col("n_tokens")


def _best_match() -> Column:
    """Select the highest-coverage match. Ties prefer literal matches, then the lowest item ID."""
    return F.min(struct((-_coverage()).alias("gap"), "is_template", "item.id")).alias(
        "best"
    )
