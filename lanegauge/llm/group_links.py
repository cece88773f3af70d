"""Find the connected components within each group without enumerating all of its pairs.

Each group is hash-partitioned into blocks of bounded weight, and a task processes a *tile* of at
most two blocks at a time. It runs a breadth-first search over the tile and emits one edge per
member, to the root of its component.

1. Every block is paired with a replica of its group's pivot block (``pilot``). Members that connect
   to the pivot's largest component are *resolved*: they are all connected, so they need not be
   compared with each other. This fully handles single-block groups, and duplicate clusters of any
   size, in linear time.
2. The other members are *unresolved* (``loose``). The caller may prune members that provably have
   no link.
3. A group is *sparse* if each member is similar to only a few others, as in a long chain of
   revisions. If the caller provides candidate buckets, such a group is searched bucket by bucket.
4. In the other groups, the remaining unresolved members are compared against all blocks.

The edges therefore give the same components as comparing every candidate pair. Nothing is capped or
sampled.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from lanegauge.cluster import Materializer
from lanegauge.scale.groups import rebatch_by_group
from lanegauge.scale.skew import aggregate_for_skew_join, join_lookup

#: Given a row index and candidate row indices, returns a mask of the candidates linked to that row.
LinkPredicate = Callable[[int, np.ndarray], np.ndarray]
Matcher = Callable[[pa.Array], LinkPredicate]

# Approximate cost, in comparisons, of replicating a member to one more tile.
_COMPARISONS_PER_COPY = 32


def find_spanning_edges(
    members_df: DataFrame,
    payloads_df: DataFrame,
    matcher: Matcher,
    filter_candidates: Callable[[DataFrame], DataFrame],
    block_weight: int,
    store: Materializer,
    buckets_df: DataFrame | None = None,
) -> DataFrame:
    """Return ``(doc_id, root)`` edges that span the connected components within each group.

    Args:
        members_df: Rows of ``group``, ``doc_id`` and an integer ``weight``.
        payloads_df: The ``payload`` of each ``doc_id``; not fetched for singleton groups.
        matcher: Builds the link predicate for the payloads of a tile.
        filter_candidates: Given the ``group`` and ``doc_id`` of all members of some large groups,
            returns at least those that have a link within their group.
        block_weight: The target weight of a block.
        store: Materializes intermediate tables; the result reads from them.
        buckets_df: Each ``bucket`` of a ``doc_id``. If given, only members that share a bucket are
            candidate pairs.
    """
    group_stats_df = aggregate_for_skew_join(
        members_df,
        "group",
        F.min("doc_id").alias("leader"),
        F.max("doc_id").alias("last"),
        _block_count(block_weight).alias("blocks"),
    )
    blocked_df = members_df.join(
        group_stats_df.filter(col("leader") < col("last")), "group"
    ).select(
        *["group", "doc_id", "weight", "blocks"],
        _block_id("doc_id", "blocks").alias("block"),
        _block_id("leader", "blocks").alias("pilot"),
    )
    with_payloads_df = blocked_df.join(payloads_df, "doc_id").distinct()
    is_pivot = col("block") == col("pilot")
    tiles_df = with_payloads_df.select(
        *["group", "doc_id", "weight", "blocks", "block", "payload"],
        is_pivot.alias("guest"),
        explode(when(is_pivot, _index_range("blocks")).otherwise(array("block"))).alias(
            "tile"
        ),
    )
    components_df = store(_find_tile_components(tiles_df, matcher, guests_only=False))
    edges_df = components_df.select("doc_id", "root")

    multi_block_df = components_df.filter(
        (col("blocks") > 1) & (col("tile") == col("block"))
    )
    if not multi_block_df.filter("loose").isEmpty():
        keys = ["group", "doc_id"]
        candidates_df = store(
            multi_block_df.join(
                filter_candidates(multi_block_df.select(keys)), keys, "left_semi"
            )
        )
        if (
            buckets_df is not None
            and not _count_loose_blocks(candidates_df, block_weight)
            .filter("visits > 1")
            .isEmpty()
        ):
            sparse_groups_df, subgroups_df = _split_groups_by_bucket(
                candidates_df, buckets_df, store
            )
            if not sparse_groups_df.isEmpty():
                candidate_payloads_df = candidates_df.select("doc_id", "payload")
                subgroup_edges_df = find_spanning_edges(
                    store(subgroups_df),
                    candidate_payloads_df,
                    matcher,
                    filter_candidates,
                    block_weight,
                    store,
                )
                edges_df = edges_df.union(subgroup_edges_df)
                candidates_df = join_lookup(
                    candidates_df, sparse_groups_df, ["group"], "left_anti"
                )
        remaining_df = _find_tile_components(
            _build_loose_tiles(candidates_df, block_weight), matcher, guests_only=True
        )
        edges_df = edges_df.union(store(remaining_df.select("doc_id", "root")))
    return edges_df.filter(col("doc_id") != col("root"))


def find_component_roots(
    n_rows: int, is_linked: LinkPredicate, sides: np.ndarray | None = None
) -> np.ndarray:
    """Return the smallest row index in each row's connected component.

    If ``sides`` is given, only links between rows on different sides count. Visited rows are
    removed from the search, so a clique costs one comparison per row.
    """
    roots = np.arange(n_rows)
    unvisited = np.arange(n_rows)
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            row = frontier.pop()
            candidates = (
                unvisited
                if sides is None
                else unvisited[sides[unvisited] != sides[row]]
            )
            if len(candidates) and len(
                neighbours := candidates[is_linked(row, candidates)]
            ):
                roots[neighbours] = root
                frontier.extend(neighbours.tolist())
                unvisited = unvisited[roots[unvisited] == unvisited]
    return roots


def _split_groups_by_bucket(
    candidates_df: DataFrame, buckets_df: DataFrame, store: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the groups that are cheaper to search per bucket, and their buckets as new groups.

    A bucket is needed only if it has multiple members and at least one is unresolved. Buckets with
    identical members are deduplicated.
    """
    members_df = candidates_df.groupBy("group", "doc_id").agg(
        F.max("weight").alias("weight"), F.max("loose").alias("loose")
    )
    subgroup_key = xxhash64("group", "bucket").alias("part")
    bucketed_df = (
        members_df.join(buckets_df, "doc_id")
        .select(*members_df.columns, subgroup_key)
        .distinct()
    )
    n_members = count("*").cast("double")
    n_unresolved = count_if("loose")
    bucket_stats_df = bucketed_df.groupBy("group", "part").agg(
        ((n_members > 1) & (n_unresolved > 0)).alias("needed"),
        (n_members * (n_unresolved + _COMPARISONS_PER_COPY)).alias("tests"),
        bit_xor(xxhash64("doc_id")).alias("company"),
    )
    by_membership = bucket_stats_df.filter("needed").groupBy(
        "group", "tests", "company"
    )
    unique_buckets_df = store(by_membership.agg(F.min("part").alias("part")))
    unsplit_costs_df = members_df.groupBy("group").agg(
        (n_members * n_unresolved).alias("whole")
    )
    costs_df = unsplit_costs_df.join(
        unique_buckets_df.groupBy("group").agg(F.sum("tests").alias("split")),
        "group",
        "left",
    )
    sparse_groups_df = store(
        costs_df.filter(coalesce("split", lit(0)) < col("whole")).select("group")
    )
    selected_buckets_df = join_lookup(
        unique_buckets_df, sparse_groups_df, ["group"], "left_semi"
    ).select("part")
    subgroups_df = bucketed_df.join(selected_buckets_df, "part").select(
        col("part").alias("group"), "doc_id", "weight"
    )
    return sparse_groups_df, subgroups_df


def _count_loose_blocks(candidates_df: DataFrame, block_weight: int) -> DataFrame:
    """Count the blocks needed for each group's unresolved members, as ``visits``."""
    return aggregate_for_skew_join(
        candidates_df.filter("loose"),
        "group",
        _block_count(block_weight).alias("visits"),
    )


def _build_loose_tiles(candidates_df: DataFrame, block_weight: int) -> DataFrame:
    """Pair every block of a group with every block of its unresolved members (marked ``guest``)."""
    with_counts_df = candidates_df.join(
        _count_loose_blocks(candidates_df, block_weight), "group"
    )
    common_cols = ["group", "doc_id", "payload", "blocks"]
    all_members_df = with_counts_df.select(
        *common_cols, lit(False), "block", explode(_index_range("visits"))
    )
    unresolved_df = with_counts_df.filter("loose").select(
        *common_cols,
        lit(True),
        explode(_index_range("blocks")),
        _block_id("doc_id", "visits"),
    )
    tiles_df = all_members_df.union(unresolved_df).toDF(
        *common_cols, "guest", "block", "visit"
    )
    return tiles_df.withColumn("tile", col("visit") * col("blocks") + col("block"))


def _find_tile_components(
    tiles_df: DataFrame, matcher: Matcher, guests_only: bool
) -> DataFrame:
    """Find the connected components of each tile, adding ``root`` and ``loose`` columns.

    With ``guests_only``, only links between a ``guest`` row and a non-guest row count. The payload
    is retained only for rows that a later pass may need.
    """

    def search_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, boundaries in rebatch_by_group(batches, ["group", "tile"]):
            doc_ids = batch["doc_id"].to_numpy()
            payloads = batch["payload"]
            is_guest = batch["guest"].to_numpy(zero_copy_only=False)
            may_need_next_pass = (batch["blocks"].to_numpy() > 1) & (not guests_only)
            roots = np.arange(len(batch))
            is_unresolved = np.zeros(len(batch), bool)
            for start, stop in pairwise(boundaries):
                tile = slice(start, stop)
                is_linked = matcher(payloads[start:stop])
                tile_roots = find_component_roots(
                    stop - start, is_linked, is_guest[tile] if guests_only else None
                )
                roots[tile] = start + tile_roots
                if may_need_next_pass[start]:
                    largest_pivot_root = np.bincount(
                        find_component_roots(is_guest[tile].sum(), is_linked)
                    ).argmax()
                    is_unresolved[tile] = tile_roots != tile_roots[largest_pivot_root]
            payload_index = batch.schema.get_field_index("payload")
            # In PyArrow 23, if_else with a null scalar corrupts the strings of a sliced batch.
            retained_payloads = payloads.take(
                pa.array(np.arange(len(batch)), mask=~may_need_next_pass)
            )
            batch = batch.set_column(payload_index, "payload", retained_payloads)
            batch = batch.append_column("root", pa.array(doc_ids[roots]))
            batch = batch.append_column("loose", pa.array(is_unresolved))
            yield batch.filter(may_need_next_pass | (doc_ids[roots] != doc_ids))

    sorted_df = tiles_df.repartition("group", "tile").sortWithinPartitions(
        "group", "tile", desc("guest"), "doc_id", "payload"
    )
    fields = [f"`{name}` {dtype}" for name, dtype in tiles_df.dtypes]
    return sorted_df.mapInArrow(
        search_tiles, ", ".join([*fields, "root long", "loose boolean"])
    )


def _block_count(block_weight: int) -> Column:
    return ceil(F.sum("weight") / block_weight)


def _block_id(id_col: str, block_count_col: str) -> Column:
    return pmod(xxhash64(id_col), col(block_count_col))


def _index_range(count_col: str) -> Column:
    return sequence(lit(0), col(count_col) - 1)
