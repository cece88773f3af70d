"""Tests for finding spanning edges in a group that is split into many blocks."""

import numpy as np
from pyspark.sql.functions import col, lit

from lanegauge.cluster import scratch_tables
from lanegauge.llm.group_links import find_spanning_edges


def test_preserves_connected_components_across_blocks(spark):
    def make_adjacency_predicate(payloads):
        positions = np.array([int(payload) for payload in payloads.to_pylist()])
        return (
            lambda row, candidates: np.abs(positions[candidates] - positions[row]) == 1
        )

    ids_df = spark.range(200).toDF("doc_id").filter("doc_id % 50 > 0")
    members_df = ids_df.withColumns({"group": lit(0), "weight": lit(1)})
    payloads_df = ids_df.withColumn("payload", col("doc_id").cast("string"))
    with scratch_tables(spark) as materialize:
        edges_df = find_spanning_edges(
            members_df,
            payloads_df,
            make_adjacency_predicate,
            lambda rows: rows,
            20,
            materialize,
        )
        edges = edges_df.collect()

    components = {doc_id: {doc_id} for edge in edges for doc_id in edge}
    for doc_id, root in edges:
        merged = components[doc_id] | components[root]
        components |= dict.fromkeys(merged, merged)
    expected_components = {
        frozenset(range(start, start + 49)) for start in range(1, 200, 50)
    }
    assert set(map(frozenset, components.values())) == expected_components
