"""Connected components by iterative, partition-local graph contraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kerbstone.operators.joins import lookup_with_known_count
from kerbstone.operators.reshape import aggregate
from kerbstone.sources.parquet import materialise_with_metrics, materialise

# Number of edges a task buffers before computing their local components.
EDGES_PER_BATCH = 500_000


def connected_components(
    edges: DataFrame, edges_per_batch: int = EDGES_PER_BATCH
) -> DataFrame:
    """Given edges (``a``, ``b``), label each connected ``node`` with the smallest node ID in its ``component``.

    In each iteration, every task contracts its local components, leaving only the edges between different tasks'
    results. With good partition locality, as in spatial data, two or three iterations suffice. In the worst case a
    node merges into its neighbour with the smallest hash, which still removes a constant fraction of the nodes per
    iteration (Bögeholz, Brand and Todor, 2020). No component has to fit in a single task, and high-degree nodes
    are salted in joins to avoid skew.
    """
    remaining_edges = edges.filter("a != b")
    levels = []
    while remaining_edges is not None:
        stars, star_edge_count = materialise_with_metrics(
            _build_local_stars(remaining_edges, len(levels), edges_per_batch)
        )
        leaders, node_count = materialise_with_metrics(
            aggregate(
                stars, ["node"], leader=f"min_by(hub, xxhash64({len(levels)}, hub))"
            )
        )
        levels.append((leaders, node_count))
        remaining_edges = (
            _contract_edges(stars, leaders, node_count)
            if star_edge_count > node_count
            else None
        )

    roots, row_count = levels.pop()
    for leaders, node_count in reversed(levels):
        joined_df = lookup_with_known_count(
            leaders,
            roots.toDF("leader", "root"),
            row_count,
            ["leader"],
            spread_by=["node"],
        )
        roots = materialise(
            joined_df.selectExpr("node", "coalesce(root, leader) AS leader")
        )
        row_count = node_count
    component_ids = aggregate(roots, ["leader"], component="min(node)")
    return lookup_with_known_count(
        roots, component_ids, row_count, ["leader"], spread_by=["node"]
    ).select("node", "component")


def _build_local_stars(edges: DataFrame, seed: int, edges_per_batch: int) -> DataFrame:
    """Map each ``node`` in a batch of edges to its ``hub``, the node with the smallest hash in its local component."""

    def build_stars(edge_table: pa.Table) -> pa.RecordBatch:
        nodes, hashes = (
            np.concatenate(
                [edge_table[endpoint + suffix].to_numpy() for endpoint in "ab"]
            )
            for suffix in ("", "_hash")
        )
        _, first_indices, endpoints = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        parents = np.arange(len(first_indices))
        endpoints = endpoints.reshape(2, -1)
        while endpoints.size:
            np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
            while (parents != parents[parents]).any():
                parents = parents[parents]
            endpoints = parents[
                endpoints[:, parents[endpoints[0]] != parents[endpoints[1]]]
            ]
        return pa.record_batch(
            {"node": nodes[first_indices], "hub": nodes[first_indices[parents]]}
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_batch:
                yield build_stars(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield build_stars(pa.Table.from_batches(buffer))

    typed_edges = edges.selectExpr("bigint(a) AS a", "bigint(b) AS b")
    hashed_edges = typed_edges.selectExpr(
        "*", *(f"xxhash64({seed}, {endpoint}) AS {endpoint}_hash" for endpoint in "ab")
    )
    return hashed_edges.mapInArrow(process_partition, "node bigint, hub bigint")


def _contract_edges(stars: DataFrame, leaders: DataFrame, node_count: int) -> DataFrame:
    """Return the distinct edges between leaders.

    Only the join on ``hub`` needs skew handling: a node appears at most once per batch, but a hub may repeat often.
    """
    joined_df = lookup_with_known_count(
        stars,
        leaders.toDF("hub", "theirs"),
        node_count,
        ["hub"],
        "inner",
        spread_by=["node"],
    )
    joined_df = lookup_with_known_count(
        joined_df, leaders, node_count, ["node"], "inner", hot={}
    ).filter("leader != theirs")
    return joined_df.selectExpr(
        "least(leader, theirs) AS a", "greatest(leader, theirs) AS b"
    ).distinct()
