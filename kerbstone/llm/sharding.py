"""Build evenly sized shards that co-locate linked documents, using balanced label propagation.

Based on Ugander and Backstrom (2013). Linked documents start evenly distributed across shards. Each iteration
counts their neighbours per shard with a join, proposes moves to the shard with the most neighbours, and uses
quotas to accept as many moves as capacity allows. Unlinked documents can go anywhere, so they are assigned last
to balance the shard sizes.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from kerbstone.functions.sql import literals, literal_at
from kerbstone.llm.groups import (
    ROWS_PER_CHUNK,
    unique_column_name,
    with_chunk_ids,
    with_group_totals,
    with_shuffled_offsets,
)
from kerbstone.operators.joins import HotKeys, find_hot_keys, lookup_join
from kerbstone.operators.reshape import aggregate, derive_columns, union_all
from kerbstone.sources.parquet import materialise_with_metrics, materialise

SIZE = "bigint(coalesce(octet_length(text), 0) + 1)"

# Maximum size of the table used to compute quotas: proposed moves grouped by source shard, target shard and ticket.
MAX_QUOTA_CELLS = 1 << 22
PRIORITY_CLASSES = 16
MAX_SHARDS = math.isqrt(MAX_QUOTA_CELLS // PRIORITY_CLASSES)

_NODE = "xxhash64(doc_id, xxhash64(text))"


@dataclass(frozen=True)
class LabelPropagationConfig:
    """Sharding settings. Linked documents may fill a shard to ``1 + tolerance`` times the mean shard size.

    Iteration stops after ``max_passes``, or when a pass would reduce the edge cut by at most ``min_gain`` of all edges.
    """

    shards: int = 8
    tolerance: float = 0.002
    max_passes: int = 20
    min_gain: float = 0.001

    def __post_init__(self) -> None:
        if not 1 <= self.shards <= MAX_SHARDS:
            raise ValueError(
                f"Ask for 1 to {MAX_SHARDS} shards; for more, shard each of them again"
            )


def assign_shards(
    docs: DataFrame,
    links: DataFrame | None = None,
    config: LabelPropagationConfig = LabelPropagationConfig(),
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` columns, replacing any existing columns with those names.

    ``size`` is the text's UTF-8 byte length plus one, and ``slot`` numbers each shard's rows from 0 in pseudorandom
    order. ``links`` holds id pairs ``a`` and ``b``; if omitted, identical texts are linked. Balance takes priority,
    so a group too large for one shard is split. A single text is never split, and null text is treated as empty.

    Rows with the same id (including null) and text are assigned in chunks of at most ``ROWS_PER_CHUNK`` with
    adjacent slots, so shards stay balanced regardless of the number of duplicates. Links to a duplicate id apply
    to only one of its chunks. Ties are broken by hash, so results are deterministic. Other columns are preserved,
    and empty input produces an empty result.
    """
    node_col, chunk_col, location_col = (
        unique_column_name(docs, name) for name in ("_node", "_bundle", "_place")
    )
    sized_docs = docs.drop("size", "shard", "slot").selectExpr(
        "*", f"{SIZE} AS size", f"{_NODE} AS {node_col}"
    )
    nodes, max_copies = materialise_with_metrics(
        _build_nodes(sized_docs, node_col), "max(copies)"
    )
    if max_copies > ROWS_PER_CHUNK:
        chunked = with_chunk_ids(
            sized_docs,
            node_col,
            nodes.filter(f"copies > {ROWS_PER_CHUNK}").select("node"),
            chunk_col,
        )
        sized_docs = derive_columns(
            chunked,
            **{
                node_col: f"IF({chunk_col} = 0, {node_col}, xxhash64({node_col}, {chunk_col}))"
            },
        ).drop(chunk_col)
        nodes = materialise(_build_nodes(sized_docs, node_col))
    edges = (
        _build_duplicate_text_edges(nodes)
        if links is None
        else _build_link_edges(nodes, links)
    )
    assigned = partition_graph(nodes.select("node", "size", "copies"), edges, config)

    node_offsets = with_shuffled_offsets(assigned, ["shard"], "node", "copies", seed=1)
    locations = node_offsets.selectExpr(
        f"node AS {node_col}", f"struct(shard, offset) AS {location_col}"
    )
    joined = sized_docs.join(locations, node_col)
    copy_idx_expr = (
        f"row_number() OVER (PARTITION BY {node_col} ORDER BY {node_col}) - 1"
    )
    return joined.selectExpr(
        "*",
        f"{location_col}.shard AS shard",
        f"{location_col}.offset + {copy_idx_expr} AS slot",
    ).drop(node_col, location_col)


def _build_nodes(sized_docs: DataFrame, node_col: str) -> DataFrame:
    hashed = sized_docs.selectExpr(
        f"{node_col} AS node",
        "doc_id",
        "xxhash64(coalesce(text, '')) AS content",
        "size",
    )
    return aggregate(
        hashed,
        ["node"],
        doc_id="min(doc_id)",
        content="min(content)",
        size="sum(size)",
        copies="count(*)",
    )


def _build_duplicate_text_edges(nodes: DataFrame) -> DataFrame:
    """Connect each group of identical texts as a star graph, so the edge count is linear rather than quadratic."""
    text_hashes = nodes.selectExpr("node AS a", "content")
    return with_group_totals(text_hashes, ["content"], "a", b="min(a)")


def _build_link_edges(nodes: DataFrame, links: DataFrame) -> DataFrame:
    node_lookup = aggregate(
        nodes.filter("doc_id IS NOT NULL"), ["doc_id"], node="min(node)"
    )
    id_type = nodes.schema["doc_id"].dataType
    edges = links = links.select(
        *(links[endpoint].cast(id_type).alias(endpoint) for endpoint in "ab")
    )
    for endpoint in "ab":
        hot_keys = find_hot_keys(links, [endpoint])
        edges = lookup_join(
            edges,
            node_lookup.toDF(endpoint, f"node_{endpoint}"),
            [endpoint],
            "inner",
            hot=hot_keys,
            spread_by=["a", "b"],
        )
    return edges.selectExpr("node_a AS a", "node_b AS b")


def partition_graph(
    nodes: DataFrame,
    edges: DataFrame,
    config: LabelPropagationConfig = LabelPropagationConfig(),
) -> DataFrame:
    """Assign a ``shard`` to each node, keeping the edge cut small.

    ``nodes`` must be materialised and have a unique ``node`` and a ``size``. ``edges`` has endpoints ``a`` and ``b``.
    """
    arcs = (
        edges.filter("a != b")
        .selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
        .distinct()
    )
    arcs, num_arcs = materialise_with_metrics(arcs)
    degrees = aggregate(arcs, ["node"], degree="count(*)")
    metrics = (
        "sum(size)",
        "sum(nvl2(degree, size, 0))",
        "avg(nvl2(degree, NULL, size))",
    )
    node_stats, total_size, linked_size, mean_isolated_size = materialise_with_metrics(
        nodes.join(degrees, "node", "left"), *metrics
    )

    linked, loads = _assign_to_least_loaded(
        node_stats.filter("degree > 0"), linked_size, np.zeros(config.shards, np.int64)
    )
    capacity = total_size / config.shards * (1 + config.tolerance)
    hot_keys = find_hot_keys(arcs, ["neighbour"])
    for iteration in range(config.max_passes if num_arcs else 0):
        proposals = materialise(
            _propose_moves(linked, arcs, hot_keys, config.shards, iteration)
        )
        quotas, new_loads, gain = _compute_move_quotas(proposals, loads, capacity)
        if gain <= config.min_gain * num_arcs / 2:
            break
        shard_expr = (
            f"IF(ticket < {literal_at(quotas.tolist(), 'wanted')}, wanted, shard)"
        )
        linked = derive_columns(proposals, shard=shard_expr).select(*linked.columns)
        loads = new_loads

    # Assign the smaller documents last, because the final imbalance is bounded by the size of one of them.
    isolated = node_stats.filter("degree IS NULL")
    large = isolated.filter(f"size > {mean_isolated_size}")
    small = isolated.filter(f"size <= {mean_isolated_size}")
    large, loads = _assign_to_least_loaded(
        large, large.selectExpr("coalesce(sum(size), 0)").first()[0], loads
    )
    small, _ = _assign_to_least_loaded(small, total_size - int(loads.sum()), loads)
    return union_all([linked, large, small]).drop("degree")


def _assign_to_least_loaded(
    nodes: DataFrame, total_size: int, loads: np.ndarray
) -> tuple[DataFrame, np.ndarray]:
    """Assign nodes totalling ``total_size`` to the least loaded shards. Return the assigned nodes and new loads."""
    target_load = (
        (np.cumsum(np.sort(loads)) + total_size) / np.arange(1, len(loads) + 1)
    ).min()
    boundaries = np.cumsum(np.maximum(target_load - loads, 0)).tolist()
    shard_expr = f"least(size(filter(array({literals(boundaries)}), edge -> edge <= offset + size / 2)), {len(loads) - 1})"
    assigned = materialise(
        derive_columns(
            with_shuffled_offsets(nodes, [], "node", "size"), shard=shard_expr
        ).drop("offset")
    )
    added_loads = dict(aggregate(assigned, ["shard"], size="sum(size)").collect())
    return assigned, loads + [added_loads.get(shard, 0) for shard in range(len(loads))]


def _propose_moves(
    nodes: DataFrame,
    arcs: DataFrame,
    hot_keys: HotKeys,
    num_shards: int,
    iteration: int,
) -> DataFrame:
    """Add each node's target shard (``wanted``), its ``gain`` and, if that is positive, a priority ``ticket``.

    Neighbours moving towards each other simultaneously would just swap shards. To prevent this, a node only moves
    to a shard containing a neighbour with higher ``standing``: its degree, with jitter reseeded on each iteration.
    Moves with a high gain relative to that standing get lower tickets and are accepted first, so small groups are
    co-located before a very large one fills a shard.
    """
    hash_expr = f"xxhash64({iteration}, node)"
    scored = derive_columns(nodes, standing=f"degree * (1 + {hash_expr} / pow(2, 65))")
    neighbours = scored.selectExpr("node AS neighbour", "shard", "standing")
    neighbour_shards = lookup_join(
        arcs, neighbours, ["neighbour"], "inner", hot=hot_keys, spread_by=["node"]
    )
    edge_counts = aggregate(
        neighbour_shards, ["node", "shard"], edges="count(*)", standing="max(standing)"
    )
    candidates = scored.join(
        aggregate(
            edge_counts,
            ["node"],
            options="collect_list(struct(edges, standing, shard))",
        ),
        "node",
    )
    best_moves = derive_columns(
        candidates,
        best="array_max(filter(options, option -> option.standing > standing))",
        present="coalesce(get(filter(options, option -> option.shard = shard), 0).edges, 0)",
    )
    num_buckets = min(MAX_QUOTA_CELLS // PRIORITY_CLASSES // num_shards**2, 256)
    priority_expr = (
        f"least(greatest(floor(log2(best.standing / gain)), 0), {PRIORITY_CLASSES - 1})"
    )
    return derive_columns(best_moves, gain="best.edges - present").selectExpr(
        *nodes.columns,
        "coalesce(best.shard, shard) AS wanted",
        "gain",
        f"IF(gain > 0, {priority_expr} * {num_buckets} + pmod({hash_expr}, {num_buckets}), NULL) AS ticket",
    )


def _compute_move_quotas(
    proposals: DataFrame, loads: np.ndarray, capacity: float
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return each shard's exclusive ticket cutoff, the resulting loads and the total gain of the accepted moves.

    All moves start out accepted. A shard over capacity rejects its highest tickets, which leaves those nodes in
    their source shards and may push those over capacity in turn. Swaps between full shards can still be accepted.
    """
    move_totals = aggregate(
        proposals.filter("gain > 0"),
        ["shard", "wanted", "ticket"],
        size="sum(size)",
        gain="sum(gain)",
    )
    sorted_moves = move_totals.toArrow().sort_by(
        [("wanted", "ascending"), ("ticket", "ascending")]
    )
    sources, targets, tickets, sizes, gains = (
        column.to_numpy() for column in sorted_moves.columns
    )
    shard_offsets = np.searchsorted(targets, np.arange(len(loads) + 1))
    limits = np.maximum(loads, int(capacity))
    quotas = np.full(len(loads), tickets.max(initial=0) + 1)
    while True:
        accepted = tickets < quotas[targets]
        inflow, outflow = (
            np.bincount(shards[accepted], sizes[accepted], len(loads))
            for shards in (targets, sources)
        )
        headroom = limits - loads + outflow
        if (inflow <= headroom).all():
            return (
                quotas,
                loads + (inflow - outflow).astype(np.int64),
                int(gains[accepted].sum()),
            )
        for shard in np.flatnonzero(inflow > headroom):
            incoming = slice(shard_offsets[shard], shard_offsets[shard + 1])
            quotas[shard] = tickets[incoming][
                np.searchsorted(
                    np.cumsum(sizes[incoming]), headroom[shard], side="right"
                )
            ]
