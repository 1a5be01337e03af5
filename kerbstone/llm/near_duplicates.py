"""Near-duplicate detection using MinHash LSH and connected components.

Buckets are never exploded into all candidate pairs. The steps are:

1. Deduplicate identical texts into one node, and assign each node to one bucket per band.
2. Compare each bucket member with the bucket's pivot, its most representative member. Filter these pairs by
   signature, verify them against the full shingle sets, and compute connected components from the resulting
   edges. This resolves a cluster of near-duplicates in linear time.
3. Check buckets that still span several components for edges between non-pivot members. Shingle counts prune
   most candidates, such as texts that only share a passage. Compare the rest exactly, in tiles of bounded size
   that each return a spanning forest.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.llm.batches import batch_function, text_function
from kerbstone.llm.groups import unique_column_name, with_group_totals
from kerbstone.llm.minhash import MinHash
from kerbstone.llm.stars import find_connected_components
from kerbstone.operators.dedupe import first_per_key
from kerbstone.operators.joins import (
    find_hot_keys,
    lookup_join,
    lookup_with_known_count,
)
from kerbstone.operators.reshape import aggregate, derive_columns
from kerbstone.session import run_concurrently
from kerbstone.sources.parquet import materialise_with_metrics, materialise

# Approximate size limits for one side of a tile, in shingles or texts, whichever is reached first.
BLOCK_SHINGLES = 400_000
TEXTS_PER_BLOCK = 2_000

_DIGEST = "unhex(sha2(coalesce(text, ''), 256))"
_SKETCH_SCHEMA = "struct<n_shingles: bigint, buckets: array<bigint>, signature: binary>"


def find_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id``, text ``digest``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    A component is a set of transitively connected near-duplicates. Its smallest ``doc_id`` is the component id,
    and that document is kept. Words are split on ASCII whitespace, only A to Z are lowercased, and texts are never
    truncated. Null or blank texts match nothing. The component id is null only if the component has no other id.
    Duplicate rows get identical results, other columns are ignored, and empty input produces empty output.
    """
    sketch_udf = text_function(minhash.sketches, _SKETCH_SCHEMA, slice_bytes=1 << 19)
    sketched = docs.select(
        "doc_id", F.expr(_DIGEST).alias("digest"), sketch_udf("text").alias("sketch")
    )
    sketches = materialise(sketched.select("doc_id", "digest", "sketch.*"))
    texts = first_per_key(
        sketches.filter("n_shingles > 0"), ["digest"], "doc_id NULLS LAST"
    )
    texts = materialise(texts.withColumn("node", F.monotonically_increasing_id()))

    clustered = _with_components(
        texts.select("node", "doc_id", "digest"),
        _find_component_roots(docs, texts, minhash),
    )
    labels = with_group_totals(
        clustered, ["component"], "node", first_id="min(doc_id)"
    ).select("digest", "first_id")
    labelled = lookup_join(
        sketches.select("doc_id", "digest", "n_shingles"),
        labels,
        ["digest"],
        spread_by=["doc_id"],
    )
    labelled = derive_columns(labelled, component_id="coalesce(first_id, doc_id)").drop(
        "first_id"
    )
    return derive_columns(labelled, kept="doc_id <=> component_id")


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as ``kept``, preserving all columns.

    Rows with the same id and text are deduplicated to a single row.
    """
    key_col = unique_column_name(docs, "_key")
    keep_col = unique_column_name(docs, "_stays")
    labelled = find_near_duplicates(docs, minhash)
    duplicates = aggregate(
        labelled, ["doc_id", "digest", "kept"], copies="count(*)"
    ).filter("NOT kept OR copies > 1")
    duplicate_keys, count = materialise_with_metrics(
        duplicates.selectExpr(
            f"struct(doc_id, digest) AS {key_col}", f"kept AS {keep_col}"
        )
    )

    keyed = docs.selectExpr(
        "*", f"struct(doc_id AS doc_id, {_DIGEST} AS digest) AS {key_col}"
    )
    flagged = lookup_with_known_count(keyed, duplicate_keys, count, [key_col], hot={})
    unique_docs = flagged.filter(f"{keep_col} IS NULL").drop(key_col, keep_col)
    if duplicate_keys.filter(keep_col).isEmpty():
        return unique_docs
    return unique_docs.union(
        flagged.filter(keep_col).dropDuplicates([key_col]).drop(key_col, keep_col)
    )


def _join_node_data(
    node_data: DataFrame, lookup: DataFrame, max_lookup_rows: int
) -> DataFrame:
    """Inner join wide per-node rows to a narrow lookup table. A small lookup avoids shuffling the wide rows."""
    return lookup_with_known_count(
        node_data, lookup, max_lookup_rows, ["node"], "inner", hot={}
    )


def _with_components(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return derive_columns(
        nodes.join(roots, "node", "left"), component="coalesce(root, node)"
    ).drop("root")


def _find_component_roots(
    docs: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the component ``root`` of every non-root ``node``."""
    banded = texts.selectExpr("node", "n_shingles", "explode(buckets) AS bucket")
    shared_buckets = aggregate(banded, ["bucket"], members="count(*)").filter(
        "members > 1"
    )
    members = lookup_with_known_count(
        banded,
        *materialise_with_metrics(shared_buckets),
        ["bucket"],
        "inner",
        spread_by=["node"],
    )
    members = materialise(members)
    nodes, count = materialise_with_metrics(
        aggregate(members, ["node"], popularity="sum(members)").join(
            texts.drop("buckets", "n_shingles"), "node"
        )
    )
    sets, members = run_concurrently(
        docs.sparkSession,
        lambda: materialise(_shingle_sets(docs, nodes, count, minhash)),
        lambda: materialise(_with_pivots(members, nodes)),
    )
    search = _LinkSearch(minhash, nodes, sets)
    roots = find_connected_components(search.links_to_pivots(members))
    candidates, count = materialise_with_metrics(
        search.doubtful(_with_components(members.filter("members > 2"), roots))
    )
    if not count:
        return roots
    edges, count = materialise_with_metrics(search.links_in_tiles(candidates, count))
    return find_connected_components(edges.union(roots)) if count else roots


def _shingle_sets(
    docs: DataFrame, nodes: DataFrame, count: int, minhash: MinHash
) -> DataFrame:
    """Compute full shingle sets only for texts that share a bucket."""
    keyed = docs.selectExpr("doc_id", "text", f"{_DIGEST} AS digest")
    join_keys = ["doc_id", "digest"]
    matched = lookup_with_known_count(
        keyed, nodes.select(*join_keys, "node"), count, join_keys, "inner", hot={}
    )
    deduplicated = first_per_key(matched.select("node", "text"), ["node"], "node")
    return deduplicated.select(
        "node",
        text_function(minhash.shingle_sets, "array<bigint>")("text").alias("shingles"),
    )


def _with_pivots(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add each bucket's ``pivot``, the member with the most collisions across all bands, and drop its own row."""
    scored = members.join(nodes.select("node", "popularity"), "node")
    with_pivot = with_group_totals(
        scored, ["bucket"], "node", pivot="max(struct(popularity, node)).node"
    )
    return with_pivot.filter("node != pivot").drop("popularity")


@dataclass(frozen=True)
class _LinkSearch:
    """Finds near-duplicate edges between texts that share a bucket, using their signatures and shingle sets."""

    minhash: MinHash
    nodes: DataFrame
    sets: DataFrame

    def links_to_pivots(self, members: DataFrame) -> DataFrame:
        """Return an edge for each member that is a near-duplicate of its pivot."""
        pairs = members.selectExpr("node AS a", "pivot AS b").distinct()
        for node_data, predicate in (
            (self.nodes.select("node", "signature"), self.minhash.signatures_agree),
            (self.sets, self.minhash.sets_agree),
        ):
            pairs, count = materialise_with_metrics(pairs)
            member_data = _join_node_data(
                node_data, pairs.toDF("node", "b"), count
            ).toDF("a", "own", "b")
            pivot_data = _join_node_data(
                node_data, pairs.selectExpr("b AS node").distinct(), count
            ).toDF("b", "theirs")
            pair_data = lookup_join(
                member_data,
                pivot_data,
                ["b"],
                "inner",
                hot=find_hot_keys(pairs, ["b"]),
                spread_by=["a"],
            )
            pairs = pair_data.filter(
                batch_function(predicate, "boolean")("own", "theirs")
            ).select("a", "b")
        return pairs

    def doubtful(self, members: DataFrame) -> DataFrame:
        """Return members that could have a near-duplicate in the same bucket but in a different component.

        Such a pair can only share shingles that occur in multiple components. The number of those shingles and
        the size of the bucket's smallest set give an upper bound on the pair's Jaccard similarity.
        """
        spans_components = "min(component) < max(component)"
        with_stats = with_group_totals(
            members,
            ["bucket"],
            "node",
            mixed=spans_components,
            fewest="min(n_shingles)",
        )
        unresolved, count = materialise_with_metrics(
            with_stats.filter("mixed").drop("mixed", "members", "pivot")
        )

        sets = _join_node_data(
            self.sets, unresolved.select("node", "component").distinct(), count
        )
        shingles = sets.selectExpr("node", "component", "explode(shingles) AS shingle")
        shared_shingles = with_group_totals(
            shingles, ["shingle"], "node", mixed=spans_components
        ).filter("mixed")
        with_bounds = unresolved.join(
            aggregate(shared_shingles, ["node"], shared="count(*)"), "node"
        )
        min_union_size = "n_shingles + greatest(fewest - shared, 0)"
        return with_bounds.filter(
            f"100 * shared >= {self.minhash.min_percent} * ({min_union_size})"
        )

    def links_in_tiles(self, members: DataFrame, count: int) -> DataFrame:
        """Compare members in tiles and return enough edges to merge all components linked by near-duplicates."""
        minhash = self.minhash

        def compare_tile(tile: pa.Table) -> pa.Table:
            left, right = (tile.filter(tile[side]) for side in ("is_left", "is_right"))
            edges = [np.empty((2, 0), np.int64)]
            if len(left) and len(right):
                left_components = left["component"].to_numpy()
                right_components = right["component"].to_numpy()
                sets = (side["shingles"].combine_chunks() for side in (left, right))
                for rows, columns in minhash.linked_groups(*sets):
                    connected = np.union1d(
                        left_components[rows], right_components[columns]
                    )
                    edges.append(
                        np.stack(np.broadcast_arrays(connected[1:], connected[0]))
                    )
            return pa.table(list(np.concatenate(edges, axis=1)), ["a", "b"])

        tiles = derive_columns(
            _join_node_data(self.sets, _blocks(members), count),
            other="explode(sequence(0, partners - 1))",
        )
        tile_rows = tiles.selectExpr(
            "crowd",
            "least(block, other) AS left_block",
            "greatest(block, other) AS right_block",
            "block <= other AS is_left",
            "block >= other AS is_right",
            "component",
            "shingles",
        )
        return tile_rows.groupBy("crowd", "left_block", "right_block").applyInArrow(
            compare_tile, "a bigint, b bigint"
        )


def _blocks(members: DataFrame) -> DataFrame:
    """Merge overlapping buckets into candidate groups (``crowd``) and split each group into blocks.

    Merging avoids comparing a pair twice. Each block must be compared with the first ``partners`` blocks of its
    group. Blocks of the group's largest component come last and need not be compared with each other.
    """
    bucket_edges = with_group_totals(
        members, ["bucket"], "node", b="min(node)"
    ).selectExpr("node AS a", "b")
    texts = (
        members.select("node", "component", "n_shingles")
        .distinct()
        .join(find_connected_components(bucket_edges), "node", "left")
    )
    texts = texts.selectExpr(
        "node",
        "component",
        "coalesce(root, node) AS crowd",
        f"greatest(n_shingles, {BLOCK_SHINGLES // TEXTS_PER_BLOCK}) AS weight",
    )
    texts, count = materialise_with_metrics(texts)
    groups = aggregate(
        aggregate(texts, ["crowd", "component"], weight="sum(weight)"),
        ["crowd"],
        largest="max(struct(weight, component)).component",
        early=f"ceil((sum(weight) - max(weight)) / {BLOCK_SHINGLES})",
        late=f"ceil(max(weight) / {BLOCK_SHINGLES})",
    )
    return lookup_with_known_count(
        texts, groups.filter("early > 0"), count, ["crowd"], "inner", spread_by=["node"]
    ).selectExpr(
        "node",
        "component",
        "crowd",
        "IF(component = largest, early + pmod(xxhash64(1, node), late), pmod(xxhash64(1, node), early)) AS block",
        "IF(component = largest, early, early + late) AS partners",
    )
