"""Approximate nearest neighbour search using shifted Hilbert curves (Liao, Lopez and Leutenegger, 2001).

Spark sorts all distinct vectors along each curve. Each query scans a window around its own position on every
curve, and the candidates are merged and reranked by exact distance. The required window size depends on the data,
so it is calibrated: a sample of probe queries is answered by brute force, and the smallest window that reaches
the target recall on that sample is used.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.llm.arrays import (
    flatten_list_array,
    to_list_array,
    parent_indices,
    ranges,
)
from kerbstone.llm.batches import batch_function, group_sorted_batches
from kerbstone.llm.hilbert import Curves
from kerbstone.operators.dedupe import first_per_key, top_n_per_key
from kerbstone.operators.joins import lookup_join
from kerbstone.operators.ordering import with_global_rank
from kerbstone.operators.reshape import aggregate, derive_columns, union_all
from kerbstone.sources.parquet import materialise_with_metrics, materialise

# Curves are searched in blocks. The block size is a quarter of the window radius, clamped to these bounds.
MIN_BLOCK, MAX_BLOCK = 64, 8_192

_QUERIES_PER_BATCH = 256

# Two independent hashes identify a vector, so ids can be grouped and joined without shuffling the vector itself.
_DIGEST_COLUMNS = ["draw", "checksum"]


@dataclass(frozen=True)
class HilbertSearchConfig:
    """Search settings. Curves are fitted on ``sample_rows`` vectors; recall is measured on ``probe_rows`` queries."""

    curves: int = 4
    dimensions: int = 8
    recall: float = 0.96
    sample_rows: int = 4_096
    probe_rows: int = 256
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 10,
    search: HilbertSearchConfig = HilbertSearchConfig(),
) -> DataFrame:
    """Return up to ``count`` approximate nearest neighbours for each query.

    Both inputs need ``vec_id`` and ``embedding``. The result has ``query_id``, ``rank``, ``vec_id`` and ``score``
    (Euclidean distance). A query never matches its own id, and ties go to the smaller id. ``window_share`` is the
    fraction of a curve covered by a query's window, and ``probe_recall`` is the recall measured with that window.

    Rows are dropped if the id is null, or if the vector is null, empty, all zeros or has a non-finite element.
    Shorter vectors are zero-padded. Duplicate ids count once, at their smallest distance. Other columns are
    ignored, and the result is empty if either input is empty.
    """
    is_float32 = all(
        dict(df.dtypes)["embedding"] == "array<float>" for df in (vectors, queries)
    )
    vectors, queries = (
        _filter_valid_vectors(df, "float" if is_float32 else "double")
        for df in (vectors, queries)
    )
    points, vector_dim, num_points, num_queries = materialise_with_metrics(
        _deduplicate_vectors(vectors, queries, count + 1),
        "max(size(vector))",
        "count(*)",
        "count_if(asks)",
    )
    if num_queries:
        index = _build_hilbert_index(points, vector_dim, search)
        radius, recall = _calibrate_window_radius(index, vector_dim, count + 1, search)
        candidates = _window_search(index, vector_dim, count + 1, radius, num_points)
    else:
        candidates = points.selectExpr("point AS asker", "ids", "0D AS score").limit(0)
        radius = 0
        recall = 1.0

    distances = aggregate(
        derive_columns(candidates, vec_id="explode(ids)"),
        ["asker", "vec_id"],
        score="min(score)",
    )
    top_candidates = top_n_per_key(
        distances, ["asker"], "score, vec_id", count + 1, "rank"
    )
    neighbour_lists = aggregate(
        top_candidates, ["asker"], finds="collect_list(struct(vec_id, score))"
    )
    by_digest = neighbour_lists.join(
        points.filter("asks").selectExpr("point AS asker", *_DIGEST_COLUMNS), "asker"
    )
    query_digests = queries.selectExpr("vec_id AS query_id", *_DIGEST_COLUMNS)
    joined = lookup_join(
        query_digests.distinct(),
        by_digest,
        _DIGEST_COLUMNS,
        "inner",
        spread_by=["query_id"],
    )
    non_self_matches = joined.selectExpr("query_id", "inline(finds)").filter(
        "vec_id != query_id"
    )
    min_distances = aggregate(
        non_self_matches, ["query_id", "vec_id"], score="min(score)"
    )
    return top_n_per_key(
        min_distances, ["query_id"], "score, vec_id", count, "rank"
    ).selectExpr(
        "query_id",
        "int(rank) AS rank",
        "vec_id",
        "score",
        f"{min((2 * radius + 1) / max(num_points, 1), 1.0)!r}D AS window_share",
        f"{recall!r}D AS probe_recall",
    )


def _filter_valid_vectors(df: DataFrame, element_type: str) -> DataFrame:
    """Drop invalid rows and add digests. Vectors are shuffled as ``element_type`` and widened to double in tasks."""
    typed = df.selectExpr(
        "bigint(vec_id) AS vec_id",
        f"cast(embedding AS array<{element_type}>) AS vector",
    )
    is_finite = "forall(vector, x -> abs(x) < double('infinity'))"
    valid = typed.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )
    return derive_columns(
        valid, draw="xxhash64(vector)", checksum="xxhash64(1, vector)"
    )


def _deduplicate_vectors(
    vectors: DataFrame, queries: DataFrame, count: int
) -> DataFrame:
    """Return one row per distinct vector, with ``asks`` flagging the query vectors.

    Only the ``count`` smallest ``ids`` are kept, because duplicates with larger ids always lose the tie-break.
    """
    smallest_ids = top_n_per_key(
        vectors.drop("vector").distinct(), _DIGEST_COLUMNS, "vec_id", count, "rank"
    )
    combined = union_all([smallest_ids, queries.select(*_DIGEST_COLUMNS)])
    metadata = aggregate(
        combined,
        _DIGEST_COLUMNS,
        ids="sort_array(collect_list(vec_id))",
        asks="bool_or(vec_id IS NULL)",
    )
    points = (
        first_per_key(vectors.union(queries), _DIGEST_COLUMNS, "vec_id")
        .drop("vec_id")
        .join(metadata, _DIGEST_COLUMNS)
    )
    return derive_columns(points, point="monotonically_increasing_id()")


def _to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, dtype: type = np.float64
) -> np.ndarray:
    values, offsets = flatten_list_array(
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = np.zeros((len(vectors), width), dtype)
    matrix.ravel()[ranges(np.arange(len(vectors)) * width, np.diff(offsets))] = values
    return matrix


def _build_hilbert_index(
    points: DataFrame, vector_dim: int, search: HilbertSearchConfig
) -> DataFrame:
    """Add each point's ``positions`` on the Hilbert curves. Positions are numbered consecutively across curves."""
    sample = points.orderBy("draw").limit(search.sample_rows).select("vector").toArrow()
    curves = Curves.fitted(
        _to_matrix(sample["vector"], vector_dim),
        search.curves,
        search.dimensions,
        search.seed,
    )

    def compute_keys(vectors: pa.Array) -> pa.ListArray:
        return to_list_array(
            curves.keys(_to_matrix(vectors, vector_dim)).ravel(),
            np.arange(len(vectors) + 1) * search.curves,
        )

    keyed = materialise(
        points.select(
            "point",
            "draw",
            batch_function(compute_keys, "array<bigint>")("vector").alias("keys"),
        )
    )
    curve_keys = keyed.selectExpr("point", "draw", "posexplode(keys) AS (curve, key)")
    ranked = with_global_rank(curve_keys, ["curve", "key", "draw"], "rank")
    positions = aggregate(
        ranked, ["point"], positions="sort_array(collect_list(rank - 1))"
    )
    return materialise(points.join(positions, "point"))


def _find_nearest_in_block(
    queries: np.ndarray, block: pa.RecordBatch, count: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each query's nearest points in a block, as arrays of query indices, point indices and distances.

    A matrix product selects candidates, with a tolerance for rounding error. They are then ranked by exact distance.
    """
    points, (ids, offsets) = _to_matrix(
        block["vector"], queries.shape[1]
    ), flatten_list_array(block["ids"])
    centre = np.median(points[:15], axis=0)
    centred = points - centre
    squared_norms = (centred**2).sum(axis=1)
    for start in range(0, len(queries), _QUERIES_PER_BATCH):
        query_batch = queries[start : start + _QUERIES_PER_BATCH]
        approx_scores = squared_norms - 2 * (query_batch - centre) @ centred.T
        thresholds = np.partition(approx_scores, min(count, len(points)) - 1, axis=1)[
            :, min(count, len(points)) - 1
        ]
        thresholds += 1e-9 * (
            np.abs(thresholds) + ((query_batch - centre) ** 2).sum(axis=1)
        )
        point_indices, scores = [], []
        for query, too_far in zip(
            query_batch, approx_scores > thresholds[:, None], strict=True
        ):
            candidates = np.flatnonzero(~too_far)
            distances = np.sqrt(((points[candidates] - query) ** 2).sum(axis=1))
            top_k = np.lexsort((ids[offsets[candidates]], distances))[:count]
            point_indices.append(candidates[top_k])
            scores.append(distances[top_k])
        yield start + parent_indices(
            [len(idx) for idx in point_indices]
        ), np.concatenate(point_indices), np.concatenate(scores)


def _calibrate_window_radius(
    points: DataFrame, vector_dim: int, count: int, search: HilbertSearchConfig
) -> tuple[int, float]:
    """Return the window radius needed for the target recall on the probe queries, and the recall it achieves."""
    probes = (
        points.filter("asks").orderBy(F.desc("draw")).limit(search.probe_rows).toArrow()
    )
    probe_vectors = _to_matrix(probes["vector"], vector_dim)
    probe_positions = _to_matrix(probes["positions"], search.curves, np.int64)

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_positions = _to_matrix(batch["positions"], search.curves, np.int64)
            for probe_idx, point_idx, score in _find_nearest_in_block(
                probe_vectors, batch, count
            ):
                gap = np.abs(
                    batch_positions[point_idx] - probe_positions[probe_idx]
                ).min(axis=1)
                yield pa.record_batch(
                    {
                        "probe": probe_idx,
                        "ids": batch["ids"].take(point_idx),
                        "score": score,
                        "gap": gap,
                    }
                )

    indexed = points.filter("size(ids) > 0").select("vector", "ids", "positions")
    candidates = indexed.mapInArrow(
        brute_force_search, "probe bigint, ids array<bigint>, score double, gap bigint"
    )
    ground_truth = top_n_per_key(
        derive_columns(candidates, ids="explode(ids)"),
        ["probe"],
        "score, ids",
        count,
        "rank",
    )
    gaps = ground_truth.filter("gap > 0").select("gap").toArrow()["gap"].to_numpy()
    if not len(gaps):
        return count, 1.0
    radius = max(int(np.quantile(gaps, search.recall, method="higher")), count)
    return radius, float((gaps <= radius).mean())


def _window_search(
    points: DataFrame, vector_dim: int, count: int, radius: int, num_points: int
) -> DataFrame:
    """Return the nearest points' ``ids`` and ``score`` for each query (``asker``) and block its windows overlap."""
    block_size = min(max(radius // 4, MIN_BLOCK), MAX_BLOCK)
    blocks_per_curve = -(-num_points // block_size)
    exploded = points.selectExpr("*", "posexplode(positions) AS (curve, position)")

    def block_id_expr(offset: int) -> str:
        clamped_position = f"least(greatest(position - curve * {num_points}L + {offset}, 0), {num_points - 1})"
        return f"curve * {blocks_per_curve}L + {clamped_position} DIV {block_size}"

    indexed = exploded.filter("size(ids) > 0").selectExpr(
        f"{block_id_expr(0)} AS block", "vector", "ids"
    )
    window_blocks_expr = (
        f"explode(sequence({block_id_expr(-radius)}, {block_id_expr(radius)})) AS block"
    )
    query_blocks = exploded.filter("asks").selectExpr(
        window_blocks_expr, "vector", "point AS asker"
    )

    def rerank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block_batches in group_sorted_batches(batches, "block"):
            buffer = []
            for batch in block_batches:
                buffer.append(batch[: batch["asker"].null_count])
                queries = batch[batch["asker"].null_count :]
                candidates = pa.concat_batches(buffer)
                buffer = [candidates]
                if len(queries) and len(candidates):
                    for query_idx, point_idx, score in _find_nearest_in_block(
                        _to_matrix(queries["vector"], vector_dim), candidates, count
                    ):
                        matches = {
                            "asker": queries["asker"].take(query_idx),
                            "ids": candidates["ids"].take(point_idx),
                            "score": score,
                        }
                        yield pa.record_batch(matches)

    # Indexed points (null asker) sort first in each block, so any number of queries can be streamed against them.
    partitioned = (
        union_all([indexed, query_blocks])
        .repartitionByRange("block")
        .sortWithinPartitions("block", "asker")
    )
    return partitioned.mapInArrow(
        rerank, "asker bigint, ids array<bigint>, score double"
    )
