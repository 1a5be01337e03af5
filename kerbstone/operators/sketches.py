"""Approximate statistics from fixed-size sketches, for when shuffling every distinct value is too expensive."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.sql import literal, literals, quoted, explode_rows
from kerbstone.operators.cleaning import data_columns
from kerbstone.operators.keys import key_counts
from kerbstone.operators.reshape import aggregate, derive_columns

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14

# The errors in quantile ranks and frequent value counts are at most the row count divided by these values.
_QUANTILE_ACCURACY = 5_000
_MAX_TRACKED_VALUES = 10_000

# Number of quantiles (N) that summarise each partial aggregate. This adds 0.5 / N to the relative rank error.
_QUANTILES_PER_SUMMARY = 2_000

# Split-block Bloom filter: a key sets one bit in each word of its block. The false positive rate is about 0.02%.
_WORDS_PER_BLOCK = 8
_KEYS_PER_BLOCK = 24

# A block takes under 100 bytes, so this caps a broadcast filter at 100 MB.
MAX_BROADCAST_BLOCKS = 1_000_000

# Sketches are merged in two stages. This is the number of scan tasks combined by each first-stage merge.
TASKS_PER_MERGE = 1_024


def _partial_aggregate(rows: DataFrame, measures: dict[str, str]) -> DataFrame:
    return aggregate(
        derive_columns(rows, _merger=f"spark_partition_id() DIV {TASKS_PER_MERGE}"),
        ["_merger"],
        **measures,
    )


def _sum_or_zero_expr(column: str) -> str:
    return f"coalesce(sum({column}), 0)"


def hll_sketch_expr(column: str) -> str:
    """Build a SQL aggregate for a mergeable HyperLogLog sketch of a column's non-null values."""
    return f"hll_sketch_agg(nvl2({quoted(column)}, xxhash64({quoted(column)}), NULL), {_REGISTER_BITS})"


def estimate_profile(rows: DataFrame) -> DataFrame:
    """Compute exact null counts and approximate distinct counts per column in a single pass."""
    columns = data_columns(rows)
    measures = {"total": "count(*)"}
    column_metrics = []
    for index, name in enumerate(columns):
        measures[f"filled_{index}"] = f"count({quoted(name)})"
        measures[f"sketch_{index}"] = hll_sketch_expr(name)
        non_null = _sum_or_zero_expr(f"filled_{index}")
        distinct = f"hll_sketch_estimate(hll_union_agg(sketch_{index}))"
        column_metrics.append(
            (
                literal(name),
                non_null,
                f"{_sum_or_zero_expr('total')} - {non_null}",
                f"least({distinct}, {non_null})",
            )
        )
    output_columns = ("column_name", "non_null", "null_count", "approx_distinct")
    return _partial_aggregate(rows, measures).selectExpr(
        explode_rows(column_metrics, *output_columns)
    )


def estimate_quantiles(
    rows: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate the given percentiles of each column. Every estimate is an actual value from the column.

    Each partial aggregate yields evenly spaced quantiles, which are weighted by its non-null count when merged.
    """
    probabilities = f"array({literals((i + 0.5) / _QUANTILES_PER_SUMMARY for i in range(_QUANTILES_PER_SUMMARY))})"
    measures = {}
    for index, name in enumerate(columns):
        measures[f"count_{index}"] = f"count({quoted(name)})"
        measures[f"marks_{index}"] = (
            f"percentile_approx(double({quoted(name)}), {probabilities}, {_QUANTILE_ACCURACY})"
        )
    column_metrics = [
        (
            literal(name),
            _sum_or_zero_expr(f"count_{index}"),
            f"flatten(collect_list({_weighted_quantiles_expr(index)}))",
        )
        for index, name in enumerate(columns)
    ]
    merged = _partial_aggregate(rows, measures).selectExpr(
        explode_rows(column_metrics, "column_name", "value_count", "marks")
    )
    target_weight = f"percent / 100 * value_count * {_QUANTILES_PER_SUMMARY}"
    merge_expr = f"IF(seen.rows < greatest({target_weight}, 1), struct(mark.value, seen.rows + mark.rows AS rows), seen)"
    estimate = f"aggregate(sort_array(marks), struct(double(NULL) AS value, 0D AS rows), (seen, mark) -> {merge_expr}).value"
    exploded = derive_columns(
        merged,
        percent=f"explode(cast(array({literals(percentiles)}) AS array<bigint>))",
    )
    return exploded.selectExpr(
        "column_name", "percent", "value_count", f"{estimate} AS estimate"
    )


def _weighted_quantiles_expr(column_index: int) -> str:
    return f"transform(marks_{column_index}, value -> struct(value AS value, count_{column_index} AS rows))"


def estimate_heavy_hitters(
    rows: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return the values estimated to make up at least ``min_share`` of a column's non-null values."""
    max_heavy_hitters = math.ceil(1 / min_share)
    max_tracked = max(_MAX_TRACKED_VALUES, 20 * max_heavy_hitters)
    measures, column_metrics = {}, []
    for index, name in enumerate(columns):
        measures[f"count_{index}"] = f"count({quoted(name)})"
        measures[f"sketch_{index}"] = (
            f"approx_top_k_accumulate(string({quoted(name)}), {max_tracked}) FILTER (WHERE {quoted(name)} IS NOT NULL)"
        )
        top_k = f"approx_top_k_estimate(approx_top_k_combine(sketch_{index}, {max_tracked}), {2 * max_heavy_hitters})"
        column_metrics.append(
            (literal(name), top_k, _sum_or_zero_expr(f"count_{index}"))
        )
    grouped = _partial_aggregate(rows, measures).groupBy(F.lit(True))
    return (
        grouped.agg(
            F.expr(explode_rows(column_metrics, "column_name", "top", "non_null"))
        )
        .selectExpr(
            "column_name", "inline(top) AS (value_text, approx_count)", "non_null"
        )
        .filter(f"approx_count >= {literal(min_share)} * non_null")
    )


class BloomFilter:
    """A Bloom filter over a column, stored as a DataFrame with one row per block so that it scales to any size."""

    def __init__(
        self,
        rows: DataFrame,
        key: str,
        max_broadcast_blocks: int = MAX_BROADCAST_BLOCKS,
    ):
        self._key = key
        num_blocks = rows.count() // _KEYS_PER_BLOCK + 1
        self._fits_in_memory = num_blocks <= max_broadcast_blocks
        self._placement = [
            f"pmod(xxhash64({quoted(key)}), {num_blocks}) AS _block",
            f"xxhash64(1, {quoted(key)}) AS _bits",
        ]
        self._masks = {
            f"_word_{index}": f"shiftleft(1L, int(shiftrightunsigned(_bits, {6 * index}) & 63))"
            for index in range(_WORDS_PER_BLOCK)
        }
        word_exprs = {word: f"bit_or({mask})" for word, mask in self._masks.items()}
        self._blocks = aggregate(
            rows.selectExpr(*self._placement), ["_block"], **word_exprs
        )

    def absent_keys(self, rows: DataFrame) -> DataFrame:
        """Return the non-null keys that are definitely not in the filter, with exact row counts as ``key_rows``.

        A small filter is broadcast, so only rows with absent keys are shuffled. A large one is joined by block
        after the rows are counted per key, so a hot key cannot skew the join.
        """
        keys = rows.selectExpr(quoted(self._key)).dropna()
        if self._fits_in_memory:
            return key_counts(self._probe(keys, F.broadcast(self._blocks)), [self._key])
        return self._probe(key_counts(keys, [self._key]), self._blocks)

    def _probe(self, keys: DataFrame, blocks: DataFrame) -> DataFrame:
        all_bits_set = " AND ".join(
            f"({word} & {mask}) != 0" for word, mask in self._masks.items()
        )
        joined = keys.selectExpr("*", *self._placement).join(blocks, "_block", "left")
        return joined.filter(f"NOT coalesce({all_bits_set}, false)").selectExpr(
            *map(quoted, keys.columns)
        )
