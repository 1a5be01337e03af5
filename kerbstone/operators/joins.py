"""Null-safe equi-joins with salting for skewed keys."""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.functions.sql import identifiers, literals, quoted
from kerbstone.operators.dedupe import first_per_key, top_n_per_key
from kerbstone.operators.reshape import aggregate, union_all
from kerbstone.rules import ROW_ORDER
from kerbstone.sources.workspace import checkpoint_df

# A key is hot if its estimated row count exceeds one salt bucket. Only the most frequent keys are tracked.
ROWS_PER_SLICE = 2_000
MAX_SALT_BUCKETS = 50_000
MAX_HOT_KEYS = 1_000
HOT_KEY_SAMPLE_FRACTION = 0.01

# Row limit for broadcasting a narrow table (keys and a few numeric columns).
MAX_BROADCAST_ROWS = 1_000_000

# Target rows per task for aggregations in which nearly every key is distinct.
GROUPED_ROWS_PER_TASK = 250_000

# Target full-width rows per sort task, counting both sides of a join.
SORTED_ROWS_PER_TASK = 500_000

# Target uncompressed bytes per sort task, for rows that may contain long strings.
SORTED_BYTES_PER_TASK = 64_000_000

# Maps the hash of each hot key to its number of salt buckets.
HotKeys = Mapping[int, int]

# Left and right suffixes for column names that appear on both sides of a join.
SUFFIXES = ("_x", "_y")

_SALT_COLUMN = "_slice"
_PACKED_KEY_COLUMNS = ["_hash", "_key"]


def _key_hash_expr(keys: Sequence[str]) -> str:
    return f"xxhash64({identifiers(keys)})"


def _require_same_types(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> None:
    if mismatched_keys := [
        name for name in keys if dict(left.dtypes)[name] != dict(right.dtypes)[name]
    ]:
        raise TypeError(
            f"The two sides of a join differ in the type of {', '.join(mismatched_keys)}"
        )


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    suffixes: tuple[str, str] = SUFFIXES,
) -> DataFrame:
    """Join on keys of the same name and type, treating nulls as equal. Other shared column names are suffixed.

    The join matches on a hash of the key, which sorts faster than strings, and then compares the actual keys.
    """
    _require_same_types(left, right, keys)
    right_aliases = {name: f"_right_{name}" for name in keys}
    if how in ("left_semi", "left_anti"):
        right = right.selectExpr(*map(quoted, keys))
    elif shared_columns := (set(left.columns) & set(right.columns)) - set(keys):
        left = left.withColumnsRenamed(
            {name: name + suffixes[0] for name in shared_columns}
        )
        right = right.withColumnsRenamed(
            {name: name + suffixes[1] for name in shared_columns}
        )

    key_pairs = [(quoted(name), quoted(alias)) for name, alias in right_aliases.items()]
    hash_condition = (
        f"{_key_hash_expr(keys)} = {_key_hash_expr(list(right_aliases.values()))}"
    )
    key_conditions = [
        f"coalesce({lhs} = {rhs}, {lhs} IS NULL AND {rhs} IS NULL)"
        for lhs, rhs in key_pairs
    ]
    joined = left.join(
        right.withColumnsRenamed(right_aliases),
        F.expr(" AND ".join([hash_condition, *key_conditions])),
        how,
    )
    if how in ("right", "full"):
        joined = joined.withColumns(
            {
                name: F.coalesce(*pair)
                for name, pair in zip(keys, key_pairs, strict=True)
            }
        )
    return joined.drop(*right_aliases.values())


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Estimate from a sample which keys have too many rows for one task.

    The estimate only affects how a join is partitioned, never its result. Only the key columns are read.
    An unlisted key accounts for at most 0.1% of the rows and is left to adaptive query execution (AQE)
    skew handling.
    """
    return find_hot_keys_per_key_set(rows, [keys])[0]


def find_hot_keys_per_key_set(
    rows: DataFrame, keys: Sequence[Sequence[str]]
) -> list[HotKeys]:
    """Compute ``find_hot_keys`` for several sets of key columns in one scan."""
    sampled = rows.selectExpr(
        f"array({', '.join(map(_key_hash_expr, keys))}) AS hashes"
    ).sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
    samples_per_bucket = ROWS_PER_SLICE * HOT_KEY_SAMPLE_FRACTION
    counts = (
        sampled.selectExpr("posexplode(hashes) AS (number, key)")
        .groupBy("number", "key")
        .count()
    )
    hot_counts = counts.filter(f"count > {samples_per_bucket}")
    top_keys = hot_counts.orderBy(F.desc("count")).limit(MAX_HOT_KEYS).collect()
    if len(top_keys) == MAX_HOT_KEYS and len(keys) > 1:
        top_keys = (
            top_n_per_key(hot_counts, ["number"], "count DESC", MAX_HOT_KEYS, "place")
            .drop("place")
            .collect()
        )
    return [
        {
            key: min(math.ceil(count / samples_per_bucket), MAX_SALT_BUCKETS)
            for index, key, count in top_keys
            if index == set_index
        }
        for set_index in range(len(keys))
    ]


def estimate_partitions(spark: SparkSession, size: int, rows_per_task: int) -> int:
    """Return the partition count for ``size`` rows, or 0 to let Spark decide if they fit in one partition."""
    num_partitions = math.ceil(size / rows_per_task)
    return (
        max(num_partitions, spark.sparkContext.defaultParallelism)
        if num_partitions > 1
        else 0
    )


def estimate_sort_partitions(rows: DataFrame) -> int:
    """Return the larger of the row-based and byte-based ``estimate_partitions`` for sorting materialised rows."""
    length_exprs = [
        f"coalesce(sum(octet_length({quoted(name)})), 0)"
        for name, dtype in rows.dtypes
        if dtype == "string"
    ]
    count, *string_bytes = rows.selectExpr("count(*)", *length_exprs).first()
    total_bytes = 8 * len(rows.columns) * count + sum(string_bytes)
    spark = rows.sparkSession
    return max(
        estimate_partitions(spark, count, SORTED_ROWS_PER_TASK),
        estimate_partitions(spark, total_bytes, SORTED_BYTES_PER_TASK),
    )


def group_in_bounded_partitions(
    rows: DataFrame,
    keys: Sequence[str],
    aggregate_fn: Callable[[DataFrame], DataFrame],
    source: DataFrame | None = None,
) -> DataFrame:
    """Aggregate materialised rows by ``keys``, or at a finer grain, in partitions of bounded size.

    Spark sizes partitions by compressed bytes, but keys take dozens of times more space in its hash tables, so
    the row count is used instead. Keys large enough to fill a partition are handled separately, so that they are
    partially aggregated before the shuffle. If ``rows`` is expensive to compute, pass the materialised
    ``source`` that it summarises to base the estimates on that instead.
    """
    source = rows if source is None else source
    if not (
        num_partitions := estimate_partitions(
            rows.sparkSession, source.count(), GROUPED_ROWS_PER_TASK
        )
    ):
        return aggregate_fn(rows)
    repartitioned = rows.repartition(num_partitions, *map(quoted, keys))
    hot = find_hot_keys(source, keys)
    if oversized_keys := [
        key
        for key, num_buckets in hot.items()
        if num_buckets * ROWS_PER_SLICE > GROUPED_ROWS_PER_TASK
    ]:
        is_oversized = f"{_key_hash_expr(keys)} IN ({literals(oversized_keys)})"
        return aggregate_fn(repartitioned.filter(f"NOT {is_oversized}")).unionByName(
            aggregate_fn(rows.filter(is_oversized))
        )
    return aggregate_fn(repartitioned)


def _salt_hot_keys(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    hot: HotKeys,
    spread_by: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Assign the rows of each hot key to salt buckets and replicate the matching lookup row to every bucket."""
    if not hot:
        return rows.selectExpr("*", f"0 AS {_SALT_COLUMN}"), table.selectExpr(
            "*", f"0 AS {_SALT_COLUMN}"
        )
    bucket_map = (
        f"map_from_arrays(array({literals(hot)}), array({literals(hot.values())}))"
    )
    bucket_count_expr = f"IF({_key_hash_expr(keys)} IN ({literals(hot)}), {bucket_map}[{_key_hash_expr(keys)}], 1)"
    return (
        rows.selectExpr(
            "*",
            f"int(pmod({_key_hash_expr(spread_by)}, {bucket_count_expr})) AS {_SALT_COLUMN}",
        ),
        table.selectExpr(
            "*", f"explode(sequence(0, {bucket_count_expr} - 1)) AS {_SALT_COLUMN}"
        ),
    )


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    hot: HotKeys | None = None,
    spread_by: Sequence[str] = (ROW_ORDER,),
    suffixes: tuple[str, str] = SUFFIXES,
) -> DataFrame:
    """Perform a null-safe many-to-one join against a lookup table, salting hot keys.

    The salt is a hash of ``spread_by``, so it is deterministic across task retries. ``table`` can be any
    size: it is broadcast only if Spark considers it small. Pass ``hot`` when the hot keys can be computed
    from a table that has the same keys as ``rows`` and is cheaper to read.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would return the copies made for hot keys")
    hot = find_hot_keys(rows, keys) if hot is None else hot
    salted_rows, salted_table = _salt_hot_keys(rows, table, keys, hot, spread_by)
    return null_safe_join(
        salted_rows, salted_table, [*keys, _SALT_COLUMN], how, suffixes
    ).drop(_SALT_COLUMN)


def count_total_rows(*tables: DataFrame) -> int:
    """Count the rows across all tables in a single job."""
    return union_all(table.select() for table in tables).count()


def lookup_first(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    hot: HotKeys | None = None,
    size: int | None = None,
) -> DataFrame:
    """Perform a left ``lookup_join`` against the first row per key in ``table``.

    The table may contain duplicate keys only if it has a row order column. Deduplication reuses the join's
    partitioning, so the table is shuffled once. The partition count is based on ``size``, the combined row
    count of both sides, which is computed if not provided.
    """
    hot = find_hot_keys(rows, keys) if hot is None else hot
    salted_rows, salted_table = _prepare_join_sides(
        rows,
        table,
        keys,
        hot,
        (ROW_ORDER,),
        _estimate_join_partitions(rows, table, size),
    )
    return _join_first_match(salted_rows, salted_table, keys, rows.columns)


def deduplicate_and_lookup(
    rows: DataFrame,
    dedupe_keys: Sequence[str],
    table: DataFrame,
    keys: Sequence[str],
    known_hot_keys: Sequence[HotKeys] = (),
    size: int | None = None,
) -> DataFrame:
    """Keep the first row per ``dedupe_keys`` and apply ``lookup_first``, shuffling each side once.

    ``keys`` must be a subset of ``dedupe_keys``. Duplicates share a salt bucket, so deduplication reuses the
    join's shuffle and sort. Duplicates of a hot deduplication key would overload their bucket, so they are
    dropped during the scan. ``known_hot_keys`` optionally supplies the precomputed hot keys for ``keys`` and
    ``dedupe_keys``, in that order.
    """
    hot, hot_dedupe_keys = known_hot_keys or find_hot_keys_per_key_set(
        rows, [keys, dedupe_keys]
    )
    num_partitions = _estimate_join_partitions(rows, table, size)
    if max(map(_max_unlisted_key_rows, (hot, hot_dedupe_keys))) > (
        SORTED_ROWS_PER_TASK if num_partitions else 0
    ):
        # The hot key list may be truncated, and AQE skew handling needs a separate shuffle.
        return lookup_join(
            first_per_key(rows, dedupe_keys),
            _deduplicate_if_ordered(table, keys),
            keys,
            hot=hot,
        )
    left, right = _prepare_join_sides(
        _deduplicate_hot_keys(rows, dedupe_keys, hot_dedupe_keys),
        table,
        keys,
        hot,
        dedupe_keys,
        num_partitions,
    )
    non_join_keys = [name for name in dedupe_keys if name not in keys]
    deduplicated = first_per_key(
        left if num_partitions else left.repartition(*_PACKED_KEY_COLUMNS),
        [*_PACKED_KEY_COLUMNS, *non_join_keys],
    )
    return _join_first_match(deduplicated, right, keys, rows.columns)


def _estimate_join_partitions(
    rows: DataFrame, table: DataFrame, size: int | None
) -> int:
    return estimate_partitions(
        rows.sparkSession,
        count_total_rows(rows, table) if size is None else size,
        SORTED_ROWS_PER_TASK,
    )


def _max_unlisted_key_rows(hot: HotKeys) -> int:
    """Estimate the maximum row count of a hot key excluded by the ``MAX_HOT_KEYS`` limit."""
    return min(hot.values()) * ROWS_PER_SLICE if len(hot) == MAX_HOT_KEYS else 0


def _deduplicate_hot_keys(
    rows: DataFrame, keys: Sequence[str], hot: HotKeys
) -> DataFrame:
    """Drop all but the first row of each hot key during the scan."""
    if not hot:
        return rows
    hot_rows = rows.filter(f"{_key_hash_expr(keys)} IN ({literals(hot)})")
    return drop_known_duplicates(
        rows, aggregate(hot_rows, keys, first_row=f"min({ROW_ORDER})"), keys
    )


def _prepare_join_sides(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    hot: HotKeys,
    spread_by: Sequence[str],
    num_partitions: int,
) -> list[DataFrame]:
    """Salt both sides of a join, pack their keys, and repartition them unless ``num_partitions`` is 0.

    Spark does no map-side deduplication before an explicit repartition, so the lookup table's hot keys are
    deduplicated first.
    """
    if num_partitions and ROW_ORDER in table.columns:
        table = _deduplicate_hot_keys(table, keys, find_hot_keys(table, keys))
    sides = [
        _pack_join_key(side, keys)
        for side in _salt_hot_keys(rows, table, keys, hot, spread_by)
    ]
    return (
        [side.repartition(num_partitions, *_PACKED_KEY_COLUMNS) for side in sides]
        if num_partitions
        else sides
    )


def _pack_join_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pack the join key and salt into a non-null struct, preceded by a hash for fast sorting.

    Windows and joins can then partition by the same two columns, which lets Spark use one shuffle for both.
    """
    key_columns = [*keys, _SALT_COLUMN]
    # The cast makes every field nullable, so that both sides of a join have identical struct types.
    fields = ", ".join(
        f"{quoted(name)}: {dict(rows.dtypes)[name]}" for name in key_columns
    )
    packed_key = f"cast(struct({identifiers(key_columns)}) AS struct<{fields}>)"
    return rows.selectExpr(
        "*", f"{_key_hash_expr(key_columns)} AS _hash", f"{packed_key} AS _key"
    ).drop(*key_columns)


def _deduplicate_if_ordered(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        first_per_key(table, keys).drop(ROW_ORDER)
        if ROW_ORDER in table.columns
        else table
    )


def _join_first_match(
    packed_rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    deduplicated_table = _deduplicate_if_ordered(table, _PACKED_KEY_COLUMNS)
    _require_same_types(packed_rows, deduplicated_table, _PACKED_KEY_COLUMNS)
    lookup_columns = [
        name for name in deduplicated_table.columns if name not in _PACKED_KEY_COLUMNS
    ]
    left_renames, right_renames = (
        {name: name + suffix for name in set(lookup_columns) & set(columns)}
        for suffix in SUFFIXES
    )
    return (
        packed_rows.withColumnsRenamed(left_renames)
        .join(
            deduplicated_table.withColumnsRenamed(right_renames),
            _PACKED_KEY_COLUMNS,
            "left",
        )
        .selectExpr(
            *(
                (
                    f"_key.{quoted(name)}"
                    if name in keys
                    else quoted(left_renames.get(name, name))
                )
                for name in columns
            ),
            *(quoted(right_renames.get(name, name)) for name in lookup_columns),
        )
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether a narrow table is small enough to broadcast."""
    return rows.count() <= MAX_BROADCAST_ROWS


def lookup_with_known_count(
    rows: DataFrame,
    table: DataFrame,
    count: int,
    keys: Sequence[str],
    how: str = "left",
    *,
    hot: HotKeys | None = None,
    spread_by: Sequence[str] = (ROW_ORDER,),
) -> DataFrame:
    """Join to a narrow, materialised lookup table of ``count`` rows, broadcasting it if small to avoid a shuffle."""
    if count <= MAX_BROADCAST_ROWS:
        return null_safe_join(rows, F.broadcast(table), keys, how)
    return lookup_join(rows, table, keys, how, hot=hot, spread_by=spread_by)


def materialise_and_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    spread_by: Sequence[str] = (ROW_ORDER,),
) -> DataFrame:
    """Join to a narrow lookup table of exceptions, which is usually small but can be any size.

    The table is checkpointed and counted first. If it is small, it is broadcast so that ``rows`` is not
    shuffled.
    """
    table = checkpoint_df(table)
    return lookup_with_known_count(
        rows, table, table.count(), keys, how, spread_by=spread_by
    )


def drop_known_duplicates(
    rows: DataFrame, repeats: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep only the ``first_row`` of each key in ``repeats``. Avoids shuffling ``rows`` if ``repeats`` is small."""
    joined = materialise_and_lookup(
        rows, repeats.selectExpr(*map(quoted, keys), "first_row AS _first"), keys
    )
    return joined.filter(f"_first IS NULL OR _first = {ROW_ORDER}").drop("_first")


def make_key_prefilter(
    rows: DataFrame,
) -> Callable[[DataFrame, Sequence[str]], DataFrame]:
    """Return a function that prefilters a large table before it is joined to the materialised ``rows``.

    If ``rows`` is small, the function applies a broadcast semi-join on the given keys, which avoids shuffling
    the full table. Otherwise it returns the table unchanged.
    """
    if not fits_broadcast(rows):
        return lambda table, keys: table
    return lambda table, keys: null_safe_join(
        table, F.broadcast(rows), keys, "left_semi"
    )
