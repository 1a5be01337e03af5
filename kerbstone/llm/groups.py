"""Skew-resistant alternatives to window functions. Groups of any size are split across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.sql import identifiers
from kerbstone.operators.joins import fits_broadcast, null_safe_join
from kerbstone.operators.reshape import aggregate
from kerbstone.sources.parquet import materialise

# Salt buckets per shuffle partition for each group. Using several balances the load across tasks.
SALTS_PER_PARTITION = 4

# Maximum chunk size for rows that cannot be distinguished by any key.
ROWS_PER_CHUNK = 8


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing = {column.lower() for column in df.columns}
    while name in existing:
        name += "_"
    return name


def _get_salt_count(df: DataFrame) -> int:
    return SALTS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )


def with_group_totals(
    df: DataFrame, keys: Sequence[str], salt_by: str, **agg_exprs: str
) -> DataFrame:
    """Add per-group SQL aggregates to every row. Keys must be non-null, and the input is scanned twice.

    Rows are salted by the hash of ``salt_by``. Each group's totals are replicated only to the salts it uses,
    so a small group adds few rows while a very large one is distributed across all tasks.
    """
    salted = df.selectExpr(
        "*", f"int(pmod(xxhash64({salt_by}), {_get_salt_count(df)})) AS _salt"
    )
    totals = aggregate(salted, keys, _salts="collect_set(_salt)", **agg_exprs)
    replicated = totals.selectExpr(*keys, *agg_exprs, "explode(_salts) AS _salt")
    return salted.join(replicated, [*keys, "_salt"]).drop("_salt")


def with_shuffled_offsets(
    df: DataFrame, keys: Sequence[str], id_cols: str, weight: str, seed: int = 0
) -> DataFrame:
    """Add ``offset``, the exclusive running sum of ``weight`` within each group in pseudorandom order.

    The order depends only on ``seed`` and ``id_cols``. Running sums are computed per hash range, then shifted by
    the totals of the preceding ranges. Keys must be non-null, and the input is scanned twice.
    """
    hash_sql = f"xxhash64({seed}, {id_cols})"
    range_keys = [*keys, "_range"]
    bucketed = df.selectExpr(
        "*",
        f"shiftright({hash_sql}, {64 - _get_salt_count(df).bit_length()}) AS _range",
    )
    partition_clause = f"PARTITION BY {identifiers(keys)}" if keys else ""
    range_starts = aggregate(bucketed, range_keys, _weight=f"sum({weight})").selectExpr(
        *range_keys,
        f"sum(_weight) OVER ({partition_clause} ORDER BY _range) - _weight AS _start",
    )
    window_spec = f"PARTITION BY {identifiers(range_keys)} ORDER BY {hash_sql}, {id_cols} ROWS UNBOUNDED PRECEDING"
    offset_sql = f"_start + sum({weight}) OVER ({window_spec}) - {weight} AS offset"
    return bucketed.join(range_starts, range_keys).selectExpr(*df.columns, offset_sql)


def with_chunk_ids(
    df: DataFrame, key: str, hot_keys: DataFrame, output_col: str
) -> DataFrame:
    """Split each key's rows into chunks of at most ``ROWS_PER_CHUNK`` and append the zero-based chunk id.

    ``hot_keys`` holds the distinct, non-null keys that exceed one chunk. It is usually empty, in which case no
    extra scan is needed. If it is small enough to broadcast, only the rows of those keys are shuffled.
    Row-to-chunk assignment is unspecified, but each key's chunk ids and sizes are deterministic.
    """
    if hot_keys.isEmpty():
        return df.selectExpr("*", f"0L AS {output_col}")
    if not fits_broadcast(hot_keys):
        return _assign_chunk_ids(df, key, output_col)
    cold_df, hot_df = (
        null_safe_join(df, F.broadcast(hot_keys.toDF(key)), [key], how)
        for how in ("left_anti", "left_semi")
    )
    return cold_df.selectExpr("*", f"0L AS {output_col}").union(
        _assign_chunk_ids(hot_df, key, output_col)
    )


def _assign_chunk_ids(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Assign chunk ids using generated row ids, since hashing cannot distribute identical rows.

    The row ids are materialised so that they stay stable across task retries.
    """
    row_id_col = unique_column_name(df, f"{output_col}_row")
    with_ids = materialise(df.withColumn(row_id_col, F.monotonically_increasing_id()))
    offsets = with_shuffled_offsets(
        with_ids.select(key, row_id_col).toDF("key", "row_id"), ["key"], "row_id", "1"
    )
    chunk_ids = offsets.selectExpr(
        f"row_id AS {row_id_col}", f"offset DIV {ROWS_PER_CHUNK} AS {output_col}"
    )
    return with_ids.join(chunk_ids, row_id_col).drop(row_id_col)
