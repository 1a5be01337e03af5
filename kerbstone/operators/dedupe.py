"""Deduplication and top-N selection by key. Null keys are treated as equal."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from kerbstone.functions.sql import identifiers
from kerbstone.operators.reshape import aggregate
from kerbstone.rules import ROW_ORDER


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows per key in the given SQL order, numbered from 1 in ``rank_col``.

    Spark also applies the limit map-side, so each task shuffles at most ``n`` rows per key,
    regardless of skew.
    """
    window = f"PARTITION BY {identifiers(keys)} ORDER BY {order_by}"
    top_df = df.selectExpr("*", f"row_number() OVER ({window}) AS _place").filter(
        f"_place <= {n}"
    )
    return top_df.selectExpr("* EXCEPT (_place)", f"bigint(_place) AS {rank_col}")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str = ROW_ORDER
) -> DataFrame:
    """Deduplicate by key, keeping the first row even if later rows have different values."""
    return top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a narrow stream in update mode, emitting each row in the micro-batch where it first appears.

    Built-in streaming deduplication has no map-side step, so all duplicates of a row would reach one task. This
    uses an aggregation, which does have one. A row is new if all its occurrences share the same batch timestamp.
    """
    timestamped_df = stream.selectExpr("*", "current_timestamp() AS _batch")
    return (
        aggregate(timestamped_df, stream.columns, _is_new="min(_batch) = max(_batch)")
        .filter("_is_new")
        .drop("_is_new")
    )
