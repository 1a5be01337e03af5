"""Operators that depend on a global ordering, computed without moving all rows to a single partition."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbstone.functions.sql import identifiers, literal_at
from kerbstone.operators.joins import null_safe_join
from kerbstone.operators.reshape import aggregate, derive_columns
from kerbstone.rules import ROW_ORDER
from kerbstone.sources.workspace import checkpoint_df

_RANGE_ID_COLUMN = "_block"

# Maximum number of row order values to gather on one node. Larger limits use a distributed global rank.
MAX_GATHERED_ROWS = 100_000


def approx_head(rows: DataFrame, count: int) -> DataFrame:
    """Return at least the first ``count`` rows of a table, and fewer than twice that many.

    Only the row order column is read to find the cutoff, and the resulting filter is pushed down to the scan.
    """
    if count < 1:
        return rows.limit(0)
    if count > MAX_GATHERED_ROWS:
        return head(rows, count)
    bucket_counts = rows.groupBy(
        F.expr(f"{ROW_ORDER} - pmod({ROW_ORDER}, {count}) AS start")
    ).count()
    running_count = cutoff = 0
    for start, bucket_size in bucket_counts.orderBy("start").limit(count).collect():
        running_count = running_count + bucket_size
        cutoff = start + count
        if running_count >= count:
            break
    return rows.filter(f"{ROW_ORDER} < {cutoff}")


def head(rows: DataFrame, count: int) -> DataFrame:
    """Return exactly the first ``count`` rows, or all if there are fewer, preserving their partitioning."""
    row_numbers = rows.select(ROW_ORDER)
    if count > MAX_GATHERED_ROWS:
        first_rows = with_global_rank(row_numbers, [ROW_ORDER], "place").filter(
            f"place <= {count}"
        )
    else:
        first_rows = row_numbers.orderBy(ROW_ORDER).limit(max(count, 0))
    (cutoff,) = first_rows.agg(F.max(ROW_ORDER)).first()
    return rows.limit(0) if cutoff is None else rows.filter(f"{ROW_ORDER} <= {cutoff}")


def _partition_by_range(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition rows by ``order`` and add the partition ID. The checkpoint keeps the assignment stable."""
    return checkpoint_df(
        rows.repartitionByRange(*order).withColumn(
            _RANGE_ID_COLUMN, F.spark_partition_id()
        )
    )


def with_global_rank(
    rows: DataFrame,
    order: Sequence[Column | str],
    rank: str,
    shares: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add a global row number, starting at 1, as the column named by ``rank``.

    ``shares`` maps output column names to integer columns whose cumulative share of the total is also added.
    Running sums are computed within each range partition and offset by the totals of the preceding partitions.
    """
    weights = {rank: "1L", **(shares or {})}
    partitioned = _partition_by_range(rows, order)
    sums = aggregate(
        partitioned,
        [_RANGE_ID_COLUMN],
        **{name: f"coalesce(sum({weight}), 0)" for name, weight in weights.items()},
    )
    totals = {row[_RANGE_ID_COLUMN]: row for row in sums.collect()}
    window = (
        Window.partitionBy(_RANGE_ID_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def build_cumulative_column(name: str) -> Column:
        range_totals = [
            totals[range_id][name] if range_id in totals else 0
            for range_id in range(max(totals, default=0) + 1)
        ]
        running_sum = F.expr(
            literal_at(accumulate(range_totals, initial=0), _RANGE_ID_COLUMN)
        ) + F.sum(F.expr(weights[name])).over(window)
        return (
            running_sum
            if name == rank
            else F.try_divide(running_sum, F.lit(sum(range_totals)))
        )

    return partitioned.withColumns(
        {name: build_cumulative_column(name) for name in weights}
    ).drop(_RANGE_ID_COLUMN)


def build_state_history(
    events: DataFrame, keys: Sequence[str], time: str, state_columns: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history of state changes per key, with ``version_no``, ``valid_from`` and ``valid_to``.

    Events must be unique by key and time. A hot key can span several range partitions of (key, time), so runs
    of equal state are detected per partition and then merged using one summary row per key and partition.
    """
    partition_keys = [*keys, _RANGE_ID_COLUMN]
    range_window = f"OVER (PARTITION BY {identifiers(partition_keys)} ORDER BY {time})"
    key_window = f"PARTITION BY {identifiers(keys)} ORDER BY {_RANGE_ID_COLUMN}"

    partitioned = derive_columns(
        _partition_by_range(events, [*keys, time]),
        _state=f"struct({identifiers(state_columns)})",
    )
    changes = derive_columns(
        partitioned, _changed=f"NOT lag(_state) {range_window} <=> _state"
    ).filter("_changed")
    runs = derive_columns(
        changes,
        _run=f"row_number() {range_window}",
        _next=f"lead({time}) {range_window}",
    )

    summaries = aggregate(
        runs,
        partition_keys,
        runs="count(*)",
        first_state="min_by(_state, _run)",
        last_state="max_by(_state, _run)",
        first_start=f"min({time})",
        second_start="min(_next)",
    )
    boundaries = derive_columns(
        summaries, _continued=f"lag(last_state) OVER ({key_window}) <=> first_state"
    ).selectExpr(
        *partition_keys,
        "_continued",
        f"sum(runs - int(_continued)) OVER ({key_window}) - runs AS _offset",
        "min(IF(_continued, second_start, first_start)) "
        f"OVER ({key_window} DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS _later_start",
    )
    return (
        null_safe_join(runs, boundaries, partition_keys)
        .filter("_run > 1 OR NOT _continued")
        .selectExpr(
            *events.columns,
            "_offset + _run AS version_no",
            f"{time} AS valid_from",
            "coalesce(_next, _later_start) AS valid_to",
        )
    )
