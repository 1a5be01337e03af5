"""Exact descriptive statistics, computed from value counts instead of sorted rows."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from kerbstone.functions.sql import (
    identifiers,
    literal,
    literal_at,
    quoted,
    explode_rows,
)
from kerbstone.operators.profiling import value_counts
from kerbstone.operators.reshape import aggregate, derive_columns, union_all

# The z-score for a 95% confidence interval, and the standard IQR multiplier for outlier bounds.
Z_95 = 1.96
IQR_MULTIPLIER = 1.5

_QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}


def summarise_integers(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute count, min, max, mean, standard deviation, interpolated quartiles and outlier count per group and column.

    Each group is reduced to value counts first, so later steps scale with its cardinality, not its row count.
    """
    keys = [*by, "column_name"]
    window = f"PARTITION BY {identifiers(keys)}"
    histogram_df = derive_columns(
        value_counts(df, columns, by).filter("value IS NOT NULL"),
        through=f"sum(frequency) OVER ({window} ORDER BY value)",
        n=f"sum(frequency) OVER ({window})",
        total=f"sum(double(value) * frequency) OVER ({window})",
    )

    def build_quantile_expr(probability: float) -> str:
        position = f"({literal(probability)} * (n - 1))"
        low, high = (
            f"min(IF(through > {func}{position}, double(value), NULL)) OVER ({window})"
            for func in ("floor", "ceil")
        )
        return f"{low} + ({position} - floor{position}) * ({high} - {low})"

    is_outlier = f"value < q1 - {literal(IQR_MULTIPLIER)} * (q3 - q1) OR value > q3 + {literal(IQR_MULTIPLIER)} * (q3 - q1)"
    return aggregate(
        derive_columns(
            histogram_df,
            **{name: build_quantile_expr(p) for name, p in _QUARTILES.items()},
        ),
        keys,
        value_count="sum(frequency)",
        min_value="min(value)",
        max_value="max(value)",
        mean_value="max(total / n)",
        std_dev="sqrt(try_divide(sum(frequency * pow(value - total / n, 2)), sum(frequency) - 1))",
        **{name: f"max({name})" for name in _QUARTILES},
        outliers=f"sum(IF({is_outlier}, frequency, 0))",
    )


def wilson_bounds(successes: str, trials: str, z: float = Z_95) -> tuple[str, str]:
    """Return SQL expressions for the lower and upper bounds of the Wilson score interval for a proportion."""
    z_squared = literal(z * z)
    centre = f"2 * {successes} + {z_squared}"
    denominator = f"(2 * ({trials} + {z_squared}))"
    margin = f"{literal(z)} * sqrt({z_squared} + 4D * {successes} * ({trials} - {successes}) / {trials})"
    return (
        f"IF({successes} = 0, 0D, ({centre} - {margin}) / {denominator})",
        f"({centre} + {margin}) / {denominator}",
    )


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation for each column pair, using rows where both values are non-null."""
    has_variance = "min(a) < max(a) AND min(b) < max(b)"
    return _aggregate_by_pair(
        _explode_column_pairs(df, columns),
        columns,
        row_count="count(a)",
        correlation=f"IF({has_variance}, try_divide(covar_pop(a, b), sqrt(var_pop(a) * var_pop(b))), NULL)",
    )


def compute_associations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute chi-square and Cramér's V for each categorical column pair, using rows where both are non-null.

    Empty contingency table cells are never materialised. Their combined contribution to chi-square is the total
    count minus the expected counts of the non-empty cells.
    """
    counts_df = aggregate(df, columns, rows="count(*)")
    contingency_df = aggregate(
        _explode_column_pairs(counts_df, columns, "rows"),
        ["pair_no", "a", "b"],
        observed="sum(rows)",
    )
    marginals_df = derive_columns(
        contingency_df,
        n="sum(observed) OVER (PARTITION BY pair_no)",
        with_a="sum(observed) OVER (PARTITION BY pair_no, a)",
        with_b="sum(observed) OVER (PARTITION BY pair_no, b)",
    )
    expected = "(double(with_a) * with_b / n)"
    decimal_type = "DECIMAL(19, 0)"
    empty_cells_term = f"double(max(cast(n AS {decimal_type}) * n) - sum(cast(with_a AS {decimal_type}) * with_b)) / max(n)"
    pair_stats_df = _aggregate_by_pair(
        marginals_df,
        columns,
        row_count="coalesce(max(n), 0)",
        levels_a="count(DISTINCT a)",
        levels_b="count(DISTINCT b)",
        chi_square=f"sum(pow(observed - {expected}, 2) / {expected}) + {empty_cells_term}",
    )
    min_dof = "(least(levels_a, levels_b) - 1)"
    return derive_columns(
        pair_stats_df,
        chi_square=f"IF({min_dof} > 0, chi_square, NULL)",
        strength=f"IF({min_dof} > 0, sqrt(chi_square / (row_count * {min_dof})), NULL)",
    )


def _explode_column_pairs(
    df: DataFrame, columns: Sequence[str], *extra_columns: str
) -> DataFrame:
    pairs = [
        (str(pair_no), quoted(a), quoted(b))
        for pair_no, (a, b) in enumerate(combinations(columns, 2))
    ]
    return df.selectExpr(
        *extra_columns, explode_rows(pairs, "pair_no", "a", "b")
    ).filter("a IS NOT NULL AND b IS NOT NULL")


def _aggregate_by_pair(
    df: DataFrame, columns: Sequence[str], **agg_exprs: str
) -> DataFrame:
    """Aggregate by ``pair_no``, returning a row for every column pair even if it has no values."""
    names_a, names_b = zip(*combinations(columns, 2), strict=True)
    all_pairs_df = df.sparkSession.range(len(names_a), numPartitions=1).selectExpr(
        "int(id) AS pair_no"
    )
    return aggregate(
        union_all([df, all_pairs_df]), ["pair_no"], **agg_exprs
    ).selectExpr(
        f"{literal_at(names_a, 'pair_no')} AS column_a",
        f"{literal_at(names_b, 'pair_no')} AS column_b",
        *agg_exprs,
    )
