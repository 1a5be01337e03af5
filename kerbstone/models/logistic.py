"""Logistic regression on categorical features.

Rows with the same features and label are interchangeable, so the data is aggregated into weighted patterns
in one pass and training iterates over those patterns only.
"""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from kerbstone.functions.sql import literal
from kerbstone.operators.reshape import aggregate, derive_columns
from kerbstone.sources.workspace import checkpoint_df, create_small_df

# Prior standard deviation of a coefficient, in log odds. Sets the L2 penalty, which keeps rare categories near zero.
COEFFICIENT_PRIOR_SCALE = 0.4

# Number of feature hashing buckets. Hashing fixes the model size without dropping any category.
MAX_COEFFICIENTS = 1 << 16

_MIN_PROBABILITY = 1e-9
_MAX_NEWTON_STEPS = 100


def with_traits(df: DataFrame, features: Mapping[str, str]) -> DataFrame:
    """Add a ``traits`` array with one ``name=value`` token per SQL feature expression. Null is its own category."""
    token_exprs = [
        f"concat({literal(f'{name}=')}, coalesce(string({expr}), 'unknown'))"
        for name, expr in features.items()
    ]
    return derive_columns(df, traits=f"array({', '.join(token_exprs)})")


def count_patterns(
    df: DataFrame, features: Mapping[str, str], group_cols: Sequence[str]
) -> DataFrame:
    """Count the rows for each combination of feature values and ``group_cols``, as ``weight``."""
    counts = aggregate(
        derive_columns(df, **features), [*features, *group_cols], weight="count(*)"
    )
    return checkpoint_df(
        with_traits(counts, {name: name for name in features}).drop(*features)
    )


def fit_logistic(patterns: DataFrame, label_expr: str) -> PipelineModel:
    """Fit a logistic regression to a boolean SQL label. A pseudocount of 0.5 per class keeps the fit finite."""
    pseudo_rows = create_small_df(
        patterns.sparkSession,
        [(["anchor"], 0.0, 0.5), (["anchor"], 1.0, 0.5)],
        "traits array<string>, label double, weight double",
    )
    train_df = patterns.selectExpr(
        "traits", f"double({label_expr}) AS label", "double(weight)"
    ).union(pseudo_rows.coalesce(1))
    (total_weight,) = train_df.selectExpr("sum(weight)").first()
    penalty = COEFFICIENT_PRIOR_SCALE**-2 / total_weight
    stages = [
        HashingTF(
            inputCol="traits", outputCol="features", numFeatures=MAX_COEFFICIENTS
        ),
        LogisticRegression(
            weightCol="weight",
            regParam=penalty,
            standardization=False,
            tol=1e-4,
            maxIter=40,
        ),
    ]
    return Pipeline(stages=stages).fit(train_df)


def with_probability(df: DataFrame, model: PipelineModel, output_col: str) -> DataFrame:
    """Add the probability predicted from ``traits``, clipped to exclude 0 and 1. Unseen categories are ignored."""
    scored_df = model.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias(output_col)
    )
    low = literal(_MIN_PROBABILITY)
    high = literal(1 - _MIN_PROBABILITY)
    return derive_columns(
        scored_df, **{output_col: f"least(greatest({output_col}, {low}), {high})"}
    )


def fit_maximum_likelihood(
    design_matrix: np.ndarray, successes: np.ndarray, failures: np.ndarray
) -> np.ndarray | None:
    """Fit unpenalised coefficients to a small table of counts. Return None if there is no unique finite solution.

    Newton's method converges quickly when a solution exists. Collinear terms make the Hessian singular
    immediately; separation makes it singular as the coefficients diverge.
    """
    coefficients = np.zeros(design_matrix.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        log_odds = design_matrix @ coefficients
        p_success = np.exp(-np.logaddexp(0, -log_odds))
        p_failure = np.exp(-np.logaddexp(0, log_odds))
        hessian = design_matrix.T @ (
            design_matrix * ((successes + failures) * p_success * p_failure)[:, None]
        )
        if np.linalg.matrix_rank(hessian, rtol=1e-13) < len(coefficients):
            return None
        step = np.linalg.solve(
            hessian, design_matrix.T @ (successes * p_failure - failures * p_success)
        )
        coefficients += step / max(1, np.abs(design_matrix @ step).max() / 2)
        if np.abs(step).max() < 1e-10:
            return coefficients
    return None
