"""Collision and injury severity models. Predictive models are trained only on years before those they score."""

from collections.abc import Mapping

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession

from kerbstone.functions.dates import in_years, minute_of_day
from kerbstone.models.logistic import (
    count_patterns,
    fit_logistic,
    fit_maximum_likelihood,
    with_probability,
    with_traits,
)
from kerbstone.operators.reshape import aggregate, derive_columns
from kerbstone.plans.processed import read_clean_collisions, read_enriched_casualties
from kerbstone.preset import (
    COLLISIONS,
    DAYLIGHT,
    DRY,
    GRADED_CASUALTY,
    GRADED_COLLISION,
    RELEASE_YEARS,
    RURAL,
    SEVERE_CASUALTY,
    SEVERE_COLLISION,
)
from kerbstone.rules import ROW_ORDER
from kerbstone.session import run_concurrently, map_concurrently
from kerbstone.sources.workspace import checkpoint_df, new_temp_path, create_small_df

COLLISION_MODEL_PATH = "models/collision_severity"

# Feature names mapped to SQL expressions. All features are treated as categorical.
_ENVIRONMENT_FEATURES = {
    "speed": "speed_limit",
    "light": "light_conditions",
    "weather": "weather_conditions",
    "area": "urban_or_rural_area",
    "vehicles": "IF(number_of_vehicles > 3, 3, number_of_vehicles)",
}
COLLISION_FEATURES = {
    **_ENVIRONMENT_FEATURES,
    "road": "road_type",
    "weekend": "day_of_week IN (1, 7)",
    "part_of_day": f"{minute_of_day('collision_time')} div 360",
}
CASUALTY_FEATURES = {
    **_ENVIRONMENT_FEATURES,
    "road_user": "casualty_type",
    "role": "casualty_class",
    "age_band": "IF(age_of_casualty BETWEEN 0 AND 110, least(age_of_casualty div 10, 8), NULL)",
    "sex": "sex_of_casualty",
    "vehicle": "vehicle_type",
}

# Regression terms for the odds ratios. Cleaned speed limits take ten values, so there are at most 160 combinations.
RISK_TERMS = {
    "intercept": "1",
    "speed": "(speed_limit - 30) / 10",
    "rural": f"urban_or_rural_area = {RURAL}",
    "dark": f"light_conditions != {DAYLIGHT}",
    "bad_weather": f"weather_conditions != {DRY}",
    "single_vehicle": "number_of_vehicles = 1",
}

BACKTEST_SCHEMA = (
    "test_year bigint, train_rows bigint, test_rows bigint, baseline_log_loss double, model_log_loss double, "
    "model_auc double"
)


def with_severity_label(collisions: DataFrame) -> DataFrame:
    """Filter to collisions with a known severity and add the ``is_severe`` label."""
    return derive_columns(
        collisions.filter(GRADED_COLLISION), is_severe=SEVERE_COLLISION
    )


def train_collision_model(collisions: DataFrame, out_dir: str) -> None:
    """Train the severity model on cleaned collisions and save it under ``out_dir``."""
    patterns = count_patterns(
        with_severity_label(collisions), COLLISION_FEATURES, ["is_severe"]
    )
    fit_logistic(patterns, "is_severe").write().overwrite().save(
        f"{out_dir}/{COLLISION_MODEL_PATH}"
    )


def score_collisions(collisions: DataFrame, out_dir: str) -> DataFrame:
    """Add ``severe_probability`` to cleaned collisions using the model saved under ``out_dir``."""
    model = PipelineModel.load(f"{out_dir}/{COLLISION_MODEL_PATH}")
    return with_probability(
        with_traits(collisions, COLLISION_FEATURES), model, "severe_probability"
    ).drop("traits")


def predict_injury_severity(
    casualties: DataFrame, years: range = RELEASE_YEARS
) -> DataFrame:
    """Predict fatal, serious and slight injury probabilities for the final year's enriched casualties.

    Severity is ordinal, so one model estimates P(severe) and a second estimates P(fatal | severe).
    """
    labelled_df = casualties.filter(
        f"{GRADED_CASUALTY} AND {in_years('collision_year', years)}"
    )
    features_df = checkpoint_df(
        derive_columns(labelled_df, **CASUALTY_FEATURES).select(
            ROW_ORDER, "collision_year", "casualty_severity", *CASUALTY_FEATURES
        )
    )
    features = {name: name for name in CASUALTY_FEATURES}
    patterns = count_patterns(
        features_df.filter(in_years("collision_year", years[:-1])),
        features,
        ["casualty_severity"],
    )
    severe_model, fatal_model = run_concurrently(
        features_df.sparkSession,
        lambda: fit_logistic(patterns, SEVERE_CASUALTY),
        lambda: fit_logistic(patterns.filter(SEVERE_CASUALTY), "casualty_severity = 1"),
    )
    test_df = with_traits(
        features_df.filter(in_years("collision_year", years[-1:])), features
    )
    return with_probability(
        with_probability(test_df, severe_model, "severe"),
        fatal_model,
        "fatal_if_severe",
    ).selectExpr(
        ROW_ORDER,
        "casualty_severity",
        "severe * fatal_if_severe AS p_fatal",
        "severe * (1 - fatal_if_severe) AS p_serious",
        "1 - severe AS p_slight",
    )


def estimate_odds_ratios(
    collisions: DataFrame, terms: Mapping[str, str] = RISK_TERMS
) -> DataFrame:
    """Estimate each term's adjusted odds ratio for a severe collision. Ratios are null if there is no unique fit.

    Terms must have low cardinality: outcome counts per combination are collected and fitted on the driver.
    """
    terms_df = with_severity_label(collisions).selectExpr(
        "is_severe", *(f"double({expr}) AS {name}" for name, expr in terms.items())
    )
    counts = aggregate(
        terms_df.dropna(),
        list(terms),
        severe="count_if(is_severe)",
        slight="count_if(NOT is_severe)",
    )
    count_table = np.array(sorted(counts.collect()), float).reshape(-1, len(terms) + 2)
    coefficients = fit_maximum_likelihood(
        count_table[:, :-2], count_table[:, -2], count_table[:, -1]
    )
    ratios = (
        [None] * len(terms) if coefficients is None else np.exp(coefficients).tolist()
    )
    results = [
        (name, ratio, int(count_table[:, -2:].sum()))
        for name, ratio in zip(terms, ratios, strict=True)
    ]
    return create_small_df(
        collisions.sparkSession,
        results,
        "term string, odds_ratio double, row_count bigint",
    )


def backtest(collisions: DataFrame, years: range = RELEASE_YEARS) -> DataFrame:
    """Run an expanding-window backtest on each year after the first, using the training base rate as a baseline."""
    labelled_df = with_severity_label(
        collisions.filter(in_years("collision_year", years))
    )
    patterns = count_patterns(
        labelled_df, COLLISION_FEATURES, ["collision_year", "is_severe"]
    )
    yearly_counts = aggregate(
        patterns, ["collision_year", "is_severe"], rows="sum(weight)"
    ).collect()

    def get_class_counts(year_range: range) -> np.ndarray:
        """Return the slight and severe row counts for the given years."""
        counts = np.zeros(2, int)
        for year, is_severe, row_count in yearly_counts:
            counts[int(is_severe)] += row_count if year in year_range else 0
        return counts

    def evaluate_year(year: int) -> tuple:
        train_years = range(years[0], year)
        test_years = range(year, year + 1)
        train_counts = get_class_counts(train_years)
        test_counts = get_class_counts(test_years)
        if not (train_counts.all() and test_counts.all()):
            return year, sum(train_counts), sum(test_counts), None, None, None
        baseline_log_loss = (
            -test_counts @ np.log(train_counts / sum(train_counts)) / sum(test_counts)
        )
        model = fit_logistic(
            patterns.filter(in_years("collision_year", train_years)), "is_severe"
        )
        scored_df = with_probability(
            patterns.filter(in_years("collision_year", test_years)), model, "chance"
        )
        return (
            year,
            sum(train_counts),
            sum(test_counts),
            baseline_log_loss,
            *_log_loss_and_auc(scored_df),
        )

    spark = collisions.sparkSession
    return create_small_df(
        spark, map_concurrently(spark, evaluate_year, years[1:]), BACKTEST_SCHEMA
    )


def _log_loss_and_auc(scored_df: DataFrame) -> tuple[float, float]:
    (log_loss,) = scored_df.selectExpr(
        "-sum(weight * ln(IF(is_severe, chance, 1 - chance))) / sum(weight)"
    ).first()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="chance", weightCol="weight", numBins=0
    )
    return log_loss, evaluator.evaluate(
        derive_columns(scored_df, label="double(is_severe)")
    )


def collision_severity_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train the collision severity model on earlier years, save it and score the final year."""
    out_dir = out_dir or new_temp_path(spark)
    collisions = read_clean_collisions(spark, data_dir)
    train_collision_model(
        collisions.filter(in_years("collision_year", RELEASE_YEARS[:-1])), out_dir
    )
    test_df = with_severity_label(
        collisions.filter(in_years("collision_year", RELEASE_YEARS[-1:]))
    )
    return score_collisions(test_df, out_dir).select(
        ROW_ORDER, *COLLISIONS.key, "is_severe", "severe_probability"
    )


def casualty_severity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict injury severity in the final year from casualty, vehicle and environment features."""
    return predict_injury_severity(read_enriched_casualties(spark, data_dir))


def severity_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how speed, darkness, weather and setting each change the odds of a severe collision."""
    return estimate_odds_ratios(read_clean_collisions(spark, data_dir))


def severity_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the collision severity model year by year, training only on earlier years."""
    return backtest(read_clean_collisions(spark, data_dir))
