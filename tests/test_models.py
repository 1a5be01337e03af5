"""Test model accuracy on a held-out year and on synthetic data with known ground truth."""

import itertools
import math
import random
from collections import Counter
from datetime import date

import numpy as np
import pytest

from kerbstone.models import severity
from kerbstone.models.anomalies import rank_anomalies
from kerbstone.models.archetypes import assign_archetypes
from kerbstone.models.forecast import forecast_last_year, monthly_forecast
from kerbstone.models.imputation import impute_speed_limit, predict_speed_limits
from kerbstone.models.logistic import (
    fit_logistic,
    fit_maximum_likelihood,
    with_probability,
)
from kerbstone.models.topics import compute_topic_trends
from kerbstone.plans.processed import read_clean_collisions, read_enriched_casualties
from kerbstone.preset import COLLISIONS, ROAD_RULES, VEHICLES
from kerbstone.sources.workspace import create_small_df
from tests.compare import assert_tables_equal, get_sorted_rows
from tests.rows import make_casualty, make_collision, release, table, make_vehicle


def compute_entropy(labels: list) -> float:
    """Return the label entropy, which is the lowest log loss a constant prediction can achieve."""
    return -sum(
        count * math.log(count / len(labels)) for count in Counter(labels).values()
    ) / len(labels)


def test_saved_collision_model_beats_constant_baseline_and_matches_backtest(
    spark, medium_dir, tmp_path
):
    scored_pdf = severity.collision_severity_model(
        spark, medium_dir, str(tmp_path)
    ).toPandas()
    probs = scored_pdf["severe_probability"].to_numpy()
    labels = scored_pdf["is_severe"].to_numpy()
    log_loss = -np.log(np.where(labels, probs, 1 - probs)).mean()
    auc = (np.sign(np.subtract.outer(probs[labels], probs[~labels])).mean() + 1) / 2
    assert log_loss < compute_entropy(labels.tolist())
    assert auc >= 0.65

    folds = severity.severity_backtest(spark, medium_dir).collect()
    assert [fold.test_year for fold in folds] == [2021, 2022, 2023, 2024]
    assert all(
        fold.model_log_loss < fold.baseline_log_loss and fold.model_auc >= 0.63
        for fold in folds
    )
    assert [fold.train_rows + fold.test_rows for fold in folds[:-1]] == [
        fold.train_rows for fold in folds[1:]
    ]
    assert folds[-1].test_rows == len(scored_pdf)
    assert folds[-1][-2:] == pytest.approx((log_loss, auc), abs=2e-3)

    edge_cases_df = table(
        spark,
        COLLISIONS,
        [{"collision_index": "blank"}, make_collision("unseen", road_type=12345)],
    )
    predictions = severity.score_collisions(edge_cases_df, str(tmp_path)).collect()
    assert [0 < row.severe_probability < 1 for row in predictions] == [True, True]


def test_backtest_returns_null_metrics_for_single_class_year(spark):
    rows = [
        make_collision("a", collision_year=year, collision_severity=label)
        for year, label in [(2020, 3), (2021, 1)]
    ]
    folds_df = severity.backtest(table(spark, COLLISIONS, rows), range(2020, 2022))
    assert folds_df.collect() == [(2021, 1, 1, None, None, None)]


def test_casualty_severity_model_beats_constant_baseline(spark, medium_dir):
    rows = severity.casualty_severity_model(spark, medium_dir).collect()
    assert all(min(row[2:]) > 0 and sum(row[2:]) == pytest.approx(1) for row in rows)
    log_loss = -np.mean([math.log(row[1 + row.casualty_severity]) for row in rows])
    assert log_loss <= 0.96 * compute_entropy([row.casualty_severity for row in rows])


def test_holdout_labels_do_not_leak_into_injury_predictions(spark, odd_dir):
    casualties_df = read_enriched_casualties(spark, odd_dir).where(
        "casualty_severity IN (1, 2, 3)"
    )
    relabelled_df = casualties_df.selectExpr(
        "* EXCEPT (casualty_severity)",
        "IF(collision_year = 2024, 1, casualty_severity) AS casualty_severity",
    )
    assert_tables_equal(
        *(
            severity.predict_injury_severity(df).drop("casualty_severity")
            for df in (casualties_df, relabelled_df)
        )
    )


def test_fit_logistic_is_stable_with_large_weights(spark):
    counts = [
        (["a"], True, 10**9),
        (["a"], False, 9 * 10**9),
        (["b"], True, 10**9),
        (["b"], False, 10**9),
    ]
    train_df = create_small_df(
        spark, counts, "traits array<string>, outcome boolean, weight bigint"
    )
    predictions = with_probability(
        train_df, fit_logistic(train_df, "outcome"), "chance"
    ).collect()
    assert [row.chance for row in predictions] == pytest.approx(
        [0.1, 0.1, 0.5, 0.5], abs=0.005
    )


def test_odds_ratios_solve_the_likelihood_equations(spark, odd_dir):
    ratios = severity.severity_odds_ratios(spark, odd_dir).collect()
    features = [
        "speed_limit",
        "urban_or_rural_area",
        "light_conditions",
        "weather_conditions",
        "number_of_vehicles",
    ]
    labelled_df = read_clean_collisions(spark, odd_dir).where(
        "collision_severity BETWEEN 1 AND 3"
    )
    rows = labelled_df.select("collision_severity", *features).dropna().collect()
    labels, speed, area, light, weather, count = np.array(rows).T
    terms = np.column_stack(
        [
            np.ones(len(labels)),
            (speed - 30) / 10,
            area == 2,
            light != 1,
            weather != 1,
            count == 1,
        ]
    )
    probs = 1 / (1 + np.exp(-terms @ np.log([row.odds_ratio for row in ratios])))
    assert {row.row_count for row in ratios} == {len(labels)}
    assert terms.T @ ((labels < 3) - probs) == pytest.approx(0, abs=1e-6)


@pytest.mark.parametrize(
    ("values", "successes", "failures"),
    [
        ([0, 1], [0, 5], [5, 0]),
        ([0, 1], [3, 5], [5, 0]),
        ([1, 1], [3, 5], [5, 2]),
        ([0, 1], [0, 0], [4, 4]),
    ],
    ids=["separated", "partly separated", "constant term", "one outcome"],
)
def test_maximum_likelihood_returns_none_without_unique_finite_solution(
    values, successes, failures
):
    assert (
        fit_maximum_likelihood(
            np.column_stack([[1, 1], values]), np.array(successes), np.array(failures)
        )
        is None
    )


def test_maximum_likelihood_converges_for_extreme_finite_odds_ratio():
    coefficients = fit_maximum_likelihood(
        np.array([[1, 0], [1, 1]]), np.array([1, 10**6]), np.array([10**6, 1])
    )
    assert np.exp(coefficients) == pytest.approx([1e-6, 1e12])


def test_speed_limit_imputation_beats_mode_baseline(spark, medium_dir):
    rows = impute_speed_limit(spark, medium_dir).collect()
    labelled = [row for row in rows if row.speed_limit is not None]
    ((_, mode_count),) = Counter(row.speed_limit for row in labelled).most_common(1)
    assert {row.predicted_limit for row in rows} <= set(ROAD_RULES.speeds.allowed)
    assert sum(
        row.speed_limit == row.predicted_limit for row in labelled
    ) >= mode_count + 0.05 * len(labelled)


def test_speed_limit_imputation_prefers_same_location_and_falls_back_for_null_features(
    spark,
):
    location = {"easting": 1000, "northing": 1000}
    labelled = [
        make_collision("a", speed_limit=limit) for limit in (20, 20, 20, 40)
    ] + [make_collision("b", speed_limit=60, **location)]
    unlabelled_df = table(
        spark, COLLISIONS, [make_collision("c", speed_limit=None, **location), {}]
    )
    assert get_sorted_rows(
        predict_speed_limits(table(spark, COLLISIONS, labelled), unlabelled_df)
    ) == [(1, None, 60), (2, None, 20)]


def test_forecast_beats_seasonal_naive_baseline(spark, medium_dir):
    rows = monthly_forecast(spark, medium_dir).collect()
    assert sum(abs(row.actual - row.forecast) for row in rows) < sum(
        abs(row.actual - row.year_before) for row in rows
    )


def test_forecast_learns_seasonality_and_ignores_outage_and_holdout_years(spark):
    monthly_counts = [
        (force, date(year, month, 1), {2022: 0, 2024: 10**6}.get(year, force * month))
        for force in (0, 1, 5)
        for year in range(2020, 2025)
        for month in range(1, 13)
    ]
    counts_df = create_small_df(
        spark,
        monthly_counts,
        "police_force bigint, month_start date, collisions bigint",
    )
    forecast_df = forecast_last_year(counts_df, 2024)
    expected = [force * month for force in (1, 5) for month in range(1, 13)]
    assert [forecast for *_, forecast in get_sorted_rows(forecast_df)] == pytest.approx(
        expected
    )


def test_assign_archetypes_recovers_synthetic_clusters(spark):
    keys = [str(number) for number in range(10)]
    rural = [
        make_collision(f"lane{key}", urban_or_rural_area=2, speed_limit=60)
        for key in keys
    ]
    urban = [
        make_collision(
            f"street{key}",
            number_of_vehicles=2,
            light_conditions=4 if key == "0" else 1,
        )
        for key in keys
    ]
    bicycles = [make_vehicle(f"street{key}", vehicle_type=1) for key in keys]
    children = [make_casualty(f"street{key}", age_of_casualty=9) for key in keys]
    assignments = assign_archetypes(
        release(spark, rural + urban, bicycles, children), count=2
    ).collect()
    assert Counter(
        (row.collision_index[:-1], row.archetype) for row in assignments
    ) == {
        ("lane", "rural, fast road, daylight, single vehicle"): 10,
        ("street", "urban, daylight, several vehicles, bicycle, child hurt"): 10,
    }


def test_rank_anomalies_flags_unusual_combinations_but_not_rare_or_invalid_values(
    spark,
):
    pairs = (
        [(2, 50)] * 200
        + [(11, 8000)] * 200
        + [(17, 3000), (2, 99_999), (None, None), (2, 8000)]
    )
    rows = [
        make_vehicle("a", vehicle_type=type_code, engine_capacity_cc=capacity)
        for type_code, capacity in pairs
    ]
    (anomaly,) = rank_anomalies(table(spark, VEHICLES, rows)).collect()
    assert (anomaly.source_row, anomaly.unusual_rank, anomaly.oddest_pair) == (
        len(pairs),
        1,
        "vehicle_type and engine_capacity_cc",
    )


def test_topic_trends_recover_synthetic_topics_by_month(spark):
    # Synthetic notes: winter terms in January, animal terms in June and traffic terms in September.
    terms_by_month = {
        1: "ice snow slush frost",
        6: "deer sheep cattle horse",
        9: "queue brake lane merge",
    }
    rng = random.Random(4)
    notes = [
        make_collision(
            "a",
            collision_date=f"01/{month:02}/2022",
            narrative=" the ".join(rng.choices(terms.split(), k=12)),
        )
        for month, terms in terms_by_month.items()
        for _ in range(150)
    ]
    tokenless_notes = [
        make_collision("b", narrative=text) for text in (None, "", "🚑 12")
    ]
    topics = compute_topic_trends(
        table(spark, COLLISIONS, notes + tokenless_notes), topics=5
    ).collect()
    for month, terms in terms_by_month.items():
        month_topics = [row for row in topics if row.month_start.month == month]
        top_topic = max(month_topics, key=lambda row: row.topic_share)
        assert set(top_topic.top_terms.split(", ")[:4]) == set(terms.split())
        assert sum(row.topic_share for row in month_topics) == pytest.approx(1)
        assert sum(row.notes for row in month_topics if row.topic_id) == 150
    assert [
        (row.month_start.month, row.notes) for row in topics if row.topic_id is None
    ] == [(6, 2)]


def test_topic_trends_count_all_notes_with_large_vocabulary(spark):
    words = iter(map("".join, itertools.product("bcdfgklmnpqrstvw", repeat=4)))
    notes = [
        make_collision(
            "a",
            collision_date=f"01/{1 + number % 7:02}/2022",
            narrative=" ".join(itertools.islice(words, 40)),
        )
        for number in range(700)
    ]
    by_month = (
        compute_topic_trends(table(spark, COLLISIONS, notes).coalesce(1))
        .where("topic_id > 0")
        .groupBy("month_start")
    )
    assert [row[1] for row in by_month.sum("notes").collect()] == [100] * 7


def test_fit_logistic_handles_thousands_of_features(spark):
    ids_df = spark.range(0, 3_000, 1, 1)
    train_df = ids_df.selectExpr(
        "array(string(id)) AS traits", "id % 2 = 0 AS outcome", "50 AS weight"
    )
    scored_df = with_probability(train_df, fit_logistic(train_df, "outcome"), "chance")
    assert scored_df.where("abs(chance - int(outcome)) < 0.4").count() > 2_850
