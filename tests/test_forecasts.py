"""Tests that models beat their baselines on held-out matches without leaking future data."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_rows, query_finished_sides, collect_rows
from tests.tables import day_text, create_df, match, write_tables
from touchline.jobs import training
from touchline.models import goals as goal_model
from touchline.operators.staging import finished_matches
from touchline.plans import inputs
from touchline.plans.modelling import queries
from touchline.plans.modelling.queries import HOLDOUT_START_DATE
from touchline.session import HOT_KEY_ROWS_CONF, TASK_ROWS_CONF
from touchline.sources.tables import table_path


def train_test_split_matches(data_dir):
    """Split finished matches by date into train and holdout lists of (fixture, outcome index, goals)."""
    columns = "league, match_date, home_team, away_team, strpos('HDA', result) - 1, [home_goals, away_goals]"
    matches = [
        (row[:4], *row[4:])
        for row in query_finished_sides(
            data_dir, "raw_matches", columns, "WHERE venue = 'home'"
        )
    ]
    return (
        [row for row in matches if (row[0][1] >= HOLDOUT_START_DATE) == is_holdout]
        for is_holdout in (False, True)
    )


def index_by_fixture(predictions_df):
    rows = collect_rows(predictions_df)
    assert len({row[:4] for row in rows}) == len(rows)
    return {row[:4]: row[4:] for row in rows}


@pytest.mark.parametrize("query", [queries.match_outcome_model])
def test_every_holdout_fixture_has_valid_probabilities(result, data_dir):
    _, holdout = train_test_split_matches(data_dir)
    predictions = index_by_fixture(result)
    assert predictions.keys() == {fixture for fixture, *_ in holdout}
    assert all(
        0 < min(probs) and sum(probs) == pytest.approx(1)
        for probs in predictions.values()
    )


def test_outcome_model_beats_class_prior_baseline(spark, sample_data, target):
    train, holdout = train_test_split_matches(sample_data)
    warehouse = training.train_outcome_model(
        inputs.read_finished_matches(spark, sample_data), target, HOLDOUT_START_DATE
    )
    predictions = index_by_fixture(warehouse.read(training.OUTCOME_PREDICTIONS))
    class_priors = np.bincount([outcome for _, outcome, _ in train]) / len(train)
    log_loss = -np.mean(
        [np.log(predictions[fixture][outcome]) for fixture, outcome, _ in holdout]
    )
    baseline_loss = -np.mean(
        [np.log(class_priors[outcome]) for _, outcome, _ in holdout]
    )
    assert log_loss <= 0.98 * baseline_loss
    assert_rows(
        warehouse.read(training.OUTCOME_REPORT),
        [(len(holdout), log_loss, baseline_loss)],
        tolerance=1e-4,
    )


@pytest.mark.parametrize("query", [queries.goal_forecast_model])
def test_every_holdout_fixture_has_finite_goal_forecasts(result, data_dir):
    _, holdout = train_test_split_matches(data_dir)
    forecasts = index_by_fixture(result)
    assert forecasts.keys() == {fixture for fixture, *_ in holdout}
    assert all(0 <= goals < np.inf for score in forecasts.values() for goals in score)


def test_goal_model_beats_venue_mean_baseline(spark, sample_data, target):
    train, holdout = train_test_split_matches(sample_data)
    warehouse = training.train_goal_model(
        inputs.read_finished_matches(spark, sample_data), target, HOLDOUT_START_DATE
    )
    forecasts = index_by_fixture(warehouse.read(training.GOAL_PREDICTIONS))
    goals = np.array([score for *_, score in holdout])
    mse = ((goals - [forecasts[fixture][-2:] for fixture, *_ in holdout]) ** 2).mean()
    baseline_mse = (
        (goals - np.mean([score for *_, score in train], axis=0)) ** 2
    ).mean()
    assert mse <= 0.97 * baseline_mse
    assert_rows(
        warehouse.read(training.GOAL_REPORT), [(len(holdout), mse, baseline_mse)]
    )


@pytest.mark.parametrize(
    "query", [queries.match_outcome_model, queries.goal_forecast_model]
)
def test_score_does_not_leak_into_same_day_or_earlier_predictions(
    spark, awkward_data, tmp_path, query
):
    season_matches = pq.read_table(table_path(awkward_data, "raw_matches")).to_pylist()
    predictions = []
    for score in ((5, 0), (0, 5)):
        rows = [*season_matches, match("Ash", "Birch", *score, "05/02/2025", "North")]
        data_dir = write_tables(tmp_path / str(score[0]), raw_matches=rows)
        predictions.append(query(spark, data_dir).filter("match_date <= '2025-02-05'"))
    assert_rows(predictions[0], collect_rows(predictions[1]), tolerance=1e-6)


def test_models_handle_empty_training_set(spark, tmp_path):
    season_matches = [
        match("A", "B", 1, 0, day_text(200 + day), hsh=3, hst=1) for day in range(10)
    ]
    data_dir = write_tables(tmp_path, raw_matches=season_matches)
    assert_rows(
        queries.match_outcome_model(spark, data_dir).select(
            "p_home", "p_draw", "p_away"
        ),
        [[1 / 3] * 3] * 10,
    )
    for query in (
        queries.goal_forecast_model,
        queries.expected_goals_from_shots,
        queries.season_points_forecast,
    ):
        assert query(spark, data_dir).isEmpty()


def test_models_handle_zero_variance_training_set(spark, tmp_path):
    season_matches = [
        match("A", "B", 0, 0, day_text(175 + day), hsh=0, hst=0) for day in range(10)
    ]
    data_dir = write_tables(
        tmp_path, raw_matches=season_matches, match_archive=season_matches
    )
    ((p_home, p_draw, p_away),) = index_by_fixture(
        queries.match_outcome_model(spark, data_dir)
    ).values()
    assert 0 < p_home < p_draw and 0 < p_away < p_draw
    assert list(
        index_by_fixture(queries.goal_forecast_model(spark, data_dir)).values()
    ) == [(0, 0)]
    assert_rows(
        queries.expected_goals_from_shots(spark, data_dir), [("L1", "A", 10, 0, 0.0)]
    )
    assert_rows(
        queries.season_points_forecast(spark, data_dir),
        [("L1", team, 1.0, 1.0, 1.0) for team in "AB"],
    )
    assert_rows(
        queries.team_style_clusters(spark, data_dir).select("cluster"), [(0,), (0,)]
    )


VALID_SHOTS_FILTER = (
    "WHERE if(venue = 'home', hst BETWEEN 0 AND hsh, ast BETWEEN 0 AND ash)"
)


@pytest.mark.parametrize("query", [queries.expected_goals_from_shots])
def test_expected_goals_cover_team_matches_with_valid_shots(result, data_dir):
    columns = "league, team, count(*), sum(goals_for)::BIGINT"
    assert_rows(
        result.drop("expected_goals"),
        query_finished_sides(
            data_dir, "raw_matches", columns, f"{VALID_SHOTS_FILTER} GROUP BY ALL"
        ),
    )
    assert all(0 <= row[-1] < np.inf for row in collect_rows(result))


def test_expected_goals_are_unbiased_and_beat_mean_baseline(spark, sample_data):
    teams = collect_rows(queries.expected_goals_from_shots(spark, sample_data))
    match_counts, goals, expected_goals = np.array([row[2:] for row in teams]).T
    ((mean_goals,),) = query_finished_sides(
        sample_data, "match_archive", "avg(goals_for)", VALID_SHOTS_FILTER
    )
    assert expected_goals.sum() == pytest.approx(goals.sum(), rel=0.05)
    assert ((goals - expected_goals) ** 2).sum() <= 0.5 * (
        (goals - match_counts * mean_goals) ** 2
    ).sum()


def query_season_examples(data_dir, table_name, group_keys):
    points_expr = "list(points ORDER BY match_date, points, goals_for, goals_against)"
    columns = f"{group_keys}, list_avg({points_expr}[:5]), list_avg({points_expr}[6:])"
    return query_finished_sides(
        data_dir, table_name, columns, f"GROUP BY {group_keys} HAVING count(*) >= 10"
    )


@pytest.mark.parametrize("query", [queries.season_points_forecast])
def test_season_forecasts_cover_teams_with_minimum_match_count(result, data_dir):
    assert_rows(
        result.drop("forecast_ppm"),
        query_season_examples(data_dir, "raw_matches", "league, team"),
    )
    assert all(0 <= row[-1] <= 3 for row in collect_rows(result))


def test_season_forecast_beats_early_season_and_mean_baselines(spark, sample_data):
    teams = collect_rows(queries.season_points_forecast(spark, sample_data))
    early_ppm, later_ppm, forecast_ppm = np.array([row[2:] for row in teams]).T
    mean_ppm = np.mean(
        [
            row[-1]
            for row in query_season_examples(
                sample_data, "match_archive", "season, league, team"
            )
        ]
    )
    assert ((later_ppm - forecast_ppm) ** 2).mean() <= 0.9 * min(
        ((later_ppm - early_ppm) ** 2).mean(), ((later_ppm - mean_ppm) ** 2).mean()
    )


@pytest.mark.parametrize("task_rows", [4, 1000])
def test_goal_strengths_converge_to_fit_each_teams_goals(spark, task_rows):
    session = spark.newSession()
    for conf_key in (HOT_KEY_ROWS_CONF, TASK_ROWS_CONF):
        session.conf.set(conf_key, task_rows)
    scores = [
        ("A", "B", 5, 0),
        ("B", "C", 1, 1),
        ("C", "D", 0, 4),
        ("A", "C", 3, 1),
        ("A", "B", 2, 2),
    ]
    raw_df = create_df(session, "raw_matches", [match(*score) for score in scores])
    model = goal_model.fit(finished_matches(raw_df))
    strengths = {row.team: row for row in model.strengths.collect()}
    for team, strength in strengths.items():
        residual = goal_model.PRIOR_GOALS * np.array(
            [1 - strength.attack, 1 - strength.defence]
        )
        for home, away, *goals in (score for score in scores if team in score):
            expected_goals = (
                model.home_mean * strengths[home].attack * strengths[away].defence,
                model.away_mean * strengths[away].attack * strengths[home].defence,
            )
            residual += np.subtract(goals, expected_goals)[:: 1 if team == home else -1]
        assert residual == pytest.approx(0, abs=20 * goal_model.TOLERANCE)
