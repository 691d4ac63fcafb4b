"""Tests for model accuracy on held-out rows and for train/test leakage. All user agents are synthetic."""

import statistics

import pytest

from tests.support import (
    parse_utc,
    to_multiset,
    frame,
    rows_of,
    query_duckdb,
    write_tables,
)
from trafficlens.learning.models import evaluate_classifier, with_bot_probability
from trafficlens.plans.discovery import learn_agent_classifier, learn_missing_bot_scores
from trafficlens.plans.shared_sql import REQUESTS

TRAINING_FILTER = "bot_score IS NOT NULL AND ts < '2025-08-01'"


def test_saved_classifier_meets_auc_threshold_on_holdout(spark, site_dir, tmp_path):
    model_path = str(tmp_path / "model")
    scored_df = learn_agent_classifier(spark, site_dir, output=model_path)
    rows = rows_of(scored_df)
    holdout_query = "SELECT review_id, is_bot FROM agent_reviews WHERE reviewed_at >= '2025-08-01 00:00:00+00'"
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        query_duckdb(site_dir, holdout_query)
    )

    bot_probs, human_probs = (
        [prob for _, is_bot, prob in rows if is_bot is label] for label in (True, False)
    )
    auc = statistics.mean(
        (bot > human) + (bot == human) / 2 for bot in bot_probs for human in human_probs
    )
    assert auc >= 0.9
    assert evaluate_classifier(scored_df).area_under_roc == pytest.approx(
        auc, abs=0.005
    )

    agents = [{"user_agent": "Straßenbot/1"}, {"user_agent": "STRASSENBOT/1"}]
    case_variants_df = frame(spark, "agent_reviews", agents)
    lower, upper = (
        row.bot_probability
        for row in with_bot_probability(case_variants_df, model_path).collect()
    )
    assert lower == upper > 0.5


def test_predicted_scores_outperform_median_baseline(spark, site_dir):
    rows = rows_of(learn_missing_bot_scores(spark, site_dir))
    non_training_query = (
        f"SELECT request_id, bot_score FROM {REQUESTS} WHERE NOT ({TRAINING_FILTER})"
    )
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        query_duckdb(site_dir, non_training_query)
    )
    assert all(1 <= predicted <= 99 for _, _, predicted in rows)

    ((median,),) = query_duckdb(
        site_dir, f"SELECT median(bot_score) FROM {REQUESTS} WHERE {TRAINING_FILTER}"
    )
    labelled = [(score, predicted) for _, score, predicted in rows if score is not None]
    assert sum(abs(score - predicted) for score, predicted in labelled) <= 0.6 * sum(
        abs(s - median) for s, _ in labelled
    )


def test_holdout_labels_do_not_leak_into_training(spark, tmp_path):
    """Held-out labels contradict and outnumber the training labels, but must not affect predictions."""
    train = [
        ("alpha", True, parse_utc("2025-07-31 23:59:59")),
        ("omega", False, parse_utc("2025-07-31 23:59:59")),
    ] * 5
    holdout = [
        ("alpha", False, parse_utc("2025-08-01")),
        ("omega", True, parse_utc("2025-08-01")),
    ] * 50
    labels = list(enumerate(train + holdout))
    data_dir = write_tables(
        tmp_path,
        agent_reviews=[
            {"review_id": n, "user_agent": agent, "is_bot": is_bot, "reviewed_at": ts}
            for n, (agent, is_bot, ts) in labels
        ],
        edge_requests=[
            {
                "request_id": n,
                "user_agent": agent,
                "bot_score": 5 if is_bot else 95,
                "ts": ts,
            }
            for n, (agent, is_bot, ts) in labels
        ],
    )
    probabilities = rows_of(learn_agent_classifier(spark, data_dir))
    scores = rows_of(learn_missing_bot_scores(spark, data_dir))
    assert [(prob > 0.5) != is_bot for _, is_bot, prob in probabilities] == [
        True
    ] * len(holdout)
    assert [(predicted < 50) != (score < 50) for _, score, predicted in scores] == [
        True
    ] * len(holdout)


def test_models_predict_midpoint_without_training_data(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        agent_reviews=[
            {"review_id": 1, "user_agent": "", "reviewed_at": parse_utc("2025-09-01")}
        ],
        edge_requests=[
            {"request_id": 1, "ts": parse_utc("2025-01-01"), "url_path": "/"}
        ]
        * 2,
    )
    assert rows_of(learn_agent_classifier(spark, data_dir)) == [
        (1, None, pytest.approx(0.5))
    ]
    assert rows_of(learn_missing_bot_scores(spark, data_dir)) == [
        (1, None, pytest.approx(50))
    ]
