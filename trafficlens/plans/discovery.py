"""Jobs that discover bots not identified by the hand-written rules."""

from __future__ import annotations

from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trafficlens.functions.dates import REPORTING_YEAR, DateWindow, start_of_day
from trafficlens.functions.rules import EXTENDED_RULES, GENERIC_FAMILY
from trafficlens.learning import models
from trafficlens.operators import discovery, traffic
from trafficlens.operators.farms import find_bot_farms
from trafficlens.operators.rule_audits import get_latest_verdicts
from trafficlens.sinks.tables import write_report
from trafficlens.sources.site import TableSource, read_rules, read_table, read_traffic
from trafficlens.workspace import materialize, new_scratch_path

HOLDOUT_START_DATE = date(2025, 8, 1)


def bot_farm_components(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Group bot-scored visitor IDs into farms using connected components over shared IP addresses.

    Two visitors are in the same farm if any chain of shared addresses connects them. Only requests
    scored as bots create edges, so people behind a shared proxy are not linked. Returns one row per
    visitor, with the farm's minimum visitor ID as ``farm_id`` and its visitor and address
    counts.
    """
    return find_bot_farms(read_table(spark, data_dir, "edge_requests"))


def cluster_unlabelled_agents(
    spark: SparkSession, data_dir: TableSource, window: DateWindow = REPORTING_YEAR
) -> DataFrame:
    """Cluster generic-bot and unlabelled user agents by text similarity, with a keyword per cluster.

    Returns one row per lowercased ``user_agent``, with its traffic, ``cluster_id`` and cluster size.
    Differences in versions and IDs do not split clusters. A cluster with high ``cluster_hits`` and a
    non-browser ``keyword`` is a good candidate for a new rule.
    """
    traffic_df = traffic.drop_missing_user_agents(read_traffic(spark, data_dir, window))
    family = col("bot_family")
    unidentified = traffic.classify(traffic_df, EXTENDED_RULES).filter(
        family.isNull() | (family == GENERIC_FAMILY)
    )
    return discovery.cluster_agents(unidentified)


def propose_bot_patterns(
    spark: SparkSession,
    data_dir: TableSource,
    window: DateWindow = REPORTING_YEAR,
    count: int = 25,
) -> DataFrame:
    """Propose new rules, with supporting metrics, for confirmed bots that the site's rules miss.

    Returns one row per rule with the rule table's columns, ordered by traffic descending. Rules are
    selected using analyst verdicts on a 75% training split of the agents, which gives ``rule_precision``.
    The holdout split gives ``held_out_precision``, which is null if the rule matches no holdout agent.
    ``new_agents`` and ``new_hits`` measure the unlabelled traffic that the rule would match, and
    ``example`` is the most frequent of those agents.
    """
    verdicts = get_latest_verdicts(read_table(spark, data_dir, "agent_reviews"))
    traffic_df = read_traffic(spark, data_dir, window)
    return discovery.propose_patterns(
        traffic_df, verdicts, read_rules(spark, data_dir), count
    )


def learn_agent_classifier(
    spark: SparkSession,
    data_dir: TableSource,
    held_out_from: date = HOLDOUT_START_DATE,
    output: str | None = None,
    report_output: str | None = None,
) -> DataFrame:
    """Train and save a user-agent classifier, then score the holdout reviews.

    The model is a logistic regression on user-agent tokens, trained only on reviews before
    ``held_out_from``. Returns one row per holdout review, with the analyst's ``is_bot`` label and
    the saved model's ``bot_probability``. Holdout accuracy and ROC AUC are written as JSON to
    ``report_output``, or to the shared directory by default.
    """
    reviews = read_table(spark, data_dir, "agent_reviews")
    is_training = col("reviewed_at") < start_of_day(held_out_from)
    model_path = output or new_scratch_path(spark, "agent-classifier")
    models.train_agent_classifier(reviews.filter(is_training), model_path)
    scored = models.with_bot_probability(reviews.filter(~is_training), model_path)
    predictions = materialize(scored.select("review_id", "is_bot", "bot_probability"))
    metrics = asdict(models.evaluate_classifier(predictions))
    write_report(
        spark, {"model": model_path, **metrics}, "agent-classifier", report_output
    )
    return predictions


def learn_missing_bot_scores(
    spark: SparkSession,
    data_dir: TableSource,
    held_out_from: date = HOLDOUT_START_DATE,
    output: str | None = None,
    report_output: str | None = None,
) -> DataFrame:
    """Train and save a bot-score model, then predict scores for unscored and holdout requests.

    The model is a linear regression on header and URL tokens, trained only on scores before
    ``held_out_from``. Returns one row per unscored or holdout request, with a ``predicted_score``
    from 1 to 99. The holdout errors of the model and of a median baseline are written as JSON to
    ``report_output``, or to the shared directory by default.
    """
    requests = read_table(spark, data_dir, "edge_requests")
    is_training = col("bot_score").isNotNull() & (
        col("ts") < start_of_day(held_out_from)
    )
    columns = ("request_id", "bot_score", *models.REQUEST_FIELDS)
    training_df, inference_df = (
        requests.filter(condition).select(*columns)
        for condition in (is_training, ~is_training)
    )
    model_path = output or new_scratch_path(spark, "score-model")
    models.train_score_model(training_df.distinct(), model_path)
    scored = models.with_predicted_score(inference_df.distinct(), model_path)
    predictions = materialize(
        scored.select("request_id", "bot_score", "predicted_score")
    )
    metrics = models.evaluate_score_model(
        predictions, training_df.select("request_id", "bot_score").distinct()
    )
    write_report(
        spark, {"model": model_path, **asdict(metrics)}, "score-model", report_output
    )
    return predictions
