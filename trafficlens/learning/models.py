"""Linear models over hashed header and URL tokens.

Rows with identical features are aggregated into one weighted row before training. This leaves the fitted
model unchanged and prevents high-traffic user agents from dominating the training cost.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    percentile,
)

from trafficlens.functions.columns import normalize_header
from trafficlens.functions.words import (
    extract_user_agent_features,
    fold_case,
    tokenize_with_prefix,
)
from trafficlens.workspace import materialize

NUM_HASH_FEATURES = 1 << 16
MAX_ITERATIONS = 20
LOWEST_SCORE, HIGHEST_SCORE = 1.0, 99.0

URL_FIELDS = ("referer", "url_path", "url_query")
REQUEST_FIELDS = ("user_agent", *URL_FIELDS)


@dataclass(frozen=True)
class ClassifierMetrics:
    """Classifier metrics on labelled reviews. A metric is None when it is undefined."""

    verdicts: int
    accuracy: float | None
    area_under_roc: float | None


@dataclass(frozen=True)
class ScoreModelMetrics:
    """Mean absolute error on known scores, for the model and for a constant baseline."""

    scores: int
    mean_absolute_error: float | None
    constant_guess_error: float | None


def train_agent_classifier(reviews: DataFrame, model_path: str) -> None:
    """Train and save a classifier that predicts ``is_bot`` from ``user_agent``, using all labelled reviews."""
    examples = (
        reviews.filter(col("is_bot").isNotNull())
        .groupBy(_words(), col("is_bot").cast("double").alias("label"))
        .agg(count("*").alias("weight"))
    )
    _fit_and_save(
        examples, LogisticRegression(family="binomial"), (0.0, 1.0), model_path
    )


def with_bot_probability(df: DataFrame, model_path: str) -> DataFrame:
    """Add ``bot_probability`` by scoring each row's ``user_agent`` with the saved classifier."""
    model = LogisticRegressionModel.load(model_path)
    predictions = model.transform(
        _hash_features(df.select("*", _words()), model.numFeatures)
    )
    return predictions.select(
        *df.columns, vector_to_array("probability")[1].alias("bot_probability")
    )


def evaluate_classifier(predictions: DataFrame) -> ClassifierMetrics:
    """Evaluate ``bot_probability`` against the ``is_bot`` labels."""
    labelled_df = predictions.filter(col("is_bot").isNotNull())
    is_correct = (col("bot_probability") >= 0.5) == col("is_bot")
    n_labelled, n_bots, accuracy = labelled_df.agg(
        count("*"), count_if("is_bot"), avg(is_correct.cast("int"))
    ).first()
    if not 0 < n_bots < n_labelled:
        return ClassifierMetrics(n_labelled, accuracy, None)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="bot_probability")
    eval_df = labelled_df.withColumn("label", col("is_bot").cast("double"))
    return ClassifierMetrics(n_labelled, accuracy, evaluator.evaluate(eval_df))


def train_score_model(requests: DataFrame, model_path: str) -> None:
    """Train and save a model that predicts ``bot_score`` from the headers and URL, using all scored requests."""
    examples = (
        requests.filter(col("bot_score").isNotNull())
        .groupBy(_words(*URL_FIELDS))
        .agg(avg("bot_score").alias("label"), count("*").alias("weight"))
    )
    _fit_and_save(
        examples,
        LinearRegression(solver="l-bfgs"),
        (LOWEST_SCORE, HIGHEST_SCORE),
        model_path,
    )


def with_predicted_score(requests: DataFrame, model_path: str) -> DataFrame:
    """Add ``predicted_score``, the saved model's prediction clamped to the valid bot score range."""
    model = LinearRegressionModel.load(model_path)
    predictions = model.transform(
        _hash_features(requests.select("*", _words(*URL_FIELDS)), model.numFeatures)
    )
    clamped_score = least(greatest("prediction", lit(LOWEST_SCORE)), lit(HIGHEST_SCORE))
    return predictions.select(*requests.columns, clamped_score.alias("predicted_score"))


def evaluate_score_model(
    predictions: DataFrame, train_df: DataFrame
) -> ScoreModelMetrics:
    """Evaluate ``predicted_score`` against ``bot_score``, using the median training score as the baseline."""
    histogram = train_df.groupBy("bot_score").count()
    median = histogram.agg(percentile("bot_score", 0.5, col("count"))).scalar()
    score = col("bot_score")
    errors = predictions.select(
        F.abs(score - col("predicted_score")).alias("model"),
        F.abs(score - median).alias("constant"),
    )
    return ScoreModelMetrics(
        *errors.agg(count("model"), avg("model"), avg("constant")).first()
    )


def _words(*url_fields: str) -> Column:
    """Build the ``words`` column from the user-agent features and the tokens of ``url_fields``."""
    url_tokens = (
        tokenize_with_prefix(normalize_header(field), field) for field in url_fields
    )
    return concat(
        extract_user_agent_features(fold_case("user_agent")), *url_tokens
    ).alias("words")


def _hash_features(df: DataFrame, n_features: int) -> DataFrame:
    """Replace ``words`` with the hashed binary vector ``features``."""
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=n_features, binary=True
    )
    return hashing_tf.transform(df).drop("words")


def _fit_and_save(
    examples: DataFrame,
    estimator: Estimator,
    label_range: tuple[float, float],
    model_path: str,
) -> None:
    """Fit and save a model. A featureless example at each end of the label range keeps the fit defined on any input."""
    dummy_examples = examples.sparkSession.range(1, numPartitions=1).select(
        array().cast("array<string>").alias("words"),
        explode(lit(list(label_range))).alias("label"),
        lit(1).alias("weight"),
    )
    estimator.setParams(
        weightCol="weight", maxIter=MAX_ITERATIONS, regParam=1e-3, standardization=False
    )
    estimator.fit(
        materialize(_hash_features(examples.union(dummy_examples), NUM_HASH_FEATURES))
    ).save(model_path)
