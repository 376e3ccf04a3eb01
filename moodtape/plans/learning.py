"""Queries that fit a model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moodtape.learning import (
    consensus,
    direction,
    regimes,
    regression,
    significance,
    text_models,
    topics,
)
from moodtape.operators.studies import compare_classifiers
from moodtape.operators.verdicts import persona_verdicts
from moodtape.plans.settings import CLASSIFIER_CUTOFF, DIRECTION_CUTOFF, JUDGE_CUTOFF
from moodtape.plans.views import Views
from moodtape.sources.workspace import get_output_folder


def _model_path(spark: SparkSession) -> str:
    return f"{get_output_folder(spark)}/model"


def _train_classifier(views: Views) -> text_models.ClassifierTrainingResult:
    path = _model_path(views.spark)
    return text_models.learn_sentiment_classifier(
        views.forum_posts, views.post_labels, CLASSIFIER_CUTOFF, path
    )


def learn_sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on manually labelled posts before the cutoff and return its predictions for later posts."""
    return _train_classifier(Views(spark, data_dir)).predictions


def learned_classifier_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how well the trained and lexicon classifiers predict prices, using posts after the training cutoff."""
    views = Views(spark, data_dir)
    classifiers = {
        "lexicon": views.classifier,
        "learned": _train_classifier(views).classifier,
    }
    holdout_posts = views.coin_posts.filter(col("created_at") >= CLASSIFIER_CUTOFF)
    return compare_classifiers(views.bars, holdout_posts, classifiers)


def learn_persona_judges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train lightweight surrogate models of the personas and return holdout predictions with any logged verdicts."""
    views = Views(spark, data_dir)
    verdicts = persona_verdicts(views.persona_replies, views.panel)
    return text_models.learn_persona_judges(
        views.forum_posts, verdicts, JUDGE_CUTOFF, _model_path(spark)
    ).predictions


def learn_return_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a positive forward return for each coin and hour after the training cutoff."""
    history = Views(spark, data_dir).history
    return direction.learn_return_direction(
        history, DIRECTION_CUTOFF, _model_path(spark)
    ).predictions


def persona_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each post's true sentiment, accounting for each persona's error rates."""
    views = Views(spark, data_dir)
    return consensus.estimate_persona_consensus(views.persona_replies, views.panel)


def persona_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the blend of classifier and persona scores that best predicts the forward return."""
    return regression.persona_blend(Views(spark, data_dir).research())


def sentiment_added_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, per coin, the incremental R-squared of sentiment over the lagged return alone."""
    return regression.sentiment_added_value(Views(spark, data_dir).history)


def predictiveness_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p-value of each coin's backtest correlation with a permutation test."""
    return significance.predictiveness_significance(Views(spark, data_dir).history)


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the hours of all coins into four regimes by sentiment, attention and price trend."""
    return regimes.market_regimes(Views(spark, data_dir).history, _model_path(spark))


def burst_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the topic of each mention burst."""
    views = Views(spark, data_dir)
    return topics.burst_topics(
        views.coin_posts, views.bars, views.coins, _model_path(spark)
    )
