"""Queries that classify posts and evaluate the classifier."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moodtape.jobs.scoring import score_and_store, upsert_batch_scores, score_table
from moodtape.operators import hourly, scoring
from moodtape.plans.settings import LOAD_BOUNDARIES
from moodtape.plans.views import Views
from moodtape.sources.workspace import get_output_folder

_RESULT_COLUMNS = ("sentiment", "confidence", "sentiment_score")


def score_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each post and return its text, label, confidence and score. Failures are counted."""
    views = Views(spark, data_dir)
    posts = views.coin_posts.select("coin", "post_id", "title", "body")
    result = score_and_store(
        posts, f"{get_output_folder(spark)}/posts", classifier=views.classifier
    )
    return result.posts.select("coin", "post_id", "text", *_RESULT_COLUMNS)


def incremental_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score table after upserting three batches of hits, classifying only new or edited text in each."""
    views = Views(spark, data_dir)
    table = score_table(spark, get_output_folder(spark))
    for batch_number, (start, end) in enumerate(
        pairwise([None, *LOAD_BOUNDARIES, None]), start=1
    ):
        hits = views.search_hits
        if start:
            hits = hits.filter(col("fetched_at") >= start)
        if end:
            hits = hits.filter(col("fetched_at") < end)
        upsert_batch_scores(table, f"load-{batch_number}", hits, views.classifier)
    return table.read().select("coin", "post_id", *_RESULT_COLUMNS, "times_scored")


def hourly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean sentiment, mention count and mean confidence per coin and hour, including hours with no price."""
    return hourly.hourly_sentiment(Views(spark, data_dir).scored_posts)


def classifier_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix against the manual labels, with confidence in correct and incorrect predictions."""
    views = Views(spark, data_dir)
    return scoring.classifier_confusion(
        scoring.score_sentiment(views.forum_posts, views.classifier), views.post_labels
    )
