"""Queries over the persona panel's verdicts and the LLM call log."""

from pyspark.sql import DataFrame, SparkSession

from moodtape.jobs.panel import backfill_panel_verdicts
from moodtape.jobs.quarantine import quarantine_replies
from moodtape.jobs.scoring import score_and_store
from moodtape.models.judges import collect_panel_prompts
from moodtape.operators import verdicts
from moodtape.plans.settings import LOCAL_MODEL_BATCH_SIZE
from moodtape.plans.views import Views
from moodtape.sources.outputs import save_table
from moodtape.sources.workspace import get_output_folder


def score_personas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each post with all ten personas and measure their divergence. Failures are counted per persona."""
    views = Views(spark, data_dir)
    posts = views.coin_posts.select("coin", "post_id", "title", "body")
    return score_and_store(
        posts, f"{get_output_folder(spark)}/posts", judge=views.judge
    ).posts.drop("title", "body")


def persona_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce the logged replies to one verdict per post and persona. Invalid replies are quarantined."""
    views = Views(spark, data_dir)
    quarantine_replies(views.persona_replies, views.panel, get_output_folder(spark))
    return verdicts.persona_verdicts(views.persona_replies, views.panel).drop(
        "last_tried_at"
    )


def persona_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the divergence between the panel's logged verdicts for each post."""
    views = Views(spark, data_dir)
    return verdicts.persona_divergence(views.persona_replies, views.panel)


def persona_retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the requests still needed to complete the panel's verdicts for previously submitted posts."""
    views = Views(spark, data_dir)
    requests = verdicts.retry_requests(
        views.persona_replies, collect_panel_prompts(views.personas), views.forum_posts
    )
    return save_table(requests, f"{get_output_folder(spark)}/requests")


def complete_persona_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send the pending requests to the judge and return the stored verdicts with each row's outcome."""
    views = Views(spark, data_dir)
    path = f"{get_output_folder(spark)}/verdicts"
    prompts = collect_panel_prompts(views.personas)
    return backfill_panel_verdicts(
        views.persona_replies,
        prompts,
        views.forum_posts,
        views.judge,
        path,
        LOCAL_MODEL_BATCH_SIZE,
    ).verdicts


def persona_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly failure rate of judge calls and flag the hours in which most calls failed."""
    return verdicts.persona_outages(Views(spark, data_dir).persona_replies)


def persona_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between personas so that redundant paid calls can be dropped."""
    views = Views(spark, data_dir)
    return verdicts.persona_agreement(views.persona_replies, views.panel)


def hourly_personas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each persona's logged scores and the panel's divergence by coin and hour."""
    views = Views(spark, data_dir)
    return views.persona_hours(views.coin_posts)


def market_personas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the research table: bars with forward returns, classifier sentiment and mean persona scores."""
    return Views(spark, data_dir).research()
