"""Derived tables shared by the queries."""

from functools import cached_property

from pyspark.sql import DataFrame

from moodtape.models.classifiers import LexiconClassifier
from moodtape.models.judges import WordCountJudge, collect_panel_prompts
from moodtape.operators.backtest import forward_return
from moodtape.operators.candles import hourly_bars
from moodtape.operators.feed import parse_posts
from moodtape.operators.history import latest_history
from moodtape.operators.hourly import (
    hourly_personas,
    hourly_sentiment,
    market_personas,
    market_sentiment,
)
from moodtape.operators.posts import coin_posts, forum_posts
from moodtape.operators.scoring import score_current_posts
from moodtape.operators.verdicts import with_logged_scores
from moodtape.plans.settings import FORUM_SITE
from moodtape.sources.tables import Tables
from moodtape.sources.workspace import materialize


class Views(Tables):
    """The landed tables in a data directory, plus the models and views built from them."""

    @cached_property
    def classifier(self) -> LexiconClassifier:
        return LexiconClassifier.from_table(self.lexicon)

    @cached_property
    def judge(self) -> WordCountJudge:
        return WordCountJudge.from_table(self.personas)

    @cached_property
    def panel(self) -> list[str]:
        return list(collect_panel_prompts(self.personas))

    @property
    def bars(self) -> DataFrame:
        """One bar per coin and hour."""
        return hourly_bars(self.candle_responses, self.coins)

    @property
    def history(self) -> DataFrame:
        """The latest snapshot row per coin and hour."""
        return latest_history(self.snapshot_rows)

    @property
    def feed_posts(self) -> DataFrame:
        """The latest version of each post in the feed."""
        return parse_posts(self.feed_lines, FORUM_SITE)

    @property
    def forum_posts(self) -> DataFrame:
        """The latest search hit per post, deduplicated across coins."""
        return forum_posts(self.search_hits)

    @property
    def coin_posts(self) -> DataFrame:
        """The latest search hit per coin and post."""
        return coin_posts(self.search_hits)

    @property
    def scored_posts(self) -> DataFrame:
        """Each coin's posts with classifier predictions, excluding the post text."""
        return score_current_posts(self.search_hits, self.classifier)

    @property
    def market_sentiment(self) -> DataFrame:
        """Bars joined with hourly sentiment."""
        return market_sentiment(self.bars, hourly_sentiment(self.scored_posts))

    def persona_hours(self, posts: DataFrame) -> DataFrame:
        """Average the logged persona scores for ``posts`` by coin and hour."""
        return hourly_personas(
            with_logged_scores(posts, self.persona_replies, self.panel)
        )

    def hourly_sources(self) -> tuple[DataFrame, DataFrame]:
        """Return the bars with classifier sentiment and the hourly persona scores, in one pass over the search hits."""
        posts = materialize(
            self.scored_posts.select(
                "coin", "post_id", "created_at", "sentiment_score", "confidence"
            )
        )
        hourly_df = market_sentiment(self.bars, hourly_sentiment(posts))
        return hourly_df.select(
            "coin", "hour", "close", "average_sentiment", "mentions"
        ), self.persona_hours(posts)

    def research(self) -> DataFrame:
        """Return the bars with forward returns, classifier sentiment and mean persona scores."""
        hourly_df, persona_scores = self.hourly_sources()
        return market_personas(forward_return(hourly_df), persona_scores)
