"""Scoring jobs. Model outputs are persisted so downstream steps avoid repeat inference and see consistent scores."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from moodtape import schemas
from moodtape.defaults import PERSONA_KEYS
from moodtape.models.classifiers import Classifier
from moodtape.models.judges import Judge
from moodtape.operators.scoring import (
    classification_failed,
    persona_score,
    rescore_changed,
    score_personas,
    score_sentiment,
)
from moodtape.schemas import DOUBLE, INT, LONG, STRING, TIMESTAMP
from moodtape.sources.keyed_table import KeyedTable
from moodtape.sources.outputs import RowCounter, save_table

logger = logging.getLogger(__name__)

_SCORE_TABLE_SCHEMA = schemas.build_schema(
    coin=STRING,
    post_id=STRING,
    fetched_at=TIMESTAMP,
    hit_id=LONG,
    text_digest=STRING,
    sentiment=STRING,
    confidence=DOUBLE,
    sentiment_score=INT,
    times_scored=INT,
)


@dataclass(frozen=True)
class ScoredPosts:
    """The persisted posts, their row count, and failure counts for the ``classifier`` and each persona."""

    posts: DataFrame
    total: int
    failures: Mapping[str, int]


def score_and_store(
    posts: DataFrame,
    path: str,
    classifier: Classifier | None = None,
    judge: Judge | None = None,
    personas: Sequence[str] = PERSONA_KEYS,
) -> ScoredPosts:
    """Score posts with a classifier, a judge or both, write them to ``path`` and report the failures."""
    failure_conditions = {}
    if classifier is not None:
        posts = score_sentiment(posts, classifier)
        failure_conditions["classifier"] = classification_failed()
    if judge is not None:
        posts = score_personas(posts, judge, personas)
        failure_conditions |= {
            persona: persona_score(persona).isNull() for persona in personas
        }
    counter = RowCounter(failure_conditions)
    scored = ScoredPosts(
        save_table(counter.watch(posts), path), counter.total, counter.counts
    )
    for model, failure_count in scored.failures.items():
        logger.info("%s failed on %d of %d posts", model, failure_count, scored.total)
    return scored


def score_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the score table, keyed by coin and post, that :func:`upsert_batch_scores` maintains."""
    return KeyedTable(spark, path, _SCORE_TABLE_SCHEMA, ["coin", "post_id"])


def upsert_batch_scores(
    table: KeyedTable, batch_name: str, hits: DataFrame, classifier: Classifier
) -> None:
    """Upsert a batch of search hits into the score table, classifying only new or edited text.

    Idempotent: a batch that is already committed is skipped, so batches can be replayed after an interruption.
    """
    existing_scores = table.read(only=hits.select("coin", "post_id").distinct())
    table.upsert(rescore_changed(existing_scores, hits, classifier), label=batch_name)
