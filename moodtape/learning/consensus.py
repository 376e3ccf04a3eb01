"""Infer each post's latent sentiment from a panel of personas with different error rates.

This is the expectation-maximisation method of Dawid and Skene (1979), with add-one smoothing.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_remove,
    coalesce,
    col,
    get,
    lit,
    posexplode,
    size,
    zip_with,
)

from moodtape.functions.columns import array_literal
from moodtape.functions.text import LABEL_SCORES, LABELS
from moodtape.operators.verdicts import panel_scores_per_post
from moodtape.sources.workspace import materialize

_POSTERIOR_COLUMNS = [f"p_{label}" for label in LABELS]


def estimate_persona_consensus(
    replies: DataFrame, panel: Sequence[str], iterations: int = 10
) -> DataFrame:
    """Return the number of ``votes`` and the posterior of each sentiment for every post with at least one verdict.

    Posts with identical votes have identical posteriors, so EM runs over the distinct vote patterns, weighted
    by count. Each iteration collects only the sufficient statistics to the driver: twelve sums per persona.
    """
    vote_count = size(array_compact("scores"))
    posts = materialize(
        panel_scores_per_post(replies, panel)
        .withColumn("votes", vote_count)
        .filter(col("votes") > 0)
    )
    patterns = materialize(posts.groupBy("scores").count())
    weights = [
        vote_count - size(array_compact(array_remove("scores", score)))
        for score in LABEL_SCORES.values()
    ]
    for _ in range(iterations):
        weights = _posterior_weights(
            _expected_counts(_with_posteriors(patterns, weights), len(panel))
        )
    return _with_posteriors(posts, weights).select(
        "post_id", "votes", *_POSTERIOR_COLUMNS
    )


def _with_posteriors(df: DataFrame, weights: Sequence[Column]) -> DataFrame:
    weighted = df.withColumns(dict(zip(_POSTERIOR_COLUMNS, weights)))
    return weighted.withColumns(
        {
            name: col(name) / sum(map(col, _POSTERIOR_COLUMNS))
            for name in _POSTERIOR_COLUMNS
        }
    )


def _vote_index(score: Column) -> Column:
    """Map a vote to its array index: 0 to 2 for the scores -1 to 1, and 3 for a missing vote."""
    return coalesce(score + 1, lit(len(LABELS)))


def _expected_counts(patterns: DataFrame, panel_size: int) -> np.ndarray:
    """Sum the posteriors into an array of expected counts indexed by class, persona and vote."""
    sums = (
        patterns.select("*", posexplode("scores").alias("persona", "score"))
        .groupBy("persona", _vote_index(col("score")))
        .agg(*(F.sum(col("count") * col(name)) for name in _POSTERIOR_COLUMNS))
    )
    counts = np.zeros((len(LABELS), panel_size, len(LABELS) + 1))
    for persona, vote_index, *class_counts in sums.collect():
        counts[:, persona, vote_index] = class_counts
    return counts


def _posterior_weights(counts: np.ndarray) -> list[Column]:
    """Return each class's unnormalised posterior: its prior times the likelihood of the row's votes."""
    vote_counts = counts[:, :, :-1]
    likelihoods = np.ones_like(counts)
    likelihoods[:, :, :-1] = (1 + vote_counts) / (
        len(LABELS) + vote_counts.sum(axis=2, keepdims=True)
    )
    # Every post is counted exactly once for the first persona, whether or not that persona voted.
    priors = counts[:, :1].sum(axis=(1, 2))

    def class_weight(prior: float, class_likelihoods: np.ndarray) -> Column:
        lookup = array_literal(class_likelihoods.tolist(), "array<array<double>>")
        factors = zip_with(
            "scores",
            lookup,
            lambda score, vote_probs: get(vote_probs, _vote_index(score)),
        )
        return aggregate(factors, lit(prior), lambda acc, factor: acc * factor)

    return [
        class_weight(prior, class_likelihoods)
        for prior, class_likelihoods in zip(priors.tolist(), likelihoods)
    ]
