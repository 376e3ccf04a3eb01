"""Test fitted models against brute-force reference solutions and held-out data. All posts are synthetic."""

import math
import statistics
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, lit, when

from moodtape import schemas
from moodtape.functions.text import LABELS
from moodtape.learning import (
    consensus,
    direction,
    regimes,
    regression,
    text_models,
    topics,
)
from moodtape.operators.scoring import score_personas, score_sentiment
from moodtape.plans import learning
from moodtape.plans.settings import DIRECTION_CUTOFF
from moodtape.plans.views import Views
from tests.comparing import assert_same_rows, to_records
from tests.rows import (
    time_at,
    coin,
    collect_column,
    make_hit,
    make_reply,
    make_hourly_snapshots_df,
    make_df,
)

SLANG_LABELS = {"wagmi": "positive", "crab": "neutral", "rekt": "negative"}


def test_consensus_matches_reference_em_implementation(spark):
    rng = Random(10)
    panel = ["a", "b", "c", "never asked"]
    votes = {
        f"p{i}": {
            persona: rng.choice(LABELS)
            for persona in rng.sample(panel[:3], rng.randint(1, 3))
        }
        for i in range(60)
    }
    posteriors = {
        post: {
            label: list(post_votes.values()).count(label) / len(post_votes)
            for label in LABELS
        }
        for post, post_votes in votes.items()
    }

    def estimate_likelihood(persona, label, vote):
        weighted_votes = [
            (post_votes[persona], posteriors[post][label])
            for post, post_votes in votes.items()
            if persona in post_votes
        ]
        return (
            1 + sum(weight for observed, weight in weighted_votes if observed == vote)
        ) / (3 + sum(weight for _, weight in weighted_votes))

    def compute_posterior(post_votes):
        priors = {
            label: statistics.fmean(
                posterior[label] for posterior in posteriors.values()
            )
            for label in LABELS
        }
        weights = {
            label: priors[label]
            * math.prod(
                estimate_likelihood(persona, label, vote)
                for persona, vote in post_votes.items()
            )
            for label in LABELS
        }
        return {
            label: weight / sum(weights.values()) for label, weight in weights.items()
        }

    for _ in range(10):
        posteriors = {
            post: compute_posterior(post_votes) for post, post_votes in votes.items()
        }

    replies = [
        make_reply(0, post, persona, vote)
        for post, post_votes in votes.items()
        for persona, vote in post_votes.items()
    ]
    replies += [
        make_reply(1, "unanswered", "a", None),
        make_reply(2, "p0", "retired", "positive"),
    ]
    consensus_df = consensus.estimate_persona_consensus(
        make_df(spark, schemas.PERSONA_REPLIES, replies), panel
    )
    assert_same_rows(
        consensus_df,
        [(post, len(votes[post]), *posteriors[post].values()) for post in votes],
    )


def test_persona_blend_matches_ridge_regression_solution(spark):
    rng = np.random.default_rng(11)
    scores = np.column_stack([rng.uniform(-1, 1, (40, 2)), np.ones(40)])
    returns = 0.05 * scores[:, 1] + rng.normal(0.01, 0.08, 40)
    rows = np.column_stack([scores, returns]).tolist() + [
        [0.5, None, 1.0, 0.1],
        [0.5, 0.5, 1.0, None],
    ]
    schema = "average_sentiment double, bull_avg_score double, flat_avg_score double, forward_return double"

    design_matrix = np.block(
        [[np.ones((40, 1)), scores], [np.zeros((3, 1)), np.eye(3)]]
    )
    weights, *_ = np.linalg.lstsq(
        design_matrix, [*np.clip(returns, -0.1, 0.1), 0, 0, 0], rcond=None
    )
    expected = zip(
        ["intercept", "finbert_baseline", "bull", "flat"], weights.tolist(), [40] * 4
    )
    assert_same_rows(
        regression.persona_blend(make_df(spark, schema, rows), ["bull", "flat"]),
        expected,
    )


def make_slang_posts(spark):
    words = list(SLANG_LABELS) * 40
    rows = [
        make_hit(0, f"{word}{i}", f"so {word} today", created_at=time_at(i))
        for i, word in enumerate(words)
    ]
    return rows, make_df(
        spark,
        schemas.SEARCH_HITS,
        [
            *rows,
            make_hit(0, "blank", None, created_at=time_at(500)),
            make_hit(0, "x", created_at=None),
        ],
    )


def test_classifier_learns_slang_without_label_leakage_and_reloads_for_scoring(
    spark, tmp_path
):
    rows, posts_df = make_slang_posts(spark)
    labels = []
    for row in rows:
        assigned_label = (
            SLANG_LABELS[row["title"].split()[1]].upper()
            if row["created_at"] < time_at(60)
            else "negative"
        )
        labels += [
            (len(labels) + offset, row["post_id"], label)
            for offset, label in enumerate(["neutral", assigned_label, "spam", None])
        ]
    model_path = str(tmp_path / "model")
    result = text_models.learn_sentiment_classifier(
        posts_df, make_df(spark, schemas.POST_LABELS, labels), time_at(60), model_path
    )

    predictions = {
        row["post_id"]: row["predicted"] for row in to_records(result.predictions)
    }
    assert predictions.pop("blank") in LABELS
    assert predictions == {
        row["post_id"]: SLANG_LABELS[row["title"].split()[1]] for row in rows[60:]
    }
    assert result.accuracy == pytest.approx(1 / 3)
    unseen_df = make_df(
        spark, schemas.SEARCH_HITS, [make_hit(0, "new", "totally REKT")]
    )
    assert collect_column(
        score_sentiment(unseen_df, text_models.LearnedClassifier.load(model_path)),
        "sentiment_score",
    ) == [-1]


def test_classifier_beats_majority_class_baseline_on_held_out_posts(spark, small_data):
    rows = to_records(learning.learn_sentiment_classifier(spark, small_data))
    labelled_rows = [row for row in rows if row["label"]]
    baseline_accuracy = max(
        Counter(row["label"] for row in labelled_rows).values()
    ) / len(labelled_rows)
    assert (
        statistics.fmean(row["label"] == row["predicted"] for row in labelled_rows)
        >= baseline_accuracy + 0.2
    )
    assert all(
        row["predicted"] in LABELS and 0 <= row["confidence"] <= 1 for row in rows
    )


def test_learned_judges_distinguish_opposite_personas(spark, tmp_path):
    rows, posts_df = make_slang_posts(spark)
    opposite_labels = dict(zip(LABELS, reversed(LABELS)))
    verdicts = [
        ("blank", "only later", "neutral"),
        (rows[0]["post_id"], "failed", None),
    ]
    for row in rows:
        label = SLANG_LABELS[row["title"].split()[1]]
        verdicts += [
            (row["post_id"], "crowd", label),
            (row["post_id"], "contrarian", opposite_labels[label]),
        ]
    verdicts_df = make_df(
        spark, "post_id string, persona string, sentiment string", verdicts
    )
    result = text_models.learn_persona_judges(
        posts_df, verdicts_df, time_at(90), str(tmp_path / "model")
    )
    assert result.accuracy == {"contrarian": 1.0, "crowd": 1.0}
    assert result.predictions.filter(col("predicted").isin(*LABELS)).count() == 2 * 31

    unseen_df = make_df(
        spark, schemas.SEARCH_HITS, [make_hit(0, "new", "totally REKT")]
    ).withColumn("sentiment", lit("kept"))
    scored_df = score_personas(
        unseen_df,
        text_models.LearnedJudge.load(str(tmp_path / "model")),
        ["crowd", "contrarian"],
    )
    assert_same_rows(
        scored_df.select("sentiment", "crowd_score", "contrarian_score"),
        [("kept", -1, 1)],
    )


def test_learned_judges_beat_per_persona_majority_baseline_on_held_out_posts(
    spark, large_data
):
    rows = to_records(learning.learn_persona_judges(spark, large_data).dropna())
    verdict_counts = Counter((row["persona"], row["verdict"]) for row in rows)
    majority_count = sum(
        max(verdict_counts[persona, label] for label in LABELS)
        for persona in {row["persona"] for row in rows}
    )
    assert (
        statistics.fmean(row["verdict"] == row["predicted"] for row in rows)
        >= majority_count / len(rows) + 0.08
    )


def test_direction_model_learns_synthetic_signal_and_skips_invalid_rows(
    spark, tmp_path
):
    sentiments = Random(13).choices([-0.5, 0.5], k=120)
    closes = np.cumprod(
        [100, *(1 + sentiment / 50 for sentiment in sentiments[:-1])]
    ).tolist()
    mentions = [2] * 120
    closes[10], closes[90], sentiments[95], mentions[100], mentions[105] = (
        0,
        None,
        None,
        0,
        None,
    )
    history_df = make_hourly_snapshots_df(
        spark, close=closes, average_sentiment=sentiments, mentions=mentions
    )
    result = direction.learn_return_direction(
        history_df, time_at(80), str(tmp_path / "model")
    )
    valid_hours = [
        hour for hour in range(80, 119) if hour not in (89, 90, 95, 100, 105)
    ]
    predictions_df = result.predictions.select("hour", "went_up", col("p_up") > 0.5)
    assert_same_rows(
        predictions_df,
        [
            (time_at(hour), sentiments[hour] > 0, sentiments[hour] > 0)
            for hour in valid_hours
        ],
    )


def test_direction_model_beats_chance_without_lookahead_bias(
    spark, tmp_path, small_data
):
    history_df = Views(spark, small_data).history
    perturb_after = DIRECTION_CUTOFF.replace(day=18)
    result = direction.learn_return_direction(
        history_df, DIRECTION_CUTOFF, str(tmp_path / "model")
    )
    rows = to_records(result.predictions)
    up_scores, down_scores = (
        [row["p_up"] for row in rows if row["went_up"] == went_up]
        for went_up in (True, False)
    )
    assert result.area_under_roc == pytest.approx(
        np.greater.outer(up_scores, down_scores).mean(), abs=0.01
    )
    assert result.area_under_roc >= 0.55

    is_future = col("hour") > perturb_after
    perturbed_df = history_df.withColumns(
        {
            name: col(name) * when(is_future, 3).otherwise(1)
            for name in ("close", "mentions")
        }
    )
    perturbed_result = direction.learn_return_direction(
        perturbed_df, DIRECTION_CUTOFF, str(tmp_path / "other")
    )
    assert_same_rows(
        perturbed_result.predictions.filter(~is_future).drop("went_up"),
        result.predictions.filter(~is_future).drop("went_up"),
    )


def test_regime_clusters_are_compact_and_centroids_are_saved(
    spark, tmp_path, small_data
):
    regimes_pdf = (
        regimes.market_regimes(
            Views(spark, small_data).history, str(tmp_path / "centres")
        )
        .drop("hour")
        .toPandas()
    )
    points = regimes_pdf[list(regimes.REGIME_FEATURES)].to_numpy()
    assignments = regimes_pdf["regime"].to_numpy() - 1
    centroids = np.array(
        [points[assignments == regime].mean(axis=0) for regime in range(4)]
    )
    distances = (((points[:, None] - centroids) / points.std(axis=0)) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == assignments).mean() >= 0.95
    assert distances[np.arange(len(assignments)), assignments].mean() <= 0.6 * len(
        regimes.REGIME_FEATURES
    )
    saved_df = spark.read.parquet(str(tmp_path / "centres")).drop("hours")
    assert_same_rows(
        saved_df,
        [
            (regime, *centroid)
            for regime, centroid in enumerate(centroids.tolist(), start=1)
        ],
    )


def test_regime_clustering_ignores_constant_features(spark, tmp_path):
    history_df = make_hourly_snapshots_df(
        spark, close=[5] * 60, average_sentiment=[0.1] * 60, mentions=[0, 9] * 30
    )
    regimes_df = regimes.market_regimes(history_df, str(tmp_path / "centres"))
    assert sorted(collect_column(regimes_df.groupBy("regime").count(), "count")) == [
        18,
        19,
    ]


@pytest.mark.parametrize(
    ("usual_posts", "usual_words", "news_posts"),
    [(70, 6, 30), (2100, 9000, 30), (14, 40, 6)],
    ids=[
        "common subject",
        "rare subject among thousands of words",
        "under forty posts",
    ],
)
def test_burst_is_labelled_with_injected_topic(
    spark, tmp_path, usual_posts, usual_words, news_posts
):
    rng = Random(12)
    baseline_vocabulary = [
        "".join(rng.choices("bcdfghjklmnp", k=7)) for _ in range(usual_words)
    ]
    news_vocabulary = "exploit hacker drained bridge stolen attack".split()

    def make_post(index, hour, vocabulary):
        return make_hit(
            index,
            f"p{index}",
            "vel",
            body=" ".join(rng.choices(vocabulary, k=20)),
            created_at=time_at(hour),
        )

    rows = [make_post(i, i % 70, baseline_vocabulary) for i in range(usual_posts)]
    rows += [make_post(-1 - i, 30, news_vocabulary) for i in range(news_posts)]
    rows += [make_hit(0, f"mute{i}", "🚀", created_at=time_at(99)) for i in range(9)]
    posts_df = make_df(
        spark,
        schemas.SEARCH_HITS,
        [*rows, make_hit(0, "undated", None, created_at=None)],
    )
    catalog_df = make_df(spark, schemas.COINS, [coin("vel", ["$VEL", None])])
    model_path = str(tmp_path / "model")
    news_burst, emoji_burst = to_records(
        topics.burst_topics(
            posts_df,
            make_hourly_snapshots_df(spark, close=[1] * 100),
            catalog_df,
            model_path,
        ).orderBy("hour")
    )
    assert (
        news_burst["hour"],
        set(news_burst["topic_words"]),
        set(news_burst["burst_words"]),
    ) == (time_at(30), set(news_vocabulary), set(news_vocabulary))
    assert news_burst["share"] > 2 * news_burst["usual_share"]
    assert (emoji_burst["hour"], emoji_burst["topic"]) == (time_at(99), None)
    assert len(PipelineModel.load(model_path).stages) == 4
