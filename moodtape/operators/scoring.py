"""Score posts with a sentiment classifier and with a panel of personas."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    lit,
    lower,
    sha2,
    struct,
    when,
)

from moodtape.defaults import PERSONA_KEYS
from moodtape.functions.columns import as_column
from moodtape.functions.text import (
    LABELS,
    compose_text,
    label_score,
    truncate_model_input,
    score_spread,
    sign_label,
)
from moodtape.models.classifiers import Classifier, CachingClassifier
from moodtape.models.inference import text_digest
from moodtape.models.judges import Judge
from moodtape.operators.posts import coin_posts, hit_precedence

# Maximum input length for each model type, in code points.
CLASSIFIER_MAX_CHARS = 512
JUDGE_MAX_CHARS = 2000


def score_sentiment(
    posts: DataFrame,
    classifier: Classifier,
    max_chars: int | None = CLASSIFIER_MAX_CHARS,
) -> DataFrame:
    """Add each post's full ``text`` and its ``sentiment``, ``confidence`` and ``sentiment_score``.

    Model input is truncated to ``max_chars``; pass ``None`` to disable truncation. Posts that fail inference
    are kept with null results. Labels are matched case-insensitively, and unrecognized ones score null.
    """
    classified = classifier.classify(
        posts.withColumn("text", compose_text()),
        truncate_model_input(col("text"), max_chars),
    )
    return classified.withColumn("sentiment_score", label_score("sentiment"))


def score_current_posts(hits: DataFrame, classifier: Classifier) -> DataFrame:
    """Score the latest hit per coin and post like :func:`score_sentiment`, omitting the text from the output.

    Text is truncated before deduplication to reduce shuffle size.
    """
    truncated = hits.withColumn(
        "text", truncate_model_input(compose_text(), CLASSIFIER_MAX_CHARS)
    ).drop("title", "body")
    classified = classifier.classify(coin_posts(truncated), col("text")).drop("text")
    return classified.withColumn("sentiment_score", label_score("sentiment"))


def make_caching_classifier(
    classifier: Classifier, scored_posts: DataFrame
) -> Classifier:
    """Wrap ``classifier`` to reuse results from ``scored_posts`` when the model input is unchanged."""
    input_digest = text_digest(truncate_model_input(col("text"), CLASSIFIER_MAX_CHARS))
    return CachingClassifier(
        classifier, scored_posts.withColumn("text_digest", input_digest)
    )


def classification_failed() -> Column:
    """Return whether a scored post has no valid label. Zero-filled hours would make a failing model look neutral."""
    return col("sentiment_score").isNull()


def persona_score(persona: str) -> Column:
    """Return the score column for ``persona``."""
    return as_column(f"{persona}_score")


def persona_columns(personas: Sequence[str] = PERSONA_KEYS) -> list[str]:
    """Return the names of the columns that :func:`score_personas` adds."""
    names = [
        f"{persona}_{suffix}"
        for persona in personas
        for suffix in ("sentiment", "score", "reasoning")
    ]
    return [*names, "persona_divergence"]


def score_personas(
    posts: DataFrame,
    judge: Judge,
    personas: Sequence[str] = PERSONA_KEYS,
    max_chars: int | None = JUDGE_MAX_CHARS,
) -> DataFrame:
    """Add each persona's sentiment, score and reasoning, and the overall ``persona_divergence``.

    Divergence is the highest score minus the lowest. If a persona fails, its three columns and the
    divergence are null. Judge input is truncated to ``max_chars``; pass ``None`` to disable truncation.
    """
    columns = {}
    for index, persona in enumerate(personas):
        reply = get("replies", index)
        columns[f"{persona}_sentiment"] = reply["sentiment"]
        columns[f"{persona}_score"] = label_score(reply["sentiment"])
        columns[f"{persona}_reasoning"] = reply["reasoning"]
    judged = (
        judge.judge(posts, truncate_model_input(compose_text(), max_chars), personas)
        .withColumns(columns)
        .drop("replies")
    )
    return judged.withColumn(
        "persona_divergence", score_spread(array(*map(persona_score, personas)))
    )


def rescore_changed(
    stored_scores: DataFrame, hits: DataFrame, classifier: Classifier
) -> DataFrame:
    """Return the rows to upsert into the score table for a batch of hits.

    The table stores a digest of the classifier input. Only new posts and posts whose digest changed are
    classified and have ``times_scored`` incremented; the others keep their stored result.
    """
    model_input = truncate_model_input(compose_text(), CLASSIFIER_MAX_CHARS)
    old_fields = [
        hit_precedence().alias("precedence"),
        "text_digest",
        "sentiment",
        "confidence",
        "times_scored",
    ]
    old = col("old")
    upserts = (
        coin_posts(hits)
        .join(
            stored_scores.select("coin", "post_id", struct(*old_fields).alias("old")),
            ["coin", "post_id"],
            "left",
        )
        .filter(old.isNull() | (hit_precedence() > old["precedence"]))
        .withColumn("text_digest", sha2(model_input, 256))
    )
    text_changed = ~col("text_digest").eqNullSafe(old["text_digest"])
    results = {
        name: when(text_changed, col(name)).otherwise(old[name])
        for name in ("sentiment", "confidence")
    }
    return (
        classifier.classify(upserts, when(text_changed, model_input))
        .withColumns(
            {
                **results,
                "times_scored": coalesce(old["times_scored"], lit(0))
                + text_changed.cast("int"),
            }
        )
        .withColumn("sentiment_score", label_score("sentiment"))
        .select(*stored_scores.columns)
    )


def classifier_confusion(scored_posts: DataFrame, labels: DataFrame) -> DataFrame:
    """Count ground-truth labels by ``actual`` and ``predicted`` sentiment, with the classifier's mean confidence.

    ``scored_posts`` must have one row per post. Every label that matches a post is counted, with invalid
    labels grouped as ``unknown``. ``share`` is the fraction of all labels with the same ``actual``.
    """
    actual = when(lower("label").isin(*LABELS), lower("label")).otherwise("unknown")
    predicted = coalesce(sign_label(col("sentiment_score")), lit("failed"))
    label_counts = labels.groupBy("post_id", actual.alias("actual")).count()
    return (
        scored_posts.join(label_counts, "post_id")
        .groupBy("actual", predicted.alias("predicted"))
        .agg(
            F.sum("count").alias("labels"),
            F.sum(col("count") * col("confidence")).alias("confidence"),
        )
        .select(
            "actual",
            "predicted",
            "labels",
            (col("labels") / F.sum("labels").over(Window.partitionBy("actual"))).alias(
                "share"
            ),
            (col("confidence") / col("labels")).alias("average_confidence"),
        )
    )
