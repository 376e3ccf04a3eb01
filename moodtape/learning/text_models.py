"""Sentiment models trained on manually labelled forum posts and on logged persona verdicts.

Both are multinomial logistic regressions on hashed bag-of-words features. They train on posts created before a
cutoff and are evaluated on later posts, whose labels never leak into training.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    format_string,
    lit,
    lower,
    max_by,
    struct,
    transform,
    when,
)

from moodtape import schemas
from moodtape.functions.columns import as_column
from moodtape.functions.text import (
    LABELS,
    compose_text,
    label_score,
    truncate_model_input,
    sign_label,
    words,
)
from moodtape.functions.times import as_utc
from moodtape.learning.logistic import fit_and_save, add_smoothing_examples
from moodtape.operators.scoring import (
    CLASSIFIER_MAX_CHARS,
    JUDGE_MAX_CHARS,
    score_sentiment,
)
from moodtape.sources.workspace import materialize

logger = logging.getLogger(__name__)

HASH_BUCKETS = 1 << 16


@dataclass(frozen=True)
class LearnedClassifier:
    """A trained sentiment model that implements the ``Classifier`` interface."""

    model: LogisticRegressionModel

    @classmethod
    def load(cls, path: str) -> Self:
        """Load the classifier saved at ``path``."""
        return cls(LogisticRegressionModel.load(path))

    @classmethod
    def train(
        cls, df: DataFrame, terms: Column, label_col: str, path: str, hash_buckets: int
    ) -> Self:
        """Train a model to predict ``label_col`` from an array of ``terms``, then save and reload it."""
        examples = materialize(
            df.select(
                (label_score(label_col) + 1.0).alias("label"), terms.alias("_terms")
            )
        )
        smoothed = add_smoothing_examples(
            examples, len(LABELS), _terms=array().cast(schemas.STRING_ARRAY)
        )
        # The L1 penalty zeroes out the many words that carry no sentiment.
        estimator = LogisticRegression(
            family="multinomial", maxIter=20, regParam=0.02, elasticNetParam=0.25
        )
        return cls(
            fit_and_save(estimator, _hash_features(smoothed, hash_buckets), path)
        )

    def classify(self, posts: DataFrame, text: Column) -> DataFrame:
        return self.classify_terms(posts, words(text))

    def classify_terms(self, df: DataFrame, terms: Column) -> DataFrame:
        """Add the predicted ``sentiment`` for an array of terms, and its probability as ``confidence``."""
        terms_df = df.withColumn("_terms", terms).withColumns(
            {"_asked": col("_terms").isNotNull(), "_terms": coalesce("_terms", array())}
        )
        predictions = self.model.transform(
            _hash_features(terms_df, self.model.numFeatures)
        )
        return predictions.select(
            *map(as_column, df.columns),
            when(col("_asked"), sign_label(col("prediction") - 1)).alias("sentiment"),
            when(col("_asked"), array_max(vector_to_array("probability"))).alias(
                "confidence"
            ),
        )


@dataclass(frozen=True)
class LearnedJudge:
    """A model distilled from persona verdicts that implements the ``Judge`` interface."""

    classifier: LearnedClassifier

    @classmethod
    def load(cls, path: str) -> Self:
        """Load the judge saved at ``path``."""
        return cls(LearnedClassifier.load(path))

    def judge(
        self, posts: DataFrame, text: Column, personas: Sequence[str]
    ) -> DataFrame:
        # Pack the post's columns into a struct so that an existing sentiment column is not overwritten.
        df = posts.select(
            struct("*").alias("post"),
            words(text).alias("words"),
            array().alias("replies"),
        )
        for persona in personas:
            classified = self.classifier.classify_terms(
                df, _persona_feature_terms(lit(persona))
            )
            df = classified.select(
                "post", "words", concat("replies", array(_reply())).alias("replies")
            )
        return df.select("post.*", "replies")

    def ask(self, requests: DataFrame) -> DataFrame:
        df = requests.select(struct("*").alias("request"), words("text").alias("words"))
        classified = self.classifier.classify_terms(
            df, _persona_feature_terms(col("request.persona"))
        )
        return classified.select("request.*", _reply().alias("reply"))


def _reply() -> Column:
    reasoning = format_string(
        "Learned from earlier verdicts, with confidence %.2f.", "confidence"
    )
    return struct("sentiment", reasoning.alias("reasoning"))


def _persona_feature_terms(persona: Column) -> Column:
    """Build the feature terms: a persona indicator, the shared ``words``, and a persona-prefixed copy of each word."""
    prefix = concat(persona, lit(":"))
    return concat(
        array(prefix), "words", transform("words", lambda word: concat(prefix, word))
    )


def _hash_features(df: DataFrame, hash_buckets: int) -> DataFrame:
    return HashingTF(
        inputCol="_terms", outputCol="features", numFeatures=hash_buckets, binary=True
    ).transform(df)


@dataclass(frozen=True)
class ClassifierTrainingResult:
    """The reloaded classifier, its predictions for the held-out posts, and its accuracy on the labelled ones."""

    classifier: LearnedClassifier
    predictions: DataFrame
    accuracy: float | None


@dataclass(frozen=True)
class JudgeTrainingResult:
    """The reloaded judge, its predictions for the held-out posts, and its accuracy on each persona's verdicts."""

    judge: LearnedJudge
    predictions: DataFrame
    accuracy: Mapping[str, float | None]


def learn_sentiment_classifier(
    posts: DataFrame,
    labels: DataFrame,
    cutoff: datetime,
    model_path: str,
    hash_buckets: int = HASH_BUCKETS,
) -> ClassifierTrainingResult:
    """Train a classifier on each post's latest valid manual label. ``posts`` must have one row per post."""
    valid_labels = labels.withColumn("label", lower("label")).filter(
        col("label").isin(*LABELS)
    )
    latest_labels = valid_labels.groupBy("post_id").agg(
        max_by("label", "label_id").alias("label")
    )
    labelled = materialize(
        posts.select("post_id", "created_at", "title", "body").join(
            latest_labels, "post_id", "left"
        )
    )
    is_before_cutoff = col("created_at") < as_utc(cutoff)

    terms = words(truncate_model_input(compose_text(), CLASSIFIER_MAX_CHARS))
    train_df = labelled.filter(is_before_cutoff & col("label").isNotNull())
    classifier = LearnedClassifier.train(
        train_df, terms, "label", model_path, hash_buckets
    )

    scored = score_sentiment(labelled.filter(~is_before_cutoff), classifier)
    predictions = materialize(
        scored.select(
            "post_id", "label", col("sentiment").alias("predicted"), "confidence"
        )
    )
    accuracy = predictions.agg(_accuracy("label")).first()[0]
    logger.info("Held-out accuracy of the sentiment classifier: %s", accuracy)
    return ClassifierTrainingResult(classifier, predictions, accuracy)


def learn_persona_judges(
    posts: DataFrame,
    verdicts: DataFrame,
    cutoff: datetime,
    model_path: str,
    hash_buckets: int = HASH_BUCKETS,
) -> JudgeTrainingResult:
    """Train one model on all personas' verdicts, and score each held-out post for every persona seen in training.

    A single model, rather than one per persona, lets the personas share weights where they agree.
    """
    distinct_words = array_distinct(
        words(truncate_model_input(compose_text(), JUDGE_MAX_CHARS))
    )
    post_words = materialize(
        posts.select("post_id", "created_at", distinct_words.alias("words"))
    )
    valid_verdicts = materialize(
        verdicts.select(
            "post_id", "persona", col("sentiment").alias("verdict")
        ).dropna()
    )
    is_before_cutoff = col("created_at") < as_utc(cutoff)

    terms = _persona_feature_terms(col("persona"))
    train_df = post_words.filter(is_before_cutoff).join(valid_verdicts, "post_id")
    classifier = LearnedClassifier.train(
        train_df, terms, "verdict", model_path, hash_buckets
    )

    personas = train_df.agg(collect_set("persona")).first()[0]
    test_df = post_words.filter(~is_before_cutoff).withColumn(
        "persona", explode(lit(sorted(personas)).cast(schemas.STRING_ARRAY))
    )
    predictions = materialize(
        classifier.classify_terms(test_df, terms)
        .join(valid_verdicts, ["post_id", "persona"], "left")
        .select("post_id", "persona", "verdict", col("sentiment").alias("predicted"))
    )
    accuracy = dict(
        sorted(predictions.groupBy("persona").agg(_accuracy("verdict")).collect())
    )
    logger.info("Held-out accuracy per persona: %s", accuracy)
    return JudgeTrainingResult(LearnedJudge(classifier), predictions, accuracy)


def _accuracy(label_col: str) -> Column:
    return avg((col("predicted") == col(label_col)).cast("double"))
