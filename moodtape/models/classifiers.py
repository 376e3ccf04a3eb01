"""Sentiment classifiers: a lexicon classifier that runs in the JVM, and an adapter for any Python model."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol, Self

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, pandas_udf, size, struct, when

from moodtape.functions.columns import as_column
from moodtape.functions.text import sign_label, sum_word_weights, words
from moodtape.models.inference import WorkerLocal, infer_distinct_texts, text_digest
from moodtape.sources.tables import collect_config_rows


class Classifier(Protocol):
    """Interface for sentiment classifiers."""

    def classify(self, posts: DataFrame, text: Column) -> DataFrame:
        """Add ``sentiment`` and ``confidence``. Both are null where ``text`` is null or the model fails."""


@dataclass(frozen=True)
class LexiconClassifier:
    """Classifies a text by summing its word weights. The sign sets the label and the magnitude sets the confidence.

    A text with no words gets null results. The weights are embedded in the query plan, so store a very large
    lexicon in a file and load it with a :class:`PythonClassifier` instead.
    """

    weights: Mapping[str, int]

    @classmethod
    def from_table(cls, lexicon: DataFrame, max_words: int = 100_000) -> Self:
        """Build a classifier from a table of ``word`` and ``weight``. Raises if it exceeds ``max_words`` rows."""
        return cls(
            {
                row.word: row.weight
                for row in collect_config_rows(lexicon, max_words, "The lexicon")
            }
        )

    def classify(self, posts: DataFrame, text: Column) -> DataFrame:
        total = col("_total")
        confidence = (F.abs(total) + 1) / (F.abs(total) + 2)
        return (
            posts.withColumn("_words", words(text))
            .withColumn(
                "_total",
                when(size("_words") > 0, sum_word_weights("_words", self.weights)),
            )
            .withColumns({"sentiment": sign_label(total), "confidence": confidence})
            .drop("_words", "_total")
        )


@dataclass(frozen=True)
class PythonClassifier:
    """Runs a user-supplied model on the executors, once per distinct text.

    ``load_model`` is called once per Python worker that receives data; if it raises, the job fails. It returns a
    function that maps a text to ``(label, confidence)`` or, with a ``batch_size``, a list of texts to a list of those.
    An exception in that function affects only the text that caused it: a failed batch is retried one text at a time.

    Spark sizes partitions by bytes. For a slow model, increase ``tasks`` to make task retries cheaper.
    """

    load_model: Callable[[], Callable]
    batch_size: int | None = None
    tasks: int | None = None

    @cached_property
    def _model(self) -> WorkerLocal:
        return WorkerLocal(self.load_model)

    def classify(self, posts: DataFrame, text: Column) -> DataFrame:
        def predict(texts: DataFrame) -> DataFrame:
            partitioned = (
                texts.repartition(self.tasks, "_text") if self.tasks else texts
            )
            predictions = partitioned.withColumn(
                "_answer", _classifier_udf(self._model, self.batch_size)("_text")
            )
            return predictions.select("*", "_answer.*").drop("_answer")

        return infer_distinct_texts(posts, text, predict)


@dataclass(frozen=True)
class CachingClassifier:
    """Reuses cached results and runs ``classifier`` only on new, edited or previously failed posts.

    ``earlier`` holds that classifier's past results: ``post_id``, ``text_digest``, ``sentiment`` and ``confidence``.
    """

    classifier: Classifier
    earlier: DataFrame

    def classify(self, posts: DataFrame, text: Column) -> DataFrame:
        result_columns = ("sentiment", "confidence")
        cached = col("_known")
        successful = self.earlier.filter("sentiment IS NOT NULL").withColumnRenamed(
            "text_digest", "_seen"
        )
        cache = successful.groupBy("post_id", "_seen").agg(
            F.max(struct(*result_columns)).alias("_known")
        )
        joined = posts.withColumn("_seen", text_digest(text)).join(
            cache, ["post_id", "_seen"], "left"
        )
        classified = self.classifier.classify(joined, when(cached.isNull(), text))
        merged = (
            coalesce(cached[name], col(name)).alias(name) for name in result_columns
        )
        return classified.select(*map(as_column, posts.columns), *merged)


def _classifier_udf(
    worker_model: WorkerLocal, batch_size: int | None
) -> Callable[[str], Column]:
    null_result = (None, None)

    def classify_batch(model: Callable, texts: list[str]) -> list[tuple]:
        try:
            predictions = model(texts) if batch_size else [model(texts[0])]
            return [
                (
                    None if label is None else str(label),
                    None if confidence is None else float(confidence),
                )
                for _, (label, confidence) in zip(texts, predictions, strict=True)
            ]
        except Exception:
            return (
                [null_result]
                if len(texts) == 1
                else [classify_batch(model, [text])[0] for text in texts]
            )

    @pandas_udf("sentiment string, confidence double")
    def classify(chunks: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for chunk in chunks:
            model = worker_model.get()
            texts, step = chunk.dropna().unique().tolist(), batch_size or 1
            batches = (
                texts[start : start + step] for start in range(0, len(texts), step)
            )
            results = {
                text: result
                for batch in batches
                for text, result in zip(batch, classify_batch(model, batch))
            }
            yield pd.DataFrame(
                [results.get(text, null_result) for text in chunk],
                columns=["sentiment", "confidence"],
            )

    return classify.asNondeterministic()
