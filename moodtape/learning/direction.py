"""Predict the direction of a coin's next return from sentiment, mentions and past prices."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    get,
    lag,
    lead,
    lit,
    log1p,
)

from moodtape.functions.numbers import clamp, relative_change
from moodtape.functions.times import as_utc
from moodtape.learning.logistic import fit_and_save, add_smoothing_examples
from moodtape.operators.backtest import NEXT_RETURN_STEP, has_min_mentions
from moodtape.operators.series import SeriesStep, apply_series_steps
from moodtape.operators.signals import divergence_step
from moodtape.sources.workspace import materialize

logger = logging.getLogger(__name__)

# Trading halts and relistings produce extreme returns, which would otherwise dominate a linear model.
_MAX_ABS_RETURN = 0.1


@dataclass(frozen=True)
class DirectionTrainingResult:
    """Predictions for the held-out hours and their ROC AUC, which is ``None`` if the test set is empty."""

    predictions: DataFrame
    area_under_roc: float | None


def learn_return_direction(
    history: DataFrame, cutoff: datetime, model_path: str
) -> DirectionTrainingResult:
    """Fit one logistic regression across all coins and predict ``p_up`` for every sample at or after ``cutoff``.

    To avoid look-ahead bias, training uses only hours whose outcome was known before the cutoff,
    and no feature uses data from after its own hour.
    """

    def add_lag_lead_columns(hours: DataFrame, window: WindowSpec) -> DataFrame:
        return hours.withColumns(
            {
                "settled_at": lead("hour").over(window),
                "last_move": relative_change(lag("close").over(window), "close"),
                "last_sentiment": lag("average_sentiment").over(window),
            }
        )

    steps = [
        NEXT_RETURN_STEP,
        divergence_step(),
        SeriesStep(add_lag_lead_columns, before=1, after=1),
    ]
    features = _feature_columns()
    went_up = (col("forward_return") > 0).alias("went_up")
    samples = materialize(
        apply_series_steps(history, *steps)
        .filter(has_min_mentions())
        .dropna(subset=["average_sentiment", "forward_return"])
        .select("coin", "hour", "settled_at", went_up, array(*features).alias("inputs"))
    ).withColumns(
        {"label": col("went_up").cast("double"), "features": array_to_vector("inputs")}
    )

    zero_vector = array_to_vector(array_repeat(lit(0.0), len(features)))
    train_df = add_smoothing_examples(
        samples.filter(col("settled_at") < as_utc(cutoff)), 2, features=zero_vector
    )
    model = fit_and_save(
        LogisticRegression(maxIter=25, regParam=0.01), train_df, model_path
    )

    predictions = model.transform(samples.filter(col("hour") >= as_utc(cutoff)))
    auc = (
        None
        if predictions.isEmpty()
        else BinaryClassificationEvaluator().evaluate(predictions)
    )
    logger.info("Held-out area under the ROC curve: %s", auc)
    p_up = get(vector_to_array("probability"), 1).alias("p_up")
    return DirectionTrainingResult(
        predictions.select("coin", "hour", "went_up", p_up), auc
    )


def _feature_columns() -> list[Column]:
    sentiment = col("average_sentiment")
    log_mentions = log1p("mentions")
    lagged = [
        col("last_sentiment"),
        clamp("last_move", _MAX_ABS_RETURN),
        clamp("price_trend", _MAX_ABS_RETURN),
    ]
    return [
        sentiment,
        log_mentions,
        sentiment * log_mentions,
        *(coalesce(value, lit(0.0)) for value in lagged),
    ]
