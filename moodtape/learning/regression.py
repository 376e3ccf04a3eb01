"""Linear models of the forward return, solved in closed form from moments computed in a single aggregation."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lit, stddev_pop, try_divide, when

from moodtape import schemas
from moodtape.defaults import PERSONA_KEYS
from moodtape.functions.columns import as_column
from moodtape.functions.numbers import clamp
from moodtape.functions.statistics import pearson
from moodtape.operators.backtest import (
    NEXT_RETURN_STEP,
    has_min_mentions,
    source_columns,
    with_samples,
)
from moodtape.operators.series import SeriesStep, apply_series_steps
from moodtape.sources.literals import literal_dataframe

_WEIGHTS_SCHEMA = schemas.build_schema(
    source=schemas.STRING, weight=schemas.DOUBLE, sample_size=schemas.LONG
)


def persona_blend(
    hourly_df: DataFrame,
    personas: Sequence[str] = PERSONA_KEYS,
    penalty: float = 1.0,
    max_abs_return: float = 0.1,
) -> DataFrame:
    """Fit a ridge regression of the forward return on the hourly mean scores of the classifier and each persona.

    ``hourly_df`` must contain ``forward_return`` and every source column. Rows without nulls are pooled across
    coins, and the return is clamped to +/- ``max_abs_return``. The ``intercept`` is not penalised.
    """
    sources = source_columns(personas)
    terms = [
        lit(1.0),
        *map(as_column, sources.values()),
        clamp("forward_return", max_abs_return),
    ]
    samples = hourly_df.select(
        *(term.alias(f"term_{index}") for index, term in enumerate(terms))
    ).dropna()
    index_pairs = list(combinations_with_replacement(range(len(terms)), 2))
    sums = samples.agg(
        *(
            F.sum(col(f"term_{row}") * col(f"term_{column}"))
            for row, column in index_pairs
        )
    ).first()

    moments = np.zeros((len(terms), len(terms)))
    for (row, column), total in zip(index_pairs, sums):
        moments[row, column] = moments[column, row] = total or 0.0
    sample_size = int(moments[0, 0])
    names = ["intercept", *sources]
    weights = [None] * len(names)
    if sample_size:
        ridge = np.diag([0.0] + [penalty] * len(sources))
        weights = np.linalg.solve(moments[:-1, :-1] + ridge, moments[:-1, -1]).tolist()
    rows = [
        {"source": name, "weight": weight, "sample_size": sample_size}
        for name, weight in zip(names, weights)
    ]
    return literal_dataframe(hourly_df.sparkSession, rows, _WEIGHTS_SCHEMA)


def sentiment_added_value(
    history: DataFrame, min_samples: int = 10, max_collinearity: float = 0.9999
) -> DataFrame:
    """Fit a least-squares regression of the forward return on the lagged return and sentiment for each coin.

    ``added_r2`` is the share of variance that sentiment explains beyond the lagged return. The results are null
    if there are too few samples, a series is constant, or the two predictors are collinear.
    """

    def add_returns(hours: DataFrame, window: WindowSpec) -> DataFrame:
        return NEXT_RETURN_STEP.apply(hours, window).withColumn(
            "last_move", lag("forward_return").over(window)
        )

    returns = apply_series_steps(history, SeriesStep(add_returns, before=1, after=1))
    samples = with_samples(
        returns, "average_sentiment", has_min_mentions() & col("last_move").isNotNull()
    )
    sentiment = col("sample_score")
    target = col("sample_return")
    momentum = when(sentiment.isNotNull(), col("last_move"))
    moments = samples.groupBy("coin").agg(
        count(sentiment).alias("sample_size"),
        pearson(momentum, sentiment).alias("overlap"),
        pearson(momentum, target).alias("by_momentum"),
        pearson(sentiment, target).alias("by_mood"),
        try_divide(stddev_pop(target), stddev_pop(momentum)).alias("momentum_scale"),
        try_divide(stddev_pop(target), stddev_pop(sentiment)).alias("mood_scale"),
    )

    predictor_corr = col("overlap")
    momentum_corr = col("by_momentum")
    sentiment_corr = col("by_mood")
    is_solvable = (col("sample_size") >= min_samples) & (
        F.abs(predictor_corr) <= max_collinearity
    )
    determinant = when(is_solvable, 1 - predictor_corr * predictor_corr)
    partial_cov = sentiment_corr - predictor_corr * momentum_corr
    return moments.select(
        "coin",
        "sample_size",
        (
            (momentum_corr - predictor_corr * sentiment_corr)
            / determinant
            * col("momentum_scale")
        ).alias("momentum_weight"),
        (partial_cov / determinant * col("mood_scale")).alias("sentiment_weight"),
        (partial_cov * partial_cov / determinant).alias("added_r2"),
    )
