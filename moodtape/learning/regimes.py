"""Cluster hourly data across all coins into market regimes by sentiment, mention volume and price trend."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop, when

from moodtape.functions.numbers import clamp
from moodtape.functions.statistics import is_non_constant
from moodtape.operators.signals import flag_signals
from moodtape.sources.outputs import save_table
from moodtape.sources.workspace import materialize

REGIME_FEATURES = ("average_sentiment", "mentions_zscore", "price_trend")


def market_regimes(
    history: DataFrame,
    centroids_path: str,
    num_regimes: int = 4,
    max_trend: float = 0.1,
) -> DataFrame:
    """Assign a 1-based k-means ``regime`` to each hour in which all ``REGIME_FEATURES`` are present.

    The price trend is clamped to +/- ``max_trend``. Cluster centroids, in the original units, and cluster
    sizes are saved as a table at ``centroids_path``.
    """
    clamped = flag_signals(history).withColumn(
        "price_trend", clamp("price_trend", max_trend)
    )
    clustered = _assign_clusters(
        materialize(clamped.select("coin", "hour", *REGIME_FEATURES).dropna()),
        num_regimes,
    )
    means = [avg(name).alias(name) for name in REGIME_FEATURES]
    save_table(
        clustered.groupBy("regime").agg(count("*").alias("hours"), *means),
        centroids_path,
    )
    return clustered


def _assign_clusters(points: DataFrame, num_regimes: int) -> DataFrame:
    """Run k-means on features scaled to unit standard deviation, ignoring constant features."""
    stddevs = [
        when(is_non_constant(col(name)), stddev_pop(name)).alias(name)
        for name in REGIME_FEATURES
    ]
    summary = points.agg(count("*").alias("points"), *stddevs).first()
    if not summary.points:
        return points.withColumn("regime", lit(1))
    scaled = [
        col(name) / summary[name] if summary[name] else lit(0.0)
        for name in REGIME_FEATURES
    ]
    features_df = points.withColumn("features", array_to_vector(array(*scaled)))
    model = KMeans(k=num_regimes, seed=0, maxIter=50, tol=0.01).fit(features_df)
    return model.transform(features_df).select(
        *points.columns, (col("prediction") + 1).alias("regime")
    )
