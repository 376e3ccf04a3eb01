"""Helpers for fitting and saving MLlib logistic regression models."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


def add_smoothing_examples(
    examples: DataFrame, num_classes: int, **default_features: Column
) -> DataFrame:
    """Apply add-one smoothing by appending one uninformative example per ``label``, built from ``default_features``.

    This guarantees that every class is present, so the model can be fitted even if the data has few or none of them.
    """
    prior = examples.sparkSession.range(num_classes, numPartitions=1).select(
        col("id").cast("double").alias("label")
    )
    return examples.select("label", *default_features).unionByName(
        prior.withColumns(default_features)
    )


def fit_and_save(
    estimator: LogisticRegression, examples: DataFrame, path: str
) -> LogisticRegressionModel:
    """Fit on ``features`` and ``label``, save the model to the new directory ``path`` and return the reloaded model."""
    estimator.fit(examples).save(path)
    return LogisticRegressionModel.load(path)
