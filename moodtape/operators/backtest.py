"""Backtest hourly sentiment as a predictor of forward returns."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, lit, row_number, when

from moodtape.defaults import PERSONA_KEYS
from moodtape.functions.columns import ColumnOrName, as_column, explode_cases
from moodtape.functions.numbers import finite_or_null, relative_change
from moodtape.functions.statistics import prediction_metrics
from moodtape.operators.series import SeriesStep, apply_series_steps

# Source name for the classifier's hourly mean sentiment.
BASELINE_SOURCE = "finbert_baseline"


def validate_horizon(horizon: int) -> None:
    """Raise ``ValueError`` if ``horizon`` is less than 1."""
    if horizon < 1:
        raise ValueError(f"horizon must be at least 1, not {horizon}")


def forward_returns_step(horizons: Mapping[str, int]) -> SeriesStep:
    """Build a step that adds one forward return per entry of ``horizons``, which maps column names to row offsets."""
    for horizon in horizons.values():
        validate_horizon(horizon)

    def add_returns(hours: DataFrame, window: WindowSpec) -> DataFrame:
        close = finite_or_null("close")
        return hours.withColumns(
            {
                name: relative_change(close, lead(close, offset).over(window))
                for name, offset in horizons.items()
            }
        )

    return SeriesStep(add_returns, after=max(horizons.values()))


NEXT_RETURN_STEP = forward_returns_step({"forward_return": 1})


def forward_return(hours: DataFrame, horizon: int = 1) -> DataFrame:
    """Add ``forward_return``, the relative change from each close to the coin's close ``horizon`` rows later.

    Offsets are row-based, so a return can span a gap. It is null if either close is missing or the first is zero.
    """
    return apply_series_steps(hours, forward_returns_step({"forward_return": horizon}))


def with_forward_returns(hours: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Add a ``return_<horizon>`` column for each horizon, computed as in :func:`forward_return`."""
    return apply_series_steps(
        hours,
        forward_returns_step({f"return_{horizon}": horizon for horizon in horizons}),
    )


def has_min_mentions(minimum: int | Column = 1) -> Column:
    """Return whether an hour has at least ``minimum`` mentions, treating null as zero."""
    return coalesce("mentions", lit(0)) >= minimum


def with_samples(
    df: DataFrame,
    score: ColumnOrName,
    eligible: Column,
    outcome: ColumnOrName = "forward_return",
) -> DataFrame:
    """Add ``sample_score`` and ``sample_return``, both null unless the row is eligible and has both values."""
    score = finite_or_null(score)
    outcome = as_column(outcome)
    is_sample = eligible & score.isNotNull() & outcome.isNotNull()
    return df.withColumns(
        {
            "sample_score": when(is_sample, score),
            "sample_return": when(is_sample, outcome),
        }
    )


def baseline_samples(
    hours: DataFrame, horizon: int = 1, min_mentions: int = 1
) -> DataFrame:
    """Apply :func:`with_samples` to the classifier's sentiment. Returns are computed before the mention threshold."""
    return with_samples(
        forward_return(hours, horizon),
        "average_sentiment",
        has_min_mentions(min_mentions),
    )


def backtest_aggregates() -> list[Column]:
    """Return the ``correlation``, ``hit_rate`` and ``sample_size`` aggregates for :func:`with_samples` output."""
    return prediction_metrics(col("sample_score"), col("sample_return"))


def source_columns(personas: Sequence[str]) -> dict[str, str]:
    """Map each source name to its hourly score column."""
    return {BASELINE_SOURCE: "average_sentiment"} | {
        persona: f"{persona}_avg_score" for persona in personas
    }


def backtest_sources(
    hours: DataFrame,
    persona_hours: DataFrame | None = None,
    horizon: int = 1,
    min_mentions: int = 1,
    personas: Sequence[str] = PERSONA_KEYS,
) -> DataFrame:
    """Measure how well each source's hourly score predicts the forward return, one row per coin and source.

    The classifier is reported for every coin in ``hours``, even without samples. Personas are also reported
    for those coins that have a row in ``persona_hours``, the table of hourly persona means. A source whose
    score column is missing has no samples.
    """
    if persona_hours is None:
        samples = baseline_samples(
            _with_missing_score_columns(hours, ["average_sentiment"]),
            horizon,
            min_mentions,
        )
        return samples.groupBy("coin", lit(BASELINE_SOURCE).alias("source")).agg(
            *backtest_aggregates()
        )

    # The full outer join keeps persona hours that have no bar: they yield no sample but mark the coin as judged.
    returns = forward_return(hours, horizon).withColumn("priced", lit(True))
    persona_scores = persona_hours.drop("mentions").withColumn("judged", lit(True))
    columns = source_columns(personas)
    sources = explode_cases(
        {"source": source, "score": as_column(name)} for source, name in columns.items()
    )
    joined = _with_missing_score_columns(
        returns.join(persona_scores, ["coin", "hour"], "full"), columns.values()
    )
    scores = joined.select(
        "coin", "priced", "judged", "mentions", "forward_return", sources
    )
    is_reported = F.max("priced") & (
        F.max("judged") | (col("source") == BASELINE_SOURCE)
    )
    return (
        with_samples(scores, "score", has_min_mentions(min_mentions))
        .groupBy("coin", "source")
        .agg(*backtest_aggregates(), is_reported.alias("reported"))
        .filter("reported")
        .drop("reported")
    )


def _with_missing_score_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    return df.withColumns(
        {name: lit(None).cast("double") for name in names if name not in df.columns}
    )


def rank_sources(results: DataFrame) -> DataFrame:
    """Add each source's ``position`` within its coin: highest correlation first, nulls last, ties by name.

    Correlations are rounded to nine decimals so that floating-point summation order cannot break a tie.
    """
    window = Window.partitionBy("coin").orderBy(
        F.round("correlation", 9).desc_nulls_last(), "source"
    )
    return results.withColumn("position", row_number().over(window))
