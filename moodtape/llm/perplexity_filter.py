"""Quality filtering by per-language perplexity thresholds, using a language model trained on trusted text."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exp,
    expr,
    floor,
    lead,
    lit,
    log,
    pmod,
    when,
    xxhash64,
)

from moodtape.llm.kneser_ney import KneserNeyModel
from moodtape.llm.rows import row_key
from moodtape.llm.texts import WORD_PATTERN
from moodtape.operators.joins import broadcast_if_small
from moodtape.session import session_settings
from moodtape.sources.workspace import materialize

# Quantiles come from exact counts over all documents, in log-scale perplexity bins that are 1% wide.
_STEPS_PER_NAT = 100
# Model tasks process a few megabytes at a time, so larger Arrow batches would only waste JVM and Python memory.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def classify_by_perplexity(
    docs: DataFrame,
    labels: DataFrame,
    model_path: str,
    holdout_fraction: float = 0.25,
    default_quantile: float = 0.95,
    passes: int = 2,
) -> DataFrame:
    """Train a model on the documents with ``quality`` 1 in ``labels``, save it, and classify every row of ``docs``.

    ``holdout_fraction`` of the trusted texts is excluded from training, split by hash so that duplicates land in the
    same split. The holdout set and the documents with ``quality`` 0 determine each language's quantile; see
    :func:`apply_quantile_thresholds`. More ``passes`` reduce the scratch space needed for scoring at the cost of
    reading the texts once per pass, and do not change the result.

    Returns ``doc_id``, ``lang``, ``perplexity``, ``keep_quantile``, ``max_perplexity``, ``kept`` and ``row_key``.
    Texts that are null or have no words are never kept, and a null language forms its own group. Rows with a null or
    duplicate ID are each scored on their own text. Null labels are ignored, and an ID with conflicting labels is
    treated as bad. Without trusted text, all perplexities are equal and every row with words is kept. Other columns
    are ignored, and empty input produces empty output.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL")
    valid_labels = materialize(
        valid_labels.groupBy("doc_id").agg(bool_and(col("quality") > 0).alias("good"))
    )
    in_train_split = pmod(xxhash64("text"), lit(1000)) >= 1000 * holdout_fraction
    trusted_ids = broadcast_if_small(valid_labels.filter("good").select("doc_id"))
    train_df = (
        docs.select("doc_id", "text")
        .join(trusted_ids, "doc_id", "left_semi")
        .filter(in_train_split)
    )
    with session_settings(docs.sparkSession, _SMALL_BATCH_CONF):
        perplexities = KneserNeyModel.train(train_df, model_path).perplexities(
            docs.select(row_key(), "text"), passes
        )

    has_words = coalesce(col("text").rlike(WORD_PATTERN), lit(False))
    metadata_df = docs.select(
        "doc_id",
        "lang",
        row_key(),
        in_train_split.alias("trains"),
        has_words.alias("worded"),
    )
    metadata_df = metadata_df.join(valid_labels, "doc_id", "left").withColumn(
        "good", expr("if(good AND trains, NULL, good)")
    )
    classified_df = apply_quantile_thresholds(
        materialize(metadata_df.join(materialize(perplexities), "row_key")),
        default_quantile,
    )
    is_kept = (col("kept") & col("worded")).alias("kept")
    return classified_df.select(
        "doc_id",
        "lang",
        "perplexity",
        "keep_quantile",
        "max_perplexity",
        is_kept,
        "row_key",
    )


def apply_quantile_thresholds(
    scored_df: DataFrame, default_quantile: float
) -> DataFrame:
    """Add ``keep_quantile``, ``max_perplexity`` and ``kept`` to rows with ``lang``, ``perplexity`` and ``good``.

    Each language's threshold is the quantile of all its perplexities that misclassifies the fewest labelled rows
    (non-null ``good``). If several are optimal, the midpoint of their range is used. A language that lacks either good
    or bad examples falls back to ``default_quantile``. Rows tied at the threshold are kept.
    """
    binned_df = scored_df.withColumn("_step", ceil(log("perplexity") * _STEPS_PER_NAT))
    bin_col, is_good = col("_step"), col("good")
    histogram_df = binned_df.groupBy("lang", "_step").agg(
        count("*").alias("all"),
        count_if(is_good).alias("good"),
        count_if(~is_good).alias("bad"),
    )
    lang_window = Window.partitionBy("lang")

    def running_total(col_name: str) -> Column:
        return F.sum(col_name).over(lang_window.orderBy(bin_col))

    def total(col_name: str) -> Column:
        return F.sum(col_name).over(lang_window)

    n_errors = total("good") - running_total("good") + running_total("bad")
    candidates_df = histogram_df.select(
        "lang",
        bin_col,
        coalesce(lead(bin_col).over(lang_window.orderBy(bin_col)) - 1, bin_col).alias(
            "same_until"
        ),
        (running_total("all") / total("all")).alias("quantile"),
        when((total("good") > 0) & (total("bad") > 0), n_errors).alias("errors"),
    )
    candidates_df = candidates_df.withColumn(
        "best", col("errors") == F.min("errors").over(lang_window)
    )
    min_best_bin = F.min(when(col("best"), bin_col))
    max_best_bin = F.max(when(col("best"), col("same_until")))
    default_threshold = F.min(when(col("quantile") >= default_quantile, bin_col)).over(
        lang_window
    )
    tuned_threshold = floor(
        (min_best_bin.over(lang_window) + max_best_bin.over(lang_window)) / 2
    )
    candidates_df = candidates_df.withColumn(
        "_cut", coalesce(tuned_threshold, default_threshold)
    )
    thresholds = candidates_df.filter(bin_col <= col("_cut")).groupBy(
        col("lang").alias("_lang"), "_cut"
    )
    thresholds = broadcast_if_small(
        materialize(thresholds.agg(F.max("quantile").alias("keep_quantile")))
    )
    output_cols = {
        "max_perplexity": exp(col("_cut") / _STEPS_PER_NAT),
        "kept": bin_col <= col("_cut"),
    }
    joined_df = binned_df.join(thresholds, col("lang").eqNullSafe(col("_lang")))
    return joined_df.withColumns(output_cols).drop("_step", "_lang", "_cut")
