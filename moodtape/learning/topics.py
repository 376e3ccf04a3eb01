"""Cluster posts into topics and identify the dominant topic of each burst of mentions."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_repeat,
    asc,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    flatten,
    lit,
    log,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    try_divide,
)

from moodtape.functions.text import compose_text
from moodtape.operators.hourly import count_mentions_per_bar, with_hour
from moodtape.operators.posts import forum_posts
from moodtape.operators.ranking import first_row_per_key, top_n_per_key
from moodtape.operators.signals import volume_bursts
from moodtape.sources.workspace import materialize

_TOPIC_NAME_LENGTH = 6
# A word after an article or possessive tends to indicate the post's subject rather than its sentiment.
_SUBJECT_PATTERN = r"\b(?:an?|the|this|that|my|your|his|her|its|our|their) (\p{L}+)"
_SUBJECT_WEIGHT = 3


def burst_topics(
    posts: DataFrame,
    bars: DataFrame,
    catalog: DataFrame,
    path: str,
    num_topics: int = 24,
    hash_buckets: int = 1 << 15,
) -> DataFrame:
    """Return one row per burst hour, with the ``topic`` most over-represented relative to the coin's baseline.

    Topics are cosine k-means clusters of hashed TF-IDF vectors, with English stop words removed and no document
    frequency cutoffs. A post that mentions several coins counts once. The model is saved to ``path``.

    ``share`` is the fraction of the hour's posts in the topic, and ``usual_share`` the fraction of all the coin's
    posts. ``topic_words`` and ``burst_words`` are the most distinctive words of the topic and of the hour, excluding
    coin names. All are null if the hour's posts have no words.
    """
    mentions = materialize(with_hour(posts.select("coin", "post_id", "created_at")))
    bursts = volume_bursts(count_mentions_per_bar(bars, mentions)).filter(
        "volume_burst"
    )
    bursts = materialize(bursts.select("coin", "hour", "mentions"))
    post_topics = materialize(
        _assign_post_topics(forum_posts(posts), path, num_topics, hash_buckets)
    )

    word_counts = materialize(
        post_topics.select("topic", explode("words").alias("word"))
        .groupBy("topic", "word")
        .count()
    )
    coin_names = catalog.select(
        explode(_words(array_join("search_terms", " "))).alias("word")
    )
    doc_freqs = word_counts.groupBy("word").agg(
        try_divide(F.sum("count"), lit(post_topics.count())).alias("everywhere")
    )
    doc_freqs = doc_freqs.join(coin_names, "word", "left_anti")
    topic_sizes = post_topics.groupBy("topic").agg(count("*").alias("mentions"))
    topic_words = _find_distinctive_words(
        word_counts.join(topic_sizes, "topic"), ["topic"], doc_freqs, "topic_words"
    )
    burst_tokens = (
        mentions.join(bursts, ["coin", "hour"])
        .join(post_topics, "post_id")
        .withColumn("word", explode("words"))
    )
    burst_word_counts = burst_tokens.groupBy(*bursts.columns, "word").count()
    burst_words = _find_distinctive_words(
        burst_word_counts, ["coin", "hour"], doc_freqs, "burst_words"
    )

    return (
        bursts.join(
            _select_dominant_topics(mentions.join(post_topics, "post_id"), bursts),
            ["coin", "hour"],
            "left",
        )
        .join(topic_words, "topic", "left")
        .join(burst_words, ["coin", "hour"], "left")
        .select(
            *bursts.columns,
            "topic",
            "topic_words",
            "share",
            "usual_share",
            "burst_words"
        )
    )


def _words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)


def _assign_post_topics(
    posts: DataFrame, path: str, num_topics: int, hash_buckets: int
) -> DataFrame:
    """Return the distinct ``words`` and 1-based ``topic`` of each post with words. Vectors are materialised once."""
    subjects = regexp_extract_all(lower(compose_text()), lit(_SUBJECT_PATTERN), 1)
    terms = concat(
        array_distinct(_words(compose_text())),
        flatten(array_repeat(subjects, _SUBJECT_WEIGHT)),
    )
    remover = StopWordsRemover(
        inputCol="terms", outputCol="content", caseSensitive=True
    )
    hashing_tf = HashingTF(
        inputCol="content", outputCol="counts", numFeatures=hash_buckets
    )
    term_counts = hashing_tf.transform(
        remover.transform(posts.select("post_id", terms.alias("terms")))
    )
    vectors = materialize(
        term_counts.select(
            "post_id", array_distinct("content").alias("words"), "counts"
        )
    )
    vectors = vectors.filter(size("words") > 0)
    if vectors.isEmpty():
        return vectors.select("post_id", "words", lit(None).cast("int").alias("topic"))

    # Add one empty document so that a word appearing in every post still has a non-zero IDF.
    empty_doc = hashing_tf.transform(
        posts.sparkSession.range(1).select(
            array().cast("array<string>").alias("content")
        )
    )
    idf_model = IDF(inputCol="counts", outputCol="features").fit(
        vectors.select("counts").union(empty_doc.select("counts"))
    )
    kmeans_model = KMeans(
        k=num_topics, maxIter=8, distanceMeasure="cosine", seed=0
    ).fit(idf_model.transform(vectors))
    PipelineModel([remover, hashing_tf, idf_model, kmeans_model]).save(path)
    clustered = kmeans_model.transform(idf_model.transform(vectors))
    return clustered.select("post_id", "words", (col("prediction") + 1).alias("topic"))


def _select_dominant_topics(mentions: DataFrame, bursts: DataFrame) -> DataFrame:
    hourly_counts = materialize(mentions.groupBy("coin", "hour", "topic").count())
    topic_totals = hourly_counts.groupBy("coin", "topic").agg(
        F.sum("count").alias("of_topic")
    )
    shares = (
        bursts.join(hourly_counts, ["coin", "hour"])
        .join(topic_totals, ["coin", "topic"])
        .join(
            hourly_counts.groupBy("coin").agg(F.sum("count").alias("of_coin")), "coin"
        )
        .withColumns(
            {
                "share": expr("count / mentions"),
                "usual_share": expr("of_topic / of_coin"),
            }
        )
    )
    dominant = first_row_per_key(
        shares, ["coin", "hour"], [expr("share - usual_share").desc(), asc("topic")]
    )
    return dominant.select("coin", "hour", "topic", "share", "usual_share")


def _find_distinctive_words(
    word_counts: DataFrame, keys: Sequence[str], doc_freqs: DataFrame, output_col: str
) -> DataFrame:
    """Return the words that contribute most to the KL divergence of each group's posts from the whole corpus.

    In ``word_counts``, ``mentions`` is the number of posts in the group and ``count`` the number containing ``word``.
    """
    share = col("count") / col("mentions")
    order = [(share * log(share / col("everywhere"))).desc(), asc("word")]
    top_words = top_n_per_key(
        word_counts.join(doc_freqs, "word"), keys, order, _TOPIC_NAME_LENGTH
    )
    return top_words.groupBy(*keys).agg(
        sort_array(collect_list(struct("position", "word")))["word"].alias(output_col)
    )
