"""Derive verdicts, retries, outages and agreement metrics from the LLM call log.

``panel`` is the list of persona keys to include; calls to any other persona are ignored.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    get,
    lit,
    map_from_entries,
    max_by,
    size,
    struct,
    try_divide,
    try_element_at,
    when,
)

from moodtape import schemas
from moodtape.functions.columns import array_literal, explode_if
from moodtape.functions.documents import parse_json_document
from moodtape.functions.text import (
    LABEL_SCORES,
    LABELS,
    compose_text,
    label_score,
    truncate_model_input,
    score_spread,
)
from moodtape.functions.times import HOUR, period_start
from moodtape.operators.scoring import JUDGE_MAX_CHARS


def parse_replies(replies_df: DataFrame) -> DataFrame:
    """Add ``sentiment``, ``score`` and ``reasoning``, all null unless the raw ``reply`` is valid.

    A valid reply is a complete JSON object with a non-null reasoning and exactly one of the three labels.
    """
    parsed = col("_answer")
    is_valid = parsed["sentiment"].isin(*LABELS) & parsed["reasoning"].isNotNull()
    return (
        replies_df.withColumn(
            "_answer", parse_json_document("reply", schemas.JUDGE_REPLY)
        )
        .withColumns(
            {name: when(is_valid, parsed[name]) for name in schemas.JUDGE_REPLY.names}
        )
        .withColumn("score", label_score("sentiment"))
        .drop("_answer")
    )


def parse_panel_replies(replies_df: DataFrame, panel: Sequence[str]) -> DataFrame:
    """Filter replies to the panel's personas and parse them."""
    return parse_replies(replies_df.filter(col("persona").isin(list(panel))))


def invalid_replies(replies_df: DataFrame, panel: Sequence[str]) -> DataFrame:
    """Return the distinct raw log records of panel calls that have no valid reply."""
    invalid_call = explode_if(col("score").isNull(), struct(*replies_df.columns)).alias(
        "call"
    )
    return (
        parse_panel_replies(replies_df, panel)
        .select(invalid_call)
        .select("call.*")
        .distinct()
    )


def latest_valid_value(col_name: str, condition: Column | None = None) -> Column:
    """Aggregate a column to its value in the latest valid reply, ignoring any later failed calls."""
    is_valid = col("score").isNotNull()
    return max_by(
        col_name,
        when(
            is_valid if condition is None else is_valid & condition,
            struct("replied_at", "reply_id"),
        ),
    )


def persona_verdicts(replies_df: DataFrame, panel: Sequence[str]) -> DataFrame:
    """Return ``attempts``, the last attempt time and the verdict, if any, per post and persona in the log."""
    return (
        parse_panel_replies(replies_df, panel)
        .groupBy("post_id", "persona")
        .agg(
            count_distinct("reply_id").alias("attempts"),
            *(
                latest_valid_value(name).alias(name)
                for name in ("sentiment", "score", "reasoning")
            ),
            F.max("replied_at").alias("last_tried_at"),
        )
    )


def panel_scores(panel: Sequence[str]) -> Column:
    """Aggregate a post's calls into a ``scores`` array in panel order, with null for each missing verdict."""
    scores = [
        latest_valid_value("score", col("persona") == persona) for persona in panel
    ]
    return array(*scores).cast("array<int>").alias("scores")


def panel_scores_per_post(replies_df: DataFrame, panel: Sequence[str]) -> DataFrame:
    """Return :func:`panel_scores` for each post with at least one panel call."""
    return (
        parse_panel_replies(replies_df, panel)
        .groupBy("post_id")
        .agg(panel_scores(panel))
    )


def persona_divergence(replies_df: DataFrame, panel: Sequence[str]) -> DataFrame:
    """Return each post's verdict counts by label, its ``missing`` count, and the score spread if none is missing."""

    def count_verdicts(target_score: int | None) -> Column:
        return size(F.filter("scores", lambda score: score.eqNullSafe(target_score)))

    return panel_scores_per_post(replies_df, panel).select(
        "post_id",
        *(count_verdicts(score).alias(label) for label, score in LABEL_SCORES.items()),
        count_verdicts(None).alias("missing"),
        score_spread("scores").alias("persona_divergence"),
    )


def with_logged_scores(
    posts_df: DataFrame, replies_df: DataFrame, panel: Sequence[str]
) -> DataFrame:
    """Add ``<persona>_score`` and ``persona_divergence`` from the log, keeping only posts sent to the panel."""
    score_cols = [
        get("scores", index).alias(f"{persona}_score")
        for index, persona in enumerate(panel)
    ]
    scores_df = panel_scores_per_post(replies_df, panel).select(
        "post_id", *score_cols, score_spread("scores").alias("persona_divergence")
    )
    return posts_df.join(scores_df, "post_id")


def retry_requests(
    replies_df: DataFrame, prompts: Mapping[str, str], posts_df: DataFrame
) -> DataFrame:
    """Return a request, with prompt and text, for each missing verdict on posts already sent to the panel.

    ``prompts`` maps the panel's persona keys to their prompts, and ``posts_df`` must have one row per post.
    """
    call_summary = struct("attempts", "last_tried_at", "score")
    by_persona = map_from_entries(collect_list(struct("persona", call_summary))).alias(
        "by_persona"
    )
    prompt_map = create_map(
        *(lit(item) for pair in prompts.items() for item in pair)
    ).cast("map<string,string>")
    persona_summary = try_element_at("by_persona", "persona")
    return (
        persona_verdicts(replies_df, list(prompts))
        .groupBy("post_id")
        .agg(by_persona)
        .select("*", explode(prompt_map).alias("persona", "prompt"))
        .filter(persona_summary["score"].isNull())
        .select(
            "post_id",
            "persona",
            coalesce(persona_summary["attempts"], lit(0)).alias("attempts"),
            persona_summary["last_tried_at"].alias("last_tried_at"),
            "prompt",
        )
        .join(
            posts_df.select(
                "post_id",
                truncate_model_input(compose_text(), JUDGE_MAX_CHARS).alias("text"),
            ),
            "post_id",
        )
    )


def persona_outages(replies_df: DataFrame) -> DataFrame:
    """Count unanswered and invalid calls per UTC hour, flagging an ``outage`` when at least half of all calls fail."""
    calls_df = parse_replies(replies_df).select(
        "reply_id",
        period_start("replied_at", HOUR).alias("hour"),
        col("reply").isNull().alias("silent"),
        when(col("score").isNull(), col("post_id")).alias("failed_post"),
    )
    failed_count = count("failed_post")
    total_count = count("*")
    return (
        calls_df.distinct()
        .groupBy("hour")
        .agg(
            total_count.alias("calls"),
            count_if("silent").alias("unanswered"),
            (failed_count - count_if("silent")).alias("invalid"),
            (failed_count / total_count).alias("failure_rate"),
            count_distinct("failed_post").alias("posts_affected"),
            (2 * failed_count >= total_count).alias("outage"),
        )
    )


def persona_agreement(replies_df: DataFrame, panel: Sequence[str]) -> DataFrame:
    """Compute the agreement rate, opposite-verdict rate and Cohen's kappa for each pair of personas.

    Posts are pre-aggregated by score pattern, of which there are at most ``4 ** len(panel)``. Only those
    patterns are exploded by persona pair, which avoids producing a row per post and pair.
    """
    personas = sorted(panel)
    # A placeholder pattern with null scores and a zero count keeps every pair in the result when the log is empty.
    placeholder_df = replies_df.sparkSession.range(1).select(lit(0).alias("count"))
    patterns_df = (
        panel_scores_per_post(replies_df, personas)
        .groupBy("scores")
        .count()
        .unionByName(placeholder_df, allowMissingColumns=True)
    )
    index_pairs = array_literal(
        list(combinations(range(len(personas)), 2)), "array<array<int>>"
    )
    score_a, score_b = (get("scores", get("pair", side)) for side in (0, 1))

    def count_posts(condition: Column) -> Column:
        return F.sum(
            when(
                score_a.isNotNull() & score_b.isNotNull() & condition, col("count")
            ).otherwise(0)
        )

    def proportion(condition: Column) -> Column:
        return try_divide(count_posts(condition), count_posts(lit(True)))

    expected_agreement = sum(
        proportion(score_a == score) * proportion(score_b == score)
        for score in LABEL_SCORES.values()
    )
    persona_names = array_literal(personas, "array<string>")
    return (
        patterns_df.withColumn("pair", explode(index_pairs))
        .groupBy(
            get(persona_names, get("pair", 0)).alias("persona_a"),
            get(persona_names, get("pair", 1)).alias("persona_b"),
        )
        .agg(
            count_posts(lit(True)).alias("posts"),
            proportion(score_a == score_b).alias("agreement"),
            proportion(score_a * score_b == -1).alias("opposed"),
            try_divide(
                proportion(score_a == score_b) - expected_agreement,
                1 - expected_agreement,
            ).alias("kappa"),
        )
    )
