"""Test scoring with pluggable classifiers and judges. All posts and model responses are synthetic."""

import os
import re
import time
import uuid
from dataclasses import replace

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from moodtape import schemas
from moodtape.defaults import JUDGE_INSTRUCTION
from moodtape.jobs.panel import backfill_panel_verdicts
from moodtape.jobs.scoring import score_and_store, upsert_batch_scores, score_table
from moodtape.models.classifiers import LexiconClassifier, PythonClassifier
from moodtape.models.judges import PythonJudge, PersonaLexicon, WordCountJudge
from moodtape.operators.hourly import hourly_personas
from moodtape.operators.scoring import score_personas, score_sentiment
from moodtape.plans.views import Views
from tests.comparing import assert_same_rows
from tests.counting import make_counting_classifier
from tests.faults import SimulatedCrash, stop_before_commit
from tests.rows import time_at, collect_column, make_hit, make_reply, make_df

RESULT_COLUMNS = ("title", "sentiment", "confidence", "sentiment_score")


def make_hits_with_titles(spark, *titles):
    return make_df(
        spark,
        schemas.SEARCH_HITS,
        [make_hit(i, f"p{i}", title) for i, title in enumerate(titles)],
    )


def test_lexicon_counts_repeated_words_and_returns_null_for_text_without_words(spark):
    classifier = LexiconClassifier({"moon": 2, "dump": -3})
    scored_df = score_sentiment(
        make_hits_with_titles(spark, "MOON moon dump", "dump2moon", "hello", "🚀 42"),
        classifier,
    )
    expected = [
        ("MOON moon dump", "positive", 2 / 3, 1),
        ("dump2moon", "negative", 2 / 3, -1),
        ("hello", "neutral", 0.5, 0),
        ("🚀 42", None, None, None),
    ]
    assert_same_rows(scored_df.select(*RESULT_COLUMNS), expected)


def test_input_truncation_counts_code_points_and_can_be_disabled(spark):
    posts_df = make_hits_with_titles(spark, "🚀" * 508 + "moon", "🚀" * 509 + "moon")
    classifier = LexiconClassifier({"moon": 1})
    assert collect_column(
        score_sentiment(posts_df, classifier), "sentiment_score", "post_id"
    ) == [1, 0]
    assert collect_column(
        score_sentiment(posts_df, classifier, max_chars=None),
        "sentiment_score",
        "post_id",
    ) == [1, 1]


@pytest.mark.parametrize("batch_size", [None, 3])
def test_classifier_failure_is_isolated_to_failing_text(
    spark, tmp_path, loads, calls, batch_size
):
    posts_df = make_hits_with_titles(spark, "POSITIVE", "negative", "boom", "unsure")
    result = score_and_store(
        posts_df,
        str(tmp_path / "posts"),
        make_counting_classifier(loads, calls, batch_size),
    )
    expected = [
        ("POSITIVE", "POSITIVE", 0.9, 1),
        ("negative", "negative", 0.9, -1),
        ("boom", None, None, None),
        ("unsure", "unsure", 0.9, None),
    ]
    assert_same_rows(result.posts.select(*RESULT_COLUMNS), expected)
    assert (result.total, result.failures) == (4, {"classifier": 2})


def test_model_loads_once_and_scores_each_distinct_text_once(spark, loads, calls):
    posts_df = make_hits_with_titles(
        spark, *["neutral repost"] * 200, *(f"positive {i}" for i in range(50))
    )
    scores = collect_column(
        score_sentiment(posts_df, make_counting_classifier(loads, calls)),
        "sentiment_score",
    )
    assert sorted(scores) == [0] * 200 + [1] * 50
    assert (loads.value, calls.value) == (1, 51)


def test_model_loads_once_per_worker_across_tasks(spark, loads, calls):
    posts_df = make_hits_with_titles(spark, *(f"positive {i}" for i in range(400)))
    assert (
        collect_column(
            score_sentiment(
                posts_df, replace(make_counting_classifier(loads, calls), tasks=32)
            ),
            "sentiment_score",
        )
        == [1] * 400
    )
    assert len(set(loads.processes)) == loads.value < 32


def test_model_load_error_fails_job(spark):
    def load_model():
        raise OSError("no weights")

    with pytest.raises(PythonException, match="no weights"):
        score_sentiment(
            make_hits_with_titles(spark, "a post"), PythonClassifier(load_model)
        ).collect()


def test_task_retry_does_not_duplicate_rows_or_counts(spark, tmp_path):
    def classify(text):
        if TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return text.strip(), 1.0

    posts_df = make_hits_with_titles(spark, "positive", "unsure")
    result = score_and_store(
        posts_df, str(tmp_path / "posts"), PythonClassifier(lambda: classify)
    )
    assert collect_column(result.posts, "sentiment_score", "post_id") == [1, None]
    assert (result.total, result.failures) == (2, {"classifier": 1})


def test_python_classifier_matches_lexicon_classifier_on_all_posts(spark, small_data):
    views = Views(spark, small_data)
    weights = dict(views.classifier.weights)

    def classify(text):
        first_word, *other_words = re.findall("[a-z]+", text.lower())
        total = sum(weights.get(word, 0) for word in (first_word, *other_words))
        return "positive" if total > 0 else "negative" if total < 0 else "neutral", (
            abs(total) + 1
        ) / (abs(total) + 2)

    scored_df = score_sentiment(views.coin_posts, PythonClassifier(lambda: classify))
    assert_same_rows(scored_df.drop("title", "body", "text"), views.scored_posts)


def test_refusal_or_missing_lexicon_nulls_only_affected_persona(spark):
    judge = WordCountJudge(
        {
            "bull": PersonaLexicon(["up", None], ["down"], "scam"),
            "bear.v2": PersonaLexicon([], ["up"], "never"),
        }
    )
    scored_df = score_personas(
        make_hits_with_titles(spark, "up up down", "up scam", "…"),
        judge,
        ["bull", "bear.v2"],
    )
    expected = [
        ("up up down", 1, -1, 2),
        ("up scam", None, -1, None),
        ("…", None, None, None),
    ]
    assert_same_rows(
        scored_df.select(
            "title", "bull_score", "`bear.v2_score`", "persona_divergence"
        ),
        expected,
    )
    assert_same_rows(
        hourly_personas(scored_df, ["bear.v2", "absent"]),
        [("vel", time_at(), -1.0, None, 2.0, 3)],
    )

    unknown_persona_df = score_personas(
        make_hits_with_titles(spark, "up"), judge, ["bull", "absent"]
    )
    assert_same_rows(
        unknown_persona_df.select(
            "bull_score", "absent_reasoning", "persona_divergence"
        ),
        [(1, None, None)],
    )


def test_python_judge_errors_and_invalid_replies_are_counted_per_persona(
    spark, tmp_path
):
    def call_model(prompt, text):
        responses = {
            "fine": ("negative", "why"),
            "loud": ("Negative", "why"),
            "mute": ("negative", None),
        }
        return (
            ("positive", "always")
            if prompt == f"be a bull\n\n{JUDGE_INSTRUCTION}"
            else responses[text.strip()]
        )

    judge = PythonJudge(lambda: call_model, {"bull": "be a bull", "bear": "be a bear"})
    posts_df = make_hits_with_titles(spark, "fine", "loud", "mute", "unexpected")
    result = score_and_store(
        posts_df, str(tmp_path / "posts"), judge=judge, personas=["bull", "bear"]
    )
    expected = [("fine", 1, "why", 2)] + [
        (title, 1, None, None) for title in ("loud", "mute", "unexpected")
    ]
    assert_same_rows(
        result.posts.select(
            "title", "bull_score", "bear_reasoning", "persona_divergence"
        ),
        expected,
    )
    assert result.failures == {"bull": 0, "bear": 3}


@pytest.mark.parametrize(
    "limits", [{}, {"max_in_flight": 5, "calls_per_task": 2, "texts_per_task": 2}]
)
def test_concurrency_limit_is_enforced_across_tasks(spark, tmp_path, limits):
    def call_model(prompt, text):
        start_time = time.time()
        time.sleep(0.03)
        (tmp_path / uuid.uuid4().hex).write_text(f"{start_time} {time.time()}")
        return "neutral", "no view"

    posts_df = make_hits_with_titles(
        spark, *(f"post {i}" for i in range(12))
    ).repartition(8)
    score_personas(posts_df, PythonJudge(lambda: call_model, **limits)).collect()
    call_intervals = [
        tuple(map(float, path.read_text().split())) for path in tmp_path.iterdir()
    ]
    assert len(call_intervals) == 120
    assert (
        2
        <= max(
            sum(start <= timestamp < end for start, end in call_intervals)
            for timestamp, _ in call_intervals
        )
        <= 5
    )


def test_restart_reprocesses_only_uncommitted_batch(spark, tmp_path, calls):
    def call_model(prompt, text):
        calls.add(1)
        return "neutral", f"call {calls.value}"

    judge = PythonJudge(
        lambda: call_model,
        {"bull": "be a bull"},
        texts_per_task=2,
        journal=str(tmp_path),
    )
    posts_df = make_hits_with_titles(spark, *(f"post {i}" for i in range(40)))
    with stop_before_commit(3), pytest.raises(SimulatedCrash):
        score_personas(posts_df, judge, ["bull"])
    calls_before_restart = calls.value
    reasons = collect_column(
        score_personas(posts_df, judge, ["bull"]), "bull_reasoning"
    )
    reused_count = sum(
        int(reason.split()[1]) <= calls_before_restart for reason in reasons
    )
    assert (
        len(reasons) == 40 and calls.value - calls_before_restart == 40 - reused_count
    )
    assert 0 < calls_before_restart - reused_count < reused_count


def test_panel_backfill_sends_only_pending_requests_and_is_resumable(
    spark, tmp_path, calls
):
    def call_model(prompt, text):
        calls.add(1)
        return {
            "fine": ("negative", prompt[:9]),
            "blank": ("negative", " "),
            "loud": ("NEGATIVE", "why"),
        }[text.strip()]

    replies = [
        make_reply(1, "p0", "bull", "positive"),
        make_reply(2, "p0", "bear", None),
        make_reply(2, "p0", "bear", None),
    ]
    replies += [
        make_reply(3, "p1", "bull", "neutral"),
        make_reply(4, "p2", "bear", None),
        make_reply(5, "gone", "bull", None),
    ]
    backfill_args = (
        make_df(spark, schemas.PERSONA_REPLIES, replies),
        {"bull": "be a bull", "bear": "be a bear"},
        make_hits_with_titles(spark, "fine", "blank", "loud", "never put to the panel"),
        PythonJudge(lambda: call_model),
        str(tmp_path),
    )
    backfill_panel_verdicts(*backfill_args, wave_size=2)
    rerun_result = backfill_panel_verdicts(*backfill_args)
    expected = [
        ("p0", "bull", 1, "positive", 1, "reason 1", "kept"),
        ("p0", "bear", 2, "negative", -1, "be a bear", "judged"),
        ("p1", "bull", 1, "neutral", 0, "reason 3", "kept"),
        ("p1", "bear", 1, None, None, None, "failed"),
        ("p2", "bull", 1, None, None, None, "failed"),
        ("p2", "bear", 2, None, None, None, "failed"),
        ("gone", "bull", 1, None, None, None, "unsent"),
    ]
    assert_same_rows(rerun_result.verdicts, expected)
    assert (calls.value, rerun_result.sent, rerun_result.failed) == (
        4,
        {"bear": 3, "bull": 1},
        {"bear": 2, "bull": 1},
    )


def test_upsert_scores_only_new_or_edited_text(spark, tmp_path, loads, calls):
    def load_batch(batch_name, *hits):
        table = score_table(spark, str(tmp_path))
        upsert_batch_scores(
            table,
            batch_name,
            make_df(spark, schemas.SEARCH_HITS, hits),
            make_counting_classifier(loads, calls),
        )
        return table.read().select("post_id", "sentiment_score", "times_scored")

    first_batch = [
        make_hit(1, "same", "positive"),
        make_hit(2, "edited", "positive too"),
        make_hit(3, "fails", "boom"),
        make_hit(4, "stale", "neutral"),
    ]
    second_batch = [
        make_hit(5, "same", "positive", fetched_at=time_at(50)),
        make_hit(6, "edited", "negative", fetched_at=time_at(50)),
        make_hit(7, "fails", "boom", fetched_at=time_at(50)),
        make_hit(8, "stale", "negative long ago", fetched_at=time_at(1)),
        make_hit(9, "new", "neutral news"),
    ]
    expected = [
        ("same", 1, 1),
        ("edited", -1, 2),
        ("fails", None, 1),
        ("stale", 0, 1),
        ("new", 0, 1),
    ]
    load_batch("first", *first_batch)
    assert_same_rows(load_batch("second", *second_batch), expected)
    assert_same_rows(load_batch("first", *first_batch), expected)
    assert_same_rows(load_batch("second-again", *second_batch), expected)
    assert calls.value == 6


def test_word_count_judge_evaluates_each_persona_word_list_once(spark):
    posts_df = spark.range(1).selectExpr(
        "concat('moon moon dump ', id) AS title", "'' AS body"
    )
    scored_df = score_personas(
        posts_df,
        WordCountJudge({"fan": PersonaLexicon(["moon"], ["dump"], "spam")}),
        ["fan"],
    )
    assert_same_rows(
        scored_df.select("fan_score", "fan_reasoning"),
        [(1, "I count 2 bullish and 1 bearish words.")],
    )
    # Expect one filter for words in any persona's lexicon, plus one each for the bullish and bearish lists.
    assert (
        scored_df._jdf.queryExecution().optimizedPlan().toString().count("filter(") == 3
    )
