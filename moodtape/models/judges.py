"""Persona judges: a word-count judge that runs in the JVM, and an adapter for a language model."""

import hashlib
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import cached_property
from typing import Protocol, Self

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    get,
    lit,
    pandas_udf,
    size,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from moodtape import schemas
from moodtape.defaults import JUDGE_INSTRUCTION, PERSONA_PROMPTS
from moodtape.functions.columns import array_literal, evaluate_once
from moodtape.functions.text import (
    LABELS,
    sign_label,
    words,
    filter_words_in_vocabulary,
)
from moodtape.models.inference import (
    WorkerLocal,
    infer_distinct_texts,
    infer_in_batches,
)
from moodtape.session import get_shuffle_partitions
from moodtape.sources.keyed_table import KeyedTable
from moodtape.sources.tables import collect_config_rows
from moodtape.sources.workspace import materialize, make_scratch_folder

MAX_PANEL_SIZE = 100
_REPLIES_TYPE = ArrayType(schemas.JUDGE_REPLY)


class Judge(Protocol):
    """Interface for models that label a text once per persona."""

    def judge(
        self, posts: DataFrame, text: Column, personas: Sequence[str]
    ) -> DataFrame:
        """Add ``replies``: a struct of ``sentiment`` and ``reasoning`` per persona, in order, or null on failure."""

    def ask(self, requests: DataFrame) -> DataFrame:
        """Add a single ``reply`` struct to each row of ``persona``, ``prompt`` and ``text``."""


def collect_panel_prompts(
    personas: DataFrame, max_personas: int = MAX_PANEL_SIZE
) -> dict[str, str]:
    """Return the prompt for each persona, sorted by key. Raises if the table exceeds ``max_personas`` rows."""
    return dict(
        sorted(
            collect_config_rows(
                personas.select("persona", "prompt"), max_personas, "The panel"
            )
        )
    )


@dataclass(frozen=True)
class PersonaLexicon:
    """A persona's bullish and bearish words, and the word that triggers a refusal."""

    bullish_words: Sequence[str]
    bearish_words: Sequence[str]
    refusal_word: str


@dataclass(frozen=True)
class WordCountJudge:
    """Labels a text by comparing the counts of each persona's bullish and bearish words.

    The reply is null if the persona has no lexicon, or if the text contains its refusal word or has no words.
    """

    stances: Mapping[str, PersonaLexicon]

    @classmethod
    def from_table(
        cls, personas: DataFrame, max_personas: int = MAX_PANEL_SIZE
    ) -> Self:
        """Build a judge from a table of ``persona``, ``bullish_words``, ``bearish_words`` and ``refusal_word``."""
        rows = collect_config_rows(personas, max_personas, "The panel")
        return cls(
            {
                row.persona: PersonaLexicon(
                    row.bullish_words, row.bearish_words, row.refusal_word
                )
                for row in rows
            }
        )

    def judge(
        self, posts: DataFrame, text: Column, personas: Sequence[str]
    ) -> DataFrame:
        return self._with_replies(
            posts, text, "replies", array(*map(self._reply, personas))
        )

    def ask(self, requests: DataFrame) -> DataFrame:
        cases = (
            when(col("persona") == persona, self._reply(persona))
            for persona in self.stances
        )
        return self._with_replies(
            requests, col("text"), "reply", coalesce(*cases, self._reply(None))
        )

    def _with_replies(
        self, df: DataFrame, text: Column, output_col: str, replies: Column
    ) -> DataFrame:
        vocabulary = [
            word
            for lexicon in self.stances.values()
            for word in (
                *lexicon.bullish_words,
                *lexicon.bearish_words,
                lexicon.refusal_word,
            )
        ]
        # Filter the text against the combined vocabulary once, so each persona scans only the few matches.
        matched_words = when(
            size("_words") > 0, filter_words_in_vocabulary("_words", vocabulary)
        )
        judged = (
            df.withColumn("_words", words(text))
            .withColumn("_cues", matched_words)
            .withColumn(output_col, replies)
        )
        return judged.drop("_words", "_cues")

    def _reply(self, persona: str | None) -> Column:
        lexicon = self.stances.get(persona)
        if lexicon is None:
            return lit(None).cast(schemas.JUDGE_REPLY)

        def build_reply(counts: Column) -> Column:
            bullish, bearish = counts[0], counts[1]
            reasoning = concat(
                lit("I count "),
                bullish,
                lit(" bullish and "),
                bearish,
                lit(" bearish words."),
            )
            return struct(
                sign_label(bullish - bearish).alias("sentiment"),
                reasoning.alias("reasoning"),
            )

        word_counts = (
            size(filter_words_in_vocabulary("_cues", terms))
            for terms in (lexicon.bullish_words, lexicon.bearish_words)
        )
        return when(
            ~array_contains("_cues", lexicon.refusal_word),
            evaluate_once(array(*word_counts), build_reply),
        )


@dataclass(frozen=True)
class PythonJudge:
    """Calls a user-supplied model, such as a language model API, once per distinct text and persona.

    ``connect`` is called once per Python worker; if it raises, the job fails. It returns a function that maps
    ``(prompt, text)`` to ``(label, reasoning)``, where the prompt is the persona's prompt followed by ``instruction``.
    An exception in that function, a label not in ``LABELS``, blank reasoning or a missing persona prompt gives a
    null reply for that persona and text only.

    ``max_in_flight`` limits concurrent calls across the whole cluster, like a provider's rate limit. Calls run in
    as many tasks of ``calls_per_task`` threads as the limit allows. Use ``None`` for a model that runs on the
    executors: all tasks are then used, and only ``calls_per_task`` limits concurrency.

    Texts are sent in batches of about ``texts_per_task`` per task, and each batch is committed before the next
    starts. With a ``journal`` folder the replies persist across jobs, so a restart or later run skips every text
    already processed for the same panel, including those that failed.
    """

    connect: Callable[[], Callable[[str, str], tuple[str, str]]]
    prompts: Mapping[str, str] = field(default_factory=PERSONA_PROMPTS.copy)
    max_in_flight: int | None = 5
    calls_per_task: int = 1
    texts_per_task: int = 200
    journal: str | None = None
    instruction: str = JUDGE_INSTRUCTION

    def __post_init__(self) -> None:
        if self.calls_per_task < 1 or (
            self.max_in_flight is not None and self.max_in_flight < self.calls_per_task
        ):
            raise ValueError(
                "calls_per_task must be at least 1 and at most max_in_flight"
            )

    def judge(
        self, posts: DataFrame, text: Column, personas: Sequence[str]
    ) -> DataFrame:
        spark = posts.sparkSession
        prompts = [self.prompts.get(persona) for persona in personas]
        panel_hash = hashlib.sha256(
            repr((prompts, self.instruction)).encode()
        ).hexdigest()[:16]
        schema = schemas.build_schema(_digest=schemas.BINARY, replies=_REPLIES_TYPE)
        journal = KeyedTable(
            spark,
            f"{self.journal or make_scratch_folder(spark)}/{panel_hash}",
            schema,
            ["_digest"],
        )

        def judge_batch(batch: DataFrame) -> DataFrame:
            replies = self._replies(array_literal(prompts, "array<string>"), "_text")
            return batch.repartition(self._tasks(spark), "_text").withColumn(
                "replies", replies
            )

        def judge_with_journal(texts: DataFrame) -> DataFrame:
            texts = materialize(texts)
            pending = texts.select("_digest", "_text").join(
                journal.read(), "_digest", "left_anti"
            )
            infer_in_batches(
                pending, judge_batch, journal, self.texts_per_task * self._tasks(spark)
            )
            return texts.join(journal.read(), "_digest")

        return infer_distinct_texts(
            posts, text, judge_batch if posts.isStreaming else judge_with_journal
        )

    def ask(self, requests: DataFrame) -> DataFrame:
        partitioned = requests.repartition(self._tasks(requests.sparkSession))
        return partitioned.withColumn(
            "reply", get(self._replies(array("prompt"), "text"), 0)
        )

    @cached_property
    def _client(self) -> WorkerLocal:
        return WorkerLocal(self.connect)

    def _tasks(self, spark: SparkSession) -> int:
        return (
            get_shuffle_partitions(spark)
            if self.max_in_flight is None
            else self.max_in_flight // self.calls_per_task
        )

    def _replies(self, prompts: Column, text: str) -> Column:
        return _judge_udf(self._client, self.instruction, self.calls_per_task)(
            prompts, text
        )


def _judge_udf(
    client: WorkerLocal, instruction: str, n_threads: int
) -> Callable[[Column, str], Column]:
    def get_validated_reply(
        call_model: Callable, prompt: str | None, text: str | None
    ) -> dict | None:
        if prompt is None or text is None:
            return None
        try:
            label, reasoning = call_model(
                f"{prompt}\n\n{instruction}" if instruction else prompt, text
            )
            is_valid = (
                label in LABELS and reasoning is not None and str(reasoning).strip()
            )
        except Exception:
            return None
        return {"sentiment": label, "reasoning": str(reasoning)} if is_valid else None

    @pandas_udf(_REPLIES_TYPE)
    def judge(prompt_lists: pd.Series, texts: pd.Series) -> pd.Series:
        call_model = client.get()
        with ThreadPoolExecutor(n_threads) as pool:
            futures = [
                [
                    pool.submit(get_validated_reply, call_model, prompt, text)
                    for prompt in prompts
                ]
                for prompts, text in zip(prompt_lists, texts)
            ]
        return pd.Series(
            [[future.result() for future in row_futures] for row_futures in futures]
        )

    return judge.asNondeterministic()
