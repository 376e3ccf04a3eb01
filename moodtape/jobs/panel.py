"""Backfill persona panel verdicts by sending only the pending requests to a judge and storing its replies."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, when

from moodtape.functions.text import LABELS, label_score
from moodtape.models.inference import infer_in_batches
from moodtape.models.judges import Judge
from moodtape.operators.verdicts import persona_verdicts, retry_requests
from moodtape.schemas import INT, JUDGE_REPLY, LONG, STRING, build_schema
from moodtape.sources.keyed_table import KeyedTable

logger = logging.getLogger(__name__)

_VERDICTS_SCHEMA = build_schema(
    post_id=STRING,
    persona=STRING,
    attempts=LONG,
    sentiment=STRING,
    score=INT,
    reasoning=STRING,
    outcome=STRING,
)
_WAS_SENT_PREDICATE = "outcome IN ('judged', 'failed')"


@dataclass(frozen=True)
class PanelBackfillResult:
    """The stored verdicts, and the ``sent`` and ``failed`` request counts for each persona that had requests sent."""

    verdicts: DataFrame
    sent: Mapping[str, int]
    failed: Mapping[str, int]


def backfill_panel_verdicts(
    replies: DataFrame,
    prompts: Mapping[str, str],
    posts: DataFrame,
    judge: Judge,
    path: str,
    wave_size: int = 10_000,
) -> PanelBackfillResult:
    """Seed a table at ``path`` with the logged verdicts, request each missing one from ``judge`` once, and upsert it.

    A row's ``outcome`` is ``kept`` (from the log), ``judged`` or ``failed`` (by this backfill), or ``unsent`` (no text in
    ``posts``). Replies are committed every ``wave_size`` requests, so a restart sends only the remaining requests.
    """
    table = KeyedTable(
        replies.sparkSession, path, _VERDICTS_SCHEMA, ["post_id", "persona"]
    )
    if not table.exists():
        outcome = when(col("sentiment").isNotNull(), "kept").otherwise("unsent")
        table.replace(
            persona_verdicts(replies, list(prompts)).withColumn("outcome", outcome)
        )

    def judge_batch(requests: DataFrame) -> DataFrame:
        reply = col("reply")
        is_valid = reply["sentiment"].isin(*LABELS) & reply["reasoning"].rlike(r"\S")
        judged = judge.ask(requests).withColumns(
            {name: when(is_valid, reply[name]) for name in JUDGE_REPLY.names}
        )
        return judged.withColumns(
            {
                "attempts": col("attempts") + 1,
                "score": label_score("sentiment"),
                "outcome": when(is_valid, "judged").otherwise("failed"),
            }
        )

    pending = retry_requests(replies, prompts, posts).join(
        table.read().filter(_WAS_SENT_PREDICATE), table.keys, "left_anti"
    )
    infer_in_batches(pending, judge_batch, table, wave_size)

    verdicts = table.read()
    sent_by_persona = verdicts.filter(_WAS_SENT_PREDICATE).groupBy("persona")
    counts = sorted(
        sent_by_persona.agg(count("*"), count_if(col("outcome") == "failed")).collect()
    )
    for persona, sent, failed in counts:
        logger.info("%s was sent %d requests and failed on %d", persona, sent, failed)
    return PanelBackfillResult(
        verdicts, {row[0]: row[1] for row in counts}, {row[0]: row[2] for row in counts}
    )
