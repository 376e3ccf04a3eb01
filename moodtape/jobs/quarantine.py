"""Quarantine invalid input records, unmodified, so that they can be inspected or refetched.

Each function writes a table under ``output_dir``, logs its row count and returns it.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from moodtape.operators.candles import rejected_responses
from moodtape.operators.feed import rejected_lines
from moodtape.operators.snapshot_files import rejected_snapshot_lines
from moodtape.operators.verdicts import invalid_replies
from moodtape.sources.outputs import RowCounter, save_table

logger = logging.getLogger(__name__)


def quarantine_responses(responses: DataFrame, output_dir: str) -> DataFrame:
    """Quarantine failed and malformed candle responses, each with its rejection reason."""
    return _write_quarantine(
        rejected_responses(responses), output_dir, "candle_responses"
    )


def quarantine_feed_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Quarantine feed lines that are not valid submissions."""
    return _write_quarantine(rejected_lines(lines), output_dir, "feed_lines")


def quarantine_snapshot_lines(snapshot_files: DataFrame, output_dir: str) -> DataFrame:
    """Quarantine unparseable CSV snapshot lines, with their file and line number."""
    return _write_quarantine(
        rejected_snapshot_lines(snapshot_files), output_dir, "snapshot_lines"
    )


def quarantine_replies(
    replies: DataFrame, personas: Sequence[str], output_dir: str
) -> DataFrame:
    """Quarantine persona panel calls that have no valid reply."""
    return _write_quarantine(
        invalid_replies(replies, personas), output_dir, "persona_replies"
    )


def _write_quarantine(
    rejected: DataFrame, output_dir: str, table_name: str
) -> DataFrame:
    path = f"{output_dir}/quarantine/{table_name}"
    counter = RowCounter()
    quarantined = save_table(counter.watch(rejected), path)
    logger.info(
        "Rejected %d %s; they are in %s",
        counter.total,
        table_name.replace("_", " "),
        path,
    )
    return quarantined
