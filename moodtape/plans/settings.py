"""Configuration constants for the predefined queries."""

from datetime import UTC, datetime

FORUM_SITE = "https://forum.example"
OVERRIDE_SUBREDDIT = "SideBetsLounge"
REPORT_ZONES = ("America/New_York", "Asia/Kolkata")
# Calls to the word-count judge are free to retry, so its batches can be large.
LOCAL_MODEL_BATCH_SIZE = 100_000_000

RUN_TIME = datetime(2025, 12, 7, tzinfo=UTC)
SCHEDULED_RUN_TIMES = (
    datetime(2025, 12, 3, tzinfo=UTC),
    datetime(2025, 12, 5, tzinfo=UTC),
    RUN_TIME,
)
# Fetch times that split the search hits into three batches for incremental scoring.
LOAD_BOUNDARIES = (
    datetime(2025, 11, 24, tzinfo=UTC),
    datetime(2025, 12, 5, tzinfo=UTC),
)

HISTORY_EXPORT_TIME = datetime(2025, 10, 20, 2, 30, tzinfo=UTC)
CORRECTION_TIME = datetime(2025, 12, 15, tzinfo=UTC)
COMPACTION_CUTOFF = datetime(2025, 10, 18, tzinfo=UTC)

# Train/test split: each model is trained on data before its cutoff and evaluated on the rest.
CLASSIFIER_CUTOFF = datetime(2025, 12, 3, tzinfo=UTC)
JUDGE_CUTOFF = datetime(2025, 12, 6, tzinfo=UTC)
DIRECTION_CUTOFF = datetime(2025, 10, 17, tzinfo=UTC)
