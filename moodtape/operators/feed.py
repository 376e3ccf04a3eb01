"""Parse the bulk feed's raw JSON lines and deduplicate them to the latest version of each post."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, desc, from_json, lit

from moodtape import schemas
from moodtape.functions.columns import explode_if
from moodtape.functions.documents import parse_json_document
from moodtape.functions.times import from_epoch_seconds
from moodtape.operators.ranking import first_row_per_key

# Base URL prepended to a submission's permalink.
DEFAULT_SITE = "https://reddit.com"


def latest_line_order() -> list[Column]:
    """Return the sort order for submission versions: latest ``received_at``, then highest ``line_id``."""
    return [desc("received_at"), desc("line_id")]


def _filter_lines_by_validity(lines: DataFrame, accepted: bool) -> DataFrame:
    parsed = lines.withColumn(
        "parsed", parse_json_document("payload", schemas.SUBMISSION)
    )
    # Read as a string, a nested id is indistinguishable from a string containing JSON, so reparse only those ids.
    array_id, map_id = (
        from_json("payload", f"id {data_type}")["id"]
        for data_type in ("array<string>", "map<string,string>")
    )
    is_nested = col("parsed.id").rlike(r"\A[\[{]") & (
        array_id.isNotNull() | map_id.isNotNull()
    )
    has_valid_id = coalesce(col("parsed.id") != "", lit(False)) & ~is_nested
    return parsed.select(
        *lines.columns,
        explode_if(has_valid_id == accepted, col("parsed")).alias("submission"),
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the distinct raw lines that are not a complete JSON object with a non-empty, scalar ``id``."""
    return (
        _filter_lines_by_validity(lines, accepted=False).drop("submission").distinct()
    )


def parse_post_versions(lines: DataFrame, site: str = DEFAULT_SITE) -> DataFrame:
    """Return one typed row per valid line. A missing or wrongly typed field becomes null without affecting others."""
    submission = col("submission")
    return _filter_lines_by_validity(lines, accepted=True).select(
        "line_id",
        "received_at",
        submission["id"].alias("post_id"),
        submission["subreddit"].alias("subreddit"),
        submission["title"].alias("title"),
        submission["selftext"].alias("body"),
        submission["num_comments"].alias("num_comments"),
        from_epoch_seconds(submission["created_utc"]).alias("created_at"),
        concat(lit(site), submission["permalink"]).alias("reddit_url"),
        submission["url"].alias("external_url"),
    )


def latest_post_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each post. An edit replaces the whole post."""
    return first_row_per_key(versions, ["post_id"], latest_line_order())


def parse_posts(lines: DataFrame, site: str = DEFAULT_SITE) -> DataFrame:
    """Return one row per post in the feed, parsed from its latest valid line."""
    return latest_post_versions(parse_post_versions(lines, site)).drop(
        "line_id", "received_at"
    )
