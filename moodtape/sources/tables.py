"""Readers for the input tables in the landing zone."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from moodtape import schemas
from moodtape.sources import files


@dataclass(frozen=True)
class Tables:
    """Input tables stored at ``<folder>/<name>.parquet``, each read with its declared schema."""

    spark: SparkSession
    folder: str

    @property
    def coins(self) -> DataFrame:
        return self._read("coins", schemas.COINS)

    @property
    def personas(self) -> DataFrame:
        return self._read("personas", schemas.PERSONAS)

    @property
    def lexicon(self) -> DataFrame:
        return self._read("lexicon", schemas.LEXICON)

    @property
    def search_hits(self) -> DataFrame:
        return self._read("search_hits", schemas.SEARCH_HITS)

    @property
    def snapshot_rows(self) -> DataFrame:
        return self._read("snapshot_rows", schemas.SNAPSHOT_ROWS)

    @property
    def persona_replies(self) -> DataFrame:
        return self._read("persona_replies", schemas.PERSONA_REPLIES)

    @property
    def post_labels(self) -> DataFrame:
        return self._read("post_labels", schemas.POST_LABELS)

    @property
    def feed_lines(self) -> DataFrame:
        return self._read("feed_lines", schemas.FEED_LINES)

    @property
    def candle_responses(self) -> DataFrame:
        return self._read_packed("candle_responses", schemas.CANDLE_RESPONSES)

    @property
    def snapshot_files(self) -> DataFrame:
        return self._read_packed("snapshot_files", schemas.SNAPSHOT_FILES)

    def has(self, name: str) -> bool:
        """Return whether the named table exists in the folder."""
        return files.exists(self.spark, self._path(name))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(name))

    def _read_packed(self, name: str, schema: StructType) -> DataFrame:
        """Read and rebalance a table whose rows each explode into hundreds, since file sizes understate that work."""
        return self._read(name, schema).hint("rebalance")


def collect_config_rows(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a config table, such as a model vocabulary, to the driver. Raise if it exceeds ``max_rows`` rows."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(
            f"{description} has more than {max_rows} rows, too many to build into a query plan."
        )
    return rows
