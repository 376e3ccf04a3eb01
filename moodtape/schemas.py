"""Schemas of the landed tables and of the tables maintained by the jobs."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
STRING_ARRAY = ArrayType(STRING)
BINARY = BinaryType()
TIMESTAMP = TimestampType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()


def build_schema(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the columns of ``base_schemas``, followed by ``fields`` as nullable columns."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


# The twelve candle fields, in the order the exchange returns them.
CANDLE = build_schema(
    open_time=TIMESTAMP,
    open=DOUBLE,
    high=DOUBLE,
    low=DOUBLE,
    close=DOUBLE,
    volume=DOUBLE,
    close_time=TIMESTAMP,
    quote_asset_volume=DOUBLE,
    number_of_trades=LONG,
    taker_buy_base_volume=DOUBLE,
    taker_buy_quote_volume=DOUBLE,
    ignore=STRING,
)
BAR = build_schema(CANDLE, hour=TIMESTAMP)
SENTIMENT_METRICS = build_schema(
    average_sentiment=DOUBLE, mentions=LONG, average_confidence=DOUBLE
)
SNAPSHOT = build_schema(BAR, SENTIMENT_METRICS)
COIN_HOUR = build_schema(coin=STRING, hour=TIMESTAMP)

COINS = build_schema(
    coin=STRING,
    symbol=STRING,
    binance_pair=STRING,
    search_terms=STRING_ARRAY,
    subreddits=STRING_ARRAY,
)
PERSONAS = build_schema(
    persona=STRING,
    prompt=STRING,
    bullish_words=STRING_ARRAY,
    bearish_words=STRING_ARRAY,
    refusal_word=STRING,
)
LEXICON = build_schema(word=STRING, weight=INT)
SEARCH_HITS = build_schema(
    hit_id=LONG,
    coin=STRING,
    subreddit=STRING,
    search_term=STRING,
    fetched_at=TIMESTAMP,
    post_id=STRING,
    title=STRING,
    body=STRING,
    num_comments=LONG,
    created_at=TIMESTAMP,
    reddit_url=STRING,
    external_url=STRING,
)
FEED_LINES = build_schema(line_id=LONG, received_at=TIMESTAMP, payload=STRING)
CANDLE_RESPONSES = build_schema(
    response_id=LONG,
    pair=STRING,
    bar_interval=STRING,
    fetched_at=TIMESTAMP,
    http_status=INT,
    payload=STRING,
)
SNAPSHOT_ROWS = build_schema(build_schema(coin=STRING, snapshot_ts=TIMESTAMP), SNAPSHOT)
SNAPSHOT_FILES = build_schema(object_key=STRING, body=STRING)
PERSONA_REPLIES = build_schema(
    reply_id=LONG,
    post_id=STRING,
    persona=STRING,
    replied_at=TIMESTAMP,
    reply=STRING,
    failure=STRING,
)
POST_LABELS = build_schema(label_id=LONG, post_id=STRING, label=STRING)

# Schemas of the JSON payloads embedded in the landed tables.
SUBMISSION = build_schema(
    id=STRING,
    subreddit=STRING,
    title=STRING,
    selftext=STRING,
    num_comments=LONG,
    created_utc=DOUBLE,
    permalink=STRING,
    url=STRING,
)
JUDGE_REPLY = build_schema(sentiment=STRING, reasoning=STRING)
