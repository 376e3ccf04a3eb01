"""Generators for small synthetic landing tables with many ties, nulls, boundary values and malformed text."""

import json
import math
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq

from moodtape import schemas
from moodtape.defaults import PERSONA_KEYS
from moodtape.plans.settings import (
    COMPACTION_CUTOFF,
    LOAD_BOUNDARIES,
    RUN_TIME,
    SCHEDULED_RUN_TIMES,
)
from tests.rows import make_arrow_table, make_candle, coin, make_response

SCHEMAS = {
    "coins": schemas.COINS,
    "personas": schemas.PERSONAS,
    "lexicon": schemas.LEXICON,
    "search_hits": schemas.SEARCH_HITS,
    "feed_lines": schemas.FEED_LINES,
    "candle_responses": schemas.CANDLE_RESPONSES,
    "snapshot_rows": schemas.SNAPSHOT_ROWS,
    "snapshot_files": schemas.SNAPSHOT_FILES,
    "persona_replies": schemas.PERSONA_REPLIES,
    "post_labels": schemas.POST_LABELS,
}

HOUR = timedelta(hours=1)
TICK = timedelta(microseconds=1)
DST_TRANSITION = datetime(2025, 11, 2, 6, tzinfo=UTC)
COINS = ["vel", "007", "two words", "ünï=50%"]
POST_IDS = [f"p{i}" for i in range(150)] + ["", "1e3", "P1", "🚀", "\uffee"]
WORDS = [
    *(
        "good",
        "GOOD",
        "bad",
        "awful",
        "plain",
        "nope",
        "vel",
        "$VEL",
        "velocity",
        "vel wave",
        "xvel",
        "v.l",
        "val",
    ),
    *("tor++", "tor++x", "🚀", "a🚀", "价格", "$abc", "$abcdefg", "$ab1", "$xy"),
    *("a\\", '"', ",", "\\", "\r\n", "\t", ""),
]
FETCH_TIMES = [
    *SCHEDULED_RUN_TIMES,
    *LOAD_BOUNDARIES,
    RUN_TIME + TICK,
    RUN_TIME - HOUR,
    DST_TRANSITION,
]


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every landing table to ``output_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    tables_with_duplicates = {
        "search_hits": _make_search_hits(rng),
        "feed_lines": _make_feed_lines(rng),
        "candle_responses": _make_candle_responses(rng),
        "snapshot_rows": _make_snapshot_rows(rng),
        "persona_replies": _make_persona_replies(rng),
    }
    for rows in tables_with_duplicates.values():
        rows += rng.sample(rows, len(rows) // 10)
        rng.shuffle(rows)
    labels = ["positive", "NEGATIVE", "Neutral", "neutral ", "", None, "spam"]
    return {
        **tables_with_duplicates,
        "coins": [
            coin(
                "vel",
                ["vel", "$vel", None, "", "VEL", "vel wave", "v.l"],
                ["Porch", "", "SideBetsLounge", "porch"],
            ),
            coin("007", ["tor++", "🚀", "价格", "a\\", "vel"], [None, "Porch"])
            | {"binance_pair": "VELUSD"},
            coin("two words", ["plain"], []),
            coin("ünï=50%", []),
            coin("xy"),
        ],
        "personas": [
            {
                "persona": persona,
                "prompt": f"Be {persona}.",
                "bullish_words": rng.choices(
                    ["good", "plain", "vel", None], k=rng.randrange(4)
                ),
                "bearish_words": rng.choices(
                    ["bad", "awful", "vel", "GOOD"], k=rng.randrange(4)
                ),
                "refusal_word": rng.choice(["nope", "", "never", "never"]),
            }
            for persona in PERSONA_KEYS[seed % 2 :]
        ],
        "lexicon": [
            {"word": word, "weight": weight}
            for word, weight in zip(WORDS, [2, 3, -1, -3, 0])
        ],
        "snapshot_files": _make_snapshot_files(rng),
        "post_labels": [
            {
                "label_id": label_id,
                "post_id": rng.choice([*POST_IDS, "unknown"]),
                "label": rng.choice(labels),
            }
            for label_id in range(200)
        ],
    }


def _text(rng: Random) -> str | None:
    phrase = " ".join(rng.choices(WORDS, k=rng.randrange(6)))
    return rng.choice(
        [phrase] * 8
        + [
            None,
            " Same Title",
            "same title  ",
            "🚀" * 509 + " good",
            "x " * 999 + phrase,
        ]
    )


def _random_created_at(rng: Random) -> datetime | None:
    recent = RUN_TIME - HOUR * rng.choice(
        [1, 1, 1, 2, 26, rng.randrange(130), rng.randrange(40)]
    )
    base = rng.choice(
        [recent] * 8
        + [DST_TRANSITION - HOUR, DST_TRANSITION, RUN_TIME - 720 * HOUR, None]
    )
    return base and base + timedelta(minutes=rng.choice([0, 0, 9, 10, 11, 20, 31, 59]))


def _make_search_hits(rng: Random) -> list[dict]:
    created_at_by_post = {post_id: _random_created_at(rng) for post_id in POST_IDS}
    return [
        {
            "hit_id": hit_id,
            "coin": rng.choice([*COINS, "vel", "vel", "unlisted"]),
            "subreddit": rng.choice(["Porch", "porch"]),
            "search_term": rng.choice(["vel", "VEL", ""]),
            "fetched_at": rng.choice(FETCH_TIMES),
            "post_id": post_id,
            "title": _text(rng),
            "body": _text(rng),
            "num_comments": rng.choice([None, -2, 0, 3, 3, 2**40]),
            "created_at": (
                created_at_by_post[post_id]
                if rng.random() < 0.8
                else _random_created_at(rng)
            ),
            "reddit_url": rng.choice([None, "page"]),
            "external_url": rng.choice(
                [None, "", "link", "LINK", "same title", f"link{hit_id}"]
            ),
        }
        for hit_id, post_id in enumerate(rng.choices(POST_IDS, k=700), start=-5)
    ]


def _make_feed_lines(rng: Random) -> list[dict]:
    def make_payload() -> str:
        created_at = _random_created_at(rng)
        fields = {
            "id": rng.choice([*POST_IDS, None]),
            "flair": {"id": "nested", "title": "vel"},
            "subreddit": rng.choice(
                ["Porch", "PORCH", "sidebetslounge", "Elsewhere", None]
            ),
            "num_comments": rng.choice([4, -1, 4.0, "4", None, [4], True]),
            "created_utc": rng.choice(
                [created_at and created_at.timestamp()] * 6
                + ["1764590400", 1764590400.25, {}]
            ),
            "title": _text(rng),
            "selftext": _text(rng),
            "permalink": rng.choice(["/r/x", "", None]),
            "url": rng.choice(["link", ""]),
        }
        text = json.dumps(
            {name: value for name, value in fields.items() if rng.random() < 0.95}
        )
        return rng.choice(
            [text] * 25
            + [
                f" {text}\n",
                text[:-3],
                f"{text}x",
                text + text,
                f"[{text}]",
                "",
                "7",
                None,
            ]
        )

    return [
        {
            "line_id": line_id,
            "received_at": rng.choice(FETCH_TIMES),
            "payload": make_payload(),
        }
        for line_id in range(400)
    ]


def _make_candle_responses(rng: Random) -> list[dict]:
    responses = []
    for response_id in range(90):
        minutes = rng.choice([60, 60, 60, 15])
        latest_open_time = rng.choice(
            [
                RUN_TIME,
                RUN_TIME - 40 * HOUR,
                RUN_TIME - 95 * HOUR,
                DST_TRANSITION + 3 * HOUR,
            ]
        )
        candles = [
            make_candle(
                latest_open_time - timedelta(minutes=minutes * lag),
                rng.choice([0, 100, 100, *range(95, 105)]),
                minutes,
            )
            for lag in rng.choices(range(50), k=rng.randrange(1, 40))
        ]
        candle_to_mutate = rng.choice(candles)
        match rng.randrange(14):
            case 0:
                candle_to_mutate[6] += 1
            case 1:
                candle_to_mutate[4], candle_to_mutate[8] = (
                    rng.choice([101, 99.5, "-1.5", "1e2"]),
                    "7",
                )
            case 2:
                candle_to_mutate[rng.randrange(11)] = rng.choice(
                    [None, "n/a", "NaN", "1e999", " 1", "1d", "", True, [1]]
                )
            case 3:
                candle_to_mutate[rng.choice([0, 6, 8])] = rng.choice([5.0, "5.0"])
            case 4:
                candles.append(
                    rng.choice(
                        [candle_to_mutate[:11], [*candle_to_mutate, "0"], None, 7, {}]
                    )
                )
            case 5:
                candle_to_mutate[11] = rng.choice([None, "", 'a "b", c', 0])
        text = json.dumps(
            candles, separators=rng.choice([(",", ":"), (",", ":"), (", ", ": ")])
        )
        responses.append(
            make_response(
                response_id,
                rng.choice([text] * 25 + [text[:-1], f"{text}]", "[]", "{}", None]),
                pair=rng.choice(
                    ["VELUSD", "VELUSD", "TWO WORDSUSD", "ÜNÏ=50%USD", "velusd"]
                ),
                bar_interval="1h" if minutes == 60 else "15m",
                fetched_at=rng.choice(FETCH_TIMES),
                http_status=rng.choice([200] * 20 + [429, None]),
            )
        )
    return responses


def _make_snapshot_rows(rng: Random) -> list[dict]:
    rows = []
    for name in [*COINS, "flat", "single"]:
        for offset in (
            [0] if name == "single" else rng.sample([-400, -150, -90, -20, 0, 1, 30], 5)
        ):
            snapshot_ts = COMPACTION_CUTOFF + offset * HOUR
            for lag in range(1 if name == "single" else 70):
                values = {
                    "close": rng.choice(
                        [*range(95, 105)] * 4 + [0, None, math.nan, math.inf]
                    ),
                    "average_sentiment": rng.choice(
                        [0, 0.15, -0.15, 0.1, 1, -1, -0.5] * 4 + [None, math.nan]
                    ),
                    "mentions": rng.choice(
                        [0, 0, 1, 1, 1, 3, 12] * 30 + [None, -1, 10**8]
                    ),
                    "volume": rng.choice([1.5, -math.inf]),
                }
                if name == "flat":
                    values = {"close": 0.1, "average_sentiment": 0.3, "mentions": 2}
                rows.append(
                    {
                        "coin": name,
                        "snapshot_ts": snapshot_ts,
                        "hour": snapshot_ts - lag * HOUR,
                        **values,
                    }
                )
    return rows


def _make_snapshot_files(rng: Random) -> list[dict]:
    def make_csv_field(name: str, hour: datetime) -> str:
        if name in ("hour", "open_time", "close_time"):
            text = hour.astimezone(
                rng.choice([UTC, ZoneInfo("America/New_York")])
            ).isoformat(" ")
            return rng.choice(
                [text] * 40 + ["", "2025-11-31 01:00:00-05:00", text[:19], "soon"]
            )
        valid_value = rng.choice(
            ["0.0", "1.0", "1", "9.0"]
            if name == "mentions"
            else ["0.5", "-0.2", "1e0", "0"]
        )
        return rng.choice(
            [valid_value] * 150 + ["", "nan", "inf", "1e999", "2.5", " 1", "1f"]
        )

    bodies = [
        "",
        "\n",
        "hour,close",
        "hour,close\n\n",
        "no header\nat all\n",
        "Hour,close\n1,2\n",
    ]
    for _ in range(18):
        header = rng.choice(
            [schemas.SNAPSHOT.names, ["mentions", "note", "hour", "close", "close"]]
        )
        start = (
            rng.choice([DST_TRANSITION, COMPACTION_CUTOFF]) - rng.randrange(40) * HOUR
        )
        lines = [
            ",".join(
                make_csv_field(name, start + rng.randrange(60) * HOUR)
                for name in header
            )
            for _ in range(50)
        ]
        lines = [
            rng.choice([line] * 30 + ["", line[:20], f"{line},"]) for line in lines
        ]
        bodies.append(rng.choice(["\n", "\r\n"]).join([",".join(header), *lines, ""]))
    suffixes = [
        "20251018T000000Z.csv",
        "20251103T010203Z.csv",
        "20251001T000000Z.csv",
        "20251332T000000Z.csv",
        "copy.csv",
    ]
    prefixes = [f"sentiment/{name}/dt=2025-11-03/" for name in COINS * 3] + [
        "scratch/vel/",
        "sentiment/",
        "sentiment//",
    ]
    return [
        {
            "object_key": f"{rng.choice(prefixes)}{i}_{rng.choice(suffixes)}",
            "body": body,
        }
        for i, body in enumerate(bodies)
    ]


def _make_persona_replies(rng: Random) -> list[dict]:
    def make_payload() -> str | None:
        sentiment = rng.choice(
            ["positive", "neutral", "negative"] * 30 + ["Positive", "neutral ", None, 1]
        )
        text = json.dumps(
            {
                "sentiment": sentiment,
                "reasoning": rng.choice(["because", 'so "é"', ""] * 30 + [None]),
            }
        )
        return rng.choice(
            [text] * 120 + [None, "", text[:-1], f"{text} ok", f"[{text}]", "positive"]
        )

    calls = [
        (post_id, persona)
        for post_id in [*rng.sample(POST_IDS, 70), "unknown"]
        for persona in [*PERSONA_KEYS, "retired"]
        for _ in range(rng.choice([1] * 30 + [2] * 9 + [0]))
    ]
    return [
        {
            "reply_id": reply_id,
            "post_id": post_id,
            "persona": persona,
            "replied_at": rng.choice(FETCH_TIMES),
            "reply": make_payload(),
        }
        for reply_id, (post_id, persona) in enumerate(calls)
    ]
