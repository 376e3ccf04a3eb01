"""Synthetic labelled sentences for training the PII span model when no annotated data is available.

All names, numbers and keys are randomly generated on demand, not taken from real people. Each PII kind appears
alongside hard negatives, and some formats are PII only after a context keyword, so the model has to learn context.
"""

import random
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from moodtape.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    SPANS_TYPE,
    Span,
    extract_digits,
    iban_remainder,
    passes_luhn,
)
from moodtape.llm.text_statistics import STOP_WORDS
from moodtape.sources.workspace import materialize

# Template placeholders: # is a digit, N a digit from 2 to 8, B a byte, H a hexadecimal digit, U an uppercase letter
# or digit, X a letter or digit, W a word, Y a year, and M a month or day.
_UNAMBIGUOUS_TEMPLATES = {
    "mailbox": [
        "W.W@W.com",
        "W##@W.W.org",
        "Wé.W@Wü.de",
        "W [at] W [dot] com",
        "W(at)W.net",
        "W at W dot org",
        "W.W {at} W {dot} fr",
        "W @ W.com",
        "W## at W dot co dot uk",
    ],
    "host": [
        "B.B.B.B",
        "B.B.B.B",
        "2HHH:HHH:HHHH:HHHH:HHHH:HHHH:HHH:HHHH",
        "2HHH:HHHH::HHH:HHHH",
        "fe80::HHHH:HHHH:HH",
    ],
    "account": [
        "4###############",
        "4###############",
        "5### #### #### ####",
        "4###-####-####-####",
        "4###.####.####.####",
        "37## ###### #####",
    ],
    "telephone": [
        "(N##) N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "+1 (###) N##-####",
        "+1 (###) N##-####",
        "+N# ## #### ####",
        "0N# #### ####",
        "0N#/#######",
        "0N ## ## ## ##",
        "+N##########",
        "1-N##-N##-####",
    ],
    "ssn": ["N##-N#-N###"],
    "iban": [
        "DE00 #### #### #### #### ##",
        "FR00#######################",
        "ES00 #### #### #### #### ####",
    ],
    "secret": ["AKIA" + "U" * 16, "ghp_" + "X" * 36, "sk-" + "X" * 32],
}
_CONTEXT_DEPENDENT_TEMPLATES = {
    "mailbox": ["W.W at W.com"],
    "account": ["N### #### #### ####", "N###############"],
    "telephone": ["N#########", "N##-####", "N## ### ###", "N## N## ####"],
    "ssn": ["N##N#N###", "N## N# N###"],
    "secret": ["H" * 40, "H" * 32, "H" * 18, "X" * 23 + "#", "XXX#XX#XX", "WWW##"],
}
_HARD_NEGATIVE_TEMPLATES = [
    "Y-M-M",
    "M.M.Y",
    "M/M/Y",
    "Y-M-M M:N#:N#",
    "Y-Y",
    "Y Y Y",
    "M:N#:N#",
    "N ### ###",
    "N## ### ###",
    "N#.###.###",
    "N#.######",
    "N.#########",
    "N###.##",
    "N.#.#",
    "N.#.#####.####",
    "978-#-###-#####-#",
    "978##########",
    "N######",
    "N########",
    "N#########",
    "1############",
    "## ## # ### ## #",
    "# # # # # # # #",
    "N## N# N### N#",
    "N####-####",
    "HHHHHHHH-HHHH-4HHH-aHHH-HHHHHHHHHHHH",
    "H" * 40,
    "H" * 32,
    "W_W_W_W#",
    "W-W-W-W-Y",
    "W at W.com",
    "W at W.W",
    "W@N.#.#",
    "password: WWW",
    "key: WWW",
    "add::face",
    "UU## UUUU UUUU UUUU",
    "QZ## #### #### ####",
]
_TEMPLATE_SYMBOLS = {
    "#": string.digits,
    "N": "2345678",
    "B": [str(value) for value in range(256)],
    "H": "0123456789abcdef",
    "U": string.ascii_uppercase + "234567",
    "X": string.ascii_letters + string.digits,
    "Y": [str(year) for year in range(1950, 2040)],
    "M": [f"{month:02d}" for month in range(1, 13)],
}
_FILLER_WORDS = " ".join(STOP_WORDS.values()).split()
_EXAMPLE_SCHEMA = pa.schema([("text", pa.string()), ("spans", SPANS_TYPE)])


def generate_example_sentences(
    spark: SparkSession, count: int = 3000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``text`` and ground-truth ``spans``, deterministically for a given ``seed``."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                _generate_sentence(random.Random(f"{seed}/{row_id}"))
                for row_id in batch["id"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(rows, _EXAMPLE_SCHEMA)

    return materialize(
        spark.range(count).mapInArrow(
            generate_batches, from_arrow_schema(_EXAMPLE_SCHEMA)
        )
    )


def _generate_sentence(rng: random.Random) -> dict:
    text, spans = "", []
    for _ in range(rng.randint(1, 3)):
        n_filler_words = rng.choice([0, 0, 1, 3, 8])
        text += "".join(
            f"{rng.choice([rng.choice(_FILLER_WORDS), _generate_word(rng)])} "
            for _ in range(n_filler_words)
        )
        kind, prefix, value = _generate_entity(rng)
        opening, closing = rng.choice(
            [("", "")] * 6 + [("", "."), ("", ","), ("", "!"), ('"', '"'), ("<", ">")]
        )
        text += prefix + opening
        if kind != "harmless":
            spans.append(Span(kind, len(text), len(text) + len(value)))
        text += value + closing + rng.choice("     \n")
    return {"text": text, "spans": spans}


def _generate_entity(rng: random.Random) -> tuple[str, str, str]:
    """Return a random entity's kind, context prefix (possibly empty) and value."""
    template_groups = [
        (_UNAMBIGUOUS_TEMPLATES, 0.3),
        (_CONTEXT_DEPENDENT_TEMPLATES, 1.0),
        ({"harmless": _HARD_NEGATIVE_TEMPLATES}, 0.3),
    ]
    templates_by_kind, keyword_prob = rng.choices(template_groups, [5, 2, 5])[0]
    kind, template = rng.choice(
        [
            (kind, template)
            for kind, templates in templates_by_kind.items()
            for template in templates
        ]
    )
    value = _fill_template(template, rng)
    while (
        templates_by_kind is _UNAMBIGUOUS_TEMPLATES
        and kind == "account"
        and not passes_luhn(extract_digits(value))
    ):
        value = _fill_template(template, rng)
    if kind == "iban":
        value = f"{value[:2]}{98 - iban_remainder(value):02d}{value[4:]}"
    separators = (
        ["=", " = ", ": "]
        if kind == "secret"
        else [" ", " ", ": ", " is ", " no. ", " number ", " me on "]
    )
    return (
        kind,
        (
            rng.choice(CONTEXT_KEYWORDS[kind].split()) + rng.choice(separators)
            if rng.random() < keyword_prob
            else ""
        ),
        value,
    )


def _fill_template(template: str, rng: random.Random) -> str:
    return "".join(
        (
            _generate_word(rng)
            if symbol == "W"
            else rng.choice(_TEMPLATE_SYMBOLS.get(symbol, symbol))
        )
        for symbol in template
    )


def _generate_word(rng: random.Random) -> str:
    return "".join(
        rng.choice("bcdfghlmnprstvw") + rng.choice("aeiou")
        for _ in range(rng.randint(1, 4))
    )
