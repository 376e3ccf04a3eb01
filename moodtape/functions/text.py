"""Column expressions for post text, tokenization and sentiment label scores."""

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    concat,
    create_map,
    expr,
    forall,
    lit,
    lower,
    regexp_extract_all,
    regexp_like,
    substring,
    try_element_at,
    when,
)

from moodtape.functions.columns import ColumnOrName

# The three sentiment labels and their scores.
LABEL_SCORES = {"positive": 1, "neutral": 0, "negative": -1}
LABELS = tuple(LABEL_SCORES)

_WORD_PATTERN = "[a-z]+"


def compose_text(title: ColumnOrName = "title", body: ColumnOrName = "body") -> Column:
    """Concatenate title and body with a space. Nulls are treated as empty strings, and the space is always kept."""
    return concat(coalesce(title, lit("")), lit(" "), coalesce(body, lit("")))


def truncate_model_input(text: Column, max_chars: int | None) -> Column:
    """Truncate ``text`` to the model's input limit of ``max_chars`` code points, if there is one."""
    return text if max_chars is None else substring(text, 1, max_chars)


def words(text: ColumnOrName) -> Column:
    """Tokenize the lowercased text into maximal runs of a-z, preserving order and duplicates."""
    return regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0)


def mentions_term(lower_text: ColumnOrName, lower_term: ColumnOrName) -> Column:
    """Check whether the text contains the literal term with no a-z or 0-9 directly before or after it.

    Both inputs must already be lowercase, which also guarantees that the term cannot contain the regex end-quote marker.
    """
    pattern = concat(lit(r"(?<![a-z0-9])\Q"), lower_term, lit(r"\E(?![a-z0-9])"))
    return regexp_like(lower_text, pattern)


def label_score(label: ColumnOrName) -> Column:
    """Map a case-insensitive sentiment label to 1, 0 or -1; null for any other text."""
    scores = create_map(*(lit(item) for pair in LABEL_SCORES.items() for item in pair))
    return try_element_at(scores, lower(label))


def sign_label(net_score: Column) -> Column:
    """Map the sign of a number to a sentiment label, preserving nulls."""
    return (
        when(net_score > 0, "positive")
        .when(net_score < 0, "negative")
        .when(net_score == 0, "neutral")
    )


def score_spread(scores: ColumnOrName) -> Column:
    """Return the range (max minus min) of an array of scores, or null if any element is null."""
    return when(
        forall(scores, lambda score: score.isNotNull()),
        array_max(scores) - array_min(scores),
    )


def _in_vocabulary_sql(vocabulary: Iterable[str | None]) -> str:
    """Build a SQL predicate that tests ``word`` with one hash lookup. As SQL, a long list takes a single JVM call.

    Entries that :func:`words` can never produce are skipped, so no escaping is needed.
    """
    literals = sorted(
        {
            f"'{entry}'"
            for entry in vocabulary
            if entry and re.fullmatch(_WORD_PATTERN, entry)
        }
    )
    return f"word IN ({', '.join(literals)})" if literals else "false"


def filter_words_in_vocabulary(
    words_column: str, vocabulary: Iterable[str | None]
) -> Column:
    """Filter a :func:`words` array column to the words in ``vocabulary``, keeping duplicates."""
    return expr(f"filter(`{words_column}`, word -> {_in_vocabulary_sql(vocabulary)})")


def sum_word_weights(words_column: str, weights: Mapping[str, int]) -> Column:
    """Sum the weights of a :func:`words` array column. Words missing from ``weights`` count as zero.

    Uses one lookup per distinct weight, because a map literal would need a linear scan.
    """
    words_by_weight = defaultdict(list)
    for word, weight in weights.items():
        words_by_weight[weight].append(word)
    when_clauses = " ".join(
        f"WHEN {_in_vocabulary_sql(entries)} THEN {weight:d}"
        for weight, entries in words_by_weight.items()
    )
    weight_sql = (
        f"CASE WHEN NOT {_in_vocabulary_sql(weights)} THEN 0 {when_clauses} END"
    )
    return expr(
        f"aggregate(`{words_column}`, 0L, (total, word) -> total + {weight_sql})"
    )
