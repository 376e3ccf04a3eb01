"""Document-level text statistics used as inputs to the quality rules."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from moodtape.llm.texts import TokenizedTexts, run_starts, mix_hash64, window_hashes

REPEAT_WINDOW = 8

# The most frequent function words of each language supported by the stop-word rule.
STOP_WORDS = {
    "de": "als auch auf das dem den der des die ein eine es für im in ist mit nicht sich und von zu",
    "en": "a an and are as at be by for from have in is it not of on that the this to was with",
    "es": "a al con de del el en es la las los no para por que se su un una y",
    "fr": "à au avec dans de des du en est et il la le les par pas pour que qui sur un une",
}
_ALL_STOP_WORDS = sorted(
    {word for words in STOP_WORDS.values() for word in words.split()}
)
_PLAIN_WORD_PATTERN = r"""^["'(«¿¡“]?\pL[\pL\pM'’-]*["')»”]?[.,;:!?]?["')»”]?$"""
_SENTENCE_END_PATTERN = r"""[^.!?][.!?。]["')»”]?$"""

STATISTICS_TYPE = pa.struct(
    (name, pa.int64())
    for name in (
        "n_words word_chars n_symbols n_dup_lines n_repeat_words n_lines n_plain n_upper n_stop n_sentences "
        "n_echoes n_distinct n_commonest"
    ).split()
)


def text_statistics(texts: pa.Array) -> pa.Array:
    """Return a :data:`STATISTICS_TYPE` struct per text. Word-level features are computed once per distinct word."""
    words = TokenizedTexts.of(texts)
    vocabulary = words.vocabulary
    word_features = {
        "word_chars": pc.utf8_length(vocabulary),
        "n_symbols": pc.count_substring_regex(vocabulary, "[#*$%&|<>]"),
        "n_plain": pc.match_substring_regex(vocabulary, _PLAIN_WORD_PATTERN),
        "n_upper": pc.utf8_is_upper(vocabulary),
        "n_stop": pc.is_in(
            pc.utf8_lower(pc.ascii_rtrim(vocabulary, ".,")),
            pa.array(_ALL_STOP_WORDS, vocabulary.type),
        ),
        "n_sentences": pc.match_substring_regex(vocabulary, _SENTENCE_END_PATTERN),
    }
    stats = {
        name: words.totals(values.to_numpy(zero_copy_only=False)[words.ids])
        for name, values in word_features.items()
    }
    word_keys = (words.owners << 32) | words.ids
    stats["n_words"] = words.counts
    stats["n_echoes"] = words.totals(np.diff(word_keys, prepend=-1) == 0)
    stats["n_repeat_words"] = words.totals(
        _find_repeated_window_words(words, word_keys)
    )
    stats["n_distinct"], stats["n_commonest"] = _distinct_and_max_counts(
        word_keys, len(texts)
    )
    stats["n_lines"], stats["n_dup_lines"] = _count_lines_and_duplicates(texts)
    return pa.StructArray.from_arrays(
        [stats[field.name] for field in STATISTICS_TYPE], fields=list(STATISTICS_TYPE)
    )


def _distinct_and_max_counts(
    keys: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct key count and highest key frequency. A key's high 32 bits hold its text index."""
    sorted_keys = np.sort(keys)
    starts = run_starts(sorted_keys)
    max_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(
        max_counts, sorted_keys[starts] >> 32, np.diff(starts, append=len(sorted_keys))
    )
    return np.bincount(sorted_keys[starts] >> 32, minlength=n_texts), max_counts


def _count_lines_and_duplicates(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines, and how many of them duplicate an earlier line."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    non_blank = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    text_indices = (
        line_lists.value_parent_indices().to_numpy()[non_blank].astype(np.int64)
    )
    n_lines = np.bincount(text_indices, minlength=len(texts))
    n_distinct, _ = _distinct_and_max_counts(
        (text_indices << 32) | lines.dictionary_encode().indices.to_numpy()[non_blank],
        len(texts),
    )
    return n_lines, n_lines - n_distinct


def _find_repeated_window_words(
    words: TokenizedTexts, word_keys: np.ndarray
) -> np.ndarray:
    """Flag words in n-grams that repeat within a text. Candidates are found by hash, then compared word by word."""
    starts = words.window_starts(REPEAT_WINDOW)
    hashes = window_hashes(mix_hash64(word_keys), REPEAT_WINDOW)[starts]
    order = np.argsort(hashes)
    hash_matches = np.flatnonzero(np.diff(hashes[order]) == 0)
    pairs = starts[order[np.stack([hash_matches, hash_matches + 1])]]
    is_equal = np.logical_and.reduce(
        [np.equal(*word_keys[pairs + offset]) for offset in range(REPEAT_WINDOW)]
    )
    repeat_starts = pairs[:, is_equal].ravel()
    return words.covered(repeat_starts, repeat_starts + REPEAT_WINDOW)
