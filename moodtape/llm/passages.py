"""Cross-document passage deduplication using sharded Aho-Corasick automata.

A single automaton of all duplicate passages would grow with the corpus, and sharding it and scanning every document
against every shard would be quadratic. Instead, the documents are sharded and each shard receives only the passages
it needs. The text is shuffled once, and four stages reuse that shuffle output:

1. Compute each window's anchor (minimizer): the minimum hash of its shorter n-grams. Adjacent windows usually share
   an anchor, so few anchors are shuffled. A window whose anchor is in no other document cannot be a duplicate.
2. Fingerprint the remaining windows and find the first occurrence of each fingerprint.
3. On the shard with the first occurrence, merge windows into passages and send their text to the shards that need it.
4. On each shard, build an automaton from the received passages and scan all of the shard's documents with it.

Only exact word matches are removed. At worst, a 64-bit fingerprint collision leaves a duplicate window in place.
"""

from collections.abc import Callable
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from moodtape.llm.bundles import FAN_OUT, ShuffleRoute, group_by_shard, unpack_bundles
from moodtape.llm.texts import (
    TokenizedTexts,
    assign_shards,
    run_starts,
    to_offsets,
    window_hashes,
)

_MAX_DOC_ID = np.iinfo(np.int64).max
_SHARED, _CONTINUES = 1, 2
_SHARDS_PER_BUCKET = 2
# A location (the "place" column) packs the shard ID into the high bits and the word position into the low bits.
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def remove_repeated_passages(
    docs: DataFrame,
    width: int = 13,
    shard_bytes: int = 4 * 1024 * 1024,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove every ``width``-word window that also occurs in a document with a smaller ``doc_id``.

    Windows are matched against the original input, and repeats within a single document are kept. Returns ``doc_id``,
    ``n_words``, ``n_removed`` and ``text`` (the remaining words joined by single spaces) for each row.

    Null text is treated as empty, and text shorter than a window is kept. Rows with the same ID each produce a result
    and are not deduplicated against each other; a null ID is treated as the largest possible ID. Other columns are
    ignored, and empty input produces empty output. Each task holds about ``shard_bytes`` of whole texts at a time and
    sends to at most ``fan_out`` destinations.
    """
    if width < 2:
        raise ValueError(f"width must be at least 2, not {width}")
    sharded_df, n_shards = assign_shards(docs, shard_bytes)
    n_buckets = -(-n_shards // _SHARDS_PER_BUCKET)
    tasks = _PassageDedupTasks(
        width,
        anchors=ShuffleRoute(n_buckets, ("anchor", "sender"), fan_out),
        recurring=ShuffleRoute(n_shards, ("anchor",), fan_out),
        windows=ShuffleRoute(
            n_buckets, ("fingerprint", "doc_id", "place", "flags"), fan_out
        ),
        requests=ShuffleRoute(n_shards, ("source", "shift", "flags"), fan_out),
    )

    def apply_per_shard(df: DataFrame, func: Callable, schema: str) -> DataFrame:
        def apply(group: pa.Table) -> pa.Table:
            return pa.table(func(group))

        return group_by_shard(df, n_shards).applyInArrow(apply, schema)

    def cogroup_with_texts(
        messages_df: DataFrame, func: Callable, schema: str
    ) -> DataFrame:
        cogrouped = group_by_shard(sharded_df, n_shards).cogroup(
            group_by_shard(messages_df, n_shards)
        )
        return cogrouped.applyInArrow(
            lambda texts, messages: pa.table(func(texts, messages)), schema
        )

    anchors_df = tasks.anchors.deliver(
        apply_per_shard(sharded_df, tasks.send_anchors, tasks.anchors.schema)
    )
    recurring_df = tasks.recurring.deliver(
        apply_per_shard(anchors_df, tasks.return_recurring, tasks.recurring.schema)
    )
    windows_df = tasks.windows.deliver(
        cogroup_with_texts(recurring_df, tasks.send_windows, tasks.windows.schema)
    )
    requests_df = tasks.requests.deliver(
        apply_per_shard(windows_df, tasks.ask_first_holders, tasks.requests.schema)
    )
    passages_df = cogroup_with_texts(
        requests_df, tasks.send_passages, "shard long, first_id long, passage string"
    )
    return cogroup_with_texts(
        passages_df,
        tasks.remove_matches,
        "doc_id long, n_words long, n_removed long, text string",
    )


class _Shard:
    """The documents of one shard, sorted deterministically so positions are stable across stages and task retries."""

    def __init__(self, texts: pa.Table):
        texts = texts.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = texts["shard"][0].as_py()
        self.words = TokenizedTexts.of(texts["text"].combine_chunks())
        self.doc_ids = np.repeat(
            texts["doc_id"].fill_null(_MAX_DOC_ID).to_numpy(), self.words.counts
        )

    def classify(
        self, values: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Group equal values; return group IDs, each group's first index, and whether it spans multiple doc IDs."""
        _, first_idx, group_ids = np.unique(
            values, return_index=True, return_inverse=True
        )
        doc_ids = self.doc_ids[positions]
        return (
            group_ids,
            first_idx,
            np.bincount(
                group_ids[doc_ids != doc_ids[first_idx][group_ids]],
                minlength=len(first_idx),
            )
            > 0,
        )


@dataclass(frozen=True)
class _PassageDedupTasks:
    """Executor-side logic for each stage. Anchors and fingerprints are deduplicated per shard before the shuffle."""

    width: int
    anchors: ShuffleRoute
    recurring: ShuffleRoute
    windows: ShuffleRoute
    requests: ShuffleRoute

    def _anchors(
        self, hashes: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index in ``starts`` and the anchor of each run of consecutive windows that share an anchor.

        Anchors are truncated to a bucket ID plus 32 bits. A collision only passes extra windows to the next stage.
        """
        ngram_size = self.width // 2
        min_hashes = window_hashes(hashes, ngram_size)
        for _ in range(self.width - ngram_size):
            min_hashes = np.minimum(min_hashes[:-1], min_hashes[1:])
        min_hashes = min_hashes[starts]
        is_run_start = np.diff(starts, prepend=-2) > 1
        is_run_start[run_starts(min_hashes)] = True
        run_idx = np.flatnonzero(is_run_start)
        return run_idx, (min_hashes[run_idx] % (self.anchors.n_shards << 32)).astype(
            np.int64
        )

    def send_anchors(self, texts: pa.Table) -> pa.RecordBatch:
        shard = _Shard(texts)
        anchors = np.sort(
            self._anchors(shard.words.hashes(), shard.words.window_starts(self.width))[
                1
            ]
        )
        anchors = anchors[run_starts(anchors)]
        return self.anchors.send(
            anchors >> 32, anchor=anchors, sender=np.full(len(anchors), shard.number)
        )

    def return_recurring(self, bundles: pa.Table) -> pa.RecordBatch:
        anchors, senders = unpack_bundles(bundles, "anchor", "sender")
        _, group_ids, counts = np.unique(
            anchors, return_inverse=True, return_counts=True
        )
        is_recurring = counts[group_ids] > 1
        return self.recurring.send(senders[is_recurring], anchor=anchors[is_recurring])

    def send_windows(self, texts: pa.Table, recurring: pa.Table) -> pa.RecordBatch:
        """Emit the shard's first occurrence of each candidate duplicate window.

        A window is flagged as a continuation of the previous one if the two always occur together in this shard. A
        chain of such windows only occurs as a whole, so it can be matched as a single passage.
        """
        shard = _Shard(texts)
        hashes = shard.words.hashes()
        starts = shard.words.window_starts(self.width)
        run_idx, anchors = self._anchors(hashes, starts)
        group_ids, _, is_shared = shard.classify(anchors, starts[run_idx])
        is_candidate = is_shared[group_ids] | np.isin(
            anchors, unpack_bundles(recurring, "anchor")[0]
        )
        starts = starts[np.repeat(is_candidate, np.diff(run_idx, append=len(starts)))]

        fingerprints = window_hashes(hashes, self.width)[starts]
        group_ids, first_idx, is_shared = shard.classify(fingerprints, starts)
        counts = np.bincount(group_ids)
        prev_ids = np.where(np.diff(starts, prepend=-2) == 1, np.roll(group_ids, 1), -1)
        prev_varies = (
            np.bincount(
                group_ids[prev_ids != prev_ids[first_idx][group_ids]],
                minlength=len(first_idx),
            )
            > 0
        )
        is_continuation = (
            (prev_ids[first_idx] >= 0)
            & ~prev_varies
            & (counts[prev_ids[first_idx]] == counts)
        )

        order = np.argsort(first_idx)
        fingerprints = fingerprints[first_idx[order]]
        starts = starts[first_idx[order]]
        return self.windows.send(
            fingerprints % self.windows.n_shards,
            fingerprint=fingerprints,
            doc_id=shard.doc_ids[starts],
            place=(shard.number << _POSITION_BITS) + starts,
            flags=(is_shared * _SHARED + is_continuation * _CONTINUES)[order],
        )

    def ask_first_holders(self, bundles: pa.Table) -> pa.RecordBatch:
        """For each shard with a duplicate of a window, request the text from the shard with its first occurrence."""
        fingerprints, doc_ids, locations, flags = unpack_bundles(
            bundles, "fingerprint", "doc_id", "place", "flags"
        )
        distinct, group_ids = np.unique(fingerprints, return_inverse=True)
        first_ids = np.full(len(distinct), _MAX_DOC_ID)
        sources = np.full(len(distinct), _MAX_DOC_ID)
        np.minimum.at(first_ids, group_ids, doc_ids)
        is_first = doc_ids == first_ids[group_ids]
        np.minimum.at(sources, group_ids[is_first], locations[is_first])
        request_idx = np.flatnonzero(~is_first | (flags & _SHARED > 0))
        sources = sources[group_ids[request_idx]]
        shifts = locations[request_idx] - sources
        return self.requests.send(
            sources >> _POSITION_BITS,
            source=sources,
            shift=shifts,
            flags=flags[request_idx],
        )

    def send_passages(self, texts: pa.Table, requests: pa.Table) -> pa.RecordBatch:
        shard = _Shard(texts)
        sources, shifts, flags = unpack_bundles(requests, "source", "shift", "flags")
        order = np.argsort(sources + shifts)
        sources, targets, flags = (
            sources[order],
            (sources + shifts)[order],
            flags[order],
        )
        extends_prev = (
            (np.diff(sources, prepend=-2) == 1)
            & (np.diff(targets, prepend=-2) == 1)
            & (flags & _CONTINUES > 0)
        )
        head_idx = np.flatnonzero(~extends_prev)
        starts = sources[head_idx] & _POSITION_MASK
        lengths = np.diff(head_idx, append=len(sources)) + self.width - 1
        positions = np.repeat(starts - to_offsets(lengths)[:-1], lengths) + np.arange(
            lengths.sum()
        )
        return pa.record_batch(
            {
                "shard": targets[head_idx] >> _POSITION_BITS,
                "first_id": shard.doc_ids[starts],
                "passage": shard.words.joined(positions, lengths),
            }
        )

    def remove_matches(self, texts: pa.Table, passages: pa.Table) -> pa.RecordBatch:
        n_docs = len(texts)
        words = TokenizedTexts.of(
            pa.concat_arrays([*texts["text"].chunks, *passages["passage"].chunks])
        )
        matches = _locate_duplicate_passages(
            words,
            texts["doc_id"].fill_null(_MAX_DOC_ID).to_pylist(),
            passages["first_id"].to_pylist(),
        )
        is_removed = words.covered(*matches)
        n_words = words.counts[:n_docs]
        n_removed = words.totals(is_removed)[:n_docs]
        deduped_texts = words.joined(
            np.flatnonzero(~is_removed[: words.offsets[n_docs]]), n_words - n_removed
        )
        doc_ids = texts["doc_id"].combine_chunks()
        return pa.record_batch(
            {
                "doc_id": doc_ids,
                "n_words": n_words,
                "n_removed": n_removed,
                "text": deduped_texts,
            }
        )


def _locate_duplicate_passages(
    words: TokenizedTexts, doc_ids: list[int], first_ids: list[int]
) -> np.ndarray:
    """Return the start and end offsets of passage matches in documents later than the passage's first document.

    ``words`` must contain the documents followed by the passages.
    """
    encoded, symbols_per_word = _encode_words_as_symbols(words)
    offsets = words.offsets.tolist()
    automaton = ahocorasick.Automaton()
    for first_id, start, end in zip(
        first_ids, offsets[len(doc_ids) :], offsets[len(doc_ids) + 1 :]
    ):
        passage = encoded[start * symbols_per_word : end * symbols_per_word]
        payload = (first_id, end - start)
        automaton.add_word(passage, min(payload, automaton.get(passage, payload)))
    automaton.make_automaton()

    def iter_matches():
        for doc_id, start, end in zip(
            doc_ids if first_ids else [], offsets, offsets[1:]
        ):
            for last_idx, (first_id, length) in automaton.iter(
                encoded[start * symbols_per_word : end * symbols_per_word]
            ):
                if first_id < doc_id:
                    match_end = start + (last_idx + 1) // symbols_per_word
                    yield match_end - length, match_end

    return np.fromiter(iter_matches(), np.dtype((np.int64, 2))).T


def _encode_words_as_symbols(words: TokenizedTexts) -> tuple[str, int]:
    """Encode each word as a fixed number of symbols; return the encoded string and the symbols per word.

    A word's first symbol comes from a separate alphabet so that matches start on word boundaries. The automaton scans
    a node's edges linearly, so several symbols from a small alphabet are much faster than one symbol per word.
    """
    symbols_per_word = max(-(-len(words.vocabulary).bit_length() // 6), 1)
    symbols = np.stack(
        [
            (words.ids >> (6 * i) & 63).astype(np.uint8) + 1
            for i in range(symbols_per_word)
        ],
        axis=1,
    )
    symbols[:, 0] += 64
    return symbols.tobytes().decode("latin-1"), symbols_per_word
