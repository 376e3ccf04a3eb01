"""An interpolated modified Kneser-Ney trigram model with counts sharded across the cluster.

See Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling" (1998).

Words are hashed into 2 ** 21 slots, which bounds the size of the unigram tables (the only n-gram tables that are
broadcast) without pruning the vocabulary. Trigrams are sharded by their middle word, which co-locates each one with its
context and its bigram, so a single join covers all orders. To limit skew, a frequent middle word is split across
several shards by the preceding word.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, lit

from moodtape.llm.bundles import (
    FAN_OUT,
    ShuffleRoute,
    bundle_schema,
    group_by_shard,
    partition_into_bundles,
    unpack_bundles,
    compress_ints,
    unpack,
)
from moodtape.llm.texts import (
    TokenizedTexts,
    slice_batches_by_bytes,
    release_memory,
    run_starts,
    mix_hash64,
    slice_bounds,
    to_offsets,
    sanitize_text,
)
from moodtape.operators.joins import broadcast_if_small
from moodtape.session import get_shuffle_partitions
from moodtape.sources.outputs import save_table
from moodtape.sources.workspace import materialize

UNSEEN, BEGIN, END = range(3)
_ID_BITS = 21
_ID_MASK = (1 << _ID_BITS) - 1
# Probabilities sum to one over all word slots plus END.
N_OUTCOMES = (1 << _ID_BITS) - 2

_TRIGRAM_FIELDS = ("middle", "first", "last")
_RESPONSE_FIELDS = ("row_key", "n_tokens", "surprisal")
_COUNTS_SCHEMA = bundle_schema(*_TRIGRAM_FIELDS, "count")
# Slice sizes in bytes for the text and compressed "last" columns. Each holds a few hundred thousand trigrams.
_SLICE_BYTES = {"text": 2 * 1024 * 1024, "last": 512 * 1024}
# Surprisal is summed in fixed point (integer millionths) so the result does not depend on summation order.
_FIXED_POINT_SCALE = 1_000_000
# Maximum trigrams scored per shard replica (lane), as a multiple of the shard's training size.
_LANE_LOAD = 8


def token_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated slot sequences (BEGIN, BEGIN, word slots, END) and each text's number of tokens to predict.

    Title-case words are lowercased, and trailing commas and periods are stripped. A trigram model cannot distinguish
    a run of one common word from normal prose, so a word equal to both of its predecessors is mapped to UNSEEN.
    """
    tokenized = TokenizedTexts.of(texts)
    trimmed = pc.ascii_rtrim(tokenized.vocabulary, ".,")
    hashes = tokenized.hashes(
        pc.if_else(pc.utf8_is_title(trimmed), pc.utf8_lower(trimmed), trimmed)
    )
    slots = np.full(len(hashes) + 3 * len(texts), BEGIN)
    slots[np.arange(len(hashes)) + 3 * tokenized.owners + 2] = (
        hashes % (N_OUTCOMES - 1) + END + 1
    )
    slots[tokenized.offsets[1:] + 3 * np.arange(len(texts)) + 2] = END
    slots[2:][(slots[2:] == slots[1:-1]) & (slots[2:] == slots[:-2])] = UNSEEN
    return slots, tokenized.counts + 1


def estimate_discounts(count_of_counts: Sequence[int]) -> list[float]:
    """Estimate the discounts for counts of 0, 1, 2 and 3+, given the number of n-grams that occur one to four times."""
    if min(count_of_counts) > 0:
        scale = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
        discounts = [
            count
            - (count + 1) * scale * count_of_counts[count] / count_of_counts[count - 1]
            for count in (1, 2, 3)
        ]
        if min(discounts) > 0:
            return [0.0, *discounts]
    return [0.0, 0.5, 1.0, 1.5]


class _NgramTable:
    """The n-grams of one order, sorted by key. A key's low bits encode the last word and the rest encode the context."""

    def __init__(
        self, keys: np.ndarray, counts: np.ndarray, discounts: Sequence[float]
    ):
        starts = run_starts(keys >> _ID_BITS)
        ngram_discounts = np.asarray(discounts)[np.minimum(counts, 3)]
        context_totals = np.add.reduceat(counts, starts)
        self._shares = keys, (counts - ngram_discounts) / np.repeat(
            context_totals, np.diff(starts, append=len(keys))
        )
        self._leftovers = (
            keys[starts] >> _ID_BITS,
            np.add.reduceat(ngram_discounts, starts) / context_totals,
        )

    def interpolate(
        self, keys: np.ndarray, lower_order_probs: np.ndarray | float
    ) -> np.ndarray:
        return (
            _lookup_sorted(*self._shares, keys, 0.0)
            + _lookup_sorted(*self._leftovers, keys >> _ID_BITS, 1.0)
            * lower_order_probs
        )


@dataclass(frozen=True)
class _Vocabulary:
    """Compressed vocabulary data broadcast to every task. Word IDs are frequency ranks, so they compress well."""

    slots: bytes
    counts: bytes
    shard_size: int
    predecessors: bytes = b""
    discounts: Sequence[Sequence[float]] = ()

    @cached_property
    def _ids(self) -> np.ndarray:
        ids = np.full(1 << _ID_BITS, UNSEEN, np.int32)
        slots = unpack(self.slots)
        ids[slots] = np.arange(len(slots))
        return ids

    @cached_property
    def _line(self) -> np.ndarray:
        """Cumulative count offsets for range partitioning. Each ID spans its count, and shards are equal-width ranges."""
        return to_offsets(np.maximum(unpack(self.counts), 1))

    @cached_property
    def unigrams(self) -> np.ndarray:
        continuation_counts = unpack(self.predecessors)
        seen_ids = np.flatnonzero(continuation_counts)
        unigram_table = _NgramTable(
            seen_ids, continuation_counts[seen_ids], self.discounts[0]
        )
        return unigram_table.interpolate(
            np.arange(len(continuation_counts)), 1 / N_OUTCOMES
        )

    def trigrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys of all trigrams in text order, and the number of trigrams per text."""
        slots, n_tokens = token_slots(texts)
        ids = self._ids[slots].astype(np.int64)
        return (
            _encode_trigram_key(ids[1:-1], ids[:-2], ids[2:])[ids[2:] != BEGIN],
            n_tokens,
        )

    def shards(self, keys: np.ndarray) -> np.ndarray:
        middle = keys >> (2 * _ID_BITS)
        start = self._line[middle]
        end = self._line[middle + 1]
        return (
            start + (mix_hash64(keys >> _ID_BITS) >> 1).astype(np.int64) % (end - start)
        ) // self.shard_size

    def shard_ranges(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last shard of each key's middle word. Bigrams are stored in the first but needed by all."""
        middle = keys >> (2 * _ID_BITS)
        return (
            self._line[middle] // self.shard_size,
            (self._line[middle + 1] - 1) // self.shard_size,
        )


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained model, made up of a broadcast vocabulary and tables of trigram counts and bigram continuation counts."""

    vocabulary: Broadcast
    trigrams: DataFrame
    bigrams: DataFrame

    @classmethod
    def train(
        cls,
        reference_df: DataFrame,
        path: str,
        shard_size: int = 1 << 20,
        fan_out: int = FAN_OUT,
    ) -> Self:
        """Train on the ``text`` column of ``reference_df`` and save the model to a new directory at ``path``.

        Each shard holds up to about ``shard_size`` trigrams, and only grows larger once there are 2 ** 21 shards. Null
        text is treated as empty. With no training text, the model gives every word the same probability.
        """
        spark = reference_df.sparkSession
        texts_df = reference_df.select(sanitize_text())
        counts = _compute_histogram(
            texts_df, "text", lambda batch: token_slots(batch["text"])[0]
        )
        seen_slots = np.flatnonzero(counts[END + 1 :]) + END + 1
        slots = np.concatenate(
            [
                [UNSEEN, BEGIN, END],
                seen_slots[np.argsort(-counts[seen_slots], kind="stable")],
            ]
        )
        shard_size = min(
            shard_size, max(int(counts.sum()) // get_shuffle_partitions(spark), 1 << 12)
        )
        shard_size = max(shard_size, ((int(counts.sum()) + END) >> _ID_BITS) + 1)
        route = ShuffleRoute(
            int(counts.sum()) // shard_size + 1, (*_TRIGRAM_FIELDS, "count"), fan_out
        )
        vocabulary = _Vocabulary(
            compress_ints(slots), compress_ints(counts[slots]), shard_size
        )
        vocabulary_bc = spark.sparkContext.broadcast(vocabulary)

        def count_trigrams(batch: pa.RecordBatch) -> pa.RecordBatch:
            keys = vocabulary_bc.value.trigrams(batch["text"])[0]
            all_words_seen = np.logical_and.reduce(
                [ids != UNSEEN for ids in _words(keys).values()]
            )
            keys, partial_counts = np.unique(keys[all_words_seen], return_counts=True)
            return route.send(
                vocabulary_bc.value.shards(keys), **_words(keys), count=partial_counts
            )

        def count_bigrams(bundles: pa.RecordBatch) -> pa.RecordBatch:
            middle, last = unpack_bundles(bundles, "middle", "last")
            keys, partial_counts = np.unique(
                _encode_trigram_key(middle, 0, last), return_counts=True
            )
            return route.send(
                vocabulary_bc.value.shard_ranges(keys)[0],
                **_words(keys),
                count=partial_counts,
            )

        trigrams_df = save_table(
            _aggregate_partial_counts(
                _map_slices(texts_df, "text", count_trigrams, route.schema), route
            ),
            f"{path}/trigrams",
        )
        bigrams_df = save_table(
            _aggregate_partial_counts(
                _map_slices(trigrams_df, "last", count_bigrams, route.schema), route
            ),
            f"{path}/bigrams",
        )
        vocabulary_bc.destroy()

        continuation_counts = _compute_histogram(
            bigrams_df.select("last"),
            "last",
            lambda bundles: unpack_bundles(bundles, "last")[0],
        )
        count_histograms = [
            np.bincount(np.minimum(continuation_counts, 5), minlength=5)
        ] + [
            _compute_histogram(
                ngrams_df,
                "last",
                lambda bundles: np.minimum(unpack_bundles(bundles, "count")[0], 5),
            )
            for ngrams_df in (bigrams_df, trigrams_df)
        ]
        discounts = [
            estimate_discounts(histogram[1:5].tolist())
            for histogram in count_histograms
        ]
        vocabulary = replace(
            vocabulary,
            predecessors=compress_ints(continuation_counts[: len(slots)]),
            discounts=discounts,
        )
        spark.createDataFrame(pa.Table.from_pylist([vars(vocabulary)])).write.parquet(
            f"{path}/vocabulary"
        )
        return cls(spark.sparkContext.broadcast(vocabulary), trigrams_df, bigrams_df)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the model that :meth:`train` saved to ``path``."""
        vocabulary = _Vocabulary(
            **spark.read.parquet(f"{path}/vocabulary").first().asDict()
        )
        ngram_dfs = (
            spark.read.schema(_COUNTS_SCHEMA).parquet(f"{path}/{name}")
            for name in ("trigrams", "bigrams")
        )
        return cls(spark.sparkContext.broadcast(vocabulary), *ngram_dfs)

    def perplexities(
        self, df: DataFrame, passes: int = 2, fan_out: int = FAN_OUT
    ) -> DataFrame:
        """Compute the per-word ``perplexity`` of the full ``text`` for each distinct ``row_key``, counting END as a word.

        Every trigram is shuffled to its shard. Shards are processed over ``passes`` passes, each materialized before
        the next starts, which reduces scratch space at the cost of rereading the texts. To handle skew, a shard that
        receives far more lookups than its training size is replicated.
        """
        vocabulary_bc = self.vocabulary
        texts_df = df.select("row_key", sanitize_text())

        def get_request_shards(batch: pa.RecordBatch) -> np.ndarray:
            return vocabulary_bc.value.shards(
                vocabulary_bc.value.trigrams(batch["text"])[0]
            )

        request_counts = np.trim_zeros(
            _compute_histogram(texts_df.select("text"), "text", get_request_shards), "b"
        )
        replica_counts = -(
            -request_counts // (_LANE_LOAD * vocabulary_bc.value.shard_size)
        )
        pass_dfs = [
            materialize(
                self._surprisals(texts_df, replica_counts, pass_index, passes, fan_out)
            )
            for pass_index in range(passes)
        ]
        perplexity = exp(
            F.sum("surprisal") / F.sum("n_tokens") / _FIXED_POINT_SCALE
        ).alias("perplexity")
        return reduce(DataFrame.union, pass_dfs).groupBy("row_key").agg(perplexity)

    def _surprisals(
        self,
        texts_df: DataFrame,
        replica_counts: np.ndarray,
        pass_index: int,
        passes: int,
        fan_out: int,
    ) -> DataFrame:
        spark = texts_df.sparkSession
        vocabulary_bc = self.vocabulary
        replica_counts = np.where(
            np.arange(len(replica_counts)) % passes == pass_index, replica_counts, 0
        )
        # Small enough to broadcast: one offset per shard, for at most 2 ** 21 shards.
        replica_offsets_bc = spark.sparkContext.broadcast(to_offsets(replica_counts))
        n_replicas = max(int(replica_counts.sum()), 1)
        request_route = ShuffleRoute(n_replicas, (*_TRIGRAM_FIELDS, "row_key"), fan_out)
        response_route = ShuffleRoute(n_replicas, _RESPONSE_FIELDS, fan_out)

        def build_requests(batch: pa.RecordBatch) -> pa.RecordBatch:
            keys, n_tokens = vocabulary_bc.value.trigrams(batch["text"])
            shards = vocabulary_bc.value.shards(keys)
            indices = np.flatnonzero(shards % passes == pass_index)
            start = replica_offsets_bc.value[shards[indices]]
            end = replica_offsets_bc.value[shards[indices] + 1]
            replica_ids = start + TaskContext.get().partitionId() % (end - start)
            return request_route.send(
                replica_ids,
                **_words(keys[indices]),
                row_key=np.repeat(batch["row_key"].to_numpy(), n_tokens)[indices],
            )

        def replicate_bigrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for keys, counts in map(_unpack_counts, _slice_batches(batches, "last")):
                min_shards, max_shards = vocabulary_bc.value.shard_ranges(keys)
                shard_ranges = {
                    (min_shards[start], max_shards[start])
                    for start in run_starts(min_shards << 32 | max_shards)
                }
                target_shards = {
                    shard
                    for low, high in shard_ranges
                    for shard in range(low, high + 1)
                    if shard % passes == pass_index
                }
                for shard in target_shards:
                    indices = np.flatnonzero(
                        (min_shards <= shard) & (shard <= max_shards)
                    )
                    yield partition_into_bundles(
                        np.full(len(indices), shard),
                        **_words(keys[indices]),
                        count=counts[indices],
                    )

        active_shards = np.flatnonzero(replica_counts)
        replica_ranges = pa.table(
            {
                "served": active_shards,
                "start": replica_offsets_bc.value[active_shards],
                "end": replica_offsets_bc.value[active_shards + 1],
            }
        )
        bigrams_df = self.bigrams.mapInArrow(
            replicate_bigrams, _COUNTS_SCHEMA
        ).withColumn("order", lit(2))
        counts_df = (
            self.trigrams.filter(col("shard") % passes == pass_index)
            .withColumn("order", lit(3))
            .union(bigrams_df)
        )
        counts_df = counts_df.join(
            broadcast_if_small(spark.createDataFrame(replica_ranges)),
            col("shard") == col("served"),
        )
        counts_df = counts_df.withColumn(
            "shard", expr("explode(sequence(start, end - 1))")
        ).drop(*replica_ranges.column_names)

        grouped_requests = group_by_shard(
            request_route.deliver(
                _map_slices(texts_df, "text", build_requests, request_route.schema)
            ),
            n_replicas,
        )
        responses_df = grouped_requests.cogroup(
            group_by_shard(counts_df, n_replicas)
        ).applyInArrow(
            lambda requests, counts: _score_shard_requests(
                requests, counts, vocabulary_bc.value, response_route
            ),
            response_route.schema,
        )
        totals_schema = ", ".join(f"{name} long" for name in _RESPONSE_FIELDS)
        return group_by_shard(
            response_route.deliver(responses_df), n_replicas
        ).applyInArrow(_sum_scores_per_text, totals_schema)


def _score_shard_requests(
    requests: pa.Table,
    counts: pa.Table,
    vocabulary: _Vocabulary,
    response_route: ShuffleRoute,
) -> pa.Table:
    """Return each text's trigram count and total surprisal for this shard, as bundles partitioned by ``row_key``."""
    bigrams, trigrams = (
        _sum_counts_by_key(*_unpack_counts(counts.filter(pc.field("order") == order)))
        for order in (2, 3)
    )
    bigrams = _NgramTable(*bigrams, vocabulary.discounts[1])
    trigrams = _NgramTable(*trigrams, vocabulary.discounts[2])
    release_memory()
    partial_scores = [np.empty((3, 0), np.int64)]
    for start, end in slice_bounds(
        requests["last"].combine_chunks(), _SLICE_BYTES["last"]
    ):
        middle, first, last, row_keys = unpack_bundles(
            requests[start:end], *_TRIGRAM_FIELDS, "row_key"
        )
        keys, inverse = np.unique(
            _encode_trigram_key(middle, first, last), return_inverse=True
        )
        bigram_probs = bigrams.interpolate(
            keys & ~(_ID_MASK << _ID_BITS), vocabulary.unigrams[keys & _ID_MASK]
        )
        surprisals = np.rint(
            np.log(trigrams.interpolate(keys, bigram_probs)) * -_FIXED_POINT_SCALE
        ).astype(np.int64)[inverse]
        text_starts = run_starts(row_keys)
        partial_scores.append(
            [
                row_keys[text_starts],
                np.diff(text_starts, append=len(inverse)),
                np.add.reduceat(surprisals, text_starts),
            ]
        )
    # Pre-aggregate before the shuffle so each replica emits one record per row key, regardless of duplicate rows.
    row_keys, *metrics = np.concatenate(partial_scores, axis=1)
    row_keys, totals = _sum_counts_by_key(row_keys, np.stack(metrics, axis=1))
    return pa.table(
        response_route.send(
            row_keys % response_route.n_shards,
            **dict(zip(_RESPONSE_FIELDS, [row_keys, *totals.T])),
        )
    )


def _sum_scores_per_text(answers: pa.Table) -> pa.Table:
    row_keys, *metrics = unpack_bundles(answers, *_RESPONSE_FIELDS)
    row_keys, totals = _sum_counts_by_key(row_keys, np.stack(metrics, axis=1))
    return pa.table([row_keys, *totals.T], names=_RESPONSE_FIELDS)


def _encode_trigram_key(
    middle: np.ndarray, first: np.ndarray | int, last: np.ndarray
) -> np.ndarray:
    return (middle << (2 * _ID_BITS)) | (first << _ID_BITS) | last


def _words(keys: np.ndarray) -> dict[str, np.ndarray]:
    return dict(
        zip(
            _TRIGRAM_FIELDS,
            (keys >> (2 * _ID_BITS), keys >> _ID_BITS & _ID_MASK, keys & _ID_MASK),
        )
    )


def _unpack_counts(bundles: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    *word_ids, counts = unpack_bundles(bundles, *_TRIGRAM_FIELDS, "count")
    return _encode_trigram_key(*word_ids), counts


def _sum_counts_by_key(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    starts = run_starts(keys[order])
    return keys[order[starts]], np.add.reduceat(counts[order], starts)


def _lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: float
) -> np.ndarray:
    if not len(keys):
        return np.full(len(query_keys), default)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], default)


def _slice_batches(
    batches: Iterator[pa.RecordBatch], size_column: str
) -> Iterator[pa.RecordBatch]:
    return slice_batches_by_bytes(batches, size_column, _SLICE_BYTES[size_column])


def _map_slices(
    df: DataFrame,
    size_column: str,
    map_fn: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    return df.mapInArrow(
        lambda batches: map(map_fn, _slice_batches(batches, size_column)), schema
    )


def _aggregate_partial_counts(
    partial_counts_df: DataFrame, route: ShuffleRoute
) -> DataFrame:
    """Sum partial counts into one bundle per shard, merging incrementally so only distinct n-grams stay in memory."""

    def merge_counts(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        keys = counts = np.empty(0, np.int64)
        for batch_keys, batch_counts in map(
            _unpack_counts, _slice_batches(batches, "last")
        ):
            keys, counts = _sum_counts_by_key(
                np.concatenate([keys, batch_keys]),
                np.concatenate([counts, batch_counts]),
            )
        yield partition_into_bundles(
            np.full(len(keys), group_key[0].as_py()), **_words(keys), count=counts
        )

    return group_by_shard(
        route.deliver(partial_counts_df), route.n_shards
    ).applyInArrow(merge_counts, _COUNTS_SCHEMA)


def _compute_histogram(
    df: DataFrame,
    size_column: str,
    extract_values: Callable[[pa.RecordBatch], np.ndarray],
) -> np.ndarray:
    """Count occurrences of each value. Values must be below 2 ** 21, which also bounds the data collected to the driver."""

    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(1 << _ID_BITS, np.int64)
        for batch in _slice_batches(batches, size_column):
            np.add.at(totals, extract_values(batch), 1)
        yield pa.record_batch(
            {"value": np.flatnonzero(totals), "times": totals[totals > 0]}
        )

    partial_counts_df = df.mapInArrow(count_values, "value long, times long")
    value_counts = (
        partial_counts_df.groupBy("value").agg(F.sum("times").alias("times")).toArrow()
    )
    histogram = np.zeros(1 << _ID_BITS, np.int64)
    histogram[value_counts["value"].to_numpy()] = value_counts["times"].to_numpy()
    return histogram
