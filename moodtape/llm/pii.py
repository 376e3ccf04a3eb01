"""PII detection and redaction.

Strict-format matches that pass validation are always accepted. For other formats, generators produce overlapping
candidate spans, boosted trees score each on its format and context, and a calibrated per-kind threshold decides which
to accept. No shuffle is required.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, length, xxhash64

from moodtape.llm.boosting import BoostedTrees, sigmoid
from moodtape.llm.pii_candidates import (
    PII_PREFILTER_PATTERN,
    KINDS,
    CANDIDATE_KINDS,
    SPANS_TYPE,
    Span,
    find_strict_spans,
    generate_candidate_spans,
    span_features,
)
from moodtape.llm.texts import as_strings, apply_text_udf, sanitize_text

_CANDIDATE_BATCH_SIZE = 8192


@dataclass(frozen=True)
class SpanModel:
    """Calibrated boosted trees and the per-kind probability thresholds for redacting a candidate span."""

    trees: BoostedTrees
    thresholds: dict[str, float]

    @classmethod
    def train(
        cls,
        labelled_df: DataFrame,
        min_precision: float = 0.98,
        max_candidates: int = 100_000,
    ) -> Self:
        """Train on rows of ``text`` and ground-truth ``spans``, an array of ``kind``, ``start`` and ``end``.

        Candidates are generated and featurized on the executors, and at most ``max_candidates``, sampled by hash, are
        collected to the driver. Candidates from 75% of the texts are used to fit the trees. The rest are used to
        calibrate them and to pick, per kind, the lowest threshold of at least 0.5 that achieves ``min_precision``.
        If no threshold achieves it, candidates of that kind are never accepted.
        """
        schema = "draw long, kind string, start long, end long, label boolean, features array<double>"
        texts_df = labelled_df.select(
            sanitize_text(), "spans", xxhash64("text").alias("draw")
        )
        features_df = texts_df.mapInArrow(_featurize_candidates, schema)
        sample = (
            features_df.orderBy("draw", "start", "end", "kind")
            .limit(max_candidates)
            .toArrow()
        )
        labels, kinds, text_hashes = (
            sample[name].to_numpy() for name in ("label", "kind", "draw")
        )
        is_holdout = text_hashes % 4 == 0
        if is_holdout.all() or not is_holdout.any():
            raise ValueError(
                "The labelled texts have too few candidate spans to train on."
            )
        features = (
            sample["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(sample), -1)
        )
        trees = BoostedTrees.fit(features[~is_holdout], labels[~is_holdout]).calibrated(
            features[is_holdout], labels[is_holdout]
        )
        probs, labels, kinds = (
            sigmoid(trees.margins(features[is_holdout])),
            labels[is_holdout],
            kinds[is_holdout],
        )
        return cls(
            trees,
            {
                kind: find_threshold_for_precision(
                    probs[kinds == kind], labels[kinds == kind], min_precision
                )
                for kind in CANDIDATE_KINDS
            },
        )

    def find(self, texts: pa.Array) -> list[list[Span]]:
        """Return each text's PII spans, sorted by start and then kind.

        Includes all strict matches, plus accepted candidates that are not contained in another span.
        """
        matching_rows = np.flatnonzero(
            pc.match_substring_regex(texts, PII_PREFILTER_PATTERN).to_numpy(
                zero_copy_only=False
            )
        ).tolist()
        text_by_row = dict(
            zip(
                matching_rows,
                as_strings(texts.take(pa.array(matching_rows, pa.int64()))),
            )
        )
        spans_by_row = [
            find_strict_spans(text_by_row[row]) if row in text_by_row else []
            for row in range(len(texts))
        ]
        candidates = (
            (row, span)
            for row, text in text_by_row.items()
            for span in generate_candidate_spans(text)
        )
        for batch in batched(candidates, _CANDIDATE_BATCH_SIZE):
            features = np.array(
                [span_features(text_by_row[row], span) for row, span in batch], float
            )
            for (row, span), prob in zip(batch, sigmoid(self.trees.margins(features))):
                if prob >= self.thresholds[span.kind]:
                    spans_by_row[row].append(span)
        return list(map(_drop_contained_spans, spans_by_row))


def detect_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return each row's ``doc_id`` and the PII ``spans`` found in its full ``text``.

    Each span has a ``kind`` and ``start`` and ``end`` offsets in code points. Null or empty text has no spans. Rows
    with a null or duplicate ID are processed independently. Other columns are ignored, and empty input produces empty
    output.
    """
    return docs.select(
        "doc_id",
        apply_text_udf(
            lambda texts: pa.array(model.find(texts), SPANS_TYPE), SPANS_TYPE
        ).alias("spans"),
    )


def redact_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``, preserving all rows and columns.

    Overlapping spans are merged and take the kind of the first. If ``n_chars`` is present, it is recomputed for
    redacted rows. Rows without spans, including those with null text, are unchanged.
    """

    def redact(texts: pa.Array) -> pa.Array:
        masked_texts = [
            _mask_spans(text.as_py(), spans) if spans else None
            for text, spans in zip(texts, model.find(texts))
        ]
        return pa.array(masked_texts, pa.string())

    redacted_text = apply_text_udf(redact, pa.string())
    updates = {"text": redacted_text, "n_chars": length(redacted_text)}
    return docs.withColumns(
        {
            name: coalesce(value, col(name))
            for name, value in updates.items()
            if name in docs.columns
        }
    )


def find_threshold_for_precision(
    probs: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    """Return the lowest threshold of at least 0.5 that achieves ``min_precision``, or infinity if none does."""
    for threshold in [0.5, *np.unique(probs[probs > 0.5]).tolist()]:
        accepted_labels = labels[probs >= threshold]
        if accepted_labels.sum() >= min_precision * len(accepted_labels):
            return threshold
    return float("inf")


def _featurize_candidates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def iter_candidates() -> Iterator[dict]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            true_spans = {Span(**span) for span in row["spans"] or [] if span}
            for span in set(generate_candidate_spans(row["text"])):
                features = list(map(float, span_features(row["text"], span)))
                yield {
                    "draw": row["draw"],
                    **span._asdict(),
                    "label": span in true_spans,
                    "features": features,
                }

    return (
        pa.RecordBatch.from_pylist(records)
        for records in batched(iter_candidates(), _CANDIDATE_BATCH_SIZE)
    )


def _drop_contained_spans(spans: list[Span]) -> list[Span]:
    retained_spans, max_end = [], 0
    for span in sorted(
        spans, key=lambda span: (span.start, -span.end, KINDS.index(span.kind))
    ):
        if span.end > max_end or span.kind not in CANDIDATE_KINDS:
            retained_spans.append(span)
        max_end = max(max_end, span.end)
    return sorted(retained_spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
