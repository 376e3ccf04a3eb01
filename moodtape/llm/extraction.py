"""Extract a page's main text using a conditional random field (CRF) over its DOM tree.

Each node is classified as boilerplate, content, or a frame (an ancestor that wraps the content). Parent-child potentials
let short article lines be classified from their context, and let a comment section's markup outweigh its fluent text.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length, xxhash64

from moodtape.llm.dom import Node, parse
from moodtape.llm.page_features import N_FEATURES, N_TRAITS, node_features
from moodtape.llm.texts import (
    as_strings,
    slice_batches_by_bytes,
    apply_text_udf,
    sanitize_text,
)
from moodtape.llm.tree_crf import Forest, TreeCrf

BOILERPLATE, FRAME, CONTENT = STATES = range(3)
_PAGES_PER_BATCH = 50


def train_content_model(labelled_df: DataFrame, max_pages: int = 5000) -> TreeCrf:
    """Train the CRF on rows of ``html`` and ``blocks``, an array of the text blocks in the page's article.

    Parsing and feature extraction run on the executors. Up to ``max_pages`` pages, sampled by hash, are collected to
    the driver for fitting.
    """

    def featurize_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches, "html"):
            matrices = []
            for nodes, blocks in zip(
                map(parse, as_strings(batch["html"])), batch["blocks"].to_pylist()
            ):
                tree = _build_feature_tree(nodes)
                matrices.append(
                    np.column_stack(
                        [
                            _label_nodes(nodes, set(blocks or [])),
                            tree.parents,
                            tree.depths,
                            tree.features,
                        ]
                    )
                )
            yield pa.record_batch(
                {
                    "draw": batch["draw"],
                    "nodes": pa.array(
                        [matrix.ravel() for matrix in matrices], pa.list_(pa.int32())
                    ),
                }
            )

    pages_df = labelled_df.select(
        sanitize_text("html"), "blocks", xxhash64("html").alias("draw")
    )
    sample = (
        pages_df.mapInArrow(featurize_pages, "draw long, nodes array<int>")
        .orderBy("draw")
        .limit(max_pages)
        .toArrow()
    )
    if not len(sample):
        raise ValueError("There are no labelled pages to train on.")
    matrices = [
        page.values.to_numpy().reshape(-1, 3 + N_TRAITS) for page in sample["nodes"]
    ]
    minibatches = [
        (
            Forest.join(
                [Forest(matrix[:, 1], matrix[:, 2], matrix[:, 3:]) for matrix in chunk]
            ),
            np.concatenate(chunk)[:, 0],
        )
        for chunk in batched(matrices, _PAGES_PER_BATCH)
    ]
    return TreeCrf.fit(minibatches, N_FEATURES, len(STATES))


def extract_main_text(
    pages_df: DataFrame, model: TreeCrf, min_probability: float = 0.5
) -> DataFrame:
    """Add ``text``, the blocks of the full ``html`` that are classified as content, and its length ``n_chars``.

    Blocks are joined with a single space in document order. Null, empty and content-free pages produce an empty string,
    and malformed markup is parsed roughly as a browser would. All rows are preserved, including duplicates, and so are
    all columns, except that existing ``text`` and ``n_chars`` columns are overwritten. Empty input produces empty
    output. This does not trigger a shuffle.
    """

    def extract_text(htmls: pa.Array) -> pa.Array:
        parsed_pages = list(map(parse, as_strings(htmls)))
        marginals, _ = model.marginals(
            Forest.join(list(map(_build_feature_tree, parsed_pages)))
        )
        content_flags = iter((marginals[:, CONTENT] >= min_probability).tolist())
        return pa.array(
            [
                " ".join(
                    node.text
                    for node, is_content in zip(nodes, content_flags)
                    if is_content and node.text
                )
                for nodes in parsed_pages
            ]
        )

    extracted_df = pages_df.withColumn(
        "text", apply_text_udf(extract_text, pa.string(), "html")
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def _build_feature_tree(nodes: list[Node]) -> Forest:
    return Forest(
        np.array([node.parent for node in nodes]),
        np.array([node.depth for node in nodes]),
        node_features(nodes),
    )


def _label_nodes(nodes: list[Node], article_blocks: set[str]) -> list[int]:
    """Return the training label for each node.

    A node containing article text is CONTENT, or FRAME if a single non-paragraph child contains the entire article.
    All other nodes are BOILERPLATE.
    """
    block_counts = [
        int(bool(node.text) and node.text in article_blocks) for node in nodes
    ]
    for index in range(len(nodes) - 1, 0, -1):
        block_counts[nodes[index].parent] += block_counts[index]
    labels = [CONTENT if count else BOILERPLATE for count in block_counts]
    common_ancestors = [
        index
        for index, count in enumerate(block_counts)
        if count and count == block_counts[0]
    ]
    for index in common_ancestors[: -3 if block_counts[0] == 1 else -1]:
        labels[index] = FRAME
    return labels
