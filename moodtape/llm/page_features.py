"""Categorical feature extraction for the DOM nodes of a page."""

import re
from bisect import bisect
from collections import Counter

import numpy as np

from moodtape.llm.dom import ROOT, TEXT, Hint, Node
from moodtape.llm.texts import to_offsets

_TAG_GROUPS = [
    "div center",
    TEXT,
    ROOT,
    "p",
    "h1",
    "h2 h3 h4 h5 h6 hgroup",
    "ul ol dl",
    "li dt dd",
    "section",
    "article",
    "main",
    "nav menu",
    "aside dialog",
    "header",
    "footer address",
    "form fieldset",
    "table tr",
    "td th caption",
    "blockquote pre figure figcaption details summary",
    "audio button canvas input label legend object option select svg video",
]
_GROUP_BY_TAG = {
    tag: idx for idx, tags in enumerate(_TAG_GROUPS) for tag in tags.split()
}
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "nav"}
_MAIN_CONTENT_TAGS = {"article", "main"}
_PARAGRAPH_TAGS = {"blockquote", "p", "pre"}
_NOTICE_PATTERN = re.compile(
    r"[Cc]ookies|[Cc]opyright|rights reserved|[Pp]rivacy [Pp]olicy|Sponsored|Advertisement|Subscribe"
)
_MAX_NOTICE_CHARS = 400

_LENGTH_BINS = (1, 12, 30, 80, 200, 600)
_LINK_DENSITY_BINS = (0.01, 0.2, 0.5, 0.9)
_PAGE_SHARE_BINS = (0.02, 0.1, 0.3, 0.6, 0.9, 0.999)
_RELATIVE_SCORE_BINS = (0.1, 0.9)
_NOWHERE, _AROUND, _ITSELF, _CHILD, _DEEPER, _BEFORE, _AFTER = _PLACES = range(7)

_FEATURE_CARDINALITIES = (
    len(_TAG_GROUPS),
    len(Hint),
    2 * (len(_LENGTH_BINS) + 1),
    2 * (len(_LINK_DENSITY_BINS) + 1),
    len(_PAGE_SHARE_BINS) + 1,
    len(_PLACES) ** 2,
    len(_TAG_GROUPS) * len(_PLACES),
    len(Hint) * 4,
    3 * 3 * 2,
    16,
    2 * len(_PLACES),
    len(_RELATIVE_SCORE_BINS) + 1,
)
N_TRAITS = len(_FEATURE_CARDINALITIES)
N_FEATURES = sum(_FEATURE_CARDINALITIES)
_FEATURE_OFFSETS = to_offsets(_FEATURE_CARDINALITIES)[:-1]


def node_features(nodes: list[Node]) -> np.ndarray:
    """Return one row per node, holding the active one-hot index of each categorical feature.

    Features cover the node's own tag, hint, text length and link density, plus its position relative to three anchor
    elements: the one with the most paragraph text of its own, the smallest one containing both the headline and some
    prose, and the enclosing ``<article>`` or ``<main>`` element.
    """
    stats = _PageStats(nodes)
    densest_idx = stats.densest
    story_idx = stats.story()
    article_idx = stats.declared(story_idx if story_idx > 0 else densest_idx)
    sibling_counts = Counter((node.parent, node.tag, node.classes) for node in nodes)
    rows = []
    for idx, node in enumerate(nodes):
        tag_group = _GROUP_BY_TAG.get(node.tag, 0)
        is_text = node.tag == TEXT
        n_chars = stats.chars[idx]
        densest_relation = stats.place(idx, densest_idx)
        story_relation = stats.place(idx, story_idx)
        anchor_flags = 2 * (densest_relation in (_AROUND, _ITSELF)) + (
            idx <= stats.headline < stats.ends[idx]
        )
        sibling_bin = min(sibling_counts[node.parent, node.tag, node.classes], 3) - 1
        structure_bin = 3 * sibling_bin + min(max(stats.blocks[idx], 1), 3) - 1
        boilerplate_flags = (
            8 * (stats.signs[idx] > 0)
            + 4 * (stats.controls[idx] > 0)
            + 2 * (stats.notices[idx] > 0)
        )
        rows.append(
            (
                tag_group,
                node.hint,
                2 * bisect(_LENGTH_BINS, n_chars) + is_text,
                2 * bisect(_LINK_DENSITY_BINS, stats.links[idx] / (n_chars or 1))
                + is_text,
                bisect(_PAGE_SHARE_BINS, stats.prose[idx] / (stats.prose[0] or 1)),
                densest_relation * len(_PLACES) + story_relation,
                tag_group * len(_PLACES) + (story_relation or densest_relation),
                4 * node.hint + anchor_flags,
                2 * structure_bin + (stats.links[idx] > 0),
                (
                    0
                    if anchor_flags
                    else boilerplate_flags + node.text.endswith((".", "!", "?"))
                ),
                2 * stats.place(idx, article_idx)
                + (anchor_flags > 0 or node.parent == stats.headline),
                bisect(
                    _RELATIVE_SCORE_BINS,
                    stats.weights[idx] / stats.weights[max(densest_idx, 0)],
                ),
            )
        )
    return np.array(rows) + _FEATURE_OFFSETS


class _PageStats:
    """Per-subtree aggregates. ``prose`` counts non-link characters, down-weighted inside boilerplate markup."""

    def __init__(self, nodes: list[Node]):
        self._nodes = nodes
        self.weights = [1.0]
        self._declared = [-1]
        for idx, node in enumerate(nodes[1:], 1):
            article_idx = self._declared[node.parent]
            is_boilerplate = (
                node.hint > Hint.FURNITURE
                or node.tag in _BOILERPLATE_TAGS
                or (node.tag == "header" and article_idx < 0)
            )
            discount = (
                0.02 if is_boilerplate else 0.15 if node.hint == Hint.FURNITURE else 1.0
            )
            self.weights.append(max(self.weights[node.parent] * discount, 1e-9))
            self._declared.append(
                idx if node.tag in _MAIN_CONTENT_TAGS else article_idx
            )
        self.chars = [len(node.text) for node in nodes]
        self.links = [node.link_chars for node in nodes]
        self.prose = [
            (chars - links) * weight
            for chars, links, weight in zip(self.chars, self.links, self.weights)
        ]
        self.blocks = [int(node.tag == TEXT) for node in nodes]
        self.controls = [
            int(node.tag in ("button", "input", "select")) for node in nodes
        ]
        self.notices = [
            int(
                0 < len(node.text) < _MAX_NOTICE_CHARS
                and bool(_NOTICE_PATTERN.search(node.text))
            )
            for node in nodes
        ]
        self.signs = [int("©" in node.text) for node in nodes]
        self.ends = list(range(1, len(nodes) + 1))
        for idx in range(len(nodes) - 1, 0, -1):
            parent = nodes[idx].parent
            self.ends[parent] = max(self.ends[parent], self.ends[idx])
            for totals in (
                self.chars,
                self.links,
                self.prose,
                self.blocks,
                self.controls,
                self.notices,
                self.signs,
            ):
                totals[parent] += totals[idx]
        headlines = [idx for idx, node in enumerate(nodes) if node.tag == "h1"]
        self.headline = max(headlines, key=self._prominence, default=-1)
        self.densest = self._densest(self.declared(self.headline))
        # If the content is in an <article> or <main>, a heading in boilerplate outside it is the site name, not a headline.
        if (
            self.declared(self.densest) >= 0
            and self.weights[self.headline] < 0.1 * self.weights[self.densest]
        ):
            self.headline = -1

    def _prominence(self, headline_idx: int) -> tuple[float, bool, float]:
        return (
            self.weights[headline_idx],
            self._declared[headline_idx] >= 0,
            self.prose[headline_idx],
        )

    def _densest(self, preferred_idx: int) -> int:
        """Return the index of the container with the most prose, down-weighting text outside ``preferred_idx``.

        Each text block counts towards its nearest ancestor that is an ``<article>``, a ``<main>`` or a non-paragraph
        element with multiple blocks.
        """
        containers, scores = [0], Counter()
        for idx, node in enumerate(self._nodes[1:], 1):
            is_container = node.tag in _MAIN_CONTENT_TAGS or (
                self.blocks[idx] > 1 and node.tag not in _PARAGRAPH_TAGS
            )
            containers.append(idx if is_container else containers[node.parent])
            if node.tag == TEXT:
                is_outside = self.place(idx, preferred_idx) in (_BEFORE, _AFTER)
                scores[containers[idx]] += self.prose[idx] * (
                    0.01 if is_outside else 1.0
                )
        return max(scores, key=scores.__getitem__, default=-1)

    def story(self) -> int:
        idx = self.headline
        while idx > 0 and self._nodes[idx].tag not in _MAIN_CONTENT_TAGS:
            if (
                self.prose[idx] - self.prose[self.headline]
                > 120 * self.weights[self.headline]
            ):
                break
            idx = self._nodes[idx].parent
        return idx

    def declared(self, idx: int) -> int:
        return self._declared[max(idx, 0)]

    def place(self, idx: int, anchor_idx: int) -> int:
        if anchor_idx < 0:
            return _NOWHERE
        if idx <= anchor_idx:
            return (
                _ITSELF
                if idx == anchor_idx
                else _AROUND if anchor_idx < self.ends[idx] else _BEFORE
            )
        if idx >= self.ends[anchor_idx]:
            return _AFTER
        return _CHILD if self._nodes[idx].parent == anchor_idx else _DEEPER
