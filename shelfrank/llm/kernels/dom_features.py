"""Vectorized DOM node feature extraction for a batch of pages.

Nodes are in document order, so each subtree is a contiguous range and subtree and path sums reduce to prefix sums.
"""

from operator import attrgetter

import numpy as np

from shelfrank.llm.kernels.batches import lengths_to_bounds
from shelfrank.llm.kernels.dom import CUE_BITS, NODE_KINDS, Node


class DomForest:
    """A batch of parsed pages, with nodes indexed consecutively across pages."""

    def __init__(self, pages: list[list[Node]]):
        sizes = np.array([len(page) for page in pages])
        self.nodes = [node for page in pages for node in page]
        self.bounds = lengths_to_bounds(sizes)
        self.root = np.repeat(self.bounds[:-1], sizes)
        self.parent, self.end = self.root + self.column(
            "parent"
        ), self.root + self.column("end")
        self.chars = np.array([len(node.text) for node in self.nodes])

    def column(self, name: str) -> np.ndarray:
        return np.fromiter(map(attrgetter(name), self.nodes), np.int64, len(self.nodes))

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = lengths_to_bounds(values)
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.end, values, len(values) + 1)[:-1])

    def features(self) -> np.ndarray:
        """Return the feature matrix, with one row per feature and one column per node."""
        kinds = self.column("kind")
        cues = self.column("cues")
        is_kind = {name: kinds == kind for kind, name in enumerate(NODE_KINDS)}
        has_cue = {name: cues & bit != 0 for name, bit in CUE_BITS.items()}
        is_boilerplate = cues & ~CUE_BITS["content"] != 0
        own_prose_chars = self.chars - self.column("link_chars")
        prose_chars = self.below(own_prose_chars)

        # Cues on wrappers, such as a page-wide form or a "sidebar-right" around all columns, don't apply to descendants.
        wraps_page = (
            self.below(is_kind["text"]) == self.below(is_kind["text"])[self.root]
        )
        wraps_columns = (
            (self.below(is_boilerplate) > 1)
            & (self.below(is_kind["title"]) > 0)
            & ~has_cue["header"]
        )
        in_boilerplate = self.above(is_boilerplate & ~wraps_page & ~wraps_columns) > 0
        content_chars = self.below(own_prose_chars * ~in_boilerplate)
        landmarks = [
            is_kind["title"],
            is_kind["article"] & ~in_boilerplate,
            has_cue["content"] & ~in_boilerplate,
            self._richest(
                own_prose_chars * ~in_boilerplate,
                is_kind["paragraph"] | (self.below(is_kind["text"]) == 1),
            ),
        ]
        sibling_groups = self._twins()
        features = [
            *is_kind.values(),
            *has_cue.values(),
            is_boilerplate,
            in_boilerplate,
            _safe_ratio(content_chars, prose_chars),
            _safe_ratio(content_chars, content_chars[self.root]),
            self.above(np.ones(len(kinds))),
            *(is_kind[name][self.parent] for name in ("page", "box", "article")),
            *self._density_features(prose_chars, is_kind),
            *self._sibling_features(prose_chars, kinds),
            np.bincount(sibling_groups)[sibling_groups] > 1,
            _safe_ratio(
                np.bincount(sibling_groups, content_chars)[sibling_groups],
                content_chars[self.root],
            ),
            *(
                feature
                for landmark in landmarks
                for feature in self._landmark_features(landmark, sibling_groups)
            ),
        ]
        return np.array(features, np.float32)

    def _density_features(
        self, prose_chars: np.ndarray, is_kind: dict[str, np.ndarray]
    ) -> list[np.ndarray]:
        chars = self.below(self.chars)
        n_texts = self.below(is_kind["text"])
        n_nodes = self.end - np.arange(len(prose_chars))
        has_copyright = np.array(["©" in node.text for node in self.nodes])
        return [
            np.log1p(prose_chars).round(1),
            _safe_ratio(prose_chars, chars),
            _safe_ratio(prose_chars, prose_chars[self.root]),
            np.log1p(chars / n_nodes).round(1),
            np.log1p(n_texts).round(1),
            _safe_ratio(self.below(is_kind["paragraph"]), n_texts),
            _safe_ratio(
                self.below(2 * self.column("link_chars") > self.chars), n_texts
            ),
            _safe_ratio(self.below(self.column("controls")), n_nodes),
            _safe_ratio(self.below(has_copyright), n_texts),
        ]

    def _sibling_features(
        self, prose_chars: np.ndarray, kinds: np.ndarray
    ) -> list[np.ndarray]:
        n_siblings = np.bincount(self.parent)[self.parent]
        _, kind_groups, n_same_kind = np.unique(
            self.parent * len(NODE_KINDS) + kinds,
            return_inverse=True,
            return_counts=True,
        )
        max_child_chars = np.zeros_like(prose_chars)
        np.maximum.at(max_child_chars, self.parent, prose_chars)
        char_offsets = lengths_to_bounds(self.chars)
        parent_chars = char_offsets[self.end[self.parent]] - char_offsets[self.parent]
        return [
            np.log(n_siblings).round(1),
            n_same_kind[kind_groups] / n_siblings,
            _safe_ratio(prose_chars, prose_chars[self.parent]),
            _safe_ratio(prose_chars, max_child_chars[self.parent]),
            _safe_ratio(char_offsets[:-1] - char_offsets[self.parent], parent_chars),
            _safe_ratio(
                char_offsets[self.end[self.parent]] - char_offsets[self.end],
                parent_chars,
            ),
        ]

    def _twins(self) -> np.ndarray:
        """Assign one group ID to siblings with the same tag and class, such as article sections separated by ads."""
        signatures = self.column("signature")
        keys = np.where(
            signatures > 0, self.parent << 32 | signatures, -np.arange(len(signatures))
        )
        return np.unique(keys, return_inverse=True)[1]

    def _landmark_features(
        self, is_landmark: np.ndarray, sibling_groups: np.ndarray
    ) -> list[np.ndarray]:
        """Return flags for each node's position relative to landmarks.

        They indicate whether the node or its sibling group contains a landmark, and whether the node is
        inside, a sibling of, after or before one.
        """
        has_landmark = self.below(is_landmark) > 0
        cumulative_counts = lengths_to_bounds(is_landmark)
        return [
            has_landmark,
            np.bincount(sibling_groups, has_landmark)[sibling_groups] > 0,
            self.above(is_landmark)[self.parent] > 0,
            np.bincount(self.parent, is_landmark)[self.parent] > 0,
            cumulative_counts[:-1] > cumulative_counts[self.root],
            cumulative_counts[self.end] < cumulative_counts[self.end[self.root]],
        ]

    def _richest(self, prose_chars: np.ndarray, is_paragraph: np.ndarray) -> np.ndarray:
        """Flag the element on each page with the most prose characters in its direct child paragraphs."""
        containers = np.where(
            is_paragraph[self.parent], self.parent[self.parent], self.parent
        )
        totals = np.bincount(containers, prose_chars, len(prose_chars))
        return (totals > 0) & (
            totals
            == np.repeat(
                np.maximum.reduceat(totals, self.bounds[:-1]), np.diff(self.bounds)
            )
        )


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return (numerator / np.maximum(denominator, 1)).round(2)
