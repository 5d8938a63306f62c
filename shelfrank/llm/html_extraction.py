"""Extract the main text of web pages with gradient-boosted trees over their block structure.

The model estimates the probability that each DOM node contains main text, given that its parent does. Decoding
multiplies these probabilities along the path from the root and keeps nodes that score above 0.5. An element's main
text must be in one of its children, so the most likely child is assigned probability 1. As a result, no node is
kept under a dropped ancestor, and every kept element retains some of its content.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.kernels.batches import limit_batch_bytes, text_slices
from shelfrank.llm.kernels.boosting import Tree, fit_trees, predict_log_odds
from shelfrank.llm.kernels.dom import parse
from shelfrank.llm.kernels.dom_features import DomForest
from shelfrank.llm.kernels.words import combine_hashes, hash_strings


@dataclass(frozen=True)
class Extractor:
    """A trained model that identifies the main text of a page."""

    trees: list[Tree]

    def main_text(self, html: Column | str) -> Column:
        """Extract the main text blocks in document order, joined by single spaces.

        Character references are decoded and whitespace is collapsed. Scripts, styles and form controls are
        excluded. Pages have no size or depth limit, and malformed markup and encoding are repaired. Returns an
        empty string for null or a page without main text. Rows are processed independently, without a shuffle.
        """

        def extract(pages: pa.Array) -> pa.Array:
            return pa.array(
                [
                    text
                    for rows in text_slices(pages)
                    for text in self._extract(pages[rows])
                ],
                pa.string(),
            )

        return F.arrow_udf(extract, "string")(F.make_valid_utf8(html))

    def _extract(self, pages: pa.Array) -> list[str]:
        forest = DomForest([parse(page) for page in pages.to_pylist()])
        main_nodes = np.flatnonzero(
            decode(forest, predict_log_odds(self.trees, forest.features()))
            & (forest.chars > 0)
        )
        blocks = [forest.nodes[node].text for node in main_nodes]
        return [
            " ".join(blocks[start:end])
            for start, end in pairwise(np.searchsorted(main_nodes, forest.bounds))
        ]


def decode(forest: DomForest, log_odds: np.ndarray) -> np.ndarray:
    """Return a mask of nodes to keep, from each node's log odds of containing main text given that its parent does."""
    has_text = forest.below(forest.chars) > 0
    is_root = forest.root == np.arange(len(log_odds))
    max_child_log_odds = np.full(len(log_odds), -100.0)
    np.maximum.at(
        max_child_log_odds,
        forest.parent[has_text & ~is_root],
        log_odds[has_text & ~is_root],
    )
    log_odds = np.select(
        [is_root, log_odds == max_child_log_odds[forest.parent]],
        [max_child_log_odds, np.inf],
        log_odds,
    )
    return has_text & (forest.above(np.logaddexp(0, -log_odds)) < np.log(2))


def train(
    pages: DataFrame, max_nodes: int = 100_000, n_trees: int = 250, depth: int = 6
) -> Extractor:
    """Train an extractor on pages whose ``html`` labels main text elements with the ``data-main`` attribute.

    Features are computed on the executors. At most ``max_nodes`` nodes, sampled by hash, are collected to the driver.
    Use :func:`shelfrank.llm.page_layouts.generate_pages` to generate labelled pages.
    """
    examples = pages.select("html").mapInArrow(
        _build_training_examples, "draw long, label boolean, features array<float>"
    )
    sample = examples.orderBy("draw").limit(max_nodes).toArrow()
    if not len(sample):
        raise ValueError("no page has any text to learn from")
    feature_matrix = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(sample), -1)
        .T.copy()
    )
    return Extractor(
        fit_trees(feature_matrix, sample["label"].to_numpy(), n_trees, depth)
    )


def _build_training_examples(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield examples for the nodes decoding must classify: those with text whose parent is a root or has main text."""
    for batch in limit_batch_bytes(batches, "html"):
        forest = DomForest([parse(page) for page in batch["html"].to_pylist()])
        labels = forest.below(forest.chars * forest.column("labelled")) > 0
        offsets = np.arange(len(labels)) - forest.root
        is_candidate = (
            (labels | (offsets == 0))[forest.parent]
            & (offsets > 0)
            & (forest.below(forest.chars) > 0)
        )
        sample_keys = combine_hashes(
            np.repeat(hash_strings(batch["html"]), np.diff(forest.bounds)), offsets
        ).view(np.int64)
        features = forest.features().T[is_candidate]
        vectors = pa.ListArray.from_arrays(
            np.arange(len(features) + 1) * features.shape[1], features.ravel()
        )
        yield pa.record_batch(
            [sample_keys[is_candidate], labels[is_candidate], vectors],
            ["draw", "label", "features"],
        )
