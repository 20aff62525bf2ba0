"""Extract the main text of a web page by labelling its blocks with a minimum cut.

A logistic classifier gives each block its log odds of being content, which become its capacity from the source or
to the sink. Consecutive blocks and DOM siblings are connected by edges whose weight decays with tree distance.
The cut therefore keeps a short line inside an article and drops a long one surrounded by navigation menus.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import length, xxhash64

from fundflow.llm.batches import utf8, with_computed_columns
from fundflow.llm.html_blocks import Block, in_core, parse_blocks, tree_distance
from fundflow.llm.min_cut import find_source_side
from fundflow.llm.recurrent import sigmoid

SAMPLE_PAGES = 400
SAMPLE_PAGE_BYTES = 100_000

_HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
_PROSE = frozenset(["p", "blockquote", "pre"])
_SENTENCE_ENDS = tuple('.!?…。"”')
_MAX_TREE_DISTANCE = 8
_CAPACITY_UNITS = 1000
_PRIOR_STRENGTH = 0.05
_NEWTON_STEPS = 12


@dataclass(frozen=True)
class BlockModel:
    """Block classification weights, in log odds. The defaults are the prior for :func:`fit_block_model`."""

    #: Weights for the intercept, log length, link density, and the sentence-end, prose, title and heading flags.
    shape_weights: tuple[float, ...] = (-4.5, 1.0, -4.0, 1.0, 1.0, 3.0, 1.5)
    #: Bonus for blocks inside the element containing most of the page's prose, and penalty for blocks outside it.
    in_core: float = 1.0
    outside_core: float = 5.0
    #: Bonus for core blocks marked up as article content, and penalty for any block marked up as boilerplate.
    in_article: float = 6.0
    in_surroundings: float = 12.0
    #: Penalty for assigning different labels to adjacent blocks in the same element.
    smoothness: float = 2.0

    def preferences(self, blocks: list[Block]) -> np.ndarray:
        """Return each block's log odds of being content, before smoothing."""
        link_density, article_share, boilerplate_share = np.array(
            [
                (block.link_share, block.article_share, block.surroundings_share)
                for block in blocks
            ]
        ).T
        core_bonus = (self.in_core + self.in_article * article_share) * (
            1 - link_density
        )
        location_scores = (
            np.where(in_core(blocks), core_bonus, -self.outside_core)
            - self.in_surroundings * boilerplate_share
        )
        return _shape_features(blocks) @ self.shape_weights + location_scores

    def ties(self, blocks: list[Block]) -> list[tuple[int, int, float]]:
        """Build an edge from each block to its predecessor, and a weaker one to its previous sibling if not adjacent."""
        edges, last_child = [], {}
        for index, block in enumerate(blocks):
            if index:
                distance = tree_distance(
                    blocks[index - 1].box, block.box, _MAX_TREE_DISTANCE
                )
                edges.append(
                    (index - 1, index, self.smoothness / 2 ** max(distance - 2, 0))
                )
            sibling = last_child.get(block.box.parent, index)
            if sibling < index - 1:
                edges.append((sibling, index, self.smoothness / 2))
            last_child[block.box.parent] = index
        return edges

    def main_text(self, html: str) -> str:
        """Return the text of the blocks on the content side of the minimum cut, one per line."""
        if not (blocks := parse_blocks(html)):
            return ""
        capacities = (
            np.rint(self.preferences(blocks) * _CAPACITY_UNITS).astype(int).tolist()
        )
        edges = (
            (u, v, round(weight * _CAPACITY_UNITS))
            for u, v, weight in self.ties(blocks)
        )
        return "\n".join(
            block.text
            for block, is_content in zip(blocks, find_source_side(capacities, edges))
            if is_content
        )


def fit_block_model(
    pages: DataFrame,
    sample_pages: int = SAMPLE_PAGES,
    max_page_bytes: int = SAMPLE_PAGE_BYTES,
    *,
    html: str = "html",
) -> BlockModel:
    """Fit the block classifier on blocks whose label can be inferred from their markup.

    Samples the ``sample_pages`` pages with the smallest hashes among those of at most ``max_page_bytes``.
    Duplicate pages count once. Returns the prior if there are no labelled blocks, for example on empty input.
    """
    candidates = pages.select(utf8(html).alias("html")).filter(
        length("html").between(1, max_page_bytes)
    )
    # Find the hash cutoff first so that each task does not send its own top pages to the driver.
    hashes = (
        candidates.select(xxhash64("html").alias("hash"))
        .distinct()
        .orderBy("hash")
        .take(sample_pages)
    )
    sample = (
        candidates.filter(xxhash64("html") <= hashes[-1].hash).distinct().collect()
        if hashes
        else []
    )
    blocks = [
        block
        for (page,) in sorted(sample)
        for block in parse_blocks(_decode_page(page))
    ]
    labelled_blocks = [
        block
        for block in blocks
        if 1 in (block.article_share, block.surroundings_share)
    ]
    prior = BlockModel()
    if not labelled_blocks:
        return prior

    features = _shape_features(labelled_blocks)
    labels = np.array([block.article_share for block in labelled_blocks])
    weights = np.array(prior.shape_weights)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (probs - labels) / len(labels) + _PRIOR_STRENGTH * (
            weights - prior.shape_weights
        )
        hessian = (features.T * probs * (1 - probs)) @ features / len(
            labels
        ) + _PRIOR_STRENGTH * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1, np.abs(features @ step).max())
    return replace(prior, shape_weights=tuple(weights.tolist()))


def extract_main_text(
    pages: DataFrame, model: BlockModel = BlockModel(), *, html: str = "html"
) -> DataFrame:
    """Add or replace ``text`` with the main text of each full page, one block per line, with HTML entities decoded.

    Null, empty and content-free pages produce an empty string. A block is dropped if keeping and dropping it cost
    the same. Duplicate rows produce the same text, and empty input returns no rows.
    """

    def extract_batch(batch: list[bytes]) -> dict:
        return {"text": [model.main_text(_decode_page(page)) for page in batch]}

    return with_computed_columns(pages, extract_batch, [utf8(html)], "text string")


def _decode_page(page: bytes) -> str:
    return page.decode("utf-8-sig", errors="replace")


def _shape_features(blocks: list[Block]) -> np.ndarray:
    rows = [
        (
            1,
            math.log(len(block.text)),
            block.link_share,
            block.text.endswith(_SENTENCE_ENDS),
            block.box.name in _PROSE,
            block.box.name == "h1",
            block.box.name in _HEADINGS,
        )
        for block in blocks
    ]
    return np.array(rows)
