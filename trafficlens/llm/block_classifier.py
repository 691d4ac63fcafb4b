"""Classify HTML blocks as content or boilerplate using shallow text features and the surrounding markup.

Text feature weights are learned by weak supervision: blocks that a page's markup identifies as article
or boilerplate serve as training examples, so the classifier generalizes to pages without such markup.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from trafficlens.llm.blocks import map_blocks, text_or_empty
from trafficlens.llm.html_blocks import Block, split_blocks
from trafficlens.llm.pu_learning import sigmoid
from trafficlens.llm.sampling import sample_by_hash

# Maximum number of pages sampled for training.
MAX_PAGES = 2_000
NEWTON_STEPS = 50

# Prior mean (in log-odds) and precision of the text feature weights. The features are the intercept,
# log2 length ratio, sentence-ending flag, heading flag and link density.
PRIOR_WEIGHTS = (-0.4, 0.8, 1.0, 1.0, -2.0)
PRIOR_PRECISION = 20
# Log-odds from text features are clipped to this magnitude so that they cannot override explicit markup.
MAX_FEATURE_LOG_ODDS = 3.0
# Log-odds contribution of each markup feature.
MARKUP_WEIGHTS = {
    "in_article": 4.5,
    "named_article": 1.5,
    "mostly_links": -2.5,
    "beside_article": -7.0,
    "in_furniture": -20.0,
}

# The length feature is log2(characters / NEUTRAL_LENGTH), clipped to [-1, MAX_LOG2_LENGTH_RATIO].
NEUTRAL_LENGTH = 40
MAX_LOG2_LENGTH_RATIO = 3
# Article markup that covers a smaller fraction of the body text does not penalize the blocks outside it.
MIN_ARTICLE_FRACTION = 0.1
# Body text of at least this many characters counts as an article even without article markup.
ARTICLE_CHARS = 150
SENTENCE_TERMINATORS = tuple('.!?:"”…。')


@dataclass(frozen=True)
class BlockClassifier:
    """Logistic regression over a block's text features, combined with fixed weights for its markup features."""

    weights: tuple[float, ...] = PRIOR_WEIGHTS

    def log_odds(self, blocks: list[Block]) -> Iterator[float]:
        """Yield the log-odds that each block of a page is content."""
        for block, markup_features in zip(blocks, _extract_markup_features(blocks)):
            text_score = sum(
                weight * value for weight, value in zip(self.weights, _shape(block))
            )
            markup_score = sum(
                MARKUP_WEIGHTS[name]
                for name, is_active in markup_features.items()
                if is_active
            )
            yield min(
                max(text_score, -MAX_FEATURE_LOG_ODDS), MAX_FEATURE_LOG_ODDS
            ) + markup_score


def train(
    pages: DataFrame, html_column: str = "html", max_pages: int = MAX_PAGES
) -> BlockClassifier:
    """Fit the text feature weights on markup-labelled blocks from a deduplicated sample of pages.

    Spark counts examples per distinct feature vector (a few hundred). With no examples, the prior weights are kept.
    """
    sample = sample_by_hash(
        pages.select(text_or_empty(html_column).alias("html")), "html", max_pages
    ).distinct()
    sample = sample.repartition(pages.sparkSession.sparkContext.defaultParallelism)
    examples = map_blocks(
        sample,
        col("html"),
        [],
        _extract_training_examples,
        "examples array<array<double>>",
    )
    rows = sorted(
        examples.select(explode("examples").alias("example"))
        .groupBy("example")
        .count()
        .collect()
    )
    matrix = np.array([[count, *example] for example, count in rows]).reshape(
        -1, 2 + len(PRIOR_WEIGHTS)
    )
    counts = matrix[:, 0]
    labels = matrix[:, 1]
    features = matrix[:, 2:]

    weights = np.array(PRIOR_WEIGHTS)
    for _ in range(NEWTON_STEPS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - labels)) + PRIOR_PRECISION * (
            weights - PRIOR_WEIGHTS
        )
        hessian = (
            features.T * (counts * probs * (1 - probs))
        ) @ features + PRIOR_PRECISION * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights -= step / (1 + np.linalg.norm(step))
    return BlockClassifier(tuple(weights.tolist()))


def _extract_training_examples(pages: pa.BinaryArray) -> list[pa.Array]:
    """Return the label and text features of every markup-labelled block, grouped by page."""

    def iter_examples(blocks: list[Block]) -> Iterator[list[float]]:
        for block, markup_features in zip(blocks, _extract_markup_features(blocks)):
            is_boilerplate = (
                markup_features["in_furniture"] or markup_features["beside_article"]
            )
            if is_boilerplate or markup_features["in_article"]:
                yield [float(not is_boilerplate), *_shape(block)]

    examples = [
        list(iter_examples(split_blocks(html.decode(errors="replace"))))
        for html in pages.to_pylist()
    ]
    return [pa.array(examples, pa.list_(pa.list_(pa.float64())))]


def _shape(block: Block) -> tuple[float, ...]:
    log2_length_ratio = min(
        max(log2(len(block.text) / NEUTRAL_LENGTH), -1), MAX_LOG2_LENGTH_RATIO
    )
    ends_sentence = float(block.text.endswith(SENTENCE_TERMINATORS))
    is_heading = float(block.place.in_heading)
    return (
        1.0,
        round(2 * log2_length_ratio) / 2,
        ends_sentence,
        is_heading,
        round(block.link_share, 1),
    )


def _extract_markup_features(blocks: list[Block]) -> Iterator[dict[str, bool]]:
    """Yield the markup features of each block. A form that wraps the whole page does not count as boilerplate."""
    min_depth, max_marks = _locate_article(blocks)
    is_form_wrapped = len(blocks) > 3 and all(block.place.in_form for block in blocks)
    for _, link_density, ctx in blocks:
        in_article = ctx.article_marks > 0
        mostly_links = link_density > 0.7
        is_headline = ctx.in_heading and (in_article or ctx.named_article)
        is_header_or_form = (ctx.in_header and not is_headline) or (
            ctx.in_form and not is_form_wrapped
        )
        yield {
            "in_article": in_article or len(blocks) == 1,
            "named_article": ctx.named_article,
            "mostly_links": mostly_links,
            "beside_article": ctx.article_marks < max_marks,
            "in_furniture": ctx.in_furniture
            or ctx.named_furniture
            or is_header_or_form
            or ctx.wrappers > min_depth,
        }


def _locate_article(blocks: list[Block]) -> tuple[int, int]:
    """Return the minimum wrapper depth of any article, and the highest ``article_marks`` with enough text there."""
    sizes = defaultdict(Counter)
    for text, link_density, ctx in blocks:
        if not (ctx.in_furniture or ctx.named_furniture or ctx.in_header):
            sizes[ctx.wrappers][ctx.article_marks] += len(text) * (1 - link_density)
    min_depth = min(
        (
            n
            for n, by_marks in sizes.items()
            if any(by_marks) or by_marks[0] >= ARTICLE_CHARS
        ),
        default=0,
    )
    size_threshold = MIN_ARTICLE_FRACTION * sizes[min_depth].total()
    return min_depth, max(
        (marks for marks, size in sizes[min_depth].items() if size > size_threshold),
        default=0,
    )
