"""Extract the main text of web pages using a minimum cut on each page's block graph.

A classifier scores each block with its log-odds of being content, which become its source or sink
capacity. Edges connect adjacent blocks and sibling blocks. Maximum flow then finds the minimum-cost
labelling of the whole page, so a short line inside an article is kept and an isolated sentence between
menus is dropped. Pages are processed independently, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join

from trafficlens.llm.block_classifier import BlockClassifier
from trafficlens.llm.blocks import (
    get_passthrough_columns,
    map_blocks,
    named,
    text_or_empty,
)
from trafficlens.llm.html_blocks import Block, split_blocks
from trafficlens.llm.min_cut import find_source_side

# Scale factor for converting log-odds to integer capacities.
CAPACITY_PER_LOGIT = 10
# Penalties for assigning different labels to adjacent blocks or to consecutive siblings.
ADJACENT_COST = 5
SIBLING_COST = 12


def label_blocks(
    pages: DataFrame,
    keep: Sequence[str] = ("page_id", "url"),
    html_column: str = "html",
    classifier: BlockClassifier = BlockClassifier(),
) -> DataFrame:
    """Return the ``keep`` columns and ``blocks``, each page's ``(text, is_content)`` structs in document order."""
    schema = "blocks array<struct<text: string, is_content: boolean>>"
    return map_blocks(
        pages,
        text_or_empty(html_column),
        keep,
        partial(_label_pages, classifier),
        schema,
    )


def extract_main_text(
    pages: DataFrame,
    keep: Sequence[str] = ("page_id", "url"),
    html_column: str = "html",
    classifier: BlockClassifier = BlockClassifier(),
) -> DataFrame:
    """Return the ``keep`` columns and each page's main ``text``, replacing any existing ``text`` column.

    The text consists of the content blocks, including the headline, joined by newlines. Character
    references are decoded, and whitespace within a block is collapsed to single spaces. Any string is
    accepted, including very long, malformed or truncated HTML. A page that is null, empty or has no
    content yields an empty string. Every row is processed, regardless of its id.
    """
    keep = get_passthrough_columns(keep, ["text"])
    html_df = pages.select(text_or_empty(html_column), *map(named, keep))
    aliases = [f"kept_{i}" for i in range(len(keep))]
    labelled_df = label_blocks(
        html_df.toDF("html", *aliases), aliases, classifier=classifier
    )
    content_texts = F.filter("blocks", lambda block: block["is_content"])["text"]
    return labelled_df.select(*aliases, array_join(content_texts, "\n")).toDF(
        *keep, "text"
    )


def _label_pages(classifier: BlockClassifier, pages: pa.BinaryArray) -> list[pa.Array]:
    labelled_pages = []
    for html in pages.to_pylist():
        blocks = split_blocks(html.decode(errors="replace"))
        gains = [
            round(CAPACITY_PER_LOGIT * log_odds)
            for log_odds in classifier.log_odds(blocks)
        ]
        labelled_pages.append(
            [
                (block.text, is_content)
                for block, is_content in zip(
                    blocks, find_source_side(gains, _build_edges(blocks))
                )
            ]
        )
    return [
        pa.array(
            labelled_pages,
            pa.list_(pa.struct({"text": pa.string(), "is_content": pa.bool_()})),
        )
    ]


def _build_edges(blocks: list[Block]) -> Iterator[tuple[int, int, int]]:
    last_child_by_parent: dict[int, int] = {}
    for index, block in enumerate(blocks):
        if index:
            yield index - 1, index, ADJACENT_COST
        if block.place.parent in last_child_by_parent:
            yield last_child_by_parent[block.place.parent], index, SIBLING_COST
        last_child_by_parent[block.place.parent] = index
