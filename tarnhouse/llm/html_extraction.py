"""Extract the main text of web pages using tag-path ratios (Wu et al., "Web News Extraction via Path Ratios", 2013).

An article's text blocks share a few root-to-leaf tag paths with high text length and punctuation count, both in total
and per block. These four metrics are aggregated per path and smoothed over the path tree, so that an article's
headings, lists and tables score like its paragraphs. They are then combined into one score and thresholded. Semantic
markup, such as `nav` or `class="comments"`, weights the metrics before smoothing.
"""

import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from tarnhouse.llm.batches import apply_per_text
from tarnhouse.llm.html_outline import (
    HEADING_TAGS,
    TEXT_BLOCK_TAGS,
    Outline,
    Role,
    TagPath,
    parse_outline,
)

# A path is classified as content if its score is at least this fraction of the page's highest score.
SCORE_THRESHOLD = 0.5
# Fraction of a container's metrics propagated to its parent. No decay applies within an article.
SMOOTHING_DECAY = 0.25
# Weight for text that is neither under a top-level heading nor marked up as article or main content.
UNMARKED_WEIGHT = 0.1

_PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？،؟।]")


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Add each page's main `text` and its length, `n_chars`. Does not shuffle.

    The text is empty if the page is null, empty, or contains only boilerplate such as menus and footers.
    """
    extracted = pages.withColumn(
        "text", apply_per_text(main_text, html_column, "string")
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def main_text(html: str) -> str:
    """Return the text of the blocks on the page's content paths, space-separated and in document order."""
    outline = parse_outline(html)
    scores = score_paths(outline)
    is_content = (scores > 0) & (scores >= SCORE_THRESHOLD * scores.max())
    return " ".join(block.text for block in outline.blocks if is_content[block.path])


def score_paths(outline: Outline) -> np.ndarray:
    """Score each tag path by the geometric mean of its smoothed metrics. Boilerplate and link lists score 0."""
    paths = outline.paths
    block_stats = [
        (1, len(text), link_len, len(_PUNCTUATION.findall(text)))
        for _, text, link_len in outline.blocks
    ]
    totals = np.zeros((len(paths), 4))
    np.add.at(
        totals,
        [block.path for block in outline.blocks],
        np.reshape(block_stats, (-1, 4)),
    )
    block_count, text_length, link_length, punctuation_count = totals.T

    # Add one to each non-empty path's punctuation count so that unpunctuated text does not score zero.
    total_metrics = np.column_stack(
        [
            np.maximum(text_length - link_length, 0),
            punctuation_count + (block_count > 0),
        ]
    )
    metrics = np.hstack(
        [total_metrics, total_metrics / np.maximum(block_count, 1)[:, None]]
    )
    is_prose = np.array([path.tag == "p" or path.tag in HEADING_TAGS for path in paths])
    weights = _compute_markup_weights(paths, text_length) * (
        is_prose | (2 * link_length <= text_length)
    )
    return _smooth_metrics(paths, metrics * weights[:, None]).prod(axis=1) ** (
        1 / 4
    ) * (weights > 0)


def _smooth_metrics(paths: list[TagPath], metrics: np.ndarray) -> np.ndarray:
    """Sum metrics bottom-up with per-container decay, then give each path the maximum over itself and its ancestors."""
    in_article = _propagate_flags(paths, [path.role is Role.ARTICLE for path in paths])
    pooled = metrics.copy()
    for index in range(len(paths) - 1, 0, -1):
        parent = paths[index].parent
        tag = paths[index].tag
        pooled[parent] += pooled[index] * (
            1 if tag in TEXT_BLOCK_TAGS or in_article[parent] else SMOOTHING_DECAY
        )
    smoothed = pooled.copy()
    max_metrics = pooled.max(axis=0)
    for index, path in enumerate(paths):
        smoothed[index] = np.maximum(pooled[index], smoothed[path.parent])
        if path.tag == "h1":
            # Undo one level of decay, since a title is often just outside the container of the article body.
            smoothed[index] = np.clip(
                pooled[path.parent] / SMOOTHING_DECAY, smoothed[index], max_metrics
            )
    return smoothed


def _compute_markup_weights(
    paths: list[TagPath], text_length: np.ndarray
) -> np.ndarray:
    """Weight each path by its markup: 0 for boilerplate, 1 for article content, and `UNMARKED_WEIGHT` otherwise."""
    subtree_length = text_length.tolist()
    contains_title = [path.tag in ("h1", "main") for path in paths]
    for index in range(len(paths) - 1, 0, -1):
        subtree_length[paths[index].parent] += subtree_length[index]
        contains_title[paths[index].parent] |= contains_title[index]

    # A form or "sidebar-layout" that contains the title and most of the text is a page wrapper, not boilerplate.
    is_wrapper = [
        title and 2 * size > subtree_length[0]
        for title, size in zip(contains_title, subtree_length, strict=True)
    ]
    in_boilerplate = _propagate_flags(
        paths,
        [
            path.role is Role.FURNITURE and not is_wrapper[i]
            for i, path in enumerate(paths)
        ],
    )
    in_header = _propagate_flags(paths, [path.role is Role.HEADER for path in paths])
    in_content = _propagate_flags(
        paths, [path.role in (Role.ARTICLE, Role.MAIN) for path in paths]
    )
    title_parents = {path.parent for path in paths if path.tag == "h1"}
    under_title = _propagate_flags(
        paths, [index in title_parents for index in range(len(paths))]
    )

    is_content_heading = in_content & [path.tag in HEADING_TAGS for path in paths]
    return np.where(in_content | under_title, 1, UNMARKED_WEIGHT) * ~(
        in_boilerplate | in_header & ~is_content_heading
    )


def _propagate_flags(paths: list[TagPath], flags: list[bool]) -> np.ndarray:
    """Return whether each path or any of its ancestors is flagged."""
    for index, path in enumerate(paths):
        flags[index] |= flags[path.parent]
    return np.array(flags)
