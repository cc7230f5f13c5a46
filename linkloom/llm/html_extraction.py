"""Extract the main text of web pages by their text-to-tag ratios (Weninger, Hsu and Han, 2010).

Content has a high text-to-tag ratio and tends to be contiguous. Per-line ratios are smoothed with a
Gaussian kernel and clustered into high and low, and every region above the threshold is kept.
Class names and layout are soft signals: they lower a line's score, but dense text can override
them. Within the article container, regions are then expanded to include headings and short blocks.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.llm.documents import text_or_empty
from linkloom.llm.html_layout import article_line_mask, non_boilerplate_mask
from linkloom.llm.html_lines import Line, split_lines

# Penalty multiplier applied to a line's score for each signal that it is not content.
UNCERTAINTY_THRESHOLD = 0.25

# A run of links is a menu if its smoothed ratio drops below this fraction of the page maximum.
TROUGH_THRESHOLD = 0.05


def extract_main_text(
    pages: DataFrame, sigma: float = 1.0, separator: str = " "
) -> DataFrame:
    """Add a ``text`` column with the article blocks of each ``html`` page, joined by ``separator``.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and comments are
    removed. Character references are decoded and whitespace within a block is collapsed.
    ``sigma`` is the smoothing width, in lines. Malformed markup is parsed leniently, and if two
    unrelated containers tie on content, the first is used. A page that is null or has no article
    yields an empty string. Rows are processed independently, including duplicates, and empty input
    gives empty output. Other columns pass through, but an existing ``text`` column is overwritten.
    """
    if sigma <= 0:
        raise ValueError("sigma must be positive")

    @F.arrow_udf("string")
    def main_text(html_batch: pa.Array) -> pa.Array:
        articles = (extract_article_blocks(html.as_py(), sigma) for html in html_batch)
        return pa.array([separator.join(blocks) for blocks in articles], pa.string())

    return pages.withColumn("text", main_text(text_or_empty("html")))


def extract_article_blocks(html: str, sigma: float = 1.0) -> list[str]:
    """Return the text blocks of a page's article in document order."""
    lines = split_lines(html)
    prose_chars = np.array([line.prose_chars for line in lines])
    non_boilerplate = non_boilerplate_mask(lines)
    if not prose_chars[non_boilerplate].any():
        return []
    smoothed = gaussian_smooth(
        np.log1p(prose_chars / [max(line.tags, 1) for line in lines]), sigma
    )
    scores = smoothed * np.where(non_boilerplate, 1, UNCERTAINTY_THRESHOLD)

    def select_content(preferred: np.ndarray) -> np.ndarray:
        weighted = scores * np.where(preferred, 1, UNCERTAINTY_THRESHOLD)
        return (prose_chars > 0) & (weighted >= threshold(weighted[prose_chars > 0]))

    in_article_tag = np.array([line.block.in_article for line in lines])
    in_container = article_line_mask(
        lines,
        prose_chars
        * select_content(in_article_tag)
        / np.where(in_article_tag, UNCERTAINTY_THRESHOLD, 1),
        non_boilerplate,
    )
    expanded = (
        in_container
        & non_boilerplate
        & ~_detect_menu_lines(lines, smoothed, in_container & non_boilerplate)
    )
    return [
        lines[i].text for i in np.flatnonzero(select_content(in_container) | expanded)
    ]


def gaussian_smooth(ratios: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth per-line ratios with a Gaussian kernel truncated at three ``sigma`` on each side."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return (np.convolve(ratios, kernel) / np.convolve(np.ones(len(ratios)), kernel))[
        radius:-radius
    ]


def threshold(scores: np.ndarray) -> float:
    """Return the lowest score of the upper cluster in the two-way split minimizing squared error.

    An implicit zero is added to the lower cluster, so a page of pure content need not lose a line.
    """
    sorted_scores = np.sort(scores)
    lower_sizes = np.arange(1, len(sorted_scores) + 1)
    lower_sums = sorted_scores.cumsum() - sorted_scores
    explained = (
        lower_sums**2 / lower_sizes
        + (sorted_scores.sum() - lower_sums) ** 2 / lower_sizes[::-1]
    )
    return sorted_scores[explained.argmax()]


def _detect_menu_lines(
    lines: list[Line], smoothed: np.ndarray, article_mask: np.ndarray
) -> np.ndarray:
    """Return a mask of the low-ratio link runs that come before or after the article's prose."""
    is_menu = np.zeros(len(lines), bool)
    body_indices = [
        i
        for i in np.flatnonzero(article_mask)
        if not (lines[i].is_link or lines[i].is_heading)
    ]
    for is_link, group in groupby(range(len(lines)), lambda i: lines[i].is_link):
        run = list(group)
        if is_link and not (
            body_indices and body_indices[0] < run[0] < body_indices[-1]
        ):
            min_ratio = smoothed[run].min(initial=np.inf, where=article_mask[run])
            is_menu[run] = min_ratio < TROUGH_THRESHOLD * smoothed.max()
    return is_menu
