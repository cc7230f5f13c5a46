"""DOM structure heuristics used to weight the text-to-tag ratios of a page's lines."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import takewhile

import numpy as np

from linkloom.llm.html_lines import Element, Line

# Weight multiplier for the line directly below the page's headline.
_HEADLINE_BONUS = 6
_SINGLE_BLOCK_SHARE = 0.8

# Minimum content for a sibling to join the article, as a fraction of the article's longest block.
_SIBLING_CONTENT_SHARE = 0.2

# Elements that can hold a whole article, as opposed to a paragraph, list or quotation in it.
_CONTAINER_TAGS = frozenset(
    ["", "article", "body", "div", "form", "html", "main", "section", "td"]
)


def non_boilerplate_mask(lines: list[Line]) -> np.ndarray:
    """Return a mask of lines outside forms, boilerplate-named elements and comment sections.

    Such an element can instead be treated as the page wrapper if it contains the headline or is a
    form enclosing the whole page.
    """
    char_counts: Counter[Element | None] = Counter()
    for line in lines:
        char_counts[line.block.suspect] += line.prose_chars
    headline_wrappers = [line.block.suspect for line in lines if line.block.tag == "h1"]
    forms = [
        element
        for element in char_counts
        if element and element.tag == "form" and not char_counts[None]
    ]
    wrapper = max([None, *headline_wrappers, *forms], key=char_counts.__getitem__)
    mask = np.zeros(len(lines), bool)
    comments_heading = None
    for i, line in enumerate(lines):
        if line.opens_discussion:
            comments_heading = line.block
        elif comments_heading and i >= comments_heading.parent.end_line:
            comments_heading = None
        elif (
            comments_heading
            and line.is_heading
            and line.block.tag <= comments_heading.tag
        ):
            comments_heading = None
        mask[i] = line.block.suspect is wrapper and not comments_heading
    return mask


def article_line_mask(
    lines: list[Line], content: np.ndarray, non_boilerplate: np.ndarray
) -> np.ndarray:
    """Return a mask of lines in the element with the most ``content`` or its related siblings."""
    mask = np.zeros(len(lines), bool)
    if (content := content * non_boilerplate).any():
        container = _find_main_container(lines, content)
        for part in _find_article_parts(
            lines, _expand_to_article(lines, container), content
        ):
            mask[part.first_line : part.end_line] = True
        if first_idx := mask.argmax():
            prev_block = lines[first_idx - 1].block
            mask[first_idx - 1] = prev_block.tag == "h1" and prev_block.in_article
    return mask


def _get_container(line: Line) -> Element:
    """Return the nearest container that holds ``line`` as one of its paragraphs."""
    element = line.block
    while (
        element.parent and element.tag != "article" and element is not element.suspect
    ):
        is_paragraph = (
            element is line.block and element.end_line - element.first_line == 1
        )
        if element.tag in _CONTAINER_TAGS and not is_paragraph:
            break
        element = element.parent
    return element


def _find_main_container(lines: list[Line], content: np.ndarray) -> Element:
    """Return the container with the most direct content, breaking ties by document order.

    A comment thread may have more text than the article, but it is spread over many containers.
    """
    scores: Counter[Element] = Counter()
    for i, line in enumerate(lines):
        below_headline = i and lines[i - 1].block.tag == "h1" and not line.is_link
        if weight := (
            _HEADLINE_BONUS * line.prose_chars if below_headline else content[i]
        ):
            scores[_get_container(line)] += weight
    best = max(scores, key=lambda element: (scores[element], -element.first_line))
    # A container with no headline and one dominant block is just the page wrapper for that block.
    top_line = lines[content.argmax()]
    is_dominant = (
        _get_container(top_line) is best
        and content.max() > _SINGLE_BLOCK_SHARE * scores[best]
    )
    return (
        top_line.block
        if is_dominant and top_line.block.tag in _CONTAINER_TAGS
        else best
    )


def _expand_to_article(lines: list[Line], container: Element) -> Element:
    """Expand a container to its enclosing article element, or else to include its headline.

    A headline separated from the text by links is assumed to be the site name and is ignored.
    """
    if container.in_article:
        while container.tag != "article" and container.parent.in_article:
            container = container.parent
        return container
    for i in reversed(range(container.end_line)):
        if lines[i].block.tag == "h1":
            while container.first_line > i:
                container = container.parent
            break
        if lines[i].is_link and i < container.first_line:
            break
    return container


def _find_article_parts(
    lines: list[Line], container: Element, content: np.ndarray
) -> list[Element]:
    """Return a container plus content siblings that share its tag and class or continue it.

    An adjacent sibling is a continuation if it is a single body of paragraphs rather than a comment
    thread or an isolated line.
    """
    if container.parent is None:
        return [container]

    def has_same_selector(sibling: Element) -> bool:
        is_distinctive = bool(container.names) or container.tag in (
            "article",
            "section",
        )
        return is_distinctive and (sibling.tag, sibling.names) == (
            container.tag,
            container.names,
        )

    def is_continuation(sibling: Element) -> bool:
        scores: Counter[Element] = Counter()
        for i in range(sibling.first_line, sibling.end_line):
            scores[_get_container(lines[i])] += content[i]
        [(top_container, top_score)] = scores.most_common(1)
        is_single_body = (
            top_container is not container.parent and 3 * top_score > scores.total()
        )
        return is_single_body and sibling.in_article == container.in_article

    min_content = _SIBLING_CONTENT_SHARE * content.max()
    siblings = _iter_children(lines, container.parent)
    candidates = [
        el
        for el in siblings
        if content[el.first_line : el.end_line].sum() >= min_content
    ]
    before = [el for el in reversed(candidates) if el.first_line < container.first_line]
    after = [el for el in candidates if el.first_line >= container.end_line]
    continuations = [
        *takewhile(is_continuation, before),
        *takewhile(is_continuation, after),
    ]
    return [container, *continuations, *filter(has_same_selector, candidates)]


def _iter_children(lines: list[Line], parent: Element) -> Iterator[Element]:
    """Yield the direct children of ``parent`` that contain at least one line."""
    i = parent.first_line
    while i < parent.end_line:
        child = lines[i].block
        while child is not None and child.parent is not parent:
            child = child.parent
        yield from [child] if child else []
        i = max(i + 1, child.end_line if child else 0)
