"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

Articles have long lines with few tags. Each line's ratio is smoothed with its neighbours', and the
ratios are split into two clusters to identify likely content lines. The element containing most of
that text is the content region. Keeping the whole region preserves short paragraphs, headings and
lists while excluding dense text elsewhere, such as user comments.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from voltrail.llm.batches import split_batches_by_size, text_bytes
from voltrail.llm.columns import pack_row
from voltrail.llm.html_lines import (
    HEADINGS,
    TEXT_BLOCKS,
    Element,
    Line,
    Page,
    parse_page,
)

_PAGE_LEVEL_TAGS = ("html", "body")
_PROSE_TAGS = TEXT_BLOCKS | {"td", "th"}
_CONTAINER_TAGS = ("div", "article")
_ARTICLE_WEIGHT = 8


def extract_main_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Replace ``html`` with the article's ``text``, one block per line, and its ``n_chars``.

    ``sigma`` is the smoothing width in lines. Null pages and pages without an article produce empty
    text, and malformed markup never fails the job. Each row is processed in full and independently,
    without a shuffle. Other columns pass through; existing ``text`` and ``n_chars`` are replaced.
    """
    if sigma <= 0:
        raise ValueError("sigma must be positive")

    def extract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "body"):
            html_docs = (
                body.decode(errors="replace") for body in batch["body"].to_pylist()
            )
            texts = pa.array(
                [extract_page_text(html, sigma) for html in html_docs], pa.string()
            )
            yield pa.record_batch({"row": batch["row"], "text": texts})

    body = text_bytes("html").alias("body")
    rows = pages.select(pack_row(pages, "html", "text", "n_chars"), body)
    extracted = rows.mapInArrow(
        extract_batches, StructType([rows.schema["row"]]).add("text", StringType())
    )
    return extracted.select(
        "row.*", "text", F.length("text").cast("long").alias("n_chars")
    )


def extract_page_text(html: str, sigma: float = 1.0) -> str:
    page = parse_page(html)
    lines = _drop_boilerplate_lines(page)
    ratios = tag_ratios(lines)
    if not ratios.any():
        return ""
    is_dense = upper_cluster_mask(smooth(ratios, sigma))
    return "\n".join(
        line.text for line in _select_content_lines(page, lines, is_dense.tolist())
    )


def tag_ratios(lines: Sequence[Line]) -> np.ndarray:
    """Return non-link characters per tag, log-scaled so no single line dominates the threshold."""
    return np.log1p([_count_non_link_chars(line) / max(line.tags, 1) for line in lines])


def smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Apply Gaussian smoothing, renormalising the kernel at the boundaries."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    smoothed = np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel)
    return smoothed[radius:-radius]


def upper_cluster_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the upper k-means cluster (k=2).

    The lower centroid is fixed at zero so that a page containing only content is kept in full.
    """
    mask = values >= values.max() / 2
    while (expanded_mask := values >= values[mask].mean() / 2).sum() > mask.sum():
        mask = expanded_mask
    return mask


def _count_non_link_chars(line: Line) -> int:
    return max(len(line.text) - line.link_chars, 0)


def _self_and_ancestors(elements: list[Element], index: int) -> Iterator[int]:
    """Yield the indices of the element and its ancestors, up to the root."""
    yield index
    while index:
        index = elements[index].parent
        yield index


def _drop_boilerplate_lines(page: Page) -> list[Line]:
    """Drop lines in forms, page headers and elements with a boilerplate class or id.

    A suspect element is kept if it wraps ``main`` or ``body``, or an ``h1`` and most of the text.
    """
    elements = page.elements
    char_counts = [0] * len(elements)
    has_h1 = [element.tag == "h1" for element in elements]
    has_main = [element.tag in ("main", "body") for element in elements]
    for line in page.lines:
        char_counts[line.block] += _count_non_link_chars(line)
    for index in range(len(elements) - 1, 0, -1):
        parent = elements[index].parent
        char_counts[parent] += char_counts[index]
        has_h1[parent] |= has_h1[index]
        has_main[parent] |= has_main[index]

    dropped = [False] * len(elements)
    in_article = [False] * len(elements)
    for index, element in enumerate(elements):
        in_article[index] = in_article[element.parent] or element.tag in (
            "article",
            "main",
        )
        is_wrapper = has_main[index] or (
            has_h1[index] and 2 * char_counts[index] > char_counts[0]
        )
        is_page_header = element.tag == "header" and not in_article[index]
        is_boilerplate = is_page_header or (element.is_suspect and not is_wrapper)
        dropped[index] = dropped[element.parent] or is_boilerplate
    return [line for line in page.lines if not dropped[line.block]]


def _select_content_lines(
    page: Page, lines: list[Line], is_dense: list[bool]
) -> list[Line]:
    elements = page.elements
    containers = _find_containers(page.elements, lines)
    tags = [elements[line.block].tag for line in lines]
    dense_chars: Counter[int] = Counter()
    for line, container, dense in zip(lines, containers, is_dense):
        dense_chars[container] += _count_non_link_chars(line) * dense
    title_lines = _find_title_lines(page.title, lines, tags)
    densest, roots = _find_content_region(
        elements, dense_chars, {containers[i] for i in title_lines}
    )

    in_region = [False] * len(elements)
    for root in roots:
        in_region[root : elements[root].last + 1] = [True] * (
            elements[root].last + 1 - root
        )
    selected = [i for i, line in enumerate(lines) if in_region[line.block]]
    if elements[roots[0]].tag == "article":
        selected = _drop_comments(elements, lines, containers, selected, densest)
    else:
        selected = _drop_outer_containers(
            elements, containers, title_lines, selected, densest
        )
    if selected[0] - 1 in title_lines and tags[selected[0]] not in HEADINGS:
        selected.insert(0, selected[0] - 1)

    prose = [i for i in selected if tags[i] in _PROSE_TAGS]
    if 2 * sum(len(lines[i].text) for i in prose) > sum(
        len(lines[i].text) for i in selected
    ):
        # If the article mostly uses prose tags, treat other lines with links as boilerplate.
        selected = [
            i for i in selected if tags[i] in _PROSE_TAGS or not lines[i].link_chars
        ]
    if elements[roots[0]].tag in _PAGE_LEVEL_TAGS:
        # No element delimits the article, so filter non-prose lines by text-to-tag ratio alone.
        selected = [i for i in selected if is_dense[i] or tags[i] in _PROSE_TAGS]
    return [lines[i] for i in selected if not _is_menu(lines[i], tags[i], is_dense[i])]


def _find_title_lines(title: str, lines: list[Line], tags: list[str]) -> set[int]:
    """Return the indices of the first heading matching most of the title and any later ``h1``.

    Falls back to all ``h1`` lines if no heading matches.
    """
    headings = [i for i, tag in enumerate(tags) if tag in HEADINGS]
    for i in headings:
        if 2 * len(lines[i].text) > len(title) and lines[i].text in title:
            return {i, *(j for j in headings if j > i and tags[j] == "h1")}
    return {i for i in headings if tags[i] == "h1"}


def _find_containers(elements: list[Element], lines: list[Line]) -> list[int]:
    """Return the index of each line's nearest container, skipping paragraphs and lists."""
    nearest_container = list(range(len(elements)))
    for index, element in enumerate(elements):
        if element.tag in TEXT_BLOCKS or element.block != index:
            nearest_container[index] = nearest_container[element.parent]
    line_counts = Counter(line.block for line in lines)
    parent_blocks = {
        elements[e.parent].block for i, e in enumerate(elements) if e.block == i
    }

    def get_container(block: int) -> int:
        is_single_line = line_counts[block] == 1 and block not in parent_blocks
        is_paragraph = is_single_line and elements[block].tag not in (
            "article",
            "main",
            "td",
        )
        return nearest_container[elements[block].parent if is_paragraph else block]

    return [get_container(line.block) for line in lines]


def _find_content_region(
    elements: list[Element], dense_chars: Counter[int], title_containers: set[int]
) -> tuple[int, list[int]]:
    """Return the container with the most dense text and the root elements of the content region.

    The region is the enclosing article, if any, or else the container and its similar siblings.
    """

    def is_article(index: int) -> bool:
        tag = elements[index].tag
        return tag == "article" or (
            index in title_containers and tag not in _PAGE_LEVEL_TAGS
        )

    # Explicit article markup is a stronger signal than dense text elsewhere on the page.
    weights = [1] * len(elements)
    for index, element in enumerate(elements):
        weights[index] = (
            _ARTICLE_WEIGHT if is_article(index) else weights[element.parent]
        )
    densest = max(
        dense_chars, key=lambda index: (dense_chars[index] * weights[index], -index)
    )

    for index in filter(is_article, _self_and_ancestors(elements, densest)):
        return densest, [index]
    if not densest or not (
        elements[densest].classes or elements[densest].tag == "section"
    ):
        return densest, [densest]
    return densest, [
        i
        for i, element in enumerate(elements)
        if _are_similar_siblings(element, elements[densest])
    ]


def _are_similar_siblings(left: Element, right: Element) -> bool:
    return (left.parent, left.tag, left.classes) == (
        right.parent,
        right.tag,
        right.classes,
    )


def _drop_comments(
    elements: list[Element],
    lines: list[Line],
    containers: list[int],
    selected: list[int],
    densest: int,
) -> list[int]:
    """Drop the lines after the densest container if they look like a comment section.

    A comment section consists of multiple containers that each have a link-heavy line.
    """
    end = max(i for i in selected if containers[i] == densest)
    trailing = [
        i
        for i in selected
        if i > end and elements[containers[i]].tag in _CONTAINER_TAGS
    ]
    link_heavy = (i for i in trailing if 4 * lines[i].link_chars > len(lines[i].text))
    has_comments = len({containers[i] for i in link_heavy}) > 1
    return [i for i in selected if i <= end or not has_comments]


def _drop_outer_containers(
    elements: list[Element],
    containers: list[int],
    title_lines: set[int],
    selected: list[int],
    densest: int,
) -> list[int]:
    """Drop other containers before the title or after the densest one and its similar siblings."""
    body = [
        i
        for i in selected
        if _are_similar_siblings(elements[containers[i]], elements[densest])
    ]
    start = max(
        (i for i in title_lines if selected[0] <= i <= body[0]), default=body[0]
    )
    droppable = {
        index for index in containers if elements[index].tag in _CONTAINER_TAGS
    }
    droppable -= set(_self_and_ancestors(elements, densest))
    return [
        i for i in selected if start <= i <= body[-1] or containers[i] not in droppable
    ]


def _is_menu(line: Line, tag: str, is_dense: bool) -> bool:
    """Return whether a line is mostly links and is neither a heading nor a dense paragraph."""
    is_mostly_links = 3 * line.link_chars > 2 * len(line.text)
    return is_mostly_links and tag not in HEADINGS and not (is_dense and tag == "p")
