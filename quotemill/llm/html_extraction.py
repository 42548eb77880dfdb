"""Main-text extraction by text-to-tag ratios (Weninger, Hsu and Han, WWW 2010).

Prose has a high text-to-tag ratio, while boilerplate has a low one. Per-line ratios are smoothed
with a Gaussian kernel and split into two clusters. The dense cluster identifies the content
regions, where all prose is kept, including headings and short paragraphs. Lines that the markup
identifies as boilerplate or as outside the article are treated as having no text.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm.blocks import make_arrow_udf, sizes_to_offsets
from quotemill.llm.page_lines import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    Element,
    Line,
    parse_page,
)
from quotemill.llm.tables import read_table, sanitise_text

SMOOTHING_LINES = 1.0

# Score multiplier for the headline's container and its direct child containers.
_HEADLINE_BONUS = 4
# Include a sibling container if it has at least this fraction of the best container's dense text.
_CONTINUATION_SHARE = 0.3
_MAX_LINK_SHARE = 0.7
_PROSE_TAGS = HEADING_TAGS | {"blockquote", "p", "pre"}
_ROOT_TAGS = ("html", "body")

_KERNEL_RADIUS = round(3 * SMOOTHING_LINES)
_GAUSSIAN_KERNEL = np.exp(
    -0.5 * (np.arange(-_KERNEL_RADIUS, _KERNEL_RADIUS + 1) / SMOOTHING_LINES) ** 2
)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page, removing menus, ads, comments and markup."""
    extracted = read_table(spark, data_dir, "pages").select(
        "page_id", "url", extract_main_text_column("html")
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def extract_main_text_column(column: str = "html") -> Column:
    """Extract the main ``text`` from a column of HTML pages, joining lines with single spaces.

    Character references are decoded. Null, empty and boilerplate-only pages produce an empty
    string. Each row is processed independently, regardless of its other columns.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            (extract_main_text(page.as_py()) for page in pages),
            pa.string(),
            size=len(pages),
        )

    return make_arrow_udf(extract_batch, "string")(sanitise_text(column)).alias("text")


def extract_main_text(html: str) -> str:
    """Extract the main text from a single HTML page."""
    lines, elements = parse_page(html)
    if not lines:
        return ""
    is_candidate = _content_candidate_mask(lines, elements)
    non_link_chars = is_candidate * np.array(
        [len(line.text) - line.link_chars for line in lines]
    )
    if not non_link_chars.any():
        return ""
    ratios = non_link_chars / np.array([max(line.tags, 1) for line in lines])
    # Use a log scale so that one very long paragraph does not form its own cluster.
    smoothed = np.log1p(
        np.convolve(ratios, _GAUSSIAN_KERNEL / _GAUSSIAN_KERNEL.sum())[
            _KERNEL_RADIUS:-_KERNEL_RADIUS
        ]
    )
    is_dense = smoothed >= min(
        two_means_threshold(smoothed), smoothed[non_link_chars > 0].max()
    )
    weighted_lines = list(
        compress(zip(lines, is_dense * non_link_chars, strict=True), is_candidate)
    )
    return " ".join(
        line.text
        for line in _select_content_lines(weighted_lines, elements)
        if _is_content_line(line)
    )


def two_means_threshold(values: np.ndarray) -> float:
    """Return the minimum of the upper cluster in the optimal 2-means split of ``values``.

    The lower centroid is fixed at 0; otherwise a page with no boilerplate would have its prose
    split across both clusters.
    """
    descending = np.sort(values)[::-1]
    explained_sum_sq = np.cumsum(descending) ** 2 / np.arange(1, len(descending) + 1)
    return descending[explained_sum_sq.argmax()]


def _content_candidate_mask(lines: list[Line], elements: list[Element]) -> np.ndarray:
    """Return a mask of non-boilerplate lines, limited to the marked-up main content if any."""
    element_ids = np.array([line.element.number for line in lines], int)
    in_content = ~_boilerplate_mask(lines, elements)[element_ids]
    headline_counts = _sum_subtrees(
        elements, element_ids, in_content & [_is_headline(line) for line in lines]
    )
    articles = [element for element in elements if element.tag == "article"]
    for content_roots in (
        [article for article in articles if headline_counts[article.number]],
        [element for element in elements if element.tag == "main"],
        articles if len(articles) == 1 and not headline_counts[0] else [],
    ):
        if (
            mask := in_content & _subtree_mask(elements, content_roots)[element_ids]
        ).any():
            return mask
    return in_content


def _boilerplate_mask(lines: list[Line], elements: list[Element]) -> np.ndarray:
    """Return a mask of boilerplate elements and their descendants.

    Wrappers around the main content are exempt regardless of their name, as is the headline in an
    article's own header. A nested article is treated as a user comment.
    """
    element_ids = [line.element.number for line in lines]
    has_headline = (
        _sum_subtrees(elements, element_ids, [_is_headline(line) for line in lines]) > 0
    )
    prose_chars = _sum_subtrees(
        elements, element_ids, [len(line.text) * _is_prose(line) for line in lines]
    )
    is_content = [
        elem.tag in ("main", *_ROOT_TAGS)
        or elem.tag == "article"
        and has_headline[elem.number]
        for elem in elements
    ]
    is_wrapper = _sum_subtrees(elements, range(len(elements)), is_content) > 0
    has_paragraph = (
        _sum_subtrees(
            elements, element_ids, [line.element.tag == "p" for line in lines]
        )
        > 0
    )
    is_wrapper |= has_headline & has_paragraph & (2 * prose_chars > prose_chars[0])

    is_boilerplate, in_article = [False], [False]
    for element in elements[1:]:
        parent_id = element.parent.number
        is_comment = element.tag == "article" and in_article[parent_id]
        is_article_headline = element.tag == "h1" and in_article[parent_id]
        is_flagged = (element.is_furniture or is_comment) and not is_wrapper[
            element.number
        ]
        is_boilerplate.append(
            (is_flagged or is_boilerplate[parent_id]) and not is_article_headline
        )
        starts_article = element.tag == "article" and not is_boilerplate[-1]
        in_article.append(
            starts_article or in_article[parent_id] and element.tag != "aside"
        )
    return np.array(is_boilerplate)


def _select_content_lines(
    weighted_lines: list[tuple[Line, int]], elements: list[Element]
) -> list[Line]:
    """Return the lines of the container with the most direct dense text, or its enclosing article.

    An article's paragraphs share one container, whereas each comment or teaser has its own.
    """
    lines = [line for line, _ in weighted_lines]
    containers = _find_multiline_containers(lines, elements)
    dense_chars = Counter()
    for line, weight in weighted_lines:
        dense_chars[containers[line.element.number]] += weight
    headline_containers = {
        containers[line.element.number] for line in lines if _is_headline(line)
    }

    def score_container(container: Element) -> int:
        near_headline = container.tag not in _ROOT_TAGS and headline_containers & {
            container,
            container.parent,
        }
        return dense_chars[container] * (_HEADLINE_BONUS if near_headline else 1)

    best = max(dense_chars, key=score_container)
    if best.tag in _ROOT_TAGS:
        return [
            line
            for line, weight in weighted_lines
            if weight
            or line.element is best
            or _is_prose(line)
            and line.element.parent is best
        ]

    def is_continuation(sibling: Element) -> bool:
        has_same_markup = (sibling.tag, sibling.classes) == (best.tag, best.classes)
        is_section = has_same_markup and (best.classes or best.tag == "section")
        return (
            is_section
            or dense_chars[sibling] >= _CONTINUATION_SHARE * dense_chars[best]
        )

    articles = [
        ancestor
        for ancestor in _iter_self_and_ancestors(best)
        if ancestor.tag == "article"
    ]
    siblings = (element for element in elements if element.parent is best.parent)
    regions = articles[:1] or list(filter(is_continuation, siblings))
    in_region = _subtree_mask(elements, regions)
    return [
        line
        for line in lines
        if in_region[line.element.number]
        or (_is_headline(line) and containers[line.element.number] is regions[0].parent)
    ]


def _find_multiline_containers(
    lines: list[Line], elements: list[Element]
) -> list[Element]:
    """Return each element's innermost container, skipping single-line containers."""
    line_counts = _sum_subtrees(elements, [line.element.number for line in lines], None)
    containers = [elements[0]]
    for element in elements[1:]:
        is_multiline_container = (
            element.tag in CONTAINER_TAGS and line_counts[element.number] > 1
        )
        containers.append(
            element if is_multiline_container else containers[element.parent.number]
        )
    return containers


def _sum_subtrees(
    elements: list[Element], element_ids: Sequence, weights: Sequence | None
) -> np.ndarray:
    """Sum the ``weights`` assigned to ``element_ids`` over each element and its descendants."""
    prefix_sums = sizes_to_offsets(
        np.bincount(element_ids, weights, len(elements)).astype(int)
    )
    return (
        prefix_sums.take([element.end for element in elements], mode="clip")
        - prefix_sums[:-1]
    )


def _subtree_mask(elements: list[Element], roots: list[Element]) -> np.ndarray:
    mask = np.zeros(len(elements), bool)
    for element in roots:
        mask[element.number : element.end] = True
    return mask


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _is_headline(line: Line) -> bool:
    return line.element.tag == "h1"


def _is_prose(line: Line) -> bool:
    return line.element.tag in _PROSE_TAGS


def _is_content_line(line: Line) -> bool:
    """Return whether a line is prose or has a low enough link density to not be navigation."""
    return _is_prose(line) or line.link_chars <= _MAX_LINK_SHARE * len(line.text)
