"""Main-text extraction from HTML using text-to-tag ratios.

Per-line text-to-tag ratios are smoothed with a Gaussian kernel and split into two clusters. Lines
above the threshold between the clusters are classified as content. Markup that suggests a menu, an
ad or a comment only down-weights its lines; the threshold decides whether they are dropped. The
element with the most content is selected as the article region, and short lines between its content
lines are retained.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formguide.llm.batches import rebatch_by_text_size
from formguide.llm.page_lines import HEADING_TAGS, Element, Line, read_lines
from formguide.llm.tables import sanitize_text
from formguide.session import register_pickle_by_value

SIGMA = 1.0
# Minimum density for the upper cluster to count as content, so boilerplate-only pages yield nothing.
MIN_DENSITY = 0.05

# Density weights for lines that are likely boilerplate and possibly boilerplate, respectively.
_UNLIKELY, _DOUBTFUL = 0.0004, 0.7
# Cap on the tag count before a line; additional tags only reflect nesting depth.
_MAX_TAGS = 20
# Score multipliers for content inside an article element and content following the headline.
_ARTICLE_WEIGHT, _HEADLINE_WEIGHT = 4, 8
# Fraction of link or signature lines at which a nested container is treated as a teaser or comment list.
_BOX_SHARE = 0.3
_LABEL_CHARS = 60
# Maximum number of lines from the headline to the body, allowing for a byline or date in between.
_MAX_HEADLINE_DISTANCE = 4


def extract_main_text(pages: DataFrame, sigma: float = SIGMA) -> DataFrame:
    """Extract the article from each page's ``html``, returning ``page_id``, ``url`` and ``text``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines; ``br`` also ends a block. Null, empty and boilerplate-only pages yield an empty
    string. Pages are parsed in full regardless of length or depth, and unclosed tags are tolerated.
    If two regions have the same score, the first is used. Duplicate rows, null ids and null URLs are
    preserved, and empty input yields no rows. Extra columns are ignored regardless of their names.
    No shuffle is required.
    """

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, "html"):
            texts = pa.array(
                [main_text(html, sigma) for html in batch["html"].to_pylist()],
                pa.string(),
            )
            yield batch.drop_columns("html").append_column("text", texts)

    pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        sanitize_text("html"),
    )
    return pages.mapInArrow(
        extract_partition, "page_id BIGINT, url STRING, text STRING"
    )


def main_text(html: str, sigma: float = SIGMA) -> str:
    """Extract the article text from a single HTML page."""
    lines, landmarks = read_lines(html)
    is_link = _link_line_mask(lines)
    weights, ambiguous_elements = _markup_weights(lines, landmarks)
    weights[is_link] = _UNLIKELY
    content = content_lines(lines, weights, sigma)
    if not content.any():
        return ""
    region = _article_region_mask(lines, content, weights > _UNLIKELY)
    # Inline boilerplate can only be detected once the region is known, so down-weight it and reclassify.
    weights[
        _inline_boilerplate_mask(lines, region & (weights > _UNLIKELY), is_link)
    ] = _UNLIKELY
    content = content_lines(lines, weights * region, sigma)
    count_prose_lines = _make_element_sum(
        content | np.array([_ends_a_sentence(line) for line in lines])
    )
    eligible = (weights > _UNLIKELY) & ~_element_line_mask(
        (el for el in ambiguous_elements if not count_prose_lines(el)), len(lines)
    )
    return "\n".join(
        line.text for line, keep in zip(lines, region & (content | eligible)) if keep
    )


def content_lines(
    lines: list[Line], weights: np.ndarray, sigma: float = SIGMA
) -> np.ndarray:
    """Return a mask of lines whose smoothed, weighted text-to-tag ratio falls in the upper cluster.

    ``weights`` are applied half before smoothing and half after, so a down-weighted line neither
    raises its neighbours' density nor gains density from them.
    """
    if not lines:
        return np.zeros(0, bool)
    ratios = np.array(
        [
            max(len(line.text) - line.link_chars, 1) / min(max(line.tags, 1), _MAX_TAGS)
            for line in lines
        ]
    )
    # The square root prevents a single very long paragraph from forming the upper cluster on its own.
    density = smoothed(np.sqrt(ratios * weights), sigma) * np.sqrt(weights)
    return density >= max(cluster_threshold(density), MIN_DENSITY)


def smoothed(values: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth ``values`` with a Gaussian kernel truncated at three ``sigma`` on each side."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius:-radius]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the optimal two-cluster k-means boundary for ``values``, with the lower centroid fixed at zero."""
    sums = np.sort(values)[::-1].cumsum()
    sizes = np.arange(1, len(values) + 1)
    return (sums / sizes)[np.argmax(sums**2 / sizes)] / 2


def _ends_a_sentence(line: Line) -> bool:
    """Return whether the line ends with sentence-final punctuation.

    For a fully linked line, '!', '?' and '...' indicate a teaser. Only a full stop counts, and only
    in a paragraph marked up as content.
    """
    text = line.text.rstrip("\"'”’)")
    if line.link_chars < len(line.text):
        return text.endswith(tuple(".!?。"))
    return (
        line.block.tag == "p"
        and line.block.in_content
        and text.endswith(tuple(".。"))
        and not text.endswith("..")
    )


def _is_link_only(line: Line) -> bool:
    """Whether a line is links and nothing but signs between them. A linked heading, cell or sentence is text."""
    if not line.link_chars or _ends_a_sentence(line):
        return False
    is_text = line.block.tag in HEADING_TAGS or (
        line.block.tag in ("td", "th") and line.block.in_content
    )
    return (
        not is_text
        and line.link_chars
        >= len(" ".join(re.findall(r"\w+", line.text))) - line.tags + 1
    )


def _link_line_mask(lines: list[Line]) -> np.ndarray:
    """Return a mask of link-only lines, excluding items in article lists that also have plain-text items."""
    is_link = np.array([_is_link_only(line) for line in lines], bool)
    count_plain_lines = _make_element_sum(~is_link)
    for i in np.flatnonzero(is_link):
        block = lines[i].block
        is_link[i] = not (
            block.tag == "li" and block.in_content and count_plain_lines(block.parent)
        )
    return is_link


def _element_line_mask(elements: Iterable[Element], size: int) -> np.ndarray:
    """Return a mask of lines contained in any of ``elements``."""
    depth_deltas = np.zeros(size + 1, int)
    for element in elements:
        depth_deltas[element.first] += 1
        depth_deltas[element.end] -= 1
    return depth_deltas.cumsum()[:-1] > 0


def _make_element_sum(line_values: np.ndarray) -> Callable[[Element], float]:
    """Return a function that sums ``line_values`` over an element's lines."""
    prefix_sums = np.append(0, np.cumsum(line_values))
    return lambda element: prefix_sums[element.end] - prefix_sums[element.first]


def _markup_weights(
    lines: list[Line], landmarks: list[Element]
) -> tuple[np.ndarray, list[Element]]:
    """Return markup-based density weights for each line, and the elements whose markup is ambiguous.

    An element is treated as a wrapper, regardless of its name, if it contains the headline or main
    content and has more text than lies outside all boilerplate candidates. The same applies to a
    section named after its heading. Ambiguous names incur only a small penalty inside an article,
    and headings in an article header are not penalised.
    """
    candidates = [el for el in landmarks if el.suspect and el.first < el.end]
    plain_chars = np.array([len(line.text) - line.link_chars for line in lines], int)
    is_main = np.array([line.block.tag == "h1" for line in lines], bool)
    is_main[[el.first for el in landmarks if el.is_main and el.first < el.end]] = True
    outside_chars = plain_chars[~_element_line_mask(candidates, len(lines))].sum()
    count_plain_chars = _make_element_sum(plain_chars)
    count_main_lines = _make_element_sum(is_main)
    candidates = [
        el
        for el in candidates
        if el.tag == "header"
        or not (count_main_lines(el) and count_plain_chars(el) > outside_chars)
    ]
    candidates = [el for el in candidates if not el.is_named_after(lines[el.first])]
    headers = set(filter(_is_article_header, candidates))
    ambiguous = {
        el for el in candidates if el.in_content and not el.furniture
    } - headers
    is_heading = np.array([line.block.tag in HEADING_TAGS for line in lines], bool)
    is_boilerplate = _element_line_mask(
        set(candidates) - ambiguous - headers, len(lines)
    ) | (_element_line_mask(headers, len(lines)) & ~is_heading)
    return np.select(
        [is_boilerplate, _element_line_mask(ambiguous, len(lines))],
        [_UNLIKELY, _DOUBTFUL],
        1.0,
    ), list(ambiguous)


def _is_article_header(element: Element) -> bool:
    is_header = element.tag == "header" or "header" in element.classes.lower()
    return is_header and (
        element.in_content
        or any(word in element.classes for word in ("article", "entry", "post"))
    )


def _article_region_mask(
    lines: list[Line], content: np.ndarray, eligible: np.ndarray
) -> np.ndarray:
    """Return a line mask covering the highest-scoring container, its related containers and its headline."""
    headlines = [
        i for i, line in enumerate(lines) if eligible[i] and line.block.tag == "h1"
    ]
    containers = [_find_container(line.block) for line in lines]
    scores = Counter()
    body_starts = (
        i + 1 + np.flatnonzero(content[i + 1 : i + 1 + _MAX_HEADLINE_DISTANCE])[:1]
        for i in headlines
    )
    headline_containers = {containers[i] for i in chain(headlines, *body_starts)}
    for i in np.flatnonzero(content):
        container = containers[i]
        boost = _ARTICLE_WEIGHT ** (container.tag == "article") * _HEADLINE_WEIGHT ** (
            container in headline_containers
        )
        scores[container] += len(lines[i].text) * boost
    best = max(scores, key=scores.get)

    # A headline next to the best container, rather than inside it, also applies to that container's siblings.
    has_shared_headline = best.tag == "div" and any(
        containers[i] is best.parent for i in headlines
    )
    siblings = {
        container
        for container in scores
        if has_shared_headline and container.parent is best.parent
    }
    parts = [
        container
        for container in dict.fromkeys(containers)
        if container in siblings or _are_related_containers(container, best)
    ]
    region = _element_line_mask(parts, len(lines))
    if best.parent is None:
        region &= _content_range_mask(lines, content)
    start, end = region.argmax(), max(part.end for part in parts)
    if not region[headlines].any():
        start = max(
            (i for i in headlines if 0 < start - i <= _MAX_HEADLINE_DISTANCE),
            default=start,
        )
    for i in range(start, end):
        region[i] |= (
            lines[i].block.tag == "h1" or lines[i].block.container is best.parent
        )
    # Exclude nested article elements, which represent comments on the outer article.
    return region & np.array(
        [line.block.article in (None, best.article) for line in lines]
    )


def _inline_boilerplate_mask(
    lines: list[Line], in_article: np.ndarray, is_link: np.ndarray
) -> np.ndarray:
    """Return a mask of boilerplate within the article: containers of links and signatures, and standalone labels.

    A label is short text directly inside a ``div``, such as an ad slogan. A signature is a label with a
    link, such as a commenter's name. Labels inside explicitly marked-up content count as article text.
    """
    lengths = in_article * np.array([len(line.text) for line in lines])
    is_div = np.array([line.block.tag == "div" for line in lines])
    is_label = is_div & in_article & (lengths <= _LABEL_CHARS)
    body_start = next(
        (
            i
            for i in np.flatnonzero(in_article & ~is_label)
            if lines[i].block.tag not in HEADING_TAGS
        ),
        len(lines),
    )
    is_unmarked = np.array(
        [not line.block.in_content and not _ends_a_sentence(line) for line in lines]
    )
    count_boilerplate_lines = _make_element_sum(
        is_link
        | (is_label & (is_unmarked | np.array([line.link_chars > 0 for line in lines])))
    )
    containers = {
        el
        for line in lines
        for el in islice(line.block.lineage(), 4)
        if el.tag in ("div", "section")
    }
    containers = (el for el in containers if body_start < el.first)
    containers = (
        el
        for el in containers
        if count_boilerplate_lines(el) >= max(_BOX_SHARE * (el.end - el.first), 2)
    )
    return _element_line_mask(containers, len(lines)) | (
        is_label & is_unmarked & (lengths[is_div].sum() < lengths.sum() / 3)
    )


def _find_container(block: Element) -> Element:
    """Return the block's enclosing article or container, treating a single-line ``div`` as a paragraph."""
    container = block.article or block.container
    while container.tag == "div" and container.end - container.first == 1:
        container = container.parent.container
    return container


def _content_range_mask(lines: list[Line], content: np.ndarray) -> np.ndarray:
    """Return a mask spanning the first to last content line, plus paragraphs directly under the page root."""
    in_range = (
        np.logical_or.accumulate(content)
        & np.logical_or.accumulate(content[::-1])[::-1]
    )
    return in_range | np.array([line.block.container.parent is None for line in lines])


def _are_related_containers(container: Element, other: Element) -> bool:
    """Return whether two containers are identical, or are siblings or cousins with matching tags, classes and names."""
    if not (
        container.tag == "section"
        or (container.tag == "div" and (container.classes or container.name))
    ):
        return container is other
    for left, right in islice(zip(container.lineage(), other.lineage()), 3):
        if left is right or (left.tag, left.classes, left.name) != (
            right.tag,
            right.classes,
            right.name,
        ):
            return left is right
    return False


register_pickle_by_value(__name__)
