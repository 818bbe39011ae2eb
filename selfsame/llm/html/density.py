"""Main text extraction using composite text density (Sun, Song and Liao, 2011).

Articles have a lot of text in few tags, while menus have little text and many links. Each element gets a *density*
(characters per tag, penalised for links) and a *density sum* (the total density of its children). The element with the
highest sum contains the article. The minimum density on its path to the body is the threshold for all other elements.

Boilerplate identified by the markup, such as adverts or user comments, can be as dense as the article. It is treated
as link text, so its density is zero.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from selfsame.llm.batches import map_rows
from selfsame.llm.corpus import deduplicate_by_id
from selfsame.llm.html.dom import BLOCK_TAGS, CONTAINER_TAGS, Element, parse_elements

# A separate region with the article's tag and class is included only above this fraction of the highest density sum.
COMPETING_REGION_RATIO = 0.5

# The article containing the title may be a teaser if it is below this fraction of the page's highest density sum.
TEASER_RATIO = 0.5


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of each page's ``html``, in one pass without shuffling pages.

    Null, empty and malformed markup is parsed on a best-effort basis, and a page with no article yields empty text.
    Null URLs stay null. The package's conventions for ids, extra columns and empty tables apply.
    """

    def extract(page_id: int, url: str | None, html: str | None) -> Iterator[tuple]:
        yield page_id, url, main_text(html or "")

    input_df = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        col("html").cast("string"),
    )
    return map_rows(
        deduplicate_by_id(input_df, "page_id", "html"),
        extract,
        "page_id bigint, url string, text string",
    )


def main_text(html: str) -> str:
    """Return the article's blocks in order, one per line, with whitespace collapsed. Ties go to the first element."""
    elements = parse_elements(html)
    body = elements[0]
    _unmark_wrappers(elements)
    stats = compute_densities(elements)
    densest = _find_densest_element(elements, stats)
    threshold = min(stats[element].density for element in _path_to_body(densest))
    regions = _select_content_regions(body, densest, stats, threshold)
    return "\n".join(
        filter(
            None,
            (
                " ".join(block.split())
                for block in _iter_text_blocks(body, regions, stats, threshold)
            ),
        )
    )


@dataclass
class DensityStats:
    """Total and link-only character and tag counts for an element's subtree, along with its densities."""

    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0

    @property
    def plain_chars(self) -> int:
        return self.chars - self.link_chars


def compute_densities(elements: list[Element]) -> dict[Element, DensityStats]:
    """Aggregate character and tag counts bottom-up, then compute each element's densities."""
    stats = {
        element: DensityStats(_count_direct_chars(element)) for element in elements
    }
    links = set()
    for element in elements:
        if element.tag == "a" or element.furniture or element.parent in links:
            links.add(element)
            stats[element].link_chars = stats[element].chars
    for element in reversed(elements[1:]):
        element_stats = stats[element]
        parent_stats = stats[element.parent]
        parent_stats.chars += element_stats.chars
        parent_stats.tags += element_stats.tags + 1
        parent_stats.link_chars += element_stats.link_chars
        parent_stats.link_tags += element_stats.link_tags + (element in links)

    page_stats = stats[elements[0]]
    page_link_ratio = max(page_stats.link_chars, 1) / max(page_stats.chars, 1)
    for element, element_stats in stats.items():
        element_stats.density = composite_density(element_stats, page_link_ratio)
        if element.parent:
            stats[element.parent].density_sum += element_stats.density
    return stats


def composite_density(stats: DensityStats, page_link_ratio: float) -> float:
    """Characters per tag, times a logarithm that is large for plain text and 0 for nothing but links."""
    if not stats.plain_chars:
        return 0.0
    tags = max(stats.tags, 1)
    log_base = math.log(
        stats.chars / stats.plain_chars * stats.link_chars
        + page_link_ratio * stats.chars
        + math.e
    )
    inverse_link_ratio = (
        stats.chars / max(stats.link_chars, 1) * tags / max(stats.link_tags, 1)
    )
    return stats.chars / tags * math.log(inverse_link_ratio, log_base)


def _count_direct_chars(element: Element) -> int:
    return sum(
        len(child.strip()) for child in element.children if isinstance(child, str)
    )


def _unmark_wrappers(elements: list[Element]) -> None:
    """Clear the boilerplate flag on wrappers (a form, a ``with-sidebar`` block) with the title and most of the text."""
    chars = {element: _count_direct_chars(element) for element in elements}
    with_title = set()
    for element in reversed(elements[1:]):
        chars[element.parent] += chars[element]
        if element.tag in ("h1", "main") or element in with_title:
            with_title |= {element, element.parent}
    for element in with_title:
        if (
            element.tag in ("article", "div", "form", "main", "section")
            and 2 * chars[element] > chars[elements[0]]
        ):
            element.furniture = False


def _path_to_body(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _find_densest_element(
    elements: list[Element], stats: dict[Element, DensityStats]
) -> Element:
    """Return the element with the highest density sum near the title, or page-wide if the title is in a teaser."""
    candidates = _candidate_elements(elements, stats)
    local_best, global_best = (
        max(group, key=lambda element: stats[element].density_sum)
        for group in (candidates, elements)
    )
    is_below_ratio = (
        stats[local_best].density_sum < TEASER_RATIO * stats[global_best].density_sum
    )
    return (
        global_best
        if is_below_ratio and _may_be_teaser(candidates[0], elements, stats)
        else local_best
    )


def _may_be_teaser(
    container: Element, elements: list[Element], stats: dict[Element, DensityStats]
) -> bool:
    """Return whether the title's container has at most half of the plain text and the markup is ambiguous.

    The markup is unambiguous if the container is a bare ``article`` and no longer block has a class, id or role, as
    can be the case with user comments.
    """
    container_chars = stats[container].plain_chars
    ancestors = set(_path_to_body(container))
    longer = (
        element
        for element in elements
        if element not in ancestors and stats[element].plain_chars > container_chars
    )
    is_ambiguous = container.named or any(
        element.named or element.tag in ("article", "main") for element in longer
    )
    return is_ambiguous and 2 * container_chars <= stats[elements[0]].plain_chars


def _candidate_elements(
    elements: list[Element], stats: dict[Element, DensityStats]
) -> list[Element]:
    """Return the subtree of the title's nearest container that is an ``article`` or has most of the plain text.

    Without this restriction, a wrapper around both the article and a dense notice could score highest.
    """
    title = next(
        (
            element
            for element in elements
            if element.tag == "h1" and stats[element].density
        ),
        None,
    )
    for ancestor in _path_to_body(title):
        has_most_text = (
            ancestor.tag in CONTAINER_TAGS
            and 2 * stats[ancestor].plain_chars > stats[elements[0]].plain_chars
        )
        if ancestor.tag == "article" or has_most_text:
            start = elements.index(ancestor)
            return elements[start : start + stats[ancestor].tags + 1]
    return elements


def _expand_to_container(element: Element) -> Element:
    """Return the enclosing article or else the nearest container, which a long paragraph, list or section can outscore."""
    path = list(_path_to_body(element))
    articles = [ancestor for ancestor in path if ancestor.tag == "article"]
    return (
        articles or [ancestor for ancestor in path if ancestor.tag in CONTAINER_TAGS]
    )[0]


def _select_content_regions(
    body: Element,
    densest: Element,
    stats: dict[Element, DensityStats],
    threshold: float,
) -> set[Element]:
    """Select the densest region, sibling text that meets the threshold, and similar regions whose whole path meets it."""
    main = _expand_to_container(densest)
    regions = {main}
    ancestors = set(_path_to_body(main))

    def iter_dense_children(parent: Element) -> Iterator[Element]:
        children = (
            child
            for child in parent.children
            if isinstance(child, Element) and child not in regions
        )
        return (
            child
            for child in children
            if child.tag == "h1" or stats[child].density >= threshold
        )

    def is_article_part(element: Element, min_ratio: float) -> bool:
        matches_main = (element.tag, element.style_class) == (
            main.tag,
            main.style_class,
        ) and element not in ancestors
        return (
            matches_main
            and stats[element].density_sum > min_ratio * stats[densest].density_sum
        )

    if main.tag != "article" and main.parent not in (None, body):
        regions.update(
            [
                child
                for child in iter_dense_children(main.parent)
                if child.tag not in CONTAINER_TAGS
            ]
        )
        regions.update(
            [
                child
                for child in iter_dense_children(main.parent)
                if is_article_part(child, 0)
            ]
        )
    stack = [body]
    while stack:
        for child in iter_dense_children(stack.pop()):
            if is_article_part(child, COMPETING_REGION_RATIO):
                regions.add(child)
            else:
                stack.append(child)
    return regions


def _iter_text_blocks(
    body: Element,
    regions: set[Element],
    stats: dict[Element, DensityStats],
    threshold: float,
) -> Iterator[str]:
    """Yield the text of each block in the regions, skipping boilerplate and link lists below the threshold."""
    fragments: list[str] = []
    stack: list[tuple[Element | str | None, bool]] = [(body, False)]
    while stack:
        node, in_region = stack.pop()
        if isinstance(node, str):
            fragments.append(node if in_region else "")
            continue
        if node is None or node.tag in BLOCK_TAGS:
            yield "".join(fragments)
            fragments.clear()
        if (
            node is None
            or node.furniture
            or (in_region and _is_link_list(node, stats[node], threshold))
        ):
            continue
        if node.tag in BLOCK_TAGS:
            stack.append((None, in_region))
        in_region = in_region or (node in regions and stats[node].plain_chars > 0)
        stack.extend((child, in_region) for child in reversed(node.children))


def _is_link_list(element: Element, stats: DensityStats, threshold: float) -> bool:
    """Return whether the element is a block below the threshold with multiple links and almost no other text."""
    is_sparse = stats.density < threshold and stats.plain_chars <= 4 * stats.link_tags
    return element.tag in BLOCK_TAGS and stats.link_tags > 1 and is_sparse
