"""Extract the main text of web pages using composite text density (Sun, Song and Liao, "DOM Based Content Extraction
via Text Density", 2011).

An element's density is its characters per tag, penalised by its link ratio. The element with the highest sum of
child densities is the article's main container. The minimum density on its path to the body is the threshold for
including other regions of the page.

Density alone cannot distinguish a short article from a long user comment or a cookie notice, so recognisable
boilerplate is removed first, and density sums inside the headline's container get a higher weight.
"""

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length

from pledgelens.llm import furniture
from pledgelens.llm.dom import BLOCK_TAGS, HEADING_TAGS, Element, parse
from pledgelens.llm.workers import make_text_udf

# Body text blocks, which can be part of an article but never its container.
_BODY_TEXT_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure hgroup hr li ol p pre summary ul".split()
)
# Link density above which a group of blocks, or a single paragraph, is treated as navigation.
_MAX_GROUP_LINK_DENSITY = 0.5
_MAX_PARAGRAPH_LINK_DENSITY = 0.9
# A block of any tag counts as a paragraph if it has at least this many non-link characters per link.
_MIN_CHARS_BESIDE_LINK = 30
# Minimum fraction of the main container's density sum for another region to count as part of the article.
_MIN_REGION_SHARE = 0.25
_HEADLINE_WEIGHT = 4
_MAX_BYLINE_CHARS = 60
_BATCH_PAGES = 1000


@dataclass(slots=True)
class _SubtreeStats:
    """Character counts, tag counts and derived text densities for a DOM subtree."""

    chars: int = 0
    link_chars: int = 0
    loose_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    breaks: int = 0
    density: float = 0.0
    density_sum: float = 0.0

    @property
    def prose(self) -> int:
        return self.chars - self.link_chars

    @property
    def blocks(self) -> int:
        return self.tags - self.link_tags


def extract_pages(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` extracted from ``html``, and ``n_chars`` for each row.

    Null, empty or boilerplate-only HTML yields an empty string. There is no limit on page length or nesting depth.
    Duplicate rows are preserved, empty input returns no rows, and other columns are ignored.
    """
    texts = pages.select("page_id", "url", main_text(col("html")).alias("text"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def main_text(html: Column) -> Column:
    """Apply ``extract`` to an HTML column."""
    extract_udf = make_text_udf(
        lambda pages: pa.array(map(extract, pages), pa.string()), "string", _BATCH_PAGES
    )
    return extract_udf(html.cast("string"))


def extract(html: str) -> str:
    """Return the article's text blocks in document order, one per line, with whitespace collapsed.

    If several containers have the same density sum, the first is used.
    """
    title, body = parse(html)
    raw_stats = _counts(body)
    headline = furniture.find_headline(title, body)
    furniture.remove_marked_boilerplate(
        body, headline, lambda element: raw_stats[element].prose
    )
    furniture.remove_comment_threads(body, headline)
    stats = _counts(body)
    headline_root = (
        _find_headline_container(headline, stats) if headline in stats else body
    )
    furniture.remove_comments(headline_root)
    stats = _counts(body)
    _add_densities(stats, raw_stats[body].link_chars / max(raw_stats[body].chars, 1))
    main = _find_main_container(body, headline_root, stats)
    if main is None:
        return ""
    threshold = min(stats[element].density for element in main.path())
    regions = _collect_content_regions(main, headline_root, headline, threshold, stats)
    return "\n".join(
        line for region in regions for line in _extract_lines(region, stats)
    )


def composite_density(
    chars: int, link_chars: int, tags: int, link_tags: int, page_link_density: float
) -> float:
    """Compute characters per tag, scaled by a log factor that approaches zero as link density approaches one.

    As in the paper, zero denominators are replaced with one.
    """
    if not chars:
        return 0.0
    tags = max(tags, 1)
    link_tags = max(link_tags, 1)
    safe_link_chars = max(link_chars, 1)
    base = math.log(
        chars / max(chars - link_chars, 1) * safe_link_chars
        + page_link_density * chars
        + math.e
    )
    return (
        chars
        / tags
        * math.log(max(chars / safe_link_chars * tags / link_tags, 1), base)
    )


def _counts(body: Element) -> dict[Element, _SubtreeStats]:
    """Count characters and tags per subtree, ignoring formatting tags so that emphasis does not lower density."""
    elements = body.subtree()
    stats = {element: _SubtreeStats() for element in elements}
    for element in reversed(elements):
        node_stats = stats[element]
        direct_chars = sum(
            len(" ".join(child.split()))
            for child in element.children
            if isinstance(child, str)
        )
        node_stats.chars += direct_chars
        node_stats.loose_chars += direct_chars
        is_link = element.tag == "a" and "href" in element.attributes
        if is_link:
            node_stats.link_chars, node_stats.loose_chars = node_stats.chars, 0
        if element.parent is not None:
            parent_stats = stats[element.parent]
            parent_stats.chars += node_stats.chars
            parent_stats.link_chars += node_stats.link_chars
            parent_stats.loose_chars += (
                0 if element.tag in BLOCK_TAGS else node_stats.loose_chars
            )
            parent_stats.tags += node_stats.tags + (
                is_link or element.tag in BLOCK_TAGS
            )
            parent_stats.link_tags += node_stats.link_tags + is_link
            parent_stats.breaks += node_stats.breaks + (element.tag == "br")
    return stats


def _add_densities(
    stats: dict[Element, _SubtreeStats], page_link_density: float
) -> None:
    """Set densities and density sums in place, treating an element's inline text as one additional child."""
    for s in stats.values():
        s.density = composite_density(
            s.chars, s.link_chars, s.tags + s.breaks, s.link_tags, page_link_density
        )
    for element, s in stats.items():
        block_stats = [
            stats[child]
            for child in element.elements()
            if _contains_blocks(child, stats)
        ]
        inline_density = composite_density(s.loose_chars, 0, 1, 0, page_link_density)
        s.density_sum = inline_density + sum(block.density for block in block_stats)


def _contains_blocks(element: Element, stats: dict[Element, _SubtreeStats]) -> bool:
    return element.tag in BLOCK_TAGS or stats[element].blocks > 0


def _find_headline_container(
    headline: Element, stats: dict[Element, _SubtreeStats]
) -> Element:
    """Return the headline's nearest ancestor that is an ``article`` or has more additional text than a byline."""
    for element in headline.path():
        if (
            element.tag == "article"
            or stats[element].prose - stats[headline].prose > _MAX_BYLINE_CHARS
        ):
            break
    return element


def _find_main_container(
    body: Element, headline_root: Element, stats: dict[Element, _SubtreeStats]
) -> Element | None:
    global_best = _find_densest_container(body, stats)
    local_best = _find_densest_container(headline_root, stats)
    if (
        local_best is not None
        and _HEADLINE_WEIGHT * stats[local_best].density_sum
        >= stats[global_best].density_sum
    ):
        return local_best
    return global_best


def _find_densest_container(
    root: Element, stats: dict[Element, _SubtreeStats]
) -> Element | None:
    """Return the container with the highest sum of child densities among those with non-link text."""
    containers, stack = [], [root]
    while stack:
        element = stack.pop()
        if stats[element].prose and _contains_blocks(element, stats):
            if element.tag not in _BODY_TEXT_TAGS and element.tag not in (
                "table",
                "tbody",
                "tr",
            ):
                containers.append(element)
            if element.tag not in ("blockquote", "figure"):
                stack += element.elements()[::-1]
    return max(
        containers, key=lambda container: stats[container].density_sum, default=None
    )


def _collect_content_regions(
    main: Element,
    headline_root: Element,
    headline: Element | None,
    threshold: float,
    stats: dict[Element, _SubtreeStats],
) -> list[Element]:
    """Collect the article's subtrees in document order, walking up from the main container to the body."""
    article = next(
        (element for element in main.path() if element.tag == "article"), main
    )
    headline_path = set(headline.path()) if headline in stats else set()
    regions = [article]
    for ancestor in article.path():
        if ancestor.parent is None or (
            ancestor.tag in ("article", "main") and ancestor in headline_path
        ):
            break
        siblings = ancestor.parent.elements()
        position = siblings.index(ancestor)
        near_headline = (
            headline_root in ancestor.parent.path() and ancestor.parent.tag != "body"
        )
        parts = [
            _find_continuation(sibling, main, threshold, near_headline, stats)
            for sibling in siblings
        ]
        selected_indices = [
            position,
            *(index for index, part in enumerate(parts) if part is not None),
        ]
        for index in range(min(selected_indices), max(selected_indices)):
            if siblings[index].tag in _BODY_TEXT_TAGS or siblings[index].tag == "table":
                parts[index] = siblings[index]
        parts = [
            part or (headline if sibling in headline_path else None)
            for part, sibling in zip(parts, siblings)
        ]
        regions = [
            part
            for part in (*parts[:position], *regions, *parts[position + 1 :])
            if part is not None
        ]
    return regions


def _find_continuation(
    element: Element,
    main: Element,
    threshold: float,
    near_headline: bool,
    stats: dict[Element, _SubtreeStats],
) -> Element | None:
    """Return the part of a sibling subtree that continues the article, if any.

    This is either a paragraph near the headline, or the subtree's densest container if it has the same tag and class
    as the main container or a comparable density sum. The subtree must reach the density threshold, except for a
    tag and class match near the headline.
    """
    if element.tag in _BODY_TEXT_TAGS:
        return (
            element if near_headline and stats[element].density >= threshold else None
        )
    if (region := _find_densest_container(element, stats)) is None:
        return None
    css_class = region.attributes.get("class")
    if (region.tag, css_class) == (main.tag, main.attributes.get("class")) and (
        css_class or region.tag == "section"
    ):
        return region if near_headline or stats[element].density >= threshold else None
    candidate = stats[region]
    main_sum = stats[main].density_sum
    if near_headline:
        is_dense = (
            candidate.blocks + candidate.breaks > 0
            and candidate.density_sum >= _MIN_REGION_SHARE * main_sum
        )
    else:
        is_dense = (
            sum(child.tag == "p" for child in region.elements()) > 1
            and candidate.density_sum >= main_sum
        )
    return region if is_dense and stats[element].density >= threshold else None


def _extract_lines(region: Element, stats: dict[Element, _SubtreeStats]) -> list[str]:
    """Return a region's text lines, skipping link lists and low-density ``div`` elements between paragraphs."""
    paragraph_parents = {
        element.parent for element in region.subtree() if element.tag == "p"
    }
    blocks: list[list[str]] = [[]]
    stack: list[Element | str | None] = [*reversed(region.children)]
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            blocks[-1].append(node)
        elif node is None or node.tag == "br":
            blocks.append([])
        elif node.tag not in BLOCK_TAGS:
            stack += reversed(node.children)
        else:
            blocks.append([])
            node_stats = stats[node]
            is_embed = (
                node.tag == "div"
                and node.parent in paragraph_parents
                and not node_stats.blocks
            )
            if not (
                _is_link_heavy(node, node_stats)
                or (is_embed and node_stats.density < stats[node.parent].density)
            ):
                stack += [None, *reversed(node.children)]
    return [line for block in blocks if (line := " ".join("".join(block).split()))]


def _is_link_heavy(block: Element, stats: _SubtreeStats) -> bool:
    if block.tag in HEADING_TAGS or block.tag in ("header", "li", "td", "th", "tr"):
        return False
    is_sentence = stats.loose_chars >= _MIN_CHARS_BESIDE_LINK * stats.link_tags
    is_paragraph = (block.tag in _BODY_TEXT_TAGS or is_sentence) and not stats.blocks
    return stats.link_chars > stats.chars * (
        _MAX_PARAGRAPH_LINK_DENSITY if is_paragraph else _MAX_GROUP_LINK_DENSITY
    )
