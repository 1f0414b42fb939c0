"""Remove boilerplate that text density cannot distinguish from an article: notices, ads, sidebars and comments."""

import re
from collections.abc import Callable
from statistics import median_high

from pledgelens.llm.dom import BLOCK_TAGS, HEADING_TAGS, Element

# Tags, ARIA roles and class/id keywords that identify boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs comment commentlist
    comments consent cookie cookies copyright disclaimer disqus foot footer gdpr masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo related replies reply respond share sharing sidebar
    signup social sponsor sponsored subscribe toolbar topbar""".split()
)
# Class names with these prefixes describe an element's state or topic, e.g. "has-sidebar".
_STATE_WORDS = frozenset("category has is no tag with without".split())
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_THREAD_HEADING = re.compile(
    r"(\d+ )?(reader )?comments?( \(\d+\))?|\d+ (replies|responses)", re.IGNORECASE
)

# Titles are often truncated or suffixed with the site name, so only a prefix has to match the headline.
_TITLE_CHARS = 24
_MAX_SIGNATURE_CHARS = 32
_MAX_COMMENT_PARAGRAPHS = 2
_MIN_PARAGRAPH_CHARS = 60

ProseCounter = Callable[[Element], int]


def find_headline(title: str, body: Element) -> Element | None:
    """Return the heading that matches the title's prefix, falling back to the last ``h1`` outside boilerplate."""
    headings = [element for element in body.subtree() if element.tag in ("h1", "h2")]
    for heading in sorted(headings, key=lambda heading: heading.tag):
        prefix = heading.text()[:_TITLE_CHARS]
        in_content = all(
            node.tag == "header" or not _has_boilerplate_marker(node)
            for node in heading.path()
        )
        if len(prefix) == _TITLE_CHARS and title.startswith(prefix) and in_content:
            return heading
    fallbacks = [
        h
        for h in headings
        if h.tag == "h1"
        and h.text()
        and not any(map(_has_boilerplate_marker, h.path()))
    ]
    return fallbacks[-1] if fallbacks else None


def remove_marked_boilerplate(
    body: Element, headline: Element | None, count_prose: ProseCounter
) -> None:
    """Remove hidden elements and those marked as boilerplate by tag, role, class or id.

    ``count_prose`` returns the number of non-link characters in an element.
    """
    stack = [body]
    while stack:
        element = stack.pop()
        for child in element.elements():
            if _is_hidden(child):
                child.tag, child.children = "span", []
            elif not _has_boilerplate_marker(child) or _is_content_wrapper(
                child, count_prose(child), count_prose(body)
            ):
                stack.append(child)
            elif child.tag == "header":
                is_article_header = any(
                    ancestor.tag in ("article", "main") for ancestor in element.path()
                )
                headings = [
                    node for node in child.subtree() if node.tag in HEADING_TAGS
                ]
                child.children = [
                    heading
                    for heading in headings
                    if is_article_header or heading is headline
                ]
                for heading in child.children:
                    heading.parent = child
            else:
                child.children = []


def remove_comments(article: Element) -> None:
    """Remove comments after the article: sections with a comment heading, and short posts starting with a signature."""
    for ancestor in article.path():
        siblings = ancestor.parent.elements() if ancestor.parent else [ancestor]
        for sibling in siblings[siblings.index(ancestor) + 1 :]:
            for element in reversed(sibling.subtree()):
                if element.tag in (
                    "article",
                    "div",
                    "li",
                    "section",
                ) and _is_user_comment(element):
                    element.children = []


def remove_comment_threads(body: Element, headline: Element | None) -> None:
    """Remove comment threads after the article's first paragraph, including those inside the article container."""
    elements = body.subtree()
    seen_paragraph = False
    for element in elements[
        elements.index(headline) + 1 if headline in elements else 0 :
    ]:
        if seen_paragraph and _is_comment_thread(element):
            element.children = []
        elif not seen_paragraph and element.tag not in HEADING_TAGS:
            seen_paragraph = _count_direct_chars(element) > _MIN_PARAGRAPH_CHARS


def _is_hidden(element: Element) -> bool:
    attributes = element.attributes
    style = (attributes.get("style") or "").replace(" ", "").lower()
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or "display:none" in style
    )


def _has_boilerplate_marker(element: Element) -> bool:
    if (
        element.tag in _BOILERPLATE_TAGS
        or element.attributes.get("role") in _BOILERPLATE_ROLES
    ):
        return True
    if (
        not element.attributes
        or element.tag in HEADING_TAGS
        or element.parent.tag in ("pre", "code")
    ):
        return False
    for (
        name
    ) in f"{element.attributes.get('class') or ''} {element.attributes.get('id') or ''}".split():
        words = [word.lower() for word in _NAME_WORD.findall(name)]
        if not _BOILERPLATE_KEYWORDS.isdisjoint(words) and words[0] not in _STATE_WORDS:
            return True
    return False


def _is_content_wrapper(element: Element, element_chars: int, page_chars: int) -> bool:
    """Check whether apparent boilerplate, such as a page-wide form or a "sidebar-layout", contains the article."""
    if element.tag in _BOILERPLATE_TAGS - {"form"}:
        return False
    tags = [node.tag for node in element.subtree()]
    if "main" in tags or (
        "article" in tags and "h1" in tags and 4 * element_chars > page_chars
    ):
        return True
    has_content = "h1" in tags or (
        element.tag == "form" and ("article" in tags or tags.count("p") > 3)
    )
    return has_content and 2 * element_chars > page_chars


def _parts(element: Element) -> list[Element | str]:
    return [
        child
        for child in element.children
        if (child.strip() if isinstance(child, str) else child.children)
    ]


def _is_comment_thread(element: Element) -> bool:
    """Check whether a container holds only an optional heading followed by mostly short posts with the same tag.

    The posts must either all start or all end with a signature.
    """
    posts = _parts(element) if element.tag in ("div", "ol", "section", "ul") else []
    if len(posts) < 2 or any(isinstance(post, str) for post in posts):
        return False
    posts = posts[posts[0].tag in HEADING_TAGS :]
    if len(posts) < 2 or any(post.tag != posts[0].tag for post in posts):
        return False
    all_signed = any(
        all(_is_signed(post, position) for post in posts) for position in (0, -1)
    )
    return (
        all_signed
        and median_high(map(_count_paragraphs, posts)) <= _MAX_COMMENT_PARAGRAPHS
    )


def _count_paragraphs(post: Element) -> int:
    return sum(
        node.tag == "p" or _count_direct_chars(node) > _MIN_PARAGRAPH_CHARS
        for node in post.subtree()
    )


def _count_direct_chars(element: Element) -> int:
    return sum(
        len(child.strip()) for child in element.children if isinstance(child, str)
    )


def _is_signed(post: Element, position: int) -> bool:
    """Check whether the post has a signature (a short link or timestamp) at ``position``.

    If the post is a single ``p`` element, the signature must come first and be followed by a colon.
    """
    children = _parts(post)
    if (
        len(children) < 2
        or isinstance(signature := children[position], str)
        or signature.tag in HEADING_TAGS
    ):
        return False
    if len(signature.text()) > _MAX_SIGNATURE_CHARS or all(
        el.tag not in ("a", "time") for el in signature.subtree()
    ):
        return False
    if post.tag == "p":
        return (
            position == 0
            and isinstance(children[1], str)
            and children[1].startswith(":")
        )
    has_blocks = any(child.tag in BLOCK_TAGS for child in post.elements())
    return has_blocks and post.tag in ("article", "div", "li")


def _is_user_comment(element: Element) -> bool:
    children = iter(_parts(element))
    first = next(children, "")
    second = next(children, None)
    if isinstance(first, str):
        return False
    if first.tag in HEADING_TAGS:
        return _THREAD_HEADING.fullmatch(first.text()) is not None
    if second is None or len(first.text()) > _MAX_SIGNATURE_CHARS:
        return False
    block_tags = [
        node.tag
        for node in element.subtree()[1:]
        if node.tag in BLOCK_TAGS and node is not first
    ]
    is_list_item = element.tag == "li" and not block_tags
    return (
        not is_list_item
        and len(block_tags) - block_tags.count("div") <= _MAX_COMMENT_PARAGRAPHS
    )
