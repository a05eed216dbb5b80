"""Markup heuristics that separate a page's article content from its boilerplate."""

import re
from collections import Counter
from collections.abc import Callable, Collection
from itertools import dropwhile

from tallyhouse.llm.html_blocks import Block, Element

# Tags, ARIA roles and class/id keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_NAMES = re.compile(
    r"""(?<![a-z])(?:ads?|aside|cta|menu|nav|toc)(?![a-z])
    | (?<![a-z])ad(?:block|box|sense|slot|unit) | (?:main|side|site|sub|top)(?:menu|nav)
    | advert | banner | breadcrumb | comment(?!ar) | consent | cookie | copyright | disclaimer | disqus | footer | gdpr
    | masthead | modal | navbar | navigation | newsletter | notice | pagination | popup | promo | sidebar | signup
    | sponsor | subscri | toolbar | topbar | widget""",
    re.VERBOSE,
)
# Ambiguous keywords that can also name a topic, as in 'side-effects'. They match only if the rest of the name consists
# of layout or boilerplate keywords.
_TOPIC_WORDS = "alert|foot|related|replies|reply|respond|share|sharing|side|social|tags"
_LAYOUT_WORDS = """area|article|bar|block|bottom|box|button|column|col|container|content|form|icon|inline|inner|item
    |left|link|list|media|panel|post|right|section|stories|thread|tool|top|wrapper|wrap"""
_FILLER = rf"(?:(?:{_LAYOUT_WORDS})(?:s(?![a-z]))?|[^a-z])*+"
_FULL_BOILERPLATE_NAME = re.compile(
    rf"{_FILLER}(?:(?:advertisement|{_BOILERPLATE_NAMES.pattern}|{_TOPIC_WORDS})(?:s(?![a-z]))?{_FILLER})++",
    re.VERBOSE,
)
# These are section names inside an article, but indicate reader comments elsewhere.
_DISCUSSION_NAMES = re.compile("discussion|responses")
# Modifier classes describe the article or its layout rather than the element they are set on.
_MODIFIER_NAME = re.compile(r"\S*\b(?:has|with|no|tag|category)-\S+")
_ARTICLE_NAMES = re.compile(r"(?:article|entry|post|story)[-_]*(?:body|content|text)")
_PAGE_HEADER_NAME = re.compile(r"(?<!article.)(?<!entry.)(?<!post.)(?<!story.)header")
# Comment section headings in English, German, French and Spanish. 'Responses' and 'replies' match only with a count or
# a 'reader' prefix.
_COMMENTS_HEADING = re.compile(
    r"[\W\d]*(?:readers?'? |user )?(?:comments?|kommentare?|commentaires?|comentarios?)[\W\d]*"
    r"|(?:\d+ |readers?'? )(?:responses?|reply|replies)\W*|(?:responses|replies) \(\d+\)"
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())


def _get_element_names(
    element: Element, attributes: tuple[str, ...] = ("class", "id", "itemprop")
) -> str:
    names = " ".join(filter(None, map(element.attributes.get, attributes)))
    return names and _MODIFIER_NAME.sub("", names)


def _has_boilerplate_name(element: Element, in_content: bool) -> bool:
    """Return whether the element's class, id or itemprop marks it as boilerplate.

    Ids inside the content are often derived from heading text, so they require a full match.
    """
    names = _get_element_names(element)
    if any(map(_FULL_BOILERPLATE_NAME.fullmatch, names.split())):
        return True
    if in_content:
        return bool(
            _BOILERPLATE_NAMES.search(
                _get_element_names(element, ("class", "itemprop"))
            )
        )
    return bool(_BOILERPLATE_NAMES.search(names) or _DISCUSSION_NAMES.search(names))


def is_article(element: Element) -> bool:
    return element.tag == "article" or bool(
        _ARTICLE_NAMES.search(_get_element_names(element))
    )


def is_main(element: Element) -> bool:
    return "main" in (element.tag, element.attributes.get("role"))


def _totals(elements: list[Element], blocks: list[Block]) -> Counter:
    """Count the non-link characters of ``blocks`` in each element's subtree."""
    char_counts = Counter()
    for block in blocks:
        char_counts[block.element] += len(block.text) - block.link_chars
    for element in reversed(elements[1:]):
        char_counts[element.parent] += char_counts[element]
    return char_counts


def with_descendants(
    elements: list[Element], roots: Collection[Element]
) -> set[Element]:
    subtree_elements = set(roots)
    for element in elements:
        if element.parent in subtree_elements:
            subtree_elements.add(element)
    return subtree_elements


def find_boilerplate_elements(
    elements: list[Element], blocks: list[Block]
) -> set[Element]:
    """Return the elements in menus, page headers, comments and other boilerplate.

    Boilerplate markers are ignored on page wrappers: elements that contain most of the page's text and its headline or
    main element. A header inside the article is treated as content.
    """
    char_counts = _totals(elements, blocks)
    root = elements[0]
    content_elements = with_descendants(
        elements, [*filter(is_article, elements), *filter(is_main, elements)]
    )
    wrapper_candidates = set()
    for element in reversed(elements):
        if element.tag == "h1" or is_main(element) or element in wrapper_candidates:
            wrapper_candidates.update([element, element.parent])

    def is_boilerplate(element: Element) -> bool:
        if (
            element.tag in ("html", "body")
            or element in wrapper_candidates
            and 2 * char_counts[element] > char_counts[root]
        ):
            return False
        names = _get_element_names(element)
        is_header = (
            bool(_PAGE_HEADER_NAME.search(names))
            if "header" in names
            else element.tag == "header"
        )
        has_marker = (
            element.tag in _BOILERPLATE_TAGS
            or element.attributes.get("role") in _BOILERPLATE_ROLES
        )
        in_content = element in content_elements
        return (
            is_header
            and not in_content
            or has_marker
            or bool(names)
            and _has_boilerplate_name(element, in_content)
        )

    return with_descendants(elements, list(filter(is_boilerplate, elements)))


def drop_comment_sections(elements: list[Element], blocks: list[Block]) -> list[Block]:
    """Drop the first comments heading and its section, stopping at any heading of the same or a higher level."""
    for index, block in enumerate(blocks[1:], 1):
        heading = block.element.block
        if heading.tag in HEADING_TAGS and _COMMENTS_HEADING.fullmatch(
            block.text.lower()
        ):
            stop_tags = {tag for tag in HEADING_TAGS if tag <= heading.tag}
            section = {
                node
                for node in with_descendants(elements, [heading.parent])
                if node.block.tag not in stop_tags
            }
            return [
                *blocks[:index],
                *dropwhile(
                    lambda next_block: next_block.element in section,
                    blocks[index + 1 :],
                ),
            ]
    return blocks


def declared(
    elements: list[Element], blocks: list[Block], predicate: Callable[[Element], bool]
) -> set[Element]:
    """Return the elements that match ``predicate``, along with their descendants.

    If their text amounts to less than a quarter of the non-link text in ``blocks``, the markup is considered unreliable
    and the result is empty.
    """
    matched = with_descendants(elements, list(filter(predicate, elements)))
    n_chars = sum(len(block.text) for block in blocks if block.element in matched)
    return (
        matched
        if n_chars
        and 4 * n_chars >= sum(len(block.text) - block.link_chars for block in blocks)
        else set()
    )


def find_teaser_candidates(
    elements: list[Element], blocks: list[Block]
) -> set[Element]:
    """Return the elements of each ``article`` that appears alongside another with at least twice as much text."""
    articles = [element for element in elements if element.tag == "article"]
    if len(articles) < 2:
        return set()
    char_counts = _totals(elements, blocks)
    max_chars = max(char_counts[article] for article in articles)
    main_articles = [
        article for article in articles if 2 * char_counts[article] > max_chars
    ]
    return with_descendants(elements, articles) - with_descendants(
        elements, main_articles
    )
