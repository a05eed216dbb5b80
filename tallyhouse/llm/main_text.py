"""Extract the main text of web pages with a two-pass block classifier, based on Pomikálek's thesis (2011).

The first pass labels each block by its length, stop-word density and link density. The second labels the blocks that
are too short to classify from their nearest good or bad neighbours. Thresholds depend on the markup: they are lenient
in the article's paragraphs, get stricter with distance from them, and always reject blocks marked as menus, adverts or
comments. Article boundaries count as good neighbours, and page boundaries as bad ones.
"""

import re
from collections import Counter
from collections.abc import Collection
from enum import Enum
from itertools import accumulate, pairwise
from math import inf
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import html_landmarks as landmarks
from tallyhouse.llm.batches import add_columns, iter_strings
from tallyhouse.llm.html_blocks import Block, Element, parse_page
from tallyhouse.llm.html_landmarks import HEADING_TAGS

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a about after all also an and are as at be been but by can for from had has have he her his i if in into is it
    its more no not of on one or our she so than that the their there they this to was we were when which who will with
    would you
    aber als am auch auf aus bei das dass dem den der des die ein eine einen einer er es für hat im ist mit nach nicht
    noch oder sich sie sind über um und von wie wir wird zu zum zur
    au aux avec ce cette dans de du elle en est et il je la le les mais ne nous ont ou par pas plus pour que qui sa se
    ses son sont sur un une vous à
    al como con del el esta este fue ha las lo los más o para pero por sin sobre su sus una y""".split()
)


class BlockThresholds(NamedTuple):
    """Thresholds for first-pass block classification.

    A block is BAD if its link density exceeds ``max_links``, and SHORT if it has fewer than ``min_chars`` characters.
    Otherwise it is BAD if its stop-word density is below ``min_density``. ``likely`` and ``good`` are the minimum
    ``(length, density)`` for those labels. If ``signs_count`` is set, punctuation counts towards stop-word density,
    which also detects prose in languages without a stop-word list.
    """

    max_links: float = 1 / 3
    min_chars: int = 70
    min_density: float = 0.1
    likely: tuple[float, float] = (70, 0.1)
    good: tuple[float, float] = (200, 0.15)
    signs_count: bool = False


DEFAULT_THRESHOLDS = BlockThresholds()
PARAGRAPH_THRESHOLDS = BlockThresholds(
    max_links=0.7, min_chars=200, min_density=1e-9, likely=(0, 0), signs_count=True
)
HEADLINE_THRESHOLDS = PARAGRAPH_THRESHOLDS._replace(max_links=1)
# For prose in a container that matches the article's, in an adjacent container, and in any other, respectively.
THRESHOLDS_BY_DISTANCE = (
    DEFAULT_THRESHOLDS,
    BlockThresholds(likely=DEFAULT_THRESHOLDS.good, good=(inf, 1)),
    BlockThresholds(likely=(inf, 1), good=(inf, 1)),
)
BOILERPLATE_THRESHOLDS = BlockThresholds(max_links=-1)

# A block shorter than NOTICE_CHARS with a copyright sign is treated as a copyright notice. Stop-word density is not
# meaningful below MIN_DISTINCT_WORDS.
NOTICE_CHARS = 200
MIN_DISTINCT_WORDS = 4

_PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
_PUNCTUATION = re.compile(r"""[.,;:!?"'()«»“”’]""")
_SYMBOL = re.compile(r"[^\w\s]")

Label = Enum("Label", "GOOD LIKELY SHORT BAD")


def _link_density(block: Block) -> float:
    return block.link_chars / (len(block.text) - block.text.count(" "))


def _tokenize_block(block: Block) -> list[str]:
    return _PUNCTUATION.sub(" ", block.text.lower()).split()


def _own_label(
    block: Block, thresholds: BlockThresholds, stop_words: Collection[str]
) -> Label:
    """Classify a block without considering its neighbours (first pass)."""
    length = len(block.text)
    if (
        _link_density(block) > thresholds.max_links
        or "©" in block.text
        and length < NOTICE_CHARS
    ):
        return Label.BAD
    words = _tokenize_block(block) if length >= thresholds.min_chars else []
    if len(set(words)) < MIN_DISTINCT_WORDS:
        return Label.SHORT
    n_symbols = len(_SYMBOL.findall(block.text)) if thresholds.signs_count else 0
    density = (sum(map(stop_words.__contains__, words)) + n_symbols) / len(words)
    if density < thresholds.min_density:
        return Label.BAD
    for label, (min_chars, min_density) in (
        (Label.GOOD, thresholds.good),
        (Label.LIKELY, thresholds.likely),
    ):
        if length >= min_chars and density >= min_density:
            return label
    return Label.SHORT


def _element_signature(element: Element | None) -> tuple | None:
    return element and (element.tag, element.attributes.get("class"))


class _ArticleRegion:
    """Locates a page's article and selects the thresholds for each block accordingly.

    The region consists of the elements declared by the markup, falling back to the container with the most prose unless
    that is the whole body. A block's *container* is its own element if that has several blocks, and otherwise the
    enclosing element.
    """

    def __init__(
        self, elements: list[Element], blocks: list[Block], stop_words: Collection[str]
    ):
        headlines = (block for block in blocks if block.element.block.tag == "h1")
        self._unmarked = set(blocks)
        self._stop_words = stop_words
        self._own_words = set(stop_words).union(*map(_tokenize_block, headlines))
        self._blocks_in = Counter(block.element.block for block in blocks)
        article_elements = landmarks.declared(elements, blocks, landmarks.is_article)
        self._teasers = (
            landmarks.find_teaser_candidates(elements, blocks)
            if article_elements
            else set()
        )
        self._main = (
            None if article_elements else self._main_container(blocks, stop_words)
        )
        if self._main:
            self._elements = landmarks.with_descendants(elements, [self._main])
            article_blocks = (
                block for block in blocks if self._container(block) is self._main
            )
        else:
            self._elements = article_elements - self._teasers or landmarks.declared(
                elements, blocks, landmarks.is_main
            )
            article_blocks = (
                block for block in blocks if block.element in self._elements
            )
        chars_by_signature = Counter()
        for block in article_blocks:
            chars_by_signature[_element_signature(block.element.block)] += (
                len(block.text) - block.link_chars
            )
        self._paragraph = max(
            chars_by_signature, key=chars_by_signature.get, default=None
        )
        self.is_declared = bool(self._elements) and not self._main

    def _container(self, block: Block) -> Element:
        element = block.element.block
        return (
            element.parent.block
            if element.parent and (self._blocks_in[element] == 1 or element.tag == "p")
            else element
        )

    def _main_container(
        self, blocks: list[Block], stop_words: Collection[str]
    ) -> Element | None:
        """Return the container with the most prose, or None if there is none or it is the whole page.

        The first container after a headline gets triple weight. Ties go to the earliest container.
        """
        prose_chars = Counter()
        boosted = set()
        follows_headline = False
        for block in blocks:
            label = _own_label(block, DEFAULT_THRESHOLDS, stop_words)
            if block.element.block.tag == "h1":
                follows_headline = True
            elif (
                label in (Label.GOOD, Label.LIKELY)
                or block.element.block.tag == "p"
                and not block.link_chars
            ):
                prose_chars[self._container(block)] += len(block.text)
                if follows_headline and label is not Label.SHORT:
                    boosted.add(self._container(block))
                    follows_headline = False
        main = max(
            prose_chars,
            key=lambda container: prose_chars[container]
            * (3 if container in boosted else 1),
            default=None,
        )
        return main if main and main.tag not in ("html", "body") else None

    def _distance(self, container: Element) -> int:
        """Return 0 for a container structured like the main one, 1 for its parent or a sibling, and 2 otherwise."""
        if (_element_signature(container), _element_signature(container.parent)) == (
            _element_signature(self._main),
            _element_signature(self._main.parent),
        ):
            return 0
        return 1 if self._main.parent in (container, container.parent) else 2

    def _is_paragraph(self, block: Block) -> bool:
        return (
            block.element.block.tag in _PROSE_TAGS
            or _element_signature(block.element.block) == self._paragraph
        )

    def holds(self, block: Block) -> bool:
        """Return whether a block belongs to the article, and so is classified against its neighbours there."""
        is_inside = block in self._unmarked and block.element in self._elements
        return is_inside and (self.is_declared or self._is_paragraph(block))

    def label(self, block: Block) -> Label:
        """Return a block's first-pass label. In article paragraphs, headline words also count as stop words."""
        thresholds = self._limits(block)
        return _own_label(
            block,
            thresholds,
            self._own_words if thresholds is PARAGRAPH_THRESHOLDS else self._stop_words,
        )

    def _limits(self, block: Block) -> BlockThresholds:
        if self.holds(block) and self._is_paragraph(block):
            return (
                HEADLINE_THRESHOLDS
                if block.element.block.tag == "h1"
                else PARAGRAPH_THRESHOLDS
            )
        if block not in self._unmarked:
            return BOILERPLATE_THRESHOLDS
        if self.is_declared:
            return (
                DEFAULT_THRESHOLDS
                if self.holds(block) or block.element in self._teasers
                else BOILERPLATE_THRESHOLDS
            )
        if not self._main:
            return DEFAULT_THRESHOLDS
        return (
            THRESHOLDS_BY_DISTANCE[self._distance(self._container(block))]
            if self._is_paragraph(block)
            else BOILERPLATE_THRESHOLDS
        )


def _classify_by_context(labels: list[Label], in_article: bool) -> list[Label]:
    """Resolve SHORT and LIKELY labels from their nearest GOOD or BAD neighbours (second pass).

    A LIKELY block needs one GOOD neighbour to become GOOD, as does a SHORT block in the article. Elsewhere a SHORT
    block needs two, or one with a LIKELY block on the other side.
    """
    boundary_label = Label.GOOD if in_article else Label.BAD

    def find_neighbours(skipped_labels: tuple[Label, ...]) -> zip:
        def forward_fill(previous: Label, label: Label) -> Label:
            return previous if label in skipped_labels else label

        left_labels = accumulate(labels, forward_fill, initial=boundary_label)
        right_labels = list(
            accumulate(reversed(labels), forward_fill, initial=boundary_label)
        )
        return zip(left_labels, reversed(right_labels[:-1]))

    def resolve_label(
        label: Label,
        nearest_final: tuple[Label, Label],
        nearest_non_short: tuple[Label, Label],
    ) -> Label:
        if label in (Label.GOOD, Label.BAD):
            return label
        is_good = Label.GOOD in nearest_final and (
            in_article or label is Label.LIKELY or Label.BAD not in nearest_non_short
        )
        return Label.GOOD if is_good else Label.BAD

    return list(
        map(
            resolve_label,
            labels,
            find_neighbours((Label.SHORT, Label.LIKELY)),
            find_neighbours((Label.SHORT,)),
        )
    )


def _is_heading_for(
    block: Block, next_block: Block, heading_tags: Collection[str]
) -> bool:
    """Return whether ``block`` is the heading of ``next_block``. Always false if ``next_block`` is an ``h1``."""
    return (
        block.element.block.tag in heading_tags
        and not block.link_chars
        and next_block.element.block.tag != "h1"
    )


def extract_main_blocks(
    html: str, stop_words: Collection[str] = STOP_WORDS
) -> list[str]:
    """Return the text of each main-content block, in document order."""
    elements, blocks = parse_page(html)
    boilerplate = landmarks.find_boilerplate_elements(elements, blocks)
    candidates = landmarks.drop_comment_sections(
        elements, [block for block in blocks if block.element not in boilerplate]
    )
    if main_elements := landmarks.declared(elements, candidates, landmarks.is_main):
        candidates = [
            block
            for block in candidates
            if block.element in main_elements or block.element.block.tag == "h1"
        ]
    article = _ArticleRegion(elements, candidates, stop_words)
    labels = {block: article.label(block) for block in blocks}
    article_blocks = list(filter(article.holds, blocks))
    labels.update(
        zip(
            article_blocks,
            _classify_by_context(
                [labels[block] for block in article_blocks], in_article=True
            ),
        )
    )
    classified = zip(
        blocks, _classify_by_context(list(labels.values()), in_article=False)
    )
    good_blocks = {block for block, label in classified if label is Label.GOOD}
    for next_block, block in pairwise(reversed(candidates)):
        if next_block in good_blocks and _is_heading_for(
            block, next_block, {"h1"} if article.is_declared else HEADING_TAGS
        ):
            good_blocks.add(block)
    return [block.text for block in blocks if block in good_blocks]


def extract_main_text(
    pages: DataFrame, stop_words: Collection[str] = STOP_WORDS
) -> DataFrame:
    """Replace the ``html`` column with the page's main ``text`` and its length in code points, ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined by a
    blank line. Pages that are null, empty or have no article produce ''. Malformed HTML is parsed on a best-effort
    basis. If containers tie for the most prose, the first is chosen as the article.
    Rows are processed independently, with no shuffle. Other columns pass through unless a result column replaces them.
    """

    def extract_batch(html_batch: pa.Array) -> list[list[str]]:
        return [
            [
                "\n\n".join(extract_main_blocks(html, stop_words))
                for html in iter_strings(html_batch)
            ]
        ]

    extracted = add_columns(
        pages, ["html"], extract_batch, "text string", drop=["html"]
    )
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))
