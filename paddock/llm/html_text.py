"""Extract the main text of web pages with a tree-structured graphical model.

Every block of a page is main text or not, and links and other inline elements go with the
block they stand in. What a block looks like speaks for one or the other, and it mostly shares
the label of the block around it. Two passes of sum-product
messages, from the leaves up and back down, give the exact probability of each label. Both
kinds of potentials are counted on labelled pages.
"""

from __future__ import annotations

import functools
import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from importlib import resources

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from paddock.llm.columns import add_by_batch

_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)"
    r"|<(script|style)\b[^>]*>.*?(?:</\1\s*>|$)"
    r"|<(noscript|template|textarea|select|svg|iframe)\b[^>]*>.*?</\2\s*>"
    r"|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_MARK = re.compile(r"\bmain=\"([01])\"")
_SPACE = re.compile(r"\s+")
_SENTENCE_END = re.compile(r"[.!?\u2026\u3002\uff01\uff1f](?=[\s\"')\u201d\u00bb]|$)")
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup td th time tt u var wbr br".split()
)
#: Elements that belong to the sentence around them.
_PHRASES = _INLINE - {"td", "th"}
_HIDDEN = frozenset("head title button label legend select option optgroup".split())
#: Elements around the whole page; they are never main text themselves.
_FRAME = frozenset(("", "html", "body"))
#: Elements that hold nothing but choices; any other element ends one that was left open.
_CHOICES = frozenset("select option optgroup".split())
#: Elements that end an open element of the same group when they begin.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


class Element:
    __slots__ = ("tag", "names", "parent", "block", "chars", "link_chars", "truth", "score", "up", "sentences", "prose", "holds_blocks")

    def __init__(self, tag: str, names: str, parent: Element | None, truth: int):
        self.tag, self.names, self.parent, self.truth = tag, names, parent, truth
        #: The closest block around the element.
        self.block = parent.block if parent is not None and parent.tag in _PHRASES else parent
        #: Letters in all, in links, and in pieces of text that hold the end of a sentence.
        self.chars = self.link_chars = self.prose = 0
        self.sentences = 0
        self.holds_blocks = False
        if self.block is not None and tag not in _PHRASES:
            self.block.holds_blocks = True
        self.score = self.up = 0.0


def parse(page: str) -> tuple[list[Element], list[tuple[Element, str | None]]]:
    """All elements, parents first, and the pieces of text with their elements in page order.

    A piece of None ends a block.
    """
    root = Element("", "", None, 0)
    elements, pieces = [root], []
    here, at = root, 0
    for token in _TOKEN.finditer(page):
        if token.start() > at:
            pieces.append((here, page[at : token.start()]))
        at = token.end()
        tag = token[4]
        if tag is None:
            continue
        tag = tag.lower()
        if tag not in _INLINE:
            pieces.append((here, None))
        elif tag == "br" or tag in ("td", "th"):
            pieces.append((here, " "))
        if token[3]:
            open_element = here
            while open_element is not None and open_element.tag != tag:
                open_element = open_element.parent
            if open_element is not None and open_element.parent is not None:
                here = open_element.parent
            continue
        if tag not in _CHOICES:
            while here.tag in _CHOICES:
                here = here.parent
        if tag in _VOID:
            continue
        if tag not in _INLINE:  # a block ends an open paragraph
            open_element = here
            while open_element.tag in _INLINE:
                open_element = open_element.parent
            if open_element.tag == "p":
                here = open_element.parent
        if tag in _CLOSES:
            open_element = here
            while open_element.tag in _INLINE and open_element.tag not in _CLOSES[tag]:
                open_element = open_element.parent
            if open_element.tag in _CLOSES[tag]:
                here = open_element.parent
                while here.tag in _CLOSES[tag]:
                    here = here.parent
        names = " ".join(a or b or c for a, b, c in _NAMES.findall(token[5])) if token[5] else ""
        mark = _MARK.search(token[5]) if token[5] else None
        here = Element(tag, names, here, int(mark[1]) if mark else here.truth)
        elements.append(here)
    if at < len(page):
        pieces.append((here, page[at:]))
    for element, piece in pieces:
        if piece:
            length, ends = len(piece.strip()), len(_SENTENCE_END.findall(piece))
            element.chars += length
            if ends:
                element.sentences += ends
                element.prose += length
    for element in reversed(elements[1:]):
        if element.tag == "a":
            element.link_chars = element.chars
            element.sentences = element.prose = 0
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars
        element.parent.sentences += element.sentences
        element.parent.prose += element.prose
    return elements, pieces


def looks(element: Element, page_prose: int) -> tuple[str, ...]:
    """What can be seen of an element besides its tag and names.

    For one that holds other blocks, that is how much of the page's prose lies in it; for a
    block of text, how long it is and how many sentences it has. Both show how much is links.
    """
    links = element.link_chars / element.chars if element.chars else 0.0
    link_level = sum(links >= part for part in (0.1, 0.5))
    if element.holds_blocks:
        share = element.prose / page_prose if page_prose else 0.0
        return f"part {sum(share >= part for part in (0.1, 0.3, 0.6))}", f"part links {link_level}"
    return f"text {sum(element.chars >= size for size in (1, 40))} {min(element.sentences, 1)}", f"text links {link_level}"


def name_words(element: Element) -> list[str]:
    return re.findall(r"[a-z]+", element.names.lower()) if element.names else []


def variants(page: str) -> Iterator[list[Element]]:
    """The elements of a labelled page, with the element around its main text written in several ways.

    Real pages put their articles into all kinds of elements, or straight into the body.
    """
    for tag in ("", "div", "section", "td", "body"):
        elements = parse(page)[0]
        for element in elements[1:]:
            if tag and element.truth and not element.parent.truth and element.tag not in _PHRASES and element.chars:
                element.tag, element.names = tag, ""
        for element in elements[1:]:
            if element.tag == "body":
                element.truth = 0
        yield elements


def surrounding(element: Element) -> str:
    """What is around a labelled block: main text, other matter, or only the frame of the page."""
    return "frame" if element.block.tag in _FRAME else "main" if element.block.truth else "other"


def log_odds(seen: tuple[Counter, Counter], sizes: Counter, weight: float) -> dict[str, float]:
    """How much more often each sight is seen on main text than elsewhere, in logs."""
    share = [{sight: (seen[label][sight] + weight) / (sizes[label] + 2 * weight) for sight in seen[0].keys() | seen[1].keys()} for label in (0, 1)]
    return {sight: math.log(share[1][sight] / share[0][sight]) for sight in share[0]}


class PageModel:
    """Potentials counted on labelled pages.

    The label of a block depends on its tag and the label of the block around it; what the block
    looks like and is named depends on its label. A tag seen rarely leans on the counts of all tags.
    """

    def __init__(self, pages: list[str]):
        seen, named = (Counter(), Counter()), (Counter(), Counter())
        labels, pairs = Counter(), Counter()
        for page in pages:
            for elements in variants(page):
                for element in elements[1:]:
                    if element.tag in _PHRASES or element.tag in _FRAME:
                        continue
                    labels[element.truth] += 1
                    for tag in (element.tag, ""):
                        pairs[tag, surrounding(element), element.truth] += 1
                    seen[element.truth].update(looks(element, elements[0].prose))
                    named[element.truth].update(name_words(element))
        self.looks, self.names = log_odds(seen, labels, 1), log_odds(named, labels, 0.05)

        def main_share(tag: str, parent: str, others: float, weight: float = 2) -> float:
            return (pairs[tag, parent, 1] + weight * others) / (pairs[tag, parent, 0] + pairs[tag, parent, 1] + weight)

        any_tag = {parent: main_share("", parent, 0.5) for parent in ("main", "other", "frame")}
        #: Probability of main text by tag, for each thing that can be around a block.
        self.edges = {tag: {parent: main_share(tag, parent, share) for parent, share in any_tag.items()} for tag in {tag for tag, _, _ in pairs}}

    def edge(self, element: Element) -> tuple[float, float]:
        """The probability of main text where the block around is main text, and where it isn't."""
        if element.tag in _FRAME:
            return 1e-9, 1e-9
        shares = self.edges.get(element.tag, self.edges[""])
        return (shares["frame"],) * 2 if element.block.tag in _FRAME else (shares["main"], shares["other"])

    def label(self, elements: list[Element]) -> None:
        """Set the score of each element to its log odds of being main text."""
        elements[0].score = -20.0
        blocks = [element for element in elements[1:] if element.tag not in _PHRASES]
        for element in reversed(blocks):
            inner, outer = self.edge(element)
            element.score += sum([self.looks.get(look, 0.0) for look in looks(element, elements[0].prose)])
            element.score += sum([self.names.get(word, 0.0) for word in name_words(element)])
            ratio = math.exp(min(max(element.score, -50.0), 50.0))
            element.up = math.log((inner * ratio + 1 - inner) / (outer * ratio + 1 - outer))
            element.block.score += element.up
        for element in blocks:
            inner, outer = self.edge(element)
            parent = math.exp(min(max(element.block.score - element.up, -50.0), 50.0))
            element.score += math.log((inner * parent + outer) / ((1 - inner) * parent + 1 - outer))
        for element in elements[1:]:
            if element.tag in _PHRASES:
                element.score = element.block.score

    def text(self, page: str) -> str:
        """The main text, blocks joined by an empty line."""
        elements, pieces = parse(page)
        self.label(elements)
        hidden = set()
        for element in elements:
            # A form around most of the page is its frame, not a form to fill in.
            small_form = element.tag == "form" and element.prose * 2 <= elements[0].prose
            if small_form or element.tag in _HIDDEN or element.parent in hidden:
                hidden.add(element)
        blocks: list[str] = []
        block: list[str] = []
        for element, piece in [*pieces, (elements[0], None)]:
            if piece is not None:
                if element.score >= 0 and element not in hidden:
                    block.append(piece)
            elif block:
                text = _SPACE.sub(" ", html.unescape("".join(block))).strip()
                if text:
                    blocks.append(text)
                block = []
        return "\n\n".join(blocks)


@functools.cache
def standard_model() -> PageModel:
    """The model of the labelled pages that come with the library."""
    pages = resources.files("paddock.llm").joinpath("labelled_pages.html").read_text("utf-8")
    return PageModel(re.findall(r"<page>(.*?)</page>", pages, re.S))


def extract_main_text(pages: DataFrame, html_col: str = "html", result_col: str = "text", model: PageModel | None = None) -> DataFrame:
    """`pages` with the main text of each page.

    Character references are decoded, white space inside a block becomes one space, and
    blocks follow in page order with an empty line between them. A null or empty page, and a
    page without main text, gives an empty text. Broken markup is read as far as it goes.
    `model` defaults to one trained on the labelled pages that come with the library.
    """
    def run(batch):
        chosen = model or standard_model()
        return [chosen.text(page) if page else "" for page in batch.column(html_col).to_pylist()]

    return add_by_batch(pages, result_col, StringType(), run)
