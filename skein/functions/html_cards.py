"""Course-card extraction from stored catalog pages, as one UDF per page.

Each page is parsed once into a light element tree, then every section and card result is read
from that tree. Well-formed markup is cut into tags by one expression; a page with anything else
goes through the standard library's tolerant HTML tokenizer, which takes twice as long. The UDFs
hand rows over in small batches, so a task's memory does not grow with the number of pages:

* Comments are dropped and ``script``/``style`` contents are raw text, never markup, so card
  markup inside them is not a card. Entities are decoded.
* Unclosed tags are closed as an HTML parser would: a new ``li`` closes the open ``li`` of the
  same list, block-level start tags close an open ``p``, an end tag closes everything opened
  after its element, and the end of the input closes all.
* Selectors support the forms the catalog needs: tag, ``.class`` (whole-token match),
  ``[attr="value"]``, ``:last-child`` and the descendant combinator.

Text is the concatenation of an element's descendant text (script and style excluded).
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from html import unescape
from html.parser import HTMLParser

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

SECTION_SELECTOR = "section.catalog-block-full-course-lists__tabpanel"
CARD_SELECTOR = ".course-cards__item"
HEADING_SELECTOR = "h1"

# Card field selectors, as the catalog renders a course card.
FIELD_SELECTORS = {
    "title": "a.course-card__title",
    "author": "a.course-card__author",
    "rating": 'span[data-type="rating"] span:last-child',
    "learners": 'span[data-type="learners"] span:last-child',
    "workload": 'span[data-type="workload"] span:last-child',
    "discount": ".display-price__price_discount",
    "regular": ".display-price__price_regular",
}
CERTIFICATE_SELECTOR = 'span[data-type="certificate"]'
FREE_PRICE = "бесплатно"

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
RAW_TEXT = {"script", "style"}
CLOSES_P = {
    "address", "article", "aside", "blockquote", "details", "div", "dl", "fieldset", "figcaption",
    "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "main", "menu",
    "nav", "ol", "p", "pre", "section", "table", "ul", "li",
}
SCOPE_BOUNDARY = {"html", "table", "td", "th", "caption", "button", "object", "template", "marquee", "applet"}
LIST_SCOPE = {"ul", "ol", "menu"} | SCOPE_BOUNDARY


_NO_CLASSES: frozenset[str] = frozenset()


@lru_cache(256)
def _class_tokens(text: str) -> frozenset[str]:
    return frozenset(text.split())


class Element:
    """An element of a page whose elements stand in ``page`` in document order, descendants from ``first`` to ``after``."""

    __slots__ = ("tag", "attrs", "classes", "children", "parent", "start", "end", "page", "first", "after")

    def __init__(self, tag: str, attrs: dict, parent: "Element | None", start: int):
        self.tag = tag
        self.attrs = attrs
        self.classes = _class_tokens(attrs["class"]) if "class" in attrs else _NO_CLASSES
        self.children: list = []
        self.parent = parent
        self.start = start
        self.end = start
        self.page: list[Element] = parent.page if parent else []
        if parent:
            self.page.append(self)
        self.first = self.after = len(self.page)

    def close(self, end: int) -> None:
        self.end = end
        self.after = len(self.page)

    def elements(self) -> "list[Element]":
        """Descendant elements in document order."""
        return self.page[self.first : self.after]

    def text(self) -> str:
        if len(self.children) == 1 and isinstance(self.children[0], str):
            return self.children[0]
        parts: list[str] = []
        stack = list(reversed(self.children))
        while stack:
            c = stack.pop()
            if isinstance(c, str):
                parts.append(c)
            elif c.tag not in RAW_TEXT:
                stack.extend(reversed(c.children))
        return "".join(parts)

    def is_last_child(self) -> bool:
        return self.parent is not None and self.parent.after == self.after


class _TreeBuilder(HTMLParser):
    def __init__(self, source: str):
        super().__init__(convert_charrefs=True)
        self.source = source
        self._line_starts: list[int] = []
        self.root = Element("#document", {}, None, 0)
        self.stack = [self.root]

    def _offset(self) -> int:
        if not self._line_starts:
            self._line_starts = [0] + [m.end() for m in re.finditer("\n", self.source)]
        line, col = self.getpos()
        return self._line_starts[line - 1] + col

    def _pop_to(self, index: int, end: int) -> None:
        while len(self.stack) > index:
            self.stack.pop().close(end)

    def _find(self, tags: set[str], boundary: set[str]) -> int:
        for i in range(len(self.stack) - 1, 0, -1):
            tag = self.stack[i].tag
            if tag in tags:
                return i
            if tag in boundary:
                return -1
        return -1

    def handle_starttag(self, tag, attrs):
        named = {k: (v if v is not None else "") for k, v in attrs}
        self.open(tag, named, self._offset(), len(self.get_starttag_text() or ""))

    def open(self, tag: str, attrs: dict, at: int, length: int) -> None:
        """Add the element whose start tag of ``length`` characters is at ``at``."""
        if tag in CLOSES_P:
            if tag == "li":
                i = self._find({"li"}, LIST_SCOPE)
                if i > 0:
                    self._pop_to(i, at)
            i = self._find({"p"}, SCOPE_BOUNDARY)
            if i > 0:
                self._pop_to(i, at)
        parent = self.stack[-1]
        el = Element(tag, attrs, parent, at)
        parent.children.append(el)
        if tag in VOID:
            el.end = at + length
        else:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.stack[-1].tag == tag:
            el = self.stack.pop()
            el.close(el.start + len(self.get_starttag_text() or ""))

    def handle_endtag(self, tag):
        at = self._offset()
        close = self.source.find(">", at)
        self.shut(tag, len(self.source) if close < 0 else close + 1)

    def shut(self, tag: str, end: int) -> None:
        """Close the innermost open ``tag``, and all within it, at ``end``; a stray end tag closes nothing."""
        if self.stack[-1].tag == tag:
            self.stack.pop().close(end)
            return
        for i in range(len(self.stack) - 2, 0, -1):
            if self.stack[i].tag == tag:
                self._pop_to(i, end)
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)

    def finish(self) -> Element:
        self.close()
        self._pop_to(0, len(self.source))
        return self.root


# A plain tag, comment or document type, as templates write them, and the text that follows it. The end tag
# of an element that holds only text is taken along, with the text after it.
_PLAIN = re.compile(
    r"""<(?:(/)?([a-z][a-z0-9]*)((?:[ \n]+[a-z][a-z0-9-]*="[^"<>]*")*)[ \n]*>|!--[^>-][^-]*(?:-[^-]+)*-->|!doctype[ ]html>)([^<]*)(?:</\2[ \n]*>([^<]*))?""",
    re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r'([a-zA-Z][a-zA-Z0-9-]*)="([^"]*)"')
_RAW_END = re.compile(r"</(?:script|style)", re.IGNORECASE)
# Elements whose content a tokenizer may read by other rules than markup.
_OWN_RULES = {"title", "textarea", "iframe", "noembed", "noframes", "noscript", "xmp", "plaintext", "svg", "math"}


# Templates repeat most of their tags.
@lru_cache(256)
def _plain_attributes(text: str) -> dict[str, str]:
    return {k.lower(): v for k, v in _ATTRIBUTE.findall(text)}


def _parse_plain(source: str) -> Element | None:
    """The element tree of a page of plain tags; None if it holds any other markup."""
    builder = _TreeBuilder(source)
    at = source.find("<")
    if at < 0:
        at = len(source)
    if at:
        builder.handle_data(unescape(source[:at]))
    own = None
    while at < len(source):
        m = _PLAIN.match(source, at)
        if m is None:
            return None
        end, name, attrs, text, after_end = m.groups()
        tag = name and name.lower()
        # Such content is plain only if it ends at the next tag.
        if own and not (end and tag == own and not attrs):
            return None
        tag_at, text_at, at, own = at, m.start(4), m.end(), None
        if end:
            if attrs:
                return None
            builder.shut(tag, text_at)
        elif tag:
            # References in attributes have rules of their own.
            if "&" in attrs:
                return None
            builder.open(tag, _plain_attributes(attrs), tag_at, text_at - tag_at)
            own = tag if tag in _OWN_RULES and after_end is None else None
            if tag in RAW_TEXT:
                close = _RAW_END.search(source, text_at)
                if close is None or "<!--" in source[text_at : close.start()]:
                    return None
                if close.start() > text_at:
                    builder.handle_data(source[text_at : close.start()])
                at, own, text, after_end = close.start(), tag, "", None
        if text:
            builder.handle_data(unescape(text) if "&" in text else text)
        if after_end is not None:
            builder.shut(tag, m.start(5))
            if after_end:
                builder.handle_data(unescape(after_end) if "&" in after_end else after_end)
    if own:
        return None
    return builder.finish()


# A tag or comment that the end of a cut-off page leaves open.
_UNFINISHED = re.compile(r"(?:<!--(?:(?!-->).)*|<[a-zA-Z/!?][^<>]*)\Z", re.DOTALL)


def parse_html(source: str) -> Element:
    """Parse markup into an element tree, tolerating unclosed and stray tags."""
    comment_at = source.rfind("<!--")
    if source.rfind(">") <= source.rfind("<") or comment_at >= 0 and source.find("-->", comment_at + 4) < 0:
        source = _UNFINISHED.sub("", source)
    plain = _parse_plain(source)
    if plain is not None:
        return plain
    builder = _TreeBuilder(source)
    builder.feed(source)
    return builder.finish()


# ---------------------------------------------------------------- selectors

_COMPOUND = re.compile(
    r"""^(?P<tag>[a-zA-Z][a-zA-Z0-9-]*)?
    (?P<rest>(?:\.[\w-]+|\[[\w-]+="[^"]*"\]|\[[\w-]+='[^']*'\]|\[[\w-]+=[\w-]+\]|:last-child)*)$""",
    re.VERBOSE,
)
_PART = re.compile(r"""\.([\w-]+)|\[([\w-]+)=(?:"([^"]*)"|'([^']*)'|([\w-]+))\]|(:last-child)""")


class Compound:
    __slots__ = ("tag", "classes", "attrs", "last_child")

    def __init__(self, text: str):
        m = _COMPOUND.match(text)
        if not m or not text:
            raise ValueError(f"unsupported selector part: {text!r}")
        self.tag = (m.group("tag") or "").lower() or None
        self.classes: set[str] = set()
        self.attrs: dict[str, str] = {}
        self.last_child = False
        for p in _PART.finditer(m.group("rest")):
            if p.group(1):
                self.classes.add(p.group(1))
            elif p.group(2):
                self.attrs[p.group(2)] = next(v for v in p.group(3, 4, 5) if v is not None)
            else:
                self.last_child = True

    def matches(self, e: Element) -> bool:
        if self.tag and e.tag != self.tag:
            return False
        if self.classes and not self.classes <= e.classes:
            return False
        if self.attrs:
            for k, v in self.attrs.items():
                if e.attrs.get(k) != v:
                    return False
        return not self.last_child or e.is_last_child()


class Selector:
    """A descendant chain of compound selectors, matched right to left."""

    def __init__(self, text: str):
        self.text = text
        self.parts = [Compound(p) for p in text.split()]
        if not self.parts:
            raise ValueError("empty selector")

    def matches(self, e: Element) -> bool:
        if not self.parts[-1].matches(e):
            return False
        i = len(self.parts) - 2
        node = e.parent
        while i >= 0 and node is not None:
            part = self.parts[i]
            if (part.tag is None or part.tag == node.tag) and part.matches(node):
                i -= 1
            node = node.parent
        return i < 0

    def first(self, scope: Element) -> Element | None:
        return self.first_of(scope.elements())

    def first_of(self, elements: Iterable[Element]) -> Element | None:
        return next(self._matching(elements), None)

    def all(self, scope: Element) -> list[Element]:
        return list(self._matching(scope.elements()))

    def _matching(self, elements: Iterable[Element]) -> Iterator[Element]:
        # Most elements have another tag or other classes.
        tag, classes = self.parts[-1].tag, self.parts[-1].classes
        return (e for e in elements if (tag is None or e.tag == tag) and classes <= e.classes and self.matches(e))


def collapse(text: str) -> str:
    """Blank runs (newlines, no-break spaces, tabs) made one space, trimmed."""
    return " ".join(text.split())


_COURSE_HREF = re.compile(r"/course/(\d+)(?=[/?#]|$)")

SECTION_STRUCT = StructType(
    [
        StructField("section_pos", IntegerType()),
        StructField("section_title", StringType()),
        StructField("section_html", StringType()),
    ]
)
CARD_STRUCT = StructType(
    [
        StructField("card_pos", IntegerType()),
        StructField("section_pos", IntegerType()),
        StructField("section_title", StringType()),
        StructField("is_li", BooleanType()),
        StructField("card_html", StringType()),
        StructField("course_id", LongType()),
        StructField("title", StringType()),
        StructField("title_trimmed", StringType()),
        StructField("author", StringType()),
        StructField("rating", StringType()),
        StructField("learners", StringType()),
        StructField("workload", StringType()),
        StructField("discount", StringType()),
        StructField("regular", StringType()),
        StructField("has_certificate", BooleanType()),
    ]
)
PAGE_STRUCT = StructType(
    [
        StructField("sections", ArrayType(SECTION_STRUCT)),
        StructField("cards", ArrayType(CARD_STRUCT)),
    ]
)


class PageExtractor:
    """Sections and cards of one page, with every card field, from one parse."""

    def __init__(
        self,
        section_selector: str = SECTION_SELECTOR,
        card_selector: str = CARD_SELECTOR,
        heading_selector: str = HEADING_SELECTOR,
        fields: dict[str, str] | None = None,
        certificate_selector: str = CERTIFICATE_SELECTOR,
        with_markup: bool | str = True,
    ):
        self.section = Selector(section_selector)
        self.card = Selector(card_selector)
        self.heading = Selector(heading_selector)
        self.fields = {k: Selector(v) for k, v in (fields or FIELD_SELECTORS).items()}
        self.certificate = Selector(certificate_selector)
        self.section_markup = with_markup in (True, "sections")
        self.card_markup = with_markup in (True, "cards")

    def extract(self, html: str | None) -> dict:
        if not html:
            return {"sections": [], "cards": []}
        root = parse_html(html)
        sections: list[dict] = []
        section_of: dict[int, tuple[int, str | None]] = {}
        for e in self.section.all(root):
            h = self.heading.first(e)
            title = h.text().strip() if h is not None else None
            section_of[id(e)] = (len(sections), title)
            sections.append(
                {
                    "section_pos": len(sections),
                    "section_title": title,
                    "section_html": html[e.start : e.end] if self.section_markup else None,
                }
            )
        cards = [self._card(e, pos, section_of, html) for pos, e in enumerate(self.card.all(root))]
        return {"sections": sections, "cards": cards}

    def _card(self, e: Element, pos: int, section_of: dict, html: str) -> dict:
        node = e.parent
        enclosing = (None, None)
        while node is not None:
            if id(node) in section_of:
                enclosing = section_of[id(node)]
                break
            node = node.parent
        within = e.elements()
        found = {k: s.first_of(within) for k, s in self.fields.items()}
        texts = {k: (collapse(v.text()) if v is not None else None) for k, v in found.items()}
        title_el = found.get("title")
        course_id = None
        if title_el is not None:
            m = _COURSE_HREF.search(title_el.attrs.get("href", ""))
            course_id = int(m.group(1)) if m else None
        return {
            "card_pos": pos,
            "section_pos": enclosing[0],
            "section_title": enclosing[1],
            "is_li": e.tag == "li",
            "card_html": html[e.start : e.end] if self.card_markup else None,
            "course_id": course_id,
            "title": texts.get("title"),
            "title_trimmed": title_el.text().strip() if title_el is not None else None,
            "author": texts.get("author"),
            "rating": texts.get("rating"),
            "learners": texts.get("learners"),
            "workload": texts.get("workload"),
            "discount": texts.get("discount"),
            "regular": texts.get("regular"),
            "has_certificate": self.certificate.first_of(within) is not None,
        }


def page_extract(
    html: Column,
    section_selector: str = SECTION_SELECTOR,
    card_selector: str = CARD_SELECTOR,
    heading_selector: str = HEADING_SELECTOR,
    with_markup: bool | str = False,
) -> Column:
    """Struct ``(sections, cards)`` for an HTML column; selectors are checked before the job runs.

    ``with_markup`` keeps the markup of both, or only of ``"sections"`` or ``"cards"``.
    """
    extractor = PageExtractor(section_selector, card_selector, heading_selector, with_markup=with_markup)
    return F.udf(extractor.extract, PAGE_STRUCT, useArrow=False)(html)


def card_texts(html: Column, selectors: list[str], card_selector: str = CARD_SELECTOR) -> Column:
    """For each card of a page, in document order, the text of the first element that matches each selector.

    Blank runs become one space; a selector that matches nothing in the card gives NULL.
    """
    card, fields = Selector(card_selector), [Selector(s) for s in selectors]

    def texts(page: str | None) -> list[list[str | None]]:
        found = [[f.first(e) for f in fields] for e in card.all(parse_html(page))] if page else []
        return [[None if e is None else collapse(e.text()) for e in row] for row in found]

    return F.udf(texts, ArrayType(ArrayType(StringType())), useArrow=False)(html)


def effective_price(discount: Column, regular: Column, default: str = FREE_PRICE) -> Column:
    """Non-empty discount text, else non-empty regular text, else the free-course label."""
    return F.coalesce(F.nullif(discount, F.lit("")), F.nullif(regular, F.lit("")), F.lit(default))


def select_text(html: Column, selector: str, collapse_blanks: bool = False) -> Column:
    """Stripped text of the first element matching ``selector`` in an HTML column; NULL if none.

    ``collapse_blanks=True`` also turns every blank run into one space.
    """
    compiled = Selector(selector)

    def first_text(page: str | None) -> str | None:
        e = compiled.first(parse_html(page)) if page else None
        if e is None:
            return None
        return collapse(e.text()) if collapse_blanks else e.text().strip()

    return F.udf(first_text, StringType(), useArrow=False)(html)


def has_element(html: Column, selector: str) -> Column:
    """True when some element matches ``selector`` in an HTML column, even one without text."""
    compiled = Selector(selector)

    def exists(page: str | None) -> bool:
        return bool(page) and compiled.first(parse_html(page)) is not None

    return F.udf(exists, BooleanType(), useArrow=False)(html)
