"""Read the trades table of one stored listing page.

A small per-page helper for the Spark extraction in :mod:`stocktrail.sources.listing`. It uses
the standard library's ``html.parser`` and these selector rules:

* the wanted table is the first whose class attribute is exactly the wanted text;
* inside it, a wanted class with spaces matches an element whose class list, split on white
  space, is exactly that list; a single-word class matches any element carrying that class
  token ('q-field' does not match 'q-fieldset');
* tags inside ``<script>``, ``<style>`` and comments are not elements;
* void tags such as ``<br>`` never open a nesting level, and an end tag closes the most recent
  open element of its name (an unmatched end tag is ignored);
* an element's text is all its descendant text joined with no separator, entities decoded,
  leaving out the contents of script, style and template elements.

Parsing stops as soon as the wanted table closes, so the rest of the page is never read.

Pages repeat a few tags very often. Plain well-formed markup is therefore split by one pattern, and each
different tag is read by ``html.parser`` once; from the first odd piece of markup on, ``html.parser``
reads the page itself. Most rows of a table also have the same tags in the same order. Where a row's
fields lie is worked out once for each such layout, and a pattern built from one row finds the texts of all
rows that differ from it only in text and attribute values. A row that is not whole and plain is read tag by
tag, and so are all after it on its page.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from html import unescape
from html.parser import HTMLParser

# HTML elements that have no content and no end tag.
VOID_TAGS = frozenset(
    {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
     "source", "track", "wbr"}
)
# Elements whose text is not visible page text.
HIDDEN_TEXT_TAGS = frozenset({"script", "style", "template"})

# Class of the wanted trades table.
TRADES_TABLE_CLASS = "q-table trades-table"
# Class of the politician's name in cell 0.
POLITICIAN_CLASS = "q-fieldset politician-name text-[13px]"
# Class token of the party, chamber and state fields in cell 0.
FIELD_CLASS = "q-field"
# Classes of the issuer's name and ticker in cell 1.
ISSUER_CLASS = "q-fieldset issuer-name"
TICKER_CLASS = "q-field issuer-ticker"
# Quoted classes without any wanted one (all hold the field's), and those of a field that is no ticker.
NO_FIELD = rf'"(?![^"]*{FIELD_CLASS})[^"<&]*"'
OTHER_FIELD = rf'"{FIELD_CLASS}(?!\s+{TICKER_CLASS.split()[1]}\s*")\s[^"<&]*"'
# Data cells a trade row must have.
MIN_CELLS = 9
# Page columns carried to every extracted row.
PAGE_COLUMNS = ("page_id", "crawl_id", "as_of", "page", "fetched_at")
# Trade fields read by class from cells 0 and 1.
CLASS_FIELDS = ("politician", "party", "chamber", "state", "issuer_name", "issuer_ticker")


# A plain start tag.
START = r"""<[a-zA-Z][a-zA-Z0-9]*(?:[ \t\n]+[a-zA-Z][a-zA-Z0-9_:-]*(?:="[^"]*")?)*[ \t\n]*/?>"""
# Text and the plain start tag, end tag, comment or document type after it.
PLAIN = re.compile(
    rf"([^<]*)(?:({START})|</([a-zA-Z][a-zA-Z0-9]*)>|<!--(?!-?>)(?:[^-]|-[^-])*-->|<!(?i:doctype)[^<>]*>)")
PLAIN_TAG = re.compile(rf"({START}|</[a-zA-Z][a-zA-Z0-9]*>)")
# The attribute values of a plain start tag; that of its class is a group.
VALUES = re.compile(r'((?i:class)="[^"]*")|="[^"]*"')
# Elements whose content is not markup, or not in every version of the parser, up to their plain end tag.
RAW_ENDS = {
    tag: re.compile(rf"</\s*{tag}|<!--" if tag in ("script", "style") else "<", re.IGNORECASE)
    for tag in ("script", "style", "title", "textarea", "xmp", "iframe", "noembed", "noframes", "noscript", "plaintext")
}
# Tags read so far, by their source, and how many are remembered.
_TAGS: dict[str, tuple] = {}
MAX_TAGS = 10_000
# Row layouts worked out so far, by their tags, and how many are remembered.
_LAYOUTS: dict[tuple, tuple | None] = {}
MAX_LAYOUTS = 1_000
# Patterns of whole rows with their layouts, the last that fitted first, and how many are remembered.
_ROW_PATTERNS: list[tuple[re.Pattern, tuple]] = []
MAX_ROW_PATTERNS = 8
# Building a pattern takes as long as splitting many rows: only every so many rows that fit none give a new one.
ROWS_PER_PATTERN = 50
_unfitted = 0
# What a row read by its layout does not hold: other rows or bodies, and text that is not the row's.
NOT_IN_LAYOUTS = frozenset({"table", "tbody", "tr"}) | HIDDEN_TEXT_TAGS | RAW_ENDS.keys()


class Element:
    """An element inside the wanted table: tag, class tokens and what lies between its tags.

    ``inside`` and ``texts`` are the table's elements and visible texts in document order; an element
    spans a range of each. A table row that was read as a whole has its ``row`` and spans nothing.
    """

    __slots__ = ("tag", "classes", "inside", "texts", "first", "last", "text_first", "text_last", "row")

    def __init__(self, tag: str, classes: tuple[str, ...] | None, inside: list, texts: list):
        self.tag = tag
        self.classes = classes
        self.inside = inside
        self.texts = texts
        self.row: dict | None = None
        inside.append(self)
        self.first = self.last = len(inside)
        self.text_first = self.text_last = len(texts)

    def close(self) -> None:
        self.last = len(self.inside)
        self.text_last = len(self.texts)

    def descendants(self) -> list[Element]:
        """Descendant elements in document order (not the element itself)."""
        return self.inside[self.first:self.last]

    def text(self) -> str:
        """All descendant text joined with no separator, hidden contents left out."""
        return "".join(self.texts[self.text_first:self.text_last])


def matching(elements: list[Element], wanted: str) -> list[Element]:
    """The elements whose class tokens match a wanted class string."""
    tokens = tuple(wanted.split())
    if len(tokens) > 1:
        return [el for el in elements if el.classes == tokens]
    return [el for el in elements if el.classes and wanted in el.classes]


class _TagReader(HTMLParser):
    def handle_starttag(self, tag, attrs):
        self.found = tag, dict(attrs), False

    def handle_startendtag(self, tag, attrs):
        self.found = tag, dict(attrs), True


def read_tag(source: str) -> tuple[str, str | None, tuple[str, ...] | None, bool | None]:
    """Name, class attribute, class tokens and whether it closes itself (None: an end tag), of one whole tag."""
    if source not in _TAGS:
        # Links differ from row to row; only the class counts.
        bare = VALUES.sub(lambda value: value[1] or '=""', source)
        if source.startswith("</"):
            found = source[2:-1].lower(), None, None, None
        elif bare != source:
            found = read_tag(bare)
        else:
            reader = _TagReader()
            reader.feed(source)
            tag, attrs, closed = reader.found
            found = tag, attrs.get("class"), _class_tokens(attrs), closed
        if len(_TAGS) >= MAX_TAGS:
            _TAGS.clear()
        _TAGS[source] = found
    return _TAGS[source]


def _class_tokens(attrs: dict) -> tuple[str, ...] | None:
    return tuple((attrs["class"] or "").split()) if "class" in attrs else None


class _TableDone(Exception):
    pass


class _TableParser(HTMLParser):
    def __init__(self, table_class: str):
        super().__init__(convert_charrefs=True)
        self.table_class = table_class
        self.stack: list[tuple[str, Element | None]] = []
        self.table: Element | None = None
        self.table_level = -1
        self.hidden = 0
        self.inside: list[Element] = []
        self.texts: list[str] = []
        self.whole_rows = True

    def read(self, html: str) -> None:
        """Read a page up to the end of the wanted table."""
        at = 0
        while plain := PLAIN.match(html, at):
            text, start, end = plain.groups()
            if start:
                tag, value, classes, closed = read_tag(start)
                if tag in RAW_ENDS:
                    stop = RAW_ENDS[tag].search(html, plain.end())
                    if self.table is not None or closed or not stop or not html.startswith(f"</{tag}>", stop.start()):
                        break
                    at = stop.start() + len(tag) + 3
                    continue
            if text and self.table is not None:
                self.handle_data(unescape(text) if "&" in text else text)
            if start:
                if tag == "tr" and not closed and self.whole_rows and self.in_body():
                    end_of_row = html.find("</tr>", plain.end()) + 5
                    row = whole_row(html[plain.start(2):end_of_row]) if end_of_row > 4 else None
                    if row is not None:
                        Element(tag, classes, self.inside, self.texts).row = row
                        at = end_of_row
                        continue
                    self.whole_rows = False
                self.open(tag, value, classes)
                if closed and tag not in VOID_TAGS:
                    self.handle_endtag(tag)
            elif end:
                self.handle_endtag(end.lower())
            at = plain.end()
        self.feed(html[at:])
        self.close()

    def in_body(self) -> bool:
        """Whether the next element lies directly in a body of the wanted table."""
        return self.table is not None and len(self.stack) == self.table_level + 2 and self.stack[-1][0] == "tbody"

    def open(self, tag: str, value: str | None, classes: tuple[str, ...] | None) -> None:
        if self.table is None:
            if tag == "table" and value == self.table_class:
                self.table = Element(tag, classes, self.inside, self.texts)
                self.table_level = len(self.stack)
                self.stack.append((tag, self.table))
            elif tag not in VOID_TAGS:
                self.stack.append((tag, None))
            return
        el = Element(tag, classes, self.inside, self.texts)
        if tag not in VOID_TAGS:
            self.stack.append((tag, el))
            if tag in HIDDEN_TEXT_TAGS:
                self.hidden += 1

    def handle_starttag(self, tag, attrs):
        attrs = dict(attrs)
        self.open(tag, attrs.get("class"), _class_tokens(attrs))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        for level in range(len(self.stack) - 1, -1, -1):
            if self.stack[level][0] == tag:
                break
        else:
            return
        closed = self.stack[level:]
        del self.stack[level:]
        if self.table is not None:
            for name, el in closed:
                if el is not None:
                    el.close()
                    self.hidden -= name in HIDDEN_TEXT_TAGS
            if level <= self.table_level:
                raise _TableDone

    def handle_data(self, data):
        if self.table is not None and self.hidden == 0:
            self.texts.append(data)


def find_table(html: str, table_class: str = TRADES_TABLE_CLASS) -> Element | None:
    """The first table of the page whose class is ``table_class``, or None."""
    parser = _TableParser(table_class)
    try:
        parser.read(html or "")
    except _TableDone:
        pass
    # What the page leaves open ends with it.
    for _, el in parser.stack:
        if el is not None:
            el.close()
    return parser.table


def table_rows(table: Element) -> list[Element] | None:
    """The ``tr`` elements of the table's first ``tbody``; None when it has no tbody."""
    tbody = next((d for d in table.descendants() if d.tag == "tbody"), None)
    if tbody is None:
        return None
    return [d for d in tbody.descendants() if d.tag == "tr"]


def row_layout(tags: tuple[tuple, ...]) -> tuple | None:
    """Where the cells and fields of a row with these tags lie among its texts, and why the row fails.

    None if an end tag closes nothing in the row or the row may hold more than its own cells and text.
    """
    if any(tag in NOT_IN_LAYOUTS for tag, *_ in tags[1:-1]):
        return None
    parser = _TableParser("")
    parser.open("table", "", None)
    parser.open("tbody", None, None)
    for number, (tag, value, classes, closed) in enumerate(tags):
        # Every text is stood for by one character, its number.
        if number:
            parser.handle_data(chr(number))
        if closed is not None:
            parser.open(tag, value, classes)
        if closed is None or closed and tag not in VOID_TAGS:
            level = len(parser.stack)
            parser.handle_endtag(tag)
            if len(parser.stack) == level:
                return None
    row = read_row(parser.inside[2])
    error = row.pop("error")
    cells = [_span(text) for text in row.pop("cells")]
    return cells, [(name, _span(text)) for name, text in row.items()], error


def _span(numbers: str) -> slice:
    return slice(ord(numbers[0]), ord(numbers[-1]) + 1) if numbers else slice(0)


def _alike(value: re.Match) -> str:
    """Pattern of the attribute values that may stand for one: any but for classes, which must be wanted or not as it is."""
    if value[1] is None:
        return '="[^"<]*"'
    name, text = value[1].split("=", 1)
    alike = next((like for like in (NO_FIELD, OTHER_FIELD) if re.fullmatch(like, text)), re.escape(text))
    return f"{name}={alike}"


def row_pattern(tags: list[str]) -> re.Pattern:
    """Matches rows whose cells and fields lie where they do in a row with these tags; the texts are its groups."""
    alike = []
    for tag in tags:
        at, pattern = 0, ""
        for value in VALUES.finditer(tag):
            pattern += re.escape(tag[at:value.start()]) + _alike(value)
            at = value.end()
        alike.append(pattern + re.escape(tag[at:]))
    # No text comes before the first tag.
    return re.compile("()" + "([^<]*)".join(alike))


def whole_row(source: str) -> dict | None:
    """What :func:`read_row` gives for the markup of one row, by its layout; None if it has to be read tag by tag."""
    global _unfitted
    for place, (pattern, layout) in enumerate(_ROW_PATTERNS):
        if found := pattern.fullmatch(source):
            if place:
                _ROW_PATTERNS.insert(0, _ROW_PATTERNS.pop(place))
            return _row_of(layout, found.groups(), source)
    parts = PLAIN_TAG.split(source)
    texts, tags = parts[::2], parts[1::2]
    # Any other markup leaves an opening bracket over.
    if source.count("<") != len(tags) or len(tags) > 10_000:
        return None
    key = tuple([_TAGS.get(tag) or read_tag(tag) for tag in tags])
    layout = _LAYOUTS.get(key, key)
    if layout is key:
        if len(_LAYOUTS) >= MAX_LAYOUTS:
            _LAYOUTS.clear()
        layout = _LAYOUTS[key] = row_layout(key)
    if layout is None:
        return None
    _unfitted += 1
    if _unfitted % ROWS_PER_PATTERN == 0:
        _ROW_PATTERNS.insert(0, (row_pattern(tags), layout))
        del _ROW_PATTERNS[MAX_ROW_PATTERNS:]
    return _row_of(layout, texts, source)


def _row_of(layout: tuple, texts: Sequence[str], source: str) -> dict:
    if "&" in source:
        texts = [unescape(text) if "&" in text else text for text in texts]
    cells, fields, error = layout
    row = {"cells": ["".join(texts[span]) for span in cells], "error": error}
    for name, span in fields:
        row[name] = "".join(texts[span])
    return row


def read_row(tr: Element) -> dict:
    """Cell texts of one row and the trade fields found by class, or a reason it fails."""
    if tr.row is not None:
        return tr.row
    tds = [d for d in tr.descendants() if d.tag == "td"]
    row = {"cells": [td.text() for td in tds], "error": None}
    if len(tds) < MIN_CELLS:
        row["error"] = f"row has {len(tds)} cells, fewer than {MIN_CELLS}"
        return row
    member, company = tds[0].descendants(), tds[1].descendants()
    fields = matching(member, FIELD_CLASS)
    politician, issuer, ticker = (
        next(iter(matching(elements, wanted)), None)
        for elements, wanted in ((member, POLITICIAN_CLASS), (company, ISSUER_CLASS), (company, TICKER_CLASS)))
    if len(fields) != 3:
        row["error"] = f"politician cell has {len(fields)} {FIELD_CLASS} fields, not 3"
    elif politician is None:
        row["error"] = "no politician name"
    elif issuer is None:
        row["error"] = "no issuer name"
    elif ticker is None:
        row["error"] = "no issuer ticker"
    else:
        row.update(
            politician=politician.text(),
            party=fields[0].text(),
            chamber=fields[1].text(),
            state=fields[2].text(),
            issuer_name=issuer.text(),
            issuer_ticker=ticker.text(),
        )
    return row


def read_page(html: str, table_class: str = TRADES_TABLE_CLASS):
    """Page-level error (a string) or the list of row dicts of the page's trades table."""
    table = find_table(html, table_class)
    if table is None:
        return f"no table of class '{table_class}'"
    rows = table_rows(table)
    if rows is None:
        return "trades table has no tbody"
    return [read_row(tr) for tr in rows]


def page_rows(html: str, table_class: str = TRADES_TABLE_CLASS, page_markers: bool = False) -> list[tuple]:
    """What one page yields: place in the table, cells, trade fields and error of each row.

    A page-level error is one row without a place. With ``page_markers`` a page whose table has no rows
    still yields one row (place and error NULL), so a consumer can tell that the page was read.
    """
    result = read_page(html, table_class)
    nothing = (None,) * (2 + len(CLASS_FIELDS))
    if isinstance(result, str):
        return [(*nothing, result)]
    if page_markers and not result:
        return [(*nothing, None)]
    return [(i, row["cells"], *map(row.get, CLASS_FIELDS), row["error"]) for i, row in enumerate(result)]
