"""The visible text of HTML pages, laid out as a browser would: blocks, lists and aligned tables.

A page is read into a tree, with the end tags that HTML allows to leave out put in; hidden elements
are dropped. The tree is then written as lines of text: paragraphs and headings stand apart, list
items have their marks and depth, and the cells of a table stand below each other.

Defined cases: a NULL page has NULL text and an empty one empty text; unclosed, misplaced and deeply
nested tags are accepted; repeated rows have equal texts; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.tables import read_corpus

VOID = set("area base br col embed hr img input link meta source track wbr".split())
# Elements whose content is not markup, and elements that are never shown.
RAW = set("script style textarea title noscript noframes iframe template".split())
UNSEEN = set("head script style title noscript noframes iframe template object svg datalist audio video canvas rp".split())
# Elements that show their content only if they have the attribute open; of details the summary is always shown.
OPENED = {"dialog", "details"}
# What can stand in a head. Anything else ends it, as its end tag may be left out.
IN_HEAD = set("base link meta noframes noscript script style template title".split())
# Elements on lines of their own, and those that also stand apart by an empty line.
BLOCKS = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html "
    "legend li main menu nav ol option p pre search section summary table tr ul".split()
)
APART = set("blockquote dl figure h1 h2 h3 h4 h5 h6 hr menu ol p pre table ul".split())
LISTS = {"ul", "ol", "menu"}
CELLS = {"td", "th"}

# Start tags that end open elements: which ones, and the elements beyond which none is ended.
_ENDED_BY = {
    "li": ({"li"}, LISTS),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}),
    "td": (CELLS, {"table"}),
    "th": (CELLS, {"table"}),
    "tr": ({"tr", "caption"}, {"table"}),
    **{group: ({"thead", "tbody", "tfoot", "caption"}, {"table"}) for group in ("thead", "tbody", "tfoot")},
}
_ENDS_PARAGRAPH = BLOCKS - {"body", "html", "option", "tr", "legend"}

# A quote opens a value only after "=", and a ">" in a quoted value does not end a tag. A quote that is
# never closed is an ordinary character; at most one of each kind is searched for in vain.
_ATTRIBUTE = r"""([^\s/>][^\s/>=]*+)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s>]*+))?"""
_MARKUP = re.compile(rf"<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[\s/]++|{_ATTRIBUTE})*+)>", re.S)
_ATTRIBUTES = re.compile(_ATTRIBUTE)
_HAS_A_SAY = re.compile("hidden|style|open|colspan", re.I)
_NO_DISPLAY = re.compile(r"(?<![\w-])display\s*:\s*none(?![\w-])", re.I)
_VISIBILITY = re.compile(r"(?<![\w-])visibility\s*:\s*(hidden|collapse|visible)(?![\w-])", re.I)
_SPACE = re.compile(r"[ \t\n\f\r]+")

MOST_COLUMNS = 1000  # that one cell can span, as in browsers
# Cells stand below each other unless the spaces for it would take this many times the text of the table. Only tables
# with both thousands of characters in a cell and many rows are so wasteful.
MOST_PADDING = 20


def _values(attributes: str) -> dict[str, str]:
    """The attributes that matter here by name."""
    values: dict[str, str] = {}
    if _HAS_A_SAY.search(attributes):
        for name, value in _ATTRIBUTES.findall(attributes):
            values.setdefault(name.lower(), value.strip("\"'"))  # of repeated attributes the first counts
    return values


@dataclass(slots=True)
class Node:
    tag: str
    hidden: bool = False
    visible: bool = True  # what is not visible may have visible elements inside
    folded: bool = False
    columns: int = 1
    children: list[Node | str] = field(default_factory=list)


class TreeBuilder:
    """The elements of a page, with implied end tags; what is hidden is marked or left out."""

    def __init__(self, html: str):
        self.root = Node("html")
        self.stack = [self.root]
        self.depths: dict[str, list[int]] = defaultdict(list)  # where the open elements of each tag stand
        self._read(html)

    def _read(self, html: str) -> None:
        at, last = 0, html.rfind(">") + 1
        while found := _MARKUP.search(html, at, last):
            if found.start() > at:
                self._text(html[at : found.start()])
            at = found.end()
            tag, attributes = (found[2] or "").lower(), found[3]
            if tag and found[1]:
                self._end({tag}, set() if tag in ("table", "body", "html") else {"table"})
            elif tag:
                at = self._start(tag, attributes, html, at)
        self._text(html[at:])

    def _text(self, source: str) -> None:
        text = unescape(source)
        if self.stack[-1].tag == "head" and text.strip(" \t\n\f\r"):
            self._end({"head"}, set())
        if self.stack[-1].visible and not self.stack[-1].folded:
            self.stack[-1].children.append(text)

    def _node(self, tag: str, attributes: str) -> Node:
        """A new element inside the innermost open one."""
        outer, values = self.stack[-1], _values(attributes)
        style = unescape(values.get("style", ""))
        hidden = tag in UNSEEN or "hidden" in values or _NO_DISPLAY.search(style) is not None
        closed = tag in OPENED and "open" not in values
        if outer.folded:
            first = tag == "summary" and not any(isinstance(c, Node) and c.tag == tag for c in outer.children[:1])
            hidden = hidden or not first
        said = _VISIBILITY.findall(style)
        node = Node(tag, hidden or (closed and tag == "dialog"), said[-1].lower() == "visible" if said else outer.visible, closed and tag == "details")
        if tag in CELLS and (number := re.match(r"\s*0*([1-9]\d{0,5})", values.get("colspan", ""))):
            node.columns = min(int(number[1]), MOST_COLUMNS)
        return node

    def _start(self, tag: str, attributes: str, html: str, at: int) -> int:
        if tag not in IN_HEAD:
            self._end({"head"}, set())
        if tag in _ENDS_PARAGRAPH:
            self._end({"p"}, CELLS)
        if tag in _ENDED_BY:
            self._end(*_ENDED_BY[tag])
        node = self._node(tag, attributes)
        if not (node.hidden and self.stack[-1].folded):
            self.stack[-1].children.append(node)
        if tag in RAW:
            end = re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.I).search(html, at)
            if node.visible:
                node.children.append(unescape(html[at : end.start() if end else len(html)]))
            return end.end() if end else len(html)
        if tag not in VOID:
            self.depths[tag].append(len(self.stack))
            self.stack.append(node)
        return at

    def _end(self, tags: set[str], beyond: set[str]) -> None:
        """Closes the innermost open element of these tags with all inside it, unless it lies beyond others."""
        depth = max([self.depths[t][-1] for t in tags if self.depths.get(t)], default=0)
        if depth and not any(self.depths[t][-1] > depth for t in beyond if self.depths.get(t)):
            for node in self.stack[depth:]:
                self.depths[node.tag].pop()
            del self.stack[depth:]


class Lines:
    """Text under construction: finished lines, and the one being written."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.indent = self.mark = ""

    def write(self, text: str) -> None:
        text = _SPACE.sub(" ", text)
        if text[:1] == " " and (not self.line or self.line[-1][-1] == " "):
            text = text[1:]
        if text:
            self.line.append(text)

    def end_line(self) -> None:
        if text := "".join(self.line).rstrip(" "):
            self.lines.append((self.mark or self.indent) + text)
            self.mark = ""
        self.line = []

    def stand_apart(self) -> None:
        self.end_line()
        if self.lines and self.lines[-1] and not self.mark:
            self.lines.append("")

    def finish(self) -> list[str]:
        self.end_line()
        while self.lines and not self.lines[-1]:
            self.lines.pop()
        return self.lines


def _table_lines(rows: list[list[tuple[str, int]]]) -> Iterator[str]:
    """Rows of cells, each a text and the number of columns it spans, with the cells of a column below each other."""
    ending: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for row in rows:
        column = 0
        for text, columns in row:
            ending[column + columns].append((column, len(text) + 2))
            column += columns
    starts, last = {0: 0}, 0
    for column in sorted(ending):
        starts[column] = last = max([last, *(starts[begin] + size for begin, size in ending[column])])
    size = sum(len(text) for row in rows for text, _ in row)
    aligned = last * len(rows) <= MOST_PADDING * max(size, 1000)
    for row in rows:
        line, column, length = [], 0, 0
        for text, columns in row:
            space = starts[column] - length if aligned else 2 * (column > 0)
            line += [" " * space, text]
            length += space + len(text)
            column += columns
        yield "".join(line).rstrip()


def render(root: Node) -> str:
    """The text of a tree. Elements are visited in order, without recursion."""
    out, outer, tables, lists, pre = Lines(), [], [], [], 0
    todo: list[tuple[Node | str, bool]] = [(root, False)]
    while todo:
        node, leaving = todo.pop()
        if isinstance(node, str):
            if pre:
                for k, text in enumerate(node.split("\n")):
                    if k:
                        out.lines.append(out.indent + "".join(out.line))
                        out.line = []
                    if text:
                        out.line.append(text)
            else:
                out.write(node)
            continue
        tag = node.tag
        if node.hidden:
            continue
        if not leaving:
            todo.append((node, True))
            todo.extend((child, False) for child in reversed(node.children))
        if tag == "br":
            if not leaving:
                out.end_line()
        elif tag in CELLS and tables:
            if leaving:
                cell = " ".join(filter(None, map(str.strip, out.finish())))
                out = outer.pop()
                tables[-1][-1].append((cell, node.columns))
            else:
                if not tables[-1]:
                    tables[-1].append([])
                outer.append(out)
                out = Lines()
        elif tag == "tr" and tables:
            if not leaving:
                tables[-1].append([])
        elif tag in BLOCKS:
            # lists within lists do not stand apart from their item
            apart = tag in APART and not (tag in LISTS and len(lists) > leaving)
            out.stand_apart() if apart else out.end_line()
            if tag == "pre":
                pre += -1 if leaving else 1
            elif tag == "table":
                if leaving:
                    out.lines.extend(out.indent + line for line in _table_lines([r for r in tables.pop() if any(text for text, _ in r)]))
                    out.stand_apart()
                else:
                    tables.append([])
            elif tag in LISTS:
                lists.pop() if leaving else lists.append([tag, 0])
                out.indent = "  " * len(lists)
            elif tag == "li" and not leaving:
                depth = "  " * max(len(lists) - 1, 0)
                if lists:
                    lists[-1][1] += 1
                out.mark = depth + (f"{lists[-1][1]}. " if lists and lists[-1][0] == "ol" else "- ")
            elif tag == "li":
                out.mark = ""
    return "\n".join(out.finish())


def visible_text(html: str | None) -> str | None:
    return None if html is None else render(TreeBuilder(html).root)


def extract_text(html: Column) -> Column:
    """``visible_text`` of a column of pages."""

    @F.pandas_udf("string")
    def compute(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in pages:
            yield pd.Series([visible_text(page) for page in batch], dtype=object)

    return compute(html)


def html_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every page."""
    pages = read_corpus(spark, data_dir, "pages")
    return pages.select("page_id", "url", extract_text(pages["html"]).alias("text"))
