"""The visible text of web pages, laid out as a reader would see it.

Markup is built into a tree, with the end tags that HTML lets authors leave out.
Elements that a browser would not show are skipped.  The rest is rendered as lines:
paragraphs and headings are set apart, list items get their markers and
indentation, and table cells are aligned in columns.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a browser does not show as text.
HIDDEN = frozenset("""head script style template noscript title iframe object audio video canvas datalist
    svg/title svg/desc svg/metadata svg/style svg/script math/annotation math/annotation-xml math/mphantom""".split())
#: Drawings and formulas.  The elements inside them are named ``svg/…`` and ``math/…``, and a slash closes them.
FOREIGN = frozenset(["svg", "math"])
#: Elements of drawings and formulas that hold HTML again.
EMBEDDING = frozenset("svg/foreignobject svg/desc svg/title math/mi math/mo math/mn math/ms math/mtext math/annotation-xml".split())
#: HTML elements that end a drawing or formula left open.
BREAKING_OUT = frozenset("""b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu meta nobr ol p
    pre ruby s small span strong strike sub sup table tt u ul var""".split())
#: Only these show text in a drawing.
DRAWN_TEXT = frozenset("svg/text svg/tspan svg/textpath".split())
#: Elements that stand apart from the text around them.
APART = frozenset("svg/text svg/foreignobject math/mtd".split())
#: Elements that begin and end a line; those in SPACED also keep a blank line around them.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6
    header hgroup hr html legend li main menu nav ol option p pre search section summary table ul""".split())
SPACED = frozenset("article blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre table ul".split())
#: An element of the first group ends one of the second that is still open, but no further up than one of the third.
IMPLIED_ENDS = tuple((starts, ends, limits | EMBEDDING) for starts, ends, limits in (
    (frozenset(["li"]), frozenset(["li"]), frozenset("ul ol menu dir".split())),
    (frozenset("dt dd".split()), frozenset("dt dd".split()), frozenset(["dl"])),
    (frozenset(["option"]), frozenset(["option"]), frozenset(["select"])),
    (frozenset("td th".split()), frozenset("td th".split()), frozenset("tr table".split())),
    (frozenset(["tr"]), frozenset("tr td th caption".split()), frozenset(["table"])),
    (frozenset("thead tbody tfoot".split()), frozenset("thead tbody tfoot tr td th caption".split()), frozenset(["table"])),
    (BLOCKS - {"html", "body"}, frozenset(["p"]), frozenset("td th caption button table".split())),
))
#: Deeper elements become siblings, as in browsers.
DEEPEST = 150
#: Cells are padded to at most this width, so that one long cell does not widen a whole column.
WIDEST = 60

_SPACE = re.compile(r"[ \t\n\r\f]+")
_TAG = re.compile(r"</?[A-Za-z]")
_INVISIBLE = re.compile(r"(display\s*:\s*none|visibility\s*:\s*hidden)", re.IGNORECASE)


class Element:
    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: dict):
        self.tag, self.attributes, self.children = tag, attributes, []


class TreeBuilder(HTMLParser):
    """Builds the element tree of a page, however malformed."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("html", {})
        self.open = [self.root]

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "body"):
            return
        if self._prefix() and tag in BREAKING_OUT:
            while self._prefix():
                self.open.pop()
        prefix = self._prefix() or (f"{tag}/" if tag in FOREIGN else "")
        if prefix:
            self._append(prefix + tag, dict(attrs))
            return
        for starts, ends, limits in IMPLIED_ENDS:
            if tag in starts:
                self._close(ends, limits, every=len(ends) > 2)
        if tag in ("td", "th") and self.open[-1].tag in ("table", "thead", "tbody", "tfoot"):
            self._append("tr", {})
        self._append(tag, dict(attrs))
        if tag in VOID:
            self.open.pop()

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if "/" in self.open[-1].tag and self.open[-1].tag.endswith(f"/{tag}"):  # a slash closes nothing in HTML
            self.open.pop()

    def handle_endtag(self, tag):
        limits = frozenset(["table"]) if tag != "table" else frozenset()
        self._close(frozenset([tag, f"svg/{tag}", f"math/{tag}"]), limits)

    def handle_data(self, data):
        if self._prefix() != "svg/" or any(element.tag in DRAWN_TEXT for element in self.open):
            self.open[-1].children.append(data)

    def unknown_decl(self, data):
        if data.startswith("CDATA[") and self._prefix():
            self.handle_data(data.removeprefix("CDATA["))

    def _prefix(self) -> str:
        """What precedes the names of elements that open here: nothing in HTML."""
        tag = self.open[-1].tag
        return "" if "/" not in tag or tag in EMBEDDING else tag[:tag.index("/") + 1]

    def _append(self, tag, attributes):
        element = Element(tag, attributes)
        if len(self.open) > DEEPEST:
            self.open.pop()
        self.open[-1].children.append(element)
        self.open.append(element)

    def _close(self, ends, limits, every=False):
        """End the nearest open element of a kind (or all of them) and what is open within it."""
        end = None
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in ends:
                end = i
                if not every:
                    break
            elif self.open[i].tag in limits:
                break
        if end is not None:
            del self.open[end:]


class Flow:
    """Lines of text, where None asks for a blank line."""

    def __init__(self):
        self.lines: list[str | None] = []
        self.inline: list[str] = []
        self.at_space = True  # further white space would collapse

    def text(self, data: str, keep_space: bool) -> None:
        if not keep_space:
            data = _SPACE.sub(" ", data)
            if self.at_space:
                data = data.removeprefix(" ")
        if data:
            self.inline.append(data)
            self.at_space = data[-1] in " \n"

    def end_line(self) -> None:
        if self.inline:
            self.lines += [line.rstrip(" ") for line in "".join(self.inline).split("\n")]
            self.inline = []
        self.at_space = True

    def block(self, lines: list[str | None], spaced: bool) -> None:
        self.end_line()
        gap = [None] if spaced and lines else []
        self.lines += gap + lines + gap


def is_visible(element: Element) -> bool:
    attributes = element.attributes
    return not (element.tag in HIDDEN or "hidden" in attributes or _INVISIBLE.search(attributes.get("style") or "")
                or (element.tag == "dialog" and "open" not in attributes))


def _number(text: str | None, default: int, least: int = -(10**9), most: int = 10**9) -> int:
    return min(max(int(text), least), most) if text and re.fullmatch(r"-?[0-9]{1,9}", text) else default


def _indent(lines: list[str | None], first: str, rest: str) -> list[str | None]:
    while lines and lines[0] is None:
        lines = lines[1:]
    out = [line if line is None else rest + line for line in lines]
    if first != rest:
        out[:1] = [first + (lines[0] or "")] if lines else []
    return out


def render(element: Element, keep_space: bool = False) -> list[str | None]:
    """The lines of an element's content."""
    flow = Flow()
    _walk(element, flow, keep_space)
    flow.end_line()
    return flow.lines


def _walk(element: Element, flow: Flow, keep_space: bool) -> None:
    number = _number(element.attributes.get("start"), 1)
    folded = element.tag == "details" and "open" not in element.attributes
    for child in element.children:
        if isinstance(child, str):
            if not folded:
                flow.text(child, keep_space)
        elif not is_visible(child) or (folded and child.tag != "summary"):
            continue
        elif child.tag == "br":
            flow.text("\n", True)
        elif child.tag == "table":
            flow.block(render_table(child), True)
        elif child.tag == "li":
            number = _number(child.attributes.get("value"), number)
            marker = f"{number}. " if element.tag == "ol" else "- "
            number += 1
            flow.block(_indent(render(child, keep_space), marker, " " * len(marker)), False)
        elif child.tag in BLOCKS:
            lines = render(child, keep_space or child.tag == "pre")
            if child.tag in ("blockquote", "dd"):
                lines = _indent(lines, "    ", "    ")
            flow.block(lines, child.tag in SPACED and element.tag != "li")
        elif child.tag in APART or element.tag == "math/mfrac":
            flow.text(" ", False)
            _walk(child, flow, keep_space)
            flow.text(" ", False)
        else:
            _walk(child, flow, keep_space or child.tag == "textarea")


def render_table(table: Element) -> list[str | None]:
    """Cells aligned in columns.  What stands outside of cells comes first, as in browsers."""
    outside, rows = Element("div", {}), []
    parts = [table, *(c for c in table.children if isinstance(c, Element) and c.tag in ("thead", "tbody", "tfoot") and is_visible(c))]
    for part in parts:
        for child in part.children:
            if isinstance(child, Element) and child.tag == "tr":
                continue
            if part is not table or not (isinstance(child, Element) and child.tag in ("thead", "tbody", "tfoot", "colgroup", "col")):
                outside.children.append(child)
    for child in table.children:
        own = child.children if isinstance(child, Element) and child in parts else [child]
        rows += [r for r in own if isinstance(r, Element) and r.tag == "tr" and is_visible(r)]
    lines = render(outside)

    taken: dict[int, int] = {}  # columns that a cell from above still covers
    grid = []
    for row in rows:
        cells, column, covered = [], 0, taken
        taken = {c: n - 1 for c, n in covered.items() if n > 1}
        for cell in row.children:
            if isinstance(cell, str) or not is_visible(cell):
                if isinstance(cell, str) and cell.strip():
                    lines.append(_SPACE.sub(" ", cell).strip())
                continue
            while column in covered:
                column += 1
            wide = _number(cell.attributes.get("colspan"), 1, 1, 1000)
            high = _number(cell.attributes.get("rowspan"), 1, 1, 65534)
            content = _indent(render(cell) if cell.tag in ("td", "th") else render(_wrapped(cell)), "", "")
            cells.append((column, wide, [line or "" for line in _joined(content)]))
            if high > 1:
                taken.update({c: high - 1 for c in range(column, column + wide)})
            column += wide
        grid.append(cells)
    widths: dict[int, int] = {}
    for cells in grid:
        for column, wide, content in cells:
            if wide == 1:
                widths[column] = max(widths.get(column, 0), min(max(map(len, content), default=0), WIDEST))
    starts, at = {}, 0
    for column in range(max((c + w for cells in grid for c, w, _ in cells), default=0)):
        starts[column] = at
        at += widths[column] + 2 if widths.get(column) else 0
    for cells in grid:
        for i in range(max((len(content) for *_, content in cells), default=0)):
            line = ""
            for column, _, content in cells:
                if i < len(content) and content[i]:
                    line = line.ljust(starts[column]) if len(line) < starts[column] or not line else line + "  "
                    line += content[i]
            lines.append(line)
    return lines


def _wrapped(element: Element) -> Element:
    around = Element("div", {})
    around.children.append(element)
    return around


def _joined(lines: list[str | None]) -> list[str]:
    """Lines with single blank ones where they were asked for, none at either end."""
    out: list[str] = []
    gap = False
    for line in lines:
        if line is None:
            gap = bool(out)
        else:
            if gap and out[-1]:
                out.append("")
            gap = False
            out.append(line)
    while out and not out[-1].strip():
        out.pop()
    while out and not out[0].strip():
        out.pop(0)
    return out


def page_text(html: str | None) -> str | None:
    """The visible text of a page; NULL for NULL, and an empty text for a page that shows none."""
    if html is None:
        return None
    last = html.rfind("<")
    if last >= 0 and _TAG.match(html, last) and ">" not in html[last:]:  # a page that ends within a tag
        html = html[:last]
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return "\n".join(_joined(render(builder.root)))


def visible_text(html: Column) -> Column:
    """The visible text of a column of pages, see ``page_text``."""
    @F.arrow_udf("string")
    def rendered(pages: pa.Array) -> pa.Array:
        return pa.array((page_text(page.as_py()) for page in pages), pa.string())

    return rendered(html)
