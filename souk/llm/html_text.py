"""Main text of web pages, found by the density of text among tags.

A streaming parser turns a page into lines, one per block of text, and counts
the tags met on the way to each. Menus, page headers and footers, sidebars,
notices, adverts, forms, comments of readers, scripts and styles carry no text.
Forms and names in a class or id only hint at that: a part that holds most of the
page's text, or its only article, is read all the same. Within an article, only a
name that says nothing else counts: "related-posts" does, "related-work" does not.
The text-to-tag ratios of the lines are smoothed by a Gaussian and split into
two clusters. The innermost part of the page that holds nearly all text of the
dense cluster is the content, or the article it lies in. Without an article, the
part around it that also holds the headings and paragraphs beside it is taken.
All lines of the content are kept, short ones too.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType

from souk.llm.arrow_columns import with_computed

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol optgroup option p pre search section "
    "summary table tbody tfoot thead tr ul".split())
CONTAINERS = frozenset("article aside body details dialog div fieldset footer form header main menu nav search section table ul ol dl".split())
WITHOUT_TEXT = frozenset(
    "annotation annotation-xml aside audio button canvas datalist dialog footer head iframe menu nav noframes noscript object script "
    "search select style svg template textarea title video".split())
CELLS = frozenset(["td", "th"])
ROLES = frozenset("alert banner complementary contentinfo dialog menu menubar navigation search".split())
# Words in a class or id that mark a part as something other than the article.
MARK = (r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|login|menu|modal|nav|navbar|"
        r"navigation|newsletter|notices?|pagination|popup|promo\w*|related|share|sharing|sidebar|signup|social|sponsor\w*|"
        r"subscribe|toolbar|widgets?)")
MARKS = re.compile(rf"(?:^|[\s_-]){MARK}(?:$|[\s_-])", re.IGNORECASE)
# Names of nothing but such words and words for the layout or what such parts list.
LAYOUT = r"(?:area|articles?|bar|block|box|buttons?|container|content|form|icons?|inner|items?|links?|list|media|posts?|section|slot|wrap|wrapper|\d+)"
ONLY_MARKS = re.compile(rf"(?:^|\s)(?:{LAYOUT}[_-]+)*{MARK}(?:[_-]+(?:{MARK}|{LAYOUT}))*(?:$|\s)", re.IGNORECASE)
READERS = re.compile(r"comments?|disqus", re.IGNORECASE)
ARTICLES = ("article", "main")
PROSE = frozenset("h1 h2 h3 h4 h5 h6 p".split())
SMOOTHED_LINES = 2
SHARE_OF_CONTENT = 0.9


class PageLines(HTMLParser):
    """Lines of text with their tag counts and the part of the page they lie in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        # Tag, part, whether it hides its text, its mark, and whether it lies in an article.
        self.open: list[tuple[str, int, bool, int, bool]] = []
        self.open_tags: Counter[str] = Counter()
        # Marked parts and the articles in them: the one around, kind and marks around; 0 is the page.
        self.marks: list[tuple[int, str, int]] = [(0, "page", 0)]
        self.parents, self.names = [-1], ["page"]
        self.lines: list[tuple[str, int, int]] = []
        self.line_marks: list[int] = []
        self.prose_parts: set[int] = set()
        self.pieces: list[str] = []
        self.tags = 0
        self.prose = False

    def end_line(self) -> None:
        text = " ".join("".join(self.pieces).split())
        self.pieces = []
        if text:
            self.lines.append((text, self.tags, self.open[-1][1] if self.open else 0))
            self.line_marks.append(self.open[-1][3] if self.open else 0)
            if self.prose:
                self.prose_parts.add(self.lines[-1][2])
            self.tags = 0

    def hidden(self) -> bool:
        return bool(self.open) and self.open[-1][2]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
            self.prose = tag in PROSE
        elif tag == "br" or tag in CELLS:
            self.pieces.append(" ")
        if tag in VOID or tag not in CONTAINERS and tag not in WITHOUT_TEXT:
            return
        part, hidden, mark, inside = self.open[-1][1:] if self.open else (0, False, 0, False)
        if not hidden:
            named = {name: value or "" for name, value in attrs}
            hidden = (tag in WITHOUT_TEXT or tag == "header" and not inside or named.get("role", "").lower() in ROLES
                      or "hidden" in named)
            names = f"{named.get('class', '')} {named.get('id', '')}"
            found = (ONLY_MARKS if inside else MARKS).search(names)
            marks = self.marks[mark][2]
            if tag in ARTICLES:
                if not (mark and found):
                    self.marks.append((mark, "article", marks))
                    mark = len(self.marks) - 1
            elif tag != "body" and (found or tag == "form" or named.get("role", "").lower() == "form"):
                self.marks.append((mark, "readers" if READERS.search(names) else "mark", marks + 1))
                mark = len(self.marks) - 1
        if tag in CONTAINERS:
            self.parents.append(part)
            self.names.append(tag)
            part = len(self.parents) - 1
        self.open.append((tag, part, hidden, mark, inside or tag in ARTICLES))
        self.open_tags[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
        # Also closes what was left open inside.
        while self.open_tags[tag]:
            closed = self.open.pop()[0]
            self.open_tags[closed] -= 1
            if closed == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self.hidden():
            self.pieces.append(data)


def read_lines(page: PageLines) -> list[tuple[str, int, int]]:
    """The lines outside marked parts, and those in marked parts that hold the page's content."""
    held = [0] * len(page.marks)
    for (text, _, _), mark in zip(page.lines, page.line_marks):
        held[mark] += len(text)
    for mark in range(len(held) - 1, 0, -1):
        held[page.marks[mark][0]] += held[mark]
    # An article among fewer marks goes before those in lists of related pages or comments.
    least = min((marks for (_, kind, marks), size in zip(page.marks, held) if kind == "article" and size), default=-1)
    read = [True]
    for (around, kind, marks), size in zip(page.marks[1:], held[1:]):
        if kind == "article":
            read.append(read[around] or marks == least)
        elif kind == "readers":
            read.append(read[around] and least < 0 and size >= SHARE_OF_CONTENT * held[0])
        else:
            read.append(read[around] and 2 * size > held[0])
    lines, passed = [], 0
    for (text, tags, part), mark in zip(page.lines, page.line_marks):
        passed += tags
        if read[mark]:
            lines.append((text, passed, part))
            passed = 0
    return lines


def dense_lines(ratios: np.ndarray) -> np.ndarray:
    """Which lines lie in the dense one of two clusters of the smoothed ratios."""
    around = np.arange(-SMOOTHED_LINES, SMOOTHED_LINES + 1)
    weights = np.exp(-around ** 2 / 2.0)
    smooth = np.convolve(np.pad(ratios, SMOOTHED_LINES), weights, "valid") / np.convolve(
        np.pad(np.ones(len(ratios)), SMOOTHED_LINES), weights, "valid")
    ordered = np.sort(smooth)
    if ordered[0] == ordered[-1]:
        return np.ones(len(ratios), dtype=bool)
    # The split that leaves the least variance within the two clusters.
    n, counts, sums = len(ordered), np.arange(1, len(ordered)), np.cumsum(ordered)
    between = (sums[:-1] / counts - (sums[-1] - sums[:-1]) / (n - counts)) ** 2 * counts * (n - counts)
    return smooth > ordered[int(np.argmax(between))]


def with_text_beside(page: PageLines, content: int) -> int:
    """The innermost part that holds ``content`` and all headings and paragraphs that are read."""
    held = [0] * len(page.parents)
    for part in {part for _, _, part in page.lines} & page.prose_parts:
        held[part] = 1
    for part in range(len(held) - 1, 0, -1):
        held[page.parents[part]] += held[part]
    while content > 0 and held[content] < held[0]:
        content = page.parents[content]
    return content


def main_text(html: str) -> str:
    """The article of a page: its blocks in page order, one per line.

    Character references are decoded and white space within a block becomes
    one space. A page without text gives an empty string.
    """
    page = PageLines()
    page.feed(html)
    page.close()
    page.end_line()
    page.lines = read_lines(page)
    if not page.lines:
        return ""
    lengths = np.array([len(text) for text, _, _ in page.lines], dtype=float)
    dense = dense_lines(lengths / np.array([max(1, tags) for _, tags, _ in page.lines]))
    mass = [0.0] * len(page.parents)
    for (_, _, part), length, counts in zip(page.lines, lengths, dense):
        if counts:
            mass[part] += length
    for part in range(len(mass) - 1, 0, -1):
        mass[page.parents[part]] += mass[part]
    # Parts are numbered in page order, so the last part with enough text is the innermost.
    content = max(part for part, held in enumerate(mass) if held >= SHARE_OF_CONTENT * mass[0])
    around = content
    while around > 0:
        if page.names[around] in ("article", "main"):
            content = around
        around = page.parents[around]
    if page.names[content] not in ARTICLES:
        content = with_text_beside(page, content)
    within = [part == content for part in range(len(mass))]
    for part in range(content + 1, len(mass)):
        within[part] = within[page.parents[part]]
    return "\n".join(text for text, _, part in page.lines if within[part])


def with_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Replace ``html`` by ``text`` and ``n_chars``; a null page has an empty text."""
    def start():
        def compute(column: pa.Array) -> list[pa.Array]:
            texts = [main_text(value) if value else "" for value in column.to_pylist()]
            return [pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
        return compute

    return with_computed(pages, html, [("text", StringType()), ("n_chars", LongType())], start).drop(html)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return with_main_text(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html"))
