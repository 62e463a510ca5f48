"""Extract the main text of web pages by the distribution of text over their lines.

Markup is stripped so that each block element becomes a line; elements that never hold the
article (menus, forms, adverts, ...) leave empty lines.  The text lengths of a few consecutive
lines, summed up in a sliding window, surge where an article begins and dive to nothing where
it ends.  The lines between the two points stay, short ones included, and so does all else in
the element that holds the article, whatever interrupts it there.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duosync.sources.files import read_table

WINDOW_LINES = 3
SURGE_CHARS = 80
# Elements whose content is not text.  What nothing closes reaches to the end of the page, so that each is read once.
UNSEEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|select|iframe|object)\b[^>]*(?:>|\Z).*?(?:</\1\s*>|\Z)"
                    r"|<[!?][^>]*(?:>|\Z)", re.S | re.I)
# A quotation mark only counts at the start of a value, as browsers read it.
TAG = re.compile(r"""<(/?)([a-zA-Z][\w:-]*)((?:=\s*"[^"]*"|=\s*'[^']*'|=\s*[^\s"'>][^\s>]*|[^>])*+)(?:>|\Z)""")
BESIDE_TEXT = frozenset("nav header footer aside form button menu dialog".split())
BLOCKS = frozenset("""address article blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr html
    li main ol p pre section summary table tbody td tfoot th thead tr ul""".split()) | BESIDE_TEXT
ARTICLES = frozenset(("article", "main"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Blocks that hold others, and whole names by which such a block is known to stand beside the text.
HOLDERS = frozenset("div section ul ol dl table details center fieldset figure".split())
_PART = "(?:site|page|main|top|bottom|left|right|global|article|post|blog|user|reader|social|box|bar|list|section|container|wrapper|area|widget|block|links?|posts|articles|stories|buttons?|icons?)"
NAMED_BESIDE = re.compile(rf"""\b(?:class|id|role)\s*=\s*["']?[^"'>]*?(?<![\w-])(?:{_PART}[-_])*(?P<name>ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?
    |consent|notice|popup|newsletter|subscribe|sidebar|menu|nav\w*|breadcrumbs?|comments?|replies|discussion|related|share|sharing|social|footer|header
    |masthead)(?:[-_]{_PART})*(?![\w-])""", re.I | re.X)
# What stands around the articles of a page; the rest of what is removed also stands between their paragraphs.
PAGE_EDGE = re.compile(r"(?:nav\w*|menu|breadcrumbs?|sidebar|footer|header|masthead)\Z", re.I)

TITLE = re.compile(r"<title\b[^>]*>.*?</title\s*>", re.S | re.I)
# A head without its closing tag ends where the first block begins.
HEAD = re.compile(rf"<head\b[^>]*>(?:(?:(?!<body\b).)*?</head\s*>|(?:[^<]+|<)*?(?=<(?:{'|'.join(sorted(BLOCKS))})\b|\Z))", re.S | re.I)
# An attribute that is nothing but one name, and names of blocks that are often longer than the article.
ONE_NAME = re.compile(r"""\w+\s*=\s*(?:"[a-z]+"|'[a-z]+'|[a-z]+(?=[\s/]|\Z))""", re.I)
OFTEN_LONG = re.compile(r"(?:comments?|replies|discussion|related|footer)\Z", re.I)


@dataclass(slots=True, eq=False)
class Element:
    """A block element with its range of lines and the number of page edges in it."""

    name: str
    around: Element | None
    first: int
    edges: int
    last: int = 0
    titled: bool = False


def _beside(tag: re.Match) -> str:
    """The element, or a dot and the name, by which an opening tag begins a block beside the text; empty for other tags."""
    name = tag[2].lower()
    if tag[1] or name in BESIDE_TEXT:
        return "" if tag[1] else name
    named = name in HOLDERS and NAMED_BESIDE.search(tag[3])
    return f".{named['name']}" if named else ""


class Blocks:
    """Tells blocks beside the text from wrappers of the text that are named after such blocks."""

    def __init__(self, html: str, tags: list[re.Match]) -> None:
        self.tags = tags
        # The tag that closes each one; the tag itself if none does.
        self.ends = list(range(len(tags)))
        # Up to each tag: articles, titles, and the text outside links, of articles alone if the page has any.
        self.articles, self.titles, everything, marked = [0], [0], [0], [0]
        opened: defaultdict[str, list[int]] = defaultdict(list)
        at = in_link = 0
        for i, tag in enumerate(tags):
            name, closes = tag[2].lower(), bool(tag[1])
            size = 0 if in_link else len(html[at:tag.start()].strip())
            everything.append(everything[-1] + size)
            marked.append(marked[-1] + (size if opened["article"] or opened["main"] else 0))
            self.articles.append(self.articles[-1] + (name in ARTICLES and not closes))
            self.titles.append(self.titles[-1] + (name in ("h1", "main") and not closes))
            if name == "a":
                in_link = not closes
            if not closes:
                opened[name].append(i)
            elif opened[name]:
                self.ends[opened[name].pop()] = i
            at = tag.end()
        rest = len(html[at:].strip())
        everything.append(everything[-1] + rest)
        marked.append(marked[-1] + (rest if opened["article"] or opened["main"] else 0))
        self.text = marked if self.articles[-1] else everything
        self.free = self._free(0, len(tags))

    def _free(self, first: int, last: int) -> int:
        """The text between two tags that is in no block beside the text."""
        size, i = self.text[last + 1] - self.text[first], first
        while i < last:
            if _beside(self.tags[i]):
                size -= self.text[self.ends[i] + 1] - self.text[i + 1]
                i = self.ends[i]
            i += 1
        return size

    def wraps_text(self, i: int, beside: str) -> bool:
        """Whether the block that tag ``i`` begins holds an article or most of the text, whatever its name."""
        tag, end = self.tags[i], self.ends[i]
        articles, titles = (marks[end + 1] - marks[i] for marks in (self.articles, self.titles))
        inside = self.text[end + 1] - self.text[i + 1]
        most = 2 * inside > self.text[-1]
        if not inside or not (articles or most and (beside == "form" or beside not in BESIDE_TEXT)):
            return False
        named = NAMED_BESIDE.search(tag[3])
        if beside in BESIDE_TEXT - {"form"} or named and ONE_NAME.match(tag[3], named.start()):
            wraps = not self.free or most and titles > 0
        else:
            wraps = titles > 0 or self.free < SURGE_CHARS or most and not OFTEN_LONG.search(beside)
        if wraps:
            self.free += self._free(i + 1, end)
        return wraps


def page_lines(html: str) -> list[tuple[str, int, Element | None]]:
    """The lines of a page with their text, its length outside links and, outside articles, their element.

    Gaps are runs of empty lines.
    """
    html = UNSEEN.sub(" ", html)
    titled = max(html.rfind("</title"), html.rfind("</TITLE")) + len("</title>")
    html = HEAD.sub(" ", TITLE.sub(" ", html[:titled]) + html[titled:], count=1)
    # What follows the last tag is text, whatever it contains.
    tags = list(TAG.finditer(html, 0, html.rfind(">") + 1))
    blocks = Blocks(html, tags)
    lines: list[tuple[str, int, Element | None]] = []
    text: list[str] = []
    at = i = linked = in_link = in_article = edges = 0
    inside = [Element("", None, 0, 0)]
    n_open = Counter([""])

    def end_line() -> None:
        nonlocal linked
        line = " ".join(unescape("".join(text)).split())
        if line:
            lines.append((line, max(0, len(line) - linked), None if in_article else inside[-1]))
        text.clear()
        linked = 0

    def leave(name: str) -> None:
        while n_open[name]:
            element = inside.pop()
            element.last, element.edges = len(lines), edges - element.edges
            n_open[element.name] -= 1
            if element.name == name:
                break

    while i < len(tags):
        tag = tags[i]
        piece = html[at:tag.start()]
        text.append(piece)
        linked += len(piece) if in_link else 0
        name, closes = tag[2].lower(), bool(tag[1])
        if name in BLOCKS:
            end_line()
        elif name == "br":
            text.append(" ")
        elif name == "a":
            in_link = not closes
        beside = _beside(tag)
        if beside and not blocks.wraps_text(i, beside):
            if in_article and name == "header":
                # The header of an article holds its title.
                for k in range(i, blocks.ends[i]):
                    if tags[k][2].lower() in HEADINGS and not tags[k][1]:
                        text.append(TAG.sub("", html[tags[k].end():tags[blocks.ends[k]].start()]))
                        end_line()
            i = blocks.ends[i]
            edges += bool(PAGE_EDGE.search(beside))
            # What an article is interrupted by does not end it.
            lines.extend([("", 0, None)] * (0 if in_article else WINDOW_LINES))
        elif name in BLOCKS:
            if closes:
                leave(name)
            elif inside[-1].name == "p":
                leave("p")
            if name in ARTICLES:
                in_article = max(0, in_article + (-1 if closes else 1))
                lines.extend([("", 0, None)] * (0 if in_article > 1 - closes else WINDOW_LINES))
            if not closes and name != "hr":
                inside[-1].titled |= name == "h1"
                inside.append(Element(name, inside[-1], len(lines), edges))
                n_open[name] += 1
        at, i = tags[i].end(), i + 1
    text.append(html[at:])
    end_line()
    leave("")
    return lines


def _containers(elements: list[Element]) -> list[Element]:
    """The elements that hold whole articles, from those of their long lines.

    An article reaches up to where the edges of the page begin, or further to its title.
    """
    found, seen = [], set()
    for element in elements:
        if element.around and element.last - element.first <= 1:
            element = element.around
        while element not in seen:
            seen.add(element)
            around = element.around
            if not around or around.edges > element.edges and not around.titled:
                found.append(element)
                break
            element = around
    return found


def main_text(html: str) -> str:
    """The lines of a marked article; else those between surges and dives with all others of the same article.

    If nothing surges, the longest stretch of lines stays.
    """
    lines = page_lines(html)
    marked = [(line, size) for line, size, element in lines if line and not element]
    if sum(size for _, size in marked) >= SURGE_CHARS:
        return "\n\n".join(line for line, _ in marked)
    stretches, begin = [], None
    for i in range(len(lines) + 1):
        window = lines[i:i + WINDOW_LINES]
        if begin is None and window and window[0][0]:
            begin = i
        elif begin is not None and not any(line for line, _, _ in window):
            sizes = [n for _, n, _ in lines[begin:i]]
            peak = max(sum(sizes[k:k + WINDOW_LINES]) for k in range(len(sizes)))
            stretches.append((peak, sum(sizes), begin, i))
            begin = None
    main = [s for s in stretches if s[0] >= SURGE_CHARS] or sorted(stretches, key=lambda s: (-s[1], s[2]))[:1]
    ranges = [(first, last) for _, _, first, last in main]
    # A marked article is whole already.
    if len(main) < len(stretches) and all(lines[first][2] for first, _ in ranges):
        longest = []
        for peak, _, first, last in main:
            for k in range(first, last):
                window = lines[k:min(k + WINDOW_LINES, last)]
                if sum(n for _, n, _ in window) >= min(peak, SURGE_CHARS):
                    longest.append(max(window, key=lambda line: line[1])[2])
        ranges += [(element.first, element.last) for element in _containers(longest)]
    kept = sorted({k for first, last in ranges for k in range(first, last)})
    return "\n\n".join(lines[k][0] for k in kept if lines[k][0])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The article of each page, its blocks joined by an empty line.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are not read.  Character
    references are decoded and white space inside a block becomes one space.  A null, empty or
    textless page has an empty text; pages that break off are read as far as they go.
    Returns ``page_id, url, text, n_chars``, one row per row.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "") for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                             ["page_id", "url", "text", "n_chars"])

    return (pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
            .mapInArrow(read, "page_id long, url string, text string, n_chars long"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of all ``pages``."""
    return extract_main_text(read_table(spark, root, "pages"))
