"""Main text of web pages by line-block distribution.

Markup is stripped to lines of text, one per block element. Menus, forms,
adverts and other boxes that their element or class names give away are taken
out; those that frame a page, such as its header, leave blank lines. Over the
lines, the length of text outside links in a sliding window of WINDOW lines
surges where the main text starts and dives to nothing where it ends. All
between the first surge and the last dive is kept, up to the borders of the
smallest container that holds its long lines. On a page without a surge, the
largest stretch between dives is the main text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Lines over which text lengths are summed, and the sum that marks a surge.
WINDOW, SURGE = 3, 80
#: Comments, raw-text elements and tags. Quoted attribute values may hold ">".
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<raw>script|style|title|textarea|noscript|template|iframe|svg)\b.*?(?:</(?P=raw)\s*>|\Z)"""
    r"""|<(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?>"[^"]*"|'[^']*'|[^>"'])*+|[^>]*+)>|<[!?][^>]*+>""",
    re.IGNORECASE | re.DOTALL,
)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)|\s(hidden)\b""", re.IGNORECASE)
BLOCKS = set("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements that hold no main text.
ASIDES = set("head nav header footer aside form menu dialog button select object canvas".split())
#: Words in a class, id or role that mark such a box.
ASIDE_NAMES = set("ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disclaimer disqus footer masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo related replies reply respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
#: Words that may follow such a mark: a "sidebar-left" is a sidebar, a "notice-period" is no notice.
PARTS = set("area banner bar block body bottom box container content footer group header holder inner item items left link links list main outer panel right row section slot text title top unit wrap wrapper".split())
#: Words of class names that speak of a box elsewhere, as in "no-sidebar" or "layout-with-sidebar".
NEGATIONS = {"no", "has", "with", "without"}
#: Boxes that frame a page rather than interrupt its text.
BORDERS = set("head nav header footer menu contentinfo masthead navbar navigation sidebar".split())
ARTICLES = {"article", "main"}
#: Elements that group blocks.
CONTAINERS = ARTICLES | set("blockquote center details div dl figure ol section table td ul".split())


class Layout:
    """The lines of a page: their texts, how much of each is not link text, and the lines that each container spans."""

    def __init__(self, page: str):
        self.texts: list[str] = []
        self.weights: list[int] = []
        self.containers: list[tuple[int, int]] = []
        self._read(page)

    def _add(self, parts: list[str], plain: list[str]) -> None:
        if text := " ".join(html.unescape("".join(parts)).split()):
            words = text if len(plain) == len(parts) else " ".join(html.unescape("".join(plain)).split())
            self.texts.append(text)
            self.weights.append(len(words) if any(map(str.isalnum, words)) else 0)
        parts.clear()
        plain.clear()

    def _blank(self) -> None:
        self.texts += [""] * WINDOW
        self.weights += [0] * WINDOW

    def _read(self, page: str) -> None:
        parts: list[str] = []
        plain: list[str] = []  # the parts outside links
        opened: list[tuple[str, int]] = []  # containers and their first lines
        names: Counter[str] = Counter()  # of the opened ones
        skipped, depth = "", 0  # the box being skipped, and open elements of its name
        in_link, at, lower = False, 0, page.lower()

        def close(name: str) -> None:
            while names[name]:
                last, start = opened.pop()
                names[last] -= 1
                self.containers.append((start, len(self.texts)))
                if last == name:
                    break

        for tag in [*MARKUP.finditer(page), None]:
            if not skipped and (text := page[at : tag.start() if tag else len(page)]):
                parts.append(text)
                if not in_link:
                    plain.append(text)
            if not tag:
                break
            at = tag.end()
            if not (name := (tag["name"] or "").lower()):
                continue
            ends = bool(tag["end"])
            if skipped and not (skipped in ("p", "li") and name in BLOCKS):  # these two end at the next block
                depth += (-1 if ends else 1) * (name == skipped)
                skipped = skipped if depth else ""
                continue
            skipped = ""
            if name == "a":
                in_link = not ends
            elif name == "br":
                parts.append(" ")
                plain.append(" ")
            elif name in BLOCKS or name in ASIDES:
                self._add(parts, plain)
            if not ends and name not in VOID and (why := _aside(name, tag["attributes"], any(names[x] for x in ARTICLES))) and f"</{name}" in lower[at:]:
                self._add(parts, plain)
                if why in BORDERS:
                    self._blank()
                skipped, depth = name, 1
            elif name in CONTAINERS and ends:
                close(name)
            elif name in CONTAINERS:
                opened.append((name, len(self.texts)))
                names[name] += 1
        self._add(parts, plain)
        while opened:
            close(opened[-1][0])


def main_text(page: str | None) -> str:
    """The article of a page: its blocks in order, one line each; empty for null or a page without text."""
    lines = Layout(page or "")
    if span := _surged(lines):
        start, stop = _whole(lines, span)
    else:
        start, stop = max(_regions(lines), key=lambda r: sum(lines.weights[slice(*r)]), default=(0, 0))
    return "\n".join(text for text in lines.texts[start:stop] if text)


def _sums(lines: Layout) -> list[int]:
    """Lengths of text in the window that starts at each line."""
    weights = lines.weights + [0] * WINDOW
    return [sum(weights[i : i + WINDOW]) for i in range(len(lines.weights))]


def _regions(lines: Layout) -> list[tuple[int, int]]:
    """The stretches between dives, from their first to their last line that is not all links."""
    regions, first, last = [], -1, -1
    for i, total in enumerate([*_sums(lines), 0]):
        if not total and first >= 0:
            regions.append((first, last + 1))
            first = -1
        elif total and lines.weights[i]:
            first, last = (i if first < 0 else first), i
    return regions


def _surged(lines: Layout) -> tuple[int, int] | None:
    """The stretch from the first surge to the last dive after one, if there is a surge."""
    sums = _sums(lines)
    found = [r for r in _regions(lines) if max(sums[slice(*r)]) >= SURGE]
    return (found[0][0], found[-1][1]) if found else None


def _whole(lines: Layout, span: tuple[int, int]) -> tuple[int, int]:
    """The smallest container around the long lines of a span: with a last short line after a removed box, without a teaser next to it."""
    long = [i for i in range(*span) if lines.weights[i] * WINDOW >= SURGE]
    around = [c for c in lines.containers if long and c[0] <= long[0] and long[-1] < c[1]]
    return min(around, key=lambda c: c[1] - c[0], default=span)


def _aside(name: str, attributes: str, in_article: bool) -> str:
    """The word that marks an element as a box without main text, or an empty string."""
    if name in ASIDES and not (name == "header" and in_article):
        return name
    if name in ("html", "body"):
        return ""
    for _, value, hidden in ATTRIBUTE.findall(attributes or ""):
        if hidden:
            return "hidden"
        for words in (re.findall(r"[a-z]+", x) for x in value.lower().strip("\"'").split()):
            while words and words[-1] in PARTS:
                words.pop()
            if words and words[-1] in ASIDE_NAMES and not NEGATIONS & set(words):
                return words[-1]
    return ""


def extracted(pages: DataFrame) -> DataFrame:
    """Add text, the main text of html, to pages; a column of that name is replaced.

    Character references are decoded and white space inside a block becomes one
    space. Null, empty and broken pages give what text they hold, or none.
    """
    pages = pages.drop("text").withColumn("text", F.lit("").cast("string"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py()) for page in batch["html"]], pa.string())
            yield pa.record_batch([texts if f.name == "text" else batch[f.name] for f in batch.schema], schema=batch.schema)

    return pages.mapInArrow(extract, pages.schema)
