"""Main text of web pages by tree scoring.

A page is read as a tree of block elements.  Every paragraph earns points for
its length and its commas and passes them to its ancestors, half as much to
each next one; link text discounts an element's points.  The element with most
points is the article.  Siblings that score like it, or are paragraphs of prose,
are kept with it.  Scripts are left out, and so are elements that seldom hold
article text (menus, forms, headers and footers of the page, ...) by their tag,
class, id or role, unless the main element or most of the page's text is in them.

Null and empty pages, and pages without text, give an empty text.  Unclosed,
stray and cut-off tags are tolerated.  Repeated pages give equal texts; other
columns are not read.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netpulse.llm.textcols import slices

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z) | <!\[CDATA\[.*?(?:\]\]>|\Z) | <[!?][^>]*>?
      | <(?P<raw>script|style|noscript|template|textarea|title|svg|iframe|object|select|math|canvas|video|audio)\b(?:[^>"']|"[^"]*"|'[^']*')*(?:(?<=/)>|>.*?(?:</(?P=raw)\s*>|\Z))
      | <(?P<close>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*)(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
#: Elements that begin a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body button center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head"
    " header hr html label legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that seldom hold article text.
OUTSIDE = frozenset("head nav footer aside form button fieldset dialog menu label legend".split())
#: Words in class, id or role that name a part as no article text, unless they stand on what surrounds it.
NAMED = re.compile(
    r"""(?<![a-z])(?:ad|ads|adv|advert\w*|adbox|adsense|banner|sponsor\w*|promo\w*|sidebar\w*|side-?bar|widget\w*|menu\w*|nav|navbar|navigation|breadcrumbs?|footer|masthead
      |comments?|commentlist|disqus|respond|replies|reader-comments|cookies?\w*|consent|notice\w*|gdpr|newsletter|subscribe|subscription|signup|login|popup|modal|overlay
      |share|sharing|social\w*|related\w*|recommend\w*|pagination|pager|toolbar|search|complementary|contentinfo|alert|site-?header|page-?header|hidden|skip-?link\w*)(?![a-z])""",
    re.IGNORECASE | re.VERBOSE,
)
#: Names that also stand on page-wide elements; parts with other names can have much prose that isn't the article's.
LAYOUT = re.compile(r"form|fieldset|head|hidden|side-?bar|widget|nav|menu|banner|search|toolbar", re.IGNORECASE)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.IGNORECASE)
#: Mark of elements that are not shown.
UNSEEN = "display:none"
#: An open element of the key ends where one of the value begins.
ENDED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))


class Element:
    """Block element with its points and the lengths of its text and link text; `mark` is what tells it from an article."""

    __slots__ = ("links", "mark", "name", "parent", "points", "size", "within")

    def __init__(self, name: str, parent: Element | None, mark: str = ""):
        self.name, self.parent, self.mark = name, parent, mark
        self.within: Element | None = None
        self.points = 0.0
        self.size = self.links = 0


def blocks_of(page: str) -> tuple[Element, list[tuple[Element, str]]]:
    """The root and the blocks of text in page order, with the element each lies in; marked parts are dropped."""
    root = here = Element("", None)
    elements = [root]
    found: list[tuple[Element, str, int]] = []
    text: list[str] = []
    in_link, link_size, at = False, 0, 0

    def flush() -> None:
        nonlocal link_size
        if text:
            whole = " ".join(html.unescape("".join(text)).split())
            if whole:
                found.append((here, whole, min(link_size, len(whole))))
            text.clear()
        link_size = 0

    for tag in TAG.finditer(page):
        if tag.start() > at:
            text.append(page[at : tag.start()])
            link_size += (tag.start() - at) * in_link
        at = tag.end()
        name = (tag["name"] or "").lower()
        if name == "a":
            in_link = not tag["close"]
        elif name == "br":
            text.append(" ")
        elif name in BLOCKS:
            flush()
            in_link = False
            if tag["close"]:
                open_at = here
                while open_at.parent and open_at.name != name:
                    open_at = open_at.parent
                here = open_at.parent or here
            else:
                if name in ENDED_BY.get(here.name, ()):
                    here = here.parent
                if name not in VOID:
                    here = Element(name, here, mark_of(name, tag["attributes"], here))
                    elements.append(here)
                    if name == "main":
                        for element in lineage(here):
                            element.mark = element.mark if element.mark == UNSEEN else ""
    if at < len(page):
        text.append(page[at:])
    flush()
    unmark_wrappers(elements, found)
    inside = [(element, whole, links) for element, whole, links in found if not element.within]
    for holder, whole, links in inside:
        for element in lineage(holder):
            element.size += len(whole)
            element.links += links
    return root, [(element, whole) for element, whole, _ in inside]


def unmark_wrappers(elements: list[Element], found: list[tuple[Element, str, int]]) -> None:
    """Take the marks off elements that hold more text than all that is unmarked, and set what outermost marked one each element is within."""
    while True:
        for element in elements:
            element.within = (element.parent and element.parent.within) or (element if element.mark else None)
        plain = 0
        marked: dict[str | Element, float] = {}
        for element, whole, links in found:
            top = element.within
            if top is None:
                plain += len(whole) - links
            else:
                # A longer name, such as "builder-widget", can stand on every part of a page; these count together.
                key = top if top.mark in OUTSIDE or top.mark in ("header", UNSEEN) or NAMED.fullmatch(top.mark) else top.mark
                marked[key] = marked.get(key, 0) + (len(whole) - links) * (1 if LAYOUT.search(top.mark) else 0.05)
        most = max(marked, key=marked.get, default=None)
        if most is None or marked[most] <= plain + 25:
            return
        for element in elements:
            if most in (element, element.mark):
                element.mark = ""


def mark_of(name: str, attributes: str, parent: Element) -> str:
    """The tag name or the word among the attributes that tells an element from an article, or nothing."""
    if name in OUTSIDE:
        return name
    # The header of an article has its title; that of the page has not.
    if name == "header" and not any(x.name in ("article", "main") for x in lineage(parent)):
        return name
    if not attributes or name in ("html", "body", "main"):
        return ""
    # A class such as "hidden" may hide an element on small screens only.
    if HIDDEN.search(NAMES.sub("", attributes)):
        return UNSEEN
    return next((word for value in NAMES.findall(attributes) for word in value.strip("\"'").split() if NAMED.search(word)), "")


def lineage(element: Element | None) -> Iterator[Element]:
    while element is not None:
        yield element
        element = element.parent


def main_text(page: str | None) -> str:
    """Blocks of the best container and its siblings, one per line."""
    root, found = blocks_of(page or "")
    if not found:
        return ""
    scored: set[Element] = set()
    for element, text in found:
        if element.name in HEADINGS:
            continue
        points = 1 + text.count(",") + min(len(text) / 100, 3)
        # A paragraph's points go to what holds it; text of a container is its own paragraph.
        holder = element.parent if element.name in ("p", "pre", "li", "td", "blockquote") else element
        for share, ancestor in enumerate(lineage(holder)):
            ancestor.points += points * 0.5**share
            scored.add(ancestor)
    value = {element: element.points * (1 - element.links / max(element.size, 1)) for element in scored}
    best = max(value, key=value.get, default=root)
    # A part of an article is not the whole of it.
    best = next((x for x in lineage(best) if x.name == "article"), best)
    kept = {best}
    for element, text in found:
        branch = next((x for x in lineage(element) if x.parent is best.parent), None)
        if branch is None or branch in kept or best.parent is None:
            continue
        prose = branch.name == "p" and branch.links < 0.25 * branch.size and (len(text) > 80 or text.endswith((".", "!", "?")))
        if value.get(branch, 0) >= max(10, 0.2 * value.get(best, 0)) or prose or branch.name in HEADINGS:
            kept.add(branch)
    return "\n".join(text for element, text in found if any(x in kept for x in lineage(element)))


def extract(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """Key, address, main text and its length for every page."""

    def texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "html"):
            found = [main_text(x) for x in part.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("key"), part.column("url"), pa.array(found, pa.string()), pa.array(map(len, found), pa.int64())], ["key", "url", "text", "n_chars"])

    rows = pages.select(F.col(key).cast("long").alias("key"), F.col(url).cast("string").alias("url"), F.col(page).alias("html"))
    return rows.mapInArrow(texts, "key long, url string, text string, n_chars long").withColumnsRenamed({"key": key, "url": url})
