"""Main text of web pages by tree scoring.

A page is read into its block elements.  Every paragraph earns points for its
length and its commas and passes them to its parent in full and to its
grandparent by half; a container's points are discounted by the share of its
text that sits in links.  The best container is the article, and siblings that
score well enough or hold running text with few links belong to it.  Page furniture (menus, forms, adverts,
comments and the like) is known by its element or by its class, id or role and
never counts.  A name alone does not discard a container that holds the page's
<article>, <main> or most of its paragraphs.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Elements whose content is no page text at all, up to their own end tag.
RAW = {"script", "style", "template", "noscript", "iframe", "svg", "object", "textarea", "title", "select"}
# Elements that hold page furniture.
FURNITURE = {"nav", "footer", "header", "aside", "form", "menu", "dialog", "button", "head"}
# Elements that begin a new block of text.
BLOCKS = {
    "address", "article", "blockquote", "body", "center", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption", "figure",
    "h1", "h2", "h3", "h4", "h5", "h6", "hr", "html", "li", "main", "ol", "p", "pre", "section", "summary", "table",
    "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
TEXT_ELEMENTS = {"p", "pre", "li", "figcaption", "td", "h1", "h2", "h3", "h4", "h5", "h6"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that a new one of the same kind closes.
SELF_CLOSING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# Whole names only: "site-footer" and "comment-list" are furniture, "has-sidebar" is not.
NAMED_FURNITURE = re.compile(
    r"(?:^|\s)(?:(?:article|global|main|page|post|reader|site|user)[_-])?"
    r"(ad(?:box|slot|s)?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|header|masthead|menu|modal|nav\w*|"
    r"newsletter|notice|pagination|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)"
    r"(?:[_-](?:area|articles?|banner|bar|block|body|bottom|box|buttons?|container|form|items?|left|links?|list|menu|notice|posts?|right|section|share|"
    r"signup|slot|stories|thread|top|unit|widget|wrapper|\d+))*(?:$|\s)",
    re.IGNORECASE,
)
TOKEN = re.compile(
    # A tag ends at the next "<" outside quotes at the latest: broken markup is never read twice.
    r"""<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>"']|"[^"]*"|'[^']*')*+)>""", re.DOTALL
)
NAMES = re.compile(r"""(?:^|\s)(class|id|role|hidden|aria-hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.IGNORECASE)
SPACE = re.compile(r"\s+")
PROSE_CHARS = 80


class Element:
    """An element of the page, its points and how much text it holds."""

    __slots__ = ("tag", "parent", "furniture", "name", "score", "chars", "link_chars", "within", "branch")

    def __init__(self, tag: str, parent: Element | None, furniture: bool, name: str = ""):
        self.tag, self.parent, self.furniture, self.name = tag, parent, furniture, name
        self.score = self.chars = self.link_chars = 0.0
        self.within, self.branch = False, None

    def is_prose(self) -> bool:
        """Whether it holds running text: long enough, or a paragraph of any length, and hardly any links."""
        return (self.chars >= PROSE_CHARS or self.tag == "p") and 4 * self.link_chars < self.chars

    def worth(self) -> float:
        """Points, discounted by the share of the text that is links."""
        return self.score * (1 - min(1.0, self.link_chars / max(self.chars, 1)))


def _furniture(tag: str, attributes: str) -> tuple[bool, str]:
    """Whether the element is page furniture for certain, and the name that suggests so."""
    if tag in FURNITURE:
        return True, ""
    if not attributes.strip():
        return False, ""
    suggested = ""
    for name, *values in NAMES.findall(attributes):
        value = "".join(values)
        if name.lower() == "hidden" or (name.lower() == "aria-hidden" and value == "true"):
            return tag not in ("html", "body", "article", "main"), ""
        if found := NAMED_FURNITURE.search(value):
            suggested = suggested or found[1].lower()
    return False, suggested


def _discard_named(elements: list[Element], blocks: list[tuple[Element, str, int]]) -> None:
    """Mark what lies in containers named as furniture, unless they hold the article."""
    if not any(element.name for element in elements):
        return
    holds, prose = set(), dict.fromkeys(elements, 0)
    for element, text, _ in blocks:
        prose[element] += len(text) if element.tag == "p" else 0
    for element in reversed(elements[1:]):
        prose[element.parent] += prose[element]
        if element in holds or element.tag in ("article", "main") and not element.name and not element.furniture:
            holds.add(element.parent)
    for element in elements[1:]:
        named = element.name and element.tag not in ("html", "body", "article", "main")
        # Comments may well outweigh an article.
        most = 2 * prose[element] > prose[elements[0]] and not element.name.startswith(("comment", "disqus"))
        element.furniture |= element.parent.furniture or bool(named and element not in holds and not most)


def read_blocks(page: str) -> tuple[list[Element], list[tuple[Element, str, int]]]:
    """All elements, parents first, and (element, text, characters in links) of the blocks outside page furniture."""
    root = Element("", None, False)
    elements = [root]
    inside, linked, parts, link_chars, blocks, at = root, 0, [], 0, [], 0
    open_tags: Counter[str] = Counter()

    def close_block() -> None:
        nonlocal parts, link_chars
        if parts and (text := SPACE.sub(" ", html.unescape("".join(parts))).strip()):
            blocks.append((inside, text, link_chars))
        parts, link_chars = [], 0

    def leave() -> None:
        nonlocal inside
        open_tags[inside.tag] -= 1
        inside = inside.parent

    def add(text: str) -> None:
        nonlocal link_chars
        if text and not inside.furniture:
            parts.append(text)
            link_chars += len(text) if linked else 0

    while found := TOKEN.search(page, at):
        add(page[at : found.start()])
        at = found.end()
        end, tag, attributes = found[1], (found[2] or "").lower(), found[3] or ""
        if not tag:
            continue
        if tag in RAW and not end:
            closing = re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(page, at)
            at = closing.end() if closing else len(page)
        elif tag == "a":
            linked = 0 if end else 1
        elif tag == "br":
            add(" ")
        elif tag == "button" and inside.tag in TEXT_ELEMENTS:
            continue  # part of the sentence
        elif tag in BLOCKS or tag in FURNITURE or any(_furniture(tag, attributes)):
            close_block()
            if end:
                while open_tags[tag] and inside.tag != tag:
                    leave()
                if open_tags[tag]:
                    leave()
            elif tag not in VOID:
                if inside.tag in SELF_CLOSING.get(tag, ()) or (inside.tag == "p" and tag in BLOCKS):
                    leave()
                certain, name = _furniture(tag, attributes)
                certain &= tag != "header" or not open_tags["article"]  # an article's own header holds its title
                inside = Element(tag, inside, inside.furniture or certain, name)
                elements.append(inside)
                open_tags[tag] += 1
        elif end and inside.tag == tag:  # the end of an inline element that was taken for furniture
            leave()
    add(page[at:])
    close_block()
    _discard_named(elements, blocks)
    return elements, [block for block in blocks if not block[0].furniture]


def main_text(page: str | None) -> str:
    """The article's blocks in page order, joined by an empty line; empty without any.

    Character references are decoded, white space inside a block is one space.
    """
    elements, blocks = read_blocks(page or "")
    if not blocks:
        return ""
    for element, text, link_chars in blocks:
        holder = element.parent if element.tag in TEXT_ELEMENTS and element.parent else element
        points = 1 + text.count(",") + min(len(text) / 100, 3)
        holder.score += points
        if holder.parent:
            holder.parent.score += points / 2
        element.chars += len(text)
        element.link_chars += link_chars
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars

    best = max(elements, key=Element.worth)
    above = best
    while above.parent:  # all of a marked article belongs together
        above = above.parent
        best = above if above.tag in ("article", "main") else best
    whole = best.tag in ("article", "main") or not best.parent
    enough = max(10.0, best.worth() / 5)
    best.within = True
    for element in elements[1:]:
        element.branch = element if element.parent is best.parent else element.parent.branch
        element.within = element is best or element.parent.within
    return "\n\n".join(
        text for element, text, _ in blocks
        if element.within or not whole and element.branch is not None and (element.branch.worth() >= enough or element.branch.is_prose())
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every page.

    A NULL, empty or text-free page has an empty text.  The whole page is
    read, whatever its length; repeated rows are read each and other columns
    are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page) for page in batch.column("html").to_pylist()]
            arrays = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of all pages."""
    return extract_main_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
