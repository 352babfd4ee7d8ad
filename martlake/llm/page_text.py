"""The main text of web pages, found by how densely each part of a page holds text.

For every element the characters per tag are computed and lowered where the
characters are mostly links.  The article is the element whose children have
the largest sum of densities.  Elements that say what they are (menus, adverts,
forms, reader comments) are taken out first, since their text can be as dense.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from martlake.llm.stages import bound_batches

# Elements without content, so without an end tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold article text.
OUTSIDE = frozenset(
    "nav footer aside form script style noscript template iframe object svg canvas button select textarea dialog head title menu audio video".split()
)
# Elements that begin and end a block of text.
BLOCKS = frozenset(
    "html body article section main nav aside footer form dialog div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody tfoot tr td th"
    " blockquote pre figure figcaption header address fieldset details summary hgroup center hr".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 header".split())
# Words in class, id or role that name other things than the article.
LABELS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notices"
    " popup modal overlay sidebar aside menu nav navbar navigation breadcrumb breadcrumbs footer masthead comment comments commentlist respond"
    " disqus reply replies share sharing social related recommended newsletter subscribe subscription signup login search pagination pager".split()
)
# An end of these may be left out: each start closes an open one, up to the elements beside it.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table", "thead", "tbody", "tfoot"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
}
PARTS_OF_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
WHITE = re.compile(r"\s+")
MENU_LINKS = 3


class Page(HTMLParser):
    """The elements of a page in order of their start tags, each with its parent, and the texts between the tags."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.classes, self.labels = ["#page"], [0], [""], [False]
        # Element, number of the block and text of each piece.
        self.texts: list[tuple[int, int, str]] = []
        self.block = 0
        self.open, self.count = [0], {}
        self.feed(html)
        self.close()

    def _pop_to(self, depth: int) -> None:
        for node in self.open[depth:]:
            self.count[self.tags[node]] -= 1
            self.block += self.tags[node] in BLOCKS
        del self.open[depth:]

    def _close_last(self, names: set[str], up_to: set[str]) -> None:
        if not any(self.count.get(name) for name in names):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[depth]]
            if tag in names:
                return self._pop_to(depth)
            if tag in up_to:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in CLOSES:
            self._close_last(*CLOSES[tag])
        elif tag in BLOCKS:
            self._close_last({"p"}, BLOCKS - {"p"})
        named = " ".join(value for name, value in attrs if value and name in ("class", "id", "role"))
        hidden = any(name == "hidden" or (name == "aria-hidden" and value == "true") for name, value in attrs)
        self.labels.append(hidden or any(word.lower() in LABELS for word in PARTS_OF_WORDS.findall(named)))
        self.classes.append(named)
        self.parents.append(self.open[-1])
        self.tags.append(tag)
        self.block += tag in BLOCKS
        if tag == "br":
            self.handle_data("\n")
        if tag not in EMPTY:
            self.open.append(len(self.tags) - 1)
            self.count[tag] = self.count.get(tag, 0) + 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # The slash means nothing in HTML.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.count.get(tag):
            depth = len(self.open) - 1
            while self.tags[self.open[depth]] != tag:
                depth -= 1
            self._pop_to(depth)

    def handle_data(self, data: str) -> None:
        self.texts.append((self.open[-1], self.block, data))


def sum_up(parents: list[int], values: list[int]) -> list[int]:
    """Values of each element and all elements in it."""
    total = list(values)
    for node in range(len(parents) - 1, 0, -1):
        total[parents[node]] += total[node]
    return total


def add_by(keys: list[int], values: list[int]) -> list[int]:
    total = [0] * len(keys)
    for key, value in zip(keys, values):
        total[key] += value
    return total


def find_outside(page: Page, chars: list[int], linked: list[int]) -> list[bool]:
    """Which elements lie outside the article by their tag, their label or, for lists, by being all links."""
    tags, parents = page.tags, page.parents
    n = len(tags)
    links = sum_up(parents, [int(t == "a") for t in tags])
    holds_article = sum_up(parents, [int(t == "h1" or (t in ("article", "main") and not label)) for t, label in zip(tags, page.labels)])
    articles = [False] * n
    outside = [False] * n
    for i in range(1, n):
        parent, tag = parents[i], tags[i]
        articles[i] = articles[parent] or tag in ("article", "main")
        outside[i] = (
            outside[parent]
            or tag in OUTSIDE
            or (page.labels[i] and not holds_article[i] and tag not in ("html", "body"))
            # The header of an article is part of it, that of the page is not.
            or (tag == "header" and not articles[parent] and not holds_article[i])
            or (tag in ("ul", "ol") and links[i] >= MENU_LINKS and 10 * linked[i] >= 9 * chars[i])
        )
    return outside


def composite_densities(chars: list[int], tags: list[int], link_chars: list[int], link_tags: list[int], body: int) -> list[float]:
    """Characters per tag of each element, weighed by how few of its characters and tags are links."""
    page_share = link_chars[body] / max(chars[body], 1)
    found = []
    for c, t, lc, lt in zip(chars, tags, link_chars, link_tags):
        base = math.log(c / max(c - lc, 1) * lc + page_share * c + math.e)
        weight = math.log1p(c / max(lc, 1) * max(t, 1) / max(lt, 1)) / math.log1p(base)
        found.append(c / max(t, 1) * weight)
    return found


def select_article(page: Page, density: list[float], written: list[float], body: int) -> int:
    """The element that holds the article: the one with the largest sum of its children's densities.

    A child counts with the text ``written`` in it directly: one that only
    holds further elements says nothing of where the article begins.
    A text in several parts has the largest sum in its longest part.  So the
    choice moves up to an ``article`` or ``main`` around it, or to the parent
    of parts that share a tag and a class, as long as all that stands beside
    them is as dense as the sparsest element between the choice and the body.
    """
    tags, parents, n = page.tags, page.parents, len(page.tags)
    sums, children = list(written), [[] for _ in range(n)]
    for i in range(1, n):
        sums[parents[i]] += written[i]
        if density[i] > 0:
            children[parents[i]].append(i)
    best = max(range(n), key=lambda i: (sums[i], i))
    if not sums[best]:
        return 0
    path = [best]
    while path[-1] not in (0, body):
        path.append(parents[path[-1]])
    threshold = min(density[i] for i in path)
    for i in path:
        if tags[i] in ("article", "main"):
            return i
    while best not in (0, body):
        beside = children[parents[best]]
        parts = {i for i in beside if (tags[i], page.classes[i]) == (tags[best], page.classes[best])}
        others = [i for i in beside if i not in parts and tags[i] not in HEADINGS]
        if len(parts) < 2 or not (page.classes[best] or tags[best] == "section") or any(density[i] < threshold for i in others):
            break
        best = parents[best]
    return best


def main_text(html: str | None) -> str:
    """The article of a page: its blocks of text with two line breaks between them; empty if there is none."""
    if not html:
        return ""
    page = Page(html)
    tags, parents, n = page.tags, page.parents, len(page.tags)
    chars, linked, in_link, block_of = [0] * n, [0] * n, [False] * n, list(range(n))
    for i in range(1, n):
        in_link[i] = in_link[parents[i]] or tags[i] == "a"
        if tags[i] not in BLOCKS:
            block_of[i] = block_of[parents[i]]
    for node, _, text in page.texts:
        size = len(WHITE.sub("", text))
        chars[node] += size
        linked[node] += size * in_link[node]
    outside = find_outside(page, sum_up(parents, chars), sum_up(parents, linked))
    counts = [[c * (not out) for c, out in zip(values, outside)] for values in (chars, [1] * n, linked, [int(t == "a") for t in tags])]
    body = tags.index("body") if "body" in tags else 0
    # Each measure for whole elements, and for the text that a block holds outside the blocks in it.
    density = composite_densities(*(sum_up(parents, values) for values in counts), body)
    chars, _, linked, links = (add_by(block_of, values) for values in counts)
    written = composite_densities(chars, [1] * n, linked, links, body)
    article = select_article(page, density, written, body)
    inside = [i == article for i in range(n)]
    for i in range(article + 1, n):
        inside[i] = inside[parents[i]] and not outside[i]
    blocks: dict[int, list[str]] = {}
    for node, block, text in page.texts:
        if inside[node]:
            blocks.setdefault(block, []).append(text)
    joined = (WHITE.sub(" ", "".join(pieces)).strip() for pieces in blocks.values())
    return "\n\n".join(text for text in joined if text)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html.as_py()) for html in batch.column("html")]
        columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page and its length in characters.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are
    ignored.  A null or empty html, and a page without any text outside menus
    and the like, have an empty text.  Repeated rows come back repeated.
    """
    bound_batches(pages.sparkSession)
    rows = pages.selectExpr("cast(page_id as long) page_id", "url", "html")
    return rows.mapInArrow(_extract, "page_id long, url string, text string, n_chars long")


def extract_pages(spark: SparkSession, root: str) -> DataFrame:
    """Main texts of the whole ``pages`` table."""
    return extract_main_text(spark.read.parquet(f"{root}/pages.parquet"))
