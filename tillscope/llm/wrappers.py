"""Main text of web pages through wrappers learned per host.

Pages of one host come from a few templates. A wrapper describes them as a tree
of regions: aligning two pages level by level, equal tags are matched and
neighbours of one tag become one region. A text stays fixed where every page has
it; all other texts vary. Each task folds its pages into one wrapper per host;
these are then aligned per host.

The wrapper tells where a host keeps its content. Articles are the content if
most of the varying text lies in them; otherwise it is the whole page. Fixed
texts are template: outside articles everywhere, inside them only before and
after the article's own text, since all recipes may have the same headings. Names
such as "sidebar" or "comments" mark a region as no main text, unless the
wrapper shows that the host keeps its content there. Menus, footers and asides
that have a tag of their own never belong to the main text.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from functools import lru_cache
from hashlib import blake2b
from html.parser import HTMLParser

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.llm.storage import Scratch
from tillscope.llm.url_rules import url_host

# Tags whose whole content is never main text.
SKIPPED_TAGS = set(
    "head title script style noscript template nav footer aside button select textarea iframe object svg "
    "canvas dialog menu audio video".split()
)
# First or last words of class names, ids and roles that hint at such content.
SKIPPED_NAMES = set(
    "ad ads advert advertisement advertising sponsor sponsored promo nav navigation navbar menu breadcrumb breadcrumbs "
    "header footer sidebar aside complementary banner contentinfo cookie cookies consent notice notices newsletter "
    "subscribe signup login share sharing social related comment comments respond replies popup modal pagination "
    "search hidden".split()
)
# Class names such as "has-sidebar" describe a layout, not the content.
LAYOUT_WORDS = {"has", "no", "with", "without"}
ARTICLE_TAGS = {"article", "main"}
# Their ids are often made from their words.
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
# Tags that only style or link words; all others begin and end a block of text.
INLINE_TAGS = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
# Tags that can hold regions of a page; the wrapper is made of these and of regions with a hint.
REGION_TAGS = set("div section article main header table tbody tr td ul ol li center".split())
VOID_TAGS = set("area base br col embed hr img input link meta source track wbr".split())
# Tags that leave an open head open.
HEAD_TAGS = set("base link meta noscript script style template title".split())
CELLS, ROWS = {"td", "th"}, {"td", "th", "tr", "caption", "colgroup"}
ROW_GROUPS = ROWS | {"tbody", "thead", "tfoot"}
# Start tags that end open elements: which ones, and the elements they don't reach out of.
ENDED_BY = {
    tag: [({"p"}, CELLS)]
    for tag in (
        "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form "
        "h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre search section summary table ul".split()
    )
}
ENDED_BY["li"].append(({"li"}, {"ul", "ol", "menu"}))
ENDED_BY |= {tag: [({"p"}, CELLS), ({"dt", "dd"}, {"dl"})] for tag in ("dt", "dd")}
ENDED_BY |= {tag: [(CELLS, {"table"})] for tag in CELLS} | {"tr": [(ROWS, {"table"})]}
ENDED_BY |= {tag: [(ROW_GROUPS, {"table"})] for tag in ("tbody", "thead", "tfoot")}
# In front of the tag of a region whose name hints at no main text.
HINT = "!"
# Regions further down count as part of the one they are in.
MAX_DEPTH = 100
# Regions with a hint are content where less than this share of the varying text lies outside them.
MIN_OPEN_SHARE = 0.1
# Wrappers of one host are aligned in so many parts first.
HOST_PARTS = 16
DIGITS = str.maketrans("", "", "0123456789")


@dataclass
class Item:
    """A region: its tag with its first class name, and its own texts.

    ``fixed`` has the digest of each text that every page has here, with its
    characters over all pages; ``varying`` counts the characters of the others.
    """

    tag: str
    fixed: dict[str, int] = field(default_factory=dict)
    varying: int = 0
    items: list[Item] = field(default_factory=list)

    def as_list(self) -> list:
        return [self.tag, self.fixed, self.varying, [i.as_list() for i in self.items]]

    @classmethod
    def from_list(cls, row: list) -> Item:
        return cls(*row[:3], [cls.from_list(i) for i in row[3]])


def _align(a: Item, b: Item, one_page: bool = False) -> Item:
    """The item that describes both of two items of one tag, from two sets of pages or within the same."""
    fixed = {t: n + b.fixed.get(t, 0) for t, n in a.fixed.items() if one_page or t in b.fixed}
    if one_page:
        fixed |= {t: n for t, n in b.fixed.items() if t not in fixed}
    whole = a.varying + b.varying + sum(a.fixed.values()) + sum(b.fixed.values())
    return Item(a.tag, fixed, whole - sum(fixed.values()), _align_all(a.items, b.items, one_page))


def _align_all(a: list[Item], b: list[Item], one_page: bool) -> list[Item]:
    tags = [i.tag for i in a], [i.tag for i in b]
    if tags[0] == tags[1]:
        return [_align(x, y, one_page) for x, y in zip(a, b)]
    out: list[Item] = []
    for kind, a1, a2, b1, b2 in SequenceMatcher(None, *tags, autojunk=False).get_opcodes():
        if kind == "equal":
            out.extend(_align(x, y, one_page) for x, y in zip(a[a1:a2], b[b1:b2]))
        else:
            # Only some pages have these regions, so none of their texts is on every page.
            out.extend(item if one_page else _loosen(item) for item in a[a1:a2] + b[b1:b2])
    return _fold(out)


def _loosen(item: Item) -> Item:
    """``item`` with all texts varying."""
    return Item(item.tag, {}, item.varying + sum(item.fixed.values()), [_loosen(i) for i in item.items])


def _fold(items: list[Item]) -> list[Item]:
    """Neighbours of one tag as one item."""
    out: list[Item] = []
    for item in items:
        if out and out[-1].tag == item.tag:
            out[-1] = _align(out[-1], item, one_page=True)
        else:
            out.append(item)
    return out


def _fold_below(item: Item) -> Item:
    item.items = _fold([_fold_below(i) for i in item.items])
    return item


def _digest(text: str) -> str:
    return blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).hexdigest()


class Page(HTMLParser):
    """Blocks of text of one page, each with its place: the tags of the regions it lies in, outermost first."""

    def __init__(self, html: str | None):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, str]] = []
        self.headings: set[int] = set()  # which of the blocks are headings
        self._root = Item("")
        self._owners: list[Item] = []
        # Open elements, and the open regions among them.
        self._open: list[tuple[str, bool]] = []
        self._regions: list[tuple[Item, str]] = [(self._root, "")]
        self._skipped = self._articles = self._inline = 0
        self._words: list[str] = []
        if html:
            self.feed(html)
            self.close()
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self._words).split())
        self._words = []
        if text:
            item, place = self._regions[-1]
            if any(tag in HEADINGS for tag, _ in self._open):
                self.headings.add(len(self.blocks))
            self.blocks.append((text, place))
            self._owners.append(item)

    def _has_hint(self, tag: str, attributes: list[tuple[str, str | None]]) -> bool:
        if tag == "form" or tag == "header" and not self._articles:
            return True
        if tag == "main":
            return False
        for name, value in attributes:
            if name == "hidden":
                return True
            if name == "id" and (tag in HEADINGS or tag == "section" and self._articles):
                continue
            if name in ("class", "id", "role") and value:
                for word in value.lower().replace("_", "-").split():
                    parts = word.split("-")
                    found = parts[0] in SKIPPED_NAMES or parts[-1] in SKIPPED_NAMES
                    if found and LAYOUT_WORDS.isdisjoint(parts) and not (self._articles and "header" in parts):
                        return True
        return False

    def _close_from(self, place: int) -> None:
        """Close the open elements from ``place`` on."""
        self._end_block()
        while len(self._open) > place:
            tag, is_region = self._open.pop()
            self._skipped -= tag in SKIPPED_TAGS
            self._inline -= tag in INLINE_TAGS
            if is_region:
                self._regions.pop()
                self._articles -= tag in ARTICLE_TAGS

    def _close_before(self, tag: str) -> None:
        """Close the elements that HTML ends at the start of ``tag`` without an end tag."""
        if self._open[-1][0] == "head" and tag not in HEAD_TAGS:
            self._close_from(len(self._open) - 1)
        for ended, within in ENDED_BY.get(tag, ()):
            first = None
            for place in range(len(self._open) - 1, -1, -1):
                if self._open[place][0] in within:
                    break
                if self._open[place][0] in ended:
                    first = place
            if first is not None:
                self._close_from(first)

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if self._open:
            self._close_before(tag)
        if tag in ("html", "body"):
            return
        inline = tag in INLINE_TAGS
        if tag in VOID_TAGS:
            if not inline:
                self._end_block()
            elif tag == "br" and not self._skipped:
                self._words.append(" ")
            return
        hint = not self._skipped and tag not in SKIPPED_TAGS and self._has_hint(tag, attributes)
        if inline and not hint and not self._inline:
            return
        if not inline or hint:
            self._end_block()
        is_region = (hint or tag in REGION_TAGS) and not self._skipped and len(self._regions) < MAX_DEPTH
        self._open.append((tag, is_region))
        self._skipped += tag in SKIPPED_TAGS
        self._inline += inline
        if is_region:
            # Numbers in class names tell pages apart, not their parts.
            classes = (dict(attributes).get("class") or "").translate(DIGITS).split()
            item = Item(HINT * hint + ".".join([tag, *classes[:1]]))
            above, place = self._regions[-1]
            above.items.append(item)
            self._regions.append((item, f"{place} {item.tag}"))
            self._articles += tag in ARTICLE_TAGS

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        # "<div/>" opens a div in HTML; only void tags and drawings end at once.
        if tag != "svg":
            self.handle_starttag(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE_TAGS and not self._inline:
            return
        for place in range(len(self._open) - 1, -1, -1):
            if self._open[place][0] == tag:
                self._close_from(place)
                return
        if tag not in INLINE_TAGS:
            self._end_block()

    def handle_data(self, data: str) -> None:
        if self._open and self._open[-1][0] == "head" and data.strip():
            self._close_from(len(self._open) - 1)
        if not self._skipped:
            self._words.append(data)

    def wrapper(self) -> Item:
        """The wrapper of this page alone; to be taken once."""
        for (text, _), item in zip(self.blocks, self._owners):
            digest = _digest(text)
            item.fixed[digest] = item.fixed.get(digest, 0) + len(text)
        return _fold_below(self._root)


@dataclass
class Rules:
    """What a wrapper says about the places of a host's pages.

    ``articles`` are the places of the content, none where it is the whole
    page; ``opened`` those that belong to it despite their names; ``fixed`` has
    the digests of template texts by place.
    """

    articles: list[str]
    opened: list[str]
    fixed: dict[str, list[str]]

    def __post_init__(self) -> None:
        self._known: dict[str, tuple[bool, bool]] = {}

    def judge(self, place: str) -> tuple[bool, bool]:
        """Whether a place is free of regions to skip, and whether it lies in an article that holds content."""
        if place not in self._known:
            inside = any(f"{place} ".startswith(f"{a} ") for a in self.articles)
            self._known[place] = _first_hint(place, self.opened) is None, inside
        return self._known[place]


def _first_hint(place: str, opened: list[str]) -> str | None:
    """The outermost region around ``place`` that has a hint and isn't ``opened``."""
    at = place.find(f" {HINT}")
    while at >= 0:
        end = place.find(" ", at + 1)
        region = place if end < 0 else place[:end]
        if region not in opened:
            return region
        at = place.find(f" {HINT}", at + 1)
    return None


def _places(item: Item, place: str = "") -> Iterator[tuple[str, Item]]:
    yield place, item
    for below in item.items:
        yield from _places(below, f"{place} {below.tag}")


def _article_place(place: str) -> str | None:
    """The outermost article around ``place``."""
    tags = place.split(" ")
    for n, tag in enumerate(tags, 1):
        if tag.lstrip(HINT).partition(".")[0] in ARTICLE_TAGS:
            return " ".join(tags[:n])
    return None


def content_rules(wrapper: Item) -> Rules:
    """Where a host keeps its content, by the texts that vary from page to page."""
    places = list(_places(wrapper))
    varying = sum(item.varying for _, item in places)
    opened: list[str] = []
    while True:
        closed: dict[str, int] = {}
        free = free_varying = 0
        for place, item in places:
            region = _first_hint(place, opened)
            whole = item.varying + sum(item.fixed.values())
            if region is None:
                free, free_varying = free + whole, free_varying + item.varying
            else:
                closed[region] = closed.get(region, 0) + (item.varying if varying else whole)
        # Copies of one page have little that varies, but much text that is free.
        outweighed = free_varying < MIN_OPEN_SHARE * varying and free < varying - free_varying
        if not closed or free and not outweighed:
            break
        opened.append(max(closed, key=lambda region: (closed[region], region)))
    if not free_varying:
        # One page, or copies of it: nothing tells its template from its content.
        places = list(_places(_loosen(wrapper)))
    open_places = [(place, item) for place, item in places if _first_hint(place, opened) is None]
    articles: dict[str, int] = {}
    for place, item in open_places:
        article = _article_place(place)
        if article is not None:
            articles[article] = articles.get(article, 0) + item.varying
    mostly = 2 * sum(articles.values()) > sum(item.varying for _, item in open_places)
    fixed: dict[str, list[str]] = {}
    for place, item in open_places:
        if item.fixed:
            fixed[place] = sorted({*fixed.get(place, ()), *item.fixed})
    return Rules(sorted(articles) if mostly else [], opened, fixed)


def learn_wrappers(pages: DataFrame) -> DataFrame:
    """(host, rules) for every host of ``pages`` (url, html); the rules are a JSON text.

    Pages without a host belong to no common site and those without text show
    no template, so neither takes part.
    """

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wrappers: dict[str, Item] = {}
        for batch in batches:
            for host, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                page = Page(html)
                if page.blocks:
                    wrapper = page.wrapper()
                    wrappers[host] = _align(wrappers[host], wrapper) if host in wrappers else wrapper
        if wrappers:
            texts = [json.dumps(w.as_list()) for w in wrappers.values()]
            yield pa.RecordBatch.from_pydict({"host": list(wrappers), "wrapper": texts})

    def whole(found: pd.DataFrame) -> Item:
        items = [Item.from_list(json.loads(text)) for text in sorted(found["wrapper"])]
        wrapper = items[0]
        for item in items[1:]:
            wrapper = _align(wrapper, item)
        return wrapper

    def of_part(found: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": [found["host"].iloc[0]], "wrapper": [json.dumps(whole(found).as_list())]})

    def of_host(found: pd.DataFrame) -> pd.DataFrame:
        rules = content_rules(whole(found))
        text = json.dumps([rules.articles, rules.opened, rules.fixed])
        return pd.DataFrame({"host": [found["host"].iloc[0]], "rules": [text]})

    kind = "host string, wrapper string"
    hosts = pages.select(url_host(F.col("url")).alias("host"), "html").where("host != ''")
    # A host that many tasks met is first put together in parts.
    part = F.pmod(F.xxhash64("wrapper"), F.lit(HOST_PARTS))
    parts = hosts.mapInArrow(of_task, kind).groupBy("host", part.alias("part")).applyInPandas(of_part, kind)
    return parts.groupBy("host").applyInPandas(of_host, "host string, rules string")


@lru_cache(maxsize=1000)
def _read_rules(text: str) -> Rules:
    return Rules(*json.loads(text))


def main_text(html: str | None, rules: str | None = None) -> str:
    """Blocks of the page's content, one a line; white space within a block is one space.

    Without ``rules`` the page is judged by itself. A page that has none of its
    host's articles has its whole body to offer.
    """
    page = Page(html)
    known = _read_rules(rules) if rules else content_rules(page.wrapper())
    free = [i for i, (_, place) in enumerate(page.blocks) if known.judge(place)[0]]
    inside = [i for i in free if known.judge(page.blocks[i][1])[1]]
    fixed = {i for i in free if _digest(page.blocks[i][0]) in known.fixed.get(page.blocks[i][1], ())}
    if inside:
        own = [n for n, i in enumerate(inside) if i not in fixed]
        # A heading that all articles begin with belongs to the text after it.
        first = next((n for n, i in enumerate(inside) if i not in fixed or i in page.headings), 0)
        kept = inside[first : own[-1] + 1] if own else []
    else:
        kept = [i for i in free if i not in fixed]
    return "\n".join(page.blocks[i][0] for i in kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row of ``pages``; a null or empty page has an empty text."""
    scratch = Scratch(pages.sparkSession, "main-text")
    learned = scratch.store(learn_wrappers(pages))
    rows = pages.select("page_id", "url", "html", url_host(F.col("url")).alias("host"))
    joined = rows.join(learned, "host", "left").select("page_id", "url", "html", "rules")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h, r) for h, r in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return joined.mapInArrow(extract, "page_id long, url string, text string")
