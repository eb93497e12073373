"""Main text of web pages by wrapper induction.

Pages of one host come from one template. Their DOM trees are aligned by simple tree matching and
merged into a wrapper, which remembers for every text slot on how many pages it held which text. Texts
that recur there belong to the template, and so do those under elements that mark menus, headers,
footers, adverts and the like; the others are the article.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache, reduce
from hashlib import blake2b
from html.parser import HTMLParser
from operator import add

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_hexdigest

from millrace.session import arrow_udf, broadcast_if_small, scratch_path, ship_package, staged

#: Elements that stand inside a line of text. All others begin a new block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements and roles whose text is never part of an article.
SKIPPED = frozenset("head script style noscript template nav header footer aside form button select textarea iframe object svg canvas dialog menu".split())
SKIPPED_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu menubar".split())
#: Classes and ids that consist of such words only mark adverts and what readers write, or the page's frame.
_FOREIGN = r"ads?|advert[a-z]*|sponsor[a-z]*|comments?|respond|disqus|cookies?|consent"
_FRAME = r"banner|breadcrumbs?|footer|header|masthead|menu|nav[a-z]*|newsletter|notice|pagination|popup|promo[a-z]*|related|share|sharing|sidebar|social|subscribe|toolbar|widget"
_BESIDES = r"site|page|main|top|bottom|left|right|primary|secondary|global|mobile|post|posts|article|bar|area|box|block|list|links?|items?|section|wrapper|container|inner|form|buttons?|icons?|slot|unit|text|\d+"
SKIPPED_NAMES = re.compile(rf"(?i)(?:(?:{_BESIDES})[_-])*(?:(?P<foreign>{_FOREIGN})|{_FRAME})\d*(?:[_-](?:{_FOREIGN}|{_FRAME}|{_BESIDES})\d*)*")
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that no name marks.
HOLDERS = frozenset("html body main article".split())
#: A start tag on the left ends an open element on the right that has no end tag of its own.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: A text belongs to the template if it is on this share of the pages that have its slot, and on this
#: share of the host's pages, which must be two at least.
AGREEING = 0.75
RECURRING = 0.1
#: What is on fewer than one in so many pages is left out of a wrapper, whose size then doesn't follow
#: the number of pages.
RARE = 32
#: Elements below this depth are flattened: their texts belong to the element at it.
MAX_DEPTH = 100
#: Hosts whose wrappers a task holds before it passes them on, and the size up to which the finished
#: wrappers are sent to every task.
HELD_HOSTS = 2000
BROADCAST_BYTES = 32 << 20
#: Pages of a host that go to one task where wrappers are joined by a shuffle.
TASK_PAGES = 20_000


class Node:
    """An element, or a text slot: a ``#text`` node without children. ``keys`` counts the pages that have
    each of an element's classes, or each text of a slot by its hash; the root counts the texts of all slots."""

    __slots__ = ("label", "children", "text", "pages", "keys", "names")

    def __init__(self, label: str, keys: dict[str, int] | None = None, names: tuple[str, ...] = ()):
        self.label, self.keys, self.names = label, keys or {}, names
        self.children: list[Node] = []
        self.text = ""
        self.pages = 1


@lru_cache(maxsize=10000)
def _marking(name: str) -> tuple[bool, tuple[str, ...]]:
    """Whether a class or id attribute marks adverts or readers' texts, and its names that mark the frame."""
    found = [m for m in map(SKIPPED_NAMES.fullmatch, name.split()) if m]
    return any(m["foreign"] for m in found), tuple(re.sub(r"\d+", "", m[0].lower()) for m in found)


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#page")
        self.open: list[tuple[Node | None, str]] = [(self.root, "")]  # no node: its texts are skipped
        self.tags: Counter[str] = Counter()
        self.line: list[str] = []

    def end_line(self) -> None:
        text = " ".join("".join(self.line).split())
        self.line.clear()
        holder = self.open[-1][0]
        if text and holder:
            key = xxh64_hexdigest(text.encode("utf-8", "replace"))
            slot = Node("#text", {key: 1})
            slot.text = text
            holder.children.append(slot)
            self.root.keys[key] = 1

    def close_to(self, depth: int) -> None:
        self.end_line()
        self.tags.subtract(tag for _, tag in self.open[depth:])
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.line.append(" ")
        skipped, names = self._marks(tag, attrs) if attrs else (False, ())
        if (tag in INLINE or tag in ("br", "html", "body")) and not (skipped or names):
            return
        self.end_line()
        if tag in VOID:
            return
        ends = ENDS.get(tag, ())
        for depth in range(len(self.open) - 1, 0, -1):
            other = self.open[depth][1]
            if other == "p" or other in ends:
                self.close_to(depth)
            elif other not in INLINE:
                break
        node = holder = self.open[-1][0]
        if skipped or tag in SKIPPED:
            node = None
        elif holder and len(self.open) < MAX_DEPTH:
            classes = " ".join(v for k, v in attrs if k in ("class", "id") and v).split()
            node = Node(tag, dict.fromkeys(classes, 1), names)
            holder.children.append(node)
        elif names:
            node = None
        self.open.append((node, tag))
        self.tags[tag] += 1

    @staticmethod
    def _marks(tag: str, attrs: list[tuple[str, str | None]]) -> tuple[bool, tuple[str, ...]]:
        skipped, names = False, ()
        for k, v in attrs:
            if k in ("class", "id") and v and tag not in HOLDERS:
                foreign, found = _marking(v)
                skipped, names = skipped or foreign, names + found
            elif k == "hidden" or (k == "aria-hidden" and v == "true") or (k == "role" and v in SKIPPED_ROLES) or (k == "style" and v and re.search(r"display\s*:\s*none", v)):
                skipped = True
        return skipped, names

    def handle_endtag(self, tag: str) -> None:
        if self.tags[tag] > 0:
            self.close_to(next(d for d in range(len(self.open) - 1, 0, -1) if self.open[d][1] == tag))

    def handle_data(self, data: str) -> None:
        self.line.append(data)


def parse_page(html: str) -> Node:
    """The page's blocks as a tree. White space in a block is one space, and character references
    are decoded; comments, markup and skipped elements are gone. Broken markup gives the best tree there is."""
    builder = _Builder()
    builder.feed(html)
    builder.close()
    builder.end_line()
    return builder.root


def wrapper_of(page: Node) -> Node:
    """A page as a wrapper: neighbouring siblings with one label are one node."""
    made = Node(page.label, page.keys)
    for child in page.children:
        own = wrapper_of(child)
        if made.children and made.children[-1].label == own.label:
            made.children[-1] = merge(made.children[-1], own, max)
        else:
            made.children.append(own)
    return made


def align(a: list[Node], b: list[Node]) -> list[tuple[int, int]]:
    """Pairs of matching children of two nodes, in order, with the largest sum of matching nodes
    below them (simple tree matching)."""
    if [x.label for x in a] == [x.label for x in b]:
        return [(i, i) for i in range(len(a))]
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            both = best[i][j] + matching(x, y)
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], both)
    pairs, i, j = [], len(a), len(b)
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((i, j))
    return pairs[::-1]


def matching(a: Node, b: Node) -> int:
    """The number of nodes that match in two trees, with equal roots and in the same order."""
    if a.label != b.label:
        return 0
    return 1 + sum(matching(a.children[i], b.children[j]) for i, j in align(a.children, b.children))


def merge(a: Node, b: Node, count: Callable[[int, int], int] = add, least: int = 0) -> Node:
    """One wrapper for the pages of two, or with ``max`` for two parts of one page. What fewer than
    ``least`` pages have is left out."""
    made = Node(a.label)
    made.pages = count(a.pages, b.pages)
    both = {**a.keys, **b.keys, **{k: count(n, b.keys[k]) for k, n in a.keys.items() if k in b.keys}}
    made.keys = {k: n for k, n in both.items() if n >= least}
    i = j = 0
    for x, y in [*align(a.children, b.children), (len(a.children), len(b.children))]:
        made.children += [c for c in a.children[i:x] + b.children[j:y] if c.pages >= least]
        if x < len(a.children):
            made.children.append(merge(a.children[x], b.children[y], count, least))
        i, j = x + 1, y + 1
    return made


def to_lists(node: Node) -> list:
    """A wrapper as plain lists, for storage."""
    return [node.label, node.pages, node.keys, [to_lists(c) for c in node.children]]


def from_lists(stored: list) -> Node:
    """Undoes ``to_lists``."""
    node = Node(stored[0], stored[2])
    node.pages = stored[1]
    node.children = [from_lists(c) for c in stored[3]]
    return node


def volumes(page: Node) -> Counter[str]:
    """The characters of a page, under the empty name, and of its elements by the names that mark them."""
    found: Counter[str] = Counter()

    def chars(node: Node) -> int:
        length = len(node.text) + sum(map(chars, node.children))
        for name in node.names:
            found[name] += length
        return length

    found[""] = chars(page)
    return found


def is_frame(node: Node, held: Counter[str]) -> bool:
    """Whether names mark the element, and elements of these names don't hold most of the text."""
    return any(2 * held[name] <= held[""] for name in node.names)


class Host:
    """What is known of a host: the wrapper of its different articles, and the volumes of its names."""

    def __init__(self, wrapper: Node, held: Counter[str]):
        self.wrapper, self.held = wrapper, held

    def merged(self, other: Host) -> Host:
        least = (self.wrapper.pages + other.wrapper.pages) // RARE
        return Host(merge(self.wrapper, other.wrapper, add, least), self.held + other.held)

    def dumps(self) -> str:
        return json.dumps([self.held, to_lists(self.wrapper)], separators=(",", ":"))

    @classmethod
    def loads(cls, stored: str) -> Host:
        held, wrapper = json.loads(stored)
        return cls(from_lists(wrapper), Counter(held))


def add_host(parts: list[Host], host: Host) -> None:
    """Adds pages to the parts of a host. Only parts of like size are merged, so that what is common in
    later pages isn't taken for rare."""
    parts.append(host)
    while len(parts) > 1 and parts[-2].wrapper.pages <= parts[-1].wrapper.pages:
        last = parts.pop()
        parts[-1] = parts[-1].merged(last)


def whole_host(parts: list[Host]) -> Host:
    """All parts as one, the smallest first."""
    return reduce(Host.merged, reversed(parts))


def unmarked(page: Node, held: Counter[str]) -> Iterator[str]:
    """The texts of a page outside of marked elements."""
    if not is_frame(page, held):
        if page.text:
            yield page.text
        for child in page.children:
            yield from unmarked(child, held)


@lru_cache(maxsize=1000)
def _known(stored: str) -> Host:
    return Host.loads(stored)


def main_text(html: str, host: Host | None = None) -> str:
    """The page's blocks that are neither template nor marked as menus and the like, in page order,
    joined by empty lines. A heading that many articles share stays if it stands between texts of the
    article's own. Without two different articles of the host only marks count."""
    page = parse_page(html)
    if host is None or host.wrapper.pages < 2:
        return "\n\n".join(unmarked(page, volumes(page)))
    blocks: list[str | None] = []
    root, held = host.wrapper, host.held
    least = max(2, RECURRING * root.pages)

    def recurs(node: Node, slot: Node | None, among: int) -> bool:
        found = max((slot.keys.get(key, 0) for key in node.keys), default=0) if slot else 0
        return found >= max(least, AGREEING * among)

    def walk(node: Node, slot: Node | None, among: int) -> bool:
        """Adds the node's own texts to the blocks and tells whether there are any. ``among`` is the number of
        pages that have the elements around the node, by their recurring classes."""
        if is_frame(node, held):
            return False
        if slot:
            among = min(among, slot.pages)
        if node.label == "#text":
            own = not recurs(node, slot, among) and not recurs(node, root, root.pages)
            if own:
                blocks.append(node.text)
            return own
        if slot and node is not page:
            among = min([among, *(n for key in node.keys if (n := slot.keys.get(key, 0)) >= least)])
        runs: list[list[Node]] = []
        for child in node.children:
            if runs and runs[-1][0].label == child.label:
                runs[-1].append(child)
            else:
                runs.append([child])
        pairs = dict(align([run[0] for run in runs], slot.children)) if slot else {}
        own, shared = False, []  # places of headings since the last text of the node's own
        for i, run in enumerate(runs):
            for child in run:
                if walk(child, slot.children[pairs[i]] if i in pairs else None, among):
                    for place, text in shared:
                        blocks[place] = text
                    own, shared = True, []
                elif own and child.label in HEADINGS:
                    shared.append((len(blocks), " ".join(unmarked(child, held))))
                    blocks.append(None)
        return own

    walk(page, root, root.pages)
    return "\n\n".join(filter(None, blocks))


def host_of(url: str) -> F.Column:
    """The lower-case host of a URL column, without port; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """One wrapper for each host of ``pages`` (``host`` and ``html``), from all of its different articles.

    Copies of an article count once, whatever surrounds them. A task merges its pages host by host and
    passes on one wrapper each; these are merged in two steps, so that no task gets all of a large host's.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            articles, found = [], []
            for html in batch.column(1).to_pylist():
                page = parse_page(html)
                held = volumes(page)
                text = "\n".join(unmarked(page, held)).encode("utf-8", "replace")
                articles.append(blake2b(text, digest_size=16).digest())
                found.append(Host(wrapper_of(page), held).dumps())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(articles, pa.binary()), pa.array(found, pa.string())], ["host", "article", "wrapper"])

    def induce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[Host]] = {}
        for batch in batches:
            for host, wrapper in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                add_host(held.setdefault(host, []), Host.loads(wrapper))
                if len(held) > HELD_HOSTS:
                    yield rows(held)
                    held.clear()
        yield rows(held)

    def rows(held: dict[str, list[Host]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(held), pa.string()), pa.array([whole_host(h).dumps() for h in held.values()], pa.string())], ["host", "wrapper"])

    def together(group: pa.Table) -> pa.Table:
        parts: list[Host] = []
        for host in sorted(map(Host.loads, group["wrapper"].to_pylist()), key=lambda h: (-h.wrapper.pages, h.dumps())):
            add_host(parts, host)
        return pa.table({"host": group["host"][:1], "wrapper": pa.array([whole_host(parts).dumps()], pa.string())})

    ship_package(pages.sparkSession)
    found = pages.where("host != '' AND html IS NOT NULL").select("host", "html").mapInArrow(read, "host STRING, article BINARY, wrapper STRING")
    once = found.groupBy("host", "article").agg(F.min("wrapper").alias("wrapper")).select("host", "wrapper").mapInArrow(induce, "host STRING, wrapper STRING")
    some = once.withColumn("share", F.spark_partition_id() % 64).groupBy("host", "share").applyInArrow(together, "host STRING, wrapper STRING")
    return some.groupBy("host").applyInArrow(together, "host STRING, wrapper STRING")


def with_wrappers(pages: DataFrame, wrappers: DataFrame, broadcast_bytes: int = BROADCAST_BYTES, task_pages: int = TASK_PAGES) -> DataFrame:
    """Every page (``page_id``, ``url``, ``html``, ``host``) with its host's ``wrapper``, null if there is none.

    Wrappers of more than ``broadcast_bytes`` in all are joined by a shuffle. A host with more than
    ``task_pages`` pages is then split into shares, each with a copy of the wrapper.
    """
    size = wrappers.agg(F.sum(F.length("wrapper") + F.length("host"))).first()[0] or 0
    if size <= broadcast_bytes:
        return pages.join(F.broadcast(wrappers), "host", "left")
    shares = F.ceil(F.count(F.lit(1)) / F.lit(task_pages)).alias("shares")
    large = staged(pages.groupBy("host").agg(shares).where("shares > 1"), "large_hosts")
    large = broadcast_if_small(large, 1_000_000)
    share = F.coalesce(F.pmod(F.xxhash64("page_id", "url", "html"), "shares"), F.lit(0)).alias("share")
    split = pages.join(large, "host", "left").select(*pages.columns, share)
    copies = F.explode(F.sequence(F.lit(0).cast("bigint"), F.coalesce("shares", F.lit(1)) - 1)).alias("share")
    return split.join(wrappers.join(large, "host", "left").select("host", "wrapper", copies), ["host", "share"], "left")


def extract_main_text(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id``, ``url`` and ``text``, a row for each input row.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored. Null or empty html
    gives an empty text. Pages without a host, and hosts with one article only, are judged by the
    marks on their elements alone.
    """
    path = scratch_path(spark, "wrappers")
    hosted = pages.select("page_id", "url", "html", host_of("url").alias("host"))
    induce_wrappers(hosted).write.parquet(path)
    joined = with_wrappers(hosted, spark.read.parquet(path))

    @arrow_udf("string")
    def texts(html: pa.Array, wrapper: pa.Array) -> pa.Array:
        rows = zip(html.to_pylist(), wrapper.to_pylist(), strict=True)
        return pa.array([main_text(h or "", _known(w) if w else None) for h, w in rows], pa.string())

    return joined.select("page_id", "url", texts("html", "wrapper").alias("text"))
