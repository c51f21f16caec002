"""Main text of web pages, judged by what the pages of a host have in common.

1. A page is cut into *blocks*, the text directly in one container. A block's
   place is the path of enclosing containers with their classes.
2. Menus, headers, footers, adverts, forms, comments and the like are left out,
   which their elements' names tell. A name does not count against an element
   that wraps the page's own text, such as a layout ``has-sidebar`` or a form
   around the whole body.
3. The other blocks are compared over the host. A block whose text stands in the
   same place on nearly all of its pages is furniture, and so is a list of links
   where nearly all pages have one, or where the place mostly holds links.
   Repeated containers are told apart by their text, so a menu and a copyright
   line are found among equal ``div`` elements. Pages with the same fullest block
   are copies of one article and count once, so copies do not make it furniture.

A page's text is what stands in the remaining blocks; if some of them lie in an
``article`` or ``main`` element, only those. Hosts with too few pages to compare
are judged by name alone.
"""

from __future__ import annotations

import html
import re
from collections.abc import Container, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.llm.url_filter import host_and_path
from cohortline.operators.joins import materialize
from cohortline.plans.common import load

MIN_PAGES = 3
NEARLY_ALL = 0.9
LINK_SHARE = 0.5
# An element named like furniture wraps the page's own text if it holds this many times the text outside such elements.
WRAPPER_SHARE = 4
# What a place holds, other than the digest of a text.
LINKS, ANYTHING = -1, -2

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
# Elements that hold text of the page without giving it structure.
CONTENT = INLINE | frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd ul ol dl blockquote pre figure figcaption table thead tbody tfoot tr td th caption".split()
)
OPAQUE = "script|style|textarea|title|noscript|iframe|template|svg|xmp"
LEFT_OUT = frozenset(
    "head nav menu header footer aside form dialog button select option fieldset object canvas audio video".split()
)
MAIN = frozenset(["article", "main"])
# Words in class, id and role that name something other than the article.
LEFT_OUT_WORDS = frozenset(
    "ad ads adv banner nav menu header footer aside form dialog search login share social related widget notice alert "
    "popup modal promo reply replies toolbar pager pagination signup subscribe subscription consent gdpr masthead "
    "complementary contentinfo navigation outbrain taboola disqus tags toc".split()
)
LEFT_OUT_STEMS = ("advert", "sponsor", "cookie", "comment", "sidebar", "newsletter", "breadcrumb", "navbar", "footer")

_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<opaque>{OPAQUE})\b[^>]*>.*?(?:</(?P=opaque)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# An open element of the first kind ends where one of the second kind starts.
_ENDED_BY = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "tr": ("tr",),
    "td": ("td", "th", "tr"),
    "th": ("td", "th", "tr"),
}
_GROUPS = ("ul", "ol", "dl", "table")


@dataclass(slots=True, eq=False)
class _Mark:
    """An element named like furniture, with the length of the unlinked text that no mark inside it covers."""

    around: _Mark | None
    certain: bool
    wraps_main: bool = False
    size: int = 0
    left_out: bool = True


@dataclass(slots=True, eq=False)
class Block:
    """Text directly in one container of a page."""

    path: str
    container: bool
    in_main: bool
    mark: _Mark | None
    texts: list[str] = field(default_factory=list)
    size: int = 0
    linked: int = 0

    @property
    def left_out(self) -> bool:
        mark = self.mark
        while mark and not mark.left_out:
            mark = mark.around
        return mark is not None

    @property
    def is_links(self) -> bool:
        return self.container and self.linked > 0 and self.linked >= LINK_SHARE * self.size

    @property
    def digest(self) -> int:
        return xxhash.xxh64_intdigest(" ".join("".join(self.texts).split()).encode("utf-8", "replace")) >> 1


@dataclass(slots=True)
class _Element:
    name: str
    block: Block
    in_link: bool


def _describe(name: str, attributes: str) -> tuple[str, bool]:
    """An element's name with its classes, and whether they name something to leave out."""
    names = " ".join("".join(m) for m in _NAMES.findall(attributes)) if attributes else ""
    words = [w.lower() for w in _NAME_WORD.findall(names)]
    left_out = name in LEFT_OUT or any(w in LEFT_OUT_WORDS or w.startswith(LEFT_OUT_STEMS) for w in words)
    return (f"{name}.{names}" if names else name), left_out and name not in ("html", "body")


def _end_open_item(stack: list[_Element], starting: str) -> None:
    """Close a paragraph, list item or cell that the starting element ends."""
    for i in range(len(stack) - 1, 0, -1):
        name = stack[i].name
        if name == "p" or starting in _ENDED_BY.get(name, ()):
            del stack[i:]
            return
        if name not in CONTENT or name in _GROUPS:
            return


def _spare_wrappers(blocks: list[Block], marks: list[_Mark]) -> None:
    """Lift the marks of elements that hold most of the page's own text, largest first."""
    free = 0
    has_main = False
    for block in blocks:
        if block.mark:
            block.mark.size += block.size - block.linked
        else:
            free += block.size - block.linked
            has_main |= block.in_main
    for wraps_main in (True, False):
        open_marks = [m for m in marks if not m.certain and m.wraps_main == wraps_main]
        while open_marks and (wraps_main or not has_main):
            mark = max(open_marks, key=lambda m: m.size)
            if mark.size <= free * (1 if wraps_main else WRAPPER_SHARE):
                break
            mark.left_out = False
            open_marks.remove(mark)
            if mark.around:
                mark.around.size += mark.size
            else:
                free += mark.size


def page_blocks(page: str) -> tuple[list[Block], list[tuple[Block, str]]]:
    """The page's blocks, and its text in order, each piece with its block; a line feed marks block edges.

    Unclosed elements end with the element around them, as browsers have it.
    """
    blocks = [Block("", True, False, None)]
    marks: list[_Mark] = []
    pieces: list[tuple[Block, str]] = []
    stack = [_Element("", blocks[0], False)]

    def add(text: str) -> None:
        element = stack[-1]
        block, size = element.block, len(text.strip())
        block.texts.append(text)
        block.size += size
        if element.in_link:
            block.linked += size
        pieces.append((block, text))

    at = 0
    for tag in _MARKUP.finditer(page):
        if tag.start() > at:
            add(html.unescape(page[at : tag.start()]))
        at = tag.end()
        name = (tag["name"] or "").lower()
        if name not in INLINE and (name or tag["opaque"]):
            add("\n")
        if not name:
            continue
        if tag["close"]:
            open_at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].name == name), 0)
            if open_at:
                del stack[open_at:]
            continue
        if name in VOID:
            continue
        if name not in INLINE:
            _end_open_item(stack, name)
        around = stack[-1]
        block = around.block
        described, left_out = _describe(name, tag["attributes"])
        mark = block.mark
        if left_out and not (mark and mark.certain):
            mark = _Mark(mark, name in LEFT_OUT and name != "form")
            marks.append(mark)
        if name in MAIN or name == "h1":
            wrapper = mark
            while wrapper and not wrapper.wraps_main:
                wrapper.wraps_main = True
                wrapper = wrapper.around
        if name not in CONTENT or mark is not block.mark or (described != name and name not in INLINE):
            block = Block(f"{block.path}/{described}", name not in CONTENT or name in _GROUPS, block.in_main or name in MAIN, mark)
            blocks.append(block)
        stack.append(_Element(name, block, around.in_link or name == "a"))
    if at < len(page):
        add(html.unescape(page[at:]))
    _spare_wrappers(blocks, marks)
    return blocks, pieces


def _fullest(blocks: list[Block]) -> Block | None:
    """The block with most unlinked text, of those not left out by name."""
    own = [b for b in blocks if b.size > b.linked and not b.left_out]
    return max(own, key=lambda b: b.size - b.linked, default=None)


def main_text(page: str | None, furniture: Container[tuple[str, int]] = ()) -> str:
    """The article of a page, given its host's furniture as places with what they hold.

    White space inside blocks is one space, and blocks are joined by one space.
    """
    blocks, pieces = page_blocks(page or "")
    fullest = _fullest(blocks) if furniture else None

    def is_kept(block: Block) -> bool:
        if block.left_out:
            return False
        if not furniture or block.in_main or not block.size:
            return True
        if block.is_links and block is not fullest and (block.path, LINKS) in furniture:
            return False
        return (block.path, block.digest) not in furniture

    kept = {b for b in blocks if is_kept(b)}
    if any(b.in_main for b in kept):
        kept = {b for b in kept if b.in_main}
    return " ".join("".join(t for b, t in pieces if b in kept).split())


_PLACES = "host string, path string, holds bigint, article bigint, occurrences int, characters bigint, linked bigint"


def page_places(pages: DataFrame) -> DataFrame:
    """For rows ``(host, html)``, what each place of a page holds: a text's digest, ``LINKS``, and ``ANYTHING`` for all of it.

    ``article`` is the digest of the page's fullest block. A row without a path
    stands for the page. Blocks that the host has no say in are left out.
    """

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [("host", pa.string()), ("path", pa.string()), ("holds", pa.int64()), ("article", pa.int64())]
            + [("occurrences", pa.int32()), ("characters", pa.int64()), ("linked", pa.int64())]
        )
        for batch in batches:
            rows = []
            for host, page in zip(batch.column("host").to_pylist(), batch.column("html")):
                blocks, _ = page_blocks(page.as_py() or "")
                fullest = _fullest(blocks)
                if fullest is None:
                    continue
                article = fullest.digest
                rows.append((host, None, ANYTHING, article, 1, 0, 0))
                held: dict[tuple[str, int], list[int]] = {}
                for block in blocks:
                    if block.size and not block.in_main and not block.left_out:
                        for holds in (block.digest, ANYTHING, *([LINKS] if block.is_links else [])):
                            sums = held.setdefault((block.path, holds), [0, 0, 0])
                            sums[0] += 1
                            sums[1] += block.size
                            sums[2] += block.linked
                rows += [(host, path, holds, article, *sums) for (path, holds), sums in held.items()]
            columns = zip(*rows) if rows else [[]] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return pages.select("host", "html").mapInArrow(places, _PLACES)


def host_furniture(pages: DataFrame) -> DataFrame:
    """``host, furniture``: the places of each host that hold furniture, as an array of ``path, holds``."""
    common = materialize(
        page_places(pages)
        .groupBy("host", "path", "holds")
        .agg(
            F.count_distinct("article").alias("articles"),
            F.max("occurrences").alias("most"),
            F.sum("characters").alias("characters"),
            F.sum("linked").alias("linked"),
        )
        .where(F.col("articles") >= MIN_PAGES)
    )
    hosts = common.where(F.col("path").isNull()).select("host", F.col("articles").alias("all_articles"))
    mostly_links = (F.col("most") == 1) & (F.col("linked") >= LINK_SHARE * F.col("characters"))
    on_nearly_all = F.col("articles") >= NEARLY_ALL * F.col("all_articles")
    return (
        common.where(F.col("path").isNotNull())
        .join(hosts, "host")
        .where(F.when(F.col("holds") == ANYTHING, mostly_links).otherwise(on_nearly_all))
        .select("host", "path", F.when(F.col("holds") == ANYTHING, LINKS).otherwise(F.col("holds")).alias("holds"))
        .groupBy("host")
        .agg(F.collect_set(F.struct("path", "holds")).alias("furniture"))
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Each row of ``pages`` as ``row`` with ``text``, the main text of its ``html``.

    ``url`` names the host; pages without one share the host ``''``. Null and
    empty pages, and pages without an article, have the empty text. Repeated
    rows each get their text. Nothing is cut from long pages.
    """
    host, _ = host_and_path(F.col("url"))
    furniture = materialize(host_furniture(pages.select(host.alias("host"), "html")))
    rows = pages.select(
        F.struct(*[pages[f"`{c}`"] for c in pages.columns if c != "html"]).alias("row"), host.alias("host"), "html"
    )
    joined = rows.join(furniture, "host", "left").select("row", "html", "furniture")

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                main_text(page.as_py(), {(place["path"], place["holds"]) for place in places.as_py() or ()})
                for page, places in zip(batch.column("html"), batch.column("furniture"))
            ]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(found, pa.string())], names=["row", "text"])

    return joined.mapInArrow(texts, joined.select("row", F.lit("").alias("text")).schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every crawled page, and its length in characters."""
    pages = load(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("row.page_id", "row.url", "text", F.length("text").cast("bigint").alias("n_chars"))
