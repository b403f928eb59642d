"""Extract the main text of web pages.

What a site repeats is not the page's own text: the subtrees of every page are hashed, Spark
counts for each host on how many different pages each one stands, and those that stand on many
are cut out. Elements that never hold main text go in any case: scripts, menus, adverts, forms,
comments and the like. Where a page marks its main part or article, only that counts, and an
article's paragraphs stay even if other pages repeat them.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.session import checkpoint_dir

#: A subtree is a site's template if it stands on so many of a host's different pages
MIN_PAGES = 5
#: and on such a share of them,
MIN_SHARE = 0.05
#: or on so many pages, however many the host has. A few near copies of a page make no template.
MANY_PAGES = 20

_TAG_START = re.compile(r"<(?=[a-zA-Z/!?])")
_COMMENT = re.compile(r"<!--.*?(?:-->|\Z)", re.S)
_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)?+([^>]*+)>")
# A quoted value may hold a tag's end. It follows an equals sign, and nothing adjoins its second quote.
_QUOTING_TAG = re.compile(r"<()([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:(?:\"[^\"]*+\"|'[^']*+')(?=[\s/>]))?+)*+)>")
# For hashes of runs of pieces.
_MODULUS, _BASE = (1 << 61) - 1, 0x1D8E4E27C47D124F

_ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)

# Elements by what they do.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style textarea title noscript template iframe svg".split())
_TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote td th tr caption figcaption".split())
_BLOCKS = _TEXT_BLOCKS | frozenset(
    "address article aside body center details dialog div dl fieldset figure footer form header hr "
    "html main menu nav ol section summary table tbody tfoot thead ul head".split())
_ITEMS = frozenset("li dt dd tr td th".split())
_NEVER_TEXT = frozenset("head nav aside footer form menu dialog button select label".split())
#: Whole names in a class, id or role of elements with no main text, unless they hold the article.
_SIDE_NAMES = frozenset(
    "ad ad-banner ad-container ad-slot ad-unit ads adsbygoogle advert advertisement adverts banner breadcrumb "
    "breadcrumbs complementary contentinfo cookie cookie-banner cookie-consent cookie-notice cookies consent "
    "footer header main-menu main-navigation masthead menu nav nav-links nav-menu navbar navigation newsletter "
    "notice notices pager pagination popup post-navigation search share share-buttons sharing sidebar signup "
    "site-footer site-header site-navigation social social-links social-share subscribe toolbar widget".split())
#: Names of elements whose articles are not the page's own, such as readers' comments.
_OTHERS_NAMES = frozenset(
    "comment comment-list comment-respond comments comments-area disqus disqus_thread promo related "
    "related-posts respond sponsored".split())
_ARTICLE_NAMES = frozenset("article article-body article-content articlebody".split())
_MAIN_NAMES = _ARTICLE_NAMES | {"main", "main-content"}


@dataclass
class _Element:
    tag: str
    begins: int
    dropped: bool
    aside: int
    main: bool
    article: bool


@dataclass
class Page:
    """Texts of a page in order, None between blocks, and what is known of its subtrees."""

    pieces: list[str | None] = field(default_factory=list)
    #: Of each piece: dropped in any case; how many elements named as no main text are around it;
    #: part of a main part or article marked inside all of these.
    dropped: list[bool] = field(default_factory=list)
    aside: list[int] = field(default_factory=list)
    main: list[bool] = field(default_factory=list)
    #: First piece, end and hash of every subtree that may be a template.
    subtrees: list[tuple[int, int, int]] = field(default_factory=list)

    def kept(self) -> list[bool]:
        """Which pieces are main text if no subtree is a template."""
        places = list(zip(self.aside, self.main, strict=True))
        lengths = {(0, False): 0}
        for piece, dropped, place in zip(self.pieces, self.dropped, places, strict=True):
            if piece and not dropped and not piece.isspace() and (place[1] or not place[0]):
                lengths[place] = lengths.get(place, 0) + len(piece)
        # An article inside a side element is the page's own if it is longer than the text outside.
        chosen = (0, True) if (0, True) in lengths else max(lengths, key=lengths.__getitem__)
        return [not d and place == chosen for d, place in zip(self.dropped, places, strict=True)]

    def removable(self) -> set[int]:
        """Subtrees that hold main text."""
        held = [0, *accumulate(k and bool(p) and not p.isspace()
                               for p, k in zip(self.pieces, self.kept(), strict=True))]
        return {value for begin, end, value in self.subtrees if held[end] > held[begin]}

    def texts(self, templates: frozenset[int] = frozenset()) -> str:
        """The main text without the given subtrees."""
        keep = self.kept()
        # From the page's end on, outer subtrees come before those inside them, which are passed over.
        cut = len(keep)
        for begin, end, value in reversed(self.subtrees):
            if value in templates and begin < cut:
                keep[begin:end] = [False] * (end - begin)
                cut = begin
        return " ".join("".join(" " if piece is None else piece for piece, kept in zip(self.pieces, keep, strict=True)
                                if piece is None or kept).split())


def _names(attributes: str) -> set[str]:
    """Names in an element's class, id and role."""
    return {name for _, value in _ATTRIBUTE.findall(attributes) for name in value.strip("\"'").lower().split()}


def parse(source: str) -> Page:
    """Read a page, however broken its markup."""
    page, stack, at = Page(), [_Element("", 0, False, 0, False, False)], 0
    opened: Counter[str] = Counter()
    # Up to each piece: the hash of all before it, their number, and how many hold text.
    sums, sizes, filled = [0], [0], [0]
    last_end, quoting = source.rfind(">"), True

    def add(piece: str | None) -> None:
        words = piece and " ".join(piece.split())
        if piece is None or words:
            value = xxhash.xxh3_64_intdigest(words.encode("utf-8", "replace")) if words else 1
            sums.append((sums[-1] * _BASE + value) % _MODULUS)
            sizes.append(sizes[-1] + 1)
        else:
            sums.append(sums[-1])
            sizes.append(sizes[-1])
        filled.append(filled[-1] + bool(words))
        page.pieces.append(piece)
        page.dropped.append(stack[-1].dropped)
        page.aside.append(stack[-1].aside)
        page.main.append(stack[-1].main)

    def close(depth: int) -> None:
        while len(stack) > depth:
            element = stack.pop()
            opened[element.tag] -= 1
            # Paragraphs of an article stay, whoever else has them.
            if element.tag in _BLOCKS and not (element.article and element.tag in _TEXT_BLOCKS) and (
                    element.tag not in ("html", "body", "main", "article")):
                begin, end = element.begins, len(page.pieces)
                if filled[end] > filled[begin]:
                    size = sizes[end] - sizes[begin]
                    inside = (sums[end] - sums[begin] * pow(_BASE, size, _MODULUS)) % _MODULUS
                    value = xxhash.xxh3_64_intdigest(f"{element.tag} {size} {inside}")
                    page.subtrees.append((begin, end, value - (1 << 63)))
            if element.tag in _BLOCKS:
                add(None)

    while True:
        start = _TAG_START.search(source, at)
        if text := source[at:start.start() if start else len(source)]:
            add(html.unescape(text))
        if not start:
            break
        at = start.start()
        if source.startswith("<!--", at):
            at = _COMMENT.match(source, at).end()
            continue
        if at > last_end:  # the page breaks off inside a tag
            break
        found = _QUOTING_TAG.match(source, at) if quoting else None
        if not found:
            # A quote that hides every later end of a tag is a slip; from then on quotes mean nothing.
            quoting = quoting and source[at + 1] in "/!?"
            found = _TAG.match(source, at)
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if found[1]:
            if opened[tag]:
                close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag))
            continue
        if tag in _RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(source, at)
            at = end.end() if end else len(source)
            continue
        if tag in _BLOCKS:
            # A new block ends an open paragraph, a new item the item before it.
            item = tag in _ITEMS
            for i in range(len(stack) - 1, 0, -1) if opened["p"] or item and opened[tag] else ():
                if stack[i].tag == "p" or item and stack[i].tag == tag:
                    close(i)
                    break
                if stack[i].tag in _BLOCKS:
                    break
            add(None)
        elif tag == "br":
            add(None)
        if tag in _VOID or found[3].endswith("/") and tag not in _BLOCKS:
            continue
        above, names = stack[-1], _names(found[3]) if "=" in found[3] else set()
        article = tag == "article" or bool(names & _ARTICLE_NAMES)
        main = tag in ("article", "main") or bool(names & _MAIN_NAMES)
        named = tag not in ("html", "body", "article", "main")
        dropped = (tag in _NEVER_TEXT or tag == "header" and not above.main
                   or named and bool(names & _OTHERS_NAMES) or "hidden" in found[3].split())
        side = named and not main and bool(names & _SIDE_NAMES)
        opened[tag] += 1
        stack.append(_Element(tag, len(page.pieces), above.dropped or dropped, above.aside + side,
                              main or above.main and not side, article or above.article and not side))
    close(1)
    return page


def _keyed(pages: DataFrame) -> DataFrame:
    """Adds each page's host, and a key that pages with the same host and html share."""
    host = F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1)
    return (pages.withColumn("_host", F.coalesce(F.lower(host), F.lit("")))
            .withColumn("_page", F.md5(F.concat("_host", F.lit("\n"), "html"))))


def site_templates(pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE,
                   many_pages: int = MANY_PAGES) -> DataFrame:
    """Rows of (host, subtree): hashes of the subtrees that many pages of a host share.

    Pages with the same main text count once, so a page's copies don't make it a template.
    """
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, values, texts = [], [], []
            for host, source in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                page = parse(source)
                text = int.from_bytes(hashlib.blake2b(page.texts().encode("utf-8", "replace"),
                                                      digest_size=8).digest(), "little", signed=True)
                found = {value for _, _, value in page.subtrees} | {None}  # None stands for the page
                hosts += [host] * len(found)
                texts += [text] * len(found)
                values += found
            yield pa.RecordBatch.from_arrays(
                [pa.array(hosts, pa.string()), pa.array(values, pa.int64()), pa.array(texts, pa.int64())],
                names=["host", "subtree", "page"])

    checkpoint_dir(pages.sparkSession)
    # Kept, as it is read twice and small: most subtrees stand on one page.
    seen = (_keyed(pages).where("html is not null").select("_host", "html")
            .mapInArrow(hashes, "host string, subtree long, page long").distinct()
            .groupBy("host", "subtree").agg(F.count("*").alias("n")).where(F.col("n") >= min_pages).checkpoint())
    sizes = seen.where("subtree is null").select("host", F.col("n").alias("pages"))
    return (seen.where("subtree is not null").join(sizes, "host")
            .where(F.col("n") >= F.least(F.lit(many_pages), min_share * F.col("pages")))
            .select("host", "subtree"))


def _page_templates(pages: DataFrame) -> DataFrame:
    """Rows of (_of, _templates): the templates in the main text of the pages with a key."""
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [parse(source).removable() for source in batch.column("html").to_pylist()]
            rows = pa.array([i for i, values in enumerate(found) for _ in values], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("_page").take(rows), batch.column("_host").take(rows),
                 pa.array([value for values in found for value in values], pa.int64())],
                names=["_of", "host", "subtree"])

    return (_keyed(pages).where("html is not null").select("_page", "_host", "html")
            .mapInArrow(hashes, "_of string, host string, subtree long")
            .join(site_templates(pages), ["host", "subtree"])
            .groupBy("_of").agg(F.collect_set("subtree").alias("_templates")))


def extract_text(pages: DataFrame) -> DataFrame:
    """The pages' columns plus ``text``: blocks in page order, joined by one space.

    Character references are decoded and white space becomes one space. A null html gives an
    empty text; pages with a null or odd url form a host of their own; repeated rows give the
    same text; existing ``text`` columns are replaced.
    """
    kept = _keyed(pages.drop("text", "_host", "_page", "_of", "_templates"))
    joined = kept.join(_page_templates(pages), F.col("_page") == F.col("_of"), "left").drop("_of", "_host", "_page")
    names = [c for c in joined.columns if c not in ("_templates",)]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [parse(source or "").texts(frozenset(found or ())) for source, found in zip(
                batch.column("html").to_pylist(), batch.column("_templates").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(texts, pa.string())],
                                             names=[*names, "text"])

    return joined.mapInArrow(extract, joined.drop("_templates").schema.add("text", "string"))
