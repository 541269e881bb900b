"""The main text of web pages.

Markup is stripped into lines, one per block of the page.  Over these lines,
the amount of text in a sliding window rises steeply where the article
begins and falls to nothing where it ends; what lies between is kept.  Parts
that the page itself marks as menus, adverts, comments and the like count as
empty lines and are never kept.  Elements that mark the main content bound it
if they hold most of the text; teasers of other articles don't.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import table_path

#: Lines that a window sums up, and the characters that make a surge.  Where
#: marked elements hold most of the text, any text in them is one.
WINDOW = 3
SURGE = 40

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|template|textarea|noscript|iframe|svg|select|title|object)\b[^>]*+(?<!/)>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:\"[^\"]*+\"|'[^']*+'|[^\"'>])*+|[^>]*+)>"
    r"|<[!?][^>]*+>",
    re.DOTALL | re.IGNORECASE,
)
_LONE = re.compile("<(?!!--)")
_NAMES = re.compile(r"""\b(?:class|id)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_HIDDEN = re.compile(
    r"""(?:^|\s)hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none"""
    r"""|role\s*=\s*["']?(?:navigation|banner|contentinfo|complementary|search|dialog|alert|menu)\b""",
    re.IGNORECASE,
)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

_INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q rp rt ruby s samp small span"
    " strike strong sub sup td th time tt u var wbr".split()
)
_EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that are closed by the next block, with or without an end tag.
_OPEN_ENDED = set("p li dt dd option".split())
_MAIN = {"article", "main"}
_FURNITURE = set("nav footer aside form button menu dialog head".split())
#: Words in a class or id that mark an element as something else than the article.
_FURNITURE_WORDS = set(
    "ad ads adsense advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright"
    " disqus footer gdpr menu modal nav navbar navigation newsletter notice notices pagination popup promo promotion recommended"
    " related replies share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
_HEADER_WORDS = {"header", "masthead"}
#: Of these, the words for what readers write, often more than the article.
_COMMENT_WORDS = set("comment comments disqus replies".split())
#: Elements that don't surround the article, unless their end tag is missing.
_NEVER_AROUND = _FURNITURE - {"form"} | {"header"}


def extract_text(page: str | None) -> str:
    """The main text, one line per block; empty if there is none."""
    lines = _lines(page or "")
    unlinked = [max(0, len(text) - linked) for text, linked, _ in lines]
    marked = sum(size for size, (_, _, inside) in zip(unlinked, lines, strict=True) if inside)
    if any(inside for _, _, inside in lines) and 2 * marked >= sum(unlinked):
        sizes = [len(text) if inside else 0 for text, _, inside in lines]
        lines = [(text if inside else "", linked, inside) for text, linked, inside in lines]
        surge = 1
    else:
        sizes = [len(text) if 2 * linked <= len(text) else 0 for text, linked, _ in lines]
        surge = SURGE if sum(sizes) >= SURGE else 1
    return "\n".join(text for first, last in _main_parts(sizes, surge) for text, _, _ in lines[first:last] if text)


def _main_parts(sizes: list[int], surge: int) -> Iterator[tuple[int, int]]:
    """The stretches of lines from a surge of the windows' sums to their next dive to 0."""
    first = None
    for k in range(len(sizes) + 1):
        window = sum(sizes[k : k + WINDOW])
        if first is None and window >= surge:
            first = k
        elif first is not None and window == 0:
            yield first, k
            first = None


def _lines(page: str) -> list[tuple[str, int, bool]]:
    """Text, characters in links, and whether it is marked as main, of each block."""
    lines: list[tuple[str, int, bool]] = []
    parts: list[str] = []
    linked = main = links = depth = at = 0
    skipped = None
    # What follows the last tag's end can't be a tag, and isn't searched for one.
    end = page.rfind(">") + 1
    page = page[:end] + _LONE.sub("&lt;", page[end:])
    tokens = list(_TOKEN.finditer(page))
    outline = _Outline(page, tokens)

    def end_line() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            lines.append((text, linked, main > 0))
        parts.clear()
        linked = 0

    for k, token in enumerate(tokens):
        if token.start() > at and not skipped:
            text = html.unescape(page[at : token.start()])
            parts.append(text)
            linked += len(text.strip()) if links else 0
        at = token.end()
        name = (token["name"] or "").lower()
        if not name:
            continue
        closing = bool(token["end"])
        block = name not in _INLINE
        if skipped in _OPEN_ENDED and block and not (closing and name != skipped and name in _OPEN_ENDED):
            skipped = None
            if closing:
                continue
        if skipped:
            if name == skipped and not token["attributes"].endswith("/"):
                depth += -1 if closing else 1
                skipped = skipped if depth else None
            continue
        if block:
            end_line()
        elif name in ("br", "td", "th"):
            parts.append(" ")
        if name == "a":
            links = 0 if closing else 1
        elif not closing and name not in _EMPTY and _is_furniture(name, token["attributes"], main) and not outline.surrounds_article(k):
            end_line()
            lines.append(("", 0, False))
            skipped, depth = name, 1
        elif name in _MAIN:
            main = max(0, main + (-1 if closing else 1))
    if not skipped:
        parts.append(html.unescape(page[at:]))
    end_line()
    return lines


class _Outline:
    """Where the elements of a page end, and how much text is in them."""

    def __init__(self, page: str, tokens: list[re.Match]):
        self._tokens = tokens
        self._ends = self._find_ends()
        #: Characters before each tag, but for those in links, menus and the like.
        self._before = [0]
        mains, articles = [], []
        at = size = links = skipped = 0
        for k, token in enumerate(tokens):
            if k >= skipped and not links:
                size += len(page[at : token.start()].strip())
            self._before.append(size)
            at = token.end()
            name = (token["name"] or "").lower()
            if name == "a":
                links = not token["end"]
            elif token["end"] or k < skipped:
                continue
            elif name in _NEVER_AROUND:
                skipped = self._ends[k] if self._ends[k] < len(tokens) else skipped
            elif name == "main":
                mains.append(k)
            elif name == "article" and not _names(token["attributes"]) & _COMMENT_WORDS:
                articles.append(k)
        self._total = size + (0 if links else len(page[at:].strip()))
        self._before.append(self._total)
        self._marked = mains + (articles if len(articles) == 1 else [])

    def _find_ends(self) -> list[int]:
        """For each start tag, the place of the tag that ends its element."""
        ends = [len(self._tokens)] * len(self._tokens)
        open_tags: dict[str, list[int]] = {}
        open_ended = None
        for k, token in enumerate(self._tokens):
            name = (token["name"] or "").lower()
            if not name or name in _EMPTY:
                continue
            if open_ended is not None and name not in _INLINE:
                ends[open_ended], open_ended = k, None
            if name in _OPEN_ENDED:
                open_ended = None if token["end"] else k
            elif token["attributes"].endswith("/"):
                continue
            elif not token["end"]:
                open_tags.setdefault(name, []).append(k)
            elif open_tags.get(name):
                ends[open_tags[name].pop()] = k
        return ends

    def surrounds_article(self, k: int) -> bool:
        """Whether the element that begins at tag ``k`` holds the article, or
        most of the page's text, whatever its name says."""
        token, end = self._tokens[k], self._ends[k]
        if any(k < marked < end for marked in self._marked):
            return True
        if token["name"].lower() in _NEVER_AROUND and end < len(self._tokens):
            return False
        own = self._before[end + 1] - self._before[k + 1]
        rest = self._total - own
        if _names(token["attributes"]) & _COMMENT_WORDS:
            return own > 0 and rest < SURGE
        # A long notice beside a short article is still a notice.
        beside = any(marked > end or self._ends[marked] < k for marked in self._marked)
        return own > (9 * rest if beside else rest)


def _names(attributes: str) -> set[str]:
    """The words in an element's class and id."""
    return {word.lower() for names in _NAMES.findall(attributes) for word in _WORDS.findall(names)}


def _is_furniture(name: str, attributes: str, main: int) -> bool:
    """Whether an element seems to hold something else than the article.  A
    header inside of the article is part of it, and what is marked as main
    content is not judged by its names."""
    if name in _FURNITURE or (name == "header" and not main):
        return True
    if not attributes or name in ("html", "body"):
        return False
    words = set() if name in _MAIN else _names(attributes)
    return bool(words & _FURNITURE_WORDS) or (not main and bool(words & _HEADER_WORDS)) or bool(_HIDDEN.search(attributes))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of the column ``html``.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by a line end.  A null or empty page, and one
    without text, gives an empty text.  An existing column ``text`` is replaced.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("text", pa.array([extract_text(page) for page in batch["html"].to_pylist()], pa.string()))

    pages = pages.drop("text").withColumn("html", F.col("html").cast("string"))
    return pages.mapInArrow(extract, pages.withColumn("text", F.lit("")).schema)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page of ``pages``."""
    texts = extract_main_text(spark.read.parquet(table_path(source_dir, "pages")))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
