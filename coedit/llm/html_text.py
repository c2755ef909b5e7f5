"""Main text of web pages by removing each site's template.

What a site repeats on its pages is not the article.  Every element subtree
is hashed by its text, menus and footers included, Spark counts on how many
pages of a host each hash occurs, and subtrees that recur on many pages of a
host are deleted.  What a site words anew on every page, or a host with few
pages, leaves no count to go by; there the markup decides that says what it
is (navigation, forms, adverts, comments and the like).

Tags are read as browsers read them, in time linear in the page's length.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coedit.llm.common import free_names
from coedit.sources.tables import cut_lineage

MIN_PAGES = 10
# Low, as each section or design of a large host has a template of its own.
MIN_SHARE = 0.02

# A quote opens a value only after "=".  What is not closed runs to the end of the page, so no
# attempt to match is ever given up after a long way.
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(?:[!?]|/(?![a-zA-Z]))[^>]*>?
                        |<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"|'[^']*'|[^\s>]*))*+)>?""",
                    re.S | re.X)
_HINTS = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_NAME_PARTS = re.compile(r"[-_]+|(?<=[a-z])(?=[A-Z])")
_RAW = {"script", "style", "textarea", "title", "iframe", "xmp"}
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark "
              "q s samp small span strike strong sub sup time tt u var".split())
_DROPPED = set("head nav footer aside button select menu dialog object canvas audio video "
               "noscript template svg".split())
# Classes, ids and roles that mark what is not the article, alone or with words for a place or part.
_DROPPED_HINTS = set("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments "
                     "complementary contentinfo cookie cookies disqus footer menu nav navbar navigation "
                     "newsletter notice popup promo related share sidebar social sponsored "
                     "subscribe".split())
_PART_WORDS = set("area article bar block body bottom box buttons container form global item items left "
                  "links list main page panel post primary right secondary section site slot thread "
                  "top unit widget wrap wrapper".split())
_MAIN = {"article", "main"}
_HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
# An element that one of these follows has ended, if its end tag is left out.
_SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
             "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_PRIME = (1 << 61) - 1
_BASE = 0x1F3D5B79A2C4E687


@lru_cache(1 << 14)
def _speaks_against(name: str) -> bool:
    """Whether a class, id or role names what is not the article: ``comment-list``, not ``no-comments``."""
    if name.lower() in _DROPPED_HINTS:
        return True
    parts = [p.lower() for p in _NAME_PARTS.split(name) if p and not p.isdigit()]
    return (not _DROPPED_HINTS.isdisjoint(parts)
            and all(p in _DROPPED_HINTS or p in _PART_WORDS for p in parts))


def _is_hinted(tag: str, attributes: str) -> bool:
    """Whether a class, id or role says that the element is not the article."""
    if not attributes or tag in _MAIN or tag in ("html", "body"):
        return False
    # The id of a heading names its section.
    return any(_speaks_against(word) for name, value in _HINTS.findall(attributes)
               if tag not in _HEADINGS or name.lower() != "id"
               for word in value.strip("\"'").split())


class _Element(NamedTuple):
    tag: str
    first: int
    # Inside what never holds the article, such as a menu.
    dropped: bool
    # The number of the outermost article or main element around it, 0 for none.
    main: int
    # How many elements inside would show that this one is a frame around the article, counted
    # from the start of the page; -1 if nothing speaks against it.
    frames: int


def _covered(ranges: list[tuple[int, int]], size: int) -> list[bool]:
    """Which of ``size`` places lie in any of the ranges."""
    steps = [0] * (size + 1)
    for first, last in ranges:
        steps[first] += 1
        steps[last] -= 1
    return [depth > 0 for depth in accumulate(steps[:size])]


class _Page:
    """Text blocks of a page and the subtrees over them, from one pass over its tags."""

    def __init__(self, source: str):
        self.blocks: list[str] = []
        self.in_main: list[int] = []
        # (hash, first block, end) of every element with text.
        self.subtrees: list[tuple[int, int, int]] = []
        # Hashes of the first blocks together, so that a subtree's hash takes no pass over its text.
        self.hashed, self.powers = [0], [1]
        # Blocks of elements whose markup says that they are not the article.
        self.unwanted: list[tuple[int, int]] = []
        self.open = [_Element("", 0, False, 0, -1)]
        self.open_tags = Counter([""])
        self.mains = self.titles = 0
        self.parts: list[str] = []
        at = 0
        while found := _TOKEN.search(source, at):
            self.parts.append(source[at:found.start()])
            at = found.end()
            if not found[2]:
                continue
            tag = found[2].lower()
            if found[1]:
                self._end(tag)
            elif tag in _RAW:
                end = re.compile(rf"</{tag}(?![^\s/>])[^>]*>?", re.I).search(source, at)
                at = end.end() if end else len(source)
            elif tag == "br":
                self.parts.append(" ")
            elif tag not in _VOID and not (tag == "svg" and found[3].endswith("/")):
                self._start(tag, found[3])
        self.parts.append(source[at:])
        while self.open:
            self._close()
        self.is_unwanted = _covered(self.unwanted, len(self.blocks))

    def _flush(self) -> None:
        text = " ".join(html.unescape("".join(self.parts)).split())
        self.parts = []
        if text:
            self.blocks.append(text)
            self.in_main.append(self.open[-1].main)
            digest = xxhash.xxh64_intdigest(text.encode("utf-8", "replace"))
            self.hashed.append((self.hashed[-1] * _BASE + digest) % _PRIME)
            self.powers.append(self.powers[-1] * _BASE % _PRIME)

    def _start(self, tag: str, attributes: str) -> None:
        hinted = _is_hinted(tag, attributes)
        # Inside an element of its own name, an inline element counts, so that its end tag is its own.
        if tag in _INLINE and not hinted and not self.open_tags[tag]:
            return
        self._flush()
        closes = _SIBLINGS.get(tag, set()) | {"p"}
        while self.open[-1].tag in closes or self.open[-1].tag == "head" and tag not in _DROPPED:
            self._close()
        around = self.open[-1]
        dropped = around.dropped or tag in _DROPPED or tag == "header" and not around.main
        if tag in _MAIN and not dropped:
            self.mains += 1
        self.titles += tag == "h1"
        frames = (self.mains + self.titles if tag == "form" else self.mains if hinted else -1)
        main = around.main or (self.mains if tag in _MAIN and not dropped else 0)
        self.open.append(_Element(tag, len(self.blocks), dropped, main, frames))
        self.open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if self.open_tags[tag]:
            while self.open[-1].tag != tag:
                self._close()
            self._close()

    def _close(self) -> None:
        self._flush()
        tag, first, dropped, _, frames = self.open.pop()
        self.open_tags[tag] -= 1
        last = len(self.blocks)
        if not tag or last == first:
            return
        # What has an article inside is a frame around it, whatever its name; so is a form
        # around the page's title.
        inside = self.mains + self.titles if tag == "form" else self.mains
        if dropped or frames == inside:
            self.unwanted.append((first, last))
        whole = (self.hashed[last] - self.hashed[first] * self.powers[last - first]) % _PRIME
        self.subtrees.append((whole, first, last))


def subtree_hashes(source: str | None) -> list[int]:
    """The hash of a page's wanted text, then those of its subtrees with text outside the article."""
    page = _Page(source or "")
    wanted = "\n".join(b for b, unwanted in zip(page.blocks, page.is_unwanted) if not unwanted)
    outside = [0, *accumulate(not main for main in page.in_main)]
    return [xxhash.xxh64_intdigest(wanted.encode("utf-8", "replace")) >> 1,
            *sorted({h for h, first, last in page.subtrees if outside[last] > outside[first]})]


def main_text(source: str | None, template: set[int]) -> str:
    """Blocks of the main content, one a line, without subtrees in ``template``.

    What is inside an article or main element is never template.  Where one
    such element holds most of the text, what is outside them is left out.
    """
    page = _Page(source or "")
    recurs = _covered([(first, last) for h, first, last in page.subtrees if h in template],
                      len(page.blocks))
    kept = [(block, main) for block, main, unwanted, template_text
            in zip(page.blocks, page.in_main, page.is_unwanted, recurs)
            if not unwanted and (main or not template_text)]
    sizes = Counter()
    for block, main in kept:
        sizes[main] += len(block)
    only_main = any(2 * size > sizes.total() for main, size in sizes.items() if main)
    return "\n".join(block for block, main in kept if main or not only_main)


def extract_text(pages: DataFrame, page: str = "html", url: str = "url", name: str = "text",
                 min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """Adds ``name``: the main text of every page, empty if there is none.

    A subtree belongs to a host's template if it occurs on at least
    ``min_pages`` of its pages and on ``min_share`` of them all, so a host has
    few template subtrees however many pages it has.  Pages of a host with the
    same text, such as print views, count once.  Pages without a readable
    address count as one host.  A column called ``name`` is replaced.
    """

    @F.pandas_udf("array<long>")
    def hashes(sources: pd.Series) -> pd.Series:
        return pd.Series([subtree_hashes(s) for s in sources], dtype=object)

    @F.pandas_udf("string")
    def texts(sources: pd.Series, templates: pd.Series) -> pd.Series:
        return pd.Series([main_text(s, set() if t is None else set(t))
                          for s, t in zip(sources, templates)], dtype=object)

    host, found, template = free_names(pages, "host", "template_host", "template")
    hosted = pages.withColumn(host, F.lower(F.coalesce(F.try_parse_url(F.col(url), F.lit("HOST")),
                                                       F.lit(""))))
    # Equal texts in different markup differ in their subtrees; the least list stands for them.
    distinct = cut_lineage(
        hosted.select(host, hashes(F.col(page)).alias("subtrees"))
        .groupBy(host, F.col("subtrees")[0].alias("whole")).agg(F.min("subtrees").alias("subtrees")),
        "page-subtrees")
    sizes = distinct.groupBy(host).agg(F.count(F.lit(1)).alias("pages"))
    counted = (distinct.select(host, F.explode(F.slice("subtrees", 2, F.size("subtrees"))).alias("subtree"))
               .groupBy(host, "subtree").agg(F.count(F.lit(1)).alias("n"))
               .where(F.col("n") >= min_pages))
    templates = cut_lineage(
        counted.join(sizes, host).where(F.col("n") >= min_share * F.col("pages"))
        .groupBy(F.col(host).alias(found)).agg(F.collect_list("subtree").alias(template)),
        "templates")
    joined = hosted.join(templates, F.col(host) == F.col(found), "left")
    return joined.withColumn(name, texts(F.col(page), F.col(template))).drop(host, found, template)
