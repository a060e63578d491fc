"""Main text of web pages, by removing what a site repeats.

A page is cut into blocks of text. Markup that names its purpose decides first: menus,
footers, sidebars, adverts, notices, forms, comments and code are left out. This leaves text of
unknown purpose outside of marked articles. There, every element is hashed with all it holds, and Spark
counts on how many different pages of its host each one stands. Elements that stand on a good
share of them are the site's template and go, with everything in them. A page served under
several addresses counts once, and a share does not fall as more pages are collected. Where marked
articles hold most of the text that is left, only they stay; a mere teaser does not decide.

Pages are read twice, for the hashes and for the text. So only hashes are shuffled, and no text
is stored in between.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from itertools import accumulate
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.shared import in_batches, stored
from reviewlens.sources.tables import table_path

TEMPLATE_PAGES = 10  # least number of different pages of one host that share an element of its template
TEMPLATE_SHARE = 0.3  # and their least share of the host's different pages

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/][^>]*>?|<[a-zA-Z][^<>]*(?:>|\Z)", re.S)
_NAMED = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_HIDDEN = frozenset("script style noscript template textarea title iframe svg object select".split())
_ASIDE = frozenset("nav footer aside button menu dialog".split())
_BLOCK = frozenset("""address article aside blockquote body dd details div dl dt fieldset figcaption figure
 footer form h1 h2 h3 h4 h5 h6 head header hr html li main nav ol p pre section summary table tbody td tfoot
 th thead tr ul""".split())
_CLOSES_P = _BLOCK - {"td", "th", "tr", "tbody", "thead", "tfoot"}
_KEPT = frozenset("html body main article h1 h2 h3 h4 h5 h6".split())  # whatever their names say
# A class, id or role with one of these as its main word is not the article's own text.
_OTHER = frozenset("""ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments
 consent cookie cookies disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice popup
 promo related share sharing sidebar social sponsor sponsored subscribe""".split())
# The main word is the last one that is none of these: that of "comment-body" is "comment", and that
# of "related-work" is "work".
_BESIDE = frozenset("""area bar block body bottom box button buttons container content form inner item items left
 link links list main outer post posts respond right section signup site slot text top unit widget wrap wrapper
 x""".split())
_TURNED = frozenset("has have hide no not show with without".split())  # "with-sidebar" is no sidebar
_TITLED = frozenset("article chapter entry post section story".split())  # the header of one of these is its title

_PRIME = (1 << 61) - 1
_BASE = 0x1F3D5B79A6C8E24


def _names_other(name: str) -> bool:
    words = [w for w in re.split(r"[\W\d_]+", name) if w]
    while words and words[-1] in _BESIDE:
        words.pop()
    return bool(words) and words[-1] in _OTHER and not _TURNED & set(words) and not (
        words[-1] == "header" and _TITLED & set(words))


def _is_other(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in _HIDDEN or tag in _ASIDE or tag == "header" and not in_article:
        return True
    if tag in _KEPT or not attributes:
        return False
    return any(map(_names_other, " ".join("".join(v) for v in _NAMED.findall(attributes)).lower().split()))


def _covered(n: int, spans) -> list[bool]:
    """For each of ``n`` places whether one of the spans ``(first, end)`` holds it."""
    change = [0] * (n + 1)
    for first, end in spans:
        change[first] += 1
        change[end] -= 1
    return [k > 0 for k in accumulate(change[:-1])]


class Page:
    """The blocks of text of one page, in page order, and the elements around them.

    ``texts`` and ``in_article`` have an entry for each block. ``elements`` has ``(tag, first,
    end)`` for every element outside of articles, with its first block and the one after its last. A form
    is left out unless it holds an article or most of the text, as where it wraps the page.
    """

    def __init__(self, html: str | None):
        self.texts: list[str] = []
        self.in_article: list[bool] = []
        self.elements: list[tuple[str, int, int]] = []
        self._opened: list[list] = []  # tag, left out, in article, first block
        self._tags: Counter[str] = Counter()
        self._forms: list[tuple[int, int]] = []  # without an article
        self._words: list[str] = []
        self._read(html or "")
        self._leave_out_forms()

    def _state(self) -> tuple[bool, bool]:
        return self._opened[-1][1:3] if self._opened else (False, False)

    def _finish(self):
        text = " ".join(unescape("".join(self._words)).split())
        self._words.clear()
        if text:
            self.texts.append(text)
            self.in_article.append(self._state()[1])

    def _close(self, upto: int):
        while len(self._opened) > upto:
            tag, left_out, in_article, first = self._opened.pop()
            self._tags[tag] -= 1
            if left_out or len(self.texts) == first:
                continue
            if tag == "form" and (in_article or not any(self.in_article[first:])):
                self._forms.append((first, len(self.texts)))
            if not in_article and tag not in ("html", "body"):
                self.elements.append((tag, first, len(self.texts)))

    def _read(self, html: str):
        opened, place = self._opened, 0
        while place < len(html):
            m = _MARKUP.search(html, place)
            piece = html[place:m.start()] if m else html[place:]
            if piece and not self._state()[0]:
                self._words.append(piece)
            if not m:
                break
            place, tag = m.end(), (m[2] or "").lower()
            if not tag:
                continue
            if tag in _BLOCK:
                self._finish()
            elif tag == "br":
                self._words.append(" ")
            if m[1]:
                if self._tags[tag]:
                    self._close(next(k for k in range(len(opened) - 1, -1, -1) if opened[k][0] == tag))
                continue
            if tag in _VOID or m[3].endswith("/") and tag not in _BLOCK:
                continue
            if tag in _HIDDEN:
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, place)
                place = end.end() if end else len(html)
                continue
            if tag in _CLOSES_P:
                # A new block ends an open paragraph, and a new list item the one before.
                for k in range(len(opened) - 1, -1, -1):
                    if opened[k][0] == "p" or opened[k][0] == tag == "li":
                        self._close(k)
                        break
                    if opened[k][0] in _BLOCK:
                        break
            left_out, in_article = self._state()
            opened.append([tag, left_out or _is_other(tag, m[3], in_article),
                           in_article or tag in ("article", "main"), len(self.texts)])
            self._tags[tag] += 1
        self._finish()
        self._close(0)

    def _leave_out_forms(self):
        upto = [0, *accumulate(map(len, self.texts))]
        small = [(first, end) for first, end in self._forms if 2 * (upto[end] - upto[first]) <= upto[-1]]
        if small:
            kept = [not gone for gone in _covered(len(self.texts), small)]
            new = [0, *accumulate(kept)]
            self.texts = [x for x, keep in zip(self.texts, kept) if keep]
            self.in_article = [x for x, keep in zip(self.in_article, kept) if keep]
            self.elements = [(tag, new[a], new[b]) for tag, a, b in self.elements if new[a] < new[b]]

    def keys(self) -> tuple[int, list[int]]:
        """A hash of the whole text, and one for each element, from its tag and the blocks it holds.

        Sums of the blocks' hashes up to each block give every element's hash at once, however
        deep elements are nested.
        """
        upto, power = [0], [1]
        for value in pd.util.hash_array(np.array(self.texts, object)).tolist():
            upto.append((upto[-1] * _BASE + value) % _PRIME)
            power.append(power[-1] * _BASE % _PRIME)
        return upto[-1], [(upto[b] - upto[a] * power[b - a] + crc32(tag.encode()) * _BASE) % _PRIME
                          for tag, a, b in self.elements]

    def main_text(self, template: set[int]) -> str:
        """The blocks outside of template elements, or those in articles where these have most of the text."""
        gone = _covered(len(self.texts), [
            (a, b) for key, (_, a, b) in zip(self.keys()[1], self.elements) if key in template]) if template else []
        article = "\n\n".join(x for x, inside in zip(self.texts, self.in_article) if inside)
        left = "\n\n".join(x for k, x in enumerate(self.texts) if not (gone and gone[k]))
        return article if 2 * len(article) > len(left) else left


def template_elements(pages: DataFrame, template_pages: int = TEMPLATE_PAGES,
                      template_share: float = TEMPLATE_SHARE) -> DataFrame:
    """``(page_id, template)``: hashes of the site's template elements on each page that has some."""
    def run(batches):
        for batch in batches:
            found = [Page(html).keys() for html in batch["html"]]
            yield pd.DataFrame({"page_id": batch["page_id"], "host": batch["host"],
                                "content": [content for content, _ in found],
                                "keys": [list(set(keys)) for _, keys in found]})

    host = F.lower(F.regexp_extract("url", r"^[^:/?#]+://(?:[^/?#@]*@)?([^/:?#]+)", 1))
    hosted = stored(
        in_batches(pages.select("page_id", host.alias("host"), "html")).where("host != '' AND html IS NOT NULL")
        .mapInPandas(run, "page_id long, host string, content long, keys array<long>"), "page_elements")
    elements = hosted.select("page_id", "host", "content", F.explode("keys").alias("key"))
    different = hosted.select("host", "content").distinct().groupBy("host").agg(F.count("*").alias("pages"))
    template = (elements.select("host", "key", "content").distinct().groupBy("host", "key").agg(F.count("*").alias("n"))
                .where(F.col("n") >= template_pages).join(different, "host")
                .where(F.col("n") >= template_share * F.col("pages")))
    return (elements.join(template.select("host", "key"), ["host", "key"])
            .groupBy("page_id").agg(F.collect_set("key").alias("template")))


def extract_main_text(pages: DataFrame, template_pages: int = TEMPLATE_PAGES,
                      template_share: float = TEMPLATE_SHARE) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``(page_id, url, html)``.

    Blocks are joined by an empty line; white space inside a block is one space. A null or
    empty page, and one without main text, gives an empty text. Pages without a url have no
    host and lose no template elements. ``page_id`` is unique. An empty table gives an empty result.
    """
    def run(batches):
        for batch in batches:
            found = [Page(html).main_text(set() if template is None else set(template.tolist()))
                     for html, template in zip(batch["html"], batch["template"])]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": found,
                                "n_chars": [len(x) for x in found]})

    # Stored, so that Spark knows the size and ships the table to the pages if it is small.
    template = stored(template_elements(pages, template_pages, template_share), "page_templates")
    return in_batches(pages.select("page_id", "url", "html").join(template, "page_id", "left")).mapInPandas(
        run, "page_id long, url string, text string, n_chars long")


def main_text_of_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every stored page."""
    return extract_main_text(spark.read.parquet(table_path(tables_dir, "pages")))
