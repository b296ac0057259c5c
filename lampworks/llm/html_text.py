"""Main text of web pages, from paths that the pages of a host agree on.

Tags, class names and lists of links tell what is not part of an article.  A
name counts only beside other text: one around most of a page marks nothing.
A page votes for the container that holds most of its plain text, named by a
generalised path of tags and classes.  Votes are summed per host in Spark, and
each page is then extracted from the best-voted path that holds a main share of
its text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from lampworks.llm.storage import read_landed, short_batches, small_side, written

# Comments, raw-text elements and tags, in the order in which they must be tried.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|svg|title)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][\w:-]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?][^>]*>", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_LINK = re.compile(r"\bhref\s*=", re.I)
_HIDDEN = re.compile(r"\btype\s*=\s*[\"']?hidden\b", re.I)
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split())
_CONTAINERS = frozenset("article body div main section td".split())
_DROPPED_TAGS = frozenset("nav header footer aside button select dialog menu head".split())
_IN_HEAD = frozenset("base basefont bgsound link meta".split())
# Up to so many characters beside a control of a form are its label.
LABEL_CHARS = 100
# Words in a class, id or role that mark what is not part of an article.
_DROPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disclaimer discussion footer header menu modal nav navbar navigation newsletter "
    "notice notices notification pagination popup promo promoted promotion related replies reply respond search share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar widget widgets".split())
_ABOUT_OTHERS = frozenset("has is no with without".split())  # has-sidebar is not a sidebar
_REPLIES = frozenset("comment comments discussion replies reply respond".split())
_ARTICLES = frozenset("article entry post story".split())  # a post-header holds the title
# So many links without other text are a menu.
MENU_LINKS = 3
# A character outside links weighs as much as so many inside.
PLAIN_WEIGHT = 10
_SPACE = re.compile(r"\s+")
_NO_WORD = re.compile(r"\W+")
# An open element ends where one of these begins.
_ENDS_WITH = {"p": frozenset("p div ul ol dl table h1 h2 h3 h4 h5 h6 article section blockquote pre footer header nav "
                             "aside form hr main figure".split()),
              "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
              "tr": frozenset(["tr"]), "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]),
              "option": frozenset(["option"])}


@dataclass
class Element:
    tag: str
    path: str
    dropped: bool
    first: int  # of the blocks inside it
    last: int = -1
    form: Element | None = None  # the outermost form around it, or itself
    names: frozenset[str] = frozenset()  # its names, and those around it, that boilerplate has
    article: bool = False  # whether it is in an article


@dataclass
class Page:
    """The text blocks of a page and the containers around them."""

    blocks: list[str] = field(default_factory=list)
    dropped: list[bool] = field(default_factory=list)
    plain: list[int] = field(default_factory=list)  # characters outside links
    links: list[int] = field(default_factory=list)
    parents: list[Element] = field(default_factory=list)
    containers: list[Element] = field(default_factory=list)

    def kept_before(self) -> list[int]:
        """For each block, and the end, the weight of the kept text before it; links count for little."""
        return [0, *accumulate(0 if d else len(b) + (PLAIN_WEIGHT - 1) * n
                               for b, d, n in zip(self.blocks, self.dropped, self.plain))]


def _labels(rest: str) -> list[list[str]]:
    """Each class, id and role of a tag as its words in lower case, without digits."""
    found = " ".join(a or b or c for a, b, c in _NAMES.findall(rest)) if "=" in rest else ""
    return [words for label in found.split()
            if (words := re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", label).lower()))]


def _boilerplate_names(tag: str, labels: list[list[str]], in_article: bool) -> set[str]:
    """The labels of a tag that name something beside an article.

    A label counts by its first and last word, so that ``top-nav`` and
    ``comments-area`` do and ``has-sidebar`` does not.
    """
    if tag in ("html", "body", "main") or tag == "article" and not (labels and labels[0][0] in _REPLIES):
        return set()
    return {"-".join(words) for words in labels
            if words[0] not in _ABOUT_OTHERS and not _DROPPED_NAMES.isdisjoint((words[0], words[-1]))
            and not (words[-1] == "header" and (in_article or words[0] in _ARTICLES))}


def parse(source: str | None) -> Page:
    """Split a page into blocks; unclosed and stray tags are allowed, null is an empty page."""
    page, source = Page(), source or ""
    stack = [Element("", "", False, 0)]
    text: list[str] = []
    forms: list[Element] = []
    labelled = False  # whether the open block holds a label
    lists: list[tuple[int, int]] = []  # first and last block of elements that hold only links
    outside: list[str] = []  # the text of the open block that is in no link
    linked, links = False, 0

    def add(piece: str) -> None:
        text.append(piece)
        if not linked:
            outside.append(piece)

    def end_block(control: bool = False) -> None:
        nonlocal labelled, links
        block = _SPACE.sub(" ", html.unescape("".join(text))).strip()
        text.clear()
        if block:
            in_links = linked or links
            page.plain.append(len(_NO_WORD.sub("", html.unescape("".join(outside)))) if in_links else len(block))
            page.links.append(max(links, int(linked)))
            page.parents.append(stack[-1])
            label = stack[-1].form and (control or labelled) and len(block) <= LABEL_CHARS
            page.blocks.append(block)
            page.dropped.append(stack[-1].dropped or bool(label))
        outside.clear()
        labelled, links = False, 0

    def leave(depth: int) -> None:
        while len(stack) > depth:
            element = stack.pop()
            element.last = len(page.blocks)
            inside = slice(element.first, element.last)
            if not (element.article or any(page.plain[inside])) and sum(page.links[inside]) >= MENU_LINKS:
                lists.append((element.first, element.last))
            if element.tag in _CONTAINERS and not element.dropped:
                page.containers.append(element)

    at = 0
    for mark in _MARKUP.finditer(source):
        add(source[at:mark.start()])
        at = mark.end()
        tag = (mark["tag"] or "").lower()
        if not tag:
            continue
        if tag in _INLINE:
            if tag == "br":
                add(" ")
            elif tag == "a":
                linked = not mark["close"] and bool(_LINK.search(mark["rest"]))
                links += linked
            labelled |= tag == "label"
            continue
        end_block(tag == "input" and not _HIDDEN.search(mark["rest"]))
        if mark["close"]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if depth:
                leave(depth)
            continue
        while stack[-1].tag in _ENDS_WITH and tag in _ENDS_WITH[stack[-1].tag]:
            leave(len(stack) - 1)
        if stack[-1].tag == "head" and tag not in _IN_HEAD:
            leave(len(stack) - 1)
        if tag in _EMPTY:
            continue
        labels = _labels(mark["rest"])
        around = stack[-1]
        dropped = around.dropped or tag in _DROPPED_TAGS and not (tag == "header" and around.article)
        names = around.names | _boilerplate_names(tag, labels, around.article)
        path = f"{around.path}/{'.'.join([tag, *sorted({'-'.join(words) for words in labels})])}"
        element = Element(tag, path, dropped, len(page.blocks), form=around.form, names=names,
                          article=around.article or tag == "article")
        if tag == "form" and not element.form:
            element.form = element
            forms.append(element)
        stack.append(element)
    add(source[at:] if not source[at:].startswith("<") else "")
    end_block()
    leave(0)
    _drop_named(page)
    _drop_menus(page, lists)
    _drop_forms(page, forms)
    return page


def _drop_named(page: Page) -> None:
    """Drop what names mark, but not where they are around most of the page's text.

    Names of reader comments count unless the page has no other text.
    """
    names = [e.names for e in page.parents]
    while True:
        chars = Counter()
        for around, n, dropped in zip(names, page.plain, page.dropped):
            chars[around] += 0 if dropped else n
        free = chars.pop(frozenset(), 0)
        if any(e.article and not around and not dropped for e, around, dropped in zip(page.parents, names, page.dropped)):
            break  # an article is what is left
        others = {a: n for a, n in chars.items() if n and not any(_REPLIES & set(name.split("-")) for name in a)}
        chars = others or (chars if not free else {})
        most = max(chars, key=lambda a: (chars[a], sorted(a)), default=None)
        if most is None or chars[most] <= 2 * free:
            break
        names = [around - most for around in names]
    page.dropped = [dropped or bool(around) for dropped, around in zip(page.dropped, names)]


def _drop_menus(page: Page, lists: list[tuple[int, int]]) -> None:
    """Drop lists of links, but not from a page that has little else."""
    menus = {i for first, last in lists for i in range(first, last) if not page.dropped[i]}
    plain = sum(n for n, dropped in zip(page.plain, page.dropped) if not dropped)
    if PLAIN_WEIGHT * plain > sum(len(page.blocks[i]) for i in menus):
        for i in menus:
            page.dropped[i] = True


def _drop_forms(page: Page, forms: list[Element]) -> None:
    """Drop the forms of a page, but not one around its article or most of its text."""
    kept = page.kept_before()
    for form in forms:
        inside = kept[form.last] - kept[form.first]
        article = any(e.form is form and e.tag in ("article", "main") and kept[e.last] > kept[e.first]
                      for e in page.containers)
        if not article and 2 * inside <= kept[-1]:
            page.dropped[form.first:form.last] = [True] * (form.last - form.first)
            form.dropped = True
    page.containers = [e for e in page.containers if not (e.form and e.form.dropped)]


def best_container(page: Page) -> tuple[str, int]:
    """The path of the page's best container and the weight of its text; ("", 0) without any.

    A container scores the text it keeps, and an ``article`` or ``main``
    element more than what surrounds it.
    """
    best, found, before = 0.0, ("", 0), page.kept_before()
    for element in page.containers:
        kept = before[element.last] - before[element.first]
        weight = {"article": 3.0, "main": 2.0, "body": 0.9}.get(element.tag, 1.0)
        if kept * weight > best:
            best, found = kept * weight, (element.path, kept)
    return found


def text_choices(page: Page) -> dict[str, list[tuple[int, int]]]:
    """The paths that a page's text can come from, with the runs of kept blocks under each.

    These are the page's best container and every path that holds at least
    half of its kept text.  A run is its first block, counted from 1 over the
    kept blocks, and their number.
    """
    own, kept = best_container(page)[0], page.kept_before()
    number = [0, *accumulate(not d for d in page.dropped)]
    chars, runs = Counter(), {}
    for e in page.containers:
        chars[e.path] += kept[e.last] - kept[e.first]
        runs.setdefault(e.path, []).append((number[e.first] + 1, number[e.last] - number[e.first]))
    return {path: runs[path] for path, n in chars.items() if n and (path == own or 2 * n >= kept[-1])}


def host_of(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1))


def best_voted(parts: DataFrame) -> DataFrame:
    """For each ``host`` and set of ``paths`` to choose from, the ``path`` that most of the host's pages vote for."""
    votes = (parts.where("chars > 0").groupBy("host", F.col("own").alias("path"))
             .agg(F.count(F.lit(1)).alias("pages"), F.sum("chars").alias("chars")))
    choices = parts.select("host", "paths").distinct().select("host", "paths", F.explode("paths").alias("path"))
    return (choices.join(votes, ["host", "path"]).groupBy("host", "paths")
            .agg(F.min_by("path", F.struct(-F.col("pages"), -F.col("chars"), F.col("path"))).alias("path")))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages``.

    Blocks are joined by two line breaks.  A null or empty page, and one that
    holds nothing but boilerplate, gives an empty text; pages with a null url
    vote together.
    """
    @pandas_udf("own string, chars long, blocks array<string>, paths array<string>, "
                "runs array<array<struct<first:int,size:int>>>")
    def divided(pages: pd.Series) -> pd.DataFrame:
        rows = []
        for page in map(parse, pages):
            choices = text_choices(page)
            rows.append((*best_container(page), [b for b, d in zip(page.blocks, page.dropped) if not d], list(choices),
                         [[{"first": a, "size": n} for a, n in runs] for runs in choices.values()]))
        return pd.DataFrame(rows, columns=["own", "chars", "blocks", "paths", "runs"])

    short_batches(pages)
    parts = written(pages.select("page_id", "url", host_of(pages["url"]).alias("host"), divided(pages["html"]).alias("parts"))
                    .select("page_id", "url", "host", "parts.*"), "page-parts")
    runs = F.get("runs", F.array_position("paths", F.col("path")).cast("int") - 1)
    blocks = F.flatten(F.transform(runs, lambda run: F.slice("blocks", run["first"], run["size"])))
    return (parts.join(small_side(written(best_voted(parts), "page-paths")), ["host", "paths"], "left")
            .select("page_id", "url", F.coalesce(F.array_join(blocks, "\n\n"), F.lit("")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every landed page."""
    return extract_text(read_landed(spark, data_dir, "pages"))
