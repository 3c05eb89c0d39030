"""The main text of web pages, without what a site repeats on its pages.

A page is read into a tree of elements.  What a site repeats shows by repetition: every
subtree is hashed, Spark counts on how many pages of the host each hash is found, and subtrees
on most pages of a host are deleted.  The text then comes from the article where the page has
one, else from the whole body, without elements whose name or class says that they hold
something else (menus, adverts, forms, comments), unless the main text is in them.

Pages may be nested to any depth and broken in any way; reading them takes time in proportion
to their length.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmlake.session import new_run_dir, write_table

MIN_PAGES = 10  # a template is on at least so many pages of its host
MIN_SHARE = 0.5  # and on this share of them
BROADCAST_HOSTS = 100_000  # with templates; more are joined by shuffling

#: Elements that never hold main text.
DROPPED = frozenset(
    "aside audio button canvas dialog fieldset footer form head iframe input menu nav noscript object option script select style "
    "svg template textarea title video".split()
)
#: Elements whose content isn't markup.
RAW = frozenset("script style textarea title".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u "
    "var wbr".split()
)
#: Elements that hold the main text where a page has them.
MAIN = frozenset(("article", "main"))
#: Whole classes, ids and roles that say what an element holds.  Parts of them say little: a
#: "no-sidebar" is around the text, and an "entry-header" has its headline.
NOT_TEXT = re.compile(
    r"(?:^|\s)(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus(?:_thread)?|(?:site-|page-)?footer|gdpr|menu|nav\w*|"
    r"newsletter|notice|popup|promo\w*|related|share|sidebar|social|sponsor\w*|subscribe|widget|"
    r"(?:ads?|comments?|consent|cookies?|newsletter|related|share|social)[_-](?:area|articles|banner|bar|box|buttons|form|links|list|notice|popup|posts))"
    r"(?:$|\s)",
    re.IGNORECASE,
)
HEADER = re.compile(r"(?:^|\s)(?:site-|page-)?header(?:$|\s)", re.IGNORECASE)
#: An element that these begin ends an open one of the second kind, up to the third.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
_START = re.compile(r"<(?:[!?]|/?[a-zA-Z])")
#: A quote begins a value only after an equals sign; elsewhere it is a character like others.
_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+\"[^\"]*+\"|=\s*+'[^']*+'|[^>])*+)>", re.DOTALL)
_ATTRIBUTE = re.compile(r"([^\s=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]*)))?")
_NAMED = re.compile(r"class|id|role|hidden", re.IGNORECASE)
_SPACE = re.compile(r"\s+")


@dataclass
class Element:
    name: str
    names: str = ""  # its class and id
    parts: list[Element | str] = field(default_factory=list)
    kept: bool = False  # whatever its name and class say

    def digests(self) -> dict[int, list[Element]]:
        """The block elements of the subtree by a hash of their content."""
        order, stack = [], [self]
        while stack:
            order.append(element := stack.pop())
            stack += [p for p in element.parts if not isinstance(p, str)]
        keys: dict[int, int] = {}
        found: dict[int, list[Element]] = {}
        for element in reversed(order):  # parts before what holds them
            parts = tuple(_SPACE.sub(" ", p) if isinstance(p, str) else keys[id(p)] for p in element.parts)
            keys[id(element)] = key = _stable_hash((element.name, element.names, parts))
            if element.name not in INLINE:
                found.setdefault(key, []).append(element)
        return found


def _stable_hash(parts: tuple) -> int:
    return int.from_bytes(hashlib.blake2b(repr(parts).encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def parse(page: str) -> Element:
    """The tree of a page; missing end tags are added where HTML implies them."""
    root = Element("html")
    open_elements, names, at = [root], Counter(), 0

    def close(i: int) -> None:
        names.subtract(e.name for e in open_elements[i:])
        del open_elements[i:]

    while True:
        start = _START.search(page, at)
        tag = _TAG.match(page, start.start()) if start else None
        # A tag without an end is text, and so is all that follows it.
        text = page[at : tag.start() if tag else len(page)]
        if text:
            open_elements[-1].parts.append(html.unescape(text))
        if not tag:
            return root
        at, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        if tag[1]:
            if names[name] > 0:
                close(next(i for i in range(len(open_elements) - 1, 0, -1) if open_elements[i].name == name))
            continue
        if (i := _implied_end(open_elements, names, name)) is not None:
            close(i)
        element = Element(name, _names_of(tag[3]))
        open_elements[-1].parts.append(element)
        if name in RAW:
            end = re.compile(rf"</{name}\s*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        elif name not in VOID and not tag[3].endswith("/"):
            open_elements.append(element)
            names[name] += 1


def _names_of(attributes: str) -> str:
    """The class, id and role of an element, and whether it is hidden."""
    if not _NAMED.search(attributes):
        return ""
    found = ((k.lower(), a or b or c) for k, a, b, c in _ATTRIBUTE.findall(attributes))
    return " ".join("hidden" if k == "hidden" else v for k, v in found if k in ("class", "id", "role", "hidden"))


def _implied_end(open_elements: list[Element], names: Counter, name: str) -> int | None:
    """Which open element ends where an element of this name begins."""
    if name in IMPLIED_ENDS:
        closed, limit = IMPLIED_ENDS[name]
    elif name not in INLINE:
        closed, limit = {"p"}, {"article", "body", "div", "section", "main", "td", "li", "blockquote", "button"}
    else:
        return None
    if not any(names[c] > 0 for c in closed):
        return None
    for i in range(len(open_elements) - 1, 0, -1):
        if open_elements[i].name in closed:
            return i
        if open_elements[i].name in limit:
            return None
    return None


def main_elements(root: Element) -> list[Element]:
    """The page's articles, or else its main element, or else all of it; without dropped parts."""
    while wrappers := _wrappers(root):
        for element in wrappers:
            element.kept = True
    _drop(root)
    for name in ("article", "main"):
        if found := list(_outermost(root, name)):
            return found
    return [root]


def _wrappers(root: Element) -> list[Element]:
    """Outermost elements that would be dropped with the page's main text in them.

    A form is around the page if it has an article or most of the text.  Other elements may
    have articles that only point to other pages, or comments.  They count if no article is
    left without them and theirs is longer than all that is left; then those like the one
    with the longest article stay, and an aside or footer only if no class or id is to blame.
    """
    forms, others, reached = [], [], False
    for part, goes in _visit(root):
        if not goes:
            reached = reached or part.name in MAIN and _size(part) > 0
        elif part.name == "form":
            forms.append(part)
        elif articles := [e for e in _inside(part) if e.name in MAIN]:
            others.append((part.name not in DROPPED, max((e.name == "main", _size(e)) for e in articles), part))
    if forms:
        left = _size(root)
        if around := [f for f in forms if _size(f) > left or any(e.name in MAIN for e in _inside(f))]:
            return around
    if reached or not others:
        return []
    left = _size(root)
    others = [o for o in others if o[1] > (False, left)]
    first = max(others, key=lambda o: o[:2], default=None)
    return [o[2] for o in others if (o[2].name, o[2].names) == (first[2].name, first[2].names)]


def _visit(root: Element) -> Iterator[tuple[Element, bool]]:
    """The elements inside ``root`` and whether they are dropped; not what is in dropped ones."""
    stack = [(root, root.name == "article")]
    while stack:
        element, in_article = stack.pop()
        for part in element.parts:
            if not isinstance(part, str):
                goes = _is_dropped(part, in_article)
                yield part, goes
                if not goes:
                    stack.append((part, in_article or part.name == "article"))


def _inside(root: Element) -> Iterator[Element]:
    stack = [root]
    while stack:
        for part in stack.pop().parts:
            if not isinstance(part, str):
                yield part
                stack.append(part)


def _size(root: Element) -> int:
    """Characters of text in ``root``, without white space around it and dropped parts."""
    elements = [root, *(e for e, goes in _visit(root) if not goes)]
    return sum(len(p.strip()) for e in elements for p in e.parts if isinstance(p, str))


def _drop(root: Element) -> None:
    stack = [(root, root.name == "article")]
    while stack:
        element, in_article = stack.pop()
        element.parts = [p for p in element.parts if isinstance(p, str) or not _is_dropped(p, in_article)]
        stack += [(p, in_article or p.name == "article") for p in element.parts if not isinstance(p, str)]


def _is_dropped(element: Element, in_article: bool) -> bool:
    if element.kept:
        return False
    if element.name in DROPPED or element.name == "header" and not in_article:
        return True
    return bool(element.names) and element.name not in ("article", "body", "main") and (
        "hidden" in element.names.split() or bool(NOT_TEXT.search(element.names)) or not in_article and bool(HEADER.search(element.names))
    )


def _outermost(root: Element, name: str) -> Iterator[Element]:
    """The elements of that name in page order, without those inside another one."""
    stack = [root]
    while stack:
        element = stack.pop()
        if element.name == name and element is not root:
            yield element
        else:
            stack += [p for p in reversed(element.parts) if not isinstance(p, str)]


def blocks(root: Element) -> Iterator[str]:
    """The text of each block in page order, with single spaces."""
    line: list[str] = []
    stack: list[Element | str | None] = [root]  # None ends a block
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            line.append(part)
        elif part is not None and part.name == "br":
            line.append(" ")
        elif part is not None and part.name in INLINE:
            stack += reversed(part.parts)
        else:
            if text := _SPACE.sub(" ", "".join(line)).strip():
                yield text
            line.clear()
            if part is not None:
                stack += [None, *reversed(part.parts)]


def main_text(page: str, templates: set[int] = frozenset()) -> str:
    """The main text of a page without the subtrees in ``templates``."""
    root = parse(page)
    if templates:
        found = root.digests()
        for key in templates & found.keys():
            for element in found[key]:
                element.parts = []
    return "\n".join(line for element in main_elements(root) for line in blocks(element))


def site_templates(pages: DataFrame, *, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """``host`` and ``templates``, the hashes of subtrees that most pages of the host hold."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [list(parse(p.as_py() or "").digests()) for p in batch.column("html")]
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(lists, pa.list_(pa.int64()))], ["host", "subtrees"])

    large = pages.groupBy("host").agg(F.count("*").alias("pages")).where(F.col("pages") >= min_pages)
    found = pages.select("host", "html").mapInArrow(read, "host string, subtrees array<bigint>")
    counted = found.select("host", F.explode("subtrees").alias("subtree")).groupBy("host", "subtree").agg(F.count("*").alias("n"))
    common = counted.where(F.col("n") >= min_pages).join(large, "host").where(F.col("n") >= min_share * F.col("pages"))
    return common.groupBy("host").agg(F.collect_list("subtree").alias("templates"))


def extract_text(pages: DataFrame, *, url: str = "url", page: str = "html", **limits) -> DataFrame:
    """``pages`` with ``text`` in place of the html, and ``n_chars``.

    A null page, or one without main text, has an empty text.  Pages without a host in their
    address count as one host.
    """
    kept = [c for c in pages.columns if c not in (page, "text", "n_chars")]
    host = F.coalesce(F.lower(F.regexp_extract(url, r"^[^:/?#]*:?//([^/?#]*)", 1)), F.lit(""))
    # The other columns travel in one struct, so none of them can clash with those used here.
    hosted = pages.select(F.struct(F.lit(0).alias("_"), *kept).alias("rest"), F.col(page).alias("html"), host.alias("host"))
    templates = write_table(site_templates(hosted, **limits), new_run_dir(pages.sparkSession, "page_templates"))
    if templates.count() <= BROADCAST_HOSTS:
        templates = F.broadcast(templates)
    joined = hosted.join(templates, "host", "left").select("rest", "html", "templates")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = batch.column("templates")
            texts = [main_text(p.as_py() or "", set(s.as_py() or ())) for p, s in zip(batch.column("html"), sets)]
            yield pa.RecordBatch.from_arrays([batch.column("rest"), pa.array(texts, pa.string())], ["rest", "text"])

    schema = joined.select("rest", F.lit("").alias("text")).schema
    found = joined.mapInArrow(read, schema)
    return found.select(*(F.col("rest")[c].alias(c) for c in kept), "text", F.length("text").cast("bigint").alias("n_chars"))
