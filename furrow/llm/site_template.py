"""Main text of web pages, with what their sites repeat taken out.

The element trees of a host's pages are laid over each other. A branch whose
layout and content hardly vary over the pages, by entropy, belongs to the
site's template and is removed from each page. Elements that say what they are
(``article``, ``nav``, ``class="ad"``) are taken at their word first, but a
wrapper named after a side column doesn't hide an article that stands in it.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.llm.tables import materialize

#: Elements that never hold main text.
APART = frozenset(
    "aside button canvas datalist dialog embed footer head iframe input label map menu meter nav noscript object option progress "
    "script select style svg template textarea title video audio".split())
#: Words in class, id or role that mark a branch as what readers wrote, articles included.
COMMENTS = frozenset("comment comments disqus replies".split())
#: Words in class, id or role that mark a branch as beside the text.
MARKS = frozenset(
    "ad ads adbox adslot advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer form gdpr login masthead menu modal nav navbar navigation newsletter notice notices "
    "notification pager pagination popup promo promoted promotion related replies search share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar widget".split())
#: Elements that don't end a block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span strike strong sub sup "
    "time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style textarea title noscript iframe".split())
#: Where an element without an end tag ends: at the next such start tag, within these parents.
_IMPLIED = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"), "th": ("tr", "table"), "option": ("select",)}
_SAME = {"dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th")}

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+>|[^>]*+>?)""", re.S)
_ATTRIBUTE = re.compile(r"""(?<![\w-])(class|id|role|itemprop|hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?(?=[\s/>"']|\Z)""", re.I)

#: Roles of text; a page's highest one is its main text. ``NESTED`` and
#: ``MARKED`` text stands below marked elements or forms, ``FOUND`` text in an
#: article or main below one.
NOT_TEXT, NESTED, MARKED, NEUTRAL, FOUND, MAIN, ARTICLE = range(-3, 4)


def blocks(html: str) -> tuple[list[tuple[int, int, str]], dict[int, list[str]]]:
    """The page's blocks of text as (path, role, text), and the child elements
    of each path. A path is a hash of the elements and classes above."""
    found: list[tuple[int, int, str]] = []
    children: dict[int, list[str]] = {}
    # Tag, path, role, and the role around the marked elements that it stands in.
    stack = [("", 0, NEUTRAL, NEUTRAL)]
    text: list[str] = []

    def flush():
        if text:
            joined = " ".join("".join(text).split())
            if joined and stack[-1][2] != NOT_TEXT:
                found.append((stack[-1][1], stack[-1][2], joined))
            text.clear()

    def close(depth: int):
        if any(tag not in INLINE for tag, *_ in stack[depth:]):
            flush()
        del stack[depth:]

    at, end = 0, len(html)
    while at < end:
        token = _TOKEN.search(html, at)
        if token is None or token.start() > at:
            if stack[-1][2] != NOT_TEXT:
                text.append(unescape(html[at:token.start() if token else end]))
        if token is None:
            break
        at = token.end()
        if token[2] is None:
            continue
        tag = token[2].lower()
        if token[1]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == tag:
                    close(depth)
                    break
            continue
        if tag in VOID:
            if tag == "br":
                text.append(" ")
            elif tag not in INLINE:
                flush()
            continue
        if tag in _RAW:
            flush_at = re.compile(f"</{tag}[^>]*>", re.I).search(html, at)
            at = flush_at.end() if flush_at else end
            continue
        if tag not in INLINE:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == "p":
                    close(depth)
                    break
                if stack[depth][0] not in INLINE:
                    break
            flush()
        if tag in _IMPLIED:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] in _SAME.get(tag, (tag,)):
                    close(depth)
                    break
                if stack[depth][0] in _IMPLIED[tag]:
                    break
        role, around, name = *stack[-1][2:], tag
        if role != NOT_TEXT:
            marks = {m[1].lower(): (m[2] or "").strip("\"'").lower() for m in _ATTRIBUTE.finditer(token[3])} if len(token[3]) > 3 else {}
            words = set(re.split(r"[^a-z0-9]+", " ".join(marks.get(k, "") for k in ("class", "id", "role"))))
            name += "." + marks.get("class", "")
            if tag in ("html", "body"):
                words = set()
            body = "articlebody" in marks.get("itemprop", "")
            if tag in APART or "hidden" in marks or words & COMMENTS or (
                    tag == "header" and role < ARTICLE and all(above != "article" for above, *_ in stack)):
                role = NOT_TEXT
            else:
                if tag == "form" or words & MARKS:
                    role = MARKED if role >= NEUTRAL else NESTED
                if tag == "article" or body or tag == "main" or marks.get("role") == "main":
                    if role in (NEUTRAL, MAIN):
                        role = ARTICLE if tag == "article" or body else MAIN
                    elif role < NEUTRAL and (around < ARTICLE or tag != "article"):
                        role = max(around, FOUND)
                if role >= NEUTRAL:
                    around = role
        path = stack[-1][1]
        if tag not in INLINE:
            if role != NOT_TEXT:
                children.setdefault(path, []).append(tag)
            path = hash_text(f"{path}/{name}")
        stack.append((tag, path, role, around))
    flush()
    return found, children


def hash_text(text: str) -> int:
    """A 64-bit hash that is the same in every process."""
    import hashlib

    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)


def host_of(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def template_branches(pages: DataFrame, min_pages: int = 5, min_importance: float = 0.2) -> DataFrame:
    """(host, branches): the paths of each host that belong to its template.

    A path's importance is the mean of two entropies over the pages that have
    it, of its child elements and of its text, each relative to the largest
    possible. Paths on fewer than ``min_pages`` pages are left alone.
    """
    def trace(batches):
        for batch in batches:
            rows = []
            for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
                found, children = blocks(html or "")
                texts: dict[int, list[str]] = {}
                for path, role, text in found:
                    if role <= NEUTRAL:
                        texts.setdefault(path, []).append(text)
                rows += [(host, path, hash_text("\n".join(x)), hash_text(" ".join(children.get(path, [])))) for path, x in texts.items()]
            yield pa.record_batch({k: pa.array([r[i] for r in rows], t) for i, (k, t) in enumerate(
                (("host", pa.string()), ("path", pa.int64()), ("content", pa.int64()), ("layout", pa.int64())))})

    seen = pages.select("host", "html").mapInArrow(trace, "host string, path long, content long, layout long")
    sides = F.explode(F.array(*[F.struct(F.lit(c).alias("side"), F.col(c).alias("value")) for c in ("content", "layout")]))
    counts = seen.select("host", "path", sides.alias("x")).groupBy("host", "path", "x").agg(F.count("*").alias("n"))
    n = F.sum("n")
    entropy = F.when(n > 1, (F.log(n) - F.sum(F.col("n") * F.log("n")) / n) / F.log(n)).otherwise(1.0)
    sided = counts.groupBy("host", "path", "x.side").agg(n.alias("pages"), entropy.alias("entropy"))
    low = sided.groupBy("host", "path").agg(F.max("pages").alias("pages"), F.avg("entropy").alias("importance")).where(
        (F.col("pages") >= min_pages) & (F.col("importance") < min_importance))
    return low.groupBy("host").agg(F.sort_array(F.collect_list("path")).alias("branches"))


def main_text(pages: DataFrame, min_pages: int = 5, min_importance: float = 0.2) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages`` (page_id, url,
    html; others are ignored).

    Blocks are joined by a line feed in page order; white space in a block
    becomes one space. If a page has an ``article``, its text is the main text,
    else that of ``main``, else that of an ``article`` or ``main`` below an
    element marked as something else, comments excepted. Other pages give all
    that isn't marked or part of the site's template, or if there is nothing
    else, what marked wrappers and forms hold beside the template. Null html counts as empty; pages without a host
    form one site.
    """
    pages = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))
    # Few rows as a rule; Spark sends them to every task only if they are small.
    rules = materialize(template_branches(pages, min_pages, min_importance), "site-branches")

    def extract(batches):
        for batch in batches:
            texts = []
            for html, branches in zip(batch.column("html").to_pylist(), batch.column("branches").to_pylist()):
                found, _ = blocks(html or "")
                low = set(branches or ())
                own = [(role, t) for path, role, t in found if role > NEUTRAL or path not in low]
                best = max((role for role, _ in own), default=NEUTRAL)
                texts.append("\n".join(t for role, t in own if role == best))
            yield pa.record_batch({"page_id": batch.column("page_id"), "url": batch.column("url"), "text": pa.array(texts, pa.string()),
                                   "n_chars": pa.array([len(t) for t in texts], pa.int64())})

    return pages.join(rules, "host", "left").select("page_id", "url", "html", "branches").mapInArrow(
        extract, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string, n_chars long")
