"""Main text of web pages through wrappers inferred per host.

A wrapper is what the pages of a host have in common: a tree of slots.  A slot is
a place for text, named by the elements around it with their classes; elements
that repeat share a slot, and any slot may be missing on a page.  Wrappers of
parts of a host merge by adding up counts, so every page takes part, however
many a host has, and pages of several templates do too.

1. Each page is read once, into its slots and the texts in them.
2. Texts are counted per slot, over the pages of one template and of the host.
   Text that stands on nearly all of them belongs to the wrapper: menus, notices.
3. Each distinct set of slots is laid over the wrapper: the article is in the
   smallest container with most of the text that varies.
4. A page's text is what its article slots hold beyond the wrapper's own text.

Names such as "sidebar" are only hints, for text that varies as an article does.
"""

from __future__ import annotations

import html as entities
import re
from collections.abc import Iterator, Sequence
from itertools import takewhile

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visalens.llm.storage import written

TOKEN = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|$)|[^<]+|<", re.S)
CLASS, ID = (re.compile(rf"(?<![\w-]){name}\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.I) for name in ("class", "id"))
NAME = re.compile(r"[a-z]+(?:[-_]+[a-z]+)*")
# Elements whose content is never shown as text.
HIDDEN = {"script", "style", "noscript", "template", "head", "title", "svg", "iframe", "object", "select", "textarea", "button"}
# Elements and names that hint at text beside the article.
ASIDE = {"nav", "footer", "aside", "form", "menu", "dialog"}
ASIDE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "complementary", "contentinfo", "cookie", "cookies", "footer", "masthead", "menu", "nav", "navbar", "navigation", "newsletter", "notice",
    "popup", "promo", "related", "replies", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "teaser", "topbar", "widget",
}
# What such a name may be joined with: "comments-area", but not "related-work".
PLACES = {"area", "bar", "block", "bottom", "box", "container", "inner", "left", "list", "right", "section", "site", "top", "wrap", "wrapper"}
# Elements that are text themselves; names never speak against them.
TEXT = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "td", "th", "caption", "figcaption", "pre", "blockquote", "summary"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
RAW = {"script", "style", "textarea", "title"}
# End tags that HTML lets pages leave out: what a new element ends, and the elements that such an end does not reach out of.
IN_HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
ENDS_P = {
    "address", "article", "aside", "blockquote", "center", "details", "dialog", "dir", "div", "dl", "fieldset", "figcaption", "figure", "footer",
    "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "main", "menu", "nav", "ol", "p", "pre", "search", "section", "table", "ul",
    "li", "dt", "dd",
}
CELLS, ROWS = {"td", "th"}, {"tbody", "thead", "tfoot"}
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(("option", "optgroup"), ({"option"}, {"select"})),
    **dict.fromkeys(CELLS, (CELLS, {"table", "tr"})),
    "tr": ({"tr", "caption", "colgroup"}, {"table"}),
    **dict.fromkeys(ROWS, ({*ROWS, "tr", "caption", "colgroup"}, {"table"})),
}
P_SCOPE = {"table", "td", "th", "caption", "button", "object", "template"}
MAIN = ("article", "main")
# Text belongs to the wrapper if it stands on this share of the pages with its slot, and these are not too few to tell.
SHARE, FEWEST = 0.9, 4
# The article's container holds at least this share of the varying text.
MOST = 0.8


def label(name: str, attributes: str) -> str:
    """An element's name with its classes, or its id if it has none; numbers are left out."""
    found = attributes and name not in MAIN and (CLASS.search(attributes) or ID.search(attributes))
    return ".".join([name, *sorted(set(NAME.findall(found[1].lower())))]) if found else name


def tokens(page: str) -> Iterator[tuple[str, str, str]]:
    """(kind, value, attributes): ``open`` and ``close`` with the element's name, ``text``; comments and doctypes are left out."""
    at = 0
    while at < len(page):
        m = TOKEN.match(page, at)
        at = m.end()
        if m[2] is None:
            if m[0][0] != "<" or m[0] == "<":
                yield "text", m[0], ""
            continue
        name = m[2].lower()
        yield "close" if m[1] else "open", name, m[3]
        if name in RAW and not m[1]:  # their content holds no tags
            end = re.compile(rf"</{name}", re.I).search(page, at)
            at = end.start() if end else len(page)


def end_implied(path: list[str], name: str) -> None:
    """Takes off ``path`` the elements that end where the element ``name`` begins."""
    if "head" in path and name not in IN_HEAD and name != "head":
        del path[path.index("head") :]
    for ended, scope in (({"p"}, P_SCOPE) if name in ENDS_P else ((), ()), ENDS.get(name, ((), ()))):
        if ended:
            at = next((i for i in range(len(path) - 1, -1, -1) if path[i] in ended or path[i] in scope), None)
            if at is not None and path[at] in ended:
                del path[at:]


def blocks(page: str) -> Iterator[tuple[str, str]]:
    """(slot, text) of every block that is shown, white space made single; a slot is the labels of the elements around it.

    An element without an end tag ends where HTML ends it: at an element that
    cannot stand in it, or with its parent.
    """
    path: list[str] = []
    labels: list[str] = []
    hidden = 0  # length of the path with the hidden element, 0 outside of one
    held: list[str] = []

    def block() -> Iterator[tuple[str, str]]:
        text = " ".join(entities.unescape("".join(held)).split())
        held.clear()
        if text:
            yield "/".join(labels), text

    for kind, name, attributes in tokens(page):
        if kind == "text":
            if hidden and path[-1] == "head" and name.strip():  # a head holds no text of its own
                path.pop()
                hidden = 0
            if not hidden:
                held.append(name)
            continue
        if not hidden and name not in INLINE:
            yield from block()
        if kind == "close":
            if name in path:
                del path[len(path) - 1 - path[::-1].index(name) :]
        else:
            end_implied(path, name)
        if len(path) < hidden:
            hidden = 0
        del labels[len(path) :]
        if kind == "open" and name not in VOID and (hidden or name in HIDDEN or name not in INLINE):
            path.append(name)
            if not hidden:
                labels.append(label(name, attributes))
                if name in HIDDEN:
                    hidden = len(path)
    yield from block()


def beside(part: str) -> bool:
    """Whether an element's label hints at text beside the article."""
    name, *classes = part.split(".")
    if name in TEXT or name in ("html", "body", *MAIN):
        return False
    words = [set(re.split("[-_]+", c)) for c in classes]
    return name in ASIDE or any(w & ASIDE_NAMES and w <= ASIDE_NAMES | PLACES for w in words)


def article_slots(slots: Sequence[str], weights: Sequence[float]) -> list[bool]:
    """Which slots of a page hold its article; ``weights`` is how much varying text each has on a page of the host."""
    paths = [tuple(slot.split("/")) for slot in slots]

    def weight(start: tuple[str, ...]) -> float:
        return sum(w for path, w in zip(paths, weights) if path[: len(start)] == start)

    # An element that hints at other text is believed unless most of the text is in it.
    whole = sum(weights)
    doubted = {path[: i + 1] for path in paths for i, part in enumerate(path) if beside(part)}
    doubted = {start for start in doubted if 2 * weight(start) <= whole}
    plain = [not any(path[: i + 1] in doubted for i in range(len(path))) for path in paths]
    for name in MAIN:
        inside = [ok and name in path for ok, path in zip(plain, paths)]
        if any(inside):
            return inside
    whole = sum(w for w, ok in zip(weights, plain) if ok)
    container: tuple[str, ...] = ()
    while whole:
        size: dict[tuple[str, ...], float] = {}
        for path, w, ok in zip(paths, weights, plain):
            if ok and len(path) > len(container) and path[: len(container)] == container and path[len(container)].split(".")[0] not in TEXT:
                size[path[: len(container) + 1]] = size.get(path[: len(container) + 1], 0) + w
        best = max(size, key=lambda start: (size[start], start), default=None)
        if best is None or size[best] < MOST * whole:
            break
        container = best
    return [ok and path[: len(container)] == container for ok, path in zip(plain, paths)]


PAGE = "slots array<string>, groups array<string>, blocks array<struct<slot:int,text:string>>"


def read_page(html: pd.Series) -> pd.DataFrame:
    """A page's distinct slots in order of name, the containers among them (its template), and its blocks."""
    rows = []
    for page in html:
        found = list(blocks(page)) if isinstance(page, str) else []
        slots = sorted({slot for slot, _ in found})
        number = {slot: i for i, slot in enumerate(slots)}
        groups = {"/".join(takewhile(lambda part: part.split(".")[0] not in TEXT, slot.split("/"))) for slot in slots}
        rows.append({"slots": slots, "groups": sorted(groups), "blocks": [{"slot": number[slot], "text": text} for slot, text in found]})
    return pd.DataFrame(rows, columns=["slots", "groups", "blocks"])


def choose_slots(slots: pd.Series, weights: pd.Series) -> pd.Series:
    return pd.Series([article_slots(s, w) for s, w in zip(slots, weights)], dtype=object)


def wrappers(pages: DataFrame) -> DataFrame:
    """(host, scope, slot) with weight (varying characters a page) and own (hashes of slot and text that belong to the wrapper).

    Scope is a template, or 0 for the whole host.
    """
    key = ["host", "scope", "slot"]
    scope = F.explode(F.array("template", F.lit(0).cast("long"))).alias("scope")
    kinds = pages.groupBy("host", "template", "slots").count()
    held = kinds.select("host", scope, "slots", "count").select("host", "scope", F.explode("slots").alias("slot"), "count").groupBy(key).agg(F.sum("count").alias("pages"))
    once = F.array_distinct(F.transform("blocks", lambda b: F.struct(F.get("slots", b.slot).alias("slot"), F.xxhash64(F.get("slots", b.slot), b.text).alias("text"), F.length(b.text).alias("chars"))))
    texts = pages.select("host", "template", F.inline(once)).select("host", scope, "slot", "text", "chars")
    texts = texts.groupBy(*key, "text").agg(F.count("*").alias("on"), F.max("chars").alias("chars"))
    total = texts.groupBy(key).agg(F.count("*").alias("texts"), F.sum(F.col("on") * F.col("chars")).alias("chars"))
    common = texts.filter(F.col("on") >= FEWEST).join(held, key).filter(F.col("on") >= SHARE * F.col("pages"))
    # A heading such as "Summary" stands on every page and still belongs to each article.
    heading = F.rlike("slot", F.lit(r"(^|/)h[1-6](\.[^/]*)?$"))
    common = common.groupBy(key).agg(
        F.count("*").alias("same"), F.collect_list(F.when(~heading, F.col("text"))).alias("own"), F.sum(F.col("on") * F.col("chars")).alias("own_chars")
    )
    both = held.join(total, key).join(common, key, "left")
    return both.select(
        *key,
        "pages",
        (F.col("texts") - F.coalesce("same", F.lit(0))).alias("varying"),
        (F.col("chars") / F.col("pages")).alias("chars"),
        ((F.col("chars") - F.coalesce("own_chars", F.lit(0))) / F.col("pages")).alias("weight"),
        F.coalesce("own", F.array().cast("array<long>")).alias("own"),
    )


def readings(pages: DataFrame) -> DataFrame:
    """(host, template, slots) with chosen, which slots hold the article, and own, the wrapper's text in them.

    Pages that hardly differ in any text are copies of each other, which does not tell what belongs to the wrapper.
    """
    kinds = pages.select("host", "template", "slots").distinct()
    at = kinds.select("*", F.posexplode("slots").alias("at", "slot")).withColumn("scope", F.explode(F.array("template", F.lit(0).cast("long"))))
    laid = at.join(wrappers(pages), ["host", "scope", "slot"]).groupBy("host", "template", "slots")
    host = F.col("scope") == 0
    found = laid.agg(
        F.sort_array(F.collect_list(F.when(host, F.struct("at", "weight", "chars")))).alias("host_slots"),
        F.flatten(F.collect_list("own")).alias("own"),
        (F.sum(F.when(host, F.col("varying"))) * 2 >= F.max(F.when(host, F.col("pages")))).alias("differ"),
    )
    weights = F.when(F.col("differ"), F.col("host_slots.weight")).otherwise(F.col("host_slots.chars"))
    own = F.when(F.col("differ"), F.col("own")).otherwise(F.array().cast("array<long>"))
    return found.select("host", "template", "slots", F.pandas_udf(choose_slots, "array<boolean>")("slots", weights).alias("chosen"), own.alias("own"))


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page; null html gives an empty text.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by line feeds.
    """
    host = F.coalesce(F.regexp_extract("url", r"^[a-zA-Z]+://([^/?#]*)", 1), F.lit(""))
    read = pages.select("page_id", "url", host.alias("host"), F.pandas_udf(read_page, PAGE)("html").alias("page")).select("page_id", "url", "host", "page.*")
    read = written(read.withColumn("template", F.xxhash64("groups")).drop("groups"), "pages", compression="zstd")
    # Written first: Spark then knows its size, and moves no page to meet a small table.
    joined = read.join(written(readings(read), "readings"), ["host", "template", "slots"], "left")
    wanted = F.filter("blocks", lambda b: F.get("chosen", b.slot) & ~F.array_contains("own", F.xxhash64(F.get("slots", b.slot), b.text)))
    text = F.coalesce(F.array_join(F.transform(wanted, lambda b: b.text), "\n"), F.lit(""))
    return joined.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
