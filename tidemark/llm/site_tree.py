"""Main text of web pages, with the help of each site's style tree.

Pages of one host are merged into a tree of element paths.  A branch whose texts
return on many pages and whose layout never varies is page furniture; one whose
texts are new on every page is content.  Both are measured as entropies over the
pages that hold the branch, and branches of low importance are cut from each page.
Elements that say what they are (``nav``, ``footer``, ``class="advert"``) need no
evidence, which also serves hosts with a single page.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import drop_clashes, written

#: Elements whose content readers never see as text.
SILENT = frozenset("head title script style noscript template iframe object svg math canvas audio video map".split())
#: Elements that are page furniture by their own meaning.
ASIDE = frozenset("nav footer aside button select textarea label fieldset dialog menu".split())
#: Names of page furniture in a class, id or role.
FURNITURE = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies"
    " disqus footer header masthead menu modal nav navbar navigation newsletter notice notification pagination popup promo"
    " promoted related replies reply share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split()
)
#: Words that may follow such a name without changing what it names, as in comment-list.
FILLERS = frozenset(
    "area articles bar block body box button buttons cell col column container content form group inner item items link links list panel"
    " posts row section slot unit wrap wrapper".split()
)
#: Words that place furniture on the page; a wrapper of the whole page may be named for it, too.
SIDES = frozenset("left right top bottom primary secondary first second".split())
#: A header that is named for one of these belongs to the text.
TEXTS = frozenset("article content entry post section story".split())
CONTENT = frozenset(("article", "main"))
#: The style tree ends at this depth.  Deeper elements count as part of their ancestor
#: there, which keeps the work on a page in proportion to its length.
DEPTH = 100
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q rp rt ruby s samp small span strike strong"
    " sub sup time tt u var".split()
)
#: A start tag closes an open element of its group, up to the next container.
CLOSES = {t: group for group in ({"p"}, {"li"}, {"dt", "dd"}, {"td", "th"}, {"tr"}, {"option"}) for t in group}
CONTAINERS = frozenset("article main section div ul ol dl table body td th blockquote nav aside footer header form".split())
_NAME = re.compile(r"[a-z]+")
#: Attributes that can tell what an element is for.
NAMING = frozenset(("class", "id", "role", "hidden", "aria-hidden"))
BLOCK_TEXT = frozenset("h1 h2 h3 h4 h5 h6 pre".split())


def names_furniture(attrs: dict[str, str | None]) -> str | None:
    """Whether a class, id or role calls the element page furniture.

    A whole name has to, such as ``site-header`` or ``comment-list``, not a word in
    it: ``share-price`` and ``related-work`` don't.  The answer is ``wrapper`` if the name only says
    on which side the furniture is, since that may describe the page around it.
    """
    if NAMING.isdisjoint(attrs):
        return None
    found = {"furniture"} if "hidden" in attrs or attrs.get("aria-hidden") == "true" else set()
    for value in (attrs.get("class"), attrs.get("id"), attrs.get("role")):
        for name in (value or "").split():
            words = _NAME.findall(re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower())
            if not words or words[0] in ("has", "with", "no", "without"):
                continue
            while len(words) > 1 and words[-1] in FILLERS:
                words.pop()
            sided = words[-1] in SIDES
            while len(words) > 1 and (words[-1] in SIDES or words[-1] in FILLERS):
                words.pop()
            if words[-1] in FURNITURE and not (words[-1] == "header" and not TEXTS.isdisjoint(words)):
                found.add("wrapper" if sided else "furniture")
    return min(found, default=None)  # "furniture" sorts first and is the stronger


def branches(path: str) -> list[str]:
    """A path and all its ancestors: ``/a/b`` gives ``/a`` and ``/a/b``."""
    return [path[: m.start()] for m in re.finditer(r"(?<=.)/|$", path)]


class PageBlocks(HTMLParser):
    """Collects (path, text, place) blocks and the child sequence of each path.

    The place is ``article`` inside an article or main element, ``furniture`` in
    elements that say so, and ``open`` where only the site's other pages can tell.
    A ``wrapper`` (a form, or a part named for its side) is furniture but for the
    articles in it.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, str, str]] = []
        self.layouts: list[tuple[str, str]] = []
        self._text: list[str] = []
        # An open element: tag, path, place (None: silent), inside an article, tags of its children.
        self._open: list[tuple[str, str, str | None, bool, list[str]]] = [("", "", "open", False, [])]
        self._count: Counter[str] = Counter()
        self.feed(html)
        self.close()
        self._flush()
        while len(self._open) > 1:
            self._pop()

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers aren't needed; counting them costs time."""
        return j

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Whatever begins with ``<![`` is a comment up to the next ``>``, as in browsers."""
        end = self.rawdata.find(">", i)
        return len(self.rawdata) if end < 0 else end + 1

    def _flush(self) -> None:
        if not self._text:
            return
        text = " ".join("".join(self._text).split())
        self._text = []
        if text:
            self.blocks.append((self._open[-1][1], text, self._open[-1][2]))

    def _pop(self) -> None:
        tag, path, place, _, children = self._open.pop()
        self._count[tag] -= 1
        if children and place:
            self.layouts.append((path, " ".join(children)))

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self._text.append(" ")
        named = dict(attrs)
        _, path, place, inside, children = self._open[-1]
        if tag in INLINE and (place in (None, "furniture") or names_furniture(named) != "furniture"):
            return
        if tag in VOID and tag != "hr":
            return
        self._flush()
        if tag == "hr":
            return
        if tag in CLOSES or tag in CONTAINERS or tag in BLOCK_TEXT:
            group = CLOSES.get(tag, {"p"})
            near = len(self._open) - DEPTH if any(map(self._count.__getitem__, group)) else len(self._open)
            for i in range(len(self._open) - 1, max(near, 1) - 1, -1):
                if self._open[i][0] in group:
                    while len(self._open) > i:
                        self._pop()
                    break
                if self._open[i][0] in CONTAINERS and not (tag == "tr" and self._open[i][0] in ("td", "th")):
                    break
            _, path, place, inside, children = self._open[-1]
        children.append(tag)
        kind = "furniture" if tag in ASIDE or tag == "header" and not inside else "wrapper" if tag == "form" else None
        if tag not in ("html", "body", *CONTENT) or tag == "article" and inside:
            named_kind = None if tag == "header" and inside else names_furniture(named)
            kind = min(filter(None, (kind, named_kind)), default=None)
        if place and place != "furniture":
            place = None if tag in SILENT else kind or ("article" if tag in CONTENT else place)
        elif tag in SILENT:
            place = None
        if len(self._open) <= DEPTH:
            path += "/" + tag + "".join("." + c for c in sorted((named.get("class") or "").replace("/", "_").split()))
        self._open.append((tag, path, place, inside or tag in CONTENT, []))
        self._count[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._count[tag]:
            return
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i][0] == tag:
                self._flush()
                while len(self._open) > i:
                    self._pop()
                return
            if tag in INLINE and self._open[i][0] not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if self._open[-1][2]:
            self._text.append(data)


def host_of(url: Column) -> Column:
    """Lower-case host of a URL; null if there is none."""
    host = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.when(host != "", host)


def branch_importance(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``host, path, pages, importance`` for every branch of each host's style tree.

    With m pages holding a branch, a text on n of them has the entropy log n /
    log m; a branch's content importance is 1 less the mean entropy of the texts
    below it.  Its layout importance is the entropy of its child sequences.  The
    larger of both counts.
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mark = lambda t: xxhash.xxh64_intdigest(t.encode("utf-8", "surrogatepass")) - (1 << 63)
        for batch in batches:
            rows = []
            for host, page in zip(batch.column(0).to_pylist(), batch.column(1)):
                parsed = PageBlocks(page.as_py() or "")
                seen = {(p, "text", mark(t)) for p, t, _ in parsed.blocks}
                seen |= {(p, "layout", mark(s)) for p, s in parsed.layouts}
                paths = {b for p, _, _ in seen for b in branches(p)}
                rows += [(host, *f) for f in seen] + [(host, p, "page", 0) for p in paths]
            columns = zip(*rows) if rows else [()] * 4
            kinds = (pa.string(), pa.string(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["host", "path", "kind", "feature"])

    named = pages.select(host_of(F.col(url)).alias("host"), html).filter("host is not null")
    found = named.mapInArrow(features, "host string, path string, kind string, feature long")
    counts = written(found.groupBy("host", "path", "kind", "feature").agg(F.count(F.lit(1)).alias("n")), "style-tree")
    of = lambda kind, value: F.sum(F.when(F.col("kind") == kind, value))
    n = F.col("n")
    # Sums that combine before the shuffle, so a branch on very many pages is no burden.
    sums = counts.groupBy("host", "path").agg(
        of("page", n).alias("pages"), of("text", F.log(n)).alias("text_logs"), of("text", F.lit(1)).alias("texts"),
        of("layout", n).alias("layouts"), of("layout", n * F.log(n)).alias("layout_logs"),
    )
    sums = written(sums.withColumn("base", F.log(F.greatest("pages", F.lit(2)))), "branches")
    layout = (F.log("layouts") - F.col("layout_logs") / F.col("layouts")) / F.col("base")
    # A branch answers for all texts below it: each path also counts for its ancestors.
    levels = sums.filter("texts > 0").withColumn("level", F.explode(F.sequence(F.lit(2), F.size(F.split("path", "/")))))
    content = levels.groupBy("host", F.expr("substring_index(path, '/', level)").alias("path")).agg(
        (1 - F.sum(F.col("text_logs") / F.col("base")) / F.sum("texts")).alias("content")
    )
    return sums.join(content, ["host", "path"]).select(
        "host", "path", "pages", F.greatest("content", F.coalesce(layout, F.lit(0.0))).alias("importance")
    )


def main_text(
    pages: DataFrame, least: float = 0.3, evidence: int = 5, url: str = "url", html: str = "html", keep: list[str] | None = None
) -> DataFrame:
    """``pages`` (columns ``keep``, default all but the html) with ``text`` and ``n_chars``.

    Elements named as furniture go.  Of all other branches, those whose
    importance is below ``least`` on at least ``evidence`` pages of their host go
    too; inside ``article`` and ``main`` that takes half the importance and twice
    the pages.  Blocks are joined by
    line feeds, white space inside a block becomes one space.  Null and empty
    pages give an empty text; pages without a host are judged on their own.
    """
    cut = branch_importance(pages, url, html).filter((F.col("importance") < least) & (F.col("pages") >= evidence))
    sure = F.when((F.col("importance") < least / 2) & (F.col("pages") >= 2 * evidence), F.col("path"))
    cut = cut.groupBy(F.col("host").alias("_host")).agg(F.collect_set("path").alias("_cut"), F.collect_set(sure).alias("_sure"))
    cut = written(cut, "furniture")

    @F.pandas_udf("text string, n_chars long")
    def extract(documents: pd.Series, cuts: pd.Series, sure_cuts: pd.Series) -> pd.DataFrame:
        rows = []
        for page, *paths in zip(documents, cuts, sure_cuts):
            low = {place: set(p) if p is not None else set() for place, p in zip(("open", "article"), paths)}
            kept = [
                text for path, text, place in PageBlocks(page or "").blocks
                if place in low and low[place].isdisjoint(branches(path))
            ]
            rows.append("\n".join(kept))
        return pd.DataFrame({"text": rows, "n_chars": list(map(len, rows))})

    names = [c for c in (keep or pages.columns) if c not in ("text", "n_chars") and (keep or c != html)]
    source = drop_clashes(pages, ["_host", "_cut", "_sure", "_main"])
    joined = source.join(cut, host_of(F.col(url)) == F.col("_host"), "left").withColumn("_main", extract(F.col(html), F.col("_cut"), F.col("_sure")))
    return joined.select(*[F.col(f"`{c}`") for c in names], "_main.*")
