"""Main text of web pages, from templates deduced over the pages of each host.

A page is read as elements with blocks of text. Its tokens are the elements and the word
windows of each block, told apart by path and attributes. A host's pages are compared in groups,
and what recurs is counted over all groups. A token's occurrence vector is its count on each page
of a group.

1. Tokens with the same vector form a class. A class is valid if it recurs on most pages
   that have its elements; what changes its order from page to page is taken out of it.
   A page that breaks off or lacks a part gives some tokens another vector, so it splits a
   class, and both parts stay valid.
2. The largest class is the frame of the template. The others are nested into its slots: a
   token has to stand in the same slot on all pages.
3. Blocks that mostly consist of template tokens are the host's; all others are slots, and
   are taken whole. Within an article element, or among a page's own paragraphs, the host's
   blocks stay too: there they are recurring headings and phrases of the articles.

Pages that share most of their article's words count once. A host may hold many copies of
one article, and a template that learned their words would leave nothing to extract.
"""

from __future__ import annotations

import functools
import html
import itertools
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from borrowlens.llm.common import slices, stored
from borrowlens.llm.url_cascade import url_host

#: Elements that run on within a line; all others end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark output q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr input link meta param source track".split())
#: Elements whose end tag may be left out, with those that end them.
ENDED_BY = {
    "head": frozenset(("body",)),
    "p": frozenset("address article aside blockquote body dd details div dl dt fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section table td th tr ul".split()),
    "li": frozenset(("li",)),
    "dt": frozenset(("dt", "dd")),
    "dd": frozenset(("dt", "dd")),
    "td": frozenset(("td", "th", "tr")),
    "th": frozenset(("td", "th", "tr")),
    "tr": frozenset(("tr",)),
}
#: Elements whose text isn't shown as part of the page.
HIDDEN = frozenset(("svg", "template", "textarea", "title"))
#: Elements that by their meaning stand beside an article.
APART = frozenset("aside button dialog footer form head header menu nav noscript search select".split())
#: Names that mark such parts, where a host's template has them as a class, id or role.
APART_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header menu nav navbar navigation newsletter notice popup promo related share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
ARTICLE = frozenset(("article", "main"))
#: Elements that hold a paragraph, a heading or an entry of a list or table.
TEXT_BLOCKS = frozenset("blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split())

#: About so many pages of a host are compared with each other at a time; smaller hosts are compared whole.
GROUP_PAGES = 200
#: A template needs so many distinct pages.
LEAST_PAGES = 3
#: Words in a token; a shorter run is one token.
WINDOW = 5

TAG = re.compile(r"""(?is)<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?/][^>]*>""")
NAMES = re.compile(r"""(?is)\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")

#: Word windows by element; an element of the template without fixed words has none.
Template = dict[str, frozenset[str]]


@functools.lru_cache(100_000)
def _path(parent: str, name: str) -> str:
    """A short name for the path of an element, so that deep nesting costs no more than its tags."""
    return blake2b(f"{parent}/{name}".encode(), digest_size=8).hexdigest()


def _windows(words: list[str]) -> list[str]:
    return [" ".join(words[i : i + WINDOW]) for i in range(max(len(words) - WINDOW, 0) + 1)]


class Page:
    """A page's elements in the order of their opening tags, and its runs of text.

    An element that isn't closed ends with the one around it. ``keys`` hold each element's
    path and attributes, with numbers in them read as 0.
    """

    def __init__(self, page: str):
        self.names, self.parents, self.keys = [""], [0], [""]
        self.marked = [False]
        self.runs: list[tuple[int, list[str]]] = []  # element, words
        paths, open_, hidden, at = [""], [0], 0, 0
        run: list[str] = []

        def end_run() -> None:
            if words := "".join(run).split():
                self.runs.append((open_[-1], words))
            run.clear()

        for tag in TAG.finditer(page):
            if not hidden and tag.start() > at:
                run.append(html.unescape(page[at : tag.start()]))
            at = tag.end()
            name = (tag[3] or "").lower()
            if not name or name in INLINE:
                continue
            end_run()
            if tag[2]:
                if any(self.names[i] == name for i in reversed(open_)):
                    while self.names[last := open_.pop()] != name:
                        hidden -= self.names[last] in HIDDEN
                    hidden -= name in HIDDEN
                continue
            while name in ENDED_BY.get(self.names[open_[-1]], ()):
                open_.pop()
            if name in VOID or tag[4].endswith("/"):
                continue
            own = " ".join(map("".join, NAMES.findall(tag[4]))).lower().split() if tag[4] else []
            paths.append(_path(paths[open_[-1]], name))
            self.keys.append(" ".join((paths[-1], *(re.sub(r"\d+", "0", n) for n in own))))
            self.marked.append(not APART_NAMES.isdisjoint(own))
            self.parents.append(open_[-1])
            self.names.append(name)
            open_.append(len(self.names) - 1)
            hidden += name in HIDDEN
        if not hidden:
            run.append(html.unescape(page[at:]))
        end_run()

    def tokens(self) -> list[tuple[str, str]]:
        """The page's tokens in order: (key, "") for an element, (key, window) for its words."""
        out, begun = [], 0
        for element, words in self.runs:
            out += [(key, "") for key in self.keys[begun : element + 1]]
            begun = max(begun, element + 1)
            out += [(self.keys[element], window) for window in _windows(words)]
        return out + [(key, "") for key in self.keys[begun:]]

    def _is_slot(self, element: int, words: list[str], template: Template | None) -> bool:
        """Are most words of a block the page's own?"""
        fixed = template.get(self.keys[element]) if template else None
        if not fixed:
            return True
        recurring = set()
        for i, window in enumerate(_windows(words)):
            if window in fixed:
                recurring.update(range(i, min(i + WINDOW, len(words))))
        return 2 * len(recurring) < len(words)

    def article(self, template: Template | None = None) -> list[list[str]]:
        """The words of the article's blocks; without an article or main element, of all that isn't the host's.

        An element that holds the article, or most of the words in the page's slots, is never set apart.
        """
        slots = [self._is_slot(element, words, template) for element, words in self.runs]
        size, holds = [0] * len(self.names), [n in ARTICLE for n in self.names]
        own_text = set()  # elements with paragraphs that are slots
        for (element, words), slot in zip(self.runs, slots):
            size[element] += slot * len(words)
            if slot and self.names[element] in TEXT_BLOCKS:
                own_text.add(self.parents[element])
        for i in range(len(size) - 1, 0, -1):
            size[self.parents[i]] += size[i]
            holds[self.parents[i]] |= holds[i]
        apart, inside = [False], [False]
        for i in range(1, len(size)):
            name, parent = self.names[i], self.parents[i]
            beside = name in APART or (self.marked[i] and (template is None or self.keys[i] in template))
            apart.append(apart[parent] or (beside and not holds[i] and 2 * size[i] <= size[0]))
            inside.append(inside[parent] or name in ARTICLE)
        shown = [(element, words, slot) for (element, words), slot in zip(self.runs, slots) if not apart[element]]
        among = lambda element: self.names[element] in TEXT_BLOCKS and self.parents[element] in own_text
        return [words for element, words, _ in shown if inside[element]] or [words for element, words, slot in shown if slot or among(element)]


def _in_order(places: list[int]) -> set[int]:
    """Positions of a longest rising part of ``places``."""
    ends: list[int] = []
    last: list[int] = []
    before: list[int] = []
    for i, place in enumerate(places):
        at = bisect_left(ends, place)
        ends[at:] = [place] if at == len(ends) else [place, *ends[at + 1 :]]
        last[at : at + 1] = [i]
        before.append(last[at - 1] if at else -1)
    found, i = set(), last[-1] if last else -1
    while i >= 0:
        found.add(i)
        i = before[i]
    return found


def count_tokens(pages: list[str], alone: bool = False) -> Iterator[tuple[str, str, int, int]]:
    """(element, window, pages, fixed): how many distinct ones of some pages hold a token, and as a fixed part.

    There is a row without a window for each element, and one for each window on more than a
    third of the pages with its element. With ``alone``, no other pages will be counted, and
    windows that don't recur here are left out. Too few distinct pages give no rows.
    """
    distinct: list[Page] = []
    sizes: list[int] = []
    articles: defaultdict[str, list[int]] = defaultdict(list)  # those with a window
    for page in map(Page, pages):
        own = {window for words in page.article() for window in _windows(words)}
        shared = Counter(itertools.chain.from_iterable(map(articles.__getitem__, own & articles.keys())))
        if own and not any(2 * n >= min(len(own), sizes[other]) for other, n in shared.items()):
            for window in own:
                articles[window].append(len(distinct))
            sizes.append(len(own))
            distinct.append(page)
    if len(distinct) < LEAST_PAGES:
        return

    listed = [page.tokens() for page in distinct]
    held = Counter(itertools.chain.from_iterable(map(set, listed)))
    having = lambda token: held[token[0], ""] if token[1] else len(distinct)
    recurring = {token for token, n in held.items() if n >= LEAST_PAGES and 2 * n > having(token)}
    vectors: defaultdict[tuple[str, str], list[tuple[int, int]]] = defaultdict(list)
    places: list[dict[tuple[str, str], int]] = []
    for n, tokens in enumerate(listed):
        found = [(token, place) for place, token in enumerate(tokens) if token in recurring]
        places.append(dict(reversed(found)))
        for token, count in Counter(token for token, _ in found).items():
            vectors[token].append((n, count))
    classes: defaultdict[tuple[tuple[int, int], ...], list[tuple[str, str]]] = defaultdict(list)
    for token, vector in vectors.items():
        classes[tuple(vector)].append(token)

    frame: list[tuple[str, str]] = []
    frame_pages: set[int] = set()
    moving = set(recurring)
    for vector, members in sorted(classes.items(), key=lambda c: (-len(c[1]), c[0])):
        members.sort(key=places[vector[0][0]].__getitem__)
        for n, _ in vector[1:]:
            kept = _in_order([places[n][token] for token in members])
            members = [token for i, token in enumerate(members) if i in kept]
        if not frame:
            frame, frame_pages = members, {n for n, _ in vector}
        else:
            slots = [[places[n][token] for token in frame] for n, _ in vector if n in frame_pages]
            common = [places[n] for n, _ in vector if n in frame_pages]
            members = [token for token in members if len({bisect_left(slot, place[token]) for slot, place in zip(slots, common)}) <= 1]
        moving.difference_update(members)
    for token, n in held.items():
        if not token[1] or (n >= LEAST_PAGES and token in recurring) or (not alone and 3 * n > having(token)):
            yield *token, n, 0 if token in moving else n


def deduce_template(pages: list[str]) -> Template | None:
    """The template of a few pages, or None if there are too few distinct ones."""
    counts = list(count_tokens(pages, alone=True))
    having = {key: n for key, window, n, _ in counts if not window}
    template: defaultdict[str, set[str]] = defaultdict(set)
    for key, window, _, fixed in counts:
        if fixed >= LEAST_PAGES and 2 * fixed > having[key if window else ""]:
            template[key].update([window] if window else [])
    return {key: frozenset(windows) for key, windows in template.items()} or None


def article_text(page: str, template: Template | None = None) -> str:
    """The article's text: references decoded, white space runs and block ends turned into one space."""
    return " ".join(word for words in Page(page).article(template) for word in words)


@functools.lru_cache(256)
def _read(template: str | None) -> Template | None:
    if template is None:
        return None
    return {key: frozenset(windows) for key, *windows in (line.split("\t") for line in template.split("\n"))}


def host_templates(pages: DataFrame) -> DataFrame:
    """(host, template): each host's template as text; hosts with too few distinct pages have none.

    ``pages`` has host and html. All pages count. They are dealt into groups by a hash of
    their html, so that a large host spreads over many tasks and equal pages meet. What the
    groups count is added up for each host.
    """
    keyed = pages.select("host", "html", F.xxhash64("html").alias("copy"))
    hosts = stored(pages.groupBy("host").agg(F.ceil(F.count(F.lit(1)) / GROUP_PAGES).alias("groups")), "page-hosts")
    dealt = keyed.join(hosts, "host").withColumn("group", F.pmod("copy", "groups")).repartition("host", "group")

    def run(group: pa.Table) -> pa.Table:
        rows = list(count_tokens(group.sort_by("copy").column("html").to_pylist(), alone=group.column("groups")[0].as_py() == 1))
        columns = zip(*rows) if rows else [[]] * 4
        types = (pa.string(), pa.string(), pa.int64(), pa.int64())
        host = pa.array([group.column("host")[0].as_py()] * len(rows), pa.string())
        return pa.table([host, *(pa.array(c, t) for c, t in zip(columns, types))], ["host", "element", "words", "pages", "fixed"])

    distinct = dealt.dropDuplicates(["host", "group", "copy"])
    counted = distinct.groupBy("host", "group").applyInArrow(run, "host string, element string, words string, pages long, fixed long")
    counts = stored(counted, "page-tokens")

    # The page itself is the element without a name.
    totals = counts.where("element = '' AND words = ''").groupBy("host").agg(F.sum("pages").alias("host_pages"))
    tokens = counts.groupBy("host", "element", "words").agg(F.sum("pages").alias("pages"), F.sum("fixed").alias("fixed")).join(totals, "host")
    having = F.max(F.when(F.col("words") == "", F.col("pages"))).over(Window.partitionBy("host", "element"))
    tokens = tokens.withColumn("having", F.when(F.col("words") == "", F.col("host_pages")).otherwise(having))
    fixed = tokens.where((F.col("fixed") >= LEAST_PAGES) & (2 * F.col("fixed") > F.col("having")))
    lines = fixed.groupBy("host", "element").agg(F.array_sort(F.collect_list(F.nullif("words", F.lit("")))).alias("words"))
    line = F.concat_ws("\t", "element", "words")
    return stored(lines.groupBy("host").agg(F.concat_ws("\n", F.array_sort(F.collect_list(line))).alias("template")), "page-templates")


def extract_articles(pages: DataFrame) -> DataFrame:
    """(page_id, url, text): the main text of each page, one row for each row of ``pages``.

    Null html counts as empty and gives an empty text. Pages without a host share one
    template. On hosts with fewer than three distinct pages nothing is known to recur. Other columns are ignored.
    """
    pages = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), F.coalesce("html", F.lit("")).alias("html"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = [article_text(page, _read(template)) for page, template in zip(part.column(2).to_pylist(), part.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kept = pages.join(host_templates(pages), "host", "left").select(F.col("page_id").cast("long"), "url", "html", "template")
    return kept.mapInArrow(run, "page_id long, url string, text string")
