"""Main text of web pages, from the containers that a host's pages agree on.

Pages of one host are made from few templates.  Each page scores its containers by how much
of its running text they hold and by what their tags and classes say.  The best ones vote for
their path, tags and classes from the root with all digits left out.  The path with most
votes on a host is then where each of its pages is read; a page without it, or with more text
in its own best container, is read from that.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from xxhash import xxh64_intdigest

from churnscope.llm.storing import join_narrow
from churnscope.llm.url_rules import url_host

#: Elements whose content is never part of an article.
DROPPED = frozenset("head nav footer aside button select svg math iframe object dialog template menu audio video canvas".split())
#: Elements that may stand in a head; any other one ends it.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: Elements whose content is no markup.
RAW = frozenset("script style textarea title noscript iframe xmp noembed noframes".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that stand within a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter nobr output progress q "
                   "rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Start tags that end an open element of the second set, unless one of the third lies between.
IMPLIED_ENDS = (
    (frozenset({"li"}), frozenset({"li"}), frozenset({"ul", "ol", "menu"})),
    (frozenset({"dt", "dd"}), frozenset({"dt", "dd"}), frozenset({"dl"})),
    (frozenset({"td", "th"}), frozenset({"td", "th"}), frozenset({"tr", "table"})),
    (frozenset({"tr"}), frozenset({"tr"}), frozenset({"table"})),
    (frozenset({"tbody", "thead", "tfoot"}), frozenset({"tbody", "thead", "tfoot"}), frozenset({"table"})),
)
HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
#: Words in a class, id or role that mark what surrounds an article.
SURROUNDING = frozenset("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
                        "cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice overlay popup promo "
                        "related replies respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
#: Those of them that also stand in names of articles' parts, such as share-price or related-work.  They only count
#: in names that have no other words than these and the marks above.
AMBIGUOUS = frozenset("banner menu modal notice overlay promo related replies respond share sharing signup social sponsor subscribe widget".split())
PLAIN_WORDS = frozenset("all and area article articles bar block bottom box btn button buttons column container content div email footer form group "
                        "header icons inner item items left line link links list main media more news outer panel post posts right row section "
                        "site slot stories story text this title to top us wrap wrapper".split())
#: Those of them whose text is never the article, however long it is.
NEVER_ARTICLE = frozenset("ad ads advert adverts advertisement advertising comment comments consent cookie cookies disqus gdpr replies respond".split())
#: Words in a class, id or role that mark an article.
ARTICLE_WORDS = frozenset("article articlebody body content entry main post story text".split())

# A quote only opens a value after an equals sign; elsewhere it is a character like any other.
_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)>|<[!?][^>]*>", re.S)
_ATTRIBUTE = re.compile(r"([^\s=/]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|(\S*)))?")
_WORDS = re.compile(r"[a-z]+")
_NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)


def read_attributes(text: str) -> tuple[list[str], bool]:
    """The lower-cased names in an element's class, id, role and itemprop, and whether it is hidden."""
    names, hidden = [], False
    for name, double, single, bare in _ATTRIBUTE.findall(text):
        name, value = name.lower(), double or single or bare
        if name in ("class", "id", "role", "itemprop"):
            names += value.lower().split()
        hidden |= name == "hidden" or name == "style" and bool(_NOT_SHOWN.search(value)) or name == "aria-hidden" and value.lower() == "true"
    return names, hidden


def marks_of(name: str) -> set[str]:
    """Words by which a name marks an element; a page that has-sidebar is none."""
    words = _WORDS.findall(name)
    marks = {w for before, w in zip(["", *words], words) if before not in ("has", "with", "no")}
    if marks & AMBIGUOUS and not all(w in SURROUNDING or w in PLAIN_WORDS for w in words):
        marks -= AMBIGUOUS
    return marks


class Element:
    __slots__ = ("tag", "parent", "block", "path", "bonus", "dropped", "doubtful", "foreign", "depth", "size", "linked", "titles", "level", "start", "end")

    def __init__(self, tag: str, attributes: str, parent: Element | None, start: int):
        names, hidden = read_attributes(attributes) if attributes else ([], False)
        words = _WORDS.findall(" ".join(names))
        marks = set().union(*map(marks_of, names))
        self.block = parent.block if tag in INLINE and parent else self  # the nearest one that is not inline
        self.tag, self.parent, self.start, self.end = tag, parent, start, None
        label = f"{parent.path if parent else 0}>{tag}.{'.'.join(words)}"
        self.path = xxh64_intdigest(label.encode()) >> 1
        self.depth = parent.depth + 1 if parent else 0
        self.size = self.linked = self.titles = 0  # characters: all, in links, in headings
        self.level = int(tag[1]) if tag in HEADINGS else 7  # of the highest heading within
        self.bonus = 500 * (tag == "article") + 300 * (tag == "main") + 200 * bool(marks & ARTICLE_WORDS)
        self.dropped = bool(parent and parent.dropped) or tag in DROPPED or hidden
        # Whether these surround the article or hold it shows when the whole page is read.
        self.doubtful = tag == "form" or tag not in ("html", "body", "main") and bool(marks & SURROUNDING)
        self.foreign = bool(parent and parent.foreign) or tag not in ("html", "body", "main") and bool(marks & NEVER_ARTICLE)


def drop_surroundings(elements: list[Element]) -> None:
    """Drops forms and containers marked as surroundings, unless they hold the article.

    They do if a main element is in them, an article longer than all text outside such
    containers, or most of the page's running text; text beside a main element, or
    beside an article outside such containers, does not count for that.  Sizes become those of what is left.
    """
    outside, inner, doubted, in_main = 0, {}, set(), set()
    for e in elements:
        if e.doubtful or e.parent in doubted:
            doubted.add(e)
        else:
            outside += e.size - e.linked
        if e.tag == "main" or e.tag == "article" and e not in doubted or e.parent in in_main:
            in_main.add(e)
    counted = in_main if any(e.size for e in in_main) else set(elements)
    running = sum(e.size - e.linked for e in counted if not e.foreign)
    holders = set()
    for e in reversed(elements):
        inner[e] = inner.get(e, 0) + e.size - e.linked
        if not e.foreign and not e.dropped and (e.tag == "main" or e.tag == "article" and not e.doubtful and inner[e] > outside):
            holders.add(e)
        if e.doubtful and (e.foreign or e not in holders and (e not in counted or 2 * inner[e] <= running)):
            e.dropped = True
        elif e.parent:
            inner[e.parent] = inner.get(e.parent, 0) + inner[e]
            if e in holders:
                holders.add(e.parent)
    for e in elements[1:]:
        e.dropped = e.dropped or e.parent.dropped
        if e.dropped:
            e.size = e.linked = 0


def parse(html: str) -> tuple[list[Element], list[tuple[str, Element]]]:
    """All elements, and the blocks of text in page order with the element that each begins in.

    Blocks of dropped elements are empty or left out, and so are those of headers except for headings.
    """
    root = Element("", "", None, 0)
    elements, stack, blocks, pieces = [root], [root], [], []
    owner, is_open = root, Counter()  # how many elements of each tag are open

    def close_block() -> None:
        nonlocal pieces
        if pieces:
            blocks.append((pieces, owner))
            pieces = []

    def pop_to(index: int) -> None:
        for element in stack[index:]:
            element.end = len(blocks)
            is_open[element.tag] -= 1
        del stack[index:]

    def close(wanted: frozenset | set, within: frozenset) -> bool:
        if not any(is_open[tag] > 0 for tag in wanted):
            return False
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in wanted:
                if stack[i].tag not in INLINE:
                    close_block()
                pop_to(i)
                return True
            if stack[i].tag in within:
                return False
        return False

    def add(text: str) -> None:
        nonlocal owner
        if stack[-1].tag == "head" and text and not text.isspace():
            close({"head"}, frozenset())
        top = stack[-1]
        if top.dropped or not text:
            return
        if is_open["header"] > 0 and not any(e.tag in HEADINGS for e in stack[-8:]):
            return
        text = unescape(text)
        if not pieces:
            owner = top.block
        pieces.append((text, top))
        if not text.isspace():
            top.size += len(text)
            if any(e.tag == "a" for e in stack[-4:]):
                top.linked += len(text)

    at = 0
    scopes = frozenset({"table", "td", "th", "button", "object", "caption"})
    last = html.rfind(">") + 1  # what follows has no whole tag
    while match := _TAG.search(html, at, last):
        add(html[at:match.start()])
        at = match.end()
        tag = (match[2] or "").lower()
        if not tag:
            continue
        block = tag not in INLINE
        if match[1]:
            if block:
                close_block()
            close({tag}, frozenset() if block else scopes)
        else:
            if stack[-1].tag == "head" and tag not in IN_HEAD:
                close({"head"}, frozenset())
            if block:
                close_block()
                close({"p"}, scopes)
                for starts, ended, within in IMPLIED_ENDS:
                    if tag in starts:
                        close(ended, within)
            if tag in RAW:
                end = re.compile(f"</{tag}\\b[^>]*>", re.I).search(html, at)
                at = end.end() if end else len(html)
            elif tag in VOID:
                add(" ")
            else:
                stack.append(Element(tag, match[3], stack[-1], len(blocks)))
                elements.append(stack[-1])
                is_open[tag] += 1
    add(html[at:])
    close_block()
    pop_to(0)
    drop_surroundings(elements)
    for element in reversed(elements[1:]):
        element.parent.size += element.size
        element.parent.linked += element.linked
        if element.size:
            element.titles = element.size if element.tag in HEADINGS else element.titles
            element.parent.titles += element.titles
            element.parent.level = min(element.parent.level, element.level)
    return elements, [(" ".join("".join(t for t, e in held if not e.dropped).split()), owner) for held, owner in blocks]


def ranked(elements: list[Element]) -> list[tuple[int, Element]]:
    """Containers with their scores in thousandths, the best first.

    A container comes before one within it if it is marked as an article no less and adds text,
    or if it adds the title and little else.
    """
    whole = max(elements[0].size - elements[0].linked, 1)
    scores = {e: 1000 * (e.size - e.linked) // whole + e.bonus + min(20 * e.depth, 200)
              for e in elements if e.size > e.linked and not e.dropped and e.tag not in INLINE and e.tag not in HEADINGS and e.tag != "p"}
    for e in reversed(scores):
        outer = e.parent
        if outer in scores:
            added = outer.size - e.size
            beside = added - (outer.titles - e.titles)
            if added and outer.bonus >= e.bonus > 0 or outer.level <= 2 < e.level and 10 * beside <= outer.size:
                scores[outer] = max(scores[outer], scores[e] + 1)
    return sorted(((score, e) for e, score in scores.items()), key=lambda s: -s[0])


def votes(html: str) -> list[tuple[int, int]]:
    """Paths and scores of a page's three best containers, each path once."""
    best: dict[int, int] = {}
    for score, element in ranked(parse(html)[0]):
        best.setdefault(element.path, score)
        if len(best) == 3:
            break
    return list(best.items())


def extract(html: str, path: int | None = None) -> str:
    """Blocks of the containers at a path, or else of the page's best one, joined by blank lines."""
    elements, blocks = parse(html)
    own = ranked(elements)
    if not own:
        return ""
    agreed = [e for e in elements if e.path == path and not e.dropped]
    best = own[0][1]
    # A page that marks no container of its own is one whole body, of which the article may be half.
    least = 0.5 if best.tag in ("", "html", "body") else 1
    if sum(e.size for e in agreed) < least * best.size:
        agreed = [best]
    spans, last = [], 0
    for element in agreed:
        spans += blocks[max(element.start, last):element.end]
        last = max(last, element.end)
    return "\n\n".join(text for text, _ in spans if text)


def extract_pages(pages: DataFrame, html: str = "html", url: str = "url") -> DataFrame:
    """Adds ``text``, the main text of every page, and ``host``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and readers' comments
    are left out.  White space within a block becomes one space; blocks are joined by a blank
    line.  Null and empty pages have an empty text.  Pages without a host vote together.
    Columns already named like the new ones are replaced.
    """
    hosted = pages.withColumn("host", url_host(url))

    @F.arrow_udf("array<struct<path: long, score: long>>")
    def vote(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([[{"path": p, "score": s} for p, s in votes(value.as_py() or "")] for value in batch],
                           pa.list_(pa.struct([("path", pa.int64()), ("score", pa.int64())])))

    @F.arrow_udf("string")
    def read(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for contents, paths in batches:
            yield pa.array([extract(c.as_py() or "", p.as_py()) for c, p in zip(contents, paths)], pa.string())

    counted = (hosted.select("host", F.explode(vote(F.col(html))).alias("v")).groupBy("host", "v.path")
               .agg(F.sum("v.score").alias("votes")))
    winners = counted.groupBy("host").agg(F.max_by("path", F.struct("votes", "path")).alias("_path"))
    return join_narrow(hosted, winners, ["host"]).withColumn("text", read(F.col(html), F.col("_path"))).drop("_path")
