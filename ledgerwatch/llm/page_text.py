"""Main text of web pages by wrappers inferred per host.

Pages of one host share a layout. Each page is reduced to a stream of container
tags and text slots, in which neighbouring copies of a group count as one repeated
group. The host's streams are aligned one after another into a wrapper, a regular
expression without alternatives: what matches stays, what only some pages have
becomes an optional group. Every text slot of the wrapper then has statistics from
all pages of the host. A slot with one text on all pages belongs to the template. Of
the others, names and links of the containers around them tell the article's from
menus, notices and other furniture; a container that holds the article itself is
never furniture, whatever its name.

The pages are read twice, first for the statistics and then for the text, so that no
text has to be stored or shuffled while the wrappers are small enough to broadcast.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from html import unescape
from zlib import crc32

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerwatch.llm.batches import slices, staged

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|noscript|template|svg|iframe|textarea|select)\b.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|([^<]+|<)",
    re.S | re.I,
)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
CONTAINERS = frozenset("body main article section div nav header footer aside form ul ol dl table".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
FURNITURE_TAGS = frozenset("nav header footer aside form".split())
#: Words in class, id or role that mark a container as something other than the article.
FURNITURE = frozenset(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies disqus footer "
    "login menu modal nav navbar navigation newsletter notice pagination popup promo promoted sidebar signup sponsor sponsored subscribe toolbar".split()
)
#: Words that do so only where most of the container's text is links.
LINK_LISTS = frozenset("form related search share sharing social teaser widget".split())
SLOT = "#"
#: So many different articles have to share a slot's text before it counts as part of the template.
SAME_ON = 5
#: Shares of the text from which on a container holds the article: of text in article tags, or of all text where there are none.
MOST_MARKED, MOST_TEXT = 0.5, 0.75
#: Most layouts aligned into one wrapper. Hosts with more get several wrappers.
LAYOUTS = 500
#: Different articles are counted by so many buckets of their hashes.
ARTICLES = 1024
SLOTS = pa.list_(pa.struct([("slot", pa.int32()), ("hash", pa.int64()), ("chars", pa.int64()), ("links", pa.int64())]))


def read_page(html: str) -> tuple[list[str], list[str], list[int]]:
    """The page as a stream of container tags and slots, each slot's text blocks, joined by blank lines, and its characters in links."""
    stream, slots, links, blocks, text, open_ = [], [], [], [], [], []
    linked, in_link, in_button = 0, False, False

    def end_block() -> None:
        block = " ".join(unescape("".join(text)).split())
        text.clear()
        if block:
            blocks.append(block)

    def end_slot() -> None:
        nonlocal linked
        end_block()
        if blocks:
            stream.append(SLOT)
            slots.append("\n\n".join(blocks))
            links.append(linked)
            blocks.clear()
        linked = 0

    for skipped, closing, tag, attributes, plain in TOKEN.findall(html):
        if plain:
            if not in_button:
                text.append(plain)
                linked += len(plain.strip()) * in_link
        elif tag:
            tag = tag.lower()
            if tag == "a":
                in_link = not closing
            elif tag == "br":
                text.append(" ")
            elif tag == "button":
                in_button = not closing
            elif tag in CONTAINERS:
                end_slot()
                in_link = in_button = False
                if not closing:
                    names = " ".join(sorted({w for m in NAMED.findall(attributes) for w in re.split(r"[\s_-]+", "".join(m).lower()) if w and not w.isdigit()}))
                    open_.append(tag)
                    stream.append(f"{tag} {names}".strip())
                elif tag in open_:
                    while (last := open_.pop()) != tag:
                        stream.append("/" + last)
                    stream.append("/" + tag)
            elif tag not in INLINE:
                end_block()
                in_button = False
    end_slot()
    return stream, slots, links


def folded(stream: list[str]) -> tuple[list[str], list[int]]:
    """Neighbouring copies of a group as one; for each token of the stream its place in the result."""
    out, place = [], []
    for token in stream:
        out.append(token)
        place.append(len(out) - 1)
        if token.startswith("/"):
            # The group that just closed, and the one before it.
            depth, start = 0, len(out)
            while start and (depth or start == len(out)):
                start -= 1
                depth += out[start].startswith("/") - (out[start] != SLOT and not out[start].startswith("/"))
            size = len(out) - start
            if out[start - size : start] == out[start:] and start >= size:
                del out[start:]
                place = [p - size if p >= start else p for p in place]
    return out, place


def align(wrapper: list[str], stream: list[str]) -> tuple[list[str], list[int], list[int]]:
    """The wrapper with what the stream adds, and the places in it of the old wrapper's and the stream's tokens."""
    merged, old, new = [], [0] * len(wrapper), [0] * len(stream)
    for kind, a, b, c, d in SequenceMatcher(None, wrapper, stream, autojunk=False).get_opcodes():
        for k in range(a, b):
            old[k] = len(merged)
            if kind == "equal":
                new[c + k - a] = len(merged)
            merged.append(wrapper[k])
        if kind != "equal":
            for k in range(c, d):
                new[k] = len(merged)
                merged.append(stream[k])
    return merged, old, new


def article_slots(stream: list[str], weights: list[int], chars: list[int], links: list[int]) -> list[bool]:
    """Which slots look like the article's, by the containers around them.

    ``weights`` says how much of each slot counts as content, ``chars`` and ``links``
    how long its text is and how much of it stands in links.
    """
    n, nodes, open_ = 0, [], []
    for token in stream:
        if token == SLOT:
            n += 1
        elif token.startswith("/"):
            nodes[open_.pop()][3] = n
        else:
            tag, *names = token.split()
            within = any(nodes[k][0] == "article" for k in open_)
            named = tag != "body" and (tag in FURNITURE_TAGS and not (tag == "header" and within) or not FURNITURE.isdisjoint(names))
            open_.append(len(nodes))
            nodes.append([tag, named, n, None, not LINK_LISTS.isdisjoint(names)])
    nodes = [(tag, named, start, n if end is None else end, listed) for tag, named, start, end, listed in nodes]

    def inside(kind: str) -> list[bool]:
        slots = [False] * n
        for tag, named, start, end, listed in nodes:
            if tag == kind and not named and not listed:
                slots[start:end] = [True] * (end - start)
        return slots

    article, main = inside("article"), inside("main")
    marked = article if any(article) else main
    content = [w if m or not any(marked) else 0 for w, m in zip(weights, marked)]
    most = (MOST_MARKED if any(marked) else MOST_TEXT) * sum(content)
    fit = [a or m for a, m in zip(article, main)] if any(marked) else [True] * n
    for _, named, start, end, listed in nodes:
        listed = listed and 2 * sum(links[start:end]) > sum(chars[start:end])
        if (named or listed) and not sum(content[start:end]) > most:
            fit[start:end] = [False] * (end - start)
    return fit


def _wrap(host: pd.DataFrame) -> pd.DataFrame:
    """Which slots of each layout of a host hold its articles' text."""
    host = host.sort_values(["pages", "layout"], ascending=[False, True])
    wrapper: list[str] = []
    places: list[list[int]] = []
    layouts = [text.split("\n") for text in host["layout"]]
    for layout in layouts:
        wrapper, old, new = align(wrapper, layout)
        places = [[old[p] for p in place] for place in places]
        places.append([p for p, token in zip(new, layout) if token == SLOT])

    texts, articles = {}, {}
    slots = [sorted(s, key=lambda slot: slot["slot"]) for s in host["slots"]]
    for place, found in zip(places, slots):
        for p, slot in zip(place, found):
            texts.setdefault(p, set()).update((slot["low"], slot["high"]))
            articles.setdefault(p, set()).update(slot["articles"])
    fixed = {p for p in texts if len(articles[p]) >= SAME_ON and len(texts[p]) == 1}
    fits = []
    for layout, place, found in zip(layouts, places, slots):
        chars, links = [s["chars"] for s in found], [s["links"] for s in found]
        own = article_slots(layout, [0 if p in fixed else c for p, c in zip(place, chars)], chars, links)
        fits.append([ok and p not in fixed for ok, p in zip(own, place)])
    return pd.DataFrame({"key": host["key"], "fit": fits})


def _layout(html: str) -> tuple[list[str], list[str], list[int], list[int]]:
    """The page's folded stream, its slots' texts and link characters, and the slot of the folded stream that each belongs to."""
    stream, slots, links = read_page(html)
    layout, places = folded(stream)
    number, n = {}, 0
    for p, token in enumerate(layout):
        if token == SLOT:
            number[p], n = n, n + 1
    return layout, slots, links, [number[p] for p, token in zip(places, stream) if token == SLOT]


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Layout and slot statistics of each page."""
    for batch in batches:
        for part in slices(batch, "html", 8 << 20):
            rows = []
            for html in part.column("html").to_pylist():
                layout, slots, links, own = _layout(html or "")
                hashes, chars, linked = ([0] * layout.count(SLOT) for _ in range(3))
                for k, text, inside in zip(own, slots, links):
                    hashes[k] = crc32(text.encode(), hashes[k])
                    chars[k] += len(text)
                    linked[k] += inside
                fit = article_slots(layout, chars, chars, linked)
                article = crc32(repr([h for h, ok in zip(hashes, fit) if ok or not any(fit)]).encode()) % ARTICLES
                found = [{"slot": k, "hash": h, "chars": c, "links": a} for k, (h, c, a) in enumerate(zip(hashes, chars, linked))]
                rows.append(("\n".join(layout), article, found))
            layouts, articles, found = zip(*rows)
            yield pa.RecordBatch.from_arrays([part.column("host"), pa.array(layouts), pa.array(articles), pa.array(found, SLOTS)], ["host", "layout", "article", "slots"])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Layout and texts of each page."""
    for batch in batches:
        for part in slices(batch, "html", 8 << 20):
            layouts, texts, _, own = zip(*(_layout(html or "") for html in part.column("html").to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in ("id", "url", "host")), pa.array(["\n".join(x) for x in layouts]), pa.array(texts, pa.list_(pa.string())), pa.array(own, pa.list_(pa.int32()))],
                ["id", "url", "host", "layout", "texts", "slots"],
            )


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """The article of every page as plain text.

    Character references are decoded, white space inside a block is one space, and
    blocks are joined by an empty line. Returns ``page_id``, ``url``, ``text`` (empty
    if there is none, or the page is null) and ``n_chars``. Pages without a host in
    their URL are taken as one host.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_column), F.lit("")), r"^[^/]*//([^/?#]*)", 1))
    plain = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), host.alias("host"), F.col(html_column).alias("html"))
    kind = plain.schema["id"].dataType.simpleString()
    key = F.xxhash64("host", "layout").alias("key")

    measured = plain.select("host", "html").mapInArrow(
        _measure, "host string, layout string, article bigint, slots array<struct<slot: int, hash: bigint, chars: bigint, links: bigint>>"
    )
    slots = measured.select("host", "layout", key, "article", F.inline("slots"))
    slots = slots.groupBy("host", "key", "slot").agg(
        F.min("layout").alias("layout"), F.count("*").alias("pages"), F.min("hash").alias("low"), F.max("hash").alias("high"),
        F.sum("chars").alias("chars"), F.sum("links").alias("links"), F.collect_set("article").alias("articles"),
    )
    layouts = slots.groupBy("host", "key").agg(
        F.min("layout").alias("layout"), F.max("pages").alias("pages"), F.collect_list(F.struct("slot", "low", "high", "chars", "links", "articles")).alias("slots")
    )
    layouts = staged(layouts, "layouts")
    crowd = layouts.groupBy("host").agg(F.ceil(F.count("*") / LAYOUTS).alias("parts"))
    parted = layouts.join(crowd, "host").withColumn("part", F.pmod("key", "parts"))
    # Written, so that Spark knows the size and broadcasts the wrappers only while they are small.
    wrappers = staged(parted.groupBy("host", "part").applyInPandas(_wrap, "key bigint, fit array<boolean>"), "wrappers")

    read = plain.mapInArrow(_read, f"id {kind}, url string, host string, layout string, texts array<string>, slots array<int>")
    read = read.select("id", "url", key, "texts", "slots").join(wrappers, "key", "left")
    text = F.array_join(F.filter("texts", lambda text, i: F.get("fit", F.get("slots", i))), "\n\n")
    return read.select(F.col("id").alias("page_id"), "url", F.coalesce(text, F.lit("")).alias("text")).withColumn("n_chars", F.length("text").cast("bigint"))
