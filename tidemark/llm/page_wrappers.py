"""Main text of web pages by wrappers inferred from each host's pages.

A page's markup is a stream of tokens, in which repeated neighbours fold into
groups. Aligning a host's streams one after another gives its wrapper, a regular
expression without unions: shared tokens, optional and repeated groups, and text
slots. Texts that pages share in the same place belong to the host's template.
The others tell which element holds its articles; the text comes from there,
without the template's.
"""

from __future__ import annotations

import pickle
import re
from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import join_sized, materialized

TEXT = "#text"
LONGEST_GROUP = 12
MAIN_SHARE = 0.5
LEAST_PAGES = 3
LEAST_VARYING = 0.1
PARTS = 16
DEEPEST = 500  # elements nested deeper belong to the one at this depth

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea)\b.*?(?:</\1\s*>|\Z)
    |<(/?)([a-zA-Z][^\s/>]*)((?:[^'">]+|"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))*+)(?:>|\Z)|<[!?][^>]*>""", re.DOTALL | re.IGNORECASE | re.VERBOSE)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark", "q",
          "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
ASIDE_TAGS = {"head", "nav", "header", "footer", "aside", "button", "select", "menu", "dialog", "title"}
ASIDE_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "cookie", "cookies",
               "footer", "header", "menu", "nav", "navigation", "navbar", "newsletter", "notice", "popup", "promo", "related", "share",
               "sidebar", "social", "sponsored", "subscribe", "widget"}


def parts(html: str) -> Iterator[tuple[str, str, list[str]]]:
    """Texts as (TEXT, text, []) and tags as (name or /name, '', class, id and role words) in page order."""
    at = 0
    for m in _TOKEN.finditer(html):
        if m.start() > at:
            yield TEXT, html[at:m.start()], []
        if m[3]:
            names = [] if m[2] else [w for n in _NAMES.findall(m[4]) for w in re.split(r"[\s_-]+", "".join(n).lower()) if w]
            yield m[2] + m[3].lower(), "", names
        at = m.end()
    if at < len(html):
        yield TEXT, re.sub(r"<[a-zA-Z/!][^>]*\Z", "", html[at:]), []


def walked(html: str) -> list[tuple[str, str, tuple[str, ...], bool]]:
    """Each part's kind, text and open elements, and whether it stands beside the article.

    Class words rule out an element only if it isn't <body> and doesn't enclose the
    largest <article> or <main> or, on pages without these, half of the text.
    """
    found: list[tuple[str, str, tuple[str, ...]]] = []
    elements: list[list] = []  # tag, whether its words tell of something beside, first and last part, size of its text
    opened: list[int] = []
    tags: Counter = Counter()
    path: tuple[str, ...] = ()
    size = asides = 0

    def close(place: int) -> None:
        nonlocal path, asides
        for e in opened[place:]:
            elements[e][3:] = len(found), size - elements[e][4]
            asides -= elements[e][0] in ASIDE_TAGS
            tags[elements[e][0]] -= 1
        del opened[place:]
        path = path[:place]

    for kind, text, names in parts(html):
        if kind == TEXT:
            size += 0 if asides else len(text.strip())
        elif kind[0] == "/":
            if tags[kind[1:]]:
                close(next(k for k in range(len(opened) - 1, -1, -1) if elements[opened[k]][0] == kind[1:]))
        elif kind not in VOID:
            opened.append(len(elements))
            elements.append([kind, kind == "form" or not ASIDE_WORDS.isdisjoint(names), len(found), 0, size])
            asides += kind in ASIDE_TAGS
            tags[kind] += 1
            if len(path) < DEEPEST:
                path = (*path, ".".join([kind, *names]))
        found.append((kind, text, path))
    close(0)
    core = max((e for e in elements if e[0] in ("article", "main") and e[4]), key=lambda e: e[4], default=None)
    beside = bytearray(len(found))
    for tag, worded, first, last, own in elements:
        encloses = first <= core[2] and core[3] <= last if core else own >= MAIN_SHARE * size > 0
        if tag in ASIDE_TAGS or worded and tag not in ("html", "body") and not encloses:
            beside[first:last] = b"\1" * (last - first)
    return [(*part, bool(b)) for part, b in zip(found, beside, strict=True)]


def folded(tokens: list[str]) -> tuple[list[str], list[int]]:
    """Replace runs of equal neighbours, of up to a dozen tokens each, by one repeated group; say where each result starts."""
    out: list[str] = []
    starts: list[int] = []
    for at, token in enumerate(tokens):
        out.append(token)
        starts.append(at)
        for n in range(1, min(LONGEST_GROUP, len(out) - 1) + 1):
            before = out[-n - 1]
            if before[0] == "(" and before == "(" + " ".join(out[-n:]) + ")+":
                del out[-n:], starts[-n:]
                break
            if before == token and out[-2 * n:-n] == out[-n:] and not (n == 1 and token.endswith(")+")):
                out[-2 * n:] = ["(" + " ".join(out[-n:]) + ")+"]
                del starts[1 - 2 * n:]
                break
    return out, starts


@dataclass
class Slot:
    """Texts at one place of a wrapper: those that all its pages share, by code with path and size, and the size of all by path."""

    shared: dict[int, tuple[tuple[str, ...] | None, int]]
    pages: int
    sizes: Counter

    def add(self, other: Slot) -> None:
        self.shared = {c: self.shared[c] for c in self.shared.keys() & other.shared.keys()}
        self.pages += other.pages
        self.sizes.update(other.sizes)


def text_code(text: str, path: tuple[str, ...]) -> int:
    """Tells a text in its innermost element."""
    return xxhash.xxh3_64_intdigest(f"{path[-1] if path else ''}\n{text.strip()}") >> 1


def outline(html: str) -> tuple[list[str], list[Slot | None]]:
    """The page's folded token stream, with a slot for each token that has text."""
    tokens, texts = [], []
    for kind, text, path, beside in walked(html):
        if kind != TEXT:
            tokens.append(f"<{path[-1]}>" if kind[0] != "/" and kind not in VOID else f"<{kind}>")
            texts.append(None)
        elif text.strip():
            tokens.append(TEXT)
            texts.append((text, path, beside))
    stream, starts = folded(tokens)
    slots: list[Slot | None] = []
    for a, b in zip(starts, [*starts, len(tokens)][1:], strict=True):
        own, sizes = [t for t in texts[a:b] if t], Counter()
        for text, path, beside in own:
            if not beside:
                sizes[path] += len(text.strip())
        shared = {text_code(text, path): (None if beside else path, len(text.strip())) for text, path, beside in own}
        slots.append(Slot(shared, 1, sizes) if own else None)
    return stream, slots


def add_slots(slots: list[Slot | None], others: list[Slot | None]) -> None:
    """Add the texts of another page or wrapper with the same tokens."""
    for slot, other in zip(slots, others, strict=True):
        if slot and other:
            slot.add(other)


def aligned(wrapper: list[str], slots: list[Slot | None], page: list[str], others: list[Slot | None]) -> tuple[list[str], list[Slot | None]]:
    """Widen a wrapper so that it covers another stream: what only one of them has becomes optional.

    Where both have texts, only those in common can belong to the host's template.
    """
    plain, other = ([t[1:-2] if t.endswith(")?") else t for t in tokens] for tokens in (wrapper, page))
    out: list[str] = []
    found: list[Slot | None] = []
    for same, a, b, c, d in SequenceMatcher(None, plain, other, autojunk=False).get_opcodes():
        if same == "equal":
            add_slots(slots[a:b], others[c:d])
            out += [t if t.endswith(")?") else u for t, u in zip(wrapper[a:b], page[c:d], strict=True)]
            found += slots[a:b]
        else:
            out += [t if t.endswith(")?") else f"({t})?" for t in [*wrapper[a:b], *page[c:d]]]
            found += [*slots[a:b], *others[c:d]]
    return out, found


def article_place(slots: list[Slot | None], pages: int) -> tuple[str, set[int]]:
    """The element with a host's articles, and the codes of template texts inside it.

    A text is constant if all pages with its place have it, and these are most pages
    and three at least. If nearly all text is, the pages are copies of one, and no
    text counts as constant. The element is the <article> or <main> with most other
    text, else the smallest one with at least half of it.

    An <article> or <main> holds no template text. In any other element, the article
    reaches from the wrapper's first slot with texts of the pages' own to the last
    one. Constant texts between them (headings, phrases) belong to it, as on every
    page of the host; those before and after are the template's.
    """
    every: Counter = Counter()
    fixed: Counter = Counter()
    constant: dict[int, Slot] = {}
    for place, slot in enumerate(slots):
        if slot:
            every.update(slot.sizes)
            if slot.pages >= LEAST_PAGES and 2 * slot.pages > pages:
                constant[place] = slot
                for path, size in slot.shared.values():
                    if path is not None:
                        fixed[path] += size * slot.pages
    if every.total() - fixed.total() < LEAST_VARYING * every.total():
        fixed, constant = Counter(), {}
    held: Counter = Counter()
    for path, size in (every - fixed).items():
        held.update(dict.fromkeys(path, size))
        held[""] += size
    for tag in ("article", "main"):
        if named := [e for e in held if e.partition(".")[0] == tag]:
            return max(named, key=lambda e: (held[e], e)), set()
    large = [e for e in held if held[e] >= MAIN_SHARE * held[""] > 0 and e.partition(".")[0] in {"div", "section", "td", "body"}]
    element = min(large, key=lambda e: (held[e], e), default="")

    def varies(place: int, slot: Slot) -> bool:
        size = sum(n for path, n in slot.sizes.items() if element in path)
        shared = sum(n for path, n in slot.shared.values() if path and element in path) if place in constant else 0
        return size > shared * slot.pages

    own = [place for place, slot in enumerate(slots) if slot and varies(place, slot)]
    if not own:
        return element, set()
    outside = {code for place, slot in constant.items() if not own[0] <= place <= own[-1] for code in slot.shared}
    return element, outside.difference(*(slot.shared for slot in filter(None, slots[own[0]:own[-1] + 1])))


def main_text(html: str, element: str | None, constant: Collection[int] = ()) -> str:
    """Text inside ``element`` but not in menus, notices and the like, nor the template's; blocks are joined by a space.

    A page without the element gives all such text of its body.
    """
    blocks, every = [[]], [[]]
    for kind, text, path, beside in walked(html):
        if kind == TEXT:
            if not beside and not (constant and text_code(text, path) in constant):
                every[-1].append(text)
                if element and element in path:
                    blocks[-1].append(text)
        elif kind.lstrip("/") not in INLINE:
            blocks.append([])
            every.append([])
    chosen = blocks if any(blocks) else every
    return " ".join(filter(None, (" ".join(unescape("".join(b)).split()) for b in chosen if b)))


def host_of(url: Column) -> Column:
    """Lower-case host of a URL; '' if it has none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[^:/?#]+://([^/?#:]*)", 1)), F.lit(""))


def host_wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrapper, element, constant) from all pages (host, html).

    Pages of one outline share its slots. A host's outlines are aligned in parts
    first, and the parts' wrappers after that.
    """
    def outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[tuple[str, str], list] = {}
            for host, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                stream, slots = outline(html or "")
                known = seen.setdefault((host, "\n".join(stream)), [0, slots])
                known[0] += 1
                if known[1] is not slots:
                    add_slots(known[1], slots)
            if seen:
                hosts, streams = zip(*seen, strict=True)
                counts, slots = zip(*seen.values(), strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(streams, pa.string()), pa.array(counts, pa.int64()),
                                                  pa.array(map(pickle.dumps, slots), pa.binary())], ["host", "wrapper", "pages", "slots"])

    def merge(table: pa.Table) -> pa.Table:
        same: dict[str, list[Slot | None]] = {}
        for stream, packed in zip(table.column("wrapper").to_pylist(), table.column("slots").to_pylist(), strict=True):
            slots = pickle.loads(packed)
            if stream in same:
                add_slots(same[stream], slots)
            else:
                same[stream] = slots
        wrapper, slots = None, []
        for stream in sorted(same):
            tokens = stream.split("\n") if stream else []
            wrapper, slots = (tokens, same[stream]) if wrapper is None else aligned(wrapper, slots, tokens, same[stream])
        return pa.table({"host": table.column("host")[:1], "wrapper": ["\n".join(wrapper)], "pages": [sum(table.column("pages").to_pylist())],
                         "slots": pa.array([pickle.dumps(slots)], pa.binary())})

    layout = "host string, wrapper string, pages long, slots binary"
    streams = pages.select("host", "html").mapInArrow(outlines, layout)
    part = F.pmod(F.xxhash64("wrapper"), F.lit(PARTS)).alias("part")
    merged = streams.groupBy("host", part).applyInArrow(merge, layout).groupBy("host").applyInArrow(merge, layout)

    @F.arrow_udf("struct<element:string,constant:array<bigint>>")
    def place(slots: pa.Array, pages: pa.Array) -> pa.Array:
        found = [article_place(pickle.loads(s), n) for s, n in zip(slots.to_pylist(), pages.to_pylist(), strict=True)]
        return pa.StructArray.from_arrays([pa.array([e for e, _ in found], pa.string()), pa.array([sorted(c) for _, c in found], pa.list_(pa.int64()))],
                                          ["element", "constant"])
    return merged.select("host", "wrapper", place("slots", "pages").alias("place")).select("host", "wrapper", "place.*")


def with_main_text(pages: DataFrame, into: str = "main_text") -> DataFrame:
    """Add the main text of each page (url, html): '' for null or empty html.

    White space inside a block becomes one space. Pages without a URL share a wrapper.
    """
    @F.arrow_udf("string")
    def extracted(html: pa.Array, elements: pa.Array, constant: pa.Array) -> pa.Array:
        return pa.array([main_text(h or "", e, frozenset(c or ())) for h, e, c in
                         zip(html.to_pylist(), elements.to_pylist(), constant.to_pylist(), strict=True)], pa.string())

    hosted = pages.withColumn("__host", host_of(F.col("url")))
    found = materialized(host_wrappers(hosted.select(F.col("__host").alias("host"), "html")).select(
        F.col("host").alias("__host"), F.col("element").alias("__element"), F.col("constant").alias("__constant")))
    return (join_sized(hosted, found, ["__host"], "left", 1000)
            .withColumn(into, extracted.asNondeterministic()("html", "__element", "__constant")).drop("__host", "__element", "__constant"))
