"""Main text of web pages by wrapper induction.

Pages of one host come from a few templates.  Each page is read into its tree of
containers (elements that hold blocks) and its blocks of text.  The commonest
trees of a host are its templates, and every other tree is aligned with them by
simple tree matching: children are matched in order so that the most containers
pair up.  A matched container fills a slot of the template.

What all pages of a template have in a slot then decides about it.  The slot
that holds most of the varying text is the content region, and all of it is
content.  Elsewhere, text that stays the same from page to page is template, a
slot full of links is a menu, and a slot with next to none of the text is a
notice or an advert, of which only varying headings count.  Names come last:
a container whose tag, class or id says that it surrounds an article goes too,
unless it holds most of the text.

Counting is done by Spark over all pages of a template, so a page's text does
not depend on which pages share its task, and no host has to fit into one.
"""

from __future__ import annotations

import functools
import hashlib
import html
import math
import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.common import broadcast_if_small, small_batches, stored

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|iframe|svg|title|button|select)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|</?[a-z!?][^>]*(?:>|\Z)"
    r"|([^<]+|<)",
    re.S | re.I,
)
NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that hold text rather than other blocks.  Their own names say nothing about the text.
TEXT_BLOCKS = HEADINGS | frozenset("p li dt dd pre td th figcaption".split())
# Tags, and words in a class, id or role, of what surrounds an article.
ASIDE_TAGS = frozenset("head nav header footer aside form menu dialog".split())
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header login menu "
    "modal nav navbar navigation newsletter notice notices popup promo related search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
TEMPLATES = 4  # for each host; a tree that resembles none of them is a template of its own

CONTAINERS = "array<struct<parent: int, tag: string, name: string, aside: boolean>>"
BLOCKS = "array<struct<container: int, heading: boolean, text: string, links: int, aside: boolean>>"


def parse(source: str) -> tuple[list[dict], list[dict]]:
    """The containers of a page, the first of which is the page, and its text blocks, both in page order.

    White space is collapsed and character references are decoded.  A new
    block ends an open paragraph, a new list item the last one; stray end tags
    are skipped.  Nesting may be of any depth.
    """
    containers = [{"parent": -1, "tag": "", "name": "", "aside": False}]
    blocks: list[dict] = []
    stack: list[tuple[str, int]] = [("", 0)]  # open elements with the container that their text belongs to
    is_open: Counter[str] = Counter()
    line: list[str] = []
    links = 0

    def flush() -> None:
        nonlocal links
        if line:
            if words := html.unescape("".join(line)).split():
                holder = next((tag for tag, _ in reversed(stack) if tag not in INLINE), "")
                blocks.append({"container": stack[-1][1], "heading": holder in HEADINGS, "text": " ".join(words), "links": links})
            line.clear()
        links = 0

    def close(depth: int) -> None:
        if any(tag not in INLINE for tag, _ in stack[depth:]):
            flush()
        is_open.subtract(tag for tag, _ in stack[depth:])
        del stack[depth:]

    for found in TOKEN.finditer(source):
        _, closing, tag, attributes, text = found.groups()
        if text:
            line.append(text)
            links += len(text) if is_open["a"] else 0
        if not tag:
            continue
        tag = tag.lower()
        if tag in ("html", "body"):
            continue
        if closing:
            if is_open[tag]:
                close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag))
            continue
        if tag in INLINE:
            line.append(" " if tag == "br" else "")
        else:
            ends = ("li",) if tag == "li" else ("p", *HEADINGS)
            last = next(i for i in range(len(stack) - 1, -1, -1) if stack[i][0] not in INLINE)
            if stack[last][0] in ends:
                close(last)
            flush()
        if tag in VOID:
            continue
        holder = stack[-1][1]
        if tag not in INLINE and tag not in TEXT_BLOCKS:
            names = [(kind.lower(), (a or b or c).lower()) for kind, a, b, c in NAMES.findall(attributes)] if attributes else []
            words = {w for _, value in names for w in re.split(r"[^a-z]+", value)}
            # A header inside an article is its heading.
            aside = tag in ASIDE_TAGS and not (tag == "header" and is_open["article"]) or not ASIDE_NAMES.isdisjoint(words)
            name = " ".join(re.sub(r"\d+", "", value) for kind, value in names if kind == "class")
            containers.append({"parent": holder, "tag": tag, "name": name, "aside": aside})
            holder = len(containers) - 1
        stack.append((tag, holder))
        is_open[tag] += 1
    flush()

    # Containers named like side matter, and those inside them, unless they hold most of the page's text.
    size = [0] * len(containers)
    for b in blocks:
        size[b["container"]] += len(b["text"]) - b["links"]
    side = side_matter(containers, size)
    for b in blocks:
        b["aside"] = side[b["container"]]
    return containers, blocks


def totals(containers: list[dict], own: list[int]) -> list[int]:
    """The sum of ``own`` over each container and all inside it."""
    out = list(own)
    for i in range(len(containers) - 1, 0, -1):
        out[containers[i]["parent"]] += out[i]
    return out


def side_matter(containers: list[dict], size: list[int]) -> list[bool]:
    """Which containers are named like side matter, or lie in such a one, and hold at most half of the text."""
    held, out = totals(containers, size), []
    for i, c in enumerate(containers):
        out.append(i > 0 and (out[c["parent"]] or c["aside"] and 2 * held[i] <= held[0]))
    return out


def next_row(above: np.ndarray, gains: np.ndarray) -> np.ndarray:
    """The next row of the table of best totals, when one more sibling may pair up for ``gains``."""
    row = above.copy()
    np.maximum(above[1:], above[:-1] + gains, out=row[1:])
    return np.maximum.accumulate(row)


def match_siblings(gains: Callable[[int], np.ndarray], n: int, m: int) -> Iterator[tuple[int, int]]:
    """The pairs of the best match in order between two runs of ``n`` and ``m`` siblings, last pair first.

    ``gains(i)`` tells what sibling ``i`` of the first run is worth with each
    of the second.  Only some rows of the table are kept and the others
    computed again, so memory grows with ``m`` times the root of ``n``.
    """
    step = math.isqrt(n) + 1
    row = np.zeros(m + 1, np.int64)
    kept = [row]
    for i in range(n):
        row = next_row(row, gains(i))
        if (i + 1) % step == 0:
            kept.append(row)
    i, j = n, m
    while i and j:
        first = (i - 1) // step * step
        rows = [kept[first // step]]
        for k in range(first, i):
            rows.append(next_row(rows[-1], gains(k)))
        while i > first and j:
            best = rows[i - first][j]
            i -= 1
            if best > rows[i - first][j]:
                j = int(np.searchsorted(rows[i + 1 - first], best)) - 1
                yield i, j


def align(page: list[dict], template: list[dict]) -> tuple[int, list[int]]:
    """Simple tree matching of two trees of containers: the number of pairs, and for each of the page's its partner or -1.

    Only containers with equal tags pair up, and order is kept; of equally
    many pairs those with equal class names are preferred.  Equal subtrees
    share a number and are compared once, and siblings that are equal from the
    start pair up at once, which no other match betters.
    """
    numbers: dict[tuple, int] = {}
    kinds: list[tuple[str, str, tuple[int, ...], int]] = []  # tag, class names, kinds of the children, size

    def read(tree: list[dict]) -> tuple[list[list[int]], list[int]]:
        below: list[list[int]] = [[] for _ in tree]
        for i, c in enumerate(tree[1:], 1):
            below[c["parent"]].append(i)
        kind = [0] * len(tree)
        for i in range(len(tree) - 1, -1, -1):
            inner = tuple(kind[k] for k in below[i])
            shape = (tree[i]["tag"], tree[i]["name"], inner)
            kind[i] = numbers.setdefault(shape, len(kinds))
            if kind[i] == len(kinds):
                kinds.append((*shape, 1 + sum(kinds[k][3] for k in inner)))
        return below, kind

    def differ_from(xs: Sequence[int], ys: Sequence[int]) -> int:
        return next((i for i, (x, y) in enumerate(zip(xs, ys, strict=False)) if x != y), min(len(xs), len(ys)))

    worth: dict[tuple[int, int], int] = {}

    def known(a: int, b: int) -> int | None:
        """What two kinds of subtrees are worth together, or None if that takes a table not yet made."""
        (tag, name, xs, size), (other_tag, other_name, ys, _) = kinds[a], kinds[b]
        if tag != other_tag:
            return 0
        if a == b:
            return 1001 * size
        return worth.get((a, b)) if xs and ys else 1000 + (name == other_name)

    def gains(xs: Sequence[int], ys: Sequence[int]) -> Callable[[int], np.ndarray]:
        distinct, place = np.unique(np.array(ys, np.int64), return_inverse=True)
        of_kind = functools.lru_cache(64)(lambda x: np.array([known(x, y) for y in distinct.tolist()], np.int64)[place])
        return lambda i: of_kind(xs[i])

    below_page, page_kinds = read(page)
    below_template, template_kinds = read(template)
    waiting = [(page_kinds[0], template_kinds[0])]
    while waiting:
        a, b = waiting[-1]
        if known(a, b) is None:
            same = differ_from(kinds[a][2], kinds[b][2])
            xs, ys = kinds[a][2][same:], kinds[b][2][same:]
            others = set(ys)
            if inner := [(x, y) for x in set(xs) for y in others if known(x, y) is None]:
                waiting += inner
                continue
            row, gain = np.zeros(len(ys) + 1, np.int64), gains(xs, ys)
            for i in range(len(xs) if ys else 0):
                row = next_row(row, gain(i))
            worth[a, b] = 1000 + (kinds[a][1] == kinds[b][1]) + sum(1001 * kinds[k][3] for k in kinds[a][2][:same]) + int(row[-1])
        waiting.pop()

    partner = [-1] * len(page)
    pairs, rest = 0, [(0, 0)]
    while rest:
        x, y = rest.pop()
        partner[x] = y
        pairs += 1
        xs, ys = below_page[x], below_template[y]
        inner, others = [page_kinds[i] for i in xs], [template_kinds[j] for j in ys]
        same = differ_from(inner, others)
        rest += zip(xs[:same], ys[:same], strict=True)
        if same < min(len(xs), len(ys)):
            found = match_siblings(gains(inner[same:], others[same:]), len(xs) - same, len(ys) - same)
            rest += [(xs[same + i], ys[same + j]) for i, j in found]
    return pairs, partner


def slots_of(page: list[dict], partner: list[int]) -> list[int]:
    """The template slot of each container; one without a partner gets that of its parent, written as ``-1 - slot``."""
    out: list[int] = []
    for c, p in zip(page, partner, strict=True):
        above = out[c["parent"]] if out else 0
        out.append(p if p >= 0 else above if above < 0 else -1 - above)
    return out


NOTHING, EVERYTHING, VARYING, HEADINGS_ONLY = range(4)


def judge_slots(template: list[dict], varying: list[int], links: list[int], whole: list[int]) -> list[int]:
    """What counts as content in each slot.

    For each slot: characters of varying text outside links, characters in
    links, and all characters, summed over the template's pages.
    """
    side = side_matter(template, varying)
    held = totals(template, [0 if s else v for s, v in zip(side, varying, strict=True)])
    below: list[list[int]] = [[] for _ in template]
    for i, c in enumerate(template[1:], 1):
        below[c["parent"]].append(i)
    region = 0
    while inner := [i for i in below[region] if 3 * held[i] > 2 * held[region]]:
        region = inner[0]
    inside, out = [], []
    for i, c in enumerate(template):
        inside.append(i == region or i > 0 and inside[c["parent"]])
        if side[i]:
            out.append(NOTHING)
        elif region and inside[i]:
            out.append(EVERYTHING)
        elif 2 * links[i] > whole[i]:
            out.append(NOTHING)
        else:
            out.append(HEADINGS_ONLY if region and 20 * held[i] < held[0] else VARYING)
    return out


def _host(url: Column) -> Column:
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[^:]*://([^/?#]*)", 1), F.lit("")))


def _read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    containers_type = pa.list_(pa.struct([("parent", pa.int32()), ("tag", pa.string()), ("name", pa.string()), ("aside", pa.bool_())]))
    blocks_type = pa.list_(pa.struct([("container", pa.int32()), ("heading", pa.bool_()), ("text", pa.string()), ("links", pa.int32()), ("aside", pa.bool_())]))
    for batch in batches:
        for part in small_batches([batch], "html"):
            found = [parse(source or "") for source in part.column("html").to_pylist()]
            trees = [hashlib.blake2b(repr([(c["parent"], c["tag"], c["name"]) for c in containers]).encode(), digest_size=8).digest() for containers, _ in found]
            yield pa.RecordBatch.from_arrays(
                [
                    *(part.column(c) for c in ("key", "url", "host", "page")),
                    pa.array([int.from_bytes(t, "big", signed=True) for t in trees], pa.int64()),
                    pa.array([c for c, _ in found], containers_type),
                    pa.array([b for _, b in found], blocks_type),
                ],
                ["key", "url", "host", "page", "tree", "containers", "blocks"],
            )


def _match_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The template and the slots of every tree of containers."""
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            page, best = row["containers"], (0.0, row["tree"], list(range(len(row["containers"]))))
            for template in row["templates"]:
                if template["tree"] == row["tree"]:
                    best = (1.0, row["tree"], best[2])
                    break
                pairs, partner = align(page, template["containers"])
                alike = pairs / max(len(page), len(template["containers"]))
                if alike >= 0.3 and alike > best[0]:
                    best = (alike, template["tree"], slots_of(page, partner))
            rows.append({"host": row["host"], "tree": row["tree"], "template": best[1], "slots": best[2]})
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("host", pa.string()), ("tree", pa.int64()), ("template", pa.int64()), ("slots", pa.list_(pa.int32()))]))


def _judge_templates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            sums = {name: [0] * len(row["containers"]) for name in ("varying", "links", "whole")}
            for slot in row["found"]:
                for name, values in sums.items():
                    values[slot["slot"]] = slot[name]
            rows.append({"host": row["host"], "template": row["template"], "verdicts": judge_slots(row["containers"], **sums)})
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("host", pa.string()), ("template", pa.int64()), ("verdicts", pa.list_(pa.int32()))]))


def extract_text(pages: DataFrame, key: str = "page_id", url: str = "url", source: str = "html") -> DataFrame:
    """``key``, ``url``, the main ``text`` of every page and its length ``n_chars``.

    Character references are decoded, white space in a block becomes one space
    and blocks are joined by an empty line.  A null or empty page has an empty
    text.  Pages without a host count as one host.  Text is constant when about
    60 in 100 of a template's different pages have it in the same slot, and
    at least five do; repeated rows and copies of a page count once.  Other
    columns are ignored.
    """
    hosted = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), _host(F.col(url)).alias("host"), F.col(source).alias("html"), F.xxhash64(source).alias("page"))
    kind = hosted.schema["key"].dataType.simpleString()
    read = stored(hosted.mapInArrow(_read_pages, f"key {kind}, url string, host string, page long, tree long, containers {CONTAINERS}, blocks {BLOCKS}"), "page-blocks", "zstd")

    # Each tree once, then the commonest ones of every host.
    trees = stored(read.groupBy("host", "tree").agg(F.count(F.lit(1)).alias("n"), F.min_by("containers", F.struct("key", "url")).alias("containers")), "page-trees")
    common = Window.partitionBy("host").orderBy(F.desc("n"), "tree")
    templates = (
        trees.withColumn("place", F.row_number().over(common)).where(F.col("place") <= TEMPLATES)
        .groupBy("host").agg(F.array_sort(F.collect_list(F.struct("place", "tree", "containers"))).alias("templates"))
    )
    matched = stored(trees.drop("n").join(templates, "host").mapInArrow(_match_trees, "host string, tree long, template long, slots array<int>"), "page-slots")

    slot = F.expr("slots[b.container]")
    placed = read.join(broadcast_if_small(matched), ["host", "tree"])
    sizes = placed.groupBy("host", "template").agg(F.count_distinct("page").alias("pages"))
    texts = (
        placed.select("host", "template", "page", "slots", F.explode("blocks").alias("b"))
        .select("host", "template", "page", F.when(slot < 0, -1 - slot).otherwise(slot).alias("slot"), F.xxhash64("b.text").alias("text"), F.length("b.text").alias("chars"), "b.links")
        .groupBy("host", "template", "slot", "text", "page").agg(F.max("chars").alias("chars"), F.max("links").alias("links"))
        .groupBy("host", "template", "slot", "text").agg(F.count(F.lit(1)).alias("n"), F.sum("chars").alias("chars"), F.sum("links").alias("links"))
    )
    constant = F.col("n") - 1 > 0.6 * (F.col("pages") + 1)
    judged = stored(texts.join(broadcast_if_small(sizes), ["host", "template"]).withColumn("constant", constant), "page-slot-texts")
    slots = judged.groupBy("host", "template", "slot").agg(
        F.sum(F.when(F.col("constant"), 0).otherwise(F.greatest(F.col("chars") - F.col("links"), F.lit(0)))).alias("varying"), F.sum("links").alias("links"), F.sum("chars").alias("whole")
    )
    found = slots.groupBy("host", "template").agg(F.collect_list(F.struct("slot", "varying", "links", "whole")).alias("found"))
    shapes = trees.select("host", F.col("tree").alias("template"), "containers")
    verdicts = found.join(shapes, ["host", "template"]).mapInArrow(_judge_templates, "host string, template long, verdicts array<int>")
    fixed = judged.where("constant").groupBy("host", "template").agg(F.collect_set(F.struct("slot", "text")).alias("fixed"))
    rules = stored(verdicts.join(fixed, ["host", "template"], "left"), "page-rules")

    def is_content(block: Column) -> Column:
        at = F.get("slots", block["container"])
        own = F.when(at < 0, -1 - at).otherwise(at)
        verdict = F.get("verdicts", own)
        same = F.coalesce(F.array_contains("fixed", F.struct(own.alias("slot"), F.xxhash64(block["text"]).alias("text"))), F.lit(False))
        varying = (verdict == VARYING) | (verdict == HEADINGS_ONLY) & block["heading"]
        return ~((at < 0) & block["aside"]) & ((verdict == EVERYTHING) | varying & ~same)

    kept = F.transform(F.filter("blocks", is_content), lambda b: b["text"])
    text = F.coalesce(F.array_join(kept, "\n\n"), F.lit(""))
    return placed.join(broadcast_if_small(rules), ["host", "template"], "left").select(F.col("key").alias(key), F.col("url").alias(url), text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
