"""Groups of near-duplicate documents by DartMinHash signatures and banded joining.

Two texts are near duplicates when the weighted similarity of their five-word
shingles is at least 0.8; a shingle weighs as often as it occurs.  Groups are
the connected components of that relation.

* Signatures.  Each shingle owns a region as wide as its weight.  Darts fall on
  all regions as a Poisson process in time that depends on the shingle's hash
  alone, so equal regions of different texts get equal darts.  A dart also
  carries a coordinate of the signature, which keeps its earliest dart.  Two
  texts agree in a coordinate with a probability equal to their similarity.
  Only as many darts are thrown as fill the signature, few per shingle.
* Bands.  Texts that agree in all coordinates of a band meet in a bucket.
* Links.  First every bucket names one leader, and the other members are
  compared with it on their whole texts.  Found links merge groups, which puts
  nearly all of a large group together.  Then buckets of a few texts compare
  their pairs of different groups.
* Rest.  Larger buckets that still hold several groups are cut into blocks of a
  bounded size, and every two blocks that can hold texts of different groups
  meet in a task.  There texts lead in turn until those that have not led are
  all in one group, so no pair of different groups stays uncompared.

Equal texts are compared once, whatever the number of copies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import broadcast_if_small, small_batches, stored

SHINGLE = 5
BANDS, ROWS = 20, 4
SMALL_BUCKET = 8
BLOCK_BYTES = 1 << 20
DRIVER_LINKS = 100_000

_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int, base: int = 0x9E3779B97F4A7C15) -> np.ndarray:
    return np.cumprod(np.concatenate([[1], np.full(max(n - 1, 0), base, np.uint64)]).astype(np.uint64))


_POWERS = _powers(256)


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word, ASCII letters lower-cased."""
    data = np.frombuffer(text.encode().lower(), np.uint8)
    solid = ~_BLANK[data]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], solid, [False]]).astype(np.int8)))
    lengths = edges[1::2] - edges[::2]
    if not len(lengths):
        return np.zeros(0, np.uint64)
    first = np.cumsum(lengths) - lengths
    within = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    powers = _POWERS if lengths.max() <= len(_POWERS) else _powers(int(lengths.max()))
    return _mix(np.add.reduceat((data[solid] + np.uint64(1)) * powers[within], first))


def weighted_shingles(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes in ascending order and how often each occurs; a shorter text is one shingle."""
    words = word_hashes(text or "")
    if not len(words):
        return words, np.zeros(0, np.int64)
    size = min(SHINGLE, len(words))
    n = len(words) - size + 1
    joined = np.zeros(n, np.uint64)
    for k in range(size):
        joined = joined * np.uint64(0xD6E8FEB86659FD93) + words[k : k + n]
    return np.unique(_mix(joined), return_counts=True)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Shared over total weight."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][i], b[1][j]).sum()
    total = a[1].sum() + b[1].sum() - shared
    return float(shared / total) if total else 0.0


def signature(shingles: np.ndarray, weights: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """The earliest dart of each coordinate."""
    copies = np.arange(int(weights.sum())) - np.repeat(np.cumsum(weights) - weights, weights)
    regions = _mix(np.repeat(shingles, weights) + copies.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    until = size * (np.log(size) + 3) / len(regions)
    while True:
        darts, times = [], []
        state, clock = regions, np.zeros(len(regions))
        while len(state):
            # The gaps between the darts of a region are exponential.
            state = _mix(state + np.uint64(0xA0761D6478BD642F))
            clock = clock - np.log(((state >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53)
            live = clock <= until
            state, clock = state[live], clock[live]
            darts.append(state)
            times.append(clock)
        dart, time = np.concatenate(darts), np.concatenate(times)
        late_first = np.argsort(-time, kind="stable")
        dart = _mix(dart[late_first] ^ np.uint64(0xE7037ED1A0B428DB))
        coordinate = (dart % np.uint64(size)).astype(np.int64)
        kept = np.zeros(size, np.uint64)
        kept[coordinate] = dart  # the last to be written is the earliest
        if len(np.unique(coordinate)) == size:
            return kept
        until *= 2


def band_keys(text: str | None) -> list[int]:
    """One bucket key per band; none for a text without words."""
    shingles, weights = weighted_shingles(text)
    if not len(shingles):
        return []
    rows = signature(shingles, weights).reshape(BANDS, ROWS)
    key = np.arange(BANDS, dtype=np.uint64)
    for r in range(ROWS):
        key = _mix(key * np.uint64(0xD6E8FEB86659FD93) + rows[:, r])
    return key.view(np.int64).tolist()


def _digest(text: str) -> Column:
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def _signatures(docs: DataFrame, key: str, text: str) -> DataFrame:
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = batch.column("text").to_pylist()
            contents = [hashlib.md5((t or "").encode()).digest() for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(contents, pa.binary()), pa.array(map(band_keys, texts), pa.list_(pa.int64()))], ["key", "content", "bands"])

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(signed, "key long, content binary, bands array<long>")


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("content", "other").alias("content"), F.greatest("content", "other").alias("other")).distinct()


def _leader_pairs(buckets: DataFrame) -> DataFrame:
    """Each text with the leader of each of its buckets."""
    leaders = buckets.groupBy("band").agg(F.min(F.struct(F.xxhash64("content"), "content")).alias("lead"))
    return _ordered(buckets.join(leaders, "band").select("content", F.col("lead.content").alias("other")).where("content != other"))


def _mixed(members: DataFrame, size: str) -> DataFrame:
    """The buckets of a ``size`` that hold texts of several groups."""
    return members.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("n")).where(f"low != high and n {size}").select("band")


def _small_bucket_pairs(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """All pairs of different groups in the buckets of a few texts."""
    members = buckets.join(groups, "content")
    few = members.join(_mixed(members, f"<= {SMALL_BUCKET}"), "band")
    others = few.select("band", F.col("content").alias("other"), F.col("group").alias("other_group"))
    return _ordered(few.join(others, "band").where("content < other and group != other_group"))


def _linked(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose whole texts are similar enough."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = (None, None)
        for batch in small_batches(batches):
            keep = []
            for text, other in zip(batch.column("text").to_pylist(), batch.column("other_text").to_pylist(), strict=True):
                if last[0] != other:
                    last = (other, weighted_shingles(other))
                keep.append(similarity(weighted_shingles(text), last[1]) >= threshold)
            yield batch.select(["content", "other"]).filter(pa.array(keep, pa.bool_()))

    others = texts.select(F.col("content").alias("other"), F.col("text").alias("other_text"))
    return pairs.join(texts, "content").join(others, "other").select("content", "other", "text", "other_text").mapInArrow(compared, "content binary, other binary")


def joining_links(bags: list[tuple[np.ndarray, np.ndarray]], groups: np.ndarray, threshold: float) -> list[tuple[int, int]]:
    """Pairs of similar texts that connect all ``groups`` (numbers from 0) between which any pair is similar enough.

    A text leads once and is compared with all others.  The smallest groups
    lead first, so a large group is not compared with itself.
    """
    n = len(bags)
    weights = np.concatenate([b[1] for b in bags])
    totals = np.array([b[1].sum() for b in bags])
    text = np.repeat(np.arange(n), totals)
    # Each further occurrence of a shingle counts as another item, so texts are sets of items.
    copies = np.arange(len(text)) - np.repeat(np.cumsum(weights) - weights, weights)
    items = _mix(np.repeat(np.concatenate([b[0] for b in bags]), weights) + copies.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    item, counts = np.unique(items, return_inverse=True, return_counts=True)[1:]
    # Items of many texts are counted by a matrix product, the others from lists of their texts.
    frequent = (counts > 1) & (16 * counts > n)
    wide, listed = frequent[item], ((counts > 1) & ~frequent)[item]
    matrix = np.zeros((n, np.count_nonzero(frequent)), np.float32)
    matrix[text[wide], (np.cumsum(frequent) - 1)[item[wide]]] = 1
    text, item = text[listed], item[listed]
    by_item = np.argsort(item, kind="stable")
    holders, begin, length = text[by_item], np.searchsorted(item[by_item], item), counts[item]
    ends = np.searchsorted(text, np.arange(n + 1))

    groups, waiting, links = groups.copy(), np.ones(n, bool), []
    while True:
        left = np.flatnonzero(waiting)
        members = np.bincount(groups[left])
        if np.count_nonzero(members) < 2:
            return links
        leads = left[np.argsort(members[groups[left]], kind="stable")[: max(1, min(64, (4 << 20) // n))]]
        own = np.concatenate([np.arange(ends[t], ends[t + 1]) for t in leads])
        row = np.repeat(np.arange(len(leads)), ends[leads + 1] - ends[leads])
        times = length[own]
        at = np.arange(times.sum()) + np.repeat(begin[own] - np.cumsum(times) + times, times)
        shared = np.bincount(np.repeat(row, times) * n + holders[at], minlength=len(leads) * n).reshape(-1, n) + matrix[leads] @ matrix.T
        near = shared / (totals + totals[leads][:, None] - shared) >= threshold
        for lead, alike in zip(leads, near, strict=True):
            others = np.flatnonzero(alike & (groups != groups[lead]))
            if len(others):
                joined, first = np.unique(groups[others], return_index=True)
                links += [(int(lead), int(i)) for i in others[first]]
                groups[np.isin(groups, joined)] = groups[lead]
        waiting[leads] = False


def _remaining_links(buckets: DataFrame, groups: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Links between the groups that larger buckets still hold, from all their pairs of different groups."""
    members = buckets.join(groups, "content")
    mixed = stored(_mixed(members, f"> {SMALL_BUCKET}"), "mixed-buckets")
    sized = texts.select("content", F.octet_length("text").alias("bytes"))
    inside = stored(members.join(broadcast_if_small(mixed), "band").join(sized, "content"), "mixed-members")
    by_group = inside.groupBy("band", "group").agg(F.sum("bytes").alias("bytes"))
    by_band = by_group.groupBy("band").agg(F.max(F.struct("bytes", "group")).alias("main"), F.sum("bytes").alias("bytes"))
    # Blocks of the largest group come first; two of them need not meet.
    blocks = by_band.select("band", F.col("main.group").alias("main"), F.ceil(F.col("main.bytes") / BLOCK_BYTES).alias("firsts"), F.ceil((F.col("bytes") - F.col("main.bytes")) / BLOCK_BYTES).alias("others"))
    place = F.xxhash64("content", "band")
    block = F.when(F.col("group") == F.col("main"), F.pmod(place, "firsts")).otherwise(F.col("firsts") + F.pmod(place, "others"))
    met = F.filter(F.sequence(F.lit(0).cast("long"), F.col("firsts") + F.col("others") - 1), lambda x: (x != F.col("block")) & (F.greatest(x, "block") >= F.col("firsts")))
    cells = inside.join(blocks, "band").withColumn("block", block).select("band", "content", "group", "block", F.explode(met).alias("met"))
    cells = cells.select("band", F.least("block", "met").alias("a"), F.greatest("block", "met").alias("b"), "content", "group")

    def compared(_: tuple, cell: pa.Table) -> pa.Table:
        contents = cell["content"].combine_chunks()
        numbers = cell["group"].combine_chunks().dictionary_encode().indices.to_numpy()
        links = joining_links([weighted_shingles(t.as_py()) for t in cell["text"]], numbers, threshold)
        left, right = (contents.take(pa.array([x[k] for x in links], pa.int64())) for k in (0, 1))
        return pa.table({"content": left, "other": right})

    return cells.join(texts, "content").groupBy("band", "a", "b").applyInArrow(compared, "content binary, other binary")


def _names(edges: pa.Table) -> pa.Table:
    """The least name that each group in ``edges`` is connected with."""
    above: dict[bytes, bytes] = {}

    def top(x: bytes) -> bytes:
        while (up := above.setdefault(x, x)) != x:
            above[x] = above[up]
            x = up
        return x

    for u, v in zip(edges["u"].to_pylist(), edges["v"].to_pylist(), strict=True):
        low, high = sorted((top(u), top(v)))
        above[high] = low
    return pa.table({"u": pa.array(above, pa.binary()), "name": pa.array([top(x) for x in list(above)], pa.binary())})


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` with all groups that ``links`` connect named alike.

    Every group takes the least name among its neighbours, the links move to
    the new names, and so on until none is left between two names.  Once the
    links are few, the driver finds the last names at once.
    """
    other = groups.select(F.col("content").alias("other"), F.col("group").alias("v"))
    edges = stored(links.join(groups, "content").join(other, "other").select(F.col("group").alias("u"), "v").where("u != v").distinct(), "group-links")
    while n := edges.count():
        if n <= DRIVER_LINKS:
            names = F.broadcast(groups.sparkSession.createDataFrame(_names(edges.toArrow()), "u binary, name binary"))
            return stored(groups.join(names, F.col("group") == F.col("u"), "left").select("content", F.coalesce("name", "group").alias("group")), "groups")
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = stored(both.groupBy("u").agg(F.min("v").alias("v")).select("u", F.least("u", "v").alias("name")), "group-names")
        jump = least.select(F.col("name").alias("u2"), F.col("name")).distinct().join(least.select(F.col("u").alias("u2"), F.col("name").alias("further")), "u2").drop("name")
        names = stored(least.join(jump, F.col("name") == F.col("u2")).select("u", F.col("further").alias("name")), "group-names")
        groups = stored(groups.join(names, F.col("group") == F.col("u"), "left").select("content", F.coalesce("name", "group").alias("group")), "groups")
        renamed = edges.join(names, "u").select(F.col("name").alias("a"), "v").join(names.select(F.col("u").alias("v"), "name"), "v")
        edges = stored(renamed.select(F.col("a").alias("u"), F.col("name").alias("v")).where("u != v").distinct(), "group-links")
    return groups


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = 0.8) -> DataFrame:
    """One row per document: ``key``, its ``class_id`` (the least key of its group) and ``content``, the digest of its text.

    Equal texts are always in one group.  A text without words is like no
    other: its document is a class of its own.  The keys are integers; a group
    of documents without any key has a null class.
    """
    signed = stored(_signatures(docs, key, text), "signatures")
    distinct = signed.where(F.size("bands") > 0).dropDuplicates(["content"])
    in_band = distinct.select("content", F.explode("bands").alias("band"))
    shared = in_band.groupBy("band").count().where("count > 1").select("band")
    buckets = stored(in_band.join(shared, "band"), "buckets")
    groups = stored(buckets.select("content", F.col("content").alias("group")).distinct(), "groups")
    texts = stored(docs.select(_digest(text).alias("content"), F.col(text).alias("text")).join(broadcast_if_small(groups.select("content"), 1_000_000), "content", "left_semi").groupBy("content").agg(F.first("text").alias("text")), "bucket-texts")
    groups = _merged(groups, stored(_linked(_leader_pairs(buckets), texts, threshold), "links"))
    groups = _merged(groups, stored(_linked(_small_bucket_pairs(buckets, groups), texts, threshold), "links"))
    groups = _merged(groups, stored(_remaining_links(buckets, groups, texts, threshold), "links"))

    placed = signed.select("key", "content", (F.size("bands") > 0).alias("has_words")).join(groups, "content", "left").withColumn("group", F.coalesce("group", "content"))
    first = placed.where("has_words").groupBy(F.col("group").alias("g")).agg(F.min("key").alias("class_id"))
    worded = placed.where("has_words").join(first, F.col("group") == F.col("g")).select(F.col("key").alias(key), "class_id", "content", "group")
    return worded.unionByName(placed.where("not has_words").select(F.col("key").alias(key), F.col("key").alias("class_id"), "content", F.lit(None).cast("binary").alias("group")))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group, unchanged: that with the least key.  Texts without words all stay."""
    groups = stored(near_duplicate_groups(docs, key, text), "near-duplicates")
    best = groups.where("group is not null").groupBy("group").agg(F.min(F.struct(key, "content")).alias("best"))
    best = best.select(F.col(f"best.{key}").alias("best_key"), F.col("best.content").alias("best_content"))
    rows = docs.select(F.struct("*").alias("document"), F.col(key).cast("long").alias("key"), _digest(text).alias("content"))
    chosen = rows.join(best, (F.col("content") == F.col("best_content")) & F.col("key").eqNullSafe(F.col("best_key")), "left_semi").dropDuplicates(["content"])
    wordless = rows.where(~F.coalesce(F.col(f"document.{text}"), F.lit("")).rlike(r"[^ \t-\r]"))
    return chosen.unionByName(wordless).select("document.*")
