"""Finding benchmark items inside documents, by SimHash over item-sized windows.

A document leaks an item when some window as long as the item has a weighted
similarity of at least 0.8 with it: five-word shingles, each weighted by how
often it occurs, shared weight over total weight.

1. Windows.  A window that similar shares shingles with the item, so windows
   are laid only where a shingle of any item occurs, with the length of an item
   that has it and lined up with its place there.
2. Fingerprints.  Each window and item gets a 64-bit SimHash of its shingles.
3. Candidates.  The fingerprint is cut into blocks.  Two fingerprints within the
   radius differ in at most ``radius // blocks`` bits of some block, so every
   item is indexed under all such variants of each of its blocks: looking a
   window's blocks up finds every item within the radius.
   The index holds fingerprints and item keys alone; a candidate's shingles
   are fetched once it is within the radius.
4. The exact similarity of each candidate decides.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import stored, words

SHINGLE = 5
BLOCK_WIDTHS = (13, 13, 13, 13, 12)


def shingles(text: Column) -> Column:
    """The hash of every five successive words, lower-cased; an empty array for fewer words."""
    hashed = F.transform(
        F.array(words(F.lower(text))),
        lambda w: F.when(
            F.size(w) >= SHINGLE,
            F.transform(F.sequence(F.lit(0), F.size(w) - SHINGLE), lambda i: F.xxhash64(*[w[i + k] for k in range(SHINGLE)])),
        ).otherwise(F.array().cast("array<bigint>")),
    )
    return hashed[0]


def simhash(hashes: Column) -> Column:
    """64 bits; each is set when it is set in more than half of the hashes."""

    def ones(bit: Column) -> Column:
        return F.aggregate(hashes, F.lit(0), lambda n, h: n + F.call_function("getbit", h, bit).cast("int"))

    def put(bits: Column, bit: Column) -> Column:
        return F.when(2 * ones(bit) > F.size(hashes), bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))).otherwise(bits)

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), put)


def weighted_similarity(a: Column, b: Column) -> Column:
    """Shared over total weight of two arrays, each value weighing as often as it occurs."""

    def count(array: Column, x: Column) -> Column:
        return F.size(F.filter(array, lambda y: y == x))

    shared = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, x: n + F.least(count(a, x), count(b, x)))
    return F.coalesce(F.try_divide(shared.cast("double"), F.size(a) + F.size(b) - shared), F.lit(0.0))


def _blocks(fingerprint: Column) -> list[Column]:
    """The blocks of a fingerprint as numbers."""
    out, at = [], 0
    for width in BLOCK_WIDTHS:
        out.append(F.shiftrightunsigned(fingerprint, at).bitwiseAND(F.lit((1 << width) - 1).cast("long")))
        at += width
    return out


def _variants(block: int, width: int, value: Column, flips: int) -> Column:
    """The block's value and every other one that differs from it in at most ``flips`` bits."""
    masks = F.filter(F.sequence(F.lit(0).cast("long"), F.lit((1 << width) - 1).cast("long")), lambda m: F.bit_count(m) <= flips)
    return F.transform(masks, lambda m: F.struct(F.lit(block).alias("block"), value.bitwiseXOR(m).alias("value")))


def _index(items: DataFrame, radius: int) -> DataFrame:
    """Every item under each variant of its blocks that a fingerprint within the radius can have."""
    flips = radius // len(BLOCK_WIDTHS)
    blocks = zip(BLOCK_WIDTHS, _blocks(F.col("item_print")), strict=True)
    variants = F.flatten(F.array(*[_variants(n, width, value, flips) for n, (width, value) in enumerate(blocks)]))
    return items.select("item", "item_print", F.explode(variants).alias("v")).select("item", "item_print", "v.*")


def _first_meeting(radius: int) -> Column:
    """Whether the block that led to a candidate is the first one that could, so that each is met once."""
    flips = radius // len(BLOCK_WIDTHS)
    apart = [F.bit_count(b) <= flips for b in _blocks(F.col("print").bitwiseXOR(F.col("item_print")))]
    return F.col("block") == F.array_position(F.array(*apart), True) - 1


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    similarity: float = 0.8,
    radius: int = 19,
    broadcast_bytes: int = 64 << 20,
) -> DataFrame:
    """One row per document and leaked item: ``key``, ``item``, the window's first word, its length and similarity.

    Of several windows the most similar counts, then the first.  A null or
    short text, or an item of fewer than five words, has no shingle and
    matches nothing.  Documents that share a key are reported together.  Each
    of the benchmark's tables is broadcast if it takes at most
    ``broadcast_bytes``, and joined by shuffling beyond.

    Two shingle sets with a similarity of 0.8 have fingerprints about 10 bits
    apart, and more than 99 in 100 such pairs lie within ``radius``.  A smaller
    radius meets fewer candidates and misses more of the pairs near 0.8.
    """
    def sent(df: DataFrame, row_bytes: int) -> DataFrame:
        return F.broadcast(df) if df.count() * row_bytes <= broadcast_bytes else df

    items = stored(
        benchmark.select(F.col(item).alias("item"), shingles(F.col(item_text)).alias("item_shingles"))
        .where(F.size("item_shingles") > 0)
        .withColumn("item_print", simhash(F.col("item_shingles"))),
        "benchmark-items",
    )
    seeds = stored(
        items.select(F.size("item_shingles").alias("length"), F.posexplode("item_shingles").alias("place", "shingle")).distinct(), "benchmark-shingles"
    )
    small = seeds.count() * 32 <= broadcast_bytes
    rows = docs.select(F.col(key).alias("_key"), F.xxhash64(text).alias("_text"), shingles(F.col(text)).alias("_all"))
    carried = ["_key", "_text", *["_all"] * small]
    start = F.greatest(F.col("at") - F.col("place"), F.lit(0))
    end = F.least(F.col("at") - F.col("place") + F.col("length"), F.size("_all"))
    laid = rows.select(*carried, F.posexplode("_all").alias("at", "shingle")).join(F.broadcast(seeds) if small else seeds, "shingle")
    if not small:
        laid = laid.select("_key", "_text", "at", "place", "length").join(rows.select(F.col("_text").alias("_t"), "_all").dropDuplicates(["_t"]), F.col("_text") == F.col("_t"))
    windows = laid.select("_key", start.alias("first_word"), F.slice("_all", start + 1, end - start).alias("window")).distinct()
    windows = stored(windows, "benchmark-windows").withColumn("print", simhash(F.col("window")))

    index = stored(_index(items, radius), "benchmark-blocks")
    looked_up = windows.select("*", F.posexplode(F.array(*_blocks(F.col("print")))).alias("block", "value"))
    near = looked_up.join(sent(index, 48), ["block", "value"]).where(
        (F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= radius) & _first_meeting(radius)
    )
    longest = items.agg(F.max(F.size("item_shingles"))).first()[0] or 0
    candidates = near.drop("item_print").join(sent(items.drop("item_print"), 64 + 8 * longest), "item")
    exact = candidates.withColumn("similarity", weighted_similarity(F.col("window"), F.col("item_shingles"))).where(F.col("similarity") >= similarity)
    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("back"), F.size("window").alias("length"))).alias("best")
    return (
        exact.groupBy(F.col("_key").alias(key), F.col("item").alias(item))
        .agg(best)
        .select(key, item, (-F.col("best.back")).alias("first_word"), (F.col("best.length") + SHINGLE - 1).alias("n_words"), "best.similarity")
    )


def remove_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents whose text leaks no benchmark item, unchanged."""
    digest = F.md5(text)
    leaks = find_leaks(docs.select(digest.alias("_digest"), text), benchmark, key="_digest", text=text).select("_digest").distinct()
    return docs.join(leaks, F.coalesce(digest, F.lit("")) == F.col("_digest"), "left_anti")
