"""Mixing the sources of a corpus to target weights.

The words of each source, one document after another, are packed into blocks
of a fixed length.  The mix is a list of slots, dealt over output shards: each
shard draws from a multinomial distribution how many slots every source gets
there.  A source numbers its slots through all shards, and a pseudorandom
permutation of its blocks turns the number into a block.  A source that has to
give more than it holds goes through all its blocks again, in another order.
Slots and blocks meet in a join by source and block.

A block is held as the spans of documents that it covers, so the mix is small
beside the texts, and no step holds a whole source.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import broadcast_if_small, stored
from salesmart.operators.running import running_total


@dataclass(frozen=True)
class Mix:
    """``documents``: every document with its size and its source's target; ``spans``: what each slot takes."""

    documents: DataFrame
    spans: DataFrame


def weighted_targets(sizes: Sequence[int], weights: Sequence[float], most_repeats: int = 3) -> list[float]:
    """Shares of the total size by weight, none above ``most_repeats`` times its own size.

    What a source cannot take is shared again by weight among the others.
    """
    limits = np.array(sizes, float) * most_repeats
    weights = np.array(weights, float)
    targets, full = np.zeros(len(limits)), limits == 0
    while not full.all():
        targets = np.where(full, limits, 0)
        targets[~full] = (sum(sizes) - targets.sum()) * weights[~full] / weights[~full].sum()
        over = ~full & (targets > limits)
        if not over.any():
            break
        full |= over
    return np.minimum(targets, limits).tolist()


def permuted(index: np.ndarray, size: int, key: Sequence[int]) -> np.ndarray:
    """A pseudorandom permutation of 0 to ``size - 1``, applied to each number of ``index``.

    Four Feistel rounds permute the next power of four; numbers that leave
    the range go through again until they are back in it.
    """
    half = np.uint64(max(1, (int(size - 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = np.random.default_rng(key).integers(0, 2**63, 4).astype(np.uint64)
    out = index.astype(np.uint64)
    outside = np.arange(len(out))
    while len(outside):
        left, right = out[outside] >> half, out[outside] & mask
        for k in keys:
            mixed = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ (mixed >> np.uint64(32)) & mask
        out[outside] = left << half | right
        outside = outside[out[outside] >= size]
    return out.astype(np.int64)


def _draws(slots: np.ndarray, shards: int, seed: int) -> pd.DataFrame:
    """How many slots each source gets in each shard, with the number of its first one there.

    A shard draws with the slots that the sources have left as weights, and
    the last one takes what remains, so every source gets exactly its slots.
    """
    rng = np.random.default_rng(seed)
    columns = ("shard", "source_no", "slot", "n", "place", "shard_slots")
    left, rows = slots.copy(), [np.zeros((0, len(columns)), np.int64)]
    for shard in range(shards if slots.sum() else 0):
        wanted = int(left.sum()) // (shards - shard)
        drawn = left if shard == shards - 1 else np.minimum(rng.multinomial(wanted, left / max(left.sum(), 1)), left)
        source = np.flatnonzero(drawn)
        place = np.cumsum(drawn[source]) - drawn[source]
        rows.append(np.column_stack([np.full(len(source), shard), source, (slots - left)[source], drawn[source], place, np.full(len(source), drawn.sum())]))
        left = left - drawn
    return pd.DataFrame(np.concatenate(rows), columns=columns)


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    shards: int = 64,
    block_words: int = 1024,
    most_repeats: int = 3,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> Mix:
    """Mix the documents so that their sources have the weights' shares of all words.

    Sources in code-point order, null last, take ``weights`` in turn, over and
    over.  The mix has as many words as the documents; a source gives at most
    ``most_repeats`` times its own, and each of its documents too.  Texts that
    are null or have no word have size 0 and appear in ``documents`` alone.
    Repeated rows count each.  The result depends only on the rows and the
    parameters.  One row for each source reaches the driver, where the
    targets are worked out.
    """
    sized = stored(
        docs.select(
            F.col(key).alias("doc_id"),
            F.col(source).alias("source"),
            F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
            F.xxhash64(F.lit(seed), key).alias("mixed"),
        ),
        "document-sizes",
    )
    sources = sorted(sized.groupBy("source").agg(F.sum("size").alias("size")).collect(), key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = np.array([r["size"] for r in sources], np.int64)
    targets = weighted_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], most_repeats)
    take = np.rint(targets).astype(np.int64)
    per_pass = -(-sizes // block_words)
    passes, rest = np.divmod(take, np.maximum(sizes, 1))
    slots = passes * per_pass + -(-rest // block_words)

    spark = docs.sparkSession
    facts = spark.createDataFrame(
        [(i, r["source"], r["size"], t, int(b)) for i, (r, t, b) in enumerate(zip(sources, targets, np.cumsum(sizes) - sizes, strict=True))],
        "source_no int, source string, source_size long, target double, words_before long",
    )
    documents = sized.join(broadcast_if_small(facts), sized["source"].eqNullSafe(facts["source"])).drop(facts["source"])
    placed = running_total(documents, ["source_no", "mixed", "doc_id"], "size", "at")
    first = F.col("at") - F.col("words_before")
    blocks = placed.where("size > 0").select(
        "source_no", "doc_id", "at", "size", first.alias("first"),
        F.explode(F.sequence(F.floor(first / block_words), F.floor((first + F.col("size") - 1) / block_words))).alias("block"),
    )

    def block_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each slot: its place in the shard, its block, and the words that it takes of it."""
        for batch in batches:
            for row in batch.to_pylist():
                s = row["source_no"]
                whole = int(sizes[s]) // block_words
                for start in range(0, row["n"], 1 << 16):
                    n = np.arange(start, min(start + (1 << 16), row["n"]))
                    round_no, number = np.divmod(row["slot"] + n, per_pass[s])
                    block = number.copy()  # the last, shorter block closes each pass
                    for r in np.unique(round_no):
                        chosen = (round_no == r) & (number < whole)
                        block[chosen] = permuted(number[chosen], whole, [seed, s, int(r)])
                    limit = np.where(round_no < passes[s], sizes[s], rest[s]) - number * block_words
                    place = permuted(row["place"] + n, row["shard_slots"], [seed, row["shard"]])
                    columns = {"shard": np.full(len(n), row["shard"], np.int32), "place": place, "source_no": np.full(len(n), s, np.int32), "block": block, "words": np.minimum(limit, block_words)}
                    yield pa.RecordBatch.from_pydict({c: pa.array(v) for c, v in columns.items()})

    draws = spark.createDataFrame(_draws(slots, shards, seed), "shard long, source_no long, slot long, n long, place long, shard_slots long")
    chosen = draws.repartition("shard").mapInArrow(block_of, "shard int, place long, source_no int, block long, words long")
    begin = F.col("block") * block_words
    span_start = F.greatest(F.col("first"), begin)
    spans = (
        chosen.join(blocks, ["source_no", "block"])
        .withColumn("words", F.least(F.col("first") + F.col("size"), begin + F.col("words")) - span_start)
        .where("words > 0")
        .select("shard", "place", (span_start - begin).alias("offset"), "doc_id", (span_start - F.col("first")).alias("first_word"), "words", "at")
    )
    return Mix(placed.drop("mixed", "words_before", "source_no"), spans)


def words_taken(mix: Mix) -> DataFrame:
    """The mix's documents with ``taken``, the number of their words in it, repeats counted."""
    taken = mix.spans.groupBy("at").agg(F.sum("words").alias("taken"))  # no two texts with words start at the same place
    some, none = mix.documents.where("size > 0"), mix.documents.where("size = 0")
    return some.join(taken, "at", "left").na.fill(0, ["taken"]).unionByName(none.withColumn("taken", F.lit(0).cast("long"))).drop("at")
