"""Packing tokenized documents into as few fixed-length sequences as possible.

How many documents have each length is a table of at most ``capacity`` numbers,
whatever the corpus.  The packing is planned on that table and then applied to
all documents as one more distributed pass:

1. Large lengths are sorted and cut into groups of equal cardinality, and every
   length is rounded up to the largest of its group (linear grouping).
2. With so few sizes left, sequences are filled by the configuration of sizes
   that leaves the least room, used as often as the demand allows.
3. The actual documents take the places of the rounded ones, in order of
   length, which frees the rounding loss again.
4. Small documents go best-fit into the free room, longest first.

A plan is a list of runs: so many equal sequences, each with the same lengths in
the same order.  A document finds its place from its length and its rank among
the documents of that length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.common import extended, small_batches, stored
from salesmart.llm.tokens import encoder

Run = tuple[int, tuple[int, ...]]  # how many sequences, and the lengths in each


def _groups(counts: dict[int, int], n_groups: int) -> list[list[list[int]]]:
    """Lengths, longest first, in groups of equal cardinality; each group lists [length, count]."""
    total = sum(counts.values())
    share = -(-total // n_groups)
    groups, room = [], 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            if not room:
                groups.append([])
                room = share
            n = min(left, room)
            groups[-1].append([length, n])
            left, room = left - n, room - n
    return groups


def _best_configuration(sizes: list[int], demand: list[int], capacity: int) -> list[int]:
    """How many of each size to put in a sequence so that the least room stays; the largest size left is always in it."""
    first = next(i for i, n in enumerate(demand) if n)
    reached: dict[int, tuple[int, int] | None] = {sizes[first]: None}  # filled length -> (size added last, length before)
    for i in range(first, len(sizes)):
        most = demand[i] - (i == first)
        if most <= 0 or capacity in reached:
            continue
        frontier = list(reached)
        for _ in range(min(most, capacity // sizes[i])):
            frontier = [f for f in frontier if f + sizes[i] <= capacity and f + sizes[i] not in reached]
            if not frontier:
                break
            reached.update({f + sizes[i]: (i, f) for f in frontier})
            frontier = [f + sizes[i] for f in frontier]
    used = [0] * len(sizes)
    at = max(reached)
    while step := reached[at]:
        used[step[0]] += 1
        at = step[1]
    used[first] += 1
    return used


def _substitute(times: int, places: list[list[list[int]]]) -> list[Run]:
    """Fill ``times`` equal sequences with actual lengths, taken from the queue of each place."""
    runs: list[Run] = []
    taken = [[] for _ in places]
    for place, queue in enumerate(places):
        need = times
        while need:
            n = min(need, queue[0][1])
            taken[place].append([queue[0][0], n])
            queue[0][1] -= n
            need -= n
            if not queue[0][1]:
                queue.pop(0)
    while times:
        n = min(t[0][1] for t in taken)
        runs.append((n, tuple(t[0][0] for t in taken)))
        for t in taken:
            t[0][1] -= n
            if not t[0][1]:
                t.pop(0)
        times -= n
    return runs


def plan_packing(counts: dict[int, int], capacity: int, small: float = 0.25, n_groups: int = 1024) -> list[Run]:
    """Runs of equal sequences that hold ``counts[length]`` documents of each length.

    Lengths up to ``small * capacity`` are best-fitted last.  The work depends
    on the number of distinct lengths, not on the number of documents.
    """
    if any(not 0 < length <= capacity for length in counts):
        raise ValueError("a length is outside 1..capacity")
    counts = {length: n for length, n in counts.items() if n}
    runs: list[Run] = [(counts.pop(capacity), (capacity,))] if capacity in counts else []
    large = {length: n for length, n in counts.items() if length > small * capacity}
    groups = _groups(large, n_groups) if large else []
    sizes = [g[0][0] for g in groups]
    demand = [sum(n for _, n in g) for g in groups]
    while any(demand):
        used = _best_configuration(sizes, demand, capacity)
        times = min(d // u for d, u in zip(demand, used, strict=True) if u)
        places = [groups[i] for i, u in enumerate(used) for _ in range(u)]
        demand = [d - times * u for d, u in zip(demand, used, strict=True)]
        runs += _substitute(times, places)

    by_room: dict[int, list[Run]] = {}
    for n, lengths in runs:
        by_room.setdefault(capacity - sum(lengths), []).append((n, lengths))
    rooms = sorted(by_room)
    for length in sorted(counts.keys() - large.keys(), reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                n, lengths = by_room[room].pop()
            else:
                room, n, lengths = capacity, left, ()
            each = min(room // length, left)
            filled = min(n, left // each)
            left -= filled * each
            for m, ls in ((filled, lengths + (length,) * each), (n - filled, lengths)):
                if m and ls:
                    free = capacity - sum(ls)
                    if not by_room.get(free) and free not in rooms:
                        insort(rooms, free)
                    by_room.setdefault(free, []).append((m, ls))
            if at < len(rooms) and not by_room.get(room) and room in rooms:
                rooms.remove(room)
    return [run for same in by_room.values() for run in same]


def _places(runs: list[Run]) -> dict[str, np.ndarray]:
    """For each length the ranks at which a new run of places begins, sorted by length and rank."""
    rows, ranks, sequence = [], {}, 0
    for n, lengths in sorted(runs, key=lambda r: r[1], reverse=True):
        at = 0
        for length in dict.fromkeys(lengths):
            each = lengths.count(length)
            rank = ranks.get(length, 0)
            rows.append((length, rank, sequence, at, each))
            ranks[length] = rank + n * each
            at += each * length
        sequence += n
    table = np.array(sorted(rows), np.int64).reshape(-1, 5).T
    return dict(zip(("length", "rank", "sequence", "offset", "each"), table, strict=True))


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text, add ``end_id`` and cut what exceeds ``capacity``; the first piece takes the odd length.

    ``part`` and ``rank`` number the pieces of a length: the writing task, and
    the piece's rank within it.
    """
    names = [key, "piece", "start", "length", "ids_crc32", "part", "rank"]

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), [0] * (capacity + 1)
        end = np.uint32(end_id).tobytes()
        for batch in small_batches(batches):
            rows = []
            coded = encoder(tokenizer).encode(batch.column("text").to_pylist())
            for doc, ids in zip(batch.column("key").to_pylist(), coded, strict=True):
                ids = memoryview(ids + end)
                total = len(ids) // 4
                cuts = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    rows.append((doc, piece, a, b - a, zlib.crc32(ids[4 * a : 4 * b]), part, seen[b - a]))
                    seen[b - a] += 1
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(pieces, f"{key} long, piece int, start long, length long, ids_crc32 long, part int, rank long")


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces that have ``length``, ``part`` and ``rank``."""
    in_part = pieces.groupBy("length", "part").count()
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = in_part.select("length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first_rank"))
    counts = {r["length"]: r["n"] for r in in_part.groupBy("length").agg(F.sum("count").alias("n")).collect()}  # at most ``capacity`` rows
    plan = _places(plan_packing(counts, capacity))
    kept = pieces.columns

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        most = int(plan["rank"].max(initial=0)) + 1
        starts = plan["length"] * most + plan["rank"]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            rank = rank + batch.column("first_rank").to_numpy()
            at = np.searchsorted(starts, length * most + np.minimum(rank, most - 1), "right") - 1
            nth = rank - plan["rank"][at]
            sequence = plan["sequence"][at] + nth // plan["each"][at]
            offset = plan["offset"][at] + nth % plan["each"][at] * length
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(sequence), pa.array(offset)], [*kept, "sequence_id", "offset"])

    schema = extended(pieces.schema, "sequence_id long, offset long")
    return pieces.join(first, ["length", "part"]).select(*kept, "first_rank").mapInArrow(placed, schema).drop("part", "rank")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = 2048, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece of each document: where it lies in which sequence.

    A null or empty text is a piece of the end id alone.  Repeated rows are
    packed as often as they occur.
    """
    return pack(stored(token_pieces(docs, tokenizer, end_id, capacity, key, text), "token-pieces"), capacity)
