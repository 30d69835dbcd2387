"""Token ids in directly addressable codes.

An id is split into chunks of eight bits.  Level 0 holds the lowest chunk of
every id; an id that needs more has its continuation bit set, and level 1 holds
the next chunk of just those ids, and so on.  A rank directory counts the set
bits before every 512th position, so the place of an id's next chunk is a
directory entry plus a few bits counted.  Any single id is read without
decoding its neighbours, and frequent (low) ids take one byte.

A store is a Parquet folder of segments in ascending document order.  Each
segment carries its documents' keys and lengths and the coded ids, and the
folder can be read from any file system that Spark reads.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.common import small_batches
from salesmart.llm.tokens import encoder

RANK_STEP = 512


def encode_ids(ids: np.ndarray) -> bytes:
    """Code an array of unsigned ids (up to 32 bits)."""
    rest = ids.astype(np.uint32)
    parts = []
    while len(rest):
        more = rest > 0xFF
        bits = np.packbits(np.pad(more, (0, -len(rest) % RANK_STEP)), bitorder="little")
        counts = np.bitwise_count(bits).reshape(-1, RANK_STEP // 8).sum(axis=1, dtype=np.uint32)
        ranks = np.cumsum(counts, dtype="<u4") - counts
        parts += [np.uint32(len(rest)).tobytes(), ranks.astype("<u4").tobytes(), bits.tobytes(), (rest & 0xFF).astype(np.uint8).tobytes()]
        rest = rest[more] >> 8
    return b"".join(parts)


class CodedIds:
    """Reads what ``encode_ids`` wrote: ``coded[i]`` for one id, ``all()`` for every id."""

    def __init__(self, raw: bytes):
        self.levels = []
        at = 0
        while at < len(raw):
            n = int.from_bytes(raw[at : at + 4], "little")
            blocks = -(-n // RANK_STEP)
            at += 4
            ranks = np.frombuffer(raw, "<u4", blocks, at)
            at += 4 * blocks
            bits = np.frombuffer(raw, np.uint8, blocks * RANK_STEP // 8, at)
            at += len(bits)
            self.levels.append((np.frombuffer(raw, np.uint8, n, at), bits, ranks))
            at += n

    def __len__(self) -> int:
        return len(self.levels[0][0]) if self.levels else 0

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < len(self):
            raise IndexError(i)
        value = shift = 0
        for chunks, bits, ranks in self.levels:
            value |= int(chunks[i]) << shift
            if not bits[i >> 3] >> (i & 7) & 1:
                break
            block = i // RANK_STEP
            before = bits[block * RANK_STEP // 8 : i >> 3]
            i = int(ranks[block]) + int(np.bitwise_count(before).sum()) + int(bits[i >> 3] & (1 << (i & 7)) - 1).bit_count()
            shift += 8
        return value

    def all(self) -> np.ndarray:
        ids = np.zeros(0, np.uint32)
        for chunks, bits, _ in reversed(self.levels):
            values = chunks.astype(np.uint32)
            values[np.unpackbits(bits, count=len(chunks), bitorder="little").astype(bool)] += ids << 8
            ids = values
        return ids


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text and write the ids, each text's followed by ``end_id``, in ascending key order.

    A null or empty text has the end id alone.  Rows with a null key come
    first; rows with equal keys follow the hash of their text.  Other columns
    are ignored.
    """
    schema = "part int, segment int, ids_before long, first_key long, last_key long, keys array<long>, lengths array<int>, codes binary"

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, segment, before = TaskContext.get().partitionId(), 0, 0
        end = np.uint32(end_id).tobytes()
        for batch in small_batches(batches):
            coded = [ids + end for ids in encoder(tokenizer).encode(batch.column("text").to_pylist())]
            ids = np.frombuffer(b"".join(coded), "<u4")
            yield pa.RecordBatch.from_pydict(
                {
                    "part": pa.array([part], pa.int32()),
                    "segment": pa.array([segment], pa.int32()),
                    "ids_before": pa.array([before], pa.int64()),
                    "first_key": batch.column("key").slice(0, 1),
                    "last_key": batch.column("key").slice(batch.num_rows - 1),
                    "keys": pa.array([batch.column("key").to_pylist()], pa.list_(pa.int64())),
                    "lengths": pa.array([[len(c) // 4 for c in coded]], pa.list_(pa.int32())),
                    "codes": pa.array([encode_ids(ids)], pa.binary()),
                }
            )
            segment, before = segment + 1, before + len(ids)

    order = [F.col("key").asc_nulls_first(), F.col("tie")]
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("tie"))
    rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("tie").mapInArrow(segments, schema).write.option("compression", "none").parquet(folder)


def ids_at(spark: SparkSession, folder: str, key: int, positions: list[int]) -> list[int]:
    """Single ids of one stored text, by their positions from 0, without decoding the others.

    The key range of each segment lets the scan skip all others.  Of several
    texts with the key the first one stored answers.
    """
    def picked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                keys, lengths = batch.column("keys")[row].as_py(), batch.column("lengths")[row].as_py()
                text = keys.index(key)
                coded, before = CodedIds(batch.column("codes")[row].as_buffer()), sum(lengths[:text])
                if max(positions) >= lengths[text] or min(positions) < 0:
                    raise IndexError(f"the text has {lengths[text]} ids")
                yield pa.RecordBatch.from_pydict({"ids": pa.array([[coded[before + i] for i in positions]], pa.list_(pa.int64()))})

    begins = F.col("first_key").isNull() | (F.col("first_key") <= key)  # null keys come first
    segments = spark.read.parquet(folder).where(begins & (F.col("last_key") >= key) & F.array_contains("keys", F.lit(key).cast("long")))
    found = segments.orderBy("part", "segment").limit(1).mapInArrow(picked, "ids array<long>").first()
    if found is None:
        raise KeyError(key)
    return found["ids"]


def read_tokens(spark: SparkSession, folder: str, key: str = "doc_id") -> DataFrame:
    """One row per stored text: its key, ``start`` (ids of all texts before it), ``n_tokens`` and ``ids_crc32``."""
    stored = spark.read.parquet(folder)
    # One total for each task that wrote, whatever the number of documents.
    totals = stored.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda n, x: n + x)).alias("n")).orderBy("part").collect()
    starts = np.cumsum([0, *(r["n"] for r in totals)]).tolist()
    offset = dict(zip((r["part"] for r in totals), starts, strict=False))

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, before, keys, lengths, codes = (batch.column(c)[row] for c in ("part", "ids_before", "keys", "lengths", "codes"))
                raw = memoryview(CodedIds(codes.as_py()).all().astype("<u4").tobytes())
                lengths = lengths.values.to_numpy()
                ends = np.cumsum(lengths, dtype=np.int64)
                begins = ends - lengths
                crcs = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(begins.tolist(), ends.tolist(), strict=True)]
                start = begins + (offset[part.as_py()] + before.as_py())
                columns = [keys.values, pa.array(start), pa.array(lengths.astype(np.int64)), pa.array(crcs, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, [key, "start", "n_tokens", "ids_crc32"])

    return stored.mapInArrow(texts, f"{key} long, start long, n_tokens long, ids_crc32 long")
