"""Fill-in-the-middle training texts, cut from texts stored in seekable compressed frames.

Texts are stored as independent zstandard frames of whole lines, with the
number of lines and characters up to the end of each frame.  A cut after any
line is found in those counts, and only the frame that holds it is
decompressed; all other frames move into the result as they are.  The result
of a document is again a list of frames: decompressed one after another they
give its training text, so neither form of a long text is ever held whole.

A document's two cuts and its form follow from a seed and its key alone.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.common import small_batches

PREFIX, SUFFIX, MIDDLE = MARKERS = (b"<P>", b"<S>", b"<M>")


def _characters(data: bytes) -> int:
    return len(data.decode("utf-8", "replace"))


def _frames_of(text: bytes, size: int) -> Iterator[bytes]:
    """Parts of ``text`` of at least ``size`` bytes that end with a line."""
    start = 0
    while start < len(text):
        end = text.find(b"\n", start + size - 1) + 1 or len(text)
        yield text[start:end]
        start = end


def write_frames(docs: DataFrame, folder: str, key: str = "doc_id", text: str = "text", frame_bytes: int = 64 << 10) -> None:
    """Store every whole text in compressed frames of about ``frame_bytes`` bytes.

    A line is everything up to and with a line feed, or the rest of the text;
    one longer than a frame gets a frame of its own.  A null text is stored
    as an empty one, which has no frames.  Repeated rows and null keys are
    kept; other columns are ignored.
    """
    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            for part in small_batches([batch]):
                lines, characters, data, marked = [], [], [], []
                for body in part.column("text").to_pylist():
                    line = character = 0
                    ends, sizes, packed = [], [], []
                    for frame in _frames_of(body, frame_bytes):
                        line += frame.count(b"\n") + (not frame.endswith(b"\n"))
                        character += _characters(frame)
                        ends.append(line)
                        sizes.append(character)
                        packed.append(pack(frame))
                    lines.append(ends)
                    characters.append(sizes)
                    data.append(packed)
                    marked.append(any(m in body for m in MARKERS))
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), pa.array(marked, pa.bool_()), pa.array(lines, pa.list_(pa.int64())), pa.array(characters, pa.list_(pa.int64())), pa.array(data, pa.list_(pa.binary()))],
                    ["key", "marked", "lines", "characters", "frames"],
                )

    rows = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).cast("binary").alias("text"))
    schema = f"key {rows.schema['key'].dataType.simpleString()}, marked boolean, lines array<long>, characters array<long>, frames array<binary>"
    # The frames are compressed already.
    rows.mapInArrow(frames, schema).withColumnRenamed("key", key).write.option("compression", "none").parquet(folder)


class FramedText:
    """One stored text; positions are a frame's number and a byte inside it."""

    def __init__(self, lines: list[int], characters: list[int], frames: list[bytes]):
        self.lines, self.characters, self.frames = lines, characters, frames
        self._pack = zstandard.ZstdCompressor(level=3).compress
        self._open: dict[int, bytes] = {}

    def _data(self, frame: int) -> bytes:
        if frame not in self._open:
            self._open[frame] = zstandard.decompress(self.frames[frame])
        return self._open[frame]

    def after_line(self, n: int) -> tuple[int, int]:
        """The position after the first ``n`` lines."""
        frame = bisect_right(self.lines, n)
        inside = n - (self.lines[frame - 1] if frame else 0)
        at = 0
        for _ in range(inside):
            at = self._data(frame).index(b"\n", at) + 1
        return frame, at

    def characters_before(self, position: tuple[int, int]) -> int:
        frame, at = position
        return (self.characters[frame - 1] if frame else 0) + (_characters(self._data(frame)[:at]) if at else 0)

    def between(self, start: tuple[int, int], end: tuple[int, int]) -> list[bytes]:
        """The text between two positions as frames; only frames that a position cuts are made anew."""
        (first, a), (last, b) = start, end
        if first == last:
            return [self._pack(self._data(first)[a:b])] if b > a else []
        head = [self._pack(self._data(first)[a:])] if a else self.frames[first : first + 1]
        return head + self.frames[first + 1 : last] + ([self._pack(self._data(last)[:b])] if b else [])


def fill_in_middle(spark: SparkSession, folder: str, key: str = "doc_id", seed: int = 7, percent: int = 100, spm_percent: int = 50) -> DataFrame:
    """Training texts from the frames that ``write_frames`` stored.

    The sha256 of ``seed:key`` gives four numbers: two choose the lines after
    which the prefix and the middle end, the third applies the transformation
    to ``percent`` of the documents, and the fourth gives ``spm_percent`` of
    those the form spm (suffix, prefix, middle) and the rest psm (prefix,
    suffix, middle).  Empty texts and texts that hold a marker stay ``plain``.
    Returns the key, ``n`` lines, ``form``, ``prefix_chars``,
    ``middle_chars`` (null if plain) and ``frames``, with each marker in a
    frame of its own.  A null key is hashed as an empty one.
    """
    stored = spark.read.parquet(folder).withColumn("_seeded", F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))))

    def transformed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3).compress
        prefix_mark, suffix_mark, middle_mark = ([pack(m)] for m in MARKERS)
        for batch in batches:
            rows = []
            for seeded, marked, lines, characters, frames in zip(*(batch.column(c).to_pylist() for c in ("_seeded", "marked", "lines", "characters", "frames")), strict=True):
                digest = hashlib.sha256(seeded.encode()).digest()
                h1, h2, h3, h4 = (int.from_bytes(digest[i : i + 4], "big") for i in (0, 4, 8, 12))
                n = lines[-1] if lines else 0
                if not n or marked or h3 % 100 >= percent:
                    rows.append((n, "plain", None, None, frames))
                    continue
                text = FramedText(lines, characters, frames)
                first, second = (text.after_line(x) for x in sorted((h1 % (n + 1), h2 % (n + 1))))
                before = text.characters_before(first)
                prefix, middle, suffix = text.between((0, 0), first), text.between(first, second), text.between(second, (len(frames), 0))
                if h4 % 100 < spm_percent:
                    form, out = "spm", suffix_mark + suffix + prefix_mark + prefix + middle_mark + middle
                else:
                    form, out = "psm", prefix_mark + prefix + suffix_mark + suffix + middle_mark + middle
                rows.append((n, form, before, text.characters_before(second) - before, out))
            types = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.list_(pa.binary()))
            columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]
            yield pa.RecordBatch.from_arrays([batch.column(key), *columns], [key, "n", "form", "prefix_chars", "middle_chars", "frames"])

    schema = f"`{key}` {stored.schema[key].dataType.simpleString()}, n long, form string, prefix_chars long, middle_chars long, frames array<binary>"
    return stored.mapInArrow(transformed, schema)


def read_frames(frames: Iterable[bytes]) -> Iterator[bytes]:
    """The text of frames, one decompressed at a time."""
    return map(zstandard.decompress, frames)


def restored_order(form: str, frames: list[bytes]) -> list[bytes]:
    """The frames of the original text: those between the markers, back in their first order."""
    if form == "plain":
        return frames
    parts: dict[bytes, list[bytes]] = {}
    for frame in frames:
        # Only a marker's frame is this short and holds a marker: transformed texts contain none.
        data = zstandard.decompress(frame) if len(frame) < 32 else b""
        if data in MARKERS:
            part = parts[data] = []
        else:
            part.append(frame)
    return parts[PREFIX] + parts[MIDDLE] + parts[SUFFIX]


def text_digests(transformed: DataFrame) -> DataFrame:
    """Replace ``frames`` by the sha256 of the training text and of the original text rebuilt from it."""
    def sha256(frames: Iterable[bytes]) -> str:
        digest = hashlib.sha256()
        for data in read_frames(frames):
            digest.update(data)
        return digest.hexdigest()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forms, frames = (batch.column(c).to_pylist() for c in ("form", "frames"))
            output = pa.array([sha256(f) for f in frames], pa.string())
            restored = pa.array([sha256(restored_order(form, f)) for form, f in zip(forms, frames, strict=True)], pa.string())
            rest = batch.drop_columns(["frames"])
            yield pa.RecordBatch.from_arrays([*rest.columns, output, restored], [*rest.schema.names, "output_sha256", "restored_sha256"])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in transformed.schema if f.name != "frames")
    return transformed.mapInArrow(digests, f"{kept}, output_sha256 string, restored_sha256 string")
