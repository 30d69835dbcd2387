"""URL allow and block rules held in a sorted array of 64-bit digests.

A rule names a host and a path prefix.  It fits that host and all its
subdomains when the URL's path starts with the rule's path, and the longest
fitting rule decides.  The rules are stored as one file: the sorted xxhash64
digests of ``host + path``, followed by the full strings.  Every Python worker
memory-maps that file, so all workers of a machine share one copy, and looks a
batch of URLs up by binary search.  A found digest only counts when the stored
string equals the one that was asked for, so digest collisions cannot decide.
"""

from __future__ import annotations

import functools
import re
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from salesmart.llm.common import extended
from salesmart.session import checkpoint_root

HOST_AND_PATH = re.compile(r"^.*?://([^/?#]*)([^?#]*)", re.S)
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: str | None) -> tuple[str, str]:
    """The host, ASCII letters lower-cased, and the path; both empty without ``://``."""
    found = HOST_AND_PATH.match(url or "")
    return (found[1].translate(ASCII_LOWER), found[2]) if found else ("", "")


def digest_file(rules: Iterable[tuple[str, str]]) -> bytes:
    """Rules ``(host/path, verdict)`` as a digest array: counts, digests, offsets, path lengths, strings."""
    entries = sorted((xxhash.xxh64_intdigest(rule), verdict == "block", rule.encode()) for rule, verdict in set(rules))
    path_lengths = sorted({len(rule.decode()) - rule.decode().index("/") for _, _, rule in entries})
    strings = [bytes([blocked]) + rule for _, blocked, rule in entries]
    return b"".join(
        [
            np.array([len(entries), len(path_lengths)], "<u8").tobytes(),
            np.array([e[0] for e in entries], "<u8").tobytes(),
            np.cumsum([0, *map(len, strings)]).astype("<u8").tobytes(),
            np.array(path_lengths, "<u8").tobytes(),
            *strings,
        ]
    )


class DigestArray:
    """A memory-mapped rule file."""

    def __init__(self, path: str):
        raw = np.memmap(path, np.uint8, "r")
        n, n_lengths = raw[:16].view("<u8").tolist()
        self.digests = raw[16 : 16 + 8 * n].view("<u8")
        at = 16 + 8 * n
        self.offsets = raw[at : at + 8 * (n + 1)].view("<u8")
        at += 8 * (n + 1)
        self.path_lengths = raw[at : at + 8 * n_lengths].view("<u8").tolist()
        self.strings = raw[at + 8 * n_lengths :]

    def candidates(self, host: str, path: str) -> list[str]:
        """Every string that a fitting rule could have, longest first."""
        labels = host.split(".") if host else []
        paths = [path[:n] for n in self.path_lengths if n <= len(path)]
        found = [".".join(labels[i:]) + p for i in range(len(labels)) for p in paths]
        return sorted(found, key=len, reverse=True)

    def longest(self, places: list[tuple[str, str]]) -> list[tuple[str, bool] | None]:
        """For each host and path the longest fitting rule and whether it blocks."""
        out: list[tuple[str, bool] | None] = [None] * len(places)
        asked = [(i, c) for i, place in enumerate(places) for c in self.candidates(*place)]
        if not asked or not len(self.digests):
            return out
        keys = np.fromiter((xxhash.xxh64_intdigest(c) for _, c in asked), np.uint64, len(asked))
        first = np.searchsorted(self.digests, keys)
        hits = np.flatnonzero(self.digests[np.minimum(first, len(self.digests) - 1)] == keys)
        for j in hits.tolist():
            i, text = asked[j]
            k = int(first[j])
            while out[i] is None and k < len(self.digests) and self.digests[k] == keys[j]:
                entry = self.strings[int(self.offsets[k]) : int(self.offsets[k + 1])].tobytes()
                if entry[1:] == text.encode():
                    out[i] = (text, bool(entry[0]))
                k += 1
        return out


@functools.lru_cache(maxsize=4)
def _opened(name: str) -> DigestArray:
    return DigestArray(SparkFiles.get(name))


def _share(spark: SparkSession, content: bytes) -> str:
    """Write the rule file to the shared folder and register it with the session's file distribution."""
    name = f"url-rules-{uuid.uuid4().hex[:12]}"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{checkpoint_root(spark).rstrip('/')}/{name}")
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    out.write(bytearray(content))
    out.close()
    spark.sparkContext.addFile(path.toString())
    return name


def filter_urls(urls: DataFrame, rules: Iterable[tuple[str, str]], default: str = "allow", url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to each row.

    ``rules`` holds pairs like ``("example.com/de/", "block")``.  A URL that no
    rule fits gets a null rule and the ``default`` verdict; so does a null URL
    or one without ``://``, whose host and path are empty.  Columns of the same
    names are replaced.
    """
    rules = list(rules)
    if wrong := [r for r in rules if "/" not in r[0] or r[1] not in ("allow", "block")]:
        raise ValueError(f"a rule is a host with a path and 'allow' or 'block', not {wrong[0]}")
    if len({r for r, _ in rules}) < len(set(rules)):
        raise ValueError("a rule is both allowed and blocked")
    name = _share(urls.sparkSession, digest_file(rules))
    added = ["host", "path", "rule", "verdict"]
    kept = urls.select(*[c for c in urls.columns if c not in added])

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        array = _opened(name)
        for batch in batches:
            places = [host_and_path(u) for u in batch.column(url).to_pylist()]
            found = array.longest(places)
            columns = [
                [p[0] for p in places],
                [p[1] for p in places],
                [f and f[0] for f in found],
                [default if f is None else "block" if f[1] else "allow" for f in found],
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(c, pa.string()) for c in columns)], [*batch.schema.names, *added])

    return kept.mapInArrow(judged, extended(kept.schema, ", ".join(f"{c} string" for c in added)))
