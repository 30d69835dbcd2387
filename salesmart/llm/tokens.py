"""Token ids of whole texts by a byte-level tokenizer file, with a cache of word pieces.

A byte-level BPE never merges across the start of a word, so a text's ids are
those of its space-separated pieces one after another.  Most pieces of a corpus
are repeats; each worker encodes a piece when it first meets it and joins
cached ids afterwards.  Where white space stands next to a space the pieces are
not independent, and the whole text is encoded at once.
"""

from __future__ import annotations

import functools
import os
from itertools import chain

import numpy as np
from tokenizers import Tokenizer


class PieceEncoder:
    """Encodes texts to little-endian 32-bit ids.

    ``cache_size`` bounds the pieces kept in memory; it changes speed only.
    """

    def __init__(self, path: str, cache_size: int = 400_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        size = self.tokenizer.get_vocab_size()
        self.opens_word = np.array([(self.tokenizer.id_to_token(i) or "").startswith("Ġ") for i in range(size)])
        self.cache: dict[str, bytes | None] = {}
        self.heads: dict[str, bytes] = {}
        self.cache_size = cache_size

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _encode_pieces(self, pieces: list[str]) -> dict[str, bytes | None]:
        """Ids of each piece after a space; None for one that white space makes depend on its neighbours."""
        found: dict[str, bytes | None] = {p: None for p in pieces if not p or p[0].isspace() or p[-1].isspace()}
        plain = [p for p in pieces if p not in found]
        runs = [plain[i : i + 500] for i in range(0, len(plain), 500)]
        for run, coded in zip(runs, self.tokenizer.encode_batch_fast([" " + " ".join(r) for r in runs], add_special_tokens=False), strict=True):
            ids = np.array(coded.ids, "<u4")
            starts = np.flatnonzero(self.opens_word[ids])
            ends = np.append(starts[1:], len(ids)).tolist()
            raw = ids.tobytes()
            found.update((p, raw[4 * a : 4 * b]) for p, a, b in zip(run, starts.tolist(), ends, strict=True))
        return found

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; none for a null or empty one."""
        split = [(t or "").split(" ") for t in texts]
        new = list(set(chain.from_iterable(s[1:] for s in split)).difference(self.cache))
        fresh = self._encode_pieces(new)
        known = {**self.cache, **fresh}
        if len(known) <= self.cache_size:
            self.cache = known
        if len(self.heads) > self.cache_size // 4:
            self.heads.clear()
        out = []
        for text, (head, *rest) in zip(texts, split, strict=True):
            parts = list(map(known.__getitem__, rest))
            if None in parts or head[-1:].isspace():
                out.append(self._ids(text))
                continue
            first = self.heads.get(head)
            if first is None:
                first = self.heads[head] = self._ids(head)
            out.append(first + b"".join(parts))
        return out


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """One encoder for each file and Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return PieceEncoder(path)
