"""Document probabilities by prediction by partial matching (PPM) over bytes.

The model is a trie of byte contexts, here kept as a table of all strings of
``order + 1`` bytes with their counts in the training texts; the last byte is
the symbol, the bytes before it are its context, and shorter contexts are
suffixes.  A symbol is predicted in the longest context that was seen.  If it
never followed that context, an escape is coded, and the next shorter context
is tried without the symbols that the longer one has ruled out.  Every distinct
symbol of a context gives half a count to its escape.  Below the empty context all
remaining bytes are equally likely.

Neither the trie nor the vocabulary has to fit anywhere.  Each task cuts its
documents into blocks of a bounded size and stores them compressed, beside a
list of the distinct strings and words of each block.  A task holds the
compressed texts and the list of one block, and a few megabytes of plain text
at a time.  The lists are counted
over the whole corpus by ordinary aggregation, and each block gets back the
values for what it holds.  Strings are parted by two bytes of context; the
largest part has about 2% of all distinct strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import small_batches, stored

EDGE = 0xFF  # never a byte of UTF-8: stands before and after each text
PIECE = 1 << 20  # bytes of text that are split into words and strings at a time


def strings_of(text: bytes, order: int, most: int = PIECE) -> Iterator[np.ndarray]:
    """For each byte of the text and its end mark the string of its context and itself, as one number.

    Long texts give several arrays of up to ``most`` strings.
    """
    data = np.frombuffer(bytes([EDGE]) * order + text + bytes([EDGE]), np.uint8)
    for start in range(0, len(text) + 1, most):
        piece = data[start : start + most + order].astype(np.uint64)
        n = len(piece) - order
        out = np.zeros(n, np.uint64)
        for i in range(order + 1):
            out <<= np.uint64(8)
            out |= piece[i : i + n]
        yield out


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in ascending order with the sums of their counts."""
    if not len(keys):
        return keys, counts
    by_key = np.argsort(keys, kind="stable")  # quick on runs that are in order already
    keys, counts = keys[by_key], counts[by_key]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts, first)


def code_lengths(strings: np.ndarray, counts: np.ndarray, triples: tuple[np.ndarray, np.ndarray], pairs: np.ndarray, order: int) -> np.ndarray:
    """The log10 probability of the last byte of each string after the others.

    ``strings`` are distinct, in ascending order, and complete for every context
    of three bytes that they contain; a count of 0 marks a string to be scored
    that was not seen.  ``triples`` are the distinct strings of three bytes with
    their counts, complete for every context of two bytes.  ``pairs[a, b]``
    counts all pairs of successive bytes.
    """
    n = len(strings)
    log_p, done = np.zeros(n), np.zeros(n, bool)
    ruled_out, n_ruled_out = np.zeros(n), np.zeros(n)  # at this level: counts and number of symbols seen in the longer context
    pair = (strings & np.uint64(0xFFFF)).astype(np.int64)
    singles = pairs.sum(axis=0)
    keys, seen = strings, counts
    for level in range(order, -1, -1):
        # Counts of the symbol, of its context and of the context's distinct symbols.
        if level >= 2:
            row = np.searchsorted(keys, strings & np.uint64((1 << 8 * (level + 1)) - 1))
            contexts, context = np.unique(keys >> np.uint64(8), return_inverse=True)
            total, kinds = np.bincount(context, seen), np.bincount(context, seen > 0)
            count, total, kinds = seen[row], total[context][row], kinds[context][row]
        elif level == 1:
            count, total, kinds = pairs.ravel()[pair], pairs.sum(axis=1)[pair >> 8], (pairs > 0).sum(axis=1)[pair >> 8]
        else:
            count, total, kinds = singles[pair & 0xFF], np.full(n, singles.sum()), np.full(n, (singles > 0).sum())
        left, escapes = total - ruled_out, kinds - n_ruled_out
        hit = ~done & (count > 0)
        log_p[hit] += np.log10((2 * count[hit] - 1) / (2 * left[hit]))
        missed = ~done & ~hit & (escapes > 0)
        log_p[missed] += np.log10(escapes[missed] / (2 * left[missed]))
        done |= hit
        # What the symbols seen in this context count for in the next shorter one.
        n_ruled_out = kinds
        if level > 2:
            shorter, shorter_seen = triples if level == 3 else _summed(keys & np.uint64((1 << 8 * level) - 1), seen)
            there = shorter_seen[np.searchsorted(shorter, keys & np.uint64((1 << 8 * level) - 1))]
            ruled_out = np.bincount(context, there * (seen > 0))[context][row]
            keys, seen = shorter, shorter_seen
        elif level == 2:
            there = pairs.ravel()[(keys & np.uint64(0xFFFF)).astype(np.int64)]
            ruled_out = np.bincount(context, there * (seen > 0))[context][row]
        elif level == 1:
            ruled_out = ((pairs > 0) @ singles)[pair >> 8]
    log_p[~done] -= np.log10(np.maximum(256 - n_ruled_out[~done], 1))
    return log_p


def code_lengths_by_context(strings: np.ndarray, counts: np.ndarray, pairs: np.ndarray, order: int, most: int = 1 << 19) -> np.ndarray:
    """``code_lengths`` of strings in any order that are complete for every context of two bytes.

    Contexts of three bytes are taken together up to about ``most`` strings, so
    that the many intermediate arrays stay small.
    """
    context = strings >> np.uint64(8) & np.uint64(0xFFFFFF)
    rows = np.argsort(context)
    context = context[rows]
    starts = np.searchsorted(context, np.unique(context[::most]))
    triples = _summed(strings & np.uint64(0xFFFFFF), counts)
    out = np.empty(len(strings))
    for part in np.split(rows, starts[1:]):
        part = part[np.argsort(strings[part])]
        out[part] = code_lengths(strings[part], counts[part], triples, pairs, order)
    return out


def _lowered(docs: pa.RecordBatch) -> pa.Array:
    return pc.ascii_lower(pc.fill_null(docs["text"], ""))


def _tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, then an empty token for the end of each; and the row of each token's text."""
    split = pc.ascii_split_whitespace(texts)
    words, rows = pc.list_flatten(split), pc.list_parent_indices(split)
    filled = pc.not_equal(words, "")
    tokens = pa.concat_arrays([words.filter(filled).cast(pa.binary()), pa.array([b""] * len(texts), pa.binary())])
    return tokens, np.concatenate([rows.filter(filled).to_numpy(), np.arange(len(texts))])


def _word_counts(words: pa.Table) -> pa.Table:
    return words.group_by("word", use_threads=False).aggregate([("n", "sum")]).select(["word", "n_sum"]).rename_columns(["word", "n"])


class TextBlock:
    """Documents as a compressed Arrow stream, with their distinct words and strings and the counts of these in training texts."""

    def __init__(self, order: int) -> None:
        self.order = order
        self.size = 0
        self.sink = pa.BufferOutputStream()
        self.stream = None
        self.words = pa.table({"word": pa.array([], pa.binary()), "n": pa.array([], pa.int64())})
        self.strings, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def add(self, docs: pa.RecordBatch) -> None:
        if not self.stream:
            self.stream = pa.ipc.new_stream(self.sink, docs.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=6)))
        self.stream.write_batch(docs)
        self.size += docs.nbytes
        words, strings, size = [self.words], [], 0
        for piece in small_batches([docs], size=PIECE):
            texts, trained = _lowered(piece), pc.invert(piece["held_out"]).cast(pa.int64()).to_numpy()
            tokens, rows = _tokens(texts)
            words.append(_word_counts(pa.table({"word": tokens, "n": trained[rows]})))
            for text, n in zip(texts.cast(pa.binary()), trained.tolist(), strict=True):
                for own in strings_of(text.as_py(), self.order):
                    strings.append(own | np.uint64(n << 63))
                    size += len(own)
                    if size >= PIECE:
                        self._add_strings(strings)
                        size = 0
        self._add_strings(strings)
        self.words = _word_counts(pa.concat_tables(words))
        pa.default_memory_pool().release_unused()  # else a worker keeps it, also for later tasks

    def _add_strings(self, marked: list[np.ndarray]) -> None:
        """Count strings whose top bit tells that they are from a training text, and empty the list."""
        if not marked:
            return
        found, n = np.unique(np.concatenate(marked), return_counts=True)
        marked.clear()
        n[found >> np.uint64(63) == 0] = 0
        self.strings, self.counts = _summed(np.concatenate([self.strings, found & np.uint64((1 << 63) - 1)]), np.concatenate([self.counts, n]))

    def rows(self, block: int, most: int = 1 << 17) -> Iterator[pa.RecordBatch]:
        """One row with the packed documents, then the words, then the strings."""

        def batch(n: pa.Array | np.ndarray, **columns: pa.Array) -> pa.RecordBatch:
            empty = pa.nulls(len(n), pa.binary())
            return pa.RecordBatch.from_pydict({"block": np.full(len(n), block), "docs": empty, "word": empty, "string": np.zeros(len(n), np.int64), "n": n} | columns)

        self.stream.close()
        yield batch(np.zeros(1, np.int64), docs=pa.array([self.sink.getvalue().to_pybytes()], pa.binary()))
        for words in self.words.to_batches(max_chunksize=most):
            yield batch(words["n"], word=words["word"])
        for i in range(0, len(self.strings), most):
            yield batch(self.counts[i : i + most], string=self.strings[i : i + most].view(np.int64))


def _blocks(order: int, block_bytes: int, block_items: int):
    """Cut a task's documents into blocks: one row with the packed documents of each, then its contents."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, block = TaskContext.get().partitionId() << 32, TextBlock(order)
        for docs in small_batches(batches):
            block.add(docs)
            if block.size >= block_bytes or len(block.words) + len(block.strings) >= block_items:
                yield from block.rows(number)
                number, block = number + 1, TextBlock(order)
        if block.size:
            yield from block.rows(number)

    return cut


def _scored(order: int, train_tokens: int, vocabulary: int):
    def scored(packed: pa.Table, values: pa.Table) -> pa.Table:
        is_word, value = values["word"].is_valid().to_numpy(), values["value"].to_numpy()
        known, counts = values["word"].drop_null().combine_chunks(), value[is_word]
        strings = values["string"].to_numpy()[~is_word].view(np.uint64)
        by_string = np.argsort(strings)
        strings, log_p = strings[by_string], value[~is_word][by_string]
        del is_word, value, by_string
        parts = []
        for docs in small_batches(pa.ipc.open_stream(packed["docs"][0].as_buffer()), size=4 * PIECE):
            texts = _lowered(docs)
            tokens, rows = _tokens(texts)
            seen = counts[pc.index_in(tokens, value_set=known).to_numpy()]
            n_tokens = np.bincount(rows)
            score = [sum(float(log_p[np.searchsorted(strings, np.sort(own))].sum()) for own in strings_of(text.as_py(), order)) for text in texts.cast(pa.binary())]
            parts.append(
                pa.table(
                    {
                        "key": docs["key"],
                        "held_out": docs["held_out"],
                        "n_tokens": pa.array(n_tokens, pa.int64()),
                        "n_known": pa.array(np.bincount(rows, seen > 0).astype(np.int64)),
                        "train_tokens": pa.array(np.full(len(texts), train_tokens), pa.int64()),
                        "base_score": pa.array(np.bincount(rows, np.log10(seen + 1)) - n_tokens * np.log10(train_tokens + vocabulary + 1)),
                        "score": pa.array(score, pa.float64()),
                    }
                )
            )
            del texts, tokens, rows, seen
            pa.default_memory_pool().release_unused()
        return pa.concat_tables(parts)

    return scored


def score_documents(docs: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text", order: int = 5, block_bytes: int = 32 << 20, block_items: int = 2 << 20) -> DataFrame:
    """Score every whole text by a model of the texts that are not ``held_out``.

    ``score`` is the log10 probability of the text, with ASCII letters
    lower-cased, and its end.  ``base_score`` is that of its words and end by
    their own frequency with one added, ``n_tokens`` their number, ``n_known``
    how many of them the training texts contain, ``train_tokens`` the number
    there.  A null or empty text is just its end.  ``order`` is from 3 to 6.
    A block of documents ends with ``block_bytes`` of text or ``block_items``
    distinct words and strings, which bounds what a task holds.
    """
    if not 3 <= order <= 6:
        raise ValueError("order must be from 3 to 6")
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    listed = stored(rows.mapInArrow(_blocks(order, block_bytes, block_items), "block long, docs binary, word binary, string long, n long"), "block-contents", "zstd")
    texts, listed = listed.where("docs is not null").select(F.col("block").alias("text_block"), "docs"), listed.where("docs is null").drop("docs")
    blocks = texts.select("text_block").count()

    words = stored(listed.where("word is not null").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    size = words.agg(F.sum("n").alias("tokens"), F.count_if(F.col("n") > 0).alias("kinds")).first()
    strings = stored(listed.where("word is null").groupBy("string").agg(F.sum("n").alias("n")), "string-counts", "zstd")
    pairs = np.zeros((256, 256))
    for r in strings.groupBy(F.col("string").bitwiseAND(F.lit(0xFFFF).cast("long")).alias("pair")).agg(F.sum("n").alias("n")).collect():  # 65,536 rows at most
        pairs[r["pair"] >> 8, r["pair"] & 0xFF] = r["n"]

    def predicted(group: pa.Table) -> pa.Table:
        values = code_lengths_by_context(group["string"].to_numpy().view(np.uint64), group["n"].to_numpy(), pairs, order)
        return pa.table({"string": group["string"], "value": pa.array(values)})

    # All strings with the same two bytes before the last meet in one part.
    part = F.pmod(F.xxhash64(F.shiftright("string", 8).bitwiseAND(F.lit(0xFFFF).cast("long"))), F.lit(max(8, 4 * blocks)))
    lengths = strings.groupBy(part.alias("part")).applyInArrow(predicted, "string long, value double")
    values = (
        listed.where("word is not null").select("block", "word").join(words, "word").select("block", "word", F.lit(0).cast("long").alias("string"), F.col("n").cast("double").alias("value"))
    ).unionByName(listed.where("word is null").select("block", "word", "string").join(lengths, "string").select("block", "word", "string", "value"))
    schema = "key long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    scored = texts.groupBy("text_block").cogroup(values.groupBy("block")).applyInArrow(_scored(order, size["tokens"] or 0, size["kinds"] or 0), schema)
    return scored.withColumnRenamed("key", key)
