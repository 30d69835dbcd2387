"""Severity of toxic language by cumulative-link ordinal regression.

Severity grades are ordered.  One score, a weighted sum over the words that a
text contains, is compared with an ascending threshold for each grade:
``P(grade >= k) = sigmoid(score - threshold[k])``.  All thresholds share the
word weights, so rare high grades learn from the common lower ones.  The
expected severity is the sum of these probabilities.

Weights are never negative: no word makes up for a toxic one, and a text without
known words has the least severity.  The model is fitted on a bounded sample of
labelled documents.  An L1 penalty first selects the words that matter, which
are then weighted without it.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import extended, small_batches

LETTERS = re.compile(r"[^\W\d_]+")


def _words(text: str | None) -> set[str]:
    return set(LETTERS.findall((text or "").lower()))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


@dataclass
class SeverityModel:
    weights: dict[str, float]
    thresholds: np.ndarray  # one for each grade from 1

    def reach(self, texts: list[str | None]) -> np.ndarray:
        """For each text and each grade from 1 the probability of at least that grade."""
        weight = self.weights
        known = weight.keys()
        scores = np.array([sum(weight[w] for w in known & _words(t)) for t in texts])
        return _sigmoid(scores[:, None] - self.thresholds)


class _Design:
    """A 0/1 matrix of texts by words, its columns scaled to equal variance."""

    def __init__(self, rows: list[np.ndarray], n_columns: int):
        self.shape = (len(rows), n_columns)
        self.row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        self.column = np.concatenate([*rows, np.zeros(0, np.int64)]).astype(np.int64)
        share = np.bincount(self.column, minlength=n_columns) / len(rows)
        self.scale = 1 / np.sqrt(np.maximum(share * (1 - share), 1 / len(rows)))

    def score(self, w: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, (w * self.scale)[self.column], self.shape[0])

    def back(self, g: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, g[self.row], self.shape[1]) * self.scale

    def norm(self) -> float:
        v = np.ones(self.shape[1])
        for _ in range(20):
            v = self.back(self.score(v))
            size = np.linalg.norm(v)
            v /= size or 1
        return size / self.shape[0]


def _descend(x: _Design, y: np.ndarray, n_grades: int, l1: float, l2: float, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Accelerated proximal gradient descent on the ordinal likelihood; returns scaled weights and thresholds."""
    n = len(y)
    above = np.array([(y >= k).mean() for k in range(1, n_grades)]).clip(1 / (2 * n), 1 - 1 / (2 * n))
    t = -np.log(above / (1 - above))
    w = np.zeros(x.shape[1])
    rate = 1 / (0.5 * (x.norm() + 1) + l2)
    ahead_w, ahead_t, pace = w, t, 1.0
    for _ in range(steps):
        reach = np.column_stack([np.ones(n), _sigmoid(x.score(ahead_w)[:, None] - ahead_t), np.zeros(n)])
        slope = reach * (1 - reach)
        upper, lower = slope[np.arange(n), y], slope[np.arange(n), y + 1]
        likely = np.maximum(reach[np.arange(n), y] - reach[np.arange(n), y + 1], 1e-9)
        by_score = (lower - upper) / likely / n
        by_threshold = np.array([((y == k) * upper - (y == k - 1) * lower) @ (1 / likely) / n for k in range(1, n_grades)])
        new_w = np.maximum(ahead_w - rate * (x.back(by_score) + l2 * ahead_w + l1), 0)
        new_t = np.maximum.accumulate(ahead_t - rate * by_threshold)
        new_pace = (1 + (1 + 4 * pace * pace) ** 0.5) / 2
        push = (pace - 1) / new_pace
        ahead_w, ahead_t = new_w + push * (new_w - w), np.maximum.accumulate(new_t + push * (new_t - t))
        w, t, pace = new_w, new_t, new_pace
    return w, t


def fit(texts: Iterable[Iterable[str]], grades: list[int], min_texts: int = 3) -> SeverityModel:
    """Fit on the distinct words of texts and their grades 0, 1, ...; words in fewer than ``min_texts`` texts are ignored."""
    n_grades = max(grades, default=0) + 1
    if n_grades < 2 or min(grades) == max(grades):
        return SeverityModel({}, np.full(max(1, n_grades - 1), 35.0 if n_grades < 2 else -35.0))
    y = np.array(grades)
    seen: dict[str, int] = {}
    rows = [np.array([seen.setdefault(w, len(seen)) for w in words], np.int64) for words in texts]
    common = np.bincount(np.concatenate(rows), minlength=len(seen)) >= min_texts
    vocabulary = [w for w, often in zip(seen, common.tolist(), strict=True) if often]
    column = np.cumsum(common) - 1
    rows = [column[r[common[r]]] for r in rows]
    # The penalty at which words that say nothing about the grade stay out.
    l1 = 1.1 * float(np.sqrt((y > 0).var() * 2 * np.log(len(vocabulary) + 2) / len(y)))
    w, _ = _descend(_Design(rows, len(vocabulary)), y, n_grades, l1, 0.0, 150)
    chosen = np.flatnonzero(w)
    place = {int(c): i for i, c in enumerate(chosen)}
    narrow = _Design([np.array([place[c] for c in r.tolist() if c in place], np.int64) for r in rows], len(chosen))
    w, t = _descend(narrow, y, n_grades, 0.0, 1e-3, 500)
    return SeverityModel({vocabulary[c]: float(v) for c, v in zip(chosen.tolist(), w * narrow.scale, strict=True)}, t)


def fit_on_sample(docs: DataFrame, grades: DataFrame, grade: str, max_rows: int = 12_000, key: str = "doc_id", text: str = "text") -> SeverityModel:
    """Fit on at most ``max_rows`` labelled documents, chosen by a hash of the key.

    ``grades`` has ``key`` and an integer grade; rows without a grade are
    ignored, and of several grades for a key the highest counts.
    """
    labels = grades.where(F.col(grade).isNotNull() & F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(F.max(grade).cast("int").alias("grade"))
    sample = F.broadcast(labels.orderBy(F.xxhash64("_key")).limit(max_rows))  # bounded by the limit
    rows = docs.select(key, F.col(text).alias("text")).join(sample, F.col(key) == F.col("_key")).select("text", "grade")

    def word_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = ["\n".join(_words(t)) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), batch.column("grade")], ["words", "grade"])

    found = rows.mapInArrow(word_sets, "words string, grade int").orderBy(F.xxhash64("words")).limit(max_rows).collect()
    return fit((filter(None, r["words"].split("\n")) for r in found), [r["grade"] for r in found])


def score_severity(docs: DataFrame, model: SeverityModel, text: str = "text") -> DataFrame:
    """Add ``severity`` (expected grade), ``grade`` (the highest that is more likely than not) and ``toxic`` (grade over 0).

    A null or empty text contains no word and gets the severity of one.
    Columns of the same names are replaced.
    """
    added = ["severity", "grade", "toxic"]
    kept = docs.select(*[c for c in docs.columns if c not in added])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text):
            reach = model.reach(batch.column(text).to_pylist())
            grade = (reach >= 0.5).sum(axis=1)
            columns = [pa.array(reach.sum(axis=1)), pa.array(grade.astype(np.int32)), pa.array(grade > 0)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *added])

    return kept.mapInArrow(scored, extended(kept.schema, "severity double, grade int, toxic boolean"))


def remove_toxic(docs: DataFrame, model: SeverityModel, text: str = "text") -> DataFrame:
    """The documents that reach no grade over 0, unchanged."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text):
            yield batch.filter(pa.array(model.reach(batch.column(text).to_pylist())[:, 0] < 0.5))

    return docs.mapInArrow(clean, docs.schema)
