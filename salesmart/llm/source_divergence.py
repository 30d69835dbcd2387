"""How far the word use of a language's sources lies apart.

Copies of a text are collapsed first: each distinct text of a language is
tokenized once, and its terms count once for every copy in the source that
holds it.  A language keeps the terms that enough of its documents use.  Each
source then has a smoothed share for every kept term, in billionths and in
whole numbers, so results do not depend on the order of addition.

The distance of two sources is a sum over all kept terms, but most terms are
missing in at least one of the two.  A missing term has the same share
throughout a source, so the sum needs the number of kept terms, each source's
shares with how often they occur, and a correction for the terms that both use.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.common import broadcast_if_small, small_batches, stored

# ASCII letters in lower case and all bytes of other characters stay; the rest separates terms.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
_HELD_TERMS = 400_000


def _collapsed(docs: DataFrame) -> DataFrame:
    """One row for each distinct text of a language, with the number of copies in each source."""
    keyed = docs.withColumn("copy", F.sha2("text", 256))
    copies = (
        keyed.groupBy("lang", "copy", "source").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("lang", "copy").agg(F.collect_list(F.struct("source", "n")).alias("copies"))
    )
    texts = keyed.groupBy("lang", "copy").agg(F.first("text").alias("text"))
    return texts.join(copies, ["lang", "copy"]).select("lang", F.col("text").cast("binary").alias("text"), "copies")


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents and uses of every term, for each language and source; totals are passed on when many are held."""
    documents, uses = defaultdict(Counter), defaultdict(Counter)

    def totals() -> Iterator[pa.RecordBatch]:
        for (lang, source), found in documents.items():
            terms, n = list(found), len(found)
            used = uses[lang, source]
            columns = {
                "lang": pa.array([lang] * n, pa.string()),
                "source": pa.array([source] * n, pa.string()),
                "term": pa.array(terms, pa.binary()),
                "docs": pa.array(found.values(), pa.int64()),
                "uses": pa.array([used[t] for t in terms], pa.int64()),
            }
            yield pa.RecordBatch.from_pydict(columns)
        documents.clear()
        uses.clear()

    for batch in batches:
        for part in small_batches([batch]):
            for lang, text, copies in zip(*(part.column(c).to_pylist() for c in ("lang", "text", "copies")), strict=True):
                terms = text.translate(_TERM_BYTES).split()
                for copy in copies:
                    key, n = (lang, copy["source"]), copy["n"]
                    if n == 1:
                        documents[key].update(set(terms))
                        uses[key].update(terms)
                    else:
                        for term, k in Counter(terms).items():
                            documents[key][term] += n
                            uses[key][term] += n * k
            if sum(map(len, documents.values())) > _HELD_TERMS:
                yield from totals()
    yield from totals()


def _share(uses: str, total: str, terms: str) -> str:
    """SQL for the smoothed share of a term in billionths, from 1; exact for counts of any size."""
    return f"1 + CAST(1000000000 AS DECIMAL(10,0)) * ({uses} + 2) div ({total} + 2 * {terms})"


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _common_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For two sources that both use a term: its distance less what was counted for a term missing in either.

    Each batch passes on one sum for each pair of sources.
    """
    def distance(p, q):
        return (p - q) ** 2 // (p + q)

    for batch in batches:
        row = pc.list_parent_indices(batch.column("shares")).to_numpy()
        flat = pc.list_flatten(batch.column("shares"))
        sources = flat.field("source").dictionary_encode()
        langs = batch.column("lang").dictionary_encode()
        source, lang = sources.indices.to_numpy(), langs.indices.to_numpy().astype(np.int64)
        share, missing = flat.field("share").to_numpy(), flat.field("missing").to_numpy()
        n = len(sources.dictionary)
        sums: dict[int, int] = defaultdict(int)
        for step in range(1, int(np.bincount(row).max(initial=0))):
            a = np.flatnonzero(row[step:] == row[:-step])
            b = a + step
            value = distance(share[a], share[b]) - distance(share[a], missing[b]) - distance(missing[a], share[b]) + distance(missing[a], missing[b])
            pairs, place = np.unique((lang[row[a]] * n + source[a]) * n + source[b], return_inverse=True)
            total = np.zeros(len(pairs), np.int64)
            np.add.at(total, place, value)
            for pair, v in zip(pairs.tolist(), total.tolist(), strict=True):
                sums[pair] += v
        pairs = np.array(list(sums), np.int64)
        yield pa.RecordBatch.from_arrays(
            [langs.dictionary.take(pa.array(pairs // n // n)), sources.dictionary.take(pa.array(pairs // n % n)), sources.dictionary.take(pa.array(pairs % n)), pa.array(sums.values(), pa.int64())],
            ["lang", "source", "item", "value"],
        )


def source_divergence(docs: DataFrame, min_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """Distances between the sources of each language, and the terms that mark each source.

    ``docs`` has the columns ``text``, ``lang`` and ``source``; others are
    ignored, and null counts as ''.  A kept term is one that ``min_docs``
    documents of the language use, repeated rows included.  Part ``pair`` of
    the result has a row for every other source of the language, with 0 where
    the language keeps no term; part ``term`` has the ``top_terms`` terms that
    a source uses more than its language does.  ``rank`` counts from 1 by
    descending value, then ascending item.  A language with one source has no
    pairs, and an empty table gives no rows.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")))
    counts = _collapsed(docs).mapInArrow(_term_counts, "lang string, source string, term binary, docs long, uses long")
    terms = stored(
        counts.withColumn("term", F.col("term").cast("string"))
        # Each task counted its texts already; both aggregations work on this one shuffle.
        .repartition("lang", "term")
        .groupBy("lang", "term", "source").agg(F.sum("docs").alias("docs"), F.sum("uses").alias("uses"))
        .groupBy("lang", "term")
        .agg(F.sum("docs").alias("docs"), F.sum("uses").alias("uses"), F.array_sort(F.collect_list(F.struct("source", "uses"))).alias("sources"))
        .where(F.col("docs") >= min_docs)
        .drop("docs"),
        "source-terms",
    )
    used = terms.select("lang", F.inline("sources")).groupBy("lang", "source").agg(F.sum("uses").alias("total"))
    languages = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("uses").alias("lang_total"))
    groups = stored(
        docs.select("lang", "source").distinct().join(used, ["lang", "source"], "left").join(languages, "lang", "left").na.fill(0)
        .withColumn("missing", F.expr(f"CASE WHEN terms > 0 THEN {_share('0', 'total', 'terms')} END")),
        "source-groups",
    )
    totals = groups.groupBy("lang").agg(
        F.map_from_entries(F.collect_list(F.struct("source", F.struct("total", "missing")))).alias("totals"), F.first("terms").alias("terms"), F.first("lang_total").alias("lang_total")
    )
    shares = terms.join(broadcast_if_small(totals), "lang").select(
        "lang",
        "term",
        F.expr(_share("uses", "lang_total", "terms")).alias("lang_share"),
        F.expr(
            f"transform(sources, s -> named_struct('source', s.source, 'share', {_share('s.uses', 'totals[s.source].total', 'terms')},"
            " 'missing', totals[s.source].missing))"
        ).alias("shares"),
    )
    by_source = shares.select("lang", "term", "lang_share", F.inline("shares"))
    marking = by_source.where("share > lang_share").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _distance(F.col("share"), F.col("lang_share")).alias("value"))

    others = broadcast_if_small(groups.select("lang", F.col("source").alias("item"), F.col("missing").alias("other_missing"), "terms"))
    none = _distance(F.col("missing"), F.col("other_missing"))
    every = groups.drop("terms").join(others, "lang").where("source < item").select("lang", "source", "item", F.coalesce(F.col("terms") * none, F.lit(0)).alias("value"))
    alone = (
        by_source.groupBy("lang", "source", "share", "missing").agg(F.count(F.lit(1)).alias("n"))
        .join(others, "lang").where("source <> item")
        .select("lang", F.least("source", "item").alias("source"), F.greatest("source", "item").alias("item"), (F.col("n") * (_distance(F.col("share"), F.col("other_missing")) - none)).alias("value"))
    )
    common = shares.select("lang", "shares").mapInArrow(_common_terms, "lang string, source string, item string, value long")
    distances = every.unionByName(alone).unionByName(common).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    both_ways = F.inline(F.array(F.struct(F.col("source"), F.col("item")), F.struct(F.col("item").alias("source"), F.col("source").alias("item"))))
    pairs = distances.select("lang", "value", both_ways).select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    ranks = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    best = marking.withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", F.row_number().over(ranks)).unionByName(best)
