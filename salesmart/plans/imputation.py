"""Fill missing item categories from item descriptions.

A Naive Bayes model, computed with aggregations: how often each description
word occurs in the items of each category.  A word adds to the score of every
category that it occurs in, so an item is compared only with categories that
share a word with it; an item that shares none gets the commonest category.
The vocabulary stays in Spark, whatever its size.

Stored categories come in spelling variants ('Kitchen', 'kitchen',
'Kitchen ').  The model learns the variant groups (trimmed, lower case) and
a filled item gets its group's most frequent stored spelling.  Items with a
stored category keep it unchanged.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def category_group(col: str = "category") -> F.Column:
    """The spelling-variant group of a category: trimmed, lower case."""
    return F.lower(F.trim(F.col(col)))


def _words(items: DataFrame, *columns) -> DataFrame:
    """One row per item and description word with the times it occurs."""
    word = F.explode(F.filter(F.split(F.lower("item_description"), "[^a-z]+"), lambda w: w != "")).alias("word")
    return items.select(*columns, word)


def predict_categories(known: DataFrame, items: DataFrame) -> DataFrame:
    """``item_id`` and ``predicted`` for each of ``items``, learned from the ``known`` ones with a category."""
    known = known.where(F.col("category").isNotNull())
    group = category_group().alias("group")
    counts = _words(known, group).groupBy("word", "group").agg(F.count(F.lit(1)).alias("n"))
    vocabulary = counts.select("word").distinct().count()
    spelled = known.groupBy(group, "category").agg(F.count(F.lit(1)).alias("n"))
    groups = spelled.groupBy("group").agg(F.sum("n").alias("items"), F.min_by("category", F.struct(-F.col("n"), "category")).alias("spelling"))
    sizes = counts.groupBy("group").agg(F.sum("n").alias("words"))
    groups = groups.join(sizes, "group", "left").withColumn("usual", F.log(F.coalesce("words", F.lit(0)) + F.lit(vocabulary + 1)))

    # A word that a category never had weighs one there, so only the words it had are summed.
    asked = _words(items, "item_id").groupBy("item_id", "word").agg(F.count(F.lit(1)).alias("times"))
    seen = asked.join(counts.select("word").distinct(), "word", "left_semi")
    lengths = seen.groupBy("item_id").agg(F.sum("times").alias("length"))
    matched = seen.join(counts, "word").groupBy("item_id", "group").agg(F.sum(F.col("times") * F.log(F.col("n") + 1)).alias("shared"))
    score = F.col("shared") + F.log("items") - F.col("length") * F.col("usual")
    best = (
        matched.join(lengths, "item_id").join(groups, "group")
        .groupBy("item_id").agg(F.max_by("spelling", F.struct(score, "group")).alias("best"))
    )
    commonest = groups.agg(F.min_by("spelling", F.struct(-F.col("items"), "group"))).first()[0]
    return items.select("item_id").join(best, "item_id", "left").select("item_id", F.coalesce("best", F.lit(commonest)).alias("predicted"))


def impute_categories(items: DataFrame) -> DataFrame:
    """Every item with its category; missing ones predicted from the description.

    Columns: item_id, item_description, category, imputed (true where the
    category was filled).  Items with neither category nor description keep
    a NULL category.
    """
    missing = items.where(F.col("category").isNull())
    predicted = predict_categories(items, missing.where(F.col("item_description").isNotNull()))
    filled = missing.join(predicted, "item_id", "left").select(
        "item_id", "item_description", F.col("predicted").alias("category"), F.col("predicted").isNotNull().alias("imputed")
    )
    kept = items.where(F.col("category").isNotNull()).select("item_id", "item_description", "category", F.lit(False).alias("imputed"))
    return kept.unionByName(filled)


def cross_validated(items: DataFrame, folds: int = 5) -> DataFrame:
    """Every labelled item with the category predicted from the items of the other folds.

    The fold is ``item_id`` modulo ``folds``.  ``correct`` ignores case and
    outer spaces.
    """
    known = items.where(F.col("category").isNotNull()).withColumn("fold", F.pmod("item_id", F.lit(folds)).cast("int"))
    parts = [predict_categories(known.where(F.col("fold") != k), known.where(F.col("fold") == k)) for k in range(folds)]
    out = known.join(reduce(DataFrame.unionByName, parts), "item_id")
    correct = F.coalesce(category_group("predicted") == category_group(), F.lit(False))
    return out.select("item_id", "fold", "category", "predicted", correct.alias("correct"))
