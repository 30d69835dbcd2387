from datetime import date

from pyspark.sql import functions as F

from salesmart.operators import latest_per_key, not_in, split_hot_key_join, top_k
from salesmart.operators.marks import high_water_mark, rows_after


def keys(df, col):
    return sorted((r[col] for r in df.collect()), key=lambda v: (v is None, v))


def test_not_in_follows_sql_null_rules(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "k bigint")
    only_one = spark.createDataFrame([(1,)], "k bigint")
    one_and_null = spark.createDataFrame([(1,), (None,)], "k bigint")
    empty = spark.createDataFrame([], "k bigint")
    assert keys(not_in(left, only_one, "k"), "k") == [2]
    assert keys(not_in(left, one_and_null, "k"), "k") == []
    assert keys(not_in(left, empty, "k"), "k") == [1, 2, None]


def test_not_in_matches_spark_sql(spark):
    left = spark.createDataFrame([(i,) for i in range(20)] + [(None,)], "k bigint")
    right = spark.createDataFrame([(i,) for i in range(0, 40, 3)], "k bigint")
    left.createOrReplaceTempView("l_keys")
    right.createOrReplaceTempView("r_keys")
    expected = keys(spark.sql("SELECT k FROM l_keys WHERE k NOT IN (SELECT k FROM r_keys)"), "k")
    assert keys(not_in(left, right, "k"), "k") == expected


def test_split_hot_key_join_equals_plain_join(spark):
    # One key holds a third of the left rows; the split path must give the same bag.
    rows = [(7, i) for i in range(300)] + [(i % 50, i) for i in range(600)] + [(None, -1), (999, -2)]
    left = spark.createDataFrame(rows, "k bigint, v bigint")
    right = spark.createDataFrame([(i, f"name{i}") for i in range(0, 60, 2)], "k bigint, name string")
    for how in ("inner", "left", "left_semi", "left_anti"):
        plain = sorted(map(tuple, left.join(right, "k", how).select(*(["k", "v"] + (["name"] if how in ("inner", "left") else []))).collect()), key=str)
        split = split_hot_key_join(left, right, "k", how, hot_share=0.1)
        assert sorted(map(tuple, split.collect()), key=str) == plain, how
        assert split.columns[:2] == ["k", "v"]


def test_top_k_ranks_and_breaks_ties(spark):
    df = spark.createDataFrame([(1, 5), (2, 9), (3, 9), (4, 1)], "id bigint, v bigint")
    out = top_k(df, 3, [F.col("v").desc(), F.col("id").asc()]).collect()
    assert [(r["rank"], r["id"]) for r in out] == [(1, 2), (2, 3), (3, 1)]


def test_latest_per_key_ordering(spark):
    from datetime import datetime, timezone

    t1 = datetime(2024, 1, 1, tzinfo=timezone.utc)
    t2 = datetime(2024, 2, 1, tzinfo=timezone.utc)
    df = spark.createDataFrame(
        [
            (1, "b", date(2024, 1, 1), t2),
            (1, "a", date(2024, 1, 1), t2),
            (1, None, date(2024, 1, 1), t2),
            (1, "z", date(2024, 1, 2), t1),
            (2, "x", None, t1),
            (2, "y", date(2020, 1, 1), t1),
            (None, "q", None, t2),
        ],
        "k bigint, code string, d date, ts timestamp",
    )
    rank = [F.unix_micros("ts") * -1, F.col("d").isNull(), F.unix_date("d") * -1, F.col("code").isNull(), F.col("code")]
    got = {r["k"]: r["code"] for r in latest_per_key(df, "k", rank).collect()}
    assert got == {1: "a", 2: "y"}


def test_marks_and_rows_after(spark):
    df = spark.createDataFrame(
        [(1, date(2024, 6, 1)), (2, date(2024, 6, 2)), (3, None)], "id bigint, created_date date"
    )
    assert high_water_mark(df) == date(2024, 6, 2)
    assert keys(rows_after(df, date(2024, 6, 1)), "id") == [2]
    assert keys(rows_after(df, None), "id") == [1, 2, 3]
    assert rows_after(df, None, on_empty="none").count() == 0
    assert high_water_mark(df.where(F.lit(False))) is None


def test_hot_key_split_at_default_thresholds(spark):
    import io
    from contextlib import redirect_stdout

    from salesmart.operators import hot_keys

    # One made-up key holds a third of 300,000 rows; the rest spread over 5,000 keys.
    facts = spark.range(300_000).select(
        F.when(F.col("id") % 3 == 0, F.lit(42)).otherwise(F.col("id") % 5000 + 100).cast("bigint").alias("k"),
        F.col("id").alias("v"),
    )
    dims = spark.range(0, 6000).select(F.col("id").alias("k"), F.concat(F.lit("d"), F.col("id")).alias("name"))
    assert hot_keys(facts, "k", "v") == {"k": [42], "v": []}
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = split_hot_key_join(facts, dims, "k", "inner")
        out = io.StringIO()
        with redirect_stdout(out):
            joined.explain()
        plan = out.getvalue()
        # Only the hot part is broadcast; the rest keeps a shuffle join.
        assert plan.count("BroadcastHashJoin") == 1 and "SortMergeJoin" in plan
        plain = facts.join(dims, "k", "inner")
        assert joined.count() == plain.count() == 300_000
        assert joined.exceptAll(plain.select(*joined.columns)).count() == 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
