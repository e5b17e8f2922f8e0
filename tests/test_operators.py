"""Generic operators: latest per key, upsert, evaluate-once columns, SQL over views."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.operators.columns import with_columns_once
from quarry.operators.dedup import latest_per_key, upsert_by_key
from quarry.operators.ranking import first_n_per_group, top_k
from quarry.operators.sql import sql_over_views


def test_upsert_keeps_greatest_version_whatever_the_order(spark):
    current = spark.createDataFrame([(1, 5, "a"), (2, 1, "b")], "k int, v int, s string")
    updates = spark.createDataFrame([(1, 3, "old"), (2, 7, "new"), (3, 1, "c")], "k int, v int, s string")
    got = sorted(tuple(r) for r in upsert_by_key(current, updates, ["k"], [F.col("v").desc()]).collect())
    assert got == [(1, 5, "a"), (2, 7, "new"), (3, 1, "c")]
    again = upsert_by_key(upsert_by_key(current, updates, ["k"], [F.col("v").desc()]), updates, ["k"],
                          [F.col("v").desc()])
    assert sorted(tuple(r) for r in again.collect()) == got


def test_latest_per_key_with_null_keys(spark):
    df = spark.createDataFrame([(None, 1), (None, 3), (1, 2)], "k int, v int")
    got = sorted((tuple(r) for r in latest_per_key(df, ["k"], [F.col("v").desc()]).collect()),
                 key=lambda r: (r[0] is not None, r[0] or 0))
    assert got == [(None, 3), (1, 2)]


def test_top_k_and_first_n_break_ties_by_key(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 1), ("d", 2)], "k string, n int")
    got = [(r["rank"], r.k) for r in top_k(df, [F.col("n").desc(), F.col("k")], 2).orderBy("rank").collect()]
    assert got == [(1, "a"), (2, "b")]
    g = spark.createDataFrame([(1, 5), (1, 3), (1, 4), (2, 9)], "g int, id int")
    assert sorted(tuple(r) for r in first_n_per_group(g, ["g"], [F.col("id")], 2).collect()) == \
        [(1, 3), (1, 4), (2, 9)]


def test_columns_once_survive_filters(spark):
    df = spark.createDataFrame([("a b",), ("c",)], "s string")
    out = with_columns_once(df, {"n": F.size(F.split("s", " "))}).where("n > 1")
    assert [tuple(r) for r in out.collect()] == [("a b", 2)]


def test_sql_over_views(spark):
    df = spark.createDataFrame([(1,), (2,)], "x int")
    assert sql_over_views(spark, {"numbers": df}, "SELECT sum(x) AS s FROM numbers").first().s == 3
