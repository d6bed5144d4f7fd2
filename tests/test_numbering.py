"""Distributed row numbering equals a per-group window, including a dominant group."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from accountlens.operators.numbering import number_rows


def test_matches_window_on_skewed_groups(spark):
    # One group holds most rows, a few groups are tiny, one group key is NULL.
    rows = [(1, i) for i in range(3000)] + [(2, i * 7) for i in range(5)] + [(None, 3), (None, 1)] + [(3, 42)]
    df = spark.createDataFrame(rows, "g bigint, pos bigint")
    got = number_rows(df, ["g"], [F.col("pos").asc()], name="n", partitions=16)
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy("pos")))

    def key(r):
        return (r["g"] is None, r["g"] or 0, r["pos"], r["n"])

    assert sorted(got.collect(), key=key) == sorted(want.collect(), key=key)


def test_global_numbering_without_groups(spark):
    df = spark.range(0, 2000).select((F.col("id") * 37 % 2000).alias("k"))
    got = number_rows(df, [], [F.col("k").asc()], name="n", partitions=8)
    assert sorted((r["k"], r["n"]) for r in got.collect()) == [(k, k + 1) for k in range(2000)]


def test_descending_order_with_nulls_first(spark):
    df = spark.createDataFrame([(1, None), (1, 5), (1, 9), (1, None), (2, 1)], "g int, v int").withColumn(
        "tie", F.monotonically_increasing_id()
    )
    got = number_rows(df, ["g"], [F.col("v").desc_nulls_first(), F.col("tie").asc()], name="n", partitions=3)
    firsts = {(r["g"], r["n"]): r["v"] for r in got.collect()}
    assert firsts[(1, 1)] is None and firsts[(1, 2)] is None and firsts[(1, 3)] == 9 and firsts[(1, 4)] == 5
