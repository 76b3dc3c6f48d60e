"""Running counts and user aggregates agree with Spark's plain window and built-in count."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F
from sparkshape.operators.aggregates import aggregate, row_counter, window_aggregate


def ties_frame(spark, n=400, seed=7):
    rnd = random.Random(seed)
    rows = [(i, rnd.choice(["a", "b", "c", None]), rnd.choice([None, "2020-12-01", "2020-12-02", "2020-12-03"]),
             rnd.choice([None, 1, 5, -3])) for i in range(n)]
    return spark.createDataFrame(rows, "id bigint, cat string, d string, amount int").repartition(5)


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_row_counter_equals_count(spark):
    df = ties_frame(spark)
    expect = as_dict(df.groupBy("cat").count(), "cat", "count")
    assert as_dict(aggregate(df, "amount", row_counter(), by=["cat"], out="n"), "cat", "n") == expect
    assert aggregate(df, "amount", row_counter(), out="n").first()["n"] == df.count()


def test_row_counter_on_empty_input_gives_zero(spark):
    empty = spark.createDataFrame([], "x int")
    assert [r["n"] for r in aggregate(empty, "x", row_counter(), out="n").collect()] == [0]


def test_counter_independent_of_partitioning(spark):
    df = ties_frame(spark)
    one = as_dict(aggregate(df.coalesce(1), "id", row_counter(), by=["cat"], out="n"), "cat", "n")
    many = as_dict(aggregate(df.repartition(9), "id", row_counter(), by=["cat"], out="n"), "cat", "n")
    assert one == many


def test_window_counter_equals_peer_count(spark):
    df = ties_frame(spark)
    w = Window.orderBy(F.col("d").asc_nulls_first())
    expect = as_dict(df.select("id", F.count(F.lit(1)).over(w).alias("c")), "id", "c")
    got = window_aggregate(df, "id", row_counter(deterministic=False), ["d"], out="c")
    assert as_dict(got, "id", "c") == expect
