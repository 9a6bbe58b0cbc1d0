"""Ranks within groups equal those of windows, ties, NULL groups and small groups included."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from campaign_lake.operators.ranking import join_null_safe, tile, value_positions


def test_positions_equal_windows(spark):
    rows = [(g, i * i % 7, i) for g, n in (("a", 100), (None, 23), ("b", 4), ("c", 1)) for i in range(n)]
    df = spark.createDataFrame(rows, "g string, v int, id int")
    w = Window.partitionBy("g").orderBy("v")
    want = df.select("g", "id", F.rank().over(w).alias("r"), F.count("*").over(Window.partitionBy("g")).alias("n"))
    got = join_null_safe(df, value_positions(df, ["g"], ["v"]), ["g", "v"]).select(
        "g", "id", (F.col("before") + 1).alias("r"), F.col("total").alias("n"))
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    want = df.select("g", "id", F.ntile(10).over(w.orderBy("v", "id")).alias("t"))
    got = value_positions(df, ["g"], ["v", "id"]).select("g", "id", tile(F.col("before"), F.col("total"), 10).alias("t"))
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_no_rows(spark):
    assert value_positions(spark.createDataFrame([], "g string, v int"), ["g"], ["v"]).count() == 0
