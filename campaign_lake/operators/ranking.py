"""Ranks within groups of any size.

A window over a group sorts it in one task.  Here the different values of all
groups are range-partitioned, so that a large group takes many tasks, and each
task adds the rows that stand in the partitions before its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaign_lake.sources.workspace import cut_lineage, new_run_folder


def join_null_safe(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Left join on columns that may be NULL, which are kept once."""
    other = right.toDF(*[f"_r_{c}" if c in columns else c for c in right.columns])
    condition = F.lit(True)
    for c in columns:
        condition = condition & F.col(c).eqNullSafe(F.col(f"_r_{c}"))
    return left.join(other, condition, "left").drop(*[f"_r_{c}" for c in columns])


def value_positions(df: DataFrame, by: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Where each different value of `order` stands in its group, ascending.

    One row per group and value: `ties` rows hold the value, `before` rows of
    the group hold smaller ones, and the group has `total` rows.
    """
    values = df.groupBy(*by, *order).agg(F.count(F.lit(1)).alias("ties"))
    # Stored once: the bounds of a range partitioning may differ between two runs of the same plan.
    values = cut_lineage(values.repartitionByRange(*by, *order).withColumn("_part", F.spark_partition_id()),
                         new_run_folder(df.sparkSession, "ranks"))
    group = Window.partitionBy(*by)
    parts = values.groupBy(*by, "_part").agg(F.sum("ties").alias("_rows"))
    parts = parts.select(*by, "_part", F.sum("_rows").over(group).alias("total"), F.coalesce(F.sum("_rows").over(
        group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_earlier"))
    here = F.sum("ties").over(Window.partitionBy(*by, "_part").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)) - F.col("ties")
    placed = join_null_safe(values.withColumn("_here", here), parts, [*by, "_part"])
    return placed.select(*by, *order, "ties", (F.col("_earlier") + F.col("_here")).alias("before"), "total")


def tile(before: Column, total: Column, tiles: int) -> Column:
    """The tile, from 1, of a row with `before` rows ahead of it; the first tiles take the remainder."""
    size, larger = F.floor(total / tiles), total % tiles
    in_larger = larger * (size + 1)
    return F.when(before < in_larger, F.floor(before / (size + 1)) + 1).otherwise(
        larger + F.floor(F.try_divide(before - in_larger, size)) + 1).cast("int")
