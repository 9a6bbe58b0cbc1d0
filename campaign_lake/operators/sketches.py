"""Approximate aggregates with bounded memory per group.

Distinct counts use HyperLogLog sketches (Apache DataSketches, built into
Spark): a sketch is a few kilobytes whatever the group's size, sketches
merge across tasks, and small groups are counted exactly because the
sketch keeps individual hashes until it fills.  Quantiles use Spark's
Greenwald-Khanna summary, whose rank error is 1 / accuracy of the group size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# log2 of the number of HyperLogLog buckets: relative error about 1.04 / 2**(k/2).
HLL_LG_K = 14
# Greenwald-Khanna accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct(c: Column, lg_k: int = HLL_LG_K) -> Column:
    """Estimated number of distinct non-NULL values of `c` in the group."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k))


def approx_quantiles(df: DataFrame, by: Sequence[str], value: str,
                     probabilities: Sequence[float],
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """n and one approximate quantile column per probability, per group.

    Each reported quantile is one of the group's values.
    """
    q = F.percentile_approx(F.col(value), list(probabilities), accuracy)
    out = df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(*by, "n", *[F.col("_q")[i].alias(f"p{round(p * 100)}")
                                  for i, p in enumerate(probabilities)])


def frequent_items(df: DataFrame, by: Sequence[str], item: str, min_share: float) -> DataFrame:
    """Items holding at least `min_share` of their group's rows, with their counts.

    Counts are exact: one aggregation with map-side combining over (group,
    item), whose memory per task is bounded by spilling; group totals are
    summed from that result (no second scan) and joined back as a small
    table.  Exact counts meet any heavy-hitter error bound.
    """
    per = df.groupBy(*by, item).agg(F.count(F.lit(1)).alias("rows_estimate"))
    totals = per.groupBy(*by).agg(F.sum("rows_estimate").alias("_n"))
    return per.join(totals, on=list(by), how="inner").filter(
        F.col("rows_estimate") >= F.lit(min_share) * F.col("_n")).drop("_n")
