"""Shards of nearly equal size, with equal texts kept together.

Groups are placed by longest processing time: sorted by size, each goes to the
shard with the fewest bytes so far, taken from a heap.  Only groups holding at
least one `units`-th of all bytes are placed one by one, so there are at most
`units` of them; the others are first gathered by hash into `units` bundles.
The heap therefore handles at most twice `units` entries whatever the size of
the corpus, and no shard ends more than about one bundle above another unless a
single group forces it.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campaign_lake.llm.tables import documents, stored


def least_loaded(sizes: dict, shards: int) -> dict:
    """Shard of each unit: the largest first, each to the least-loaded shard."""
    heap = [(0, s) for s in range(shards)]
    placed = {}
    for unit, size in sorted(sizes.items(), key=lambda kv: (-kv[1], kv[0])):
        load, shard = heap[0]
        placed[unit] = shard
        heapq.heapreplace(heap, (load + size, shard))
    return placed


def assign_shards(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text",
                  units: int = 4096, rows_per_window: int = 20_000) -> DataFrame:
    """One row per input row: id, size, text_crc32, shard, slot.

    `size` is the text's length in UTF-8 bytes plus one, `slot` numbers the
    rows of a shard from 0 without gaps.  A NULL text counts as empty and
    belongs with the empty ones.  Repeated and NULL ids are rows of their own.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = stored(docs.select(F.col(id_col).alias("id"), (F.length(text) + F.lit(1)).cast("long").alias("size"),
                              F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("key")), "shard-sizes")
    total, n = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count(F.lit(1))).first()
    own = F.col("bytes") * units >= F.lit(total)
    unit = F.when(own, F.col("key")).otherwise(F.pmod("key", F.lit(units)))
    groups = rows.groupBy("key").agg(F.sum("size").alias("bytes"))
    units_df = groups.groupBy(own.alias("own"), unit.alias("unit")).agg(F.sum("bytes").alias("bytes"))
    placed = least_loaded({(r.own, r.unit): int(r.bytes) for r in units_df.collect()}, shards)
    schema = "unit long, shard int"
    spark = docs.sparkSession
    single = spark.createDataFrame([(u, s) for (o, u), s in placed.items() if o], schema)
    bundle = spark.createDataFrame([(u, s) for (o, u), s in placed.items() if not o], schema)
    placed_rows = (rows.join(F.broadcast(single.toDF("key", "_single")), "key", "left")
                   .withColumn("unit", F.pmod("key", F.lit(units)))
                   .join(F.broadcast(bundle.toDF("unit", "_bundle")), "unit", "left")
                   .withColumns({"shard": F.coalesce("_single", "_bundle"),
                                 "win": F.pmod(F.xxhash64("id", "key"), F.lit(n // (shards * rows_per_window) + 1))}))
    counts = placed_rows.groupBy("shard", "win").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("win").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "win", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    order = Window.partitionBy("shard", "win").orderBy("id", "key")
    return (placed_rows.withColumn("n", F.row_number().over(order)).join(starts, ["shard", "win"])
            .select(F.col("id").alias(id_col), "size", "text_crc32", "shard",
                    (F.col("start") + F.col("n") - 1).alias("slot")))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents dealt to eight shards of nearly equal bytes."""
    return assign_shards(documents(spark, root)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
