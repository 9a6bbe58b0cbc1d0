"""Sinks for streaming jobs that survive restarts without losing or repeating rows.

`KeyedTable` is an upsert sink for aggregations in update mode: each
micro-batch writes its changed rows as its own folder `batch=<id>` (a
retried batch overwrites its folder with the same rows), and readers keep,
per key, the row of the newest batch.  Every so many batches the changes are
merged into a whole table, from which readers start then.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaign_lake.sources.layers import missing
from campaign_lake.sources.storage import Storage, hidden_folder


class KeyedTable:
    """A table updated in place by key from micro-batches.

    Readers see the last merged table and at most `merge_every` batches after
    it, however long the stream has run.
    """

    def __init__(self, path: str, key: Sequence[str], merge_every: int = 50):
        self.path = path.rstrip("/")
        self.key = list(key)
        self.merge_every = merge_every

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """foreachBatch body: store this batch's changed rows (idempotent per batch id)."""
        name = f"batch={int(batch_id):012d}"
        batch.write.mode("overwrite").option("compression", "snappy").parquet(f"{self.path}/{name}")
        if (batch_id + 1) % self.merge_every == 0:
            self._merge(batch.sparkSession, name)

    def _merge(self, spark: SparkSession, name: str) -> None:
        """Write all current rows as the table that stands for every batch up to `name`."""
        storage, folder = Storage(spark, self.path), hidden_folder(self.path)
        if not storage.exists(f"{self.path}/merged/{name}"):
            self.read(spark).write.option("compression", "snappy").parquet(folder)
            storage.move(folder, f"{self.path}/merged/{name}")

    def _rows(self, spark: SparkSession) -> DataFrame | None:
        """The last merged table and the changes since, with the batch of each row."""
        storage = Storage(spark, self.path)
        merged = storage.folders(f"{self.path}/merged")[-1:]
        changes = [f for f in storage.folders(self.path) if f.startswith("batch=") and [f] > merged]
        rows = None
        for root, names in ((f"{self.path}/merged", merged), (self.path, changes)):
            if names:
                part = spark.read.option("basePath", root).parquet(*[f"{root}/{n}" for n in names])
                rows = part if rows is None else rows.unionByName(part)
        return rows

    def read(self, spark: SparkSession) -> DataFrame | None:
        """Current rows: per key, the version written by the newest batch."""
        try:
            df = self._rows(spark)
        except AnalysisException as error:
            if not missing(error):
                raise
            return None
        if df is None:
            return None
        values = [c for c in df.columns if c not in (*self.key, "batch")]
        latest = F.max_by(F.struct(*[F.col(c) for c in values]), F.col("batch"))
        out = df.groupBy(*[F.col(k) for k in self.key]).agg(latest.alias("_r"))
        return out.select(*self.key, *[F.col("_r")[c].alias(c) for c in values])


def await_all(query) -> None:
    """Wait for an available-now query to finish; re-raise its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
