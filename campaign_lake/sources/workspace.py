"""Shared storage for jobs that write tables as part of their work.

Jobs write below the folder the cluster names in `spark.checkpoint.dir`, which every
executor reaches.  When a local session has none, its warehouse folder is used
instead; a cluster must name one.  Each run takes a fresh, uniquely named folder, so
concurrent and repeated runs never collide.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared folder for intermediate and output tables."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return str(root).rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder name for one run of a job; nothing is created yet."""
    return f"{shared_root(spark)}/campaign_lake/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, folder: str) -> DataFrame:
    """Materialize a DataFrame reliably and return one reading it back.

    Used by iterative jobs so each round starts from stored data instead of a
    growing plan.  With a checkpoint folder set on the context this is a
    reliable checkpoint; otherwise the rows are written as Parquet to `folder`.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    df.write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)
