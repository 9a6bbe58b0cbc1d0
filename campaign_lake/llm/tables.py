"""Reading the documents table and storing intermediate tables on shared storage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campaign_lake.sources.workspace import new_run_folder


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents table below `root`."""
    return spark.read.parquet(f"{root}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the session's shared folder and read it back.

    Later steps then start from files that survive the loss of any executor,
    and a result used twice is computed once.
    """
    folder = new_run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def free_names(df: DataFrame, *names: str) -> list[str]:
    """The names, each with as many underscores added as it takes to clash with no column."""
    taken, found = {c.lower() for c in df.columns}, []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        found.append(name)
    return found


def rows_kept(docs: DataFrame, kept: DataFrame, id_col: str, text_digest: Column) -> DataFrame:
    """The documents whose id and text digest are listed in `kept` (id, digest), each once."""
    own_id, own_text = free_names(docs, "_id", "_text")
    key = [F.coalesce(F.col(id_col).cast("string"), F.lit("")), text_digest]
    listed = kept.toDF(own_id, own_text).withColumn(own_id, F.coalesce(F.col(own_id).cast("string"), F.lit("")))
    same = (key[0] == F.col(own_id)) & (key[1] == F.col(own_text))
    left = docs.join(listed, same, "left_semi")
    repeated = docs.groupBy(key[0].alias(own_id), key[1].alias(own_text)).count().filter("count > 1").drop("count")
    if repeated.isEmpty():
        return left
    once = left.join(repeated, same, "left_semi").withColumn(own_text, key[1]).dropDuplicates([id_col, own_text])
    return left.join(repeated, same, "left_anti").unionByName(once.drop(own_text))
