"""Silver and gold storage layout.

Silver: `{lake}/{domain}/silver/ano={year}/`, snappy Parquet, one partition
per election year.  Gold: `{gold}/ano={year}/sg_uf=…/ds_cargo=…/`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from campaign_lake import spec
from campaign_lake.sources.storage import Storage, hidden_folder

#: Folder value of rows without a value in a partition column.
DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def silver_path(lake: str, domain: str) -> str:
    return f"{lake.rstrip('/')}/{domain}/silver"


def missing(error: AnalysisException) -> bool:
    """Whether a read failed because nothing has been written there yet."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def stage_silver(df: DataFrame, lake: str, domain: str, year_column: str = spec.YEAR,
                 year: int | str | None = None) -> str:
    """Write rows as silver partitions that readers don't see yet; returns their folder.

    With `year`, all rows belong to that year's load, whatever year they name.
    """
    folder = hidden_folder(silver_path(lake, domain))
    (df.withColumn("ano", F.col(year_column) if year is None else F.lit(str(year)))
       .write.option("compression", "snappy").partitionBy("ano").parquet(folder))
    return folder


def publish_silver(spark: SparkSession, folder: str, lake: str, domain: str, years: Sequence[int | str] | None = None) -> None:
    """Put staged years, all or those listed, in the place of the old ones; other years keep theirs."""
    root = silver_path(lake, domain)
    storage = Storage(spark, root)
    for name in storage.folders(folder):
        if years is None or name in {f"ano={y}" for y in years}:
            storage.replace(f"{folder}/{name}", f"{root}/{name}")
    storage.remove_own(folder)


def write_silver(df: DataFrame, lake: str, domain: str, year_column: str = spec.YEAR,
                 year: int | str | None = None) -> None:
    """Replace the silver partitions of the years present in `df`, or of `year` alone."""
    publish_silver(df.sparkSession, stage_silver(df, lake, domain, year_column, year), lake, domain)


def read_partition(spark: SparkSession, path: str, column: str, value) -> DataFrame:
    """One partition (`column=value`) of a partitioned Parquet dataset, pruned by path.

    Works for the election-year layout (`ano=2022`) as for ingestion dates
    (`ingestion_date=2024-01-31`); the partition column is dropped.
    """
    df = spark.read.parquet(path)
    return df.filter(F.col(column) == F.lit(value)).drop(column)


def read_silver(spark: SparkSession, lake: str, domain: str, year: int | str | None = None,
                schema: StructType | None = None) -> DataFrame | None:
    """Silver rows of one domain (one year if given; pruned by path).

    Returns None when nothing was written yet, for the year if one is given,
    unless `schema` is given, in which case an empty DataFrame of that schema
    is returned.
    """
    try:
        df = spark.read.parquet(silver_path(lake, domain))
    except AnalysisException as error:
        if not missing(error):
            raise
        return spark.createDataFrame([], schema) if schema is not None else None
    if year is not None:
        df = df.filter(F.col("ano") == F.lit(int(year)))
        if schema is None and df.select("ano").isEmpty():
            return None
    return df.drop("ano")


def gold_year_path(root: str, year: int | str) -> str:
    return f"{root.rstrip('/')}/ano={int(year)}"


def write_gold(df: DataFrame, root: str, year: int | str, by: Sequence[str] = spec.GOLD_PARTITIONS,
               accept: Callable[[DataFrame], None] | None = None, sort_col: str = spec.COST_PER_VOTE,
               key: str = spec.KEY) -> None:
    """Replace one whole year of the wide table, partitioned by state and office.

    The year is written out of sight first and then takes the old one's place, so
    a run that fails leaves the old year as it was.  `accept`, if given, sees the
    rows as stored and raises an error to keep them out.  Rows are rebalanced on the
    partition columns, which gives few files per partition while letting adaptive
    execution split an oversized one.

    Every file is sorted by `sort_col` and has Bloom filters on `key` (where a
    dictionary doesn't serve as one), so that readers looking for the lowest
    costs or for one candidate pass over most of it.
    """
    out = df.drop("ano") if "ano" in df.columns else df
    # The writer would put NULL and empty values there too, but sort the rows again for it.
    named = {c: F.coalesce(F.nullif(F.col(c).cast("string"), F.lit("")), F.lit(DEFAULT_PARTITION)) for c in by}
    order = [*by, *(F.asc_nulls_last(c) for c in (sort_col,) if c in out.columns)]
    rows = out.withColumns(named).hint("rebalance", *by).sortWithinPartitions(*order)
    folder, storage = hidden_folder(root), Storage(df.sparkSession, root)
    storage.restore(gold_year_path(root, year))
    try:
        (rows.write.option("compression", "snappy").option(f"parquet.bloom.filter.enabled#{key}", "true")
         .option("parquet.bloom.filter.adaptive.enabled", "true").partitionBy(*by).parquet(folder))
        if accept is not None:
            accept(df.sparkSession.read.schema(out.schema).parquet(folder))
        storage.replace(folder, gold_year_path(root, year))
    finally:
        storage.remove_own(folder)


def read_gold(spark: SparkSession, root: str,
              by: Sequence[str] = spec.GOLD_PARTITIONS) -> DataFrame:
    """The whole wide table with `ano`, `sg_uf` and `ds_cargo` from the paths.

    Schemas of different years are merged.  Partition values are read with
    fixed types (the year as int, state and office as text, so a code such as
    '01' keeps its zero), and a NULL value comes back from the default
    partition.
    """
    inferred = spark.read.option("mergeSchema", "true").option("basePath", root).parquet(root).schema
    fixed = {"ano": IntegerType(), **{c: StringType() for c in by}}
    schema = StructType([StructField(f.name, fixed.get(f.name, f.dataType), True)
                         for f in inferred.fields])
    return (spark.read.schema(schema).option("mergeSchema", "true")
            .option("basePath", root).parquet(root))


def read_versions(spark: SparkSession, root: str) -> DataFrame | None:
    """All versions of a versioned table (`{root}/v={n}/`), or None if none yet."""
    try:
        return spark.read.parquet(root)
    except AnalysisException as error:
        if not missing(error):
            raise
        return None


def latest_version(spark: SparkSession, root: str) -> tuple[int, DataFrame | None]:
    """Number and rows of the newest version of a versioned table (0, None if none)."""
    df = read_versions(spark, root)
    if df is None:
        return 0, None
    n = df.agg(F.max("v")).first()[0] or 0
    return int(n), df.filter(F.col("v") == F.lit(int(n))).drop("v")


def write_version(df: DataFrame, root: str, version: int) -> None:
    """Add `df` as version `version` of a versioned table.

    Each version is its own partition folder written by one job, so readers
    see either the whole new version or the previous one.
    """
    (df.withColumn("v", F.lit(int(version)))
       .write.mode("append").option("compression", "snappy")
       .partitionBy("v").parquet(root))
