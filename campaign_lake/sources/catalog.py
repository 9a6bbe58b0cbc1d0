"""The wide table in the session catalog, and ad-hoc SQL over it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from campaign_lake import spec
from campaign_lake.functions import quote, sql_text
from campaign_lake.sources.layers import DEFAULT_PARTITION, gold_year_path
from campaign_lake.sources.storage import Storage


def _location(spark: SparkSession, name: str) -> str | None:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    for r in rows:
        if r[0] == "Location":
            return r[1]
    return None


def _same_place(a: str | None, b: str) -> bool:
    def norm(p: str) -> str:
        return p.replace("file://", "").replace("file:", "").rstrip("/")
    return a is not None and norm(a) == norm(b)


def _columns(schema: StructType) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in schema}


def register_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Register the partitioned Parquet table at `path` and pick up its partitions.

    The schema is inferred from the files (merged across years whose
    columns differ).  If the table exists over the same location with the
    same columns it is only refreshed: new year/state/office partitions are
    discovered and cached file listings dropped.  A table of that name over
    another location, or whose columns or types have changed, is registered
    anew; being external, dropping it removes no files.  A managed table owns
    its files, so it is never dropped: ValueError.
    """
    if spark.catalog.tableExists(name):
        same = _same_place(_location(spark, name), path)
        if same:
            spark.catalog.refreshTable(name)
            files = spark.read.option("mergeSchema", "true").parquet(path).schema
            if _columns(files) == _columns(spark.table(name).schema):
                spark.catalog.recoverPartitions(name)
                spark.catalog.refreshTable(name)
                return spark.table(name)
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} is a managed table; registering {path} would delete its files")
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=path, source="parquet", mergeSchema="true")
    spark.catalog.recoverPartitions(name)
    return spark.table(name)


def register_year(spark: SparkSession, name: str, path: str, year: int | str,
                  by: Sequence[str] = spec.GOLD_PARTITIONS) -> DataFrame:
    """Bring one year of the registered table up to date, looking only into that year's folder.

    Partitions that the year gained are added, those it lost are dropped (their
    files aren't touched), and rows and bytes of each are counted for the
    catalog.  Columns that the year brings along are added and NULL elsewhere.
    A table that isn't registered over `path` yet, or has another type for a
    column, is registered as a whole.
    """
    if not spark.catalog.tableExists(name) or not _same_place(_location(spark, name), path):
        return register_table(spark, name, path)
    spark.catalog.refreshTable(name)
    folder, storage = gold_year_path(path, year), Storage(spark, path)
    stored = [[]]
    for _ in by:
        stored = [[*above, f] for above in stored for f in storage.folders("/".join([folder, *above])) if "=" in f]
    known = _columns(spark.table(name).schema)
    if stored:
        files = _columns(spark.read.parquet("/".join([folder, *stored[0]])).schema)
        if any(known.get(c, kind) != kind for c, kind in files.items()):
            return register_table(spark, name, path)
        new = [f"{quote(c)} {kind}" for c, kind in files.items() if c not in known]
        if new:
            spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({', '.join(new)})")
    wanted = {_partition(f"ano={int(year)}", *p) for p in stored}
    listed = {_partition(*r[0].split("/")) for r in spark.sql(f"SHOW PARTITIONS {name} PARTITION (ano = {int(year)})").collect()}
    for change, parts in (("ADD IF NOT EXISTS", wanted - listed), ("DROP IF EXISTS", listed - wanted)):
        if parts:
            separator = " " if change.startswith("ADD") else ", "
            spark.sql(f"ALTER TABLE {name} {change} {separator.join(sorted(parts))}")
    if wanted:
        spark.sql(f"ANALYZE TABLE {name} PARTITION (ano = {int(year)}) COMPUTE STATISTICS")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def _partition(*folders: str) -> str:
    """SQL for the partition in these nested folders (`column=value`, escaped as in paths)."""
    pairs = [f.split("=", 1) for f in folders]
    return "PARTITION (" + ", ".join(
        f"{quote(c)} = {'NULL' if v in (DEFAULT_PARTITION, 'null') else sql_text(unquote(v))}" for c, v in pairs) + ")"


def query_gold(spark: SparkSession, sql: str, args: Mapping[str, Any] | None = None) -> DataFrame:
    """Ad-hoc SQL over registered tables, with named parameters (`:name`)."""
    return spark.sql(sql, args=dict(args) if args else None)
