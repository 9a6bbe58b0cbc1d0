"""Silver to gold: the per-year wide table of candidates.

One row per (year, candidate) with total assets, contracted expenses,
first-round votes and the cost per vote, written per year and partitioned by
state and office.  The plan is one lazy DataFrame per year and one write.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaign_lake import spec
from campaign_lake.operators.wide import MissingSpine, wide_table
from campaign_lake.plans.silver import silver_view
from campaign_lake.sources.layers import read_gold, read_silver, write_gold


def as_gold(wide: DataFrame) -> DataFrame:
    """Wide rows with the year as the int column `ano` in front."""
    rest = [c for c in wide.columns if c != spec.YEAR]
    return wide.select(F.col(spec.YEAR).try_cast("int").alias("ano"), *rest)


def gold_view(spark: SparkSession, exports: str,
              years: Iterable[int | str] | None = None) -> DataFrame:
    """Lazy gold rows (every year, or only `years`) from the exports' silver rows."""
    spine = silver_view(spark, exports, spec.CANDIDATES, years)
    facts = [(silver_view(spark, exports, d, years), p) for d, p in spec.FACTS]
    return as_gold(wide_table(spine, facts))


def of_load(rows: DataFrame, year: int | str) -> DataFrame:
    """Rows of one year's load, counted for that year whatever year they name."""
    return rows.withColumn(spec.YEAR, F.lit(str(year)))


def silver_facts(spark: SparkSession, lake: str, year: int | str,
                 facts: Iterable[tuple[str, str]] = spec.FACTS) -> list:
    """(silver rows of the year or None, metric prefix) for each fact domain."""
    return [(read_silver(spark, lake, d, year), p) for d, p in facts]


def gold_from_silver(spark: SparkSession, lake: str, year: int | str,
                     facts: Iterable[tuple[str, str]] = spec.FACTS) -> DataFrame:
    """One year of gold from the written silver partitions of that year.

    The candidate register is required; a fact domain with no silver rows for
    the year is left out together with its total columns.
    """
    spine = read_silver(spark, lake, spec.CANDIDATES, year)
    if spine is None:
        raise MissingSpine(f"no silver candidate register for {year} under {lake}")
    return wide_year(spine, silver_facts(spark, lake, year, facts), year)


def wide_year(spine: DataFrame, facts: list, year: int | str) -> DataFrame:
    """The wide table of one year's loads: its register and (rows or None, prefix) of each fact."""
    return as_gold(wide_table(of_load(spine, year), [(f if f is None else of_load(f, year), p) for f, p in facts]))


def write_gold_year(spine: DataFrame, facts: list, gold_root: str, year: int | str,
                    accept: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Build one year of gold from a given spine and facts and write it, if `accept` doesn't object."""
    df = wide_year(spine, facts, year)
    write_gold(df, gold_root, year, accept=accept)
    return df


def to_gold(spark: SparkSession, lake: str, gold_root: str, year: int | str,
            facts: Iterable[tuple[str, str]] = spec.FACTS) -> DataFrame:
    """Build and write one year of gold; returns the rows as written."""
    df = gold_from_silver(spark, lake, year, facts)
    write_gold(df, gold_root, year)
    return df


def gold_columns(df: DataFrame) -> list[str]:
    """Column order of a wide table read back from storage: year, spine, totals."""
    front = [c for c in ("ano", *spec.SPINE_COLUMNS) if c in df.columns]
    return front + [c for c in df.columns if c not in front]


def read_gold_table(spark: SparkSession, gold_root: str) -> DataFrame:
    """The stored wide table with typed partition columns in table order."""
    df = read_gold(spark, gold_root)
    df = df.withColumn("ano", F.col("ano").cast("int"))
    for c in spec.GOLD_PARTITIONS:
        df = df.withColumn(c, F.col(c).cast("string"))
    return df.select(*gold_columns(df))
