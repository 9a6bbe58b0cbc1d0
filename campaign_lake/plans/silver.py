"""Bronze to silver: clean each export behind the per-year load gate.

A load is gated per election year: a year is written only when it has rows
and at most 5% of its identifying column is NULL.  Passing years are written
in one job, out of sight; those that pass then take the place of the old ones, so
a failing year keeps its previous silver partition and other years are untouched.

The export is read once, with no shuffle; the gate counts on the way or reads two
columns of what was just written.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaign_lake import spec
from campaign_lake.functions import clean_name, col
from campaign_lake.operators.clean import CleaningRules, clean_export
from campaign_lake.operators.quality import GateError, gate_report, gated_write
from campaign_lake.sources.exports import read_export
from campaign_lake.sources.layers import publish_silver, read_silver, stage_silver

log = logging.getLogger(__name__)


def cleaned(spark: SparkSession, exports: str, domain: str,
            rules: CleaningRules = CleaningRules(),
            years: Iterable[int | str] | None = None) -> DataFrame:
    """Cleaned rows of one export, before the gate.

    `years` keeps only those election years.  The test runs on the raw year
    text, so it reaches the Parquet reader as a pushed filter; a year never
    equals a "no value" token, so filtering before cleaning is exact.
    """
    raw = read_export(spark, exports, domain)
    if years is not None:
        year_raw = next(c for c in raw.columns if clean_name(c) == spec.YEAR)
        raw = raw.filter(col(year_raw).isin([str(y) for y in years]))
    return clean_export(raw, rules)


def gated(df: DataFrame, max_share: float = spec.MAX_KEY_NULL_SHARE) -> DataFrame:
    """Rows of the years that pass the load gate, as silver would hold them.

    Expressed as a semi-join with the (one row per year) gate report, so the
    plan stays lazy.  The report is broadcast whatever size is guessed for it:
    a shuffled join would send all rows of a year to one task.
    """
    ok = gate_report(df, max_share=max_share).filter("passed").select(spec.YEAR)
    return df.join(F.broadcast(ok), on=spec.YEAR, how="left_semi")


def silver_view(spark: SparkSession, exports: str, domain: str,
                years: Iterable[int | str] | None = None) -> DataFrame:
    """Lazy silver rows of a domain computed straight from its export."""
    return gated(cleaned(spark, exports, domain, years=years))


def load_silver(df: DataFrame, lake: str, domain: str,
                max_share: float = spec.MAX_KEY_NULL_SHARE, strict: bool = False) -> list[dict]:
    """Gate every year of cleaned rows and write the passing years.

    Returns the gate report rows (one per year).  With `strict`, a failing
    year raises GateError after the passing years are written; the failing
    year is never written.
    """
    spark = df.sparkSession
    folder = stage_silver(df, lake, domain)
    staged = spark.read.schema(df.schema).parquet(folder)
    report = [r.asDict() for r in gate_report(staged, max_share=max_share).collect()]
    failed = [r for r in report if not r["passed"]]
    publish_silver(spark, folder, lake, domain, [r[spec.YEAR] for r in report if r["passed"]])
    for r in failed:
        log.warning("gate failed for %s %s: %s NULL share %.4f of %d rows", domain,
                    r[spec.YEAR], r["key_column"], r["null_share"] or 0.0, r["total"])
    if strict and failed:
        raise GateError("; ".join(
            f"{domain} {r[spec.YEAR]}: column {r['key_column']} has "
            f"{100 * (r['null_share'] or 0):.2f}% NULLs (limit {100 * max_share:.0f}%)"
            f" in {r['total']} rows" for r in failed))
    return report


def load_silver_year(df: DataFrame, lake: str, domain: str, year: str,
                     max_share: float = spec.MAX_KEY_NULL_SHARE) -> dict:
    """Gate and write the load of one year; raise GateError (writing nothing) if it fails.

    Every row is kept, also one that names another year.  An empty load fails
    the volume check.
    """
    spark = df.sparkSession
    return gated_write(df, lambda d: stage_silver(d, lake, domain, year=year),
                       lambda folder: publish_silver(spark, folder, lake, domain),
                       lambda folder: publish_silver(spark, folder, lake, domain, years=[]),
                       max_share=max_share, what=f"{domain} {year}")


def to_silver(spark: SparkSession, exports: str, lake: str, domain: str,
              rules: CleaningRules = CleaningRules(), strict: bool = False,
              years: Iterable[int | str] | None = None) -> list[dict]:
    """Clean one domain's export and write its passing years (of `years`, if given) to silver."""
    return load_silver(cleaned(spark, exports, domain, rules, years), lake, domain, strict=strict)


def written_silver(spark: SparkSession, lake: str, domain: str, like: DataFrame) -> DataFrame:
    """All silver rows written for a domain, in the cleaned column order."""
    df = read_silver(spark, lake, domain, schema=like.schema)
    return df.select(*like.columns)
