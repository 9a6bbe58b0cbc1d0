"""Jobs on what the archives hold beside one year's national exports.

They bring all years into silver, set aside malformed lines, compare contracted with
paid expenses, and list what a refresh changed in the wide table.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from campaign_lake import spec
from campaign_lake.functions import exact_sum, money
from campaign_lake.operators.clean import clean_export
from campaign_lake.operators.quality import GateError
from campaign_lake.plans.ingest import YEAR_ARCHIVES, read_archives, refresh_year, run_year
from campaign_lake.plans.silver import load_silver_year
from campaign_lake.sources import archives as arc
from campaign_lake.sources.catalog import query_gold
from campaign_lake.sources.exports import read_bronze
from campaign_lake.sources.layers import latest_version, missing, write_version
from campaign_lake.sources.storage import Storage, hidden_folder
from campaign_lake.sources.workspace import new_run_folder

# The rules that pick entries run inside tasks, where this package may be missing.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Totals over whole exports.
BIG, BIG_LIMIT = "decimal(28,2)", 10**26
STATE_EXPORT = re.compile(r"_([A-Z]{2})\.CSV$")
HISTORY = "domain string, ano int, source string, files bigint, rows bigint, amount decimal(28,2), written boolean"


# --- every year of the archives ----------------------------------------------

def state_members(domain: str, names: Sequence[str]) -> list[str]:
    """The entries that hold one state's export each."""
    extra = spec.MEMBER_EXTRA.get(domain, "")
    return [n for n in names if STATE_EXPORT.search(n.upper()) and extra in n.upper()]


def _land_states(spark: SparkSession, archives: DataFrame, bronze: str) -> dict[tuple, int]:
    """Land one export for each state of the domain-years in `archives`; returns how many each got."""
    years = {r["path"]: (r["domain"], r["ano"]) for r in archives.select("path", "domain", "ano").collect()}
    folder, files = hidden_folder(bronze), {}
    if years:
        chosen = {}
        for entry in sorted(arc.extract_members(archives, folder, state_members), key=lambda e: (e.path, e.position)):
            chosen.setdefault((*years[entry.path], STATE_EXPORT.search(entry.member.upper())[1]), entry)
        for (domain, year, _), entry in chosen.items():
            arc.place(spark, entry, f"{arc.bronze_folder(bronze, domain, year)}/{entry.basename}")
            files[domain, year] = files.get((domain, year), 0) + 1
        Storage(spark, bronze).remove_own(folder)
    return files


def _load_year(spark: SparkSession, run: str, domain: str, year: int) -> tuple:
    """Clean one domain-year of bronze into silver behind its gate: rows, amount, whether they passed."""
    try:
        rows = clean_export(read_bronze(spark, arc.bronze_folder(f"{run}/bronze", domain, year)))
    except AnalysisException as error:  # only empty files
        if not missing(error):
            raise
        return 0, None, False
    if not rows.columns:
        return 0, None, False
    seen = Observation()
    amounts = [c for c in rows.columns if c.startswith(spec.MONEY_PREFIX)]
    rows = rows.observe(seen, F.count(F.lit(1)).alias("rows"), *[
        x for i, c in enumerate(amounts) for x in (exact_sum(F.col(f"`{c}`")).alias(f"sum{i}"), F.count(F.col(f"`{c}`")).alias(f"n{i}"))])
    try:
        load_silver_year(rows, f"{run}/lake", domain, str(year))
        written = True
    except GateError:
        written = False
    counts = seen.get
    sums = [counts.get(f"sum{i}") for i in range(len(amounts)) if counts.get(f"n{i}")]
    return counts.get("rows", 0), None if not sums or None in sums else sum(sums), written


def backfill(spark: SparkSession, archives: DataFrame, run: str, parallel: int = 8) -> DataFrame:
    """Bring every domain-year of the archives into bronze and silver below `run`; returns a report of them all.

    A domain-year without a national export is put together from the exports of its
    states.  One that fails its gate doesn't stop the others.  Finished domain-years
    are noted, and a rerun leaves them alone.
    """
    bronze = f"{run}/bronze"
    version, before = latest_version(spark, f"{run}/history")
    if before is not None:
        archives = archives.join(before.select("domain", "ano"), ["domain", "ano"], "left_anti")
    manifest = arc.ingest(spark, archives, bronze, new_run_folder(spark, "history-work"))
    pairs = {(r["domain"], r["ano"]): r["landed"] for r in manifest.groupBy("domain", "ano").agg(
        F.count_if(F.col("status") != "no_member").alias("landed")).collect()}
    lacking = spark.createDataFrame([p for p, landed in pairs.items() if not landed], "domain string, ano int")
    states = _land_states(spark, archives.join(lacking, ["domain", "ano"], "left_semi"), bronze)

    def report(pair: tuple) -> tuple:
        source = "national" if pairs[pair] else "states" if pair in states else "none"
        counts = (0, None, False) if source == "none" else _load_year(spark, run, *pair)
        return *pair, source, 1 if source == "national" else states.get(pair, 0), *counts

    with ThreadPoolExecutor(parallel) as pool:
        rows = list(pool.map(report, sorted(pairs)))
    found = spark.createDataFrame([(*r[:5], r[5], r[6]) for r in rows], HISTORY.replace(BIG, "decimal(38,10)"))
    found = found.withColumn("amount", money(F.col("amount"), dtype=BIG, limit=BIG_LIMIT))
    if before is not None:
        found = before.unionByName(found)
    if rows:
        write_version(found, f"{run}/history", version + 1)
    return found


def backfill_history_from_archives(spark: SparkSession, root: str) -> DataFrame:
    """Every election year found in the archives, brought into a fresh silver layer."""
    return backfill(spark, read_archives(spark, root), new_run_folder(spark, "history"))


# --- malformed lines ---------------------------------------------------------

def malformed_lines(spark: SparkSession, archives: DataFrame, run: str) -> DataFrame:
    """Lines of each national export with fewer or more fields than its header: path, domain, ano, lines, short, long.

    The lines themselves are stored whole in `{run}/malformed` (path, line_number,
    fields, line), numbered from 1 with the header and empty lines.  Silver isn't
    touched: there, missing fields are NULL and surplus ones dropped.
    """
    folder = hidden_folder(run)
    entries = {e.path: e.file for e in arc.extract_members(archives, folder)}
    known = archives.select("path", "domain", F.col("ano").cast("int").alias("ano")).join(
        spark.createDataFrame([(p,) for p in entries], "path string"), "path", "left_semi")
    files = {file: path for path, file in entries.items() if file}
    if not files:
        return known.select("*", *[F.lit(0).cast("bigint").alias(c) for c in ("lines", "short", "long")])
    names = F.broadcast(spark.createDataFrame(  # one for each archive
        [(file.rpartition("/item=")[2].partition("/")[0], path) for file, path in files.items()], "item string, path string"))
    raw = spark.read.option("lineSep", "\n").text(list(files)).select(
        F.regexp_extract("_metadata.file_path", "/item=([^/]+)/", 1).alias("item"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at"),
        F.regexp_replace(F.decode(F.col("value").cast("binary"), "ISO-8859-1"), "\r$", "").alias("line"))
    outside = F.regexp_replace("line", '"[^"]*("|$)', "")
    lines = raw.withColumn("fields", F.when(F.col("line") != "", F.length(outside) - F.length(F.replace(outside, F.lit(";"))) + 1))
    counted = lines.groupBy("item", "block", "fields").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"))
    folder_counts = f"{run}/line-counts"
    counted.write.parquet(folder_counts)
    counted = spark.read.parquet(folder_counts)
    headers = counted.filter("fields IS NOT NULL").groupBy("item").agg(F.min_by("fields", F.struct("block", "first")).alias("expected"))
    judged = counted.join(headers, "item")
    report = judged.join(names, "item").groupBy("path").agg(
        (F.sum(F.when(F.col("fields").isNotNull(), F.col("n"))) - 1).alias("lines"),
        F.sum(F.when(F.col("fields") < F.col("expected"), F.col("n")).otherwise(0)).alias("short"),
        F.sum(F.when(F.col("fields") > F.col("expected"), F.col("n")).otherwise(0)).alias("long"))
    # A line's number: those of earlier blocks, then its place within its own.
    earlier = Window.partitionBy("item").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = counted.groupBy("item", "block").agg(F.sum("n").alias("n"), F.min("first").alias("first")).withColumn(
        "before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    (lines.join(F.broadcast(headers), "item").filter(F.col("fields") != F.col("expected"))
     .join(blocks.drop("n"), ["item", "block"]).join(names, "item")
     .select("path", (F.col("before") + F.col("at") - F.col("first") + 1).alias("line_number"), "fields", "line")
     .write.parquet(f"{run}/malformed"))
    report.write.parquet(f"{run}/malformed-counts")
    Storage(spark, run).remove_own(folder)
    report = spark.read.parquet(f"{run}/malformed-counts")
    return known.join(report, "path", "left").select(
        "path", "domain", "ano", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("lines", "short", "long")])


def malformed_export_lines(spark: SparkSession, root: str) -> DataFrame:
    """Malformed lines in the national exports of the archives of whole years."""
    return malformed_lines(spark, read_archives(spark, root, table=YEAR_ARCHIVES), new_run_folder(spark, "malformed"))


# --- debts -------------------------------------------------------------------

def paid_expenses(names: Sequence[str]) -> list[str]:
    """The entry that holds the national export of paid expenses, if there is one."""
    return [n for n in names if n.upper().endswith(".CSV") and "BRASIL" in n.upper() and "DESPESAS_PAGAS" in n.upper()][:1]


def debts(contracted: DataFrame, paid: DataFrame) -> DataFrame:
    """What each candidate owes: cleaned contracted expenses less the paid ones, and to how many suppliers.

    Both are added up by candidate and supplier first, so a busy supplier is one row
    in each campaign.  Rows without an amount or a candidate are left out.
    """
    supplier = "nr_cpf_cnpj_fornecedor"
    parts = [rows.select(spec.KEY, supplier if supplier in rows.columns else F.lit(None).cast("string").alias(supplier),
                         *[(F.col(amount) if name == own else F.lit(None).cast("double")).alias(name) for name in ("contracted", "paid")])
             .filter(F.col(own).isNotNull() & F.col(spec.KEY).isNotNull())
             for rows, amount, own in ((contracted, "vr_despesa_contratada", "contracted"), (paid, "vr_pagto_despesa", "paid"))]

    def total(c: str):
        return F.when(F.count(c) == 0, F.lit(0).cast("decimal(38,10)")).otherwise(exact_sum(F.col(c)))

    each = reduce(DataFrame.unionByName, parts).groupBy(spec.KEY, supplier).agg(*[total(c).alias(c) for c in ("contracted", "paid")])
    # A total that an oversized amount makes unknowable stays NULL.
    sums = each.groupBy(spec.KEY).agg(
        *[F.when(F.count(c) == F.count(F.lit(1)), F.try_sum(c)).alias(c) for c in ("contracted", "paid")],
        F.count_if(F.col("contracted") > F.col("paid")).alias("creditors"))
    cents = {"contracted": F.col("contracted"), "paid": F.col("paid"), "debt": F.col("contracted") - F.col("paid")}
    return sums.select(spec.KEY, *[money(c, dtype="decimal(25,2)", limit=10**23).alias(n) for n, c in cents.items()], "creditors")


def campaign_debts(spark: SparkSession, root: str, year: int = 2022) -> DataFrame:
    """What the campaigns of a year still owe, from the expense archive that the yearly run lands."""
    run = new_run_folder(spark, f"debts-{year}")
    archives = read_archives(spark, root, year, YEAR_ARCHIVES).filter(F.col("domain") == spec.EXPENSES)
    landed = arc.ingest(spark, archives, f"{run}/bronze", f"{run}/work").filter("status = 'landed'").collect()
    if not landed:
        raise ValueError(f"no archive holds contracted expenses of {year}")
    contracted = clean_export(read_bronze(spark, arc.bronze_folder(f"{run}/bronze", spec.EXPENSES, year)))
    found = arc.extract_members(archives.filter(F.col("path") == landed[0]["path"]), hidden_folder(run), lambda _, names: paid_expenses(names))
    if found and found[0].file:
        arc.place(spark, found[0], f"{run}/paid/{found[0].basename}")
        paid = clean_export(read_bronze(spark, f"{run}/paid"))
    else:
        paid = spark.createDataFrame([], f"{spec.KEY} string, nr_cpf_cnpj_fornecedor string, vr_pagto_despesa double")
    return debts(contracted, paid)


# --- corrections -------------------------------------------------------------

def changes(old: DataFrame, new: DataFrame, key: str = spec.KEY) -> DataFrame:
    """Differences between two versions of a table with one row for each key, NULL being one of them.

    key, change ('added', 'removed', or 'changed' once for each column), column_name,
    old_value and new_value as text.  A column of one version only is NULL in the other.
    """
    columns = list(dict.fromkeys(c for c in (*old.columns, *new.columns) if c != key))

    def packed(df: DataFrame, name: str) -> DataFrame:
        values = [(F.col(c) if c in df.columns else F.lit(None)).cast("string").alias(c) for c in columns]
        return df.select(F.col(key).alias(f"{name}_key"), F.struct(*values).alias(name))

    both = packed(old, "old").join(packed(new, "new"), F.col("old_key").eqNullSafe(F.col("new_key")), "full")
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"old.{c}").alias("old_value"), F.col(f"new.{c}").alias("new_value"))
                       for c in columns])
    nothing = F.lit(None).cast("struct<column_name: string, old_value: string, new_value: string>")
    found = F.when(F.col("old").isNull() | F.col("new").isNull(), F.array(nothing)).otherwise(
        F.filter(values, lambda v: ~v["old_value"].eqNullSafe(v["new_value"])))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.select(F.coalesce("old_key", "new_key").alias(key), change.alias("change"), F.explode(found).alias("v")).select(
        key, "change", "v.*")


def gold_changes_after_refresh(spark: SparkSession, root: str, year: int = 2022) -> DataFrame:
    """What newer archives changed in a year of the wide table."""
    run, archives = new_run_folder(spark, f"changes-{year}"), read_archives(spark, root, table=YEAR_ARCHIVES)
    gold = f"SELECT * FROM {spec.GOLD_TABLE} WHERE ano = :ano"
    run_year(spark, archives, run, year)
    query_gold(spark, gold, {"ano": int(year)}).write.parquet(f"{run}/published")
    refresh_year(spark, archives, run, year)
    return changes(spark.read.parquet(f"{run}/published"), query_gold(spark, gold, {"ano": int(year)}))
