"""From downloaded archives to a queryable table.

`run_year` is the end-to-end job for one election year: land the national
CSV of each archive in bronze (skipping domain-years already landed), clean
each landed domain into silver behind the load gate, audit silver, build
and write the year's wide table, and register it for SQL.  Every step is
idempotent, so a rerun lands nothing new and rewrites the same rows.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaign_lake import spec
from campaign_lake.operators.clean import clean_export
from campaign_lake.operators.quality import GateError, audit, raise_on_failure
from campaign_lake.plans.core import build_lake
from campaign_lake.plans.gold import gold_columns, read_gold_table, to_gold
from campaign_lake.plans.layers_sql import LAYERS_SQL
from campaign_lake.plans.silver import load_silver_year
from campaign_lake.sources import archives as arc
from campaign_lake.sources.catalog import query_gold, register_table, register_year
from campaign_lake.sources.exports import read_bronze, read_export
from campaign_lake.sources.layers import latest_version, read_silver, write_version
from campaign_lake.sources.storage import Storage, hidden_folder
from campaign_lake.sources.workspace import new_run_folder

log = logging.getLogger(__name__)

ARCHIVES = "arquivos"
YEAR_ARCHIVES = "arquivos_ano"


def read_archives(spark: SparkSession, root: str, year: int | None = None, table: str = ARCHIVES) -> DataFrame:
    """An archive table; with `year`, only that election year (pushed to the scan)."""
    df = read_export(spark, root, table)
    return df if year is None else df.filter(F.col("ano") == F.lit(int(year)))


def archive_members(spark: SparkSession, root: str) -> DataFrame:
    """Every entry of every stored archive, in directory order, with its size."""
    return arc.archive_members(read_archives(spark, root))


def select_national_member(spark: SparkSession, root: str) -> DataFrame:
    """The national CSV member each archive would land, or none."""
    a = read_archives(spark, root)
    return arc.select_member(a, arc.archive_members(a))


def ingest_archives(spark: SparkSession, archives: DataFrame, bronze: str,
                    work: str | None = None) -> DataFrame:
    """Land archives into `bronze`; returns the per-archive manifest."""
    work = work or new_run_folder(spark, "ingest")
    return arc.ingest(spark, archives, bronze, work)


def ingest_archives_to_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Land every archive's national CSV into a fresh bronze layer."""
    run = new_run_folder(spark, "ingest")
    return ingest_archives(spark, read_archives(spark, root), f"{run}/bronze", f"{run}/work")


def bronze_listing(spark: SparkSession, bronze: str) -> DataFrame:
    """Files in bronze: domain, ano, file name, bytes."""
    return arc.bronze_files(spark, bronze)


def landed_domains(spark: SparkSession, bronze: str, year: int) -> list[str]:
    """The domains that hold a bronze file for the year."""
    files = bronze_listing(spark, bronze).filter(F.col("ano") == F.lit(int(year)))
    return sorted(r[0] for r in files.select("domain").distinct().collect())


def run_year(spark: SparkSession, archives: DataFrame, run: str, year: int,
             strict_audit: bool = False) -> dict:
    """Archives to a registered wide table for one year, below the folder `run`.

    Archives of domains that have landed are not opened again, so a rerun's
    manifest lists none of them.  Stops at the first failed load gate
    (GateError).  The audit reports failed rule-column pairs and only raises
    with `strict_audit`.  The candidate register is required: without one the
    run ends with MissingSpine and gold stays as it is.
    """
    bronze, lake, gold = f"{run}/bronze", f"{run}/lake", f"{run}/campaign_analytics"
    archives = archives.filter(F.col("ano") == F.lit(int(year)))
    pending = archives.filter(~F.col("domain").isin(landed_domains(spark, bronze, year)))
    manifest = ingest_archives(spark, pending, bronze, new_run_folder(spark, "ingest-work"))
    record_sources(spark, run, year, manifest.filter("status = 'landed'").select("domain", "path"))
    report = {"manifest": manifest, "silver": {}, "audit": {}}
    landed = landed_domains(spark, bronze, year)
    for domain in landed:
        rows = clean_export(read_bronze(spark, f"{bronze}/{domain}/ano={int(year)}"))
        report["silver"][domain] = load_silver_year(rows, lake, domain, str(year))
    for domain in landed:
        rep = audit(read_silver(spark, lake, domain, year))
        failed = rep.filter(~F.col("passed")).count()
        report["audit"][domain] = failed
        log.info("audit of %s %s: %s", domain, year, f"{failed} failures" if failed else "passed")
        if failed and strict_audit:
            raise_on_failure(rep, f"audit of {domain} {year}")
    to_gold(spark, lake, gold, year)
    register_year(spark, spec.GOLD_TABLE, gold, year)
    return report


def record_sources(spark: SparkSession, run: str, year: int, landed: DataFrame) -> None:
    """Note which archive each domain's bronze file comes from; other domains keep theirs."""
    version, before = latest_version(spark, f"{run}/sources/{int(year)}")
    if before is not None:
        landed = landed.unionByName(before.join(landed, "domain", "left_anti"))
    write_version(landed, f"{run}/sources/{int(year)}", version + 1)


def refresh_year(spark: SparkSession, archives: DataFrame, run: str, year: int) -> list[str]:
    """Bring a finished year up to date with newer downloads; returns the domains replaced.

    A domain's current archive is the one modified last (of equals, the
    greatest path) that holds a national member.  Where another one has landed,
    the new member takes the place of the bronze file, and the domain is
    cleaned and gated again; if it fails the gate, its silver stays.  Gold is
    then rebuilt.  Which archive landed is noted last, so a run that stopped
    halfway is made good by the next one.
    """
    bronze = f"{run}/bronze"
    archives = archives.filter(F.col("ano") == F.lit(int(year)))
    members = arc.select_member(archives, arc.archive_members(archives)).filter("matched")
    current = members.join(archives.select("path", "modified"), "path").groupBy("domain", "ano").agg(
        F.max_by(F.struct("path", "member", "basename"), F.struct("modified", "path")).alias("_a"))
    current = current.select("domain", "ano", "_a.*")
    _, landed = latest_version(spark, f"{run}/sources/{int(year)}")
    if landed is not None:
        current = current.join(landed, ["domain", "path"], "left_anti")
    chosen = {r["path"]: r["domain"] for r in current.select("path", "domain").collect()}
    replaced = sorted(chosen.values())
    if not replaced:
        return []
    files = {r["domain"]: r["file_name"] for r in bronze_listing(spark, bronze).filter(F.col("ano") == int(year)).collect()}
    folder = hidden_folder(bronze)
    for entry in arc.extract_members(archives.filter(F.col("path").isin(list(chosen))), folder):
        name = files.get(chosen[entry.path], entry.basename)
        arc.place(spark, entry, f"{arc.bronze_folder(bronze, chosen[entry.path], year)}/{name}")
    Storage(spark, bronze).remove_own(folder)
    for domain in replaced:
        rows = clean_export(read_bronze(spark, f"{bronze}/{domain}/ano={int(year)}"))
        try:
            load_silver_year(rows, f"{run}/lake", domain, str(year))
        except GateError as error:
            log.warning("%s %s keeps its previous silver: %s", domain, year, error)
    to_gold(spark, f"{run}/lake", f"{run}/campaign_analytics", year)
    register_year(spark, spec.GOLD_TABLE, f"{run}/campaign_analytics", year)
    record_sources(spark, run, year, spark.createDataFrame([(d, p) for p, d in chosen.items()], "domain string, path string"))
    return replaced


def refresh_year_from_new_archives(spark: SparkSession, root: str, year: int = 2022) -> DataFrame:
    """Run a year from its archives, then replace what newer downloads change."""
    run, archives = new_run_folder(spark, f"year-{year}"), read_archives(spark, root, table=YEAR_ARCHIVES)
    run_year(spark, archives, run, year)
    refresh_year(spark, archives, run, year)
    rows = query_gold(spark, f"SELECT * FROM {spec.GOLD_TABLE} WHERE ano = :ano", {"ano": int(year)})
    return rows.select(*gold_columns(rows))


def run_year_from_archives(spark: SparkSession, root: str, year: int = 2022) -> DataFrame:
    """Entry point for one election year: archives to the registered wide table."""
    run_year(spark, read_archives(spark, root, table=YEAR_ARCHIVES), new_run_folder(spark, f"year-{year}"), year)
    rows = query_gold(spark, f"SELECT * FROM {spec.GOLD_TABLE} WHERE ano = :ano", {"ano": int(year)})
    return rows.select(*gold_columns(rows))


def register_gold_table(spark: SparkSession, root: str) -> DataFrame:
    """Write gold for every year, register it, and count rows and votes per partition."""
    base = new_run_folder(spark, "register")
    gold = f"{base}/campaign_analytics"
    build_lake(spark, root, f"{base}/lake", gold)
    register_table(spark, spec.GOLD_TABLE, gold)
    return query_gold(spark, f"""
        SELECT ano, sg_uf, ds_cargo, count(*) AS rows,
               sum(total_qt_votos_nominais) AS votes
        FROM {spec.GOLD_TABLE} GROUP BY ano, sg_uf, ds_cargo""")


def query_gold_state_office(spark: SparkSession, root: str, year: int = 2022, uf: str = "SP",
                            office: str = "DEPUTADO FEDERAL") -> DataFrame:
    """One state, office and year of the registered wide table, reading that partition only."""
    base = new_run_folder(spark, "query")
    gold = f"{base}/campaign_analytics"
    build_lake(spark, root, f"{base}/lake", gold, years=[year])
    register_year(spark, spec.GOLD_TABLE, gold, year)
    return query_gold(spark, f"""
        SELECT sq_candidato, nm_candidato, sg_partido, total_vr_bem_candidato,
               total_vr_despesa_contratada, total_qt_votos_nominais, custo_por_voto_reais
        FROM {spec.GOLD_TABLE}
        WHERE ano = :ano AND sg_uf = :uf AND ds_cargo = :cargo""",
                      {"ano": int(year), "uf": uf, "cargo": office})


def rebuild_gold_year(spark: SparkSession, lake: str, gold: str, year: int) -> DataFrame:
    """Rewrite one year of gold from its silver; stale partitions of that year vanish."""
    return to_gold(spark, lake, gold, year)


def gold_partitions(spark: SparkSession, gold: str) -> DataFrame:
    """Row count per stored partition (ano, sg_uf, ds_cargo) of the wide table."""
    return read_gold_table(spark, gold).groupBy("ano", "sg_uf", "ds_cargo").agg(
        F.count(F.lit(1)).alias("rows"))



# --- reference SQL over the raw exports (DuckDB), used by the tests ---------

REGISTER_GOLD_TABLE_SQL = LAYERS_SQL + """
SELECT ano, sg_uf, ds_cargo, count(*) AS rows, CAST(sum(total_qt_votos_nominais) AS BIGINT) AS votes
FROM gold GROUP BY ano, sg_uf, ds_cargo
"""

QUERY_GOLD_STATE_OFFICE_SQL = LAYERS_SQL + """
SELECT sq_candidato, nm_candidato, sg_partido, total_vr_bem_candidato,
       total_vr_despesa_contratada, total_qt_votos_nominais, custo_por_voto_reais
FROM gold WHERE ano = 2022 AND sg_uf = 'SP' AND ds_cargo = 'DEPUTADO FEDERAL'
"""
