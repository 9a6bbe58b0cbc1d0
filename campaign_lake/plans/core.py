"""Core jobs of the lake, each runnable over an export root.

Every function here takes a session and the folder holding the raw exports
(`{root}/{domain}.parquet`) and returns a DataFrame.  Jobs whose work is to
write a layer write it below a fresh folder of the session's shared storage
(see `campaign_lake.sources.workspace`) and return what they read back.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaign_lake import spec
from campaign_lake.functions import count_total, exact_sum, money, read_exact, read_int
from campaign_lake.operators.clean import name_mapping
from campaign_lake.operators.quality import audit_loads, gate_report, raise_on_failure
from campaign_lake.operators.wide import cheapest_stored_votes, cheapest_votes, dedup_dimension, project_dimension
from campaign_lake.plans.gold import gold_view, read_gold_table, to_gold
from campaign_lake.plans.layers_sql import EXACT_COUNT, LAYERS_SQL, ROUND_INT
from campaign_lake.plans.silver import cleaned, silver_view, to_silver, written_silver
from campaign_lake.sources.exports import read_export
from campaign_lake.sources.workspace import new_run_folder

log = logging.getLogger(__name__)


# --- silver -----------------------------------------------------------------

def silver_domain(spark: SparkSession, root: str, domain: str, lake: str | None = None) -> DataFrame:
    """Clean one export into silver (per-year gate) and return the written rows."""
    lake = lake or new_run_folder(spark, f"silver-{domain}")
    to_silver(spark, root, lake, domain)
    return written_silver(spark, lake, domain, cleaned(spark, root, domain))


def silver_candidatos(spark: SparkSession, root: str) -> DataFrame:
    """Candidate register to silver: names normalized, tokens NULL, names trimmed."""
    return silver_domain(spark, root, spec.CANDIDATES)


def silver_bens_candidato(spark: SparkSession, root: str) -> DataFrame:
    """Declared assets to silver with decimal-comma amounts parsed to double."""
    return silver_domain(spark, root, spec.ASSETS)


def silver_prestacao_contas(spark: SparkSession, root: str) -> DataFrame:
    """Contracted expenses to silver with parsed amounts."""
    return silver_domain(spark, root, spec.EXPENSES)


def silver_votacao_nominal(spark: SparkSession, root: str) -> DataFrame:
    """Per-zone votes to silver; counts and round stay text."""
    return silver_domain(spark, root, spec.VOTES)


def silver_receitas(spark: SparkSession, root: str) -> DataFrame:
    """Receipts to silver: trimmed names, strict day-first dates, parsed amounts."""
    return silver_domain(spark, root, spec.RECEIPTS)


def silver_gate_report(spark: SparkSession, root: str) -> DataFrame:
    """The load gate of every domain and year: volume and key-NULL share."""
    parts = [gate_report(cleaned(spark, root, d)).select(F.lit(d).alias("domain"), "*")
             for d in spec.EXPORT_DOMAINS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("domain", spec.YEAR, "key_column", "total", "key_nulls", "null_share", "passed")


def silver_name_normalization(spark: SparkSession, root: str) -> DataFrame:
    """How each export header maps to its silver column name, and collisions."""
    rows = []
    for d in spec.EXPORT_DOMAINS:
        cols = read_export(spark, root, d).columns
        rows += [(d, pos, raw, new, hit) for pos, raw, new, hit in name_mapping(cols)]
    return spark.createDataFrame(
        rows, "domain string, position int, raw_name string, clean_name string, collides boolean")


def quality_audit(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Audit of each silver domain: negative money per vr_ column, NULL names.

    One scan per domain, which also decides what the load gate lets into
    silver.  The verdict, the number of failed rule-column pairs per domain, is
    logged; with `strict`, any failed pair raises instead.
    """
    out = None
    for d in spec.EXPORT_DOMAINS:
        rep = audit_loads(cleaned(spark, root, d)).select(F.lit(d).alias("domain"), "*")
        out = rep if out is None else out.unionByName(rep)
    # A handful of rows: stored here, so that the verdict and the report come from the same scans.
    rows = out.collect()
    out = spark.createDataFrame(rows, out.schema)
    for d in spec.EXPORT_DOMAINS:
        failed = sum(r["domain"] == d and not r["passed"] for r in rows)
        log.log(logging.WARNING if failed else logging.INFO, "audit of %s: %d failed pairs", d, failed)
    if strict:
        raise_on_failure(out, "quality audit")
    return out


# --- gold -------------------------------------------------------------------

def build_lake(spark: SparkSession, root: str, lake: str, gold_root: str,
               years: list[int] | None = None, parallel: int = 4,
               facts: tuple[tuple[str, str], ...] = spec.FACTS) -> list[int]:
    """Silver for the register and the facts, then gold for every written register year.

    The domains' loads are independent Spark jobs and are submitted
    concurrently (up to `parallel` at a time), as are the years' gold
    writes, so small loads share the cluster instead of queueing.  The
    register's years come from its own load gate (the years it wrote), so no
    extra pass over silver is needed; `years` restricts the whole build to the
    loads of those years.
    """
    domains = (spec.CANDIDATES, *(domain for domain, _ in facts))
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        reports = dict(zip(domains, pool.map(lambda d: to_silver(spark, root, lake, d, years=years), domains)))
        if years is None:
            years = sorted(int(r[spec.YEAR]) for r in reports[spec.CANDIDATES] if r["passed"])
        list(pool.map(lambda y: to_gold(spark, lake, gold_root, y, facts), years))
    return years


def gold_campaign_analytics(spark: SparkSession, root: str) -> DataFrame:
    """Build and write the per-year wide table; return it as stored."""
    base = new_run_folder(spark, "gold")
    build_lake(spark, root, f"{base}/lake", f"{base}/campaign_analytics")
    return read_gold_table(spark, f"{base}/campaign_analytics")


def cheapest_votes_top10(spark: SparkSession, root: str, year: int = 2022, k: int = 10) -> DataFrame:
    """The ten candidates of a year with the lowest cost per vote."""
    top = cheapest_votes(gold_view(spark, root, years=[year]), k=k)
    return top.select("rank", "sq_candidato", "nm_candidato", "sg_uf", "ds_cargo",
                      "total_qt_votos_nominais", "total_vr_despesa_contratada",
                      "custo_por_voto_reais")


def cheapest_votes_by_year(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ten cheapest votes of every election year, looked up in the stored wide table."""
    base = new_run_folder(spark, "cheapest")
    years = build_lake(spark, root, f"{base}/lake", f"{base}/campaign_analytics")
    columns = ("ano", "rank", spec.KEY, spec.NAME, "sg_uf", "ds_cargo", "total_qt_votos_nominais", spec.COST_PER_VOTE)
    if not years:
        return cheapest_votes(gold_view(spark, root), k=k).select(*columns)
    gold = read_gold_table(spark, f"{base}/campaign_analytics")
    tops = [cheapest_stored_votes(gold.filter(F.col("ano") == y), k) for y in years]
    return reduce(DataFrame.unionByName, tops).select(*columns)


# --- dimension and facts ----------------------------------------------------

def candidate_spine(spark: SparkSession, root: str) -> DataFrame:
    """One deterministic row per candidate and year, with the copy count."""
    reg = project_dimension(silver_view(spark, root, spec.CANDIDATES))
    return dedup_dimension(reg, copies="copies")


def assets_by_candidate(spark: SparkSession, root: str, years: Iterable[str] | None = None) -> DataFrame:
    """Total declared assets per candidate and year (every year, or only `years`)."""
    df = silver_view(spark, root, spec.ASSETS, years)
    v = F.col("vr_bem_candidato")
    agg = df.groupBy(spec.YEAR, spec.KEY).agg(
        exact_sum(v).alias("t"), F.count(v).alias("n"), F.count(F.lit(1)).alias("items"))
    return agg.select(spec.YEAR, spec.KEY,
                      money(F.col("t"), present=F.col("n")).alias("total_vr_bem_candidato"),
                      "items")


def expenses_by_candidate(spark: SparkSession, root: str) -> DataFrame:
    """Total contracted expenses, rows and distinct suppliers per candidate and year."""
    df = silver_view(spark, root, spec.EXPENSES)
    v = F.col("vr_despesa_contratada")
    agg = df.groupBy(spec.YEAR, spec.KEY).agg(
        exact_sum(v).alias("t"), F.count(v).alias("n"), F.count(F.lit(1)).alias("rows"),
        F.count_distinct("nr_cpf_cnpj_fornecedor").alias("suppliers"))
    return agg.select(spec.YEAR, spec.KEY,
                      money(F.col("t"), present=F.col("n")).alias("total_vr_despesa_contratada"),
                      "rows", "suppliers")


def votes_by_round(votes: DataFrame) -> DataFrame:
    """Nominal and valid votes per candidate, year and round (round read as int)."""
    return votes.groupBy(spec.YEAR, spec.KEY, read_int(spec.ROUND).alias("turno")).agg(
        count_total(F.try_sum(read_exact("qt_votos_nominais"))).alias("votes"),
        count_total(F.try_sum(read_exact("qt_votos_nominais_validos"))).alias("valid_votes"),
        F.count(F.lit(1)).alias("rows"))


def votes_by_candidate_round(spark: SparkSession, root: str) -> DataFrame:
    """Votes per candidate, year and round; unreadable rounds grouped as NULL."""
    return votes_by_round(silver_view(spark, root, spec.VOTES))


# --- reference SQL over the raw exports (DuckDB), used by the tests ---------

SILVER_CANDIDATOS_SQL = LAYERS_SQL + "SELECT * FROM s_candidatos"
SILVER_BENS_CANDIDATO_SQL = LAYERS_SQL + "SELECT * FROM s_bens_candidato"
SILVER_PRESTACAO_CONTAS_SQL = LAYERS_SQL + "SELECT * FROM s_prestacao_contas"
SILVER_VOTACAO_NOMINAL_SQL = LAYERS_SQL + "SELECT * FROM s_votacao_nominal"
SILVER_RECEITAS_SQL = LAYERS_SQL + "SELECT * FROM s_receitas"

SILVER_GATE_REPORT_SQL = LAYERS_SQL + "\n UNION ALL ".join(
    f"""SELECT '{d}' AS domain, ano_eleicao, '{k}' AS key_column, count(*) AS total,
       count(*) FILTER (WHERE {k} IS NULL) AS key_nulls,
       count(*) FILTER (WHERE {k} IS NULL) / count(*) AS null_share,
       count(*) FILTER (WHERE {k} IS NULL) / count(*) <= 0.05 AS passed
FROM c_{d} GROUP BY ano_eleicao"""
    for d, k in (("candidatos", "sq_candidato"), ("bens_candidato", "sq_candidato"),
                 ("votacao_nominal", "sq_candidato"), ("prestacao_contas", "sq_candidato"),
                 ("receitas", "nm_candidato")))

QUALITY_AUDIT_SQL = LAYERS_SQL + """
SELECT 'candidatos' AS domain, 'not_null' AS rule, 'nm_candidato' AS column_name,
       count(*) FILTER (WHERE nm_candidato IS NULL) AS violations, count(*) AS total,
       count(*) FILTER (WHERE nm_candidato IS NULL) = 0 AS passed FROM s_candidatos
UNION ALL
SELECT 'bens_candidato', 'non_negative', 'vr_bem_candidato',
       count(*) FILTER (WHERE vr_bem_candidato < 0), count(*),
       count(*) FILTER (WHERE vr_bem_candidato < 0) = 0 FROM s_bens_candidato
UNION ALL
SELECT 'votacao_nominal', 'not_null', 'nm_candidato',
       count(*) FILTER (WHERE nm_candidato IS NULL), count(*),
       count(*) FILTER (WHERE nm_candidato IS NULL) = 0 FROM s_votacao_nominal
UNION ALL
SELECT 'prestacao_contas', 'non_negative', 'vr_despesa_contratada',
       count(*) FILTER (WHERE vr_despesa_contratada < 0), count(*),
       count(*) FILTER (WHERE vr_despesa_contratada < 0) = 0 FROM s_prestacao_contas
UNION ALL
SELECT 'receitas', 'non_negative', 'vr_receita',
       count(*) FILTER (WHERE vr_receita < 0), count(*),
       count(*) FILTER (WHERE vr_receita < 0) = 0 FROM s_receitas
UNION ALL
SELECT 'receitas', 'not_null', 'nm_candidato',
       count(*) FILTER (WHERE nm_candidato IS NULL), count(*),
       count(*) FILTER (WHERE nm_candidato IS NULL) = 0 FROM s_receitas
"""

GOLD_CAMPAIGN_ANALYTICS_SQL = LAYERS_SQL + "SELECT * FROM gold"

CHEAPEST_VOTES_TOP10_SQL = LAYERS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY custo_por_voto_reais ASC NULLS LAST,
                                sq_candidato ASC NULLS LAST) AS INTEGER) AS rank,
       sq_candidato, nm_candidato, sg_uf, ds_cargo, total_qt_votos_nominais,
       total_vr_despesa_contratada, custo_por_voto_reais
FROM gold WHERE ano = 2022
ORDER BY custo_por_voto_reais ASC NULLS LAST, sq_candidato ASC NULLS LAST LIMIT 10
"""

CHEAPEST_VOTES_BY_YEAR_SQL = LAYERS_SQL + """
SELECT ano, CAST(row_number() OVER (PARTITION BY ano ORDER BY custo_por_voto_reais NULLS LAST, sq_candidato NULLS LAST) AS INTEGER) AS rank,
       sq_candidato, nm_candidato, sg_uf, ds_cargo, total_qt_votos_nominais, custo_por_voto_reais
FROM gold QUALIFY rank <= 10
"""

CANDIDATE_SPINE_SQL = LAYERS_SQL + """
SELECT ano_eleicao, sq_candidato, nm_candidato, sg_uf, sg_partido, ds_cargo, ds_cor_raca,
       ds_genero, copies
FROM (SELECT *, count(*) OVER (PARTITION BY ano_eleicao, sq_candidato) AS copies,
             row_number() OVER (PARTITION BY ano_eleicao, sq_candidato ORDER BY
               nm_candidato NULLS FIRST, sg_uf NULLS FIRST, sg_partido NULLS FIRST,
               ds_cargo NULLS FIRST, ds_cor_raca NULLS FIRST, ds_genero NULLS FIRST) AS rn
      FROM s_candidatos) WHERE rn = 1
"""

ASSETS_BY_CANDIDATE_SQL = LAYERS_SQL + """
SELECT ano_eleicao, sq_candidato,
       CASE WHEN abs(round(sum(CAST(vr_bem_candidato AS DECIMAL(38,10))), 2)) < 10000000000000
            THEN CAST(round(sum(CAST(vr_bem_candidato AS DECIMAL(38,10))), 2) AS DECIMAL(15,2))
       END AS total_vr_bem_candidato,
       count(*) AS items
FROM s_bens_candidato GROUP BY ano_eleicao, sq_candidato
"""

EXPENSES_BY_CANDIDATE_SQL = LAYERS_SQL + """
SELECT ano_eleicao, sq_candidato,
       CASE WHEN abs(round(sum(CAST(vr_despesa_contratada AS DECIMAL(38,10))), 2)) < 10000000000000
            THEN CAST(round(sum(CAST(vr_despesa_contratada AS DECIMAL(38,10))), 2) AS DECIMAL(15,2))
       END AS total_vr_despesa_contratada,
       count(*) AS rows, count(DISTINCT nr_cpf_cnpj_fornecedor) AS suppliers
FROM s_prestacao_contas GROUP BY ano_eleicao, sq_candidato
"""

VOTES_BY_CANDIDATE_ROUND_SQL = LAYERS_SQL + f"""
SELECT ano_eleicao, sq_candidato, {ROUND_INT.format(c='nr_turno')} AS turno,
       CAST(trunc(sum({EXACT_COUNT.format(c='qt_votos_nominais')})) AS BIGINT) AS votes,
       CAST(trunc(sum({EXACT_COUNT.format(c='qt_votos_nominais_validos')})) AS BIGINT) AS valid_votes,
       count(*) AS rows
FROM s_votacao_nominal GROUP BY ALL
"""

SILVER_NAME_NORMALIZATION_SQL = """
SELECT table_name AS domain, CAST(ordinal_position - 1 AS INTEGER) AS position,
       column_name AS raw_name, replace(lower(trim(column_name, ' ')), ' ', '_') AS clean_name,
       count(*) OVER (PARTITION BY table_name, replace(lower(trim(column_name, ' ')), ' ', '_')) > 1
         AS collides
FROM information_schema.columns
WHERE table_name IN ('candidatos', 'bens_candidato', 'votacao_nominal', 'prestacao_contas', 'receitas')
"""
