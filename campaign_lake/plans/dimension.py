"""Jobs about the candidate register: latest records, name matching, samples.

All functions take (spark, export root) and return a DataFrame; they work
on the silver rows computed from the exports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaign_lake import spec
from campaign_lake.functions import exact_sum, money
from campaign_lake.operators.ranking import join_null_safe, value_positions
from campaign_lake.operators.register import merge_register, register_rows
from campaign_lake.operators.wide import join_by_name
from campaign_lake.plans.core import assets_by_candidate, candidate_spine
from campaign_lake.plans.layers_sql import LAYERS_SQL
from campaign_lake.plans.silver import silver_view
from campaign_lake.sources.layers import latest_version, write_version
from campaign_lake.sources.workspace import new_run_folder

Y, K, N = spec.YEAR, spec.KEY, spec.NAME


def apply_register_export(spark: SparkSession, register_root: str, silver: DataFrame) -> DataFrame:
    """Merge one cleaned register export into the stored register by key.

    The merged register is stored as a new version; the previous version
    stays readable until the new one is complete.
    """
    version, current = latest_version(spark, register_root)
    merged = merge_register(current, register_rows(silver))
    write_version(merged, register_root, version + 1)
    return latest_version(spark, register_root)[1]


def register_latest(spark: SparkSession, root: str) -> DataFrame:
    """Lazy register at the latest export per candidate (no storage)."""
    return merge_register(None, register_rows(silver_view(spark, root, spec.CANDIDATES)))


def candidate_register_latest(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the register with the export so each candidate keeps its latest record."""
    folder = new_run_folder(spark, "candidate_register")
    return apply_register_export(spark, folder, silver_view(spark, root, spec.CANDIDATES))


def representation_by_gender_race(spark: SparkSession, root: str) -> DataFrame:
    """Candidates and elected candidates by gender and race per office and year."""
    reg = register_latest(spark, root)
    spine = candidate_spine(spark, root).select(Y, K, "ds_genero", "ds_cor_raca")
    j = reg.join(spine, on=[Y, K], how="inner")
    elected = F.startswith(F.col("ds_sit_tot_turno"), F.lit("ELEITO"))
    out = j.groupBy(Y, "ds_cargo", "ds_genero", "ds_cor_raca").agg(
        F.count(F.lit(1)).alias("candidates"), F.count_if(elected).alias("elected"))
    return out.withColumn("elected_share", F.col("elected") / F.col("candidates"))


def party_switch_records(spark: SparkSession, root: str) -> DataFrame:
    """Candidates whose register rows disagree on party, outcome or name in a year."""
    df = silver_view(spark, root, spec.CANDIDATES).filter(F.col(K).isNotNull())

    def distinct_with_null(c: str):
        return F.count_distinct(F.struct(F.col(c)))

    out = df.groupBy(Y, K).agg(
        F.array_sort(F.collect_set("sg_partido")).alias("parties"),
        F.array_sort(F.collect_set("ds_sit_tot_turno")).alias("outcomes"),
        distinct_with_null(N).alias("names"),
        distinct_with_null("sg_partido").alias("_p"),
        distinct_with_null("ds_sit_tot_turno").alias("_o"),
        F.count(F.lit(1)).alias("records"))
    return out.filter((F.col("_p") > 1) | (F.col("_o") > 1) | (F.col("names") > 1)).select(
        Y, K, "parties", "outcomes", "names", "records")


def unique_names(spine: DataFrame) -> DataFrame:
    """(year, key, name) for names held by exactly one spine row of the year."""
    empty = spine.sparkSession.createDataFrame([], f"{Y} string, {N} string")
    return join_by_name(spine, empty).select(Y, K, N)


def receipts_by_name(receipts: DataFrame) -> DataFrame:
    """Exact receipt totals per (year, trimmed name)."""
    v = F.col("vr_receita")
    return receipts.filter(F.col(N).isNotNull()).groupBy(Y, N).agg(
        exact_sum(v).alias("_t"), F.count(v).alias("_n"), F.count(F.lit(1)).alias("receipts"))


def receipts_by_candidate_name(spark: SparkSession, root: str) -> DataFrame:
    """Attach name-only receipts to candidates whose name is unique in the year."""
    rec = receipts_by_name(silver_view(spark, root, spec.RECEIPTS))
    j = join_by_name(candidate_spine(spark, root), rec)
    return j.select(Y, K, N,
                    money(F.col("_t"), present=F.coalesce(F.col("_n"), F.lit(0)),
                          fill=True).alias("total_vr_receita"),
                    F.coalesce(F.col("receipts"), F.lit(0)).cast("long").alias("receipts"))


def namesake_report(spark: SparkSession, root: str) -> DataFrame:
    """Names shared by several candidates in a year, with the receipts they carry."""
    spine = candidate_spine(spark, root).filter(F.col(K).isNotNull() & F.col(N).isNotNull())
    shared = spine.groupBy(Y, N).agg(F.count_distinct(K).alias("keys")).filter("keys >= 2")
    rec = receipts_by_name(silver_view(spark, root, spec.RECEIPTS))
    j = shared.join(rec, on=[Y, N], how="left")
    return j.select(Y, N, "keys",
                    F.coalesce(F.col("receipts"), F.lit(0)).cast("long").alias("receipts"),
                    money(F.col("_t"), present=F.coalesce(F.col("_n"), F.lit(0)), fill=True,
                          dtype="decimal(25,2)", limit=10**23).alias("amount"))


def orphan_facts_report(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows whose key is missing from the register (dropped by the wide table).

    Facts are first counted per (year, key), so the skewed keys collapse
    before the join with the register's key set.
    """
    keys = (silver_view(spark, root, spec.CANDIDATES).filter(F.col(K).isNotNull())
            .select(Y, K).distinct().withColumn("_known", F.lit(True)))
    out = None
    for d in (spec.ASSETS, spec.EXPENSES, spec.VOTES):
        per_key = silver_view(spark, root, d).groupBy(Y, K).agg(F.count(F.lit(1)).alias("_rows"))
        j = per_key.join(keys, on=[Y, K], how="left")
        orphan = F.col(K).isNotNull() & F.col("_known").isNull()
        rep = j.groupBy(Y).agg(
            F.sum("_rows").alias("rows"),
            F.coalesce(F.sum(F.when(F.col(K).isNull(), F.col("_rows"))), F.lit(0)).alias("null_key"),
            F.coalesce(F.sum(F.when(orphan, F.col("_rows"))), F.lit(0)).alias("orphan_rows"),
            F.count_if(orphan).alias("orphan_keys"))
        rep = rep.select(F.lit(d).alias("domain"), Y, "rows", "null_key", "orphan_rows",
                         "orphan_keys")
        out = rep if out is None else out.unionByName(rep)
    return out


def asset_change_between_elections(spark: SparkSession, root: str, first: str = "2018",
                                   second: str = "2022") -> DataFrame:
    """Change in declared assets of people who ran in both years (matched by tax id)."""
    reg = silver_view(spark, root, spec.CANDIDATES, years=[first, second]).filter(
        F.col("nr_cpf_candidato").rlike(r"^[0-9]{11}$") & F.col(K).isNotNull())
    per = reg.groupBy("nr_cpf_candidato").agg(
        F.count_distinct(F.when(F.col(Y) == first, F.col(K))).alias("_n1"),
        F.count_distinct(F.when(F.col(Y) == second, F.col(K))).alias("_n2"),
        F.min(F.when(F.col(Y) == first, F.col(K))).alias("sq_" + first),
        F.min(F.when(F.col(Y) == second, F.col(K))).alias("sq_" + second))
    people = per.filter((F.col("_n1") == 1) & (F.col("_n2") == 1))
    ran = F.explode(F.array(*[F.struct(F.lit(y).alias(Y), F.col("sq_" + y).alias(K)) for y in (first, second)]))
    assets = assets_by_candidate(spark, root, years=[first, second]).withColumnRenamed("total_vr_bem_candidato", "_a")
    j = (people.select("nr_cpf_candidato", "sq_" + first, "sq_" + second, ran.alias("_ran")).select("*", "_ran.*")
         .join(assets, [Y, K], "left").groupBy("nr_cpf_candidato", "sq_" + first, "sq_" + second)
         .agg(F.max(F.when(F.col(Y) == first, F.col("_a"))).alias("_a1"), F.max(F.when(F.col(Y) == second, F.col("_a"))).alias("_a2")))
    zero = F.lit(0).cast("decimal(15,2)")
    a_1 = F.coalesce(F.col("_a1"), zero)
    a_2 = F.coalesce(F.col("_a2"), zero)
    return j.select("nr_cpf_candidato", "sq_" + first, "sq_" + second,
                    a_1.alias("assets_" + first), a_2.alias("assets_" + second),
                    (a_2 - a_1).cast("decimal(16,2)").alias("change"))


def stratified_sample(df: DataFrame, strata: list[str], fraction: float, seed: int,
                      key: list[str]) -> DataFrame:
    """A reproducible sample of round(fraction * n) rows in every stratum.

    Rows are ordered within their stratum by a seeded hash of their `key`,
    which identifies a row, so the choice depends only on the seed and the
    keys, never on row order.  A stratum of any size is ordered by many tasks.
    """
    hashed = df.withColumn("_hash", F.xxhash64(F.lit(seed), *[F.col(c) for c in key]))
    order = ["_hash", *(c for c in key if c not in strata)]
    chosen = value_positions(hashed, strata, order).filter(
        F.col("before") < F.round(F.col("total") * F.lit(fraction))).select(*strata, *order, F.lit(True).alias("_chosen"))
    return join_null_safe(hashed, chosen, [*strata, *order]).filter("_chosen").drop("_hash", "_chosen")


def stratified_candidate_sample(spark: SparkSession, root: str, fraction: float = 0.1,
                                seed: int = 42) -> DataFrame:
    """Reproducible ten-percent sample of candidates within every state and year."""
    spine = candidate_spine(spark, root).filter(F.col(K).isNotNull())
    s = stratified_sample(spine, [Y, "sg_uf"], fraction, seed, [Y, K])
    return s.select(Y, K, N, "sg_uf", "sg_partido", "ds_cargo")


# --- reference SQL over the raw exports (DuckDB), used by the tests ---------

_UNIQUE = """
, uniq AS (
  SELECT ano_eleicao, nm_candidato, min(sq_candidato) AS sq_candidato
  FROM spine WHERE nm_candidato IS NOT NULL GROUP BY ALL HAVING count(*) = 1),
rec AS (
  SELECT ano_eleicao, nm_candidato, sum(CAST(vr_receita AS DECIMAL(38,10))) AS t, count(*) AS n
  FROM s_receitas WHERE nm_candidato IS NOT NULL GROUP BY ALL)
"""

CANDIDATE_REGISTER_LATEST_SQL = LAYERS_SQL + "SELECT * FROM reg"

RECEIPTS_BY_CANDIDATE_NAME_SQL = LAYERS_SQL + _UNIQUE + """
SELECT u.ano_eleicao, u.sq_candidato, u.nm_candidato,
       CAST(round(coalesce(r.t, 0), 2) AS DECIMAL(15,2)) AS total_vr_receita,
       coalesce(r.n, 0) AS receipts
FROM uniq u LEFT JOIN rec r USING (ano_eleicao, nm_candidato)
WHERE u.sq_candidato IS NOT NULL
"""

NAMESAKE_REPORT_SQL = LAYERS_SQL + _UNIQUE + """
, shared AS (
  SELECT ano_eleicao, nm_candidato, count(DISTINCT sq_candidato) AS keys FROM spine
  WHERE sq_candidato IS NOT NULL AND nm_candidato IS NOT NULL GROUP BY ALL
  HAVING count(DISTINCT sq_candidato) >= 2)
SELECT s.ano_eleicao, s.nm_candidato, s.keys, coalesce(r.n, 0) AS receipts,
       CAST(round(coalesce(r.t, 0), 2) AS DECIMAL(25,2)) AS amount
FROM shared s LEFT JOIN rec r USING (ano_eleicao, nm_candidato)
"""

ORPHAN_FACTS_REPORT_SQL = LAYERS_SQL + "\n, keys AS (SELECT DISTINCT ano_eleicao, sq_candidato " \
    "FROM s_candidatos WHERE sq_candidato IS NOT NULL)\n" + "\nUNION ALL\n".join(f"""
SELECT '{d}' AS domain, f.ano_eleicao, count(*) AS rows,
       count(*) FILTER (WHERE f.sq_candidato IS NULL) AS null_key,
       count(*) FILTER (WHERE f.sq_candidato IS NOT NULL AND k.sq_candidato IS NULL) AS orphan_rows,
       count(DISTINCT f.sq_candidato) FILTER (WHERE f.sq_candidato IS NOT NULL
                                              AND k.sq_candidato IS NULL) AS orphan_keys
FROM s_{d} f LEFT JOIN keys k ON k.ano_eleicao = f.ano_eleicao AND k.sq_candidato = f.sq_candidato
GROUP BY f.ano_eleicao""" for d in ("bens_candidato", "prestacao_contas", "votacao_nominal"))

PARTY_SWITCH_RECORDS_SQL = LAYERS_SQL + """
SELECT ano_eleicao, sq_candidato,
       coalesce(list_sort(list(DISTINCT sg_partido) FILTER (WHERE sg_partido IS NOT NULL)),
                CAST([] AS VARCHAR[])) AS parties,
       coalesce(list_sort(list(DISTINCT ds_sit_tot_turno) FILTER (WHERE ds_sit_tot_turno IS NOT NULL)),
                CAST([] AS VARCHAR[])) AS outcomes,
       count(DISTINCT ROW(nm_candidato)) AS names, count(*) AS records
FROM s_candidatos WHERE sq_candidato IS NOT NULL GROUP BY ALL
HAVING count(DISTINCT ROW(sg_partido)) > 1 OR count(DISTINCT ROW(ds_sit_tot_turno)) > 1
    OR count(DISTINCT ROW(nm_candidato)) > 1
"""

REPRESENTATION_BY_GENDER_RACE_SQL = LAYERS_SQL + """
SELECT r.ano_eleicao, r.ds_cargo, s.ds_genero, s.ds_cor_raca, count(*) AS candidates,
       count(*) FILTER (WHERE starts_with(r.ds_sit_tot_turno, 'ELEITO')) AS elected,
       count(*) FILTER (WHERE starts_with(r.ds_sit_tot_turno, 'ELEITO')) / count(*) AS elected_share
FROM reg r JOIN spine s USING (ano_eleicao, sq_candidato) GROUP BY ALL
"""

ASSET_CHANGE_BETWEEN_ELECTIONS_SQL = LAYERS_SQL + """
, people AS (
  SELECT nr_cpf_candidato,
         min(sq_candidato) FILTER (WHERE ano_eleicao = '2018') AS sq_2018,
         min(sq_candidato) FILTER (WHERE ano_eleicao = '2022') AS sq_2022
  FROM s_candidatos
  WHERE regexp_full_match(nr_cpf_candidato, '[0-9]{11}') AND sq_candidato IS NOT NULL
    AND ano_eleicao IN ('2018', '2022')
  GROUP BY nr_cpf_candidato
  HAVING count(DISTINCT sq_candidato) FILTER (WHERE ano_eleicao = '2018') = 1
     AND count(DISTINCT sq_candidato) FILTER (WHERE ano_eleicao = '2022') = 1),
a AS (
  SELECT ano_eleicao, sq_candidato,
         CASE WHEN abs(round(sum(CAST(vr_bem_candidato AS DECIMAL(38,10))), 2)) < 10000000000000
              THEN CAST(round(sum(CAST(vr_bem_candidato AS DECIMAL(38,10))), 2) AS DECIMAL(15,2))
         END AS total
  FROM s_bens_candidato GROUP BY ALL)
SELECT p.nr_cpf_candidato, p.sq_2018, p.sq_2022,
       coalesce(a1.total, CAST(0 AS DECIMAL(15,2))) AS assets_2018,
       coalesce(a2.total, CAST(0 AS DECIMAL(15,2))) AS assets_2022,
       CAST(coalesce(a2.total, 0) - coalesce(a1.total, 0) AS DECIMAL(16,2)) AS change
FROM people p
LEFT JOIN a a1 ON a1.ano_eleicao = '2018' AND a1.sq_candidato = p.sq_2018
LEFT JOIN a a2 ON a2.ano_eleicao = '2022' AND a2.sq_candidato = p.sq_2022
"""
