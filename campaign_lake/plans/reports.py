"""Reports over the wide table: cost per vote, races, outcomes and spending.

Each function takes (spark, export root), builds the wide table lazily from
the exports' silver rows and aggregates it.  No task sorts or holds a whole
office: ranks are taken over range partitions, and totals are joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from campaign_lake import spec
from campaign_lake.functions import pearson, ratio
from campaign_lake.operators.ranking import join_null_safe, tile, value_positions
from campaign_lake.plans.dimension import register_latest
from campaign_lake.plans.gold import gold_view
from campaign_lake.plans.layers_sql import LAYERS_SQL, half_up_ratio
from campaign_lake.plans.silver import silver_view
from campaign_lake.sources.workspace import cut_lineage, new_run_folder

EXPENSE = "total_vr_despesa_contratada"
ASSETS = "total_vr_bem_candidato"
VOTES = "total_qt_votos_nominais"
VALID = "total_qt_votos_nominais_validos"
RATIO = "custo_por_voto_reais"


def _stored(rows: DataFrame) -> DataFrame:
    """Rows of the wide table that are read more than once, stored so that they are computed once."""
    return cut_lineage(rows, new_run_folder(rows.sparkSession, "report-rows"))


def _spend_votes(g: DataFrame) -> list:
    return [F.count(F.lit(1)).alias("candidates"), F.sum(EXPENSE).alias("expenses"),
            F.sum(VOTES).alias("votes")]


def cost_per_vote_by_party_office(spark: SparkSession, root: str) -> DataFrame:
    """Candidates, expenses, votes and cost per vote per party, office and year."""
    g = gold_view(spark, root)
    out = g.groupBy("ano", "sg_partido", "ds_cargo").agg(*_spend_votes(g))
    return out.withColumn("cost_per_vote", ratio(F.col("expenses"), F.col("votes"), limit=None,
                                                 dtype="decimal(20,2)"))


def cost_per_vote_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Expenses and votes rolled up office -> state -> year, one row per level."""
    g = gold_view(spark, root)
    out = g.rollup("ano", "sg_uf", "ds_cargo").agg(
        *_spend_votes(g), F.grouping("ano").alias("_ga"), F.grouping("sg_uf").alias("_gu"),
        F.grouping("ds_cargo").alias("_gc"))
    out = out.filter(F.col("_ga") == 0)
    level = (F.lit(2) - F.col("_gu") - F.col("_gc")).cast("int")
    return out.select(level.alias("level"), "ano", "sg_uf", "ds_cargo", "candidates",
                      "expenses", "votes",
                      ratio(F.col("expenses"), F.col("votes"), limit=None,
                            dtype="decimal(20,2)").alias("cost_per_vote"))


def cost_per_vote_rank_in_office(spark: SparkSession, root: str) -> DataFrame:
    """Rank and percent rank of each cost per vote within its office and year."""
    office = ["ano", "ds_cargo"]
    g = _stored(gold_view(spark, root).filter(F.col(RATIO).isNotNull()).select(*office, "sq_candidato", RATIO))
    ranked = join_null_safe(g, value_positions(g, office, [RATIO]), [*office, RATIO])
    return ranked.select("ano", "sq_candidato", "ds_cargo", RATIO, (F.col("before") + 1).cast("int").alias("rank"),
                         F.when(F.col("total") > 1, F.col("before") / (F.col("total") - 1))
                         .otherwise(F.lit(0.0)).alias("pct_rank"))


def top3_votes_per_race(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The three most-voted candidates of every state, office and year.

    `row_number() <= k` is planned with a per-partition group limit before
    the shuffle, so each task sends at most k rows per race.
    """
    g = gold_view(spark, root)
    w = Window.partitionBy("ano", "sg_uf", "ds_cargo").orderBy(
        F.desc(VOTES), F.asc_nulls_last("sq_candidato"))
    out = g.withColumn("position", F.row_number().over(w).cast("int")).filter(F.col("position") <= k)
    return out.select("ano", "sg_uf", "ds_cargo", "position", "sq_candidato", "nm_candidato",
                      "sg_partido", VOTES)


def vote_share_in_race(spark: SparkSession, root: str) -> DataFrame:
    """Each candidate's share of the valid first-round votes of their race."""
    race = ["ano", "sg_uf", "ds_cargo"]
    g = _stored(gold_view(spark, root).select("ano", "sq_candidato", "sg_uf", "ds_cargo",
                                              F.col(VALID).alias("valid_votes")))
    out = join_null_safe(g, g.groupBy(*race).agg(F.sum("valid_votes").alias("race_valid")), race)
    return out.withColumn("share", F.when(F.col("race_valid") != 0,
                                          F.col("valid_votes") / F.col("race_valid")))


def outcome_spending_summary(spark: SparkSession, root: str) -> DataFrame:
    """Average spending, assets and votes by outcome per office and year."""
    g = gold_view(spark, root)
    reg = register_latest(spark, root).select(
        F.col("ano_eleicao").try_cast("int").alias("ano"), "sq_candidato",
        F.col("ds_sit_tot_turno").alias("outcome"))
    j = g.join(reg, on=["ano", "sq_candidato"], how="left")
    out = j.groupBy("ano", "ds_cargo", "outcome").agg(
        F.count(F.lit(1)).alias("candidates"), F.avg(F.col(EXPENSE).cast("double")).alias("avg_expense"),
        F.avg(F.col(ASSETS).cast("double")).alias("avg_assets"),
        F.avg(F.col(VOTES).cast("double")).alias("avg_votes"))
    return out.select("ano", "ds_cargo", "outcome",
                      F.startswith(F.col("outcome"), F.lit("ELEITO")).alias("elected"),
                      "candidates", "avg_expense", "avg_assets", "avg_votes")


def candidates_without_votes(spark: SparkSession, root: str) -> DataFrame:
    """Candidates who spent money but got no first-round votes."""
    g = gold_view(spark, root)
    return g.filter(F.col("sq_candidato").isNotNull() & (F.col(VOTES) == 0) & (F.col(EXPENSE) > 0)) \
        .select("ano", "sq_candidato", "nm_candidato", "sg_uf", "ds_cargo", EXPENSE)


def asset_deciles_by_office(spark: SparkSession, root: str) -> DataFrame:
    """Wealth decile of every candidate among the same office and year."""
    g = gold_view(spark, root).filter(F.col(ASSETS).isNotNull() & F.col("sq_candidato").isNotNull())
    placed = value_positions(g, ["ano", "ds_cargo"], [ASSETS, "sq_candidato"])
    return placed.select("ano", "sq_candidato", "ds_cargo", ASSETS,
                         tile(F.col("before"), F.col("total"), 10).alias("decile"))


def _pearson(x: str, y: str):
    return pearson(F.col(x), F.col(y))


def spend_vote_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson and Spearman correlation of spending and votes per office and year."""
    g = _stored(gold_view(spark, root).filter(F.col(EXPENSE).isNotNull()).select(
        "ano", "ds_cargo", F.col(EXPENSE).cast("double").alias("x"),
        F.col(VOTES).cast("double").alias("y")))
    grp = ["ano", "ds_cargo"]
    ranked = g
    for c in ("x", "y"):
        middle = (F.col("before") + (F.col("ties") + 1) / 2.0).alias(f"r{c}")
        ranked = join_null_safe(ranked, value_positions(g, grp, [c]).select(*grp, c, middle), [*grp, c])
    return ranked.groupBy(*grp).agg(
        F.count(F.lit(1)).alias("n"), _pearson("x", "y").alias("pearson"),
        _pearson("rx", "ry").alias("spearman"))


def spend_vote_elasticity(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares fit of ln(1 + votes) on ln(expense) per office and year."""
    g = gold_view(spark, root).filter((F.col(EXPENSE) > 0) & (F.col(VOTES) >= 0)).select(
        "ano", "ds_cargo", F.ln(F.col(EXPENSE).cast("double")).alias("x"),
        F.ln(F.lit(1.0) + F.col(VOTES).cast("double")).alias("y"))
    fit = g.groupBy("ano", "ds_cargo").agg(
        F.count(F.lit(1)).alias("n"), F.var_pop("x").alias("_vx"), F.var_pop("y").alias("_vy"),
        F.covar_pop("x", "y").alias("_c"), F.avg("x").alias("_mx"), F.avg("y").alias("_my"),
        pearson(F.col("x"), F.col("y")).alias("_r"))
    fit = fit.filter((F.col("n") >= 3) & (F.col("_vx") > 0))
    slope = F.try_divide(F.col("_c"), F.col("_vx"))
    return fit.select("ano", "ds_cargo", "n", slope.alias("slope"),
                      (F.col("_my") - slope * F.col("_mx")).alias("intercept"),
                      F.when(F.col("_vy") > 0, F.col("_r") * F.col("_r")).alias("r2"))


def gold_year_summary(spark: SparkSession, root: str) -> DataFrame:
    """One health line per year of the wide table."""
    g = gold_view(spark, root)
    return g.groupBy("ano").agg(
        F.count(F.lit(1)).alias("candidates"), F.sum(ASSETS).alias("assets"),
        F.sum(EXPENSE).alias("expenses"), F.sum(VOTES).alias("votes"),
        F.count_if(F.col(RATIO).isNull()).alias("null_ratios"),
        F.count_if(F.col(RATIO) == 0).alias("zero_ratios"),
        F.sum(RATIO).alias("ratio_sum"),
        F.count_distinct(F.struct("sg_uf", "ds_cargo")).alias("partitions"))


def cost_per_vote_trend(spark: SparkSession, root: str, first: int = 2018,
                        second: int = 2022) -> DataFrame:
    """Change of each party's cost per vote per office between two general elections.

    Per (party, office) present in both years: the year's total expenses over
    its total first-round votes (half-up to cents, NULL without votes) and
    the change from the first year to the second.
    """
    g = gold_view(spark, root, years=[first, second])
    per = g.groupBy("ano", "sg_partido", "ds_cargo").agg(*_spend_votes(g))
    per = per.withColumn("cost", ratio(F.col("expenses"), F.col("votes"), limit=None,
                                       dtype="decimal(20,2)"))
    wide = per.groupBy("sg_partido", "ds_cargo").agg(
        F.max(F.when(F.col("ano") == first, F.col("cost"))).alias(f"cost_{first}"),
        F.max(F.when(F.col("ano") == second, F.col("cost"))).alias(f"cost_{second}"),
        F.count_if(F.col("ano") == first).alias("_a"), F.count_if(F.col("ano") == second).alias("_b"))
    wide = wide.filter((F.col("_a") > 0) & (F.col("_b") > 0))
    return wide.select("sg_partido", "ds_cargo", f"cost_{first}", f"cost_{second}",
                       (F.col(f"cost_{second}") - F.col(f"cost_{first}")).cast("decimal(21,2)")
                       .alias("change"))


def incumbent_reelection_spending(spark: SparkSession, root: str) -> DataFrame:
    """Spending and cost per vote of candidates who held their office before, and of newcomers.

    People are followed from year to year by tax id; without one it is not
    known (NULL) whether a candidate held the office.
    """
    key = ["ano", "sq_candidato"]
    gold = gold_view(spark, root).filter("sq_candidato IS NOT NULL AND ds_cargo IS NOT NULL")
    gold = _stored(gold.select(*key, "ds_cargo", EXPENSE, VOTES))
    year = F.col("ano_eleicao").try_cast("int").alias("ano")
    people = (silver_view(spark, root, spec.CANDIDATES)
              .filter(F.col("nr_cpf_candidato").rlike("^[0-9]{11}$"))
              .select(year, "sq_candidato", "nr_cpf_candidato").distinct()
              .join(gold.select(*key, "ds_cargo"), key))
    winners = register_latest(spark, root).filter(F.startswith("ds_sit_tot_turno", F.lit("ELEITO")))
    first_won = people.join(winners.select(year, "sq_candidato"), key, "left_semi").groupBy(
        "nr_cpf_candidato", "ds_cargo").agg(F.min("ano").alias("_won"))
    held = people.join(first_won, ["nr_cpf_candidato", "ds_cargo"], "left").groupBy(*key).agg(
        F.max(F.coalesce(F.col("_won") < F.col("ano"), F.lit(False))).alias("held_before"))
    offices = gold.groupBy("ds_cargo").agg(F.min("ano").alias("_first"))
    later = gold.join(offices, "ds_cargo").filter("ano > _first").join(held, key, "left")
    out = later.groupBy("ano", "ds_cargo", "held_before").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.coalesce(F.sum(EXPENSE), F.lit(0)).cast("decimal(25,2)").alias("expenses"), F.sum(VOTES).alias("votes"))
    spent = F.col("expenses").cast("double")
    return out.withColumn("avg_expense", spent / F.col("candidates")).withColumn(
        "cost_per_vote", F.when(F.col("votes") > 0, spent / F.col("votes")))


# --- reference SQL over the raw exports (DuckDB), used by the tests ---------

COST_PER_VOTE_BY_PARTY_OFFICE_SQL = LAYERS_SQL + f"""
SELECT ano, sg_partido, ds_cargo, count(*) AS candidates,
       CAST(sum(total_vr_despesa_contratada) AS DECIMAL(25,2)) AS expenses,
       CAST(sum(total_qt_votos_nominais) AS BIGINT) AS votes,
       {half_up_ratio('sum(total_vr_despesa_contratada)', 'sum(total_qt_votos_nominais)')} AS cost_per_vote
FROM gold GROUP BY ano, sg_partido, ds_cargo
"""

COST_PER_VOTE_ROLLUP_SQL = LAYERS_SQL + f"""
SELECT CAST(2 - grouping(sg_uf) - grouping(ds_cargo) AS INTEGER) AS level, ano, sg_uf, ds_cargo,
       count(*) AS candidates,
       CAST(sum(total_vr_despesa_contratada) AS DECIMAL(25,2)) AS expenses,
       CAST(sum(total_qt_votos_nominais) AS BIGINT) AS votes,
       {half_up_ratio('sum(total_vr_despesa_contratada)', 'sum(total_qt_votos_nominais)')} AS cost_per_vote
FROM gold GROUP BY GROUPING SETS ((ano, sg_uf, ds_cargo), (ano, sg_uf), (ano))
"""

COST_PER_VOTE_RANK_IN_OFFICE_SQL = LAYERS_SQL + """
SELECT ano, sq_candidato, ds_cargo, custo_por_voto_reais,
       CAST(rank() OVER w AS INTEGER) AS rank,
       CASE WHEN count(*) OVER (PARTITION BY ano, ds_cargo) > 1
            THEN (rank() OVER w - 1) / (count(*) OVER (PARTITION BY ano, ds_cargo) - 1)
            ELSE 0.0 END AS pct_rank
FROM gold WHERE custo_por_voto_reais IS NOT NULL
WINDOW w AS (PARTITION BY ano, ds_cargo ORDER BY custo_por_voto_reais)
"""

TOP3_VOTES_PER_RACE_SQL = LAYERS_SQL + """
SELECT ano, sg_uf, ds_cargo, position, sq_candidato, nm_candidato, sg_partido,
       total_qt_votos_nominais
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY ano, sg_uf, ds_cargo
          ORDER BY total_qt_votos_nominais DESC, sq_candidato ASC NULLS LAST) AS INTEGER) AS position
      FROM gold) WHERE position <= 3
"""

VOTE_SHARE_IN_RACE_SQL = LAYERS_SQL + """
SELECT ano, sq_candidato, sg_uf, ds_cargo, total_qt_votos_nominais_validos AS valid_votes,
       CAST(sum(total_qt_votos_nominais_validos) OVER (PARTITION BY ano, sg_uf, ds_cargo) AS BIGINT)
         AS race_valid,
       CASE WHEN sum(total_qt_votos_nominais_validos) OVER (PARTITION BY ano, sg_uf, ds_cargo) <> 0
            THEN total_qt_votos_nominais_validos
                 / sum(total_qt_votos_nominais_validos) OVER (PARTITION BY ano, sg_uf, ds_cargo)
       END AS share
FROM gold
"""

CANDIDATES_WITHOUT_VOTES_SQL = LAYERS_SQL + """
SELECT ano, sq_candidato, nm_candidato, sg_uf, ds_cargo, total_vr_despesa_contratada
FROM gold WHERE sq_candidato IS NOT NULL AND total_qt_votos_nominais = 0
  AND total_vr_despesa_contratada > 0
"""

ASSET_DECILES_BY_OFFICE_SQL = LAYERS_SQL + """
SELECT ano, sq_candidato, ds_cargo, total_vr_bem_candidato,
       CAST(ntile(10) OVER (PARTITION BY ano, ds_cargo
                            ORDER BY total_vr_bem_candidato, sq_candidato) AS INTEGER) AS decile
FROM gold WHERE total_vr_bem_candidato IS NOT NULL AND sq_candidato IS NOT NULL
"""

GOLD_YEAR_SUMMARY_SQL = LAYERS_SQL + """
SELECT ano, count(*) AS candidates,
       CAST(sum(total_vr_bem_candidato) AS DECIMAL(25,2)) AS assets,
       CAST(sum(total_vr_despesa_contratada) AS DECIMAL(25,2)) AS expenses,
       CAST(sum(total_qt_votos_nominais) AS BIGINT) AS votes,
       count(*) FILTER (WHERE custo_por_voto_reais IS NULL) AS null_ratios,
       count(*) FILTER (WHERE custo_por_voto_reais = 0) AS zero_ratios,
       CAST(sum(custo_por_voto_reais) AS DECIMAL(20,2)) AS ratio_sum,
       count(DISTINCT (sg_uf, ds_cargo)) AS partitions
FROM gold GROUP BY ano
"""

OUTCOME_SPENDING_SUMMARY_SQL = LAYERS_SQL + """
SELECT g.ano, g.ds_cargo, r.ds_sit_tot_turno AS outcome,
       starts_with(r.ds_sit_tot_turno, 'ELEITO') AS elected, count(*) AS candidates,
       avg(CAST(g.total_vr_despesa_contratada AS DOUBLE)) AS avg_expense,
       avg(CAST(g.total_vr_bem_candidato AS DOUBLE)) AS avg_assets,
       avg(CAST(g.total_qt_votos_nominais AS DOUBLE)) AS avg_votes
FROM gold g LEFT JOIN reg r
  ON CAST(r.ano_eleicao AS INTEGER) = g.ano AND r.sq_candidato = g.sq_candidato
GROUP BY ALL
"""

SPEND_VOTE_CORRELATION_SQL = LAYERS_SQL + """
, x AS (
  SELECT ano, ds_cargo, CAST(total_vr_despesa_contratada AS DOUBLE) AS x,
         CAST(total_qt_votos_nominais AS DOUBLE) AS y
  FROM gold WHERE total_vr_despesa_contratada IS NOT NULL),
r AS (
  SELECT *, rank() OVER (PARTITION BY ano, ds_cargo ORDER BY x)
              + (count(*) OVER (PARTITION BY ano, ds_cargo, x) - 1) / 2.0 AS rx,
            rank() OVER (PARTITION BY ano, ds_cargo ORDER BY y)
              + (count(*) OVER (PARTITION BY ano, ds_cargo, y) - 1) / 2.0 AS ry
  FROM x)
SELECT ano, ds_cargo, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0
            THEN covar_pop(x, y) / sqrt(var_pop(x) * var_pop(y)) END AS pearson,
       CASE WHEN count(*) >= 2 AND var_pop(rx) > 0 AND var_pop(ry) > 0
            THEN covar_pop(rx, ry) / sqrt(var_pop(rx) * var_pop(ry)) END AS spearman
FROM r GROUP BY ano, ds_cargo
"""

SPEND_VOTE_ELASTICITY_SQL = LAYERS_SQL + """
, x AS (
  SELECT ano, ds_cargo, ln(CAST(total_vr_despesa_contratada AS DOUBLE)) AS x,
         ln(1 + CAST(total_qt_votos_nominais AS DOUBLE)) AS y
  FROM gold WHERE total_vr_despesa_contratada > 0 AND total_qt_votos_nominais >= 0)
SELECT ano, ds_cargo, count(*) AS n, covar_pop(x, y) / var_pop(x) AS slope,
       avg(y) - covar_pop(x, y) / var_pop(x) * avg(x) AS intercept,
       CASE WHEN var_pop(y) > 0 THEN power(covar_pop(x, y) / sqrt(var_pop(x) * var_pop(y)), 2) END AS r2
FROM x GROUP BY ano, ds_cargo HAVING count(*) >= 3 AND var_pop(x) > 0
"""

COST_PER_VOTE_TREND_SQL = LAYERS_SQL + f"""
, per AS (
  SELECT ano, sg_partido, ds_cargo,
         {half_up_ratio('sum(total_vr_despesa_contratada)', 'sum(total_qt_votos_nominais)')} AS cost
  FROM gold WHERE ano IN (2018, 2022) GROUP BY ano, sg_partido, ds_cargo)
SELECT sg_partido, ds_cargo, max(cost) FILTER (WHERE ano = 2018) AS cost_2018,
       max(cost) FILTER (WHERE ano = 2022) AS cost_2022,
       CAST(max(cost) FILTER (WHERE ano = 2022) - max(cost) FILTER (WHERE ano = 2018) AS DECIMAL(21,2))
         AS change
FROM per GROUP BY sg_partido, ds_cargo
HAVING count(*) FILTER (WHERE ano = 2018) > 0 AND count(*) FILTER (WHERE ano = 2022) > 0
"""

INCUMBENT_REELECTION_SPENDING_SQL = LAYERS_SQL + """
, g AS (SELECT * FROM gold WHERE sq_candidato IS NOT NULL AND ds_cargo IS NOT NULL),
p AS (
  SELECT DISTINCT g.ano, g.sq_candidato, g.ds_cargo, s.nr_cpf_candidato AS cpf
  FROM g JOIN s_candidatos s ON CAST(s.ano_eleicao AS INTEGER) = g.ano AND s.sq_candidato = g.sq_candidato
  WHERE regexp_full_match(s.nr_cpf_candidato, '[0-9]{11}')),
won AS (
  SELECT p.* FROM p JOIN reg r ON CAST(r.ano_eleicao AS INTEGER) = p.ano AND r.sq_candidato = p.sq_candidato
  WHERE starts_with(r.ds_sit_tot_turno, 'ELEITO')),
h AS (
  SELECT g.*, CASE WHEN EXISTS (SELECT 1 FROM p WHERE p.ano = g.ano AND p.sq_candidato = g.sq_candidato)
    THEN EXISTS (SELECT 1 FROM p JOIN won w ON w.cpf = p.cpf AND w.ds_cargo = p.ds_cargo AND w.ano < p.ano
                 WHERE p.ano = g.ano AND p.sq_candidato = g.sq_candidato) END AS held_before
  FROM g WHERE EXISTS (SELECT 1 FROM g e WHERE e.ds_cargo = g.ds_cargo AND e.ano < g.ano))
SELECT ano, ds_cargo, held_before, count(*) AS candidates,
       CAST(coalesce(sum(total_vr_despesa_contratada), 0) AS DECIMAL(25,2)) AS expenses,
       CAST(sum(total_qt_votos_nominais) AS BIGINT) AS votes,
       CAST(coalesce(sum(total_vr_despesa_contratada), 0) AS DOUBLE) / count(*) AS avg_expense,
       CASE WHEN sum(total_qt_votos_nominais) > 0 THEN CAST(coalesce(sum(total_vr_despesa_contratada), 0) AS DOUBLE)
            / sum(total_qt_votos_nominais) END AS cost_per_vote
FROM h GROUP BY ano, ds_cargo, held_before
"""
