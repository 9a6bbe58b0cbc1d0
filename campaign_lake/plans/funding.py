"""Campaign receipts against candidates and votes.

Receipts name their candidate but hold no key, so they reach only candidates
whose name is unique in the year.  They are added up per name before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from campaign_lake import spec
from campaign_lake.functions import exact_sum, money, share
from campaign_lake.operators.wide import join_by_name, join_spine
from campaign_lake.plans.core import build_lake, candidate_spine
from campaign_lake.plans.gold import gold_view, read_gold_table
from campaign_lake.plans.layers_sql import LAYERS_SQL
from campaign_lake.plans.silver import silver_view
from campaign_lake.sources.workspace import new_run_folder

Y, K, N = spec.YEAR, spec.KEY, spec.NAME
SPECIAL_FUND, PARTY_FUND = "FUNDO ESPECIAL", "FUNDO PARTIDARIO"


def gold_with_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Build and write the wide table with each candidate's receipts as a further total."""
    base = new_run_folder(spark, "gold-receipts")
    build_lake(spark, root, f"{base}/lake", f"{base}/gold", facts=(*spec.FACTS, (spec.RECEIPTS, spec.MONEY_PREFIX)))
    return read_gold_table(spark, f"{base}/gold")


def receipts_vs_votes_by_donor_type(spark: SparkSession, root: str) -> DataFrame:
    """Votes per real received, by source: special campaign fund, party fund or other.

    A candidate's votes are split among the sources in proportion to the
    receipts from each.
    """
    receipts = silver_view(spark, root, spec.RECEIPTS).filter("vr_receita > 0")
    fund = F.col("ds_fonte_receita")
    kind = F.when(fund == SPECIAL_FUND, "special").when(fund == PARTY_FUND, "party").otherwise("other")
    amount = F.col("vr_receita")
    per_name = receipts.filter(F.col(N).isNotNull()).groupBy(F.col(Y).try_cast("int").alias("ano"), N).agg(
        exact_sum(amount).alias("_all"),
        *[exact_sum(F.when(kind == k, amount)).alias(k) for k in ("special", "party", "other")])
    matched = join_by_name(gold_view(spark, root), per_name, by=("ano",), carry=("total_qt_votos_nominais",))
    parts = matched.unpivot(["ano", "total_qt_votos_nominais", "_all"], ["special", "party", "other"],
                            "source", "_part").filter("_part IS NOT NULL")
    votes = F.sum(F.col("total_qt_votos_nominais") * share(F.col("_part"), F.col("_all")))
    out = parts.groupBy("ano", "source").agg(F.count(F.lit(1)).alias("candidates"),
                                             F.try_sum("_part").alias("_sum"), votes.alias("votes"))
    return out.select("ano", "source", "candidates",
                      money(F.col("_sum"), dtype="decimal(25,2)", limit=10**23).alias("receipts"), "votes",
                      share(F.col("votes"), F.col("_sum")).alias("votes_per_real"))


def public_fund_by_gender_race(spark: SparkSession, root: str) -> DataFrame:
    """Each party's public money by gender and race, beside these groups' share of its candidates."""
    public = silver_view(spark, root, spec.RECEIPTS).filter(
        F.col("ds_fonte_receita").isin(SPECIAL_FUND, PARTY_FUND) & F.col(N).isNotNull())
    totals = public.groupBy(Y, N).agg(exact_sum(F.col("vr_receita")).alias("_money"))
    spine = join_spine(candidate_spine(spark, root), [totals]).filter(F.col(K).isNotNull())
    groups = spine.groupBy(Y, "sg_partido", "ds_genero", "ds_cor_raca").agg(
        F.count(F.lit(1)).alias("candidates"), F.coalesce(F.try_sum("_money"), F.lit(0)).alias("_money"))
    party = Window.partitionBy(Y, "sg_partido")
    return groups.select(
        Y, "sg_partido", "ds_genero", "ds_cor_raca", "candidates",
        share(F.col("candidates"), F.sum("candidates").over(party)).alias("candidate_share"),
        money(F.col("_money"), dtype="decimal(25,2)", limit=10**23).alias("public_money"),
        share(F.col("_money"), F.sum("_money").over(party)).alias("money_share"))


# --- reference SQL over the raw exports (DuckDB), used by the tests ---------

_MATCHED = """
, single AS (
  SELECT ano_eleicao, nm_candidato, min(sq_candidato) AS sq_candidato FROM spine
  WHERE nm_candidato IS NOT NULL GROUP BY ALL HAVING count(*) = 1),
matched AS (
  SELECT s.sq_candidato, r.*, CAST(r.vr_receita AS DECIMAL(38,10)) AS v
  FROM s_receitas r JOIN single s USING (ano_eleicao, nm_candidato) WHERE s.sq_candidato IS NOT NULL)
"""

GOLD_WITH_RECEIPTS_SQL = LAYERS_SQL + _MATCHED + """
, r AS (SELECT CAST(ano_eleicao AS INTEGER) AS ano, sq_candidato, sum(v) AS t FROM matched GROUP BY ALL)
SELECT g.* EXCLUDE (custo_por_voto_reais), CAST(round(coalesce(r.t, 0), 2) AS DECIMAL(15,2)) AS total_vr_receita,
       g.custo_por_voto_reais
FROM gold g LEFT JOIN r ON r.ano = g.ano AND r.sq_candidato = g.sq_candidato
"""

RECEIPTS_VS_VOTES_BY_DONOR_TYPE_SQL = LAYERS_SQL + _MATCHED + """
, m AS (
  SELECT CAST(ano_eleicao AS INTEGER) AS ano, sq_candidato, v,
         CASE ds_fonte_receita WHEN 'FUNDO ESPECIAL' THEN 'special' WHEN 'FUNDO PARTIDARIO' THEN 'party'
              ELSE 'other' END AS source
  FROM matched WHERE vr_receita > 0),
p AS (SELECT ano, sq_candidato, source, sum(v) AS part FROM m GROUP BY ALL),
a AS (SELECT ano, sq_candidato, sum(v) AS whole FROM m GROUP BY ALL)
SELECT ano, source, count(*) AS candidates, CAST(round(sum(part), 2) AS DECIMAL(25,2)) AS receipts,
       sum(total_qt_votos_nominais * CAST(part AS DOUBLE) / CAST(whole AS DOUBLE)) AS votes,
       sum(total_qt_votos_nominais * CAST(part AS DOUBLE) / CAST(whole AS DOUBLE)) / CAST(sum(part) AS DOUBLE)
         AS votes_per_real
FROM p JOIN a USING (ano, sq_candidato) JOIN gold USING (ano, sq_candidato) GROUP BY ano, source
"""

PUBLIC_FUND_BY_GENDER_RACE_SQL = LAYERS_SQL + _MATCHED + """
, m AS (SELECT ano_eleicao, sq_candidato, sum(v) AS t FROM matched
        WHERE ds_fonte_receita IN ('FUNDO ESPECIAL', 'FUNDO PARTIDARIO') GROUP BY ALL),
g AS (
  SELECT s.ano_eleicao, sg_partido, ds_genero, ds_cor_raca, count(*) AS n, coalesce(sum(t), 0) AS t
  FROM spine s LEFT JOIN m ON m.ano_eleicao = s.ano_eleicao AND m.sq_candidato = s.sq_candidato
  WHERE s.sq_candidato IS NOT NULL GROUP BY ALL)
SELECT ano_eleicao, sg_partido, ds_genero, ds_cor_raca, n AS candidates,
       n / sum(n) OVER w AS candidate_share, CAST(round(t, 2) AS DECIMAL(25,2)) AS public_money,
       CASE WHEN sum(t) OVER w <> 0 THEN CAST(t AS DOUBLE) / CAST(sum(t) OVER w AS DOUBLE) END AS money_share
FROM g WINDOW w AS (PARTITION BY ano_eleicao, sg_partido)
"""
