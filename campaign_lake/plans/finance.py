"""Reports on receipts and contracted expenses.

Amounts are added up as exact decimals and rounded half-up to cents only at
the end.  Large groups (a print shop with a twentieth of all expense rows, a
party directorate donating a twelfth of all receipts) are aggregated with
partial aggregation before any shuffle; per-group statistics are joined back
as small tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from campaign_lake import spec
from campaign_lake.functions import exact_sum, exact_total, export_time, money, sum_of_sums
from campaign_lake.operators.ranking import join_null_safe
from campaign_lake.plans.core import candidate_spine, expenses_by_candidate
from campaign_lake.plans.dimension import receipts_by_candidate_name, unique_names
from campaign_lake.plans.layers_sql import LAYERS_SQL, exact_money
from campaign_lake.plans.silver import silver_view
from campaign_lake.sources.workspace import cut_lineage, new_run_folder

Y, K, N = spec.YEAR, spec.KEY, spec.NAME
BIG = "decimal(25,2)"
BIG_LIMIT = 10**23


def _cents(total, present=None, fill=True):
    return money(total, present=present, fill=fill and present is not None, dtype=BIG, limit=BIG_LIMIT)


def expenses_per_candidate(spark: SparkSession, root: str, by: str, condition: str = "true") -> DataFrame:
    """Contracted expenses per year, candidate and `by`: exact total `_t`, amounts `_n` and rows `_rows`.

    Joined instead of the export's rows, so a candidate with many of them
    makes no join key heavy.
    """
    v = F.col("vr_despesa_contratada")
    return silver_view(spark, root, spec.EXPENSES).filter(condition).groupBy(Y, K, by).agg(
        exact_sum(v).alias("_t"), F.count(v).alias("_n"), F.count(F.lit(1)).alias("_rows"))


PAID_SUPPLIER = "nr_cpf_cnpj_fornecedor IS NOT NULL AND vr_despesa_contratada IS NOT NULL"


def expense_category_by_party(spark: SparkSession, root: str) -> DataFrame:
    """Each party's contracted expenses by category and year, with the category share."""
    exp = expenses_per_candidate(spark, root, "ds_origem_despesa")
    party = candidate_spine(spark, root).filter(F.col(K).isNotNull()).select(
        Y, K, F.col("sg_partido").alias("party"))
    j = exp.join(party, on=[Y, K], how="left")
    agg = j.groupBy(Y, "party", "ds_origem_despesa").agg(
        sum_of_sums(F.col("_t"), F.col("_n")).alias("_t"), F.sum("_n").alias("_n"), F.sum("_rows").alias("rows"))
    whole = F.sum(F.coalesce(F.col("_t"), F.lit(0))).over(Window.partitionBy(Y, "party"))
    return agg.select(Y, "party", "ds_origem_despesa", _cents(F.col("_t"), F.col("_n")).alias("amount"),
                      "rows",
                      F.when(whole != 0, F.coalesce(F.col("_t"), F.lit(0)).cast("double")
                             / whole.cast("double")).alias("share"))


def receipts_expenses_balance(spark: SparkSession, root: str) -> DataFrame:
    """Receipts minus contracted expenses per candidate; overspent campaigns flagged."""
    rec = receipts_by_candidate_name(spark, root)
    exp = expenses_by_candidate(spark, root).filter(F.col(K).isNotNull()).select(
        Y, K, "total_vr_despesa_contratada")
    j = rec.join(exp, on=[Y, K], how="left")
    e = F.coalesce(F.col("total_vr_despesa_contratada"), F.lit(0).cast("decimal(15,2)"))
    bal = (F.col("total_vr_receita") - e).cast("decimal(16,2)")
    return j.select(Y, K, F.col("total_vr_receita").alias("receipts"), e.alias("expenses"),
                    bal.alias("balance"), (bal < 0).alias("overspent"))


def self_funding_share(spark: SparkSession, root: str,
                       own_origin: str = "Recursos próprios") -> DataFrame:
    """Share of each matched candidate's receipts that came from their own resources."""
    names = unique_names(candidate_spine(spark, root))
    rec = silver_view(spark, root, spec.RECEIPTS).filter(F.col("vr_receita").isNotNull())
    v = F.col("vr_receita")
    per = rec.groupBy(Y, N).agg(
        exact_total(F.when(F.col("ds_origem_receita") == own_origin, v)).alias("_own"),
        exact_sum(v).alias("_total"))
    j = names.join(per, on=[Y, N], how="inner")
    own = F.col("_own")
    return j.select(Y, K, money(own).alias("own"), money(F.col("_total")).alias("total"),
                    F.when(F.col("_total") != 0,
                           own.cast("double") / F.col("_total").cast("double")).alias("share"))


def public_fund_share_by_party(spark: SparkSession, root: str) -> DataFrame:
    """Receipts per party and year from the special campaign fund and the party fund."""
    rec = silver_view(spark, root, spec.RECEIPTS)
    v = F.col("vr_receita")
    src = F.col("ds_fonte_receita")
    agg = rec.groupBy(Y, "sg_partido").agg(
        exact_total(v).alias("_t"), exact_total(F.when(src == "FUNDO ESPECIAL", v)).alias("_s"),
        exact_total(F.when(src == "FUNDO PARTIDARIO", v)).alias("_p"))
    t, s = F.col("_t"), F.col("_s")
    return agg.select(Y, "sg_partido", _cents(t).alias("total"), _cents(s).alias("special"),
                      _cents(F.col("_p")).alias("party_fund"),
                      F.when(t != 0, s.cast("double") / t.cast("double")).alias("special_share"))


def _top_per_year(df: DataFrame, k: int, order, id_col: str) -> DataFrame:
    w = Window.partitionBy(Y).orderBy(order, F.asc(id_col))
    return df.withColumn("position", F.row_number().over(w).cast("int")).filter(
        F.col("position") <= k)


def top_donors(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The twenty largest donors of each year, with how many candidates they funded."""
    rec = silver_view(spark, root, spec.RECEIPTS).filter(
        F.col("nr_cpf_cnpj_doador").isNotNull() & F.col("vr_receita").isNotNull())
    v = F.col("vr_receita")
    agg = rec.groupBy(Y, F.col("nr_cpf_cnpj_doador").alias("donor_id")).agg(
        exact_sum(v).alias("_t"), F.count(F.lit(1)).alias("receipts"),
        F.count_distinct(N).alias("candidates"), F.min("nm_doador").alias("donor_name"))
    top = _top_per_year(agg, k, F.desc("_t"), "donor_id")
    return top.select(Y, "position", "donor_id", "donor_name", _cents(F.col("_t")).alias("amount"),
                      "receipts", "candidates")


def top_suppliers(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The twenty suppliers paid most per year, with candidates and parties served."""
    exp = expenses_per_candidate(spark, root, "nr_cpf_cnpj_fornecedor", PAID_SUPPLIER)
    party = candidate_spine(spark, root).filter(F.col(K).isNotNull()).select(
        Y, K, F.col("sg_partido").alias("_party"))
    j = exp.join(party, on=[Y, K], how="left")
    agg = j.groupBy(Y, F.col("nr_cpf_cnpj_fornecedor").alias("supplier_id")).agg(
        sum_of_sums(F.col("_t"), F.col("_n")).alias("_t"), F.sum("_rows").alias("rows"),
        F.count_distinct(K).alias("candidates"), F.count_distinct("_party").alias("parties"))
    top = _top_per_year(agg, k, F.desc("_t"), "supplier_id")
    return top.select(Y, "position", "supplier_id", _cents(F.col("_t")).alias("amount"), "rows",
                      "candidates", "parties")


def expense_outliers(spark: SparkSession, root: str, sigmas: float = 3.0) -> DataFrame:
    """Contracted expenses more than three standard deviations above their category mean.

    The statistics are one row per (year, category); joining them back is a
    broadcast when that table is under the session's broadcast threshold.
    """
    exp = silver_view(spark, root, spec.EXPENSES).filter(F.col("vr_despesa_contratada").isNotNull())
    grp = [Y, "ds_origem_despesa"]
    stats = exp.groupBy(*grp).agg(F.avg("vr_despesa_contratada").alias("_m"),
                                  F.stddev_pop("vr_despesa_contratada").alias("_s"))
    stats = stats.select(F.col(Y).alias("_y"), F.col("ds_origem_despesa").alias("_c"), "_m", "_s")
    same = exp[Y].eqNullSafe(F.col("_y")) & exp["ds_origem_despesa"].eqNullSafe(F.col("_c"))
    j = exp.join(stats, on=same, how="inner")
    v = F.col("vr_despesa_contratada")
    out = j.filter((F.col("_s") > 0) & (v > F.col("_m") + F.lit(sigmas) * F.col("_s")))
    return out.select(Y, "ds_origem_despesa", K, "nr_cpf_cnpj_fornecedor", v,
                      ((v - F.col("_m")) / F.col("_s")).alias("z"))


def receipts_by_export_batch(spark: SparkSession, root: str) -> DataFrame:
    """Receipts per export batch: late rectified batches and how far back they reach."""
    rec = silver_view(spark, root, spec.RECEIPTS).withColumn(
        "batch", export_time(F.col("dt_geracao"), F.col("hh_geracao")))
    v = F.col("vr_receita")
    agg = rec.groupBy(Y, "batch").agg(
        F.count(F.lit(1)).alias("rows"), exact_sum(v).alias("_t"), F.count(v).alias("_n"),
        F.min("dt_receita").alias("first_date"), F.max("dt_receita").alias("last_date"))
    first = F.min("batch").over(Window.partitionBy(Y))
    return agg.select(Y, "batch", "rows", _cents(F.col("_t"), F.col("_n"), fill=False).alias("amount"),
                      "first_date", "last_date", (F.col("batch") > first).alias("late"))


def daily_receipts(rec: DataFrame) -> DataFrame:
    """Exact receipt totals per (year, party, day), days with a date and an amount."""
    rec = rec.filter(F.col("dt_receita").isNotNull() & F.col("vr_receita").isNotNull())
    return rec.groupBy(Y, "sg_partido", "dt_receita").agg(
        exact_sum(F.col("vr_receita")).alias("_t"), F.count(F.lit(1)).alias("rows"))


def daily_receipts_cumulative(spark: SparkSession, root: str) -> DataFrame:
    """Daily receipts per party with the running total through the campaign.

    Rows are first reduced to one per party and day, so the running window
    sorts days, not receipts.
    """
    day = daily_receipts(silver_view(spark, root, spec.RECEIPTS))
    w = Window.partitionBy(Y, "sg_partido").orderBy("dt_receita").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return day.select(Y, "sg_partido", "dt_receita", _cents(F.col("_t")).alias("amount"),
                      _cents(F.sum("_t").over(w)).alias("running"), "rows")


def supplier_concentration_by_state(spark: SparkSession, root: str, top: int = 5) -> DataFrame:
    """How concentrated each state's contracted expenses are among suppliers, per year.

    The state is the candidate's (from the spine; unmatched rows form the
    NULL state).  Per (year, state): total amount, number of suppliers, the
    share of the `top` largest suppliers and the Herfindahl index of
    supplier shares.  Supplier totals are aggregated first, so the large
    print shop is one row per state before any window.
    """
    exp = expenses_per_candidate(spark, root, "nr_cpf_cnpj_fornecedor", PAID_SUPPLIER)
    state = candidate_spine(spark, root).filter(F.col(K).isNotNull()).select(Y, K, "sg_uf")
    j = exp.join(state, on=[Y, K], how="left")
    per = j.groupBy(Y, "sg_uf", "nr_cpf_cnpj_fornecedor").agg(
        sum_of_sums(F.col("_t"), F.col("_n")).alias("_t"))
    per = cut_lineage(per, new_run_folder(spark, "suppliers-by-state"))
    # As a filtered rank, only each task's own largest suppliers are shuffled.
    w = Window.partitionBy(Y, "sg_uf").orderBy(F.desc("_t"), F.asc("nr_cpf_cnpj_fornecedor"))
    largest = per.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= top).groupBy(Y, "sg_uf").agg(
        F.sum("_t").alias("_top"))
    sums = per.groupBy(Y, "sg_uf").agg(
        F.sum("_t").alias("_total"), F.count(F.lit(1)).alias("suppliers"),
        F.sum(F.col("_t").cast("double") * F.col("_t").cast("double")).alias("_sq"))
    agg = join_null_safe(sums, largest, [Y, "sg_uf"])
    total = F.col("_total").cast("double")
    return agg.select(Y, "sg_uf", _cents(F.col("_total")).alias("amount"), "suppliers",
                      F.when(total != 0, F.col("_top").cast("double") / total).alias("top_share"),
                      F.when(total != 0, F.col("_sq") / (total * total)).alias("hhi"))


# --- reference SQL over the raw exports (DuckDB), used by the tests ---------

_EXACT_RECEIPT = "CAST(vr_receita AS DECIMAL(38,10))"
_EXACT_EXPENSE = "CAST(vr_despesa_contratada AS DECIMAL(38,10))"

PUBLIC_FUND_SHARE_BY_PARTY_SQL = LAYERS_SQL + f"""
SELECT ano_eleicao, sg_partido,
       {exact_money(f'coalesce(sum({_EXACT_RECEIPT}), 0)')} AS total,
       {exact_money(f"coalesce(sum({_EXACT_RECEIPT}) FILTER (WHERE ds_fonte_receita = 'FUNDO ESPECIAL'), 0)")} AS special,
       {exact_money(f"coalesce(sum({_EXACT_RECEIPT}) FILTER (WHERE ds_fonte_receita = 'FUNDO PARTIDARIO'), 0)")} AS party_fund,
       CASE WHEN coalesce(sum({_EXACT_RECEIPT}), 0) <> 0 THEN
         CAST(coalesce(sum({_EXACT_RECEIPT}) FILTER (WHERE ds_fonte_receita = 'FUNDO ESPECIAL'), 0) AS DOUBLE)
         / CAST(sum({_EXACT_RECEIPT}) AS DOUBLE) END AS special_share
FROM s_receitas GROUP BY ano_eleicao, sg_partido
"""

TOP_DONORS_SQL = LAYERS_SQL + f"""
SELECT ano_eleicao, position, donor_id, donor_name, {exact_money('t')} AS amount, receipts,
       candidates
FROM (SELECT ano_eleicao, nr_cpf_cnpj_doador AS donor_id, sum({_EXACT_RECEIPT}) AS t,
             count(*) AS receipts, count(DISTINCT nm_candidato) AS candidates,
             min(nm_doador) AS donor_name,
             CAST(row_number() OVER (PARTITION BY ano_eleicao
                  ORDER BY sum({_EXACT_RECEIPT}) DESC, nr_cpf_cnpj_doador ASC) AS INTEGER) AS position
      FROM s_receitas WHERE nr_cpf_cnpj_doador IS NOT NULL AND vr_receita IS NOT NULL
      GROUP BY ano_eleicao, nr_cpf_cnpj_doador)
WHERE position <= 20
"""

DAILY_RECEIPTS_CUMULATIVE_SQL = LAYERS_SQL + f"""
SELECT ano_eleicao, sg_partido, dt_receita, {exact_money('t')} AS amount,
       {exact_money('sum(t) OVER (PARTITION BY ano_eleicao, sg_partido ORDER BY dt_receita)')} AS running,
       rows
FROM (SELECT ano_eleicao, sg_partido, dt_receita, sum({_EXACT_RECEIPT}) AS t, count(*) AS rows
      FROM s_receitas WHERE dt_receita IS NOT NULL AND vr_receita IS NOT NULL
      GROUP BY ano_eleicao, sg_partido, dt_receita)
"""

RECEIPTS_BY_EXPORT_BATCH_SQL = LAYERS_SQL + f"""
SELECT ano_eleicao, batch, rows, amount, first_date, last_date,
       batch > min(batch) OVER (PARTITION BY ano_eleicao) AS late
FROM (SELECT ano_eleicao, try_strptime(dt_geracao || ' ' || hh_geracao, '%d/%m/%Y %H:%M:%S') AS batch,
             count(*) AS rows, {exact_money(f'sum({_EXACT_RECEIPT})')} AS amount,
             min(dt_receita) AS first_date, max(dt_receita) AS last_date
      FROM s_receitas GROUP BY ALL)
"""

EXPENSE_OUTLIERS_SQL = LAYERS_SQL + """
SELECT e.ano_eleicao, e.ds_origem_despesa, e.sq_candidato, e.nr_cpf_cnpj_fornecedor,
       e.vr_despesa_contratada, (e.vr_despesa_contratada - s.m) / s.s AS z
FROM s_prestacao_contas e
JOIN (SELECT ano_eleicao, ds_origem_despesa, avg(vr_despesa_contratada) AS m,
             stddev_pop(vr_despesa_contratada) AS s
      FROM s_prestacao_contas WHERE vr_despesa_contratada IS NOT NULL GROUP BY ALL) s
  ON e.ano_eleicao IS NOT DISTINCT FROM s.ano_eleicao
 AND e.ds_origem_despesa IS NOT DISTINCT FROM s.ds_origem_despesa
WHERE e.vr_despesa_contratada IS NOT NULL AND s.s > 0 AND e.vr_despesa_contratada > s.m + 3 * s.s
"""

EXPENSE_CATEGORY_BY_PARTY_SQL = LAYERS_SQL + f"""
, sp AS (
  SELECT ano_eleicao, sq_candidato, sg_partido FROM (
    SELECT *, row_number() OVER (PARTITION BY ano_eleicao, sq_candidato ORDER BY
      nm_candidato NULLS FIRST, sg_uf NULLS FIRST, sg_partido NULLS FIRST,
      ds_cargo NULLS FIRST, ds_cor_raca NULLS FIRST, ds_genero NULLS FIRST) AS rn
    FROM s_candidatos WHERE sq_candidato IS NOT NULL) WHERE rn = 1),
agg AS (
  SELECT e.ano_eleicao, sp.sg_partido AS party, e.ds_origem_despesa,
         coalesce(sum(CAST(e.vr_despesa_contratada AS DECIMAL(38,10))), 0) AS t, count(*) AS rows
  FROM s_prestacao_contas e LEFT JOIN sp
    ON sp.ano_eleicao = e.ano_eleicao AND sp.sq_candidato = e.sq_candidato
  GROUP BY ALL)
SELECT ano_eleicao, party, ds_origem_despesa, {exact_money('t')} AS amount, rows,
       CASE WHEN sum(t) OVER (PARTITION BY ano_eleicao, party) <> 0
            THEN CAST(t AS DOUBLE) / CAST(sum(t) OVER (PARTITION BY ano_eleicao, party) AS DOUBLE)
       END AS share
FROM agg
"""

_UNIQUE_NAMES = """
, uniq AS (
  SELECT ano_eleicao, nm_candidato, min(sq_candidato) AS sq_candidato
  FROM spine WHERE nm_candidato IS NOT NULL GROUP BY ALL HAVING count(*) = 1)
"""

RECEIPTS_EXPENSES_BALANCE_SQL = LAYERS_SQL + _UNIQUE_NAMES + f"""
, rec AS (
  SELECT ano_eleicao, nm_candidato, sum({_EXACT_RECEIPT}) AS t FROM s_receitas
  WHERE nm_candidato IS NOT NULL GROUP BY ALL),
exp AS (
  SELECT ano_eleicao, sq_candidato,
         CASE WHEN abs(round(sum({_EXACT_EXPENSE}), 2)) < 10000000000000
              THEN CAST(round(sum({_EXACT_EXPENSE}), 2) AS DECIMAL(15,2)) END AS e
  FROM s_prestacao_contas WHERE sq_candidato IS NOT NULL GROUP BY ALL),
b AS (
  SELECT u.ano_eleicao, u.sq_candidato,
         CAST(round(coalesce(r.t, 0), 2) AS DECIMAL(15,2)) AS receipts,
         coalesce(x.e, CAST(0 AS DECIMAL(15,2))) AS expenses
  FROM uniq u LEFT JOIN rec r USING (ano_eleicao, nm_candidato)
  LEFT JOIN exp x ON x.ano_eleicao = u.ano_eleicao AND x.sq_candidato = u.sq_candidato
  WHERE u.sq_candidato IS NOT NULL)
SELECT ano_eleicao, sq_candidato, receipts, expenses,
       CAST(receipts - expenses AS DECIMAL(16,2)) AS balance, receipts - expenses < 0 AS overspent
FROM b
"""

SELF_FUNDING_SHARE_SQL = LAYERS_SQL + _UNIQUE_NAMES + f"""
, per AS (
  SELECT ano_eleicao, nm_candidato,
         coalesce(sum({_EXACT_RECEIPT}) FILTER (WHERE ds_origem_receita = 'Recursos próprios'), 0) AS own,
         sum({_EXACT_RECEIPT}) AS total
  FROM s_receitas WHERE vr_receita IS NOT NULL GROUP BY ALL)
SELECT u.ano_eleicao, u.sq_candidato, CAST(round(p.own, 2) AS DECIMAL(15,2)) AS own,
       CAST(round(p.total, 2) AS DECIMAL(15,2)) AS total,
       CASE WHEN p.total <> 0 THEN CAST(p.own AS DOUBLE) / CAST(p.total AS DOUBLE) END AS share
FROM uniq u JOIN per p USING (ano_eleicao, nm_candidato) WHERE u.sq_candidato IS NOT NULL
"""

TOP_SUPPLIERS_SQL = LAYERS_SQL + f"""
, sp AS (
  SELECT ano_eleicao, sq_candidato, sg_partido FROM spine WHERE sq_candidato IS NOT NULL),
agg AS (
  SELECT e.ano_eleicao, e.nr_cpf_cnpj_fornecedor AS supplier_id,
         sum(CAST(e.vr_despesa_contratada AS DECIMAL(38,10))) AS t, count(*) AS rows,
         count(DISTINCT e.sq_candidato) AS candidates, count(DISTINCT sp.sg_partido) AS parties
  FROM s_prestacao_contas e LEFT JOIN sp
    ON sp.ano_eleicao = e.ano_eleicao AND sp.sq_candidato = e.sq_candidato
  WHERE e.nr_cpf_cnpj_fornecedor IS NOT NULL AND e.vr_despesa_contratada IS NOT NULL
  GROUP BY ALL)
SELECT ano_eleicao, position, supplier_id, {exact_money('t')} AS amount, rows, candidates, parties
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY ano_eleicao
                     ORDER BY t DESC, supplier_id ASC) AS INTEGER) AS position FROM agg)
WHERE position <= 20
"""

SUPPLIER_CONCENTRATION_BY_STATE_SQL = LAYERS_SQL + f"""
, per AS (
  SELECT e.ano_eleicao, sp.sg_uf, e.nr_cpf_cnpj_fornecedor, sum({_EXACT_EXPENSE}) AS t
  FROM s_prestacao_contas e
  LEFT JOIN (SELECT ano_eleicao, sq_candidato, sg_uf FROM spine WHERE sq_candidato IS NOT NULL) sp
    ON sp.ano_eleicao = e.ano_eleicao AND sp.sq_candidato = e.sq_candidato
  WHERE e.nr_cpf_cnpj_fornecedor IS NOT NULL AND e.vr_despesa_contratada IS NOT NULL
  GROUP BY ALL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY ano_eleicao, sg_uf
                               ORDER BY t DESC, nr_cpf_cnpj_fornecedor ASC) AS rn FROM per)
SELECT ano_eleicao, sg_uf, {exact_money('sum(t)')} AS amount, count(*) AS suppliers,
       CASE WHEN sum(t) <> 0 THEN CAST(sum(t) FILTER (WHERE rn <= 5) AS DOUBLE) / CAST(sum(t) AS DOUBLE) END
         AS top_share,
       CASE WHEN sum(t) <> 0 THEN sum(CAST(t AS DOUBLE) * CAST(t AS DOUBLE))
                                  / (CAST(sum(t) AS DOUBLE) * CAST(sum(t) AS DOUBLE)) END AS hhi
FROM r GROUP BY ano_eleicao, sg_uf
"""
