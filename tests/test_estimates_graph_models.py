"""Approximate reports against exact counts, graph jobs against brute force, model quality."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from campaign_lake.operators import graph
from campaign_lake.plans import dimension, estimates, models
from campaign_lake.plans.silver import silver_view


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_donors_within_error(spark, data_dir, folder):
    sf001 = f"{data_dir}/{folder}"
    got = {(r[0], r[1]): (r[2], r[3]) for r in
           estimates.approx_distinct_donors_by_party(spark, sf001).collect()}
    rec = silver_view(spark, sf001, "receitas").filter(F.col("nr_cpf_cnpj_doador").isNotNull())
    exact = {(r[0], r[1]): (r[2], r[3]) for r in rec.groupBy("ano_eleicao", "sg_partido").agg(
        F.count_distinct("nr_cpf_cnpj_doador"), F.count(F.lit(1))).collect()}
    assert got.keys() == exact.keys()
    within5 = 0
    for k, (est, n) in got.items():
        true, rows = exact[k]
        assert n == rows
        if true <= 100:
            assert est == true, (k, est, true)
        assert abs(est - true) <= 0.10 * true
        within5 += abs(est - true) <= 0.05 * true
    assert within5 >= 0.95 * len(got)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_within_rank_error(spark, data_dir, folder):
    sf001 = f"{data_dir}/{folder}"
    got = estimates.approx_expense_quantiles(spark, sf001).collect()
    exp = silver_view(spark, sf001, "prestacao_contas").filter(
        F.col("vr_despesa_contratada").isNotNull())
    values = defaultdict(list)
    for r in exp.select("ano_eleicao", "ds_origem_despesa", "vr_despesa_contratada").collect():
        values[(r[0], r[1])].append(r[2])
    for r in got:
        v = sorted(values[(r["ano_eleicao"], r["ds_origem_despesa"])])
        n = len(v)
        assert r["n"] == n
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == r[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_hitters_match_exact_counts(spark, data_dir, folder):
    sf001 = f"{data_dir}/{folder}"
    got = {(r[0], r[1]): r[2] for r in estimates.heavy_hitter_suppliers(spark, sf001).collect()}
    exp = silver_view(spark, sf001, "prestacao_contas").filter(
        F.col("nr_cpf_cnpj_fornecedor").isNotNull())
    counts = exp.groupBy("ano_eleicao", "nr_cpf_cnpj_fornecedor").count().collect()
    totals = defaultdict(int)
    for y, _, c in counts:
        totals[y] += c
    want = {(y, s): c for y, s, c in counts if c >= 0.01 * totals[y]}
    assert got == want


def test_nodes_of_a_year_stay_spread_over_tasks(spark):
    nodes = spark.createDataFrame([("2022", "C:1", 1), ("2022", "S:1", 1), ("2020", "C:1", 1)], "y string, a string, degree long")
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        ranks = graph._equal_ranks(nodes, ["y"])
        plan = ranks._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert sorted((r.y, r.node, r.rank) for r in ranks.collect()) == [
            ("2020", "C:1", 1.0), ("2022", "C:1", 0.5), ("2022", "S:1", 0.5)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)


def test_elected_model_held_out_auc(spark, sf001):
    scored = models.elected_prediction(spark, sf001)
    labels = models.elected_labels(models.register_latest(spark, sf001)).select(
        F.col("ano").cast("string").alias("ano_eleicao"), "sq_candidato", "label")
    rows = scored.join(labels, on=["ano_eleicao", "sq_candidato"]).select("probability", "label").collect()
    assert rows and all(0.0 <= r[0] <= 1.0 for r in rows)
    pos = [r[0] for r in rows if r[1] == 1.0]
    neg = [r[0] for r in rows if r[1] == 0.0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    assert wins / (len(pos) * len(neg)) >= 0.85
    keys = [r[0] for r in scored.select("sq_candidato").collect()]
    assert all(k[-1] in "01" for k in keys)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stratified_sample_sizes_and_stability(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    a = dimension.stratified_candidate_sample(spark, root)
    b = dimension.stratified_candidate_sample(spark, root)
    rows = a.collect()
    assert sorted(map(str, rows)) == sorted(map(str, b.collect()))
    keys = [(r["ano_eleicao"], r["sq_candidato"]) for r in rows]
    assert len(keys) == len(set(keys))
    spine = dimension.candidate_spine(spark, root).filter(F.col("sq_candidato").isNotNull())
    n = {(r[0], r[1]): r[2] for r in spine.groupBy("ano_eleicao", "sg_uf").count().collect()}
    k = defaultdict(int)
    for r in rows:
        k[(r["ano_eleicao"], r["sg_uf"])] += 1
    for stratum, size in n.items():
        assert abs(k[stratum] - 0.1 * size) <= 3 * math.sqrt(0.09 * size) + 1


def test_category_z_scores_match_pandas(spark, sf001):
    import numpy as np
    scored = models.expense_anomaly_scores(spark, sf001).toPandas()
    x = np.log1p(scored["vr_despesa_contratada"].clip(lower=0.0))
    grp = scored.assign(_x=x).groupby(["ano_eleicao", "ds_origem_despesa"], dropna=False)["_x"]
    mean, std, n = grp.transform("mean"), grp.transform(lambda s: s.std(ddof=0)), grp.transform("size")
    want = ((x - mean) / std * n / (n + models.SMALL_GROUP)).where(std > 0)
    got = scored["z_category"]
    both = want.notna() & got.notna()
    assert (want.notna() == got.notna()).all()
    assert np.allclose(got[both], want[both], rtol=1e-9, atol=1e-9)


def test_clusters_cover_every_candidate_once(spark, sf001):
    out = models.candidate_spending_clusters(spark, sf001)
    rows = out.collect()
    keys = [(r["ano"], r["sq_candidato"]) for r in rows]
    assert len(keys) == len(set(keys))
    gold_keys = models.gold_view(spark, sf001).filter(F.col("sq_candidato").isNotNull()).count()
    assert len(keys) == gold_keys
    assert {r["cluster"] for r in rows} <= set(range(6))
    centres = defaultdict(list)
    for r in rows:
        centres[r["cluster"]].append(r["log_votes"])
    assert len(centres) >= 2
