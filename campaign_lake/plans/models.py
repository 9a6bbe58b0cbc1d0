"""Learned jobs: who gets elected, campaign archetypes, unusual expenses.

Features come from the wide table (and values derived from it); models are
Spark ML pipelines, trained and applied as distributed jobs, and saved to
shared storage.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from campaign_lake import spec
from campaign_lake.plans.core import candidate_spine
from campaign_lake.plans.dimension import receipts_by_candidate_name, register_latest
from campaign_lake.plans.gold import gold_view
from campaign_lake.plans.silver import silver_view
from campaign_lake.sources.workspace import cut_lineage, new_run_folder

log = logging.getLogger(__name__)

EXPENSE = "total_vr_despesa_contratada"
ASSETS = "total_vr_bem_candidato"
VOTES = "total_qt_votos_nominais"
VALID = "total_qt_votos_nominais_validos"

#: Rows at which a group's own statistics count for half.
SMALL_GROUP = 5


def candidate_features(gold: DataFrame) -> DataFrame:
    """Numeric features per candidate derived from the wide table only.

    Log amounts and votes, and the candidate's standing in their race
    (state, office, year): vote share, rank by votes and number of rivals.
    """
    race = Window.partitionBy("ano", "sg_uf", "ds_cargo")
    g = gold.filter(F.col("sq_candidato").isNotNull())
    votes = F.col(VOTES).cast("double")
    return g.select(
        "ano", "sq_candidato", "ds_cargo", "sg_uf",
        F.log1p(F.greatest(F.coalesce(F.col(EXPENSE).cast("double"), F.lit(0.0)), F.lit(0.0))).alias("f_expense"),
        F.log1p(F.greatest(F.coalesce(F.col(ASSETS).cast("double"), F.lit(0.0)), F.lit(0.0))).alias("f_assets"),
        F.log1p(F.greatest(votes, F.lit(0.0))).alias("f_votes"),
        F.coalesce(votes / F.when(F.sum(votes).over(race) > 0, F.sum(votes).over(race)),
                   F.lit(0.0)).alias("f_share"),
        F.rank().over(race.orderBy(F.desc(VOTES))).cast("double").alias("f_rank"),
        F.count(F.lit(1)).over(race).cast("double").alias("f_rivals"),
        F.coalesce(F.col("custo_por_voto_reais").cast("double"), F.lit(-1.0)).alias("f_cost"))


FEATURES = ("f_expense", "f_assets", "f_votes", "f_share", "f_rank", "f_rivals", "f_cost")


def elected_labels(register: DataFrame) -> DataFrame:
    """1.0 for outcomes starting with 'ELEITO', 0.0 otherwise; no outcome or run-off excluded."""
    r = register.filter(F.col("ds_sit_tot_turno").isNotNull()
                        & (F.col("ds_sit_tot_turno") != "2º TURNO"))
    return r.select(F.col(spec.YEAR).try_cast("int").alias("ano"), "sq_candidato",
                    F.startswith("ds_sit_tot_turno", F.lit("ELEITO")).cast("double").alias("label"))


def held_out(key: F.Column) -> F.Column:
    """Candidates kept out of training: keys ending in 0 or 1."""
    return F.substring(key, -1, 1).isin("0", "1")


def elected_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Probability of election for held-out candidates from a model of the others.

    A gradient-boosted tree model over the wide-table features plus the
    office; the fitted pipeline is saved, and the held-out area under the
    ROC curve is logged and stored beside it as a one-row metrics table.
    """
    data = candidate_features(gold_view(spark, root)).join(
        elected_labels(register_latest(spark, root)), on=["ano", "sq_candidato"])
    data = cut_lineage(data, new_run_folder(spark, "elected-features"))
    test_mask = held_out(F.col("sq_candidato"))
    train, test = data.filter(~test_mask), data.filter(test_mask)
    office = StringIndexer(inputCol="ds_cargo", outputCol="_office", handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=["_office"], outputCols=["_office_v"], handleInvalid="keep")
    vec = VectorAssembler(inputCols=[*FEATURES, "_office_v"], outputCol="features")
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=4, seed=42)
    model = Pipeline(stages=[office, onehot, vec, gbt]).fit(train)
    folder = new_run_folder(spark, "elected-model")
    model.write().overwrite().save(folder)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(scored)
    spark.createDataFrame([("held_out_auc", float(auc))], "metric string, value double") \
        .write.mode("overwrite").parquet(f"{folder}-metrics")
    log.info("elected model saved to %s; held-out AUC %.4f", folder, auc)
    return scored.select(F.col("ano").cast("string").alias(spec.YEAR), "sq_candidato",
                         vector_to_array("probability")[1].alias("probability"))


def candidate_spending_clusters(spark: SparkSession, root: str, k: int = 6) -> DataFrame:
    """Campaign archetypes: k-means over standardized log assets, expenses, receipts, votes."""
    gold = gold_view(spark, root).filter(F.col("sq_candidato").isNotNull())
    rec = receipts_by_candidate_name(spark, root).select(
        F.col(spec.YEAR).try_cast("int").alias("ano"), "sq_candidato", "total_vr_receita")
    g = gold.join(rec, on=["ano", "sq_candidato"], how="left")

    def lg(c: str):
        return F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)))

    feats = g.select("ano", "sq_candidato", "ds_cargo", lg(ASSETS).alias("log_assets"),
                     lg(EXPENSE).alias("log_expenses"), lg("total_vr_receita").alias("log_receipts"),
                     lg(VOTES).alias("log_votes"))
    cols = ["log_assets", "log_expenses", "log_receipts", "log_votes"]
    feats = cut_lineage(feats, new_run_folder(spark, "cluster-features"))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=42, featuresCol="features", predictionCol="cluster")])
    model = pipe.fit(feats)
    model.write().overwrite().save(new_run_folder(spark, "clusters-model"))
    out = model.transform(feats)
    return out.select(F.col("ano"), "sq_candidato", "ds_cargo", *cols,
                      F.col("cluster").cast("int").alias("cluster"))


def expense_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    """How unusual each expense row is, for audit triage.

    Three z-scores of the log amount: against its category and
    year, against its supplier, and against its candidate's office; the
    score is the root mean square of those available.  Scores against small
    groups are drawn towards zero, as their statistics say little.  Group statistics
    are small tables joined back to the rows.
    """
    exp = silver_view(spark, root, spec.EXPENSES).filter(F.col("vr_despesa_contratada").isNotNull())
    office = candidate_spine(spark, root).filter(F.col(spec.KEY).isNotNull()).select(
        spec.YEAR, spec.KEY, "ds_cargo")
    e = exp.join(office, on=[spec.YEAR, spec.KEY], how="left").withColumn(
        "_x", F.log1p(F.greatest(F.col("vr_despesa_contratada"), F.lit(0.0))))
    # Stored once, as the rows are read for each of the three statistics and for the scores.
    e = cut_lineage(e.select(spec.YEAR, "sq_prestador_contas", spec.KEY, "nr_cpf_cnpj_fornecedor", "ds_origem_despesa",
                             "ds_cargo", "vr_despesa_contratada", "_x"), new_run_folder(spark, "anomaly-rows"))
    out = e
    names = []
    for name, grp in (("z_category", [spec.YEAR, "ds_origem_despesa"]),
                      ("z_supplier", [spec.YEAR, "nr_cpf_cnpj_fornecedor"]),
                      ("z_office", [spec.YEAR, "ds_cargo"])):
        st = e.groupBy(*grp).agg(F.avg("_x").alias("_m"), F.stddev_pop("_x").alias("_s"),
                                 F.count(F.lit(1)).alias("_n"))
        st = st.select(*[F.col(c).alias(f"_{name}_{i}") for i, c in enumerate(grp)],
                       F.col("_m").alias(f"_{name}_m"), F.col("_s").alias(f"_{name}_s"),
                       F.col("_n").alias(f"_{name}_n"))
        cond = None
        for i, c in enumerate(grp):
            part = out[c].eqNullSafe(F.col(f"_{name}_{i}"))
            cond = part if cond is None else cond & part
        out = out.join(st, on=cond, how="left")
        z = F.when(F.col(f"_{name}_s") > 0, (F.col("_x") - F.col(f"_{name}_m")) / F.col(f"_{name}_s")
                   * F.col(f"_{name}_n") / (F.col(f"_{name}_n") + SMALL_GROUP))
        out = out.withColumn(name, z)
        names.append(name)
    sq = [F.coalesce(F.col(n) * F.col(n), F.lit(0.0)) for n in names]
    cnt = sum((F.col(n).isNotNull().cast("int") for n in names), F.lit(0))
    score = F.when(cnt > 0, F.sqrt((sq[0] + sq[1] + sq[2]) / cnt)).otherwise(F.lit(0.0))
    return out.select(spec.YEAR, "sq_prestador_contas", spec.KEY, "nr_cpf_cnpj_fornecedor",
                      "ds_origem_despesa", "ds_cargo", "vr_despesa_contratada", *names,
                      score.alias("score"))
