"""Approximate and frequency reports: distinct donors, expense quantiles, heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaign_lake import spec
from campaign_lake.operators.sketches import approx_distinct, approx_quantiles, frequent_items
from campaign_lake.plans.silver import silver_view

Y = spec.YEAR


def approx_distinct_donors_by_party(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct donors per party and year, from mergeable sketches."""
    rec = silver_view(spark, root, spec.RECEIPTS).filter(F.col("nr_cpf_cnpj_doador").isNotNull())
    return rec.groupBy(Y, "sg_partido").agg(
        approx_distinct(F.col("nr_cpf_cnpj_doador")).alias("donors"),
        F.count(F.lit(1)).alias("receipts"))


def approx_expense_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of single expenses per category and year."""
    exp = silver_view(spark, root, spec.EXPENSES).filter(F.col("vr_despesa_contratada").isNotNull())
    return approx_quantiles(exp, [Y, "ds_origem_despesa"], "vr_despesa_contratada",
                            [0.25, 0.5, 0.75, 0.9])


def heavy_hitter_suppliers(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Suppliers with at least one percent of a year's expense rows."""
    exp = silver_view(spark, root, spec.EXPENSES).filter(F.col("nr_cpf_cnpj_fornecedor").isNotNull())
    exp = exp.select(Y, F.col("nr_cpf_cnpj_fornecedor").alias("supplier_id"))
    return frequent_items(exp, [Y], "supplier_id", min_share).select(Y, "supplier_id", "rows_estimate")
