"""No rows, amounts, tables or years get lost."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from campaign_lake import spec
from campaign_lake.operators.wide import MissingSpine, join_spine, sum_by_prefix
from campaign_lake.plans import core, finance
from campaign_lake.plans.gold import to_gold
from campaign_lake.plans.silver import load_silver, load_silver_year
from campaign_lake.sources.catalog import register_table
from campaign_lake.sources.layers import read_gold, read_silver, write_gold, write_silver
from campaign_lake.sources.storage import Storage
from campaign_lake.sources.workspace import new_run_folder


def test_a_load_keeps_rows_that_name_another_year(spark):
    lake = new_run_folder(spark, "test-load-year")
    rows = spark.createDataFrame([("2022", "1"), ("2020", "2"), (None, "3")], "ano_eleicao string, sq_candidato string")
    load_silver_year(rows, lake, "x", "2022")
    assert read_silver(spark, lake, "x", 2022).count() == 3


def test_an_amount_too_large_to_add_makes_the_total_null(spark):
    rows = spark.createDataFrame([("2022", "1", 1e30), ("2022", "1", 5.0), ("2022", "2", None), ("2022", "2", 5.0)],
                                 "ano_eleicao string, sq_candidato string, vr_x double")
    got = {r["sq_candidato"]: (r["total_vr_x"], r["n_total_vr_x"]) for r in sum_by_prefix(rows, "vr_").collect()}
    assert got == {"1": (None, 2), "2": (5, 1)}


def test_gold_counts_all_rows_of_a_load(spark):
    lake = new_run_folder(spark, "test-gold-load")
    register = spark.createDataFrame([("2022", "1", "ANA", "SP", "PA", "SENADOR", "X", "Y")],
                                     "ano_eleicao string, " + ", ".join(f"{c} string" for c in spec.SPINE_COLUMNS))
    assets = spark.createDataFrame([("2022", "1", 10.0), ("2021", "1", 5.0), (None, "1", 7.0)],
                                   "ano_eleicao string, sq_candidato string, vr_bem_candidato double")
    load_silver_year(register, lake, spec.CANDIDATES, "2022")
    load_silver_year(assets, lake, spec.ASSETS, "2022")
    row = to_gold(spark, lake, f"{lake}/gold", 2022).first()
    assert (row["ano"], str(row["total_vr_bem_candidato"])) == (2022, "22.00")


def test_reports_never_leave_out_an_oversized_amount(spark, tmp_path):
    assets = [("2022", "1", "1e30"), ("2022", "1", "5,00"), ("2022", "2", "5,00"), ("2022", "3", "#NULO")]
    spark.createDataFrame(assets, "ANO_ELEICAO string, SQ_CANDIDATO string, VR_BEM_CANDIDATO string").write.parquet(
        f"{tmp_path}/bens_candidato.parquet")
    got = {r["sq_candidato"]: r["total_vr_bem_candidato"] for r in core.assets_by_candidate(spark, str(tmp_path)).collect()}
    assert got["1"] is None and str(got["2"]) == "5.00" and got["3"] is None
    receipts = [("2022", "PA", "1e30", "FUNDO ESPECIAL"), ("2022", "PA", "5,00", "OUTROS RECURSOS"),
                ("2022", "PB", "5,00", "FUNDO ESPECIAL")]
    spark.createDataFrame(receipts, "ANO_ELEICAO string, SG_PARTIDO string, VR_RECEITA string, DS_FONTE_RECEITA string"
                          ).withColumn("NM_CANDIDATO", F.lit("ANA")).write.parquet(f"{tmp_path}/receitas.parquet")
    got = {r["sg_partido"]: (r["total"], r["special"]) for r in finance.public_fund_share_by_party(spark, str(tmp_path)).collect()}
    assert got["PA"] == (None, None) and str(got["PB"][1]) == "5.00"


def test_a_year_without_a_register_leaves_gold_alone(spark):
    lake = new_run_folder(spark, "test-missing-year")
    rows = spark.createDataFrame([("2018", "1")], "ano_eleicao string, sq_candidato string")
    write_silver(rows, lake, spec.CANDIDATES)
    assert read_silver(spark, lake, spec.CANDIDATES, 2022) is None
    with pytest.raises(MissingSpine):
        to_gold(spark, lake, f"{lake}/gold", 2022)


def test_a_managed_table_is_never_dropped(spark):
    folder = new_run_folder(spark, "test-managed")
    spark.range(3).write.parquet(folder)
    spark.range(5).write.saveAsTable("owned_numbers")
    with pytest.raises(ValueError):
        register_table(spark, "owned_numbers", folder)
    assert spark.table("owned_numbers").count() == 5


def test_facts_with_names_only_reach_single_holders(spark):
    spine = spark.createDataFrame([("2022", "1", "ANA"), ("2022", "2", "BIA"), ("2022", "3", "BIA")],
                                  "ano_eleicao string, sq_candidato string, nm_candidato string")
    totals = spark.createDataFrame([("2022", "ANA", 10), ("2022", "BIA", 7)],
                                   "ano_eleicao string, nm_candidato string, total_vr_x int")
    got = {r["sq_candidato"]: r["total_vr_x"] for r in join_spine(spine, [totals]).select("sq_candidato", F.col("total_vr_x")).collect()}
    assert got == {"1": 10, "2": None, "3": None}


def test_a_failed_rebuild_leaves_the_old_year(spark):
    gold = new_run_folder(spark, "test-failed-gold")
    old = spark.createDataFrame([("1", "SP", "A", 1), ("2", "RJ", "A", 2)], "sq_candidato string, sg_uf string, ds_cargo string, total long")
    write_gold(old, gold, 2022)
    write_gold(old, gold, 2018)

    def refuse(rows):
        assert rows.count() == 1  # the new year is in storage by now
        raise RuntimeError("stopped")

    for accept, rows in ((refuse, old.limit(1)), (None, old.withColumn("total", F.expr("CAST(raise_error('broken') AS BIGINT)")))):
        with pytest.raises(Exception):
            write_gold(rows, gold, 2022, accept=accept)
        assert read_gold(spark, gold).count() == 4
    write_gold(old.filter("sg_uf = 'RJ'"), gold, 2022)
    assert {(r["ano"], r["sg_uf"]) for r in read_gold(spark, gold).collect()} == {(2022, "RJ"), (2018, "SP"), (2018, "RJ")}


def test_a_year_lost_between_two_moves_comes_back(spark):
    root = new_run_folder(spark, "test-restore")
    storage = Storage(spark, root)
    spark.range(3).write.parquet(f"{root}/ano=2022")
    storage.move(f"{root}/ano=2022", f"{root}/_replaced/00000000000000000001/ano=2022")
    storage.restore(f"{root}/ano=2022")
    assert spark.read.parquet(f"{root}/ano=2022").count() == 3
    with pytest.raises(Exception):
        storage.replace(f"{root}/missing", f"{root}/ano=2022")
    assert spark.read.parquet(f"{root}/ano=2022").count() == 3
    with pytest.raises(ValueError):
        storage.remove_own(f"{root}/ano=2022")


def test_a_load_is_read_once(spark):
    reads = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(key):
        reads.add(1)
        return key

    lake = new_run_folder(spark, "test-read-once")
    rows = spark.createDataFrame([("2022", str(i)) for i in range(20)], "ano_eleicao string, sq_candidato string")
    load_silver_year(rows.withColumn("sq_candidato", counted("sq_candidato")), lake, "x", "2022")
    load_silver(rows.withColumn("sq_candidato", counted("sq_candidato")), lake, "y")
    assert reads.value == 40 and read_silver(spark, lake, "y", 2022).count() == 20
