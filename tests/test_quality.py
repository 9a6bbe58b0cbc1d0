"""The load gate, the audit and the silver write behind the gate."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from campaign_lake.operators.quality import (GateError, audit, audit_groups, audit_loads, check_key_nulls, check_volume,
                                             failed_pairs, gate_report)
from campaign_lake.plans.silver import load_silver, load_silver_year
from campaign_lake.sources.layers import read_silver
from campaign_lake.sources.workspace import new_run_folder


def _keys(spark, nulls, total=100, year="2022"):
    rows = [(year, None if i < nulls else str(i), f"N{i}") for i in range(total)]
    return spark.createDataFrame(rows, "ano_eleicao string, sq_candidato string, nm_candidato string")


def test_exactly_five_percent_passes_and_more_fails(spark):
    assert gate_report(_keys(spark, 5)).first()["passed"] is True
    assert gate_report(_keys(spark, 6)).first()["passed"] is False
    r = check_key_nulls(_keys(spark, 6)).first()
    assert (r["column_name"], r["violations"], r["total"], r["passed"]) == ("sq_candidato", 6, 100, False)


def test_gate_without_key_column_passes(spark):
    df = spark.createDataFrame([("2022", "x")], "ano_eleicao string, other string")
    r = gate_report(df).first()
    assert r["key_column"] is None and r["passed"] is True


def test_names_gate_when_no_key(spark):
    df = spark.createDataFrame([("2022", None), ("2022", "A")], "ano_eleicao string, nm_candidato string")
    r = gate_report(df).first()
    assert r["key_column"] == "nm_candidato" and r["null_share"] == 0.5 and not r["passed"]


def test_volume_check(spark):
    empty = spark.createDataFrame([], "sq_candidato string")
    assert check_volume(empty).first()["passed"] is False


def test_audit_counts_rule_column_pairs(spark):
    # Two money columns with three negatives each, and one NULL name.
    rows = [(-1.0, -2.0, "A"), (-1.0, -2.0, "B"), (-5.0, -3.0, None), (1.0, None, "C")]
    df = spark.createDataFrame(rows, "vr_a double, vr_b double, nm_candidato string")
    rep = audit(df)
    got = {(r["rule"], r["column_name"]): r["violations"] for r in rep.collect()}
    assert got == {("non_negative", "vr_a"): 3, ("non_negative", "vr_b"): 3, ("not_null", "nm_candidato"): 1}
    assert failed_pairs(rep).first()["failed"] == 3


def test_audit_of_empty_table_passes(spark):
    df = spark.createDataFrame([], "vr_a double, nm_candidato string")
    assert all(r["passed"] and r["violations"] == 0 for r in audit(df).collect())


def test_audit_is_one_scan(spark, sf001):
    from campaign_lake.plans.silver import cleaned
    plan = audit(cleaned(spark, sf001, "receitas"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1


def test_gate_and_audit_share_one_scan(spark, sf001):
    from campaign_lake.plans.silver import cleaned
    for report in (audit_loads, audit_groups):
        plan = report(cleaned(spark, sf001, "receitas"))._jdf.queryExecution().executedPlan().toString()
        assert plan.count("FileScan") == 1


def test_loads_that_fail_the_gate_are_not_audited(spark):
    # 2020 has a NULL key in half of its rows, and the last row belongs to no load.
    rows = [("2018", "1", -1.0), ("2018", "2", -2.0), ("2020", None, -3.0), ("2020", "4", -4.0), ("2022", "5", 5.0), (None, "6", -6.0)]
    df = spark.createDataFrame(rows, "ano_eleicao string, sq_candidato string, vr_a double")
    assert [tuple(r) for r in audit_loads(df).collect()] == [("non_negative", "vr_a", 2, 3, False)]
    assert sorted(tuple(r) for r in audit_groups(df).collect()) == [("2018", 2, 1, ["non_negative vr_a"]), ("2022", 1, 1, [])]
    assert [tuple(r) for r in audit_loads(df.limit(0)).collect()] == [("non_negative", "vr_a", 0, 0, True)]


def test_failed_year_keeps_previous_silver(spark):
    lake = new_run_folder(spark, "test-gate")
    good = _keys(spark, 1, year="2022").unionByName(_keys(spark, 0, year="2018"))
    load_silver(good, lake, "x")
    before = read_silver(spark, lake, "x").groupBy("ano_eleicao").count().collect()
    with pytest.raises(GateError, match="sq_candidato"):
        load_silver_year(_keys(spark, 50, total=80, year="2022"), lake, "x", "2022")
    after = read_silver(spark, lake, "x").groupBy("ano_eleicao").count().collect()
    assert sorted(before) == sorted(after)


def test_multi_year_load_writes_only_passing_years(spark):
    lake = new_run_folder(spark, "test-gate-years")
    rows = _keys(spark, 1, year="2022").unionByName(_keys(spark, 30, year="2018"))
    rep = load_silver(rows, lake, "x")
    assert {r["ano_eleicao"]: r["passed"] for r in rep} == {"2022": True, "2018": False}
    years = {r[0] for r in read_silver(spark, lake, "x").select("ano_eleicao").distinct().collect()}
    assert years == {"2022"}


def test_rewrite_of_a_year_leaves_other_years(spark):
    lake = new_run_folder(spark, "test-rewrite")
    load_silver(_keys(spark, 0, year="2022").unionByName(_keys(spark, 0, year="2018")), lake, "x")
    load_silver(_keys(spark, 0, total=10, year="2022"), lake, "x")
    counts = dict(read_silver(spark, lake, "x").groupBy("ano_eleicao").count().collect())
    assert counts == {"2022": 10, "2018": 100}
    assert read_silver(spark, lake, "x", 2022).filter(F.col("ano_eleicao") != "2022").count() == 0


def test_read_one_ingestion_date_partition(spark):
    from campaign_lake.sources.layers import read_partition
    folder = new_run_folder(spark, "test-partition")
    rows = [("2024-01-30", "a"), ("2024-01-31", "b"), ("2024-01-31", "c")]
    spark.createDataFrame(rows, "ingestion_date string, v string").write.partitionBy(
        "ingestion_date").parquet(folder)
    got = read_partition(spark, folder, "ingestion_date", "2024-01-31")
    assert got.columns == ["v"] and sorted(r[0] for r in got.collect()) == ["b", "c"]


def test_single_rule_reports(spark):
    from campaign_lake.operators.quality import check_non_negative, check_not_null
    df = spark.createDataFrame([(-1.0, None), (2.0, "A"), (None, "B")],
                               "vr_a double, nm_candidato string")
    neg = check_non_negative(df).first()
    assert (neg["rule"], neg["column_name"], neg["violations"], neg["passed"]) == \
        ("non_negative", "vr_a", 1, False)
    nul = check_not_null(df, ["nm_candidato", "absent"]).collect()
    assert [(r["column_name"], r["violations"]) for r in nul] == [("nm_candidato", 1)]


def test_strict_audit_raises_on_failed_pairs(spark, sf001):
    from campaign_lake.plans.core import quality_audit
    rep = quality_audit(spark, sf001)
    assert rep.filter(~F.col("passed")).count() > 0
    with pytest.raises(GateError, match="quality audit"):
        quality_audit(spark, sf001, strict=True)
