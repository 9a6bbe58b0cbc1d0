"""Registering the wide table: new partitions appear after a refresh, schemas merge."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from campaign_lake.operators.wide import cheapest_stored_votes, cheapest_votes
from campaign_lake.sources.catalog import query_gold, register_table, register_year
from campaign_lake.sources.layers import read_gold, write_gold
from campaign_lake.sources.workspace import new_run_folder

SCHEMA = ("ano int, sq_candidato string, nm_candidato string, sg_uf string, ds_cargo string, "
          "total_vr_despesa_contratada decimal(15,2)")


def test_new_year_appears_after_refresh_and_columns_merge(spark):
    root = new_run_folder(spark, "test-catalog")
    y2018 = spark.createDataFrame([(2018, "1", "ANA", "SP", "SENADOR", Decimal("1.00"))], SCHEMA)
    write_gold(y2018, root, 2018)
    register_table(spark, "campaign_analytics_test", root)
    assert query_gold(spark, "SELECT count(*) FROM campaign_analytics_test").first()[0] == 1
    y2022 = spark.createDataFrame([(2022, "2", "RUI", None, "SENADOR", Decimal("2.00"))], SCHEMA)
    y2022 = y2022.selectExpr("*", "CAST(7 AS BIGINT) AS total_qt_votos_nominais")
    write_gold(y2022, root, 2022)
    register_table(spark, "campaign_analytics_test", root)
    rows = query_gold(spark, "SELECT ano, sg_uf, total_qt_votos_nominais FROM campaign_analytics_test "
                             "ORDER BY ano").collect()
    assert [tuple(r) for r in rows] == [(2018, "SP", None), (2022, None, 7)]
    one = query_gold(spark, "SELECT sq_candidato FROM campaign_analytics_test WHERE ano = :a AND "
                            "sg_uf = :u", {"a": 2018, "u": "SP"})
    assert [r[0] for r in one.collect()] == ["1"]
    assert all("ano=2018" in f for f in one.inputFiles())


def test_partition_values_keep_their_text(spark):
    from campaign_lake.plans.gold import read_gold_table
    root = new_run_folder(spark, "test-partition-text")
    rows = spark.createDataFrame([(2020, "1", "ANA", "01", "007", Decimal("1.00"))], SCHEMA)
    write_gold(rows, root, 2020)
    r = read_gold_table(spark, root).first()
    assert (r["ano"], r["sg_uf"], r["ds_cargo"]) == (2020, "01", "007")


def _year(spark, root, year, rows, *more):
    df = spark.createDataFrame([(year, *r, Decimal("1.00")) for r in rows], SCHEMA)
    write_gold(df.selectExpr("*", *more), root, year)


def test_a_new_year_is_registered_from_its_own_folder(spark):
    root, name = new_run_folder(spark, "test-year"), "one_year_test"
    _year(spark, root, 2018, [("1", "ANA", "SP", "SENADOR"), ("2", "RUI", "RJ", "SENADOR")])
    register_year(spark, name, root, 2018)
    # Whoever opens a file of 2018 from here on fails.
    spark.createDataFrame([("no Parquet",)], "value string").write.mode("overwrite").text(f"{root}/ano=2018/sg_uf=SP/ds_cargo=SENADOR")
    _year(spark, root, 2022, [("3", "EVA", None, "VICE/O'GOV = 50%"), ("4", "LIA", "AC", "SENADOR")], "CAST(7 AS BIGINT) AS total_qt")
    table = register_year(spark, name, root, 2022)
    got = table.filter("ano = 2022").select("sq_candidato", "sg_uf", "ds_cargo", "total_qt").collect()
    assert sorted(map(tuple, got)) == [("3", None, "VICE/O'GOV = 50%", 7), ("4", "AC", "SENADOR", 7)]
    assert [tuple(r) for r in table.filter("sg_uf = 'RJ'").select("sq_candidato", "total_qt").collect()] == [("2", None)]
    counted = spark.sql(f"DESCRIBE TABLE EXTENDED {name} PARTITION (ano = 2022, sg_uf = 'AC', ds_cargo = 'SENADOR')")
    assert "1 rows" in counted.filter("col_name = 'Partition Statistics'").first()[1]


def test_partitions_that_a_year_lost_are_dropped(spark):
    root, name = new_run_folder(spark, "test-lost"), "lost_partition_test"
    _year(spark, root, 2022, [("1", "ANA", "SP", "SENADOR"), ("2", "RUI", "RJ", "SENADOR")])
    register_year(spark, name, root, 2022)
    _year(spark, root, 2022, [("1", "ANA", "SP", "SENADOR"), ("5", "BIA", "SP", "GOVERNADOR")])
    table = register_year(spark, name, root, 2022)
    assert sorted(r[0] for r in table.select("sq_candidato").collect()) == ["1", "5"]
    assert spark.sql(f"SHOW PARTITIONS {name}").count() == 2


def test_lowest_costs_are_read_from_the_heads_of_sorted_files(spark):
    root = new_run_folder(spark, "test-sorted")
    rows = spark.range(60_000).selectExpr(
        "2022 AS ano", "CAST(id AS STRING) AS sq_candidato", "element_at(array('SP', 'RJ', NULL), CAST(id % 3 + 1 AS INT)) AS sg_uf",
        "'SENADOR' AS ds_cargo", "CAST(IF(id % 7 = 0, NULL, (id * 7919) % 50021 / 100) AS DECIMAL(10,2)) AS custo_por_voto_reais")
    write_gold(rows, root, 2022)
    gold = read_gold(spark, root)
    kept = gold.select(F.input_file_name().alias("file"), "_metadata.row_index", "custo_por_voto_reais")
    for file in {r["file"] for r in kept.select("file").distinct().collect()}:
        costs = [r[2] for r in kept.filter(F.col("file") == file).orderBy("row_index").collect()]
        known = [c for c in costs if c is not None]
        assert costs == sorted(known) + [None] * (len(costs) - len(known))
    top = cheapest_stored_votes(gold, 25)
    assert top.collect() == cheapest_votes(rows.select(gold.columns), 25).collect()
    assert "LessThanOrEqual(custo_por_voto_reais" in top._jdf.queryExecution().executedPlan().toString()
    few = gold.filter("sq_candidato IN ('0', '1', '2')")
    assert [r["rank"] for r in cheapest_stored_votes(few, 25).collect()] == [1, 2, 3]
