"""Physical plans: pushed filters, partition pruning, pruned columns, no Python."""

from __future__ import annotations

import re

import pytest

from campaign_lake.plans import core, ingest, reports
from campaign_lake.plans.gold import gold_view
from campaign_lake.plans.silver import cleaned
from campaign_lake.operators.quality import gate_report


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_year_filter_reaches_the_parquet_reader(spark, sf001):
    plan = _plan(core.cheapest_votes_top10(spark, sf001))
    assert "PushedFilters: [In(ANO_ELEICAO" in plan or "PushedFilters: [IsNotNull(ANO_ELEICAO), EqualTo(ANO_ELEICAO" in plan
    assert "TakeOrderedAndProject" in plan


def test_wide_table_has_no_python(spark, sf001):
    plan = _plan(gold_view(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_reports_have_no_python(spark, sf001):
    for q in (reports.cost_per_vote_by_party_office, reports.top3_votes_per_race,
              reports.spend_vote_correlation):
        plan = _plan(q(spark, sf001))
        assert "EvalPython" not in plan


def test_gate_reads_two_columns(spark, sf001):
    plan = _plan(gate_report(cleaned(spark, sf001, "votacao_nominal")))
    assert "ReadSchema: struct<ANO_ELEICAO:string,SQ_CANDIDATO:string>" in plan


def test_query_reads_only_its_partition(spark, sf001):
    df = ingest.query_gold_state_office(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan
    for c in ("ano", "sg_uf", "ds_cargo"):
        assert f"isnotnull({c}" in plan
    files = df.inputFiles()
    assert files and all("sg_uf=SP" in f and "ds_cargo=DEPUTADO" in f and "ano=2022" in f
                         for f in files)


def test_year_filter_reaches_every_export_scan(spark, sf001):
    plan = _plan(gold_view(spark, sf001, years=[2022]))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert len(scans) >= 4
    assert all("ANO_ELEICAO" in line and ("In(ANO_ELEICAO" in line or "EqualTo(ANO_ELEICAO" in line)
               for line in scans)


#: Made-up exports with one row each.
EXPORTS = {
    "candidatos": {"SQ_CANDIDATO": "1", "NM_CANDIDATO": "ANA", "NM_URNA_CANDIDATO": "ANA", "NR_CPF_CANDIDATO": "2",
                   "SG_UF": "SP", "SG_PARTIDO": "PA", "DS_CARGO": "PRESIDENTE", "DS_COR_RACA": "PARDA",
                   "DS_GENERO": "FEMININO", "DS_SIT_TOT_TURNO": "ELEITO"},
    "bens_candidato": {"SQ_CANDIDATO": "1", "VR_BEM_CANDIDATO": "5,00"},
    "votacao_nominal": {"NR_TURNO": "1", "SG_UF": "SP", "CD_MUNICIPIO": "3", "NR_ZONA": "4", "DS_CARGO": "PRESIDENTE",
                        "SQ_CANDIDATO": "1", "NM_CANDIDATO": "ANA", "QT_VOTOS_NOMINAIS": "9", "QT_VOTOS_NOMINAIS_VALIDOS": "9"},
    "prestacao_contas": {"SQ_CANDIDATO": "1", "NR_CPF_CNPJ_FORNECEDOR": "6", "NM_FORNECEDOR": "LOJA",
                         "DS_ORIGEM_DESPESA": "Outras", "VR_DESPESA_CONTRATADA": "7,00"},
}


@pytest.fixture
def exports_too_large_to_broadcast(spark, tmp_path):
    for name, row in EXPORTS.items():
        row = {"DT_GERACAO": "17/01/2023", "HH_GERACAO": "09:02:17", "ANO_ELEICAO": "2022", **row}
        spark.createDataFrame([tuple(row.values())], ", ".join(f"{c} string" for c in row)).write.parquet(f"{tmp_path}/{name}.parquet")
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield str(tmp_path)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
