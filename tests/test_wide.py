"""The wide table end to end from small Latin-1 CSV files, and its edge rules."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import pytest

from campaign_lake.operators.clean import clean_export
from campaign_lake.operators.wide import cheapest_votes, cost_per_vote, wide_table
from campaign_lake.plans.gold import as_gold, read_gold_table, write_gold_year
from campaign_lake.sources.exports import read_bronze

# Made-up candidates and facts; the padding in the first name and in the last
# header is deliberate, as are the sentinels and odd amounts.
CANDIDATOS = """ANO_ELEICAO;SQ_CANDIDATO;NM_CANDIDATO;SG_UF;SG_PARTIDO;DS_CARGO;DS_COR_RACA;DS_GENERO; Nome Urna
2022;1;  JOÃO LIMA ;SP;PA;DEPUTADO FEDERAL;PARDA;MASCULINO;JOÃO
2022;1;JOÃO LIMA;SP;PB;DEPUTADO FEDERAL;PARDA;MASCULINO;JOÃO
2022;2;MARIA SÁ;SP;PB;SENADOR;#NULO#;FEMININO;#NE
2022;3;ANA DIAS;RJ;PA;GOVERNADOR;PRETA;FEMININO;#NE#
2022;4;RUI MELO;RJ;PC;SENADOR;BRANCA;MASCULINO;#NULO
2022;5;RUI MELO;#NULO;PC;SENADOR;BRANCA;MASCULINO;
"""
BENS = """ANO_ELEICAO;SQ_CANDIDATO;VR_BEM_CANDIDATO
2022;1;1000,50
2022;1;499,50
2022;2;-1
2022;2;-3,00
2022;3;1.234,56
2022;4;-2,00
2022;99;10,00
"""
CONTAS = """ANO_ELEICAO;SQ_CANDIDATO;VR_DESPESA_CONTRATADA
2022;1;600,00
2022;1;400,00
2022;2;250,00
2022;3;#NULO
2022;4;2,01
2022;5;100000000,00
"""
VOTOS = """ANO_ELEICAO;SQ_CANDIDATO;NR_TURNO;QT_VOTOS_NOMINAIS;QT_VOTOS_VALIDOS
2022;1;1;100;90
2022;1;1;200;190
2022;1;2;5000;5000
2022;2;2;70;70
2022;3;1;40;40
2022;4;1;2;2
2022;5;1;1;1
"""


@pytest.fixture(scope="module")
def bronze():
    folder = tempfile.mkdtemp(prefix="bronze-")
    for name, text in (("candidatos", CANDIDATOS), ("bens", BENS), ("contas", CONTAS),
                       ("votos", VOTOS)):
        os.makedirs(os.path.join(folder, name))
        with open(os.path.join(folder, name, "part.csv"), "wb") as f:
            f.write(text.replace("\n", "\r\n").encode("latin-1"))
    return folder


def _tables(spark, bronze):
    return {n: clean_export(read_bronze(spark, os.path.join(bronze, n)))
            for n in ("candidatos", "bens", "contas", "votos")}


def test_latin1_bronze_reads_as_text(spark, bronze):
    t = _tables(spark, bronze)
    assert t["candidatos"].columns[-1] == "nome_urna"
    names = sorted(r[0] for r in t["candidatos"].select("nm_candidato").collect())
    assert names[1] == "JOÃO LIMA" and names.count("JOÃO LIMA") == 2


def test_golden_wide_table(spark, bronze):
    t = _tables(spark, bronze)
    gold = as_gold(wide_table(t["candidatos"], [(t["bens"], "vr_"), (t["contas"], "vr_"),
                                                (t["votos"], "qt_")]))
    got = {r["sq_candidato"]: (r["sg_uf"], r["sg_partido"], r["total_vr_bem_candidato"],
                               r["total_vr_despesa_contratada"], r["total_qt_votos_nominais"],
                               r["total_qt_votos_validos"], r["custo_por_voto_reais"])
           for r in gold.collect()}
    d = Decimal
    assert got == {
        "1": ("SP", "PA", d("1500.00"), d("1000.00"), 300, 280, d("3.33")),
        "2": ("SP", "PB", d("0.00"), d("250.00"), 0, 0, None),
        "3": ("RJ", "PA", d("0.00"), d("0.00"), 40, 40, d("0.00")),
        "4": ("RJ", "PC", d("-2.00"), d("2.01"), 2, 2, d("1.01")),
        "5": (None, "PC", d("0.00"), d("100000000.00"), 1, 1, None),
    }
    order = [r["sq_candidato"] for r in cheapest_votes(gold, k=10).collect()]
    assert order == ["3", "4", "1", "2", "5"]


def test_zero_votes_as_one(spark, bronze):
    t = _tables(spark, bronze)
    wide = wide_table(t["candidatos"], [(t["contas"], "vr_"), (t["votos"], "qt_")], zero_as_one=True)
    r = {x["sq_candidato"]: x["custo_por_voto_reais"] for x in wide.collect()}
    assert r["2"] == Decimal("250.00")


def test_missing_fact_drops_its_columns(spark, bronze):
    t = _tables(spark, bronze)
    wide = wide_table(t["candidatos"], [(t["bens"], "vr_"), (t["contas"], "vr_"), (None, "qt_")])
    assert not [c for c in wide.columns if c.startswith("total_qt_")]
    assert "custo_por_voto_reais" not in wide.columns
    assert cost_per_vote(wide).columns == wide.columns


def test_partitioned_write_and_rewrite(spark, bronze):
    t = _tables(spark, bronze)
    root = tempfile.mkdtemp(prefix="gold-")
    facts = [(t["bens"], "vr_"), (t["contas"], "vr_"), (t["votos"], "qt_")]
    write_gold_year(t["candidatos"], facts, root, 2022)
    parts = {(r["sg_uf"], r["ds_cargo"]) for r in read_gold_table(spark, root).collect()}
    assert (None, "SENADOR") in parts and ("SP", "SENADOR") in parts
    write_gold_year(t["candidatos"].filter("sg_uf = 'RJ'"), facts, root, 2022)
    after = {r["sg_uf"] for r in read_gold_table(spark, root).collect()}
    assert after == {"RJ"}


def test_wide_table_ignores_partitioning(spark, bronze):
    t = _tables(spark, bronze)
    facts = [(t["bens"], "vr_"), (t["contas"], "vr_"), (t["votos"], "qt_")]
    a = sorted(map(tuple, wide_table(t["candidatos"], facts).collect()))
    shuffled = [(f.repartition(7), p) for f, p in facts]
    b = sorted(map(tuple, wide_table(t["candidatos"].repartition(5), shuffled).collect()))
    assert a == b


@pytest.mark.parametrize("ansi", ["false", "true"])
def test_same_result_with_ansi_on_and_off(spark, bronze, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        t = _tables(spark, bronze)
        gold = as_gold(wide_table(t["candidatos"], [(t["bens"], "vr_"), (t["contas"], "vr_"),
                                                    (t["votos"], "qt_")]))
        got = {r["sq_candidato"]: (r["total_vr_bem_candidato"], r["custo_por_voto_reais"])
               for r in gold.collect()}
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert got == {"1": (Decimal("1500.00"), Decimal("3.33")), "2": (Decimal("0.00"), None),
                   "3": (Decimal("0.00"), Decimal("0.00")), "4": (Decimal("-2.00"), Decimal("1.01")),
                   "5": (Decimal("0.00"), None)}


def test_name_join_skips_namesakes(spark, bronze):
    from campaign_lake.operators.wide import dedup_dimension, join_by_name, project_dimension
    t = _tables(spark, bronze)
    spine = dedup_dimension(project_dimension(t["candidatos"]))
    totals = spark.createDataFrame([("2022", "ANA DIAS", 10), ("2022", "RUI MELO", 20)],
                                   "ano_eleicao string, nm_candidato string, total int")
    got = {r["sq_candidato"]: r["total"] for r in join_by_name(spine, totals).collect()}
    assert got["3"] == 10
    assert "4" not in got and "5" not in got
    assert got["1"] is None and got["2"] is None
