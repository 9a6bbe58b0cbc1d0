"""Jobs on whole archives, on small archives whose results are worked out by hand.

All exports are made up for the tests.
"""

from __future__ import annotations

from decimal import Decimal

import pytest

from campaign_lake.plans import history
from campaign_lake.sources.workspace import new_run_folder
from test_ingest import _archives


def lines(*rows: str) -> bytes:
    return "".join(r + "\r\n" for r in rows).encode("latin-1")


def test_every_year_reaches_silver(spark):
    assets = "ANO_ELEICAO;SQ_CANDIDATO;VR_BEM_CANDIDATO"
    archives = _archives(spark, [
        ("1", "bens_candidato", 2018, [("b_BRASIL.csv", lines(assets, "2018;1;10,50", "2016;2;-1", "2018;3;0,25"))]),
        ("2", "bens_candidato", 2014, [("b_SP.csv", lines(assets, "2014;1;1,00")), ("x/b_SP.csv", lines(assets, "2014;9;99,00")),
                                       ("b_RJ.txt", b"no export")]),
        ("3", "bens_candidato", 2014, [("b_RJ.CSV", lines(assets, "2014;2;2,00", "2014;3;3,00")), ("b_SP.csv", lines(assets, "2014;8;88,00"))]),
        ("4", "prestacao_contas", 2014, [("receitas_SP.csv", lines("A;B", "1;2"))]),
        ("5", "coligacoes", 2014, [("c_AC.csv", lines("ANO_ELEICAO;NOME", "2014;X"))]),
        ("6", "bens_candidato", 2016, [("b_BRASIL.csv", lines(assets, "2016;#NULO;7,00", "2016;1;1,00"))]),
        ("7", "candidatos", 2016, [("b_BRASIL.csv", b"")])])
    run = new_run_folder(spark, "test-history")
    want = {("bens_candidato", 2018, "national", 1, 3, Decimal("10.75"), True),
            ("bens_candidato", 2014, "states", 2, 3, Decimal("6.00"), True),
            ("prestacao_contas", 2014, "none", 0, 0, None, False), ("coligacoes", 2014, "states", 1, 1, None, True),
            ("bens_candidato", 2016, "national", 1, 2, Decimal("8.00"), False), ("candidatos", 2016, "national", 1, 0, None, False)}
    assert set(map(tuple, history.backfill(spark, archives, run).collect())) == want
    unreadable = archives.selectExpr("path", "domain", "ano", "CAST(raise_error('read') AS BINARY) AS content")
    assert set(map(tuple, history.backfill(spark, unreadable, run).collect())) == want


def test_malformed_lines_are_counted_and_stored(spark):
    export = lines("A;B;C", "1;2;3", '1;"2;x";3', "", "1;2", "1;2;3;4", '1;"2;3;4', "ção;;", "1;2")
    archives = _archives(spark, [("1", "candidatos", 2022, [("c_BRASIL.csv", export)]), ("2", "candidatos", 2020, [("c_SP.csv", b"x")]),
                                 ("3", "receitas", 2022, [("r_BRASIL.csv", b"A;B\n1")]), ("4", "receitas", 2020, [("r_BRASIL.csv", b"")])])
    run = new_run_folder(spark, "test-malformed")
    got = set(map(tuple, history.malformed_lines(spark, archives, run).collect()))
    assert got == {("1", "candidatos", 2022, 7, 3, 1), ("3", "receitas", 2022, 1, 1, 0), ("4", "receitas", 2020, 0, 0, 0)}
    stored = spark.read.parquet(f"{run}/malformed").orderBy("path", "line_number").collect()
    assert [tuple(r) for r in stored] == [("1", 5, 2, "1;2"), ("1", 6, 4, "1;2;3;4"), ("1", 7, 2, '1;"2;3;4'), ("1", 9, 2, "1;2"), ("3", 2, 1, "1")]


def test_debts(spark):
    contracted = spark.createDataFrame([("1", "x", 10.0), ("1", "x", 10.0), ("1", None, 5.0), ("2", "x", 1.0), (None, "x", 9.0), ("3", "x", None)],
                                       "sq_candidato string, nr_cpf_cnpj_fornecedor string, vr_despesa_contratada double")
    paid = spark.createDataFrame([("1", "x", 20.0), ("1", None, 4.995), ("2", "y", 3.0), ("4", "z", 2.0), ("5", "z", 1e30)],
                                 "sq_candidato string, nr_cpf_cnpj_fornecedor string, vr_pagto_despesa double")
    got = {r[0]: tuple(None if v is None else str(v) for v in r[1:]) for r in history.debts(contracted, paid).collect()}
    assert got == {"1": ("25.00", "25.00", "0.01", "1"), "2": ("1.00", "3.00", "-2.00", "1"), "4": ("0.00", "2.00", "-2.00", "0"),
                   "5": ("0.00", None, None, "0")}


def test_changes_between_two_versions(spark):
    old = spark.createDataFrame([("1", "A", 1, "x"), ("2", None, 2, "x"), (None, "N", 3, "x")], "sq_candidato string, a string, n int, gone string")
    new = spark.createDataFrame([("1", "a", 1, None), (None, "N", 4, "new"), ("3", "C", 1, None)], "sq_candidato string, a string, n int, more string")
    got = set(map(tuple, history.changes(old, new).collect()))
    assert got == {("1", "changed", "a", "A", "a"), ("1", "changed", "gone", "x", None), ("2", "removed", None, None, None),
                   (None, "changed", "n", "3", "4"), (None, "changed", "gone", "x", None), (None, "changed", "more", None, "new"),
                   ("3", "added", None, None, None)}


@pytest.mark.parametrize("job", [history.campaign_debts, history.gold_changes_after_refresh])
def test_jobs_find_something_in_a_year_of_archives(spark, sf001, job):
    assert job(spark, sf001).count() > 0
