"""Cleaning rules on small hand-built rows, including odd values."""

from __future__ import annotations

import datetime

import pytest

from campaign_lake.functions import parse_dmy, parse_money, read_exact, read_int
from campaign_lake.operators.clean import NameCollision, clean_export, name_mapping, normalize_names


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr("v")).collect()]


def test_money_parsing(spark):
    got = _one(spark, ["12,5", "12.5", "1.234,56", "abc", "R$ 10,00", " 5,00 ", "-2,00", "-1",
                       "-3,00", "0", None, "1e3", "NaN", "Infinity"], parse_money)
    assert got == [12.5, 12.5, None, None, None, 5.0, -2.0, None, None, 0.0, None, 1000.0,
                   None, None]


def test_round_reading(spark):
    assert _one(spark, ["1", "01", "2", None, "x", "1.0", " 1 "], read_int) == [1, 1, 2, None, None,
                                                                                 None, 1]


def test_count_reading_is_exact(spark):
    got = _one(spark, ["10", "-1", "x", "1.234", "NaN", None], read_exact)
    assert [None if g is None else float(g) for g in got] == [10.0, -1.0, None, 1.234, None, None]


def test_strict_day_first_dates(spark):
    got = _one(spark, ["02/10/2022", "31/02/2022", "2022-10-02", "1/9/2022", "#NULO"], parse_dmy)
    assert got == [datetime.date(2022, 10, 2), None, None, None, None]


def test_name_normalization():
    m = name_mapping([" Nome Urna", "A  B", "SQ_CANDIDATO", "NM_CANDIDATO "])
    assert [x[2] for x in m] == ["nome_urna", "a__b", "sq_candidato", "nm_candidato"]
    assert not any(x[3] for x in m)


def test_name_collision_is_rejected(spark):
    df = spark.createDataFrame([("a", "b")], "`NM X` string, `nm x` string")
    with pytest.raises(NameCollision):
        normalize_names(df)
    with pytest.raises(NameCollision):
        clean_export(df)


def test_clean_export_tokens_trim_and_types(spark):
    rows = [("1", "  JOÃO LIMA ", "#NULO#", "1000,50", "02/10/2022"),
            ("2", " #NE", "#NE", "-1", "31/02/2022"),
            ("3", "   ", "#NE#", "1.234,56", None),
            ("#NULO", "#nulo", "x", "-2,00", "2022-10-02")]
    df = spark.createDataFrame(rows, "SQ_CANDIDATO string, NM_CANDIDATO string, DS_COR_RACA string, "
                                     "VR_RECEITA string, DT_RECEITA string")
    out = clean_export(df)
    assert out.columns == ["sq_candidato", "nm_candidato", "ds_cor_raca", "vr_receita", "dt_receita"]
    assert dict(out.dtypes)["vr_receita"] == "double"
    assert dict(out.dtypes)["dt_receita"] == "date"
    got = [tuple(r) for r in out.collect()]
    assert got == [("1", "JOÃO LIMA", None, 1000.5, datetime.date(2022, 10, 2)),
                   ("2", "#NE", None, None, None),
                   ("3", "", "#NE#", None, None),
                   (None, "#nulo", "x", -2.0, None)]


def test_cleaning_keeps_every_row(spark):
    rows = [("1", "A")] * 3 + [(None, None)]
    df = spark.createDataFrame(rows, "SQ_CANDIDATO string, NM_CANDIDATO string")
    assert clean_export(df).count() == 4


def test_cleaning_is_one_projection(spark):
    df = spark.createDataFrame([("1", "2,5")], "SQ_CANDIDATO string, VR_BEM_CANDIDATO string")
    plan = clean_export(df)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Project") == 1


def test_single_step_operators(spark):
    from campaign_lake.operators.clean import null_sentinels, parse_amounts, parse_dates, trim_names
    df = spark.createDataFrame([("#NE", " a ", "1,5", "01/02/2022"), ("#NE#", "b", "-3", "x")],
                               "nm_x string, nm_candidato string, vr_y string, dt_receita string")
    step = parse_dates(trim_names(parse_amounts(null_sentinels(df))))
    assert [tuple(r) for r in step.collect()] == [
        (None, "a", 1.5, datetime.date(2022, 2, 1)), ("#NE#", "b", None, None)]
