"""Property tests: the wide table against a plain-Python computation of its rules.

Rows are generated with odd values on purpose: sentinels, thousands
separators, repeated keys, NULL keys, unreadable rounds and counts.
"""

from __future__ import annotations

import re
from decimal import ROUND_DOWN, ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from campaign_lake.operators.clean import clean_export
from campaign_lake.operators.wide import wide_table

NUMBER = re.compile(r" *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)? *")
TOKENS = {"#NULO", "#NULO#", "#NE"}

keys = st.sampled_from(["1", "2", "3", None, "#NULO"])
names = st.sampled_from(["ANA", "RUI", " ANA ", None, "#NE", "BIA"])
states = st.sampled_from(["SP", "RJ", None, "#NULO"])
amounts = st.one_of(
    st.sampled_from(["12,5", "1.234,56", "-1", "-3,00", "#NULO", None, "abc", " 5,00 ", "-2,00",
                     "0", "R$ 3,00", "99999999999999,99"]),
    st.integers(min_value=-10**6, max_value=10**8).map(lambda c: f"{c // 100},{abs(c) % 100:02d}"))
rounds = st.sampled_from(["1", "01", "2", "1.0", None, "#NULO"])
counts = st.one_of(st.sampled_from(["-1", "NaN", "1.234", None, "#NULO", "x"]),
                   st.integers(min_value=0, max_value=5000).map(str))


def _money(t):
    if t is None or t in TOKENS:
        return None
    s = t.replace(",", ".")
    if not NUMBER.fullmatch(s):
        return None
    v = float(s.strip())
    return None if v in (-1.0, -3.0) else v


def _exact(v: float) -> Decimal:
    return Decimal(repr(v)).quantize(Decimal("1e-10"), rounding=ROUND_HALF_UP)


def _int(t):
    if t is None or t in TOKENS or not re.fullmatch(r" *[+-]?[0-9]+ *", t):
        return None
    return int(t)


def _count(t):
    if t is None or t in TOKENS or not NUMBER.fullmatch(t):
        return None
    return Decimal(t.strip())


def _clean(v):
    return None if v in TOKENS else v


def _expected(cands, assets, expenses, votes):
    spine = {}
    for k, n, uf in cands:
        k, n, uf = _clean(k), _clean(n), _clean(uf)
        n = n.strip(" ") if n is not None else None
        row = (n, uf, "P", "C", "R", "G")
        cur = spine.get(k)
        order = tuple((x is not None, x or "") for x in row)
        if cur is None or order < tuple((x is not None, x or "") for x in cur):
            spine[k] = row

    def money_total(rows):
        tot = {}
        for k, t in rows:
            k, v = _clean(k), _money(t)
            if k is None or v is None:
                continue
            tot[k] = tot.get(k, Decimal(0)) + _exact(v)
        return tot

    a, e = money_total(assets), money_total(expenses)
    vt = {}
    for k, r, q in votes:
        k = _clean(k)
        if k is None or _int(_clean(r)) != 1:
            continue
        c = _count(_clean(q))
        if c is not None:
            vt[k] = vt.get(k, Decimal(0)) + c
    out = {}
    for k, row in spine.items():
        def fill(d):
            if k is None or k not in d:
                return Decimal("0.00")
            r = d[k].quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            return r if abs(r) < 10**13 else None
        assets_t, exp_t = fill(a), fill(e)
        v = int(vt[k].to_integral_value(rounding=ROUND_DOWN)) if k is not None and k in vt else 0
        ratio = None
        if exp_t is not None and v != 0:
            q = (exp_t / Decimal(v)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            ratio = q if abs(q) < 10**8 else None
        out[k] = (row[0], row[1], assets_t, exp_t, v, ratio)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(cands=st.lists(st.tuples(keys, names, states), min_size=1, max_size=8),
       assets=st.lists(st.tuples(keys, amounts), max_size=10),
       expenses=st.lists(st.tuples(keys, amounts), max_size=10),
       votes=st.lists(st.tuples(keys, rounds, counts), max_size=12))
def test_wide_table_matches_rules(spark, cands, assets, expenses, votes):
    def frame(rows, schema):
        return clean_export(spark.createDataFrame([("2022", *r) for r in rows], schema))

    spine = frame(cands, "ANO_ELEICAO string, SQ_CANDIDATO string, NM_CANDIDATO string, "
                         "SG_UF string").selectExpr("*", "'P' AS sg_partido", "'C' AS ds_cargo",
                                                    "'R' AS ds_cor_raca", "'G' AS ds_genero")
    a = frame(assets, "ANO_ELEICAO string, SQ_CANDIDATO string, VR_BEM_CANDIDATO string")
    e = frame(expenses, "ANO_ELEICAO string, SQ_CANDIDATO string, VR_DESPESA_CONTRATADA string")
    v = frame(votes, "ANO_ELEICAO string, SQ_CANDIDATO string, NR_TURNO string, QT_VOTOS_NOMINAIS string")
    got = {r["sq_candidato"]: (r["nm_candidato"], r["sg_uf"], r["total_vr_bem_candidato"],
                               r["total_vr_despesa_contratada"], r["total_qt_votos_nominais"],
                               r["custo_por_voto_reais"])
           for r in wide_table(spine, [(a, "vr_"), (e, "vr_"), (v, "qt_")]).collect()}
    assert got == _expected(cands, assets, expenses, votes)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(keys, amounts), max_size=15))
def test_cleaning_keeps_rows_and_parses_like_the_rule(spark, rows):
    df = spark.createDataFrame([(k, t) for k, t in rows],
                               "SQ_CANDIDATO string, VR_RECEITA string")
    got = [r[1] for r in clean_export(df).collect()]
    assert len(got) == len(rows)
    assert sorted(got, key=lambda x: (x is None, x)) == \
        sorted((_money(t) for _, t in rows), key=lambda x: (x is None, x))
