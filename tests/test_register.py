"""The candidate register upsert: latest export wins, reapplying changes nothing."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from campaign_lake.operators.register import merge_register, register_rows
from campaign_lake.plans.dimension import apply_register_export
from campaign_lake.sources.workspace import new_run_folder

COLS = ("dt_geracao string, hh_geracao string, ano_eleicao string, sq_candidato string, "
        "nm_candidato string, sg_uf string, sg_partido string, ds_cargo string, "
        "ds_sit_tot_turno string")


def _export(spark, rows):
    return spark.createDataFrame(rows, COLS)


def test_latest_export_wins_and_ties_break_by_text(spark):
    rows = [("01/01/2023", "09:00:00", "2022", "1", "ANA", "SP", "PA", "DEP", "SUPLENTE"),
            ("02/01/2023", "09:00:00", "2022", "1", "ANA", "SP", "PB", "DEP", "ELEITO"),
            ("02/01/2023", "09:00:00", "2022", "2", "RUI", "RJ", "PZ", "SEN", None),
            ("02/01/2023", "09:00:00", "2022", "2", "RUI", "RJ", "PA", "SEN", None),
            ("02/01/2023", "09:00:00", "2022", None, "X", "RJ", "PA", "SEN", None)]
    reg = {r["sq_candidato"]: (r["sg_partido"], r["ds_sit_tot_turno"])
           for r in merge_register(None, register_rows(_export(spark, rows))).collect()}
    assert reg == {"1": ("PB", "ELEITO"), "2": ("PA", None)}


def test_reapplying_and_older_exports_change_nothing(spark):
    new = _export(spark, [("02/01/2023", "09:00:00", "2022", "1", "ANA", "SP", "PB", "DEP", "ELEITO")])
    old = _export(spark, [("01/01/2023", "09:00:00", "2022", "1", "ANA", "SP", "PA", "DEP", "SUPLENTE")])
    folder = new_run_folder(spark, "test-register")
    first = sorted(map(tuple, apply_register_export(spark, folder, new).collect()))
    again = sorted(map(tuple, apply_register_export(spark, folder, new).collect()))
    older = sorted(map(tuple, apply_register_export(spark, folder, old).collect()))
    assert first == again == older
    assert first[0][4] == "PB"


def test_register_has_export_stamp(spark):
    rows = [("02/01/2023", "09:30:15", "2022", "1", "ANA", "SP", "PB", "DEP", "ELEITO")]
    r = merge_register(None, register_rows(_export(spark, rows))).select(
        F.date_format("exported_at", "yyyy-MM-dd HH:mm:ss")).first()[0]
    assert r == "2023-01-02 09:30:15"


stamps = st.sampled_from(["01/01/2023 09:00:00", "02/01/2023 09:00:00", "02/01/2023 10:00:00",
                          "31/02/2023 09:00:00"])
rows = st.lists(st.tuples(stamps, st.sampled_from(["1", "2"]), st.sampled_from(["PA", "PB", None]),
                          st.sampled_from(["ELEITO", "SUPLENTE", None])), min_size=1, max_size=8)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(first=rows, second=rows)
def test_merge_is_order_free_and_idempotent(spark, first, second):
    def export(rs):
        return _export(spark, [(s.split()[0], s.split()[1], "2022", k, "N", "SP", p, "DEP", o)
                               for s, k, p, o in rs])

    a, b = register_rows(export(first)), register_rows(export(second))
    ab = merge_register(merge_register(None, a), b)
    ba = merge_register(merge_register(None, b), a)
    again = merge_register(ab, b)
    key = lambda r: tuple(str(x) for x in r)
    assert sorted(map(tuple, ab.collect()), key=key) == sorted(map(tuple, ba.collect()), key=key) \
        == sorted(map(tuple, again.collect()), key=key)
