"""Archive listing, member choice, landing, restarts and the yearly run."""

from __future__ import annotations

import datetime
import io
import os
import zipfile

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from campaign_lake.operators.wide import MissingSpine
from campaign_lake.plans import core, ingest
from campaign_lake.sources import archives as arc
from campaign_lake.sources.workspace import new_run_folder

SCHEMA = "path string, domain string, ano int, modified timestamp_ntz, length bigint, content binary"


def _zip(entries):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in entries:
            z.writestr(name, data)
    return buf.getvalue()


def _archives(spark, items):
    rows = []
    for path, domain, ano, entries in items:
        content = _zip(entries)
        rows.append((path, domain, ano, datetime.datetime(2024, 1, 1), len(content), content))
    return spark.createDataFrame(rows, SCHEMA)


# Made-up archive contents.
CSV = "ANO_ELEICAO;SQ_CANDIDATO;VR_BEM_CANDIDATO\r\n2022;1;10,00\r\n".encode("latin-1")


@pytest.fixture()
def odd_archives(spark):
    return _archives(spark, [
        ("a/1.zip", "bens_candidato", 2022, [("x_SP.csv", b"sp"), ("x_BRASIL.txt", b"t"),
                                              ("x_brasil.csv", CSV), ("y_BRASIL.csv", b"y")]),
        ("a/2.zip", "prestacao_contas", 2022, [("receitas_BRASIL.csv", b"r"),
                                                ("despesas_contratadas_BRASIL.csv", CSV)]),
        ("a/3.zip", "candidatos", 2022, [("BRASIL/x_SP.csv", CSV)]),
        ("a/4.zip", "votacao_nominal", 2022, [("leiame.pdf", b"p"), ("z_GO.csv", b"g")]),
        ("a/5.zip", "votacao_nominal", 2022, [("../v_BRASIL.csv", CSV)]),
        ("a/6.zip", "bens_candidato", 2022, [("b_BRASIL.csv", b"later copy")]),
        ("a/7.zip", "bens_candidato", 2018, [("b_BRASIL.csv", CSV)]),
    ])


def test_members_in_directory_order(spark, odd_archives):
    m = arc.archive_members(odd_archives).filter("path = 'a/1.zip'").orderBy("position").collect()
    assert [r["member"] for r in m] == ["x_SP.csv", "x_BRASIL.txt", "x_brasil.csv", "y_BRASIL.csv"]
    assert [r["size"] for r in m] == [2, 1, len(CSV), 1]


def test_member_choice(spark, odd_archives):
    sel = {r["path"]: (r["member"], r["basename"], r["matched"]) for r in
           arc.select_member(odd_archives, arc.archive_members(odd_archives)).collect()}
    assert sel["a/1.zip"] == ("x_brasil.csv", "x_brasil.csv", True)
    assert sel["a/2.zip"] == ("despesas_contratadas_BRASIL.csv", "despesas_contratadas_BRASIL.csv", True)
    assert sel["a/3.zip"] == ("BRASIL/x_SP.csv", "x_SP.csv", True)
    assert sel["a/4.zip"] == (None, None, False)
    assert sel["a/5.zip"] == ("../v_BRASIL.csv", "v_BRASIL.csv", True)


def test_ingest_lands_once_and_rerun_lands_nothing(spark, odd_archives):
    run = new_run_folder(spark, "test-ingest")
    bronze = f"{run}/bronze"
    first = {r["path"]: (r["status"], r["landed_as"]) for r in
             ingest.ingest_archives(spark, odd_archives, bronze, f"{run}/w1").collect()}
    assert first["a/1.zip"] == ("landed", "x_brasil.csv")
    assert first["a/4.zip"] == ("no_member", None)
    assert first["a/5.zip"] == ("landed", "v_BRASIL.csv")
    assert first["a/6.zip"] == ("skipped", None)
    assert first["a/7.zip"] == ("landed", "b_BRASIL.csv")
    files = {(r["domain"], r["ano"], r["file_name"]): r["bytes"] for r in
             ingest.bronze_listing(spark, bronze).collect()}
    assert files[("bens_candidato", 2022, "x_brasil.csv")] == len(CSV)
    assert ("votacao_nominal", 2022, "v_BRASIL.csv") in files
    local = bronze[len("file:"):] if bronze.startswith("file:") else bronze
    with open(os.path.join(local, "bens_candidato", "ano=2022", "x_brasil.csv"), "rb") as f:
        assert f.read() == CSV
    second = ingest.ingest_archives(spark, odd_archives, bronze, f"{run}/w2").collect()
    assert {r["status"] for r in second} <= {"skipped", "no_member"}
    again = {(r["domain"], r["ano"], r["file_name"]): r["bytes"] for r in
             ingest.bronze_listing(spark, bronze).collect()}
    assert again == files


def test_finished_work_is_not_read_again(spark, odd_archives):
    run = new_run_folder(spark, "test-unread")
    first = ingest.ingest_archives(spark, odd_archives, f"{run}/bronze", f"{run}/w1").collect()
    assert all(r["member"] is None for r in first if r["status"] != "landed")
    # Reading any content ends the run; a domain-year without a member would still be opened.
    unreadable = odd_archives.filter("path != 'a/3.zip'").withColumn("content", F.expr("CAST(raise_error('read') AS BINARY)"))
    again = ingest.ingest_archives(spark, unreadable, f"{run}/bronze", f"{run}/w2").collect()
    assert {r["status"] for r in again} == {"skipped"}


ENDINGS = [b"", b"no line feed", b"a;b\n", b"a\r\nb\r\n\r\n", b"\xc3\nlast in Latin-1: \xc3", b"\n", bytes(range(256)) * 9_000, b"x" * 3_000_000]


@pytest.mark.parametrize("scheme", ["", "viewfs://lake"])
def test_members_land_unchanged_on_any_storage(spark, tmp_path, scheme):
    # Files on disk in place of a column of contents; the second storage is one that only Spark can write.
    spark._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.lake.link./lake", f"file://{tmp_path}")
    rows = []
    for year, data in enumerate(ENDINGS, 2000):
        (tmp_path / f"{year}.zip").write_bytes(_zip([("leiame.pdf", b"p"), (f"x é_{year}_BRASIL.csv", data)]))
        rows.append((f"file:{tmp_path}/{year}.zip", "candidatos", year))
    archives = spark.createDataFrame(rows, "path string, domain string, ano int")
    bronze = f"{scheme}/lake/bronze" if scheme else f"{tmp_path}/bronze"
    got = ingest.ingest_archives(spark, archives, bronze, f"{tmp_path}/work").collect()
    assert {r["status"] for r in got} == {"landed"}
    for year, data in enumerate(ENDINGS, 2000):
        assert (tmp_path / "bronze" / "candidatos" / f"ano={year}" / f"x é_{year}_BRASIL.csv").read_bytes() == data
    assert ingest.bronze_listing(spark, bronze).count() == len(ENDINGS)


def test_a_stopped_run_shows_nothing(spark, odd_archives):
    run = new_run_folder(spark, "test-stopped")
    # The second archive of votes can't be read, which ends the run after those of other domain-years have landed.
    broken = F.when(F.col("path") == "a/5.zip", F.expr("CAST(raise_error('stopped') AS BINARY)")).otherwise(F.col("content"))
    with pytest.raises(Exception, match="stopped"):
        ingest.ingest_archives(spark, odd_archives.withColumn("content", broken), f"{run}/bronze", f"{run}/w").collect()
    before = set(map(tuple, ingest.bronze_listing(spark, f"{run}/bronze").collect()))
    ingest.ingest_archives(spark, odd_archives, f"{run}/bronze", f"{run}/w2")
    after = set(map(tuple, ingest.bronze_listing(spark, f"{run}/bronze").collect()))
    assert len(after) == 5 and {f for f in after if f[0] != "votacao_nominal"} == before


def test_restart_equals_one_run(spark, odd_archives):
    run = new_run_folder(spark, "test-restart")
    whole = f"{run}/whole"
    ingest.ingest_archives(spark, odd_archives, whole, f"{run}/w0")
    split = f"{run}/split"
    ingest.ingest_archives(spark, odd_archives.filter(F.col("path") <= "a/3.zip"), split, f"{run}/w1")
    ingest.ingest_archives(spark, odd_archives, split, f"{run}/w2")
    a = sorted(map(tuple, ingest.bronze_listing(spark, whole).collect()))
    b = sorted(map(tuple, ingest.bronze_listing(spark, split).collect()))
    assert a == b


def test_pending_loads(spark, odd_archives):
    landed = spark.createDataFrame([("bens_candidato", 2022, "f.csv", 1)],
                                   "domain string, ano int, file_name string, bytes bigint")
    got = {(r["domain"], r["ano"]): r["archives"]
           for r in arc.pending_loads(odd_archives, landed).collect()}
    assert ("bens_candidato", 2022) not in got
    assert got[("votacao_nominal", 2022)] == 2 and got[("bens_candidato", 2018)] == 1


def test_run_year_builds_registered_table(spark, sf001):
    archives = ingest.read_archives(spark, sf001)
    run = new_run_folder(spark, "test-run-year")
    report = ingest.run_year(spark, archives, run, 2024)
    assert {r["status"] for r in report["manifest"].collect()} >= {"landed"}
    rows = spark.sql("SELECT * FROM campaign_analytics WHERE ano = 2024").collect()
    assert rows and all(r["ano"] == 2024 for r in rows)
    again = ingest.run_year(spark, archives, run, 2024)
    assert {r["status"] for r in again["manifest"].collect()} <= {"no_member"}
    rows2 = spark.sql("SELECT * FROM campaign_analytics WHERE ano = 2024").collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, rows2))


def test_run_year_needs_a_register(spark, sf001):
    archives = ingest.read_archives(spark, sf001).filter("domain != 'candidatos'")
    with pytest.raises(MissingSpine):
        ingest.run_year(spark, archives, new_run_folder(spark, "test-no-register"), 2024)


def test_run_year_from_quoted_exports(spark):
    # Made-up exports: a `;`, a backslash and a doubled quote inside quotes, an empty field for NULL.
    register = ('"ANO_ELEICAO";"SQ_CANDIDATO";"NM_CANDIDATO";"SG_UF";"SG_PARTIDO";"DS_CARGO";"DS_COR_RACA";"DS_GENERO"\r\n'
                '"2022";"1";"ANA; ""NINA""";"SP";"AA";"SENADOR";"PARDA";"FEMININO"\r\n'
                '"2022";"2";"RUI\\";"SP";"BB";"SENADOR";;"MASCULINO"\r\n')
    votes = ('"ANO_ELEICAO";"NR_TURNO";"SQ_CANDIDATO";"QT_VOTOS_NOMINAIS";"QT_VOTOS_NOMINAIS_VALIDOS"\r\n'
             '"2022";"1";"1";"10";"9"\r\n"2022";"1";"1";"5";"5"\r\n"2022";"2";"1";"99";"99"\r\n')
    archives = _archives(spark, [("a", "candidatos", 2022, [("c_BRASIL.csv", register.encode("latin-1"))]),
                                 ("b", "votacao_nominal", 2022, [("v_BRASIL.csv", votes.encode("latin-1"))])])
    ingest.run_year(spark, archives, new_run_folder(spark, "test-quoted"), 2022)
    rows = spark.sql("SELECT nm_candidato, ds_cor_raca, total_qt_votos_nominais AS votes FROM campaign_analytics").collect()
    assert sorted(map(tuple, rows)) == [('ANA; "NINA"', "PARDA", 15), ("RUI\\", None, 0)]


def test_year_of_archives_fills_every_column(spark, sf001):
    rows = ingest.run_year_from_archives(spark, sf001)
    assert rows.columns == core.gold_campaign_analytics(spark, sf001).columns
    totals = rows.agg(*(F.sum(c).alias(c) for c in rows.columns if c.startswith("total_"))).first()
    assert len(totals) == 4 and all(t > 0 for t in totals)


def test_unreadable_archive_has_no_member(spark):
    # Made-up bytes that are not a ZIP file.
    rows = [("bad.zip", "candidatos", 2022, datetime.datetime(2024, 1, 1), 4, b"oops")]
    bad = spark.createDataFrame(rows, SCHEMA)
    assert arc.archive_members(bad).count() == 0
    sel = arc.select_member(bad, arc.archive_members(bad)).first()
    assert sel["matched"] is False and sel["member"] is None


names = st.lists(st.sampled_from(["x_SP.csv", "x_BRASIL.txt", "x_brasil.csv", "y_BRASIL.CSV",
                                  "BRASIL/z.csv", "../w_BRASIL.csv", "leiame.pdf",
                                  "despesas_contratadas_BRASIL.csv", "receitas_BRASIL.csv"]),
                 min_size=1, max_size=6, unique=True)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(entries=names, domain=st.sampled_from(["bens_candidato", "prestacao_contas"]))
def test_member_choice_follows_the_rule(spark, entries, domain):
    df = _archives(spark, [("p.zip", domain, 2022, [(n, b"x") for n in entries])])
    got = arc.select_member(df, arc.archive_members(df)).first()["member"]

    def ok(n):
        u = n.upper()
        return u.endswith(".CSV") and "BRASIL" in u and (
            domain != "prestacao_contas" or "DESPESAS_CONTRATADAS" in u)

    assert got == next((n for n in entries if ok(n)), None)


def test_refresh_replaces_only_what_newer_downloads_change(spark):
    header = "ANO_ELEICAO;SQ_CANDIDATO;NM_CANDIDATO;SG_UF;SG_PARTIDO;DS_CARGO;DS_COR_RACA;DS_GENERO\r\n"

    def register(party, key="1"):
        return [("cand_BRASIL.csv", (header + f"2022;{key};ANA;SP;{party};SENADOR;X;Y\r\n").encode("latin-1"))]

    def assets(amount, key="1", name="bens_BRASIL.csv"):
        return [(name, f"ANO_ELEICAO;SQ_CANDIDATO;VR_BEM_CANDIDATO\r\n2022;{key};{amount}\r\n".encode("latin-1"))]

    def later(items):
        return _archives(spark, items).withColumn("modified", F.expr("modified + INTERVAL 1 DAY"))

    def rows():
        gold = ingest.query_gold(spark, "SELECT sg_partido, total_vr_bem_candidato FROM campaign_analytics")
        return [(r[0], str(r[1])) for r in gold.collect()]

    run = new_run_folder(spark, "test-refresh")
    first = _archives(spark, [("a.zip", "candidatos", 2022, register("PA")),
                              ("b.zip", "bens_candidato", 2022, assets("10,00"))])
    ingest.run_year(spark, first, run, 2022)
    assert ingest.refresh_year(spark, first, run, 2022) == [] and rows() == [("PA", "10.00")]
    newer = first.unionByName(later([("0.zip", "candidatos", 2022, register("PB"))]))
    assert ingest.refresh_year(spark, newer, run, 2022) == ["candidatos"] and rows() == [("PB", "10.00")]
    assert ingest.refresh_year(spark, newer, run, 2022) == []
    # A member of another name takes the old file's place; without keys it fails the gate and silver stays.
    keyless = newer.unionByName(later([("c.zip", "bens_candidato", 2022, assets("99,00", "#NULO", "neu_BRASIL.csv"))]))
    assert ingest.refresh_year(spark, keyless, run, 2022) == ["bens_candidato"] and rows() == [("PB", "10.00")]
    assert ingest.bronze_listing(spark, f"{run}/bronze").count() == 2
