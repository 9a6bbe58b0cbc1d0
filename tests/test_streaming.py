"""Streaming jobs: restarts over files that arrive in parts give the batch result."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from campaign_lake.operators.clean import clean_export
from campaign_lake.plans.core import votes_by_round
from campaign_lake.plans.finance import daily_receipts
from campaign_lake.sources.exports import read_export
from campaign_lake.sources.workspace import new_run_folder
from campaign_lake.streaming import jobs, queries
from sql_comparison import rows_equal


def _split_export(spark, root, domain, parts):
    """Write an export as `parts` files appended to a folder one run at a time."""
    raw = read_export(spark, root, domain).withColumn("_p", F.abs(F.xxhash64("*")) % parts)
    folders = []
    base = tempfile.mkdtemp(prefix=f"arrivals-{domain}-")
    for i in range(parts):
        out = os.path.join(base, f"part-{i}")
        raw.filter(F.col("_p") == i).drop("_p").coalesce(1).write.parquet(out)
        folders.append(out)
    return base, folders


def _arrive(folder, target, i):
    src = [f for f in os.listdir(folder) if f.endswith(".parquet")][0]
    os.link(os.path.join(folder, src), os.path.join(target, f"{i:03d}.export.parquet"))


def test_receipts_stream_survives_restarts(spark, sf001):
    base, parts = _split_export(spark, sf001, "receitas", 3)
    inbox = tempfile.mkdtemp(prefix="inbox-")
    run = new_run_folder(spark, "test-stream-silver")
    for i, p in enumerate(parts):
        _arrive(p, inbox, i)
        jobs.receipts_to_silver(spark, inbox, "*.export.parquet", f"{run}/silver", f"{run}/ckpt")
    jobs.receipts_to_silver(spark, inbox, "*.export.parquet", f"{run}/silver", f"{run}/ckpt")
    like = clean_export(read_export(spark, sf001, "receitas")).select(*jobs.RECEIPT_COLUMNS)
    got = jobs.read_stream_silver(spark, f"{run}/silver", like)
    rows_equal([tuple(r) for r in got.collect()], [tuple(r) for r in like.collect()])


def test_daily_totals_stream_equals_batch(spark, sf001):
    base, parts = _split_export(spark, sf001, "receitas", 2)
    inbox = tempfile.mkdtemp(prefix="inbox-")
    run = new_run_folder(spark, "test-stream-daily")
    for i, p in enumerate(parts):
        _arrive(p, inbox, i)
        t = jobs.daily_receipts_by_party(spark, inbox, "*.export.parquet", f"{run}/t", f"{run}/c")
    got = jobs.daily_receipts_view(spark, t)
    batch = daily_receipts(clean_export(read_export(spark, sf001, "receitas")))
    want = batch.select("ano_eleicao", "sg_partido", "dt_receita",
                        F.round("_t", 2).cast("decimal(25,2)").alias("amount"), "rows")
    rows_equal([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def test_running_votes_stream_equals_batch(spark, sf001):
    base, parts = _split_export(spark, sf001, "votacao_nominal", 3)
    inbox = tempfile.mkdtemp(prefix="inbox-")
    run = new_run_folder(spark, "test-stream-votes")
    for i, p in enumerate(parts):
        _arrive(p, inbox, i)
        t = jobs.running_vote_totals(spark, inbox, "*.export.parquet", f"{run}/t", f"{run}/c")
    got = {(r[0], r[1]): (r[2], r[3]) for r in jobs.running_votes_view(spark, t).collect()}
    batch = votes_by_round(clean_export(read_export(spark, sf001, "votacao_nominal")))
    want = {(r["ano_eleicao"], r["sq_candidato"]): (r["votes"], r["rows"])
            for r in batch.filter("turno = 1").collect()}
    assert got == want


def test_dedup_stream_drops_repeats_across_batches(spark):
    inbox = tempfile.mkdtemp(prefix="inbox-")
    run = new_run_folder(spark, "test-stream-dedup")
    cols = "ANO_ELEICAO string, SQ_CANDIDATO string, VR_DESPESA_CONTRATADA string"
    batches = [[("2022", "1", "10,00"), ("2022", "1", "10,00"), ("2022", None, "5,00")],
               [("2022", "1", "10,00"), ("2022", "1", "2,50"), ("2022", None, "5,00")]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, cols).coalesce(1).write.parquet(f"{inbox}/tmp{i}")
        folder = f"{inbox}/tmp{i}"
        src = [f for f in os.listdir(folder) if f.endswith(".parquet")][0]
        os.link(os.path.join(folder, src), os.path.join(inbox, f"{i:03d}.export.parquet"))
        t = jobs.deduplicated_expenses(spark, inbox, "*.export.parquet", f"{run}/t", f"{run}/c")
    got = {r["sq_candidato"]: (r["distinct_rows"], str(r["amount"]))
           for r in jobs.dedup_expenses_view(spark, t).collect()}
    assert got == {"1": (2, "12.50"), None: (1, "5.00")}


def test_archive_landing_stream_equals_batch_ingest(spark, sf001):
    from campaign_lake.plans import ingest
    from campaign_lake.sources import archives as arc

    run = new_run_folder(spark, "test-stream-archives")
    archives = ingest.read_archives(spark, sf001)
    paths = sorted(r[0] for r in archives.select("path").collect())
    inbox = tempfile.mkdtemp(prefix="inbox-")
    halves = [paths[: len(paths) // 2], paths[len(paths) // 2:]]
    for i, part in enumerate(halves):
        out = f"{inbox}/tmp{i}"
        archives.filter(F.col("path").isin(part)).coalesce(1).write.parquet(out)
        _arrive(out, inbox, i)
        t = jobs.archive_landing(spark, inbox, "*.export.parquet", f"{run}/bronze", f"{run}/m",
                                 f"{run}/w", f"{run}/c")
    got = {r["path"]: (r["status"], r["landed_as"]) for r in t.read(spark).collect()}
    batch_run = new_run_folder(spark, "test-batch-archives")
    want = {r["path"]: (r["status"], r["landed_as"]) for r in
            ingest.ingest_archives(spark, archives, f"{batch_run}/bronze", f"{batch_run}/w").collect()}
    assert got == want
    a = sorted(map(tuple, arc.bronze_files(spark, f"{run}/bronze").collect()))
    b = sorted(map(tuple, arc.bronze_files(spark, f"{batch_run}/bronze").collect()))
    assert a == b


def test_replayed_batch_keeps_its_decisions(spark, sf001):
    from campaign_lake.plans import ingest
    from campaign_lake.sources import archives as arc

    run = new_run_folder(spark, "test-replay")
    archives = ingest.read_archives(spark, sf001)
    first = sorted(map(tuple, arc.ingest(spark, archives, f"{run}/bronze", f"{run}/w",
                                         reuse_plan=True).collect()), key=str)
    replay = sorted(map(tuple, arc.ingest(spark, archives, f"{run}/bronze", f"{run}/w",
                                          reuse_plan=True).collect()), key=str)
    assert first == replay


def test_watermark_drops_receipts_for_closed_days(spark):
    inbox = tempfile.mkdtemp(prefix="inbox-")
    run = new_run_folder(spark, "test-watermark")
    cols = ("ANO_ELEICAO string, SG_PARTIDO string, NM_CANDIDATO string, DT_RECEITA string, "
            "VR_RECEITA string")
    batches = [[("2022", "PA", "ANA", "01/09/2022", "10,00"), ("2022", "PA", "ANA", "20/09/2022", "5,00")],
               [("2022", "PA", "ANA", "02/09/2022", "7,00"), ("2022", "PA", "ANA", "30/09/2022", "1,00")],
               [("2022", "PA", "ANA", "15/10/2022", "2,00")]]
    for i, rows in enumerate(batches):
        out = f"{inbox}/tmp{i}"
        spark.createDataFrame(rows, cols).coalesce(1).write.parquet(out)
        _arrive(out, inbox, i)
        jobs.watermarked_daily_receipts(spark, inbox, "*.export.parquet", f"{run}/sink",
                                        f"{run}/ckpt", delay="3 days")
    got = {str(r["dt_receita"]): str(r["amount"]) for r in spark.read.parquet(f"{run}/sink").collect()}
    assert got.get("2022-09-01") == "10.00"
    assert "2022-09-02" not in got
    assert got.get("2022-09-20") == "5.00"


def test_closed_days_take_few_tasks_whatever_the_tables_need(spark, tmp_path):
    cols = "ANO_ELEICAO string, SG_PARTIDO string, NM_CANDIDATO string, DT_RECEITA string, VR_RECEITA string"
    spark.createDataFrame([("2022", "PA", "ANA", "01/09/2022", "10,00")], cols).write.parquet(f"{tmp_path}/in")
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        jobs.watermarked_daily_receipts(spark, f"{tmp_path}/in", "*.parquet", f"{tmp_path}/sink", f"{tmp_path}/ckpt")
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    assert len([p for p in (tmp_path / "ckpt/state/0").iterdir() if p.name.isdigit()]) == 8


def test_exports_in_part_files_and_another_time_zone(spark, tmp_path):
    rows = [("2022", "PA", "ANA", "01/09/2022", "10,00"), ("2022", "PA", "ANA", "02/09/2022", "5,00"),
            ("2022", "PA", "ANA", "30/09/2022", "1,00")]
    cols = "ANO_ELEICAO string, SG_PARTIDO string, NM_CANDIDATO string, DT_RECEITA string, VR_RECEITA string"
    spark.createDataFrame(rows, cols).repartition(3).write.parquet(f"{tmp_path}/receitas.parquet")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        daily = queries.stream_daily_receipts_by_party(spark, str(tmp_path)).collect()
        closed = queries.stream_receipts_watermarked(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert {str(r["dt_receita"]): r["rows"] for r in daily} == {"2022-09-01": 1, "2022-09-02": 1, "2022-09-30": 1}
    assert {str(r["dt_receita"]) for r in closed} <= {"2022-09-01", "2022-09-02"}


@pytest.mark.parametrize("query,table", [
    (queries.stream_receipts_to_silver, "receitas"), (queries.stream_daily_receipts_by_party, "receitas"),
    (queries.stream_receipts_watermarked, "receitas"), (queries.stream_votes_running_totals, "votacao_nominal"),
    (queries.stream_expenses_dedup, "prestacao_contas"), (queries.stream_archive_landing, "arquivos")],
    ids=lambda x: getattr(x, "__name__", x))
def test_one_file_and_a_folder_of_parts_stream_alike(spark, data_dir, tmp_path, query, table):
    one = f"{data_dir}/sf0.001"
    rows = spark.read.parquet(f"{one}/{table}.parquet")
    rows.coalesce(1).write.parquet(f"{tmp_path}/{table}.parquet")
    assert os.path.isfile(f"{one}/{table}.parquet") and os.path.isdir(f"{tmp_path}/{table}.parquet")
    got, want = query(spark, str(tmp_path)), query(spark, one)
    rows_equal([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])
