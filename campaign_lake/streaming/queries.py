"""Streaming jobs run over an export root until they have caught up.

Each function streams the export files of one domain found in the root
folder (new files appended there are picked up by later runs), keeps its
checkpoint and sink in a fresh folder of shared storage, and returns the
sink's final contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaign_lake import spec
from campaign_lake.operators.clean import clean_export
from campaign_lake.plans.layers_sql import EXACT_COUNT, LAYERS_SQL, ROUND_INT
from campaign_lake.sources.exports import read_export
from campaign_lake.sources.workspace import new_run_folder
from campaign_lake.streaming import jobs


def _files(root: str, domain: str) -> tuple[str, str]:
    """Where the files of an export are, be it one file or a folder of parts.

    A stream takes a plain path for a folder; a pattern, which matches this
    export alone, also finds a single file.
    """
    return f"{root}/{domain}.parque[t]", "*"


def stream_receipts_to_silver(spark: SparkSession, root: str) -> DataFrame:
    """Receipts cleaned into silver as a restartable stream."""
    run = new_run_folder(spark, "stream-receipts")
    jobs.receipts_to_silver(spark, *_files(root, spec.RECEIPTS), f"{run}/silver", f"{run}/checkpoint")
    like = clean_export(read_export(spark, root, spec.RECEIPTS)).select(*jobs.RECEIPT_COLUMNS)
    return jobs.read_stream_silver(spark, f"{run}/silver", like)


def stream_daily_receipts_by_party(spark: SparkSession, root: str) -> DataFrame:
    """Daily receipt totals per party kept current from the receipt stream."""
    run = new_run_folder(spark, "stream-daily")
    t = jobs.daily_receipts_by_party(spark, *_files(root, spec.RECEIPTS), f"{run}/table",
                                     f"{run}/checkpoint")
    return jobs.daily_receipts_view(spark, t)


def stream_receipts_watermarked(spark: SparkSession, root: str) -> DataFrame:
    """Closed days of receipt totals per party; receipts past the watermark dropped."""
    run = new_run_folder(spark, "stream-watermark")
    jobs.watermarked_daily_receipts(spark, *_files(root, spec.RECEIPTS), f"{run}/sink",
                                    f"{run}/checkpoint")
    schema = "ano_eleicao string, sg_partido string, dt_receita date, amount decimal(25,2), rows bigint"
    return spark.read.schema(schema).parquet(f"{run}/sink")


def stream_votes_running_totals(spark: SparkSession, root: str) -> DataFrame:
    """Running first-round votes per candidate as zone results stream in."""
    run = new_run_folder(spark, "stream-votes")
    t = jobs.running_vote_totals(spark, *_files(root, spec.VOTES), f"{run}/table", f"{run}/checkpoint")
    return jobs.running_votes_view(spark, t)


def stream_expenses_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Per-candidate expense totals over distinct rows of the expense stream."""
    run = new_run_folder(spark, "stream-dedup")
    t = jobs.deduplicated_expenses(spark, *_files(root, spec.EXPENSES), f"{run}/table",
                                   f"{run}/checkpoint")
    return jobs.dedup_expenses_view(spark, t)


def stream_archive_landing(spark: SparkSession, root: str) -> DataFrame:
    """Archives landed continuously into bronze; the per-archive manifest."""
    run = new_run_folder(spark, "stream-archives")
    t = jobs.archive_landing(spark, *_files(root, "arquivos"), f"{run}/bronze", f"{run}/manifest",
                             f"{run}/work", f"{run}/checkpoint")
    out = t.read(spark)
    return out.select("path", "domain", F.col("ano").cast("int").alias("ano"), "member",
                      "landed_as", "status")


# --- reference SQL over the raw exports (DuckDB), used by the tests ---------
# A stream that has caught up holds exactly what the batch layers compute.

STREAM_RECEIPTS_TO_SILVER_SQL = LAYERS_SQL + f"""
SELECT {', '.join(jobs.RECEIPT_COLUMNS)} FROM c_receitas
"""

STREAM_DAILY_RECEIPTS_BY_PARTY_SQL = LAYERS_SQL + """
SELECT ano_eleicao, sg_partido, dt_receita,
       CAST(round(sum(CAST(vr_receita AS DECIMAL(38,10))), 2) AS DECIMAL(25,2)) AS amount,
       count(*) AS rows
FROM c_receitas WHERE dt_receita IS NOT NULL AND vr_receita IS NOT NULL GROUP BY ALL
"""

STREAM_VOTES_RUNNING_TOTALS_SQL = LAYERS_SQL + f"""
SELECT ano_eleicao, sq_candidato,
       CAST(trunc(sum({EXACT_COUNT.format(c='qt_votos_nominais')})) AS BIGINT) AS votes,
       count(*) AS zones
FROM c_votacao_nominal WHERE {ROUND_INT.format(c='nr_turno')} = 1 GROUP BY ALL
"""

STREAM_EXPENSES_DEDUP_SQL = LAYERS_SQL + """
SELECT ano_eleicao, sq_candidato, count(*) AS distinct_rows,
       CAST(round(sum(CAST(vr_despesa_contratada AS DECIMAL(38,10))), 2) AS DECIMAL(25,2)) AS amount
FROM (SELECT DISTINCT * FROM c_prestacao_contas) GROUP BY ALL
"""
