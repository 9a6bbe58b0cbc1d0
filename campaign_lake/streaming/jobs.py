"""Structured Streaming jobs over export files as they arrive.

Each job reads a folder of export files as a stream (`maxFilesPerTrigger`
bounds a micro-batch), applies the same cleaning as the batch jobs, and
writes to a sink whose progress is tracked in a checkpoint folder, so a
stopped job resumes where it left off: files already committed are not
read again and no output row is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaign_lake import spec
from campaign_lake.functions import count_total, exact_sum, money, read_exact, read_int
from campaign_lake.operators.clean import clean_export
from campaign_lake.sources import archives as arc
from campaign_lake.streaming.sinks import KeyedTable, await_all

RECEIPT_COLUMNS = ("ano_eleicao", "nm_candidato", "sg_partido", "nr_cpf_cnpj_doador", "nm_doador",
                   "ds_fonte_receita", "ds_origem_receita", "dt_receita", "vr_receita")


def export_stream(spark: SparkSession, folder: str, glob: str, files_per_batch: int = 1000) -> DataFrame:
    """A stream of the export files matching `glob` in `folder`, as text columns.

    The schema is taken from the files present when the stream starts.
    """
    schema = spark.read.option("pathGlobFilter", glob).parquet(folder).schema
    return (spark.readStream.schema(schema).option("pathGlobFilter", glob)
            .option("maxFilesPerTrigger", files_per_batch).parquet(folder))


def receipts_to_silver(spark: SparkSession, folder: str, glob: str, sink: str,
                       checkpoint: str, files_per_batch: int = 1000) -> None:
    """Clean receipt exports into silver as files arrive; runs until caught up.

    The Parquet file sink records each committed micro-batch in its own log,
    which with the checkpoint gives exactly-once output across restarts.
    """
    rows = clean_export(export_stream(spark, folder, glob, files_per_batch)).select(*RECEIPT_COLUMNS)
    q = (rows.writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .option("path", sink).partitionBy(spec.YEAR).outputMode("append")
         .trigger(availableNow=True).start())
    await_all(q)


def read_stream_silver(spark: SparkSession, sink: str, like: DataFrame) -> DataFrame:
    """Rows committed by `receipts_to_silver`, typed like the cleaned rows."""
    return spark.read.schema(like.schema).parquet(sink).select(*RECEIPT_COLUMNS)


def _keyed_update(agg: DataFrame, table: KeyedTable, checkpoint: str) -> None:
    q = (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(table.write_batch).trigger(availableNow=True).start())
    await_all(q)


def daily_receipts_by_party(spark: SparkSession, folder: str, glob: str, table: str,
                            checkpoint: str, files_per_batch: int = 1000) -> KeyedTable:
    """Keep daily receipt totals per party up to date; late receipts update old days.

    State per (year, party, day) has no expiry, so a rectified receipt
    arriving weeks later still lands in its day.
    """
    rec = clean_export(export_stream(spark, folder, glob, files_per_batch)).filter(
        F.col("dt_receita").isNotNull() & F.col("vr_receita").isNotNull())
    agg = rec.groupBy(spec.YEAR, "sg_partido", "dt_receita").agg(
        exact_sum(F.col("vr_receita")).alias("total"), F.count(F.lit(1)).alias("rows"))
    out = KeyedTable(table, [spec.YEAR, "sg_partido", "dt_receita"])
    _keyed_update(agg, out, checkpoint)
    return out


def daily_receipts_view(spark: SparkSession, table: KeyedTable) -> DataFrame:
    df = table.read(spark)
    return df.select(spec.YEAR, "sg_partido", "dt_receita",
                     money(F.col("total"), dtype="decimal(25,2)", limit=10**23).alias("amount"),
                     "rows")


def watermarked_daily_receipts(spark: SparkSession, folder: str, glob: str, sink: str,
                               checkpoint: str, delay: str = "3 days",
                               files_per_batch: int = 1, state_partitions: int = 8) -> None:
    """Daily receipt totals per party emitted once their day closes.

    The receipt date is the event time; a day is final once the watermark
    (latest receipt date seen minus `delay`) has passed it, and receipts for
    days already final are dropped as too late.  Days are counted from
    midnight to midnight whatever the session's time zone.

    Only the totals of open days are held, however much has been read, so
    `state_partitions` of them do.  Every batch runs a task for each and hears
    from all of them; with the session's number, which suits whole tables, that
    would grow with the number of files times the size of the tables.
    """
    rec = clean_export(export_stream(spark, folder, glob, files_per_batch)).filter(
        F.col("dt_receita").isNotNull() & F.col("vr_receita").isNotNull())
    day = 24 * 60 * 60
    rec = rec.withColumn("event_time", F.timestamp_seconds(F.unix_date("dt_receita") * F.lit(day).cast("long")))
    agg = (rec.withWatermark("event_time", delay)
           .groupBy(F.window("event_time", "1 day"), spec.YEAR, "sg_partido")
           .agg(exact_sum(F.col("vr_receita")).alias("total"), F.count(F.lit(1)).alias("rows")))
    closed = F.date_from_unix_date((F.unix_seconds("window.start") / day).cast("int"))
    out = agg.select(spec.YEAR, "sg_partido", closed.alias("dt_receita"),
                     money(F.col("total"), dtype="decimal(25,2)", limit=10**23).alias("amount"),
                     "rows")
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", state_partitions)
    try:  # a query keeps the settings that it starts with
        q = (out.writeStream.format("parquet").option("checkpointLocation", checkpoint)
             .option("path", sink).outputMode("append").trigger(availableNow=True).start())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    await_all(q)


def running_vote_totals(spark: SparkSession, folder: str, glob: str, table: str,
                        checkpoint: str, files_per_batch: int = 1000) -> KeyedTable:
    """First-round vote totals per candidate, updated as zone results stream in."""
    v = clean_export(export_stream(spark, folder, glob, files_per_batch)).filter(read_int(spec.ROUND) == 1)
    agg = v.groupBy(spec.YEAR, spec.KEY).agg(
        F.sum(read_exact("qt_votos_nominais")).alias("total"),
        F.count(F.lit(1)).alias("zones"))
    out = KeyedTable(table, [spec.YEAR, spec.KEY])
    _keyed_update(agg, out, checkpoint)
    return out


def running_votes_view(spark: SparkSession, table: KeyedTable) -> DataFrame:
    return table.read(spark).select(spec.YEAR, spec.KEY, count_total(F.col("total")).alias("votes"),
                                    "zones")


def deduplicated_expenses(spark: SparkSession, folder: str, glob: str, table: str,
                          checkpoint: str, files_per_batch: int = 1000) -> KeyedTable:
    """Per-candidate expense totals over distinct rows, dropping repeats however late.

    Every distinct row seen is kept in the deduplication state (restored
    from the checkpoint on restart), so a repeat is recognized no matter
    how far apart the copies arrive.
    """
    exp = clean_export(export_stream(spark, folder, glob, files_per_batch)).dropDuplicates()
    v = F.col("vr_despesa_contratada")
    agg = exp.groupBy(spec.YEAR, spec.KEY).agg(
        F.count(F.lit(1)).alias("distinct_rows"), exact_sum(v).alias("total"), F.count(v).alias("n"))
    out = KeyedTable(table, [spec.YEAR, spec.KEY])
    _keyed_update(agg, out, checkpoint)
    return out


def dedup_expenses_view(spark: SparkSession, table: KeyedTable) -> DataFrame:
    return table.read(spark).select(
        spec.YEAR, spec.KEY, "distinct_rows",
        money(F.col("total"), present=F.col("n"), dtype="decimal(25,2)", limit=10**23).alias("amount"))


def archive_landing(spark: SparkSession, folder: str, glob: str, bronze: str, manifests: str,
                    work: str, checkpoint: str, files_per_batch: int = 1000) -> KeyedTable:
    """Land archives as they appear, each domain-year once, resuming after a stop.

    Each micro-batch runs the batch ingest over its archives.  The batch's
    plan is stored under its batch id before landing, so a batch retried
    after a failure replays the same decisions instead of seeing its own
    half-landed files as earlier landings.
    """
    src = export_stream(spark, folder, glob, files_per_batch)
    table = KeyedTable(manifests, ["path"])

    def land(batch: DataFrame, batch_id: int) -> None:
        manifest = arc.ingest(batch.sparkSession, batch, bronze, f"{work}/batch={batch_id}",
                              reuse_plan=True)
        table.write_batch(manifest, batch_id)

    q = (src.writeStream.option("checkpointLocation", checkpoint).foreachBatch(land)
         .trigger(availableNow=True).start())
    await_all(q)
    return table
