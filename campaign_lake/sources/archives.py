"""Downloaded ZIP archives: list members, pick the national CSV, land it in bronze.

Archives are rows (path, domain, ano), with their bytes in a column `content` or, where
that is missing, in the file at `path`.  A file is opened in place: its directory is read
from the end, then only the wanted entry, so its size doesn't matter.

Landing goes by paths first.  Only archives of domain-years without a file are opened,
in ascending path, and nothing else of them is read before.  The entry leaves its task
in pieces of about a megabyte, which Spark's own writer puts into a hidden folder of
bronze; a complete file then moves to its place.  So any storage that Spark can write
will do, and a stopped or repeated task leaves nothing that readers or the next run see.
"""

from __future__ import annotations

import hashlib
import io
import json
import re
import sys
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campaign_lake import spec
from campaign_lake.sources.storage import Storage, hidden_folder

MEMBER_SCHEMA = "path string, domain string, ano int, member string, position int, size bigint"

# The task functions below use only the standard library and pyarrow; they
# are shipped to executors by value so executors need not have this package
# installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(spec)


def _opened(path: str, content: pa.Scalar) -> zipfile.ZipFile | None:
    """An archive from its bytes or, without any, from its file; None if it is no ZIP file."""
    if content.is_valid:
        file = pa.BufferReader(content.as_buffer())
    elif "://" in path:
        # Hadoop's names for object stores, as pyarrow knows them.
        system, place = pafs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
        file = io.BufferedReader(system.open_input_file(place), 1 << 20)
    else:
        file = open(path.removeprefix("file:"), "rb", 1 << 20)
    try:
        return zipfile.ZipFile(file)
    except zipfile.BadZipFile:
        file.close()
        return None


def _list_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("path", pa.string()), ("domain", pa.string()), ("ano", pa.int32()), ("member", pa.string()),
                        ("position", pa.int32()), ("size", pa.int64())])
    for batch in batches:
        names = zip(*(batch.column(c).to_pylist() for c in ("path", "domain", "ano")))
        rows = []
        for (path, domain, ano), content in zip(names, batch.column("content")):
            if z := _opened(path, content):
                with z:
                    rows += [(path, domain, ano, e.filename, at, e.file_size) for at, e in enumerate(z.infolist())]
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], f.type) for k, f in enumerate(schema)], schema=schema)


def _with_content(archives: DataFrame) -> DataFrame:
    content = F.col("content") if "content" in archives.columns else F.lit(None).cast("binary").alias("content")
    return archives.select("path", "domain", F.col("ano").cast("int").alias("ano"), content)


def archive_members(archives: DataFrame) -> DataFrame:
    """Every entry of every archive in central-directory order with its size.

    Names are kept as stored (folders and '../' included); nothing is
    extracted.  An unreadable archive lists no entries (and so has no
    national member).  Each scan task reads the directories of its own
    archives, so archive bytes are never shuffled.
    """
    return _with_content(archives).mapInArrow(_list_members, MEMBER_SCHEMA)


def member_rule(domain: F.Column, member: F.Column, suffix: str = spec.MEMBER_SUFFIX,
                contains: str = spec.MEMBER_CONTAINS,
                extra: Mapping[str, str] = spec.MEMBER_EXTRA) -> F.Column:
    """True for an entry that is the national CSV of its archive's domain."""
    name = F.upper(member)
    ok = name.endswith(suffix) & name.contains(contains)
    for dom, word in extra.items():
        ok = ok & (F.when(domain == dom, name.contains(word)).otherwise(F.lit(True)))
    return ok


def select_member(archives: DataFrame, members: DataFrame) -> DataFrame:
    """Per archive: the first qualifying entry in directory order, or none.

    Columns: path, domain, ano, member, basename, matched.
    """
    hits = members.filter(member_rule(F.col("domain"), F.col("member")))
    first = hits.groupBy("path").agg(F.min_by("member", "position").alias("member"))
    out = archives.select("path", "domain", F.col("ano").cast("int").alias("ano")).join(
        first, on="path", how="left")
    return out.select("path", "domain", "ano", "member",
                      F.regexp_extract("member", r"([^/]*)$", 1).alias("_b"),
                      F.col("member").isNotNull().alias("matched")).select(
        "path", "domain", "ano", "member",
        F.when(F.col("matched"), F.col("_b")).alias("basename"), "matched")


def bronze_files(spark: SparkSession, bronze: str) -> DataFrame:
    """Files present in bronze: domain, ano, file name and size in bytes.

    Only their names and sizes are listed, which is one file for each domain and
    year; hidden ones of unfinished runs are left out.
    """
    rows = []
    for name, size in Storage(spark, bronze).files(bronze):
        if match := re.fullmatch(r"([^/]+)/ano=([0-9]+)/([^/]+)", name):
            rows.append((match[1], int(match[2]), match[3], size))
    return spark.createDataFrame(rows, "domain string, ano int, file_name string, bytes bigint")


def landed_pairs(landed: DataFrame) -> DataFrame:
    """Distinct (domain, ano) that already hold at least one bronze file."""
    return landed.select("domain", "ano").distinct()


def pending_loads(archives: DataFrame, landed: DataFrame) -> DataFrame:
    """Domain-years among the archives not yet landed, with their archive counts."""
    pairs = archives.groupBy("domain", F.col("ano").cast("int").alias("ano")).agg(
        F.count(F.lit(1)).alias("archives"))
    return pairs.join(landed_pairs(landed), on=["domain", "ano"], how="left_anti")


def national_member(domain: str, names: Sequence[str]) -> list[str]:
    """The entry that `select_member` chooses, if there is one."""
    words = [spec.MEMBER_CONTAINS, *([spec.MEMBER_EXTRA[domain]] if domain in spec.MEMBER_EXTRA else [])]
    return [n for n in names if n.upper().endswith(spec.MEMBER_SUFFIX) and all(w in n.upper() for w in words)][:1]


@dataclass(frozen=True)
class Extracted:
    """An archive's entry as a complete file in a hidden folder; `file` is None if it is empty.

    `position` is its place among the entries picked from its archive.
    """

    path: str
    member: str
    position: int
    file: str | None

    @property
    def basename(self) -> str:
        return self.member.rpartition("/")[2]


def _pieces(pick: Callable[[str, Sequence[str]], list[str]], last: int):
    """Task function: the picked entries in pieces that end with the byte `last`, which the writer puts back.

    Beside them go the entries' names and, for each that ends with another byte, that byte.
    """
    def row(kind: str, item: str, seq: int, text: bytes) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([kind]), pa.array([item]), pa.array([seq], pa.int64()),
                                           pa.array([text], pa.binary())], ["kind", "item", "seq", "text"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = bytes([last])
        for batch in batches:
            for path, domain, content in zip(batch.column("path").to_pylist(), batch.column("domain").to_pylist(), batch.column("content")):
                archive = _opened(path, content)
                if archive is None:
                    continue
                with archive:
                    for place, member in enumerate(pick(domain, archive.namelist())):
                        item = "i" + hashlib.sha256(json.dumps([path, member]).encode()).hexdigest()
                        yield row("name", "all", 0, json.dumps([item, path, member, place]).encode())
                        rest, seq = b"", 0
                        with archive.open(member) as source:
                            while chunk := source.read(1 << 20):
                                whole, found, rest = (rest + chunk).rpartition(end)
                                if found:
                                    yield row("data", item, seq, whole)
                                    seq += 1
                        if rest:
                            yield row("end", "all", 0, json.dumps([item, rest[-1]]).encode())
    return run


def extract_members(archives: DataFrame, folder: str,
                    pick: Callable[[str, Sequence[str]], list[str]] = national_member) -> list[Extracted]:
    """Write the entries that `pick` names for each archive (from its domain and entry names) into `folder`, unchanged.

    Each becomes one file, written by one task.  Spark's text writer ends every
    piece with a fixed byte; that is a line feed at first, and an entry that ends
    with another byte is written once more with that one.  The result has an item
    for each entry, so `archives` should be those worth opening.
    """
    spark = archives.sparkSession
    last, found, todo = ord("\n"), {}, {}
    rows = _with_content(archives)
    while True:
        out = f"{folder}/last-{last}"
        wanted = todo.pop(last, None)

        def chosen(domain, names, pick=pick, wanted=wanted):
            return [n for n in pick(domain, names) if wanted is None or n in wanted[1]]

        source = rows if wanted is None else rows.filter(F.col("path").isin(sorted(wanted[0])))
        (source.mapInArrow(_pieces(chosen, last), "kind string, item string, seq long, text binary")
         .sortWithinPartitions("kind", "item", "seq").select("kind", "item", F.col("text").cast("string").alias("text"))
         .write.partitionBy("kind", "item").option("encoding", "ISO-8859-1").option("lineSep", chr(last))
         .option("maxRecordsPerFile", 0).option("compression", "none").text(out))
        files = {}
        if Storage(spark, out).exists(f"{out}/kind=data"):
            listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{out}/kind=data").select("path")
            files = {r[0].rpartition("/item=")[2].partition("/")[0]: r[0] for r in listed.collect()}
        if wanted is None:
            notes = {kind: [json.loads(r[0]) for r in spark.read.text(f"{out}/kind={kind}").select("value").collect()]
                     if Storage(spark, out).exists(f"{out}/kind={kind}") else [] for kind in ("name", "end")}
            names = {item: tuple(entry) for item, *entry in notes["name"]}
            found = {item: files.get(item) for item in names}
            ends = {item: byte for item, byte in notes["end"]}
            for item, byte in ends.items():
                for known, value in zip(todo.setdefault(byte, (set(), set())), names[item]):
                    known.add(value)
        else:
            found |= {item: files[item] for item, byte in ends.items() if byte == last}
        if not todo:
            return [Extracted(*names[item], file) for item, file in found.items()]
        last = next(iter(todo))


def _of_paths(archives: DataFrame, paths: Sequence[str], filtered: int = 1000) -> DataFrame:
    """The archives at `paths`; a short list is left to the reader, which then passes over other contents."""
    if len(paths) <= filtered:
        return archives.filter(F.col("path").isin(list(paths)))
    return archives.join(archives.sparkSession.createDataFrame([(p,) for p in paths], "path string"), "path", "left_semi")


def place(spark: SparkSession, entry: Extracted, target: str) -> None:
    """Move an extracted entry to the file `target`, in place of one of that name."""
    storage = Storage(spark, target)
    if entry.file is None:
        storage.touch(target)
    else:
        storage.move(entry.file, target)


def bronze_folder(bronze: str, domain: str, year: int) -> str:
    return f"{bronze.rstrip('/')}/{domain}/ano={int(year)}"


def ingest(spark: SparkSession, archives: DataFrame, bronze: str, work: str,
           reuse_plan: bool = False) -> DataFrame:
    """Land the national member of one archive for each domain-year that has no file in bronze yet.

    Archives count in ascending path.  The first of each domain-year is opened;
    where it holds no national member the next one is, then the next two, four and
    so on.  Returns the manifest: path, domain, ano, member, landed_as, status, which
    is 'landed', 'no_member' or, for archives that weren't needed, 'skipped'.

    What bronze held at the start is noted in `work`.  With `reuse_plan`, a note
    that an earlier attempt left there is used again, so that its own files don't
    count as landed before; they are replaced by the same ones.
    """
    entries = archives.select("path", "domain", F.col("ano").cast("int").alias("ano"))
    if not (reuse_plan and Storage(spark, work).exists(f"{work}/before/_SUCCESS")):
        landed_pairs(bronze_files(spark, bronze)).write.mode("overwrite").parquet(f"{work}/before")
    before = spark.read.schema("domain string, ano int").parquet(f"{work}/before")
    turn = F.row_number().over(Window.partitionBy("domain", "ano").orderBy("path"))
    pending = entries.join(before, ["domain", "ano"], "left_anti").withColumn("turn", turn)
    outcomes, settled, opened, more = [], set(), 0, 1
    folder = hidden_folder(bronze)
    while True:
        done = spark.createDataFrame(sorted(settled), "domain string, ano int")
        following = pending.filter(F.col("turn").between(opened + 1, opened + more)).join(done, ["domain", "ano"], "left_anti")
        following = sorted(following.collect(), key=lambda r: r["turn"])
        if not following:
            break
        found = {e.path: e for e in extract_members(_of_paths(archives, [r["path"] for r in following]), f"{folder}/{opened}")}
        for r in following:
            pair, entry = (r["domain"], r["ano"]), found.get(r["path"])
            if pair in settled:
                continue
            if entry is None:
                outcomes.append((r["path"], None, None, "no_member"))
                continue
            place(spark, entry, f"{bronze_folder(bronze, *pair)}/{entry.basename}")
            outcomes.append((r["path"], entry.member, entry.basename, "landed"))
            settled.add(pair)
        opened, more = opened + more, opened + more
    Storage(spark, bronze).remove_own(folder)
    known = spark.createDataFrame(outcomes, "path string, member string, landed_as string, status string")
    return entries.join(known, "path", "left").select(
        "path", "domain", "ano", "member", "landed_as", F.coalesce("status", F.lit("skipped")).alias("status"))
