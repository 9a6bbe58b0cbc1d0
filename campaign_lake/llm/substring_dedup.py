"""Passages of at least `length` bytes that stand in an earlier document, removed.

Every window of `length` bytes is filed under its smallest hashed 16-gram, so
equal windows meet wherever they stand.  Neighbouring windows filed together
travel as one segment, packed by partition.

Within a partition, equal segments are settled first: all but that of the
smallest document are covered.  What is left of a 16-gram with several different
segments goes through a logarithmic family of suffix arrays: documents arrive in
batches in ascending order, the sorted suffixes of a batch are merge-scanned
against every existing level, and then join the family, where levels of equal
size merge.  Suffixes are cut to `length` bytes, which is all that a match needs.

Equal segments of one input batch are settled before the shuffle, so a passage
shared by a large part of the corpus sends one segment per batch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaign_lake.llm.shingles import mixed, polynomial_hashes
from campaign_lake.llm.tables import documents

_GRAM = 16
#: Bytes worked on at once where each takes many bytes of memory.
_SLICE = 1 << 20
_SPANS = "bucket int, ids array<long>, starts array<int>, ends array<int>"


def _smallest_grams(data: np.ndarray, length: int) -> np.ndarray:
    """For each window of the bytes, the smallest hash of its 16-grams."""
    n = len(data) - _GRAM + 1
    low = np.ndarray((n,), "<u8", data.tobytes(), strides=(1,))
    high = np.ndarray((n,), "<u8", data.tobytes(), 8, strides=(1,))
    least = mixed(low * np.uint64(0x9E3779B97F4A7C15) + high)
    width, reach = length - _GRAM + 1, 1
    while reach * 2 <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    return np.minimum(least[:len(least) - (width - reach)], least[width - reach:]) if reach < width else least


def segments(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int):
    """Runs of windows within one row that share their smallest 16-gram: row, start, end, hash."""
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    least = _smallest_grams(data, length)
    filled = np.flatnonzero(ends - starts >= length)
    opens = np.zeros(len(least), bool)
    opens[1:] = least[1:] != least[:-1]
    opens[starts[filled]] = True
    first = np.flatnonzero(opens)
    row = np.searchsorted(starts, first, "right") - 1
    last = np.minimum(np.append(first[1:], len(least)), ends[row] - length + 1)
    whole = last > first
    first, row, last = first[whole], row[whole], last[whole]
    return row, first, last + length - 1, least[first]


def _all_segments(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int):
    """`segments` of any number of rows, in slices; a longer row is cut where the windows of one part end."""
    parts = np.maximum(1, -(-(ends - starts) // _SLICE))
    row = np.repeat(np.arange(len(starts)), parts)
    first = starts[row] + (np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)) * _SLICE
    end = np.minimum(first + _SLICE + length - 1, ends[row])
    found = []
    for s in _slices(first, end, _SLICE + length):
        low = first[s][0]
        own, a, b, least = segments(data[low:end[s].max()], first[s] - low, end[s] - low, length)
        found.append((row[s][own], a + low, b + low, least))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else segments(data[:0], starts, ends, length)


def _pieces(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The bytes of several stretches, one after another."""
    sizes = ends - starts
    at = np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
    return data[at]


def _slices(first: np.ndarray, end: np.ndarray, most: int):
    """Runs of stretches, given in order, that reach over `most` bytes or are single."""
    at = 0
    while at < len(first):
        upto = max(at + 1, int(np.searchsorted(end, first[at] + most, "right")))
        yield slice(at, upto)
        at = upto


def _hashes(data: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of stretches in order, a slice at a time, as hashing takes many times the memory of the bytes."""
    parts = [polynomial_hashes(data[first[s][0]:end[s].max()], first[s] - first[s][0], end[s] - first[s][0]) for s in _slices(first, end, _SLICE)]
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def _later_copies(hashes: np.ndarray, ids: np.ndarray, data: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which stretches of bytes equal one with a smaller id; hashes find them and the bytes decide."""
    order = np.lexsort((ids, hashes))
    h, i = hashes[order], ids[order]
    opens = np.append(True, h[1:] != h[:-1]) if len(h) else np.zeros(0, bool)
    head = order[np.maximum.accumulate(np.where(opens, np.arange(len(h)), 0))]
    later = np.zeros(len(h), bool)
    later[order] = i > ids[head]
    model = np.empty(len(h), np.int64)
    model[order] = head
    copies = np.flatnonzero(later)
    copies = copies[(end - first)[copies] == (end - first)[model[copies]]]
    later[:] = False
    sizes = (end - first)[copies]
    total = np.cumsum(sizes)
    for s in _slices(total - sizes, total, _SLICE):
        own = copies[s]
        same = _pieces(data, first[own], end[own]) == _pieces(data, first[model[own]], end[model[own]])
        starts = np.cumsum(sizes[s]) - sizes[s]
        later[own] = np.logical_and.reduceat(same, starts)
    return later


class SuffixFamily:
    """Sorted, truncated suffixes of all earlier documents, in levels of growing size."""

    def __init__(self, length: int):
        self.length, self.levels = length, []

    def add(self, suffixes: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Add a batch of later documents; tells which suffixes stand in an earlier one."""
        order = np.argsort(suffixes, kind="stable")  # by id within equal suffixes
        ranked = suffixes[order]
        opens = np.append(True, ranked[1:] != ranked[:-1])
        least = ids[order][np.maximum.accumulate(np.where(opens, np.arange(len(order)), 0))]
        found = ids[order] > least
        for level in self.levels:
            at = np.minimum(np.searchsorted(level, ranked), len(level) - 1)
            found |= level[at] == ranked
        level = ranked[opens]
        while self.levels and len(self.levels[-1]) <= 2 * len(level):
            # Two sorted runs: the stable sort only merges them.
            level = np.sort(np.concatenate([self.levels.pop(), level]), kind="stable")
        self.levels.append(level)
        covered = np.zeros(len(order), bool)
        covered[order] = found
        return covered


def _spans(ids, starts, ends, buckets: int):
    """Covered stretches as rows for the partitions that hold their documents."""
    bucket = _bucket(ids, buckets)
    order = np.argsort(bucket, kind="stable")
    edges = np.flatnonzero(np.append(True, np.diff(bucket[order]) != 0)) if len(order) else []
    for at in np.split(order, edges[1:]) if len(order) else []:
        yield int(bucket[at[0]]), ids[at], starts[at], ends[at]


def _bucket(ids: np.ndarray, buckets: int) -> np.ndarray:
    return (mixed(ids.astype(np.int64).view(np.uint64)) % np.uint64(buckets)).astype(np.int64)


def _cut(length: int, parts: int, buckets: int, batch_bytes: int):
    """Task function: segments by partition; stretches covered within the batch have negative partitions."""
    def cut(batches):
        for ids, data, starts, ends in _gathered(batches, batch_bytes):
            row, first, last, least = _all_segments(data, starts, ends, length)
            later = _later_copies(_hashes(data, first, last), ids[row], data, first, last)
            for bucket, i, s, e in _spans(ids[row][later], (first - starts[row])[later], (last - starts[row])[later], buckets):
                yield _row(-1 - bucket, i, s, e, None)
            row, first, last = row[~later], first[~later], last[~later]
            part = (least[~later] >> np.uint64(20)) % np.uint64(parts)
            order = np.argsort(part, kind="stable")
            for at in np.split(order, np.flatnonzero(np.diff(part[order].astype(np.int64))) + 1) if len(order) else []:
                yield _row(int(part[at[0]]), ids[row[at]], (first - starts[row])[at], (last - starts[row])[at],
                           _pieces(data, first[at], last[at]))
    return cut


def _packed(values: bytes) -> bytes:
    return pa.Codec("zstd", compression_level=6).compress(values, asbytes=True)


def _row(part: int, ids, starts, ends, text) -> pa.RecordBatch:
    places = np.concatenate([np.diff(ids, prepend=0).view(np.uint8), starts.astype(np.int32).view(np.uint8),
                             (ends - starts).astype(np.int32).view(np.uint8)])
    row = (part, len(ids), _packed(places.tobytes()), None if text is None else _packed(text.tobytes()))
    types = (pa.int32(), pa.int32(), pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], ["part", "n", "places", "text"])


def _unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids, starts and ends of all segments of a partition, and their bytes."""
    ids, starts, ends, texts = [], [], [], []
    for n, places, text in zip(*(table.column(c).to_pylist() for c in ("n", "places", "text"))):
        places = pa.decompress(places, 16 * n, codec="zstd", asbytes=True)
        ids.append(np.cumsum(np.frombuffer(places, np.int64, n)))
        starts.append(np.frombuffer(places, np.int32, n, 8 * n).astype(np.int64))
        sizes = np.frombuffer(places, np.int32, n, 12 * n)
        ends.append(starts[-1] + sizes)
        if text is not None:
            texts.append(pa.decompress(text, int(sizes.sum(dtype=np.int64)), codec="zstd", asbytes=True))
    return *map(np.concatenate, (ids, starts, ends)), np.frombuffer(b"".join(texts), np.uint8)


def _gathered(batches, most: int):
    """Rows of several batches together, up to about `most` bytes: ids, bytes, starts, ends."""
    ids, texts, size = [], [], 0
    def together():
        sizes = np.array([len(t) for t in texts], np.int64)
        ends = np.cumsum(sizes)
        return np.array(ids, np.int64), np.frombuffer(b"".join(texts), np.uint8), ends - sizes, ends
    for batch in batches:
        for doc_id, text in zip(batch.column("id").to_pylist(), batch.column("text")):
            ids.append(doc_id)
            texts.append(text.as_py())
            size += len(texts[-1])
            if size >= most:
                yield together()
                ids, texts, size = [], [], 0
    if ids:
        yield together()


def _covered(length: int, buckets: int, batch_windows: int):
    """Task function for one partition: the stretches that stand in an earlier document."""
    def covered(table: pa.Table) -> pa.Table:
        part = table.column("part")[0].as_py()
        ids, starts, ends, data = _unpacked(table)
        if part < 0:
            return _span_table([(-1 - part, ids, starts, ends)])
        sizes = ends - starts
        last = np.cumsum(sizes)
        first = last - sizes
        later = _later_copies(_hashes(data, first, last), ids, data, first, last)
        out = [(ids[later], starts[later], ends[later])]
        # Segments of one 16-gram hold it in their first window; only those with different neighbours go on.
        left = np.flatnonzero(~later)
        least = _least_in(data, first[left], length)
        _, group, times = np.unique(least, return_inverse=True, return_counts=True)
        left = left[times[group] > 1]
        left = left[np.argsort(ids[left], kind="stable")]
        windows = sizes[left] - length + 1
        family, done = SuffixFamily(length), 0
        totals = np.cumsum(windows)
        while done < len(left):
            upto = int(np.searchsorted(totals, (totals[done - 1] if done else 0) + batch_windows, "right"))
            upto = int(np.searchsorted(ids[left], ids[left[max(upto, done + 1) - 1]], "right"))  # whole documents
            own = left[done:upto]
            owner = np.repeat(np.arange(len(own)), windows[done:upto])
            at = _pieces(np.arange(len(data)), first[own], last[own] - length + 1)
            suffixes = np.lib.stride_tricks.sliding_window_view(data, length)[at].copy().view(f"S{length}").ravel()
            hit = np.flatnonzero(family.add(suffixes, ids[own][owner]))
            place = starts[own][owner[hit]] + at[hit] - first[own][owner[hit]]
            opens = np.append(True, (np.diff(place) != 1) | (np.diff(owner[hit]) != 0)) if len(hit) else np.zeros(0, bool)
            closes = np.append(opens[1:], True) if len(hit) else opens
            out.append((ids[own][owner[hit[opens]]], place[opens], place[closes] + length))
            done = upto
        return _span_table(list(_spans(*(np.concatenate(x) for x in zip(*out)), buckets)))
    return covered


def _span_table(rows: list[tuple]) -> pa.Table:
    types = (pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()))
    return pa.table([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], names=["bucket", "ids", "starts", "ends"])


def _least_in(data: np.ndarray, first: np.ndarray, length: int) -> np.ndarray:
    """The smallest 16-gram of the first window of each segment."""
    least = np.zeros(len(first), np.uint64)
    for low in range(0, len(first), 1 << 16):
        at = first[low:low + (1 << 16)]
        window = _pieces(data, at, at + length).reshape(-1, length)
        grams = np.lib.stride_tricks.sliding_window_view(window, _GRAM, axis=1)
        words = np.ascontiguousarray(grams).view("<u8")
        least[low:low + len(at)] = mixed(words[:, :, 0] * np.uint64(0x9E3779B97F4A7C15) + words[:, :, 1]).min(axis=1)
    return least


def _kept():
    """Task function for one bucket of documents: what is left of each."""
    def kept(docs: pa.Table, spans: pa.Table) -> pa.Table:
        ids, starts, ends = (np.concatenate([np.zeros(0, np.int64), *(x.values.to_numpy() for x in spans.column(c))])
                             for c in ("ids", "starts", "ends"))
        order = np.argsort(ids, kind="stable")
        ids, starts, ends = ids[order], starts[order].astype(np.int64), ends[order].astype(np.int64)
        texts: dict = {}
        for doc_id, text in zip(docs.column("id").to_pylist(), docs.column("text").to_pylist()):
            texts.setdefault(doc_id, set()).add(text)
        out = []
        for doc_id, text in zip(docs.column("id").to_pylist(), docs.column("text").to_pylist()):
            own = slice(*np.searchsorted(ids, [doc_id, doc_id + 1]))
            change = np.zeros(len(text) + 1, np.int64)
            if len(texts[doc_id]) == 1:
                np.add.at(change, starts[own], 1)
                np.add.at(change, ends[own], -1)
            gone = np.cumsum(change)[:-1] > 0
            runs = int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())
            out.append((doc_id, len(text), int(gone.sum()), runs, np.frombuffer(text, np.uint8)[~gone].tobytes()))
        return pa.table([pa.array([r[k] for r in out], t) for k, t in enumerate(
            (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
            names=["id", "n_bytes", "n_removed", "n_spans", "kept"])
    return kept


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50,
                    part_bytes: int = 8_000_000, batch_bytes: int = 32_000_000,
                    batch_windows: int = 1 << 18) -> DataFrame:
    """One row per input row: id, n_bytes, n_removed, n_spans, kept (the bytes left).

    A byte goes if a stretch of `length` bytes over it also stands in a
    document with a smaller integer id.  Documents are judged as given, not on
    what is left of others, and matches never cross them.  A NULL text counts
    as empty.  Rows with a NULL id come before all others and never match each
    other; rows that share an id but not a text stay whole.
    """
    nowhere = F.lit(-(1 << 63))
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), nowhere).alias("id"),
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    size = rows.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    parts = int(size // part_bytes) + 1
    cut = rows.mapInArrow(_cut(length, parts, parts, batch_bytes), "part int, n int, places binary, text binary")
    spans = cut.groupBy("part").applyInArrow(_covered(length, parts, batch_windows), _SPANS)

    @F.arrow_udf("int")
    def bucket(ids: pa.Array) -> pa.Array:
        return pa.array(_bucket(ids.to_numpy(zero_copy_only=False), parts), pa.int32())

    left = rows.withColumn("bucket", bucket("id")).groupBy("bucket").cogroup(spans.groupBy("bucket")).applyInArrow(
        _kept(), "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return left.withColumn("id", F.when(F.col("id") != nowhere, F.col("id"))).withColumnRenamed("id", id_col)


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document stands in an earlier one, and a digest of the rest."""
    return without_repeats(documents(spark, root)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
