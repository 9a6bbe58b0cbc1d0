"""Benchmark questions in documents, also with other numbers, names or units.

Texts are turned into templates: numbers, capitalised names within a sentence
and units of measurement become typed placeholders.  Windows of template words
and of the original words, in any case, are hashed and looked up among those of
the benchmark.  Each window found is extended to the run of all matching words
around it; a run counts if its slots are filled consistently, that is, if equal
values in the question are equal in the document and different ones different.
Of other runs, the parts copied word for word count.

The benchmark is sent to the executors in blocks of bounded size; a larger one
takes several passes over the documents.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from campaign_lake.llm.shingles import BYTE_VALUES, mixed, row_slices, word_hashes
from campaign_lake.llm.tables import documents, stored

#: Words that are units of measurement or money.
UNITS = ("mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams ton tons ounce ounces pound "
         "pounds ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week "
         "weeks month months year years percent dollar dollars cent cents euro euros degree degrees mph kmh").split()

_FOLDED = np.arange(256)
_FOLDED[65:91] += 32
_VALUES = BYTE_VALUES[_FOLDED]
_LETTER = np.array([chr(b).isalpha() or b >= 128 for b in range(256)])
_DIGIT = np.isin(np.arange(256), np.arange(48, 58))
_BETWEEN = ~(_LETTER | _DIGIT)
_CAPITAL = np.isin(np.arange(256), np.arange(65, 91))
_SENTENCE_END = np.isin(np.arange(256), list(b".!?:;\n"))
_NUMBER, _NAME, _UNIT = np.arange(1, 4, dtype=np.uint64)
_UNIT_WORDS = np.sort([word_hashes(np.frombuffer(u.encode(), np.uint8), np.array([0]), _VALUES, _BETWEEN)[0][0]
                       for u in UNITS])


def template(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Template word, original word and row of every word; the second template also has names that open a sentence.

    A word that opens a sentence is a name there if it also stands within a sentence of the same text as one.
    """
    accented = np.zeros(len(data), np.uint8)  # capitals of the Latin-1 letters, in UTF-8
    accented[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
    words, first, _ = word_hashes(data + accented * np.uint8(32), starts, _VALUES, _BETWEEN)
    row = np.searchsorted(starts, first, "right") - 1
    kinds, named = words.copy(), words.copy()
    if len(words):
        ends = np.concatenate([[0], np.cumsum(_SENTENCE_END[data])])
        follows = np.zeros(len(words), bool)
        follows[1:] = (row[1:] == row[:-1]) & (ends[first[1:]] == ends[first[:-1]])
        second = data[np.minimum(first + 1, len(data) - 1)]  # a text in capitals has no telling ones
        capital = _CAPITAL[data[first]] & _LETTER[second] & ~_CAPITAL[second]
        within, opening = np.flatnonzero(capital & follows), np.flatnonzero(capital & ~follows)
        own = words ^ mixed(row.astype(np.uint64) + np.uint64(1))
        kinds[within] = named[within] = _NAME
        named[opening[np.isin(own[opening], own[within])]] = _NAME
        at = np.minimum(np.searchsorted(_UNIT_WORDS, words), len(_UNIT_WORDS) - 1)
        for slots in (kinds, named):
            slots[_UNIT_WORDS[at] == words] = _UNIT
            slots[_DIGIT[data[first]]] = _NUMBER
    return kinds, named, words, row


def _windows(kinds: np.ndarray, named: np.ndarray, words: np.ndarray, row: np.ndarray, size: int, shorter: set):
    """Hashes, places and lengths of windows within one row.

    Windows of original words come in full size and in the `shorter` ones;
    those of both templates where they differ from these and are mostly made of words.
    """
    n = len(words)
    left = np.searchsorted(row, row, "right") - np.arange(n)
    total = np.zeros(n, np.uint64)
    for k in range(1, min(size, n) + 1):
        total = mixed(total[:n - k + 1] * np.uint64(3) + words[k - 1:])
        if k == size or k in shorter:
            at = np.flatnonzero(left[:n - k + 1] >= k)
            yield total[at], at, k
    full = np.flatnonzero(left >= size)
    for codes, other in ((kinds, words), (named, kinds)):
        slots, differ = (np.concatenate([[0], np.cumsum(x)]) for x in (codes <= _UNIT, codes != other))
        at = full[(slots[full + size] - slots[full] <= size // 2) & (differ[full + size] > differ[full])]
        total = np.zeros(len(at), np.uint64)
        for k in range(size):
            total = mixed(total * np.uint64(3) + codes[at + k])
        yield total, at, size


class BenchmarkIndex:
    """Windows of benchmark items, with their places; an item shorter than a window is one of its own."""

    def __init__(self, items: list[tuple], window: int = 8, least_run: int = 13, bits: int = 22):
        self.window, self.least_run = window, least_run
        self.ids = [item_id for item_id, _ in items]
        data = np.frombuffer("".join(text for _, text in items).encode(), np.uint8)
        sizes = np.array([len(text.encode()) for _, text in items], np.int64)
        starts = np.cumsum(sizes) - sizes
        filled = np.flatnonzero(sizes)
        self.kinds, self.named, self.words, row = template(data, starts[filled])
        self.item = filled[row] if len(row) else row
        self.lengths = np.bincount(self.item, minlength=len(items))
        self.opens = np.cumsum(self.lengths) - self.lengths
        self.shorter = {int(n) for n in self.lengths if 0 < n < window}
        hashes, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for found, at, size in _windows(self.kinds, self.named, self.words, self.item, window, self.shorter):
            whole = np.full(len(at), size == window) | (self.lengths[self.item[at]] == size)
            hashes.append(found[whole])
            places.append(at[whole])
        hashes, at = np.concatenate(hashes), np.concatenate(places)
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.at = hashes[order], at[order]
        self.shift = np.uint64(64 - bits)
        self.seen = np.zeros(1 << bits, bool)
        self.seen[self.hashes >> self.shift] = True

    def leaks(self, data: np.ndarray, starts: np.ndarray) -> dict[int, dict]:
        """For each row with leaks: item id -> (words matched, slots filled with another value)."""
        kinds, named, words, row = template(data, starts)
        runs = defaultdict(set)
        for hashes, at, _ in _windows(kinds, named, words, row, self.window, self.shorter):
            maybe = self.seen[hashes >> self.shift]
            hashes, at = hashes[maybe], at[maybe]
            low, high = np.searchsorted(self.hashes, hashes, "left"), np.searchsorted(self.hashes, hashes, "right")
            for place, a, b in zip(at.tolist(), low.tolist(), high.tolist()):
                for own in self.at[a:b].tolist():
                    runs[row[place], self.item[own], place - own].add(own)
        found: dict = defaultdict(dict)
        for (r, item, shift), places in runs.items():
            # The part of the item that lies within the row, and which of its words match there.
            low = max(self.opens[item], np.searchsorted(row, r, "left") - shift)
            high = min(self.opens[item] + self.lengths[item], np.searchsorted(row, r, "right") - shift)
            own, other = slice(low, high), slice(low + shift, high + shift)
            same = ((self.words[own] == words[other]) | (self.kinds[own] == kinds[other]) | (self.named[own] == named[other]))
            breaks = np.concatenate([[low - 1], low + np.flatnonzero(~same), [high]])
            for k in set(np.searchsorted(breaks, sorted(places)).tolist()):
                length, changed = self._matched(words, breaks[k - 1] + 1, breaks[k], shift)
                if length >= min(self.least_run, self.lengths[item]):
                    found[r][self.ids[item]] = max(found[r].get(self.ids[item], (0, 0)), (length, changed))
        return found

    def _matched(self, words: np.ndarray, start: int, end: int, shift: int) -> tuple[int, int]:
        """Length of a run and how many slots changed; if they are not filled consistently, its longest verbatim part."""
        slots = start + np.flatnonzero(self.named[start:end] <= _UNIT)
        pairs = set(zip(self.words[slots].tolist(), words[slots + shift].tolist()))
        if len({a for a, _ in pairs}) < len(pairs) or len({b for _, b in pairs}) < len(pairs):
            edited = np.flatnonzero(self.words[start:end] != words[start + shift:end + shift])
            return int(np.diff(np.concatenate([[-1], edited, [end - start]])).max()) - 1, 0
        return int(end - start), sum(a != b for a, b in pairs)


def _blocks(benchmark: DataFrame, id_col: str, text_col: str, most_bytes: int):
    """The benchmark's items in lists of bounded size."""
    items, size = [], 0
    for item_id, text in benchmark.select(id_col, text_col).filter(F.col(text_col).isNotNull()).toLocalIterator():
        if items and size + len(text) > most_bytes:
            yield items
            items, size = [], 0
        items.append((item_id, text))
        size += len(text)
    yield items


def find_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text", leaks_col: str = "leaks", window: int = 8, least_run: int = 13,
               most_bytes: int = 16_000_000) -> DataFrame:
    """The documents with an array of leaks: item_id, n_words matched, n_changed slots.

    A leak is a run of at least `least_run` template words, or a whole shorter
    item; one of fewer than `window` words is found only word for word.  NULL and empty texts have no leaks, NULL
    and empty items are never found, and an empty benchmark finds nothing.  A
    column named `leaks_col` is replaced; all others stay.
    """
    id_type = benchmark.schema[item_col].dataType
    kind = f"array<struct<item_id:{id_type.simpleString()},n_words:int,n_changed:int>>"
    out = docs.withColumn(leaks_col, F.array().cast(kind))
    for number, items in enumerate(_blocks(benchmark, item_col, item_text_col, most_bytes)):
        if number:
            out = stored(out, "leaks")  # so that each pass holds one block of the benchmark only
        leaks = _leaks_in(docs.sparkSession.sparkContext.broadcast(BenchmarkIndex(items, window, least_run)), kind,
                          to_arrow_type(id_type))
        out = out.withColumn(leaks_col, F.concat(leaks_col, leaks(F.coalesce(F.col(text_col), F.lit("")))))
    return out


def _leaks_in(index, kind: str, id_type: pa.DataType):
    """The function that looks texts up in one block of the benchmark."""
    leak = pa.struct([("item_id", id_type), ("n_words", pa.int32()), ("n_changed", pa.int32())])

    @F.arrow_udf(kind)
    def leaks(text: pa.Array) -> pa.Array:
        found = []
        for data, starts, ends in row_slices(text):
            filled = np.flatnonzero(ends > starts)
            rows = {filled[r]: items for r, items in index.value.leaks(data, starts[filled]).items()}
            found += [[{"item_id": i, "n_words": n, "n_changed": c} for i, (n, c) in rows.get(k, {}).items()]
                      for k in range(len(starts))]
        return pa.array(found, pa.list_(leak))

    return leaks


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in a document, with the words matched and slots changed."""
    found = find_leaks(documents(spark, root).select("doc_id", "text"), spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select("doc_id", F.inline("leaks"))
