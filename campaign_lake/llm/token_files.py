"""Token ids in files of Simple-8b blocks.

Ids are packed into 64-bit words: the upper four bits select how many ids the
other sixty hold and how wide each is.  A file row is one block: whole
documents in ascending order, the place of each document's first id in the
block, the packed words, and the few values too wide for any word (escapes),
kept beside them.  The selector of every word tells where its ids belong, so a
block is decoded in vectors without walking through it.

Blocks are rows of Parquet files, so they can be written to any storage, and
the output of a lost task is written again as a whole.
"""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campaign_lake.llm.tables import documents
from campaign_lake.sources.workspace import new_run_folder

#: Ids in a word and their width in bits, for selectors 2 to 15.
PACKINGS = ((60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7),
            (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60))

BLOCK_SCHEMA = ("part int, block int, n_ids long, doc_ids array<long>, offsets array<long>, words binary, "
                "escaped_at array<long>, escaped array<long>")

#: White space and the visible characters after it; the ids of a text are those of these parts.
_PARTS = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
#: White space before a space: only texts without it can be cut at every space.
_WIDE_GAP = r"[\s\x0b\x{85}\p{Z}] "
_SIGNS = frozenset(".,;:!?")


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, places of escaped ids and their values; each word takes as many ids as fit."""
    ids = np.asarray(ids, np.uint64)
    escaped_at = np.flatnonzero(ids >> np.uint64(60))
    values = ids.copy()
    values[escaped_at] = 0
    n = len(values)
    # The widest of the next `count` ids, for growing counts; missing ones at the end fit any word.
    bits = np.concatenate([np.frexp(values.astype(np.float64))[1].astype(np.uint8), np.zeros(60, np.uint8)])
    bits[:n][values >> np.uint64(52) != 0] = 60
    widest, reached = bits[:n].copy(), 1
    selector = np.full(n, len(PACKINGS) - 1, np.uint8)
    for s in range(len(PACKINGS) - 2, -1, -1):
        count, width = PACKINGS[s]
        for k in range(reached, count):
            np.maximum(widest, bits[k:n + k], out=widest)
        reached = count
        fits = widest <= width
        if not fits.any():
            break
        np.copyto(selector, s, where=fits, casting="unsafe")
    # Where the next word starts after one at each place; only every 16th word is walked to.
    after = np.full(n + 1, n, np.int64)
    np.minimum(np.arange(n) + np.array([count for count, _ in PACKINGS])[selector], n, out=after[:n])
    far = after
    for _ in range(4):
        far = far[far]
    walked, i, step = [], 0, memoryview(far)
    while i < n:
        walked.append(i)
        i = step[i]
    starts = [np.array(walked, np.int64)]
    for _ in range(15):
        starts.append(after[starts[-1]])
    starts = np.stack(starts, axis=1).ravel()
    starts = starts[starts < n]
    chosen = selector[starts]
    words = (chosen.astype(np.uint64) + np.uint64(2)) << np.uint64(60)
    padded = np.concatenate([values, np.zeros(60, np.uint64)])
    for s in np.unique(chosen):
        count, width = PACKINGS[s]
        at = np.flatnonzero(chosen == s)
        for k in range(count):
            words[at] |= padded[starts[at] + k] << np.uint64(k * width)
    return words, escaped_at, ids[escaped_at]


def unpack(words: np.ndarray, n_ids: int, escaped_at=(), escaped=()) -> np.ndarray:
    """The ids of a block, in vectors."""
    chosen = (words >> np.uint64(60)).astype(np.int64) - 2
    counts = np.array([count for count, _ in PACKINGS])[chosen]
    starts = np.cumsum(counts) - counts
    ids = np.zeros(n_ids + 60, np.uint64)
    for s in np.unique(chosen):
        count, width = PACKINGS[s]
        at = np.flatnonzero(chosen == s)
        for k in range(count):
            ids[starts[at] + k] = words[at] >> np.uint64(k * width) & np.uint64((1 << width) - 1)
    ids = ids[:n_ids]
    if len(escaped_at):
        ids[np.asarray(escaped_at)] = np.asarray(escaped, np.int64).view(np.uint64)
    return ids


class PartEncoder:
    """Encodes texts with a tokenizer, each distinct part of a text only once.

    A byte-level vocabulary splits every text before white space that follows
    a visible character, so the parts can be encoded on their own.  The ids of
    parts met lately are kept: those not met again while `most_parts` others
    were are forgotten.
    """

    def __init__(self, definition: str, most_parts: int = 300_000):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        # In a byte-level vocabulary, every character of a token stands for one byte.
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}
        self.most_parts = most_parts

    def _encoded(self, words: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def _encoded_in_one(self, words: list[str]) -> list[bytes]:
        """The ids of words that begin with a space and end with a visible character.

        They are encoded as one text; the bytes that each token stands for tell
        where the ids of a word end.
        """
        text = "".join(words)
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
        reached = np.cumsum(self.token_bytes[ids])
        ends = np.frombuffer(pa.array(words, pa.large_string()).buffers()[1], np.int64)[1:len(words) + 1]
        last = np.searchsorted(reached, ends)
        if last[-1] != len(ids) - 1 or (reached[last] != ends).any():
            return self._encoded(words)  # a token that doesn't stand for its own bytes
        flat, stops = ids.astype("<u4").tobytes(), (4 * (last + 1)).tolist()
        return [flat[i:j] for i, j in zip([0, *stops], stops)]

    def _ids(self, parts: list[str]) -> list[bytes]:
        """The ids of each part, as little-endian unsigned 32-bit integers."""
        if len(self.known) > self.most_parts:
            self.known, self.earlier = {}, self.known
        known, words, marked = self.known, set(_SIGNS), []
        for part in set(parts).difference(known):
            # A sign after a letter is always encoded on its own, so a word is the same with and without it.
            if part[-1:] in _SIGNS and "A" <= part[-2:-1] < "\u0250" and part[-2].isalpha():
                marked.append(part)
                words.add(part[:-1])
            else:
                words.add(part)
        joined, alone = [], []
        for word in words.difference(known):
            ids = self.earlier.get(word)
            if ids is not None:
                known[word] = ids
            elif word[:1] == " " and not word[-1].isspace():
                joined.append(word)
            else:
                alone.append(word)
        if len(joined) < 64:  # too few to save much
            joined, alone = [], joined + alone
        for at in range(0, len(joined), 1 << 13):
            some = joined[at:at + (1 << 13)]
            known.update(zip(some, self._encoded_in_one(some)))
        known.update(zip(alone, self._encoded(alone)))
        known.update((p, known[p[:-1]] + known[p[-1]]) for p in marked)
        return list(map(known.__getitem__, parts))

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(self._ids(_PARTS.findall(text))), "<u4")

    def encode_all(self, texts: pa.Array, step_bytes: int = 1 << 22) -> Iterator[np.ndarray]:
        """The ids of each text; the parts of about `step_bytes` of texts are looked up together."""
        rows = max(1, len(texts) * step_bytes // max(1, texts.nbytes))
        for at in range(0, len(texts), rows):
            some = texts.slice(at, rows)
            wide = pc.match_substring_regex(some, _WIDE_GAP)
            cut = pc.split_pattern(pc.if_else(wide, "", some), " ")
            ends = np.cumsum(pc.list_value_length(cut).to_numpy())
            starts = np.concatenate([[0], ends[:-1]])
            parts = cut.flatten().dictionary_encode()
            which = parts.indices.to_numpy().astype(np.int64)
            # The first part of a text has no space before it.
            words = parts.dictionary.to_numpy(zero_copy_only=False)
            firsts, first_of = np.unique(which[starts], return_inverse=True)
            which[starts] = len(words) + first_of
            ids = self._ids([*(" " + words), *words[firsts]])
            sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
            offsets = np.cumsum(sizes) - sizes
            lengths = sizes[which]
            after = np.cumsum(lengths)
            places = np.repeat((offsets[which] - after + lengths).astype(np.int32), lengths)
            places += np.arange(len(places), dtype=np.int32)
            flat = np.frombuffer(b"".join(ids), "<u4")[places]
            stops = after[ends - 1]
            for i, (start, stop) in enumerate(zip([0, *stops[:-1]], stops)):
                yield self.encode(some[i].as_py()) if wide[i].as_py() else flat[start:stop]


@functools.lru_cache(maxsize=1)
def part_encoder(definition: str) -> PartEncoder:
    """The encoder of a worker process; later tasks find the parts that earlier ones encoded."""
    return PartEncoder(definition)


def write_token_blocks(docs: DataFrame, folder: str, tokenizer_path: str, id_col: str = "doc_id",
                       text_col: str = "text", end_id: int = 0, block_ids: int = 1 << 16) -> None:
    """Write the ids of all documents to `folder`, in ascending order of `id_col`.

    Every document ends with `end_id`, so a NULL or empty text has that id
    alone.  Rows with a NULL id come first; rows that repeat an id stand next
    to each other.  A block ends after the document that fills it.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def blocks(batches):
        encoder, part, number = part_encoder(definition.value), TaskContext.get().partitionId(), 0
        doc_ids, ids, size = [], [], 0

        def block():
            lengths = np.array([len(x) for x in ids], np.int64)
            words, escaped_at, escaped = pack(np.concatenate(ids))
            row = {"part": part, "block": number, "n_ids": size, "doc_ids": doc_ids,
                   "offsets": np.cumsum(lengths) - lengths, "words": words.astype("<u8").tobytes(),
                   "escaped_at": escaped_at, "escaped": escaped.view(np.int64)}
            types = (pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(),
                     pa.list_(pa.int64()), pa.list_(pa.int64()))
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types)], list(row))

        for batch in batches:
            for doc_id, found in zip(batch.column(0).to_pylist(), encoder.encode_all(batch.column(1))):
                found = np.append(found, np.uint32(end_id))
                doc_ids.append(doc_id)
                ids.append(found)
                size += len(found)
                if size >= block_ids:
                    yield block()
                    doc_ids, ids, size, number = [], [], 0, number + 1
        if ids:
            yield block()

    (docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
     .repartitionByRange("id").sortWithinPartitions("id").mapInArrow(blocks, BLOCK_SCHEMA).write.parquet(folder))


def read_token_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of token files: doc_id, start, n_tokens, ids.

    `start` counts the ids of all documents before it; `ids` holds unsigned
    32-bit little-endian integers.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(folder)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier.orderBy("part")), F.lit(0)).alias("part_start"))
    starts = blocks.select("part", "block", F.coalesce(
        F.sum("n_ids").over(earlier.partitionBy("part").orderBy("block")), F.lit(0)).alias("block_start"))
    starts = starts.join(parts, "part").select("part", "block", (F.col("part_start") + F.col("block_start")).alias("at"))

    def decode(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(np.frombuffer(row["words"], "<u8"), row["n_ids"], row["escaped_at"], row["escaped"])
                ids = ids.astype("<u4")
                ends = [*row["offsets"][1:], row["n_ids"]]
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array([row["at"] + o for o in row["offsets"]], pa.int64()),
                    pa.array([e - o for o, e in zip(row["offsets"], ends)], pa.int64()),
                    pa.array([ids[o:e].tobytes() for o, e in zip(row["offsets"], ends)], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    return blocks.join(starts, ["part", "block"]).mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary")


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' ids to token files and report what is read back."""
    folder = new_run_folder(spark, "token-files")
    write_token_blocks(documents(spark, root), folder, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_blocks(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
