"""Byte-level BPE over whole texts as a tree reduction.

A text is halved until the parts are short, the parts are encoded, and
neighbours are joined on the way up.  Cutting a text may have changed the
tokens near the cut, so a join re-encodes a window around it and widens the
window until everything outside is proven to stay:

- text before white space that follows a visible character is split there
  whatever stands around it, so tokens beyond such a place cannot change;
- within a run of letters, a sequence of tokens is the encoding of the run
  exactly if every two neighbours, encoded together, give those two tokens, so
  it is enough to test the one new pair at each edge of the window.

Joining is associative, which makes the parts independent of how a text is
cut.  Decoding concatenates bytes up the same kind of tree.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaign_lake.llm.tables import documents

#: Contractions, words, numbers, other signs and white space, each encoded on its own.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


class TreeEncoder:
    """Encodes texts with a vocabulary of byte strings ranked by merge order."""

    def __init__(self, ranks_file: bytes, pattern: str = SPLIT_PATTERN, leaf: int = 2048):
        import tiktoken

        ranks = {base64.b64decode(token): int(rank)
                 for token, rank in (line.split() for line in ranks_file.splitlines() if line)}
        self.tokens = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.sizes = {rank: len(token) for token, rank in ranks.items()}
        self.leaf = leaf

    def encode(self, text: str) -> list[int]:
        return self._encode(text) if len(text) > self.leaf else self.tokens.encode_ordinary(text)

    def _encode(self, text: str) -> list[int]:
        if len(text) <= self.leaf:
            return self.tokens.encode_ordinary(text)
        half = len(text) // 2
        return self.join(text[:half], self._encode(text[:half]), text[half:], self._encode(text[half:]))

    def join(self, left_text: str, left: list[int], right_text: str, right: list[int]) -> list[int]:
        """The encoding of two neighbouring texts, given that of each."""
        width = 4
        while width < max(len(left), len(right)):
            i, j = max(0, len(left) - width), min(len(right), width)
            before = sum(self.sizes[t] for t in left[i:])
            after = sum(self.sizes[t] for t in right[:j])
            # A token has at least one byte for each character that it ends.
            tail = left_text[-before - 8:].encode()
            head = right_text[:after + 8].encode()
            window = tail[len(tail) - before:] + head[:after]
            edges = (tail[:len(tail) - before], window, head[after:])
            if _whole_characters(*edges):
                middle = self.tokens.encode_ordinary(window.decode())
                if ((not i or self._stays(edges[0], window, left[i - 1], middle[0]))
                        and (j == len(right) or self._stays(window[before:], edges[2], middle[-1], right[j]))):
                    return left[:i] + middle + right[j:]
            width *= 4
        return self.tokens.encode_ordinary(left_text + right_text)

    def _stays(self, before: bytes, after: bytes, last: int, first: int) -> bool:
        """Whether tokens on either side of this place are the same in any longer text."""
        a, b = before[-16:].decode(errors="ignore")[-3:], after[:4].decode(errors="ignore")[:1]
        if _visible(a[-1:]) and b and not _visible(b):
            return True
        if len(a) == 3 and (a + b).isalpha() and b:
            try:
                pair = self.tokens.decode_bytes([last, first]).decode()
            except UnicodeDecodeError:
                return False
            return self.tokens.encode_ordinary(pair) == [last, first]
        return False

    def decode(self, ids) -> bytes:
        if len(ids) <= self.leaf:
            return self.tokens.decode_bytes(ids)
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


def _visible(char: str) -> bool:
    return bool(char) and (not char.isspace() or char in "\x1c\x1d\x1e\x1f")


def _whole_characters(*parts: bytes) -> bool:
    return all(not part or part[0] & 0xC0 != 0x80 for part in parts[1:])


def _shared_ranks(spark: SparkSession, ranks_path: str):
    with open(ranks_path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def encode_texts(docs: DataFrame, ranks_path: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """The documents with their token ids as little-endian unsigned 32-bit integers.

    NULL and empty texts give no ids.  A column named `ids_col` is replaced;
    all others stay.  The vocabulary file goes to every executor once.
    """
    ranks = _shared_ranks(docs.sparkSession, ranks_path)

    @F.arrow_udf("binary")
    def encode(batches: pa.Array) -> pa.Array:
        encoder = _encoder(ranks.value)
        return pa.array([np.array(encoder.encode(x.as_py()), "<u4").tobytes() for x in batches], pa.binary())

    return docs.withColumn(ids_col, encode(F.coalesce(F.col(text_col), F.lit(""))))


def decode_ids(encoded: DataFrame, ranks_path: str, ids_col: str = "ids", bytes_col: str = "decoded") -> DataFrame:
    """The rows with the bytes that their ids stand for; NULL ids give no bytes."""
    ranks = _shared_ranks(encoded.sparkSession, ranks_path)

    @F.arrow_udf("binary")
    def decode(batches: pa.Array) -> pa.Array:
        encoder = _encoder(ranks.value)
        return pa.array([encoder.decode(np.frombuffer(x.as_py(), "<u4").tolist()) for x in batches], pa.binary())

    return encoded.withColumn(bytes_col, decode(F.coalesce(F.col(ids_col), F.lit(b""))))


_encoders: dict[int, TreeEncoder] = {}


def _encoder(ranks_file: bytes) -> TreeEncoder:
    """One encoder for each vocabulary and task."""
    key = hash(ranks_file)
    if key not in _encoders:
        _encoders[key] = TreeEncoder(ranks_file)
    return _encoders[key]


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes decoded from them."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = encode_texts(documents(spark, root).select("doc_id", "text"), ranks)
    return decode_ids(encoded.select("doc_id", "ids"), ranks).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
