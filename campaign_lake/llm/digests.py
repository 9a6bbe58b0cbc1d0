"""Digests of long texts that lie in many rows, without putting them together."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame


def _joined(batches: Iterator[pa.RecordBatch], separator: bytes) -> Iterator[pa.RecordBatch]:
    key, digest, schema = None, None, None
    for batch in batches:
        schema = pa.schema([batch.schema.field(0), ("sha256", pa.string())])
        keys, digests = [], []
        for own, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if digest is not None and own == key:
                digest.update(separator)
            else:
                if digest is not None:
                    keys.append(key)
                    digests.append(digest.hexdigest())
                key, digest = own, hashlib.sha256()
            digest.update(value.encode())
        yield pa.RecordBatch.from_arrays([pa.array(keys, schema.field(0).type), pa.array(digests, pa.string())], schema=schema)
    if digest is not None:
        yield pa.RecordBatch.from_arrays([pa.array([key], schema.field(0).type), pa.array([digest.hexdigest()])], schema=schema)


def joined_sha256(rows: DataFrame, key: str, value: str, separator: str) -> DataFrame:
    """For each key, the SHA-256 of its values joined by `separator`: key, sha256.

    The rows of a key must lie together and in order within one partition, as
    after `sortWithinPartitions`; each row passes by once.
    """
    kind = rows.schema[key].dataType.simpleString()
    return rows.select(key, value).mapInArrow(partial(_joined, separator=separator.encode()), f"`{key}` {kind}, sha256 string")
