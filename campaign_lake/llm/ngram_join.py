"""Near-duplicate documents: a Jaccard join on word n-grams by MinHash banding.

Each distinct set of n-grams is one class, so copies never meet each other.
The classes' MinHash signatures are cut into bands, whose number and width
follow from the wanted recall, and shuffled on the hash of each band.  Classes
sharing a band are candidates; each is tied to the smallest one of its band
only, so a band of any size gives no more rows than it has members.

Candidates are verified on their full n-gram sets.  All sets of one connected
group of candidates meet in one task, or, for a large group, in one task for
each pair of blocks of it; every task counts links and returns one row per set,
never one per pair.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaign_lake.llm.shingles import mixed, shingle_hashes
from campaign_lake.llm.tables import documents, rows_kept, stored
from campaign_lake.operators.graph import connected_components
from campaign_lake.sources.workspace import new_run_folder


def banding(similarity: float, recall: float, most_hashes: int = 140) -> tuple[int, int]:
    """Bands and rows per band: the widest bands that find pairs of this similarity with this recall."""
    best = None
    for rows in range(1, 33):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-similarity ** rows))
        if best is None or bands * rows <= most_hashes:
            best = (bands, rows)
    return best


def _signatures(words: int, bands: int, rows: int):
    """Task function: a fingerprint of each row's n-gram set, its size and band hashes."""
    rng = np.random.default_rng(5)
    factors = rng.integers(0, 1 << 31, bands * rows, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = rng.integers(0, 1 << 32, bands * rows, dtype=np.uint32)

    def signatures(batches):
        for batch in batches:
            prints, sizes, keys = [], [], []
            for hashes, counts in shingle_hashes(batch.column("text"), words):
                filled = np.flatnonzero(counts)
                starts = (np.cumsum(counts) - counts)[filled]
                low = (hashes >> np.uint64(32)).astype(np.uint32)
                key = np.zeros((len(counts), bands), np.uint64)
                for k in range(bands * rows if len(filled) else 0):
                    least = np.minimum.reduceat(low * factors[k] + shifts[k], starts)
                    key[filled, k // rows] = mixed(key[filled, k // rows] * np.uint64(31) + least + np.uint64(k))
                for i, at in zip(counts, np.cumsum(counts)):
                    own = np.unique(hashes[at - i:at])
                    sizes.append(len(own))
                    prints.append(mixed(own * np.uint64(7) + np.uint64(len(own))).sum(dtype=np.uint64))
                keys.append(key.view(np.int64))
            keys = np.concatenate(keys) if keys else np.zeros((0, bands), np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("digest"), pa.array(np.array(prints, np.uint64).view(np.int64)), pa.array(sizes, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1) * bands, pa.int32()), pa.array(keys.ravel()))],
                ["id", "digest", "node", "n_shingles", "bands"])
    return signatures


def _sets(words: int):
    """Task function: the fingerprint of each row's n-gram set, and the set."""
    def sets(batches):
        for batch in batches:
            at = 0
            for hashes, counts in shingle_hashes(batch.column("text"), words):
                found = [np.unique(hashes[e - n:e]) for n, e in zip(counts, np.cumsum(counts))]
                prints = [mixed(x * np.uint64(7) + np.uint64(len(x))).sum(dtype=np.uint64) for x in found]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("node").slice(at, len(counts)), pa.array(np.array(prints, np.uint64).view(np.int64)),
                     pa.array([x.view(np.int64) for x in found], pa.list_(pa.int64()))], ["node", "own", "shingles"])
                at += len(counts)
    return sets


def _shared(left: list[np.ndarray], right: list[np.ndarray], chunk: int = 4096) -> np.ndarray:
    """How many elements each set on the left shares with each on the right."""
    joined = np.concatenate([*left, *right])
    owner = np.repeat(np.arange(len(left) + len(right)), [len(x) for x in (*left, *right)])
    _, element, times = np.unique(joined, return_inverse=True, return_counts=True)
    several = times[element] > 1
    element, owner = np.unique(element[several], return_inverse=True)[1], owner[several]
    order = np.argsort(element, kind="stable")
    element, owner = element[order], owner[order]
    shared = np.zeros((len(left), len(right)), np.float32)
    for low in range(0, int(element[-1]) + 1 if len(element) else 0, chunk):
        part = slice(*np.searchsorted(element, [low, low + chunk]))
        member = np.zeros((len(left) + len(right), chunk), np.float32)
        member[owner[part], element[part] - low] = 1
        shared += member[:len(left)] @ member[len(left):].T
    return shared


def _verified(similarity: float):
    """Task function for one pair of blocks: links of each set, and the smallest set it hangs together with."""
    def verify(table: pa.Table) -> pa.Table:
        node, at = np.unique(table.column("node").to_numpy(), return_index=True)
        table = table.take(pa.array(at))
        block, copies = table.column("block").to_numpy(), table.column("copies").to_numpy()
        i, j = table.column("i")[0].as_py(), table.column("j")[0].as_py()
        sets = [x.values.to_numpy() for x in table.column("shingles")]
        left, right = np.flatnonzero(block == i), np.flatnonzero(block == j)
        links, root = np.zeros(len(node), np.int64), np.arange(len(node))
        if len(left) and len(right):
            shared = _shared([sets[x] for x in left], [sets[x] for x in right])
            size = np.array([len(x) for x in sets])
            near = shared >= np.float32(similarity) * (size[left][:, None] + size[right] - shared) - 1e-3
            if i == j:
                np.fill_diagonal(near, False)
            else:
                links[right] += copies[left] @ near
            links[left] += near @ copies[right]
            while True:
                was = root.copy()
                least = np.where(near, root[right], len(node)).min(axis=1)
                root[left] = np.minimum(root[left], least)
                root[right] = np.minimum(root[right], np.where(near, root[left][:, None], len(node)).min(axis=0))
                root = root[root]
                if (root == was).all():
                    break
        return pa.table({"node": node, "root": node[root], "links": links})
    return verify


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    similarity: float = 0.8, recall: float = 0.999, block_shingles: int = 2_000_000) -> DataFrame:
    """One row per input row: id, class_id, n_links, n_copies, kept, digest.

    Two documents are linked if the Jaccard similarity of their sets of
    `words`-word n-grams, in lower case, is at least `similarity`; the few
    pairs that share no band are missed, at most 1 - `recall` of them.
    `class_id` is the smallest id among all documents linked to this one
    directly or through others, `n_links` counts the documents linked to it
    that have another set, `n_copies` those with the same set, itself included.
    The document whose id is the class's is `kept`; `digest` tells apart texts
    that share an id.
    Texts without words (NULL, empty, blank) are linked to nothing.  Rows with
    repeated or NULL ids count as documents of their own.
    """
    spark = docs.sparkSession
    bands, rows = banding(similarity, recall)
    texts = docs.select(F.col(id_col).alias("id"), F.lower(F.coalesce(F.col(text_col), F.lit(""))).alias("text"))
    digested = texts.withColumn("digest", F.xxhash64("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    signed = stored(digested.mapInArrow(_signatures(words, bands, rows),
                                        f"id {id_type}, digest long, node long, n_shingles long, bands array<long>"), "signatures")
    worded = signed.filter("n_shingles > 0")
    classes = stored(worded.groupBy("node").agg(F.min(F.struct("id", "digest")).alias("first"), F.count(F.lit(1)).alias("copies"),
                                                F.first("n_shingles").alias("n_shingles"),
                                                F.first("bands").alias("bands")), "classes").withColumn("id", F.col("first.id"))
    banded = classes.select("node", F.posexplode("bands").alias("band", "key"))
    shared = banded.groupBy("band", "key").agg(F.min("node").alias("src"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    edges = (banded.join(shared, ["band", "key"]).filter("node != src")
             .select("src", F.col("node").alias("dst")).distinct())
    candidates = connected_components(edges, [], new_run_folder(spark, "candidates"))
    candidates = candidates.join(classes.drop("bands"), "node")
    blocks = candidates.groupBy("component").agg(
        F.ceil(F.sum("n_shingles") / block_shingles).cast("int").alias("n_blocks"))
    candidates = candidates.join(blocks, "component").withColumn(
        "block", F.pmod(F.xxhash64("node"), F.col("n_blocks")).cast("int"))
    key = F.coalesce(F.col("id").cast("string"), F.lit(""))
    sets = (texts.withColumn("_id", key).join(candidates.select("node", key.alias("_id")), "_id")
            .select("node", "text").mapInArrow(_sets(words), "node long, own long, shingles array<long>")
            .filter("node = own").drop("own"))
    other = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    pairs = (candidates.select("component", "node", "copies", "block", other.alias("other"))
             .select("component", "node", "copies", "block", F.least("block", "other").alias("i"),
                     F.greatest("block", "other").alias("j")))
    verified = stored(pairs.join(sets, "node").groupBy("component", "i", "j").applyInArrow(
        _verified(similarity), "node long, root long, links long"), "verified")
    groups = connected_components(verified.filter("node != root").select(F.col("root").alias("src"), F.col("node").alias("dst")),
                                  [], new_run_folder(spark, "near-duplicates"))
    links = verified.groupBy("node").agg(F.sum("links").alias("links"))
    classes = (classes.select("node", "first", "copies").join(groups, "node", "left").join(links, "node", "left")
               .withColumn("component", F.coalesce("component", "node")))
    firsts = classes.groupBy("component").agg(F.min("first").alias("stays"))
    classes = classes.join(firsts, "component").select("node", "stays", "copies", "links")
    found = worded.select("id", "digest", "node").join(classes, "node").select(
        F.col("id").alias(id_col), F.col("stays.id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("n_links"),
        F.col("copies").alias("n_copies"), (F.struct("id", "digest") == F.col("stays")).alias("kept"), "digest")
    return found.unionByName(signed.filter("n_shingles = 0").select(
        F.col("id").alias(id_col), F.col("id").alias("class_id"), F.lit(0).cast("long").alias("n_links"),
        F.lit(1).cast("long").alias("n_copies"), F.lit(True).alias("kept"), "digest"))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents, all columns, with one left of each group of near-duplicates: the smallest id."""
    kept = near_duplicates(docs, id_col, text_col, **options).filter("kept").select(id_col, "digest")
    return rows_kept(docs, kept, id_col, F.xxhash64(F.lower(F.coalesce(F.col(text_col), F.lit("")))))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to, and its number of links."""
    return near_duplicates(documents(spark, root)).drop("digest")
