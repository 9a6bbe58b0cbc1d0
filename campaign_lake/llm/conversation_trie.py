"""The tree of shared openings of conversations, and what each opening would save.

Every turn has an id of fixed width: a digest of its role and text, then the text's
length in bytes, both big-endian.  A conversation is the string of its turns' ids, so
conversations with equal openings share a prefix.

The strings are sorted over all tasks, which splits any opening however common, and each
task puts runs of neighbours into an adaptive radix tree.  Its nodes branch by single
bytes, take one of four layouts by their number of branches, and skip stretches without
a branch; only depths at the end of a turn count as nodes of the result.  Openings that
reach into the neighbouring run, which are those of its first and last string, are
completed afterwards in one pass over the few of them, in sorted order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaign_lake.llm.tables import stored

#: Bytes of a turn's id: a digest of 16, and 4 for the length of its text.
WIDTH = 20
_NOTHING = hashlib.sha256().hexdigest()


class Node:
    """A node of the radix tree: some string passing through it, the depth where it branches, and its branches.

    With up to 4 and up to 16 branches, their bytes are searched; up to 48, a table of
    256 bytes gives each one's place; beyond, they have a place for every byte.
    """

    __slots__ = ("key", "end", "index", "children", "size", "value")

    def __init__(self, key: bytes, end: int, value=None):
        self.key, self.end, self.value = key, end, value
        self.index, self.children, self.size = bytearray(), [], 4

    def child(self, byte: int) -> "Node | None":
        if self.size == 256:
            return self.children[byte]
        if self.size == 48:
            return self.children[self.index[byte] - 1] if self.index[byte] else None
        at = self.index.find(byte)
        return None if at < 0 else self.children[at]

    def put(self, byte: int, node: "Node") -> None:
        """Add the branch `byte`, or replace it."""
        if self.size == 256:
            self.children[byte] = node
        elif self.size == 48 and self.index[byte]:
            self.children[self.index[byte] - 1] = node
        elif self.size < 48 and (at := self.index.find(byte)) >= 0:
            self.children[at] = node
        elif len(self.children) == self.size:
            self._grow()
            self.put(byte, node)
        else:
            self.children.append(node)
            if self.size == 48:
                self.index[byte] = len(self.children)
            else:
                self.index.append(byte)

    def _grow(self) -> None:
        if self.size == 4:
            self.size = 16
        elif self.size == 16:
            places = bytearray(256)
            for at, byte in enumerate(self.index, 1):
                places[byte] = at
            self.index, self.size = places, 48
        else:
            self.children = [self.children[at - 1] if at else None for at in self.index]
            self.index, self.size = bytearray(), 256

    def branches(self) -> list["Node"]:
        return [c for c in self.children if c is not None] if self.size == 256 else self.children


def _shared(a: bytes, b: bytes, start: int, end: int) -> int:
    """Where two strings first differ between `start` and `end`."""
    differ = int.from_bytes(a[start:end]) ^ int.from_bytes(b[start:end])
    return end - (differ.bit_length() + 7) // 8


def insert(root: Node, key: bytes, value) -> None:
    """Add a string that isn't in the tree yet."""
    node = root
    while True:
        if len(key) == node.end:
            node.value = value
            return
        byte = key[node.end]
        below = node.child(byte)
        if below is None:
            node.put(byte, Node(key, len(key), value))
            return
        at = _shared(key, below.key, node.end, min(len(key), below.end))
        if at < below.end:
            split = Node(key, at)
            split.put(below.key[at], below)
            node.put(byte, split)
            below = split
        node = below


#: Columns of a node.  `above` names its parent where that one isn't complete yet, `name` is its own name.
_NODES = {"conv_id": pa.int64(), "depth": pa.int64(), "parent_conv_id": pa.int64(), "n_convs": pa.int64(),
          "n_children": pa.int64(), "n_leaves": pa.int64(), "saved_tokens": pa.int64(), "ends_sha256": pa.string(),
          "above": pa.binary(), "name": pa.binary()}
#: The open nodes along one string: the string, the depth of the first of them, and their counts so far.
_EDGES = {"path": pa.binary(), "start": pa.int64(), "levels": pa.list_(pa.list_(pa.int64())), "digests": pa.list_(pa.string())}
_NODES_SQL = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
              "saved_tokens long, ends_sha256 string, above binary, name binary")
_EDGES_SQL = "path binary, start long, levels array<array<bigint>>, digests array<string>"


def _names(path: bytes) -> list[bytes]:
    """A name for each opening of a conversation, from the one before and the next turn."""
    names = [b""]
    for at in range(0, len(path), WIDTH):
        names.append(hashlib.sha256(names[-1] + path[at:at + WIDTH]).digest()[:16])
    return names


def _table(rows: list[tuple], columns: dict) -> list[pa.Array]:
    return [pa.array([r[k] for r in rows], t) for k, t in enumerate(columns.values())]


def nodes_of(root: Node, first: bytes, last: bytes) -> tuple[list[tuple], list[tuple]]:
    """The tree's nodes at the ends of turns, and those along its first and last string, which stay open."""
    # Smallest conversation, conversations, children, leaves, savings, digest, depth, bytes of the last turn, string it lies along.
    rows, parents = [[None, 0, 0, 0, 0, None, 0, 0, 1]], [-1]
    todo = [(root, 0, 0, True, True)]
    while todo:
        node, start, parent, on_first, on_last = todo.pop()
        to_first = _shared(node.key, first, start, min(node.end, len(first))) if on_first else -1
        to_last = _shared(node.key, last, start, min(node.end, len(last))) if on_last else -1
        for end in range((start // WIDTH + 1) * WIDTH, node.end + 1, WIDTH):
            along = 1 if end <= to_first else 2 if end <= to_last else 0
            rows.append([None, 0, 0, 0, 0, None, end // WIDTH, int.from_bytes(node.key[end - 4:end]), along])
            parents.append(parent)
            parent = len(rows) - 1
        if node.value is not None:
            rows[parent][0], rows[parent][1], rows[parent][5] = node.value
        todo += [(below, node.end, parent, to_first == node.end, to_last == node.end) for below in node.branches()]
    # A node comes before those below it, so sums run backwards.
    for row, parent in zip(reversed(rows), reversed(parents)):
        if not row[8]:
            row[3] = row[3] or 1
            row[4] += (row[1] - 1) * row[7]
        if parent >= 0:
            above = rows[parent]
            above[0] = row[0] if above[0] is None else min(above[0], row[0])
            above[1] += row[1]
            if not row[8]:
                above[2], above[3], above[4] = above[2] + 1, above[3] + row[3], above[4] + row[4]
    names = {1: _names(first), 2: _names(last)}
    closed, along = [], {1: [], 2: []}
    for row, parent in zip(rows, parents):
        conv, n, children, leaves, saved, digest, depth, _, edge = row
        if edge:
            along[edge].append((depth, row[:5], digest))
            continue
        above = rows[parent]
        closed.append((conv, depth, None if above[8] else above[0], n, children, leaves, saved, digest,
                       names[above[8]][above[6]] if above[8] else None, None))
    edges = []
    for path, levels in ((first, sorted(along[1])), (last, sorted(along[2]))):
        if levels:
            edges.append((path, levels[0][0], [values for _, values, _ in levels], [digest for *_, digest in levels]))
    return closed, edges


def _runs(batches: Iterator[pa.RecordBatch], most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Task function over sorted (path, id): equal paths as one row for each `most` characters of ids."""
    def table(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.binary(), pa.int64(), pa.int64(), pa.string()))],
                                          ["path", "least", "n", "ids"])
    key, ids, size = None, [], 0
    for batch in batches:
        done = []
        for path, conv in zip(batch.column("path").to_pylist(), batch.column("id").to_pylist()):
            if ids and (path != key or size > most):
                done.append((key, ids[0], len(ids), ",".join(map(str, ids))))
                ids, size = [], 0
            key = path
            ids.append(conv)
            size += 12
        if done:
            yield table(done)
    if ids:
        yield table([(key, ids[0], len(ids), ",".join(map(str, ids)))])


def _grown(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Task function over sorted runs: the nodes of one tree for each `most` bytes of different paths."""
    def rows() -> pa.RecordBatch:
        closed, edges = nodes_of(root, first, key)
        nodes = pa.StructArray.from_arrays(_table(closed, _NODES), list(_NODES))
        ends = pa.StructArray.from_arrays(_table(edges, _EDGES), list(_EDGES))
        return pa.RecordBatch.from_arrays([pa.concat_arrays([nodes, pa.nulls(len(ends), nodes.type)]),
                                           pa.concat_arrays([pa.nulls(len(nodes), ends.type), ends])], ["node", "edge"])

    root, first, key, size = Node(b"", 0), None, None, 0
    least, n, digest = None, 0, None
    for batch in batches:
        for path, conv, count, ids in zip(*(batch.column(c).to_pylist() for c in ("path", "least", "n", "ids"))):
            if digest is not None and path == key:
                digest.update(b",")
            else:
                if digest is not None:
                    insert(root, key, (least, n, digest.hexdigest()))
                    size += len(key) + 200
                    if size > most:
                        yield rows()
                        root, first, size = Node(b"", 0), None, 0
                first = path if first is None else first
                key, least, n, digest = path, conv, 0, hashlib.sha256()
            n += count
            digest.update(ids.encode())
    if digest is not None:
        insert(root, key, (least, n, digest.hexdigest()))
        yield rows()


def _completed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function over all open strings in order: their nodes, complete but for the parents' conversations."""
    stack, done, before = [], [], b""

    def close():
        (conv, n, children, leaves, saved), digest, name, length = stack.pop()
        leaves, saved = leaves or 1, saved + (n - 1) * length
        done.append((conv, len(stack), None, n, children, leaves, saved, digest, stack[-1][2] if stack else None, name))
        if stack:
            above = stack[-1][0]
            above[2], above[3], above[4] = above[2] + 1, above[3] + leaves, above[4] + saved

    for batch in batches:
        for row in batch.to_pylist():
            path = row["path"]
            shared = _shared(before, path, 0, min(len(before), len(path))) // WIDTH
            while len(stack) > shared + 1:
                close()
            for depth, (counts, digest) in enumerate(zip(row["levels"], row["digests"]), row["start"]):
                if depth < len(stack):
                    same = stack[depth]
                    same[0][0] = min(same[0][0], counts[0])
                    same[0][1:] = [a + b for a, b in zip(same[0][1:], counts[1:])]
                    same[1] = same[1] or digest
                    continue
                turn = path[(depth - 1) * WIDTH:depth * WIDTH] if depth else b""
                name = hashlib.sha256(stack[-1][2] + turn).digest()[:16] if depth else b""
                stack.append([counts, digest, name, int.from_bytes(turn[-4:])])
            before = path
        if done:
            yield pa.RecordBatch.from_arrays(_table(done, _NODES), list(_NODES))
            done = []
    while stack:
        close()
    if done:
        yield pa.RecordBatch.from_arrays(_table(done, _NODES), list(_NODES))


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(path, id) of each conversation."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    name = F.concat(digest, F.lpad(F.hex(F.octet_length(text)), 8, "0"))
    listed = turns.select(F.col("conv_id").cast("long").alias("id"), F.struct(F.col("turn"), name.alias("name")).alias("turn"))
    paths = listed.groupBy("id").agg(F.sort_array(F.collect_list("turn")).alias("turns")).select(
        "id", F.unhex(F.array_join("turns.name", "")).alias("path"))
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long").alias("listed")).distinct()
        paths = ids.join(paths, F.col("listed").eqNullSafe(F.col("id")), "left").select(F.col("listed").alias("id"), "path")
    return paths.select(F.coalesce("path", F.lit("").cast("binary")).alias("path"), F.coalesce("id", F.lit(-(1 << 63))).alias("id"))


def shared_openings(turns: DataFrame, conversations: DataFrame | None = None, tree_bytes: int = 1 << 26,
                    broadcast_nodes: int = 1_000_000) -> DataFrame:
    """One row for each different opening of the conversations in `turns` (conv_id, turn, role, text).

    conv_id: the smallest conversation with this opening; depth: its turns, from 0
    for the empty one; parent_conv_id: conv_id of the opening one turn shorter;
    n_convs, n_children, n_leaves: conversations, next turns, and openings without a
    next turn, at or below it; saved_tokens: bytes of text that need no second reading
    if each opening at or below it is read once; ends_sha256: digest of the ids of
    conversations that end here, in order and joined by commas.

    Turns come in order, NULL first, those of one number by their digest.  A NULL role
    or text counts as empty.  All rows with a NULL id form one conversation, the
    smallest.  Conversations that only `conversations` lists have no turn; without
    any conversation the result is empty.  Of a conversation, the ids of all turns,
    20 bytes each, are held at once, never their texts.
    """
    nowhere = -(1 << 63)
    paths = stored(_paths(turns, conversations), "openings")
    runs = stored(paths.repartitionByRange("path", "id").sortWithinPartitions("path", "id").mapInArrow(
        _runs, "path binary, least long, n long, ids string"), "opening-runs")
    grown = stored(runs.repartitionByRange("path").sortWithinPartitions("path", "least").mapInArrow(
        partial(_grown, most=tree_bytes), f"node struct<{_NODES_SQL}>, edge struct<{_EDGES_SQL}>"), "opening-nodes")
    edges = grown.filter("edge IS NOT NULL").select("edge.*").repartition(1).sortWithinPartitions("path")
    edges = stored(edges.mapInArrow(_completed, _NODES_SQL), "opening-edges")
    names = edges.select(F.col("name").alias("_name"), F.col("conv_id").alias("_parent"))
    if edges.count() <= broadcast_nodes:  # 24 bytes each
        names = F.broadcast(names)
    nodes = grown.filter("node IS NOT NULL").select("node.*").unionByName(edges)
    below = nodes.filter("above IS NOT NULL").join(names, F.col("above") == F.col("_name")).withColumn("parent_conv_id", F.col("_parent"))
    columns = list(_NODES)[:8]
    found = nodes.filter("above IS NULL").select(columns).unionByName(below.select(columns))
    real = {c: F.when(F.col(c) != nowhere, F.col(c)) for c in ("conv_id", "parent_conv_id")}
    return found.withColumns(real | {"ends_sha256": F.coalesce("ends_sha256", F.lit(_NOTHING))})
