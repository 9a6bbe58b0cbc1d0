"""Conversations made fit for training with the fewest edits, and reports of their faults.

A fit conversation is empty, or an optional system turn followed by pairs of a user
and an assistant turn.  Turns may be kept, given another role or deleted, and empty
ones inserted, each at a price; blank and repeated turns have to go, and a turn that
breaks off costs extra unless it is deleted.

The cheapest edits come from a dynamic program over the turns with four states (what
the conversation ends with so far).  Its costs run backwards from the end.  Only every
square root of n turns is their vector stored; walking forwards, each block's vectors are
worked out again, and of the edits on a cheapest path the first in the alphabet is taken.

Facts of each turn travel without its text, and a task reads the turns of a
conversation as a sorted stream, one byte of each staying in memory.  The texts join
the finished edits in a second sorted stream, so a conversation of any length passes
through.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from campaign_lake.llm.digests import joined_sha256
from campaign_lake.llm.tables import stored

#: What each edit costs: delete, insert, keep, change the role; and a turn left standing that breaks off.
COSTS = {"D": 2, "I": 5, "K": 0, "R": 1}
BROKEN_OFF = 5
#: Roles by their first letter, and white space as it counts here.
ROLES = {"s": "system", "u": "user", "a": "assistant"}
WHITE_SPACE = " \t\n\x0b\x0c\r"

_START, _SYSTEM, _USER, _ASSISTANT = range(4)
#: The state after a new user or assistant turn, and after keeping a turn of each role (None: not allowed).
_NEW = (_USER, _USER, _ASSISTANT, _USER)
_KEPT = {"": (None,) * 4, "s": (_SYSTEM, None, None, None), "u": (_USER, _USER, None, _USER), "a": (None, None, _ASSISTANT, None)}
#: Costs at the end of a conversation: one that ends with a user turn lacks an answer.
_END = (0, 2 * COSTS["I"], COSTS["I"], 0)
_MUST_GO, _BREAKS_OFF = 1, 2


def _edits(role: str, fault: int) -> list[list[tuple[str, int, int]]]:
    """For each state: the edits of one turn as letter, cost and next state, in alphabetical order."""
    extra = BROKEN_OFF if fault == _BREAKS_OFF else 0
    out = []
    for state in range(4):
        edits = [("D", COSTS["D"], state)]
        if fault != _MUST_GO:
            if _KEPT[role][state] is not None:
                edits.append(("K", COSTS["K"] + extra, _KEPT[role][state]))
            edits.append(("R", COSTS["R"] + extra, _NEW[state]))
        out.append(edits)
    return out


#: By turn code: four times the place of the role's letter, plus the fault.
EDITS = [_edits(role, fault) for role in ("", "s", "u", "a") for fault in range(4)]


def _before(code: int, after: tuple) -> tuple:
    """Costs from each state before a turn, given those after it."""
    c = [min(cost + after[state] for _, cost, state in edits) for edits in EDITS[code]]
    insert = COSTS["I"]
    user, assistant = min(c[2], insert + c[3]), min(c[3], insert + c[2])
    return min(c[0], insert + user), min(c[1], insert + user), user, assistant


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """The least cost of making a conversation fit, and its edits, of equal ones the first in the alphabet."""
    n = len(codes)
    size = isqrt(n) + 1
    stored, after = {}, _END
    for i in range(n - 1, -1, -1):
        if (i + 1) % size == 0 or i == n - 1:
            stored[i + 1] = after
        after = _before(codes[i], after)
    total, letters, state = after[_START], [], _START
    for first in range(0, n, size):
        end = min(first + size, n)
        block = [stored[end]]
        for i in range(end - 1, first - 1, -1):
            block.append(_before(codes[i], block[-1]))
        for i in range(first, end):
            here, after = block.pop(), block[-1]
            while True:
                deleted, *others = EDITS[codes[i]][state]
                if deleted[1] + after[state] == here[state]:
                    letters.append("D")
                elif COSTS["I"] + here[_NEW[state]] == here[state]:
                    letters.append("I")
                    state = _NEW[state]
                    continue
                else:
                    letter, _, state = next(e for e in others if e[1] + after[e[2]] == here[state])
                    letters.append(letter)
                break
    while state in (_SYSTEM, _USER):
        letters.append("I")
        state = _NEW[state]
    return total, "".join(letters)


def _turns(rows: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """The turns with what puts them in order: turn, role, the text's start and its digest."""
    role, text = F.coalesce(F.col(role_col), F.lit("")), F.coalesce(F.col(text_col), F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    return rows.select(F.col(id_col).alias("id"), role.alias("role"), text.alias("text"), F.struct(
        F.col(turn_col).cast("long").alias("turn"), role.alias("role"), F.substring(text, 1, 64).alias("head"),
        digest.alias("digest")).alias("place"))


def _judged() -> tuple[Column, Column]:
    """The code of a turn's role, and what is wrong with its text."""
    written = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    letter = F.substring("role", 1, 1)
    role = F.when(letter == "s", 4).when(letter == "u", 8).when(letter == "a", 12).otherwise(0)
    return role, F.when(written == "", "blank").when(~F.right(written, F.lit(1)).isin(".", "!", "?"), "truncated")


_REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
_FOLLOWS = {(4, 8), (8, 12), (12, 8)}


class _Conversation:
    """What is gathered while a conversation's turns go by."""

    def __init__(self, name):
        self.name, self.codes, self.counts = name, bytearray(), {"blank": 0, "duplicate": 0, "truncated": 0}
        self.least = self.last = None
        self.different = self.illegal = 0

    def add(self, turn, role: int, fault: str | None) -> None:
        if turn is not None and turn != self.last:
            self.least = turn if self.least is None else self.least
            self.last, self.different = turn, self.different + 1
        if fault:
            self.counts[fault] += 1
        if self.codes and (self.codes[-1] & ~3, role) not in _FOLLOWS:
            self.illegal += 1
        self.codes.append(role | (0 if fault is None else _BREAKS_OFF if fault == "truncated" else _MUST_GO))

    def report(self) -> tuple:
        gaps = 0 if self.last is None else self.last - self.least + 1 - self.different
        return self.name, gaps, *self.counts.values(), self.illegal, *cheapest_edits(bytes(self.codes))


def _reported(batches: Iterator[pa.RecordBatch], id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    """Task function over turns sorted by conversation: one report for each."""
    def table(reports: list[tuple]) -> pa.RecordBatch:
        types = [id_type, *[pa.int64()] * 6, pa.string()]
        names = ["id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in reports], t) for k, t in enumerate(types)], names)

    open_one, done = None, []
    for batch in batches:
        for name, turn, role, fault in zip(*(batch.column(c).to_pylist() for c in ("id", "turn", "role", "fault"))):
            if open_one is None or open_one.name != name:
                if open_one is not None:
                    done.append(open_one.report())
                open_one = _Conversation(name)
            open_one.add(turn, role, fault)
        if done:
            yield table(done)
            done = []
    if open_one is not None:
        yield table([open_one.report()])


def _id_type(df: DataFrame, column: str) -> tuple[str, pa.DataType]:
    kind = df.schema[column].dataType
    return kind.simpleString(), to_arrow_type(kind)


def repair_plan(rows: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id",
                turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Faults and cheapest edits of each conversation: id, gaps, blank, duplicate, truncated, illegal, cost, audit.

    Turns are taken in order, NULL first; those of one turn number by role, then
    text.  `gaps` counts the numbers missing between the first and last turn,
    `illegal` the neighbours whose roles don't follow each other.  A turn counts
    once: as blank, as a duplicate of an earlier one, or as truncated, which is to
    end without `.`, `!` or `?`.  `audit` has a letter for each edit: D delete, I
    insert, K keep, R change the role.  A NULL text is blank, and a NULL or unknown
    role fits nowhere.  Rows with a NULL id form one conversation.

    Conversations listed in `conversations` that have no turn are reported with
    zeros and no edits.
    """
    kind, id_type = _id_type(rows, id_col)
    turns = _turns(rows, id_col, turn_col, role_col, text_col)
    role, fault = _judged()
    facts = turns.select("id", "place", role.alias("role"), fault.alias("fault"))
    same = Window.partitionBy("id", "place.digest").orderBy("place.turn")
    facts = facts.withColumn("again", F.row_number().over(same) > 1).select(
        "id", F.col("place.turn").alias("turn"), "place", "again", "role",
        F.when((F.col("fault").isNull() | (F.col("fault") != "blank")) & F.col("again"), "duplicate")
        .otherwise(F.col("fault")).alias("fault"))
    ordered = facts.repartition("id").sortWithinPartitions("id", "place", "again").select("id", "turn", "role", "fault")
    plan = ordered.mapInArrow(partial(_reported, id_type=id_type), f"id {kind}, {_REPORT}")
    if conversations is not None:
        listed = conversations.select(F.col(id_col).alias("listed")).distinct()
        plan = listed.join(plan, F.col("listed").eqNullSafe(F.col("id")), "left").select(
            F.col("listed").alias("id"), *[F.coalesce(c, F.lit(0 if c != "audit" else "")).alias(c) for c in plan.columns[1:]])
    return plan.withColumnRenamed("id", id_col)


def _mended(batches: Iterator[pa.RecordBatch], id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    """Task function over edits, each followed by its conversation's turns: the turns that result."""
    name, letters, at, state, position, rows = None, "", 0, _START, 0, []

    def insertions():
        nonlocal at, state, position
        while letters[at:at + 1] == "I":
            state = _NEW[state]
            rows.append((name, position, ROLES["ua"[state - _USER]], "", "I"))
            at, position = at + 1, position + 1

    def table() -> pa.RecordBatch:
        types = [id_type, pa.int64(), pa.string(), pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)],
                                          ["id", "position", "role", "text", "edit"])

    for batch in batches:
        for own, audit, role, text in zip(*(batch.column(c).to_pylist() for c in ("id", "audit", "role", "text"))):
            if audit is not None:
                insertions()
                name, letters, at, state, position = own, audit, 0, _START, 0
                continue
            insertions()
            edit = letters[at]
            at += 1
            if edit == "D":
                continue
            state = _NEW[state] if edit == "R" else _KEPT[role[:1]][state]
            rows.append((name, position, ROLES["ua"[state - _USER]] if edit == "R" else role, text, edit))
            position += 1
        if rows:
            yield table()
            rows = []
    insertions()
    if rows:
        yield table()


def repaired(rows: DataFrame, plan: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
             role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The turns after the edits of `repair_plan`: id, position from 0, role, text and the edit behind each.

    A conversation's turns come together and in order.
    """
    kind, id_type = _id_type(rows, id_col)
    turns = _turns(rows, id_col, turn_col, role_col, text_col).withColumn("audit", F.lit(None).cast("string"))
    edits = plan.select(F.col(id_col).alias("id"), F.lit(None).alias("role"), F.lit(None).alias("text"),
                        F.lit(None).alias("place"), "audit")
    both = turns.unionByName(edits).repartition("id").sortWithinPartitions("id", "place")
    return both.select("id", "audit", "role", "text").mapInArrow(
        partial(_mended, id_type=id_type), f"id {kind}, position long, role string, text string, edit string"
    ).withColumnRenamed("id", id_col)


def repair_report(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """The plan of every conversation with a digest of what it becomes: its lines `role:text`."""
    plan = stored(repair_plan(rows, conversations), "repair-plan")
    lines = repaired(rows, plan).select("conv_id", F.concat_ws(":", "role", "text").alias("line"))
    digests = joined_sha256(lines, "conv_id", "line", "\n").withColumnRenamed("conv_id", "_id")
    nothing = F.sha2(F.lit("").cast("binary"), 256)
    return (plan.join(digests, F.col("conv_id").eqNullSafe(F.col("_id")), "left")
            .select(*plan.columns, F.coalesce("sha256", nothing).alias("repaired_sha256")))
