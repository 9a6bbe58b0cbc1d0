"""Repairs of conversations against a plain search; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
from functools import cache

import pytest
from pyspark.sql import functions as F

from campaign_lake.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, id string, place int, audit string"
SPACE = " \t\n\x0b\x0c\r"


def table(spark, rows):
    return spark.createDataFrame([(*r, "clash", 1, "clash") for r in rows], SCHEMA)


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str, list[str]]:
    """(cost, edits, lines) by trying every edit at every turn; turns are (role, fault)."""
    def follows(last: str, role: str) -> bool:
        return last + role in ("s", "u", "su", "ua", "au")

    @cache
    def best(i: int, last: str, inserted: int):
        options = [(0, "", ())] if i == len(turns) and last in ("", "a") else []
        if inserted < 2:
            options += [(5 + c, "I" + e, (r + "*", *rest)) for r in "ua" if follows(last, r) for c, e, rest in [best(i, r, inserted + 1)]]
        if i < len(turns):
            role, fault = turns[i]
            extra = 5 if fault == "truncated" else 0
            options.append((2 + best(i + 1, last, 0)[0], "D" + best(i + 1, last, 0)[1], best(i + 1, last, 0)[2]))
            for letter, price, r in [("K", 0, role)] + [("R", 1, r) for r in "ua"]:
                if fault not in ("blank", "duplicate") and follows(last, r):
                    c, e, rest = best(i + 1, r, 0)
                    options.append((price + extra + c, letter + e, (f"{r}{i}", *rest)))
        return min(options, default=(10**9, "", ()))
    return best(0, "", 0)


def expected(rows: list[tuple]) -> tuple:
    """The report and the repaired lines of one conversation's (turn, role, text)."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda v: (v[0] is not None, v[0] or 0, v[1], v[2]))
    turns, seen = [], set()
    for _, role, text in rows:
        written = text.rstrip(SPACE)
        fault = ("blank" if not written else "duplicate" if (role, text) in seen else
                 "truncated" if written[-1] not in ".!?" else "")
        seen.add((role, text))
        turns.append((role[:1] if role[:1] in ("s", "u", "a") else "?", fault))
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in itertools.pairwise(turns))
    cost, audit, kept = cheapest(turns)
    names, lines = {"s": "system", "u": "user", "a": "assistant"}, []
    for k in kept:
        if k[1:] == "*":
            lines.append(names[k[0]] + ":")
        else:
            _, role, text = rows[int(k[1:])]
            lines.append((role if role[:1] == k[0] else names[k[0]]) + ":" + text)
    counts = [sum(f == kind for _, f in turns) for kind in ("blank", "duplicate", "truncated")]
    return gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


@pytest.mark.parametrize("seed", range(4))
def test_edits_are_the_cheapest_and_first_in_the_alphabet(seed):
    rng = random.Random(seed)
    for n in [0, 1, 2, 3, *rng.choices(range(4, 40), k=60)]:
        turns = [(rng.choice("suauaua?"), rng.choice(["", "", "", "blank", "truncated", "duplicate"])) for _ in range(n)]
        codes = bytes("?sua".index(r) * 4 + {"": 0, "truncated": 2}.get(f, 1) for r, f in turns)
        assert repair.cheapest_edits(codes) == cheapest(turns)[:2]


def test_reports_of_odd_conversations(spark):
    rng = random.Random(5)
    talks = {None: [(0, "user", "Hi."), (1, "assistant", "Yes?")], 1: [(None, None, None)], 2: [(5, "user", " \t\n"), (5, None, "x")],
             3: [(0, "user", "long " * 50_000 + "end."), (1, "assistant", "ok")], -4: [(3, "system", "Be kind.")]}
    for c in range(10, 60):
        talks[c] = [(rng.choice([None, *range(8)]), rng.choice(["system", "user", "assistant", "user", "assistant", None, "tool"]),
                     rng.choice(["Fine.", "Why?", "cut of", "", None, "No!\n", "é漢字.", f"{rng.random()}."])) for _ in range(rng.randint(1, 12))]
    rows = [(c, *r) for c, own in talks.items() for r in own]
    rng.shuffle(rows)
    listed = spark.createDataFrame([(c,) for c in [*talks, 99, 99]], "conv_id long")
    got = {r[0]: tuple(r[1:]) for r in repair.repair_report(table(spark, rows).repartition(5), listed).collect()}
    assert got == {c: expected(own) for c, own in talks.items()} | {99: expected([])}
    assert got[99] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert repair.repair_report(table(spark, []), listed.limit(0)).count() == 0


def test_repaired_turns_carry_their_edits(spark):
    rows = table(spark, [(1, 0, "user", "Where?"), (1, 1, "user", "There."), (1, 2, "user", "Thanks."), (1, 3, "user", "Thanks.")])
    plan = repair.repair_plan(rows)
    assert tuple(plan.select("cost", "audit").first()) == (5, "DKRD")
    got = repair.repaired(rows, plan).orderBy("position").select("position", "role", "text", "edit").collect()
    assert list(map(tuple, got)) == [(0, "user", "There.", "K"), (1, "assistant", "Thanks.", "R")]


def test_one_conversation_may_hold_most_turns(spark):
    turns = spark.range(30_000).select(F.lit(7).cast("long").alias("conv_id"), F.col("id").alias("turn"),
                                       F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
                                       F.concat(F.col("id").cast("string"), F.lit(".")).alias("text"))
    row = repair.repair_plan(turns).first()
    assert (row["cost"], row["audit"]) == (0, "K" * 30_000)
