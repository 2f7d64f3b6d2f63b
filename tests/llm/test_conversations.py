"""Conversation repair against trying out all edits, on small turns that are made up for the test."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from starloom.llm import conversations

SOUND = re.compile(r"(s?(ua)+)?")
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "": None}


def faults(rows):
    """Each turn's first fault."""
    seen, found = set(), []
    for row in rows:
        text = row[1].strip(" \t\n\r\v\f")
        found.append("blank" if not text else "duplicate" if row in seen else "" if text[-1] in ".!?" else "truncated")
        seen.add(row)
    return found


def cheapest(rows):
    """The best (cost, audit, turns) among all ways to edit up to three turns."""
    found, marks = [], faults(rows)
    for gaps in itertools.product(range(3), repeat=len(rows) + 1):
        for edits in itertools.product("KRD", repeat=len(rows)):
            if any(m in ("blank", "duplicate") and e != "D" for m, e in zip(marks, edits)):
                continue
            cost = 5 * sum(gaps) + sum({"K": 0, "R": 1, "D": 2}[e] + 5 * (m == "truncated" and e != "D") for e, m in zip(edits, marks))
            turns, state = [], ""
            steps = ["I" * gaps[0], *itertools.chain(*((e, "I" * g) for e, g in zip(edits, gaps[1:])))]
            left = iter(rows)
            for letter in "".join(steps):
                role, text = ("", "") if letter == "I" else next(left)
                if letter == "D":
                    continue
                role = role if letter == "K" else "assistant" if state == "u" else "user"
                state = role[:1]
                turns.append((role, text))
            if SOUND.fullmatch("".join(r[:1] or "x" for r, _ in turns)):
                found.append((cost, "".join(steps), turns))
    return min(found, key=lambda f: f[:2])


def invented(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    return [(rng.choice([None, 0, 1, 2, 5]), ROLES[rng.choice("suuuaaat") if rng.random() > 0.05 else ""], rng.choice(["Yes.", "No!", "Cut", "", " \n", None, "Why?"])) for _ in range(rng.randint(1, 3))]


@pytest.mark.parametrize("batch", [10_000, 1])
def test_edits_are_the_cheapest_of_all(spark, batch):
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)  # one turn a piece, the second time
    try:
        talks = {i or None: invented(i) for i in range(150)}
        rows = [(i, *turn, "clash") for i, talk in talks.items() for turn in talk]
        found, repaired = conversations.repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, roles string").repartition(4))
        got = {r["conv_id"]: r.asDict() for r in found.join(conversations.digests(repaired).withColumnRenamed("conv_id", "other"), found["conv_id"].eqNullSafe(F.col("other"))).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert len(got) == len(talks)
    for key, talk in talks.items():
        talk = sorted(((t is not None, t or 0, r or "", x or "") for t, r, x in talk))
        turns, numbers = [t[2:] for t in talk], [t[1] for t in talk if t[0]]
        cost, audit, fixed = cheapest(turns)
        row, marks, initials = got[key], faults(turns), [r[:1] for r, _ in turns]
        assert (row["cost"], row["audit"]) == (cost, audit), turns
        assert row["repaired_sha256"] == hashlib.sha256("\n".join(map(":".join, fixed)).encode()).hexdigest()
        assert [row[n] for n in ("blank", "duplicate", "truncated")] == [marks.count(n) for n in ("blank", "duplicate", "truncated")]
        assert row["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert row["gaps"] == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)


def test_the_grammar_spells_its_strings_again():
    rng = random.Random(4)
    strings = ["".join(rng.choice("ua-") for _ in range(rng.randint(1, 30))) for _ in range(40)] + ["u" * 17]
    rules, found = conversations.compress(strings)

    def spell(symbol: int) -> str:
        return chr(symbol) if symbol < 256 else "".join(map(spell, rules[symbol - 256]))

    assert ["".join(map(spell, f)) for f in found] == strings
    assert rules


def test_an_empty_table_gives_no_rows(spark):
    found, repaired = conversations.repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert found.count() == conversations.digests(repaired).count() == 0
