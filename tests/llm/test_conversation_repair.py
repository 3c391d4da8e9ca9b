"""Repairs equal a search over all edits, whatever the length of blocks.  All turns are made up."""

from __future__ import annotations

import heapq
import random
from hashlib import sha256

import pytest

from tarmac.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, at long, conv string"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(turns: list[tuple]) -> tuple:
    """Cost, edits and hash of the repair, found by trying edits in order of cost and letters."""
    seen, faults = set(), []
    for _, role, text in turns:
        end = (text or "").rstrip(" \t\n\x0b\f\r")
        faults.append("gone" if not end or (role, text) in seen else end[-1] not in ".!?")
        seen.add((role, text))
    ways, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, i, last, kept = heapq.heappop(ways)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(turns) and last in ("", "a"):
            return cost, edits, sha256("\n".join(kept).encode()).hexdigest()
        others = [r for r in ("user", "assistant") if r[0] in FOLLOWS[last]]
        for r in others:
            heapq.heappush(ways, (cost + 2, edits + "I", i, r[0], (*kept, r + ":")))
        if i == len(turns):
            continue
        heapq.heappush(ways, (cost + 3, edits + "D", i + 1, last, kept))
        if faults[i] == "gone":
            continue
        role, text = turns[i][1] or "", turns[i][2]
        for r, edit, price in [(role, "K", 0), *[(r, "R", 2) for r in others]]:
            if r and r[0] in FOLLOWS[last]:
                heapq.heappush(ways, (cost + price + faults[i], edits + edit, i + 1, r[0], (*kept, f"{r}:{text}")))


def by_place(turn: tuple) -> tuple:
    number, role, text = turn
    return number is not None, number or 0, role is not None, role or "", text is not None, text or ""


def conversations(seed: int) -> list[tuple]:
    r = random.Random(seed)
    roles, texts = ["user", "assistant", "system", "tool", None], ["Yes.", "No", "a b?", " \n", "", None, "Why! "]
    return [(c or None, r.choice([None, *range(12)]), r.choice(roles), r.choice(texts) if r.random() < 0.6 else f"{i}.", i, "x")
            for c in range(60) for i in range(r.choice((1, 2, 5, 30)))]


@pytest.mark.parametrize("least_block", [1, 256])
def test_equals_search(spark, monkeypatch, least_block):
    monkeypatch.setattr(repair, "LEAST_BLOCK", least_block)
    rows = conversations(least_block)
    found = repair.report(repair.repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(4))).collect()
    got = {r.conv_id: (r.cost, r.audit, r.repaired_sha256) for r in found}
    for conv in {r[0] for r in rows}:
        assert got[conv] == cheapest(sorted([r[1:4] for r in rows if r[0] == conv], key=by_place)), conv
    assert len(found) == len(got) == len({r[0] for r in rows})


def test_faults_and_repaired_turns(spark):
    rows = [(7, 1, "system", "Be kind.", 0, ""), (7, 2, "user", "Hello?", 0, ""), (7, 2, "user", "Hello?", 0, ""), (7, 6, "user", "So", 0, "")]
    edits = repair.repair_conversations(spark.createDataFrame(rows, SCHEMA))
    turns = [(r.fault, r.edits, [tuple(t) for t in r.repaired]) for r in edits.orderBy("at").collect()]
    assert turns == [(None, "K", [("system", "Be kind.")]), (None, "K", [("user", "Hello?")]), ("duplicate", "D", []),
                     ("truncated", "R", [("assistant", "So")])]
    row = repair.report(edits).first()
    assert (row.gaps, row.blank, row.duplicate, row.truncated, row.illegal, row.cost) == (3, 0, 1, 1, 2, 6)


def test_a_long_conversation_is_many_blocks(spark):
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"{i}.", 0, "") for i in range(100_000)]
    edits = repair.repair_conversations(spark.createDataFrame(rows, SCHEMA))
    assert edits.agg({"cost": "sum"}).first()[0] == 0


def test_no_turns(spark):
    assert repair.report(repair.repair_conversations(spark.createDataFrame([], SCHEMA))).count() == 0
