"""The cheapest edits that give a conversation its order: an optional system turn, then user
and assistant in turn.

Turns are kept, given the other role, deleted, or inserted without text.  What a repair still
costs after a turn depends only on the last role kept so far, so it is a vector of four costs
per turn.  These are computed backwards and kept only at checkpoints, one per block of about
the square root of the conversation's turns.  A walk forward recomputes a block's vectors from
the checkpoint at its end and takes, among equally cheap edits, the first by letter.

Blocks are rows of their own.  Their costs from any state to any other are found side by side
before the checkpoints, and their walks side by side after them, so a very long conversation
is the work of many tasks, each with memory for one block.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.common import running_total, saved

#: Turns per block at least; longer conversations have blocks of the square root of their length.
LEAST_BLOCK = 256

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1

# States: nothing kept yet, a system turn, a user turn, an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
#: State after a role that may follow, by first letter; and after the one role that may be inserted.
_AFTER = {"s": (_SYSTEM, None, None, None), "u": (_USER, _USER, None, _USER), "a": (None, None, _ASSISTANT, None), "x": (None,) * 4}
_FILLED = (_USER, _USER, _ASSISTANT, _USER)
#: What is inserted after the last turn to end on an assistant turn, or on nothing.
_END = (0, 2 * INSERT, INSERT, 0)
_FAR = 1 << 40

# A turn is one letter: its role's first (x for others), a capital if its text is truncated,
# the next letter of the alphabet if it must be deleted.
_CODES = {c: (c, 0) for c in "suax"} | {c.upper(): (c, TRUNCATED) for c in "suax"} | {chr(ord(c) + 1): (c, None) for c in "suax"}

# Moves: K keeps, D deletes, r and q give the role user or assistant, i and j insert such a turn.
_INSERT_MOVE, _REROLE_MOVE = ("i", "i", "j", "i"), ("r", "r", "q", "r")


@lru_cache(100_000)
def _step(code: str, after: tuple[int, ...]) -> tuple[int, ...]:
    role, extra = _CODES[code]
    costs = []
    for state in range(4):
        cost = after[state] + DELETE
        if extra is not None:
            cost = min(cost, after[_FILLED[state]] + REROLE + extra)
            kept = _AFTER[role][state]
            if kept is not None:
                cost = min(cost, after[kept] + KEEP + extra)
        costs.append(cost)
    for _ in range(2):                                   # two inserts reach every state
        costs = [min(c, costs[_FILLED[s]] + INSERT) for s, c in enumerate(costs)]
    return tuple(costs)


def step_back(code: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs before a turn, by state, from the costs after it."""
    least = min(after)
    return tuple(c + least for c in _step(code, tuple(min(c - least, _FAR) for c in after)))


def block_costs(codes: str) -> list[int]:
    """The least cost of a block from each state (rows) to each state (columns)."""
    columns = []
    for end in range(4):
        costs = tuple(0 if s == end else _FAR for s in range(4))
        for code in reversed(codes):
            costs = step_back(code, costs)
        columns.append(costs)
    return [columns[end][start] for start in range(4) for end in range(4)]


def checkpoints(blocks: list[list[int]]) -> list[list[int]]:
    """The costs after each block, by state, from all blocks' costs in order."""
    found = [list(_END)]
    for costs in reversed(blocks[1:]):
        found.append([min(costs[4 * s + e] + found[-1][e] for e in range(4)) for s in range(4)])
    return found[::-1]


def walk(codes: str, after: tuple[int, ...], state: int, is_last: bool) -> tuple[int, str]:
    """The state after a block and its moves: the cheapest, and of these the first by letter."""
    costs = [tuple(after)]
    for code in reversed(codes):
        costs.append(step_back(code, costs[-1]))
    costs.reverse()
    moves = []
    for code, now, then in zip(codes, costs, costs[1:]):
        role, extra = _CODES[code]
        while then[state] + DELETE != now[state] and now[_FILLED[state]] + INSERT == now[state]:
            moves.append(_INSERT_MOVE[state])
            state = _FILLED[state]
        kept = _AFTER[role][state]
        if then[state] + DELETE == now[state]:
            moves.append("D")
        elif kept is not None and then[kept] + KEEP + extra == now[state]:
            moves.append("K")
            state = kept
        else:
            moves.append(_REROLE_MOVE[state])
            state = _FILLED[state]
    while is_last and state not in (_START, _ASSISTANT):
        moves.append(_INSERT_MOVE[state])
        state = _FILLED[state]
    return state, "".join(moves)


_short_walk = lru_cache(100_000)(walk)


def _walks(codes: str, after: list[int], block: int, is_last: bool) -> list[tuple[int, str]]:
    """A block's walk from every state in which it may be entered."""
    find = _short_walk if len(codes) <= 32 else walk
    return [find(codes, tuple(after), state, is_last) for state in range(4 if block else 1)]


def _joined(walks: list[list]) -> list[str]:
    """The moves of each block of a conversation, entered in the state that the one before left."""
    state, moves = _START, []
    for ways in walks:
        state, found = ways[state]
        moves.append(found)
    return moves


def _numbered(turns: DataFrame) -> DataFrame:
    """Turns with their place ``at`` in their conversation, ``conv``, from 0."""
    rows = turns.select(F.coalesce(F.col("conv_id").cast("string"), F.lit("-")).alias("conv"), "conv_id", "turn", "role", "text")
    near = F.coalesce(F.shiftright(F.col("turn").cast("long"), 12), F.lit(-1 << 60))
    return running_total(rows, ["conv"], near, ["turn", "role", "text"], F.lit(1), "at")


def _with_faults(rows: DataFrame) -> DataFrame:
    """``conv, at, fault, code`` of each turn."""
    end = F.rtrim(F.coalesce("text", F.lit("")), F.lit(" \t\n\x0b\f\r"))
    seen = ["conv", "role", F.xxhash64("text").alias("h"), F.hash("text").alias("g")]
    first = rows.groupBy(*seen).agg(F.min("at").alias("at")).select("conv", "at", F.lit(True).alias("is_first"))
    fault = (F.when(end == "", "blank").when(F.col("is_first").isNull(), "duplicate")
             .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated"))
    letter = F.left(F.coalesce("role", F.lit("")), F.lit(1))
    letter = F.when(letter.isin("s", "u", "a"), letter).otherwise("x")
    code = (F.when(F.col("fault") == "truncated", F.upper(letter))
            .when(F.col("fault").isNotNull(), F.translate(letter, "suax", "tvby")).otherwise(letter))
    return (rows.select("conv", "at", "role", "text").join(first, ["conv", "at"], "left")
            .withColumn("fault", fault).select("conv", "at", "fault", code.alias("code")))


def _moves(codes: DataFrame) -> DataFrame:
    """``conv, at, moves`` of each turn, from the codes of the turns."""
    length = codes.groupBy("conv").agg(F.greatest(F.lit(LEAST_BLOCK), F.ceil(F.sqrt(F.count("*")))).alias("length"))
    turn = F.array_sort(F.collect_list(F.struct("at", "code")))
    blocks = (codes.join(length, "conv").groupBy("conv", F.floor(F.col("at") / F.col("length")).alias("block"))
              .agg(F.min("at").alias("start"), F.array_join(F.transform(turn, lambda t: t["code"]), "").alias("codes")))
    costs = F.udf(block_costs, "array<long>", useArrow=True)     # a first block is only entered at the start
    blocks = blocks.withColumn("costs", costs(F.when(F.col("block") > 0, F.col("codes")).otherwise("")))

    ordered = F.array_sort(F.collect_list(F.struct("block", "start", "codes", "costs")))
    after = F.udf(checkpoints, "array<array<long>>", useArrow=True)(F.transform("blocks", lambda b: b["costs"]))
    placed = (blocks.groupBy("conv").agg(ordered.alias("blocks")).withColumn("after", after)
              .select("conv", F.size("blocks").alias("n"), F.inline(F.arrays_zip("blocks", "after")))
              .select("conv", "blocks.block", "blocks.start", "blocks.codes", "after", (F.col("blocks.block") == F.col("n") - 1).alias("is_last")))
    ways = F.udf(_walks, "array<struct<state:int,moves:string>>", useArrow=True)("codes", "after", "block", "is_last")

    ordered = F.array_sort(F.collect_list(F.struct("block", "start", "ways")))
    chosen = F.udf(_joined, "array<string>", useArrow=True)(F.transform("blocks", lambda b: b["ways"]))
    found = (placed.withColumn("ways", ways).groupBy("conv").agg(ordered.alias("blocks")).withColumn("moves", chosen)
             .select("conv", F.inline(F.arrays_zip(F.transform("blocks", lambda b: b["start"]).alias("start"), "moves"))))
    own = F.regexp_extract_all("moves", F.lit("[ij]*[KDrq]([ij]+$)?"), F.lit(0))
    return (found.toDF("conv", "start", "moves").select("conv", "start", F.posexplode(own).alias("i", "moves"))
            .select("conv", (F.col("start") + F.col("i")).alias("at"), "moves"))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation, one row per given turn.

    Returns ``conv_id``, ``at`` (place in the conversation), ``turn``, ``role``, ``fault``
    (``blank``, ``duplicate``, ``truncated`` or null), ``edits``, ``cost`` and ``repaired``,
    the turns that take its place, of ``role`` and ``text``.  ``edits`` holds the turn's own
    edit, K (keep), R (give it the other role) or D (delete), after an I for each turn
    inserted before it; the last turn may be followed by more of these.

    Turns are ordered by number, nulls first, then role and text.  A blank turn and one whose
    role and text came before are deleted.  Null texts are blank, a null role is none of the
    known ones, and rows without a conversation's id are one conversation.
    """
    rows = saved(_numbered(turns), "turns")
    codes = saved(_with_faults(rows), "turn-codes")
    moves = F.split("moves", "")

    def turn(role: Column, text: Column) -> Column:
        return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))

    def result(move: Column) -> Column:
        user, assistant, none = F.lit("user"), F.lit("assistant"), F.lit("")
        return (F.when(move == "K", turn(F.col("role"), F.col("text"))).when(move == "r", turn(user, F.col("text")))
                .when(move == "q", turn(assistant, F.col("text"))).when(move == "i", turn(user, none)).when(move == "j", turn(assistant, none)))

    is_deleted = F.contains("moves", F.lit("D"))
    changed = F.length(F.translate("moves", "KD", ""))           # inserts and changed roles cost the same
    cost = INSERT * changed + F.when(is_deleted, DELETE).when(F.col("fault") == "truncated", TRUNCATED).otherwise(0)
    return (rows.join(codes.drop("code"), ["conv", "at"]).join(_moves(codes), ["conv", "at"])
            .select("conv_id", "at", "turn", "role", "fault", F.translate("moves", "ijrq", "IIRR").alias("edits"),
                    cost.cast("long").alias("cost"), F.filter(F.transform(moves, result), lambda t: t.isNotNull()).alias("repaired")))


_REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
           "audit string, repaired_sha256 string")


def report(edits: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cost of its repair, all edits, and a hash.

    ``gaps`` counts the numbers missing between its first and last turn, ``illegal`` the
    neighbours whose roles don't follow each other.  ``repaired_sha256`` is that of the
    repaired turns as lines of ``role:text``.  Conversations pass through a task in order, turn
    by turn, so that a long one needs no memory but for its edits.
    """

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conversation, done = None, []
        for frame in frames:
            for row in frame.itertuples(index=False):
                if conversation is None or row.conv != conversation.conv:
                    if conversation is not None:
                        done.append(conversation.row())
                    conversation = _Conversation(row)
                conversation.add(row)
            yield pd.DataFrame(done, columns=_COLUMNS)
            done = []
        if conversation is not None:
            yield pd.DataFrame([conversation.row()], columns=_COLUMNS)

    lines = F.array_join(F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    rows = edits.select(F.coalesce(F.col("conv_id").cast("string"), F.lit("-")).alias("conv"), "at",
                        F.col("turn").cast("string").alias("turn"), F.left(F.coalesce("role", F.lit("")), F.lit(1)).alias("letter"),
                        F.coalesce("fault", F.lit("")).alias("fault"), "cost", "edits", F.when(F.size("repaired") > 0, lines).alias("lines"))
    return rows.repartition("conv").sortWithinPartitions("conv", "at").mapInPandas(read, _REPORT)


_COLUMNS = [c.split()[0] for c in _REPORT.split(", ")]


class _Conversation:
    """The report on one conversation, read turn by turn."""

    def __init__(self, first):
        self.conv, self._letter, self._turn, self._missing = first.conv, None, None, 0
        self._counts = Counter()
        self._audit, self._hash, self._begun = [], sha256(), False

    def add(self, row) -> None:
        self._counts[row.fault] += 1
        self._counts["cost"] += row.cost
        self._counts["illegal"] += self._letter is not None and self._letter + row.letter not in ("su", "ua", "au")
        self._letter = row.letter
        if row.turn is not None:                         # turns rise, so each step shows its gap
            turn = int(row.turn)
            self._missing += max(turn - self._turn - 1, 0) if self._turn is not None else 0
            self._turn = turn
        self._audit.append(row.edits)
        if row.lines is not None:
            self._hash.update((("\n" if self._begun else "") + row.lines).encode())
            self._begun = True

    def row(self) -> tuple:
        n = self._counts
        return (None if self.conv == "-" else int(self.conv), self._missing, n["blank"], n["duplicate"], n["truncated"],
                n["illegal"], n["cost"], "".join(self._audit), self._hash.hexdigest())
