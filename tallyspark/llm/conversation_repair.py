"""Repair of conversations whose turns are out of order, missing or broken.

A well-formed conversation is empty, or an optional system turn followed by
pairs of a user and an assistant turn. The first letters of the roles are parsed
with an LR table for

    talk  ->  (nothing)  |  pairs
    pairs ->  user assistant  |  system user assistant  |  pairs user assistant

Where the table has no action for a turn, the parser forks: it may delete the
turn, give it another role, or insert an empty turn, each at a cost. The forks
share one stack below their tops, and tops in the same state are merged into the
cheapest, so a few tops stand for all ways to repair a conversation. Edits on
which all of them agree are final and leave memory at once, which keeps the
parser small on conversations of any length.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

# The LR table: state and role letter -> next state; complete rules -> how many
# states they take off the stack; the state after ``pairs``; where input may end.
SHIFT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 3, (2, "a"): 4, (3, "a"): 5, (6, "u"): 7, (7, "a"): 8}
REDUCE = {4: 2, 5: 3, 8: 3}
PAIRS = 6
ENDS = (0, PAIRS)

DELETE, REROLE, INSERT, LEFT_TRUNCATED = 3, 2, 2, 1
# From any top, one insertion and one deletion reach what another top accepts,
# so a top that costs more than the cheapest by both can't win any more.
HOPELESS = DELETE + INSERT

ROLES = {"u": "user", "a": "assistant"}
LEGAL_NEIGHBOURS = ("su", "ua", "au")
WHITE_SPACE = " \t\n\v\f\r"

_REPORT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
           "repaired_sha256 string")
_TURNS = "place long, edit string, role string, text string"


class Top(NamedTuple):
    """Cost and edits that lead to the top of a stack, and the states on it."""

    cost: int
    edits: str
    stack: tuple[int, ...]


def _shifted(top: Top, letter: str, cost: int, edit: str) -> Top | None:
    state = SHIFT.get((top.stack[-1], letter))
    if state is None:
        return None
    stack = (*top.stack, state)
    if state in REDUCE:
        stack = (*stack[: -REDUCE[state]], PAIRS)
    return Top(top.cost + cost, top.edits + edit, stack)


def _merge(tops: dict[int, Top], top: Top | None) -> bool:
    """Add a top; of two in the same state the least (cost, edits) stays."""
    if top is None or (old := tops.get(top.stack[-1])) is not None and old[:2] <= top[:2]:
        return False
    tops[top.stack[-1]] = top
    return True


def _with_insertions(tops: dict[int, Top]) -> dict[int, Top]:
    fresh = True
    while fresh:
        fresh = any([_merge(tops, _shifted(top, x, INSERT, "I")) for top in list(tops.values()) for x in ROLES])
    least = min(top.cost for top in tops.values())
    return {state: top for state, top in tops.items() if top.cost <= least + HOPELESS}


class _Conversation:
    """One conversation, read turn by turn. ``final`` holds the turns of the
    repaired conversation that were not fetched yet."""

    def __init__(self, key):
        self.key = key
        self.tops = _with_insertions({0: Top(0, "", (0,))})
        self.waiting, self.final, self.audit = deque(), [], []
        self.digest, self.last, self.place = hashlib.sha256(), "", 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.turns = 0
        self.first_turn = self.last_turn = self.before = None

    def read(self, turn, role: str, text: str, repeated: bool) -> None:
        said = text.rstrip(WHITE_SPACE)
        fault = "blank" if not said else "duplicate" if repeated else "truncated" if said[-1] not in ".!?" else None
        if fault:
            self.faults[fault] += 1
        letter = role[:1]
        self.illegal += self.before is not None and self.before + letter not in LEGAL_NEIGHBOURS
        self.before = letter
        if turn is not None:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.turns += turn != self.last_turn
            self.last_turn = turn
        extra = LEFT_TRUNCATED if fault == "truncated" else 0
        tops: dict[int, Top] = {}
        for top in self.tops.values():
            _merge(tops, Top(top.cost + DELETE, top.edits + "D", top.stack))
            if fault not in ("blank", "duplicate"):
                _merge(tops, _shifted(top, letter, extra, "K"))
                for other in ROLES:
                    _merge(tops, _shifted(top, other, REROLE + extra, "R"))
        self.tops = _with_insertions(tops)
        self.waiting.append((role, text))
        agreed = len(commonprefix([top.edits for top in self.tops.values()]))
        if agreed:
            self._settle(next(iter(self.tops.values())).edits[:agreed])
            self.tops = {state: top._replace(edits=top.edits[agreed:]) for state, top in self.tops.items()}

    def _settle(self, edits: str) -> None:
        self.audit.append(edits)
        for edit in edits:
            role, text = ("", "") if edit == "I" else self.waiting.popleft()
            if edit == "D":
                continue
            if edit != "K":  # only one role can follow the last one
                role = ROLES["a" if self.last == "u" else "u"]
            self.last = role[:1]
            self.digest.update((("\n" if self.place else "") + f"{role}:{text}").encode())
            self.place += 1
            self.final.append((self.key, self.place, edit, role, text))

    def report(self) -> tuple:
        """Settle what is left and describe the repair."""
        best = min(top for state, top in self.tops.items() if state in ENDS)
        self._settle(best.edits)
        gaps = 0 if self.first_turn is None else self.last_turn - self.first_turn + 1 - self.turns
        return (self.key, gaps, *self.faults.values(), self.illegal, best.cost, "".join(self.audit), self.digest.hexdigest())


def _parse(schema: pa.Schema, turns: bool, rows_at_once: int = 2000):
    """Parse sorted turns; return the repaired turns or a report on each conversation."""

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, out = None, []

        def finish() -> None:
            if now is not None:
                report = now.report()
                out.extend(now.final if turns else [report])

        for batch in batches:
            for key, *turn in zip(*(column.to_pylist() for column in batch.columns)):
                if now is None or key != now.key:
                    finish()
                    now = _Conversation(key)
                now.read(*turn)
                if turns:
                    out.extend(now.final)
                now.final.clear()
                if len(out) >= rows_at_once:
                    yield table(out)
                    out.clear()
        finish()
        if out:
            yield table(out)

    return run


def _parsed(turns: DataFrame, fields: str, repaired: bool) -> DataFrame:
    key = turns.schema["conv_id"]
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                        *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")))
    # One shuffle: copies of a turn are numbered within their conversation.
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    rows = (rows.repartition("conv_id").withColumn("repeated", copy > 1)
            .sortWithinPartitions("conv_id", "turn", "role", "text", "repeated"))
    schema = StructType([StructField("conv_id", key.dataType), *StructType.fromDDL(fields)])
    empty = turns.sparkSession.createDataFrame([], schema).toArrow().schema
    return rows.mapInArrow(_parse(empty, repaired), schema)


def repair_report(turns: DataFrame) -> DataFrame:
    """The cheapest repair of each conversation in ``turns`` (conv_id, turn,
    role, text), read in the order of ``turn``, then role and text.

    One row for each conv_id: gaps (missing turn numbers), how many turns are
    blank, duplicate (role and text seen before) or truncated (no full stop,
    question or exclamation mark at the end), illegal (neighbours whose roles
    don't follow each other), cost, audit (the edits in order: Keep, Rerole,
    Delete, Insert) and repaired_sha256, a digest of the repaired turns as
    ``role:text`` lines.

    A blank or duplicate turn is always deleted; a truncated one that stays costs
    1. Of equally cheap repairs the one with the least audit text counts. A null
    role or text reads as one space, a null turn number comes first and leaves no
    gap, and rows without a conv_id make up one conversation.
    """
    return _parsed(turns, _REPORT, False)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of each conversation after its cheapest repair: conv_id, place
    (from 1), edit (Keep, Rerole or Insert), role and text. A conversation of
    which nothing is worth keeping has no rows."""
    return _parsed(turns, _TURNS, True)
