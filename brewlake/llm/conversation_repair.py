"""Find faults in chat conversations and repair their structure as cheaply as possible.

A sound conversation is empty, or a system turn at most and then user and
assistant in turn, ending with the assistant.  The repair is found by
iterative-deepening A*: a depth-first search over the edits, in ASCII order of
their letters, under a cost bound that rises until a path is accepted.  States
that failed are kept with the budget they failed with and are not entered again
with as little.  The estimate of the remaining cost is that of the same repair
when a conversation may end anywhere, so only a few bounds are ever tried.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\x0c\r"
DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3
ROLES = {"u": "user", "a": "assistant"}
# State of a repair, with the role that must come next.
START, SYSTEM, USER, ASSISTANT = range(4)
DUE = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}

RESULT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired array<struct<role: string, text: string>>")
ARROW = pa.schema([("conv_id", pa.int64()), *[(c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
                   ("audit", pa.string()), ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])


def faults(turns: list[dict]) -> list[str | None]:
    """The first fault of each turn: blank, duplicate, truncated or None."""
    found, seen = [], set()
    for t in turns:
        said, key = t["text"].rstrip(WHITE), (t["role"], t["text"])
        found.append("blank" if not said else "duplicate" if key in seen else "truncated" if said[-1] not in ".!?" else None)
        seen.add(key)
    return found


class Repair:
    """The cheapest edits that make a conversation sound."""

    def __init__(self, initials: list[str], found: list[str | None]):
        self.initials, self.size = initials, len(initials)
        self.dropped = [f in ("blank", "duplicate") for f in found]
        self.extra = [TRUNCATED_COST if f == "truncated" else 0 for f in found]
        self.least = self._least_costs()

    def _least_costs(self) -> list[tuple[int, ...]]:
        """Per turn and state, the cost of the turns from there on when any end will do."""
        least = [(0,) * 4] * (self.size + 1)
        for at in reversed(range(self.size)):
            # Before an insertion; a second one in a row would only restore the role that is due.
            plain = [min(cost + least[at + 1][state] for letter, cost, _, state in self.edits(at, s) if letter != INSERT)
                     for s in range(4)]
            least[at] = tuple(min(plain[s], INSERT_COST + plain[AFTER[DUE[s]]]) for s in range(4))
        return least

    def edits(self, at: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        """(letter, cost, next turn, next state) in ASCII order of the letters."""
        due = DUE[state]
        if at < self.size:
            yield DELETE, DELETE_COST, at + 1, state
        yield INSERT, INSERT_COST, at, AFTER[due]
        if at < self.size and not self.dropped[at]:
            own = self.initials[at]
            if own == due or (own == "s" and state == START):
                yield KEEP, self.extra[at], at + 1, AFTER[own]
            yield REROLE, REROLE_COST + self.extra[at], at + 1, AFTER[due]

    def search(self) -> tuple[int, str]:
        """The least cost, and the ASCII-least edits of that cost."""
        failed: dict[tuple[int, int], int] = {}
        for bound in count(self.least[0][START]):
            path, letters = [(0, START, bound, self.edits(0, START))], []
            while path:
                at, state, budget, rest = path[-1]
                if at == self.size and state in (START, ASSISTANT):
                    return bound - budget, "".join(letters)
                for letter, cost, after, then in rest:
                    left = budget - cost
                    if left >= self.least[after][then] and left > failed.get((after, then), -1):
                        path.append((after, then, left, self.edits(after, then)))
                        letters.append(letter)
                        break
                else:
                    failed[at, state] = budget
                    path.pop()
                    del letters[-1:]


def repaired_turns(turns: list[dict], edits: str) -> list[dict]:
    """The turns that the edits leave."""
    rest, state, out = iter(turns), START, []
    for letter in edits:
        turn = {"role": "", "text": ""} if letter == INSERT else next(rest)
        if letter == DELETE:
            continue
        role = turn["role"] if letter == KEEP else ROLES[DUE[state]]
        state = AFTER[role[0]]
        out.append({"role": role, "text": turn["text"]})
    return out


def repair(conv_id: int, turns: list[dict]) -> dict:
    """The ``RESULT`` row of one conversation."""
    found, initials = faults(turns), [t["role"][:1] for t in turns]
    numbers = {t["turn"] for t in turns} - {None}
    cost, edits = Repair(initials, found).search()
    return {"conv_id": conv_id, "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            **{f: found.count(f) for f in ("blank", "duplicate", "truncated")},
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            "cost": cost, "audit": edits, "repaired": repaired_turns(turns, edits)}


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """One row per conv_id: its faults, the cheapest repair and the repaired turns.

    Turns go by ``turn`` (null first), then role and text; a null role or text is
    empty.  ``gaps`` counts missing turn numbers and ``illegal`` neighbours whose
    roles can't follow each other.  A turn is blank, a duplicate of an earlier
    one, or truncated (it doesn't end a sentence); the first that holds counts.
    Blank and duplicate turns must go.  ``audit`` has a letter per edit: Delete,
    Insert an empty turn, Keep, Rerole to user or assistant.  Rows without a
    conv_id are ignored.  The search takes time in proportion to the turns; the
    turns of one conversation must fit in a task.
    """
    turn = F.struct(F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    grouped = conversations.where(F.col("conv_id").isNotNull()).groupBy(F.col("conv_id").cast("long").alias("conv_id")) \
        .agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            # One conversation at a time is held as Python objects.
            rows = [repair(c.as_py(), turns.as_py()) for c, turns in zip(b.column("conv_id"), b.column("turns"))]
            yield pa.RecordBatch.from_pylist(rows, schema=ARROW)

    return grouped.mapInArrow(repaired, RESULT)
