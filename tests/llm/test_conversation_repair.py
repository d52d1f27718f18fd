"""Repairs against every edit sequence in order of cost.  Conversations are made up."""

from __future__ import annotations

import random
import re
import time
from heapq import heappop, heappush

import pytest

from brewlake.llm.conversation_repair import Repair, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, audit string"


def cheapest(initials, found):
    """(cost, edits) by uniform-cost search over whole edit strings, without pruning states."""
    queue = [(0, "", "", 0)]
    while True:
        cost, edits, roles, at = heappop(queue)
        if at == len(initials) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        if not re.fullmatch("s?(ua)*u?", roles):
            continue
        for role in "ua":
            heappush(queue, (cost + 3, edits + "I", roles + role, at))
        if at < len(initials):
            heappush(queue, (cost + 4, edits + "D", roles, at + 1))
            if found[at] in (None, "truncated"):
                extra = 3 if found[at] else 0
                heappush(queue, (cost + extra, edits + "K", roles + (initials[at] or "-"), at + 1))
                for role in "ua":
                    heappush(queue, (cost + extra + 3, edits + "R", roles + role, at + 1))


@pytest.mark.parametrize("seed", range(4))
def test_search_equals_trying_every_edit(seed):
    rng = random.Random(seed)
    for _ in range(60):
        initials = [rng.choice(["u", "a", "u", "a", "s", "x", ""]) for _ in range(rng.randint(0, 5))]
        found = [rng.choice([None, None, "blank", "duplicate", "truncated"]) for _ in initials]
        assert Repair(initials, found).search() == cheapest(initials, found), (initials, found)


@pytest.mark.parametrize("roles", ["s", "u", "a", "us", "ssa", "suaa"])
def test_time_grows_with_the_turns_only(roles):
    started = time.monotonic()
    initials = list(roles * (60_000 // len(roles)))
    cost, edits = Repair(initials, [None] * len(initials)).search()
    assert len(edits) >= len(initials) and cost > 0 and time.monotonic() - started < 20


def test_faults_and_repaired_turns(spark):
    rows = [(1, 5, "user", "And then?", "kept"), (1, 0, "system", "Be kind. ", None), (1, 2, "user", "Hi!", None),
            (1, 3, "user", "Hi!", None), (1, 4, "assistant", "I was cut", None), (1, None, "assistant", " \t\n", None),
            (2, 1, "assistant", "Alone.", None), (3, None, None, None, None), (None, 1, "user", "Nowhere.", None)]
    found = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    one = found[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (1, 1, 1, 1, 2)
    assert (one.cost, one.audit) == (4 + 4 + 3 + 3, "DKKDKKI")
    assert [tuple(t) for t in one.repaired] == [
        ("system", "Be kind. "), ("user", "Hi!"), ("assistant", "I was cut"), ("user", "And then?"), ("assistant", "")]
    assert (found[2].cost, found[2].audit, found[2].repaired[0].role) == (3, "IK", "user")
    assert (found[3].gaps, found[3].blank, found[3].cost, found[3].audit, found[3].repaired) == (0, 1, 4, "D", [])
    assert len(found) == 3
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
