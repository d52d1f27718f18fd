"""Benchmark leaks in documents that the test builds."""

from __future__ import annotations

import random
from collections import Counter

from brewlake.llm.decontaminate import drop_leaks, leaks


def test_leaks_are_found_and_clean_documents_stay(spark, documents, prose):
    items = [(1, prose(1, 40)), (2, prose(2, 25)), (3, "too short"), (4, None)]
    first, second = items[0][1].split(), items[1][1]
    changed = " ".join(first[:38] + ["other"] + first[39:])
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = documents([
        (10, f"{prose(3, 500)} {items[0][1].upper()}!! {prose(4, 90)}"),
        (11, f"{prose(5, 7)} *** {changed}"),
        (12, second.replace(" ", ", ")), (12, second.replace(" ", ", ")),
        (13, " ".join(first[:20]) + " " + prose(6, 60)), (14, prose(7, 900)), (15, "too short"), (16, None), (17, ""),
        (None, f"{second} {items[0][1]}")])
    found = {(r.doc_id, r.item_id): r for r in leaks(docs, benchmark).collect()}
    assert set(found) == {(10, 1), (11, 1), (12, 2), (None, 1), (None, 2)}
    assert found[10, 1].similarity == 1 and found[10, 1].start == 500 and found[10, 1].distance == 0
    assert 0.8 <= found[11, 1].similarity < 1
    kept = drop_leaks(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [13, 14, 15, 16, 17]
    assert drop_leaks(docs, benchmark.limit(0)).count() == docs.count()
    assert leaks(documents([]), benchmark).count() == 0


def similarity(a, b):
    """Weighted similarity of the five-word shingles of two word lists."""
    a, b = (Counter(" ".join(w[i:i + 5]) for i in range(max(1, len(w) - 4))) for w in (a, b))
    common = sum((a & b).values())
    return common / (sum(a.values()) + sum(b.values()) - common)


def test_equals_comparing_every_window(spark, documents, prose):
    """Items that share passages, in documents with words changed, left out or put in."""
    rng = random.Random(4)
    shared = prose(50, 20).split()
    items = [prose(k, 15 + 3 * k).split() + shared * (k % 2) for k in range(8)]
    docs = []
    for k in range(60):
        words = list(rng.choice(items))
        for _ in range(rng.randint(0, 2)):
            at = rng.randrange(len(words))
            words[at:at + rng.randint(0, 1)] = ["new"] * rng.randint(0, 1)
        docs.append(prose(100 + k, 30).split() + words + prose(200 + k, 30).split())
    want = {(d, i) for d, doc in enumerate(docs) for i, item in enumerate(items)
            if max(similarity(doc[at:at + len(item)], item) for at in range(len(doc) - len(item) + 1)) >= 0.8}
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    found = leaks(documents([(d, " ".join(w)) for d, w in enumerate(docs)]), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want
    assert 20 < len(want) < 60
