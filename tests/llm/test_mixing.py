"""Source mixing against a loop that clamps and shares again."""

from __future__ import annotations

import pytest

from brewlake.llm.mixing import mix, taken_words


def shared(sizes: dict, weights=(3, 1, 2), share=1.5, most=2.0) -> dict:
    """Targets by repeated clamping."""
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, full = share * sum(sizes.values()), set()
    while True:
        left = total - sum(most * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in names if s not in full)
        aims = {s: most * sizes[s] if s in full else left * weight[s] / open_weight for s in names}
        above = {s for s in names if s not in full and aims[s] > most * sizes[s]}
        if not above:
            return aims
        full |= above


def test_targets_and_words_taken(documents, prose):
    rows = [(s * 1000 + i, prose(s * 1000 + i, 5 + i * 7 % 90), "en", f"s{s}" if s else None)
            for s in range(6) for i in range(20 + 30 * s)] + [(9001, None, "en", "s1"), (9002, "", "en", "empty")]
    docs = documents(rows)
    found = taken_words(docs).collect()
    assert len(found) == len(rows)
    sizes, taken, targets = {}, {}, {}
    source = {r[0]: r[3] for r in rows}
    for r in found:
        s = source[r.doc_id]
        sizes[s] = sizes.get(s, 0) + r["size"]
        taken[s] = taken.get(s, 0) + r.taken
        targets[s] = r.target
        assert r.taken % max(r["size"], 1) == 0 and r.taken <= 2 * r["size"]
    assert targets == pytest.approx(shared(sizes))
    for s, size in sizes.items():
        assert taken[s] == pytest.approx(targets[s], rel=0.03, abs=1)
    assert sorted(map(tuple, found), key=str) == sorted(map(tuple, taken_words(docs.repartition(5)).collect()), key=str)

    mixed = mix(docs)
    assert mixed.columns == [*docs.columns, "copy"]
    words = {}
    for r in mixed.collect():
        words[r.source] = words.get(r.source, 0) + len((r.text or "").split())
    assert words == {s: n for s, n in taken.items() if s in words} and sum(words.values()) == sum(taken.values())
    assert taken_words(documents([])).count() == 0 and mix(documents([])).count() == 0
