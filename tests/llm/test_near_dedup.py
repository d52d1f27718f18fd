"""Near-duplicates against a comparison of all pairs."""

from __future__ import annotations

import re

import numpy as np
import pytest
import xxhash

from brewlake.llm import near_dedup


def plain_fingerprint(text: str, shingle: int = 4) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


@pytest.mark.parametrize("text", ["", "One", "a B c", "a b c d", "É È a\x0bb\tc d\r\ne f", "w " * 70000, "x y z q r"])
def test_fingerprint_is_the_majority_of_shingle_hashes(text):
    assert near_dedup.fingerprint(text.encode(), 4) % 2 ** 64 == plain_fingerprint(text)


def groups(codes: list[int], radius: int) -> list[int]:
    """The least index of each code's group, by brute force."""
    label = list(range(len(codes)))
    for _ in codes:
        label = [min(label[j] for j in range(len(codes)) if (codes[i] ^ codes[j]).bit_count() <= radius)
                 for i in range(len(codes))]
    return label


@pytest.mark.parametrize("tile", [8192, 3])
def test_links_connect_the_same_groups_as_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(near_dedup, "TILE", tile)  # three: most blocks are split into tiles
    rng = np.random.default_rng(1)
    seeds = [int(x) for x in rng.integers(0, 2 ** 63, 12)]
    codes = list({s ^ sum(1 << int(b) for b in rng.integers(0, 64, rng.integers(0, 6)))
                  for s in seeds for _ in range(8)})
    frame = spark.createDataFrame([(c - 2 ** 64 if c >= 2 ** 63 else c,) for c in codes], "fingerprint long")
    parent = np.arange(len(codes))
    at = {c: i for i, c in enumerate(codes)}
    for a, b in near_dedup.links(frame, 4).collect():
        near_dedup.merge(parent, np.array([at[a % 2 ** 64]]), np.array([at[b % 2 ** 64]]))
    assert parent.tolist() == groups(codes, 4)


def test_groups_and_survivors(spark, documents, prose):
    text = prose(1, 300)
    rows = [(7, text), (3, text.upper()), (9, text + " end"), (5, prose(2, 80)), (5, prose(2, 80)), (4, None), (2, ""),
            (None, prose(3, 50)), (None, prose(3, 50)), (None, text)]
    docs = documents(rows)
    found = {(r.doc_id, r.component_id) for r in near_dedup.near_duplicates(docs).collect()}
    assert found == {(7, 3), (3, 3), (9, 3), (None, 3), (5, 5), (4, 2), (2, 2), (None, None)}
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 2, 3, 5]
    assert near_dedup.drop_near_duplicates(documents([])).count() == 0
