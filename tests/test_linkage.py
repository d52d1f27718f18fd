"""Lists without ids against a directory.  Breweries are made up."""

from __future__ import annotations

import math
import random

from brewlake.functions.tokens import plain_words_of
from brewlake.operators import linkage
from brewlake.operators.linkage import LEAST_ODDS, LEAST_SHARE, link_records
from tests.conftest import rows_of

FIELDS = ["name", "address", "city"]


def by_brute_force(records, directory):
    """Scores of every record with every entry."""
    def words(row):
        return {f"{f}:{w}" for f, text in zip(FIELDS, row[1:]) for w in plain_words_of(text)}

    ours = {(row[0], frozenset(words(row))) for row in directory if row[0]}
    count = {}
    for _, entry in ours:
        for w in entry:
            count[w] = count.get(w, 0) + 1
    rows = []
    for record in records:
        tells = {w: math.log((len(ours) + 1) / (count.get(w, 0) + 1)) for w in words(record)}
        needed = max(LEAST_SHARE * sum(tells.values()), math.log(len(ours) + 1) + math.log(LEAST_ODDS))
        scores = {}
        for key, entry in ours:
            scores[key] = max(scores.get(key, 0), sum(t for w, t in tells.items() if w in entry))
        best, second = sorted(scores.items(), key=lambda s: (-s[1], s[0]))[:2]
        if best[1] >= needed and best[1] - second[1] >= math.log(LEAST_ODDS):
            rows.append((record[0], best[0]))
    return sorted(rows)


def test_equals_scoring_every_pair(spark):
    rng = random.Random(5)
    names, streets = (["".join(rng.choice("abcdeé") for _ in range(4)) for _ in range(n)] for n in (12, 40))

    def entry(key):
        return (key, " ".join(rng.sample(names, 2)) + " Brewing", f"{rng.randint(1, 60)} {rng.choice(streets)} St", rng.choice("XYZ") + "ville")

    directory = [entry(f"id-{i:03}") for i in range(250)]
    records = [(f"r-{i:03}", *(text.upper() if rng.random() < 0.8 else None for text in rng.choice(directory)[1:])) for i in range(120)]
    schema = ", ".join(f"{f} string" for f in FIELDS)
    found = link_records(spark.createDataFrame(records, f"key string, {schema}"),
                         spark.createDataFrame(directory + directory[:9] + [(None, *records[0][1:])], f"id string, {schema}"), FIELDS, "key")
    assert rows_of(found) == by_brute_force(records, directory)
    assert 40 < found.count() < 120


def test_chains_and_empty_lists(spark):
    schema = "name string, address string, city string"
    directory = spark.createDataFrame(
        [(f"{i}", "Twin Ales", f"{i} Long Road", f"Town{i % 7}") for i in range(500)], f"id string, {schema}")
    records = spark.createDataFrame([("a", "TWIN ALES", "77 LONG RD", "TOWN0"), ("b", "TWIN ALES", None, None), ("c", None, None, None)],
                                    f"key string, {schema}")
    assert rows_of(link_records(records, directory, FIELDS, "key")) in ([("a", "77")], [])
    assert link_records(records.limit(0), directory, FIELDS, "key").count() == 0
    assert link_records(records, directory.limit(0), FIELDS, "key").count() == 0


def test_candidates_do_not_grow_with_common_words(spark, monkeypatch):
    """Every word is in dozens of entries, but hardly two entries share several words."""
    rng = random.Random(7)
    rows = [(f"{i:04}", f"Name{rng.randrange(60)} Brewing", f"{rng.randrange(60)} Street{rng.randrange(60)}", f"Town{rng.randrange(60)}")
            for i in range(3000)]
    seen, search = [], linkage._candidates
    monkeypatch.setattr(linkage, "_candidates", lambda *args: seen.append(search(*args)) or seen[-1])
    schema = "name string, address string, city string"
    found = link_records(spark.createDataFrame(rows, f"key string, {schema}"), spark.createDataFrame(rows, f"id string, {schema}"), FIELDS, "key")
    matched = rows_of(found)
    assert len(matched) > 2000 and all(key == entry for key, entry in matched)
    assert seen[0].count() < 5 * len(rows)


def test_long_texts_equal_scoring_every_pair(spark):
    rng = random.Random(9)
    words = ["".join(rng.choice("abcdefgh") for _ in range(3)) for _ in range(300)]
    directory = [(f"id-{i:02}", " ".join(rng.sample(words, rng.choice([3, 60]))), f"{i % 20} Road", "Xville") for i in range(90)]
    records = [(f"r-{i:02}", " ".join(row[1].split()[:50]), row[2], None) for i, row in enumerate(directory[:60])]
    schema = ", ".join(f"{f} string" for f in FIELDS)
    found = link_records(spark.createDataFrame(records, f"key string, {schema}"), spark.createDataFrame(directory, f"id string, {schema}"), FIELDS, "key")
    assert rows_of(found) == by_brute_force(records, directory) != []
