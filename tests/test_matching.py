"""Record linkage jobs."""

from __future__ import annotations

import pytest

from brewlake.operators.graph import components
from brewlake.plans import matching
from brewlake.plans import reference_sql as ref
from tests.conftest import duck_rows, rows_of


def test_components_on_a_chain(spark):
    # a-b share k1, b-c share k2, c-d share k3: one component; e alone with k4.
    edges = spark.createDataFrame(
        [("d", "k3"), ("c", "k3"), ("c", "k2"), ("b", "k2"), ("b", "k1"), ("a", "k1"), ("e", "k4")],
        "node string, key string")
    got = {r["node"]: r["component"] for r in components(edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "e"}


@pytest.mark.parametrize("which", ["sf01", "sf1", "odd"])
def test_clusters_match_reference(spark, request, which):
    folder = request.getfixturevalue(which)
    got = rows_of(matching.duplicate_brewery_clusters(spark, folder))
    assert got == duck_rows(folder, ref.DUPLICATE_BREWERY_CLUSTERS_SQL)


def _brute_force_pairs(spark, folder):
    """Every pair of rows in a city, scored directly: the exhaustive answer."""
    from itertools import combinations

    from brewlake.functions.tokens import tokens_of

    df = spark.read.parquet(f"{folder}/bronze_breweries.parquet")
    day = df.agg({"snapshot_date": "max"}).first()[0]
    rows = (df.where((df.snapshot_date == day) & df.id.isNotNull() & df.name.isNotNull()
                     & df.country.isNotNull() & df.city.isNotNull())
            .select("id", "country", "city", "name").distinct().collect())
    blocks = {}
    for r in rows:
        toks = set(tokens_of(r["name"]))
        if toks:
            blocks.setdefault((r["country"], r["city"]), []).append((r["id"], toks))
    best = {}
    for members in blocks.values():
        for (ia, ta), (ib, tb) in combinations(members, 2):
            if ia == ib:
                continue
            a, b = (ia, ib) if ia < ib else (ib, ia)
            sim = len(ta & tb) / len(ta | tb)
            if sim >= 0.8:
                best[(a, b)] = max(best.get((a, b), 0.0), sim)
    return sorted((a, b, round(s, 9)) for (a, b), s in best.items())


@pytest.mark.parametrize("which", ["sf01", "sf1", "odd"])
def test_near_duplicates_equal_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    got = rows_of(matching.near_duplicate_names(spark, folder))
    assert got == _brute_force_pairs(spark, folder)


def test_tokens_normalise_and_split():
    from brewlake.functions.tokens import tokens_of

    # A decomposed accent composes before lower-casing; punctuation splits.
    assert tokens_of("Cafe\u0301 BREW-house 9") == ["9", "brew", "caf\u00e9", "house"]
    assert tokens_of("__") == []


def test_similar_pairs_on_made_up_names(spark):
    from brewlake.functions.tokens import name_tokens
    from brewlake.operators.similarity import similar_pairs

    # Made-up names: 4 of 5 tokens shared (0.8) is a pair, 3 of 4 (0.75) is not,
    # and the same name in another city is not compared.
    rows = spark.createDataFrame([
        ("a", "X", "Oslo", "Crooked Fox Brewing Company Ltd"),
        ("b", "X", "Oslo", "Crooked Fox Brewing Company"),
        ("c", "X", "Oslo", "Crooked Fox Brewing"),
        ("d", "X", "Bergen", "Crooked Fox Brewing Company"),
        ("e", "X", "Oslo", "crooked FOX brewing"),
    ], "id string, country string, city string, name string").withColumn("tokens", name_tokens("name"))
    got = {(r["id_a"], r["id_b"]): round(r["sim"], 6) for r in similar_pairs(rows, ["country", "city"]).collect()}
    assert got == {("a", "b"): 0.8, ("c", "e"): 1.0}


def test_components_on_a_long_chain_and_a_star(spark):
    # A chain n000-n001-...-n299 linked by pairwise keys, and a star of 50
    # nodes sharing one key: two components.
    chain = [(f"n{i:03d}", f"c{i}") for i in range(299)] + [(f"n{i + 1:03d}", f"c{i}") for i in range(299)]
    star = [(f"s{i:02d}", "hub") for i in range(50)]
    edges = spark.createDataFrame(chain + star, "node string, key string")
    got = {r["node"]: r["component"] for r in components(edges).collect()}
    assert {got[f"n{i:03d}"] for i in range(300)} == {"n000"}
    assert {got[f"s{i:02d}"] for i in range(50)} == {"s00"}
