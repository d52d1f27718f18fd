"""Neighbour search against all inner products."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from brewlake.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, score string"


def test_recall_order_and_odd_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 24)).astype(np.float32) * rng.uniform(0.5, 2, (3000, 1)).astype(np.float32)
    vectors[100:140] = vectors[0]  # copies: ties go to the smaller id
    rows = [(i, v.tolist(), "kept") for i, v in enumerate(vectors)]
    odd = [(5000, None, None), (5020, [0.0] * 24, None), (5040, [float("nan")] * 24, None), (5060, [1.0, None], None),
           (5080, [1.0] * 7, None), (None, [1.0] * 24, None)]
    table = spark.createDataFrame(rows + odd, SCHEMA).repartition(4)
    found = neighbours.nearest(table, "vec_id % 20 = 0", k=20).orderBy("query_id", "rank").collect()
    assert len(found) == 150 * 20
    exact, hits = vectors.astype(float), 0
    for q in range(0, 3000, 20):
        mine = [r for r in found if r.query_id == q]
        scores = exact @ exact[q]
        scores[q] = -np.inf
        hits += len({r.vec_id for r in mine} & set(np.lexsort((np.arange(3000), -scores))[:20].tolist()))
        assert np.allclose([r.score for r in mine], [scores[r.vec_id] for r in mine])
        assert [(-r.score, r.vec_id) for r in mine] == sorted((-r.score, r.vec_id) for r in mine)
    assert hits >= 0.9 * len(found)
    assert [r.vec_id for r in found if r.query_id == 120][:4] == [0, 100, 101, 102]


def test_few_rows_give_all_candidates(spark):
    table = spark.createDataFrame([(i, [float(i), 1.0], None) for i in range(5)] * 2, SCHEMA)
    found = neighbours.nearest(table.dropDuplicates(["vec_id"]), "vec_id = 0").orderBy("rank").collect()
    assert [r.vec_id for r in found] == [1, 2, 3, 4]
    assert neighbours.nearest(table.where(F.lit(False)), "vec_id = 0").count() == 0


def test_substring_lookup_returns_every_code_in_the_radius():
    rng = np.random.default_rng(4)
    codes = rng.integers(0, 256, (400, 16), dtype=np.uint8)
    codes[1:] = codes[0] ^ np.packbits(rng.random((399, 128)) < rng.random((399, 1)) / 2, axis=1)
    index = neighbours.CodeIndex(codes)
    for radius in (0, 5, 7, 8, 16, 37, 128):
        i, j = index.retrieve(codes[:9], radius)
        near = np.bitwise_count(codes[:9, None] ^ codes[None]).sum(axis=2) <= radius
        assert np.array_equal(np.argwhere(near), np.column_stack([i, j]))


def test_few_codes_are_touched_among_clustered_vectors():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(50, 32))
    vectors = np.repeat(centres, 200, axis=0) + 0.05 * rng.normal(size=(10_000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    hashing = neighbours.fit(vectors[rng.choice(10_000, 4000, replace=False)], 1.0)
    queries = vectors[::20]
    index = neighbours.CodeIndex(hashing.codes(vectors))
    touched, _ = index.candidates(hashing.codes(queries, query=True), hashing.radius)
    assert len(touched) < 0.2 * len(queries) * len(vectors)
