"""Nearest neighbours by largest inner product, with multi-index hashing.

Vectors get binary codes: signs after learned rotations that lose little when
they round to signs.  Every slice of the table that a task reads becomes a
segment with an index: for each substring of the codes, the rows that have each
value.  Two codes within a Hamming radius agree almost wholly on at least one
substring, so the rows listed under the values near the query's substrings hold
every code within the radius; those are ranked again by their original vectors.
Clustered vectors need a small radius and few rows are looked at.  Where vectors
lie all around, the radius is so wide that there are more values to look up than
rows in the segment, and the codes are compared one by one.

Rotations and radius are fitted to a bounded sample; every row is indexed and
searched.  A query with too few codes in the radius is searched again with all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewlake.sources.tables import stored

SUBSTRINGS = 8  # of 16 bits each
BITS = 16 * SUBSTRINGS
# Queries held in memory beside each pass over the table, and those compared at once.
QUERY_BLOCK = 8192
ROWS_AT_ONCE = 256
RESULT = "query_id long, vec_id long, score double"


@dataclass
class Hashing:
    """Rotations, the centre and greatest norm of the vectors, and the search radius."""

    centre: np.ndarray
    greatest: float
    rotations: np.ndarray
    radius: int

    def codes(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """Codes as rows of bytes.  Table vectors get one more part that evens out their norms."""
        rest = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(
            self.greatest ** 2 - (vectors ** 2).sum(axis=1), 0))
        return np.packbits((np.column_stack([vectors, rest]) - self.centre) @ self.rotations > 0, axis=1)


def _rotations(centred: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Columns for ``BITS`` signs: rotations refined in turn with the signs they give."""
    found = []
    while sum(r.shape[1] for r in found) < BITS:
        turn = np.linalg.qr(rng.normal(size=(centred.shape[1],) * 2))[0]
        for _ in range(20):
            left, _, right = np.linalg.svd(np.sign(centred @ turn).T @ centred)
            turn = (left @ right).T
        found.append(turn)
    return np.concatenate(found, axis=1)[:, :BITS]


def fit(sample: np.ndarray, greatest: float, k: int = 20, recall: float = 0.97, seed: int = 3) -> Hashing:
    """Fit codes to the sample, and the radius that holds ``recall`` of its own neighbours.

    Neighbours in the whole table are nearer than in a sample, so they are found more often.
    """
    rng = np.random.default_rng(seed)
    rest = np.sqrt(np.maximum(greatest ** 2 - (sample ** 2).sum(axis=1), 0))
    wide = np.column_stack([sample, rest])
    centre = wide.mean(axis=0)
    made = Hashing(centre, greatest, _rotations(wide - centre, rng), BITS)
    if len(sample) <= k + 1:
        return made
    some = rng.choice(len(sample), min(500, len(sample)), replace=False)
    likeness = sample[some] @ sample.T
    likeness[np.arange(len(some)), some] = -np.inf
    near = np.argpartition(-likeness, k, axis=1)[:, :k]
    codes = made.codes(sample)
    apart = np.bitwise_count(made.codes(sample[some], query=True)[:, None] ^ codes[near]).sum(axis=2)
    return replace(made, radius=int(np.quantile(apart, recall)))


@cache
def flips(most: int) -> np.ndarray:
    """The 16-bit values with at most ``most`` ones: what turns a substring into its neighbours."""
    values = np.arange(1 << 16, dtype=np.uint16)
    return values[np.bitwise_count(values) <= most]


class CodeIndex:
    """Rows of a segment by the value of each substring of their codes."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.lists: list[tuple[np.ndarray, np.ndarray]] = []  # rows in order of value, and where each value starts

    def _build(self) -> None:
        for column in self.codes.view(np.uint16).T:
            order = np.argsort(column, kind="stable")
            counts = np.bincount(column, minlength=1 << 16)
            self.lists.append((order, np.concatenate(([0], np.cumsum(counts)))))

    def candidates(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """(query, row) pairs that hold all codes within the radius, each pair once."""
        # With r = m * s + a, some substring differs in at most s bits among the
        # first a + 1, or in at most s - 1 bits among the others.
        least, more = divmod(radius, SUBSTRINGS)
        near = [flips(least - (k > more)) if least >= (k > more) else flips(0)[:0] for k in range(SUBSTRINGS)]
        rows = len(self.codes)
        if sum(map(len, near)) >= rows:
            return tuple(x.ravel() for x in np.indices((len(queries), rows)))
        if not self.lists:
            self._build()
        pairs = []
        for values, flipped, (order, starts) in zip(queries.view(np.uint16).T, near, self.lists):
            looked_up = (values[:, None] ^ flipped).astype(np.int64)
            first, sizes = starts[looked_up].ravel(), (starts[looked_up + 1] - starts[looked_up]).ravel()
            query = np.repeat(np.arange(len(queries)), len(flipped))
            within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            pairs.append(np.repeat(query, sizes) * rows + order[np.repeat(first, sizes) + within])
        return np.divmod(np.unique(np.concatenate(pairs)), max(rows, 1))

    def retrieve(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """(query, row) pairs of all codes within the radius."""
        i, j = self.candidates(queries, radius)
        wide, narrow = queries.view(np.uint64), self.codes.view(np.uint64)
        inside = sum(np.bitwise_count(wide[i, w] ^ narrow[j, w]).astype(np.int16) for w in range(wide.shape[1])) <= radius
        return i[inside], j[inside]


def best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores of each query, ties by id, in that order."""
    order = np.lexsort((ids, -scores, query))
    ranked = query[order]
    first = np.searchsorted(ranked, ranked)
    return order[np.arange(len(order)) - first < k]


def _search(table: DataFrame, ids: np.ndarray, vectors: np.ndarray, hashing: Hashing, k: int) -> DataFrame:
    """The best ``k`` rows of each partition for each query."""
    codes = hashing.codes(vectors, query=True)
    light = vectors.astype(np.float32)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]  # query, id, score
        for batch in batches:
            own = batch.column(0).to_numpy()
            rows = batch.column(1).flatten().to_numpy().reshape(len(own), -1)
            index = CodeIndex(hashing.codes(rows))
            for at in range(0, len(ids), ROWS_AT_ONCE):
                i, j = index.retrieve(codes[at:at + ROWS_AT_ONCE], hashing.radius)
                i += at
                apart = ids[i] != own[j]
                i, j = i[apart], j[apart]
                if not len(i):
                    continue
                # Single precision leaves few rows for the exact product.
                rough = np.concatenate([np.einsum("ij,ij->i", light[i[a:a + 65536]], rows[j[a:a + 65536]])
                                        for a in range(0, len(i), 65536)])
                order = np.lexsort((-rough, i))
                last = np.minimum(np.searchsorted(i, i) + k, np.searchsorted(i, i, side="right")) - 1
                close = rough >= rough[order][last] - 1e-4 * hashing.greatest * np.linalg.norm(light[i], axis=1)
                i, j = i[close], j[close]
                exact = np.einsum("ij,ij->i", vectors[i], rows[j].astype(float))
                kept = [np.concatenate(x) for x in zip(kept, (i, own[j], exact))]
            top = best(*kept, k)
            kept = [x[top] for x in kept]
        yield pa.RecordBatch.from_arrays([pa.array(ids[kept[0]]), pa.array(kept[1]), pa.array(kept[2])],
                                         names=["query_id", "vec_id", "score"])

    return table.mapInArrow(segments, RESULT)


def nearest(table: DataFrame, is_query: str, k: int = 20, sample: int = 10_000, vec_id: str = "vec_id",
            embedding: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` nearest rows of each query row.

    ``is_query`` is a condition on the id column that picks the queries out of
    ``table``.  A row is no neighbour of its own id.  Null, empty and zero
    vectors, those with null or non-finite parts, and those of another length
    than most take no part.
    """
    values = F.col(embedding)
    usable = table.where(F.col(vec_id).isNotNull()).select(F.col(vec_id).cast("long").alias("vec_id"),
                                                          values.cast("array<float>").alias("embedding")) \
        .where(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
               & F.exists("embedding", lambda x: x != 0))
    spark = table.sparkSession
    sizes = usable.groupBy(F.size("embedding").alias("size")).agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.expr(is_query), 1)).alias("queries"),
        F.sqrt(F.max(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))).alias("greatest")) \
        .orderBy(F.desc("rows"), "size").first()
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable.where(F.size("embedding") == sizes["size"])
    lot = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) / (1 << 30)
    some = usable.where(lot <= sample / sizes["rows"]).select("vec_id", "embedding").toArrow().sort_by("vec_id")

    def matrix(rows: pa.Table) -> np.ndarray:
        return rows["embedding"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1).astype(float)

    hashing = fit(matrix(some), sizes["greatest"], k) if len(some) else None
    blocks = max(1, -(-sizes["queries"] // QUERY_BLOCK))
    found = []
    for block in range(blocks):
        asked = usable.where(F.expr(is_query)).where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        if not len(asked):
            continue
        ids, first = np.unique(asked["vec_id"].to_numpy(), return_index=True)  # a repeated row asks once
        vectors = matrix(asked)[first]
        hashing = hashing or fit(vectors, sizes["greatest"], k)
        near = stored(_ranked(_search(usable, ids, vectors, hashing, k), k), "neighbours")
        enough = near.groupBy("query_id").count().where(F.col("count") >= min(k, sizes["rows"] - 1)) \
            .select("query_id").toArrow()["query_id"].to_numpy()
        few = ~np.isin(ids, enough)
        if few.any():
            again = _search(usable, ids[few], vectors[few], replace(hashing, radius=BITS), k)
            near = near.where(~F.col("query_id").isin(ids[few].tolist())).union(_ranked(again, k))
        found.append(near)
    return reduce(DataFrame.union, found) if found else spark.createDataFrame(
        [], "query_id long, rank int, vec_id long, score double")


def _ranked(near: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
