"""Near-duplicate documents by 64-bit SimHash fingerprints.

A fingerprint is the bitwise majority of the XXH64 hashes of a text's word
shingles.  Documents whose fingerprints differ in at most ``radius`` bits are
linked, and linked documents form groups transitively.

Comparing is exact.  Two fingerprints within the radius agree on at least one
of ``radius + 1`` bit blocks, so only fingerprints that share a block are laid
out in tiles; numpy compares whole tiles by exclusive-or and bit counts, and
skips tile pairs whose population counts differ by more than the radius.
Copies share one fingerprint and are compared once.  A tile reports a spanning
forest of its links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from brewlake.llm.tables import ROW_ID, ROW_KEY, same_row, text_key
from brewlake.operators.graph import connected
from brewlake.sources.tables import stored

SEED = 42
# Fingerprints of one tile, and of the numpy blocks a tile is compared in.
TILE = 8192
BLOCK = 1024
# Shingles whose bits are counted at once, which bounds memory for long texts.
CHUNK = 65536


def fingerprint(text: bytes | None, shingle: int) -> int:
    """Signed 64-bit SimHash of a UTF-8 text; zero when it has no words.

    ASCII letters are lower-cased, words are separated by ASCII white space,
    and a text of fewer words than a shingle counts as one shingle.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    width = min(shingle, len(words))
    starts, ends = starts[:len(words) - width + 1], ends[width - 1:] - 1
    digest = xxhash.xxh64_intdigest
    bits = np.zeros(64, np.int64)
    for at in range(0, len(starts), CHUNK):
        spans = zip(starts[at:at + CHUNK].tolist(), ends[at:at + CHUNK].tolist())
        hashes = np.array([digest(joined[i:j], SEED) for i, j in spans], "<u8")
        bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little") \
            .sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bits > len(starts), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """(doc_id, text_key, fingerprint) of every document; null texts have no words."""

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle) for t in texts], pa.int64())

    return docs.select(F.col(doc_id).alias("doc_id"), text_key(text).alias("text_key"),
                       simhash(F.col(text).cast("binary")).alias("fingerprint"))


def merge(parent: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Join the trees of each pair (i, j); afterwards every node points at its root."""
    while True:
        a, b = parent[i], parent[j]
        apart = a != b
        if not apart.any():
            return
        np.minimum.at(parent, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (parent[parent] != parent).any():
            parent[:] = parent[parent]


def tile_links(codes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links within ``radius`` bits among unsigned codes."""
    counts = np.bitwise_count(codes)
    order = np.argsort(counts, kind="stable")
    codes, counts = codes[order], counts[order].astype(np.int64)
    parent = np.arange(len(codes))
    for a in range(0, len(codes), BLOCK):
        for b in range(a, len(codes), BLOCK):
            if counts[b] - counts[min(a + BLOCK, len(codes)) - 1] > radius:
                break
            near = np.bitwise_count(codes[a:a + BLOCK, None] ^ codes[None, b:b + BLOCK]) <= radius
            i, j = np.nonzero(near)
            merge(parent, i + a, j + b)
    child = np.flatnonzero(parent != np.arange(len(codes)))
    return codes[child], codes[parent[child]]


def links(codes: DataFrame, radius: int = 4) -> DataFrame:
    """(a, b) links that connect all distinct ``fingerprint`` values within the radius."""
    edges = [64 * k // (radius + 1) for k in range(radius + 2)]
    value = F.col("fingerprint")
    blocks = [F.struct(F.lit(k).alias("block"),
                       F.shiftrightunsigned(F.shiftleft(value, 64 - hi), 64 - hi + lo).alias("value"))
              for k, (lo, hi) in enumerate(zip(edges, edges[1:]))]
    keyed = codes.select("fingerprint", F.bit_count("fingerprint").alias("ones"),
                         F.inline(F.array(*blocks)))
    # A block value shared by more fingerprints than a tile holds is split into
    # tiles of one population count each, and tiles meet in pairs.
    wide = keyed.groupBy("block", "value", "ones").count() \
        .groupBy("block", "value").agg(F.sum("count").alias("members"), F.map_from_entries(F.collect_list(
            F.struct("ones", F.ceil(F.col("count") / TILE).cast("int").alias("tiles")))).alias("tiles")) \
        .where(F.col("members") > TILE).drop("members")
    tile = "named_struct('ones', ones, 'part', cast(pmod(xxhash64(fingerprint), tiles[ones]) as int))"
    others = f"""flatten(transform(sequence(greatest(ones - {radius}, 0), least(ones + {radius}, 64)),
        o -> transform(if(tiles[o] is null, array(), sequence(0, tiles[o] - 1)),
                       p -> named_struct('ones', o, 'part', p))))"""
    tiled = keyed.join(wide, ["block", "value"], "left").withColumn("tile", F.expr(
        f"if(tiles is null, named_struct('ones', -1, 'part', 0), {tile})")).withColumn(
        "other", F.explode(F.expr(f"if(tiles is null, array(tile), {others})")))
    keys = ["block", "value", "low", "high"]
    placed = tiled.select("block", "value", F.least("tile", "other").alias("low"),
                          F.greatest("tile", "other").alias("high"), "fingerprint")
    group = F.xxhash64(*keys)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(groups: np.ndarray, codes: np.ndarray) -> pa.RecordBatch:
            cuts = np.flatnonzero(np.diff(groups)) + 1
            parts = [tile_links(x, radius) for x in np.split(codes, cuts) if len(x) > 1]
            a, b = (np.concatenate([p[k] for p in parts] or [np.empty(0, np.uint64)]).view(np.int64)
                    for k in (0, 1))
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

        groups, codes = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            groups = np.concatenate((groups, batch.column(0).to_numpy()))
            codes = np.concatenate((codes, batch.column(1).to_numpy().view(np.uint64)))
            if len(groups) and groups[0] != groups[-1]:
                last = np.searchsorted(groups, groups[-1])  # the last group may go on
                yield found(groups[:last], codes[:last])
                groups, codes = groups[last:], codes[last:]
        if len(groups):
            yield found(groups, codes)

    return placed.select(group.alias("group"), "fingerprint").repartition("group") \
        .sortWithinPartitions("group").mapInArrow(compare, "a long, b long").distinct()


def with_component(codes: DataFrame, radius: int) -> DataFrame:
    """``codes``, one row per ``fingerprint``, with the ``component`` that links put it in."""
    codes = stored(codes, "codes")
    roots = connected(links(codes, radius)).select(F.col("node").alias("fingerprint"), "component")
    return stored(codes.join(roots, "fingerprint", "left")
                  .withColumn("component", F.coalesce("component", "fingerprint")), "components")


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """(doc_id, text_key, fingerprint, component_id, component) of every document.

    ``component_id`` is the smallest doc_id linked to the document directly or
    through others, itself included; null only when the whole group has no id.
    ``component`` numbers the groups.
    Repeated rows each keep their row; an empty table gives no rows.
    """
    marks = stored(fingerprints(docs, shingle, doc_id, text), "fingerprints")
    rooted = with_component(marks.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), radius)
    least = rooted.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(least, "component").select("fingerprint", "component_id", "component")
    return marks.join(named, "fingerprint").select(
        "doc_id", "text_key", "fingerprint", "component_id", "component")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4,
                         doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one of the smallest id.

    Rows without an id come last in that order; among equal ids the smallest
    text hash stays, once.  Rows are only aggregated by fingerprint and group,
    never joined on them, so a large group of copies burdens no single task.
    """
    rows = fingerprints(docs, shingle, doc_id, text).groupBy("fingerprint", "doc_id", "text_key").agg(F.count(F.lit(1)).alias("copies"))
    first = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_key", "copies")).alias("first")
    firsts = with_component(rows.groupBy("fingerprint").agg(first), radius)
    stays = stored(firsts.groupBy("component").agg(F.min("first").alias("first")).select(
        F.col("first.doc_id").alias(ROW_ID), F.col("first.text_key").alias(ROW_KEY), "first.copies"), "rows-that-stay")
    keyed = docs.withColumns({ROW_ID: F.col(doc_id), ROW_KEY: text_key(text)})
    once, repeated = stays.where("copies = 1"), stays.where("copies > 1")
    # The list of rows that stay grows with the table, so it is never broadcast.
    single = keyed.join(once.hint("shuffle_merge"), same_row(keyed, once, ROW_ID, ROW_KEY), "left_semi")
    merged = keyed.join(repeated, same_row(keyed, repeated, ROW_ID, ROW_KEY), "left_semi").dropDuplicates([ROW_ID, ROW_KEY])
    return single.unionByName(merged).drop(ROW_ID, ROW_KEY)
