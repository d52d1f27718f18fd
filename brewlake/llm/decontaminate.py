"""Find benchmark passages inside training documents.

A window as long as a benchmark item is laid over a document wherever the two
share a word shingle, aligned to where the shingle stands in the item; no
other window of that length can resemble the item.  Windows and items get
64-bit SimHash fingerprints.  An index over the item and ``radius + 1`` bit
blocks returns a window's item when it is within ``radius`` bits, and the exact
weighted-shingle similarity (each shingle weighs as often as it occurs) decides.
Equal windows are compared once with an item, however many documents hold them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewlake.llm.tables import ROW_ID, ROW_KEY, same_row, text_key
from brewlake.sources.tables import stored

# Item shingles held in memory beside each scan of the documents (about 50
# bytes each).  A larger benchmark is scanned for in several blocks.
BLOCK_SHINGLES = 2_000_000


def words(text: str) -> Column:
    """Lower-case words of letters, marks and digits; null for a null text."""
    return F.regexp_extract_all(F.lower(F.col(text)), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))


def _hashes(array: str, shingle: int) -> Column:
    """The hash of each shingle of a word array, in order; none when it is too short."""
    return F.expr(f"transform(if(size({array}) < {shingle}, array(), sequence(1, size({array}) - {shingle - 1})), "
                  f"i -> xxhash64(slice({array}, i, {shingle})))")


def _shingled(passages: DataFrame, shingle: int) -> DataFrame:
    """(passage, shingle, weight) of every different passage."""
    return passages.select("passage", F.split("passage", " ").alias("w")).select("passage", F.explode(F.expr(
        f"transform(sequence(1, greatest(size(w) - {shingle - 1}, 1)), i -> array_join(slice(w, i, {shingle}), ' '))"
    )).alias("shingle")).groupBy("passage", "shingle").agg(F.count(F.lit(1)).alias("weight"))


def _fingerprints(shingled: DataFrame) -> DataFrame:
    """(passage, total, fingerprint): the weighted bitwise majority of shingle hashes."""
    # Each sum counts three bits of the hashes in lanes of 21 bits.
    mask = 1 | 1 << 21 | 1 << 42
    h = F.xxhash64("shingle")
    lanes = [F.sum(F.shiftrightunsigned(h, k).bitwiseAND(F.lit(mask)) * F.col("weight")).alias(f"lane{k}")
             for k in range(21)]
    top = F.sum(F.shiftrightunsigned(h, 63) * F.col("weight")).alias("lane63")
    summed = shingled.groupBy("passage").agg(F.sum("weight").alias("total"), top, *lanes)
    counts = [F.shiftrightunsigned(f"lane{k % 21}", 21 * (k // 21)).bitwiseAND(F.lit((1 << 21) - 1))
              for k in range(63)] + [F.col("lane63")]
    bits = [F.shiftleft((2 * n > F.col("total")).cast("long"), k) for k, n in enumerate(counts)]
    return summed.select("passage", "total", reduce(Column.bitwiseOR, bits).alias("fingerprint"))


def _blocks(fingerprints: DataFrame, radius: int) -> DataFrame:
    """One row for each of ``radius + 1`` blocks of the fingerprint."""
    edges = [64 * k // (radius + 1) for k in range(radius + 2)]
    value = F.col("fingerprint")
    return fingerprints.withColumn("block", F.explode(F.array(*[
        F.struct(F.lit(k).alias("number"),
                 F.shiftrightunsigned(F.shiftleft(value, 64 - hi), 64 - hi + lo).alias("value"))
        for k, (lo, hi) in enumerate(zip(edges, edges[1:]))])))


def windows(docs: DataFrame, items: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, text_key, start, size, item, passage) of each window that shares a shingle with an item.

    ``items`` has (item, size, w): the item's text, length and words.  A document
    shorter than an item is one window.  ``item`` becomes a hash of the text.
    """
    places = stored(items.select(F.xxhash64("item").alias("item"), "size", F.posexplode(_hashes("w", shingle)).alias("offset", "h")).distinct(),
                    "item-shingles")
    # The outer form keeps the planner from hashing once more to skip short texts.
    hashed = docs.select("doc_id", "text_key", "w", F.posexplode_outer(_hashes("w", shingle)).alias("at", "h"))
    blocks = -(-places.count() // BLOCK_SHINGLES) or 1
    start = F.greatest(F.least(F.col("at") - F.col("offset"), F.size("w") - F.col("size")), F.lit(0))
    found = [hashed.join(F.broadcast(places.where(F.pmod("h", F.lit(blocks)) == k)), "h").select(
        "doc_id", "text_key", start.alias("start"), "size", "item",
        F.array_join(F.slice("w", start + 1, F.col("size")), " ").alias("passage")) for k in range(blocks)]
    return reduce(DataFrame.union, found).distinct()


def leaks(docs: DataFrame, benchmark: DataFrame, shingle: int = 5, similarity: float = 0.8, radius: int = 18,
          doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
          item_text: str = "text") -> DataFrame:
    """(doc_id, text_key, item_id, start, words, distance, similarity) of each leaked item.

    One row per document and item: the most similar window, at word ``start``.
    Repeated rows of a document count once.  Null and empty texts, and items
    shorter than a shingle, match nothing.
    """
    items = benchmark.select(F.col(item_id).alias("item_id"), words(item_text).alias("w")) \
        .where(F.size("w") >= shingle).withColumns({"size": F.size("w"), "item": F.array_join("w", " ")})
    texts = docs.select(F.col(doc_id).alias("doc_id"), text_key(text).alias("text_key"), words(text).alias("w"))
    laid = stored(windows(texts, items, shingle), "windows")
    named = items.select("item_id", "item")

    ours = stored(_shingled(laid.select("passage").distinct(), shingle), "window-shingles")
    theirs = _shingled(named.select(F.col("item").alias("passage")).distinct(), shingle)
    index = _blocks(_fingerprints(theirs), radius).select(
        F.col("passage").alias("item"), F.xxhash64("passage").alias("item_key"), "block", F.col("total").alias("item_total"),
        F.col("fingerprint").alias("item_fingerprint"))
    # A window is only compared with the items that it shares a shingle with.
    shared = laid.select("passage", F.col("item").alias("item_key")).distinct()
    probes = _blocks(_fingerprints(ours).join(shared, "passage"), radius)
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint")))
    near = probes.join(index, ["item_key", "block"]).select(
        "passage", "item", "total", "item_total", distance.alias("distance")) \
        .where(F.col("distance") <= radius).distinct()

    common = F.sum(F.least("weight", "item_weight"))
    verified = near.join(ours, "passage").join(
        theirs.select(F.col("passage").alias("item"), "shingle", F.col("weight").alias("item_weight")),
        ["item", "shingle"]) \
        .groupBy("passage", "item", "distance", "total", "item_total").agg(common.alias("common")) \
        .withColumn("similarity", F.col("common") / (F.col("total") + F.col("item_total") - F.col("common"))) \
        .where(F.col("similarity") >= similarity)
    best = F.max(F.struct("similarity", (-F.col("distance")).alias("near"), (-F.col("start")).alias("first"), "size"))
    return laid.drop("item").distinct().join(verified, "passage").join(named, "item") \
        .groupBy("doc_id", "text_key", "item_id").agg(best.alias("b")).select(
        "doc_id", "text_key", "item_id", (-F.col("b.first")).alias("start"), F.col("b.size").alias("words"),
        (-F.col("b.near")).alias("distance"), F.col("b.similarity").alias("similarity"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
               **settings) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    found = leaks(docs, benchmark, doc_id=doc_id, text=text, **settings)
    gone = stored(found.select(F.col("doc_id").alias(ROW_ID), F.col("text_key").alias(ROW_KEY)).distinct(), "leaks")
    keyed = docs.withColumns({ROW_ID: F.col(doc_id), ROW_KEY: text_key(text)})
    return keyed.join(gone, same_row(keyed, gone, ROW_ID, ROW_KEY), "left_anti").drop(ROW_ID, ROW_KEY)
