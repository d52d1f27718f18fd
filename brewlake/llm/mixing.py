"""Mix document sources to target weights.

The mix holds ``share`` times all words.  Sources share it by weight, but none
is repeated more than ``most`` times: its target stops there, and the excess is
shared again by weight among the others until none is above.  That fixed point
is a water level: a source's target is the lesser of its cap and its weight
times the level.

A document is taken as often as whole repetitions fit its source's target, and
a seeded draw decides on one more for the fraction left.  Of several draws each
source keeps the one whose words come nearest to its target, so small sources
meet theirs too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewlake.llm.tables import text_key
from brewlake.sources.tables import stored

DRAWS = 32


def word_count(text: str) -> Column:
    """Runs of characters other than ASCII white space; zero for a null text."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """(source, source_size, target) from (source, size) rows.

    ``weights`` repeat over the sources in code point order, null last.  The
    windows run over one row per source.
    """
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = per.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                                     number % len(weights) + 1)) \
        .withColumn("cap", most * F.col("source_size"))
    # Fill the sources that reach their cap first; the highest level met is where the rest stand.
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    ahead = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    every = Window.partitionBy()
    levels = weighted.withColumn("total", share * F.sum("source_size").over(every)) \
        .withColumn("level", (F.col("total") - before) / ahead)
    level = F.max("level").over(every)
    return levels.select("source", "source_size", F.least("cap", F.col("weight") * level).alias("target"))


def _extra(draw: Column, fraction: Column) -> Column:
    """1 when the draw numbered ``draw`` takes the document once more."""
    lot = F.pmod(F.xxhash64(draw, F.col("doc_id"), F.col("text_key")), F.lit(1 << 30)) / (1 << 30)
    return (lot < fraction).cast("long")


def plan(sized: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
         most: float = 2.0) -> DataFrame:
    """(source, source_size, target, whole, fraction, draw) from (doc_id, text_key, source, size)."""
    rate = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))
    aims = stored(targets(sized, weights, share, most).withColumn("whole", F.floor(rate))
                  .withColumn("fraction", rate - F.col("whole")), "mix-targets")
    drawn = sized.join(aims, sized["source"].eqNullSafe(aims["source"])).drop(sized["source"]) \
        .groupBy("source").agg(*[F.sum(_extra(F.lit(k), F.col("fraction")) * F.col("size")).alias(f"d{k}")
                                 for k in range(DRAWS)])
    off = F.col("fraction") * F.col("source_size")
    best = F.least(*[F.struct(F.abs(F.col(f"d{k}") - off).alias("off"), F.lit(k).alias("draw"))
                     for k in range(DRAWS)])
    return stored(aims.join(drawn.withColumnRenamed("source", "drawn"), F.col("source").eqNullSafe(F.col("drawn")))
                  .select("source", "source_size", "target", "whole", "fraction", best["draw"].alias("draw")),
                  "mix-plan")


def _with_copies(sized: DataFrame, planned: DataFrame) -> DataFrame:
    """``sized`` with its source's plan and ``copies``, how often the mix takes each row."""
    planned = planned.withColumnRenamed("source", "planned_source")
    return sized.join(planned, F.col("source").eqNullSafe(F.col("planned_source"))).drop("planned_source") \
        .withColumn("copies", F.col("whole") + _extra(F.col("draw"), F.col("fraction")))


def _sized(docs: DataFrame, doc_id: str, text: str, source: str) -> DataFrame:
    return docs.select(F.col(doc_id).alias("doc_id"), text_key(text).alias("text_key"),
                       F.col(source).alias("source"), word_count(text).alias("size"))


def taken_words(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                **settings) -> DataFrame:
    """(doc_id, size, source_size, target, taken) of every document.

    ``taken`` counts the words the mix takes from it, repetitions included.
    Null and empty texts have no words; a null source is a source of its own.
    """
    sized = stored(_sized(docs, doc_id, text, source), "document-sizes")
    return _with_copies(sized, plan(sized, **settings)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
        **settings) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, with ``copy`` numbered from 1.

    Documents that the mix leaves out are not in the result.
    """
    planned = plan(stored(_sized(docs, doc_id, text, source), "document-sizes"), **settings)
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                      F.col(doc_id).alias("doc_id"), text_key(text).alias("text_key"), F.col(source).alias("source"))
    copies = F.expr("if(copies > 0, sequence(1, cast(copies as int)), array())")
    return _with_copies(row, planned).select("row", F.explode(copies).alias("copy")).select("row.*", "copy")
