"""Record linkage: find the directory entry that each record of another list means.

Every word of a field is evidence, and the rarer it is in the directory the more
it tells: a word that one entry in n has counts log n, as in a likelihood ratio.
An entry is accepted when it shares enough of a record's evidence and clearly
more than any other entry.

Candidates come from words that are rare together.  Each record and each entry
is looked up by the sets of its most telling words that hardly any entry has by
chance.  An entry that could be accepted, or rival another one, shares so much
evidence that one of these sets is among the shared words.  A single word would
not do: the entries that have it grow with the directory.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewlake.functions.tokens import plain_words
from brewlake.sources.tables import stored

# Share of a record's evidence that its entry must have.
LEAST_SHARE = 0.55
# How much likelier the best entry must be than chance and than the second best.
LEAST_ODDS = 20.0


# Rows with more words than this are looked up by pairs of words, as they have too many sets of three.
MANY_WORDS = 40


def _words(rows: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """(key, words): the plain words of the fields, each marked with its field."""

    def marked(field: str) -> Column:
        return F.transform(plain_words(field), lambda word: F.concat(F.lit(f"{field}:"), word))

    return rows.select(key, F.array_sort(F.array_distinct(F.flatten(F.array(*map(marked, fields))))).alias("words"))


def _most_telling_first(words: Column) -> Column:
    """Words with their place and the evidence ``left`` from there on; ``words`` has (less, word), less = -tells."""
    ordered = F.array_sort(words)

    def placed(word: Column, at: Column) -> Column:
        onwards = F.slice(ordered, at + 1, F.size(ordered))
        left = F.aggregate(onwards, F.lit(0.0), lambda total, w: total - w["less"])
        return F.struct(word["word"].alias("word"), (-word["less"]).alias("tells"), at.alias("at"), left.alias("left"))

    return F.transform(ordered, placed)


def _lookup_keys(evidence: Column, least: Column, enough: float, most_words: int) -> Column:
    """Hashes of the word sets to look up, for all entries that share more than ``least``.

    A set takes shared words from the most telling on, until they tell ``enough``
    or are ``most_words``.  It depends on the shared words alone, so both sides
    form the same one.
    """
    sets = F.array(F.struct(F.lit(0).cast("long").alias("set"), F.lit(0.0).alias("total"), F.lit(-1).alias("at")))

    def longer(begun: Column) -> Column:
        following = F.filter(evidence, lambda w: (w["at"] > begun["at"]) & (begun["total"] + w["left"] > least))
        return F.when(begun["total"] >= enough, F.array(begun)).otherwise(F.transform(following, lambda w: F.struct(
            F.xxhash64(begun["set"], w["word"]).alias("set"), (begun["total"] + w["tells"]).alias("total"), w["at"].alias("at"))))

    for _ in range(most_words):
        sets = F.flatten(F.transform(sets, longer))
    return F.transform(sets, lambda s: s["set"])


def _candidates(asked: DataFrame, offered: DataFrame, chance: float, most_words: int) -> DataFrame:
    """(record, row) for all rows that share more evidence than a record's ``least``, which is ``chance`` or more."""
    # A little less than the exact bounds, as sums are rounded.  By chance, two entries have a set that tells enough.
    slack, enough = 1e-6, chance - math.log(2)
    wanted = asked.select("record", F.explode(_lookup_keys(F.col("evidence"), F.col("least") - slack, enough, most_words)).alias("set"))
    held = offered.select("row", F.explode(_lookup_keys(F.col("evidence"), F.lit(chance - slack), enough, most_words)).alias("set"))
    return wanted.join(held, "set").select("record", "row").distinct()


def link_records(records: DataFrame, directory: DataFrame, fields: list[str], key: str, entry: str = "id",
                 least_share: float = LEAST_SHARE, least_odds: float = LEAST_ODDS) -> DataFrame:
    """``(key, entry)`` for each record that means one entry of the directory.

    Both tables have the text columns ``fields``.  ``key`` names a record and
    must be unique; it is never compared.  An entry may have several rows, and
    several records may mean one entry.  Records without a clear best entry,
    such as chains without an address, are not in the result.
    """
    number = F.monotonically_increasing_id()
    theirs = stored(_words(records, key, fields).withColumn("record", number), "linked-records")
    ours = stored(_words(directory.where(F.col(entry).isNotNull()), entry, fields).distinct().withColumn("row", number), "linked-entries")
    entries, longest = ours.agg(F.count(F.lit(1)), F.max(F.size("words"))).first()
    frequency = stored(ours.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n")), "word-counts")
    tells = F.log((F.lit(entries) + 1) / (F.coalesce("n", F.lit(0)) + 1))
    known = F.when(F.col("n").isNotNull(), F.struct((-tells).alias("less"), "word"))

    def evidence(rows: DataFrame, row: str) -> DataFrame:
        """The words of each row that the directory has, and what all its words tell."""
        return rows.select(row, F.explode("words").alias("word")).join(frequency, "word", "left") \
            .groupBy(row).agg(F.collect_list(known).alias("known"), F.sum(tells).alias("total")) \
            .select(row, _most_telling_first(F.col("known")).alias("evidence"), "total")

    chance, margin = math.log(entries + 1), math.log(least_odds)
    needed = F.greatest(F.col("total") * least_share, F.lit(chance + margin))
    asked = stored(evidence(theirs, "record").withColumn("needed", needed).where(F.get("evidence", F.lit(0))["left"] > F.col("needed") - margin),
                   "evidence")
    candidates = _candidates(asked.withColumn("least", F.col("needed") - margin), evidence(ours, "row"), chance,
                             3 if (longest or 0) <= MANY_WORDS else 2)

    weights = asked.select("record", "needed", F.map_from_entries(
        F.transform("evidence", lambda w: F.struct(w["word"], w["tells"]))).alias("weights"))
    shared = F.aggregate("words", F.lit(0.0), lambda total, w: total + F.coalesce(F.col("weights")[w], F.lit(0.0)))
    scored = candidates.join(ours, "row").join(weights, "record").select("record", entry, "needed", shared.alias("score")) \
        .groupBy("record", entry, "needed").agg(F.max("score").alias("score"))
    of_record = Window.partitionBy("record")
    best_first = of_record.orderBy(F.col("score").desc(), entry)
    ranked = scored.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= 2)
    best = F.max(F.when(F.col("rank") == 1, F.struct("score", "needed", entry)))
    second = F.coalesce(F.max(F.when(F.col("rank") == 2, F.col("score"))), F.lit(0.0))
    found = ranked.groupBy("record").agg(best.alias("best"), second.alias("second")) \
        .where((F.col("best.score") >= F.col("best.needed")) & (F.col("best.score") - F.col("second") >= margin)) \
        .select("record", f"best.{entry}")
    return theirs.select("record", key).join(found, "record").select(key, entry)
