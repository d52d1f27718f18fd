"""Set-similarity self-join with prefix filtering.

For a Jaccard threshold t, two token sets with similarity of at least t
must share a token among the first |s| - ceil(t |s|) + 1 tokens of each,
when tokens are ordered the same way everywhere (rarest first).  Joining on
those prefix tokens finds every pair above the threshold without forming
all pairs of a block, and rare tokens keep the join groups small.  The
exact similarity is then computed for each candidate pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def _ceil_ratio(n, num: int, den: int):
    """ceil(n * num / den) in integer arithmetic."""
    return F.floor((n * num + (den - 1)) / den)


def similar_pairs(rows: DataFrame, block: list[str], threshold=(4, 5)) -> DataFrame:
    """Pairs (id_a < id_b) in the same block with Jaccard at least ``threshold``.

    ``rows`` holds id, the ``block`` columns and ``tokens`` (a sorted array
    of distinct tokens).  ``threshold`` is a fraction (num, den).  Returns
    id_a, id_b and the greatest similarity over their rows.
    """
    num, den = threshold
    sets = rows.where(F.size("tokens") > 0).select("id", *block, "tokens").distinct() \
        .withColumn("n", F.size("tokens"))
    exploded = sets.select("id", *block, "tokens", "n", F.explode("tokens").alias("t"))
    freq = exploded.groupBy("t").agg(F.count(F.lit(1)).alias("f"))
    # One row per token: broadcast when the vocabulary allows, so a token that
    # appears in a third of all names is not a hot key of a shuffle join.
    ranked = exploded.join(freq, "t")
    ordered = ranked.groupBy("id", *block, "tokens", "n").agg(
        F.array_sort(F.collect_list(F.struct("f", "t"))).alias("order"))
    prefix_len = F.col("n") - _ceil_ratio(F.col("n"), num, den) + 1
    prefixes = ordered.select("id", *block, "tokens", "n",
                              F.explode(F.slice("order", 1, prefix_len)).alias("p")) \
        .select("id", *block, "tokens", "n", F.col("p.t").alias("t"))
    a = prefixes.select(*[F.col(c).alias(f"{c}_a") for c in ["id", "tokens", "n"]], *block, "t")
    b = prefixes.select(*[F.col(c).alias(f"{c}_b") for c in ["id", "tokens", "n"]], *block, "t")
    cand = a.join(b, block + ["t"]).where(F.col("id_a") < F.col("id_b"))
    # Sizes alone bound the similarity: min/max must reach the threshold.
    cand = cand.where((F.col("n_a") * den >= F.col("n_b") * num)
                      & (F.col("n_b") * den >= F.col("n_a") * num))
    cand = cand.select("id_a", "id_b", "tokens_a", "tokens_b").distinct()
    inter = F.size(F.array_intersect("tokens_a", "tokens_b"))
    union = F.size(F.array_union("tokens_a", "tokens_b"))
    scored = cand.select("id_a", "id_b", (inter / union).alias("sim"))
    return scored.where(F.col("sim") * den >= num - 1e-12) \
        .groupBy("id_a", "id_b").agg(F.max("sim").alias("sim"))
