"""Format pairs of a chosen and a rejected conversation for preference training.

The longest common prefix of turns is rendered once as the prompt.  What
follows on each side is its completion, in segments that say whether the
trainer learns from them: the assistant's words with their end mark are
learnt, turn headers and the other roles' turns are masked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Marks around a turn: before the role, after it, and after the text.
MARKS = ("<|im_start|>", "\n", "<|im_end|>\n")


def _segments(turns: Column, marks: tuple[str, str, str], learnt: str) -> Column:
    start, after, end = map(F.lit, marks)
    return F.flatten(F.transform(turns, lambda t: F.array(
        F.struct(F.concat(start, t["role"], after).alias("text"), F.lit(False).alias("learn")),
        F.struct(F.concat(t["text"], end).alias("text"), (t["role"] == learnt).alias("learn")))))


def format_preferences(turns: DataFrame, marks: tuple[str, str, str] = MARKS, learnt: str = "assistant",
                       pair_id: str = "pair_id", side: str = "side", turn: str = "turn", role: str = "role",
                       text: str = "text") -> DataFrame:
    """(pair_id, prompt, common_turns, chosen, rejected) of every pair.

    ``turns`` has one row per turn; ``side`` is "chosen" or "rejected".  Both
    completions are arrays of (text, learn) segments that join up to the whole
    completion, empty where a side ends with the prefix.  Turns go by ``turn``,
    then role and text; an exactly repeated turn counts once.  A null role is
    "user" and a null text is empty.  Rows without a pair id or a known side
    are ignored, and so are pairs that lack a side.
    """
    rows = turns.where(F.col(pair_id).isNotNull() & F.col(side).isin("chosen", "rejected")).select(
        F.col(pair_id).alias("pair_id"), F.col(side).alias("side"), F.struct(
            F.col(turn).alias("turn"), F.coalesce(role, F.lit("user")).alias("role"),
            F.coalesce(text, F.lit("")).alias("text")).alias("t"))
    both = rows.groupBy("pair_id").agg(*[
        F.array_sort(F.collect_set(F.when(F.col("side") == s, F.col("t")))).alias(s) for s in ("chosen", "rejected")]) \
        .where((F.size("chosen") > 0) & (F.size("rejected") > 0))
    same = F.zip_with("chosen", "rejected", lambda a, b: F.coalesce(
        (a["role"] == b["role"]) & (a["text"] == b["text"]), F.lit(False)))
    first = F.array_position(same, False)
    common = F.when(first > 0, first - 1).otherwise(F.size("chosen")).cast("int")
    found = both.withColumn("common_turns", common)

    def rest(name: str) -> Column:
        return _segments(F.slice(name, F.col("common_turns") + 1, F.size(name)), marks, learnt).alias(name)

    prompt = _segments(F.slice("chosen", F.lit(1), F.col("common_turns")), marks, learnt)
    return found.select("pair_id", F.array_join(F.transform(prompt, lambda s: s["text"]), "").alias("prompt"),
                        "common_turns", rest("chosen"), rest("rejected"))
