"""Preference pairs of chat turns that are made up for the test."""

from __future__ import annotations

from brewlake.llm.preferences import format_preferences

SCHEMA = "pair_id long, side string, turn long, role string, text string, common_turns string"


def test_prompt_and_masked_completions_join_to_both_conversations(spark):
    shared = [(0, "system", "Be kind"), (1, "user", "Hi"), (1, "user", "Hi")]
    rows = [(1, side, *t, None) for side in ("chosen", "rejected") for t in shared]
    rows += [(1, "chosen", 2, "assistant", "Hello", None), (1, "rejected", 2, "assistant", "Go", None),
             (1, "rejected", 3, "user", "Rude", None)]
    rows += [(2, s, 0, None, None, None) for s in ("chosen", "rejected")]  # equal sides
    rows += [(3, "chosen", 0, "user", "no other side", None), (None, "chosen", 0, "user", "x", None),
             (4, "chosen", 0, "user", "a", None), (4, "rejected", 0, "user", "b", None)]
    found = {r.pair_id: r for r in format_preferences(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(found) == {1, 2, 4}
    one = found[1]
    assert one.prompt == "<|im_start|>system\nBe kind<|im_end|>\n<|im_start|>user\nHi<|im_end|>\n"
    assert one.common_turns == 2
    assert [tuple(s) for s in one.chosen] == [("<|im_start|>assistant\n", False), ("Hello<|im_end|>\n", True)]
    assert [s.learn for s in one.rejected] == [False, True, False, False]
    assert "".join(s.text for s in one.rejected) == \
        "<|im_start|>assistant\nGo<|im_end|>\n<|im_start|>user\nRude<|im_end|>\n"
    assert found[2].chosen == found[2].rejected == [] and found[2].prompt == "<|im_start|>user\n<|im_end|>\n"
    assert found[4].prompt == "" and found[4].common_turns == 0
    assert format_preferences(spark.createDataFrame([], SCHEMA)).count() == 0
