"""Examples put together again give both conversations; masks cover the assistant's words and end marks."""

from __future__ import annotations

from hintlab.llm.preferences import original, preference_examples

# Invented conversations.
CHOSEN = [(1, 2, "assistant", "Blue, é𝄞."), (1, 0, "system", "Be brief."), (1, 1, "user", "Sky?"), (1, 3, "user", "Ok")]
REJECTED = [(1, 0, "system", "Be brief."), (1, 1, "user", "Sky?"), (1, 2, "assistant", "Green."), (1, 2, "assistant", "Green.")]


def frame(spark, rows):
    return spark.createDataFrame([(*r, "x") for r in rows], "pair_id long, turn long, role string, text string, prompt string")


def test_prompt_completions_and_masks(spark):
    (row,) = preference_examples(frame(spark, CHOSEN), frame(spark, REJECTED)).collect()
    assert row.shared_turns == 2
    assert row.prompt == "<|system|>\nBe brief.<|end|>\n<|user|>\nSky?<|end|>\n"
    assert row.chosen == "<|assistant|>\nBlue, é𝄞.<|end|>\n<|user|>\nOk<|end|>\n"
    assert row.rejected == "<|assistant|>\nGreen.<|end|>\n"
    assert [row.chosen[a:b] for a, b in row.chosen_mask] == ["Blue, é𝄞.<|end|>"]
    assert [row.rejected[a:b] for a, b in row.rejected_mask] == ["Green.<|end|>"]


def test_odd_pairs(spark):
    chosen = [(1, 0, "user", "a"), (2, 0, None, None), (2, None, "assistant", "<|end|>"), (3, 0, "user", "only here"), (None, 0, "user", "b"), (4, 0, "user", "x")]
    rejected = [(1, 0, "user", "a"), (2, 0, "user", ""), (None, 0, "user", "b"), (4, 0, "user", "x"), (4, 1, "assistant", "y")]
    rows = {r.pair_id: r for r in preference_examples(frame(spark, chosen), frame(spark, rejected)).collect()}
    assert set(rows) == {1, 2, 4}
    assert (rows[1].shared_turns, rows[1].chosen, rows[1].rejected, rows[1].chosen_mask) == (1, "", "", [])
    assert rows[2].shared_turns == 0 and rows[2].chosen.count("<|end|>") == 2
    assert (rows[4].shared_turns, rows[4].chosen, rows[4].rejected) == (1, "", "<|assistant|>\ny<|end|>\n")
    assert preference_examples(frame(spark, []), frame(spark, rejected)).count() == 0


def test_markup_in_texts_can_be_restored(spark):
    texts = ["a <| b", "<_|", "<__|<|end|>", "x <|> y", "< |"]
    rows = [(k, 0, "assistant", text) for k, text in enumerate(texts)]
    pairs = preference_examples(frame(spark, rows), frame(spark, [(k, 0, "user", "") for k in range(5)]))
    found = pairs.selectExpr("pair_id", "substring(chosen, 15, length(chosen) - 22) AS text").withColumn("text", original("text"))
    assert dict(found.collect()) == dict(enumerate(texts))
    assert pairs.where("chosen LIKE '%<|%<|%<|%'").isEmpty()
