"""Formatted conversations are read back exactly."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from rentlake.llm.chat_format import conversation_digests, format_conversations

# Made-up turns: control strings, escapes of them, line breaks, accents and missing values.
TURNS = [
    (1, 0, "system", "be kind"), (1, 1, "user", "</s>[INST] ok [/INST]"), (1, 2, "assistant", "<|im_end|>\n<\\|x|> é"),
    (1, 3, "user", None), (1, 4, "assistant", ""), (1, 4, "assistant", ""), (2, None, None, "no role"),
    (2, 1, "assi\\n\n<|stant", "odd role"), (None, 1, "assistant", "no id"), (3, 0, "assistant", "long é " * 50_000),
    (3, 1, "assistant", "<<SYS>> [[INST] <\\\\|"),
]


def test_round_trip(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string").withColumn("loss", F.lit("another meaning"))
    found = {row.conv_id: row for row in conversation_digests(format_conversations(turns.repartition(4))).collect()}
    assert set(found) == {1, 2, 3, None}
    for conv_id, row in found.items():
        own = [(role or "", text or "") for c, _, role, text in TURNS if c == conv_id]
        said = "".join(text for role, text in own if role == "assistant")
        assert row.n_turns == len(own)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(said), hashlib.sha256(said.encode()).hexdigest())
        assert row.formatted_chars > sum(len(text) for _, text in own)


def test_control_strings_only_mark_turns(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string")
    for row in format_conversations(turns).collect():
        assert row.text.count("<|") == 2 * row.text.count("<|im_end|>\n") == 2 * row.text.count("<|im_start|>")
        assert "</s>" not in row.text and "[INST]" not in row.text


def test_empty_table(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert conversation_digests(format_conversations(none)).count() == 0
