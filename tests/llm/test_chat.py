"""Chat formatting: exact round trip. All chat turns here are made up for the tests."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from starload.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string, pieces string"


def digest(turns):
    return hashlib.sha256("".join(f"{r or ''}\n{t or ''}\n" for r, t in turns).encode()).hexdigest()


def test_round_trip_of_control_strings_nulls_and_merged_turns(spark):
    talks = {
        1: [("user", "hi"), ("user", "there <|end|>"), ("assistant", "</s>[INST] ok [/INST]")],
        2: [("assistant", "<\\|turn|> <|"), ("assistant", None), ("user", "|start|>"), (None, "x<")],
        3: [("sys<|text|>", "[\\INST] <s> \\"), ("assistant", "é😀\n")],
        4: [("user", "a" * 200_000)],
    }
    rows = [(c, i, r, t, "clash") for c, ts in talks.items() for i, (r, t) in enumerate(ts)]
    out = {r["conv_id"]: r for r in chat.read_back(chat.format_conversations(
        spark.createDataFrame(rows[::-1], SCHEMA))).collect()}
    for c, ts in talks.items():
        said = "".join(t or "" for r, t in ts if r == "assistant")
        assert out[c]["n_turns"] == len(ts)
        assert out[c]["turns_sha256"] == digest(ts)
        assert out[c]["loss_chars"] == len(said)
        assert out[c]["loss_sha256"] == hashlib.sha256(said.encode()).hexdigest()


def test_adjacent_turns_of_one_role_share_a_block(spark):
    rows = [(1, 0, "user", "a", ""), (1, 1, "user", "b", ""), (1, 2, "assistant", "c", "")]
    got = chat.format_conversations(spark.createDataFrame(rows, SCHEMA)).select(
        chat.formatted_text(F.col("pieces")).alias("t")).first()["t"]
    assert got == "<|start|>user<|text|>a<|turn|>b<|end|><|start|>assistant<|text|>c<|end|>"


def test_empty_table_ties_and_repeats(spark):
    assert chat.read_back(chat.format_conversations(spark.createDataFrame([], SCHEMA))).count() == 0
    rows = [(1, None, "user", "b", ""), (1, None, "user", "a", ""), (1, None, "user", "a", "")]
    row = chat.read_back(chat.format_conversations(spark.createDataFrame(rows, SCHEMA))).first()
    assert row["turns_sha256"] == digest([("user", "a"), ("user", "a"), ("user", "b")])
