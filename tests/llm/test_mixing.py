"""The mix stays within one block of its target weights and keeps every row."""

from __future__ import annotations

import random

import pytest

from starload.llm import mixing


def test_every_source_stays_within_one_block_of_its_target():
    r = random.Random(2)
    for n in (1, 2, 7, 40):
        weights = {f"s{i}": r.random() ** 4 + 1e-4 for i in range(n)}
        slots = mixing.slots_of_period(weights)
        assert sum(slots.values()) == mixing.PERIOD
        placed = dict.fromkeys(slots, 0)
        for source, turn, slot in mixing.schedule(slots):
            assert placed[source] == turn
            placed[source] += 1
            for s, share in slots.items():
                assert abs((slot + 1) * share / mixing.PERIOD - placed[s]) < 1
        assert placed == slots


def test_keeps_all_rows_and_follows_weights_while_sources_last(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_DOCUMENTS", 4)
    rows = [(i, "hot" if i % 10 else None, "x", 7) for i in range(3000)] + [(None, "hot", "y", 7), (5, "hot", "z", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, mix_slot int")
    mixed = mixing.mix_sources(docs, {"hot": 1.0, None: 1.0}).orderBy("mix_slot", "mix_place").collect()
    assert sorted((r["doc_id"] or -1, r["source"] or "", r["text"]) for r in mixed) == sorted(
        (i or -1, s or "", t) for i, s, t, _ in rows)
    for n in range(8, 480, 8):
        assert abs(sum(r["source"] is None for r in mixed[:n]) - n / 2) <= 4
    again = mixing.mix_sources(docs.repartition(7), {"hot": 1.0, None: 1.0}).orderBy("mix_slot", "mix_place").collect()
    assert [r["doc_id"] for r in again] == [r["doc_id"] for r in mixed]


def test_empty_table_and_missing_weights(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, source string")
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    with pytest.raises(ValueError, match="no positive weight"):
        mixing.mix_sources(docs, {"b": 1.0})
