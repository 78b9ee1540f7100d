"""Benchmark items planted, whole and edited, into made-up documents."""

from __future__ import annotations

import random

import numpy as np

from starload.llm import decontamination


def plain_alignment(text, item):
    rows = [[0] * (len(text) + 1)]
    for w in item:
        row = [0]
        for j, t in enumerate(text):
            row.append(max(0, rows[-1][j] + (2 if t == w else -1), rows[-1][j + 1] - 1, row[-1] - 1))
        rows.append(row)
    return max(map(max, rows)) / (2 * len(item))


def test_alignment_equals_plain_smith_waterman():
    r = np.random.default_rng(3)
    for _ in range(300):
        text, item = r.integers(0, 4, r.integers(1, 30)), r.integers(0, 4, r.integers(1, 12))
        score, start, end = decontamination.align(text, item)
        assert score == plain_alignment(text, item)
        if score:
            assert plain_alignment(text[start:end], item) == score


def test_finds_whole_and_edited_items_and_leaves_clean_documents(spark):
    r = random.Random(5)
    words = ["".join(r.choices("abcdefghij", k=4)) for _ in range(3000)]
    items = [(i, " ".join(r.choices(words, k=30))) for i in range(40)] + [(90, None), (91, "a b"), (92, "")]
    docs, planted = [], set()
    for d in range(300):
        text = r.choices(words, k=200) + ["of", "the", "and", "in"] * 5
        if d % 3 == 0:
            item = r.randrange(40)
            copy = items[item][1].upper().split()
            if d % 2:  # edited: one word replaced, one dropped, one added
                copy[7] = "changed"
                del copy[15]
                copy.insert(22, "new,")
            text[50:50] = copy
            planted.add((d, item))
        docs.append((d, " ".join(text), 1))
    docs += [(1000, None, 1), (1001, "", 1), (1002, items[3][1] + " x" * 300_000, 1)]
    planted.add((1002, 3))
    frame = spark.createDataFrame(docs, "doc_id long, text string, item_id long")
    tests = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_leaks(frame, tests).collect()
    assert {(f["doc_id"], f["item_id"]) for f in found} == planted
    assert len(found) == len(planted)
    assert decontamination.find_leaks(frame.limit(0), tests).count() == 0
    assert decontamination.find_leaks(frame, tests.limit(0)).count() == 0


def test_blocks_of_items_give_the_same_rows(spark, monkeypatch):
    items = [(i, " ".join(f"w{i}x{j}" for j in range(12))) for i in range(7)]
    docs = spark.createDataFrame([(i, f"before {t} after") for i, t in items], "doc_id long, text string")
    monkeypatch.setattr(decontamination, "BLOCK_ITEMS", 3)
    found = decontamination.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((f["doc_id"], f["item_id"], f["score"], f["start_word"], f["end_word"]) for f in found) == [
        (i, i, 1.0, 1, 13) for i in range(7)]


def test_edited_copies_are_found_however_many_documents_hold_them(spark):
    item = [f"w{i}" for i in range(40)]
    edited = " ".join("changed" if i % 5 == 4 else w for i, w in enumerate(item))
    tests = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    for copies in (3, 300):
        docs = spark.createDataFrame([(d, f"before {edited} after") for d in range(copies)], "doc_id long, text string")
        assert sorted(f["doc_id"] for f in decontamination.find_leaks(docs, tests).collect()) == list(range(copies))


def test_an_edited_item_is_found_behind_a_longer_quotation_of_it(spark):
    item = [f"w{i}" for i in range(40)]
    edited = ["changed" if i % 4 == 3 else w for i, w in enumerate(item)]
    text = item[:16] + ["other"] * 500 + edited
    docs = spark.createDataFrame([(1, " ".join(text)), (2, " ".join(item[:16]))], "doc_id long, text string")
    found = decontamination.find_leaks(docs, spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")).collect()
    assert [(f["doc_id"], f["start_word"], f["end_word"]) for f in found] == [(1, 516, 555)]


def test_best_place_equals_alignment_of_the_whole_text():
    r = np.random.default_rng(8)
    for _ in range(300):
        item, text = r.integers(0, 30, 20), r.integers(0, 60, 400)
        for at in r.integers(0, 360, 2):
            copy = np.insert(item, r.integers(0, 20, r.integers(0, 12)), 99)
            copy[r.integers(0, len(copy), 3)] = 98
            text[at:at + len(copy)] = copy
        begins = sorted(p - q for q in range(18) for p in range(398) if (text[p:p + 3] == item[q:q + 3]).all())
        whole = decontamination.align(text, item)
        if begins and whole[0] >= decontamination.MIN_SCORE:
            assert decontamination.best_place(text, item, np.array(begins))[0] == whole[0]
