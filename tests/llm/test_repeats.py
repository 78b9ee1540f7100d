"""Repeated passages compared with brute force over all 50-byte strings. Texts are made up."""

from __future__ import annotations

import hashlib
import random
import time

from starload.llm import repeats


def brute(rows):
    seen, out = {}, {}
    for i, text in rows:
        data = (text or "").encode()
        for at in range(len(data) - 49):
            seen.setdefault(data[at:at + 50], i)
    for i, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for at in range(len(data) - 49):
            if seen[data[at:at + 50]] < i:
                gone[at:at + 50] = [True] * 50
        runs = sum(g and not b for g, b in zip(gone, [False, *gone]))
        kept = bytes(c for c, g in zip(data, gone) if not g)
        out[i] = (len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    return out


def test_equals_brute_force(spark):
    r = random.Random(2)
    text = lambda n: "".join(r.choices("abcdé ", k=n))
    passages = [text(n) for n in (30, 48, 49, 50, 51, 60, 90, 300, 700)]
    rows = []
    for _ in range(150):
        parts = [r.choice([text(r.randint(0, 80)), r.choice(passages), r.choice(passages)[r.randint(0, 9):]]) for _ in range(r.randint(1, 5))]
        rows.append("".join(parts))
    rows += [rows[3]] * 4 + [None, "", "x" * 49, "x" * 50, "x" * 50, "y" * 3_000, "y" * 2_000, "ab " * 900, "b a" * 500]
    r.shuffle(rows)
    rows = list(enumerate(rows))
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, anchor int")
    got = {x["doc_id"]: tuple(x)[1:] for x in repeats.remove_repeats(docs.repartition(6)).collect()}
    assert got == brute(rows)


def test_empty_table_and_null_ids(spark):
    schema = "doc_id long, text string"
    assert repeats.remove_repeats(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "z" * 80), (4, "z" * 80), (9, "z" * 80)]
    got = repeats.remove_repeats(spark.createDataFrame(rows, schema)).collect()
    assert sorted((x["doc_id"] or 0, x["n_removed"]) for x in got) == [(0, 0), (4, 0), (9, 80)]


def test_shuffle_files_are_deleted_once_spans_are_found(spark):
    """On a large corpus these files together would take several times the space of the texts."""
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = lambda: {f for f in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in f}
    passage = "A passage made up for this test, longer than fifty bytes. "
    docs = spark.createDataFrame([(i, f"{i} {passage * 2}{i}") for i in range(50)], "doc_id long, text string").repartition(4)
    before = files()
    repeats.repeated_spans(docs)
    deadline = time.time() + 20  # files are deleted in the background
    while files() - before and time.time() < deadline:
        time.sleep(0.2)
    assert not files() - before
