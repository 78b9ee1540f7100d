"""The pipeline's stages act on what the ones before kept. All texts are made up."""

from __future__ import annotations

import random

import corpus_pipeline
from starload.session import new_work_dir
from starload.sources.snapshot import write_snapshot


def test_stages_drop_toxic_copied_and_leaked_documents_and_keep_the_rest(spark):
    r = random.Random(8)
    words = ["".join(r.choices("abcdefghijk", k=5)) for _ in range(2000)]
    text = lambda n=60: " ".join(r.choices(words, k=n))
    rows = [(i, text(), "en", f"s{i % 3}", 0) for i in range(400)]
    labels = [(i, 1, int(i % 10 == 0)) for i in range(400)]
    rows = [(i, t + " you vile worm" if i % 10 == 0 else t, *rest) for i, t, *rest in rows]
    items = [(1, text(30))]
    rows[11] = (11, rows[3][1] + " end", "en", "s0", 0)
    rows[15] = (15, text() + " " + items[0][1], "en", None, 0)
    rows += [(500, None, None, None, None), (501, "", "en", "s1", 0)]
    folder = new_work_dir(spark, "tables")
    write_snapshot(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long"), f"{folder}/documents.parquet")
    write_snapshot(spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), f"{folder}/labels.parquet")
    write_snapshot(spark.createDataFrame(items, "item_id long, text string"), f"{folder}/benchmark.parquet")
    kept = corpus_pipeline.run(spark, folder).orderBy("start").collect()
    expected = {i for i, *_ in rows} - set(range(0, 400, 10)) - {11, 15}
    assert {k["doc_id"] for k in kept} == expected and len(kept) == len(expected)
    assert [k["doc_id"] for k in kept] != sorted(expected)
    assert kept[-1]["start"] == sum(k["n_tokens"] for k in kept[:-1])
