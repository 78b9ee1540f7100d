"""Toxicity: decoding of disguised words and held-out accuracy.

The insults and their disguises are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starload.llm import toxicity

INSULTS = ["idiot", "moron", "stupid", "worthless"]
PLAIN = "the house was near water and people came with bread for their morning tea while others slept".split()
DISGUISES = [lambda w: w.replace("i", "1").replace("o", "0"), " ".join, "-".join, lambda w: w.replace("o", "oooo").replace("u", "uuu"),
             lambda w: w.upper().replace("S", "$").replace("I", "!").replace("M", "MMM")]


def text_of(r, toxic, disguise=lambda w: w):
    words = r.choices(PLAIN, k=r.randint(20, 60))
    for _ in range(2 * toxic):
        words.insert(r.randrange(len(words)), disguise(r.choice(INSULTS)))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    r = random.Random(4)
    rows = [(i, text_of(r, i % 4 == 0), int(i % 4 == 0), "x") for i in range(1200)] + [(5000, None, 0, ""), (5001, "", None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, source string")
    return toxicity.train(docs, docs)


def test_decodes_disguised_words(model):
    for token, word in [("1d10t", "idiot"), ("m0r0n", "moron"), ("stuuupid", "stupid"), ("$tup!d", "stupid"),
                        ("i\td\ti\to\tt", "idiot"), ("w0rthl3ss", "worthless")]:
        assert toxicity.decode(token, model.language) == word


def test_symbols_at_the_end_are_letters_or_punctuation(spark, model):
    for token, word in [("worthle$$", "worthless"), ("id!0+", "idiot"), ("1d10t!!", "idiot"), ("morning!", "morning"), ("bread!!!", "bread")]:
        assert toxicity.decode(token, model.language) == word
    texts = ["a$$ and sh!+", "yes!", "12 $5 a! +", "", "@$$"]
    offsets = np.cumsum([0, *map(len, texts)])
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    assert list(toxicity.doubtful(data, offsets)) == [(0, "a$$"), (0, "sh!+"), (1, "yes!"), (4, "@$$")]
    rows = [(1, "the house worthle$$ was near worthle$$ water"), (2, "the house! was near water!! and people+ came$")]
    scored = toxicity.score(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    assert {s["doc_id"]: s["toxicity"] >= 0.5 for s in scored} == {1: True, 2: False}


def test_length_never_decides_whether_a_place_is_read(spark, model):
    words = (PLAIN * 4)[:45]
    words[20:20] = ["idiot", "moron", "stupid"]
    spaced = " ".join("".join(words))
    stretched = "the house idi" + "o" * 300 + "t was near m" + "o" * 5000 + "ron water stupi" + "d" * 250
    rows = [(1, spaced), (2, stretched), (3, " ".join("".join(PLAIN * 4))), (4, "wat3r" * 20_000)]
    scored = toxicity.score(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    assert {s["doc_id"]: s["toxicity"] >= 0.5 for s in scored} == {1: True, 2: True, 3: False, 4: False}


def test_finds_disguised_places_but_not_plain_text():
    texts = ["Plain text, 12 apples & 3.5 pears!!", "an 1d10t", "i d i o t", "x", "", "m.o.r.o.n now", "sooo", "a b"]
    offsets = np.cumsum([0, *map(len, texts)])
    data = np.frombuffer("".join(texts).lower().encode(), np.uint8)
    assert list(toxicity.disguised(data, offsets)) == [
        (1, "1d10t"), (6, "sooo"), (2, "i\td\ti\to\tt"), (5, "m\to\tr\to\tn")]


def test_held_out_accuracy_on_plain_and_disguised_texts(spark, model):
    r = random.Random(9)
    rows = [(i, text_of(r, i % 2, r.choice(DISGUISES) if i % 3 else lambda w: w), "clash") for i in range(600)]
    rows += [(1000, None, ""), (1002, "", ""), (1004, "water " * 200_000, "")]
    scored = toxicity.score(spark.createDataFrame(rows, "doc_id long, text string, toxicity string"), model).collect()
    assert len(scored) == len(rows)
    assert all(0 <= s["toxicity"] <= 1 for s in scored)
    right = sum((s["toxicity"] >= 0.5) == bool(s["doc_id"] % 2) for s in scored)
    assert right >= 0.97 * len(rows)


def test_no_labels_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, toxic int")
    for some in (docs, docs.limit(0)):
        model = toxicity.train(some, some.select("doc_id", F.col("toxic")))
        assert [r["toxicity"] < 0.5 for r in toxicity.score(some, model).collect()] == [True] * some.count()
