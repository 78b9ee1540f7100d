"""Personal data: base spans compared with plain Python. All data is made up for the tests."""

from __future__ import annotations

import random
import re
import time

from starload.llm import personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    digits = [int(c) for c in value if c.isdigit() and c.isascii()]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1])) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def expected(text):
    return sorted((m.start(), list(PLAIN).index(k), m.end(), k) for k, p in PLAIN.items()
                  for m in re.finditer(p, text or "") if valid(k, m[0]))


def test_base_spans_equal_plain_python(spark):
    r = random.Random(3)
    bits = ["a.b@c.de", "x@y", "@", "1.2.3.4", "300.1.2.3", "4111 1111 1111 1111", "4111-1111-1111-1112", "+49 (170) 123-4567", "+1",
            "😀é", " ", ".", "-", "_d@e.f-g.h", "007.08.9.255", "0", "12", "tel ", "\n", "word", "%", "+"]
    texts = ["".join(r.choices(bits, k=r.randint(1, 12))) for _ in range(1500)]
    texts += [None, "", "a" * 3_000, "1" * 3_000, "a@b" + ".c" * 3_000, "1 " * 3_000, "+1" + "(" * 3_000]
    texts += ["a@b.c 12 34 5.6.7.8 " * 600]  # more spans than one block holds
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, email int").repartition(8)
    for row in personal_data.find_personal_data(docs).collect():
        base = expected(texts[row["doc_id"]])
        got = sorted((s["start"], list(PLAIN).index(s["kind"]), s["end"], s["kind"]) for s in row["base"])
        assert got == base, texts[row["doc_id"]][:200]
        for a in row["added"]:
            assert not any(b[0] < a["end"] and a["start"] < b[2] for b in base)


def test_proposals_like_known_data_are_added_and_others_are_not(spark):
    r = random.Random(1)
    number = lambda: f"{r.randrange(200, 999)} {r.randrange(200, 999)} {r.randrange(1000, 9999)}"
    rows = [(i, f"some text call +{number()[i % 4 == 1:]} today" if i % 2 else f"table row 12 {r.randrange(9)} 5 of the list") for i in range(400)]
    rows += [(1000, f"please call {number()} today"), (1001, "table row 12 4 5 of the list")]
    found = {x["doc_id"]: x for x in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [a["kind"] for a in found[1000]["added"]] == ["number"]
    assert not found[1001]["added"] and not found[1001]["base"]
    assert personal_data.find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_spelled_addresses_are_added(spark):
    r = random.Random(2)
    name = lambda: "".join(r.choices("abcdefgh", k=r.randint(3, 9)))
    rows = [(i, f"some text mail {name()}@{name()}.com today" if i % 2 else f"table row 12 {r.randrange(9)} 5 of the list") for i in range(400)]
    rows += [(1000 + i, f"some text mail {name()} [at] {name()} [dot] com today") for i in range(30)]
    rows += [(2000, "mail john(at)example(dot)com today"), (2001, "table row 12 4 5 of the list")]
    found = {x["doc_id"]: x for x in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for doc in [*range(1000, 1030), 2000]:
        assert [a["kind"] for a in found[doc]["added"]] == ["spelled_email"]
    assert not found[2001]["added"]


def test_a_text_full_of_numbers_takes_seconds(spark):
    docs = spark.createDataFrame([(1, "12 34 56, " * 20_000), (2, "1.2.3.4, " * 20_000)], "doc_id long, text string").repartition(2)
    start = time.monotonic()
    found = {r["doc_id"]: (len(r["base"]), len(r["added"])) for r in personal_data.find_personal_data(docs).collect()}
    assert found[2][0] == 20_000 and time.monotonic() - start < 120
