"""Importance resampling against a plain version, and its hashes against their libraries."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import xxhash

from starload.llm import hashed_grams, resampling


def plain(docs, target):
    def features(text):
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        grams = words + [" ".join(p) for p in zip(words, words[1:], strict=False)]
        return len(words), [zlib.crc32(g.encode()) % 10_000 for g in grams]

    def totals(texts):
        return Counter(b for t in texts for b in features(t)[1])

    s, t = totals(x for _, x in docs), totals(target)
    n_s, n_t = sum(s.values()) + 10_000, sum(t.values()) + 10_000
    out, able = [], []
    for doc_id, text in docs:
        n, found = features(text)
        gain = [math.floor(1000 * math.log((t[b] + 1) * n_s / ((s[b] + 1) * n_t))) for b in found]
        weight = sum(gain) // len(gain) if gain else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append([doc_id, len(found), weight, score, None])
        if n >= 20:
            able.append(out[-1])
    able.sort(key=lambda r: (-r[3], r[0] is not None, r[0] or 0))
    for rank, row in enumerate(able[:25 * len(able) // 100], 1):
        row[4] = rank
    return sorted(map(tuple, out), key=repr)


def test_equals_the_plain_version(spark):
    rng = np.random.default_rng(1)
    word = lambda: rng.choice(["alpha", "Beta", "ÜBER", "über", "x1", "日本", "gamma-ray", "it's", "12,5"])
    docs = [(i, " ".join(word() for _ in range(rng.integers(0, 60)))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, " .,! "), (303, "long " * 200_000), (304, "w" * 5_000 + " a " * 30), (7, docs[7][1]), (None, "no ID " * 10)]
    target = ["alpha beta alpha beta", None, "gamma ray 12"]
    given = spark.createDataFrame([(i, t, "clash") for i, t in docs], "doc_id long, text string, score string").repartition(5)
    found = resampling.resample(given, spark.createDataFrame([(t,) for t in target], "text string"))
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, found.collect()), key=repr) == plain(docs, target)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(none, none).count() == 0


def test_hashes_of_slices_equal_those_of_the_libraries():
    rng = np.random.default_rng(2)
    data = np.append(rng.integers(0, 256, 3_000, np.uint8), np.zeros(8, np.uint8))
    length = np.concatenate([np.arange(130), rng.integers(0, 1_000, 50)])
    start = rng.integers(0, 3_000 - length + 1)
    slices = [data[a:a + n].tobytes() for a, n in zip(start, length, strict=True)]
    assert hashed_grams.xxh64(data, start, length).tolist() == [xxhash.xxh64_intdigest(s) for s in slices]
    assert hashed_grams.crc32(data, start, length).tolist() == [zlib.crc32(s) for s in slices]


def test_colliding_hashes_keep_their_own_slots(monkeypatch):
    monkeypatch.setattr(hashed_grams, "xxh64", lambda data, start, length: np.full(len(start), 5, np.uint64))
    data = np.frombuffer(b"ab cd ab abc cd " + bytes(8), np.uint8)
    holder, slot = hashed_grams._interned(data, np.array([0, 3, 6, 9, 13]), np.array([2, 2, 2, 3, 2]))
    assert len(holder) == 3 and slot[0] == slot[2] and slot[1] == slot[4] and len(set(slot.tolist())) == 3
