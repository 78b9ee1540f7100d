"""Near duplicates compared with brute force over all pairs."""

from __future__ import annotations

import random
import re

import numpy as np

from starload.llm import near_duplicates
from starload.llm.components import connected_components


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def brute(rows):
    sets = {i: shingles(t) for i, t in rows}
    component = {i: i for i in sets}

    def root(i):
        while component[i] != i:
            i = component[i]
        return i
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((root(a), root(b)))
                component[y] = x
    return {i: (len(s), root(i)) for i, s in sets.items()}


def made_up(r):
    words = ["".join(r.choices("abcdefgh", k=3)) for _ in range(400)]
    passage = " ".join(r.choices(words, k=60))
    rows = []
    for _ in range(60):
        base = r.choices(words, k=r.choice([1, 3, 4, 5, 6, 8, 9, 12, 20, 40, 90, 200]))
        for _ in range(r.randint(1, 6)):
            copy = list(base)
            for _ in range(r.randint(0, max(1, len(copy) // 25))):
                copy[r.randrange(len(copy))] = r.choice(words)
            if r.random() < 0.2:
                copy += r.choices(words, k=max(1, len(copy) // 6))
            rows.append(" ".join(copy) if r.random() < 0.5 else "\t ".join(copy).upper())
    rows += [passage + " " + " ".join(r.choices(words, k=r.choice([10, 12, 15, 40]))) for _ in range(60)]
    rows += ["", None, " \n\t", "É é", "é é", "\x1c x", "word " * 100_000]
    r.shuffle(rows)
    return list(enumerate(rows))


def test_components_equal_brute_force(spark):
    for seed in (1, 2):
        rows = made_up(random.Random(seed))
        docs = spark.createDataFrame([(i, t, 5) for i, t in rows], "doc_id long, text string, n_shingles int")
        got = near_duplicates.find_near_duplicates(docs).collect()
        assert len(got) == len(rows)
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == brute(rows)


def test_texts_longer_than_a_sketch_link_with_shorter_ones(spark):
    r = random.Random(11)
    rows = []
    for pair in range(400):
        words = [f"w{r.randrange(10**9)}" for _ in range(r.choice([43, 44]))]
        rows += [(2 * pair, " ".join(words[:36])), (2 * pair + 1, " ".join(words))]
    got = near_duplicates.find_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {g["doc_id"]: g["component_id"] for g in got} == {i: i - i % 2 for i, _ in rows}


def test_sketches_of_linked_sets_share_enough(spark):
    r = np.random.default_rng(12)
    rows, doc = [], 0
    for a in range(1, 60):
        for b in range(a, a * 5 // 4 + 1):
            both = -(-4 * (a + b) // 9)  # the fewest common hashes of linked sets
            for _ in range(5):
                hashes = r.integers(-2**63, 2**63, a + b - both)
                one, two = hashes[:a], hashes[a - both:]
                # The worst case as well: what only the larger set has comes first in its sketch.
                if r.random() < 0.5 and a <= near_duplicates.SKETCH:
                    hashes.sort()
                    one, two = hashes[::-1][:a], hashes[::-1][a - both:]
                rows += [(doc, a, np.sort(one)[:near_duplicates.SKETCH].tolist()), (doc + 1, b, np.sort(two)[:near_duplicates.SKETCH].tolist())]
                doc += 2
    classes = spark.createDataFrame(rows, "doc long, n_shingles long, sketch array<long>")
    assert near_duplicates._possible(classes).count() == len(rows)


def test_linked_sets_always_share_a_signature():
    r = np.random.default_rng(6)
    for n in [*range(1, 40), 100, 333]:
        for _ in range(20):
            one = r.integers(0, 2**63, n, dtype=np.uint64)
            off = r.integers(0, n // 5 + 1)
            two = np.concatenate([one[off:], r.integers(0, 2**63, r.integers(0, max(1, n // 4 + 1)), dtype=np.uint64)])
            common = n - off
            if 5 * common >= 4 * (n + len(two) - common):
                owner, signature, *_ = near_duplicates.signatures([np.sort(one), np.sort(two)])
                assert set(signature[owner == 0]) & set(signature[owner == 1])


def test_empty_table_null_and_repeated_ids(spark):
    schema = "doc_id long, text string"
    assert near_duplicates.find_near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c"), (7, "a b c"), (3, "a b c"), (3, "a b c"), (9, "else")]
    got = near_duplicates.find_near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in got) == [(0, 0), (3, 3), (3, 3), (7, 3), (9, 9)]


def test_components_of_paths_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(1, i) for i in range(2, 40)] + [(50, 50), (60, 61), (61, 60)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 1 for i in range(1, 40)} | {60: 60, 61: 60}


def test_parities_never_differ_in_more_places_than_sets():
    rng = np.random.default_rng(4)
    for size in (1, 30, 400, 5_000):
        one = rng.integers(0, 1 << 63, size, np.uint64)
        other = np.concatenate([one[size // 10:], rng.integers(0, 1 << 63, size // 20, np.uint64)])
        apart = sum(int(x).bit_count() for x in near_duplicates.parity(one) ^ near_duplicates.parity(other))
        assert apart <= size // 10 + size // 20
        assert not (near_duplicates.parity(one) ^ near_duplicates.parity(one[::-1])).any()
