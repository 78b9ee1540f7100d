"""Packing: exact IDs, gapless sequences, and how many sequences it takes."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from starload.llm import packing

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_every_token_has_its_place(spark):
    rng = random.Random(1)
    words = ["Über", "thon,", "it's", "éa", "́x", "a\nb", "A\x01b", "\x01", "Thon?!.", "ß.", "!", "a?b", "it's,", "", "12,50", "日本語", "ΣΑΣ", "İx", " ", "<|endoftext|>", "\x1c"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randrange(60)))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, "very long " * 3_000), (7, "repeated ID"), (None, "no ID"), (303, "w" * 9_000)]
    given = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, piece int").repartition(5)
    packed = packing.pack(given, FILE, capacity=64)
    rows = packed.collect()

    tokenizer = Tokenizer.from_file(FILE)
    expected = Counter()
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update((doc_id, i // 64, i, tuple(ids[i:i + 64])) for i in range(0, len(ids), 64))
    assert Counter((r["doc_id"], r["piece"], r["start"], tuple(np.frombuffer(r["ids"], "<u4").tolist())) for r in rows) == expected

    held = defaultdict(list)
    for r in rows:
        assert len(r["ids"]) == 4 * r["length"]
        held[r["sequence_id"]].append((r["offset"], r["length"], bytes(r["ids"])))
    for sequence in packing.sequences(packed).collect():
        pieces = sorted(held.pop(sequence["sequence_id"]))
        assert [p[0] for p in pieces] == [0, *sequence["ends"][:-1]] and sequence["ends"][-1] <= 64
        assert b"".join(p[2] for p in pieces) == bytes(sequence["ids"])
    assert not held


def test_empty_table(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), FILE).count() == 0


def contents(counts, capacity):
    """The lengths in each sequence, checked to be gapless."""
    held = defaultdict(list)
    rows = packing.layout(counts, capacity).tolist()
    for i, (length, first, sequence, each, offset) in enumerate(rows):
        last = rows[i + 1][1] if i + 1 < len(rows) and rows[i + 1][0] == length else counts[length]
        for n in range(last - first):
            held[sequence + n // each].append((offset + n % each * length, length))
    for pieces in held.values():
        pieces.sort()
        assert [p[0] for p in pieces] == [0, *np.cumsum([p[1] for p in pieces])[:-1]] and sum(p[1] for p in pieces) <= capacity
    assert Counter(p[1] for pieces in held.values() for p in pieces) == Counter({s: n for s, n in counts.items() if n})
    return held


def best_fit(counts, capacity):
    """Sequences that best fit takes, one piece at a time, longest first."""
    gaps = []
    for length in sorted(Counter(counts).elements(), reverse=True):
        fits = [g for g in gaps if g >= length]
        if fits:
            gaps.remove(min(fits))
        gaps.append((min(fits) if fits else capacity) - length)
    return len(gaps)


def most_pairs(lengths, capacity):
    """Largest number of pairs that fit, by trying all partners."""
    if len(lengths) < 2:
        return 0
    first, rest = lengths[0], lengths[1:]
    return max([most_pairs(rest, capacity)] + [1 + most_pairs(rest[:i] + rest[i + 1:], capacity) for i, s in enumerate(rest) if first + s <= capacity])


def test_layouts_are_gapless_and_tight():
    rng = random.Random(2)
    for _ in range(300):
        capacity = rng.choice([10, 30, 100])
        counts = {rng.randint(1, capacity): rng.randint(1, 12) for _ in range(rng.randint(1, 15))}
        assert len(contents(counts, capacity)) <= best_fit(counts, capacity) * 1.05 + 1
    assert packing.layout({}, 10).shape == (0, 5)


def test_large_pieces_form_as_many_pairs_as_possible():
    rng = random.Random(3)
    for _ in range(200):
        large = [rng.randint(11, 30) for _ in range(rng.randint(1, 8))]
        assert len(contents(Counter(large), 30)) == len(large) - most_pairs(large, 30)
