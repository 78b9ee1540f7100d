"""Packing tokenised documents into training sequences of a fixed number of tokens.

Documents longer than a sequence are cut into pieces; all others stay whole. How well
pieces fit depends on their lengths alone, so the layout is made for the table of
lengths, which has no more rows than a sequence has tokens, and Spark then places every
piece by arithmetic:

1. Pieces above a third of a sequence fit at most in pairs: the longest takes the longest
   partner that still fits.
2. Smaller pieces, longest first, go into the tightest gap that holds them; only what
   fits nowhere opens new sequences.

Sequences with equal gaps are handled as one run, and so are pieces of equal length.
"""

from __future__ import annotations

import json
import os
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.word_parts import visible_parts
from starload.operators.lookup import small_side
from starload.sources.snapshot import materialize

CAPACITY = 4096
END_ID = 1
BATCH = 64  # documents tokenised at once
KNOWN_WORDS, LONG_WORD = 1_000_000, 40  # words remembered by a Python process, and their longest
BETWEEN = "\x01"  # stands between words that are tokenised together

PIECES = "doc_id long, piece int, start long, length int, ids binary, part int, nth long"
PLACED = "doc_id long, piece int, start long, length int, ids binary, sequence_id long, offset int"


@lru_cache(maxsize=2)
def _tokenizer(definition: str):
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return Tokenizer.from_str(definition)


class WordEncoder:
    """IDs of texts as little-endian 32-bit integers, for a tokenizer that drops white space
    and never joins what stands on both sides of a space: each word is encoded once. If it keeps
    letters apart from punctuation too, so is each of the two. Texts that hold the name of a
    special token are split at spaces only."""

    def __init__(self, definition: str):
        self.tokenizer, self.known = _tokenizer(definition), {"": b""}
        self.special = [t["content"] for t in json.loads(definition)["added_tokens"]]
        cut = self.tokenizer.pre_tokenizer
        self.by_part = bool(cut) and all([part for part, _ in cut.pre_tokenize_str(f"ab{p}cd")] == ["ab", *p.strip(), "cd"]
                                         for p in "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~\t\n\v\f\r")
        between = self._encode([BETWEEN])[0]
        word_by_word = np.array_equal(self._encode([f"a {BETWEEN} a  b"])[0], np.concatenate(self._encode(["a", BETWEEN, "a", "b"])))
        self.between = int(between[0]) if len(between) == 1 and word_by_word else None

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        together = [w for w in words if BETWEEN not in w]
        ids = self._encode([f" {BETWEEN} ".join(together)])[0]
        at = np.flatnonzero(ids == self.between)
        data, ends = ids.tobytes(), [*(4 * at).tolist(), 4 * len(ids)]
        self.known.update(zip(together, (data[a:b] for a, b in zip([0, *(4 * at + 4).tolist()], ends, strict=True)), strict=True))
        alone = [w for w in words if BETWEEN in w]
        self.known.update(zip(alone, (i.tobytes() for i in self._encode(alone)), strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        if self.between is None:
            return [ids.tobytes() for ids in self._encode(texts)]
        if len(self.known) > KNOWN_WORDS:
            self.known = {"": b""}
        words = [visible_parts(t) if self.by_part and not any(name in t for name in self.special) else t.split(" ") for t in texts]
        new = list(set(chain.from_iterable(words)).difference(self.known))
        if new:
            self._learn(new)
        out = [b"".join(map(self.known.__getitem__, w)) for w in words]
        for word in new:
            if len(word) > LONG_WORD:
                del self.known[word]
        return out


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    """The process's encoder: later tasks know the words of earlier ones."""
    return WordEncoder(definition)


def cut(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """The pieces of all documents, each with its number among the pieces of its length that
    the same task made (``part``, ``nth``)."""
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    names = [f.split()[0] for f in PIECES.split(", ")]

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, end = _encoder(shared.value), TaskContext.get().partitionId(), np.array([end_id], "<u4").tobytes()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for first in range(0, batch.num_rows, BATCH):
                some = batch.slice(first, BATCH).to_pydict()
                rows = []
                for doc_id, data in zip(some["doc_id"], encoder.encode([t or "" for t in some["text"]]), strict=True):
                    data += end
                    for piece, begin in enumerate(range(0, len(data), 4 * capacity)):
                        ids = data[begin:begin + 4 * capacity]
                        length = len(ids) // 4
                        rows.append((doc_id, piece, begin // 4, length, ids, part, int(seen[length])))
                        seen[length] += 1
                kinds = pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.int32(), pa.int64()
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, PIECES)


def layout(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Where the pieces of each length go: rows (length, first, sequence, each, offset), by
    length and first. Pieces of a length from number ``first`` on fill the sequences from
    ``sequence`` on, ``each`` to a sequence, side by side from ``offset``."""
    rows: list[tuple[int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap: runs of (first sequence, sequences)
    open_gaps: list[int] = []  # in rising order
    placed, sequences = dict.fromkeys(counts, 0), 0

    def leave(gap: int, first: int, n: int) -> None:
        if gap and n:
            if gap not in gaps:
                gaps[gap] = []
                insort(open_gaps, gap)
            gaps[gap].append((first, n))

    def put(length: int, n: int, sequence: int, each: int, offset: int) -> None:
        rows.append((length, placed[length], sequence, each, offset))
        placed[length] += n

    left = {s: n for s, n in sorted(counts.items()) if 3 * s > capacity and n}
    lengths = list(left)
    while lengths:
        longest = lengths[-1]
        at = bisect_right(lengths, capacity - longest) - 1
        if at == len(lengths) - 1 and left[longest] == 1:  # it can't be its own partner
            at -= 1
        partner = lengths[at] if at >= 0 else None
        n = left[longest] if partner is None else left[longest] // 2 if partner == longest else min(left[longest], left[partner])
        put(longest, n, sequences, 1, 0)
        left[longest] -= n
        if partner is not None:
            put(partner, n, sequences, 1, longest)
            left[partner] -= n
        leave(capacity - longest - (partner or 0), sequences, n)
        sequences += n
        lengths = [s for s in lengths if left[s]] if not left[longest] or not left.get(partner, 1) else lengths

    for length in sorted((s for s in counts if 3 * s <= capacity), reverse=True):
        while n := counts[length] - placed[length]:
            at = bisect_left(open_gaps, length)
            if at == len(open_gaps):
                new = -(-n // (capacity // length))
                leave(capacity, sequences, new)
                sequences += new
                at = len(open_gaps) - 1
            gap = open_gaps[at]
            first, wide = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap], open_gaps[at]
            each = gap // length
            full = min(wide, n // each)
            rest = n - full * each if full < wide else 0
            put(length, full * each + rest, first, each, capacity - gap)
            leave(gap - each * length, first, full)
            leave(gap - rest * length, first + full, 1 if rest else 0)
            leave(gap, first + full + (rest > 0), wide - full - (rest > 0))
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of at most ``capacity`` tokens.

    One row per piece: doc_id, piece (from 0), start (the document's tokens before it),
    length, ids (little-endian unsigned 32-bit integers), sequence_id and offset, its place
    in the sequence. Each document ends with ``end_id``. Pieces fill a sequence from 0
    without gaps. A null text counts as empty and holds only the end ID; rows that repeat a
    doc_id, or have none, are documents of their own; an empty table gives an empty result;
    other columns are ignored.
    """
    pieces = materialize(cut(docs, tokenizer_file, capacity, end_id), "pieces")
    made = materialize(pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n")), "lengths")
    total = made.groupBy("length").agg(F.sum("n").alias("n")).collect()  # ``capacity`` rows at most
    plan = docs.sparkSession.sparkContext.broadcast(layout({r["length"]: r["n"] for r in total}, capacity))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = made.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = plan.value
        begins = {int(s): (int(a), int(b)) for s, a, b in zip(*_runs(rows[:, 0]), strict=True)}
        for batch in batches:
            length, number = batch["length"].to_numpy(), batch["number"].to_numpy()
            row = np.zeros(len(length), np.int64)
            for one in np.unique(length):
                some, (a, b) = np.flatnonzero(length == one), begins[int(one)]
                row[some] = a + np.searchsorted(rows[a:b, 1], number[some], side="right") - 1
            _, first, sequence, each, offset = rows[row].T
            nth = number - first
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("doc_id", "piece", "start", "length", "ids")), pa.array(sequence + nth // each),
                 pa.array((offset + nth % each * length).astype(np.int32))], names=[f.split()[0] for f in PLACED.split(", ")])

    numbered = pieces.join(small_side(before), ["part", "length"])
    return numbered.select("doc_id", "piece", "start", "length", "ids", (F.col("before") + F.col("nth")).alias("number")).mapInArrow(place, PLACED)


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(value, begin, end) of the runs of equal values in a sorted array."""
    value, begin = np.unique(values, return_index=True)
    return value, begin, np.append(begin[1:], len(values))


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences: sequence_id, ids (all tokens in order) and ends (of its pieces)."""
    piece = F.struct("offset", "length", "ids")
    held = packed.groupBy("sequence_id").agg(F.array_sort(F.collect_list(piece)).alias("held"))
    joined = F.aggregate("held", F.lit(b"").cast("binary"), lambda ids, p: F.concat(ids, p["ids"]))
    return held.select("sequence_id", joined.alias("ids"), F.transform("held", lambda p: p["offset"] + p["length"]).alias("ends"))
