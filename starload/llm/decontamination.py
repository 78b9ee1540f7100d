"""Benchmark decontamination: find test items, also edited ones, inside documents.

Three-word sequences of the test items are the seeds. Every seed counts in every
document, however many others hold it, so an item is found in each of its copies. One
pass finds the seeds in every whole document and scores the surroundings of each of them
by Smith-Waterman alignment. Only places with too few of the item's words to reach the
lowest score are left out, which spares most phrases of ordinary language the alignment.

Test items are taken in blocks of bounded size, each sent to all tasks; documents are
never shuffled, so neither hot sources nor popular items gather in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starload.llm.words import PUNCTUATION, chunks, gram_hashes, word_hashes

SEED_WORDS = 3
BLOCK_ITEMS = 20_000  # test items sent to the tasks at once
BLOCK_CHARS = 20_000_000
MATCH, MISMATCH, GAP = 2, -1, -1
MIN_SCORE = 0.5  # of the score of an exact copy

FOUND = "doc_id long, item_id long, score double, start_word long, end_word long"


def align(text: np.ndarray, item: np.ndarray) -> tuple[float, int, int]:
    """Best local alignment: (share of a perfect score, first word, word after the last)."""
    steps = np.arange(len(text) + 1) * -GAP
    above, origin = np.zeros(len(text) + 1, np.int64), np.arange(len(text) + 1)
    best = (0, 0, 0)
    for word in item:
        score = np.zeros_like(above)
        score[1:] = above[:-1] + np.where(text == word, MATCH, MISMATCH)
        came = np.concatenate([[0], origin[:-1]])
        skipped = above + GAP > score
        score, came = np.where(skipped, above + GAP, score), np.where(skipped, origin, came)
        fresh = score <= 0
        score, came = np.where(fresh, 0, score), np.where(fresh, np.arange(len(score)), came)
        # A gap in the item: the best earlier cell of this row, less its distance.
        level = score + steps
        top = np.maximum.accumulate(level)
        at = np.maximum.accumulate(np.where(level == top, np.arange(len(score)), 0))
        above, origin = top - steps, came[at]
        end = int(np.argmax(above))
        if above[end] > best[0]:
            best = (int(above[end]), int(origin[end]), end)
    return best[0] / (MATCH * len(item)), best[1], best[2]


def best_place(words: np.ndarray, item: np.ndarray, begins: np.ndarray) -> tuple[float, int, int]:
    """The best alignment near any of ``begins``, the sorted places where seeds put the item's start.

    A passage that reaches ``MIN_SCORE`` has at most ``spare`` words more than the item, so
    it lies within that distance of the place of each of its seeds. Places whose reaches
    overlap are aligned as one. A reach without enough of the item's words is passed over.
    """
    spare = int(MATCH * len(item) * (1 - MIN_SCORE) / -GAP)
    best = (0.0, 0, 0)
    for near in np.split(begins, np.flatnonzero(np.diff(begins) > len(item) + 2 * spare) + 1):
        low = max(0, int(near[0]) - spare)
        part = words[low:int(near[-1]) + len(item) + spare]
        if min(np.isin(item, part).sum(), np.isin(part, item).sum()) >= MIN_SCORE * len(item):
            score, start, end = align(part, item)
            if score > best[0]:
                best = (score, low + start, low + end)
    return best


def _held(hashes: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``hashes`` of those that the sorted ``wanted`` holds, and their numbers there."""
    number = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
    places = np.flatnonzero(wanted[number] == hashes)
    return places, number[places]


def _words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(row, word hashes) of every text; case and punctuation don't count."""
    for first, last, data, offsets in chunks(pc.utf8_lower(texts)):
        words, at = word_hashes(data, offsets, PUNCTUATION)
        for row in range(first, last):
            yield row, words[at[row - first]:at[row - first + 1]]


def _blocks(items: DataFrame) -> Iterator[pa.Table]:
    """The test items in blocks that the driver and every task can hold."""
    ids, texts, size = [], [], 0
    for row in items.select("item_id", "text").where("item_id is not null").toLocalIterator():
        ids.append(row["item_id"])
        texts.append(row["text"])
        size += len(row["text"] or "")
        if len(ids) == BLOCK_ITEMS or size > BLOCK_CHARS:
            yield pa.table({"item_id": ids, "text": pa.array(texts, pa.string())})
            ids, texts, size = [], [], 0
    if ids:
        yield pa.table({"item_id": ids, "text": pa.array(texts, pa.string())})


def _find_block(docs: DataFrame, block: pa.Table) -> DataFrame | None:
    spark = docs.sparkSession
    items = [(block["item_id"][row].as_py(), words) for row, words in _words(block["text"].combine_chunks())
             if len(words) >= SEED_WORDS]
    if not items:
        return None
    grams = [gram_hashes(words, SEED_WORDS) for _, words in items]
    seeds = np.unique(np.concatenate(grams))

    pairs = []  # seed number, item's place in the list, position in the item
    for i, own in enumerate(grams):
        pairs.append(np.stack([np.searchsorted(seeds, own), np.full(len(own), i), np.arange(len(own))]))
    pairs = np.concatenate(pairs, axis=1)
    pairs = pairs[:, np.argsort(pairs[0], kind="stable")]
    first = np.searchsorted(pairs[0], np.arange(len(seeds) + 1))
    vocabulary, numbers = np.unique(np.concatenate([words for _, words in items]), return_inverse=True)
    numbers = np.split(numbers, np.cumsum([len(words) for _, words in items])[:-1])
    index = spark.sparkContext.broadcast((seeds, first, pairs[1:], items, vocabulary, numbers))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds, first, (owner, place), items, vocabulary, numbers = index.value
        for batch in batches:
            ids, out = batch["doc_id"].to_pylist(), []
            for row, words in _words(batch["text"]):
                places, seed = _held(gram_hashes(words, SEED_WORDS), seeds)
                if not len(places):
                    continue
                times = first[seed + 1] - first[seed]
                at = np.repeat(first[seed] - np.cumsum(times) + times, times) + np.arange(times.sum())
                which, begins = owner[at], np.repeat(places, times) - place[at]
                some = np.unique(which)
                present = np.zeros(len(vocabulary), np.int64)
                present[_held(words, vocabulary)[1]] = 1
                lengths = np.array([len(numbers[i]) for i in some])
                common = np.add.reduceat(present[np.concatenate([numbers[i] for i in some])], np.cumsum(lengths) - lengths)
                keep = np.isin(which, some[common >= MIN_SCORE * lengths])
                order = np.lexsort((begins[keep], which[keep]))
                which, begins = which[keep][order], begins[keep][order]
                for group in np.split(np.arange(len(which)), np.flatnonzero(np.diff(which)) + 1) if len(which) else []:
                    item_id, item = items[which[group[0]]]
                    score, start, end = best_place(words, item, begins[group])
                    if score >= MIN_SCORE:
                        out.append((ids[row], item_id, score, start, end))
            columns = list(zip(*out, strict=True)) or [()] * 5
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
                                             names=[f.split()[0] for f in FOUND.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(find, FOUND)


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document and test item that it holds, whole or edited.

    ``docs`` has doc_id and text, ``items`` has item_id and text; other columns are
    ignored. ``score`` is the alignment's share of a perfect copy's score, at least
    ``MIN_SCORE``; start_word and end_word bound the best passage, counted in words. A
    document that holds an item several times gets one row for it. Null or empty texts
    hold nothing; items of fewer than ``SEED_WORDS`` words can't be told from ordinary
    text and are never found; repeated documents or items give repeated rows.
    """
    found = [leaks for block in _blocks(items) if (leaks := _find_block(docs, block)) is not None]
    result = docs.sparkSession.createDataFrame([], FOUND)
    for leaks in found:
        result = result.unionByName(leaks)
    return result
