"""Toxicity scores that see through disguised words.

Writers hide insults by look-alike characters ("1d10t"), spacing ("i d i o t") and
repetition ("idiooot"). Such places are treated as a noisy channel: the possible
readings form a character lattice, and Viterbi decoding picks the likeliest under a
character language model counted over all documents. The restored text is then scored
by words that mark toxic texts in a labelled sample.

Suspicious places are found with numpy over whole texts; only they are decoded.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from starload.llm.sampling import hashed_sample
from starload.llm.words import LOWER_ASCII, PUNCTUATION, chunks, frugal, word_hashes
from starload.sources.snapshot import materialize

# Look-alike characters and the letters they stand for.
LOOKS_LIKE = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
SAMPLE_ROWS = 20_000  # the classifier is fitted on about this many labelled rows
LEXICON = 5_000
MIN_TOXIC, MIN_LIFT, MIN_Z = 5, 4.0, 5.0  # a marking word: so often, so much likelier, so surely
RARE_PUNCTUATION = -8.0  # log-probability that a symbol other than "!" ends a word without being a letter
REMEMBERED = 200  # readings of tokens up to this length are kept for their next occurrence
SETTLE = 64  # characters after which a decoder sets aside what all its readings agree on

# Character classes of the language model: 0 no letter, 1 to 26 the letters, 27 other characters.
CLASSES = 28
_CLASS = np.zeros(256, np.int64)
_CLASS[97:123] = np.arange(1, 27)
_CLASS[128:] = 27
_LETTER = (_CLASS > 0) & (_CLASS < 27)
_DIGIT = np.isin(np.arange(256), [ord(c) for c in LOOKS_LIKE if c.isdigit()])
_LIKE = np.isin(np.arange(256), [ord(c) for c in LOOKS_LIKE])
_SYMBOL = _LIKE & ~_DIGIT
_GAP = np.isin(np.arange(256), [ord(c) for c in " .-_*"])


class Model(NamedTuple):
    """Log-probability of each character after three others; marking words and their weights."""
    language: np.ndarray
    words: np.ndarray
    weights: np.ndarray
    slope: float
    offset: float


def count_characters(docs: DataFrame) -> np.ndarray:
    """Log-probabilities of the character language model from every text of ``docs``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES**4, np.int64)
        for batch in batches:
            for _, _, data, _ in chunks(batch["text"]):
                c = _CLASS[LOWER_ASCII[data]]
                if len(c) > 3:
                    grams = ((c[:-3] * CLASSES + c[1:-2]) * CLASSES + c[2:-1]) * CLASSES + c[3:]
                    total += np.bincount(grams, minlength=len(total))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["gram", "n"])

    counts = np.zeros(CLASSES**4)
    rows = docs.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    table = rows.toArrow()  # at most CLASSES ** 4 rows
    counts[table["gram"].to_numpy()] = table["n"].to_numpy()
    counts = counts.reshape([CLASSES] * 4)
    chance = np.full(CLASSES, 1 / CLASSES)
    for order in range(4):  # each order leans on the shorter one
        seen = counts.sum(axis=tuple(range(3 - order)))
        chance = (seen + 5 * chance) / (seen.sum(axis=-1, keepdims=True) + 5)
    return np.log(chance).astype(np.float32)


def decode(token: str, language: np.ndarray) -> str:
    """The likeliest reading of a lower-case token; a tab marks a gap between its characters.

    Symbols behind the last letter may also be punctuation, which is read as a space. Time
    grows with the token's length only, so tokens of any length are read whole.
    """
    tail = len(token.rstrip("\t" + "".join(LOOKS_LIKE)))
    arcs: list[list[tuple[str, float]]] = []
    i = 0
    while i < len(token):
        run = i
        while run < len(token) and token[run] == token[i]:
            run += 1
        letters = LOOKS_LIKE.get(token[i], token[i])
        if token[i] == "\t":
            arcs.append([("", 0.0), (" ", -4.0)])
        elif run - i == 1:
            arcs.append([(x, 0.0) for x in letters])
        else:  # a run may stand for one letter or two
            arcs.append([(x * n, 0.0 if n == min(2, run - i) or run - i > 2 else -3.0) for x in letters for n in (1, 2)])
        if i >= tail and token[i] in LOOKS_LIKE and not token[i].isdigit():
            arcs[-1].append((" ", 0.0 if token[i] == "!" else RARE_PUNCTUATION))
        i = run
    kind = lambda c: _CLASS[ord(c)] if ord(c) < 128 else 27
    states: dict[tuple[int, int, int], tuple[float, str]] = {(0, 0, 0): (0.0, "")}
    settled = []
    for step, options in enumerate([*arcs, [(" ", 0.0)]], 1):
        after: dict[tuple[int, int, int], tuple[float, str]] = {}
        for (a, b, c), (score, text) in states.items():
            for letters, cost in options:
                x, y, z, now = a, b, c, score + cost
                for letter in letters:
                    k = kind(letter)
                    if k == z == 0 and (x or y):  # still the gap that ended the word
                        continue
                    now += float(language[x, y, z, k])
                    x, y, z = y, z, k
                if (x, y, z) not in after or after[x, y, z][0] < now:
                    after[x, y, z] = (now, text + letters)
        states = after
        if step % SETTLE == 0:
            agreed = commonprefix([text for _, text in states.values()])
            settled.append(agreed)
            states = {last: (score, text[len(agreed):]) for last, (score, text) in states.items()}
    return ("".join(settled) + max(states.values())[1]).strip()


def _tokens(part: np.ndarray, edge: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begins and ends of the runs of letters and look-alikes within one text."""
    begins = part.copy()
    begins[1:] &= ~part[:-1] | edge[1:-1]
    ends = part.copy()
    ends[:-1] &= ~part[1:] | edge[1:-1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def doubtful(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, str]]:
    """(text's index, token for ``decode``) of every token with a symbol that follows a
    letter or another symbol: a disguised letter ("a$$") or just punctuation ("yes!")."""
    if len(data) < 3:
        return
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    symbol = np.flatnonzero(_SYMBOL[data[1:]] & (_LETTER | _SYMBOL)[data[:-1]] & ~edge[1:-1]) + 1
    begins, ends = _tokens(_LETTER[data] | _LIKE[data], edge)
    wanted = np.unique(np.searchsorted(begins, symbol, side="right") - 1)
    wanted = wanted[ends[wanted] - begins[wanted] > 2]
    texts = np.searchsorted(offsets, begins[wanted], side="right") - 1
    for text, begin, end in zip(texts, begins[wanted], ends[wanted], strict=True):
        yield int(text), data[begin:end].tobytes().decode("ascii")


def disguised(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, str]]:
    """(text's index, token for ``decode``) of every suspicious place in lower-case bytes."""
    if len(data) < 3:
        return
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    letter, part = _LETTER[data], _LETTER[data] | _LIKE[data]
    odd = np.zeros(len(data), bool)
    joined = ~edge[1:-1]  # a byte and its successor belong to one text
    odd[:-1] |= _LIKE[data[:-1]] & letter[1:] & joined
    odd[1:] |= _DIGIT[data[1:]] & letter[:-1] & joined
    odd[2:] |= letter[2:] & (data[2:] == data[1:-1]) & (data[2:] == data[:-2]) & joined[1:] & joined[:-1]
    begins, ends = _tokens(part, edge)
    length = ends - begins
    total = np.concatenate([[0], np.cumsum(odd)])
    wanted = np.flatnonzero((total[ends] > total[begins]) & (length > 2))
    texts = np.searchsorted(offsets, begins, side="right") - 1
    for i in wanted:
        yield int(texts[i]), data[begins[i]:ends[i]].tobytes().decode("ascii")
    # Spaced words: single characters that are one gap apart, three or more in a row.
    next_to = np.zeros(len(begins), bool)
    if len(begins) > 2:
        next_to[:-1] = ((length[:-1] == 1) & (length[1:] == 1) & (begins[1:] == ends[:-1] + 1)
                        & _GAP[data[ends[:-1].clip(max=len(data) - 1)]] & (texts[1:] == texts[:-1]))
        change = np.flatnonzero(np.diff(np.concatenate([[False], next_to, [False]]).astype(np.int8)))
        for first, last in zip(change[::2], change[1::2], strict=True):
            if last - first >= 2:
                yield int(texts[first]), "\t".join(chr(data[begins[i]]) for i in range(first, last + 1))


def restored_words(texts: pa.Array, language: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, last row, word hashes, row of each word) of runs of texts, with the
    words of decoded places added to the words as written."""
    read = _reader(language.tobytes())
    for first, last, data, offsets in chunks(texts):
        words, at = word_hashes(data, offsets, PUNCTUATION)
        rows = np.repeat(np.arange(len(at) - 1), np.diff(at))
        lower = LOWER_ASCII[data]
        found = [(row, word) for row, token in chain(disguised(lower, offsets), doubtful(lower, offsets)) for word in read(token).split()]
        if found:
            more, _ = word_hashes(*next(chunks(pa.array([" ".join(w for _, w in found)])))[2:], PUNCTUATION)
            words, rows = np.concatenate([words, more]), np.concatenate([rows, [row for row, _ in found]])
        yield first, last, words, rows


@lru_cache(maxsize=1)
def _reader(language: bytes):
    table = np.frombuffer(language, np.float32).reshape([CLASSES] * 4)
    remembered = lru_cache(maxsize=200_000)(lambda token: decode(token, table))
    return lambda token: remembered(token) if len(token) <= REMEMBERED else decode(token, table)


def _evidence(model: Model, texts: pa.Array) -> np.ndarray:
    """Sum of the weights of the distinct marking words of each text."""
    total = np.zeros(len(texts))
    if len(model.words):
        for first, last, words, rows in restored_words(texts, model.language):
            at = np.minimum(np.searchsorted(model.words, words), len(model.words) - 1)
            hit = np.flatnonzero(model.words[at] == words)
            pairs = np.unique(rows[hit] * len(model.words) + at[hit])
            total[first:last] += np.bincount(pairs // len(model.words), model.weights[pairs % len(model.words)], last - first)
    return np.minimum(total, 30.0)


def fit(labelled: DataFrame, language: np.ndarray) -> Model:
    """Fit the word weights on ``labelled`` (doc_id, text, toxic), using about
    ``SAMPLE_ROWS`` rows, chosen by a hash of doc_id. Rows without a label are ignored."""
    spark = labelled.sparkSession
    shared = spark.sparkContext.broadcast(language)
    known = labelled.where("toxic in (0, 1)").select("doc_id", "text", F.col("toxic").cast("int").alias("toxic"))
    sample = materialize(hashed_sample(known, SAMPLE_ROWS).repartition(spark.sparkContext.defaultParallelism), "toxic-sample")

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["toxic"].to_numpy()
            for first, last, words, rows in restored_words(batch["text"], shared.value):
                order = np.lexsort((words, rows))
                words, rows = words[order], rows[order]
                new = np.ones(len(words), bool)
                new[1:] = (words[1:] != words[:-1]) | (rows[1:] != rows[:-1])
                yield pa.RecordBatch.from_arrays([pa.array(words[new].view(np.int64)), pa.array(labels[first:last][rows[new]])],
                                                 names=["word", "toxic"])

    n = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = n.get(1, 0), n.get(0, 0)
    p1 = (F.col("n1") + 0.5) / (toxic + 1)
    p0 = (F.col("n0") + 0.5) / (clean + 1)
    surely = (p1 - p0) / F.sqrt(p1 * (1 - p1 / 2) / (toxic + 1) + p0 / (clean + 1))
    counts = (sample.mapInArrow(frugal(spell, _reader), "word long, toxic int").groupBy("word")
              .agg(F.sum("toxic").alias("n1"), F.sum(1 - F.col("toxic")).alias("n0"))
              .where((F.col("n1") >= MIN_TOXIC) & (p1 >= MIN_LIFT * p0) & (surely >= MIN_Z))
              .select("word", F.log(p1 / p0).alias("weight")).orderBy(F.desc("weight"), "word").limit(LEXICON).collect())
    lexicon = sorted((r["word"] % 2**64, r["weight"]) for r in counts)
    model = Model(language, np.array([w for w, _ in lexicon], np.uint64), np.array([x for _, x in lexicon], float),
                  1.0, float(np.log((toxic + 0.5) / (clean + 1.5))))
    if not lexicon:
        return model
    unfitted = spark.sparkContext.broadcast(model)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_evidence(unfitted.value, batch["text"])), batch["toxic"]],
                                             names=["evidence", "toxic"])

    table = sample.mapInArrow(frugal(weigh, _reader), "evidence double, toxic int").toArrow()
    x, y = table["evidence"].to_numpy(), table["toxic"].to_numpy()
    x = np.stack([x, np.ones(len(x))], axis=1)
    line = np.array([0.0, model.offset])
    for _ in range(30):  # calibrate by logistic regression on the evidence
        p = 1 / (1 + np.exp(-x @ line))
        line += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (y - p) - 1e-3 * line)
    return model._replace(slope=float(line[0]), offset=float(line[1]))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` (any columns, text among them) with ``toxicity``: 0 to 1, higher is likelier.

    Only the text counts. Null and empty texts get the score of a text without marking
    words. An existing column of that name is replaced; an empty table stays empty.
    """
    docs = docs.drop("toxicity")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = StructType([*docs.schema.fields, StructField("toxicity", DoubleType())])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for batch in batches:
            value = 1 / (1 + np.exp(-(fitted.slope * _evidence(fitted, batch["text"]) + fitted.offset)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(value)], names=[*batch.schema.names, "toxicity"])

    return docs.mapInArrow(frugal(weigh, _reader), schema)


def in_held_out_fold(doc_id):
    """True for the fifth of the documents whose labels are never learnt from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Language model from all ``docs``; classifier from the labelled rows outside the
    held-out fold."""
    known = labels.where(~in_held_out_fold(F.col("doc_id"))).select("doc_id", "toxic")
    return fit(docs.select("doc_id", "text").join(known, "doc_id"), count_characters(docs))
