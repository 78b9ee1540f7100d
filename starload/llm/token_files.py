"""Token-ID files: every document tokenised, compressed alone and indexed.

A token folder holds two Parquet tables, so any store that Spark writes to will do
and a lost task is simply written again:

* ``dictionary``: one row with a zstandard dictionary trained on serialised ID arrays
  and its SHA-256;
* ``blocks``: runs of consecutive documents. ``frames`` holds one small compressed
  frame per document, ``ends`` the end offset of each frame, ``lengths`` the number of
  IDs of each document, and ``dictionary_sha256`` the dictionary that opens them. One
  short document is read by slicing its own frame; the rest of the block stays packed.

``part`` and ``ids_before`` place a block: ID totals of the parts before it plus the
IDs of earlier blocks of its part give the position of each document in the whole
stream.
"""

from __future__ import annotations

import hashlib
import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.llm.sampling import hashed_sample
from starload.llm.word_parts import spaced_parts
from starload.llm.words import frugal

END_ID = 0
BLOCK_BYTES = 1 << 20  # compressed bytes after which a block is closed
BATCH = 64  # documents tokenised at once
KNOWN_WORDS, LONG_WORD = 1_000_000, 40  # words remembered by a Python process, and their longest
DICTIONARY_BYTES = 1 << 16
LEVEL = 3
# The dictionary is trained on about this many documents, of at most so many characters
# each. It only affects the size of the files.
SAMPLE_DOCUMENTS, SAMPLE_CHARS = 2_000, 4_000

BLOCKS = ("part int, ids_before long, doc_ids array<long>, lengths array<long>, ends array<long>, "
          "frames binary, n_ids long, dictionary_sha256 string")


@lru_cache(maxsize=2)
def _tokenizer(definition: str):
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return Tokenizer.from_str(definition)


def _id_type(definition: str) -> str:
    return "<u2" if _tokenizer(definition).get_vocab_size() <= 1 << 16 else "<u4"


def _encoded(texts: list[str], definition: str, kind: str) -> list[bytes]:
    return [np.array(e.ids, dtype=kind).tobytes() for e in _tokenizer(definition).encode_batch_fast(texts, add_special_tokens=False)]


class WordIds:
    """Serialised IDs of the words met so far.

    A byte-level tokenizer that splits by its standard pattern never joins a word to the space
    after it or to the punctuation around it, so each is encoded once, with the space before it.
    Texts that hold the name of a special token are encoded whole.
    """

    def __init__(self, definition: str):
        settings = json.loads(definition)
        splits = settings["pre_tokenizer"] or {}
        self.definition, self.kind = definition, _id_type(definition)
        self.special = [t["content"] for t in settings["added_tokens"]]
        self.line_end = _encoded(["\n"], definition, self.kind)[0]
        self.by_word = bool(splits.get("type") == "ByteLevel" and splits.get("use_regex") and not splits.get("add_prefix_space")
                            and not settings["normalizer"] and len(self.line_end) == np.dtype(self.kind).itemsize)
        self.known: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        """Words are encoded as the lines of one text, white space alone."""
        lines, spaces = [w for w in words if not w.isspace()], [w for w in words if w.isspace()]
        data = _encoded(["\n".join(lines)], self.definition, self.kind)[0]
        size = len(self.line_end)
        ends = size * np.flatnonzero(np.frombuffer(data, self.kind) == np.frombuffer(self.line_end, self.kind)[0])
        begins = [0, *(ends + size).tolist()]
        if lines:
            self.known.update(zip(lines, map(data.__getitem__, map(slice, begins, [*ends.tolist(), len(data)])), strict=True))
        self.known.update(zip(spaces, _encoded(spaces, self.definition, self.kind), strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        whole = [not self.by_word or any(name in t for name in self.special) for t in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        words = [spaced_parts(t) for t, w in zip(texts, whole, strict=True) if not w]
        new = list(set(chain.from_iterable(words)).difference(self.known))
        if new:
            self._learn(new)
        by_word = (b"".join(map(self.known.__getitem__, w)) for w in words)
        at_once = iter(_encoded([t for t, w in zip(texts, whole, strict=True) if w], self.definition, self.kind))
        out = [next(at_once if w else by_word) for w in whole]
        for word in new:
            if len(word) > LONG_WORD:
                del self.known[word]
        return out


@lru_cache(maxsize=2)
def _known_words(definition: str) -> WordIds:
    return WordIds(definition)


def _serialised(texts: list[str | None], definition: str, kind: str) -> list[bytes]:
    """The ID array of every text, end ID included."""
    end = np.array([END_ID], dtype=kind).tobytes()
    return [ids + end for ids in _known_words(definition).encode([t or "" for t in texts])]


def train_dictionary(docs: DataFrame, definition: str) -> bytes:
    """A shared dictionary from a bounded sample; raw sample IDs if it is too small to train on."""
    sample = hashed_sample(docs, SAMPLE_DOCUMENTS).select(F.substring("text", 1, SAMPLE_CHARS).alias("text")).collect()
    ids = _serialised([r["text"] for r in sample], definition, _id_type(definition))
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, ids).as_bytes()
    except zstandard.ZstdError:
        return b"".join(ids)[-DICTIONARY_BYTES:]


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if len(data) >= 8 else None


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str,
                      order_by: list[str | Column] | None = None, special_tokens: bool = True) -> None:
    """Tokenise ``docs`` (doc_id, text) into a new token folder ``path``.

    Documents follow ``order_by`` (by default ascending doc_id). The name of a special token
    in a text becomes that token, or ordinary text without ``special_tokens``. A null text counts as
    empty and holds only the end ID; repeated IDs are kept as separate documents; an
    empty table gives a folder without blocks; other columns are ignored.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    if not special_tokens:
        definition = json.dumps(json.loads(definition) | {"added_tokens": []})
    shared = spark.sparkContext.broadcast(definition)
    data = train_dictionary(docs, shared.value)
    digest = hashlib.sha256(data).hexdigest()
    kind = _id_type(shared.value)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dictionary = _dictionary(data)
        if dictionary:
            dictionary.precompute_compress(level=LEVEL)  # else every document would digest it anew
        compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary)
        part, before, width = TaskContext.get().partitionId(), 0, np.dtype(kind).itemsize
        ids, lengths, ends, frames = [], [], [], bytearray()

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([before], pa.int64()), pa.array([ids], pa.list_(pa.int64())),
                 pa.array([lengths], pa.list_(pa.int64())), pa.array([ends], pa.list_(pa.int64())),
                 pa.array([bytes(frames)], pa.binary()), pa.array([sum(lengths)], pa.int64()), pa.array([digest])],
                names=[f.split()[0] for f in BLOCKS.split(", ")])

        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                some = batch.slice(at, BATCH).to_pydict()
                for doc_id, tokens in zip(some["doc_id"], _serialised(some["text"], shared.value, kind), strict=True):
                    frames += compressor.compress(tokens)
                    ids.append(doc_id)
                    lengths.append(len(tokens) // width)
                    ends.append(len(frames))
                    if len(frames) >= BLOCK_BYTES:
                        yield block()
                        before += sum(lengths)
                        ids, lengths, ends, frames = [], [], [], bytearray()
        if ids:
            yield block()

    order = order_by or [F.col("doc_id").asc_nulls_first()]
    ordered = docs.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
    ordered.mapInArrow(frugal(pack), BLOCKS).write.parquet(f"{path}/blocks")
    spark.createDataFrame([(digest, data, kind)], "sha256 string, data binary, id_type string").coalesce(1) \
        .write.parquet(f"{path}/dictionary")


def read_token_files(spark: SparkSession, path: str, doc_id: int | None = None) -> DataFrame:
    """Documents of a token folder in stored order of ``start``: doc_id, start (IDs of all
    documents before it), n_tokens (end ID included) and ids_crc32 (CRC-32 of the IDs as
    little-endian 32-bit integers). With ``doc_id``, only that document's frame is opened."""
    dictionary = spark.read.parquet(f"{path}/dictionary").first()
    sha256, data, kind = dictionary["sha256"], bytes(dictionary["data"]), dictionary["id_type"]
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    totals = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))  # one row per writing task
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start"))
    if doc_id is not None:
        blocks = blocks.where(F.array_contains("doc_ids", F.lit(doc_id)))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor(dict_data=_dictionary(data))
        for batch in batches:
            for row in batch.to_pylist():
                if row["dictionary_sha256"] != sha256:
                    raise ValueError(f"block needs dictionary {row['dictionary_sha256']}, the folder has {sha256}")
                start, begin, frames, out = row["part_start"] + row["ids_before"], 0, memoryview(row["frames"]), []
                for one, n, end in zip(row["doc_ids"], row["lengths"], row["ends"], strict=True):
                    if doc_id is None or one == doc_id:
                        ids = np.frombuffer(decompressor.decompress(frames[begin:end]), dtype=kind)
                        out.append((one, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    start, begin = start + n, end
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in zip(*out, strict=True)] if out else [pa.array([], pa.int64())] * 4,
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return (blocks.join(F.broadcast(offsets), "part")
            .select("part_start", "ids_before", "doc_ids", "lengths", "ends", "frames", "dictionary_sha256")
            .mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids_crc32 long"))
