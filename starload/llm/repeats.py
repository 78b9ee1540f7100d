"""Removing repeated passages: later copies go, the first one stays.

A byte is removed if a string of 50 bytes that covers it also occurs in a document with
a smaller ID. In terms of the corpus's suffix order: suffixes with equal first 50 bytes
are neighbours, and one has an earlier match if a smaller document is among them. Only
suffixes near text that two documents share are ever looked at:

1. *Anchors*: of the 20-byte strings in any 50 bytes, those with the smallest hash. Equal
   strings of 50 bytes have equal anchors, and only one byte in 16 starts one.
2. The surroundings of each anchor hold all 50-byte strings that it stands for.
   Surroundings that an earlier document has as well are removed whole.
3. Where documents share an anchor with several different surroundings (the edges of
   repeated passages), the 50-byte strings of the first document with each of them are
   compared one by one.

Only hashes and positions are shuffled for this. Every anchor is shuffled once, and equal
ones are compared where they meet; shuffle files are deleted as soon as the places found
are written, so the disk never holds more than one such step.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.words import chunks, mix
from starload.sources.snapshot import materialize

LENGTH, ANCHOR = 50, 20  # shorter anchors are common phrases, longer ones more numerous
REACH = LENGTH - ANCHOR  # bytes on either side of an anchor that its strings can cover
ROWS_AT_ONCE = 20_000
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

ANCHORS = "doc long, anchor long, around long, at int"
STRINGS = "doc long, string long, at int"
RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def _longer(h: np.ndarray, other: np.ndarray, apart: int) -> np.ndarray:
    """Hashes of the strings made of one hashed by ``h`` and one ``apart`` bytes on."""
    n = min(len(h), len(other) - apart)
    return mix(h[:n] * np.uint64(0x9E3779B97F4A7C15) + other[apart:apart + n]) if n > 0 else h[:0]


def string_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the 20 and of the 50 bytes from each position on."""
    two = _longer(data.astype(np.uint64) + np.uint64(1), data.astype(np.uint64) + np.uint64(1), 1)
    eight = _longer(four := _longer(two, two, 2), four, 4)
    sixteen = _longer(eight, eight, 8)
    return _longer(sixteen, four, 16), _longer(_longer(sixteen, sixteen, 16), _longer(sixteen, two, 16), 32)


def _sliding(h: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    step = 1
    while 2 * step <= width:
        h, step = pick(h[:-step], h[step:]), 2 * step
    return pick(h[:len(h) - (width - step)], h[width - step:]) if width > step else h


def anchors(short: np.ndarray) -> np.ndarray:
    """Positions of the anchors of a text, given the hashes of its 20-byte strings."""
    if len(short) <= REACH:
        return np.zeros(0, np.int64)
    smallest = np.pad(_sliding(short, REACH + 1, np.minimum), REACH)
    return np.flatnonzero(_sliding(smallest, REACH + 1, np.maximum) == short)


def _hashed(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(row, hashes of its 20-byte strings, hashes of its 50-byte strings) of every text."""
    for first, last, data, offsets in chunks(column):
        short, fifty = string_hashes(data)
        for row in range(first, last):
            begin, end = offsets[row - first], offsets[row - first + 1]
            yield row, short[begin:max(begin, end - ANCHOR + 1)], fifty[begin:max(begin, end - LENGTH + 1)]


def _tables(rows: Iterator[tuple[np.ndarray, ...]], schema: str) -> Iterator[pa.RecordBatch]:
    """Columns of many short pieces, joined to batches of a useful size."""
    names = [f.split()[0] for f in schema.split(", ")]
    kept, n = [], 0

    def batch() -> pa.RecordBatch:
        columns = [np.concatenate(c) for c in zip(*kept, strict=True)]
        return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64) if c.dtype == np.uint64 else c) for c in columns], names=names)

    for row in rows:
        kept.append(row)
        n += len(row[0])
        if n >= ROWS_AT_ONCE:
            yield batch()
            kept, n = [], 0
    if kept:
        yield batch()


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for row, short, fifty in _hashed(batch["text"]):
                at = anchors(short)
                if len(at):
                    # The 50-byte strings at both ends cover the surroundings between them.
                    begin, last = np.maximum(at - REACH, 0), np.minimum(at, len(fifty) - 1)
                    shape = ((at - begin) * LENGTH + at - last).astype(np.uint64)
                    yield np.full(len(at), ids[row]), short[at], mix(mix(fifty[begin] + shape) + fifty[last]), at.astype(np.int32)

    return _tables(rows(), ANCHORS)


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            ids, edges = batch["doc_id"].to_numpy(zero_copy_only=False), batch["edges"]
            for row, short, fifty in _hashed(batch["text"]):
                if not len(fifty):
                    continue
                # Of the strings around an anchor, only those that have it as theirs.
                edge = edges[row].values.to_numpy()
                anchored = short[edge[edge < len(short)]]
                at = np.flatnonzero(np.isin(_sliding(short, REACH + 1, np.minimum), anchored))
                yield np.full(len(at), ids[row]), fifty[at], at.astype(np.int32)

    return _tables(rows(), STRINGS)


def _texts(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    for first, last, data, offsets in chunks(column):
        for row in range(first, last):
            yield row, data[offsets[row - first]:offsets[row - first + 1]]


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, spans, out = batch["doc_id"].to_pylist(), batch["spans"], []
        for row, data in _texts(batch["text"]):
            change = np.zeros(len(data) + 1, np.int64)
            if spans[row].is_valid:
                for edge, step in (("begin", 1), ("end", -1)):
                    np.add.at(change, np.minimum(spans[row].values.field(edge).to_numpy(), len(data)), step)
            gone = np.cumsum(change)[:-1] > 0
            runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            out.append((ids[row], len(data), int(gone.sum()), runs, hashlib.sha256(data[~gone].tobytes()).hexdigest()))
        columns = list(zip(*out, strict=True)) or [()] * 5
        kinds = [pa.int64()] * 4 + [pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
                                         names=[f.split()[0] for f in RESULT.split(", ")])


def _written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written and read back; the shuffle files it took are deleted at once."""
    conf = df.sparkSession.conf
    before = conf.get(CLEAN_UP)
    conf.set(CLEAN_UP, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(CLEAN_UP, before)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc, begin, end) of byte ranges that earlier documents hold; ranges may overlap."""
    docs = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    kind = Window.partitionBy("anchor", "around").orderBy("doc", "at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    anchor = Window.partitionBy("anchor")
    found = docs.mapInArrow(_anchor_rows, ANCHORS).repartition("anchor")
    compared = found.withColumns({"first": F.first("doc").over(kind), "nth": F.row_number().over(kind)}).withColumns({
        "kinds": F.count(F.when(F.col("nth") == 1, 1)).over(anchor), "low": F.min("doc").over(anchor), "high": F.max("doc").over(anchor)})
    places = _written(compared.where("doc > first or (nth = 1 and kinds > 1 and low < high)").select(
        "doc", "at", F.expr("doc > first").alias("copied")), "places")
    copied = places.where("copied").select("doc", F.greatest(F.col("at") - REACH, F.lit(0)).alias("begin"), (F.col("at") + LENGTH).alias("end"))

    edges = places.where("not copied").repartition("doc").groupBy(F.col("doc").alias("doc_id")).agg(F.collect_list("at").alias("edges"))
    strings = docs.join(edges, "doc_id").select("doc_id", "text", "edges").mapInArrow(_strings, STRINGS).repartition("string")
    earliest = F.min("doc").over(Window.partitionBy("string"))
    matched = _written(strings.withColumn("low", earliest).where("doc > low").select(
        "doc", F.col("at").alias("begin"), (F.col("at") + LENGTH).alias("end")), "matched")
    return copied.unionByName(matched)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and kept_sha256 (of the
    bytes left) for every document of ``docs`` (doc_id, text).

    Texts count as UTF-8; null texts are empty. Rows with a null doc_id are returned
    untouched. Rows that share a doc_id count as one document when looking for earlier
    ones, and lose the ranges found for any of them as far as their text reaches. An
    empty table gives an empty result; other columns are ignored.
    """
    spans = repeated_spans(docs).repartition("doc").groupBy(F.col("doc").alias("_doc")).agg(F.collect_set(F.struct("begin", "end")).alias("spans"))
    marked = docs.select("doc_id", "text").join(spans, F.col("doc_id") == F.col("_doc"), "left")
    return marked.select("doc_id", "text", "spans").mapInArrow(_remove, RESULT)
