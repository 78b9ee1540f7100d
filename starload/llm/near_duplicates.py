"""Near duplicates: an exact Jaccard join of shingle sets by PartEnum signatures.

Two documents link when their sets of five-word shingles have a Jaccard similarity of
at least 0.8; a component holds all documents reachable by links.

* Equal sets are merged first, so exact copies cost one set.
* Sets fall into bands of similar size. Linked sets lie in the same or in neighbouring
  bands and differ in at most ``k`` shingles, a bound known for each band. The shingle
  domain is partitioned into more than ``k`` parts, so linked sets agree on at least one
  whole part: the parts' contents are the signatures. Linked sets agree on so many of
  them that each set may drop its most frequent signatures, which keeps passages common
  to many documents from raising candidates.
* In each signature's bucket, members are compared with one centre; several rounds with
  different centres merge the copies of one text. Only members that still belong to
  different components, and hold enough shingles that others have, are then compared
  with each other, so a large group of copies never becomes all of its pairs.

Before that, a sketch (the smallest hashes of each set) leaves out texts that share
next to nothing. A set that its sketch holds whole never fails that test if it has a
partner; a larger one with four fifths of the shingles in common would fail it with a
chance below 1e-13, comparable to a collision of the 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.components import connected_components
from starload.llm.words import WHITE_SPACE, chunks, frugal, gram_hashes, mix, word_hashes
from starload.sources.snapshot import materialize

SHINGLE_WORDS = 5
SKETCH, SKETCH_SHARED = 32, 6  # hashes kept, and how many of them another document must hold
PARTS_PER_DIFFERENCE = 1.3
CENTRES = (0, 0x5DEECE66D)  # for each round, the order of equally good centres
SETS_AT_ONCE = 500
PARITY_LONGS = 8  # 64-bit words of a set's parity bits

SKETCHES = "doc_id long, n_shingles long, digest long, check long, sketch array<long>"


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct shingle hashes) of every text. A text with fewer words than
    a shingle is one shingle; one without words has none."""
    for first, last, data, offsets in chunks(texts):
        words, at = word_hashes(data, offsets, WHITE_SPACE)
        grams = gram_hashes(words, SHINGLE_WORDS)
        for row in range(first, last):
            begin, end = at[row - first], at[row - first + 1]
            if end - begin >= SHINGLE_WORDS:
                yield row, np.unique(grams[begin:end - SHINGLE_WORDS + 1])
            else:
                yield row, gram_hashes(words[begin:end], end - begin) if end > begin else words[:0]


def _bands(largest: int) -> np.ndarray:
    """The largest size of each band: sizes of one band differ by a quarter at most."""
    tops, low = [], 1
    while low <= largest:
        tops.append(low * 5 // 4)
        low = tops[-1] + 1
    return np.array([*tops, low * 5 // 4])


def signatures(sets: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """(set's index, signature, band, signatures of the set in this band, how many of the
    most frequent ones it may drop) for both bands in which a set can meet a partner."""
    sizes = np.array([len(s) for s in sets])
    tops = _bands(int(sizes.max(initial=1)))
    out = []
    for i, hashes in enumerate(sets):
        band = int(np.searchsorted(tops, len(hashes)))
        for level in (band, band + 1):
            differences = 2 * int(tops[level]) // 9
            parts = int(np.ceil(PARTS_PER_DIFFERENCE * (differences + 1)))
            part = (hashes % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            part, first = np.unique(part[order], return_index=True)
            content = np.add.reduceat(mix(hashes[order]), first)
            spare = len(part) - differences - 1
            if spare < 0:  # too few parts hold anything: empty parts count as well
                every = np.zeros(parts, np.uint64)
                every[part] = content
                part, content, spare = np.arange(parts), every, 0
            content = mix(content ^ mix(part.astype(np.uint64) + np.uint64(level << 32)))
            out.append((np.full(len(part), i), content, *(np.full(len(part), x) for x in (level, len(part), spare))))
    return tuple(np.concatenate(column) for column in zip(*out, strict=True))


def parity(hashes: np.ndarray) -> np.ndarray:
    """Bits that each shingle of a set flips. Two sets differ in at least as many shingles as
    their bits differ in places, as shingles that both have flip the same bits."""
    odd = np.bincount((hashes % np.uint64(64 * PARITY_LONGS)).astype(np.int64), minlength=64 * PARITY_LONGS) & 1
    return np.packbits(odd.astype(bool)).view(np.uint64)


def _longs(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64)


def _lists(values: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, values)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(_longs(np.concatenate(values) if values else np.zeros(0, np.uint64))))


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n, one, two, low = [], [], [], []
        for _, s in shingle_sets(batch["text"]):
            n.append(len(s))
            one.append(int(_longs(np.add.reduce(mix(s), keepdims=True))[0]))
            two.append(int(_longs(np.add.reduce(mix(~s), keepdims=True))[0]))
            low.append(s[:SKETCH])
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(n, pa.int64()), pa.array(one, pa.int64()), pa.array(two, pa.int64()), _lists(low)],
                                         names=["doc_id", "n_shingles", "digest", "check", "sketch"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, SETS_AT_ONCE):
            some = batch.slice(at, SETS_AT_ONCE)
            sets = [s for _, s in shingle_sets(some["text"])]
            yield pa.RecordBatch.from_arrays([some["doc_id"], _lists(sets), _lists([parity(s) for s in sets])], names=["doc", "shingles", "parity"])


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, SETS_AT_ONCE):
            some = batch.slice(at, SETS_AT_ONCE)
            lists = some["shingles"]
            values, ends = lists.flatten().to_numpy().view(np.uint64), np.cumsum(lists.value_lengths().to_numpy())
            owner, signature, *counts = signatures(np.split(values, ends[:-1]))
            yield pa.RecordBatch.from_arrays([some["doc"].take(pa.array(owner)), pa.array(_longs(signature)),
                                              *(pa.array(c.astype(np.int32)) for c in counts)],
                                             names=["doc", "signature", "band", "parts", "spare"])


def _possible(classes: DataFrame) -> DataFrame:
    """Classes of equal sets whose sketches share enough with other classes' to have a partner."""
    low = classes.select("doc", "n_shingles", F.explode("sketch").alias("hash"))
    shared = low.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash")
    whole = F.first("n_shingles")
    # A partner has four fifths of the set at least. The largest one has all of it and a
    # quarter more, but its sketch may cut off what exceeds SKETCH.
    cut_off = F.floor(whole * F.lit(5) / 4) - SKETCH
    enough = F.when(whole <= SKETCH, F.least(F.ceil(whole * F.lit(4) / 5), whole - cut_off)).otherwise(SKETCH_SHARED)
    return (low.join(shared, "hash").groupBy("doc").agg(F.count(F.lit(1)).alias("n"), enough.alias("enough"))
            .where("n >= enough").select("doc"))


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets reach the similarity."""
    one = sets.select(F.col("doc").alias("a"), F.col("shingles").alias("left"))
    two = sets.select(F.col("doc").alias("b"), F.col("shingles").alias("right"))
    common = F.size(F.array_intersect("left", "right"))
    return (pairs.join(one, "a").join(two, "b")
            .select("a", "b", common.alias("common"), (F.size("left") + F.size("right")).alias("sizes"))
            .where("100 * common >= 80 * (sizes - common)").select("a", "b"))


def _buckets(sets: DataFrame) -> DataFrame:
    """(signature, doc, odd) of signatures that several sets share, without those a set may
    drop. ``odd`` counts the set's signatures that no other set has."""
    signed = sets.select("doc", "shingles").mapInArrow(frugal(_sign), "doc long, signature long, band int, parts int, spare int")
    times = signed.groupBy("signature").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    own = Window.partitionBy("doc", "band")
    return (signed.join(times, "signature")
            .withColumn("place", F.row_number().over(own.orderBy(F.desc("times"), F.desc("signature"))))
            .withColumn("odd", F.col("parts") - F.count(F.lit(1)).over(own))
            .where("place > spare").select("signature", "doc", "odd"))


def _shared_shingles(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """(doc, size, parity, shared): a set's shingles and how many of them another of ``docs`` has."""
    sizes = materialize(docs.join(sets, "doc").select("doc", F.size("shingles").alias("size"), "shingles", "parity"), "mixed")
    each = sizes.select("doc", F.explode("shingles").alias("shingle"))
    several = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("shingle")
    shared = each.join(several, "shingle").groupBy("doc").agg(F.count(F.lit(1)).alias("shared"))
    return materialize(sizes.select("doc", "size", "parity").join(shared, "doc"), "shared")


def _mixed(members: DataFrame) -> DataFrame:
    """Members of buckets that hold several components, with the bucket's largest one."""
    main = (members.groupBy("signature", "mine").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("signature").agg(F.max(F.struct("n", "mine"))["mine"].alias("main"), F.count(F.lit(1)).alias("n"))
            .where("n > 1").select("signature", "main"))
    return members.join(main, "signature")


def _components(sets: DataFrame) -> DataFrame:
    """(doc, component) of the sets that link to another one."""
    buckets = materialize(_buckets(sets), "signatures")
    labels = sets.sparkSession.createDataFrame([], "doc long, component long")

    def labelled(docs: DataFrame, doc: str, component: str) -> DataFrame:
        known = labels.select(F.col("doc").alias(doc), F.col("component").alias(component))
        return docs.join(known, doc, "left").withColumn(component, F.coalesce(component, doc))

    def merged(candidates: DataFrame) -> DataFrame:
        """The labels after verifying pairs of documents from different components."""
        pairs = candidates.select(F.least("doc", "other").alias("a"), F.greatest("doc", "other").alias("b")).distinct()
        links = materialize(_linked(pairs, sets), "links")
        if links.isEmpty():
            return labels
        return connected_components(links.unionByName(labels.toDF("a", "b"))).toDF("doc", "component")

    for order in CENTRES:  # the centre is the member with the fewest signatures of its own
        first = F.min(F.struct("odd", F.col("doc").bitwiseXOR(F.lit(order)).alias("key")))["key"]
        centres = buckets.groupBy("signature").agg(first.bitwiseXOR(F.lit(order)).alias("other"))
        met = labelled(buckets, "doc", "mine").join(labelled(centres, "other", "theirs"), "signature")
        labels = merged(met.where("mine <> theirs"))

    # What is left: members outside their bucket's main component against all others. Linked
    # sets of sizes a and b share at least 4 (a + b) / 9 shingles, so a set with fewer
    # shingles that anyone left has needs no comparison.
    left = materialize(_mixed(labelled(buckets, "doc", "mine")).select("signature", "doc", "mine"), "left")
    known = left.join(_shared_shingles(left.select("doc").distinct(), sets), "doc")
    smallest = known.groupBy("signature").agg(F.min("size").alias("smallest"))
    able = known.join(smallest, "signature").where("9 * shared >= 4 * (size + greatest(smallest, 0.8 * size))")
    rest = materialize(_mixed(able.select("signature", "doc", "mine", "size", "shared", "parity")), "rest")
    strays = rest.where("mine <> main").select("signature", F.col("doc").alias("other"), F.col("mine").alias("theirs"),
                                               F.col("size").alias("other_size"), F.col("shared").alias("other_shared"),
                                               F.col("parity").alias("other_parity"))
    # Linked sets differ in a ninth of their shingles at most, and in no fewer than their parities do.
    differences = " + ".join(f"bit_count(parity[{i}] ^ other_parity[{i}])" for i in range(PARITY_LONGS))
    return merged(rest.join(strays, "signature").where(
        "mine <> theirs and (mine = main or doc < other) and 9 * least(shared, other_shared) >= 4 * (size + other_size) "
        f"and 9 * ({differences}) <= size + other_size"))


def find_near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id for every document of ``docs`` (doc_id, text).

    component_id is the smallest doc_id that links reach, the document's own included.
    Words are runs of anything but ASCII white space, with A-Z lower-cased. Null texts
    and texts without words have no shingles and link with nothing; so do rows with a
    null doc_id, whose component is null. Rows with the same doc_id stay separate rows,
    but their links count for each other. An empty table gives an empty result; other
    columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    sketched = materialize(docs.mapInArrow(frugal(_sketches), SKETCHES), "sketches")
    equal = ["digest", "check", "n_shingles"]
    filled = sketched.where("n_shingles > 0 and doc_id is not null")
    classes = materialize(filled.groupBy(*equal).agg(F.min("doc_id").alias("doc")), "classes")
    firsts = filled.join(classes.select("doc", *equal), equal).where("doc_id = doc").select("doc", "n_shingles", "sketch")
    possible = materialize(_possible(firsts), "possible")
    sets = materialize(docs.join(possible, docs["doc_id"] == possible["doc"]).select("doc_id", "text")
                       .mapInArrow(frugal(_sets), "doc long, shingles array<long>, parity array<long>"), "shingles")
    named = classes.join(_components(sets), "doc", "left").select(*equal, F.coalesce("component", "doc").alias("component"))
    return sketched.join(named, equal, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))
