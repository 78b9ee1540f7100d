"""The prefix trie of conversations: every distinct beginning, how often it is shared, and
how much text a model needn't read again if the state after it is kept.

Every distinct turn (role and text) has a number of fixed width, so a conversation is a
byte string and conversations with a common beginning are neighbours in the order of
these strings. Spark sorts them into ranges; a task builds an adaptive radix tree for a
bounded run of neighbours and reads the trie's nodes off it at the depths where a turn
ends.

A node whose conversations fill several runs appears in each of them. All its figures
are sums over its strings once every node counts where its *last* string stands, which a
run can tell from the string after it. So only the nodes on a run's edges, not those
within, are added up across runs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.radix_tree import Node, insert
from starload.operators.keys import assign_keys
from starload.operators.lookup import small_side
from starload.sources.snapshot import materialize

RUN_TURNS = 100_000  # turns after which a task turns its tree into nodes and starts a new one
ID_BITS = 16  # conversation IDs that differ only in their last bits are hashed together
NO_ENDS = hashlib.sha256(b"").hexdigest()

NODES = ("depth long, low long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends string, "
         "node binary, parent binary, parent_low long")


class Run:
    """Neighbouring strings with the tree above them."""

    def __init__(self, width: int):
        self.width, self.root, self.keys, self.turns = width, Node(b""), [], 0

    def add(self, key: bytes, n: int, low: int, ends: str, sizes: list[int]) -> None:
        if not self.keys:
            self.root = Node(key)
        insert(self.root, key, len(self.keys))
        self.keys.append((key, n, low, ends, sizes))
        self.turns += len(sizes) + 1

    def _names(self, key: bytes) -> list[bytes]:
        """A digest of each beginning of ``key``, the empty one first."""
        digest = hashlib.md5(usedforsecurity=False)
        names = [digest.digest()]
        for at in range(0, len(key), self.width):
            digest.update(key[at:at + self.width])
            names.append(digest.copy().digest())
        return names

    def nodes(self, following: bytes | None) -> Iterator[tuple]:
        """The trie's nodes in this run; ``following`` is the string after its last one."""
        width, last = self.width, len(self.keys) - 1
        first_names, last_names = self._names(self.keys[0][0]), self._names(self.keys[last][0])
        open_to = -1  # nodes above the last string down to this depth go on in the next run
        if following is not None:
            end = self.keys[last][0]
            open_to = min(len(end), len(following)) // width
            open_to = next((t for t in range(open_to) if end[t * width:(t + 1) * width] != following[t * width:(t + 1) * width]), open_to)
        # Parts of the tree from the root down, so that the reverse order meets children first.
        # A part covers the bytes after ``begin`` up to ``end``.
        parts, waiting = [], [(self.root, -1, len(self.root.path), -1)]
        while waiting:
            node, begin, end, above = part = waiting.pop()
            parts.append(part)
            for _, child in node.children.items() if node.children else ():
                waiting.append((child, end, end + 1 + len(child.path), len(parts) - 1))
        out: list[list] = []
        # For each part: conversations, smallest one, leaves, saved, children, nodes without a
        # parent so far, one of its strings, and whether the first and the last are among them.
        sums = [[0, None, 0, 0, 0, [], 0, False, False] for _ in parts]
        for i in range(len(parts) - 1, -1, -1):
            node, begin, end, above = parts[i]
            n, low, leaves, saved, children, orphans, some, has_first, has_last = sums[i]
            ends = None
            if node.value is not None:
                some = node.value
                _, own, own_low, ends, _ = self.keys[some]
                n, low = n + own, own_low if low is None else min(low, own_low)
                has_first, has_last = has_first or some == 0, has_last or some == last
                leaves += not node.children and not (some == last and open_to == end // width)
            sizes = self.keys[some][4]
            for depth in range(end // width, begin // width if begin >= 0 else -1, -1):
                goes_on = has_last and depth <= open_to
                saved += (n - (not goes_on)) * sizes[depth - 1] if depth else 0
                name = first_names[depth] if has_first else last_names[depth] if has_last else None
                for child in orphans:
                    out[child][8:] = name, None if name else low
                orphans = [len(out)]
                out.append([depth, low, n, children, leaves, saved, ends, name, None, None])
                children, ends = int(not goes_on), None
            if above >= 0:
                up = sums[above]
                up[0], up[1] = up[0] + n, low if up[1] is None else min(up[1], low)
                up[2], up[3], up[4], up[6] = up[2] + leaves, up[3] + saved, up[4] + children, some
                up[5].extend(orphans)
                up[7], up[8] = up[7] or has_first, up[8] or has_last
        return map(tuple, out)


def _trees(width: int):
    names, kinds = [f.split()[0] for f in NODES.split(", ")], [pa.int64()] * 6 + [pa.string(), pa.binary(), pa.binary(), pa.int64()]

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Each distinct string once, with what its rows add up to, and the next range's first."""
        held = None
        for batch in batches:
            for row in batch.to_pylist():
                if held and held[0] == row["key"]:
                    held[1] += row["n"]
                    held[2] = min(held[2], row["low"])
                    held[3].update(b"," + row["ids"].encode())
                    continue
                if held:
                    yield held
                held = [row["key"], row["n"], row["low"], hashlib.sha256(row["ids"].encode()), row["sizes"], row["following"]]
        if held:
            yield held

    def batch(rows: Iterator[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, following = Run(width), None
        for key, n, low, ends, sizes, following in strings(batches):
            if run.turns >= RUN_TURNS:
                yield batch(run.nodes(key))
                run = Run(width)
            run.add(key, n, low, ends.hexdigest(), sizes)
        if run.keys:
            yield batch(run.nodes(following))

    return build


def _strings(turns: DataFrame, conversations: DataFrame) -> tuple[DataFrame, int]:
    """(conv_id, key, sizes) of every conversation, and the bytes of a turn's number."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = materialize(turns.where("conv_id is not null").select(
        "conv_id", "turn", F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))).alias("said"),
        F.length(text).alias("size")), "said")
    numbered = materialize(assign_keys(said.select("said").distinct(), ["said"], "number"), "numbers")
    width = max(1, (numbered.count().bit_length() + 7) // 8)
    turn = F.struct("turn", "number", "size")
    spoken = said.join(small_side(numbered), "said").groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    number = F.array_join(F.transform("turns", lambda t: F.lpad(F.hex(t["number"]), 2 * width, "0")), "")
    silent = conversations.select("conv_id").where("conv_id is not null").distinct().join(spoken, "conv_id", "left_anti")
    return spoken.select("conv_id", F.unhex(number).alias("key"), F.transform("turns", lambda t: t["size"]).alias("sizes")).unionByName(
        silent.select("conv_id", F.lit(b"").alias("key"), F.array().cast("array<int>").alias("sizes"))), width


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the prefix trie of ``turns`` (conv_id, turn, role, text).

    One row per distinct beginning of ``depth`` turns, from the empty one: conv_id (its
    smallest conversation), parent_conv_id (its parent's; null at the root), n_convs,
    n_children, n_leaves (nodes without children in its subtree), saved_tokens (characters
    that needn't be read again, summed over the subtree) and ends_sha256 (of the IDs of the
    conversations that end here, ascending and comma-joined).

    A null role or text counts as empty. Turns with equal numbers keep a fixed order among
    them, null numbers come first and repeated rows stay repeated. ``conversations``
    (conv_id) may name further conversations, which have no turns. Rows without a conv_id
    belong to no conversation and are left out. Without any conversation there is no node.
    Other columns are ignored.
    """
    keyed, width = _strings(turns, conversations if conversations is not None else turns)
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    block = F.shiftright("conv_id", ID_BITS)
    copies = materialize(keyed.groupBy("key", block.alias("block")).agg(
        F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("low"), ids.alias("ids"), F.first("sizes").alias("sizes")), "copies")
    ranges = (copies.repartitionByRange("key").sortWithinPartitions("key", "block").withColumn("range", F.spark_partition_id())
              .checkpoint())
    edges = ranges.groupBy("range").agg(F.min("key").alias("first"), F.max("key").alias("last"))  # one row per range
    following = F.broadcast(edges.select(F.col("range").alias("of"), "last", F.lead("first").over(Window.orderBy("range")).alias("next")))
    ordered = ranges.join(following, (F.col("range") == F.col("of")) & (F.col("key") == F.col("last")), "left")
    found = materialize(ordered.select("key", "n", "low", "ids", "sizes", F.col("next").alias("following")).mapInArrow(_trees(width), NODES), "nodes")

    total = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    shared = materialize(found.where("node is not null").groupBy("node").agg(
        F.first("depth").alias("depth"), F.min("low").alias("low"), *total, F.max("ends").alias("ends"),
        F.first("parent").alias("parent"), F.first("parent_low").alias("parent_low")), "shared")
    parents = small_side(shared.select(F.col("node").alias("above"), F.col("low").alias("above_low")))
    nodes = found.where("node is null").unionByName(shared).join(parents, F.col("parent") == F.col("above"), "left")
    return nodes.select(
        F.col("low").alias("conv_id"), "depth", F.coalesce("above_low", "parent_low").alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", "saved_tokens", F.coalesce("ends", F.lit(NO_ENDS)).alias("ends_sha256"))
