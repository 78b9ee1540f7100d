"""Mixing sources to target weights by proportionate-fair (Pfair) scheduling.

Every source is cut into blocks of documents. With target weight ``w``, a source's
block ``j`` may not start before slot ``floor(j / w)`` and must be placed before slot
``ceil((j + 1) / w)``; filling each slot with the released block of the earliest
deadline keeps every source within one block of its target at every moment.

Weights are fractions of a fixed period, so the schedule repeats: one period is laid
out once, and Spark places every block by arithmetic. Documents are numbered inside
their source by a range sort, so a source with most of the rows is spread over tasks.
"""

from __future__ import annotations

import heapq
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.operators.keys import assign_keys

PERIOD = 10_000  # slots; weights are rounded to this share, and each source has one slot at least
BLOCK_DOCUMENTS = 16
TEMPERATURE = 0.5  # default weights: documents of the source to this power


def slots_of_period(weights: dict[str | None, float]) -> dict[str | None, int]:
    """Slots of each source in one period: rounded shares that add up to the period."""
    period = max(PERIOD, 10 * len(weights))
    total = sum(weights.values())
    exact = {s: w / total * period for s, w in weights.items()}
    slots = {s: max(1, math.floor(x)) for s, x in exact.items()}
    order = sorted(exact, key=lambda s: (slots[s] - exact[s], s is not None, s or ""))
    missing = period - sum(slots.values())
    for s in order[:max(0, missing)]:
        slots[s] += 1
    if missing < 0:  # many tiny sources were raised to one slot: the largest gives way
        slots[max(slots, key=lambda s: (slots[s], s or ""))] += missing
    return slots


def schedule(slots: dict[str | None, int]) -> list[tuple[str | None, int, int]]:
    """One period as (source, block within the period, slot), earliest deadline first."""
    period, names = sum(slots.values()), list(slots)
    released = sorted((j * period // n, -(-(j + 1) * period // n), i, j)
                      for i, n in enumerate(slots.values()) for j in range(n))
    waiting: list[tuple[int, int, int]] = []
    out, at = [], 0
    for slot in range(period):
        while at < len(released) and released[at][0] <= slot:
            heapq.heappush(waiting, released[at][1:])
            at += 1
        deadline, i, j = heapq.heappop(waiting)
        if slot >= deadline:
            raise AssertionError("a block missed its deadline")
        out.append((names[i], j, slot))
    return out


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None) -> DataFrame:
    """Every row of ``docs`` (doc_id, source, any others) with its place in the mix.

    Adds mix_slot (the block's slot) and mix_place (the document's number within its
    source); reading by (mix_slot, mix_place) gives the mix. No row is dropped or
    repeated: when a source runs out, the others go on in their proportions. Order
    inside a source is random but fixed by doc_id. ``weights`` maps each source to its
    positive target weight and must name all of them; by default a source weighs its
    number of documents to the power ``TEMPERATURE``. A null source is a source of its
    own. Repeated IDs in a source share one place; an empty table stays empty. Columns
    of the added names are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("mix_slot", "mix_place")
    # One row for each source; the sources, unlike the documents, are few.
    counts = {r["source"]: r["n"] for r in docs.groupBy("source").agg(F.count(F.lit(1)).alias("n")).collect()}
    weights = weights or {s: n ** TEMPERATURE for s, n in counts.items()}
    unknown = [s for s in counts if weights.get(s, 0) <= 0]
    if unknown:
        raise ValueError(f"no positive weight for sources {unknown[:10]}")
    if not counts:
        return docs.withColumns({"mix_slot": F.lit(0).cast("long"), "mix_place": F.lit(0).cast("long")})
    slots = slots_of_period({s: weights[s] for s in sorted(weights, key=lambda s: (s is not None, s or ""))})

    ids = docs.select(F.col("source").alias("_source"), F.col("doc_id").alias("_id")).distinct()
    numbered = assign_keys(ids.withColumn("random", F.xxhash64("_id")), ["_source", "random", "_id"], "number",
                           num_partitions=int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    shares = spark.createDataFrame(list(slots.items()), "share_of string, share int")
    first = (numbered.groupBy(F.col("_source").alias("first_of")).agg(F.min("number").alias("first"))
             .join(shares, F.col("first_of").eqNullSafe(F.col("share_of"))))
    period = spark.createDataFrame(schedule(slots), "turn_of string, turn long, slot long")
    block = F.floor(F.col("mix_place") / BLOCK_DOCUMENTS)
    placed = (numbered.join(F.broadcast(first), F.col("_source").eqNullSafe(F.col("first_of")))
              .select("_source", "_id", "share", (F.col("number") - F.col("first")).alias("mix_place"))
              .select("*", (block % F.col("share")).alias("of_period"), F.floor(block / F.col("share")).alias("periods"))
              .join(F.broadcast(period), F.col("_source").eqNullSafe(F.col("turn_of")) & (F.col("of_period") == F.col("turn")))
              .select("_source", "_id", "mix_place", (F.col("periods") * sum(slots.values()) + F.col("slot")).alias("mix_slot")))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_source"))
    return docs.join(placed, same).select(*docs.columns, "mix_slot", "mix_place")
