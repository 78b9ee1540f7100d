"""Dense, repeatable surrogate keys without a single-partition window.

``row_number()`` over an unpartitioned window sends every row to one task. Here the
rows are range-partitioned on the ordering columns instead: partition *i* holds only
keys below those of partition *i + 1*. Each partition is sorted locally and numbers
its rows; the numbered partitions are checkpointed once, a tiny per-partition count
table turns into offsets with a running sum, and a broadcast join adds each
partition's offset. The input is written once first, so that counting it, sampling its
range bounds and shuffling it don't compute it again. The keys depend only on the ordering, never on how the input
happened to be partitioned. Inputs proven to hold at most ``SMALL_ROWS`` rows (most
dimensions) are numbered by one bounded window task instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.session import checkpoint_root
from starload.sources.snapshot import materialize

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits

# Inputs with at most this many rows (checked) are numbered by one bounded task.
SMALL_ROWS = 100_000


def _num_partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


# Rows that one task sorts or joins at once; more rows take more tasks.
ROWS_PER_TASK = 500_000


def tasks_for(df: DataFrame, rows: int) -> int:
    """Tasks over which to deal so many rows, so that a task's memory doesn't grow with the table."""
    return max(_num_partitions(df), -(-rows // ROWS_PER_TASK))


def assign_keys(df: DataFrame, order_by: list[str | Column], key_col: str,
                start: int | Column = 0, num_partitions: int | None = None,
                landed: bool = False) -> DataFrame:
    """Number rows ``start + 1, start + 2, ...`` in ``order_by`` order, with no gaps.

    ``order_by`` must be a total order (ties get distinct but arbitrary numbers).
    ``start`` is the current maximum key; it may be an int or a column of a one-row
    frame already broadcast into the plan. Null ordering values sort first. Pass
    ``landed`` if ``df`` is a written table (or a projection of one) that is as cheap to
    read again as a copy would be.
    """
    if not landed:
        df = materialize(df, "unnumbered")
    order = [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_by]
    start_col = start if isinstance(start, Column) else F.lit(start)
    if num_partitions is None and df.limit(SMALL_ROWS + 1).count() <= SMALL_ROWS:
        # Proven small: one bounded task numbers every row, no repartitioning needed.
        return df.withColumn(key_col, (start_col + F.row_number().over(Window.orderBy(*order)))
                             .cast("bigint"))
    n = num_partitions or tasks_for(df, df.count())
    checkpoint_root(df.sparkSession)
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()
                          .bitwiseAND(F.lit((1 << _POS_BITS) - 1))))
    # The counts and the rows must come from one evaluation: an input that leaves a
    # shuffle in arbitrary order can sample different range bounds each time it is
    # computed. A reliable checkpoint (shared storage) pins the numbered partitions.
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    keyed = ranged.join(F.broadcast(offsets), "_part").withColumn(
        key_col,
        (start_col + F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_pos") + 1).cast("bigint"))
    return keyed.drop("_part", "_pos", "_offset")


def max_key(df: DataFrame, key_col: str) -> int:
    """Current maximum of a key column (0 for an empty table), as one scalar."""
    row = df.agg(F.max(key_col).alias("m")).first()
    return int(row["m"]) if row and row["m"] is not None else 0


def surrogate_keys_after(df: DataFrame, id_col: str, current_max: int,
                         key_col: str = "surrogate_key") -> DataFrame:
    """Distinct ``id_col`` values keyed ``current_max + rank`` in ascending order."""
    ids = df.select(id_col).where(F.col(id_col).isNotNull()).distinct()
    return assign_keys(ids, [id_col], key_col, current_max)
