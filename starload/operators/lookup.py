"""Join helpers: size-checked broadcast, and lookups by keys of which some are very frequent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from starload.operators.keys import tasks_for

# Lookup tables at or below this many rows and this many bytes (their values'
# measured width) are broadcast to every task.
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 64 << 20


# Bytes counted for one fixed-width value (an upper bound for numbers, dates, times).
FIXED_WIDTH = 16


def _width(df: DataFrame) -> Column:
    """Bytes of one row: text and binary by their length, nested values by their JSON
    length, fixed-width values by ``FIXED_WIDTH``."""
    parts = [F.lit(0)]
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (StringType, BinaryType)):
            parts.append(F.coalesce(F.octet_length(c), F.lit(0)))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            parts.append(F.coalesce(F.octet_length(F.to_json(F.struct(c))), F.lit(0)))
        else:
            parts.append(F.lit(FIXED_WIDTH))
    return sum(parts[1:], parts[0])


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
               max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Broadcast ``df`` only after proving it holds at most ``max_rows`` rows and
    ``max_bytes`` bytes.

    A larger table joins by shuffle: a file of numbers is so small that Spark would take
    millions of rows for a small table and send them to every task.
    """
    return F.broadcast(df) if is_small(df, max_rows, max_bytes) else df.hint("merge")


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """Whether ``df`` holds at most so many rows and bytes. Reads at most ``max_rows + 1``
    rows, so it is cheap even on a large table."""
    head = df.limit(max_rows + 1)
    r = head.agg(F.count(F.lit(1)).alias("n"), F.sum(_width(df)).alias("b")).first()
    return r["n"] <= max_rows and (r["b"] or 0) <= max_bytes


# A key of more than this share of all rows is frequent; its rows are dealt over so many parts.
FREQUENT_SHARE = 0.001
PARTS = 64


def left_lookup(df: DataFrame, key: str, table: DataFrame, table_key: str, row_id: list[str],
                max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` left joined to ``table`` where ``key`` equals ``table_key``.

    A small table is broadcast. A larger one joins by shuffle, which would bring all rows of one
    key to one task: rows of a frequent key or of none are dealt over ``PARTS`` parts by their
    ``row_id``, and the table's rows of the frequent keys are repeated for each part. Which keys
    count as frequent changes only how the work is shared, never the result. The number of tasks
    follows the number of rows.
    """
    if is_small(table, max_rows):
        return df.join(F.broadcast(table), df[key] == table[table_key], "left")
    found = df.select(key).where(F.col(key).isNotNull()).stat.freqItems([key], FREQUENT_SHARE).first()[0]
    frequent = list(found or [])
    part = F.pmod(F.xxhash64(*row_id), F.lit(PARTS)).cast("int")
    dealt = df.withColumn("_part", F.when(F.col(key).isNull() | F.col(key).isin(frequent), part).otherwise(0))
    parts = F.when(F.col(table_key).isin(frequent), F.sequence(F.lit(0), F.lit(PARTS - 1))).otherwise(F.array(F.lit(0)))
    repeated = table.withColumn("_table_part", F.explode(parts))
    # Its file size would let a table of numbers pass as small and be broadcast whole.
    repeated = repeated.hint("shuffle_hash")
    dealt = dealt.repartition(tasks_for(df, df.count()), key, "_part")
    return dealt.join(repeated, (dealt[key] == repeated[table_key]) & (dealt["_part"] == repeated["_table_part"]),
                      "left").drop("_part", "_table_part")
