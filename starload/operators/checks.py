"""Integrity constraints expressed as queries that return the violating rows.

A warehouse table declares NOT NULL columns, primary keys, foreign keys and value
domains. Instead of relying on a database to reject bad writes, each check returns
the offending rows, and a load calls :func:`require_none` before it writes.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class IntegrityError(ValueError):
    """Raised when a load would write rows that break a declared constraint."""


def require_none(violations: DataFrame, what: str) -> None:
    """Raise :class:`IntegrityError` if the violation query returns any row."""
    sample = violations.limit(5).collect()
    if sample:
        raise IntegrityError(f"{what}: {len(sample)}+ violating rows, e.g. {sample[:3]}")


def check_not_null(df: DataFrame, table_name: str, columns: Iterable[str],
                   id_col: str) -> DataFrame:
    """(table_name, column_name, natural_id) for every null in a NOT NULL column.

    One pass over the table: each row carries the names of its null columns,
    which are then exploded.
    """
    cols = list(columns)
    nulls = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]))
    return (df.select(F.col(id_col).cast("bigint").alias("natural_id"), nulls.alias("_nulls"))
            .where(F.size("_nulls") > 0)
            .select(F.lit(table_name).alias("table_name"),
                    F.explode("_nulls").alias("column_name"), "natural_id"))


def check_unique(df: DataFrame, key_cols: Iterable[str], id_col: str,
                 table_name: str) -> DataFrame:
    """Key values held by more than one row: smallest row ID and group size.

    Nulls group together, as grouping treats them as equal. The aggregation is
    combined map-side, so a hot key costs one partial row per task.
    """
    return (df.groupBy(*key_cols)
            .agg(F.min(id_col).cast("bigint").alias("first_id"),
                 F.count(F.lit(1)).alias("group_size"))
            .where(F.col("group_size") > 1)
            .select(F.lit(table_name).alias("table_name"), "first_id", "group_size"))


def check_foreign_key(df: DataFrame, table_name: str, column_name: str, value,
                      parent: DataFrame, parent_col: str) -> DataFrame:
    """Non-null reference values that match no parent row, with their row counts.

    The child side is aggregated to one row per distinct value before the anti
    join, so the join sees distinct values only, however skewed the child is.
    """
    refs = (df.select(value.cast("bigint").alias("id_value"))
            .where(F.col("id_value").isNotNull())
            .groupBy("id_value").agg(F.count(F.lit(1)).alias("row_count")))
    keys = parent.select(F.col(parent_col).cast("bigint").alias("id_value")).distinct()
    return (refs.join(keys, "id_value", "left_anti")
            .select(F.lit(table_name).alias("table_name"), F.lit(column_name).alias("column_name"),
                    "id_value", "row_count"))


def check_domain(df: DataFrame, column: str, allowed: Iterable, id_col: str) -> DataFrame:
    """Rows whose value is not null and not among ``allowed``."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(allowed)))
            .select(id_col, column))


def violations(df: DataFrame, widths: dict[str, int]) -> Column:
    """Names of a row's columns that are null or hold a text longer than their width, in
    alphabetical order. Columns without a width may be of any length."""
    return F.array_compact(F.array(*[
        F.when(F.col(c).isNull() | (F.length(c) > widths[c] if c in widths else F.lit(False)), F.lit(c)) for c in sorted(df.columns)]))
