"""Merges as pure functions from (current snapshot, source) to the next snapshot.

Plain Parquet tables have no MERGE, and a table cannot be overwritten while it is
read, so each merge is a full outer join of target and source on the match key, a
classification of every row (insert, update, unchanged, missing) and a projection.
The caller writes the result to a new location (see ``sources.snapshot``).

The classified join is written once; kept rows, new rows and their keys all come from it.

Presence columns mark each side of an outer join, because a null key cannot tell
"absent" from "null". Text comparisons ignore case and trailing blanks; by default
a change to or from null counts as a change (``compat=True`` uses plain ``<>``,
under which nulls never differ).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starload.functions.text import mark_deleted, norm
from starload.operators.checks import IntegrityError
from starload.operators.keys import assign_keys, max_key
from starload.sources.snapshot import materialize

_T, _S = "_t", "_s"


def _cmp_form(df: DataFrame, c: str, side: str) -> Column:
    col = F.col(f"{side}.{c}")
    return norm(col) if isinstance(df.schema[c].dataType, StringType) else col


def changed(target_alias_df: DataFrame, cols: Sequence[str], compat: bool = False) -> Column:
    """OR over the columns of "target value differs from source value".

    Strings compare in normalised form. Null-safe unless ``compat``.
    """
    terms = []
    for c in cols:
        t, s = _cmp_form(target_alias_df, c, _T), _cmp_form(target_alias_df, c, _S)
        terms.append((t != s) if compat else ~t.eqNullSafe(s))
    out = F.lit(False)
    for term in terms:
        out = out | F.coalesce(term, F.lit(False))
    return out


def all_present(cols: Sequence[str]) -> Column:
    """True when none of the columns is null."""
    out = F.lit(True)
    for c in cols:
        out = out & F.col(c).isNotNull()
    return out


def require_unique(df: DataFrame, key_cols: Sequence[str], what: str) -> None:
    """Raise if any non-null key value occurs more than once."""
    dup = (df.where(all_present(key_cols))
           .groupBy(*key_cols).count().where(F.col("count") > 1).limit(3).collect())
    if dup:
        raise IntegrityError(f"{what}: duplicate keys in source, e.g. {dup}")


def _matched(target: DataFrame, source: DataFrame, id_col: str, compare_cols: Sequence[str], what: str,
             compat: bool = False, check_duplicates: bool = True) -> DataFrame:
    """One written row per member of either side: ``old`` and ``new`` (the rows), ``held`` and
    ``given`` (which of them exist) and ``differs``. Both sides are read once."""
    t = target.withColumn("_in_t", F.lit(True)).alias(_T)
    s = source.withColumn("_in_s", F.lit(True)).alias(_S)
    joined = t.join(s, F.col(f"{_T}.{id_col}") == F.col(f"{_S}.{id_col}"), "full_outer")
    held, given = (F.coalesce(F.col(c), F.lit(False)) for c in (f"{_T}._in_t", f"{_S}._in_s"))
    matched = materialize(joined.select(
        F.struct(*[F.col(f"{_T}.{c}") for c in target.columns]).alias("old"),
        F.struct(*[F.col(f"{_S}.{c}") for c in source.columns]).alias("new"),
        held.alias("held"), given.alias("given"), (held & given & changed(target, compare_cols, compat)).alias("differs")), "matched")
    if check_duplicates:
        require_unique(matched.where("given").select(F.col(f"new.{id_col}").alias(id_col)), [id_col], what)
    return matched


def _keyed(fresh: DataFrame, target: DataFrame, id_col: str, key_col: str) -> DataFrame:
    """New rows with keys after the target's maximum, in the target's columns."""
    keyed = assign_keys(fresh, [id_col], key_col, max_key(target, key_col), landed=True)
    return keyed.withColumn(key_col, F.col(key_col).cast(target.schema[key_col].dataType)).select(*target.columns)


def scd1_merge(target: DataFrame, source: DataFrame, id_col: str, key_col: str,
               update_cols: Sequence[str], compare_cols: Sequence[str] | None = None,
               mark_missing: str | None = None, compat: bool = False,
               check_duplicates: bool = True) -> DataFrame:
    """Type 1 merge of a dimension keyed by ``key_col`` with natural ID ``id_col``.

    * Matched rows take the source values of ``update_cols`` when any of
      ``compare_cols`` (default: ``update_cols``) differs; other columns keep the
      target values. Keys never change.
    * Source-only rows are inserted with keys after the current maximum, in
      ascending ``id_col`` order.
    * Target-only rows stay, and with ``mark_missing`` set that column gets the
      ' (Deleted)' mark (once).
    """
    matched = _matched(target, source, id_col, compare_cols or update_cols, "scd1 merge", compat, check_duplicates)

    def pick(c: str) -> Column:
        value = F.col(f"old.{c}")
        if c in update_cols:
            value = F.when(F.col("differs"), F.col(f"new.{c}")).otherwise(value)
        if c == mark_missing:
            value = F.when(~F.col("given"), mark_deleted(F.col(f"old.{c}"))).otherwise(value)
        return value.alias(c)

    kept = matched.where("held").select(*[pick(c) for c in target.columns])
    fresh = matched.where("not held").select(*[F.col(f"new.{c}") for c in target.columns if c != key_col])
    return kept.unionByName(_keyed(fresh, target, id_col, key_col))


def scd2_merge(target: DataFrame, source: DataFrame, id_col: str, key_col: str,
               tracked: Sequence[str], as_of, start_col: str = "start_date",
               end_col: str = "end_date", current_col: str = "is_current",
               check_duplicates: bool = True) -> DataFrame:
    """Type 2 merge against current versions only.

    Unchanged members are untouched. A changed member's current version closes
    (``end_col = as_of``, current 0) and a new one opens; an absent member's current
    version closes; a new member opens a version. Closed versions never change, so
    reverting a value opens a new version. New keys continue after the maximum in
    ascending ``id_col`` order. Validity is ``[start, end)``.
    """
    types = {f.name: f.dataType for f in target.schema}
    as_of_col = F.lit(as_of).cast("date")
    history = target.where(F.coalesce(F.col(current_col), F.lit(0)) != 1)
    matched = _matched(target.where(F.col(current_col) == 1), source, id_col, tracked, "scd2 merge",
                       check_duplicates=check_duplicates)
    closes = ~F.col("given") | F.col("differs")
    closed = {end_col: as_of_col, current_col: F.lit(0)}
    kept = matched.where("held").select(*[
        (F.when(closes, closed[c]).otherwise(F.col(f"old.{c}")) if c in closed else F.col(f"old.{c}")).cast(types[c]).alias(c)
        for c in target.columns])
    opened = {start_col: as_of_col, end_col: F.lit(None), current_col: F.lit(1)}
    fresh = matched.where("given and (not held or differs)").select(*[
        (opened[c] if c in opened else F.col(f"new.{c}")).cast(types[c]).alias(c) for c in target.columns if c != key_col])
    return history.unionByName(kept).unionByName(_keyed(fresh, target, id_col, key_col))


def scd2_merge_compat(target: DataFrame, source: DataFrame, id_col: str, key_col: str,
                      tracked: Sequence[str], as_of, start_col: str = "start_date",
                      end_col: str = "end_date", current_col: str = "is_current") -> DataFrame:
    """Type 2 merge that matches every version, open or closed, on ID and tracked values.

    Versions that match no source row get ``end_col = as_of`` and current 0, even
    if already closed; source rows that match no version are inserted as current.
    A null in any compared column never matches. After A, B, A a member has no
    current version; this reproduces warehouses loaded that way.
    """
    cols = target.columns
    as_of_col = F.lit(as_of).cast("date")
    match_cols = [id_col, *tracked]

    def keyed(df: DataFrame) -> DataFrame:
        return df.select("*", *[
            (norm(c) if isinstance(df.schema[c].dataType, StringType) else F.col(c)).alias(f"_m_{c}")
            for c in match_cols])

    mk = [f"_m_{c}" for c in match_cols]
    tk, sk = keyed(target), keyed(source)
    src_keys = sk.select(*mk).where(all_present(mk)).distinct()
    tgt_keys = tk.select(*mk).where(all_present(mk)).distinct()
    matched = tk.join(src_keys.withColumn("_hit", F.lit(True)), mk, "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    versions = matched.select(*[
        (F.when(~hit, as_of_col).otherwise(F.col(c)) if c == end_col else
         F.when(~hit, F.lit(0)).otherwise(F.col(c)) if c == current_col else F.col(c))
        .cast(target.schema[c].dataType).alias(c) for c in cols])
    fresh = sk.join(tgt_keys, mk, "left_anti").select(*[
        (as_of_col if c == start_col else F.lit(None) if c == end_col
         else F.lit(1) if c == current_col else F.col(c)).cast(target.schema[c].dataType).alias(c)
        for c in cols if c != key_col])
    inserted = assign_keys(fresh, [id_col], key_col, max_key(target, key_col))
    inserted = inserted.withColumn(key_col, F.col(key_col).cast(target.schema[key_col].dataType))
    return versions.unionByName(inserted.select(*cols))


def sync_actions(target: DataFrame, source: DataFrame, key_cols: Sequence[str], measure: str,
                 before: str, after: str) -> DataFrame:
    """Compare a fact snapshot with its source, one row per key in either.

    action is 'insert' (source only), 'delete' (target only), 'update' (measure
    differs null-safely) or 'unchanged'. After a sync the fact equals the source,
    so this join exists only to report what changed.
    """
    t = target.select(*key_cols, F.col(measure).alias(before), F.lit(True).alias("_in_t"))
    s = source.select(*key_cols, F.col(measure).alias(after), F.lit(True).alias("_in_s"))
    j = t.join(s, list(key_cols), "full_outer")
    in_t = F.coalesce(F.col("_in_t"), F.lit(False))
    in_s = F.coalesce(F.col("_in_s"), F.lit(False))
    action = (F.when(in_t & ~in_s, "delete").when(~in_t & in_s, "insert")
              .when(~F.col(before).eqNullSafe(F.col(after)), "update").otherwise("unchanged"))
    return j.select(*key_cols, action.alias("action"), before, after)
