"""Moving a warehouse with a legacy patient dimension to surrogate keys and a true history.

The legacy merge compared patients with all of their versions, open or closed. So a patient who
went back to an earlier address has no current version, and one with an empty field got the same
version again with every load. The facts left out the visits of patients without a current version.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.functions.text import norm
from starload.operators.keys import assign_keys
from starload.plans import warehouse as wh
from starload.sources.snapshot import write_snapshot

PATIENT_TEXT = ["patient_full_name", "patient_city", "patient_state", "patient_zip_code"]


def repair_patient_history(legacy: DataFrame, source: DataFrame) -> DataFrame:
    """The true versions behind a legacy patient dimension, with the legacy keys of each.

    ``source`` holds the patients of the last load. A patient in it who has no current version
    gets one, from the day on which the last version closed. Successive versions with equal text
    (ignoring case and trailing blanks) become one with the first one's text, and each version
    ends when the next one starts. Patients that the source lacks stay closed.
    """
    closed = legacy.groupBy("patient_id").agg(F.max("end_date").alias("start_date"), F.max("is_current").alias("open")) \
        .where(F.coalesce(F.col("open"), F.lit(0)) != 1).drop("open")
    restored = source.select("patient_id", *PATIENT_TEXT).join(closed, "patient_id").withColumn("is_current", F.lit(1))
    in_order = Window.partitionBy("patient_id").orderBy("start_date", F.col("patient_key").asc_nulls_last())
    text = F.struct(*[norm(c).alias(c) for c in PATIENT_TEXT])
    versions = (legacy.unionByName(restored, allowMissingColumns=True)
                .withColumn("place", F.row_number().over(in_order))
                .withColumn("new", (~text.eqNullSafe(F.lag(text).over(in_order))).cast("int"))
                .withColumn("version", F.sum("new").over(in_order)))
    merged = versions.groupBy("patient_id", "version").agg(
        F.min(F.struct("place", "start_date", *PATIENT_TEXT)).alias("first"), F.max("end_date").alias("closed"),
        F.max("is_current").alias("open"), F.sort_array(F.collect_list("patient_key")).alias("legacy_keys"))
    following = F.lead("first.start_date").over(Window.partitionBy("patient_id").orderBy("version"))
    current = following.isNull() & (F.col("open") == 1)
    return merged.select("patient_id", *[F.col(f"first.{c}").alias(c) for c in [*PATIENT_TEXT, "start_date"]],
                         F.when(~current, F.coalesce(following, F.col("closed"))).alias("end_date"),
                         current.cast("int").alias("is_current"), "legacy_keys")


def migrate_warehouse(legacy: DataFrame, source: DataFrame, tables, folder: str) -> DataFrame:
    """Write the repaired patient dimension and the visit fact on its keys to ``folder``; returns
    each version with the legacy keys that it replaces and the visits that point at it."""
    repaired = assign_keys(repair_patient_history(legacy, source), ["start_date", "patient_id"], "patient_key")
    patients = write_snapshot(repaired.withColumn("patient_key", F.col("patient_key").cast("int")),
                              os.path.join(folder, "dim_patients"))
    first = wh.first_load_dimensions(tables)
    dims = wh.Dimensions(first.clinics, first.doctors, first.procedures, first.shifts, patients)
    fact = write_snapshot(wh.fact_visits(tables.visits, dims), os.path.join(folder, "fact_visits"))
    visits = fact.groupBy("patient_key").agg(F.count(F.lit(1)).alias("visits"))
    return patients.join(visits, "patient_key", "left").select(
        "patient_id", *PATIENT_TEXT, "start_date", "end_date", "is_current", "legacy_keys",
        F.coalesce(F.col("visits"), F.lit(0)).alias("visits"))
