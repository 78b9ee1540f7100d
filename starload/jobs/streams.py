"""Streaming jobs over the given tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from starload.plans import ingest as ing
from starload.session import new_work_dir
from starload.sources.snapshot import write_snapshot
from starload.sources.tables import Tables
from starload.streaming import ingest as streams
from starload.streaming import patients


def stream_load_errors(spark: SparkSession, root: str) -> DataFrame:
    """Stream the load log and keep the entries that report an error."""
    return streams.stream_load_errors(spark, f"{root}/etl_log.parquet", new_work_dir(spark, "load_errors"),
                                      new_work_dir(spark, "load_errors_checkpoint"))


def stream_patient_changes(spark: SparkSession, root: str) -> DataFrame:
    """Stream the staged new-patient lines and return what each daily run inserts or updates;
    the next patients table is written beside the changes."""
    t = Tables(spark, root)
    work = new_work_dir(spark, "patient_changes")
    staged = os.path.join(work, "staged")
    write_snapshot(ing.stage_patients(t.patient_drops), staged)
    changes = patients.PatientChanges(t.patients, os.path.join(work, "batches"))
    result = patients.stream_patient_changes(staged, changes, os.path.join(work, "checkpoint"))
    write_snapshot(changes.current(), os.path.join(work, "patients"))
    return result
