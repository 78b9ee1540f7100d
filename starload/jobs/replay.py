"""Backfill job over the drop tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from starload.plans import ingest, replay
from starload.session import new_work_dir
from starload.sources.snapshot import write_snapshot
from starload.sources.tables import Tables


def replay_daily_loads(spark: SparkSession, root: str) -> DataFrame:
    """Load every drop date in date order (set-based) and return the patient dimension
    with its full Type 2 history; patients, visits and the visit fact are written
    beside it."""
    t = Tables(spark, root)
    out = replay.replay_daily_loads(t, t.visit_drops, t.patient_drops)
    work = new_work_dir(spark, "replay")
    written = {name: write_snapshot(df, os.path.join(work, name)) for name, df in out.items()}
    return written["dim_patients"]


def replay_patient_history(spark: SparkSession, root: str) -> DataFrame:
    """Every patient version that loading the drop dates in order would open, with the dates
    on which it opened and closed."""
    t = Tables(spark, root)
    staged = ingest.stage_patients(t.patient_drops)
    timeline, _ = replay.patient_timeline(t.patients, staged)
    history = replay.patient_history(timeline, replay.first_drop_day(staged, ingest.stage_visits(t.visit_drops)))
    return history.drop("patient_key")
