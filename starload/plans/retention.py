"""Removing the personal data of patients who haven't been seen within the retention period.

Their visits, charges and IDs stay, so totals don't change. Landed files are cleaned as well:
the next load that reads them all would bring the patients back.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.text import norm
from starload.plans import ingest as ing
from starload.plans import warehouse as wh
from starload.plans.loads import Overlay
from starload.plans.migration import PATIENT_TEXT
from starload.sources import publish as pub
from starload.sources.snapshot import write_snapshot

PERSON = ["fname", "lname", "email"]


def unmarked(c: str) -> Column:
    """Comparison form of a name or address without the marks of failed checks."""
    return F.regexp_replace(norm(c), r"( +\(error\))+$", "")


def expired_patients(patients: DataFrame, visits: DataFrame, cutoff: dt.date) -> DataFrame:
    """Patients whose latest visit was before ``cutoff``, with its day. Patients without a
    dated visit aren't among them."""
    last = visits.groupBy("patient_id").agg(F.max("visit_ts").alias("last_visit"))
    last = last.where(F.col("last_visit") < F.lit(cutoff).cast("timestamp_ntz"))
    return patients.join(last, "patient_id").select("patient_id", F.to_date("last_visit").alias("last_visit"), *PERSON)


def without_text(table: DataFrame, expired: DataFrame, columns: list[str]) -> DataFrame:
    """The table with ``columns`` emptied in the rows of expired patients."""
    marked = table.join(expired.select("patient_id", F.lit(True).alias("expired")), "patient_id", "left")
    return marked.select(*[F.when(F.col("expired").isNull(), F.col(c)).alias(c) if c in columns else c for c in table.columns])


def _same_person(lines: DataFrame, persons: DataFrame) -> Column:
    same = F.lit(True)
    for c in PERSON:
        same = same & lines[f"line_{c}"].eqNullSafe(persons[f"person_{c}"])
    return same


def purge_expired_patients(tables, history: DataFrame, lines: DataFrame, folder: str, document_order: list[str], as_of: dt.date,
                           retention_months: int = 12) -> DataFrame:
    """Write patients, patient history, visit documents and landed patient lines without the
    personal data of expired patients to ``folder``; returns what each of them had in each place.

    A landed line is an expired patient's if both names and the e-mail address are equal, ignoring
    case, trailing blanks and error marks; nulls equal nulls.
    """
    cutoff = F.add_months(F.lit(as_of), -retention_months)
    cutoff = tables.patients.sparkSession.range(1).select(cutoff).first()[0]
    expired = write_snapshot(expired_patients(tables.patients, tables.visits, cutoff), os.path.join(folder, "expired"))

    patients = write_snapshot(without_text(tables.patients, expired, ing.PATIENT_TEXT_COLUMNS), os.path.join(folder, "patients"))
    write_snapshot(without_text(history, expired, PATIENT_TEXT), os.path.join(folder, "dim_patients"))
    dims = wh.first_load_dimensions(Overlay(tables, patients=patients))
    report = wh.visit_report_from_visits(tables.visits, dims, export=True)
    pub.write_documents(pub.number_rows(report, document_order, "_id"), os.path.join(folder, "patient_visit_documents"))

    persons = expired.select("patient_id", *[unmarked(c).alias(f"person_{c}") for c in PERSON])
    keyed = lines.select("*", *[unmarked(c).alias(f"line_{c}") for c in PERSON])
    keys = persons.drop("patient_id").distinct()
    write_snapshot(keyed.join(keys, _same_person(keyed, keys), "left_anti").select(*lines.columns), os.path.join(folder, "patient_lines"))

    per_person = keyed.groupBy(*[f"line_{c}" for c in PERSON]).agg(F.count(F.lit(1)).alias("landed_lines"))
    landed = persons.join(per_person, _same_person(per_person, persons)).select("patient_id", "landed_lines")
    versions = history.groupBy("patient_id").agg(F.count(F.lit(1)).alias("history_versions"))
    documents = (wh.fact_visits(tables.visits, dims).join(dims.patients.select("patient_key", "patient_id"), "patient_key")
                 .groupBy("patient_id").agg(F.count(F.lit(1)).alias("documents")))
    found = expired.select("patient_id", "last_visit")
    for part in (versions, documents, landed):
        found = found.join(part, "patient_id", "left")
    return found.fillna(0, ["history_versions", "documents", "landed_lines"])
