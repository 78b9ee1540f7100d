"""The clinic warehouse: conformed dimensions, first loads, facts and star reports.

Dimensions are small lookup tables except patients, which grows with the business.
Small dimensions are broadcast after a size check; the patient dimension joins by
shuffle on ``patient_id`` (adaptive execution splits the walk-in patient's hot
partition). The calendar key is arithmetic (see ``operators.calendar``), so facts
never join the calendar.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.parse import shift_hours
from starload.functions.text import checked_state, full_name
from starload.operators.calendar import DEFAULT_CALENDAR, Calendar
from starload.operators.keys import assign_keys
from starload.operators.lookup import small_side

# The member that stands in for a missing or unknown doctor:
# (doctor_id, full name, e-mail, city, state, zip).
UNKNOWN_DOCTOR = (-1, "No Doctor", "N/A", "N/A", "N/A", "0")

# Width of the patient full name in the patient dimension.
PATIENT_NAME_WIDTH = 100

# Date the first load of the patient dimension opens its versions, unless given.
FIRST_LOAD_DATE = dt.date(2000, 1, 1)


# --- conforming: operational and scheduling rows -> dimension source rows ---------

def conform_clinics(clinics: DataFrame) -> DataFrame:
    """Clinic dimension rows: ID, name, city, state and zip as given."""
    return clinics.select(
        F.col("clinic_id").cast("int").alias("clinic_id"),
        F.col("clinic_name").alias("clinic_name"),
        F.col("city").alias("clinic_city"),
        F.col("state").alias("clinic_state"),
        F.col("zip").cast("string").alias("clinic_zip"))


def conform_doctors(doctors: DataFrame) -> DataFrame:
    """Doctor dimension rows plus the unknown-doctor member; identical rows once.

    The full name joins first and last name (null if either is null); city and state
    are trimmed, and a state longer than two characters is flagged '(ERROR) '.
    """
    rows = doctors.select(
        F.col("doctor_id").cast("int").alias("doctor_id"),
        full_name("first_name", "last_name").alias("doctor_full_name"),
        F.col("email_address").alias("doctor_email_address"),
        F.trim("city").alias("doctor_city"),
        checked_state("state").alias("doctor_state"),
        F.col("zip").cast("string").alias("doctor_zip"))
    unknown = doctors.sparkSession.createDataFrame([UNKNOWN_DOCTOR], rows.schema)
    return rows.unionByName(unknown).distinct()


def conform_shifts(shifts: DataFrame) -> DataFrame:
    """Shift dimension rows: ID with start and end as HH:mm:ss text."""
    return shifts.select(F.col("shift_id").cast("int").alias("shift_id"),
                         F.col("shift_start").cast("string").alias("shift_start"),
                         F.col("shift_end").cast("string").alias("shift_end"))


def conform_procedures(procedures: DataFrame) -> DataFrame:
    """Procedure dimension rows with the exact list charge."""
    return procedures.select(
        F.col("procedure_id").cast("int").alias("procedure_id"),
        F.col("procedure_name").alias("procedure_name"),
        F.col("procedure_desc").alias("procedure_desc"),
        F.col("charge").cast("decimal(19,4)").alias("procedure_charge"))


def conform_patients(patients: DataFrame) -> DataFrame:
    """Patient dimension source rows: full name cut to 100 characters and address."""
    return patients.select(
        F.col("patient_id").cast("bigint").alias("patient_id"),
        full_name("fname", "lname", PATIENT_NAME_WIDTH).alias("patient_full_name"),
        F.col("city").alias("patient_city"),
        F.col("state").alias("patient_state"),
        F.col("zip_code").cast("string").alias("patient_zip_code"))


# --- first loads: keys 1.. in ascending natural ID ------------------------------

def first_load(conformed: DataFrame, id_col: str, key_col: str) -> DataFrame:
    """Key a conformed dimension 1, 2, ... in ascending ``id_col`` order."""
    keyed = assign_keys(conformed, [id_col], key_col, 0, landed=True)  # conforming is a projection
    return keyed.select(F.col(key_col).cast("int").alias(key_col), *conformed.columns)


def patient_first_load(conformed: DataFrame, as_of=FIRST_LOAD_DATE) -> DataFrame:
    """First Type 2 load: one current version per patient opened on ``as_of``."""
    keyed = first_load(conformed, "patient_id", "patient_key")
    return keyed.select("*", F.lit(as_of).cast("date").alias("start_date"),
                        F.lit(None).cast("date").alias("end_date"),
                        F.lit(1).alias("is_current"))


@dataclass
class Dimensions:
    """The keyed dimensions a fact resolves against."""
    clinics: DataFrame
    doctors: DataFrame
    procedures: DataFrame
    shifts: DataFrame
    patients: DataFrame
    calendar: Calendar = DEFAULT_CALENDAR


class FirstLoadDimensions:
    """All dimensions as a first load from the operational and scheduling tables; each is
    built on first use, so a job keys only the dimensions that it joins."""

    calendar: Calendar = DEFAULT_CALENDAR

    def __init__(self, tables):
        self._tables = tables

    @cached_property
    def clinics(self) -> DataFrame:
        return first_load(conform_clinics(self._tables.clinics), "clinic_id", "clinic_key")

    @cached_property
    def doctors(self) -> DataFrame:
        return first_load(conform_doctors(self._tables.doctors), "doctor_id", "doctor_key")

    @cached_property
    def procedures(self) -> DataFrame:
        return first_load(conform_procedures(self._tables.procedure_catalog), "procedure_id", "procedure_key")

    @cached_property
    def shifts(self) -> DataFrame:
        return first_load(conform_shifts(self._tables.shifts), "shift_id", "shift_key")

    @cached_property
    def patients(self) -> DataFrame:
        return patient_first_load(conform_patients(self._tables.patients))


def first_load_dimensions(tables) -> FirstLoadDimensions:
    return FirstLoadDimensions(tables)


# --- facts --------------------------------------------------------------------------

def clinic_code_id(code: str | Column) -> Column:
    """Operational clinic codes are 100 x clinic ID plus a room: integer-divide by 100."""
    c = (F.col(code) if isinstance(code, str) else code).cast("bigint")
    return ((c - c % 100) / 100).cast("int")


def unknown_doctor_key(doctors: DataFrame) -> Column:
    """Key of the unknown-doctor member, read once as a scalar."""
    row = doctors.where(F.col("doctor_id") == UNKNOWN_DOCTOR[0]).select("doctor_key").first()
    return F.lit(row["doctor_key"] if row else None).cast("int")


def visit_star(visits: DataFrame, dims: Dimensions, patient_versions: str = "current",
               carry: tuple[str, ...] = ()) -> DataFrame:
    """Resolve every visit to its dimension keys; visits missing a required member drop.

    Required: a calendar day for the visit date, a patient version (the current one,
    or with ``patient_versions='as_of_visit'`` the version valid on the visit date),
    the clinic of the code, and the procedure. A null or unknown doctor resolves to
    the unknown member. The visit's own time and clinic ID stay beside the keys, and so do
    the patient dimension columns that ``carry`` names (for reports built in the same pass).
    """
    cal = dims.calendar
    v = visits.select(
        F.col("visit_id").cast("bigint").alias("visit_key"), "visit_ts",
        cal.key_of_day("visit_ts").alias("date_key"),
        F.to_date("visit_ts").alias("_visit_date"),
        clinic_code_id("clinic").alias("_clinic_id"),
        F.col("patient_id").cast("bigint").alias("_patient_id"),
        F.col("doctor_id").cast("int").alias("_doctor_id"),
        F.col("procedure_id").cast("int").alias("_procedure_id"),
        F.col("charge").cast("decimal(19,4)").alias("procedure_visit_charge"),
    ).where(F.col("date_key").isNotNull())

    pat_cols = ["patient_id", "patient_key", "start_date", "end_date", *carry]
    if patient_versions == "current":
        p = dims.patients.where(F.col("is_current") == 1).select(*pat_cols)
        v = v.join(p, v["_patient_id"] == p["patient_id"], "inner")
    else:
        p = dims.patients.select(*pat_cols)
        valid = ((v["_patient_id"] == p["patient_id"]) & (p["start_date"] <= v["_visit_date"])
                 & (p["end_date"].isNull() | (v["_visit_date"] < p["end_date"])))
        v = v.join(p, valid, "inner")

    clinics = small_side(dims.clinics.select("clinic_id", "clinic_key"))
    procs = small_side(dims.procedures.select("procedure_id", "procedure_key"))
    docs = small_side(dims.doctors.select("doctor_id", "doctor_key"))
    v = (v.join(clinics, v["_clinic_id"] == clinics["clinic_id"], "inner")
         .join(procs, v["_procedure_id"] == procs["procedure_id"], "inner")
         .join(docs, v["_doctor_id"] == docs["doctor_id"], "left"))
    return v.select(
        "visit_key", F.col("date_key").cast("int").alias("date_key"),
        F.col("clinic_key").cast("int").alias("clinic_key"),
        F.col("patient_key").cast("int").alias("patient_key"),
        F.coalesce(F.col("doctor_key"), unknown_doctor_key(dims.doctors)).cast("int").alias("doctor_key"),
        F.col("procedure_key").cast("int").alias("procedure_key"),
        "procedure_visit_charge", "visit_ts", "clinic_id", *carry)


FACT_VISIT_COLUMNS = ["visit_key", "date_key", "clinic_key", "patient_key", "doctor_key",
                      "procedure_key", "procedure_visit_charge"]


def fact_visits(visits: DataFrame, dims: Dimensions, patient_versions: str = "current",
                compat: bool = False) -> DataFrame:
    """The visit fact: one row per visit that resolves all required members.

    With ``compat=True`` the clinic, patient, doctor and procedure key columns hold
    the natural IDs instead of surrogates (a null doctor stores the unknown member's
    surrogate, an unknown doctor ID passes through), as legacy warehouses did.
    """
    if not compat:
        return visit_star(visits, dims, patient_versions).select(*FACT_VISIT_COLUMNS)
    ids = visits.select(F.col("visit_id").cast("bigint").alias("_vid"),
                        clinic_code_id("clinic").alias("_cid"), "patient_id", "doctor_id",
                        "procedure_id")
    star = visit_star(visits, dims, patient_versions)
    joined = star.join(ids, star["visit_key"] == ids["_vid"])
    return joined.select(
        "visit_key", "date_key", F.col("_cid").alias("clinic_key"),
        F.col("patient_id").cast("bigint").alias("patient_key"),
        F.coalesce(F.col("doctor_id"), unknown_doctor_key(dims.doctors)).cast("int").alias("doctor_key"),
        F.col("procedure_id").cast("int").alias("procedure_key"), "procedure_visit_charge")


def dropped_fact_visits(visits: DataFrame, dims: Dimensions) -> DataFrame:
    """Visits the fact leaves out, each with the first reason that applies.

    Reasons in order: 'outside_calendar', 'no_current_patient', 'unknown_clinic',
    'unknown_procedure'. Kept plus dropped covers every visit exactly once.
    """
    cal = dims.calendar
    cur = dims.patients.where(F.col("is_current") == 1).select(
        F.col("patient_id").alias("_pid"), F.lit(True).alias("_has_patient"))
    clinics = small_side(dims.clinics.select(F.col("clinic_id").alias("_cid"),
                                             F.lit(True).alias("_has_clinic")))
    procs = small_side(dims.procedures.select(F.col("procedure_id").alias("_prid"),
                                              F.lit(True).alias("_has_proc")))
    v = visits.select("visit_id", "visit_ts", "patient_id",
                      clinic_code_id("clinic").alias("_clinic_id"),
                      F.col("procedure_id").cast("int").alias("_procedure_id"))
    v = (v.join(cur, v["patient_id"] == cur["_pid"], "left")
         .join(clinics, v["_clinic_id"] == clinics["_cid"], "left")
         .join(procs, v["_procedure_id"] == procs["_prid"], "left"))
    day = F.to_date("visit_ts")
    reason = (F.when(F.col("visit_ts").isNull() | ~cal.in_range(day), "outside_calendar")
              .when(F.col("_has_patient").isNull(), "no_current_patient")
              .when(F.col("_has_clinic").isNull(), "unknown_clinic")
              .when(F.col("_has_proc").isNull(), "unknown_procedure"))
    return (v.select(F.col("visit_id").cast("bigint").alias("visit_id"), reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def dropped_shift_assignments(doctor_shifts: DataFrame, dims: Dimensions) -> DataFrame:
    """Shift assignments the doctor-shift fact leaves out, each with the first reason.

    Reasons in order: 'not_a_calendar_day' (null date, a time of day, or outside the
    calendar), 'unknown_clinic', 'unknown_shift', 'unknown_doctor'. Kept plus dropped
    covers every assignment exactly once.
    """
    cal = dims.calendar
    clinics = small_side(dims.clinics.select(F.col("clinic_id").alias("_cid"),
                                             F.lit(True).alias("_has_clinic")))
    shifts = small_side(dims.shifts.select(F.col("shift_id").alias("_sid"),
                                           F.lit(True).alias("_has_shift")))
    docs = small_side(dims.doctors.select(F.col("doctor_id").alias("_did"),
                                          F.lit(True).alias("_has_doctor")))
    s = doctor_shifts.select("doctor_shift_id", cal.key_of_midnight("shift_date").alias("_key"),
                             F.col("clinic_id").cast("int").alias("_clinic"),
                             F.col("shift_id").cast("int").alias("_shift"),
                             F.col("doctor_id").cast("int").alias("_doctor"))
    s = (s.join(clinics, s["_clinic"] == clinics["_cid"], "left")
         .join(shifts, s["_shift"] == shifts["_sid"], "left")
         .join(docs, s["_doctor"] == docs["_did"], "left"))
    reason = (F.when(F.col("_key").isNull(), "not_a_calendar_day")
              .when(F.col("_has_clinic").isNull(), "unknown_clinic")
              .when(F.col("_has_shift").isNull(), "unknown_shift")
              .when(F.col("_has_doctor").isNull(), "unknown_doctor"))
    return (s.select(F.col("doctor_shift_id").cast("bigint").alias("doctor_shift_id"),
                     reason.alias("reason")).where(F.col("reason").isNotNull()))


FACT_SHIFT_COLUMNS = ["doctor_shift_id", "shift_date_key", "clinic_key", "shift_key",
                      "doctor_key", "hours_worked"]


def shift_star(doctor_shifts: DataFrame, dims: Dimensions) -> DataFrame:
    """Shift assignments that find a calendar day (midnight only), clinic, shift and doctor:
    the fact's columns, and the clinic, doctor, date and clock times themselves."""
    cal = dims.calendar
    s = doctor_shifts.select(
        F.col("doctor_shift_id").cast("bigint").alias("doctor_shift_id"), "shift_date",
        cal.key_of_midnight("shift_date").alias("shift_date_key"),
        F.col("clinic_id").cast("int").alias("_clinic_id"),
        F.col("shift_id").cast("int").alias("_shift_id"),
        F.col("doctor_id").cast("int").alias("_doctor_id"),
    ).where(F.col("shift_date_key").isNotNull())
    clinics = small_side(dims.clinics.select("clinic_id", "clinic_key"))
    shifts = small_side(dims.shifts.select("shift_id", "shift_key", "shift_start", "shift_end"))
    docs = small_side(dims.doctors.select("doctor_id", "doctor_key"))
    s = (s.join(clinics, s["_clinic_id"] == clinics["clinic_id"], "inner")
         .join(shifts, s["_shift_id"] == shifts["shift_id"], "inner")
         .join(docs, s["_doctor_id"] == docs["doctor_id"], "inner"))
    return s.select(
        "doctor_shift_id", F.col("shift_date_key").cast("int").alias("shift_date_key"),
        F.col("clinic_key").cast("int").alias("clinic_key"),
        F.col("shift_key").cast("int").alias("shift_key"),
        F.col("doctor_key").cast("int").alias("doctor_key"),
        shift_hours("shift_start", "shift_end").alias("hours_worked"),
        clinics["clinic_id"], docs["doctor_id"], "shift_date", "shift_start", "shift_end")


def fact_doctor_shifts(doctor_shifts: DataFrame, dims: Dimensions) -> DataFrame:
    """The doctor-shift fact: date, clinic, shift and doctor keys, and hours worked on hour
    boundaries, wrapping overnight shifts."""
    return shift_star(doctor_shifts, dims).select(*FACT_SHIFT_COLUMNS)


# --- star reports -------------------------------------------------------------------

def _iso_date(cal: Calendar, key: str) -> Column:
    return F.date_format(cal.date_of_key(F.col(key)), "yyyy-MM-dd")


REPORT_VISIT_COLUMNS = ["visit_date", "clinic_name", "clinic_city", "clinic_state",
                        "procedure_name", "procedure_desc", "patient_full_name",
                        "doctor_full_name", "procedure_visit_charge"]
EXPORT_VISIT_COLUMNS = ["visit_date", "clinic_name", "clinic_city", "clinic_state",
                        "procedure_name", "patient_full_name", "patient_city", "patient_state",
                        "doctor_full_name", "procedure_visit_charge"]


def _visit_report_frame(fact: DataFrame, dims: Dimensions, patients_joined: bool) -> DataFrame:
    clinics = small_side(dims.clinics.select("clinic_key", "clinic_name", "clinic_city",
                                             "clinic_state"))
    procs = small_side(dims.procedures.select("procedure_key", "procedure_name", "procedure_desc"))
    docs = small_side(dims.doctors.select("doctor_key", "doctor_full_name"))
    r = fact
    if not patients_joined:
        pats = dims.patients.select("patient_key", "patient_full_name", "patient_city",
                                    "patient_state")
        r = r.join(pats, "patient_key", "inner")
    r = (r.join(clinics, "clinic_key", "inner").join(procs, "procedure_key", "inner")
         .join(docs, "doctor_key", "inner"))
    return r.withColumn("visit_date", _iso_date(dims.calendar, "date_key"))


def report_patient_visits(fact: DataFrame, dims: Dimensions, compat: bool = False) -> DataFrame:
    """One row per visit fact with date, clinic, procedure, patient, doctor and charge.

    With ``compat=True`` the fact's key columns are read as natural IDs (see
    :func:`fact_visits`) and joined to the dimensions' IDs, so a patient with several
    versions repeats the visit once per version.
    """
    if compat:
        fact = _natural_to_surrogate(fact, dims)
    return _visit_report_frame(fact, dims, False).select(*REPORT_VISIT_COLUMNS)


def _natural_to_surrogate(fact: DataFrame, dims: Dimensions) -> DataFrame:
    """Join natural-ID key columns to every dimension row carrying that ID."""
    pairs = [("clinic_key", dims.clinics, "clinic_id"), ("patient_key", dims.patients, "patient_id"),
             ("doctor_key", dims.doctors, "doctor_id"), ("procedure_key", dims.procedures,
                                                         "procedure_id")]
    out = fact
    for key, dim, id_col in pairs:
        m = small_side(dim.select(F.col(id_col).cast("bigint").alias("_nat"), F.col(key).alias("_sur")))
        out = (out.join(m, out[key].cast("bigint") == m["_nat"], "inner")
               .drop(key, "_nat").withColumnRenamed("_sur", key))
    return out


def report_patient_visits_export(fact: DataFrame, dims: Dimensions) -> DataFrame:
    """Export variant: no procedure description; patient city and state added."""
    return _visit_report_frame(fact, dims, False).select(*EXPORT_VISIT_COLUMNS)


def visit_report_from_visits(visits: DataFrame, dims: Dimensions, export: bool = False) -> DataFrame:
    """Build the visit report straight from operational visits in one pass.

    Equivalent to building the fact and joining it to its dimensions, but the
    patient dimension is joined once (while resolving the key) instead of twice.
    """
    carry = ("patient_full_name", "patient_city", "patient_state")
    enriched = visit_star(visits, dims, "current", carry)
    r = _visit_report_frame(enriched, dims, True)
    return r.select(*(EXPORT_VISIT_COLUMNS if export else REPORT_VISIT_COLUMNS))


REPORT_SHIFT_COLUMNS = ["shift_date", "clinic_name", "clinic_city", "clinic_state", "shift_id",
                        "shift_start", "shift_end", "doctor_full_name", "hours_worked"]


def report_doctor_shifts(fact: DataFrame, dims: Dimensions) -> DataFrame:
    """One row per shift fact with date, clinic, shift and doctor names and hours."""
    clinics = small_side(dims.clinics.select("clinic_key", "clinic_name", "clinic_city",
                                             "clinic_state"))
    shifts = small_side(dims.shifts.select("shift_key", "shift_id", "shift_start", "shift_end"))
    docs = small_side(dims.doctors.select("doctor_key", "doctor_full_name"))
    r = (fact.join(clinics, "clinic_key", "inner").join(shifts, "shift_key", "inner")
         .join(docs, "doctor_key", "inner"))
    return r.withColumn("shift_date", _iso_date(dims.calendar, "shift_date_key")) \
        .select(*REPORT_SHIFT_COLUMNS)
