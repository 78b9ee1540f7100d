"""Warehouse jobs: dimensions, facts, star reports and their analyses.

Each job takes a session and the folder holding the source tables, and returns a
lazy DataFrame. Dimensions are a first load (keys 1.. in ascending natural ID).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators import checks
from starload.operators.calendar import date_dimension
from starload.operators.keys import surrogate_keys_after
from starload.operators.lookup import small_side
from starload.plans import warehouse as wh
from starload.sources.tables import Tables


def _dims(spark: SparkSession, root: str) -> tuple[Tables, wh.Dimensions]:
    t = Tables(spark, root)
    return t, wh.first_load_dimensions(t)


# --- conforming -------------------------------------------------------------------

def conform_clinics(spark: SparkSession, root: str) -> DataFrame:
    """Clinic dimension rows from the scheduling clinics."""
    return wh.conform_clinics(Tables(spark, root).clinics)


def conform_doctors(spark: SparkSession, root: str) -> DataFrame:
    """Doctor dimension rows from the scheduling doctors, plus the unknown member."""
    return wh.conform_doctors(Tables(spark, root).doctors)


def conform_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Shift dimension rows from the scheduling shifts."""
    return wh.conform_shifts(Tables(spark, root).shifts)


def conform_procedures(spark: SparkSession, root: str) -> DataFrame:
    """Procedure dimension rows from the procedure catalog."""
    return wh.conform_procedures(Tables(spark, root).procedure_catalog)


def conform_patients(spark: SparkSession, root: str) -> DataFrame:
    """Patient dimension source rows from operational patients."""
    return wh.conform_patients(Tables(spark, root).patients)


# Current maximum surrogate key that new patient members continue from.
PATIENT_KEY_START = 1000


def assign_surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Dense surrogate keys after the current maximum for every distinct patient ID."""
    patients = Tables(spark, root).patients
    return surrogate_keys_after(patients, "patient_id", PATIENT_KEY_START).select(
        F.col("patient_id").cast("bigint"), F.col("surrogate_key").cast("bigint"))


# --- facts ----------------------------------------------------------------------------

def fact_visits(spark: SparkSession, root: str) -> DataFrame:
    """The visit fact over a first load of the dimensions."""
    t, d = _dims(spark, root)
    return wh.fact_visits(t.visits, d)


def fact_doctor_shifts(spark: SparkSession, root: str) -> DataFrame:
    """The doctor-shift fact over a first load of the dimensions."""
    t, d = _dims(spark, root)
    return wh.fact_doctor_shifts(t.doctor_shifts, d)


def dropped_fact_visits(spark: SparkSession, root: str) -> DataFrame:
    """Operational visits the visit fact leaves out, with the reason."""
    t, d = _dims(spark, root)
    return wh.dropped_fact_visits(t.visits, d)


def dropped_shift_assignments(spark: SparkSession, root: str) -> DataFrame:
    """Shift assignments the doctor-shift fact leaves out, with the reason."""
    t, d = _dims(spark, root)
    return wh.dropped_shift_assignments(t.doctor_shifts, d)


def fact_visits_legacy(spark: SparkSession, root: str) -> DataFrame:
    """The visit fact as legacy warehouses stored it: natural IDs in the clinic,
    patient, doctor and procedure key columns (for reconciling with such a warehouse)."""
    t, d = _dims(spark, root)
    return wh.fact_visits(t.visits, d, compat=True)


# --- reports --------------------------------------------------------------------------

def report_patient_visits(spark: SparkSession, root: str) -> DataFrame:
    """Denormalised patient-visit report, one row per visit fact."""
    t, d = _dims(spark, root)
    return wh.visit_report_from_visits(t.visits, d)


def report_patient_visits_export(spark: SparkSession, root: str) -> DataFrame:
    """Export variant of the patient-visit report (patient city and state, no description)."""
    t, d = _dims(spark, root)
    return wh.visit_report_from_visits(t.visits, d, export=True)


def report_doctor_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Denormalised doctor-shift report, one row per shift fact."""
    t, d = _dims(spark, root)
    return wh.report_doctor_shifts(wh.fact_doctor_shifts(t.doctor_shifts, d), d)


def clinic_daily_charges(spark: SparkSession, root: str) -> DataFrame:
    """Visits and exact charged amount per clinic and day, from the visit report."""
    r = report_patient_visits(spark, root)
    return r.groupBy("visit_date", "clinic_name").agg(
        F.count(F.lit(1)).alias("visits"),
        F.sum("procedure_visit_charge").cast("decimal(29,4)").alias("total_charge"))


def doctor_hours_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Shifts and hours worked per doctor and month, from the doctor-shift fact."""
    t, d = _dims(spark, root)
    fact = wh.fact_doctor_shifts(t.doctor_shifts, d)
    docs = small_side(d.doctors.select("doctor_key", "doctor_id"))
    month = F.year(d.calendar.date_of_key(F.col("shift_date_key"))) * 100 + \
        F.month(d.calendar.date_of_key(F.col("shift_date_key")))
    return (fact.join(docs, "doctor_key").groupBy("doctor_id", month.cast("int").alias("month_id"))
            .agg(F.count(F.lit(1)).alias("shifts"),
                 F.sum("hours_worked").cast("bigint").alias("hours")))


def visits_without_shift(spark: SparkSession, root: str) -> DataFrame:
    """Visits by a known doctor at a known clinic with no shift there that day.

    Both sides are reduced to the (doctor, clinic, day) grain before the anti join;
    the shift side is aggregated to distinct triples first.
    """
    t = Tables(spark, root)
    docs = small_side(t.doctors.select(F.col("doctor_id").cast("int").alias("doctor_id")).distinct())
    clinics = small_side(t.clinics.select(F.col("clinic_id").cast("int").alias("clinic_id")).distinct())
    v = t.visits.select(
        "visit_id", F.col("doctor_id").cast("int").alias("doctor_id"),
        wh.clinic_code_id("clinic").alias("clinic_id"),
        F.to_date("visit_ts").alias("visit_date")).where(
        F.col("visit_date").isNotNull() & F.col("doctor_id").isNotNull())
    v = v.join(docs, "doctor_id", "left_semi").join(clinics, "clinic_id", "left_semi")
    shifts = t.doctor_shifts.select(
        F.col("doctor_id").cast("int").alias("doctor_id"),
        F.col("clinic_id").cast("int").alias("clinic_id"),
        F.to_date("shift_date").alias("visit_date")).distinct()
    return (v.join(shifts, ["doctor_id", "clinic_id", "visit_date"], "left_anti")
            .select(F.col("visit_id").cast("bigint"), "doctor_id", "clinic_id", "visit_date"))


# Base-2 logarithm of the distinct-patient sketch's size: under 1% error, well inside a
# 5% tolerance, and near exact for small groups.
DISTINCT_LOG_SIZE = 14


def approx_distinct_patients_by_clinic_month(spark: SparkSession, root: str) -> DataFrame:
    """Visits (exact) and distinct patients (HyperLogLog sketches, near exact for small groups) per clinic and month."""
    t = Tables(spark, root)
    clinics = small_side(t.clinics.select(F.col("clinic_id").cast("int").alias("clinic_id")))
    v = t.visits.where(F.col("visit_ts").isNotNull()).select(
        wh.clinic_code_id("clinic").alias("clinic_id"),
        (F.year("visit_ts") * 100 + F.month("visit_ts")).cast("int").alias("month_id"),
        "patient_id")
    return (v.join(clinics, "clinic_id", "left_semi").groupBy("clinic_id", "month_id")
            .agg(F.count(F.lit(1)).alias("visits"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("patient_id", DISTINCT_LOG_SIZE)).cast("bigint")
                 .alias("distinct_patients")))


# Rank accuracy of the percentile sketch: 1 / accuracy of the group size.
PERCENTILE_ACCURACY = 10_000


def charge_quantiles_by_procedure(spark: SparkSession, root: str) -> DataFrame:
    """Visit count, list price, and approximate median and 90th percentile charge per
    procedure, from a mergeable percentile sketch (no group is gathered whole)."""
    t = Tables(spark, root)
    procs = small_side(t.procedure_catalog.select(
        F.col("procedure_id").cast("int").alias("procedure_id"),
        F.col("charge").cast("decimal(19,4)").alias("list_charge")))
    v = t.visits.where(F.col("charge").isNotNull()).select(
        F.col("procedure_id").cast("int").alias("procedure_id"), "charge")
    agg = v.groupBy("procedure_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.percentile_approx("charge", [0.5, 0.9], PERCENTILE_ACCURACY).alias("_q"))
    return agg.join(procs, "procedure_id").select(
        "procedure_id", "visits", "list_charge",
        F.col("_q")[0].cast("decimal(19,4)").alias("median_charge"),
        F.col("_q")[1].cast("decimal(19,4)").alias("p90_charge"))


# --- checks ---------------------------------------------------------------------------

def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Operational references that point at no row, with how many rows carry each."""
    t = Tables(spark, root)
    v, ds = t.visits, t.doctor_shifts
    parts = [
        checks.check_foreign_key(v, "visits", "patient_id", F.col("patient_id"), t.patients, "patient_id"),
        checks.check_foreign_key(v, "visits", "doctor_id", F.col("doctor_id"), t.doctors, "doctor_id"),
        checks.check_foreign_key(v, "visits", "procedure_id", F.col("procedure_id"),
                                 t.procedure_catalog, "procedure_id"),
        checks.check_foreign_key(v, "visits", "clinic", wh.clinic_code_id("clinic"), t.clinics, "clinic_id"),
        checks.check_foreign_key(ds, "doctor_shifts", "clinic_id", F.col("clinic_id"), t.clinics, "clinic_id"),
        checks.check_foreign_key(ds, "doctor_shifts", "shift_id", F.col("shift_id"), t.shifts, "shift_id"),
        checks.check_foreign_key(ds, "doctor_shifts", "doctor_id", F.col("doctor_id"), t.doctors, "doctor_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """The same visit, or the same shift assignment, recorded under several IDs."""
    t = Tables(spark, root)
    return checks.check_unique(
        t.visits, ["visit_ts", "clinic", "patient_id", "doctor_id", "procedure_id"],
        "visit_id", "visits").unionByName(checks.check_unique(
            t.doctor_shifts, ["shift_date", "clinic_id", "shift_id", "doctor_id"],
            "doctor_shift_id", "doctor_shifts"))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Dimension rows that would break the warehouse's NOT NULL columns."""
    t = Tables(spark, root)
    frames = [
        ("dim_clinics", wh.conform_clinics(t.clinics), "clinic_id"),
        ("dim_doctors", wh.conform_doctors(t.doctors), "doctor_id"),
        ("dim_procedures", wh.conform_procedures(t.procedure_catalog), "procedure_id"),
        ("dim_shifts", wh.conform_shifts(t.shifts), "shift_id"),
        ("dim_patients", wh.conform_patients(t.patients), "patient_id"),
    ]
    out = None
    for name, df, id_col in frames:
        part = checks.check_not_null(df, name, df.columns, id_col)
        out = part if out is None else out.unionByName(part)
    return out


# Display order and names of the warehouse tables in the row-count summary.
WAREHOUSE_TABLES = ["dim_dates", "dim_clinics", "dim_doctors", "dim_patients", "dim_procedures",
                    "dim_shifts", "fact_doctor_shifts", "fact_visits", "etl_log"]


def warehouse_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables a first warehouse load produces, by name."""
    t, d = _dims(spark, root)
    return {
        "dim_dates": date_dimension(spark, d.calendar),
        "dim_clinics": d.clinics, "dim_doctors": d.doctors, "dim_patients": d.patients,
        "dim_procedures": d.procedures, "dim_shifts": d.shifts,
        "fact_doctor_shifts": wh.fact_doctor_shifts(t.doctor_shifts, d),
        "fact_visits": wh.fact_visits(t.visits, d),
        "etl_log": t.etl_log,
    }


def row_counts(frames: dict[str, DataFrame], order: list[str]) -> DataFrame:
    """One row per table, in display order: (sort_col, table_name, row_count).

    Each table is counted by a global aggregate, which yields 0 for an empty table.
    """
    out = None
    for i, name in enumerate(order, start=1):
        part = frames[name].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(i).alias("sort_col"), F.lit(name).alias("table_name"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out


def warehouse_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of every warehouse table in display order, zero when empty."""
    return row_counts(warehouse_tables(spark, root), WAREHOUSE_TABLES).orderBy("sort_col")


def register_views(spark: SparkSession, root: str) -> DataFrame:
    """Publish reports and dimensions as named temporary views, then count each view.

    Registering replaces an existing view of the same name.
    """
    t, d = _dims(spark, root)
    views = {
        "rpt_doctor_shifts": wh.report_doctor_shifts(wh.fact_doctor_shifts(t.doctor_shifts, d), d),
        "rpt_patient_visits": wh.visit_report_from_visits(t.visits, d),
        "rpt_patient_visits_export": wh.visit_report_from_visits(t.visits, d, export=True),
        "dim_clinics": d.clinics, "dim_doctors": d.doctors, "dim_patients": d.patients,
        "dim_procedures": d.procedures, "dim_shifts": d.shifts,
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    out = None
    for name in views:
        part = spark.sql(f"SELECT '{name}' AS view_name, COUNT(*) AS row_count FROM {name}")
        out = part if out is None else out.unionByName(part)
    return out


# --- reference SQL (DuckDB dialect) ------------------------------------------------------
# Independent statements of what the jobs above return, written over the source
# tables registered as views under their own names. Tests compare each job with its
# statement.

_DIM_KEYS_SQL = """
dc AS (SELECT *, CAST(row_number() OVER (ORDER BY clinic_id) AS INT) AS clinic_key FROM clinics),
dd AS (SELECT *, CAST(row_number() OVER (ORDER BY doctor_id) AS INT) AS doctor_key FROM (
        SELECT DISTINCT doctor_id, first_name || ' ' || last_name AS doctor_full_name
        FROM doctors UNION ALL SELECT -1, 'No Doctor')),
dp AS (SELECT *, CAST(row_number() OVER (ORDER BY patient_id) AS INT) AS patient_key,
              substring(fname || ' ' || lname, 1, 100) AS patient_full_name FROM patients),
dpr AS (SELECT *, CAST(row_number() OVER (ORDER BY procedure_id) AS INT) AS procedure_key
        FROM procedure_catalog),
ds AS (SELECT *, CAST(row_number() OVER (ORDER BY shift_id) AS INT) AS shift_key FROM shifts)
"""

CONFORM_CLINICS_SQL = """
SELECT clinic_id, clinic_name, city AS clinic_city, state AS clinic_state, zip AS clinic_zip
FROM clinics
"""

CONFORM_DOCTORS_SQL = """
SELECT DISTINCT * FROM (
  SELECT doctor_id, first_name || ' ' || last_name AS doctor_full_name,
         email_address AS doctor_email_address, trim(city) AS doctor_city,
         CASE WHEN length(trim(state)) > 2 THEN '(ERROR) ' || trim(state) ELSE trim(state) END
           AS doctor_state,
         zip AS doctor_zip
  FROM doctors
  UNION ALL SELECT -1, 'No Doctor', 'N/A', 'N/A', 'N/A', '0')
"""

CONFORM_SHIFTS_SQL = "SELECT shift_id, shift_start, shift_end FROM shifts"

CONFORM_PROCEDURES_SQL = """
SELECT procedure_id, procedure_name, procedure_desc, charge AS procedure_charge
FROM procedure_catalog
"""

CONFORM_PATIENTS_SQL = """
SELECT patient_id, substring(fname || ' ' || lname, 1, 100) AS patient_full_name,
       city AS patient_city, state AS patient_state, zip_code AS patient_zip_code
FROM patients
"""

ASSIGN_SURROGATE_KEYS_SQL = """
SELECT patient_id, CAST(1000 + dense_rank() OVER (ORDER BY patient_id) AS BIGINT) AS surrogate_key
FROM (SELECT DISTINCT patient_id FROM patients)
"""

FACT_VISITS_SQL = "WITH " + _DIM_KEYS_SQL + """
SELECT v.visit_id AS visit_key,
       CAST(date_diff('day', DATE '2000-01-01', CAST(v.visit_ts AS DATE)) + 1 AS INT) AS date_key,
       dc.clinic_key, dp.patient_key,
       COALESCE(dd.doctor_key, (SELECT doctor_key FROM dd WHERE doctor_id = -1)) AS doctor_key,
       dpr.procedure_key, v.charge AS procedure_visit_charge
FROM visits v
JOIN dp ON dp.patient_id = v.patient_id
JOIN dc ON dc.clinic_id = (v.clinic - v.clinic % 100) // 100
JOIN dpr ON dpr.procedure_id = v.procedure_id
LEFT JOIN dd ON dd.doctor_id = v.doctor_id
WHERE CAST(v.visit_ts AS DATE) BETWEEN DATE '2000-01-01' AND DATE '2030-12-31'
"""

DROPPED_FACT_VISITS_SQL = """
SELECT visit_id, CASE
    WHEN visit_ts IS NULL OR CAST(visit_ts AS DATE) NOT BETWEEN DATE '2000-01-01' AND DATE '2030-12-31'
      THEN 'outside_calendar'
    WHEN NOT EXISTS (SELECT 1 FROM patients p WHERE p.patient_id = v.patient_id)
      THEN 'no_current_patient'
    WHEN NOT EXISTS (SELECT 1 FROM clinics c WHERE c.clinic_id = (v.clinic - v.clinic % 100) // 100)
      THEN 'unknown_clinic'
    WHEN NOT EXISTS (SELECT 1 FROM procedure_catalog r WHERE r.procedure_id = v.procedure_id)
      THEN 'unknown_procedure' END AS reason
FROM visits v
WHERE visit_ts IS NULL OR CAST(visit_ts AS DATE) NOT BETWEEN DATE '2000-01-01' AND DATE '2030-12-31'
   OR NOT EXISTS (SELECT 1 FROM patients p WHERE p.patient_id = v.patient_id)
   OR NOT EXISTS (SELECT 1 FROM clinics c WHERE c.clinic_id = (v.clinic - v.clinic % 100) // 100)
   OR NOT EXISTS (SELECT 1 FROM procedure_catalog r WHERE r.procedure_id = v.procedure_id)
"""

FACT_DOCTOR_SHIFTS_SQL = "WITH " + _DIM_KEYS_SQL + """
SELECT s.doctor_shift_id,
       CAST(date_diff('day', DATE '2000-01-01', CAST(s.shift_date AS DATE)) + 1 AS INT) AS shift_date_key,
       dc.clinic_key, ds.shift_key, dd.doctor_key,
       CAST(CASE WHEN h > 0 THEN h ELSE h + 24 END AS INT) AS hours_worked
FROM doctor_shifts s
JOIN dc ON dc.clinic_id = s.clinic_id
JOIN ds ON ds.shift_id = s.shift_id
JOIN dd ON dd.doctor_id = s.doctor_id,
LATERAL (SELECT CAST(split_part(ds.shift_end, ':', 1) AS INT)
              - CAST(split_part(ds.shift_start, ':', 1) AS INT) AS h)
WHERE s.shift_date = date_trunc('day', s.shift_date)
  AND CAST(s.shift_date AS DATE) BETWEEN DATE '2000-01-01' AND DATE '2030-12-31'
"""

_VISIT_REPORT_BODY = """
FROM visits v
JOIN dp ON dp.patient_id = v.patient_id
JOIN dc ON dc.clinic_id = (v.clinic - v.clinic % 100) // 100
JOIN dpr ON dpr.procedure_id = v.procedure_id
LEFT JOIN dd ON dd.doctor_id = v.doctor_id
WHERE CAST(v.visit_ts AS DATE) BETWEEN DATE '2000-01-01' AND DATE '2030-12-31'
"""

REPORT_PATIENT_VISITS_SQL = "WITH " + _DIM_KEYS_SQL + """
SELECT strftime(CAST(v.visit_ts AS DATE), '%Y-%m-%d') AS visit_date, dc.clinic_name,
       dc.city AS clinic_city, dc.state AS clinic_state, dpr.procedure_name, dpr.procedure_desc,
       dp.patient_full_name, COALESCE(dd.doctor_full_name,
         CASE WHEN dd.doctor_id IS NULL THEN 'No Doctor' END) AS doctor_full_name,
       v.charge AS procedure_visit_charge
""" + _VISIT_REPORT_BODY

REPORT_PATIENT_VISITS_EXPORT_SQL = "WITH " + _DIM_KEYS_SQL + """
SELECT strftime(CAST(v.visit_ts AS DATE), '%Y-%m-%d') AS visit_date, dc.clinic_name,
       dc.city AS clinic_city, dc.state AS clinic_state, dpr.procedure_name,
       dp.patient_full_name, dp.city AS patient_city, dp.state AS patient_state,
       COALESCE(dd.doctor_full_name,
         CASE WHEN dd.doctor_id IS NULL THEN 'No Doctor' END) AS doctor_full_name,
       v.charge AS procedure_visit_charge
""" + _VISIT_REPORT_BODY

REPORT_DOCTOR_SHIFTS_SQL = "WITH " + _DIM_KEYS_SQL + """
SELECT strftime(CAST(s.shift_date AS DATE), '%Y-%m-%d') AS shift_date, dc.clinic_name,
       dc.city AS clinic_city, dc.state AS clinic_state, ds.shift_id, ds.shift_start,
       ds.shift_end, dd.doctor_full_name,
       CAST(CASE WHEN h > 0 THEN h ELSE h + 24 END AS INT) AS hours_worked
FROM doctor_shifts s
JOIN dc ON dc.clinic_id = s.clinic_id
JOIN ds ON ds.shift_id = s.shift_id
JOIN dd ON dd.doctor_id = s.doctor_id,
LATERAL (SELECT CAST(split_part(ds.shift_end, ':', 1) AS INT)
              - CAST(split_part(ds.shift_start, ':', 1) AS INT) AS h)
WHERE s.shift_date = date_trunc('day', s.shift_date)
  AND CAST(s.shift_date AS DATE) BETWEEN DATE '2000-01-01' AND DATE '2030-12-31'
"""

CLINIC_DAILY_CHARGES_SQL = "WITH r AS (" + REPORT_PATIENT_VISITS_SQL + """)
SELECT visit_date, clinic_name, COUNT(*) AS visits,
       CAST(SUM(procedure_visit_charge) AS DECIMAL(29,4)) AS total_charge
FROM r GROUP BY visit_date, clinic_name
"""

DOCTOR_HOURS_BY_MONTH_SQL = """
SELECT s.doctor_id, CAST(year(s.shift_date) * 100 + month(s.shift_date) AS INT) AS month_id,
       COUNT(*) AS shifts,
       CAST(SUM(CASE WHEN h > 0 THEN h ELSE h + 24 END) AS BIGINT) AS hours
FROM doctor_shifts s
JOIN clinics c ON c.clinic_id = s.clinic_id
JOIN shifts sh ON sh.shift_id = s.shift_id
JOIN doctors d ON d.doctor_id = s.doctor_id,
LATERAL (SELECT CAST(split_part(sh.shift_end, ':', 1) AS INT)
              - CAST(split_part(sh.shift_start, ':', 1) AS INT) AS h)
WHERE s.shift_date = date_trunc('day', s.shift_date)
  AND CAST(s.shift_date AS DATE) BETWEEN DATE '2000-01-01' AND DATE '2030-12-31'
GROUP BY 1, 2
"""

VISITS_WITHOUT_SHIFT_SQL = """
SELECT v.visit_id, v.doctor_id, CAST((v.clinic - v.clinic % 100) // 100 AS INT) AS clinic_id,
       CAST(v.visit_ts AS DATE) AS visit_date
FROM visits v
WHERE v.doctor_id IS NOT NULL AND v.visit_ts IS NOT NULL
  AND EXISTS (SELECT 1 FROM doctors d WHERE d.doctor_id = v.doctor_id)
  AND EXISTS (SELECT 1 FROM clinics c WHERE c.clinic_id = (v.clinic - v.clinic % 100) // 100)
  AND NOT EXISTS (SELECT 1 FROM doctor_shifts s
                  WHERE s.doctor_id = v.doctor_id
                    AND s.clinic_id = (v.clinic - v.clinic % 100) // 100
                    AND CAST(s.shift_date AS DATE) = CAST(v.visit_ts AS DATE))
"""

CHECK_FOREIGN_KEYS_SQL = """
SELECT * FROM (
  SELECT 'visits' AS table_name, 'patient_id' AS column_name, CAST(patient_id AS BIGINT) AS id_value,
         COUNT(*) AS row_count FROM visits
  WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients) GROUP BY 3
  UNION ALL
  SELECT 'visits', 'doctor_id', doctor_id, COUNT(*) FROM visits
  WHERE doctor_id IS NOT NULL AND doctor_id NOT IN (SELECT doctor_id FROM doctors) GROUP BY 3
  UNION ALL
  SELECT 'visits', 'procedure_id', procedure_id, COUNT(*) FROM visits
  WHERE procedure_id IS NOT NULL
    AND procedure_id NOT IN (SELECT procedure_id FROM procedure_catalog) GROUP BY 3
  UNION ALL
  SELECT 'visits', 'clinic', (clinic - clinic % 100) // 100, COUNT(*) FROM visits
  WHERE clinic IS NOT NULL
    AND (clinic - clinic % 100) // 100 NOT IN (SELECT clinic_id FROM clinics) GROUP BY 3
  UNION ALL
  SELECT 'doctor_shifts', 'clinic_id', clinic_id, COUNT(*) FROM doctor_shifts
  WHERE clinic_id IS NOT NULL AND clinic_id NOT IN (SELECT clinic_id FROM clinics) GROUP BY 3
  UNION ALL
  SELECT 'doctor_shifts', 'shift_id', shift_id, COUNT(*) FROM doctor_shifts
  WHERE shift_id IS NOT NULL AND shift_id NOT IN (SELECT shift_id FROM shifts) GROUP BY 3
  UNION ALL
  SELECT 'doctor_shifts', 'doctor_id', doctor_id, COUNT(*) FROM doctor_shifts
  WHERE doctor_id IS NOT NULL AND doctor_id NOT IN (SELECT doctor_id FROM doctors) GROUP BY 3)
"""

CHECK_UNIQUE_KEYS_SQL = """
SELECT 'visits' AS table_name, MIN(visit_id) AS first_id, COUNT(*) AS group_size
FROM visits GROUP BY visit_ts, clinic, patient_id, doctor_id, procedure_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'doctor_shifts', MIN(doctor_shift_id), COUNT(*)
FROM doctor_shifts GROUP BY shift_date, clinic_id, shift_id, doctor_id HAVING COUNT(*) > 1
"""

CHECK_NOT_NULL_SQL = """
WITH c AS (""" + CONFORM_CLINICS_SQL + """), d AS (""" + CONFORM_DOCTORS_SQL + """),
     r AS (""" + CONFORM_PROCEDURES_SQL + """), s AS (""" + CONFORM_SHIFTS_SQL + """),
     p AS (""" + CONFORM_PATIENTS_SQL + """)
SELECT 'dim_clinics' AS table_name, col AS column_name, CAST(id AS BIGINT) AS natural_id FROM (
  SELECT clinic_id AS id, 'clinic_id' AS col, clinic_id IS NULL AS bad FROM c UNION ALL
  SELECT clinic_id, 'clinic_name', clinic_name IS NULL FROM c UNION ALL
  SELECT clinic_id, 'clinic_city', clinic_city IS NULL FROM c UNION ALL
  SELECT clinic_id, 'clinic_state', clinic_state IS NULL FROM c UNION ALL
  SELECT clinic_id, 'clinic_zip', clinic_zip IS NULL FROM c) WHERE bad
UNION ALL SELECT 'dim_doctors', col, id FROM (
  SELECT doctor_id AS id, 'doctor_id' AS col, doctor_id IS NULL AS bad FROM d UNION ALL
  SELECT doctor_id, 'doctor_full_name', doctor_full_name IS NULL FROM d UNION ALL
  SELECT doctor_id, 'doctor_email_address', doctor_email_address IS NULL FROM d UNION ALL
  SELECT doctor_id, 'doctor_city', doctor_city IS NULL FROM d UNION ALL
  SELECT doctor_id, 'doctor_state', doctor_state IS NULL FROM d UNION ALL
  SELECT doctor_id, 'doctor_zip', doctor_zip IS NULL FROM d) WHERE bad
UNION ALL SELECT 'dim_procedures', col, id FROM (
  SELECT procedure_id AS id, 'procedure_id' AS col, procedure_id IS NULL AS bad FROM r UNION ALL
  SELECT procedure_id, 'procedure_name', procedure_name IS NULL FROM r UNION ALL
  SELECT procedure_id, 'procedure_desc', procedure_desc IS NULL FROM r UNION ALL
  SELECT procedure_id, 'procedure_charge', procedure_charge IS NULL FROM r) WHERE bad
UNION ALL SELECT 'dim_shifts', col, id FROM (
  SELECT shift_id AS id, 'shift_id' AS col, shift_id IS NULL AS bad FROM s UNION ALL
  SELECT shift_id, 'shift_start', shift_start IS NULL FROM s UNION ALL
  SELECT shift_id, 'shift_end', shift_end IS NULL FROM s) WHERE bad
UNION ALL SELECT 'dim_patients', col, id FROM (
  SELECT patient_id AS id, 'patient_id' AS col, patient_id IS NULL AS bad FROM p UNION ALL
  SELECT patient_id, 'patient_full_name', patient_full_name IS NULL FROM p UNION ALL
  SELECT patient_id, 'patient_city', patient_city IS NULL FROM p UNION ALL
  SELECT patient_id, 'patient_state', patient_state IS NULL FROM p UNION ALL
  SELECT patient_id, 'patient_zip_code', patient_zip_code IS NULL FROM p) WHERE bad
"""

DROPPED_SHIFT_ASSIGNMENTS_SQL = """
SELECT doctor_shift_id, CASE
    WHEN shift_date IS NULL OR shift_date <> date_trunc('day', shift_date)
         OR CAST(shift_date AS DATE) NOT BETWEEN DATE '2000-01-01' AND DATE '2030-12-31'
      THEN 'not_a_calendar_day'
    WHEN clinic_id IS NULL OR clinic_id NOT IN (SELECT clinic_id FROM clinics) THEN 'unknown_clinic'
    WHEN shift_id IS NULL OR shift_id NOT IN (SELECT shift_id FROM shifts) THEN 'unknown_shift'
    WHEN doctor_id IS NULL OR doctor_id NOT IN (SELECT doctor_id FROM doctors) THEN 'unknown_doctor'
  END AS reason
FROM doctor_shifts
WHERE shift_date IS NULL OR shift_date <> date_trunc('day', shift_date)
   OR CAST(shift_date AS DATE) NOT BETWEEN DATE '2000-01-01' AND DATE '2030-12-31'
   OR clinic_id IS NULL OR clinic_id NOT IN (SELECT clinic_id FROM clinics)
   OR shift_id IS NULL OR shift_id NOT IN (SELECT shift_id FROM shifts)
   OR doctor_id IS NULL OR doctor_id NOT IN (SELECT doctor_id FROM doctors)
"""

FACT_VISITS_LEGACY_SQL = "WITH " + _DIM_KEYS_SQL + """
SELECT v.visit_id AS visit_key,
       CAST(date_diff('day', DATE '2000-01-01', CAST(v.visit_ts AS DATE)) + 1 AS INT) AS date_key,
       dc.clinic_id AS clinic_key, CAST(v.patient_id AS BIGINT) AS patient_key,
       COALESCE(v.doctor_id, (SELECT doctor_key FROM dd WHERE doctor_id = -1)) AS doctor_key,
       v.procedure_id AS procedure_key, v.charge AS procedure_visit_charge
FROM visits v
JOIN dp ON dp.patient_id = v.patient_id
JOIN dc ON dc.clinic_id = (v.clinic - v.clinic % 100) // 100
JOIN dpr ON dpr.procedure_id = v.procedure_id
WHERE CAST(v.visit_ts AS DATE) BETWEEN DATE '2000-01-01' AND DATE '2030-12-31'
"""

WAREHOUSE_ROW_COUNTS_SQL = """
SELECT 1 AS sort_col, 'dim_dates' AS table_name,
       CAST(date_diff('day', DATE '2000-01-01', DATE '2030-12-31') + 1 AS BIGINT) AS row_count
UNION ALL SELECT 2, 'dim_clinics', COUNT(*) FROM clinics
UNION ALL SELECT 3, 'dim_doctors', COUNT(*) FROM (""" + CONFORM_DOCTORS_SQL + """)
UNION ALL SELECT 4, 'dim_patients', COUNT(*) FROM patients
UNION ALL SELECT 5, 'dim_procedures', COUNT(*) FROM procedure_catalog
UNION ALL SELECT 6, 'dim_shifts', COUNT(*) FROM shifts
UNION ALL SELECT 7, 'fact_doctor_shifts', COUNT(*) FROM (""" + FACT_DOCTOR_SHIFTS_SQL + """)
UNION ALL SELECT 8, 'fact_visits', COUNT(*) FROM (""" + FACT_VISITS_SQL + """)
UNION ALL SELECT 9, 'etl_log', COUNT(*) FROM etl_log
"""


# Day the stand-alone warehouse refresh runs as.
REFRESH_AS_OF = dt.date(2025, 1, 1)


def refresh_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Run a first warehouse refresh into a fresh folder and report its table sizes."""
    from starload.plans.refresh import refresh_warehouse as refresh
    from starload.session import new_work_dir
    out = refresh(spark, Tables(spark, root), new_work_dir(spark, "warehouse"), REFRESH_AS_OF)
    return row_counts(out, WAREHOUSE_TABLES)
