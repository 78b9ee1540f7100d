"""Jobs on how the clinics run, and the constrained load of the dimensions. Reference SQL for
each job stands beside it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.jobs import ingest as ingest_jobs
from starload.jobs import warehouse as warehouse_jobs
from starload.operators.checks import violations
from starload.plans import ingest as ing
from starload.plans import operations as ops
from starload.plans import warehouse as wh
from starload.session import new_work_dir
from starload.sources.snapshot import materialize, write_snapshot
from starload.sources.tables import Tables

# Shifts of the doctor-shift fact with the times at which they start and end.
_SPANS_SQL = f"""
    SELECT a.doctor_shift_id, a.clinic_id, a.doctor_id, a.shift_date + CAST(s.shift_start AS INTERVAL) AS starts,
           a.shift_date + CAST(s.shift_end AS INTERVAL)
           + CASE WHEN s.shift_end <= s.shift_start THEN INTERVAL 1 DAY ELSE INTERVAL 0 DAY END AS ends
    FROM doctor_shifts a JOIN ({warehouse_jobs.FACT_DOCTOR_SHIFTS_SQL}) f USING (doctor_shift_id) JOIN shifts s ON s.shift_id = a.shift_id
    WHERE s.shift_start IS NOT NULL AND s.shift_end IS NOT NULL"""


def clinic_hour_staffing(spark: SparkSession, root: str) -> DataFrame:
    """Doctors on duty and visits per clinic and clock hour, to find understaffed and idle hours."""
    t = Tables(spark, root)
    return ops.clinic_hour_staffing(t.visits, t.doctor_shifts, wh.first_load_dimensions(t))


CLINIC_HOUR_STAFFING_SQL = f"""
WITH spans AS ({_SPANS_SQL}),
duty AS (SELECT clinic_id, h.hour_start, count(DISTINCT doctor_id) AS doctors FROM spans,
         LATERAL (SELECT unnest(generate_series(date_trunc('hour', starts), ends - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS hour_start) h
         GROUP BY ALL),
seen AS (SELECT v.clinic // 100 AS clinic_id, date_trunc('hour', v.visit_ts) AS hour_start, count(*) AS visits
         FROM visits v JOIN ({warehouse_jobs.FACT_VISITS_SQL}) f ON f.visit_key = v.visit_id GROUP BY ALL)
SELECT CAST(clinic_id AS INT) AS clinic_id, hour_start, coalesce(doctors, 0) AS doctors, coalesce(visits, 0) AS visits
FROM duty FULL JOIN seen USING (clinic_id, hour_start)"""


def doctor_duty_periods(spark: SparkSession, root: str) -> DataFrame:
    """Each doctor's duty periods across clinics, to find double bookings and short rests."""
    t = Tables(spark, root)
    return ops.doctor_duty_periods(t.doctor_shifts, wh.first_load_dimensions(t))


DOCTOR_DUTY_PERIODS_SQL = f"""
WITH spans AS ({_SPANS_SQL}),
starting AS (SELECT DISTINCT a.doctor_id, a.starts FROM spans a
             WHERE NOT EXISTS (SELECT 1 FROM spans b WHERE b.doctor_id = a.doctor_id AND b.starts < a.starts AND b.ends >= a.starts)),
periods AS (SELECT p.doctor_id, p.starts AS period_start, max(s.ends) AS period_end, count(*) AS shifts,
                   count(DISTINCT s.clinic_id) AS clinics, CAST(sum(epoch(s.ends) - epoch(s.starts)) AS BIGINT) AS booked_seconds
            FROM spans s ASOF JOIN starting p ON s.doctor_id = p.doctor_id AND s.starts >= p.starts GROUP BY ALL)
SELECT *, CAST(epoch(period_start) - epoch(lag(period_end) OVER (PARTITION BY doctor_id ORDER BY period_start)) AS BIGINT) AS rest_seconds
FROM periods"""


def clinic_day_revisions(spark: SparkSession, root: str) -> DataFrame:
    """How clinics' days changed after their first load, to explain restated reports."""
    t = Tables(spark, root)
    lines = ing.classify_visits(ing.stage_visits(t.visit_drops), t.clinics, t.patients, t.doctors, t.procedure_catalog)
    return ops.clinic_day_revisions(materialize(ing.resolved_visits(lines), "resolved_visits"))


CLINIC_DAY_REVISIONS_SQL = f"""
WITH lines AS (SELECT r.*, d.arrived_ts FROM ({ingest_jobs.RESOLVE_VISITS_SQL}) r
               JOIN (SELECT file_path, line_no, min(arrived_ts) AS arrived_ts FROM visit_drops GROUP BY ALL) d USING (file_path, line_no)),
first AS (SELECT * FROM lines QUALIFY row_number() OVER (
    PARTITION BY visit_ts, clinic, patient_id, doctor_id, procedure_id ORDER BY arrived_ts, file_path, line_no) = 1),
loaded AS (SELECT *, CAST(arrived_ts AS DATE) + CASE WHEN CAST(arrived_ts AS TIME) > TIME '01:00:00' THEN 1 ELSE 0 END AS load_date FROM first),
added AS (SELECT clinic // 100 AS clinic_id, CAST(visit_ts AS DATE) AS visit_date, load_date, count(*) AS new_visits, sum(charge) AS charge
          FROM loaded GROUP BY ALL)
SELECT clinic_id, visit_date, load_date, CAST(row_number() OVER w AS INT) AS revision, new_visits,
       CAST(sum(new_visits) OVER w AS BIGINT) AS total_visits, CAST(sum(charge) OVER w AS DECIMAL(29,4)) AS total_charge
FROM added WINDOW w AS (PARTITION BY clinic_id, visit_date ORDER BY load_date)"""


def missing_visit_files(spark: SparkSession, root: str) -> DataFrame:
    """Days on end without a visit file of a clinic, to notice silent clinics early."""
    t = Tables(spark, root)
    return ops.missing_visit_files(t.visit_drops, t.clinics)


MISSING_VISIT_FILES_SQL = r"""
WITH files AS (SELECT DISTINCT lower(rtrim(regexp_extract(file_path, '([^/]*)/[^/]*$', 1), ' ')) AS city,
                      CAST(try_strptime(regexp_extract(file_path, '([0-9]{8})[^/]*$', 1), '%Y%m%d') AS DATE) AS day
               FROM visit_drops WHERE regexp_matches(file_path, '/[0-9]{8}Vis[^/]*$')),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM files WHERE day IS NOT NULL),
named AS (SELECT lower(rtrim(city, ' ')) AS city, min(clinic_id) AS clinic_id FROM clinics GROUP BY ALL HAVING count(*) = 1),
empty AS (SELECT c.clinic_id, d.day FROM clinics c, days d
          WHERE NOT EXISTS (SELECT 1 FROM files f JOIN named n USING (city) WHERE n.clinic_id = c.clinic_id AND f.day = d.day)),
runs AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY clinic_id ORDER BY day) AS INT) AS run FROM empty)
SELECT clinic_id, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INT) AS days FROM runs GROUP BY clinic_id, run"""


def load_constrained_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Load the dimensions under the warehouse's column constraints.

    Rows without a null or an overlong text are written to ``<dimension>``, unchanged; the
    others to ``<dimension>_quarantine``, with the names of the columns at fault. Returns what
    became of every row.
    """
    t, folder, out = Tables(spark, root), new_work_dir(spark, "constrained"), None
    for name, rows, id_col in [
            ("dim_clinics", wh.conform_clinics(t.clinics), "clinic_id"), ("dim_doctors", wh.conform_doctors(t.doctors), "doctor_id"),
            ("dim_procedures", wh.conform_procedures(t.procedure_catalog), "procedure_id"),
            ("dim_shifts", wh.conform_shifts(t.shifts), "shift_id"), ("dim_patients", wh.conform_patients(t.patients), "patient_id")]:
        checked = materialize(rows.withColumn("violations", violations(rows, ops.WIDTHS[name])), "checked")
        loaded = write_snapshot(checked.where("size(violations) = 0").drop("violations"), os.path.join(folder, name))
        held = write_snapshot(checked.where("size(violations) > 0"), os.path.join(folder, f"{name}_quarantine"))
        none = F.array().cast("array<string>")
        for part, ok, faults in ((loaded, True, none), (held, False, F.col("violations"))):
            part = part.select(F.lit(name).alias("table_name"), F.col(id_col).cast("bigint").alias("natural_id"),
                               F.lit(ok).alias("loaded"), faults.alias("violations"))
            out = part if out is None else out.unionByName(part)
    return out


def _constraint_sql(table: str, id_col: str, conformed: str, columns: dict[str, int | None]) -> str:
    faults = ", ".join(f"CASE WHEN {c} IS NULL" + (f" OR length({c}) > {w}" if w else "") + f" THEN '{c}' END" for c, w in sorted(columns.items()))
    found = f"list_filter([{faults}], lambda x: x IS NOT NULL)"
    return f"SELECT '{table}' AS table_name, CAST({id_col} AS BIGINT) AS natural_id, len({found}) = 0 AS loaded, {found} AS violations FROM ({conformed})"


LOAD_CONSTRAINED_DIMENSIONS_SQL = " UNION ALL ".join([
    _constraint_sql("dim_clinics", "clinic_id", warehouse_jobs.CONFORM_CLINICS_SQL,
                    {"clinic_id": None, "clinic_name": 100, "clinic_city": 100, "clinic_state": 100, "clinic_zip": 5}),
    _constraint_sql("dim_doctors", "doctor_id", warehouse_jobs.CONFORM_DOCTORS_SQL,
                    {"doctor_id": None, "doctor_full_name": 200, "doctor_email_address": 100, "doctor_city": 100, "doctor_state": 100, "doctor_zip": 5}),
    _constraint_sql("dim_procedures", "procedure_id", warehouse_jobs.CONFORM_PROCEDURES_SQL,
                    {"procedure_id": None, "procedure_name": 100, "procedure_desc": 1000, "procedure_charge": None}),
    _constraint_sql("dim_shifts", "shift_id", warehouse_jobs.CONFORM_SHIFTS_SQL, {"shift_id": None, "shift_start": None, "shift_end": None}),
    _constraint_sql("dim_patients", "patient_id", warehouse_jobs.CONFORM_PATIENTS_SQL,
                    {"patient_id": None, "patient_full_name": 100, "patient_city": 100, "patient_state": 100, "patient_zip_code": None})])
