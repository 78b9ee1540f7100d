"""Daily file ingest: route, stage, validate, resolve and merge into operational tables.

Raw lines arrive as one row per data line of a drop file: ``file_path``,
``arrived_ts``, ``line_no`` and the line's text fields. Visit lines carry
``visit_time, patient_ref, clinic_ref, doctor_ref, procedure_ref, charge_text``;
new-patient lines carry ``fname, lname, email, address, city, state, zip_code``.
Those rows come from the CSV reader (``sources.drops``) or from a table of already
split lines.

Every step keeps rows whole: validation flags and reports instead of dropping
silently, and resolution returns kept and dropped lines from one classification so
that together they cover the input exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions import parse as P
from starload.functions.text import (email_is_valid, feed_of, file_date_text, flag_email,
                                     norm, parent_dir)
from starload.operators.keys import assign_keys, max_key, tasks_for
from starload.operators.lookup import left_lookup, small_side

VISIT_REF_COLUMNS = ["visit_time", "patient_ref", "clinic_ref", "doctor_ref", "procedure_ref",
                     "charge_text"]
PATIENT_TEXT_COLUMNS = ["fname", "lname", "email", "address", "city", "state", "zip_code"]

# Widths of the new-patient staging columns, in characters.
PATIENT_WIDTHS = {"fname": 50, "lname": 50, "email": 100, "address": 100, "city": 50,
                  "state": 50, "zip_code": 20}


# --- routing and inventory -------------------------------------------------------------

def routed(lines: DataFrame, feed: str) -> DataFrame:
    """Lines of files whose name routes them to ``feed`` ('visits' or 'patients')."""
    return lines.where(feed_of("file_path") == feed)


def route_files(*line_tables: DataFrame) -> DataFrame:
    """One row per distinct landed file with the feed its name routes it to."""
    paths = None
    for t in line_tables:
        p = t.select("file_path")
        paths = p if paths is None else paths.unionByName(p)
    return paths.distinct().select("file_path", feed_of("file_path").alias("feed"))


def file_inventory(*line_tables: DataFrame) -> DataFrame:
    """Per landed file: clinic directory, date, feed, header, line count and arrival lag."""
    rows = None
    for t in line_tables:
        p = t.select("file_path", "header", "arrived_ts")
        rows = p if rows is None else rows.unionByName(p)
    per_file = rows.groupBy("file_path").agg(
        F.max("header").alias("header"), F.count(F.lit(1)).alias("line_count"),
        F.max("arrived_ts").alias("arrived_ts"))
    fdate = P.file_date("file_path")
    return per_file.select(
        "file_path", parent_dir("file_path").alias("clinic_dir"), fdate.alias("file_date"),
        feed_of("file_path").alias("feed"), "header", "line_count", "arrived_ts",
        F.when(fdate.isNotNull(), F.datediff(F.to_date("arrived_ts"), fdate)).cast("int")
        .alias("lag_days"))


# --- staging -------------------------------------------------------------------------------

def stage_visits(lines: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Typed staging rows for routed visit lines; unparsable fields become null.

    Besides the staging columns the frame keeps ``arrived_ts``, which orders
    repeated lines later on, and the raw columns that ``carry`` names.
    """
    v = routed(lines, "visits")
    date_text = file_date_text("file_path")
    return v.select(
        "file_path", F.col("line_no").cast("int").alias("line_no"),
        P.parse_clock("visit_time").alias("visit_time"),
        P.parse_int("patient_ref", "bigint").alias("patient"),
        P.parse_int("doctor_ref", "int").alias("doctor"),
        P.parse_int("procedure_ref", "int").alias("procedure"),
        P.parse_charge("charge_text").alias("charge"),
        F.when(date_text.rlike(P.DATE8_PATTERN), date_text.cast("int")).alias("visit_date"),
        parent_dir("file_path").alias("clinic"),
        "arrived_ts", *carry)


STAGED_VISIT_COLUMNS = ["file_path", "line_no", "visit_time", "patient", "doctor", "procedure",
                        "charge", "visit_date", "clinic"]


def flag_invalid_emails(lines: DataFrame) -> DataFrame:
    """Every patient line with its e-mail flagged and a validity flag."""
    return lines.select("file_path", F.col("line_no").cast("int").alias("line_no"),
                        flag_email("email").alias("email"),
                        email_is_valid("email").alias("valid"))


def email_rejects(lines: DataFrame) -> DataFrame:
    """Patient lines whose e-mail is missing or has an invalid shape, as written."""
    return lines.where(~email_is_valid("email")).select(
        "file_path", F.col("line_no").cast("int").alias("line_no"), "fname", "lname", "email")


def stage_patients(lines: DataFrame) -> DataFrame:
    """Text staging rows for routed new-patient lines, e-mails flagged, tagged with the
    file date and clinic directory (plus ``arrived_ts`` for ordering)."""
    p = routed(lines, "patients")
    return p.select(
        "file_path", F.col("line_no").cast("int").alias("line_no"), "fname", "lname",
        flag_email("email").alias("email"), "address", "city", "state", "zip_code",
        file_date_text("file_path").alias("file_date"),
        parent_dir("file_path").alias("clinic"), "arrived_ts")


STAGED_PATIENT_COLUMNS = ["file_path", "line_no", "fname", "lname", "email", "address", "city",
                          "state", "zip_code", "file_date", "clinic"]


def staging_type_violations(visit_lines: DataFrame, patient_lines: DataFrame) -> DataFrame:
    """(file_path, line_no, column_name, value) for every raw field that does not fit
    its staging type (visit lines) or width (patient lines)."""
    checks_v = {
        "visit_time": P.time_is_valid, "patient_ref": P.int_is_valid,
        "doctor_ref": P.int_is_valid, "procedure_ref": P.int_is_valid,
        "charge_text": P.charge_is_valid,
    }
    v = routed(visit_lines, "visits")
    bad_v = F.array_compact(F.array(*[
        F.when(F.col(c).isNotNull() & ~ok(c), F.struct(F.lit(c).alias("column_name"),
                                                       F.col(c).alias("value")))
        for c, ok in checks_v.items()]))
    p = routed(patient_lines, "patients")
    bad_p = F.array_compact(F.array(*[
        F.when(F.length(c) > w, F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
        for c, w in PATIENT_WIDTHS.items()]))

    def explode(df: DataFrame, bad: Column) -> DataFrame:
        return (df.select("file_path", F.col("line_no").cast("int").alias("line_no"), bad.alias("_b"))
                .where(F.size("_b") > 0)
                .select("file_path", "line_no", F.explode("_b").alias("_v"))
                .select("file_path", "line_no", "_v.column_name", "_v.value"))

    return explode(v, bad_v).unionByName(explode(p, bad_p))


# --- resolution ----------------------------------------------------------------------------

def clinics_by_city(clinics: DataFrame) -> DataFrame:
    """Clinic IDs by normalised city, keeping only cities that name exactly one clinic."""
    return (clinics.groupBy(norm("city").alias("_city"))
            .agg(F.count(F.lit(1)).alias("_n"), F.min("clinic_id").alias("_clinic_id"))
            .where(F.col("_n") == 1).select("_city", F.col("_clinic_id").cast("int")))


# Reasons a staged visit line is not loaded, in the order they are tested.
DROP_REASONS = ("bad_date", "bad_time", "unknown_clinic", "unknown_patient", "unknown_doctor",
                "unknown_procedure")


def classify_visits(staged: DataFrame, clinics: DataFrame, patients: DataFrame,
                    doctors: DataFrame, procedures: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Staged visit lines with their resolution and the first reason they fail (or null),
    plus the staged columns that ``carry`` names.

    Lookups are left joins that add a presence flag: the clinic by normalised city,
    and the patient, doctor and procedure by ID. The patient table grows with the
    business and joins by shuffle once it is large, with the many lines of the walk-in
    patient spread over tasks; the others are size-checked broadcasts.
    """
    city = small_side(clinics_by_city(clinics))
    pats = patients.select(F.col("patient_id").cast("bigint").alias("_pid"),
                           F.lit(True).alias("_has_patient"))
    docs = small_side(doctors.select(F.col("doctor_id").cast("int").alias("_did"),
                                     F.lit(True).alias("_has_doctor")).distinct())
    procs = small_side(procedures.select(F.col("procedure_id").cast("int").alias("_prid"),
                                         F.lit(True).alias("_has_proc")).distinct())
    s = staged.withColumn("_day", P.parse_yyyymmdd("visit_date")) \
        .withColumn("_city_key", norm("clinic"))
    s = left_lookup(s, "patient", pats, "_pid", ["file_path", "line_no"])
    s = (s.join(city, s["_city_key"] == city["_city"], "left")
         .join(docs, s["doctor"] == docs["_did"], "left")
         .join(procs, s["procedure"] == procs["_prid"], "left"))
    reason = (F.when(F.col("_day").isNull(), "bad_date")
              .when(F.col("visit_time").isNull(), "bad_time")
              .when(F.col("_clinic_id").isNull(), "unknown_clinic")
              .when(F.col("_has_patient").isNull(), "unknown_patient")
              .when(F.col("_has_doctor").isNull(), "unknown_doctor")
              .when(F.col("_has_proc").isNull(), "unknown_procedure"))
    return s.select(
        "file_path", "line_no", "arrived_ts",
        P.date_plus_clock("_day", "visit_time").alias("visit_ts"),
        (F.col("_clinic_id") * 100).cast("int").alias("clinic"),
        F.col("patient").cast("bigint").alias("patient_id"),
        F.col("doctor").cast("int").alias("doctor_id"),
        F.col("procedure").cast("int").alias("procedure_id"),
        F.col("charge").try_cast("decimal(19,4)").alias("charge"),
        reason.alias("reason"), *carry)


RESOLVED_COLUMNS = ["file_path", "line_no", "visit_ts", "clinic", "patient_id", "doctor_id",
                    "procedure_id", "charge"]


def resolved_visits(classified: DataFrame) -> DataFrame:
    """Loadable visits (with ``arrived_ts`` kept for ordering repeats)."""
    return classified.where(F.col("reason").isNull()).select(*RESOLVED_COLUMNS, "arrived_ts")


def dropped_visit_lines(classified: DataFrame) -> DataFrame:
    """Lines the load drops, with the first reason."""
    return classified.where(F.col("reason").isNotNull()).select("file_path", "line_no", "reason")


# --- repeats ----------------------------------------------------------------------------------

def duplicate_visit_lines(lines: DataFrame) -> DataFrame:
    """Routed visit lines that repeat an earlier equal line, with that first line.

    Lines are equal when clinic directory (normalised), file date and all raw fields
    match, nulls matching nulls. The first of a group is the earliest arrival, then
    smallest path, then smallest line number. Lines are dealt by their text before the
    minimum is taken: a table file of little size may hold millions of lines, and one task
    would sort all of them.
    """
    v = routed(lines, "visits").select(
        "file_path", F.col("line_no").cast("int").alias("line_no"), "arrived_ts",
        norm(parent_dir("file_path")).alias("_dir"), file_date_text("file_path").alias("_day"),
        "visit_time", "patient_ref", "doctor_ref", "procedure_ref", "charge_text")
    keys = ["_dir", "_day", "visit_time", "patient_ref", "doctor_ref", "procedure_ref", "charge_text"]
    firsts = v.repartition(*keys).groupBy(*keys).agg(
        F.min(F.struct("arrived_ts", "file_path", "line_no")).alias("_first"),
        F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    f = firsts.select(*[F.col(k).alias(f"_f{k}") for k in keys], "_first")
    cond = None
    for k in keys:
        term = v[k].eqNullSafe(f[f"_f{k}"])
        cond = term if cond is None else cond & term
    j = v.join(f, cond, "inner")
    return (j.where((F.col("file_path") != F.col("_first.file_path"))
                    | (F.col("line_no") != F.col("_first.line_no")))
            .select("file_path", "line_no", F.col("_first.file_path").alias("first_path"),
                    F.col("_first.line_no").alias("first_line")))


def person_key(prefix: str = "_k") -> list[Column]:
    return [norm(c).alias(f"{prefix}_{c}") for c in ("fname", "lname", "email")]


def key_present(prefix: str = "_k") -> Column:
    return (F.col(f"{prefix}_fname").isNotNull() & F.col(f"{prefix}_lname").isNotNull()
            & F.col(f"{prefix}_email").isNotNull())


def winner_struct() -> Column:
    """Orders repeated lines of one person: latest file date, arrival, line number."""
    return F.struct("file_date", "arrived_ts", "line_no", "file_path", "fname", "lname",
                    "email", "address", "city", "state", "zip_code")


def repeated_new_patients(staged: DataFrame) -> DataFrame:
    """Persons (name and e-mail, normalised) sent more than once, with the winning line."""
    s = staged.select("*", *person_key()).where(key_present())
    g = s.groupBy("_k_fname", "_k_lname", "_k_email").agg(
        F.count(F.lit(1)).alias("lines"), F.max(winner_struct()).alias("_w"))
    return g.where(F.col("lines") > 1).select(
        F.col("_w.file_path").alias("win_path"), F.col("_w.line_no").alias("win_line"), "lines",
        F.col("_w.fname").alias("fname"), F.col("_w.lname").alias("lname"),
        F.col("_w.email").alias("email"), F.col("_w.address").alias("address"))


# --- merges into the operational tables ------------------------------------------------------

PATIENT_COLUMNS = ["patient_id", *PATIENT_TEXT_COLUMNS]
ADDRESS_COLUMNS = ["address", "city", "state", "zip_code"]


def upsert_patients(patients: DataFrame, staged: DataFrame) -> DataFrame:
    """Merge staged new patients into the patients table.

    The match key is (fname, lname, email) ignoring case and trailing blanks; a key
    with a null part never matches. Per key the latest line wins (file date, then
    arrival, then line number). A matching patient takes the winner's address,
    city, state and zip when any differs; unmatched winners, and every null-key line
    on its own, are inserted with new patient IDs after the current maximum.
    """
    s = staged.select("*", *person_key())
    best = (s.where(key_present()).groupBy("_k_fname", "_k_lname", "_k_email")
            .agg(F.max(winner_struct()).alias("_w"))
            .select("_k_fname", "_k_lname", "_k_email", "_w.*"))
    loose = s.where(~key_present()).select(*best.columns)

    p = patients.select(*PATIENT_COLUMNS, *person_key("_p"))
    b = best.select(*[F.col(c).alias(f"_s_{c}") for c in best.columns])
    j = p.join(b, (p["_p_fname"] == b["_s__k_fname"]) & (p["_p_lname"] == b["_s__k_lname"])
               & (p["_p_email"] == b["_s__k_email"]), "left")
    matched = F.col("_s__k_fname").isNotNull()
    diff = F.lit(False)
    for c in ADDRESS_COLUMNS:
        diff = diff | ~norm(c).eqNullSafe(norm(f"_s_{c}"))
    upd = matched & diff
    merged = j.select(*[
        (F.when(upd, F.col(f"_s_{c}")).otherwise(F.col(c)) if c in ADDRESS_COLUMNS else F.col(c))
        .alias(c) for c in PATIENT_COLUMNS])
    # A patient row may match one winner only, so the merge keeps the row count;
    # winners that matched no patient are inserted below.
    keys_p = p.where(key_present("_p")).select(
        F.col("_p_fname").alias("_k_fname"), F.col("_p_lname").alias("_k_lname"),
        F.col("_p_email").alias("_k_email")).distinct()
    fresh = best.join(keys_p, ["_k_fname", "_k_lname", "_k_email"], "left_anti") \
        .unionByName(loose)
    new_ids = assign_keys(fresh, ["file_date", "arrived_ts", "file_path", "line_no"], "patient_id",
                          max_key(patients, "patient_id"))
    return merged.unionByName(new_ids.select(*PATIENT_COLUMNS))


VISIT_KEY = ["visit_ts", "clinic", "patient_id", "doctor_id", "procedure_id"]
VISIT_COLUMNS = ["visit_id", "visit_ts", "clinic", "patient_id", "doctor_id", "procedure_id",
                 "charge"]


def first_lines(resolved: DataFrame, others: int = 0) -> DataFrame:
    """The first line of every visit: ``visit`` (its key) and ``line`` (earliest arrival, then
    smallest path and line).

    A minimum over texts sorts its input, so the lines are first dealt by visit over as many
    tasks as they and the ``others`` rows that are joined to them need. ``resolved`` is read
    twice, so it should be a written table.
    """
    lines = resolved.select(F.struct(*VISIT_KEY).alias("visit"), F.struct("arrived_ts", "file_path", "line_no", "charge").alias("line"))
    return (lines.repartition(tasks_for(resolved, resolved.count() + others), "visit")
            .groupBy("visit").agg(F.min("line").alias("line")))


def new_visit_rows(visits: DataFrame, resolved: DataFrame) -> DataFrame:
    """Resolved visits whose key is not yet in ``visits``, one per key, with new IDs.

    Known keys are ignored whatever their charge. Of repeated new keys one line is
    kept (see ``first_lines``). New visit IDs continue after the current maximum.
    """
    # As parts of one value, nulls equal nulls.
    known = visits.select(F.struct(*VISIT_KEY).alias("visit"))
    fresh = first_lines(resolved, visits.count()).join(known, "visit", "left_anti").select("visit.*", "line.*")
    keyed = assign_keys(fresh, ["arrived_ts", "file_path", "line_no"], "visit_id",
                        max_key(visits, "visit_id"))
    return keyed.select(
        F.col("visit_id").cast("bigint"), F.col("visit_ts").cast("timestamp_ntz"),
        F.col("clinic").cast("int"), F.col("patient_id").cast("bigint"),
        F.col("doctor_id").cast("int"), F.col("procedure_id").cast("int"),
        F.col("charge").cast("decimal(19,4)"))


def insert_new_visits(visits: DataFrame, resolved: DataFrame) -> DataFrame:
    """Insert-only merge: every visit unchanged plus the resolved visits with new keys."""
    return visits.select(*VISIT_COLUMNS).unionByName(new_visit_rows(visits, resolved))


def clinic_ref_conflicts(lines: DataFrame, clinics: DataFrame) -> DataFrame:
    """Routed visit lines whose Clinic field disagrees with the clinic their directory
    resolves to, or whose directory resolves to no clinic."""
    city = small_side(clinics_by_city(clinics))
    v = routed(lines, "visits").select(
        "file_path", F.col("line_no").cast("int").alias("line_no"), "clinic_ref",
        norm(parent_dir("file_path")).alias("_city_key"))
    v = v.join(city, v["_city_key"] == city["_city"], "left")
    ref = P.parse_int("clinic_ref", "bigint")
    dir_id = F.col("_clinic_id")
    conflict = dir_id.isNull() | (F.col("clinic_ref").isNotNull()
                                  & (ref.isNull() | (ref != dir_id.cast("bigint"))))
    return v.where(conflict).select("file_path", "line_no", "clinic_ref",
                                    dir_id.cast("int").alias("dir_clinic_id"))
