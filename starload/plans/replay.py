"""Backfill: the state after loading every drop date in date order, computed at once.

Loading day by day (file load, then warehouse refresh) for hundreds of days would
run hundreds of sequential loads. The end state depends only on the order of days,
so it is computed set-based instead:

* **Days.** A file belongs to the date that starts its name or, if that is none, to the
  day it arrived.
* **Patients.** Per person key and day the day's winning line is found (as in the nightly
  merge: file date, arrival, line). A person's address fields change on a day only when the
  winner differs from the current state ignoring case and trailing blanks; so the
  stored text on any day is the winner of the most recent *change*, found with a
  running "last change" window per patient ordered by day. Persons unknown on their
  first day (and lines with an incomplete key) become new patients, numbered after
  the current maximum in (day, arrival, path, line) order - the order a day-by-day
  load would number them in.
* **Patient history (Type 2).** Each day whose tracked values (name, city, state,
  zip) differ from the previous day's opens a version and closes the previous one;
  existing patients open on the first drop date, new ones on the day they arrive.
* **Visits.** Every load reads all files again, so a line whose patient is created on
  a later day is loaded on that day. A line's day is the later of the two; of lines
  sharing a visit key the earliest (day, arrival, path, line) is inserted unless the
  key was already known.

Per-patient windows hold one row per day that touches the patient, so no group is
larger than the number of drop dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.functions import parse as P
from starload.functions.text import norm
from starload.operators.keys import assign_keys, max_key
from starload.operators.lookup import small_side
from starload.plans import ingest as ing
from starload.plans import warehouse as wh
from starload.sources.snapshot import materialize

ADDRESS = ["address", "city", "state", "zip_code"]
TRACKED = ["patient_full_name", "patient_city", "patient_state", "patient_zip_code"]


def _norm_tuple(cols: list[str]) -> Column:
    return F.struct(*[norm(c).alias(c) for c in cols])


def drop_day(file_date: str) -> Column:
    """The day whose load takes a staged line."""
    return F.coalesce(P.parse_yyyymmdd(file_date), F.to_date("arrived_ts"))


def patient_timeline(patients: DataFrame, staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(timeline, created): the patients' address state per change day, and the day
    each new patient was created.

    ``timeline`` has one row per patient and day on which a winner line arrived
    (plus a day-null row with the original state), carrying the state after that
    day's upsert.
    """
    s = (staged.withColumn("day", drop_day("file_date"))
         .select("*", *[norm(c).alias(f"_k_{c}") for c in ("fname", "lname", "email")]))
    keyed = s.where(F.col("_k_fname").isNotNull() & F.col("_k_lname").isNotNull()
                    & F.col("_k_email").isNotNull())
    keys = ["_k_fname", "_k_lname", "_k_email"]
    daily = (keyed.groupBy(*keys, "day")
             .agg(F.max(F.struct("file_date", "arrived_ts", "line_no", "file_path", "fname", "lname", "email",
                                 *ADDRESS)).alias("_w"))
             .select(*keys, "day", "_w.*"))
    daily = materialize(daily, "daily_winners")  # read by the new persons and by the later changes

    p = patients.select("patient_id", "fname", "lname", "email", *ADDRESS,
                        *[norm(c).alias(f"_k_{c}") for c in ("fname", "lname", "email")])
    known = p.where(F.col("_k_fname").isNotNull() & F.col("_k_lname").isNotNull()
                    & F.col("_k_email").isNotNull()).select(*keys).distinct()

    # Persons first seen in the drops become patients on their first day; lines with
    # an incomplete key become patients on their own.
    first_day = (daily.join(known, keys, "left_anti").groupBy(*keys)
                 .agg(F.min("day").alias("day")))
    loose = s.where(~(F.col("_k_fname").isNotNull() & F.col("_k_lname").isNotNull()
                      & F.col("_k_email").isNotNull())).select(
        *[F.lit(None).cast("string").alias(k) for k in keys], "day", "arrived_ts", "file_path",
        "line_no", "fname", "lname", "email", *ADDRESS)
    # A new person enters with the winning line of their first day.
    newcomers = daily.join(first_day, keys + ["day"]).select(*loose.columns).unionByName(loose)
    created = assign_keys(newcomers, ["day", "arrived_ts", "file_path", "line_no"], "patient_id",
                          max_key(patients, "patient_id"))

    base = p.select("patient_id", *keys, "fname", "lname", "email", *ADDRESS,
                    F.lit(None).cast("date").alias("day"))
    born = created.select("patient_id", *keys, "fname", "lname", "email", *ADDRESS, "day")
    everyone = base.unionByName(born)
    # Later winners of every keyed patient (an incomplete key never matches again).
    later = everyone.where(F.col("_k_fname").isNotNull()).select("patient_id", *keys,
                                                               F.col("day").alias("_born")) \
        .join(daily, keys).where(F.col("_born").isNull() | (F.col("day") > F.col("_born"))) \
        .select("patient_id", "day", *ADDRESS)
    names = everyone.select("patient_id", "fname", "lname", "email")
    steps = everyone.select("patient_id", "day", *ADDRESS).unionByName(later)

    w = Window.partitionBy("patient_id").orderBy(F.col("day").asc_nulls_first())
    changed = ~_norm_tuple(ADDRESS).eqNullSafe(F.lag(_norm_tuple(ADDRESS)).over(w))
    steps = steps.withColumn("_chg", F.coalesce(changed, F.lit(True)))
    state = F.last(F.when(F.col("_chg"), F.struct(*ADDRESS)), ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, 0))
    timeline = steps.select("patient_id", "day", state.alias("_s")) \
        .select("patient_id", "day", "_s.*").join(names, "patient_id")
    return timeline, created.select("patient_id", F.col("day").alias("created_day"))


def patient_history(timeline: DataFrame, first_day) -> DataFrame:
    """Type 2 versions from the daily states: a version opens whenever the tracked
    values change (ignoring case and trailing blanks) and closes at the next change."""
    # The original state counts as the first drop date's; if that day also updated
    # the patient, the refresh of that day sees only the updated state.
    eff = F.coalesce(F.col("day"), F.lit(first_day).cast("date"))
    last_of_day = Window.partitionBy("patient_id", eff).orderBy(F.col("day").desc_nulls_last())
    timeline = timeline.withColumn("_r", F.row_number().over(last_of_day)).where("_r = 1")
    conformed = timeline.select(
        "patient_id", eff.alias("day"),
        wh.full_name("fname", "lname", wh.PATIENT_NAME_WIDTH).alias("patient_full_name"),
        F.col("city").alias("patient_city"), F.col("state").alias("patient_state"),
        F.col("zip_code").cast("string").alias("patient_zip_code"))
    w = Window.partitionBy("patient_id").orderBy("day")
    opened = conformed.withColumn("_prev", F.lag(_norm_tuple(TRACKED)).over(w)).where(
        F.col("_prev").isNull() | ~_norm_tuple(TRACKED).eqNullSafe(F.col("_prev")))
    versions = opened.select(
        "patient_id", *TRACKED, F.col("day").alias("start_date"),
        F.lead("day").over(w).alias("end_date"))
    keyed = assign_keys(versions, ["start_date", "patient_id"], "patient_key", 0)
    return keyed.select(
        F.col("patient_key").cast("int"), "patient_id", *TRACKED, "start_date", "end_date",
        F.when(F.col("end_date").isNull(), 1).otherwise(0).alias("is_current"))


def first_drop_day(staged_patients: DataFrame, staged_visits: DataFrame):
    """The earliest day with a file of either feed."""
    days = staged_patients.select(drop_day("file_date").alias("d")).unionByName(staged_visits.select(drop_day("visit_date").alias("d")))
    return days.agg(F.min("d")).first()[0]


def replay_visits(visits: DataFrame, staged_visits: DataFrame, patients: DataFrame,
                  created: DataFrame, clinics: DataFrame, doctors: DataFrame,
                  procedures: DataFrame) -> DataFrame:
    """Visits after loading every day in order: a line is loaded on its own day or, if
    later, on the day its patient is created; the earliest line of an unknown key is
    inserted."""
    classified = ing.classify_visits(staged_visits, clinics, patients, doctors, procedures, ("visit_date",))
    late = small_side(created.withColumnRenamed("patient_id", "_pid"))
    c = (classified.where(F.col("reason").isNull())
         .join(late, F.col("patient_id") == F.col("_pid"), "left")
         .withColumn("_day", F.greatest(P.parse_yyyymmdd("visit_date"), "created_day")))
    resolved = c.select(*ing.RESOLVED_COLUMNS, "arrived_ts", "_day")
    first = (resolved.groupBy(*ing.VISIT_KEY)
             .agg(F.min(F.struct("_day", "arrived_ts", "file_path", "line_no", "charge")).alias("_f"))
             .select(*ing.VISIT_KEY, F.col("_f._day").alias("_day"), "_f.arrived_ts",
                     "_f.file_path", "_f.line_no", "_f.charge"))
    known = visits.select(*ing.VISIT_KEY)
    cond = None
    for k in ing.VISIT_KEY:
        term = first[k].eqNullSafe(known[k])
        cond = term if cond is None else cond & term
    fresh = first.join(known, cond, "left_anti")
    keyed = assign_keys(fresh, ["_day", "arrived_ts", "file_path", "line_no"], "visit_id",
                        max_key(visits, "visit_id"))
    return visits.select(*ing.VISIT_COLUMNS).unionByName(keyed.select(*ing.VISIT_COLUMNS))


def replay_daily_loads(tables, visit_lines: DataFrame, patient_lines: DataFrame) -> dict[str, DataFrame]:
    """End state of loading every drop date in order: patients, patient history,
    visits and the visit fact (against the final current versions)."""
    staged_p = ing.stage_patients(patient_lines)
    staged_v = ing.stage_visits(visit_lines)
    timeline, created = (materialize(t, "patient_days") for t in patient_timeline(tables.patients, staged_p))
    w = Window.partitionBy("patient_id").orderBy(F.col("day").desc_nulls_last())
    final_patients = (timeline.withColumn("_r", F.row_number().over(w)).where("_r = 1")
                      .select("patient_id", "fname", "lname", "email", *ADDRESS))
    final_patients = materialize(final_patients, "final_patients")
    history = patient_history(timeline, first_drop_day(staged_p, staged_v))
    visits = replay_visits(tables.visits, staged_v, final_patients, created, tables.clinics,
                           tables.doctors, tables.procedure_catalog)
    dims = wh.first_load_dimensions(tables)
    dims.patients = history
    return {"patients": final_patients, "dim_patients": history, "visits": visits,
            "fact_visits": wh.fact_visits(visits, dims)}
