"""How the clinics run: who is on duty when, how reports change after their first load, and
which files are missing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.functions import parse as P
from starload.functions.text import norm, parent_dir
from starload.operators.lookup import small_side
from starload.plans import ingest as ing
from starload.plans import warehouse as wh

DAY, HOUR = 86_400, 3_600  # seconds


def _after(midnight: str | Column, seconds: Column) -> Column:
    """The wall-clock time so many seconds after a midnight."""
    return P.col_(midnight) + F.make_dt_interval(secs=seconds)


def shift_spans(doctor_shifts: DataFrame, dims: wh.Dimensions) -> DataFrame:
    """clinic_id, doctor_id, shift_date, and the seconds from its midnight at which each shift of
    the doctor-shift fact begins and ends. A shift that doesn't end later than it begins ends on
    the next day; one without two clock times is left out."""
    begins, ends = P.clock_seconds("shift_start"), P.clock_seconds("shift_end")
    return wh.shift_star(doctor_shifts, dims).select(
        "clinic_id", "doctor_id", "shift_date", begins.alias("begins"),
        F.when(ends > begins, ends).otherwise(ends + DAY).alias("ends")).where("begins is not null and ends is not null")


def clinic_hour_staffing(visits: DataFrame, doctor_shifts: DataFrame, dims: wh.Dimensions) -> DataFrame:
    """Distinct doctors on duty and visits for every clinic and clock hour that has either.

    A shift counts for every hour that it overlaps for any time. Shifts are spread over their
    hours and visits counted by hour apart; both meet in one sum, so neither star is joined to
    the other row by row.
    """
    hour = F.explode(F.sequence(F.floor(F.col("begins") / HOUR), F.floor((F.col("ends") - 1) / HOUR)))
    on_duty = (shift_spans(doctor_shifts, dims).select("clinic_id", "doctor_id", "shift_date", hour.alias("hour"))
               .select("clinic_id", _after("shift_date", F.col("hour") * HOUR).alias("hour_start"), "doctor_id").distinct()
               .select("clinic_id", "hour_start", F.lit(1).alias("doctors"), F.lit(0).alias("visits")))
    day = F.to_date("visit_ts").cast("timestamp_ntz")
    seen = wh.visit_star(visits, dims).select("clinic_id", _after(day, F.hour("visit_ts") * HOUR).alias("hour_start"),
                                              F.lit(0).alias("doctors"), F.lit(1).alias("visits"))
    return on_duty.unionByName(seen).groupBy("clinic_id", "hour_start").agg(F.sum("doctors").alias("doctors"), F.sum("visits").alias("visits"))


def doctor_duty_periods(doctor_shifts: DataFrame, dims: wh.Dimensions) -> DataFrame:
    """Each doctor's uninterrupted duty periods: shifts that overlap or touch, at any clinics,
    form one. With the number of shifts and clinics, the shifts' summed seconds and the rest
    since the doctor's previous period."""
    own = Window.partitionBy("doctor_id").orderBy("starts", "ends")
    earlier_end = F.max("ends").over(own.rowsBetween(Window.unboundedPreceding, -1))
    spans = shift_spans(doctor_shifts, dims).select(
        "doctor_id", "clinic_id", _after("shift_date", F.col("begins")).alias("starts"), _after("shift_date", F.col("ends")).alias("ends"),
        (F.col("ends") - F.col("begins")).alias("seconds"))
    opens = F.coalesce(F.col("starts") > earlier_end, F.lit(True)).cast("int")
    periods = (spans.withColumn("opens", opens).withColumn("period", F.sum("opens").over(own))
               .groupBy("doctor_id", "period").agg(
                   F.min("starts").alias("period_start"), F.max("ends").alias("period_end"), F.count(F.lit(1)).alias("shifts"),
                   F.countDistinct("clinic_id").alias("clinics"), F.sum("seconds").cast("bigint").alias("booked_seconds")))
    before = F.lag("period_end").over(Window.partitionBy("doctor_id").orderBy("period_start"))
    rest = F.timestamp_diff("SECOND", before, F.col("period_start"))
    return periods.select("doctor_id", "period_start", "period_end", "shifts", "clinics", "booked_seconds", rest.alias("rest_seconds"))


LOAD_HOUR = 1  # the nightly load starts at this hour


def clinic_day_revisions(resolved: DataFrame) -> DataFrame:
    """How each clinic's day looked after every load that added visits to it.

    ``resolved`` are loadable visit lines with their arrival. A visit counts when its first
    line arrives; the next nightly load takes it. One row per clinic, visit date and load date
    with the revision's number, the visits it adds, and all visits and charges up to then.
    """
    first = ing.first_lines(resolved).select("visit.*", "line")
    since_load = F.col("line.arrived_ts") - F.make_dt_interval(hours=F.lit(LOAD_HOUR))
    # An arrival on the stroke of the load is still taken, hence the last microsecond.
    load_date = F.date_add(F.to_date(since_load - F.expr("interval 1 microsecond")), 1)
    added = (first.groupBy(wh.clinic_code_id("clinic").alias("clinic_id"), F.to_date("visit_ts").alias("visit_date"), load_date.alias("load_date"))
             .agg(F.count(F.lit(1)).alias("new_visits"), F.sum("line.charge").alias("new_charge")))
    loads = Window.partitionBy("clinic_id", "visit_date").orderBy("load_date")
    return added.select(
        "clinic_id", "visit_date", "load_date", F.row_number().over(loads).alias("revision"), "new_visits",
        F.sum("new_visits").over(loads).alias("total_visits"), F.sum("new_charge").over(loads).cast("decimal(29,4)").alias("total_charge"))


def missing_visit_files(visit_lines: DataFrame, clinics: DataFrame) -> DataFrame:
    """Stretches of days in which a clinic sent no visit file, within the days of all files."""
    sent = (ing.routed(visit_lines, "visits").select(norm(parent_dir("file_path")).alias("_dir"), P.file_date("file_path").alias("day"))
            .where("day is not null").distinct())
    sent = sent.join(small_side(ing.clinics_by_city(clinics)), F.col("_dir") == F.col("_city"), "left").select(F.col("_clinic_id").alias("clinic_id"), "day")
    period = sent.agg(F.date_sub(F.min("day"), 1).alias("before"), F.date_add(F.max("day"), 1).alias("after")).where("before is not null")
    # The days around the period stand for a file of every clinic, so all gaps lie between two.
    edges = clinics.select(F.col("clinic_id").cast("int")).join(F.broadcast(period)).select("clinic_id", F.explode(F.array("before", "after")).alias("day"))
    following = F.lead("day").over(Window.partitionBy("clinic_id").orderBy("day"))
    gaps = sent.where("clinic_id is not null").distinct().unionByName(edges).withColumn("next", following)
    return gaps.where("datediff(next, day) > 1").select(
        "clinic_id", F.date_add("day", 1).alias("first_day"), F.date_sub("next", 1).alias("last_day"), (F.datediff("next", "day") - 1).alias("days"))


# Declared text widths of the dimension tables, in characters; other columns have none.
WIDTHS = {
    "dim_clinics": {"clinic_name": 100, "clinic_city": 100, "clinic_state": 100, "clinic_zip": 5},
    "dim_doctors": {"doctor_full_name": 200, "doctor_email_address": 100, "doctor_city": 100, "doctor_state": 100, "doctor_zip": 5},
    "dim_procedures": {"procedure_name": 100, "procedure_desc": 1000},
    "dim_shifts": {},
    "dim_patients": {"patient_full_name": 100, "patient_city": 100, "patient_state": 100},
}
