"""Rules of the file load that real drops break: wide files, odd fields, failing steps."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from starload.functions import parse
from starload.jobs import monitor, streams, warehouse
from starload.session import new_work_dir
from starload.sources.snapshot import write_snapshot
from starload.sources.tables import Tables


def test_a_trailing_newline_makes_a_field_invalid(spark):
    row = spark.createDataFrame([("9:05\n", "12\n", "12.50\n")], "t string, i string, c string").select(
        parse.parse_clock("t"), parse.parse_int("i"), parse.parse_charge("c")).first()
    assert list(row) == [None, None, None]


def test_load_errors_stream_from_a_file_and_from_a_folder(spark, sf0001):
    folder = new_work_dir(spark, "tables")
    log = spark.read.parquet(os.path.join(sf0001, "etl_log.parquet"))
    write_snapshot(log.repartition(3), f"{folder}/etl_log.parquet")
    expected = sorted(r[0] for r in log.where("etl_message <> 'Success'").select("etl_log_id").collect())
    for root in (sf0001, folder):
        assert sorted(r["etl_log_id"] for r in streams.stream_load_errors(spark, root).collect()) == expected


def test_approximate_distinct_patients_are_within_five_percent(spark, sf0001, odd):
    for root in (sf0001, odd):
        exact = {(r["clinic_id"], r["month_id"]): r["n"] for r in Tables(spark, root).visits.where("visit_ts is not null").select(
            F.floor(F.col("clinic") / 100).cast("int").alias("clinic_id"), (F.year("visit_ts") * 100 + F.month("visit_ts")).alias("month_id"), "patient_id")
            .groupBy("clinic_id", "month_id").agg(F.count_distinct("patient_id").alias("n")).collect()}
        rows = warehouse.approx_distinct_patients_by_clinic_month(spark, root).collect()
        assert rows
        for r in rows:
            n = exact[r["clinic_id"], r["month_id"]]
            assert abs(r["distinct_patients"] - n) <= 0.05 * n


def test_dashboard_limits_are_parameters(spark, sf0001):
    panels = {r["panel"]: r["count"] for r in monitor.main_dashboard(spark, sf0001, 7, 3).groupBy("panel").count().collect()}
    assert panels["job_runs"] == 7 and panels["log"] == 3


def test_tables_are_plain_scans_and_shift_reports_never_read_patients(spark, sf0001):
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan(Tables(spark, sf0001).visits)
    assert "patients.parquet" not in plan(warehouse.report_doctor_shifts(spark, sf0001))
