"""Monitoring: the load log, the scheduler's run history and dashboard data."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.functions.parse import packed_datetime, packed_duration_seconds, parse_yyyymmdd
from starload.operators.lookup import small_side

# Long English date and 24-hour clock used to present log entries.
LOG_DATE_FORMAT = "EEEE, MMMM d, yyyy"
LOG_TIME_FORMAT = "HH:mm"

# Scheduler status 1 means the step succeeded; every other status is a failure.
STATUS_SUCCEEDED = 1
JOB_STATUSES = ("Success", "Failure")

# Row cap of the job-history listing on the dashboard.
TOP_JOB_RUNS = 100_000


def format_log(log: DataFrame) -> DataFrame:
    """Log entries with a long English date and an HH:mm time beside action and message."""
    return log.select(
        "etl_log_id",
        F.date_format("etl_ts", LOG_DATE_FORMAT).alias("etl_date"),
        F.date_format("etl_ts", LOG_TIME_FORMAT).alias("etl_time"),
        "etl_action", "etl_message")


def latest_log(log: DataFrame, action: str, compat: bool = False) -> DataFrame:
    """One action's entries on the latest calendar date found anywhere in the log.

    The latest date is a one-row aggregate, joined back by broadcast. With
    ``compat=True`` "latest" is the greatest long English date *text* (so it orders
    by weekday name), reproducing dashboards built on the formatted column.
    """
    day = F.date_format("etl_ts", LOG_DATE_FORMAT) if compat else F.to_date("etl_ts")
    latest = log.agg(F.max(day).alias("_latest"))
    hits = log.where(F.col("etl_action") == action).withColumn("_day", day)
    return (hits.join(F.broadcast(latest), F.col("_day") == F.col("_latest"))
            .select("etl_log_id", "etl_ts", "etl_action", "etl_message"))


def log_by_date_time(log: DataFrame) -> DataFrame:
    """Entries grouped by date and HH:mm, each group listing its entries by ID."""
    entry = F.struct(F.col("etl_log_id").cast("bigint").alias("etl_log_id"),
                     "etl_action", "etl_message")
    return (log.groupBy(F.to_date("etl_ts").alias("etl_date"),
                        F.date_format("etl_ts", LOG_TIME_FORMAT).alias("etl_time"))
            .agg(F.sort_array(F.collect_list(entry)).alias("entries")))


def log_entries(log: DataFrame, entries: Sequence[tuple[str, str]], as_of: dt.datetime) -> DataFrame:
    """New log rows for ``entries`` (action, message) with IDs after the current maximum."""
    spark = log.sparkSession
    start = log.agg(F.coalesce(F.max("etl_log_id"), F.lit(0)).alias("m")).first()["m"]
    rows = [(int(start) + i, as_of, a, m) for i, (a, m) in enumerate(entries, start=1)]
    return spark.createDataFrame(
        rows, "etl_log_id bigint, etl_ts timestamp_ntz, etl_action string, etl_message string")


def append_log(log_path: str, spark, entries: Sequence[tuple[str, str]],
               as_of: dt.datetime) -> DataFrame:
    """Append entries to the log table at ``log_path``; earlier rows are never rewritten."""
    log = spark.read.parquet(log_path)
    log_entries(log, entries, as_of).write.mode("append").parquet(log_path)
    return spark.read.parquet(log_path)


def job_history(jobs: DataFrame, runs: DataFrame) -> DataFrame:
    """Run history of known jobs: names, decoded run time, duration in seconds, status."""
    j = small_side(jobs.select("job_id", "job_name"))
    return runs.join(j, "job_id", "inner").select(
        F.col("instance_id").cast("bigint"), "job_name", "step_name",
        packed_datetime("run_date", "run_time").alias("run_datetime"),
        packed_duration_seconds("run_duration").alias("run_duration_seconds"),
        F.when(F.col("run_status") == STATUS_SUCCEEDED, "Success").otherwise("Failure")
        .alias("run_status"),
        F.col("run_duration").cast("int").alias("run_duration_raw"),
        F.col("step_id"))


def jobs_by_status(history: DataFrame, status: str = "Failure") -> DataFrame:
    """History rows with one status text ('Success' or 'Failure')."""
    if status not in JOB_STATUSES:
        raise ValueError(f"status must be one of {JOB_STATUSES}, not {status!r}")
    return history.where(F.col("run_status") == F.lit(status))


def top_job_runs(history: DataFrame, n: int = TOP_JOB_RUNS) -> DataFrame:
    """The first ``n`` history rows by job name, newest run first, numbered from 1.

    The limit is a distributed top-k; only the ``n`` kept rows are numbered.
    """
    order = [F.col("job_name").asc(), F.col("run_datetime").desc(), F.col("instance_id").desc()]
    top = history.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      "instance_id", "job_name", "step_name", "run_datetime",
                      "run_duration_seconds", "run_status")


def run_success(history: DataFrame) -> DataFrame:
    """Per job and run time: steps run, steps succeeded, and whether all succeeded."""
    return (history.groupBy("job_name", "run_datetime")
            .agg(F.count(F.lit(1)).alias("steps"),
                 F.count(F.when(F.col("run_status") == "Success", 1)).alias("successes"))
            .withColumn("all_succeeded", F.col("successes") == F.col("steps")))


def duration_percentiles(history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Runs and approximate median and 95th percentile duration per job and step."""
    return (history.groupBy("job_name", "step_name")
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.percentile_approx("run_duration_seconds", [0.5, 0.95], accuracy).alias("_q"))
            .select("job_name", "step_name", "runs",
                    F.col("_q")[0].cast("int").alias("p50_seconds"),
                    F.col("_q")[1].cast("int").alias("p95_seconds")))


def nightly_status(runs: DataFrame, log: DataFrame) -> DataFrame:
    """Per calendar date: job outcomes, failed steps and logged load errors.

    Both sources are reduced to (date, three flags) and stacked, then summed per
    date; runs of deleted jobs count too.
    """
    r = runs.select(
        parse_yyyymmdd("run_date").alias("run_date"),
        (F.col("step_id") == 0).cast("int").alias("job_outcomes"),
        ((F.col("step_id") > 0) & (F.col("run_status") == 0)).cast("int").alias("failed_steps"),
        F.lit(0).alias("log_errors"))
    e = log.where(F.col("etl_ts").isNotNull()).select(
        F.to_date("etl_ts").alias("run_date"), F.lit(0).alias("job_outcomes"),
        F.lit(0).alias("failed_steps"),
        (F.col("etl_message").isNotNull() & (F.col("etl_message") != "Success"))
        .cast("int").alias("log_errors"))
    return (r.unionByName(e).where(F.col("run_date").isNotNull()).groupBy("run_date")
            .agg(*[F.sum(c).cast("bigint").alias(c)
                   for c in ("job_outcomes", "failed_steps", "log_errors")]))


def dashboard(history: DataFrame, log: DataFrame, counts: DataFrame,
              latest_runs: int = 50, latest_lines: int = 50) -> DataFrame:
    """The main dashboard's three panels stacked in one long frame.

    panel 'job_runs': the latest runs with duration; 'log': the latest log lines with
    date and time; 'row_counts': table sizes in display order. ``position`` orders
    rows within a panel.
    """
    runs = (history.orderBy(F.col("run_datetime").desc(), F.col("instance_id").desc())
            .limit(latest_runs)
            .select(F.lit("job_runs").alias("panel"),
                    F.row_number().over(Window.orderBy(F.col("run_datetime").desc(),
                                                       F.col("instance_id").desc())).alias("position"),
                    F.concat_ws(" / ", "job_name", "step_name").alias("label"),
                    F.col("run_datetime").alias("at"),
                    F.col("run_duration_seconds").cast("bigint").alias("value"),
                    F.col("run_status").alias("detail")))
    lines = (log.orderBy(F.col("etl_ts").desc_nulls_last(), F.col("etl_log_id").desc())
             .limit(latest_lines)
             .select(F.lit("log").alias("panel"),
                     F.row_number().over(Window.orderBy(F.col("etl_ts").desc_nulls_last(),
                                                        F.col("etl_log_id").desc())).alias("position"),
                     F.col("etl_action").alias("label"), F.col("etl_ts").alias("at"),
                     F.col("etl_log_id").cast("bigint").alias("value"),
                     F.concat_ws(" ", F.date_format("etl_ts", LOG_DATE_FORMAT),
                                 F.date_format("etl_ts", LOG_TIME_FORMAT), "etl_message")
                     .alias("detail")))
    sizes = counts.select(F.lit("row_counts").alias("panel"), F.col("sort_col").alias("position"),
                          F.col("table_name").alias("label"),
                          F.lit(None).cast("timestamp_ntz").alias("at"),
                          F.col("row_count").alias("value"),
                          F.format_number("row_count", 0).alias("detail"))
    return runs.unionByName(lines).unionByName(sizes)
