"""Monitoring jobs over the load log and the scheduler's history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from starload.plans import monitor as mon
from starload.session import new_work_dir
from starload.sources.tables import Tables

HISTORY_COLUMNS = ["instance_id", "job_name", "step_name", "run_datetime",
                   "run_duration_seconds", "run_status", "run_duration_raw"]


def _history(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return mon.job_history(t.jobs, t.job_runs)


def format_etl_log(spark: SparkSession, root: str) -> DataFrame:
    """The load log with a long English date and an HH:mm time."""
    return mon.format_log(Tables(spark, root).etl_log)


# Action whose entries the latest-log panel shows.
LATEST_LOG_ACTION = "sync_fact_visits"


def latest_log_entries(spark: SparkSession, root: str) -> DataFrame:
    """The visit-fact sync's entries on the latest date in the whole log."""
    return mon.latest_log(Tables(spark, root).etl_log, LATEST_LOG_ACTION)


def latest_log_entries_by_text(spark: SparkSession, root: str) -> DataFrame:
    """The visit-fact sync's entries on the "latest" date as a dashboard built on the
    long English date text sees it (the greatest text, so ordered by weekday name)."""
    return mon.latest_log(Tables(spark, root).etl_log, LATEST_LOG_ACTION, compat=True)


def log_by_date_time(spark: SparkSession, root: str) -> DataFrame:
    """Log entries grouped by date, then hour and minute."""
    return mon.log_by_date_time(Tables(spark, root).etl_log)


# The run appended by the append-log job: its time and step outcomes.
APPEND_AS_OF = dt.datetime(2025, 1, 2, 1, 0, 0)
APPEND_ENTRIES = [("sync_fact_visits", "Success"),
                  ("sync_fact_doctor_shifts", "Error: duplicate key")]


def append_log(spark: SparkSession, root: str) -> DataFrame:
    """Copy the log to a log table of this run, then append one run's outcomes to it."""
    path = new_work_dir(spark, "etl_log")
    Tables(spark, root).etl_log.write.parquet(path)
    return mon.append_log(path, spark, APPEND_ENTRIES, APPEND_AS_OF)


def job_history(spark: SparkSession, root: str) -> DataFrame:
    """Scheduler history with decoded times, durations in seconds and status text."""
    return _history(spark, root).select(*HISTORY_COLUMNS)


# Status shown by the job-details dashboard.
DASHBOARD_STATUS = "Failure"


def job_runs_by_status(spark: SparkSession, root: str) -> DataFrame:
    """History rows that failed (any status other than success)."""
    return mon.jobs_by_status(_history(spark, root), DASHBOARD_STATUS).select(*HISTORY_COLUMNS[:-1])


def top_job_runs(spark: SparkSession, root: str) -> DataFrame:
    """The first 100,000 history rows by job name, newest first."""
    return mon.top_job_runs(_history(spark, root))


def run_success_by_time(spark: SparkSession, root: str) -> DataFrame:
    """Per job and run time, steps run and steps succeeded."""
    return mon.run_success(_history(spark, root))


def job_duration_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile step duration per job and step."""
    return mon.duration_percentiles(_history(spark, root))


def nightly_load_status(spark: SparkSession, root: str) -> DataFrame:
    """Per night: job outcomes, failed steps and logged load errors side by side."""
    t = Tables(spark, root)
    return mon.nightly_status(t.job_runs, t.etl_log)


def main_dashboard(spark: SparkSession, root: str, latest_runs: int = 50, latest_lines: int = 50) -> DataFrame:
    """Dashboard panels: the ``latest_runs`` newest job runs, the ``latest_lines`` newest
    log lines, and the row counts of the warehouse tables."""
    from starload.jobs.warehouse import warehouse_row_counts
    t = Tables(spark, root)
    return mon.dashboard(mon.job_history(t.jobs, t.job_runs), t.etl_log,
                         warehouse_row_counts(spark, root), latest_runs, latest_lines)


# --- reference SQL (DuckDB dialect) ------------------------------------------------------

_HISTORY_SQL = """
SELECT r.instance_id, j.job_name, r.step_name, r.step_id,
       make_timestamp(r.run_date // 10000, (r.run_date // 100) % 100, r.run_date % 100,
                      r.run_time // 10000, (r.run_time // 100) % 100, r.run_time % 100)
         AS run_datetime,
       CAST((r.run_duration // 10000) * 3600 + ((r.run_duration // 100) % 100) * 60
            + r.run_duration % 100 AS INT) AS run_duration_seconds,
       CASE WHEN r.run_status = 1 THEN 'Success' ELSE 'Failure' END AS run_status,
       r.run_duration AS run_duration_raw
FROM job_runs r JOIN jobs j ON j.job_id = r.job_id
"""

FORMAT_ETL_LOG_SQL = """
SELECT etl_log_id, strftime(etl_ts, '%A, %B %-d, %Y') AS etl_date,
       strftime(etl_ts, '%H:%M') AS etl_time, etl_action, etl_message
FROM etl_log
"""

LATEST_LOG_ENTRIES_SQL = """
SELECT etl_log_id, etl_ts, etl_action, etl_message FROM etl_log
WHERE etl_action = 'sync_fact_visits'
  AND CAST(etl_ts AS DATE) = (SELECT max(CAST(etl_ts AS DATE)) FROM etl_log)
"""

LATEST_LOG_ENTRIES_BY_TEXT_SQL = """
SELECT etl_log_id, etl_ts, etl_action, etl_message FROM etl_log
WHERE etl_action = 'sync_fact_visits'
  AND strftime(etl_ts, '%A, %B %-d, %Y')
      = (SELECT max(strftime(etl_ts, '%A, %B %-d, %Y')) FROM etl_log)
"""

LOG_BY_DATE_TIME_SQL = """
SELECT CAST(etl_ts AS DATE) AS etl_date, strftime(etl_ts, '%H:%M') AS etl_time,
       list({'etl_log_id': etl_log_id, 'etl_action': etl_action, 'etl_message': etl_message}
            ORDER BY etl_log_id) AS entries
FROM etl_log GROUP BY 1, 2
"""

APPEND_LOG_SQL = """
SELECT etl_log_id, etl_ts, etl_action, etl_message FROM etl_log
UNION ALL SELECT (SELECT max(etl_log_id) FROM etl_log) + 1, TIMESTAMP '2025-01-02 01:00:00',
                 'sync_fact_visits', 'Success'
UNION ALL SELECT (SELECT max(etl_log_id) FROM etl_log) + 2, TIMESTAMP '2025-01-02 01:00:00',
                 'sync_fact_doctor_shifts', 'Error: duplicate key'
"""

JOB_HISTORY_SQL = """
SELECT instance_id, job_name, step_name, run_datetime, run_duration_seconds, run_status,
       run_duration_raw FROM (""" + _HISTORY_SQL + ")"

JOB_RUNS_BY_STATUS_SQL = """
SELECT instance_id, job_name, step_name, run_datetime, run_duration_seconds, run_status
FROM (""" + _HISTORY_SQL + ") WHERE run_status = 'Failure'"

TOP_JOB_RUNS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY job_name, run_datetime DESC, instance_id DESC) AS INT)
         AS position, instance_id, job_name, step_name, run_datetime, run_duration_seconds,
       run_status
FROM (""" + _HISTORY_SQL + """)
QUALIFY position <= 100000
"""

RUN_SUCCESS_BY_TIME_SQL = """
SELECT job_name, run_datetime, COUNT(*) AS steps,
       COUNT(*) FILTER (WHERE run_status = 'Success') AS successes,
       COUNT(*) FILTER (WHERE run_status = 'Success') = COUNT(*) AS all_succeeded
FROM (""" + _HISTORY_SQL + ") GROUP BY 1, 2"

NIGHTLY_LOAD_STATUS_SQL = """
WITH d AS (
  SELECT try_strptime(CAST(run_date AS VARCHAR), '%Y%m%d')::DATE AS run_date FROM job_runs
  UNION SELECT CAST(etl_ts AS DATE) FROM etl_log WHERE etl_ts IS NOT NULL)
SELECT d.run_date,
  (SELECT COUNT(*) FROM job_runs r WHERE try_strptime(CAST(r.run_date AS VARCHAR), '%Y%m%d')::DATE
     = d.run_date AND r.step_id = 0) AS job_outcomes,
  (SELECT COUNT(*) FROM job_runs r WHERE try_strptime(CAST(r.run_date AS VARCHAR), '%Y%m%d')::DATE
     = d.run_date AND r.step_id > 0 AND r.run_status = 0) AS failed_steps,
  (SELECT COUNT(*) FROM etl_log e WHERE CAST(e.etl_ts AS DATE) = d.run_date
     AND e.etl_message IS NOT NULL AND e.etl_message <> 'Success') AS log_errors
FROM d WHERE d.run_date IS NOT NULL
"""
