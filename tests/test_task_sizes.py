"""More rows take more tasks, so that the memory of one task doesn't grow with the tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starload.operators import keys
from starload.operators.lookup import left_lookup
from starload.plans import ingest as ing

LINES = ("visit_ts timestamp_ntz, clinic int, patient_id bigint, doctor_id int, procedure_id int, charge decimal(19,4), "
         "arrived_ts timestamp_ntz, file_path string, line_no int")


@pytest.fixture
def small_tasks(spark, monkeypatch):
    """Ten rows per task, and no joins or tasks chosen by the size of these small tables."""
    monkeypatch.setattr(keys, "ROWS_PER_TASK", 10)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def most_in_a_task(df) -> int:
    return max(r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect())


def test_looked_up_lines_take_more_tasks(spark, small_tasks):
    lines = spark.range(1000).selectExpr("id AS line", "id AS ref")
    table = spark.range(1000).selectExpr("id AS key", "true AS found")
    got = left_lookup(lines, "ref", table, "key", ["line"], max_rows=2)
    assert got.where("found").count() == 1000
    assert most_in_a_task(got) < 50


def test_first_lines_of_visits_take_more_tasks(spark, small_tasks):
    day, clinic = dt.datetime(2024, 1, 1), 100
    rows = [(day, clinic, i, None, 1, None, day, f"/{copy}.csv", i) for i in range(500) for copy in "ba"]
    lines = spark.createDataFrame(rows, LINES)
    first = ing.first_lines(lines)
    assert first.count() == 500 and {r[0] for r in first.select("line.file_path").collect()} == {"/a.csv"}
    assert most_in_a_task(first) < 40
    known = lines.where("patient_id < 100 AND file_path = '/a.csv'").withColumn("visit_id", F.col("patient_id"))
    fresh = ing.new_visit_rows(known, lines).collect()
    assert sorted(r.visit_id for r in fresh) == [*range(100, 500)] and min(r.patient_id for r in fresh) == 100
