"""Operator scenarios computed by hand: keys, Type 1 / Type 2 merges, sync, upserts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starload.operators.checks import IntegrityError
from starload.operators.keys import assign_keys
from starload.operators.merge import scd1_merge, scd2_merge, scd2_merge_compat, sync_actions
from starload.plans import ingest as ing

DIM = "clinic_key int, clinic_id int, clinic_name string, clinic_city string"
SRC = "clinic_id int, clinic_name string, clinic_city string"


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_keys_dense_and_independent_of_partitioning(spark, parts):
    ids = [17, 3, 99, 42, 5, 8, 1000, 2, 64, 11] * 1
    df = spark.createDataFrame([(i,) for i in ids], "id bigint").repartition(parts)
    got = dict((r.id, r.k) for r in assign_keys(df, ["id"], "k", 100, num_partitions=parts).collect())
    assert got == {v: 101 + i for i, v in enumerate(sorted(ids))}


def test_keys_nulls_first_and_large_start(spark):
    df = spark.createDataFrame([(None,), (5,), (1,)], "id bigint")
    got = sorted((r.k, r.id) for r in assign_keys(df, ["id"], "k", -1).collect())
    assert got == [(0, None), (1, 1), (2, 5)]


def test_scd1_marks_once_and_clinic_returns(spark):
    target = spark.createDataFrame([(1, 1, "North", "Salem"), (2, 2, "South", None)], DIM)
    day1 = spark.createDataFrame([(1, "North", "SALEM "), (3, "East", "Bend")], SRC)
    t1 = scd1_merge(target, day1, "clinic_id", "clinic_key", ["clinic_name", "clinic_city"],
                    mark_missing="clinic_name")
    t2 = scd1_merge(t1, day1, "clinic_id", "clinic_key", ["clinic_name", "clinic_city"],
                    mark_missing="clinic_name")
    back = spark.createDataFrame([(1, "North", "Salem"), (2, "South", "Salem"), (3, "East", "Bend")], SRC)
    t3 = scd1_merge(t2, back, "clinic_id", "clinic_key", ["clinic_name", "clinic_city"],
                    mark_missing="clinic_name")
    rows = {r.clinic_id: tuple(r) for r in t2.collect()}
    assert rows[1] == (1, 1, "North", "Salem")            # case and trailing blank: no change
    assert rows[2] == (2, 2, "South (Deleted)", None)     # marked once over two loads
    assert rows[3] == (3, 3, "East", "Bend")               # inserted after the maximum key
    rows3 = {r.clinic_id: tuple(r) for r in t3.collect()}
    assert rows3[2] == (2, 2, "South", "Salem")           # null -> Salem is a change; mark goes


def test_scd1_rejects_duplicate_source_ids(spark):
    target = spark.createDataFrame([], DIM)
    src = spark.createDataFrame([(1, "a", "x"), (1, "b", "y")], SRC)
    with pytest.raises(IntegrityError):
        scd1_merge(target, src, "clinic_id", "clinic_key", ["clinic_name"])


PDIM = ("patient_key int, patient_id bigint, patient_city string, start_date date, "
        "end_date date, is_current int")
PSRC = "patient_id bigint, patient_city string"


def _history(spark, cities, merge):
    dim = spark.createDataFrame([], PDIM)
    for day, city in enumerate(cities, start=1):
        src = spark.createDataFrame([(7, city)], PSRC)
        dim = merge(dim, src, "patient_id", "patient_key", ["patient_city"], dt.date(2025, 1, day))
        dim = spark.createDataFrame(dim.collect(), PDIM)
    return sorted((r.patient_city, r.start_date.day, r.end_date and r.end_date.day, r.is_current)
                  for r in dim.collect())


def test_scd2_revert_opens_a_new_version(spark):
    assert _history(spark, ["A", "B", "A"], scd2_merge) == [
        ("A", 1, 2, 0), ("A", 3, None, 1), ("B", 2, 3, 0)]
    assert _history(spark, ["A", "B", "B"], scd2_merge) == [("A", 1, 2, 0), ("B", 2, None, 1)]


def test_scd2_compat_reproduces_legacy_behaviour(spark):
    assert _history(spark, ["A", "B", "A"], scd2_merge_compat) == [("A", 1, 2, 0), ("B", 2, 3, 0)]
    assert _history(spark, ["A", "B", "B"], scd2_merge_compat) == [("A", 1, 3, 0), ("B", 2, None, 1)]


def test_sync_actions(spark):
    schema = "k int, charge decimal(19,4)"
    target = spark.createDataFrame([(1, Decimal(10)), (2, Decimal(20)), (3, None)], schema)
    source = spark.createDataFrame([(1, Decimal(10)), (2, Decimal(21)), (3, Decimal(1)),
                                    (4, Decimal(5))], schema)
    got = {r.k: r.action for r in sync_actions(target, source, ["k"], "charge", "b", "a").collect()}
    assert got == {1: "unchanged", 2: "update", 3: "update", 4: "insert"}
    got = {r.k: r.action for r in sync_actions(source, target, ["k"], "charge", "b", "a").collect()}
    assert got[4] == "delete"
    again = sync_actions(source, source, ["k"], "charge", "b", "a")
    assert {r.action for r in again.collect()} == {"unchanged"}


STAGED_P = ("file_path string, line_no int, fname string, lname string, email string, "
            "address string, city string, state string, zip_code string, file_date string, "
            "clinic string, arrived_ts timestamp_ntz")
PATIENTS = ("patient_id bigint, fname string, lname string, email string, address string, "
            "city string, state string, zip_code string")


def test_upsert_keeps_latest_line_and_inserts_unknown(spark):
    # Names and addresses made up for the test.
    t = dt.datetime(2024, 1, 2)
    staged = spark.createDataFrame([
        ("/a/x/20240101NewPatients.csv", 2, "ann", "lee", "a@b.com", "1 Old St", "Salem", "OR", "02134", "20240101", "x", t),
        ("/a/x/20240102NewPatients.csv", 2, "ANN", "Lee ", "A@B.COM", "2 New St", "Salem", "OR", "02134", "20240102", "x", t),
        ("/a/x/20240102NewPatients.csv", 3, "Bo", None, "bo@b.com", "3 St", None, None, None, "20240102", "x", t),
        ("/a/x/20240102NewPatients.csv", 4, "Cy", "Ng", "cy@b.com", "4 St", None, None, "07001", "20240102", "x", t),
    ], STAGED_P)
    patients = spark.createDataFrame([(1, "Ann", "Lee", "a@b.com", "0 St", "Salem", "OR", "02134"),
                                      (5, None, None, None, None, None, None, None)], PATIENTS)
    out = {r.patient_id: r for r in ing.upsert_patients(patients, staged).collect()}
    assert out[1].address == "2 New St" and out[1].fname == "Ann"
    assert out[5].fname is None
    assert sorted(r.fname for k, r in out.items() if k > 5) == ["Bo", "Cy"]
    assert {k for k in out if k > 5} == {6, 7}
    assert out[7].zip_code == "07001"


VISITS = ("visit_id bigint, visit_ts timestamp_ntz, clinic int, patient_id bigint, doctor_id int, "
          "procedure_id int, charge decimal(19,4)")
RESOLVED = ("file_path string, line_no int, visit_ts timestamp_ntz, clinic int, patient_id bigint, "
            "doctor_id int, procedure_id int, charge decimal(19,4), arrived_ts timestamp_ntz")


def test_insert_only_ignores_known_and_keeps_earliest_repeat(spark):
    ts = dt.datetime(2024, 1, 1, 9, 0)
    visits = spark.createDataFrame([(10, ts, 200, 1, 3, 4, Decimal(5))], VISITS)
    resolved = spark.createDataFrame([
        ("/f1", 2, ts, 200, 1, 3, 4, Decimal(99), dt.datetime(2024, 1, 2)),     # known: ignored
        ("/f2", 3, ts, 300, 1, 3, 4, Decimal(7), dt.datetime(2024, 1, 3)),      # later repeat
        ("/f1", 5, ts, 300, 1, 3, 4, Decimal(6), dt.datetime(2024, 1, 2)),      # first: wins
    ], RESOLVED)
    out = ing.insert_new_visits(visits, resolved)
    rows = sorted((r.visit_id, r.clinic, r.charge) for r in out.collect())
    assert rows == [(10, 200, Decimal(5)), (11, 300, Decimal(6))]
    again = ing.insert_new_visits(out, resolved)
    assert again.count() == 2


LOG = "etl_log_id bigint, etl_ts timestamp_ntz, etl_action string, etl_message string"


def test_latest_log_by_real_date_or_by_text(spark):
    from starload.plans.monitor import latest_log
    log = spark.createDataFrame([
        (1, dt.datetime(2022, 3, 9, 1, 0), "load", "Success"),      # a Wednesday
        (2, dt.datetime(2022, 3, 14, 1, 0), "load", "Success"),     # a Monday
        (3, dt.datetime(2022, 3, 14, 2, 0), "other", "Success")], LOG)
    assert [r.etl_log_id for r in latest_log(log, "load").collect()] == [2]
    assert [r.etl_log_id for r in latest_log(log, "load", compat=True).collect()] == [1]


def test_report_joins_one_version_unless_compat(spark):
    from starload.plans import warehouse as wh
    clinics = spark.createDataFrame([(1, 2, "North", "Salem", "OR", "97301")],
                                    "clinic_key int, clinic_id int, clinic_name string, "
                                    "clinic_city string, clinic_state string, clinic_zip string")
    doctors = spark.createDataFrame([(1, -1, "No Doctor", "N/A", "N/A", "N/A", "0"),
                                     (2, 7, "Dee Fay", None, None, None, None)],
                                    "doctor_key int, doctor_id int, doctor_full_name string, "
                                    "doctor_email_address string, doctor_city string, "
                                    "doctor_state string, doctor_zip string")
    procs = spark.createDataFrame([(1, 4, "Exam", "Exam", Decimal(10))],
                                  "procedure_key int, procedure_id int, procedure_name string, "
                                  "procedure_desc string, procedure_charge decimal(19,4)")
    shifts = spark.createDataFrame([], "shift_key int, shift_id int, shift_start string, shift_end string")
    patients = spark.createDataFrame([
        (1, 9, "Ann Lee", "Bend", "OR", "1", dt.date(2023, 1, 1), dt.date(2024, 1, 1), 0),
        (2, 9, "Ann Lee", "Salem", "OR", "1", dt.date(2024, 1, 1), None, 1)], PDIM.replace(
            "patient_city string", "patient_full_name string, patient_city string, "
            "patient_state string, patient_zip_code string"))
    dims = wh.Dimensions(clinics, doctors, procs, shifts, patients)
    visits = spark.createDataFrame([(5, dt.datetime(2024, 2, 1, 9), 250, 9, 7, 4, Decimal(12))], VISITS)
    assert wh.report_patient_visits(wh.fact_visits(visits, dims), dims).count() == 1
    legacy = wh.fact_visits(visits, dims, compat=True)
    assert legacy.first().patient_key == 9 and legacy.first().clinic_key == 2
    assert wh.report_patient_visits(legacy, dims, compat=True).count() == 2


def test_small_side_broadcasts_only_within_both_bounds(spark, capsys):
    from starload.operators.lookup import small_side
    big = spark.range(1000).withColumnRenamed("id", "k")
    lookup = spark.createDataFrame([(i, "x" * 100) for i in range(10)], "k bigint, name string")

    def plan(side):
        capsys.readouterr()
        big.join(side, "k").explain()
        return capsys.readouterr().out

    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" in plan(small_side(lookup))
        assert "BroadcastHashJoin" not in plan(small_side(lookup, max_rows=9))
        # Ten rows of 8 + 100 bytes or more: over a 1000-byte bound, within 2000.
        assert "BroadcastHashJoin" not in plan(small_side(lookup, max_bytes=1000))
        assert "BroadcastHashJoin" in plan(small_side(lookup, max_bytes=2000))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_merges_and_keys_compute_their_input_once(spark):
    reads = spark.sparkContext.accumulator(0)

    def read(rows):
        for batch in rows:
            reads.add(batch.num_rows)
            yield batch

    source = spark.createDataFrame([(i, f"Clinic {i}", "Salem") for i in range(50)], SRC).mapInArrow(read, SRC)
    target = spark.createDataFrame([(1, 1, "North", "Salem")], DIM)
    assert scd1_merge(target, source, "clinic_id", "clinic_key", ["clinic_name"]).count() == 50
    assert reads.value == 50
    versions = spark.createDataFrame([], PDIM)
    patients = source.selectExpr("bigint(clinic_id) as patient_id", "clinic_city as patient_city")
    assert scd2_merge(versions, patients, "patient_id", "patient_key", ["patient_city"], dt.date(2025, 1, 1)).count() == 50
    assert reads.value == 100
    assert assign_keys(source, ["clinic_id"], "k", num_partitions=3).agg(F.max("k")).first()[0] == 50
    assert reads.value == 150


def test_a_missing_checkpoint_folder_is_local_or_an_error():
    from types import SimpleNamespace

    from starload.session import checkpoint_root

    def session(master):
        context = SimpleNamespace(master=master, applicationId=f"app-{master}", setCheckpointDir=lambda path: None)
        return SimpleNamespace(conf=SimpleNamespace(get=lambda key, default: default), sparkContext=context)

    one = session("local[2]")
    assert checkpoint_root(one) == checkpoint_root(one)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(session("yarn"))


def test_left_lookup_spreads_frequent_and_missing_keys(spark):
    from starload.operators.lookup import left_lookup
    # Made-up lines: half of them of one key, a quarter without a key, the others of keys 100 to 299.
    lines = spark.range(800).selectExpr("id AS line", "CASE WHEN id % 4 < 2 THEN 7 WHEN id % 4 = 3 THEN id div 4 + 100 END AS ref")
    table = spark.createDataFrame([(7, "a"), (101, "b"), (101, "c"), (None, "d"), (-1, "e")], "key bigint, name string")
    want = lines.join(table, lines["ref"] == table["key"], "left")
    got = left_lookup(lines, "ref", table, "key", ["line"], max_rows=2)
    assert got.columns == want.columns
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        per_task = left_lookup(lines, "ref", table, "key", ["line"], max_rows=2).groupBy(F.spark_partition_id()).count()
        assert max(r["count"] for r in per_task.collect()) < 400
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
