"""The repaired patient history against the one that a true merge of the same loads gives."""

from __future__ import annotations

import datetime as dt
import os
import random

from starload.operators.merge import scd2_merge, scd2_merge_compat
from starload.plans.migration import PATIENT_TEXT, migrate_warehouse, repair_patient_history
from starload.session import new_work_dir
from starload.sources.snapshot import materialize
from starload.sources.tables import Tables
from starload.plans import warehouse as wh

DAYS = [dt.date(2025, 1, d) for d in (1, 2, 3)]
VERSION = ["patient_id", *PATIENT_TEXT, "start_date", "end_date", "is_current"]


def loaded(merge, loads):
    dim = wh.patient_first_load(loads[0]).limit(0)
    for source, day in zip(loads, DAYS):
        dim = materialize(merge(dim, source, "patient_id", "patient_key", PATIENT_TEXT, day), "dim")
    return dim


def rows(df, columns=VERSION):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_repaired_history_equals_a_true_merge(spark):
    """Addresses move back and forth, with nulls, other case and trailing blanks. The rows are made up."""
    pick = random.Random(5).choice
    people = [(i, pick(["Ann Lee", None]), pick(["Rome", "Bath", None]), "TX", "1") for i in range(1, 61)]
    other = [(i, n, pick([c, "Oslo", c and c.upper() + " "]), s, z) for i, n, c, s, z in people]
    schema = "patient_id bigint, patient_full_name string, patient_city string, patient_state string, patient_zip_code string"
    a, b = spark.createDataFrame(people, schema), spark.createDataFrame(other, schema)
    legacy = loaded(scd2_merge_compat, [a, b, a])
    repaired = materialize(repair_patient_history(legacy, a), "repaired")
    assert rows(repaired) == rows(loaded(scd2_merge, [a, b, a]))
    keys = [k for r in repaired.collect() for k in r["legacy_keys"]]
    assert sorted(keys) == sorted(r[0] for r in legacy.select("patient_key").collect())


def test_a_patient_gone_from_the_source_stays_closed(spark):
    legacy = spark.createDataFrame([(1, 5, "Ann Lee", "Rome", "TX", "1", DAYS[0], DAYS[1], 0)],
                                   "patient_key int, patient_id bigint, patient_full_name string, patient_city string, "
                                   "patient_state string, patient_zip_code string, start_date date, end_date date, is_current int")
    got = repair_patient_history(legacy, legacy.limit(0))
    assert [tuple(r) for r in got.collect()] == [(5, "Ann Lee", "Rome", "TX", "1", DAYS[0], DAYS[1], 0, [1])]


def test_the_fact_gets_its_lost_visits_back(spark, sf0001):
    t = Tables(spark, sf0001)
    source = wh.conform_patients(t.patients)
    legacy = wh.patient_first_load(source, DAYS[0]).selectExpr(
        "* except (end_date, is_current)", "if(patient_id % 3 = 0, date'2025-01-02', null) as end_date", "int(patient_id % 3 != 0) as is_current")
    folder = new_work_dir(spark, "migrated")
    got = migrate_warehouse(materialize(legacy, "legacy"), source, t, folder)
    expected = wh.fact_visits(t.visits, wh.first_load_dimensions(t))
    assert got.groupBy().sum("visits").first()[0] == expected.count() == spark.read.parquet(os.path.join(folder, "fact_visits")).count()
    assert got.where("patient_id % 3 = 0 and is_current = 1").count() == t.patients.where("patient_id % 3 = 0").count()
