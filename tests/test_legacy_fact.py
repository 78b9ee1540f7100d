"""The legacy visit fact and its report with patient IDs beyond 32 bits."""

from __future__ import annotations

from starload.plans import warehouse as wh

SHIFT = 5_000_000_000


def legacy_fact(tables):
    dims = wh.first_load_dimensions(tables)
    return wh.fact_visits(tables.visits, dims, compat=True), dims


def test_many_patients_of_the_legacy_report_are_not_sent_to_every_task(spark, capsys):
    few = spark.createDataFrame([(1, 1)], "id bigint, key int")
    clinics, doctors, procedures = (few.toDF(f"{name}_id", f"{name}_key") for name in ("clinic", "doctor", "procedure"))
    # More than a million made-up versions: their IDs and keys take few bytes.
    patients = spark.range(1_000_001).selectExpr("id AS patient_id", "int(id) AS patient_key")
    fact = spark.createDataFrame([(1, 1, 1, 1)], "clinic_key int, patient_key bigint, doctor_key int, procedure_key int")
    dims = wh.Dimensions(clinics, doctors, procedures, None, patients)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20MB")
    try:
        capsys.readouterr()
        wh._natural_to_surrogate(fact, dims).explain()
        plan = capsys.readouterr().out
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("SortMergeJoin") == 1 and plan.count("BroadcastHashJoin") == 3
