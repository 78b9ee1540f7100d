"""Warehouse jobs against independent SQL statements of their results."""

from __future__ import annotations

import pytest

from compare import assert_same, duck
from starload.jobs import warehouse as W

CASES = {
    "conform_clinics": (W.conform_clinics, W.CONFORM_CLINICS_SQL),
    "conform_doctors": (W.conform_doctors, W.CONFORM_DOCTORS_SQL),
    "conform_shifts": (W.conform_shifts, W.CONFORM_SHIFTS_SQL),
    "conform_procedures": (W.conform_procedures, W.CONFORM_PROCEDURES_SQL),
    "conform_patients": (W.conform_patients, W.CONFORM_PATIENTS_SQL),
    "assign_surrogate_keys": (W.assign_surrogate_keys, W.ASSIGN_SURROGATE_KEYS_SQL),
    "fact_visits": (W.fact_visits, W.FACT_VISITS_SQL),
    "dropped_fact_visits": (W.dropped_fact_visits, W.DROPPED_FACT_VISITS_SQL),
    "fact_doctor_shifts": (W.fact_doctor_shifts, W.FACT_DOCTOR_SHIFTS_SQL),
    "dropped_shift_assignments": (W.dropped_shift_assignments, W.DROPPED_SHIFT_ASSIGNMENTS_SQL),
    "fact_visits_legacy": (W.fact_visits_legacy, W.FACT_VISITS_LEGACY_SQL),
    "report_patient_visits": (W.report_patient_visits, W.REPORT_PATIENT_VISITS_SQL),
    "report_patient_visits_export": (W.report_patient_visits_export,
                                     W.REPORT_PATIENT_VISITS_EXPORT_SQL),
    "report_doctor_shifts": (W.report_doctor_shifts, W.REPORT_DOCTOR_SHIFTS_SQL),
    "clinic_daily_charges": (W.clinic_daily_charges, W.CLINIC_DAILY_CHARGES_SQL),
    "doctor_hours_by_month": (W.doctor_hours_by_month, W.DOCTOR_HOURS_BY_MONTH_SQL),
    "visits_without_shift": (W.visits_without_shift, W.VISITS_WITHOUT_SHIFT_SQL),
    "check_foreign_keys": (W.check_foreign_keys, W.CHECK_FOREIGN_KEYS_SQL),
    "check_unique_keys": (W.check_unique_keys, W.CHECK_UNIQUE_KEYS_SQL),
    "check_not_null": (W.check_not_null, W.CHECK_NOT_NULL_SQL),
    "warehouse_row_counts": (W.warehouse_row_counts, W.WAREHOUSE_ROW_COUNTS_SQL),
}


@pytest.mark.parametrize("dataset", ["sf0001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, request, dataset, name):
    root = request.getfixturevalue(dataset)
    job, sql = CASES[name]
    assert_same(job(spark, root), duck(root), sql, name)
