"""Jobs on how the clinics run, against independent SQL statements of their results."""

from __future__ import annotations

import pytest

from compare import assert_same, duck
from starload.jobs import operations as O

CASES = {
    "clinic_hour_staffing": (O.clinic_hour_staffing, O.CLINIC_HOUR_STAFFING_SQL),
    "doctor_duty_periods": (O.doctor_duty_periods, O.DOCTOR_DUTY_PERIODS_SQL),
    "clinic_day_revisions": (O.clinic_day_revisions, O.CLINIC_DAY_REVISIONS_SQL),
    "missing_visit_files": (O.missing_visit_files, O.MISSING_VISIT_FILES_SQL),
    "load_constrained_dimensions": (O.load_constrained_dimensions, O.LOAD_CONSTRAINED_DIMENSIONS_SQL),
}


@pytest.mark.parametrize("dataset", ["sf0001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, request, dataset, name):
    root = request.getfixturevalue(dataset)
    job, sql = CASES[name]
    assert_same(job(spark, root), duck(root), sql, name)
