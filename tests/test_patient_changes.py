"""The stream of patient changes against a plain run-by-run load, and its restarts."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import norm
from starload.jobs import streams
from starload.plans import ingest as ing
from starload.sources.tables import Tables

TEXT = ["fname", "lname", "email"]
ADDRESS = ["address", "city", "state", "zip_code"]


def folded(row, columns):
    return tuple(None if row[c] is None else row[c].rstrip(" ").lower() for c in columns)


def run_by_run(patients, staged) -> Counter:
    """Changes of loading the lines run by run; new patients without their IDs."""
    people: dict = {}
    for p in patients:
        people.setdefault(folded(p, TEXT), []).append(dict(p.asDict(), old=True))
    def run_of(line):
        at = line["arrived_ts"]
        return at.date() + dt.timedelta(days=at.time() > dt.time(1))
    out, newest = Counter(), {}
    for day in sorted({run_of(x) for x in staged}):
        tonight = {}
        for x in (x for x in staged if run_of(x) == day):
            key, place = folded(x, TEXT), (x["file_date"], x["arrived_ts"], x["line_no"], x["file_path"])
            if None in key:
                out[(day, "insert", None, *[x[c] for c in TEXT + ADDRESS])] += 1
            elif key not in newest or place > newest[key][0]:
                newest[key] = place, x
                tonight[key] = x
        for key, x in tonight.items():
            if key not in people:
                people[key] = [dict({c: x[c] for c in TEXT + ADDRESS}, old=False)]
                out[(day, "insert", None, *[x[c] for c in TEXT + ADDRESS])] += 1
            for p in people[key]:
                if folded(p, ADDRESS) != folded(x, ADDRESS):
                    p.update({c: x[c] for c in ADDRESS})
                    out[(day, "update", p["patient_id"] if p["old"] else None, *[p[c] for c in TEXT + ADDRESS])] += 1
    return out


def without_new_ids(changes, last_id: int) -> Counter:
    return Counter((r["load_date"], r["action"], r["patient_id"] if r["patient_id"] <= last_id else None,
                    *[r[c] for c in TEXT + ADDRESS]) for r in changes.collect())


def merged(df, last_id: int) -> Counter:
    return Counter((r["patient_id"] if r["patient_id"] <= last_id else None, *folded(r, TEXT + ADDRESS)) for r in df.collect())


@pytest.mark.parametrize("dataset", ["sf0001", "odd"])
def test_changes_equal_a_run_by_run_load(spark, request, dataset):
    root = request.getfixturevalue(dataset)
    t = Tables(spark, root)
    got = streams.stream_patient_changes(spark, root)
    last_id = t.patients.agg(F.max("patient_id")).first()[0]
    assert without_new_ids(got, last_id) == run_by_run(t.patients.collect(), ing.stage_patients(t.patient_drops).collect())
    new = [r[0] for r in got.where("action = 'insert'").select("patient_id").collect()]
    assert len(set(new)) == len(new) and min(new) > last_id
