"""The set-based backfill against a day-by-day simulation written in plain Python."""

from __future__ import annotations

import datetime as dt
import os
import re

import pyarrow.parquet as pq
import pytest

from starload.jobs import replay
from starload.operators.keys import assign_keys
from starload.plans import ingest
from starload.plans import replay as plan
from starload.plans.replay import replay_daily_loads
from starload.sources.tables import Tables

EMAIL = re.compile(r"^\w+(?:[.-]\w+)*@\w+(?:[.-]\w+)*\.\w{2,3}\Z")
ADDRESS = ["address", "city", "state", "zip_code"]


def norm(v):
    return None if v is None else v.rstrip(" ").lower()


def flagged(email):
    if email is None:
        return None
    return email if EMAIL.match(email) else email + " (error)"


def full_name(f, l):
    return None if f is None or l is None else (f + " " + l)[:100]


def day_of(path):
    name = path.rsplit("/", 1)[-1]
    try:
        return dt.datetime.strptime(name[:8], "%Y%m%d").date() if name[:8].isdigit() else None
    except ValueError:
        return None


def simulate(root):
    patients = pq.read_table(os.path.join(root, "patients.parquet")).to_pylist()
    drops = pq.read_table(os.path.join(root, "patient_drops.parquet")).to_pylist()
    def name(d):
        return d["file_path"].rsplit("/", 1)[-1]

    def day(d):
        return day_of(d["file_path"]) or d["arrived_ts"].date()

    lines = [dict(d, email=flagged(d["email"]), day=day(d), file_date=name(d)[:8]) for d in drops if name(d)[8:11] == "New"]
    visits = pq.read_table(os.path.join(root, "visit_drops.parquet"), columns=["file_path", "arrived_ts"]).to_pylist()
    visit_days = {day(d) for d in visits if name(d)[8:11] == "Vis"}
    days = sorted({ln["day"] for ln in lines})
    first = min(days + sorted(visit_days))
    rows = {p["patient_id"]: dict(p) for p in patients}
    dim, next_key = [], 1
    for d in sorted(set(days) | {first}):
        todays = [ln for ln in lines if ln["day"] == d]
        best, loose = {}, []
        for ln in todays:
            k = (norm(ln["fname"]), norm(ln["lname"]), norm(ln["email"]))
            if None in k:
                loose.append(ln)
            elif k not in best or (ln["file_date"], ln["arrived_ts"], ln["line_no"], ln["file_path"]) > (
                    best[k]["file_date"], best[k]["arrived_ts"], best[k]["line_no"], best[k]["file_path"]):
                best[k] = ln
        matched = set()
        for p in rows.values():
            k = (norm(p["fname"]), norm(p["lname"]), norm(p["email"]))
            if None not in k and k in best:
                matched.add(k)
                w = best[k]
                if any(norm(p[c]) != norm(w[c]) for c in ADDRESS):
                    p.update({c: w[c] for c in ADDRESS})
        fresh = [w for k, w in best.items() if k not in matched] + loose
        nid = max(rows)
        for w in sorted(fresh, key=lambda x: (x["arrived_ts"], x["file_path"], x["line_no"])):
            nid += 1
            rows[nid] = {"patient_id": nid, **{c: w[c] for c in
                                               ["fname", "lname", "email", *ADDRESS]}}
        # Type 2 refresh as of d, against current versions only.
        current = {v["patient_id"]: v for v in dim if v["is_current"] == 1}
        opened = []
        for pid in sorted(rows):
            p = rows[pid]
            src = (full_name(p["fname"], p["lname"]), p["city"], p["state"], p["zip_code"])
            cur = current.get(pid)
            if cur is not None and tuple(map(norm, cur["vals"])) == tuple(map(norm, src)):
                continue
            if cur is not None:
                cur["end_date"], cur["is_current"] = d, 0
            opened.append({"patient_id": pid, "vals": src, "start_date": d, "end_date": None,
                           "is_current": 1})
        for v in opened:
            v["patient_key"] = next_key
            next_key += 1
        dim.extend(opened)
    return sorted((v["patient_key"], v["patient_id"], *v["vals"], v["start_date"], v["end_date"],
                   v["is_current"]) for v in dim)


@pytest.mark.parametrize("dataset", ["sf0001", "odd"])
def test_backfill_matches_day_by_day_loads(spark, request, dataset):
    root = request.getfixturevalue(dataset)
    got = sorted(tuple(r) for r in replay.replay_daily_loads(spark, root).collect())
    assert got == simulate(root)
    history = replay.replay_patient_history(spark, root).collect()
    assert sorted(map(repr, map(tuple, history))) == sorted(repr(r[1:]) for r in got)


@pytest.mark.parametrize("dataset", ["sf0001", "odd"])
def test_backfill_has_the_visits_of_one_load_of_all_files(spark, request, dataset):
    t = Tables(spark, request.getfixturevalue(dataset))
    patients = ingest.upsert_patients(t.patients, ingest.stage_patients(t.patient_drops))
    lines = ingest.classify_visits(ingest.stage_visits(t.visit_drops), t.clinics, patients, t.doctors, t.procedure_catalog)
    loaded = ingest.insert_new_visits(t.visits, ingest.resolved_visits(lines)).drop("visit_id")
    replayed = replay_daily_loads(t, t.visit_drops, t.patient_drops)["visits"].drop("visit_id")
    assert replayed.exceptAll(loaded).count() == 0
    assert loaded.exceptAll(replayed).count() == 0


def test_visit_lines_are_not_joined_to_themselves(spark, sf0001, monkeypatch):
    plans = {}

    def numbered(df, order_by, key_col, *rest):
        plans[key_col] = df._jdf.queryExecution().optimizedPlan().toString()
        return assign_keys(df, order_by, key_col, *rest)

    monkeypatch.setattr(plan, "assign_keys", numbered)
    t = Tables(spark, sf0001)
    replay_daily_loads(t, t.visit_drops, t.patient_drops)
    reads = [line for line in plans["visit_id"].splitlines() if "Relation" in line and "procedure_ref" in line]
    assert len(reads) == 1
