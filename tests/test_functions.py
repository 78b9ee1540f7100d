"""Column expressions on small hand-made rows, including odd values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starload.functions import parse as P
from starload.functions import text as T
from starload.operators.calendar import date_dimension
from starload.plans.warehouse import clinic_code_id


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_email_flags(spark):
    # Addresses made up for the test.
    vals = ["a.b@c.org", "ab.c.org", "a@host", "a+x@c.org", "a@c.info", None, "Zoë@exämple.de",
            "a@c.org ", "A-B@C-D.co.uk"]
    got = [tuple(r) for r in one_col(spark, vals).select(
        T.flag_email("v"), T.email_is_valid("v")).collect()]
    assert got == [
        ("a.b@c.org", True), ("ab.c.org (error)", False), ("a@host (error)", False),
        ("a+x@c.org (error)", False), ("a@c.info (error)", False), (None, False),
        ("Zoë@exämple.de", True), ("a@c.org  (error)", False), ("A-B@C-D.co.uk", True)]


def test_shift_hours_wrap(spark):
    df = spark.createDataFrame([("09:00:00", "17:00:00"), ("21:00:00", "05:00:00"),
                                ("09:45:00", "17:15:00"), ("09:00:00", "09:30:00")], "s string, e string")
    assert [r[0] for r in df.select(P.shift_hours("s", "e")).collect()] == [8, 8, 8, 24]


def test_packed_scheduler_values(spark):
    df = spark.createDataFrame([(20220314, 10005, 130)], "d int, t int, u int")
    r = df.select(P.packed_datetime("d", "t"), P.packed_duration_seconds("u")).first()
    assert r[0] == dt.datetime(2022, 3, 14, 1, 0, 5) and r[1] == 90


def test_raw_field_parsers(spark):
    times = [r[0] for r in one_col(spark, ["9:05", "09:05", "25:15", "9h30", None, "23:59"])
             .select(P.parse_clock("v")).collect()]
    assert times == ["09:05:00", "09:05:00", None, None, None, "23:59:00"]
    ints = [r[0] for r in one_col(spark, [" 12", "12 ", "1x", "", None, "99999999999999999999"])
            .select(P.parse_int("v", "bigint")).collect()]
    assert ints == [12, 12, None, None, None, None]
    charges = [r[0] for r in one_col(spark, ["12.50", "-3", "$5", "N/A", "1.234", "7"])
               .select(P.parse_charge("v")).collect()]
    assert charges == [Decimal("12.50"), Decimal("-3.00"), None, None, None, Decimal("7.00")]
    dates = [r[0] for r in one_col(spark, ["20240229", "20230229", "2024011", "abcdefgh"])
             .select(P.parse_yyyymmdd("v")).collect()]
    assert dates == [dt.date(2024, 2, 29), None, None, None]


def test_path_parts_and_routing(spark):
    paths = ["/l/gw/Juniper Bay/20241201Visits.csv", "/l/gw/x/20241201visits.csv",
             "/l/gw/x/20241201NewPatients.csv", "/l/gw/x/20200101Notes.csv", "20240101Visits.csv"]
    rows = [tuple(r) for r in one_col(spark, paths).select(
        T.parent_dir("v"), T.file_date_text("v"), T.feed_of("v")).collect()]
    assert rows == [("Juniper Bay", "20241201", "visits"), ("x", "20241201", None),
                    ("x", "20241201", "patients"), ("x", "20200101", None),
                    ("", "20240101", "visits")]


def test_text_rules(spark):
    rows = [tuple(r) for r in one_col(spark, ["Ann", "Ann (deleted)", None]).select(
        T.mark_deleted("v"), T.mark_deleted(T.mark_deleted("v"))).collect()]
    assert rows == [("Ann (Deleted)", "Ann (Deleted)"), ("Ann (deleted)", "Ann (deleted)"),
                    (None, None)]
    st = [r[0] for r in one_col(spark, [" OR ", "Oregon", None]).select(T.checked_state("v")).collect()]
    assert st == ["OR", "(ERROR) Oregon", None]
    assert one_col(spark, ["Salem"]).select(T.norm("v") == T.norm(F.lit("SALEM  "))).first()[0]


def test_clinic_codes_divide(spark):
    got = [r[0] for r in one_col(spark, [250, 299, 200, 5], "int").select(clinic_code_id("v")).collect()]
    assert got == [2, 2, 2, 0]


def test_calendar(spark):
    cal = date_dimension(spark)
    assert cal.count() == 11323
    r = cal.where(F.col("full_date") == F.lit(dt.datetime(2010, 1, 2))).first()
    assert (r.date_key, r.full_date_name, r.month_id, r.month_name) == (
        3655, "Saturday, 01-02-2010", 201001, "January - 2010")
