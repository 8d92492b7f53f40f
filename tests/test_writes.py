"""The write-feed jobs give the same tables as replaying the feed one request at a time in plain Python."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest

import replay
from aulaspark.plans import writes
from aulaspark.sources.tables import School


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _dec(v):
    return None if v is None else Decimal(v)


def test_merge_events(spark, folder):
    got = {r["name"]: tuple(r) for r in writes.merge_events(School(spark, folder)).table.collect()}
    assert got == replay.merge_events(folder)


def test_merge_enrollments(spark, folder):
    rows = writes.merge_enrollments(School(spark, folder)).table.collect()
    got = {(r.period_id, r.student_id): (r.class_id, r.created_by) for r in rows}
    assert len(rows) == len(got)
    assert got == replay.merge_enrollments(folder)


def test_merge_timetable(spark, folder):
    rows = writes.merge_timetable(School(spark, folder)).table.collect()
    got = {(r.period_id, r.class_id, r.weekday, r.slot): (r.start_time, r.end_time, r.subject_id, r.is_break,
                                                          r.created_by) for r in rows}
    assert len(rows) == len(got)
    assert got == replay.merge_timetable(folder)


def test_merge_payments(spark, folder):
    rows = writes.merge_payments(School(spark, folder)).table.collect()
    got = {(r.period_id, r.receipt_no): (r.student_id, r.kind, r.month, _dec(r.amount), r.method, r.notes, r.paid_on,
                                         r.recorded_by, r.recorded_at) for r in rows}
    assert len(rows) == len(got)
    want = replay.merge_payments(folder)
    assert set(got) == set(want)
    assert got == want


def test_upsert_prices(spark, folder):
    rows = writes.upsert_prices(School(spark, folder)).table.collect()
    got = {(r.period_id, r.class_id): (_dec(r.monthly_fee), _dec(r.enrollment_fee), _dec(r.late_fee), r.saved_by,
                                       r.saved_at) for r in rows}
    assert len(rows) == len(got)
    assert got == replay.upsert_prices(folder)


def test_upsert_scores(spark, folder):
    rows = writes.upsert_scores(School(spark, folder)).table.collect()
    got = {(r.enrollment_id, r.assessment_id): (_dec(r.score), r.updated_by, r.updated_at) for r in rows}
    assert len(rows) == len(got)
    assert got == replay.upsert_scores(folder)


def test_update_profiles(spark, folder):
    rows = writes.update_profiles(School(spark, folder)).table.collect()
    got = {r.person_id: (r.given_names, r.surnames, r.email, r.phone, r.updated_at) for r in rows}
    assert got == replay.update_profiles(folder)


def test_receipt_numbers_across_hours(spark, tmp_path):
    """Made-up payment requests: numberless inserts take the highest number so far plus one, across hourly runs,
    explicit numbers above the maximum raise it, and a voided number is never reused."""
    import datetime as dt
    import json as js

    from aulaspark.sources.tables import SCHEMAS

    folder = str(tmp_path)
    at = dt.datetime(2026, 9, 1, 8, 0)
    pay = [(n, 1, 7, "M", 1, Decimal("100.00"), "E", None, dt.date(2026, 2, 1), 1, at) for n in (1, 2, 3)]
    pay.append(pay[0])  # a redelivered copy
    spark.createDataFrame(pay, SCHEMAS["payments"]).write.parquet(os.path.join(folder, "payments.parquet"))
    spark.createDataFrame([(70, 1, 3, 7, 1, at)], SCHEMAS["enrollments"]).write.parquet(
        os.path.join(folder, "enrollments.parquet"))

    def body(action, number=None, amount="150.00", month=2):
        return js.dumps({"CORRELATIVO_DE_PAGO": number, "ID_PERIODO_ESCOLAR": 1, "ID_ALUMNO": 7, "TIPO_PAGO": "M",
                         "MES_DE_PAGO": month, "MONTO_PAGADO": amount, "METODO_DE_PAGO": "T",
                         "OBSERVACIONES": "", "ACCION": action})

    steps = [
        (0, body("I")),                      # 4
        (0, body("I", 10)),                  # explicit 10
        (1, body("I")),                      # 11, next hour
        (1, body("I", 5)),                   # explicit 5, absent so accepted
        (2, body("I", amount="0")),          # rejected: amount must be above 0
        (2, body("I")),                      # 12
        (3, body("D", 12)),                  # void 12
        (3, body("I")),                      # 13: 12 is not reused
        (4, '{"CORRELATIVO_DE_PAGO": null, "ID_PERIODO'),  # cut off mid-JSON
        (4, body("U", 4, amount=" 175.5 ")),  # padded text amount
        (5, body("I", 3)),                   # rejected: 3 exists
    ]
    reqs = [(i + 1, at + dt.timedelta(hours=h, minutes=i), "/pagos", 9, b) for i, (h, b) in enumerate(steps)]
    reqs.append(reqs[2])  # a redelivered request
    spark.createDataFrame(reqs, SCHEMAS["api_requests"]).write.parquet(os.path.join(folder, "api_requests.parquet"))

    outcome = writes.merge_payments(School(spark, folder))
    got = {r.receipt_no: r for r in outcome.table.where("period_id = 1").collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 10, 11, 13]
    assert got[4].amount == Decimal("175.50") and got[4].notes is None
    assert set(got) == {k for (_, k) in replay.merge_payments(folder)}
