"""Small hand-built tables (made up for these tests) exercising edge cases of the reports."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from aulaspark.operators.ordering import number_rows, page
from aulaspark.plans import directory, tuition
from aulaspark.sources.tables import SCHEMAS, School

AT = dt.datetime(2026, 1, 2, 8, 0)
TERMS = [(11, 1, "Bloque I", dt.date(2026, 1, 10), dt.date(2026, 3, 20))]


def _write(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(os.path.join(folder, f"{name}.parquet"))


def _person(pid, given, surnames, role="A", student_id=None, entry_period=None, entry_month=None):
    return (pid, f"user{pid}", given, surnames, f"u{pid}@example.org", "F", role, None, "N", "Y",
            None, None, None, None, None, None, None, student_id, None, None, None, None,
            "A" if student_id else None, entry_period, entry_month, 1, AT, None)


@pytest.fixture(scope="module")
def school(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("edge"))
    _write(spark, folder, "periods", [(1, "2026", "Ciclo 2026", dt.date(2026, 1, 10), dt.date(2026, 10, 31), "A",
                                      TERMS, 1, AT, None)])
    _write(spark, folder, "classes", [(1, "C-01", "Primero", "A", 1, None, None, None, 1, AT)])
    _write(spark, folder, "prices", [(1, 1, Decimal("100.00"), Decimal("75.00"), Decimal("15.00"), 1, AT)])
    _write(spark, folder, "people", [
        _person(1, "Ana", "PÉREZ", student_id=7, entry_period=1, entry_month=1),
        _person(2, "Luis", "Perez", student_id=8),
        _person(3, "Mar", "50% Ruiz", student_id=9),
        _person(4, "Eva", "Sin Grado", student_id=10),
    ])
    _write(spark, folder, "enrollments", [(70, 1, 1, 7, 1, AT), (80, 1, 1, 8, 1, AT), (90, 1, 1, 9, 1, AT)])
    pay = [
        (7, 1, 7, "M", 2, Decimal("1.00"), "E", "", dt.date(2026, 2, 1), 1, AT),
        (1234, 1, 7, "M", 11, Decimal("1234.50"), "E", None, dt.date(2026, 3, 5), 1, AT),
        (1235, 1, 8, "X", None, Decimal("10.00"), "E", "  ", dt.date(2026, 3, 6), 1, AT),
    ]
    _write(spark, folder, "payments", pay + [pay[0]])
    return School(spark, folder)


def test_late_fee_starts_after_the_due_day(school):
    on_due = {r.slot: r.amount for r in tuition.fee_schedule(school, "2026-03-05 10:00:00")
              .where("enrollment_id = 70").collect()}
    assert [on_due[s] for s in range(4)] == [Decimal("75.00"), Decimal("100.00"), Decimal("115.00"),
                                             Decimal("100.00")]
    after = {r.slot: r.amount for r in tuition.fee_schedule(school, "2026-03-06 00:00:00")
             .where("enrollment_id = 70").collect()}
    assert after[3] == Decimal("115.00") and after[1] == Decimal("100.00")
    labels = {r.slot: r.label for r in tuition.fee_schedule(school).where("enrollment_id = 70").collect()}
    assert labels[0] == "Inscripción 2026" and labels[10] == "Octubre 2026"


def test_any_payment_settles_its_slot(school):
    unpaid = {r.slot for r in tuition.unpaid_fees(school).where("enrollment_id = 70").collect()}
    assert unpaid == set(range(11)) - {2}


def test_receipt_fields(school):
    rows = {r.receipt_no: r for r in tuition.receipts(school).collect()}
    assert rows[7].receipt_label == "007" and rows[7].notes_text == "Sin observaciones"
    assert rows[1234].receipt_label == "1234" and rows[1234].amount_text == "Q 1234.50"
    assert rows[1234].concept == "Mensualidad - Noviembre" and rows[1234].paid_on_text == "5/3/2026"
    assert rows[1235].concept == "Mensualidad" and rows[1235].notes_text == "  "


def test_history_labels(school):
    rows = {r.receipt_no: r for r in tuition.payment_history(school).collect()}
    assert rows[1234].month_label is None and rows[1235].kind_label == "Inscripción"
    assert rows[1235].position == 1 and rows[7].position == 1 and rows[1234].position == 2


def test_literal_case_insensitive_search(school):
    def names(term):
        return {r.full_name for r in directory.people_search(school, term).collect()}

    assert names("pérez") == {"Ana PÉREZ"}
    assert names("50%") == {"Mar 50% Ruiz"}
    assert names("5_%") == set()


def test_paging(spark):
    rows = spark.range(23).withColumnRenamed("id", "k")
    from pyspark.sql import functions as F

    third = page(rows, [F.col("k")], 3, 10).collect()
    assert [r.position for r in third] == [21, 22, 23] and {(r.total, r.pages) for r in third} == {(23, 3)}
    assert page(rows, [F.col("k")], 4, 10).count() == 0
    numbered = number_rows(rows, [F.col("k").desc()]).collect()
    assert sorted((r.position, r.k) for r in numbered) == [(i + 1, 22 - i) for i in range(23)]


def test_person_context_for_never_enrolled(school):
    rows = {r.person_id: r for r in directory.person_context(school).collect()}
    assert rows[4].period_id is None and rows[4].current_class_id is None
    assert rows[1].period_id == 1 and rows[1].current_class_id == 1 and rows[1].latest_year == 2026
    assert directory.person_context(school, "user2").count() == 1


def test_summary_of_no_students(school):
    empty = tuition.solvency_rows(school).where("false")
    row = tuition.solvency_summary(school, rows=empty).collect()[0]
    assert list(row) == [None] * 5
