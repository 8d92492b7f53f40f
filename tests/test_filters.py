"""Optional filters: a filtered result equals the full result restricted, with positions renumbered."""

from __future__ import annotations

import os

import pytest

from aulaspark.operators.filters import where_equal
from aulaspark.plans import academics, catalog, enrollment, timetable, tuition
from aulaspark.sources.tables import School


@pytest.fixture(scope="module")
def school(spark, data_root):
    return School(spark, os.path.join(data_root, "sf0.01"))


def _renumbered(rows, keep):
    kept = sorted((r for r in rows if keep(r)), key=lambda r: r.position)
    return [(i + 1, r.asDict()) for i, r in enumerate(kept)]


def _positions(rows):
    return [(r.position, {**r.asDict(), "position": None}) for r in sorted(rows, key=lambda r: r.position)]


def test_enrollment_list_by_period(school):
    full = enrollment.enrollment_list(school).collect()
    got = enrollment.enrollment_list(school, period_id=8).collect()
    want = _renumbered(full, lambda r: r.period_id == 8)
    assert [(p, {**d, "position": None}) for p, d in want] == _positions(got)


def test_solvency_list_in_debt(school):
    full = tuition.solvency_list(school).collect()
    got = tuition.solvency_list(school, solvent="N").collect()
    want = _renumbered(full, lambda r: r.balance < 0)
    assert [(p, {**d, "position": None}) for p, d in want] == _positions(got)


def test_report_card_of_one_student(school):
    sid = school.enrollments.first().student_id
    full = {tuple(r) for r in academics.report_card(school).collect() if r.student_id == sid}
    got = {tuple(r) for r in academics.report_card(school, student_id=sid).collect()}
    assert got == full and got


def test_class_list_by_code_and_id(school):
    first = school.classes.orderBy("class_id").first()
    by_code = catalog.class_list(school, first.code).collect()
    by_id = catalog.class_list(school, first.class_id, by_id=True).collect()
    assert [r.class_id for r in by_code] == [r.class_id for r in by_id] == [first.class_id]
    assert by_code[0].position == 1


def test_candidates_for_a_level(school):
    full = enrollment.enrollment_candidates(school).collect()
    got = enrollment.enrollment_candidates(school, level=2).collect()
    want = {r.student_id for r in full if r.result == "N" or (r.target_level == 2 and r.program_id is None)}
    assert {r.student_id for r in got} == want


def test_timetable_of_one_subject(school):
    got = timetable.weekly_timetable(school, subject_id=1).collect()
    lessons = [x for r in got for day in r.lessons.values() for x in day]
    assert lessons and all(x.subject_id == 1 for x in lessons)


def test_zero_is_a_value(spark):
    df = spark.createDataFrame([(0,), (1,)], "x int")
    assert [r.x for r in where_equal(df, x=0).collect()] == [0]
    assert where_equal(df, x=None).count() == 2 and where_equal(df, x="").count() == 2
