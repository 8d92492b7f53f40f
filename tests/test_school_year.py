"""Opening a school year from made-up tables: what the year before hands over, and that a second run adds nothing."""

from __future__ import annotations

import os

import pytest

from aulaspark import jobs
from aulaspark.plans.school_year import open_school_year
from aulaspark.sources.tables import School


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_open_school_year(spark, data_root, size):
    school = School(spark, os.path.join(data_root, size))
    opened = open_school_year(school)
    new, old = opened.class_subjects.collect(), school.class_subjects.collect()
    start = {r.period_id: r.start_date for r in school.periods.collect()}
    before = max((d, p) for p, d in start.items() if d < start[9])[1]
    there = {(r.class_id, r.subject_id) for r in old if r.period_id == 9}
    active = {r.teacher_id for r in school.people.where("teacher_status = 'A'").collect()}
    plan = lambda r: sorted((a.term_no, a.order_no, a.description or "", a.max_points or 0) for a in r.assessments or [])
    want = [(r.class_id, r.subject_id, r.teacher_id if r.teacher_id in active else None, plan(r)) for r in old
            if r.period_id == before and (r.class_id, r.subject_id) not in there]
    assert sorted(((r.class_id, r.subject_id, r.teacher_id, plan(r)) for r in new), key=str) == sorted(want, key=str) and want
    used = {a.assessment_id for r in old for a in r.assessments or []}
    made = [a.assessment_id for r in new for a in r.assessments]
    assert not used & set(made) and len(set(made)) == len(made)
    assert not {r.class_subject_id for r in old} & {r.class_subject_id for r in new}
    after = school.with_tables(**{
        name: school.table(name).unionByName(getattr(opened, name)) for name in ("class_subjects", "timetable", "prices")})
    assert opened.timetable.count() and opened.prices.count()
    assert not any(getattr(open_school_year(after), name).count() for name in ("class_subjects", "timetable", "prices"))


def test_new_tables_are_written(spark, sf0001):
    found = jobs.open_school_year(spark, sf0001)
    assert found.count() and found.columns == ["class_id", "subject_id", "teacher_id", "assessments"]
