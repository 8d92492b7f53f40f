"""Catalogue changes as received: applied one at a time in order, with ids and references that hold afterwards."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from aulaspark import jobs
from aulaspark.plans import academics, catalog_changes as cc
from aulaspark.sources.tables import SCHEMAS, School

AT = dt.datetime(2026, 10, 1)
CASES = {
    "program": (cc.merge_programs, "programs", ["code"]), "class": (cc.merge_classes, "classes", ["code"]),
    "period": (cc.merge_periods, "periods", ["code"]), "person": (cc.merge_people, "people", ["username"]),
    "class_subject": (cc.merge_class_subjects, "class_subjects", ["period_id", "class_id", "subject_id"]),
    "assessment": (cc.merge_assessments, None, ["class_subject_id", "term_no", "order_no"]),
}


@pytest.fixture(scope="module", params=["sf0.1", "odd"])
def school(request, spark, data_root):
    return School(spark, os.path.join(data_root, request.param))


def _batch(school: School, kind: str, rows: list[dict]) -> School:
    """The school with these made-up changes, in this order."""
    names = SCHEMAS["record_changes"].names
    full = [{"seq": n + 1, "kind": kind, "changed_by": 1, "changed_at": AT} | r for n, r in enumerate(rows)]
    batch = school.spark.createDataFrame([tuple(r.get(c) for c in names) for r in full], SCHEMAS["record_changes"])
    return school.with_tables(record_changes=batch)


@pytest.mark.parametrize("kind", sorted(CASES))
def test_received_changes(school, kind):
    merge, name, keys = CASES[kind]
    before = cc.assessment_table(school) if name is None else getattr(school, name)
    outcome = merge(school, cc.received_changes(school, kind))
    key = lambda r: tuple(r[k] for k in keys)
    stored = before.collect()
    present, accepted = {key(r) for r in stored}, 0
    for d in sorted(outcome.decisions.collect(), key=lambda r: r.seq):
        if d.reason is not None and d.reason not in ("key already exists", "key does not exist"):
            assert not d.accepted
            continue
        assert d.accepted == ((key(d) in present) == (d.action != "I")), d
        accepted += d.accepted
        if d.accepted and d.action != "U":
            (present.add if d.action == "I" else present.discard)(key(d))
    after = outcome.table.collect()
    assert sorted(map(key, after)) == sorted(present) and accepted
    assert outcome.table.columns == before.columns
    ids = [r[0] for r in after]
    assert len(set(ids)) == len(ids) and max(ids) <= max((r[0] for r in stored), default=0) + accepted


def test_a_class_follows_a_program_of_the_same_batch(spark, data_root):
    school = School(spark, os.path.join(data_root, "sf0.1"))
    top = max(r.program_id for r in school.programs.collect())
    code = school.programs.first().code
    made = _batch(school, "program", [
        {"action": "I", "code": "NEW-1", "description": "First"}, {"action": "I", "code": " new-2 ", "description": " Second"},
        {"action": "U", "code": code.lower(), "description": "Renamed"}, {"action": "D", "code": code}])
    programs = cc.merge_programs(made, cc.received_changes(made, "program")).table
    found = {r.code: (r.program_id, r.description) for r in programs.collect()}
    assert found["NEW-1"] == (top + 1, "First") and found["NEW-2"] == (top + 2, "Second") and found[code][1] == "Renamed"
    classes = cc.classes_with_programs(school.classes, programs)
    assert {r.program_name for r in classes.where(F.col("program_code") == code).collect()} == {"Renamed"}
    made = _batch(school.with_tables(programs=programs, classes=classes), "class", [
        {"action": "I", "code": "C-1", "name": "Tenth", "section": "A", "level": 10, "program_id": top + 2},
        {"action": "I", "code": "C-2", "name": "Tenth", "section": "A", "level": 10, "program_id": top + 3}])
    outcome = cc.merge_classes(made, cc.received_changes(made, "class"))
    assert {r.code: r.program_name for r in outcome.table.where("code like 'C-%'").collect()} == {"C-1": "Second"}
    assert [r.reason for r in outcome.decisions.where("not accepted").collect()] == ["unknown program"]


def test_people_keep_the_ids_that_others_use(spark, data_root):
    school = School(spark, os.path.join(data_root, "sf0.01"))
    enrolled = school.students.join(school.enrollments, "student_id", "left_semi").first()
    free = school.students.join(school.enrollments, "student_id", "left_anti").first()
    person = lambda p, **new: {c: p[c] for c in ("username", "given_names", "surnames", "email", "sex", "role")} | {"action": "U"} | new
    made = _batch(school, "person", [person(enrolled, role="M"), person(free, role="M"), person(enrolled, phone="1"),
                                     person(free, action="I", username="someone.new", role="M")])
    outcome = cc.merge_people(made, cc.received_changes(made, "person"))
    assert [r.reason for r in outcome.decisions.where("not accepted").collect()] == ["student has enrollments"]
    after = {r.username: r for r in outcome.table.collect()}
    assert after[enrolled.username].student_id == enrolled.student_id and after[enrolled.username].phone == "1"
    known = {r.teacher_id for r in school.people.collect()}
    ids = [after[u].teacher_id for u in (free.username, "someone.new")]
    assert None not in ids and len({*ids}) == 2 and not known & {*ids} and after[free.username].student_id is None


def test_score_sheets_use_the_new_plans(school):
    outcome = cc.merge_assessments(school, cc.received_changes(school, "assessment"))
    taught = cc.plans_after(school, outcome)
    flat = lambda s: sorted((r.class_subject_id, r.term_no, r.order_no, r.assessment_id, r.max_points) for r in s.collect())
    after = school.with_tables(class_subjects=taught)
    assert flat(after.assessments) == flat(outcome.table) != flat(school.assessments)
    assert taught.count() == school.class_subjects.count()
    new = {r.assessment_id for r in outcome.table.join(school.assessments, "assessment_id", "left_anti").collect()}
    assert new & {r.assessment_id for r in academics.score_sheet(after).select("assessment_id").distinct().collect()}


def test_institution_names_come_from_people(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    names = {r.person_id: f"{r.given_names} {r.surnames}" for r in School(spark, folder).people.collect()}
    rows = jobs.institution_profile(spark, folder).collect()
    assert len(rows) == School(spark, folder).table("institution").count()
    for r in rows:
        assert (r.director_name, r.deputy_name) == (names.get(r.director_id), names.get(r.deputy_id))


@pytest.mark.parametrize("name", ["programs", "classes", "periods", "people", "class_subjects", "assessments"])
def test_jobs_write_the_new_tables(spark, sf0001, name):
    assert getattr(jobs, f"merge_{name}")(spark, sf0001).count()
