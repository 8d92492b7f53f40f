"""Requests that cannot be applied are quarantined with a reason, snapshots are whole tables, filters filter."""

from __future__ import annotations

import json
import os
from datetime import datetime

import pytest

from aulaspark import jobs
from aulaspark.plans import academics, catalog_changes, directory, tuition, writes
from aulaspark.sources.tables import SCHEMAS, School


def _school(spark, folder: str, route: str, *bodies: str) -> School:
    """The tables of ``folder`` with write requests made up for the test."""
    rows = [(i, datetime(2026, 10, 1, 8, i), route, 1, body) for i, body in enumerate(bodies, 1)]
    return School(spark, folder).with_tables(api_requests=spark.createDataFrame(rows, SCHEMAS["api_requests"]))


def _reasons(outcome: writes.WriteOutcome) -> list[tuple[int, str]]:
    return sorted((r["request_id"], r["reason"]) for r in outcome.rejects.collect())


def test_rejected_with_a_reason(spark, sf0001):
    cell = {"ID_PERIODO_ESCOLAR": 8, "ID_GRADO": 1, "ID_MATERIA": 1, "DIA_DE_LA_SEMANA": 99999999999,
            "CODIGO_HORARIO": 1, "ES_RECREO": "N", "ACCION": "I", "ID_PERSONA_INGRESO": 1}
    assert _reasons(writes.merge_timetable(_school(spark, sf0001, "/calendario", json.dumps(cell)))) == [
        (1, "weekday is not 1 to 7")]
    assert _reasons(writes.merge_events(_school(spark, sf0001, "/eventos", '{"ACCION":"D"}'))) == [(1, "missing name")]
    payment = {"CORRELATIVO_DE_PAGO": "abc", "ID_PERIODO_ESCOLAR": 8, "ID_ALUMNO": 1, "TIPO_PAGO": "M",
               "MES_DE_PAGO": 1, "MONTO_PAGADO": 10, "METODO_DE_PAGO": "E", "OBSERVACIONES": None, "ACCION": "I"}
    assert _reasons(writes.merge_payments(_school(spark, sf0001, "/pagos", json.dumps(payment)))) == [
        (1, "receipt number is not a whole number")]


def test_snapshots_are_whole_tables(spark, sf0001):
    school = School(spark, sf0001)
    people, enrolled = writes.update_profiles(school).table, writes.merge_enrollments(school).table
    cells = writes.merge_timetable(school).table
    for name, table in (("people", people), ("enrollments", enrolled), ("timetable", cells)):
        assert set(table.columns) == set(SCHEMAS[name].names), name
    assert enrolled.where("enrollment_id is null or created_at is null").count() == 0
    assert enrolled.select("enrollment_id").distinct().count() == enrolled.count()
    after = school.with_tables(people=people, enrollments=enrolled)
    assert academics.report_card(after).count() >= academics.report_card(school).count() > 0
    assert directory.people_list(after).where("role is null").count() == 0


def test_fee_schedule_of_one_slot(spark, sf0001):
    for slot in (0, 3):
        found = tuition.fee_schedule(School(spark, sf0001), slot=slot)
        assert [r["slot"] for r in found.select("slot").distinct().collect()] == [slot]


def test_jobs_return_their_contracted_columns(spark, sf0001):
    assert jobs.merge_enrollments(spark, os.path.join(sf0001)).columns == [
        "period_id", "student_id", "class_id", "created_by"]


def test_subject_changes_end_in_the_catalogue_or_the_quarantine(spark, sf0001):
    school = School(spark, sf0001)
    changes = school.table("subject_changes").dropDuplicates(["seq"])
    outcome = catalog_changes.merge_subjects(school, changes)
    decisions = outcome.decisions.select("seq", "accepted", "reason").collect()
    assert sorted(r["seq"] for r in decisions) == sorted(r["seq"] for r in changes.select("seq").collect())
    assert all(r["accepted"] == (r["reason"] is None) for r in decisions)
    merged = jobs.merge_subjects(spark, sf0001)
    assert merged.select("subject_id").distinct().count() == merged.count() > school.subjects.count()
    before = {r["code"]: (r["created_by"], r["created_at"]) for r in school.subjects.collect()}
    kept = [r for r in merged.where("subject_id <= 16").collect() if r["code"] in before]
    assert kept and all((r["created_by"], r["created_at"]) == before[r["code"]] for r in kept)
