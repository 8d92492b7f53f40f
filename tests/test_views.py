"""Shared views keep one row per base row and carry the joined names."""

from __future__ import annotations

import os

import pytest

from aulaspark.__main__ import available
from aulaspark.plans import views
from aulaspark.sources.tables import School


@pytest.fixture(scope="module")
def school(spark, data_root):
    return School(spark, os.path.join(data_root, "odd"))


@pytest.mark.parametrize("name,base", [
    ("people_view", "people"), ("periods_view", "periods"), ("classes_view", "classes"),
    ("subjects_view", "subjects"), ("enrollments_view", "enrollments"), ("class_subjects_view", "class_subjects"),
    ("teacher_subjects_view", "class_subjects"),
])
def test_one_row_per_base_row(school, name, base):
    assert getattr(views, name)(school).count() == school.table(base).count()


def test_results_view_labels(school):
    rows = views.results_view(school).collect()
    assert len(rows) == school.enrollments.count()
    assert {r.result_label for r in rows} <= {"Aprobado", "Reprobado", "Recuperación"}


def test_timetable_view_hides_break_subjects(school):
    assert views.timetable_view(school).where("is_break = 'Y' and subject_id is not null").count() == 0


def test_command_line_lists_every_job():
    assert {"report_card", "unpaid_fees", "merge_payments", "append_logins"} <= set(available())
