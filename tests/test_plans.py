"""Physical plans stay JVM-side and never pair large tables: no Python UDF, no cartesian product of growing
tables, no window without a partition over a growing table."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest

from aulaspark import jobs

# Jobs that write or stream run actions when called; their plans are checked through the plan functions.
READ_ONLY = [
    "started_periods", "periods_with_terms", "period_search", "started_terms", "previous_period", "weekly_timetable",
    "timetable_slot", "class_subject_list", "teacher_load", "subject_options", "class_list", "class_search",
    "program_list", "program_search", "subject_list", "subject_search", "enrollment_list", "enrollment_candidates",
    "student_history", "people_list", "people_page", "people_search", "teacher_list", "administrator_list",
    "headcount_by_role", "person_context", "login_history", "daily_active_people_approx", "report_card",
    "report_card_gated", "score_sheet", "assessment_plan", "final_marks", "results_summary", "results_list",
    "price_list", "fee_schedule", "unpaid_fees", "payment_history", "student_balance", "current_class",
    "solvency_list", "solvency_summary", "receipts", "collections_by_month", "subject_averages", "debt_by_class",
    "dashboard", "event_list", "upcoming_events", "reconcile_receipts", "sign_in_alerts", "student_flow",
]
# Nested-loop joins allowed on purpose, each with a side of proven small size.
SMALL_PRODUCTS = {
    "previous_period": "school years against school years",
    "enrollment_candidates": "school years against school years, for the previous year",
    "student_flow": "school years against school years, for the previous year",
    "timetable_slot": "the slots of a school day",
    "price_list": "the school years",
    "people_page": "one-row total",
    "teacher_list": "one-row total",
    "administrator_list": "one-row total",
    "person_context": "one-row latest school year",
    "dashboard": "one-row aggregates",
}
# Windows without a partition are allowed only over fixed, small dimensions or one count per partition.
UNPARTITIONED_WINDOWS = {"started_periods", "periods_with_terms", "period_search", "subject_list", "people_page"}


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_shape(spark, folder, name):
    text = plan_text(getattr(jobs, name)(spark, folder))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas", text)
    assert "CartesianProduct" not in text
    if name not in SMALL_PRODUCTS:
        assert "BroadcastNestedLoopJoin" not in text
    if name not in UNPARTITIONED_WINDOWS:
        # Arguments print as [functions], [partition keys], [order]; an empty list is left out. Order entries
        # carry ASC or DESC, so two lists mean partition keys unless the second one is an order.
        for window in re.findall(r"\(\d+\) Window\n(?:Input.*\n)?Arguments: (.*)", text):
            groups = window.split("], [")
            partitioned = len(groups) >= 3 or (len(groups) == 2 and not re.search(r" (ASC|DESC)", groups[1]))
            assert partitioned or "__part" in window, window
