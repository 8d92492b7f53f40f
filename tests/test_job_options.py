"""Jobs take their report's parameters, and one year's results can be renewed alone."""

from __future__ import annotations

import argparse
import os

import pytest
from pyspark.sql import functions as F

from aulaspark import jobs
from aulaspark.__main__ import option
from aulaspark.plans import academics, writes
from aulaspark.sources.tables import School

from compare import rows_of


def test_option_values():
    assert [option(t) for t in ("period_id=3", "term=ana", 'term="3"', "as_of=2026-06-15", "term=a=b")] == [
        ("period_id", 3), ("term", "ana"), ("term", "3"), ("as_of", "2026-06-15"), ("term", "a=b")]
    for wrong in ("period_id", "=3"):
        with pytest.raises(argparse.ArgumentTypeError):
            option(wrong)


def test_reports_take_parameters(spark, sf0001):
    one = {r.period_id for r in jobs.report_card(spark, sf0001, period_id=3).select("period_id").distinct().collect()}
    assert one == {3}
    assert {r.slot for r in jobs.fee_schedule(spark, sf0001, slot=0).select("slot").distinct().collect()} == {0}


def test_one_year_of_results_is_renewed(spark, sf0001, tmp_path):
    out = str(tmp_path)
    first = jobs.compute_results(spark, sf0001, out=out)
    before, files = first.collect(), {f for f in first.inputFiles() if "period_id=3/" not in f}
    renewed = jobs.compute_results(spark, sf0001, period_id=3, out=out, pass_mark=0)
    assert rows_of(renewed.where("period_id <> 3").collect()) == rows_of(r for r in before if r.period_id != 3)
    assert {f for f in renewed.inputFiles() if "period_id=3/" not in f} == files
    year, old = renewed.where("period_id = 3").collect(), [r for r in before if r.period_id == 3]
    assert len(year) == len(old) > 0
    assert not any(r.failed_subjects for r in year) and any(r.failed_subjects for r in old)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_results_after_new_scores(spark, data_root, tmp_path, size):
    """Renewing the enrollments concerned leaves the table that a full run over the new scores gives."""
    folder, out = os.path.join(data_root, size), str(tmp_path)
    old = {r.enrollment_id: r for r in jobs.compute_results(spark, folder, out=out).collect()}
    school = School(spark, folder)
    full = academics.compute_results(school.with_tables(scores=writes.upsert_scores(school).table)).collect()
    new = {r.enrollment_id: r for r in full}
    touched = {r.enrollment_id for r in writes.received_scores(school).table.collect()}
    for _ in range(2):  # running it again changes nothing
        rows = jobs.refresh_results(spark, folder, out=out).collect()
        assert {r.enrollment_id for r in rows} == touched and len(rows) == len(touched) > 0
        for r in rows:
            before, after = old[r.enrollment_id], new[r.enrollment_id]
            assert (r.old_average, r.old_result, r.new_average, r.new_result) == (
                before.average, before.result, after.average, after.result)
            assert r.changed == ((before.average, before.result) != (after.average, after.result))
        assert rows_of(jobs._stored_results(spark, f"{out}/results.parquet").collect()) == rows_of(full)


def test_one_students_card_reads_only_their_scores(spark, sf0001):
    school = School(spark, sf0001)
    student = school.enrollments.first().student_id
    card = academics.report_card(school, student_id=student)
    assert rows_of(card.collect()) == rows_of(academics.report_card(school).where(F.col("student_id") == student).collect())
    plan = card._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan[plan.index("Aggregate"):]
