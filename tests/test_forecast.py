"""The forecast of final marks learns from earlier years, uses the first two terms only, and beats their average."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from aulaspark.plans.academics import final_marks
from aulaspark.plans.progress import final_mark_forecast
from aulaspark.sources.tables import School


@pytest.mark.parametrize("size, period_id", [(s, p) for s in ("sf0.001", "sf0.01", "odd") for p in range(1, 9)])
def test_error_is_at_most_that_of_the_known_average(spark, data_root, size, period_id):
    school = School(spark, os.path.join(data_root, size))
    actual = final_marks(school, period_id=period_id).select("enrollment_id", "subject_id", "final_mark")
    rows = final_mark_forecast(school, period_id).join(actual, ["enrollment_id", "subject_id"])
    rms = lambda estimate: F.sqrt(F.avg(F.pow(estimate - F.col("final_mark").cast("double"), F.lit(2))))
    got = rows.agg(F.count("*").alias("n"), rms(F.col("forecast")).alias("ours"),
                   rms(F.col("known_points").cast("double") / 2).alias("plain")).first()
    assert got.n == actual.count() > 0
    assert got.ours <= got.plain + 1e-9


def test_later_terms_of_the_forecast_year_change_nothing(spark, sf0001):
    school = School(spark, sf0001)
    late = school.assessments.where("period_id = 7 and term_no > 2").select("assessment_id")
    changed = school.with_tables(scores=school.scores.join(late, "assessment_id", "left_anti"))
    before, after = (
        {(r.enrollment_id, r.subject_id): (r.known_points, round(r.forecast, 6), r.at_risk)
         for r in final_mark_forecast(s, 7).collect()} for s in (school, changed))
    assert before and before == after


def test_a_year_without_earlier_ones_takes_the_known_average(spark, sf0001):
    for r in final_mark_forecast(School(spark, sf0001), 1).limit(50).collect():
        assert r.forecast == pytest.approx(float(r.known_points) / 2)
