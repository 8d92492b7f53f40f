"""Reports of marks over bucketed tables: the same rows, and scores stay where they lie."""

from __future__ import annotations

import contextlib
import io

from aulaspark.plans import academics
from aulaspark.sources.buckets import store_by_enrollment
from aulaspark.sources.tables import School

from compare import rows_of


def _exchanges(df) -> int:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue().count("Exchange hashpartitioning(enrollment_id")


def test_scores_are_not_shuffled(spark, sf001):
    spark.sql("CREATE DATABASE IF NOT EXISTS marks")
    plain = School(spark, sf001)
    bucketed = store_by_enrollment(plain, "marks", 8)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to send to every task
    try:
        card = academics.report_card(bucketed)
        assert _exchanges(card) == 0 < _exchanges(academics.report_card(plain))
        assert rows_of(card.collect()) == rows_of(academics.report_card(plain).collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    for report in (academics.final_marks, academics.compute_results):
        assert rows_of(report(bucketed).collect()) == rows_of(report(plain).collect())
