"""The dashboard row equals its parts: headcount by role, the tuition summary and the upcoming events count."""

from __future__ import annotations

import os

import pytest

from aulaspark.plans import directory, events, tuition, writes
from aulaspark.sources.tables import School


@pytest.mark.parametrize("sf", ["sf0.1", "odd"])
def test_dashboard_is_its_parts(spark, data_root, sf):
    school = School(spark, os.path.join(data_root, sf))
    upcoming = events.upcoming_events(writes.merge_events(school).table)
    row = directory.dashboard(school, upcoming).collect()
    assert len(row) == 1
    row = row[0]
    assert row.role_counts == {r.role: r.people for r in directory.headcount_by_role(school).collect()}
    money = tuition.solvency_summary(school).collect()[0]
    assert (row.net, row.debt, row.credit, row.students_in_debt, row.students_in_credit) == tuple(money)
    assert row.upcoming_events == upcoming.count()
    if row.net is not None:
        assert row.debt + row.credit == row.net
