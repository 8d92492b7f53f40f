"""Nested results (arrays, maps, JSON documents) checked against flat results and plain Python."""

from __future__ import annotations

import json
import os
from collections import defaultdict

import pandas as pd
import pytest

import replay
from aulaspark.plans import academics, events, periods, report_cards, timetable, writes
from aulaspark.sources.tables import School


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_report_card_documents(spark, folder):
    school = School(spark, folder)
    docs = {r.enrollment_id: json.loads(r.document) for r in report_cards.report_card_documents(school).collect()}
    gated = report_cards.report_card_gated(school).collect()
    card = academics.report_card(school).collect()
    assert set(docs) == {r.enrollment_id for r in card}
    terms_of = defaultdict(dict)
    for r in gated:
        terms_of[r.enrollment_id].setdefault(r.term_id, []).append(r)
    for r in card:
        doc = docs[r.enrollment_id]
        assert doc["alumno"] == r.student_id and doc["periodo"] == r.period_id
    for eid, doc in docs.items():
        numbers = [m["NUMERO"] for m in doc["materias"]]
        assert numbers == sorted(numbers) == list(range(1, len(numbers) + 1))
        assert set(doc["materias"][0]) == {"NUMERO", "ID_MATERIA", "NOMBRE_MATERIA", "COLOR_MATERIA", "USA_LETRAS_BLANCAS"}
        assert [b["idBloque"] for b in doc["bloques"]] == sorted(terms_of[eid], key=lambda t: terms_of[eid][t][0].term_no)
        for b in doc["bloques"]:
            rows = sorted(terms_of[eid][b["idBloque"]], key=lambda x: x.subject_no)
            assert b["solvente"] == rows[0].solvent
            if b["solvente"]:
                assert [(n["NUMERO"], round(n["TOTAL"], 2)) for n in b["notas"]] == \
                    [(x.subject_no, float(x.total)) for x in rows]
            else:
                assert b["notas"] == []


def test_weekly_timetable(spark, folder):
    got = {(r.period_id, r.class_id): r.lessons for r in timetable.weekly_timetable(School(spark, folder)).collect()}
    tt = replay.table(folder, "timetable").drop_duplicates(["period_id", "class_id", "weekday", "slot"])
    names = dict(zip(replay.table(folder, "subjects").subject_id, replay.table(folder, "subjects").name))
    want = {}
    for (p, c), g in tt.groupby(["period_id", "class_id"]):
        week = {d: [] for d in range(1, 6)}
        for r in g.sort_values("slot").itertuples(index=False):
            if 1 <= r.weekday <= 5:
                brk = r.is_break == "Y"
                sid = None if brk or pd.isna(r.subject_id) else int(r.subject_id)
                week[r.weekday].append((int(r.slot), f"{r.start_time} - {r.end_time}", sid,
                                        None if sid is None else names.get(sid), r.is_break))
        want[(int(p), int(c))] = week
    assert set(got) == set(want)
    for k, week in got.items():
        assert {d: [tuple(x) for x in v] for d, v in week.items()} == want[k]


def test_teacher_load(spark, folder):
    got = {(r.teacher_id, r.period_id): r.classes for r in timetable.teacher_load(School(spark, folder)).collect()}
    cs = replay.table(folder, "class_subjects").dropna(subset=["teacher_id"])
    classes = replay.table(folder, "classes").set_index("class_id")
    names = dict(zip(replay.table(folder, "subjects").subject_id, replay.table(folder, "subjects").name))
    want = {}
    for (t, p), g in cs.groupby(["teacher_id", "period_id"]):
        items = []
        for c, gc in g.groupby("class_id"):
            cl = classes.loc[c]
            items.append((int(cl.level), cl.code, int(c), cl["name"], sorted(names[s] for s in gc.subject_id)))
        items.sort()
        want[(int(t), int(p))] = [(i[2], i[1], i[3], i[0], i[4]) for i in items]
    assert {k: [(x.class_id, x.class_code, x.class_name, x.level, list(x.subjects)) for x in v]
            for k, v in got.items()} == want


def test_periods_with_terms(spark, folder):
    rows = periods.periods_with_terms(School(spark, folder)).collect()
    raw = replay.table(folder, "periods")
    assert len(rows) == len(raw)
    for r in rows:
        assert r.terms is not None
        assert [t.term_no for t in r.terms] == sorted(t.term_no for t in r.terms)
    assert [r.position for r in sorted(rows, key=lambda r: (-r.start_date.toordinal(), -r.period_id))] == \
        list(range(1, len(rows) + 1))


def test_events(spark, folder):
    school = School(spark, folder)
    table = writes.merge_events(school).table
    merged = replay.merge_events(folder)
    listed = {r.name: r for r in events.event_list(table, "A").collect()}
    assert set(listed) == {n for n, e in merged.items() if e[5] in ("A", "T")}
    import datetime as dt
    start = dt.datetime(2026, 10, 1, 10)
    upcoming = {r.name for r in events.upcoming_events(table).collect()}
    assert upcoming == {n for n, e in merged.items()
                        if start < dt.datetime.combine(e[2], dt.time()) < dt.datetime(2026, 11, 1, 10)}
