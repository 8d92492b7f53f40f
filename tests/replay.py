"""Brute-force replays of the write feed: plain Python, one request at a time, for comparison with the Spark jobs."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from decimal import Decimal, InvalidOperation

import pandas as pd

_INT = re.compile(r"^[+-]?[0-9]+$")
_NUM = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def table(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def requests(folder: str, route: str) -> list[dict]:
    """Distinct requests of ``route`` in order received, each with its parsed body (None when it does not parse)."""
    df = table(folder, "api_requests")
    df = df[df.route == route].drop_duplicates("request_id").sort_values(["received_at", "request_id"])
    out = []
    for r in df.itertuples(index=False):
        try:
            body = json.loads(r.body)
        except (ValueError, TypeError):
            body = None
        if not isinstance(body, dict):
            body = None
        out.append({"request_id": int(r.request_id), "received_at": r.received_at.to_pydatetime(),
                    "user_id": int(r.user_id), "body": body})
    return out


def as_int(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str) and _INT.match(v.strip()):
        return int(v.strip())
    return None


def as_dec(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        text = json.dumps(v)
    elif isinstance(v, str):
        text = v.strip()
    else:
        return None
    if not _NUM.match(text):
        return None
    try:
        return Decimal(text)
    except InvalidOperation:
        return None


def amount_ok(d, low, high, low_inclusive=True):
    """In range and with at most two decimals."""
    if d is None or not d.is_finite():
        return False
    try:
        if d != d.quantize(Decimal("0.01")):
            return False
    except InvalidOperation:
        return False
    if d < low or (not low_inclusive and d == low):
        return False
    return high is None or d <= high


def _decide(state: dict, key, action: str) -> bool:
    present = key in state
    return (not present) if action == "I" else present


def merge_events(folder: str) -> dict:
    events: dict = {}
    for r in requests(folder, "/eventos"):
        b = r["body"]
        if b is None or b.get("ACCION") not in ("I", "U", "D"):
            continue
        a, name = b["ACCION"], b.get("NOMBRE_EVENTO")
        if a in ("I", "U"):
            date = b.get("FECHA_EVENTO")
            try:
                ok_date = isinstance(date, str) and re.match(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", date) and \
                    dt.date.fromisoformat(date)
            except ValueError:
                ok_date = False
            t = b.get("HORA_EVENTO")
            desc = b.get("DESCRIPCION_EVENTO")
            if not (ok_date and isinstance(t, str) and re.match(r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$", t)
                    and b.get("SE_SUSPENDEN_CLASES") in ("Y", "N") and b.get("APLICA_PARA") in ("T", "A", "M", "P", "G")
                    and isinstance(name, str) and 1 <= len(name) <= 20 and (desc is None or len(desc) <= 100)):
                continue
        if name is None or not _decide(events, name, a):
            continue
        if a == "D":
            del events[name]
        else:
            events[name] = (name, b.get("DESCRIPCION_EVENTO"), dt.date.fromisoformat(b["FECHA_EVENTO"]),
                            b["HORA_EVENTO"], b["SE_SUSPENDEN_CLASES"], b["APLICA_PARA"])
    return events


def merge_enrollments(folder: str) -> dict:
    enr = table(folder, "enrollments")
    state = {(int(r.period_id), int(r.student_id)): (int(r.class_id), None if pd.isna(r.created_by) else int(r.created_by))
             for r in enr.itertuples(index=False)}
    periods = set(table(folder, "periods").period_id.astype(int))
    students = set(table(folder, "people").student_id.dropna().astype(int))
    classes = set(table(folder, "classes").class_id.astype(int))
    for r in requests(folder, "/alumnos-grado"):
        b = r["body"]
        if b is None or b.get("ACCION") not in ("I", "U", "D"):
            continue
        a = b["ACCION"]
        p, s, c = as_int(b.get("ID_PERIODO_ESCOLAR")), as_int(b.get("ID_ALUMNO")), as_int(b.get("ID_GRADO"))
        if p not in periods or s not in students or (a != "D" and c not in classes):
            continue
        key = (p, s)
        if not _decide(state, key, a):
            continue
        if a == "D":
            del state[key]
        else:
            state[key] = (c, as_int(b.get("ID_PERSONA_INGRESO")))
    return state


def merge_timetable(folder: str) -> dict:
    tt = table(folder, "timetable").drop_duplicates(["period_id", "class_id", "weekday", "slot"])
    state = {(int(r.period_id), int(r.class_id), int(r.weekday), int(r.slot)):
             (r.start_time, r.end_time, None if pd.isna(r.subject_id) else int(r.subject_id), r.is_break,
              None if pd.isna(r.created_by) else int(r.created_by)) for r in tt.itertuples(index=False)}
    times = tt.sort_values(["start_time", "end_time"]).groupby("slot").first()
    slot_times = {int(k): (v.start_time, v.end_time) for k, v in times.iterrows()}
    periods = set(table(folder, "periods").period_id.astype(int))
    classes = set(table(folder, "classes").class_id.astype(int))
    subjects = set(table(folder, "subjects").subject_id.astype(int))
    for r in requests(folder, "/calendario"):
        b = r["body"]
        if b is None or b.get("ACCION") not in ("I", "U", "D"):
            continue
        a = b["ACCION"]
        p, c = as_int(b.get("ID_PERIODO_ESCOLAR")), as_int(b.get("ID_GRADO"))
        d, s = as_int(b.get("DIA_DE_LA_SEMANA")), as_int(b.get("CODIGO_HORARIO"))
        brk, subj = b.get("ES_RECREO"), as_int(b.get("ID_MATERIA"))
        if (p not in periods or c not in classes or d is None or not 1 <= d <= 7 or s not in slot_times
                or brk not in ("Y", "N") or (brk == "N" and subj not in subjects)):
            continue
        key = (p, c, d, s)
        if not _decide(state, key, a):
            continue
        if a == "D":
            del state[key]
        else:
            state[key] = (*slot_times[s], subj if brk == "N" else None, brk, as_int(b.get("ID_PERSONA_INGRESO")))
    return state


def merge_payments(folder: str) -> dict:
    pay = table(folder, "payments").drop_duplicates(["period_id", "receipt_no"])
    state = {}
    for r in pay.itertuples(index=False):
        state[(int(r.period_id), int(r.receipt_no))] = (
            int(r.student_id), r.kind, None if pd.isna(r.month) else int(r.month), Decimal(str(r.amount)),
            r.method, r.notes, r.paid_on, int(r.recorded_by), r.recorded_at.to_pydatetime())
    high: dict = {}
    for (p, k) in state:
        high[p] = max(high.get(p, 0), k)
    enrolled = set(map(tuple, table(folder, "enrollments")[["period_id", "student_id"]].astype(int).values.tolist()))
    for r in requests(folder, "/pagos"):
        b = r["body"]
        if b is None or b.get("ACCION") not in ("I", "U", "D"):
            continue
        a = b["ACCION"]
        p, key_no = as_int(b.get("ID_PERIODO_ESCOLAR")), as_int(b.get("CORRELATIVO_DE_PAGO"))
        s, month, amount = as_int(b.get("ID_ALUMNO")), as_int(b.get("MES_DE_PAGO")), as_dec(b.get("MONTO_PAGADO"))
        if p is None or key_no is None and b.get("CORRELATIVO_DE_PAGO") is not None:
            continue
        if a in ("I", "U") and not ((p, s) in enrolled and b.get("TIPO_PAGO") in ("I", "M") and month is not None
                                    and 0 <= month <= 10 and amount_ok(amount, Decimal(0), Decimal("99999999.99"), False)):
            continue
        if a == "I" and key_no is None:
            key_no = high.get(p, 0) + 1
        if key_no is None:
            continue
        if a == "I":
            high[p] = max(high.get(p, 0), key_no)
        key = (p, key_no)
        if not _decide(state, key, a):
            continue
        if a == "D":
            del state[key]
        else:
            notes = b.get("OBSERVACIONES")
            state[key] = (s, b["TIPO_PAGO"], month, amount, b.get("METODO_DE_PAGO"), None if notes == "" else notes,
                          r["received_at"].date(), r["user_id"], r["received_at"])
    return state


def upsert_prices(folder: str) -> dict:
    prices = table(folder, "prices").drop_duplicates(["period_id", "class_id"])
    state = {(int(r.period_id), int(r.class_id)): (Decimal(str(r.monthly_fee)), Decimal(str(r.enrollment_fee)),
                                                   Decimal(str(r.late_fee)), int(r.saved_by), r.saved_at.to_pydatetime())
             for r in prices.itertuples(index=False)}
    periods = set(table(folder, "periods").period_id.astype(int))
    classes = set(table(folder, "classes").class_id.astype(int))
    for r in requests(folder, "/precios"):
        b = r["body"]
        if b is None or not isinstance(b.get("precios"), list):
            continue
        p = as_int(b.get("ID_PERIODO_ESCOLAR"))
        for item in b["precios"]:
            if not isinstance(item, dict):
                continue
            c = as_int(item.get("ID_GRADO"))
            fees = [as_dec(item.get(f)) for f in ("PRECIO_MENSUALIDAD", "PRECIO_INSCRIPCION", "MORA_AUMENTO_INSOLVENCIA")]
            if p not in periods or c not in classes or not all(
                    amount_ok(f, Decimal(0), Decimal("9999999999999.99")) for f in fees):
                continue
            state[(p, c)] = (*fees, r["user_id"], r["received_at"])
    return state


def upsert_scores(folder: str) -> dict:
    sc = table(folder, "scores")
    state = {(int(r.enrollment_id), int(r.assessment_id)): (None if pd.isna(r.score) else Decimal(str(r.score)),
                                                            int(r.updated_by), r.updated_at.to_pydatetime())
             for r in sc.itertuples(index=False)}
    periods = table(folder, "periods")
    term_no = {(int(p.period_id), int(t["term_id"])): int(t["term_no"]) for p in periods.itertuples(index=False)
               for t in p.terms}
    plan = {}
    for cs in table(folder, "class_subjects").itertuples(index=False):
        for a in cs.assessments:
            plan[(int(cs.period_id), int(cs.class_id), int(cs.subject_id), int(a["term_no"]), int(a["order_no"]))] = \
                int(a["assessment_id"])
    has_cs = {(int(cs.period_id), int(cs.class_id), int(cs.subject_id))
              for cs in table(folder, "class_subjects").itertuples(index=False)}
    enr = {(int(e.period_id), int(e.class_id), int(e.student_id)): int(e.enrollment_id)
           for e in table(folder, "enrollments").itertuples(index=False)}
    for r in requests(folder, "/notas"):
        b = r["body"]
        if b is None or not isinstance(b.get("notas"), list):
            continue
        p, c, s = as_int(b.get("ID_PERIODO_ESCOLAR")), as_int(b.get("ID_GRADO")), as_int(b.get("ID_MATERIA"))
        t, o = as_int(b.get("ID_BLOQUE_ESCOLAR")), as_int(b.get("ORDEN_EVALUACION"))
        for item in b["notas"]:
            if not isinstance(item, dict):
                continue
            st, value = as_int(item.get("ID_ALUMNO")), as_dec(item.get("PUNTEO_ALUMNO"))
            if (p, c, s) not in has_cs or (p, t) not in term_no:
                continue
            a_id = plan.get((p, c, s, term_no[(p, t)], o))
            e_id = enr.get((p, c, st))
            if a_id is None or e_id is None or not amount_ok(value, Decimal(0), Decimal("999.99")):
                continue
            state[(e_id, a_id)] = (value, r["user_id"], r["received_at"])
    return state


def update_profiles(folder: str) -> dict:
    people = table(folder, "people")
    state = {int(r.person_id): (r.given_names, r.surnames, r.email, r.phone,
                                None if pd.isna(r.updated_at) else r.updated_at.to_pydatetime())
             for r in people.itertuples(index=False)}
    fields = ["ID_PERSONA", "NOMBRES_PERSONA", "APELLIDOS_PERSONA", "CORREO_PERSONA", "NUMERO_PERSONA"]
    for r in requests(folder, "/login/cambiar-perfil"):
        b = r["body"]
        if b is None or not all(f in b for f in fields):
            continue
        pid = as_int(b["ID_PERSONA"])
        if pid not in state:
            continue
        phone = b["NUMERO_PERSONA"]
        state[pid] = (b["NOMBRES_PERSONA"], b["APELLIDOS_PERSONA"], b["CORREO_PERSONA"], None if phone == "" else phone,
                      r["received_at"])
    return state
