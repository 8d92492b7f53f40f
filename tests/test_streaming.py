"""Streaming jobs: sign-ins appended exactly once (rerun, lost progress), running counts, and the feed ingest."""

from __future__ import annotations

import json
import os
import re
import tempfile
from datetime import date

import pandas as pd
import pytest

from aulaspark import jobs
from aulaspark.plans import directory
from aulaspark.sources.tables import School
from aulaspark.streaming import logins


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _expected_logins(folder: str) -> pd.DataFrame:
    df = pd.read_parquet(os.path.join(folder, "logins.parquet")).drop_duplicates("login_id")
    for c in ("device", "ip", "place"):
        df[c] = df[c].where(df[c].isna() | (df[c].str.len() > 0), None)
    return df


def _rows(df: pd.DataFrame) -> set:
    return {tuple(None if pd.isna(v) else v for v in r) for r in df.itertuples(index=False)}


def test_append_logins_exactly_once(spark, folder):
    run = tempfile.mkdtemp(prefix="append-logins-")
    table = os.path.join(run, "logins.parquet")
    first = logins.run_append_logins(spark, os.path.join(folder, "logins.parquet"), table, os.path.join(run, "progress"))
    want = _expected_logins(folder)
    got = first.toPandas()
    assert len(got) == len(want) == got.login_id.nunique()
    assert _rows(got[logins.LOGIN_COLUMNS]) == _rows(want[logins.LOGIN_COLUMNS])
    # A rerun with the same progress, and a restart that lost its progress, add nothing.
    again = logins.run_append_logins(spark, os.path.join(folder, "logins.parquet"), table, os.path.join(run, "progress"))
    assert again.count() == len(want)
    lost = logins.run_append_logins(spark, os.path.join(folder, "logins.parquet"), table, os.path.join(run, "progress-2"))
    assert lost.count() == len(want)


def test_login_counts_stream(spark, folder):
    run = tempfile.mkdtemp(prefix="login-counts-")
    people = School(spark, folder).people
    got = logins.run_login_counts(
        spark, os.path.join(folder, "logins.parquet"), people, os.path.join(run, "logins.parquet"), os.path.join(run, "counts"),
        os.path.join(run, "progress"),
    ).toPandas()
    lg = pd.read_parquet(os.path.join(folder, "logins.parquet")).drop_duplicates("login_id")
    roles = pd.read_parquet(os.path.join(folder, "people.parquet"))[["person_id", "role"]]
    lg = lg.merge(roles, on="person_id", how="left")
    lg["day"] = lg.logged_at.dt.date
    want = lg.groupby(["day", "role"], dropna=False).agg(logins=("login_id", "nunique"), people=("person_id", "nunique"))
    want = {(d, None if pd.isna(r) else r): (int(v.logins), int(v.people)) for (d, r), v in want.iterrows()}
    have = {(r.day, r.role): (int(r.logins), int(r.people)) for r in got.itertuples(index=False)}
    assert have == want


def test_daily_active_people_approx(spark, folder):
    got = directory.daily_active_people_approx(School(spark, folder)).toPandas()
    lg = pd.read_parquet(os.path.join(folder, "logins.parquet")).drop_duplicates("login_id")
    lg["day"] = lg.logged_at.dt.date
    exact = lg.groupby("day").agg(people=("person_id", "nunique"), exact_logins=("login_id", "nunique"))
    merged = got.set_index("day").join(exact, how="outer")
    assert merged.notna().all().all()
    assert (merged.logins == merged.exact_logins).all()
    small = merged[merged.people < 100]
    assert (small.people_estimate == small.people).all()
    assert ((merged.people_estimate - merged.people).abs() <= 0.05 * merged.people).all()


ROUTES = {
    "/notas": (["ID_PERIODO_ESCOLAR", "ID_MATERIA", "ID_GRADO", "ID_BLOQUE_ESCOLAR", "ORDEN_EVALUACION", "notas"],
               "notas", ["NUMERO_FILA", "ID_ALUMNO", "PUNTEO_ALUMNO"]),
    "/pagos": (["CORRELATIVO_DE_PAGO", "ID_PERIODO_ESCOLAR", "ID_ALUMNO", "TIPO_PAGO", "MES_DE_PAGO", "MONTO_PAGADO",
                "METODO_DE_PAGO", "OBSERVACIONES", "ACCION"], None, []),
    "/precios": (["ID_PERIODO_ESCOLAR", "precios"], "precios",
                 ["ID_GRADO", "PRECIO_MENSUALIDAD", "PRECIO_INSCRIPCION", "MORA_AUMENTO_INSOLVENCIA"]),
    "/alumnos-grado": (["ID_PERIODO_ESCOLAR", "ID_GRADO", "ID_ALUMNO", "ID_PERSONA_INGRESO", "ACCION"], None, []),
    "/eventos": (["NOMBRE_EVENTO", "DESCRIPCION_EVENTO", "FECHA_EVENTO", "HORA_EVENTO", "SE_SUSPENDEN_CLASES",
                  "APLICA_PARA", "ACCION"], None, []),
    "/calendario": (["ID_PERIODO_ESCOLAR", "ID_GRADO", "ID_MATERIA", "DIA_DE_LA_SEMANA", "CODIGO_HORARIO", "ES_RECREO",
                     "ACCION", "ID_PERSONA_INGRESO"], None, []),
    "/login/cambiar-perfil": (["ID_PERSONA", "NOMBRES_PERSONA", "APELLIDOS_PERSONA", "CORREO_PERSONA",
                               "NUMERO_PERSONA"], None, []),
}


def _classify(route, body):
    try:
        doc = json.loads(body)
    except ValueError:
        doc = None
    parsed = isinstance(doc, dict)
    known = route in ROUTES
    if not (parsed and known):
        return parsed, known, False, None
    top, arr, fields = ROUTES[route]
    complete = all(f in doc for f in top)
    items = 1
    if arr:
        elements = doc.get(arr)
        if isinstance(elements, list):
            items = len(elements)
            complete = complete and all(isinstance(e, dict) and all(f in e for f in fields) for e in elements)
        else:
            items, complete = None, False
    return parsed, known, complete, items


@pytest.mark.parametrize("job", [jobs.append_logins, jobs.login_counts_stream, jobs.ingest_api_requests])
def test_table_stored_as_folder_and_restart(spark, data_root, job):
    """A table of several part files gives the same rows as one file, and a second run with the same output adds none."""
    whole, parts = os.path.join(data_root, "sf0.001"), tempfile.mkdtemp(prefix="parts-")
    for name in ("logins", "api_requests", "people"):
        table = spark.read.parquet(os.path.join(whole, f"{name}.parquet"))
        table.repartition(3).write.parquet(os.path.join(parts, f"{name}.parquet"))
    out = tempfile.mkdtemp(prefix="stream-")
    want = sorted(map(str, job(spark, whole).collect()))
    assert want and sorted(map(str, job(spark, parts, out).collect())) == want
    assert sorted(map(str, job(spark, parts, out).collect())) == want


def test_lookup_reads_only_the_days_of_the_batch(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="days-"), "logins.parquet")
    days = spark.createDataFrame([(date(2026, 5, d),) for d in (3, 4)], "day date")
    empty = spark.createDataFrame([], logins.LOGIN_TABLE_SCHEMA)
    empty.unionByName(days, allowMissingColumns=True).write.partitionBy("day").parquet(path)
    table = logins.of_days(spark.read.schema(logins.LOGIN_TABLE_SCHEMA).parquet(path), [date(2026, 5, 4)])
    assert table.count() == 1
    assert re.search(r"PartitionFilters: \[[^\]]*day", table._jdf.queryExecution().toString())
