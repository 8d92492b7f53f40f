"""Batch jobs that apply the write feed to the school's tables.

Each job takes the distinct requests of one route, validates every candidate change (rejected ones keep a
reason for the quarantine), applies the valid ones in the order they were received and returns the whole table
afterwards. Changes that must apply one at a time (insert needs the key absent, update and delete need it present)
go through ``merge_in_order``; plain "latest wins" upserts keep the newest candidate per key with an aggregate.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aulaspark.functions.numbers import checked_amount, parse_decimal_text
from aulaspark.functions.text import empty_to_null
from aulaspark.operators.changes import ACTIONS, INSERT, UPDATE, materialize, merge_in_order, named_by
from aulaspark.operators.ordering import latest_per_key
from aulaspark.sources.requests import as_long, distinct_requests, field, long_field, parse_body, request_items
from aulaspark.sources.tables import School

ORDER = ["received_at", "request_id"]
EVENT_AUDIENCES = ("T", "A", "M", "P", "G")
FEE_KINDS = ("I", "M")


@dataclass
class WriteOutcome:
    """The table after the job, and the rejected input with a ``reason``."""

    table: DataFrame
    rejects: DataFrame


def _reason(*checks: tuple[Column, str]) -> Column:
    """The message of the first failed check, or null when every check passes."""
    out = F.lit(None).cast("string")
    for ok, message in reversed(checks):
        out = F.when(~F.coalesce(ok, F.lit(False)), F.lit(message)).otherwise(out)
    return out


def _known(df: DataFrame, column: str, table: DataFrame, key: str, flag: str) -> DataFrame:
    """Adds boolean ``flag``: whether ``column`` names a row of ``table`` by ``key``; only the ids the batch names
    are looked up in ``table``."""
    ids = named_by(table.select(F.col(key).alias("__k")), df.select(F.col(column).alias("__k")), ["__k"])
    ids = ids.distinct().withColumn(flag, F.lit(True))
    return df.join(ids, df[column] == ids["__k"], "left").drop("__k").withColumn(
        flag, F.coalesce(F.col(flag), F.lit(False))
    )


def _split(decided: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid and rejected changes, from one materialized copy of the checked batch."""
    decided = materialize(decided)
    return decided.where(F.col("reason").isNull()), decided.where(F.col("reason").isNotNull())


# Scores ------------------------------------------------------------------------------------------------------

def received_scores(school: School) -> WriteOutcome:
    """The scores that '/notas' requests bring: the latest valid one per enrollment and assessment."""
    items = request_items(school.api_requests, "/notas")
    cand = items.select(
        "request_id", "received_at", "user_id", "parsed", "pos",
        long_field("ID_PERIODO_ESCOLAR").alias("period_id"),
        long_field("ID_GRADO").alias("class_id"),
        long_field("ID_MATERIA").alias("subject_id"),
        long_field("ID_BLOQUE_ESCOLAR").alias("term_id"),
        long_field("ORDEN_EVALUACION").alias("order_no"),
        as_long(F.col("item").getItem("ID_ALUMNO")).alias("student_id"),
        parse_decimal_text(F.col("item").getItem("PUNTEO_ALUMNO")).alias("value"),
    )
    terms = school.terms.select("period_id", "term_id", "term_no")
    plan = school.assessments.select("period_id", "class_id", "subject_id", "term_no", "order_no", "assessment_id")
    keys = ["period_id", "class_id", "student_id"]
    enrolled = named_by(school.enrollments, cand, keys).select(*keys, "enrollment_id")
    cs = school.class_subjects.select("period_id", "class_id", "subject_id").distinct().withColumn("__cs", F.lit(True))
    joined = (
        cand.join(cs, ["period_id", "class_id", "subject_id"], "left")
        .join(terms, ["period_id", "term_id"], "left")
        .join(plan, ["period_id", "class_id", "subject_id", "term_no", "order_no"], "left")
        .join(enrolled, ["period_id", "class_id", "student_id"], "left")
    )
    keys_present = F.lit(True)
    for c in ("period_id", "class_id", "subject_id", "term_id", "order_no", "student_id"):
        keys_present = keys_present & F.col(c).isNotNull()
    decided = joined.withColumn("reason", _reason(
        (F.col("parsed"), "body does not parse"),
        (keys_present, "missing or malformed key"),
        (F.col("__cs"), "unknown class subject"),
        (F.col("assessment_id").isNotNull(), "no such assessment in the plan"),
        (F.col("enrollment_id").isNotNull(), "student not enrolled in that class and year"),
        (checked_amount(F.col("value"), 0, 999.99), "score is not a number from 0 to 999.99"),
    ))
    valid, rejects = _split(decided)
    winners = latest_per_key(
        valid.select("enrollment_id", "assessment_id", "period_id", "value", "user_id", "received_at", "request_id",
                     "pos"),
        ["enrollment_id", "assessment_id"], ["received_at", "request_id", "pos"],
    ).select(
        "enrollment_id", "assessment_id", F.col("value").cast("decimal(5,2)").alias("score"),
        F.col("user_id").alias("updated_by"), F.col("received_at").alias("updated_at"),
    )
    return WriteOutcome(winners, rejects.select("request_id", "pos", "reason"))


def upsert_scores(school: School, received: WriteOutcome | None = None) -> WriteOutcome:
    """The scores table with the ``received_scores`` in place of the stored ones."""
    received = received or received_scores(school)
    kept = school.scores.join(received.table.select("enrollment_id", "assessment_id"), ["enrollment_id", "assessment_id"],
                              "left_anti")
    return WriteOutcome(kept.unionByName(received.table), received.rejects)


# Prices ------------------------------------------------------------------------------------------------------

def upsert_prices(school: School) -> WriteOutcome:
    """Applies the fee lists of '/precios' requests: the latest valid fees per school year and class win."""
    items = request_items(school.api_requests, "/precios")
    item = F.col("item")
    cand = items.select(
        "request_id", "received_at", "user_id", "parsed", "pos",
        long_field("ID_PERIODO_ESCOLAR").alias("period_id"),
        as_long(item.getItem("ID_GRADO")).alias("class_id"),
        parse_decimal_text(item.getItem("PRECIO_MENSUALIDAD")).alias("monthly"),
        parse_decimal_text(item.getItem("PRECIO_INSCRIPCION")).alias("enrollment"),
        parse_decimal_text(item.getItem("MORA_AUMENTO_INSOLVENCIA")).alias("late"),
    )
    cand = _known(cand, "period_id", school.periods, "period_id", "__period")
    cand = _known(cand, "class_id", school.classes, "class_id", "__class")
    fee_ok = F.lit(True)
    for c in ("monthly", "enrollment", "late"):
        fee_ok = fee_ok & checked_amount(F.col(c), 0, 9999999999999.99)
    decided = cand.withColumn("reason", _reason(
        (F.col("parsed") & F.col("pos").isNotNull(), "body does not parse"),
        (F.col("__period"), "unknown school year"),
        (F.col("__class"), "unknown class"),
        (fee_ok, "a fee is not a number of at least 0 with two decimals"),
    ))
    valid, rejects = _split(decided)
    winners = latest_per_key(
        valid.select("period_id", "class_id", "monthly", "enrollment", "late", "user_id", "received_at",
                     "request_id", "pos"),
        ["period_id", "class_id"], ["received_at", "request_id", "pos"],
    ).select(
        "period_id", "class_id",
        F.col("monthly").cast("decimal(15,2)").alias("monthly_fee"),
        F.col("enrollment").cast("decimal(15,2)").alias("enrollment_fee"),
        F.col("late").cast("decimal(15,2)").alias("late_fee"),
        F.col("user_id").alias("saved_by"), F.col("received_at").alias("saved_at"),
    )
    kept = school.prices.dropDuplicates(["period_id", "class_id"]).join(
        winners.select("period_id", "class_id"), ["period_id", "class_id"], "left_anti"
    )
    return WriteOutcome(kept.unionByName(winners), rejects.select("request_id", "pos", "reason"))


# Payments ----------------------------------------------------------------------------------------------------

def _action() -> Column:
    return field("ACCION")


def _run() -> Column:
    """The hour a request arrived: changes are decided in hourly runs, in parallel (see ``decide_in_order``)."""
    return F.date_trunc("hour", F.col("received_at"))


def _assign_receipts(valid: DataFrame, payments: DataFrame) -> DataFrame:
    """Gives new receipts without a number the school year's highest receipt number so far plus one.

    "So far" counts the table and every receipt written before it in the feed. With C the number of numberless
    inserts before a change and k an explicit insert's number, the highest number before a change is
    C + max(table max, max over earlier explicit inserts of k - C(k)): two running aggregates per school year.
    Nearly all new receipts fall in the current year, so the running aggregates are computed per hourly run in
    parallel and carried across runs from one summary row per run, instead of in one window over the year.
    """
    top = payments.groupBy("period_id").agg(F.max("receipt_no").alias("__top"))
    numberless = (F.col("action") == INSERT) & F.col("receipt_no").isNull()
    explicit = (F.col("action") == INSERT) & F.col("receipt_no").isNotNull()
    run = ["period_id", "__b"]
    before = Window.partitionBy(*run).orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, -1)
    local = (
        valid.withColumn("__b", _run())
        .withColumn("__lc", F.coalesce(F.sum(numberless.cast("long")).over(before), F.lit(0)))
        .withColumn("__lv", F.when(explicit, F.col("receipt_no") - F.col("__lc")))
        .withColumn("__lm", F.max("__lv").over(before))
    )
    earlier = Window.partitionBy("period_id").orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    runs = (
        local.groupBy(*run)
        .agg(F.sum(numberless.cast("long")).alias("__n"), F.max("__lv").alias("__m"))
        .withColumn("__cc", F.coalesce(F.sum("__n").over(earlier), F.lit(0)))
        .withColumn("__cm", F.max(F.col("__m") - F.col("__cc")).over(earlier))
        .select(*run, "__cc", "__cm")
    )
    counted = F.col("__cc") + F.col("__lc")
    high = F.greatest(F.coalesce(F.col("__top"), F.lit(0)), F.col("__cm"), F.col("__lm") - F.col("__cc"))
    return (
        local.join(runs, run).join(top, "period_id", "left")
        .withColumn("receipt_no", F.when(numberless, counted + high + 1).otherwise(F.col("receipt_no")))
        .drop("__top", "__b", "__lc", "__lv", "__lm", "__cc", "__cm")
    )


def merge_payments(school: School) -> WriteOutcome:
    """Applies the cashier's '/pagos' changes in the order received: new receipts, corrections and voids."""
    reqs = parse_body(distinct_requests(school.api_requests, "/pagos"))
    cand = reqs.select(
        "request_id", "received_at", "user_id", "parsed",
        _action().alias("action"),
        long_field("CORRELATIVO_DE_PAGO").alias("receipt_no"),
        (field("CORRELATIVO_DE_PAGO").isNotNull() & long_field("CORRELATIVO_DE_PAGO").isNull()).alias("__misnumbered"),
        long_field("ID_PERIODO_ESCOLAR").alias("period_id"),
        long_field("ID_ALUMNO").alias("student_id"),
        field("TIPO_PAGO").alias("kind"),
        long_field("MES_DE_PAGO").alias("month"),
        parse_decimal_text(field("MONTO_PAGADO")).alias("value"),
        field("METODO_DE_PAGO").alias("method"),
        empty_to_null(field("OBSERVACIONES")).alias("notes"),
    )
    enrolled = named_by(school.enrollments, cand, ["period_id", "student_id"]).select(
        "period_id", "student_id").distinct().withColumn("__enrolled", F.lit(True))
    cand = cand.join(enrolled, ["period_id", "student_id"], "left")
    writes = F.col("action").isin(INSERT, UPDATE)
    decided = cand.withColumn("reason", _reason(
        (F.col("parsed"), "body does not parse"),
        (F.col("action").isin(*ACTIONS), "unknown action"),
        (F.col("period_id").isNotNull(), "missing school year"),
        (~F.col("__misnumbered"), "receipt number is not a whole number"),
        (~writes | F.coalesce(F.col("__enrolled"), F.lit(False)), "student not enrolled that year"),
        (~writes | F.col("kind").isin(*FEE_KINDS), "payment type is not I or M"),
        (~writes | F.col("month").between(0, 10), "month is not 0 to 10"),
        (~writes | checked_amount(F.col("value"), 0, 99999999.99, low_inclusive=False),
         "amount is not a number above 0 with two decimals"),
    ))
    valid, invalid = _split(decided)
    table = school.distinct_payments
    valid = _assign_receipts(valid, table)
    row = [
        F.col("receipt_no"), F.col("period_id"), F.col("student_id"), F.col("kind"),
        F.col("month").cast("smallint").alias("month"), F.col("value").cast("decimal(10,2)").alias("amount"),
        F.col("method"), F.col("notes"), F.to_date("received_at").alias("paid_on"),
        F.col("user_id").alias("recorded_by"), F.col("received_at").alias("recorded_at"),
    ]
    # A void or correction without a receipt number names no receipt.
    valid = valid.withColumn("reason", F.when(F.col("receipt_no").isNull(), F.lit("missing receipt number")))
    numbered, unnumbered = _split(valid)
    outcome = merge_in_order(table, numbered.drop("reason"), ["period_id", "receipt_no"], ORDER, row,
                             bucket=_run())
    rejects = _rejects(invalid, unnumbered, outcome.decisions)
    return WriteOutcome(outcome.table, rejects)


def _rejects(*frames: DataFrame) -> DataFrame:
    parts = []
    for f in frames:
        if "accepted" in f.columns:
            f = f.where(~F.col("accepted"))
        parts.append(f.select("request_id", "reason"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Enrollments -------------------------------------------------------------------------------------------------

def merge_enrollments(school: School) -> WriteOutcome:
    """Applies '/alumnos-grado' changes in the order received: enroll, move to another class, withdraw."""
    reqs = parse_body(distinct_requests(school.api_requests, "/alumnos-grado"))
    cand = reqs.select(
        "request_id", "received_at", "user_id", "parsed",
        _action().alias("action"),
        long_field("ID_PERIODO_ESCOLAR").alias("period_id"),
        long_field("ID_GRADO").alias("class_id"),
        long_field("ID_ALUMNO").alias("student_id"),
        long_field("ID_PERSONA_INGRESO").alias("created_by"),
    )
    cand = _known(cand, "period_id", school.periods, "period_id", "__period")
    cand = _known(cand, "student_id", school.students, "student_id", "__student")
    cand = _known(cand, "class_id", school.classes, "class_id", "__class")
    writes = F.col("action").isin(INSERT, UPDATE)
    decided = cand.withColumn("reason", _reason(
        (F.col("parsed"), "body does not parse"),
        (F.col("action").isin(*ACTIONS), "unknown action"),
        (F.col("__period"), "unknown school year"),
        (F.col("__student"), "unknown student"),
        (~writes | F.col("__class"), "unknown class"),
    ))
    valid, invalid = _split(decided)
    table = school.enrollments
    keys = ["period_id", "student_id"]
    # An enrollment keeps its id and its date through changes. A new one gets an id above all others.
    stored = named_by(table, valid, keys).groupBy(*keys).agg(
        F.min("enrollment_id").alias("__id"), F.min("created_at").alias("__created"))
    top = table.agg(F.coalesce(F.max("enrollment_id"), F.lit(0)).alias("__top"))  # one row
    valid = valid.join(stored, keys, "left").crossJoin(F.broadcast(top))
    row = [F.coalesce("__id", F.col("__top") + F.col("request_id")).alias("enrollment_id"), F.col("period_id"),
           F.col("class_id"), F.col("student_id"), F.col("created_by"),
           F.coalesce("__created", "received_at").alias("created_at")]
    outcome = merge_in_order(table, valid.drop("reason"), keys, ORDER, row, bucket=_run())
    return WriteOutcome(outcome.table, _rejects(invalid, outcome.decisions))


# Timetable ---------------------------------------------------------------------------------------------------

def merge_timetable(school: School) -> WriteOutcome:
    """Applies '/calendario' cell changes in the order received; a break never carries a subject."""
    reqs = parse_body(distinct_requests(school.api_requests, "/calendario"))
    cand = reqs.select(
        "request_id", "received_at", "user_id", "parsed",
        _action().alias("action"),
        long_field("ID_PERIODO_ESCOLAR").alias("period_id"),
        long_field("ID_GRADO").alias("class_id"),
        long_field("ID_MATERIA").alias("subject_id"),
        long_field("DIA_DE_LA_SEMANA").try_cast("int").alias("weekday"),
        long_field("CODIGO_HORARIO").try_cast("int").alias("slot"),
        field("ES_RECREO").alias("is_break"),
        long_field("ID_PERSONA_INGRESO").alias("created_by"),
    )
    timetable = school.timetable.dropDuplicates(["period_id", "class_id", "weekday", "slot"])
    # The times of each slot of the school day (a handful of rows).
    slot_times = timetable.groupBy("slot").agg(F.min(F.struct("start_time", "end_time")).alias("__t"))
    cand = cand.join(slot_times, "slot", "left")
    cand = _known(cand, "period_id", school.periods, "period_id", "__period")
    cand = _known(cand, "class_id", school.classes, "class_id", "__class")
    cand = _known(cand, "subject_id", school.subjects, "subject_id", "__subject")
    lesson = F.col("is_break") == "N"
    decided = cand.withColumn("reason", _reason(
        (F.col("parsed"), "body does not parse"),
        (F.col("action").isin(*ACTIONS), "unknown action"),
        (F.col("__period"), "unknown school year"),
        (F.col("__class"), "unknown class"),
        (F.col("weekday").between(1, 7), "weekday is not 1 to 7"),
        (F.col("__t").isNotNull(), "unknown slot"),
        (F.col("is_break").isin("Y", "N"), "break flag is not Y or N"),
        (~lesson | F.col("__subject"), "unknown subject"),
    ))
    valid, invalid = _split(decided)
    keys = ["period_id", "class_id", "weekday", "slot"]
    valid = valid.join(named_by(timetable, valid, keys).select(*keys, F.col("created_at").alias("__created")),
                       keys, "left")
    row = [
        F.col("period_id"), F.col("class_id"), F.col("weekday"), F.col("slot"),
        F.col("__t.start_time").alias("start_time"), F.col("__t.end_time").alias("end_time"),
        F.when(lesson, F.col("subject_id")).alias("subject_id"), F.col("is_break"), F.col("created_by"),
        F.coalesce("__created", "received_at").alias("created_at"),
    ]
    outcome = merge_in_order(timetable, valid.drop("reason"), keys, ORDER, row, bucket=_run())
    return WriteOutcome(outcome.table, _rejects(invalid, outcome.decisions))


# Events ------------------------------------------------------------------------------------------------------

EVENT_COLUMNS = ["name", "description", "event_date", "event_time", "classes_suspended", "audience"]


def empty_events(school: School) -> DataFrame:
    return school.spark.createDataFrame(
        [], "name string, description string, event_date date, event_time string, classes_suspended string, "
            "audience string"
    )


def merge_events(school: School) -> WriteOutcome:
    """Builds the school event table from '/eventos' changes in the order received, keyed by event name."""
    reqs = parse_body(distinct_requests(school.api_requests, "/eventos"))
    date_text = field("FECHA_EVENTO")
    cand = reqs.select(
        "request_id", "received_at", "user_id", "parsed",
        _action().alias("action"),
        field("NOMBRE_EVENTO").alias("name"),
        field("DESCRIPCION_EVENTO").alias("description"),
        F.when(date_text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
               F.to_date(F.try_to_timestamp(date_text, F.lit("yyyy-MM-dd")))).alias("event_date"),
        field("HORA_EVENTO").alias("event_time"),
        field("SE_SUSPENDEN_CLASES").alias("classes_suspended"),
        field("APLICA_PARA").alias("audience"),
    )
    writes = F.col("action").isin(INSERT, UPDATE)
    decided = cand.withColumn("reason", _reason(
        (F.col("parsed"), "body does not parse"),
        (F.col("action").isin(*ACTIONS), "unknown action"),
        (F.col("name").isNotNull(), "missing name"),
        (~writes | F.col("event_date").isNotNull(), "date is not yyyy-MM-dd"),
        (~writes | F.col("event_time").rlike(r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"), "time is not HH:mm:ss"),
        (~writes | F.col("classes_suspended").isin("Y", "N"), "classes-suspended flag is not Y or N"),
        (~writes | F.col("audience").isin(*EVENT_AUDIENCES), "unknown audience"),
        (~writes | F.length("name").between(1, 20), "name is empty or longer than 20"),
        (~writes | F.coalesce(F.length("description") <= 100, F.lit(True)), "description longer than 100"),
    ))
    valid, invalid = _split(decided)
    outcome = merge_in_order(empty_events(school), valid.drop("reason"), ["name"], ORDER,
                             [F.col(c) for c in EVENT_COLUMNS], bucket=_run())
    return WriteOutcome(outcome.table, _rejects(invalid, outcome.decisions))


# Profiles ----------------------------------------------------------------------------------------------------

PROFILE_FIELDS = ["ID_PERSONA", "NOMBRES_PERSONA", "APELLIDOS_PERSONA", "CORREO_PERSONA", "NUMERO_PERSONA"]


def update_profiles(school: School) -> WriteOutcome:
    """Applies the latest valid '/login/cambiar-perfil' request of each person to names, e-mail and phone."""
    reqs = parse_body(distinct_requests(school.api_requests, "/login/cambiar-perfil"))
    has_all = F.lit(True)
    for f in PROFILE_FIELDS:
        has_all = has_all & F.array_contains(F.map_keys("fields"), F.lit(f))
    cand = reqs.select(
        "request_id", "received_at", "parsed", has_all.alias("__all"),
        long_field("ID_PERSONA").alias("person_id"),
        field("NOMBRES_PERSONA").alias("given_names"),
        field("APELLIDOS_PERSONA").alias("surnames"),
        field("CORREO_PERSONA").alias("email"),
        empty_to_null(field("NUMERO_PERSONA")).alias("phone"),
    )
    cand = _known(cand, "person_id", school.people, "person_id", "__person")
    decided = cand.withColumn("reason", _reason(
        (F.col("parsed"), "body does not parse"),
        (F.col("__all"), "missing field"),
        (F.col("__person"), "unknown person"),
    ))
    valid, rejects = _split(decided)
    latest = latest_per_key(
        valid.select("person_id", "given_names", "surnames", "email", "phone", "received_at", "request_id"),
        ["person_id"], ["received_at", "request_id"],
    ).select("person_id", F.struct("given_names", "surnames", "email", "phone", "received_at").alias("__new"))
    people = school.people
    changed = F.col("__new").isNotNull()
    new = {c: F.col(f"__new.{c}") for c in ("given_names", "surnames", "email", "phone")}
    new["updated_at"] = F.col("__new.received_at")
    table = people.join(latest, "person_id", "left").select(
        *[F.when(changed, new[c]).otherwise(F.col(c)).alias(c) if c in new else F.col(c) for c in people.columns])
    return WriteOutcome(table, rejects.select("request_id", "reason"))
