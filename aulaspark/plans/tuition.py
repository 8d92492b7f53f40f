"""Tuition: fee lists, schedules with late fees, unpaid charges, balances, solvency, receipts and collections.

A school year has eleven fee slots: slot 0 is the enrollment fee and slots 1 to 10 are the monthly fees for
January to October, due on day 5 of their month in the year the school year starts. Payments are exported with
redelivered copies; every job here reads them de-duplicated on (period_id, receipt_no).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aulaspark.functions.dates import Moment, day
from aulaspark.functions.labels import (
    ENROLLMENT_FEE_LABEL, MONTHLY_FEE_LABEL, NO_NOTES_LABEL, fee_slot_label, month_name,
)
from aulaspark.functions.text import full_name
from aulaspark.operators.filters import where_equal, where_sign, where_text
from aulaspark.operators.ordering import latest_per_key, number_rows, number_within
from aulaspark.sources.tables import School

DEFAULT_AS_OF = "2026-06-15 10:00:00"
DUE_DAY = 5
MONTHLY_SLOTS = range(1, 11)
BALANCE = "decimal(18,2)"


def due_date(start_date: Column, month: int | Column) -> Column:
    """Day 5 of ``month`` in the year of ``start_date``: when a monthly fee falls due."""
    m = F.lit(month) if isinstance(month, int) else month
    return F.make_date(F.year(start_date), m, F.lit(DUE_DAY))


def price_list(school: School, period_id: int | None = None) -> DataFrame:
    """Every class in every school year (or one year) with its fees (0.00 when unset) and whether its students
    paid."""
    periods = F.broadcast(where_equal(school.periods, period_id=period_id).select("period_id"))  # a handful
    classes = school.classes.select("class_id", "code", "name", "section", "level")
    prices = school.prices.dropDuplicates(["period_id", "class_id"]).select(
        "period_id", "class_id", "monthly_fee", "enrollment_fee", "late_fee"
    )
    payers = school.payments.select("period_id", "student_id").distinct()
    paid_classes = (
        school.enrollments.select("period_id", "class_id", "student_id")
        .join(payers, ["period_id", "student_id"], "left_semi")
        .select("period_id", "class_id")
        .distinct()
        .withColumn("__paid", F.lit(True))
    )
    zero = F.lit(0).cast("decimal(15,2)")
    return (
        classes.crossJoin(periods)
        .join(prices, ["period_id", "class_id"], "left")
        .join(paid_classes, ["period_id", "class_id"], "left")
        .select(
            "period_id", "class_id", "code", "name", "section", "level",
            F.coalesce("monthly_fee", zero).alias("monthly_fee"),
            F.coalesce("enrollment_fee", zero).alias("enrollment_fee"),
            F.coalesce("late_fee", zero).alias("late_fee"),
            F.when(F.col("__paid"), F.lit("Y")).otherwise(F.lit("N")).alias("has_payments"),
        )
    )


def fee_schedule(school: School, as_of: Moment = DEFAULT_AS_OF, per_student: DataFrame | None = None,
                 student_id: int | None = None, period_id: int | None = None, slot: int | None = None) -> DataFrame:
    """Slots 0 to 10 of every enrollment with a price row, late fee added once a month's due day has passed.

    ``per_student`` (keyed by period_id and student_id) is joined to the enrollments before the slots are expanded.
    """
    periods = F.broadcast(school.periods.select("period_id", "code", "start_date"))  # the handful of school years
    prices = school.prices.dropDuplicates(["period_id", "class_id"])
    slots = F.explode(F.sequence(F.lit(0), F.lit(10))).alias("slot")
    enrollments = where_equal(school.enrollments, student_id=student_id, period_id=period_id).select(
        "enrollment_id", "student_id", "period_id", "class_id")
    if per_student is not None:
        enrollments = enrollments.join(per_student, ["period_id", "student_id"], "left")
    rows = (
        enrollments.join(prices.select("period_id", "class_id", "monthly_fee", "enrollment_fee", "late_fee"),
                         ["period_id", "class_id"])
        .join(periods, "period_id")
        .select("*", slots)
    )
    month = F.col("slot")
    # Month 0 never reaches make_date: the enrollment slot is settled by the first branch.
    late = day(as_of) > due_date(F.col("start_date"), F.greatest(month, F.lit(1)))
    amount = (
        F.when(month == 0, F.col("enrollment_fee"))
        .when((month >= 2) & late, F.col("monthly_fee") + F.col("late_fee"))
        .otherwise(F.col("monthly_fee"))
    )
    extra = [c for c in (per_student.columns if per_student is not None else [])
             if c not in ("period_id", "student_id")]
    return rows.select(
        "enrollment_id", "student_id", "period_id", month.cast("int").alias("slot"),
        F.when(month == 0, F.lit("I")).otherwise(F.lit("M")).alias("kind"),
        F.concat(fee_slot_label(month), F.lit(" "), F.col("code")).alias("label"),
        amount.cast("decimal(16,2)").alias("amount"),
        *extra,
    ).transform(lambda df: where_equal(df, slot=slot))


def _bit(position: Column) -> Column:
    """2 ** position as a long (exact for the positions 0 to 10 used here)."""
    return F.pow(F.lit(2), position).cast("long")


def settled_slots(school: School) -> DataFrame:
    """Per student and school year, a bit mask of the fee slots (0 to 10) some payment names by its month."""
    month = F.col("month").cast("int")
    return (
        school.payments.where(month.between(0, 10))
        .groupBy("period_id", "student_id")
        .agg(F.bit_or(_bit(month)).alias("settled"))
    )


def unpaid_fees(school: School, as_of: Moment = DEFAULT_AS_OF, student_id: int | None = None,
                period_id: int | None = None) -> DataFrame:
    """Schedule slots that no payment of the same student, year and month has settled (any amount settles).

    Payments are folded into one small bit mask per student and year before meeting the enrollments, and the
    eleven slots are expanded only after that join, so the schedule itself is never shuffled.
    """
    schedule = fee_schedule(school, as_of, settled_slots(school), student_id, period_id)
    paid = F.coalesce(F.col("settled"), F.lit(0)).bitwiseAND(_bit(F.col("slot"))) != 0
    return schedule.where(~paid).select(
        "enrollment_id", "student_id", "period_id", "slot", "kind", "label", "amount"
    )


def payment_history(school: School, student_id: int | None = None, period_id: int | None = None) -> DataFrame:
    """Every payment (or a student's, or a year's) with type and month labels, numbered per student and year by
    month, then receipt."""
    periods = F.broadcast(school.periods.select(  # the handful of school years
        "period_id", F.col("description").alias("period_description")))
    payments = where_equal(school.distinct_payments, student_id=student_id, period_id=period_id)
    rows = payments.join(periods, "period_id", "left")
    rows = number_within(
        rows, ["student_id", "period_id"], [F.col("month").asc_nulls_first(), F.col("receipt_no")], "position"
    )
    return rows.select(
        "period_id", "receipt_no", "student_id", "position",
        F.when(F.col("kind") == "M", F.lit(MONTHLY_FEE_LABEL)).otherwise(F.lit(ENROLLMENT_FEE_LABEL))
        .alias("kind_label"),
        month_name(F.col("month"), 10).alias("month_label"),
        "amount", "paid_on", "period_description",
    )


def paid_by_student(school: School, as_of: Moment = DEFAULT_AS_OF) -> DataFrame:
    """Sum of distinct payments per student and school year with paid_on on or before the date of ``as_of``.

    Copies are removed on the receipt (unique per year, so no key is hot), and the sum per student is then
    combined map-side, so a student with a great many receipts never lands in one task.
    """
    receipts = (
        school.payments.where(F.col("paid_on") <= day(as_of))
        .groupBy("period_id", "receipt_no")
        .agg(F.first("student_id").alias("student_id"), F.first("amount").alias("amount"))
    )
    return receipts.groupBy("period_id", "student_id").agg(F.sum("amount").alias("paid"))


def months_due(start_date: Column, cutoff: Column, waived_before: Column) -> Column:
    """How many monthly fees fell due before ``cutoff``: months whose day 5 is before it, skipping months
    before ``waived_before`` (null waives nothing)."""
    counted = [
        F.when((due_date(start_date, m) < cutoff) & F.coalesce(F.lit(m) >= waived_before, F.lit(True)), 1)
        .otherwise(0)
        for m in MONTHLY_SLOTS
    ]
    total = counted[0]
    for c in counted[1:]:
        total = total + c
    return total


def _enrollment_fees(school: School) -> DataFrame:
    """Enrollments with their class's fees (null without a price row), the start of the year and, in the student's
    entry year, the month before which no monthly fee is due (``waived_before``).

    The entry month is looked up by (entry year, student), the same key the payments are summed on, so the
    enrollments are shuffled once for both lookups.
    """
    periods = F.broadcast(school.periods.select("period_id", "start_date"))  # the handful of school years
    entry = school.students.where(F.col("entry_period_id").isNotNull()).select(
        F.col("entry_period_id").alias("period_id"), "student_id", F.col("entry_month").alias("waived_before")
    )
    prices = school.prices.dropDuplicates(["period_id", "class_id"]).select(
        "period_id", "class_id", "monthly_fee", "enrollment_fee"
    )
    return (
        school.enrollments.select("enrollment_id", "student_id", "period_id", "class_id")
        .join(prices, ["period_id", "class_id"], "left")
        .join(periods, "period_id", "left")
        .join(entry, ["period_id", "student_id"], "left")
    )


def enrollment_dues(school: School, cutoff: Column | None = None, extra: DataFrame | None = None) -> DataFrame:
    """Enrollments with ``due``: the enrollment fee plus each monthly fee due before the cutoff date.

    ``cutoff`` is a date column evaluated per row; ``extra`` is joined on period_id first (the terms, when one
    cutoff per term is wanted). In the student's entry year, months before the entry month are not due. Late fees
    never count. Enrollments without a price row keep a null ``due``.
    """
    rows = _enrollment_fees(school)
    if extra is not None:
        rows = rows.join(extra, "period_id")
    months = months_due(F.col("start_date"), cutoff, F.col("waived_before"))
    return rows.withColumn("due", (F.col("enrollment_fee") + F.col("monthly_fee") * months).cast(BALANCE))


def student_balance(school: School, as_of: Moment = DEFAULT_AS_OF, cutoff: Moment | None = None) -> DataFrame:
    """Per enrollment: what fell due by ``cutoff`` (default the date of ``as_of``), what was paid by ``as_of``,
    and the balance, paid minus due (negative is debt). Null without a price row."""
    cut = day(cutoff if cutoff is not None else as_of)
    dues = enrollment_dues(school, cut)
    return _with_paid(dues, school, as_of).select("enrollment_id", "student_id", "period_id", "due", "paid",
                                                  "balance")


def _with_paid(dues: DataFrame, school: School, as_of: Moment) -> DataFrame:
    paid = paid_by_student(school, as_of)
    priced = F.col("due").isNotNull()
    paid_col = F.when(priced, F.coalesce(F.col("paid"), F.lit(0)).cast(BALANCE))
    return (
        dues.join(paid, ["period_id", "student_id"], "left")
        .withColumn("paid", paid_col)
        .withColumn("balance", (F.col("paid") - F.col("due")).cast(BALANCE))
    )


def term_balances(school: School, as_of: Moment = DEFAULT_AS_OF) -> DataFrame:
    """Per enrollment and term of its year: the balance with the term's end as cutoff, payments up to ``as_of``.

    Carries the enrollment's student, year and class so a report-card grid can be built from it directly.
    """
    terms = F.broadcast(school.terms.select(  # 4 per school year
        "period_id", "term_id", "term_no", F.col("end_date").alias("term_end")
    ))
    dues = enrollment_dues(school, F.col("term_end"), extra=terms)
    return _with_paid(dues, school, as_of).select(
        "enrollment_id", "student_id", "period_id", "class_id", "term_id", "term_no", "balance"
    )


def current_class(school: School) -> DataFrame:
    """Per enrolled student: period and class of the enrollment whose school year starts last.

    An aggregate (``max_by``) rather than a window, so a student with many enrollments is combined map-side.
    """
    periods = F.broadcast(school.periods.select("period_id", "start_date"))  # the handful of school years
    rows = school.enrollments.select("student_id", "period_id", "class_id").join(periods, "period_id")
    return latest_per_key(rows, ["student_id"], ["start_date", "period_id"]).select(
        "student_id", "period_id", "class_id")


def solvency_rows(school: School, as_of: Moment = DEFAULT_AS_OF) -> DataFrame:
    """Students in their current class with a known balance (unnumbered)."""
    current = current_class(school)
    balance = student_balance(school, as_of).where(F.col("balance").isNotNull()).select(
        "student_id", "period_id", "balance"
    )
    classes = school.classes.select(
        "class_id", F.col("code").alias("class_code"), F.col("name").alias("class_name"), "section", "level"
    )
    people = school.students.select("student_id", "person_id", "username", full_name().alias("full_name"), "email")
    rows = (
        people.join(current, "student_id")
        .join(balance, ["student_id", "period_id"])
        .join(classes, "class_id", "left")
        .withColumn("solvent", F.col("balance") >= 0)
    )
    return rows


def solvency_list(school: School, as_of: Moment = DEFAULT_AS_OF, class_id: int | None = None,
                  student_id: int | None = None, name: str | None = None, email: str | None = None,
                  solvent: str | None = None) -> DataFrame:
    """Students in their current class with a known balance, numbered by level, class code and student.

    Optional filters: class, student, a text in the full name, the e-mail, and ``solvent`` 'Y' (balance at least
    0) or 'N' (in debt).
    """
    rows = where_equal(solvency_rows(school, as_of), class_id=class_id, student_id=student_id, email=email)
    rows = where_sign(where_text(rows, name, "full_name"), "balance", solvent)
    numbered = number_rows(rows, [F.col("level"), F.col("class_code"), F.col("student_id")])
    return numbered.select(
        "position", "student_id", "person_id", "username", "full_name", "email", "class_id", "class_code",
        "class_name", "section", "level", "balance", "solvent",
    )


def solvency_summary(school: School, as_of: Moment = DEFAULT_AS_OF, rows: DataFrame | None = None) -> DataFrame:
    """Net balance, debt, credit and how many students owe or are in credit; all null with no students."""
    rows = rows if rows is not None else solvency_rows(school, as_of)
    b = F.col("balance")
    any_rows = F.count(F.lit(1)) > 0
    zero = F.lit(0).cast(BALANCE)
    return rows.agg(
        F.sum(b).cast(BALANCE).alias("net"),
        F.when(any_rows, F.coalesce(F.sum(F.when(b < 0, b)), zero)).cast(BALANCE).alias("debt"),
        F.when(any_rows, F.coalesce(F.sum(F.when(b > 0, b)), zero)).cast(BALANCE).alias("credit"),
        F.when(any_rows, F.count(F.when(b < 0, 1))).alias("students_in_debt"),
        F.when(any_rows, F.count(F.when(b > 0, 1))).alias("students_in_credit"),
    )


def receipts(school: School, receipt_no: int | None = None, period_id: int | None = None) -> DataFrame:
    """Printable receipt fields for every distinct payment (or one receipt) whose student is enrolled that year."""
    enrolled = school.enrollments.select("period_id", "student_id", "class_id")
    classes = school.classes.select("class_id", F.col("name").alias("class_name"))
    names = school.students.select("student_id", full_name().alias("full_name"))
    rows = (
        where_equal(school.distinct_payments, receipt_no=receipt_no, period_id=period_id)
        .join(enrolled, ["period_id", "student_id"])
        .join(classes, "class_id", "left")
        .join(names, "student_id", "left")
    )
    kind = F.col("kind")
    concept = F.when(kind == "I", F.lit(ENROLLMENT_FEE_LABEL)).otherwise(F.lit(MONTHLY_FEE_LABEL))
    month = month_name(F.col("month"), 12)
    concept = F.when((kind == "M") & month.isNotNull(), F.concat(concept, F.lit(" - "), month)).otherwise(concept)
    notes = F.col("notes")
    return rows.select(
        "period_id", "receipt_no",
        F.format_string("%03d", F.col("receipt_no")).alias("receipt_label"),
        "full_name", "class_name",
        concept.alias("concept"),
        F.date_format("paid_on", "d/M/yyyy").alias("paid_on_text"),
        F.concat(F.lit("Q "), F.col("amount").cast("string")).alias("amount_text"),
        F.when(notes.isNull() | (F.length(notes) == 0), F.lit(NO_NOTES_LABEL)).otherwise(notes).alias("notes_text"),
    )


def collections_by_month(school: School) -> DataFrame:
    """Receipts, paying students and amount per school year, payment type and month (null month grouped)."""
    return (
        school.distinct_payments.groupBy("period_id", "kind", "month")
        .agg(
            F.count(F.lit(1)).alias("receipts"),
            F.count_distinct("student_id").alias("students"),
            F.sum("amount").cast(BALANCE).alias("total"),
        )
    )


def debt_by_class(school: School, as_of: Moment = DEFAULT_AS_OF) -> DataFrame:
    """Per current class: students with a known balance, how many owe, their total debt and the class's net
    balance; the drill-down of the school-wide tuition position."""
    b = F.col("balance")
    return solvency_rows(school, as_of).groupBy("class_id", "class_code", "class_name", "level").agg(
        F.count(F.lit(1)).alias("students"),
        F.count(F.when(b < 0, 1)).alias("students_in_debt"),
        F.coalesce(F.sum(F.when(b < 0, b)), F.lit(0)).cast(BALANCE).alias("debt"),
        F.sum(b).cast(BALANCE).alias("net"),
    )


def account_statement(school: School, as_of: Moment = DEFAULT_AS_OF) -> DataFrame:
    """Every enrollment's fees as they fall due and payments as they come in, numbered by date, with the running
    balance (negative is debt).

    On one day fees come before payments. Late fees never count, so the last balance is that of ``student_balance``.
    Enrollments without a price row have no statement. The window runs over one student's year: eleven fees at most
    and that student's receipts.
    """
    enrollments = _enrollment_fees(school).where(F.col("enrollment_fee").isNotNull())
    slot, start = F.col("slot"), F.col("start_date")
    due = due_date(start, F.greatest(slot, F.lit(1)))
    counts = (slot == 0) | ((due < day(as_of)) & F.coalesce(slot >= F.col("waived_before"), F.lit(True)))
    fees = enrollments.select("*", F.explode(F.sequence(F.lit(0), F.lit(MONTHLY_SLOTS[-1]))).alias("slot")).where(
        counts).select(
        "enrollment_id", F.when(slot == 0, start).otherwise(due).alias("entry_date"), "slot",
        F.lit(None).cast("bigint").alias("receipt_no"),
        (-F.when(slot == 0, F.col("enrollment_fee")).otherwise(F.col("monthly_fee"))).cast(BALANCE).alias("amount"))
    payments = school.distinct_payments.where(F.col("paid_on") <= day(as_of)).select(
        "period_id", "student_id", "receipt_no", "paid_on", "amount")
    paid = enrollments.select("enrollment_id", "period_id", "student_id").join(
        payments, ["period_id", "student_id"]).select(
        "enrollment_id", F.col("paid_on").alias("entry_date"), F.lit(None).cast("int").alias("slot"), "receipt_no",
        F.col("amount").cast(BALANCE).alias("amount"))
    in_order = Window.partitionBy("enrollment_id").orderBy("entry_date", F.col("slot").asc_nulls_last(), "receipt_no")
    return fees.unionByName(paid).select(
        "enrollment_id", F.row_number().over(in_order).alias("entry_no"), "entry_date", "slot", "receipt_no", "amount",
        F.sum("amount").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).cast(BALANCE).alias("balance"))
