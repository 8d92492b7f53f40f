"""Every report and job as a function of (spark, folder of tables), for schedulers and command lines.

Each function reads the school's tables from ``folder`` (one ``<table>.parquet`` per table) and returns the result as
a DataFrame. ``options`` are the report's own parameters, such as ``period_id``, ``as_of`` or ``term``, described in
``aulaspark.plans``; without them it covers everything. Reports stay lazy, except that numbered lists run one checkpoint
job when called; jobs that write (results, snapshots, documents, streams) write into a new run folder under
``spark.checkpoint.dir`` when called and return the written table.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aulaspark.operators.changes import materialize
from aulaspark.plans import (
    academics, audits, catalog, catalog_changes, directory, enrollment, events, periods, progress, report_cards,
    school_year, timetable, tuition, writes,
)
from aulaspark.session import run_folder
from aulaspark.sources.snapshots import read_versions, write_quarantine, write_snapshot, write_versions
from aulaspark.sources.tables import School, table_path
from aulaspark.streaming import feed, logins


def started_periods(spark: SparkSession, folder: str, **options) -> DataFrame:
    """School years whose first day (read as midnight) is not after ``as_of``, newest first."""
    return periods.started_periods(School(spark, folder), **options)


def periods_with_terms(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Every school year, newest first, with its terms sorted by number (an empty array when it has none)."""
    return periods.periods_with_terms(School(spark, folder), **options)


def period_search(spark: SparkSession, folder: str, **options) -> DataFrame:
    """School years whose description contains ``term`` (literal, case ignored), newest first."""
    return periods.period_search(School(spark, folder), **options)


def started_terms(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Terms of every school year that have begun by ``as_of``, numbered per year from the newest."""
    return periods.started_terms(School(spark, folder), **options)


def previous_period(spark: SparkSession, folder: str, **options) -> DataFrame:
    """For each school year with an earlier one: the year that starts last before it (ties: highest id)."""
    return periods.previous_period(School(spark, folder), **options)


def weekly_timetable(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Per school year and class: weekdays 1 to 5 mapped to that day's lessons and breaks in slot order."""
    return timetable.weekly_timetable(School(spark, folder), **options)


def timetable_slot(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Every cell (weekday 1 to 7, every slot in use) of every class's week: lesson, break or nothing."""
    return timetable.timetable_slot(School(spark, folder), **options)


def class_subject_list(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Every subject assignment with class, subject and teacher names, newest record first."""
    return timetable.class_subject_list(School(spark, folder), **options)


def teacher_load(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Per teacher and school year: their classes by level and code, each with the subjects they teach there."""
    return timetable.teacher_load(School(spark, folder), **options)


def subject_options(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Every subject a class has been assigned in any year, with the latest such year."""
    return catalog.subject_options(School(spark, folder), **options)


def class_list(spark: SparkSession, folder: str, **options) -> DataFrame:
    """All classes with their program, numbered by level, then code."""
    return catalog.class_list(School(spark, folder), **options)


def class_search(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Classes whose name, or program name, contains ``term`` (literal, case ignored)."""
    return catalog.class_search(School(spark, folder), **options)


def program_list(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Study programs found on classes, named as on their lowest-numbered class, with the number of classes."""
    return catalog.program_list(School(spark, folder), **options)


def program_search(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Programs whose name contains ``term`` (literal, case ignored)."""
    return catalog.program_search(School(spark, folder), **options)


def subject_list(spark: SparkSession, folder: str, **options) -> DataFrame:
    """The subject catalogue, newest first."""
    return catalog.subject_list(School(spark, folder), **options)


def subject_search(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Subjects whose name contains ``term`` (literal, case ignored; accents count)."""
    return catalog.subject_search(School(spark, folder), **options)


def enrollment_list(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Every enrollment with student, class and school year, newest record first."""
    return enrollment.enrollment_list(School(spark, folder), **options)


def enrollment_candidates(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Active students to enroll in ``target_period_id``."""
    return enrollment.enrollment_candidates(School(spark, folder), **options)


def student_history(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Each student's school years labelled '<year code> <class name>', numbered from the newest."""
    return enrollment.student_history(School(spark, folder), **options)


def people_list(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Directory of all people with teacher and student fields and entry year, numbered by full name."""
    return directory.people_list(School(spark, folder), **options)


def people_page(spark: SparkSession, folder: str, **options) -> DataFrame:
    """One page of the directory with the total count and number of pages."""
    return directory.people_page(School(spark, folder), **options)


def people_search(spark: SparkSession, folder: str, **options) -> DataFrame:
    """People whose full name contains ``term`` (literal, case ignored)."""
    return directory.people_search(School(spark, folder), **options)


def store_people(spark: SparkSession, folder: str, path: str) -> None:
    """Stores the directory in the new folder ``path``, so that any page and any search reads only what it needs."""
    directory.store_people(School(spark, folder), path)


def people_lookup(spark: SparkSession, folder: str, **options) -> DataFrame:
    """People whose full name contains ``term``, with their position in the directory, read through its letter index."""
    return directory.people_lookup(School(spark, folder), **options)


def teacher_list(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Active teachers (roles M and P) by name, with their count."""
    return directory.teacher_list(School(spark, folder), **options)


def administrator_list(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Administrators (roles G and P) by name, with their count."""
    return directory.administrator_list(School(spark, folder), **options)


def headcount_by_role(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Number of people per role code."""
    return directory.headcount_by_role(School(spark, folder), **options)


def person_context(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Sign-in context of every person (or of the one whose e-mail or user name is ``lookup``)."""
    return directory.person_context(School(spark, folder), **options)


def login_history(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Distinct sign-ins in [start, end] with the person's name, numbered from the newest."""
    return directory.login_history(School(spark, folder), **options)


def daily_active_people_approx(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Distinct logins (exact) and an estimate of distinct people (HLL sketch) per calendar day."""
    return directory.daily_active_people_approx(School(spark, folder), **options)


def report_card(spark: SparkSession, folder: str, **options) -> DataFrame:
    """One row per enrollment, subject of its class that year and term of the year, with the term's total."""
    return academics.report_card(School(spark, folder), **options)


def score_sheet(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Every assessment's roster: the enrollments of its class and year, numbered by name, with score or 0."""
    return academics.score_sheet(School(spark, folder), **options)


def assessment_plan(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Every assessment of every grading plan, with the points its class subject's term adds up to."""
    return academics.assessment_plan(School(spark, folder), **options)


def final_marks(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Per enrollment and subject of its class: points over the year, terms, final mark and whether failed."""
    return academics.final_marks(School(spark, folder), **options)


def compute_results(spark: SparkSession, folder: str, period_id: int | None = None, out: str | None = None,
                    **options) -> DataFrame:
    """Computes the results of every year, or of ``period_id``, and stores them by school year; returns the stored table.

    The table stands in ``out``, by default in a new run folder. Later runs with the same ``out`` renew the years they
    compute and leave the files of the others untouched.
    """
    results = academics.compute_results(School(spark, folder), period_id=period_id, **options)
    path = os.path.join(out or run_folder(spark, "compute_results"), "results.parquet")
    write_versions(results, path, "period_id")
    return _stored_results(spark, path)


def _stored_results(spark: SparkSession, path: str) -> DataFrame:
    return read_versions(spark, path, T.StructType.fromDDL(academics.RESULTS_SCHEMA), "period_id")


def refresh_results(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Renews the year-end results that newly received score sheets touch; returns old and new result of each.

    ``out`` holds the results that ``compute_results`` stored there. Only the enrollments with new scores are computed, and
    only their school years are written. Without ``out``, all results are computed first, in a new run folder.
    """
    school = School(spark, folder)
    if out is None:
        out = run_folder(spark, "refresh_results")
        compute_results(spark, folder, out=out)
    path = os.path.join(out, "results.parquet")
    renewed = materialize(academics.renewed_results(school, materialize(writes.received_scores(school).table)))
    write_versions(academics.with_renewed(_stored_results(spark, path), renewed), path, "period_id")
    return renewed.drop("failed_subjects")


def results_summary(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Passed, failed and retake counts per school year and class that has results."""
    return academics.results_summary(School(spark, folder), **options)


def results_list(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Every result with its student and class, numbered by level, class name, full name and enrollment."""
    return academics.results_list(School(spark, folder), **options)


def price_list(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Every class in every school year with its fees (0.00 when unset) and whether its students paid."""
    return tuition.price_list(School(spark, folder), **options)


def fee_schedule(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Slots 0 to 10 of every enrollment with a price row, late fee added once a month's due day has passed."""
    return tuition.fee_schedule(School(spark, folder), **options)


def unpaid_fees(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Schedule slots that no payment of the same student, year and month has settled (any amount settles)."""
    return tuition.unpaid_fees(School(spark, folder), **options)


def payment_history(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Every payment with type and month labels, numbered per student and year by month, then receipt."""
    return tuition.payment_history(School(spark, folder), **options)


def student_balance(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Per enrollment: what fell due by ``cutoff`` (default the date of ``as_of``), what was paid by ``as_of``, and
    the balance, paid minus due (negative is debt). Null without a price row.
    """
    return tuition.student_balance(School(spark, folder), **options)


def current_class(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Per enrolled student: period and class of the enrollment whose school year starts last."""
    return tuition.current_class(School(spark, folder), **options)


def solvency_list(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Students in their current class with a known balance, numbered by level, class code and student."""
    return tuition.solvency_list(School(spark, folder), **options)


def solvency_summary(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Net balance, debt, credit and how many students owe or are in credit; all null with no students."""
    return tuition.solvency_summary(School(spark, folder), **options)


def receipts(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Printable receipt fields for every distinct payment whose student is enrolled that year."""
    return tuition.receipts(School(spark, folder), **options)


def collections_by_month(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Receipts, paying students and amount per school year, payment type and month (null month grouped)."""
    return tuition.collections_by_month(School(spark, folder), **options)


def report_card_gated(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Report cards as students see them: a term's total is hidden while the balance at the term's end is negative."""
    return report_cards.report_card_gated(School(spark, folder), **options)


def export_report_cards_json(spark: SparkSession, folder: str) -> DataFrame:
    """Writes one JSON document per enrollment to a new folder and returns the documents."""
    docs = report_cards.report_card_documents(School(spark, folder))
    report_cards.write_documents(docs, os.path.join(run_folder(spark, "report_cards"), "documents"))
    return docs


def _publish(spark: SparkSession, job: str, name: str, outcome: writes.WriteOutcome, columns: list[str],
             partition_by: list[str] | None = None, table: DataFrame | None = None) -> DataFrame:
    """Writes the job's new snapshot and quarantine into a new run folder; returns the snapshot."""
    run = run_folder(spark, job)
    write_quarantine(outcome.rejects, run, name)
    snapshot = table if table is not None else outcome.table
    path = write_snapshot(snapshot, run, name, partition_by)
    # Read back with the written schema: partition columns keep their declared types instead of inferred ones.
    return spark.read.schema(snapshot.schema).parquet(path).select(*columns)


def upsert_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Applies the score sheets of the write feed; writes the new scores snapshot by school year and the quarantine."""
    school = School(spark, folder)
    outcome = writes.upsert_scores(school)
    # The period of a score is its assessment's; the plans are a dimension, so no scores shuffle is needed.
    periods = school.assessments.select("assessment_id", "period_id")
    table = outcome.table.join(periods, "assessment_id", "left")
    return _publish(spark, "upsert_scores", "scores", outcome,
                    ["enrollment_id", "assessment_id", "score", "updated_by", "updated_at"], ["period_id"], table)


def upsert_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Applies the fee lists of the write feed; writes the new prices snapshot and the quarantine."""
    outcome = writes.upsert_prices(School(spark, folder))
    return _publish(spark, "upsert_prices", "prices", outcome,
                    ["period_id", "class_id", "monthly_fee", "enrollment_fee", "late_fee", "saved_by", "saved_at"])


def merge_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Applies the cashier's payment changes in order; writes the new payments snapshot by school year."""
    outcome = writes.merge_payments(School(spark, folder))
    return _publish(spark, "merge_payments", "payments", outcome,
                    ["receipt_no", "period_id", "student_id", "kind", "month", "amount", "method", "notes", "paid_on",
                     "recorded_by", "recorded_at"], ["period_id"])


def merge_enrollments(spark: SparkSession, folder: str) -> DataFrame:
    """Applies enrollment changes in order (enroll, move, withdraw); writes the new enrollments snapshot."""
    outcome = writes.merge_enrollments(School(spark, folder))
    return _publish(spark, "merge_enrollments", "enrollments", outcome,
                    ["period_id", "student_id", "class_id", "created_by"])


def merge_timetable(spark: SparkSession, folder: str) -> DataFrame:
    """Applies timetable cell changes in order; writes the new timetable snapshot and the quarantine."""
    outcome = writes.merge_timetable(School(spark, folder))
    return _publish(spark, "merge_timetable", "timetable", outcome,
                    ["period_id", "class_id", "weekday", "slot", "start_time", "end_time", "subject_id", "is_break",
                     "created_by"])


def merge_events(spark: SparkSession, folder: str) -> DataFrame:
    """Builds the school event table from the event changes of the write feed and writes it."""
    outcome = writes.merge_events(School(spark, folder))
    return _publish(spark, "merge_events", "events", outcome, writes.EVENT_COLUMNS)


def update_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Applies people's own profile changes (names, e-mail, phone); writes the new people snapshot."""
    outcome = writes.update_profiles(School(spark, folder))
    return _publish(spark, "update_profiles", "people", outcome,
                    ["person_id", "given_names", "surnames", "email", "phone", "updated_at"])


def merge_subjects(spark: SparkSession, folder: str) -> DataFrame:
    """Applies the received subject changes in order; writes the new subject catalogue and the quarantine."""
    school = School(spark, folder)
    changes = school.table("subject_changes").dropDuplicates(["seq"])
    outcome = catalog_changes.merge_subjects(school, changes)
    rejects = outcome.decisions.where(~F.col("accepted")).select("seq", "code", "reason")
    return _publish(spark, "merge_subjects", "subjects", writes.WriteOutcome(outcome.table, rejects),
                    outcome.table.columns)


def _catalogue(spark: SparkSession, school: School, kind: str, name: str, merge: Callable) -> DataFrame:
    """Applies the received changes of one kind; writes the new table ``name`` and the quarantine."""
    outcome = merge(school, catalog_changes.received_changes(school, kind))
    key = catalog_changes.FIELDS[kind][0]
    rejects = outcome.decisions.where(~F.col("accepted")).select("seq", key, "reason")
    table = materialize(catalog_changes.plans_after(school, outcome) if kind == "assessment" else outcome.table)
    return _publish(spark, f"merge_{name}", name, writes.WriteOutcome(table, rejects), table.columns)


def merge_programs(spark: SparkSession, folder: str) -> DataFrame:
    """Applies received program changes in order; writes the programs, and the classes with their new names."""
    school = School(spark, folder)
    programs = _catalogue(spark, school, "program", "programs", catalog_changes.merge_programs)
    write_snapshot(catalog_changes.classes_with_programs(school.classes, programs), run_folder(spark, "merge_programs"), "classes")
    return programs


def merge_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Applies received program changes, then class changes, which may name the new programs; writes both tables."""
    school = School(spark, folder)
    programs = _catalogue(spark, school, "program", "programs", catalog_changes.merge_programs)
    classes = materialize(catalog_changes.classes_with_programs(school.classes, programs))
    return _catalogue(spark, school.with_tables(programs=programs, classes=classes), "class", "classes",
                      catalog_changes.merge_classes)


def merge_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Applies received school-year changes in order; writes the new school years with their terms."""
    return _catalogue(spark, School(spark, folder), "period", "periods", catalog_changes.merge_periods)


def merge_people(spark: SparkSession, folder: str) -> DataFrame:
    """Applies received changes of people with their teacher or student record; writes the new directory."""
    return _catalogue(spark, School(spark, folder), "person", "people", catalog_changes.merge_people)


def merge_class_subjects(spark: SparkSession, folder: str) -> DataFrame:
    """Applies received subject assignments in order; writes the new class subjects."""
    return _catalogue(spark, School(spark, folder), "class_subject", "class_subjects", catalog_changes.merge_class_subjects)


def merge_assessments(spark: SparkSession, folder: str) -> DataFrame:
    """Applies received grading-plan changes in order; writes the class subjects with their new plans."""
    return _catalogue(spark, School(spark, folder), "assessment", "class_subjects", catalog_changes.merge_assessments)


def institution_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Every school's profile with the names of its director and deputy."""
    return directory.institution_profile(School(spark, folder))


def event_list(spark: SparkSession, folder: str) -> DataFrame:
    """Every school event, with date and time as text."""
    school = School(spark, folder)
    return events.event_list(writes.merge_events(school).table)


def upcoming_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events in the month after the default moment, for the dashboard."""
    school = School(spark, folder)
    return events.upcoming_events(writes.merge_events(school).table)


def dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """One row: headcount per role, the tuition position and the number of upcoming events."""
    school = School(spark, folder)
    upcoming = events.upcoming_events(writes.merge_events(school).table)
    return directory.dashboard(school, upcoming)


def ingest_api_requests(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Streams the write feed into request tables per endpoint and a quarantine.

    They stand in ``out`` with the stream's progress: a later run with the same ``out`` goes on where this one ended.
    Without it they go to a new run folder.
    """
    out = out or run_folder(spark, "ingest_api_requests")
    return feed.run_ingest(spark, table_path(folder, "api_requests"), os.path.join(out, "out"),
                           os.path.join(out, "progress"))


def append_logins(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Streams the sign-ins into a login table partitioned by day, exactly once.

    ``out`` holds the table and the stream's progress, as for ``ingest_api_requests``.
    """
    out = out or run_folder(spark, "append_logins")
    return logins.run_append_logins(spark, table_path(folder, "logins"), os.path.join(out, "logins.parquet"),
                                    os.path.join(out, "progress"))


def login_counts_stream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Streams the sign-ins and keeps per-day, per-role counts up to date.

    ``out`` holds the tables and the stream's progress, as for ``ingest_api_requests``.
    """
    out = out or run_folder(spark, "login_counts_stream")
    return logins.run_login_counts(spark, table_path(folder, "logins"), School(spark, folder).people,
                                   os.path.join(out, "logins.parquet"), os.path.join(out, "counts.parquet"),
                                   os.path.join(out, "progress"))


def subject_averages(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Per school year, class and subject: students, average final mark and failures."""
    return academics.subject_averages(School(spark, folder), **options)


def debt_by_class(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Per current class: students with a known balance, how many owe, total debt and net balance."""
    return tuition.debt_by_class(School(spark, folder), **options)


def account_statement(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Fees as they fall due and payments as they come in, per enrollment, with the running balance."""
    return tuition.account_statement(School(spark, folder), **options)


def account_usage(spark: SparkSession, folder: str, **options) -> DataFrame:
    """How often, when and from how many devices each person signed in, and who never did."""
    return audits.account_usage(School(spark, folder), **options)


def final_mark_forecast(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Final marks of the latest school year expected from its first two terms, and who is at risk."""
    return progress.final_mark_forecast(School(spark, folder), **options)


def grading_progress(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Scores still missing per class subject and term, with the teacher to remind."""
    return progress.grading_progress(School(spark, folder), **options)


def receipt_audit(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Gaps and repeats in receipt numbers and receipts of students not enrolled, per school year."""
    return audits.receipt_audit(School(spark, folder), **options)


def record_creators(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Who entered each school year, subject, class and person, and when."""
    return audits.record_creators(School(spark, folder), **options)


def teacher_timetable(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Each teacher's week: the class and subject of every weekday and slot."""
    return timetable.teacher_timetable(School(spark, folder), **options)


def term_ranking(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Each student's total and place in class per term; equal totals share a place."""
    return progress.term_ranking(School(spark, folder), **options)


def timetable_check(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Double-booked teachers, lessons nobody is assigned to and subjects without lessons."""
    return timetable.timetable_check(School(spark, folder), **options)


def reconcile_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Receipts missing from the cash desks' lists or from the payments, or not in agreement."""
    return audits.reconcile_receipts(School(spark, folder))


def sign_in_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Sign-ins from a device that the person had never used before."""
    return audits.sign_in_alerts(School(spark, folder))


def student_flow(spark: SparkSession, folder: str) -> DataFrame:
    """New, promoted, repeating and returning students per school year and level, and who left afterwards."""
    return school_year.student_flow(School(spark, folder))


def open_school_year(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Carries class subjects, timetable and fees over into the planned year; writes all three tables.

    Returns the new class subjects: class, subject, teacher and grading plan.
    """
    school = School(spark, folder)
    opened = school_year.open_school_year(school, **options)
    run = run_folder(spark, "open_school_year")
    new = materialize(opened.class_subjects)
    write_snapshot(school.class_subjects.unionByName(new), run, "class_subjects")
    write_snapshot(school.timetable.unionByName(opened.timetable), run, "timetable")
    write_snapshot(school.prices.unionByName(opened.prices), run, "prices")
    plan = F.transform("assessments", lambda a: a.dropFields("assessment_id"))
    return new.select("class_id", "subject_id", "teacher_id", plan.alias("assessments"))
