"""Batch changes to the catalogues: school years with their terms, study programs, classes, subjects, people,
subject assignments and grading plans.

A change batch has ``seq`` (its order), ``action`` (I, U or D), the natural key and the new values. Changes with a
bad action, value or reference are rejected with a reason; deleting a row that other tables still reference is
rejected too. The rest apply one at a time per key in ``seq`` order through ``merge_in_order``. Accepted inserts take the
next free ids in ``seq`` order, so a change can name a record that the same batch creates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aulaspark.operators.changes import (
    ACTIONS, DELETE, INSERT, UPDATE, MergeOutcome, decide_in_order, last_accepted, materialize, named_by,
)
from aulaspark.operators.nesting import nest_sorted
from aulaspark.operators.ordering import number_rows
from aulaspark.sources.tables import School

# Names of the four terms of a school year, in order.
TERM_NAMES = ["Bloque I", "Bloque II", "Bloque III", "Bloque IV"]
CODE_LENGTH = 15
#: The fields that each kind of received change has besides seq, action, changed_by and changed_at.
FIELDS = {
    "program": ["code", "description"],
    "class": ["code", "name", "section", "level", "program_id"],
    "period": ["code", "description", "start_date", "end_date", "status",
               *(f"term{n}_{end}" for n in range(1, 5) for end in ("start", "end"))],
    "person": ["username", "given_names", "surnames", "email", "sex", "role", "phone", "specialty", "degree", "salary",
               "national_id", "contact1_name", "contact1_phone", "contact2_name", "contact2_phone", "entry_period_id",
               "entry_month"],
    "class_subject": ["period_id", "class_id", "subject_id", "teacher_id"],
    "assessment": ["class_subject_id", "term_no", "order_no", "description", "max_points"],
}
# Columns that a change of a row leaves as they are.
LASTING = ("created_by", "created_at", "hired_at")
# Changes are decided in runs of this many sequence numbers, in parallel (see ``decide_in_order``).
SEQ_RUN = 1_000_000


def _first_failure(*checks: tuple[Column, str]) -> Column:
    out = F.lit(None).cast("string")
    for ok, message in reversed(checks):
        out = F.when(~F.coalesce(ok, F.lit(False)), F.lit(message)).otherwise(out)
    return out


def _text_ok(column: str, max_length: int, required: bool = True) -> Column:
    c = F.col(column)
    ok = c.isNull() | (F.length(c) <= max_length)
    return (c.isNotNull() & (F.length(F.trim(c)) > 0) & ok) if required else ok


def _referenced(df: DataFrame, key: str, used: DataFrame, used_key: str, flag: str) -> DataFrame:
    """Adds ``flag``: whether another table (``used``) still refers to the row; only the batch's ids are looked up."""
    ids = named_by(used.select(F.col(used_key).alias(key)), df, [key]).distinct()
    return df.join(ids.withColumn(flag, F.lit(True)), key, "left").withColumn(
        flag, F.coalesce(F.col(flag), F.lit(False))
    )


def _known(df: DataFrame, column: str, ids: DataFrame, flag: str) -> DataFrame:
    """Adds ``flag``: whether ``column`` is null or one of ``ids`` (a one-column DataFrame)."""
    known = ids.select(F.col(ids.columns[0]).alias("__id")).distinct().withColumn(flag, F.lit(True))
    return df.join(known, df[column] == known["__id"], "left").drop("__id").withColumn(
        flag, F.col(column).isNull() | F.coalesce(F.col(flag), F.lit(False))
    )


def received_changes(school: School, kind: str) -> DataFrame:
    """The changes of one kind as sent, each once, with blanks around texts removed."""
    rows = school.table("record_changes").where(F.col("kind") == kind).dropDuplicates(["seq"])
    texts = {f.name for f in rows.schema if f.dataType.typeName() == "string"}
    return rows.select("seq", "action", *(F.trim(c).alias(c) if c in texts else F.col(c) for c in FIELDS[kind]),
                       "changed_by", "changed_at")


def _spelled(changes: DataFrame, stored: DataFrame, key: str, new=F.upper) -> DataFrame:
    """Writes the text ``key`` as ``stored`` has it, whatever its case and the blanks around it; else as ``new`` puts it."""
    plain = F.upper(F.trim(key))
    known = named_by(stored.select(plain.alias("__plain"), F.col(key).alias("__as")), changes.select(plain.alias("__plain")),
                     ["__plain"]).groupBy("__plain").agg(F.min("__as").alias("__as"))
    return changes.withColumn("__plain", plain).join(known, "__plain", "left").withColumn(
        key, F.coalesce("__as", new(F.trim(key)))).drop("__plain", "__as")


def apply_catalog_changes(table: DataFrame, changes: DataFrame, keys: list[str], id_col: str,
                          checks: list[tuple[Column, str]], row: list[Column]) -> MergeOutcome:
    """Validates ``changes`` with ``checks`` (for inserts and updates), applies the valid ones in ``seq`` order per
    key and returns the new table and every change's decision.

    ``row`` builds a table row from a change row. It may use ``__id``, the row's id, and ``__new``, a number from 1 that no
    other changed row has. A key created in this batch has the highest id so far plus its insert's place among the accepted
    inserts, which is also its ``__new``.
    """
    writes = F.col("action").isin(INSERT, UPDATE)
    gates = [(F.col("action").isin(*ACTIONS), "unknown action")]
    gates += [(F.col(k).isNotNull(), f"{k} is missing") for k in keys]
    gates += [(~writes | ok, message) for ok, message in checks]
    if "__referenced" in changes.columns:
        in_use = F.coalesce(F.col("__referenced"), F.lit(False))
        gates.append(((F.col("action") != DELETE) | ~in_use, "row is still referenced"))
    checked = materialize(changes.withColumn("reason", _first_failure(*gates)))
    valid = checked.where(F.col("reason").isNull()).drop("reason")
    invalid = checked.where(F.col("reason").isNotNull()).withColumn("accepted", F.lit(False))
    decided = materialize(
        decide_in_order(valid, table.select(*keys), keys, ["seq"], bucket=F.floor(F.col("seq") / SEQ_RUN)))
    # The insert that created a key's final row is its last accepted insert: every accepted change precedes the final one.
    inserts = number_rows(decided.where(F.col("accepted") & (F.col("action") == INSERT)).select(*keys, "seq"), [F.col("seq")],
                          "__created")
    created = inserts.groupBy(*keys).agg(F.max("__created").alias("__created"))
    last = decided.agg(F.coalesce(F.max("seq"), F.lit(0)).alias("__last"))  # one row, as is the next
    top = table.agg(F.coalesce(F.max(id_col), F.lit(0)).alias("__top"))
    existing = table.select(*keys, F.col(id_col).alias("__old"))
    final = last_accepted(decided, keys, ["seq"]).join(created, keys, "left").crossJoin(F.broadcast(top)).crossJoin(
        F.broadcast(last)).join(existing, keys, "left")
    final = final.withColumn("__id", F.coalesce(F.col("__top") + F.col("__created"), "__old")).withColumn(
        "__new", F.coalesce("__created", F.col("__last") + F.col("seq")))
    # A changed row keeps who created it and when, and a teacher the date of hiring.
    lasting = [c for c in LASTING if c in table.columns]
    stored = table.select(*keys, F.struct(F.lit(True).alias("found"), *lasting).alias("__stored"))
    final = final.join(stored, keys, "left")
    survivors = final.where(F.col("action") != DELETE).select(
        *row, F.when(F.col("__created").isNull(), F.col("__stored")).alias("__stored"))
    for c in lasting:
        holds = F.col("__stored.found") & (F.col(c).isNotNull() if c == "hired_at" else F.lit(True))
        survivors = survivors.withColumn(c, F.when(holds, F.coalesce(F.col(f"__stored.{c}"), c)).otherwise(F.col(c)))
    survivors = survivors.drop("__stored")
    kept = table.join(final.select(*keys), keys, "left_anti")
    decisions = decided.unionByName(invalid, allowMissingColumns=True)
    return MergeOutcome(kept.unionByName(survivors).select(*table.columns), decisions)


def merge_subjects(school: School, changes: DataFrame) -> MergeOutcome:
    """Subject catalogue changes keyed by code; a subject still taught somewhere cannot be deleted."""
    subjects = school.subjects
    ids = subjects.select("code", "subject_id")
    changes = changes.join(ids, "code", "left")
    changes = _referenced(changes, "subject_id", school.class_subjects, "subject_id", "__referenced").drop("subject_id")
    checks = [
        (_text_ok("code", CODE_LENGTH), "code is empty or longer than 15"),
        (_text_ok("name", 50), "name is empty or longer than 50"),
        (F.col("color").rlike("^#[0-9A-Fa-f]{6}$"), "colour is not #RRGGBB"),
        (F.col("white_text").isin("Y", "N"), "white-text flag is not Y or N"),
        (F.col("status").isin("A", "I"), "status is not A or I"),
    ]
    row = [F.col("__id").alias("subject_id"), "code", "name", "color", "white_text", "status",
           F.col("changed_by").alias("created_by"), F.col("changed_at").alias("created_at"),
           F.col("changed_at").alias("updated_at")]
    return apply_catalog_changes(subjects, changes, ["code"], "subject_id", checks, row)


def merge_programs(school: School, changes: DataFrame) -> MergeOutcome:
    """Study program changes keyed by code; a program that classes still follow cannot be deleted."""
    table = school.programs
    changes = _spelled(changes, table, "code").join(table.select("code", "program_id"), "code", "left")
    changes = _referenced(changes, "program_id", school.classes, "program_id", "__referenced").drop("program_id")
    checks = [
        (_text_ok("code", CODE_LENGTH), "code is empty or longer than 15"),
        (_text_ok("description", 50), "description is empty or longer than 50"),
    ]
    row = [F.col("__id").alias("program_id"), "code", "description", F.col("changed_by").alias("created_by"),
           F.col("changed_at").alias("created_at")]
    return apply_catalog_changes(table, changes, ["code"], "program_id", checks, row)


def classes_with_programs(classes: DataFrame, programs: DataFrame) -> DataFrame:
    """Classes with the code and name that their program has now."""
    named = programs.select("program_id", F.struct("code", "description").alias("__program"))
    now = {"program_code": "__program.code", "program_name": "__program.description"}
    return classes.join(named, "program_id", "left").select(*[
        F.when(F.col("__program").isNotNull(), F.col(now[c])).otherwise(F.col(c)).alias(c) if c in now else F.col(c)
        for c in classes.columns])


def merge_classes(school: School, changes: DataFrame) -> MergeOutcome:
    """Class changes keyed by class code; the program must exist; a class with enrollments cannot be deleted."""
    classes = school.classes
    progs = school.programs.select("program_id", F.col("code").alias("program_code"),
                                    F.col("description").alias("program_name"))
    changes = _spelled(changes, classes, "code").join(classes.select("code", "class_id"), "code", "left")
    changes = _referenced(changes, "class_id", school.enrollments, "class_id", "__referenced").drop("class_id")
    changes = _known(changes, "program_id", progs.select("program_id"), "__program")
    changes = changes.join(progs, "program_id", "left")
    checks = [
        (_text_ok("code", 20), "code is empty or longer than 20"),
        (_text_ok("name", 50), "name is empty or longer than 50"),
        (F.length("section") == 1, "section is not one character"),
        (F.col("level").between(1, 12), "level is not 1 to 12"),
        (F.col("__program"), "unknown program"),
    ]
    row = [F.col("__id").alias("class_id"), "code", "name", "section", F.col("level").cast("int").alias("level"),
           "program_id", "program_code", "program_name", F.col("changed_by").alias("created_by"),
           F.col("changed_at").alias("created_at")]
    return apply_catalog_changes(classes, changes, ["code"], "class_id", checks, row)


def merge_periods(school: School, changes: DataFrame) -> MergeOutcome:
    """School-year changes keyed by code, with four term date pairs that become the year's terms."""
    periods = school.periods
    changes = _spelled(changes, periods, "code").join(periods.select("code", "period_id"), "code", "left")
    changes = _referenced(changes, "period_id", school.enrollments, "period_id", "__referenced").drop("period_id")
    ordered = F.col("start_date") <= F.col("end_date")
    for k in range(1, 5):
        ordered = ordered & (F.col(f"term{k}_start") <= F.col(f"term{k}_end"))
        ordered = ordered & (F.col(f"term{k}_start") >= F.col("start_date")) & (F.col(f"term{k}_end") <= F.col("end_date"))
        if k > 1:
            ordered = ordered & (F.col(f"term{k - 1}_end") < F.col(f"term{k}_start"))
    checks = [
        (_text_ok("code", CODE_LENGTH), "code is empty or longer than 15"),
        (_text_ok("description", 50), "description is empty or longer than 50"),
        (F.col("status").isin("A", "I"), "status is not A or I"),
        (ordered, "dates are missing or out of order"),
    ]
    terms = F.array(*[
        F.struct((F.col("__id") * 10 + k).alias("term_id"), F.lit(k).alias("term_no"),
                 F.lit(TERM_NAMES[k - 1]).alias("name"), F.col(f"term{k}_start").alias("start_date"),
                 F.col(f"term{k}_end").alias("end_date"))
        for k in range(1, 5)
    ])
    row = [F.col("__id").alias("period_id"), "code", "description", "start_date", "end_date", "status",
           terms.alias("terms"), F.col("changed_by").alias("created_by"), F.col("changed_at").alias("created_at"),
           F.col("changed_at").alias("updated_at")]
    return apply_catalog_changes(periods, changes, ["code"], "period_id", checks, row)


def merge_class_subjects(school: School, changes: DataFrame) -> MergeOutcome:
    """Subject and teacher assignments keyed by (period_id, class_id, subject_id); every reference must exist."""
    table = school.class_subjects
    keys = ["period_id", "class_id", "subject_id"]
    changes = changes.join(table.select(*keys, "class_subject_id"), keys, "left")
    changes = _referenced(changes, "class_subject_id", school.assessments, "class_subject_id", "__referenced")
    changes = changes.drop("class_subject_id")
    changes = _known(changes, "period_id", school.periods.select("period_id"), "__period")
    changes = _known(changes, "class_id", school.classes.select("class_id"), "__class")
    changes = _known(changes, "subject_id", school.subjects.select("subject_id"), "__subject")
    changes = _known(changes, "teacher_id", school.people.select("teacher_id").where("teacher_id is not null"),
                     "__teacher")
    checks = [
        (F.col("period_id").isNotNull() & F.col("__period"), "unknown school year"),
        (F.col("class_id").isNotNull() & F.col("__class"), "unknown class"),
        (F.col("subject_id").isNotNull() & F.col("__subject"), "unknown subject"),
        (F.col("__teacher"), "unknown teacher"),
    ]
    empty_plan = F.array().cast(table.schema["assessments"].dataType)
    existing_plan = table.select(*keys, F.col("assessments").alias("__plan"))
    changes = changes.join(existing_plan, keys, "left")
    row = [F.col("__id").alias("class_subject_id"), "period_id", "class_id", "subject_id", "teacher_id",
           F.coalesce(F.col("__plan"), empty_plan).alias("assessments"), F.col("changed_by").alias("created_by"),
           F.col("changed_at").alias("created_at")]
    return apply_catalog_changes(table, changes, keys, "class_subject_id", checks, row)


def assessment_table(school: School) -> DataFrame:
    """Grading plans as a flat table: one row per assessment of each class subject."""
    return school.assessments.select("assessment_id", "class_subject_id", "term_no", "order_no", "description",
                                     "max_points")


def merge_assessments(school: School, changes: DataFrame) -> MergeOutcome:
    """Grading-plan changes keyed by (class_subject_id, term_no, order_no); the class subject must exist and a
    scored assessment cannot be deleted."""
    table = assessment_table(school)
    keys = ["class_subject_id", "term_no", "order_no"]
    changes = changes.join(table.select(*keys, "assessment_id"), keys, "left")
    changes = _referenced(changes, "assessment_id", school.scores, "assessment_id", "__referenced")
    changes = changes.drop("assessment_id")
    changes = _known(changes, "class_subject_id", school.class_subjects.select("class_subject_id"), "__cs")
    checks = [
        (F.col("class_subject_id").isNotNull() & F.col("__cs"), "unknown class subject"),
        (F.col("term_no").between(1, 4), "term is not 1 to 4"),
        (F.col("order_no") >= 1, "order is not positive"),
        (_text_ok("description", 50), "description is empty or longer than 50"),
        (F.col("max_points").between(1, 100), "points are not 1 to 100"),
    ]
    row = [F.col("__id").alias("assessment_id"), "class_subject_id", F.col("term_no").cast("int").alias("term_no"),
           F.col("order_no").cast("smallint").alias("order_no"), "description",
           F.col("max_points").cast("smallint").alias("max_points")]
    return apply_catalog_changes(table, changes, keys, "assessment_id", checks, row)


def plans_after(school: School, outcome: MergeOutcome) -> DataFrame:
    """The class subjects with the grading plans that ``merge_assessments`` leaves, in order of term and number.

    Only the plans with an accepted change are put together anew.
    """
    touched = outcome.decisions.where("accepted").select("class_subject_id").distinct()
    fields = [f.name for f in school.class_subjects.schema["assessments"].dataType.elementType]
    new = nest_sorted(named_by(outcome.table, touched, ["class_subject_id"]), ["class_subject_id"], ["term_no", "order_no"],
                      fields, "__plan")
    new = touched.join(new, "class_subject_id", "left").select("class_subject_id", F.coalesce("__plan", F.array()).alias("__plan"))
    taught = school.class_subjects
    return taught.join(new, "class_subject_id", "left").withColumn(
        "assessments", F.coalesce("__plan", "assessments")).select(*taught.columns)


PEOPLE_ROLES = ("A", "M", "P", "G")


def merge_people(school: School, changes: DataFrame) -> MergeOutcome:
    """Person changes keyed by username, with teacher fields for roles M and P and student fields for role A.

    New teachers and students get teacher or student ids above all others. Someone with enrollments stays a student, and
    someone with classes a teacher, since those name them by these ids. A stored status is kept.
    """
    people = school.people
    changes = _spelled(changes, people, "username", F.lower).join(
        people.select("username", "student_id", "teacher_id"), "username", "left")
    changes = _referenced(changes, "student_id", school.enrollments, "student_id", "__enrolled")
    changes = _referenced(changes, "teacher_id", school.class_subjects, "teacher_id", "__teaching")
    changes = changes.withColumn("__referenced", F.col("__enrolled") | F.col("__teaching")).drop(
        "student_id", "teacher_id")
    changes = _known(changes, "entry_period_id", school.periods.select("period_id"), "__entry")
    checks = [
        (_text_ok("username", 20), "user name is empty or longer than 20"),
        (_text_ok("given_names", 50), "given names are empty or longer than 50"),
        (_text_ok("surnames", 50), "surnames are empty or longer than 50"),
        (_text_ok("email", 50) & F.col("email").contains("@"), "e-mail is not valid"),
        (F.col("role").isin(*PEOPLE_ROLES), "unknown role"),
        (~F.col("__teaching") | F.col("role").isin("M", "P"), "teacher still has classes"),
        (~F.col("__enrolled") | (F.col("role") == "A"), "student has enrollments"),
        (_text_ok("phone", 15, required=False), "phone longer than 15"),
        (F.col("__entry"), "unknown entry year"),
    ]
    tops = people.agg(F.coalesce(F.max("teacher_id"), F.lit(0)).alias("__tt"),
                      F.coalesce(F.max("student_id"), F.lit(0)).alias("__ts"))
    old = people.select("username", F.col("teacher_id").alias("__old_t"), F.col("student_id").alias("__old_s"),
                        F.col("must_change_password").alias("__mcp"), F.col("has_password").alias("__hp"),
                        F.col("teacher_status").alias("__status_t"), F.col("student_status").alias("__status_s"))
    changes = changes.crossJoin(F.broadcast(tops)).join(old, "username", "left")  # tops: one row
    teacher = F.col("role").isin("M", "P")
    student = F.col("role") == "A"
    row = [
        F.col("__id").alias("person_id"), "username", "given_names", "surnames", "email", "sex", "role", "phone",
        F.coalesce(F.col("__mcp"), F.lit("Y")).alias("must_change_password"),
        F.coalesce(F.col("__hp"), F.lit("N")).alias("has_password"),
        F.when(teacher, F.coalesce(F.col("__old_t"), F.col("__tt") + F.col("__new"))).alias("teacher_id"),
        F.when(teacher, F.col("specialty")).alias("specialty"), F.when(teacher, F.col("degree")).alias("degree"),
        F.when(teacher, F.col("salary")).cast("decimal(11,2)").alias("salary"),
        F.when(teacher, F.col("national_id")).alias("national_id"),
        F.when(teacher, F.coalesce("__status_t", F.lit("A"))).alias("teacher_status"),
        F.when(teacher, F.col("changed_at")).alias("hired_at"),
        F.when(student, F.coalesce(F.col("__old_s"), F.col("__ts") + F.col("__new"))).alias("student_id"),
        *[F.when(student, F.col(c)).alias(c) for c in ("contact1_name", "contact1_phone", "contact2_name",
                                                       "contact2_phone")],
        F.when(student, F.coalesce("__status_s", F.lit("A"))).alias("student_status"),
        F.when(student, F.col("entry_period_id")).alias("entry_period_id"),
        F.when(student, F.col("entry_month")).cast("int").alias("entry_month"),
        F.col("changed_by").alias("created_by"), F.col("changed_at").alias("created_at"),
        F.col("changed_at").alias("updated_at"),
    ]
    return apply_catalog_changes(people, changes, ["username"], "person_id", checks, row)
