"""Report cards as students and families see them: marks gated by the tuition balance, and JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulaspark.functions.dates import Moment
from aulaspark.plans.academics import report_card, subject_numbers
from aulaspark.plans.tuition import DEFAULT_AS_OF, term_balances
from aulaspark.sources.tables import School


def report_card_gated(school: School, as_of: Moment = DEFAULT_AS_OF, student_id: int | None = None,
                      period_id: int | None = None) -> DataFrame:
    """Report cards as students see them: a term's total is hidden while the balance at the term's end is negative.

    ``balance`` uses the term's end as cutoff and payments up to ``as_of``; a null balance (no price row) shows
    the marks.
    """
    balances = term_balances(school, as_of)
    solvent = F.coalesce(F.col("balance") >= 0, F.lit(True))
    return report_card(school, balances, student_id, period_id).select(
        "enrollment_id", "subject_id", "term_id", "term_no", "subject_no", "balance",
        solvent.alias("solvent"),
        F.when(solvent, F.col("total")).alias("total"),
    )


def report_card_documents(school: School, as_of: Moment = DEFAULT_AS_OF) -> DataFrame:
    """One nested JSON document per enrollment with report-card rows, as the marks endpoint returns it.

    Subjects are listed once per class and year (a small dimension) and joined to the enrollments; the terms carry
    the gated totals. Nulls are written, never dropped.
    """
    gated = report_card_gated(school, as_of)
    subjects = school.subjects.select(
        "subject_id", F.col("name").alias("NOMBRE_MATERIA"), F.col("color").alias("COLOR_MATERIA"),
        F.col("white_text").alias("USA_LETRAS_BLANCAS"),
    )
    per_class = (
        subject_numbers(school).join(F.broadcast(subjects), "subject_id", "left")  # fixed, small catalogue
        .groupBy("period_id", "class_id")
        .agg(F.array_sort(F.collect_list(F.struct(
            F.col("subject_no").alias("NUMERO"), F.col("subject_id").alias("ID_MATERIA"), "NOMBRE_MATERIA",
            "COLOR_MATERIA", "USA_LETRAS_BLANCAS",
        ))).alias("materias"))
    )
    terms = F.broadcast(school.terms.select("term_id", "name", "end_date"))  # 4 per school year
    marks = F.when(F.col("solvent"), F.struct(F.col("subject_no").alias("NUMERO"), F.col("total").alias("TOTAL")))
    per_term = (
        gated.groupBy("enrollment_id", "term_id", "term_no")
        .agg(F.first("solvent").alias("solvent"), F.array_sort(F.collect_list(marks)).alias("notas"))
        .join(terms, "term_id", "left")
        .select("enrollment_id", F.struct(
            F.col("term_no").alias("__k"), F.col("term_id").alias("idBloque"), F.col("name").alias("nombreBloque"),
            F.date_format("end_date", "yyyy-MM-dd").alias("fechaFinaliza"), F.col("solvent").alias("solvente"),
            "notas",
        ).alias("b"))
        .groupBy("enrollment_id")
        .agg(F.array_sort(F.collect_list("b")).alias("bloques"))
    )
    bloques = F.transform("bloques", lambda b: b.dropFields("__k"))
    docs = (
        school.enrollments.select("enrollment_id", "student_id", "period_id", "class_id")
        .join(per_term, "enrollment_id")
        .join(per_class, ["period_id", "class_id"])
        .select("enrollment_id", F.to_json(F.struct(
            F.col("student_id").alias("alumno"), F.col("period_id").alias("periodo"), "materias",
            bloques.alias("bloques"),
        ), {"ignoreNullFields": "false"}).alias("document"))
    )
    return docs


def write_documents(documents: DataFrame, path: str) -> None:
    """Writes one JSON document per line, the enrollment's document only; fails if ``path`` exists."""
    documents.select("document").write.mode("errorifexists").text(path)
