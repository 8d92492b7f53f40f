"""Spanish labels the school prints on schedules, histories and receipts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spanish month names, January to December.
MONTH_NAMES = [
    "Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio",
    "Julio", "Agosto", "Septiembre", "Octubre", "Noviembre", "Diciembre",
]
# Label of the enrollment fee (fee slot 0) and of a monthly fee.
ENROLLMENT_FEE_LABEL = "Inscripción"
MONTHLY_FEE_LABEL = "Mensualidad"
# Receipt note printed when a payment carries no notes.
NO_NOTES_LABEL = "Sin observaciones"
# Class shown for a candidate who was never enrolled.
NO_PREVIOUS_CLASS_LABEL = "Sin grado anterior"


def month_name(month: Column, last: int = 12) -> Column:
    """Spanish name of month 1 to ``last``; null for any other value, including null."""
    names = F.array(*[F.lit(n) for n in MONTH_NAMES[:last]])
    m = month.cast("int")
    return F.when((m >= 1) & (m <= last), F.get(names, m - 1))


def fee_slot_label(slot: Column) -> Column:
    """Name of a tuition slot: 0 is the enrollment fee, 1 to 10 are January to October."""
    return F.when(slot == 0, F.lit(ENROLLMENT_FEE_LABEL)).otherwise(month_name(slot, 10))
