"""Date parsing and calendar attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spanish weekday labels, Monday first; the number prefix keeps them in
# calendar order when sorted as text.
WEEKDAY_LABELS_ES = (
    "1-Lunes",
    "2-Martes",
    "3-Miércoles",
    "4-Jueves",
    "5-Viernes",
    "6-Sábado",
    "7-Domingo",
)

DAYFIRST = "d/M/yyyy"
_DAYFIRST_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_dayfirst_date(c: Column | str, fmt: str = DAYFIRST) -> Column:
    """Parse day-first text such as ``2/1/2025`` into a date; anything else is null.

    With the default format the shape is checked first, so that blanks, times, two-digit years and ISO
    dates give null instead of a partial parse; impossible days such as
    ``31/02/2025`` give null through ``try_to_date``.
    """
    c = _col(c)
    parsed = F.try_to_date(c, fmt)
    return F.when(c.rlike(_DAYFIRST_SHAPE), parsed) if fmt == DAYFIRST else parsed


def calendar_columns(day: Column | str) -> dict[str, Column]:
    """English weekday name, Spanish ordered label and weekend flag for a date column."""
    day = _col(day)
    labels = F.array(*[F.lit(x) for x in WEEKDAY_LABELS_ES])
    return {
        "dia_semana": F.date_format(day, "EEEE"),
        "dia_semana_es": F.element_at(labels, F.weekday(day) + 1),
        "es_finde": F.weekday(day) >= 5,
    }
