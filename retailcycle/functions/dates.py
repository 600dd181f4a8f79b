"""Calendar arithmetic on local wall-clock timestamps (``timestamp_ntz``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_days(start: str | Column, end: str | Column) -> Column:
    """Whole calendar days from the date of ``start`` to the date of ``end``; time of day is ignored."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def _day_and_time(ts: Column) -> Column:
    """Seconds since the start of the month, with fractions: orders (day of month, time of day)."""
    return (
        F.dayofmonth(ts).cast("decimal(20,6)") * F.lit(86400)
        + F.hour(ts) * F.lit(3600)
        + F.minute(ts) * F.lit(60)
        + F.date_part(F.lit("SECOND"), ts)
    )


def elapsed_months(start: str | Column, end: str | Column) -> Column:
    """Whole months elapsed from ``start`` to ``end`` (``end >= start``).

    ``12 * (year(b) - year(a)) + month(b) - month(a)``, minus one when b's day of
    month and time of day together fall before a's.  Spark's ``months_between``
    and ``timestamp_diff`` both disagree with this on month-end and sub-day cases.
    """
    a, b = _col(start), _col(end)
    months = F.lit(12) * (F.year(b) - F.year(a)) + F.month(b) - F.month(a)
    return (months - F.when(_day_and_time(b) < _day_and_time(a), 1).otherwise(0)).cast("int")


def month_label(ts: str | Column, pattern: str = "yyyy-MM") -> Column:
    """Calendar month of a timestamp as text, for example ``2010-11`` or ``11-2010``."""
    return F.date_format(_col(ts), pattern)
