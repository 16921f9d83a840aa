"""Column expressions for statements of reasons.

Every function returns a ``Column`` built from Spark's own functions, so the
expressions stay inside whole-stage code generation and filters built from
them reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from sorlens import defaults

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def canonical_platform(c: ColumnOrName = "platform_name") -> Column:
    """The platform name with a trailing `` (formerly ...)`` part removed.

    Both spellings of a renamed platform then form one group.
    """
    return F.regexp_replace(_col(c), defaults.ALIAS_SUFFIX_PATTERN, "")


def scope_covers(c: ColumnOrName = "territorial_scope", code: str = defaults.TERRITORY) -> Column:
    """True when the scope text contains ``code`` (case-sensitive substring).

    Works for JSON arrays and comma lists alike; a null scope gives null, which
    a filter treats as false.
    """
    return _col(c).contains(code)


def as_day(c: ColumnOrName = "application_date") -> Column:
    """A timestamp or date taken as a calendar date."""
    return F.to_date(_col(c))


def in_window(
    c: ColumnOrName = "application_date",
    start: dt.date = defaults.WINDOW_START,
    end: dt.date = defaults.WINDOW_END,
) -> Column:
    """The date of ``c`` lies within ``start..end``, both inclusive.

    The value is cast to a date first, so a time of day on the last day does
    not drop the row; a null date gives null (dropped by a filter).
    """
    return as_day(c).between(F.lit(start), F.lit(end))


def version_tag(c: ColumnOrName = "application_date", cutoff: dt.date = defaults.VERSION_CUTOFF) -> Column:
    """``v1`` for dates strictly before ``cutoff``, otherwise ``v2``.

    A null date falls through to ``v2``.
    """
    return F.when(as_day(c) < F.lit(cutoff), F.lit("v1")).otherwise(F.lit("v2"))


def month_text(c: ColumnOrName = "application_date") -> Column:
    """The month of a date or timestamp as ``YYYY-MM`` text."""
    return F.date_format(_col(c), "yyyy-MM")


def month_start(c: ColumnOrName = "application_date") -> Column:
    """The first day of the month of a date or timestamp, as a date."""
    return F.trunc(as_day(c), "month")


# A date text is 'YYYY-MM-DD', optionally followed by ' HH:MM:SS' with a possible time of day, and nothing else.
DAY_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"


def parse_day_text(c: ColumnOrName) -> Column:
    """The day named by a date text, or null when the text is not valid.

    Valid texts have the layout of ``DAY_TEXT_PATTERN`` and name a real
    calendar date; anything else (null, empty, ``N/A``, ``2025-02-30``,
    ``31/12/2025``) gives null.
    """
    c = _col(c)
    return F.when(
        c.rlike(DAY_TEXT_PATTERN),
        F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"),
    )


def percent_of(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """``part / whole * 100`` as a double; null when ``whole`` is 0."""
    return F.try_divide(_col(part).cast("double"), _col(whole)) * F.lit(100.0)
