"""Visit-day parsing and calendar keys.

The date text of a visit is mostly day-first.  A value is accepted when,
after trimming spaces, it is ``d/M/yyyy`` (one or two digit day and month,
four-digit year) or ISO ``yyyy-MM-dd``, optionally followed by one space and
a time of day that is ignored.  The day must exist in the calendar.  Text is
never read month first.  A regular expression gates the shape so that the
date parser never sees stray digits, and ``try_to_date`` turns impossible
days such as 31/02/2023 into null instead of failing the job.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shapes: day-first or ISO date, optionally a space and a time of day.
DATE_SHAPE = r"^(\d{1,2}/\d{1,2}/\d{4}|\d{4}-\d{2}-\d{2})(?: ([01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d)?)?\z"

MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July", "August",
               "September", "October", "November", "December"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day(text="date") -> Column:
    """Lenient day-first parse of date text into a ``date``; bad text gives null."""
    head = F.regexp_extract(F.trim(_col(text)), DATE_SHAPE, 1)
    return (F.when(head.contains("/"), F.try_to_date(head, "d/M/yyyy"))
             .when(head != "", F.try_to_date(head, "yyyy-MM-dd")))


def week_ending(day="visit_day") -> Column:
    """The Sunday on or after the day (a Sunday is its own week end)."""
    d = _col(day)
    return F.date_add(d, (F.lit(8) - F.dayofweek(d)) % 7)


def month_key(day="visit_day") -> Column:
    """``yyyy-MM``."""
    return F.date_format(_col(day), "yyyy-MM")


def quarter_label(day="visit_day") -> Column:
    """``yyyyQn``, such as 2024Q1."""
    d = _col(day)
    return F.concat(F.year(d).cast("string"), F.lit("Q"), F.quarter(d).cast("string"))


def month_label(day="visit_day") -> Column:
    """English three-letter month and year, such as ``Mar 2024``."""
    return F.date_format(_col(day), "MMM yyyy")


def month_name(day="visit_day") -> Column:
    """English full month name, such as ``March``."""
    return F.date_format(_col(day), "MMMM")


def quarter_range(label: str) -> tuple[_dt.date, _dt.date]:
    """First day and the day after the last of a ``yyyyQn`` label."""
    year, q = int(label[:4]), int(label[-1])
    if label[4] != "Q" or not 1 <= q <= 4:
        raise ValueError(f"not a quarter label: {label!r}")
    start = _dt.date(year, 3 * q - 2, 1)
    end = _dt.date(year + 1, 1, 1) if q == 4 else _dt.date(year, 3 * q + 1, 1)
    return start, end


def year_range(year) -> tuple[_dt.date, _dt.date]:
    y = int(year)
    return _dt.date(y, 1, 1), _dt.date(y + 1, 1, 1)


def month_number(name: str) -> int:
    """1-12 for an English month name (full or three-letter, any case)."""
    key = name.strip().lower()
    for i, full in enumerate(MONTH_NAMES, start=1):
        if key in (full.lower(), full[:3].lower()):
            return i
    raise ValueError(f"not a month name: {name!r}")
