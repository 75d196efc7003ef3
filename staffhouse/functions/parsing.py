"""Column expressions that turn landing text into typed values.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never raise on bad input: a value that cannot be read
becomes NULL, and the caller decides whether that is an error.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The patterns end with \z because $ would also match before a final line break.

# A whole number as text: optional sign, digits, optional fraction of zeros.
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.0+)?\z"

# Day-first hire instants: d/M/yyyy H:m, each field but the year one or two digits.
HIRE_INSTANT_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2})\z"

# Calendar dates written yyyy-MM-dd.
ISO_DATE_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z"

# Day 0 of the day-serial calendar used by desktop databases.
DAY_SERIAL_EPOCH = dt.date(1899, 12, 30)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing_text(c: Column | str) -> Column:
    """True for text that stands for a missing value: NULL, empty or 'NaN'."""
    c = _col(c)
    return c.isNull() | (c == F.lit("")) | (c == F.lit("NaN"))


def whole_number(c: Column | str) -> Column:
    """Integer value of whole-number text ('41.0' is 41), else NULL.

    Values outside the int range are NULL as well.
    """
    c = _col(c)
    digits = F.substring_index(c, ".", 1)
    return F.when(c.rlike(WHOLE_NUMBER_PATTERN), digits.try_cast("int"))


def bad_whole_number(c: Column | str) -> Column:
    """True when text is present but is not a whole number within int range."""
    return ~is_missing_text(c) & whole_number(c).isNull()


def parse_hire_instant(c: Column | str) -> Column:
    """Zone-less instant of day-first text such as '2/3/2005 4:05', else NULL.

    Impossible dates (31/02, month 13, hour 24) and any other form give NULL.
    No time zone applies, so no daylight-saving gap can shift the value.
    """
    c = _col(c)
    # Cut at single separators: splitting by an expression would take most of a load's time.
    day_and_month = F.substring_index(c, "/", 2)
    year_and_time = F.substring_index(c, "/", -1)
    day_to_hour = F.substring_index(c, ":", 1)
    return F.when(
        c.rlike(HIRE_INSTANT_PATTERN),
        F.try_make_timestamp_ntz(
            years=F.substring_index(year_and_time, " ", 1).cast("int"),
            months=F.substring_index(day_and_month, "/", -1).cast("int"),
            days=F.substring_index(c, "/", 1).cast("int"),
            hours=F.substring_index(day_to_hour, " ", -1).cast("int"),
            mins=F.substring_index(c, ":", -1).cast("int"),
            secs=F.lit(0),
        ),
    )


def parse_iso_date(c: Column | str) -> Column:
    """Date of text written yyyy-MM-dd that names a real calendar day, else NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))


def nan_to_null(c: Column | str) -> Column:
    """Doubles with NaN replaced by NULL, so a single NaN cannot spoil a mean."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def day_serial_month(days: Column | str) -> Column:
    """Month of the date ``days`` days after 1899-12-30; NULL for NULL days.

    This reads a day count as a day serial number, which is how a desktop
    database evaluates MONTH() of an integer.
    """
    return F.month(F.date_add(F.lit(DAY_SERIAL_EPOCH), _col(days)))


def month_range(year: int, first_month: int, last_month: int) -> tuple[dt.date, dt.date]:
    """First day of ``first_month`` and first day after ``last_month`` of ``year``."""
    if not 1 <= first_month <= last_month <= 12:
        raise ValueError("months must satisfy 1 <= first <= last <= 12")
    start = dt.date(year, first_month, 1)
    end = dt.date(year + 1, 1, 1) if last_month == 12 else dt.date(year, last_month + 1, 1)
    return start, end
