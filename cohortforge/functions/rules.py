"""Shared value rules: how event dates, numeric results and periods are read.

Every feed arrives as text.  These builders turn text into typed values with
native Spark expressions only (regular expressions, splits and arithmetic), so
they stay inside whole-stage code generation and never raise on bad input:
anything that does not fit a rule becomes NULL.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number: optional blanks, optional sign, digits with an optional decimal part
# or a point and digits, optional exponent, optional blanks.  '6.8%', '>60',
# '182 lb', '128/76' and 'see comment' are not numbers.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

# An event date: M/d/yyyy or yyyy-MM-dd (one or two digit month and day),
# optionally followed by one space and H:mm, H:mm:ss or h:mm AM/PM.
DATE_PATTERN = (r"^(\d{1,2}/\d{1,2}/\d{4}|\d{4}-\d{1,2}-\d{1,2})"
                r"( \d{1,2}:\d{2}(:\d{2}| AM| PM)?)?\z")

# Period origin of the two-year study periods.
PERIOD_ORIGIN_YEAR = 2000


def patient_key(number: str) -> Column:
    """A patient key read as a number, as text of at least nine digits; longer keys stay whole."""
    text = F.col(number).cast("string")
    return F.when(F.length(text) < 9, F.lpad(text, 9, "0")).otherwise(text)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _by_name(build):
    """Memoize a rule per column name.

    Building a rule calls into the JVM once per function; jobs apply the same
    rule to the same column many times, so a named column's expression is
    built once and reused (expressions are immutable and unresolved until used).
    """
    cached = lru_cache(maxsize=512)(lambda name: build(F.col(name)))

    def rule(col: Column | str) -> Column:
        return cached(col) if isinstance(col, str) else build(col)
    rule.__doc__ = build.__doc__
    rule.__name__ = build.__name__
    return rule


@_by_name
def parse_number(c: Column) -> Column:
    """Text to double by the number rule; NULL when the text is not a number."""
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


@_by_name
def clean_result(c: Column) -> Column:
    """HbA1c-style cleaning: delete every '%' and ASCII letter, then the number rule.

    '6.9%' gives 6.9 and '7.1 H' gives 7.1; '<4.0' and 'Test not performed' give NULL.
    """
    return parse_number(F.regexp_replace(c, "[%a-zA-Z]", ""))


@_by_name
def parse_event_date(c: Column) -> Column:
    """Text to a zone-less timestamp by the date rule (midnight when no time).

    Impossible calendar values (month 13, 30 February, minute 75, second 60)
    give NULL, as does any text outside the accepted layouts.
    """
    parts = F.split(c, "[/ :-]")
    iso = F.substring(c, 5, 1) == F.lit("-")
    year = F.when(iso, F.get(parts, 0)).otherwise(F.get(parts, 2)).try_cast("int")
    month = F.when(iso, F.get(parts, 1)).otherwise(F.get(parts, 0)).try_cast("int")
    day = F.when(iso, F.get(parts, 2)).otherwise(F.get(parts, 1)).try_cast("int")
    hour = F.coalesce(F.get(parts, 3).try_cast("int"), F.lit(0))
    minute = F.coalesce(F.get(parts, 4).try_cast("int"), F.lit(0))
    sixth = F.get(parts, 5)
    meridiem = F.when(sixth.isin("AM", "PM"), sixth)
    second = F.when(sixth.rlike(r"^\d{2}$"), sixth.try_cast("int")).otherwise(F.lit(0))
    hour24 = (F.when(meridiem == "PM", F.when(hour == 12, 12).otherwise(hour + 12))
              .when(meridiem == "AM", F.when(hour == 12, 0).otherwise(hour))
              .otherwise(hour))
    hour_ok = F.when(meridiem.isNotNull(), hour.between(1, 12)).otherwise(hour <= 23)
    valid = c.rlike(DATE_PATTERN) & hour_ok & (minute <= 59) & (second <= 59)
    return F.when(valid, F.try_make_timestamp_ntz(year, month, day, hour24, minute, second))


def blank_to_null(col: Column | str) -> Column:
    """'' becomes NULL; every other text, blanks included, is kept."""
    c = _c(col)
    return F.when(c != "", c)


def is_blank(col: Column | str) -> Column:
    """NULL, empty, or only white space."""
    c = _c(col)
    return c.isNull() | c.rlike(r"^\s*$")


def period_from_2003(date_col: Column | str) -> Column:
    """Two-year period used by the diabetes cohort.

    Years before 2003 and undated events fall in period 1; from 2003 on the
    period is floor((year - 1999) / 2), so 2003-2004 is 2 and 2019-2020 is 10.
    """
    year = F.year(_c(date_col))
    return (F.when(year.isNull() | (year < 2003), F.lit(1))
            .otherwise(F.floor((year - (PERIOD_ORIGIN_YEAR - 1)) / 2).cast("int")))


def period_from_year(year_col: Column | str) -> Column:
    """Two-year period of the trajectory and variable summaries.

    ceil((year - 2000) / 2) with 0 made 1: 2000-2002 is 1, 2003-2004 is 2,
    2021 is 11.  Callers drop years before 2000 and undated rows first.
    """
    year = _c(year_col)
    return F.when(year.isNotNull(),
                  F.greatest(F.lit(1), F.ceil((year - PERIOD_ORIGIN_YEAR) / 2).cast("int")))


def label_from_path(path_col: Column | str) -> Column:
    """Variable label of a per-variable extract: file name up to its first '_'."""
    return F.substring_index(F.substring_index(_c(path_col), "/", -1), "_", 1)
