"""Date parsing for delivered text, as native Column expressions.

All parsing is guarded by patterns first, so malformed text yields NULL rather
than an error under ANSI mode, and results never depend on lenient parsers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowcheck.functions.numbers import DECIMAL_PATTERN
from flowcheck.functions.text import strip_ws

# Full English month names and their three-letter abbreviations, January first.
MONTH_NAMES = (
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
)
MONTH_ABBREVIATIONS = tuple(name[:3] for name in MONTH_NAMES)

# Spreadsheet day zero (1899-12-30) as seconds since the Unix epoch.
EXCEL_EPOCH_SECONDS = -2209161600
# Serial numbers of 0001-01-01 and of the day after 9999-12-31: text beyond them names no date.
FIRST_SERIAL, END_SERIAL = -693593, 2958466

_YMD_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_INTEGER_TEXT = r"(?U)^\s*[+-]?[0-9]+\s*$"


def ymd_date(col: Column) -> Column:
    """Date from exactly 'yyyy-m-d' text (1- or 2-digit month and day) naming a real day, else NULL."""
    text = F.coalesce(col, F.lit(""))
    return F.when(text.rlike(_YMD_PATTERN), text.try_cast("date"))


def is_integer_text(col: Column) -> Column:
    """Integer text with optional surrounding white space and sign (NULL counts as '')."""
    return F.coalesce(col, F.lit("")).rlike(_INTEGER_TEXT)


def integer_value(col: Column) -> Column:
    """Value of an integer text as a decimal(38,0); NULL when not an integer text."""
    text = F.regexp_replace(strip_ws(col), r"^\+", "")
    return F.when(is_integer_text(col), text.try_cast("decimal(38,0)"))


def _month_index(names: tuple[str, ...], lowered: Column) -> Column:
    return F.array_position(F.array(*[F.lit(n) for n in names]), lowered).cast("int")


def parse_month_label(col: Column) -> Column:
    """'Jan-25' to 2025-01-01: three-letter month (any case), hyphen, two digits.

    Two-digit years 69-99 are 1969-1999 and 00-68 are 2000-2068.
    """
    text = F.coalesce(col, F.lit(""))
    month = _month_index(MONTH_ABBREVIATIONS, F.lower(F.substring(text, 1, 3)))
    yy = F.substring(text, 5, 2).try_cast("int")
    year = F.when(yy >= 69, yy + 1900).otherwise(yy + 2000)
    ok = text.rlike(r"^[A-Za-z]{3}-[0-9]{2}\z") & (month > 0)
    return F.when(ok, F.make_date(year, month, F.lit(1)))


def month_name_number(col: Column) -> Column:
    """1-12 for a full English month name (trimmed, any case), else NULL."""
    index = _month_index(MONTH_NAMES, F.lower(strip_ws(col)))
    return F.when(index > 0, index)


def month_name_date(year_text: Column, month_text: Column) -> Column:
    """First day of the month from a year text (integer 1-9999) and a full month name."""
    month = month_name_number(month_text)
    year = integer_value(year_text)
    ok = month.isNotNull() & (year >= 1) & (year <= 9999)
    return F.when(ok, F.make_date(year.cast("int"), month, F.lit(1)))


def is_number_text(col: Column) -> Column:
    return F.coalesce(strip_ws(col), F.lit("")).rlike(DECIMAL_PATTERN)


def serial_day(col: Column) -> Column:
    """Spreadsheet serial day number to a date (1899-12-30 plus floor(n) days)."""
    n = strip_ws(col).try_cast("double")
    days = F.floor(n)
    ok = is_number_text(col) & (n >= FIRST_SERIAL) & (n < END_SERIAL)
    return F.when(ok, F.date_add(F.lit("1899-12-30").cast("date"), days.cast("int")))


def serial_timestamp(col: Column) -> Column:
    """Spreadsheet serial number to a UTC timestamp; fractions are the time of day."""
    n = strip_ws(col).try_cast("double")
    ok = is_number_text(col) & (n >= FIRST_SERIAL) & (n < END_SERIAL)
    return F.when(ok, F.timestamp_micros(F.round((n * 86400.0 + F.lit(EXCEL_EPOCH_SECONDS)) * 1.0e6).cast("long")))


def serial_or_month_label(col: Column) -> Column:
    """A month cell: serial day when numeric, else a 'Mon-yy' label."""
    return F.when(is_number_text(col), serial_day(col)).otherwise(parse_month_label(col))


# Candidate patterns searched inside free label text, in order.
_ISO_DATE = r"[0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2}"
_NAME_DAY_YEAR = r"(?iU)[A-Za-z]+\s+[0-9]{1,2}(?:st|nd|rd|th)?,?\s+[0-9]{4}"
_DAY_NAME_YEAR = r"(?U)[0-9]{1,2}\s+[A-Za-z]+\s+[0-9]{4}"
DATE_LIKE_PATTERNS = (_ISO_DATE, _NAME_DAY_YEAR, _DAY_NAME_YEAR)
# Explicit formats tried on each candidate after ISO-8601, in order.
REPORT_DATE_FORMATS = ("yyyy-M-d", "yyyy/M/d", "MMMM d, yyyy", "MMM d, yyyy", "d MMMM yyyy", "d MMM yyyy")
_ISO_DATETIME = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}(:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)?)?"
    r"(Z|[+-][0-9]{2}:?[0-9]{2})?\z"
)


def _first_match(text: Column, pattern: str) -> Column:
    found = F.regexp_extract(text, pattern, 0)
    return F.when(found != "", found)


def _parse_candidate(candidate: Column) -> Column:
    iso_text = F.regexp_replace(candidate, "Z$", "+00:00")
    iso = F.when(candidate.rlike(_ISO_DATETIME), iso_text.try_cast("timestamp"))
    spaced = F.regexp_replace(candidate, r"(?U)\s+", " ")
    return F.coalesce(iso, *[F.try_to_timestamp(spaced, F.lit(fmt)) for fmt in REPORT_DATE_FORMATS])


def parse_report_date(col: Column, option_set: str = "rail") -> Column:
    """Find and parse a date inside free text; UTC timestamp or NULL.

    Ordinal suffixes after a 1-2 digit number are removed first. The production
    option set tries the whole text as a spreadsheet serial number first; the rail
    option set also searches for 'day Month year'.
    """
    text = F.regexp_replace(strip_ws(col), r"(?i)\b([0-9]{1,2})(?:st|nd|rd|th)\b", "$1")
    candidates = [text, _first_match(text, _ISO_DATE), _first_match(text, _NAME_DAY_YEAR)]
    if option_set == "rail":
        candidates.append(_first_match(text, _DAY_NAME_YEAR))
    # One lambda for all candidates: written out for each, the expression outgrows what Spark compiles.
    parsed = F.get(F.array_compact(F.transform(F.array(*candidates), _parse_candidate)), F.lit(0))
    return F.coalesce(serial_timestamp(text), parsed) if option_set == "production" else parsed


def months_between_starts(later: Column, earlier: Column) -> Column:
    """Whole calendar months from ``earlier`` to ``later`` (both month starts or dates)."""
    return (F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))
