"""Date rules: readable order dates, yyyyMMdd keys and UTC calendar helpers.

A date is readable when written ``M/d/yyyy`` (one or two digit month and day,
four digit year) or ``yyyy-MM-dd`` and it names a real calendar day. Day-first
dates, two-digit years, words and impossible dates read as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_FIRST = r"^\d{1,2}/\d{1,2}/\d{4}\z"
ISO = r"^\d{4}-\d{2}-\d{2}\z"
KEY = r"^\d{8}\z"

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def parse_date(text: Column, day_first: Column | None = None) -> Column:
    """Readable date of a text value, else NULL (never an error).

    Where ``day_first`` is true, dates with slashes are read ``d/M/yyyy``.
    """
    slashes = F.try_to_date(text, "M/d/yyyy")
    if day_first is not None:
        slashes = F.when(day_first, F.try_to_date(text, "d/M/yyyy")).otherwise(slashes)
    return F.when(text.rlike(MONTH_FIRST), slashes).when(text.rlike(ISO), F.try_to_date(text, "yyyy-MM-dd"))


def date_key(d: Column) -> Column:
    """Integer yyyyMMdd key of a date."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def key_to_date(key: Column) -> Column:
    """Date named by a yyyyMMdd integer key, NULL when it names no real day."""
    text = key.cast("string")
    return F.when(text.rlike(KEY), F.try_to_date(text, "yyyyMMdd"))


def format_iso(d: Column) -> Column:
    return F.date_format(d, "yyyy-MM-dd")


def year_month(d: Column) -> Column:
    """'yyyy-MM' label of a date's month."""
    return F.date_format(d, "yyyy-MM")


def months_between_starts(later: Column, earlier: Column) -> Column:
    """Whole calendar months from one month to another."""
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour holding an instant."""
    return F.timestamp_micros(
        F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR)
    )


def seconds_between(later: Column, earlier: Column) -> Column:
    """Elapsed seconds between two instants, with microseconds."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def is_blank(text: Column) -> Column:
    """NULL, empty or only white space."""
    return text.isNull() | text.rlike(r"^\s*\z")
