"""Column expressions for dates held as text and for calendar arithmetic.

Parsing is guarded by an exact shape test inside ``when`` so that Spark's
ANSI mode never sees text it would reject, and ``try_to_date`` turns shaped
but impossible days (``31.02.2025``) into NULL. Day arithmetic on timestamps
goes through epoch microseconds, so results do not depend on the session
time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from scrubline.functions.text import col_

ISO_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DOTTED_SHAPE = r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}\z"
SLASHED_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"

MICROS_PER_DAY = 86_400_000_000


def is_iso_shaped(c: str | Column) -> Column:
    """Exactly four digits, hyphen, two digits, hyphen, two digits."""
    return col_(c).rlike(ISO_SHAPE)


def parse_iso_day(c: str | Column) -> Column:
    """Date of ISO-shaped text naming a real calendar day, else NULL."""
    c = col_(c)
    return F.when(c.rlike(ISO_SHAPE), F.try_to_date(c, "yyyy-MM-dd"))


def parse_store_day(c: str | Column) -> Column:
    """Date of text in one of the three shapes the store writes, else NULL.

    ``yyyy-MM-dd`` as is, ``dd.MM.yyyy`` and ``dd/MM/yyyy`` read day first.
    Impossible days and any other text give NULL.
    """
    c = col_(c)
    return (
        F.when(c.rlike(ISO_SHAPE), F.try_to_date(c, "yyyy-MM-dd"))
        .when(c.rlike(DOTTED_SHAPE), F.try_to_date(c, "dd.MM.yyyy"))
        .when(c.rlike(SLASHED_SHAPE), F.try_to_date(c, "dd/MM/yyyy"))
    )


def iso_text_of_store_day(c: str | Column) -> Column:
    """Rewrite readable day-first text as ISO text; leave anything else as stored."""
    c = col_(c)
    day = parse_store_day(c)
    return F.when(day.isNotNull(), F.date_format(day, "yyyy-MM-dd")).otherwise(c)


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    micros = F.unix_micros(col_(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_midnight_micros(day: str | Column, plus_days: int = 0) -> Column:
    """Epoch microseconds of 00:00 UTC of ``day + plus_days``."""
    return (F.unix_date(col_(day)) + F.lit(plus_days)).cast("long") * F.lit(MICROS_PER_DAY)


def completed_years(birth: str | Column, as_of: dt.date) -> Column:
    """Whole years from ``birth`` to ``as_of``; negative when birth is later.

    A year completes on the same month and day; someone born on 29 February
    completes it on 1 March in common years.
    """
    b = col_(birth)
    a = F.lit(as_of)
    md_b = F.month(b) * 100 + F.dayofmonth(b)
    md_a = F.month(a) * 100 + F.dayofmonth(a)
    forward = F.year(a) - F.year(b) - F.when(md_a < md_b, 1).otherwise(0)
    backward = F.year(b) - F.year(a) - F.when(md_b < md_a, 1).otherwise(0)
    return F.when(b <= a, forward).otherwise(-backward).cast("int")


def years_before(as_of: dt.date, years: int) -> dt.date:
    """The date ``years`` before ``as_of`` (29 February falls back to the 28th)."""
    try:
        return as_of.replace(year=as_of.year - years)
    except ValueError:
        return as_of.replace(year=as_of.year - years, day=28)
