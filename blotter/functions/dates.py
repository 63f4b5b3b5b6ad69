"""Typed dates and times parsed from the feed's text columns.

Parsing is strict and never raises: text that is not a real calendar date
(or 24-hour time) in exactly the stated form gives NULL. Each form is checked
twice: a regular expression fixes the shape (zero padding, digit counts) and
a ``try_`` parser checks the calendar, so ``02/30/2015`` is NULL too.

Local times are wall-clock values (``TIMESTAMP_NTZ``) so a skipped hour of a
daylight-saving change keeps its hour. Occurrence instants for delay maths are
computed as epoch arithmetic in UTC, independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.keys import _col

PADDED_DATE = r"^\d{2}/\d{2}/\d{4}\z"
LOOSE_DATE = r"^\d{1,2}/\d{1,2}/\d{4}\z"
PADDED_TIME = r"^([01]\d|2[0-3]):[0-5]\d\z"
TWO_DIGIT_YEAR_STAMP = r"^\d{2}/\d{2}/\d{2} \d{2}:\d{2}\z"


def padded_date(date: str | Column = "date") -> Column:
    """Date from zero-padded ``MM/dd/yyyy`` text; NULL otherwise."""
    d = _col(date)
    return F.when(d.rlike(PADDED_DATE), F.try_to_date(d, "MM/dd/yyyy"))


def loose_date(date: str | Column = "date") -> Column:
    """Date from ``M/d/yyyy`` text with one- or two-digit month and day."""
    d = _col(date)
    return F.when(d.rlike(LOOSE_DATE), F.try_to_date(d, "M/d/yyyy"))


def valid_time(time: str | Column = "time") -> Column:
    """True for zero-padded 24-hour ``HH:mm`` text; false otherwise (never NULL)."""
    return F.coalesce(_col(time).rlike(PADDED_TIME), F.lit(False))


def minute_of_day(time: str | Column = "time") -> Column:
    """Minutes since midnight from valid ``HH:mm`` text; NULL otherwise."""
    t = _col(time)
    return F.when(
        valid_time(t),
        F.substring(t, 1, 2).cast("int") * 60 + F.substring(t, 4, 2).cast("int"),
    )


def occurrence_epoch_seconds(
    date: str | Column = "date", time: str | Column = "time"
) -> Column:
    """Occurrence as seconds since the epoch, reading date and time as UTC.

    Both parts must be strictly valid (zero-padded ``MM/dd/yyyy`` and
    ``HH:mm``); otherwise NULL.
    """
    day = F.unix_date(padded_date(date)).cast("long")
    return day * 86400 + minute_of_day(time).cast("long") * 60


def delay_hours(
    ingested_at: str | Column = "ingested_at",
    date: str | Column = "date",
    time: str | Column = "time",
) -> Column:
    """Hours from occurrence (UTC) to arrival, fractional; NULL if unparseable."""
    arrived = F.unix_micros(_col(ingested_at)).cast("double") / 1e6
    return (arrived - occurrence_epoch_seconds(date, time).cast("double")) / 3600.0


def two_digit_year_stamp(stamp: str | Column = "occurred_on") -> Column:
    """Wall-clock ``TIMESTAMP_NTZ`` from ``MM/dd/yy HH:mm`` text, year ``20yy``.

    Impossible dates or times give NULL; no time-zone shift is applied.
    """
    s = _col(stamp)

    def part(pos: int, length: int) -> Column:
        return F.substring(s, pos, length).cast("int")

    return F.when(
        s.rlike(TWO_DIGIT_YEAR_STAMP),
        F.try_make_timestamp_ntz(
            part(7, 2) + F.lit(2000),
            part(1, 2),
            part(4, 2),
            part(10, 2),
            part(13, 2),
            F.lit(0),
        ),
    )


def weekday_name(date_or_ts: str | Column) -> Column:
    """English weekday name, e.g. ``'Saturday'``."""
    return F.date_format(_col(date_or_ts), "EEEE")


LOOSE_TIME = r"^([01]?\d|2[0-3]):[0-5]\d\z"


def hour_of(time: str | Column = "time") -> Column:
    """Hour from real 24-hour ``H:mm`` or ``HH:mm`` text; NULL otherwise."""
    t = _col(time)
    return F.when(t.rlike(LOOSE_TIME), F.substring_index(t, ":", 1).cast("int"))


def wall_clock(date: Column, time: str | Column = "time") -> Column:
    """``TIMESTAMP_NTZ`` from a date and real ``H:mm`` or ``HH:mm`` text; NULL otherwise."""
    return F.try_make_timestamp_ntz(
        F.year(date),
        F.month(date),
        F.day(date),
        hour_of(time),
        F.when(hour_of(time).isNotNull(), F.right(_col(time), F.lit(2)).cast("int")),
        F.lit(0),
    )
