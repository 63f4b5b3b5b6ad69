"""Column expressions for period keys, zone flags and coordinates.

Period keys are text slices, not parsed values: the year is the last four
characters of ``date`` and the month its first two, the hour the first two
characters of ``time``. So ``'1/2/2016'`` has month ``'1/'`` and ``'9:05'``
hour ``'9:'``. Slicing never fails and keeps every row, and it is what the
city's own charts are keyed by; typed values come from ``functions.dates``.

All expressions are built-in Spark functions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_text(date: str | Column = "date") -> Column:
    """Last four characters of the date text (NULL stays NULL)."""
    return F.right(_col(date), F.lit(4))


def month_text(date: str | Column = "date") -> Column:
    """First two characters of the date text."""
    return F.left(_col(date), F.lit(2))


def year_month_text(date: str | Column = "date") -> Column:
    """``yyyy-MM`` label from the two slices; NULL if the date is NULL."""
    return F.concat(year_text(date), F.lit("-"), month_text(date))


def hour_text(time: str | Column = "time") -> Column:
    """First two characters of the time text."""
    return F.left(_col(time), F.lit(2))


# Plain decimal text: optional sign, digits with an optional fraction. No
# exponent, no type suffix, no hexadecimal.
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"
WHITE_SPACE = " \t\n\r\x0b\f"


def stripped(c: str | Column) -> Column:
    """The text without surrounding spaces, tabs and line breaks."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def clean_label(c: str | Column) -> Column:
    """A label in upper case without surrounding white space; NULL where nothing is left."""
    label = F.upper(stripped(c))
    return F.when(label != F.lit(""), label)


def decimal_value(c: str | Column) -> Column:
    """The number a plain decimal text reads as, white space around it aside; NULL otherwise."""
    text = stripped(c)
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def flag_set(flag: str | Column) -> Column:
    """True when the flag text, trimmed, reads as a decimal number equal to 1.

    ``'1'``, ``' 1'`` and ``'1.0'`` are set; ``'1.9'``, ``'0'``, ``'x'``, empty
    text and NULL are not. Never raises, never returns NULL.
    """
    return F.coalesce(decimal_value(flag) == F.lit(1.0), F.lit(False))


def in_zone(flags=("zone_a", "zone_b")) -> Column:
    """True when any of the zone flag columns is set."""
    return reduce(lambda a, b: a | b, [flag_set(f) for f in flags])


def coordinate(c: str | Column) -> Column:
    """Decimal text of a longitude or latitude as a double; NULL if unreadable."""
    return decimal_value(c)


def in_city_box(
    x: str | Column = "x",
    y: str | Column = "y",
    lon=(-123.0, -122.0),
    lat=(37.0, 38.0),
) -> Column:
    """True when both coordinates read as numbers inside the box (inclusive).

    The box drops the feed's placeholder position for failed geocodes.
    """
    cx, cy = coordinate(x), coordinate(y)
    inside = cx.between(lon[0], lon[1]) & cy.between(lat[0], lat[1])
    return F.coalesce(inside, F.lit(False))
