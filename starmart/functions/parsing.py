"""Safe parsers from export text to typed values: malformed text gives NULL.

A plain ``try_cast`` is too lenient for the export formats (it accepts a date
without time, exponents and surrounding spaces), so each parser first checks the
exact text shape with a regular expression and only then casts. Both steps are
JVM built-ins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions._util import col_of

# 'YYYY-MM-DD HH:MM:SS' with an hour from 00 to 23; the cast then rejects
# impossible calendar dates and minutes or seconds above 59. ``\z`` is the very end:
# ``$`` would let a final line break pass.
TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-9]{2}:[0-9]{2}\z"

# Optional sign, digits, optional point followed by digits; no grouping commas.
PLAIN_NUMBER_SHAPE = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def is_timestamp_text(c) -> Column:
    return col_of(c).rlike(TIMESTAMP_SHAPE)


def safe_timestamp(c) -> Column:
    """Zone-less timestamp of exactly shaped text, else NULL.

    Casting to ``timestamp_ntz`` never consults the session time zone, so a
    local time inside a daylight-saving gap is kept as written.
    """
    c = col_of(c)
    return F.when(is_timestamp_text(c), c.try_cast(T.TimestampNTZType()))


def is_plain_number(c) -> Column:
    return col_of(c).rlike(PLAIN_NUMBER_SHAPE)


def safe_number(c, precision: int = 38, scale: int = 0) -> Column:
    """Decimal of a plain number, rounded half away from zero to ``scale`` places.

    NULL for NULL, '', words, grouping commas and values too large for the type.
    """
    c = col_of(c)
    return F.when(is_plain_number(c), c.try_cast(T.DecimalType(precision, scale)))
