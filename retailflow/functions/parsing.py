"""Strict text parsers as Spark column expressions.

Raw uploads arrive as text. Spark's casts are lenient (a bare year casts to a
timestamp, `1,299.00` may parse), so every parser first checks the exact text
shape with a regular expression and only then casts. All of them return NULL
for text that does not have the expected shape, never raise, and stay inside
whole-stage code generation.

Regular expressions anchor with ``\\z`` because Java's ``$`` also matches before
a final line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes of accepted text.
DIGITS = r"^[0-9]+\z"
SIGNED_INTEGER = r"^[+-]?[0-9]+\z"
# A plain or exponent decimal number without thousands separators: 12, 12.5, .5, 1e2, -4.50
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A plain decimal number without exponent: 12, -4.1, 12.50
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# A date, optionally followed by space or T, HH:MM:SS, up to six fraction digits and Z.
ISO_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?)?\z"
# A date, space or T, HH:MM:SS and an optional fraction of any length (message clocks).
EVENT_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c) -> Column:
    """Remove leading and trailing space characters (not tabs or other white space)."""
    return F.trim(_col(c))


def parse_digits_bigint(c) -> Column:
    """Only ASCII digits, fitting 64 bits, else NULL."""
    c = _col(c)
    return F.when(c.rlike(DIGITS), c.try_cast("bigint"))


def parse_signed_bigint(c) -> Column:
    """An optional sign and digits fitting 64 bits, else NULL."""
    c = _col(c)
    return F.when(c.rlike(SIGNED_INTEGER), c.try_cast("bigint"))


def parse_signed_int(c) -> Column:
    """An optional sign and digits fitting 32 bits, else NULL."""
    c = _col(c)
    return F.when(c.rlike(SIGNED_INTEGER), c.try_cast("int"))


def parse_decimal_double(c) -> Column:
    """A plain or exponent decimal number as a double, else NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_NUMBER), c.try_cast("double"))


def parse_plain_decimal_double(c) -> Column:
    """A plain decimal number (no exponent) as a double, else NULL."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast("double"))


def parse_iso_date(c) -> Column:
    """Exactly a valid calendar date YYYY-MM-DD, else NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def _utc_timestamp_of(text: Column) -> Column:
    # The text has already been shape-checked; a trailing Z is dropped and added
    # back so the cast reads the wall clock as UTC whatever the session zone is.
    body = F.regexp_replace(text, r"Z\z", "")
    full = F.when(F.length(body) == 10, F.concat(body, F.lit(" 00:00:00"))).otherwise(body)
    return F.concat(full, F.lit("Z")).try_cast("timestamp")


def parse_iso_timestamp(c) -> Column:
    """A valid date, optionally with space or T, HH:MM:SS, up to six fraction digits
    and Z, read as UTC; else NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_TIMESTAMP), _utc_timestamp_of(c))


def parse_event_time(c) -> Column:
    """yyyy-MM-dd, space or T, HH:mm:ss and an optional fraction, read as UTC."""
    c = _col(c)
    return F.when(c.rlike(EVENT_TIME), _utc_timestamp_of(c))


def is_missing(c) -> Column:
    """NULL or the empty string."""
    c = _col(c)
    return c.isNull() | (c == F.lit(""))


def floor_seconds_between(start, end) -> Column:
    """Whole seconds from start to end, floored (1.9 s gives 1, -0.5 s gives -1), as a double."""
    micros = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return ((micros - F.pmod(micros, F.lit(1_000_000))) / F.lit(1_000_000)).cast("double")


def utc_wall_clock(ts) -> Column:
    """A timestamp's wall clock in UTC as TIMESTAMP_NTZ, independent of the session zone."""
    return F.convert_timezone(None, F.lit("UTC"), _col(ts))
