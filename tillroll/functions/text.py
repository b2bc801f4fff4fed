"""Predicates and parsers over raw text columns.

Raw inputs arrive as text.  Every parser here returns NULL instead of failing
when the text does not have the expected form, so that a bad value can be
coded and quarantined rather than abort the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer id: optional minus sign and digits only.
INT_TEXT = r"^-?[0-9]+\z"
# A decimal number: optional sign, digits, optional point and digits, at least one digit.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# A timestamp written 'yyyy-MM-dd HH:mm:ss'.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Wide enough for any price or quantity the clean tables can hold, with room
# for spelling variants such as '171.000000'.
PARSE_DECIMAL = "decimal(38,18)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_int32_text(c: Column | str) -> Column:
    """True when the text is an integer that fits 32 bits; False for NULL."""
    c = _col(c)
    return F.coalesce(c.rlike(INT_TEXT) & c.try_cast("int").isNotNull(), F.lit(False))


def parse_int32(c: Column | str) -> Column:
    """The integer value of an id written as digits, else NULL."""
    c = _col(c)
    return F.when(c.rlike(INT_TEXT), c.try_cast("int"))


def is_decimal_text(c: Column | str) -> Column:
    """True when the text is a plain decimal number; False for NULL."""
    return F.coalesce(_col(c).rlike(DECIMAL_TEXT), F.lit(False))


def parse_decimal(c: Column | str) -> Column:
    """The value of a plain decimal number, else NULL ('171.0' equals '171.00')."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast(PARSE_DECIMAL))


def decimal_places(c: Column | str) -> Column:
    """Number of digits written after the decimal point (0 when there is none)."""
    c = _col(c)
    return F.when(c.contains("."), F.length(F.substring_index(c, ".", -1))).otherwise(F.lit(0))


def parse_timestamp(c: Column | str) -> Column:
    """A 'yyyy-MM-dd HH:mm:ss' text as a zone-less timestamp, else NULL.

    Calendar validity is checked first with the lenient parser, so that the
    strict one is only reached for text it can convert.
    """
    c = _col(c)
    valid = c.rlike(TIMESTAMP_TEXT) & F.try_to_timestamp(c, F.lit(TIMESTAMP_FORMAT)).isNotNull()
    return F.when(F.coalesce(valid, F.lit(False)), F.to_timestamp_ntz(c, F.lit(TIMESTAMP_FORMAT)))


def is_blank(c: Column | str) -> Column:
    """True when the value is exactly '' (NULL and spaces do not count)."""
    return F.coalesce(_col(c) == F.lit(""), F.lit(False))


def longer_than(c: Column | str, n: int) -> Column:
    """True when the text has more than ``n`` characters; False for NULL."""
    return F.coalesce(F.length(_col(c)) > F.lit(n), F.lit(False))
