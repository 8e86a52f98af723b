"""Column expressions that read the text fields of raw flight lines.

Raw flight files carry every field as text. Numbers may be missing (null, the
text ``NA``, or blank-only), padded with blanks, or hold junk such as ``1O`` or
``12.0``. These helpers keep the parsing JVM-side so every operator that reads a
numeric field shares one definition of "missing", "good" and "bad".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed decimal integer with blanks (spaces) around it.
INT_TEXT_PATTERN = r"^ *[+-]?[0-9]+ *\z"
# Up to nine digits always fit 32 bits, so such text converts with a plain cast;
# longer digit strings take the checked conversion, which yields null on overflow.
SHORT_INT_PATTERN = r"^ *[+-]?[0-9]{1,9} *\z"

# Text that marks a header line in the year field.
HEADER_YEAR = "Year"

# Missing-value marker used by the flight files.
MISSING_TEXT = "NA"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str) -> Column:
    """True when the field is null, exactly ``NA`` or blank-only."""
    c = _col(c)
    return c.isNull() | (c == F.lit(MISSING_TEXT)) | (F.trim(c) == F.lit(""))


def parse_int(c: Column | str) -> Column:
    """The field as a 32-bit int, or null when it is missing or unreadable."""
    c = _col(c)
    return F.when(c.rlike(SHORT_INT_PATTERN), F.trim(c).cast("int")).when(
        c.rlike(INT_TEXT_PATTERN), F.trim(c).try_cast("int")
    )


def is_bad_int(c: Column | str) -> Column:
    """True when the field is present but is not a 32-bit integer."""
    return ~is_missing(c) & parse_int(c).isNull()


def is_header(year: Column | str = "year") -> Column:
    """True for header lines, which repeat the column titles."""
    return _col(year).eqNullSafe(F.lit(HEADER_YEAR))


def not_header(year: Column | str = "year") -> Column:
    return ~is_header(year)


def na_to_null(c: Column | str) -> Column:
    """Text field with the missing marker ``NA`` turned into null."""
    c = _col(c)
    return F.when(c != F.lit(MISSING_TEXT), c)


def has_visible_char(c: Column | str) -> Column:
    """True when the text holds a character above U+0020.

    This is the blank test of Java's ``String.trim``, which drops every
    character up to U+0020 (tabs and control characters included), unlike
    Spark's ``trim`` which drops only spaces.
    """
    return _col(c).rlike(r"[^\x00-\x20]")
