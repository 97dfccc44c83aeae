"""Column expressions for trimming and parsing exported text fields.

All functions return native Spark expressions, so they stay inside
whole-stage code generation and never call Python.  Parsing never depends on
the session's ANSI setting: each value is first checked against an explicit
pattern and then converted with ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction and
# an optional exponent.  ``\z`` is the very end: ``$`` would allow a line break after it.
DECIMAL_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# An integer id, optionally followed by a point and digits (12.7 reads as 12).
INTEGER_PART = r"^([+-]?[0-9]+)(\.[0-9]+)?\z"

# A number that may be rounded to a whole number: digits with an optional
# fraction (or a bare fraction) and an optional exponent.
ROUNDABLE_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Flag spellings read as true and as false, compared case-insensitively.
TRUE_WORDS = ("t", "true", "y", "yes", "1")
FALSE_WORDS = ("f", "false", "n", "no", "0")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c) -> Column:
    """Remove leading and trailing U+0020 only; tabs and no-break spaces stay."""
    return F.trim(_col(c), F.lit(" "))


def parse_float(c) -> Column:
    """Parse a trimmed price text as float; anything not a plain number is NULL."""
    t = trim_spaces(c)
    return F.when(t.rlike(DECIMAL_NUMBER), t.try_cast("float"))


def is_bad_number(c) -> Column:
    """True when the text is present but does not parse as a plain number."""
    return _col(c).isNotNull() & parse_float(c).isNull()


def parse_flag(c) -> Column:
    """Read a flag text as boolean (t/true/y/yes/1, f/false/n/no/0), else NULL."""
    t = F.lower(trim_spaces(c))
    return F.when(t.isin(*TRUE_WORDS), F.lit(True)).when(t.isin(*FALSE_WORDS), F.lit(False))


def is_bad_flag(c) -> Column:
    return _col(c).isNotNull() & parse_flag(c).isNull()


def parse_int_id(c) -> Column:
    """Integer part of an id text such as ``12`` or ``12.7``; NULL outside 32 bits."""
    t = trim_spaces(c)
    return F.when(t.rlike(INTEGER_PART), F.regexp_extract(t, INTEGER_PART, 1).try_cast("int"))


def parse_numeric_id(c) -> Column:
    """Whole-number reading of an id text, rounding half away from zero.

    Exponents are accepted (``1e3`` is 1000); values needing more than ten
    integer digits are NULL.
    """
    t = trim_spaces(c)
    return F.when(t.rlike(ROUNDABLE_NUMBER), t.try_cast("decimal(10,0)"))
