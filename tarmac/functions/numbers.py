"""Lenient reading of numbers from raw extract text.

Extract files carry numbers as text with quirks: leading zeros (``0605``), a
trailing ``.0``, stray spaces, and ``NA`` for missing values.  The rule here is:
after trimming white space, text made of an optional sign, digits and at most one
decimal point, with at least one digit, is a decimal number.  Integer columns take
its integer part (truncation toward zero) and are null outside the 32-bit range;
float columns take the nearest float.  Anything else is null.

The integer part is taken from the text itself, not through a double, so the
truncation is exact for any number of digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A readable number: optional sign, digits with at most one point, one digit at least.
READABLE = r"^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$"
# Sign, integer digits and fraction digits of a readable number.
PARTS = r"^\s*([+-]?)(\d*)(?:\.(\d*))?\s*$"
# A readable number without integer digits.
NO_WHOLE = r"^\s*[+-]?\."
# Text that reads as the floating-point not-a-number value.
NAN_TEXT = r"(?i)^\s*[+-]?nan\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_readable_number(c) -> Column:
    """True when the text follows the lenient number rule, null for null text."""
    return _col(c).rlike(READABLE)


def lenient_int(c) -> Column:
    """Integer part of readable text as a 32-bit int; null when unreadable or out of range.

    Readable integer text (the common case) is converted directly; only text with a
    decimal point, or out of range, takes the slower path that cuts it off at the point.
    ``coalesce`` evaluates that path only when needed.  The expression is kept short because
    a table has many such columns, and the JVM never compiles a generated method over 8,000 bytes.
    """
    c = _col(c)
    cut = F.when(c.rlike(NO_WHOLE), F.lit(0)).otherwise(F.substring_index(c, ".", 1).try_cast("int"))
    return F.when(is_readable_number(c), F.coalesce(c.try_cast("int"), cut))


def lenient_float(c) -> Column:
    """Readable text as the nearest 32-bit float; null when unreadable."""
    c = _col(c)
    trimmed = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.when(is_readable_number(c), trimmed.try_cast("float"))


def lenient_number(c) -> Column:
    """Readable text as a decimal number (double); used for profiling raw text."""
    c = _col(c)
    trimmed = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.when(is_readable_number(c), trimmed.try_cast("double"))


def plain_decimal(value: Column) -> Column:
    """A float as the shortest decimal text that reads as it, without exponent or needless point."""
    text = value.cast("string")
    parts = r"^(-?)(\d)\.(\d+)E(-?\d+)$"
    sign, first, rest = (F.regexp_extract(text, parts, i) for i in (1, 2, 3))
    digits, power = F.concat(first, F.regexp_replace(rest, "^0$", "")), F.regexp_extract(text, parts, 4).try_cast("int")
    large = F.concat(sign, F.rpad(digits, power + 1, "0"))
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    return F.when(power >= 0, large).when(power < 0, small).otherwise(F.regexp_replace(text, r"\.0$", ""))


def has_fraction(c) -> Column:
    """True when readable text has a non-zero digit after its decimal point."""
    c = _col(c)
    return is_readable_number(c) & F.regexp_extract(c, PARTS, 3).rlike("[1-9]")


def is_missing_text(c) -> Column:
    """Null, the empty string, or text that reads as not-a-number.

    ``NA`` is deliberately not missing here: it is the extract's own token and is
    counted separately by the cast validation report.
    """
    c = _col(c)
    return c.isNull() | (c == "") | c.rlike(NAN_TEXT)
