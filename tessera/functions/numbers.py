"""Strict numeric reading of text columns and percentage arithmetic.

Feeds deliver counts as text.  A value is read as a number only when its
whole text (white space trimmed) is a number; anything else becomes NULL
instead of failing the job, so one bad cell never stops a run.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign followed by decimal digits, surrounded by optional white space.
INTEGER_TEXT = r"^\s*([+-]?[0-9]+)\s*$"
# Optional sign, digits with an optional fraction (or a bare fraction).
DECIMAL_TEXT = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_integer_text(c: Column | str) -> Column:
    """True when the text is an optional sign and digits, white space trimmed."""
    return _col(c).rlike(INTEGER_TEXT)


def strict_integer(c: Column | str, dtype: str = "bigint") -> Column:
    """Read text as an integer of ``dtype``; NULL unless it is plain integer text in range."""
    return F.regexp_extract(_col(c), INTEGER_TEXT, 1).try_cast(dtype)


def strict_decimal(c: Column | str) -> Column:
    """Read text as a double when it is a plain decimal number, else NULL."""
    return F.regexp_extract(_col(c), DECIMAL_TEXT, 1).try_cast("double")


def pct(part: Column | str, whole: Column | str) -> Column:
    """``100 * part / whole`` as a double; NULL when either is NULL or ``whole`` is 0."""
    return F.try_divide(F.lit(100.0) * _col(part), _col(whole))
