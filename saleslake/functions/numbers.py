"""Number column functions: first-number extraction, strict decimal text, exact rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from saleslake.functions.text import col_of, strip

# First number anywhere in the text: optional minus, ASCII digits, optional fraction.
FIRST_NUMBER = r"-?[0-9]+(?:\.[0-9]+)?"
# A whole text that is a decimal number: sign, digits, fraction, exponent.
DECIMAL_TEXT = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"
INTEGER_TEXT = r"^[+-]?[0-9]+$"
NAIRA = "₦"

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def first_number(c: str | Column, remove: str = ",") -> Column:
    """The first number in the trimmed text after deleting the ``remove`` characters."""
    text = F.translate(strip(c), remove, "")
    return F.regexp_substr(text, F.lit(FIRST_NUMBER)).try_cast("double")


def parse_price_text(c: str | Column) -> Column:
    """Cleaner price: commas and the naira sign removed, first number, sign kept."""
    return first_number(c, "," + NAIRA)


def parse_quantity_text(c: str | Column) -> Column:
    """Cleaner quantity: first number; null when <= 0, else rounded half to even."""
    n = first_number(c, ",")
    return F.when(n > 0, F.rint(n)).try_cast("long")


def decimal_text(c: str | Column) -> Column:
    """The trimmed text as a double when it is wholly a decimal number, else null."""
    t = strip(c)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def integer_text(c: str | Column) -> Column:
    """The trimmed text as a long when it is wholly an integer, else null."""
    t = strip(c)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("long"))


def round2(x: str | Column) -> Column:
    """Round a double half to even at 2 places, as ``rint(x * 100) / 100``."""
    return F.rint(col_of(x) * 100) / 100


def money(x: str | Column, precision: int) -> Column:
    """A double rounded half to even at 2 places, typed ``decimal(precision, 2)``; null on overflow."""
    return round2(x).try_cast(f"decimal({precision},2)")


def round_ratio(num: str | Column, den: str | Column, scale: int = 2) -> Column:
    """``num / den`` rounded to ``scale`` places, ties away from zero, computed exactly.

    Works on decimals (or integers) without an intermediate inexact division: the
    quotient is scaled to an integer and rounded with integral division. Null when
    ``den`` is null or 0.
    """
    n = col_of(num).cast("decimal(38,6)") * F.lit(10 ** scale)
    d = col_of(den).cast("decimal(38,6)")
    # floor((2|n| + |d|) / 2|d|) via an exact remainder, so no digit is ever rounded away
    top = F.abs(n) * 2 + F.abs(d)
    bottom = F.abs(d) * 2
    mag = ((top - top % bottom) / bottom).cast("decimal(38,0)")
    signed = F.when((n < 0) != (d < 0), -mag).otherwise(mag)
    return F.when(d != 0, (signed / F.lit(10 ** scale)).cast(f"decimal(38,{scale})"))


def pct(num: str | Column, den: str | Column) -> Column:
    """``num / den x 100`` rounded to 2 places, ties away from zero; null if den is null or 0."""
    return round_ratio(col_of(num) * 100, den, 2)


def growth_pct(current: str | Column, previous: str | Column) -> Column:
    """Percent change ``(current - previous) / previous x 100`` at 2 places, ties away from zero."""
    cur, prev = col_of(current), col_of(previous)
    return pct(cur - prev, prev)
