"""Text column functions: NA tokens, Unicode trimming and blank handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-field values that CSV readers of the feeds treat as missing (the default
# missing-value markers of the pandas CSV reader), compared exactly and untrimmed.
NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# The Unicode White_Space characters: tab to carriage return, space, next line, no-break
# space, Ogham space mark, the en quad to hair space range, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
UNICODE_SPACES = ("\t\n\x0b\x0c\r\x20\x85\xa0\u1680"
                  + "".join(chr(c) for c in range(0x2000, 0x200B))
                  + "\u2028\u2029\u202f\u205f\u3000")
_ALL_SPACE = r"(?U)^\s+$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def na_to_null(c: str | Column) -> Column:
    """Null when the field is exactly one of the NA tokens (the empty field included)."""
    c = col_of(c)
    return F.when(~c.isin(*NA_TOKENS), c)


def is_na_token(c: str | Column) -> Column:
    return col_of(c).isin(*NA_TOKENS)


def strip(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space; Spark's ``trim`` only drops spaces.

    ``btrim`` with the explicit character set does it without a regular expression.
    """
    return F.btrim(col_of(c), F.lit(UNICODE_SPACES))


def strip_or_null(c: str | Column) -> Column:
    """Trimmed text, with empty results as null."""
    return F.nullif(strip(c), F.lit(""))


def is_blank(c: str | Column) -> Column:
    """Non-empty text made only of Unicode white space."""
    return col_of(c).rlike(_ALL_SPACE)


def is_padded(c: str | Column) -> Column:
    """Text with white space at either end (blank text included)."""
    return col_of(c).rlike(r"(?U)^\s|\s$")


def settle(df, columns):
    """Compute ``columns`` once, behind a one-element ``inline``.

    Catalyst pushes filters below projections by substituting the projected
    expressions, which would evaluate expensive parsing (and any Python scorer) a second
    time inside the filter. A filter on a column produced by a generator cannot be
    substituted, so parsed columns are computed exactly once. Rows are unchanged.
    """
    from pyspark.sql import functions as F

    keep = [F.col(c) for c in df.columns if c not in columns]
    return df.select(*keep, F.inline(F.array(F.struct(*[F.col(c) for c in columns]))))
