"""Date resolution for messy date texts.

Two readers share one closed list of free-form patterns, each optionally followed by
`` H:m`` or `` H:m:s``::

    yyyy-M-d  yyyy/M/d  yyyy.M.d  yyyyMMdd
    M/d/yyyy  M-d-yyyy  M.d.yyyy  M/d/yy  M-d-yy  M.d.yy
    MMM d yyyy  MMM d, yyyy  MMMM d, yyyy  d MMM yyyy  d-MMM-yyyy

* :func:`with_resolved_date` (the cleaner's reader) first tries the two-digit shapes
  ``NN-NN-NN``, ``NN/NN/NN`` and ``NN.NN.NN``, then the month-first and then the
  day-first reading of the free-form pattern, and prefers the first candidate inside a
  window (2025-01-01 .. 2026-12-31 23:59:59 by default), else the first that parses.
* ``with_resolved_date(..., dayfirst=True)`` (the loader's reader) tries day-first before
  month-first, treats text starting with a four-digit year as year-month-day and has no
  window.

Everything is built from a few regular-expression tests and ``split`` calls per row,
staged in small projections so the resolution stays inside whole-stage code generation. Two-digit years 69-99
are 19yy, the rest 20yy.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslake.functions.text import col_of, strip

# English month names, as abbreviations and in full.
MONTH_ABBREVIATIONS = ("jan", "feb", "mar", "apr", "may", "jun",
                       "jul", "aug", "sep", "oct", "nov", "dec")
MONTH_NAMES = ("january", "february", "march", "april", "may", "june", "july",
               "august", "september", "october", "november", "december")

DEFAULT_WINDOW = (dt.datetime(2025, 1, 1, 0, 0, 0), dt.datetime(2026, 12, 31, 23, 59, 59))

_TIME = r"(?: [0-9]{1,2}:[0-9]{1,2}(?::[0-9]{1,2})?)?"
_NUMERIC = r"^[0-9]{1,4}([-/.])[0-9]{1,2}\1[0-9]{1,4}" + _TIME + "$"
_COMPACT = r"^[0-9]{8}" + _TIME + "$"
_NAMED_MONTH_FIRST = r"^[A-Za-z]+ [0-9]{1,2},? [0-9]{4}" + _TIME + "$"
_NAMED_DAY_FIRST = r"^[0-9]{1,2}([ -])[A-Za-z]+\1[0-9]{4}" + _TIME + "$"


def _int(c: Column) -> Column:
    return c.try_cast("int")


def _two_digit_year(yy: Column) -> Column:
    return F.when(yy >= 69, yy + 1900).otherwise(yy + 2000)


def _days_in_month(y: Column, m: Column) -> Column:
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    return (F.when(m == 2, F.when(leap, 29).otherwise(28))
            .when(m.isin(4, 6, 9, 11), 30).otherwise(31))


def _stamp(y: Column, m: Column, d: Column, h: Column, mi: Column, s: Column) -> Column:
    """A timestamp from parts, null unless it is a real calendar date and clock time.

    The calendar check is plain arithmetic, so impossible dates never reach the
    timestamp constructor (whose failure path is slow).
    """
    ok = ((y >= 1) & (y <= 9999) & (m >= 1) & (m <= 12) & (d >= 1) & (d <= _days_in_month(y, m))
          & (h >= 0) & (h <= 23) & (mi >= 0) & (mi <= 59) & (s >= 0) & (s <= 59))
    return F.when(ok, F.make_timestamp_ntz(y, m, d, h, mi, s))


_FAMILY_NUMERIC, _FAMILY_NAMED = 1, 2


def _stage_parts(df: DataFrame, t: str, prefix: str) -> DataFrame:
    """Split a trimmed text into generic date parts, one small projection.

    Numeric forms (``a sep b sep c`` and ``yyyyMMdd``) give ``p1, p2, p3`` with their
    lengths; named-month forms give year, month and day directly.
    """
    tc = F.col(t)
    numeric = tc.rlike(_NUMERIC)
    compact = tc.rlike(_COMPACT)
    named_mf = tc.rlike(_NAMED_MONTH_FIRST)
    named_df = tc.rlike(_NAMED_DAY_FIRST)
    p = F.split(tc, r"[-/.: ]")
    ct = F.split(tc, r"[ :]")
    nf = F.split(tc, r"[ ,:]+")
    nd = F.split(tc, r"[ :-]")
    abbr = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    full = F.array(*[F.lit(m) for m in MONTH_NAMES])
    nf_abbr = F.array_position(abbr, F.lower(F.get(nf, 0)))
    nf_full = F.array_position(full, F.lower(F.get(nf, 0)))
    comma = F.instr(tc, ",") > 0
    nf_month = (F.when(nf_abbr > 0, nf_abbr).when(comma & (nf_full > 0), nf_full)).cast("int")
    nd_month = F.array_position(abbr, F.lower(F.get(nd, 1)))
    nd_month = F.when(nd_month > 0, nd_month).cast("int")

    def pick(num, cmp, mf, dfirst):
        return (F.when(numeric, num).when(compact, cmp).when(named_mf, mf).when(named_df, dfirst))

    zero = F.lit(0)
    cols = {
        "fam": F.when(numeric | compact, F.lit(_FAMILY_NUMERIC)).when(named_mf | named_df, F.lit(_FAMILY_NAMED)),
        "p1": pick(_int(F.get(p, 0)), _int(F.substring(tc, 1, 4)), _int(F.get(nf, 2)), _int(F.get(nd, 2))),
        "p2": pick(_int(F.get(p, 1)), _int(F.substring(tc, 5, 2)), nf_month, nd_month),
        "p3": pick(_int(F.get(p, 2)), _int(F.substring(tc, 7, 2)), _int(F.get(nf, 1)), _int(F.get(nd, 0))),
        "l1": F.when(numeric, F.length(F.get(p, 0))).when(compact | named_mf | named_df, F.lit(4)),
        "l2": F.when(numeric, F.length(F.get(p, 1))).when(compact, F.lit(2)),
        "l3": F.when(numeric, F.length(F.get(p, 2))).when(compact, F.lit(2)),
        "h": F.coalesce(pick(_int(F.get(p, 3)), _int(F.get(ct, 1)), _int(F.get(nf, 3)), _int(F.get(nd, 3))), zero),
        "mi": F.coalesce(pick(_int(F.get(p, 4)), _int(F.get(ct, 2)), _int(F.get(nf, 4)), _int(F.get(nd, 4))), zero),
        "s": F.coalesce(pick(_int(F.get(p, 5)), _int(F.get(ct, 3)), _int(F.get(nf, 5)), _int(F.get(nd, 5))), zero),
        "clock": F.when(numeric, F.size(p)).otherwise(F.lit(0)),
        "shape": (F.when(tc.rlike(r"(?U)^[0-9]{2}-[0-9]{2}-[0-9]{2}(\s|$)"), F.lit("-"))
                  .when(tc.rlike(r"(?U)^[0-9]{2}/[0-9]{2}/[0-9]{2}(\s|$)"), F.lit("/"))
                  .when(tc.rlike(r"(?U)^[0-9]{2}\.[0-9]{2}\.[0-9]{2}(\s|$)"), F.lit("."))),
    }
    return df.withColumns({f"{prefix}{k}": v for k, v in cols.items()})


def _stage_readings(df: DataFrame, prefix: str, dayfirst: bool) -> DataFrame:
    """Up to three (year, month, day) readings per text, in preference order.

    Every reading is a permutation of the parts: ``A = (y1, p2, p3)``, its day-first
    swap ``A' = (y1, p3, p2)``, ``B = (y3, p1, p2)`` (month first) and
    ``C = (y3, p2, p1)`` (day first), where ``y1``/``y3`` widen two-digit years.
    """
    def c(name):
        return F.col(prefix + name)

    fam, l1, l2, l3 = c("fam"), c("l1"), c("l2"), c("l3")
    p1, p2, p3 = c("p1"), c("p2"), c("p3")
    num = fam == _FAMILY_NUMERIC
    named = fam == _FAMILY_NAMED
    year_first = num & (l1 == 4) & (l3 <= 2)
    year_last = num & (l1 <= 2) & ((l3 == 4) | (l3 == 2))
    y1 = F.when(l1 == 2, _two_digit_year(p1)).otherwise(p1)
    y3 = F.when(l3 == 2, _two_digit_year(p3)).otherwise(p3)
    a, a_swap, b, cc = (y1, p2, p3), (y1, p3, p2), (y3, p1, p2), (y3, p2, p1)
    none = (F.lit(None).cast("int"),) * 3

    if dayfirst:
        orders = [(year_last, (cc, b, none)), (year_first | named, (a, none, none))]
    else:
        two = num & (l1 == 2) & (l2 == 2) & (l3 == 2)
        shape, clock = c("shape"), c("clock")
        a_ok = two & (((shape == "-") & ((clock == 3) | (clock == 5)))
                      | (shape.isin("/", ".") & (clock == 3)))
        orders = [
            (a_ok & (shape == "."), (a, cc, b)),
            (a_ok, (a, b, cc)),
            (year_last, (b, cc, none)),
            (year_first, (a, a_swap, none)),
            (named, (a, none, none)),
        ]
    cols = {}
    for slot in range(3):
        for part, name in enumerate(("y", "m", "d")):
            expr = None
            for cond, readings in orders:
                v = readings[slot][part]
                expr = F.when(cond, v) if expr is None else expr.when(cond, v)
            cols[f"{prefix}{name}{slot}"] = expr
    return df.withColumns(cols)


def _read_dates(df: DataFrame, source: str | Column, prefix: str, dayfirst: bool) -> DataFrame:
    """Add the readings of a date text as ``<prefix>k0`` to ``k2``, in order of preference.

    Built as small projections (trim, parts, readings, timestamps) so each part is computed
    once per row and every stage stays inside generated code.
    """
    t = f"{prefix}t"
    staged = df.withColumn(t, strip(col_of(source)))
    staged = _stage_parts(staged, t, prefix)
    staged = _stage_readings(staged, prefix, dayfirst)

    def c(name):
        return F.col(prefix + name)

    return staged.withColumns({
        f"{prefix}k{i}": _stamp(c(f"y{i}"), c(f"m{i}"), c(f"d{i}"), c("h"), c("mi"), c("s")) for i in range(3)})


def _settled(staged: DataFrame, prefix: str, result: Column, out: str) -> DataFrame:
    """Only the given columns and ``out``.

    A one-element ``inline`` ends the staged projections: a later filter on the result
    cannot be substituted back through the stages into one huge expression.
    """
    keep = [F.col(x) for x in staged.columns if not x.startswith(prefix)]
    return staged.select(*keep, F.inline(F.array(F.struct(result.alias(out)))))


def _inside(stamp: Column, window: tuple[dt.datetime, dt.datetime]) -> Column:
    low, high = (F.lit(x.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz") for x in window)
    return stamp.between(low, high)


def with_resolved_date(df: DataFrame, source: str | Column, out: str, dayfirst: bool = False,
                       window: tuple[dt.datetime, dt.datetime] = DEFAULT_WINDOW,
                       keep_time: bool = False) -> DataFrame:
    """Add ``out``: the cleaner's reading (or, with ``dayfirst``, the loader's) of a date text.

    Rows are neither added nor removed.
    """
    prefix = f"_{out}_d_"
    staged = _read_dates(df, source, prefix, dayfirst)
    stamps = [F.col(f"{prefix}k{i}") for i in range(3)]
    preferred = [] if dayfirst else [F.when(_inside(stamp, window), stamp) for stamp in stamps]
    chosen = F.coalesce(*preferred, *stamps)
    return _settled(staged, prefix, chosen if keep_time else chosen.cast("date"), out)


def with_possible_dates(df: DataFrame, source: str | Column, out: str,
                        window: tuple[dt.datetime, dt.datetime] = DEFAULT_WINDOW) -> DataFrame:
    """Add ``out``: the different dates that the cleaner could read a text as, an array.

    The cleaner prefers dates inside ``window``; if there is one, others are not possible. A
    text that starts with a four-digit year is only read as year, month, day.
    """
    prefix = f"_{out}_d_"
    staged = _read_dates(df, source, prefix, dayfirst=False)
    first, *others = [F.col(f"{prefix}k{i}") for i in range(3)]
    stamps = F.array_compact(F.array(first, *[F.when(F.col(f"{prefix}l1") != 4, stamp) for stamp in others]))
    inside = F.filter(stamps, lambda stamp: _inside(stamp, window))
    dates = F.transform(F.when(F.size(inside) > 0, inside).otherwise(stamps), lambda stamp: stamp.cast("date"))
    return _settled(staged, prefix, F.array_distinct(dates), out)
