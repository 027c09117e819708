"""The text maps against a plain per-text Python reading of the same rules, on real tables."""

import datetime as dt
import os
import re

import pytest

from saleslake import jobs

ABBR = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
FULL = ["january", "february", "march", "april", "may", "june", "july", "august", "september",
        "october", "november", "december"]
FREE_FORM = ["yyyy-M-d", "yyyy/M/d", "yyyy.M.d", "yyyyMMdd", "M/d/yyyy", "M-d-yyyy", "M.d.yyyy",
             "M/d/yy", "M-d-yy", "M.d.yy", "MMM d yyyy", "MMM d, yyyy", "MMMM d, yyyy", "d MMM yyyy",
             "d-MMM-yyyy"]
TOKENS = [("yyyy", r"(?P<y>\d{4})"), ("yy", r"(?P<yy>\d{2})"), ("MMMM", r"(?P<full>[A-Za-z]+)"),
          ("MMM", r"(?P<abbr>[A-Za-z]+)"), ("MM", r"(?P<m>\d{2})"), ("M", r"(?P<m>\d{1,2})"),
          ("dd", r"(?P<d>\d{2})"), ("d", r"(?P<d>\d{1,2})"), ("HH", r"(?P<H>\d{1,2})"),
          ("mm", r"(?P<mi>\d{1,2})")]
TIME = r"(?: (?P<H>\d{1,2}):(?P<mi>\d{1,2})(?::(?P<s>\d{1,2}))?)?"
WINDOW = (dt.datetime(2025, 1, 1), dt.datetime(2026, 12, 31, 23, 59, 59))


def _regex(pattern, with_time):
    out, i = "", 0
    while i < len(pattern):
        for tok, rx in TOKENS:
            if pattern.startswith(tok, i):
                out += rx
                i += len(tok)
                break
        else:
            out += re.escape(pattern[i])
            i += 1
    return "^" + out + (TIME if with_time else "") + "$"


def _swap(pattern):
    """The day-first reading of a numeric pattern."""
    return pattern.replace("M", "\0").replace("d", "M").replace("\0", "d") if "MMM" not in pattern else pattern


def _read(text, pattern, with_time=True):
    m = re.match(_regex(pattern, with_time), text)
    if not m:
        return None
    g = m.groupdict()
    try:
        year = int(g["y"]) if g.get("y") else None
        if g.get("yy"):
            yy = int(g["yy"])
            year = 1900 + yy if yy >= 69 else 2000 + yy
        if g.get("abbr"):
            month = ABBR.index(g["abbr"].lower()) + 1
        elif g.get("full"):
            month = FULL.index(g["full"].lower()) + 1
        else:
            month = int(g["m"])
        return dt.datetime(year, month, int(g["d"]), int(g.get("H") or 0), int(g.get("mi") or 0),
                           int(g.get("s") or 0))
    except (ValueError, TypeError):
        return None


def cleaner_date(raw):
    t = raw.strip(" \t\n\x0b\x0c\r\x85\xa0          "
                  "      　")
    cands = []
    if re.match(r"^\d{2}-\d{2}-\d{2}(\s|$)", t):
        cands += [_read(t, "yy-MM-dd HH:mm", False), _read(t, "yy-MM-dd", False)]
    if re.match(r"^\d{2}/\d{2}/\d{2}(\s|$)", t):
        cands += [_read(t, p, False) for p in ("yy/MM/dd", "MM/dd/yy", "dd/MM/yy")]
    if re.match(r"^\d{2}\.\d{2}\.\d{2}(\s|$)", t):
        cands += [_read(t, p, False) for p in ("yy.MM.dd", "dd.MM.yy", "MM.dd.yy")]
    cands += [_read(t, p) for p in FREE_FORM] + [_read(t, _swap(p)) for p in FREE_FORM]
    cands = [c for c in cands if c is not None]
    inside = [c for c in cands if WINDOW[0] <= c <= WINDOW[1]]
    pick = inside[0] if inside else (cands[0] if cands else None)
    return pick.date() if pick else None


def loader_date(raw):
    t = raw.strip(" \t\n\x0b\x0c\r\xa0　")
    first = [p if p.startswith("yyyy") else _swap(p) for p in FREE_FORM]
    for c in [_read(t, p) for p in first] + [_read(t, p) for p in FREE_FORM]:
        if c is not None:
            return c.date()
    return None


@pytest.mark.parametrize("job,reader", [("date_text_map", cleaner_date), ("dayfirst_date_map", loader_date)])
def test_date_maps_match_plain_reading(spark, data_dir, job, reader):
    rows = getattr(jobs, job)(spark, os.path.join(data_dir, "sf0.01")).collect()
    assert rows
    wrong = [(r["date_text"], r["resolved_date"], reader(r["date_text"])) for r in rows
             if r["resolved_date"] != reader(r["date_text"])]
    assert wrong == []


def _first_number(text, drop):
    t = text.strip()
    for ch in drop:
        t = t.replace(ch, "")
    m = re.search(r"-?[0-9]+(?:\.[0-9]+)?", t)
    return float(m.group(0)) if m else None


def test_amount_map_matches_plain_reading(spark, data_dir):
    rows = jobs.amount_text_map(spark, os.path.join(data_dir, "sf0.01")).collect()
    for r in rows:
        if r["column_name"] == "Price":
            want = _first_number(r["amount_text"], ",₦")
        else:
            n = _first_number(r["amount_text"], ",")
            want = None if n is None or n <= 0 else float(round(n))
        assert r["parsed"] == want, r


def test_region_map_matches_plain_reading(spark, data_dir):
    rows = jobs.region_spelling_map(spark, os.path.join(data_dir, "sf0.01")).collect()
    for r in rows:
        t = r["region_text"].strip().title()
        assert r["region"] == (t if t in ("North", "South", "East", "West") else None), r
