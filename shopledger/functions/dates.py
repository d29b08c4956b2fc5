"""Date parsing and calendar bucketing as native column expressions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_first_date(c: Column) -> Column:
    """Strict ``dd-MM-yyyy`` date; anything else, impossible days included, is null."""
    s = F.trim(c)
    return F.when(s.rlike(r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$"), F.try_to_date(s, "dd-MM-yyyy"))


def workbook_date(c: Column) -> Column:
    """A date typed as text in a workbook: ``dd-MM-yyyy`` or ``yyyy-MM-dd`` with an optional time."""
    s = F.trim(c)
    iso = F.regexp_extract(s, r"^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T][0-9:.]+)?$", 1)
    return F.coalesce(
        day_first_date(s),
        F.when(iso != "", F.try_to_date(iso, "yyyy-MM-dd")),
    )


def month_label(c: Column) -> Column:
    """``yyyy-MM`` label of a date."""
    return F.date_format(c, "yyyy-MM")


def period_start(c: Column, view: str = "monthly") -> Column:
    """First day of the period holding a date: month, Monday-based week or the day."""
    if view == "monthly":
        return F.trunc(c, "month")
    if view == "weekly":
        return F.trunc(c, "week")
    return F.to_date(c)


def day_name(c: Column) -> Column:
    """Short English weekday name, ``Mon`` to ``Sun``."""
    return F.date_format(c, "EEE")


def bucket_periods(df, col: str, view: str = "monthly"):
    """Add ``period`` (month start, Monday week start or the day itself), ``month_label`` and ``day_name``."""
    c = F.col(col)
    return (
        df.withColumn("period", period_start(c, view))
        .withColumn("month_label", month_label(c))
        .withColumn("day_name", day_name(c))
    )


def in_range(c: Column, start: _dt.date | None, end: _dt.date | None) -> Column:
    """Inclusive date bounds, either optional; a null date is outside any bound."""
    cond = c.isNotNull()
    if start is not None:
        cond = cond & (c >= F.lit(start))
    if end is not None:
        cond = cond & (c <= F.lit(end))
    return cond


def in_months(c: Column, start_month: str | None, end_month: str | None) -> Column:
    """Inclusive ``yyyy-MM`` bounds written as date comparisons so they push down to the scan."""
    cond = c.isNotNull()
    if start_month:
        cond = cond & (c >= F.lit(_dt.date.fromisoformat(start_month + "-01")))
    if end_month:
        first = _dt.date.fromisoformat(end_month + "-01")
        nxt = _dt.date(first.year + (first.month == 12), first.month % 12 + 1, 1)
        cond = cond & (c < F.lit(nxt))
    return cond


def relative_start(preset: str, as_of: _dt.date) -> _dt.date:
    """Start date of a relative reporting period, seen from ``as_of``.

    ``3m``, ``6m``, ``12m``: that many months back; ``year``: the first of the
    month 365 days ago; ``last_month``: the first of last month; ``ledger``: the
    first of this month from day 9 on, else the first of last month.
    """

    def months_back(d: _dt.date, n: int) -> _dt.date:
        y, m = divmod(d.year * 12 + d.month - 1 - n, 12)
        m += 1
        last = (_dt.date(y + (m == 12), m % 12 + 1, 1) - _dt.timedelta(days=1)).day
        return _dt.date(y, m, min(d.day, last))

    first = as_of.replace(day=1)
    if preset in ("3m", "6m", "12m"):
        return months_back(as_of, int(preset[:-1]))
    if preset == "year":
        return (as_of - _dt.timedelta(days=365)).replace(day=1)
    if preset == "last_month":
        return months_back(first, 1)
    if preset == "ledger":
        return first if as_of.day > 8 else months_back(first, 1)
    raise ValueError(f"unknown period preset {preset!r}")


def filter_date_range(df, col: str, start: _dt.date | None = None, end: _dt.date | None = None, transaction_type: str | None = None):
    """Rows whose ``col`` lies in the inclusive bounds (either optional), optionally of one bank row type."""
    out = df.filter(in_range(F.col(col), start, end))
    return out.filter(F.col("transaction_type") == transaction_type) if transaction_type else out


def filter_month_range(df, col: str, start_month: str | None = None, end_month: str | None = None):
    """Rows whose ``col`` falls in the inclusive ``yyyy-MM`` bounds, written as date comparisons that push down."""
    return df.filter(in_months(F.col(col), start_month, end_month))


def filter_relative_period(df, col: str, preset: str, as_of: _dt.date):
    """Rows on or after the start of a relative period (see ``relative_start``) seen from ``as_of``."""
    return df.filter(F.col(col) >= F.lit(relative_start(preset, as_of)))
