"""Column expressions shared by the operators; all are built-in Spark functions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: str | dt.date) -> Column:
    """A date literal from ``yyyy-MM-dd`` text or a ``date``."""
    if isinstance(value, dt.date):
        return F.lit(value)
    return F.to_date(F.lit(value))


def empty_as_null(c: str | Column) -> Column:
    """Text '' becomes SQL NULL; other values pass unchanged."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c == F.lit(""), F.lit(None)).otherwise(c)


def year_month(date_col: str | Column) -> Column:
    """Month key ``year * 100 + month`` as an int, e.g. 201906."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return (F.year(d) * 100 + F.month(d)).cast("int")


def month_before(run_date: str | dt.date) -> tuple[dt.date, dt.date]:
    """First and last day of the calendar month before ``run_date``."""
    d = run_date if isinstance(run_date, dt.date) else dt.date.fromisoformat(run_date)
    last = d.replace(day=1) - dt.timedelta(days=1)
    return last.replace(day=1), last


def key_text(*cols: str) -> Column:
    """Key parts joined as text with '|'; dates render as yyyy-MM-dd."""
    return F.concat_ws("|", *[F.col(c).cast("string") for c in cols])


def text_length(c: str | Column) -> Column:
    """Length in Unicode characters after removing trailing spaces."""
    c = F.col(c) if isinstance(c, str) else c
    return F.length(F.rtrim(c))


def parse_iso_date(c: str | Column) -> Column:
    """``yyyy-MM-dd`` text to a date; '' or unreadable text gives NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.try_to_date(c, "yyyy-MM-dd")


def matches(c: str | Column, pattern: str, like: bool = True) -> Column:
    """Case-sensitive SQL LIKE when ``like``, otherwise exact equality."""
    c = F.col(c) if isinstance(c, str) else c
    return c.like(pattern) if like else c == F.lit(pattern)
