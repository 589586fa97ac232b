"""Dates written as text in the layouts the sources use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lastro.functions.bind import let


def _ymd(y: Column, m: Column, d: Column) -> Column:
    """The date y-m-d, or NULL when no such day exists (30 February).

    Validity is checked with arithmetic (month length from ``last_day``)
    before ``make_date`` runs, so no text is formatted or parsed.
    """
    ok = y.between(1, 9999) & m.between(1, 12) & (d >= 1)
    month_start = F.when(ok, F.make_date(y, m, F.lit(1)))
    fits = ok & (d <= F.dayofmonth(F.last_day(month_start)))
    return F.when(fits, F.make_date(y, m, d))


def _ymd_of(ints: Column, y: int, m: int, d: int) -> Column:
    """The date from an array of three integers (positions given)."""
    return let(ints, lambda a: F.when(a.isNotNull(), _ymd(a[y], a[m], a[d])))


THREE_INTEGERS = r"^ *[0-9]{1,9} *- *[0-9]{1,9} *- *[0-9]{1,9} *$"


def date_text(c: Column) -> Column:
    """The part before the first ``T`` (a date with its time cut off)."""
    return F.substring_index(c, "T", 1)


def parse_year_day_month(c: Column) -> Column:
    """Read ``Y-D-M`` integers (no padding needed) as a date.

    ``2022-5-3`` is 5 March 2022; ISO ``2022-03-25`` does not read, because
    25 is no month.  Anything but three integer parts gives NULL.
    """
    ints = F.when(c.rlike(THREE_INTEGERS), F.transform(F.split(c, "-"), lambda p: F.trim(p).try_cast("int")))
    return _ymd_of(ints, 0, 2, 1)


def parse_iso_date(c: Column) -> Column:
    """Strict ``yyyy-MM-dd``; invalid days (``2021-02-30``) give NULL."""
    ints = F.when(
        c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
        F.array(F.substring(c, 1, 4).try_cast("int"), F.substring(c, 6, 2).try_cast("int"), F.substring(c, 9, 2).try_cast("int")),
    )
    return _ymd_of(ints, 0, 1, 2)


def parse_slip_date(c: Column) -> Column:
    """Slip due dates: ``d/M/yyyy`` with one- or two-digit day and month,
    or ISO ``yyyy-MM-dd``.  Impossible dates give NULL."""
    dmy = F.when(
        c.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"),
        F.transform(F.split(c, "/"), lambda p: p.try_cast("int")),
    )
    return F.coalesce(_ymd_of(dmy, 2, 1, 0), parse_iso_date(c))


def utc_micros(ts_ntz: Column) -> Column:
    """A zone-less timestamp read as UTC, in epoch microseconds.  Does not
    depend on the session time zone."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts_ntz)


def utc_epoch_millis(ts_ntz: Column) -> Column:
    """A zone-less timestamp read as UTC, in epoch milliseconds; the
    sub-millisecond part is dropped (rounded toward minus infinity)."""
    return F.floor(utc_micros(ts_ntz) / F.lit(1000)).cast("bigint")
