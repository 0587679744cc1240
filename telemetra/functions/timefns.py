"""Column expressions for reading times, weekdays and run stamps.

A reading carries its time as three parts: ``date``, ``hour`` and ``minute``.
All expressions here are built-in Spark functions so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Format of the run stamp that prefixes archive keys, e.g. 20240603T000000.
RUN_STAMP_FORMAT = "yyyyMMdd'T'HHmmss"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def reading_time(date="date", hour="hour", minute="minute") -> Column:
    """Zone-less timestamp ``date hour:minute:00``.

    Null when any part is null. An hour outside 0-23 or a minute outside 0-59
    raises instead of rolling into the next hour or day, whatever the ANSI
    setting of the session.
    """
    d, h, m = _col(date), _col(hour), _col(minute)
    ts = F.make_timestamp_ntz(
        F.year(d), F.month(d), F.dayofmonth(d), h.cast("int"), m.cast("int"), F.lit(0)
    )
    bad = F.raise_error(
        F.concat(
            F.lit("reading time part out of range: hour="),
            h.cast("string"),
            F.lit(", minute="),
            m.cast("string"),
        )
    ).cast("timestamp_ntz")
    return (
        F.when(d.isNull() | h.isNull() | m.isNull(), F.lit(None).cast("timestamp_ntz"))
        .when(h.between(0, 23) & m.between(0, 59), ts)
        .otherwise(bad)
    )


def reading_epoch_seconds(date="date", hour="hour", minute="minute") -> Column:
    """Seconds since 1970-01-01 00:00 of the reading time, read as UTC.

    Pure arithmetic on the parts, so the session time zone never shifts it.
    Null when any part is null; range checking is left to :func:`reading_time`.
    """
    d, h, m = _col(date), _col(hour), _col(minute)
    return F.unix_date(d).cast("long") * 86400 + h * 3600 + m * 60


def iso_weekday(date="date") -> Column:
    """ISO weekday as bigint: Monday 1 through Sunday 7; null for null."""
    return (F.weekday(_col(date)) + 1).cast("long")


def day_class(date="date") -> Column:
    """'weekday' for ISO weekdays 1-5, 'weekend' for 6-7, null for null."""
    wd = F.weekday(_col(date))
    return F.when(wd < 5, F.lit("weekday")).when(wd >= 5, F.lit("weekend"))


def day_class_of(run_date: _dt.date) -> str:
    """The same rule for one run date on the driver."""
    return "weekday" if run_date.isoweekday() <= 5 else "weekend"


def run_stamp(ts) -> Column:
    """A timestamp column rendered as ``yyyyMMdd'T'HHmmss`` in UTC.

    The instant is first turned into its UTC wall-clock time, so the stamp does
    not depend on the session time zone.
    """
    return F.date_format(F.convert_timezone(None, F.lit("UTC"), _col(ts)), RUN_STAMP_FORMAT)


def run_stamp_of(run_time: _dt.datetime | None) -> str | None:
    """The stamp of one run time, computed on the driver."""
    if run_time is None:
        return None
    return run_time.strftime("%Y%m%dT%H%M%S")


def archive_key(path, stamp) -> Column:
    """``stamp + '/' + path``, or the path alone when the stamp is null or empty.

    The path is used exactly as given: no escaping, trimming or extra slash.
    """
    p = _col(path)
    s = stamp if isinstance(stamp, Column) else F.lit(stamp).cast("string")
    return F.when(s.isNull() | (F.length(s) == 0), p).otherwise(F.concat(s, F.lit("/"), p))


def utc_instant(run_time: _dt.datetime) -> _dt.datetime:
    """A run time as an aware UTC datetime; a naive one is read as UTC."""
    if run_time.tzinfo is None:
        return run_time.replace(tzinfo=_dt.timezone.utc)
    return run_time.astimezone(_dt.timezone.utc)


def run_id_of(run_time: _dt.datetime) -> int:
    """The run's number: its UTC start time as ``yyyyMMddHHmmss``."""
    return int(utc_instant(run_time).strftime("%Y%m%d%H%M%S"))
