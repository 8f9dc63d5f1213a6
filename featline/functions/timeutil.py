"""Wall-clock time arithmetic on ``timestamp_ntz`` columns.

Lookback windows are calendar months that keep the time of day and clamp to the
end of a shorter month (2024-03-31 16:00 minus one month is 2024-02-29 16:00),
or whole days.  Interval arithmetic on ``timestamp_ntz`` does exactly that and
never consults the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
MICROS_PER_DAY = 86_400_000_000.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def minus_months(ts: Column | str, months: int | Column) -> Column:
    m = months if isinstance(months, Column) else F.lit(int(months))
    return _col(ts) - F.make_ym_interval(F.lit(0), m)


def minus_days(ts: Column | str, days: int) -> Column:
    return _col(ts) - F.make_dt_interval(F.lit(int(days)))


def month_start(ts: Column | str) -> Column:
    """First instant of the calendar month, as ``timestamp_ntz`` (no time zone involved)."""
    c = _col(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def day_start(ts: Column | str) -> Column:
    """Midnight of the same day, as ``timestamp_ntz`` (no time zone involved)."""
    return F.to_date(_col(ts)).cast("timestamp_ntz")


def month_index(ts: Column | str) -> Column:
    """Months since 1970-01 as an integer bucket id."""
    c = _col(ts)
    return (F.year(c) - 1970) * 12 + F.month(c) - 1


def month_at(index: Column | str) -> Column:
    """First instant of the month with this :func:`month_index`."""
    i = _col(index)
    return F.make_timestamp_ntz(
        (F.floor(i / 12) + 1970).cast("int"), (F.pmod(i, F.lit(12)) + 1).cast("int"), F.lit(1), F.lit(0), F.lit(0), F.lit(0)
    )


def day_index(ts: Column | str) -> Column:
    """Days since 1970-01-01 as an integer bucket id."""
    return F.datediff(F.to_date(_col(ts)), F.lit("1970-01-01").cast("date"))


def _tsdiff(start: Column | str, end: Column | str) -> Column:
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def epoch_days(ts: Column | str) -> Column:
    """Fractional days since 1970-01-01 00:00:00 wall-clock time."""
    return _tsdiff(F.expr(EPOCH), ts) / F.lit(MICROS_PER_DAY)


def epoch_micros(ts: Column | str) -> Column:
    """Whole microseconds since 1970-01-01 00:00:00 wall-clock time."""
    return _tsdiff(F.expr(EPOCH), ts)


def days_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in fractional days of 86,400 seconds."""
    return _tsdiff(start, end) / F.lit(MICROS_PER_DAY)
