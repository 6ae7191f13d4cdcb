"""Epoch-second conversions that never depend on the session time zone.

Dates and hours come from integer arithmetic on epoch seconds, so results are
UTC whatever ``spark.sql.session.timeZone`` says, and an epoch outside the
range a DATE can hold (for example a contact time sent in milliseconds) gives
null instead of an overflow error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# First and last second a DATE can hold: 0001-01-01 00:00:00 and
# 9999-12-31 23:59:59 UTC.
MIN_EPOCH = -62135596800
MAX_EPOCH = 253402300799

SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_in_range(epoch) -> Column:
    """True when the epoch second falls on a date between years 1 and 9999."""
    return _col(epoch).between(MIN_EPOCH, MAX_EPOCH)


def utc_date(epoch) -> Column:
    """UTC calendar date of an epoch second; null when null or out of range."""
    e = _col(epoch)
    return F.when(epoch_in_range(e), F.date_from_unix_date(F.floor(e / SECONDS_PER_DAY).cast("int")))


def utc_hour(epoch) -> Column:
    """UTC hour of day (0-23) of an epoch second; null when null or out of range."""
    e = _col(epoch)
    return F.when(epoch_in_range(e), F.floor(F.pmod(e, F.lit(SECONDS_PER_DAY)) / 3600).cast("int"))


def utc_text(epoch) -> Column:
    """The instant as ``yyyy-MM-dd HH:mm:ss`` text in UTC; null when out of range."""
    e = _col(epoch)
    sod = F.pmod(e, F.lit(SECONDS_PER_DAY))

    def two(x):
        return F.lpad(x.cast("string"), 2, "0")

    text = F.concat(
        utc_date(e).cast("string"), F.lit(" "),
        two(F.floor(sod / 3600)), F.lit(":"),
        two(F.floor(F.pmod(sod, F.lit(3600)) / 60)), F.lit(":"),
        two(F.pmod(sod, F.lit(60))),
    )
    return F.when(epoch_in_range(e), text)


def utc_timestamp(epoch) -> Column:
    """The epoch second as a TIMESTAMP instant; null when out of range."""
    e = _col(epoch)
    return F.when(epoch_in_range(e), F.timestamp_seconds(e))


def floor_to(epoch, seconds: int) -> Column:
    """Round an epoch second down to a multiple of ``seconds``."""
    e = _col(epoch)
    return e - F.pmod(e, F.lit(seconds))
