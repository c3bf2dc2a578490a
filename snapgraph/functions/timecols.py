"""UTC calendar parts of timestamps, independent of the session time zone.

Spark formats and truncates timestamps in the session time zone.  Every rule of
this project is stated in UTC, so these helpers work on epoch seconds instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURS_PER_YEAR = 8766  # 365.25 days * 24 hours, used to annualise hourly returns


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts: Column | str) -> Column:
    return F.unix_seconds(_col(ts))


def utc_hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour holding ``ts``, as a timestamp."""
    s = epoch_seconds(ts)
    return F.timestamp_seconds(s - F.pmod(s, F.lit(3600)))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar day of ``ts`` as a date."""
    return F.date_from_unix_date(F.floor(epoch_seconds(ts) / F.lit(86400)).cast("int"))


def utc_year(ts: Column | str) -> Column:
    return F.year(utc_day(ts))


def utc_hour_of_day(ts: Column | str) -> Column:
    return F.pmod(F.floor(epoch_seconds(ts) / F.lit(3600)), F.lit(24)).cast("int")


def utc_hour_text(ts: Column | str) -> Column:
    """``YYYY-MM-DD-HH`` in UTC, the hourly snapshot key."""
    return F.concat(
        utc_day(ts).cast("string"), F.lit("-"), F.lpad(utc_hour_of_day(ts).cast("string"), 2, "0")
    )


def utc_year_text(ts: Column | str) -> Column:
    """``YYYY`` in UTC, the yearly snapshot key."""
    return utc_year(ts).cast("string")


def hour_text_to_timestamp(text: Column | str) -> Column:
    """Start of the UTC hour named by ``YYYY-MM-DD-HH``."""
    t = _col(text)
    day = F.to_date(F.substring(t, 1, 10), "yyyy-MM-dd")
    hour = F.substring(t, 12, 2).cast("int")
    return F.timestamp_seconds(
        F.unix_date(day).cast("long") * F.lit(86400) + hour.cast("long") * F.lit(3600)
    )
