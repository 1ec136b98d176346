"""Time rules, independent of the session time zone.

Measurement times are ISO local date-times read as UTC. Calendar dates and
hours are computed from epoch microseconds, so a job gives the same answer
whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def parse_event_time_sql(ref: str) -> str:
    """SQL expression reading the first 19 characters of ``ref`` as
    ``yyyy-MM-ddTHH:mm:ss`` (24-hour clock) in UTC.

    Any suffix (``Z``, ``.123``) is ignored. Shorter text, unpadded fields and
    impossible dates such as 30 February give NULL.
    """
    return (f"try_to_timestamp(concat(substring({ref}, 1, 19), 'Z'), "
            f"\"yyyy-MM-dd'T'HH:mm:ssX\")")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def hour_start(ts: Column | str) -> Column:
    """Timestamp truncated to its UTC hour."""
    return F.timestamp_micros(
        F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_HOUR)) * F.lit(_MICROS_PER_HOUR))


def hour_of_day(ts: Column | str) -> Column:
    """UTC hour of day, 0-23."""
    return F.pmod(F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_HOUR)), F.lit(24)).cast("int")


def to_timestamp_utc(value: str | dt.datetime) -> dt.datetime:
    """Parse ``yyyy-MM-dd[ HH:mm:ss]`` (or take a datetime) as a UTC instant."""
    if isinstance(value, dt.datetime):
        moment = value
    else:
        moment = dt.datetime.fromisoformat(str(value).replace("T", " ").rstrip("Z"))
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    return moment.astimezone(dt.timezone.utc)


def recency_cutoff(as_of: str | dt.datetime | None = None) -> Column:
    """Midnight UTC at the start of the date three days before ``as_of``.

    Readings strictly after the cut-off count as recent, so the window is 72
    to 96 hours long. ``None`` means the current time of the query.
    """
    if as_of is None:
        today = utc_date(F.current_timestamp())
    else:
        today = F.lit(to_timestamp_utc(as_of).date())
    return F.timestamp_micros(
        F.unix_date(F.date_sub(today, 3)).cast("long") * F.lit(_MICROS_PER_DAY))
