"""Time-zone-free parsing and arithmetic on wall-clock trip times.

Trip times are local wall-clock readings of the meter. They are parsed to
``timestamp_ntz`` so that no session time zone or daylight-saving rule shifts them,
and durations are taken by subtracting the two readings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only accepted text form of a trip time: yyyy-MM-dd HH:mm:ss, zero padded, nothing after it.
WALLCLOCK_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_wallclock(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text to ``timestamp_ntz``; NULL when it is not one.

    The shape guard rejects a ``T`` separator, fractional seconds, unpadded fields and
    other layouts that a plain cast would accept; ``try_cast`` then rejects dates that do
    not exist (30 February) and hour 24, returning NULL under ANSI mode as well.
    """
    c = _col(text)
    return F.when(c.rlike(WALLCLOCK_SHAPE), c.try_cast("timestamp_ntz"))


def duration_seconds(start: Column | str, end: Column | str) -> Column:
    """Whole wall-clock seconds from ``start`` to ``end``; negative when end is earlier."""
    return (_col(end) - _col(start)).cast("long")


def duration_hours(start: Column | str, end: Column | str) -> Column:
    """Wall-clock duration in hours, from whole seconds."""
    return duration_seconds(start, end) / F.lit(3600.0)


def pickup_date(ts: Column | str = "pickup_ts") -> Column:
    """Calendar date of a wall-clock time."""
    return F.to_date(_col(ts))


def year_month_text(ts: Column | str = "pickup_ts") -> Column:
    """Year and month of a wall-clock time as ``yyyy-MM`` text."""
    return F.date_format(_col(ts), "yyyy-MM")


def text_prefix_range(text: Column | str, start: str, end: str) -> Column:
    """Cheap prefilter on raw time text for a pickup date range (both ends inclusive).

    A valid trip time has the form ``yyyy-MM-dd HH:mm:ss``, so its date lies in
    ``[start, end]`` only if the text sorts between ``start`` and ``end`` followed by
    ``~`` (after every digit and space). Invalid texts that pass are dropped by the
    exact check later; no valid time in range is lost. Being a plain string
    comparison on a scanned column, it reaches the Parquet reader as a pushed filter
    and lets row groups outside the range be skipped.
    """
    c = _col(text)
    return (c >= F.lit(start)) & (c <= F.lit(end + "~"))


_EPOCH = "1970-01-01 00:00:00"


def wallclock_instant(ts: Column | str) -> Column:
    """A ``timestamp`` instant whose UTC reading equals the wall-clock ``timestamp_ntz``.

    Event-time operators (watermarks) need ``timestamp``; going through UTC seconds
    keeps the wall-clock reading whatever the session time zone, so windows on the
    instant fall on wall-clock boundaries. Whole seconds are kept.
    """
    return F.timestamp_seconds(duration_seconds(F.lit(_EPOCH).cast("timestamp_ntz"), _col(ts)))


def wallclock_from_instant(instant: Column | str) -> Column:
    """Inverse of ``wallclock_instant``: the ``timestamp_ntz`` with the instant's UTC reading."""
    return F.lit(_EPOCH).cast("timestamp_ntz") + F.make_dt_interval(secs=F.unix_seconds(_col(instant)))
