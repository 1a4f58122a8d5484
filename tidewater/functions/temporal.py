"""Durations and calendar parts of zone-less timestamps.

Durations are wall-clock differences of ``TIMESTAMP_NTZ`` values, taken in
whole seconds after truncating both ends to the second, so a session time
zone or a daylight-saving jump never changes them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.functions.numeric import half_up


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def wall_clock_micros(c: Column | str) -> Column:
    """Microseconds from 1970-01-01 to a zone-less timestamp."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), _col(c).cast("timestamp_ntz"))


def epoch_seconds(c: Column | str) -> Column:
    """Whole seconds since 1970-01-01 of a zone-less timestamp (floored)."""
    return F.floor(wall_clock_micros(c) / F.lit(1_000_000))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``, each end truncated to its second first.

    Negative when ``end`` is earlier.  Independent of the session time zone.
    """
    return epoch_seconds(end) - epoch_seconds(start)


def minutes_between(start: Column | str, end: Column | str, places: int | None = 1) -> Column:
    """Minutes from ``start`` to ``end`` from whole seconds; rounded when ``places`` is set."""
    minutes = seconds_between(start, end) / F.lit(60.0)
    return minutes if places is None else half_up(minutes, places)


def epoch_to_wall_clock(c: Column | str) -> Column:
    """Epoch seconds as the UTC wall-clock time, zone-less (``TIMESTAMP_NTZ``)."""
    return F.timestamp_add("SECOND", _col(c), F.expr(_EPOCH_NTZ))


def micros_to_wall_clock(c: Column | str) -> Column:
    """The zone-less timestamp so many microseconds after 1970-01-01."""
    return F.timestamp_add("MICROSECOND", _col(c), F.expr(_EPOCH_NTZ))
