"""Time-of-day keys and tumbling buckets anchored at midnight."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

_VALID_KEY = r"^(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d$"


def second_of_day(time_key: Column) -> Column:
    """Second of day of an ``HH:mm:ss`` key; NULL when the key is not a valid time."""
    hh = F.substring(time_key, 1, 2).cast("long")
    mm = F.substring(time_key, 4, 2).cast("long")
    ss = F.substring(time_key, 7, 2).cast("long")
    return F.when(time_key.rlike(_VALID_KEY), hh * 3600 + mm * 60 + ss)


def padded_key(time_key: Column) -> Column:
    """``HH:mm:ss`` of a key that is one already, or that reads ``HHmm:s:s`` with equal unpadded seconds; else NULL."""
    seconds = F.lpad(F.split_part(time_key, F.lit(":"), F.lit(2)), 2, "0")
    padded = F.concat_ws(":", F.substring(time_key, 1, 2), F.substring(time_key, 3, 2), seconds)
    compact = time_key.rlike(r"^(?:[01]\d|2[0-3])[0-5]\d:([1-5]?\d):\1$")
    return F.when(time_key.rlike(_VALID_KEY), time_key).when(compact, padded)


def format_second_of_day(seconds: Column) -> Column:
    """``HH:mm:ss`` of a second of day; NULL stays NULL."""
    text = F.format_string(
        "%02d:%02d:%02d",
        (seconds / 3600).cast("long"),
        ((seconds / 60).cast("long") % 60),
        seconds % 60,
    )
    return F.when(seconds.isNotNull(), text)


def bucket_start(time_key: Column, seconds: int) -> Column:
    """Start of the ``seconds``-wide bucket holding ``time_key``, as ``HH:mm:ss``.

    Buckets are half-open and counted from midnight, so a width that does not
    divide a day leaves a short last bucket. Width 1 returns the key itself.
    """
    if seconds is None or int(seconds) < 1:
        raise ValueError(f"bucket width must be a positive number of seconds, got {seconds!r}")
    seconds = int(seconds)
    if seconds == 1:
        return time_key
    s = second_of_day(time_key)
    return format_second_of_day(s - s % seconds)
