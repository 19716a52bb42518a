"""Encoder layouts of a log line and the column expressions that parse them.

Three layouts occur; the level is left-justified and padded to 5 characters:

* ``full``    ``HH:mm:ss.SSS [thread] LEVEL logger - message``
* ``short``   ``HH:mm:ss.SSS [thread] LEVEL - message``
* ``compact`` ``HHmm:s:s.SSS [thread] LEVEL - message`` (unpadded second, twice)

The time part only accepts valid clock values, so a line with an impossible time
does not fit. The thread is the text before the first ``] ``, the level and
logger are runs without spaces, and the message is the rest of the line, line
breaks included. So time, thread and level are the same in every layout that a
line fits, and a line can be read before its layout is known.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LAYOUTS = ("full", "short", "compact")

_HMS = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}"
# The compact layout writes the second twice; both copies must agree.
_COMPACT_TIME = r"(?:[01]\d|2[0-3])[0-5]\d:([1-5]?\d):\1\.\d{3}"
# What all layouts begin with: a time, a thread in brackets, a level and a space. The thread ends at the
# first "] " for good (?>...), so even a thread of many brackets is read in one pass.
LINE_HEAD = rf"(?s)^(?:{_HMS}|{_COMPACT_TIME}) \[(?>.*?\] )[^ ]+ "


def declared_layout(layout_pattern: Column) -> Column:
    """Layout named by a manifest's encoder pattern; NULL when the pattern is NULL."""
    return (
        F.when(layout_pattern.isNull(), F.lit(None).cast("string"))
        .when(layout_pattern.contains("%logger"), F.lit("full"))
        .when(layout_pattern.contains("HHmm:s:s"), F.lit("compact"))
        .otherwise(F.lit("short"))
    )


def time_key_from_text(time_text: Column, layout: Column) -> Column:
    """``HH:mm:ss`` zero-padded, from the time text of a parsed line."""
    compact_key = F.concat(
        F.substring(time_text, 1, 2),
        F.lit(":"),
        F.substring(time_text, 3, 2),
        F.lit(":"),
        F.lpad(F.split_part(time_text, F.lit(":"), F.lit(2)), 2, "0"),
    )
    return F.when(layout == "compact", compact_key).otherwise(F.substring(time_text, 1, 8))


def millis_of_day(time_key: Column, time_text: Column) -> Column:
    """Milliseconds since midnight from a normalized key and the line's time text."""
    millis = F.substring_index(time_text, ".", -1).cast("long")
    return second_of_day_unchecked(time_key) * 1000 + millis


def second_of_day_unchecked(time_key: Column) -> Column:
    """Second of day of a key already known to be a valid ``HH:mm:ss``."""
    hh = F.substring(time_key, 1, 2).cast("long")
    mm = F.substring(time_key, 4, 2).cast("long")
    ss = F.substring(time_key, 7, 2).cast("long")
    return hh * 3600 + mm * 60 + ss


def date_in_path(file_path: Column) -> Column:
    """The last ``yyyy-MM-dd`` date written in a file path, NULL if none or invalid."""
    text = F.regexp_extract(file_path, r".*(\d{4}-\d{2}-\d{2})", 1)
    return F.try_to_date(F.when(text != "", text), "yyyy-MM-dd")
