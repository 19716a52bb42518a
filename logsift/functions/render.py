"""Column expressions that write a structured event as one text log line."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LAYOUTS = ("full", "short", "compact")


def clock_time(ts: Column) -> Column:
    """``HH:mm:ss`` of a wall-clock time, whatever the session's zone."""
    return F.substring(ts.cast("string"), 12, 8)


def time_text(ts: Column, layout: str) -> Column:
    """The time part of a line, cut to milliseconds; the compact layout writes the unpadded second twice."""
    clock = clock_time(ts)
    millis = F.rpad(F.substring(ts.cast("string"), 21, 3), 3, "0")
    if layout != "compact":
        return F.concat(clock, F.lit("."), millis)
    second = F.substring(clock, 7, 2).cast("int").cast("string")
    return F.concat(
        F.substring(clock, 1, 2), F.substring(clock, 4, 2), F.lit(":"), second, F.lit(":"), second, F.lit("."), millis
    )


def _text(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def render_line(
    ts: Column,
    thread: Column,
    level: Column,
    logger: Column,
    message: Column,
    layout: str = "full",
) -> Column:
    """The event as a line of ``layout``; a NULL field is written as empty text.

    The level is left-justified to 5 characters and never cut; the logger is
    written whole and the message is copied as it is, line breaks included.
    """
    if layout not in LAYOUTS:
        raise ValueError(f"unknown layout {layout!r}; expected one of {sorted(LAYOUTS)}")
    parts = [
        _text(time_text(ts, layout)),
        F.lit(" ["),
        _text(thread),
        F.lit("] "),
        F.format_string("%-5s", _text(level)),
    ]
    if layout == "full":
        parts += [F.lit(" "), _text(logger)]
    parts += [F.lit(" - "), _text(message)]
    return F.concat(*parts)
