"""Lines to tables and back: positional parse, layout parse and rendering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.functions import layout as L
from logsift.functions import tokens as T
from logsift.functions.render import render_line


def parse_log_tokens(lines: DataFrame, strict: bool = False, line_col: str = "line") -> DataFrame:
    """Add ``time_key, level, msg_token, is_malformed`` read by token position.

    Every input row is kept and other columns pass through. A line with fewer
    than 3 tokens has NULL ``time_key`` and ``level``; a thread name with a
    space shifts all later tokens, as in the report jobs. With ``strict`` the
    job fails on the first malformed line it reads instead of flagging it.
    """
    tokens = T.line_tokens(F.col(line_col))
    staged = lines.withColumn("_tokens", tokens)
    t = F.col("_tokens")
    level = T.level_of(t)
    msg_token = T.msg_token_of(t, level)
    malformed = T.is_malformed_of(level, msg_token)
    if strict:
        # The check sits inside ``level``, which every report reads, so it
        # cannot be pruned away as an unused column.
        level = F.when(
            malformed,
            F.raise_error(F.concat(F.lit("malformed log line: "), F.col(line_col))),
        ).otherwise(level)
    return staged.select(
        *[c for c in lines.columns],
        T.time_key_of(t).alias("time_key"),
        level.alias("level"),
        msg_token.alias("msg_token"),
        malformed.alias("is_malformed"),
    )


def with_line_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Read each line without knowing its layout.

    Adds ``fits_full, fits_short, fits_compact`` (which layouts the line fits),
    ``time_text, thread, level`` and ``_rest`` (what follows the level), NULL
    where the line fits none.
    """
    def after(text: str, part: str, separator: int) -> Column:
        return F.substr(text, F.length(part) + separator + 1)

    staged = (
        lines.withColumn("_line", F.when(F.col(line_col).rlike(L.LINE_HEAD), F.col(line_col)))
        .withColumn("time_text", F.substring_index("_line", " ", 1))
        .withColumn("_line", after("_line", "time_text", len(" [")))
        .withColumn("thread", F.substring_index("_line", "] ", 1))
        .withColumn("_line", after("_line", "thread", len("] ")))
        .withColumn("level", F.substring_index("_line", " ", 1))
        .withColumn("_rest", F.ltrim(after("_line", "level", 0)))
    )
    compact = F.substring("time_text", 5, 1) == ":"
    without_logger = F.startswith("_rest", F.lit("- "))
    flags = {
        "fits_full": ~compact & F.col("_rest").rlike("^[^ ]+ - "),
        "fits_short": ~compact & without_logger,
        "fits_compact": compact & without_logger,
    }
    return staged.drop("_line").withColumns({name: F.coalesce(flag, F.lit(False)) for name, flag in flags.items()})


def parse_log_layout(
    lines: DataFrame,
    manifest: DataFrame | None = None,
    layout: str | None = None,
    line_col: str = "line",
    strict: bool = False,
) -> DataFrame:
    """Parse each line by its file's layout into every field.

    The layout is ``layout`` when given (a layout name, or the name of a
    column holding one per row), else the one the manifest declares,
    else ``full`` when the line fits it and ``short`` otherwise. Adds
    ``log_date, layout, time_text, time_key, thread, level, logger, message,
    msg_token, is_malformed``; a line that does not fit, or has an invalid
    time, is malformed with NULL fields. With ``strict`` the job fails on the
    first malformed line it reads instead.

    Lines are read before the manifest is joined, so a job that uses only some
    fields carries only these to the join, not the text of the line.
    """
    columns = [F.col(f"`{name}`") for name in lines.columns if name != "layout"]
    read = with_line_fields(lines, line_col)
    guessed = F.when(F.col("fits_full"), "full").otherwise("short")
    if layout is not None and layout in lines.columns:
        # A per-row layout already chosen by the caller.
        columns = [F.col(f"`{name}`") for name in lines.columns if name != layout]
        staged = read.withColumn("layout", F.col(layout))
    elif layout is not None:
        if layout not in L.LAYOUTS:
            raise ValueError(f"unknown layout {layout!r}; expected one of {L.LAYOUTS}")
        staged = read.withColumn("layout", F.lit(layout))
    elif manifest is not None:
        declared = manifest.select("file_path", L.declared_layout(F.col("layout_pattern")).alias("_declared"))
        staged = read.join(declared, "file_path", "left").withColumn("layout", F.coalesce("_declared", guessed))
    else:
        staged = read.withColumn("layout", guessed)

    fits = F.lit(False)
    for name in L.LAYOUTS:
        fits = F.when(F.col("layout") == name, F.col(f"fits_{name}")).otherwise(fits)
    malformed = ~fits
    if strict:
        malformed = F.when(
            malformed, F.raise_error(F.concat(F.lit("line does not fit its layout: "), F.col(line_col)))
        ).otherwise(F.lit(False))
    ok = ~F.col("is_malformed")
    named = ok & (F.col("layout") == "full")
    logger = F.substring_index("_rest", " ", 1)
    message = F.when(named, F.substr("_rest", F.length(logger) + len(" - ") + 1)).when(ok, F.substr("_rest", F.lit(len("- ") + 1)))
    return staged.withColumn("is_malformed", malformed).select(
        *columns,
        "layout",
        "is_malformed",
        *[F.when(ok, F.col(name)).alias(name) for name in ("time_text", "thread", "level")],
        F.when(named, logger).alias("logger"),
        message.alias("message"),
        L.date_in_path(F.col("file_path")).alias("log_date")
        if "file_path" in lines.columns
        else F.lit(None).cast("date").alias("log_date"),
        F.when(ok, L.time_key_from_text(F.col("time_text"), F.col("layout"))).alias("time_key"),
        F.substring_index(message, " ", 1).alias("msg_token"),
    )


PARSED_LAYOUT_COLUMNS = (
    "file_path",
    "line_no",
    "log_date",
    "layout",
    "time_key",
    "thread",
    "level",
    "logger",
    "message",
    "msg_token",
    "is_malformed",
)


def render_log_lines(records: DataFrame, layout: str = "full", out_col: str = "line") -> DataFrame:
    """Add the event rendered as a text line of ``layout`` in ``out_col``."""
    return records.withColumn(out_col, render_column(layout))


def render_column(layout: str = "full") -> Column:
    return render_line(
        F.col("ts"), F.col("thread"), F.col("level"), F.col("logger"), F.col("message"), layout
    )
