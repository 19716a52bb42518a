"""Positional tokens of a log line, read the way the report jobs read them.

A line is cut at every single space after trailing spaces are removed, and
empty tokens are kept, so the padding after a four-letter level leaves an
empty token::

    index  0             1       2      3      4      5    6
           10:00:00.001  [main]  INFO   ""     app.A  -    abc
           10:00:04.000  [main]  ERROR  app.A  -      e1

Only tokens 0 to 6 are ever read, so the split is capped at eight pieces:
tokens 0..6 stay exact and a long JSON payload is not cut into thousands of
array elements.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four levels the reports count, in byte order.
KNOWN_LEVELS = ("DEBUG", "ERROR", "INFO", "WARN")

# Levels whose message token sits at index 6 (four letters, one padding space)
# and at index 5 (five letters).
LEVELS_AT_6 = ("INFO", "WARN")
LEVELS_AT_5 = ("ERROR", "DEBUG")


def line_tokens(line: Column | str) -> Column:
    """Tokens 0..6 of the line exactly; index 7, if present, holds the rest."""
    return F.split(F.rtrim(F.col(line) if isinstance(line, str) else line), " ", 8)


def time_key_of(tokens: Column) -> Column:
    """Token 0 up to its first dot; NULL when the line has fewer than 3 tokens."""
    return F.when(F.size(tokens) >= 3, F.substring_index(F.get(tokens, 0), ".", 1))


def level_of(tokens: Column) -> Column:
    """Token 2 as it is; NULL when the line has fewer than 3 tokens."""
    return F.get(tokens, 2)


def msg_token_of(tokens: Column, level: Column) -> Column:
    """Token 6 for INFO and WARN, token 5 for ERROR and DEBUG, else NULL."""
    return (
        F.when(level.isin(*LEVELS_AT_6), F.get(tokens, 6))
        .when(level.isin(*LEVELS_AT_5), F.get(tokens, 5))
    )


def is_malformed_of(level: Column, msg_token: Column) -> Column:
    """No level token, or a known level without a message token."""
    return level.isNull() | (level.isin(*KNOWN_LEVELS) & msg_token.isNull())
