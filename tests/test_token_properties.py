"""Property test: the positional parser against a plain-Python statement of its rules.

Lines are generated from made-up pieces (times, bracketed threads with and
without spaces, levels of several spellings, words with Unicode, tabs and
runs of spaces), so every odd shape the rules talk about is exercised.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from logsift.operators.parsing import parse_log_tokens

KNOWN = ("DEBUG", "ERROR", "INFO", "WARN")

piece = st.one_of(
    st.sampled_from(["10:00:00.001", "1823:5:5.123", "00:00:00", "a.b.c", ""]),
    st.sampled_from(["[main]", "[pool 1]", "[]", "[a] b]"]),
    st.sampled_from(["INFO ", "WARN ", "ERROR", "DEBUG", "TRACE", "info", "INFO"]),
    st.sampled_from(["app.A", "-", "\tat x", "été", "订单", "\U0001F680"]),
    st.text(alphabet=st.sampled_from(list("ab -\t.é")), max_size=6),
)
line = st.lists(piece, max_size=9).map(" ".join)


def expected(text: str):
    tokens = text.rstrip(" ").split(" ")
    if len(tokens) < 3:
        return None, None, None, True
    time_key = tokens[0].split(".", 1)[0]
    level = tokens[2]
    index = 6 if level in ("INFO", "WARN") else 5 if level in ("ERROR", "DEBUG") else None
    msg = tokens[index] if index is not None and index < len(tokens) else None
    return time_key, level, msg, level in KNOWN and msg is None


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(line, min_size=1, max_size=60))
def test_positional_fields_follow_the_rules(spark, lines):
    rows = [(i, text) for i, text in enumerate(lines)]
    df = spark.createDataFrame(rows, "line_no BIGINT, line STRING")
    got = {r.line_no: (r.time_key, r.level, r.msg_token, r.is_malformed) for r in parse_log_tokens(df).collect()}
    for i, text in rows:
        assert got[i] == expected(text), repr(text)
