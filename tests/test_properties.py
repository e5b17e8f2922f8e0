"""Property tests on generated inputs, each against a brute-force Python version."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.functions.datetime import parse_us_timestamp, week_start
from quarry.operators.ranking import rank_global
from quarry.plans import forecast, mail

FAST = settings(max_examples=12, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])

# Text over an alphabet that includes Unicode and ASCII separators.
TEXT = st.text(alphabet=st.sampled_from(list("aA,é \t\n\x0b\x1c\x1f  　x")), max_size=40)


@FAST
@given(st.lists(TEXT, min_size=1, max_size=6))
def test_word_count_equals_str_split(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "content string")
    got = {r.word: r["count"] for r in mail.word_count(df).collect()}
    want: dict[str, int] = {}
    for t in texts:
        for w in t.split():
            want[w] = want.get(w, 0) + 1
    assert got == want


STAMP = st.builds(
    lambda m, d, y, h, mi, s, ap: f"{m:02d}/{d:02d}/{y:04d} {h:02d}:{mi:02d}:{s:02d} {ap}",
    st.integers(0, 13), st.integers(0, 32), st.integers(1999, 2025), st.integers(0, 13),
    st.integers(0, 60), st.integers(0, 60), st.sampled_from(["AM", "PM"]))


@FAST
@given(st.lists(STAMP, min_size=1, max_size=10))
def test_timestamp_parse_equals_strptime(spark, stamps):
    got = [r[0] for r in spark.createDataFrame([(s,) for s in stamps], "s string")
           .select(parse_us_timestamp("s")).collect()]
    want = []
    for s in stamps:
        try:
            want.append(dt.datetime.strptime(s, "%m/%d/%Y %I:%M:%S %p"))
        except ValueError:
            want.append(None)
    assert got == want


@FAST
@given(st.lists(st.tuples(st.integers(0, 50), st.integers(-5, 5)), min_size=1, max_size=40),
       st.integers(1, 7))
def test_global_rank_equals_sorted_position(spark, rows, parts):
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(rows)], "k long, a int, b int")
    ranked = rank_global(df.repartition(parts), [F.col("a").desc(), F.col("b"), F.col("k")], partitions=parts)
    got = {r.k: r["rank"] for r in ranked.collect()}
    order = sorted(range(len(rows)), key=lambda i: (-rows[i][0], rows[i][1], i))
    assert got == {k: pos + 1 for pos, k in enumerate(order)}


@FAST
@given(st.lists(st.tuples(st.integers(1, 4), st.integers(0, 60), st.booleans()), min_size=1, max_size=30))
def test_panel_keeps_violent_total_and_grid(spark, events):
    base = dt.date(2010, 1, 4)
    rows = [(a, base + dt.timedelta(days=d), 1, int(v)) for a, d, v in events]
    counts = (spark.createDataFrame(rows, "area int, day date, incidents long, violent long")
              .groupBy("area", week_start("day").alias("week_start"))
              .agg(F.sum("incidents").alias("incidents"), F.sum("violent").alias("violent")))
    panel = forecast.weekly_panel(counts).collect()
    weeks = {base + dt.timedelta(days=7 * (d // 7)) for _, d, _ in events}
    n_weeks = (max(weeks) - min(weeks)).days // 7 + 1
    assert len(panel) == len({a for a, _, _ in events}) * n_weeks
    assert sum(r.violent for r in panel) == sum(int(v) for _, _, v in events)


# Date headers with the month they should give, or None when they must be rejected.
DATES = [("Thu, 31 Jan 2002 23:30:00 -0800 (PST)", "2002-01"), ("Fri, 1 Feb 2002 00:10:00 +0100", "2002-02"),
         ("29 Feb 2000 10:00:00 GMT", "2000-02"), ("Mon, 10 Sep 2001 20:49 -0400", "2001-09"),
         ("Thu, 45 Foo 2002", None), ("31/01/2002 10:00", None), ("yesterday", None), ("", None),
         ("Thu, 29 Feb 2001 10:00:00 -0800", None)]


@st.composite
def messages(draw):
    """An invented message (made up for the test) and the facts it was built from."""
    headers = []
    to = draw(st.sampled_from([None, "a@example.com", "a@example.com,\n\tb@example.com"]))
    sender = draw(st.sampled_from([None, "s@example.com", "  t@example.com "]))
    date = draw(st.sampled_from([None] + list(range(len(DATES)))))
    multipart = draw(st.booleans())
    case = draw(st.sampled_from([str.lower, str.upper, str.title]))
    if to is not None:
        headers.append(f"{case('to')}: {to}")
    if sender is not None:
        headers.append(f"{case('from')}: {sender}")
    if date is not None:
        headers.append(f"{case('date')}: {DATES[date][0]}")
    headers.append("Content-Type: " + ("multipart/mixed; boundary=b" if multipart else "text/plain"))
    headers = draw(st.permutations(headers))
    body = draw(st.sampled_from(["hello\n", "line\n\nafter blank\n", ""]))
    text = "\n".join(headers) + "\n\n" + body
    if draw(st.booleans()):
        text = text.replace("\n", "\r\n")
    return text, to, sender, date, multipart, body


@FAST
@given(st.lists(messages(), min_size=1, max_size=6))
def test_mail_parse_matches_email_package(spark, msgs):
    import email

    rows = [(f"box/{i}.", dt.datetime(2002, 3, 1), m[0]) for i, m in enumerate(msgs)]
    files = spark.createDataFrame(rows, "path string, modified timestamp_ntz, content string")
    got = {r.row_key: r for r in mail.parse_messages(files).collect()}
    for i, (text, to, sender, date, multipart, body) in enumerate(msgs):
        r = got[f"box/{i}."]
        parsed = email.message_from_string(text.replace("\r\n", "\n"))
        if to is None:
            want = "no_to"
        elif sender is None:
            want = "no_from"
        elif date is None:
            want = "no_date"
        elif DATES[date][1] is None:
            want = "bad_date"
        elif multipart:
            want = "multipart"
        else:
            want = None
        assert r.reason == want
        if want is None:
            assert r.recipients == parsed["To"].replace("\n", "").replace("\t", "").strip(" ")
            assert r.sender == parsed["From"].strip()
            assert r.month == DATES[date][1]
            assert r.body == body
