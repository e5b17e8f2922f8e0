"""Unusual lines, headers and table layouts; all content is made up for the test."""

from __future__ import annotations

import csv
from fractions import Fraction

from quarry.plans import incident_stats, mail, songs
from quarry.streaming.common import table_stream


def test_song_fields_match_csv(spark):
    lines = [',Title,Roe,10.5,1999,120', 'id,,Roe,1,,', 'id,"a ""b"", c",Roe,2,,', f'id,"{"x," * 50_000}",Roe,3,0,']
    rows = songs.parse_songs(spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")).collect()
    expected = {n: (f[2], float(f[3])) for n, f in enumerate(csv.reader(lines))}
    assert {r.line_id: (r.artist, r.duration) for r in rows} == expected


def test_mail_headers(spark):
    date = "thu, 31 jan 2002 23:30:00 -0800"
    folded = ",\n\t".join(f"p{n}@example.com" for n in range(50_000))
    files = [("a/1.", f"To: x@example.com\nFrom: y@example.com\nDate: {date}\n\nhello"),
             ("a/2.", f"\nTo: x@example.com\nFrom: y@example.com\nDate: {date}\n\nhello"),
             ("a/3.", f"To: {folded}\nFrom: y@example.com\nDate: {date}\n\nhello")]
    table = spark.createDataFrame(files, "path string, content string").selectExpr(
        "path", "timestamp_ntz'2020-01-01 00:00:00' AS modified", "content")
    found = {r.row_key: (r.reason, r.month) for r in mail.parse_messages(table).collect()}
    assert found["a/1."] == found["a/3."] == (None, "2002-01")
    assert found["a/2."][0] == "no_to"


def test_top_words_without_frequent_ones(spark):
    body = " ".join(f"w{n}" for n in range(5000))
    words = mail.top_body_words(spark.createDataFrame([(body,)], "body string")).collect()
    assert len(words) == 100 and {r["count"] for r in words} == {1}


def test_equal_correlations_rank_by_area(spark):
    counts = {"1": [1, 2, 4], "2": [2, 4, 8], "3": [3, 6, 12], "4": [5, 1, 9]}
    rows = [(a, 2000 + y, n) for a, v in counts.items() for y, n in enumerate(v)]
    table = spark.createDataFrame(rows, "area string, year int, incidents long")
    got = incident_stats.pairwise_correlation(table, [2000, 2001, 2002]).collect()

    def squared(a, b):
        x, y = counts[a], counts[b]
        dot = lambda p, q: 3 * sum(i * j for i, j in zip(p, q)) - sum(p) * sum(q)
        return Fraction(dot(x, y) ** 2, dot(x, x) * dot(y, y))

    ranked = [(r.area_a, r.area_b) for r in sorted(got, key=lambda r: r.rank)]
    assert ranked == sorted(ranked, key=lambda p: (-squared(*p), p)) and len(ranked) == 6
    assert all(-1 <= r.r <= 1 for r in got)


def test_stream_reads_only_its_table(spark, scratch):
    for name, rows in (("bars", 7), ("bars_old", 5)):
        spark.range(rows).repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    query = (table_stream(spark, scratch, "bars").writeStream.format("memory").queryName("own_bars")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.table("own_bars").count() == 7
