"""Mail archive, word count, n-grams and songs."""

from __future__ import annotations

import pytest

from quarry.plans import mail, ngrams, songs
from tests.oracle import check_against_sql, duck

CASES = [
    (mail.mail_ingest, mail.MAIL_INGEST_SQL),
    (mail.mail_rejects, mail.MAIL_REJECTS_SQL),
    (mail.mail_by_sender, mail.MAIL_BY_SENDER_SQL),
    (mail.mail_by_month, mail.MAIL_BY_MONTH_SQL),
    (mail.mail_by_sender_month, mail.MAIL_BY_SENDER_MONTH_SQL),
    (mail.mail_monthly_volume_by_sender, mail.MAIL_MONTHLY_VOLUME_BY_SENDER_SQL),
    (mail.mail_cell_export, mail.MAIL_CELL_EXPORT_SQL),
    (mail.word_count_job, mail.WORD_COUNT_SQL),
    (ngrams.ngram_parse, ngrams.NGRAM_PARSE_SQL),
    (ngrams.ngram_substring_hits, ngrams.NGRAM_SUBSTRING_HITS_SQL),
    (ngrams.ngram_substring_average, ngrams.NGRAM_SUBSTRING_AVERAGE_SQL),
    (ngrams.ngram_substring_average_by_words, ngrams.NGRAM_SUBSTRING_AVERAGE_BY_WORDS_SQL),
    (songs.song_parse, songs.SONG_PARSE_SQL),
    (songs.longest_song_by_artist, songs.LONGEST_SONG_BY_ARTIST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert check_against_sql(job(spark, data_dir), data_dir, sql) > 0


# Invented messages, made up for the test.
MESSAGES = [
    ("box/1.", "Date: Thu, 31 Jan 2002 23:30:00 -0800 (PST)\r\nFrom:  a@example.com \r\n"
     "To: a@example.com,\r\n\tb@example.com\r\nSubject: hi\r\n\r\nline one\r\nline two\r\n"),
    ("box/2.", "Date: Thu, 31 Jan 2002 23:30:00 -0800\nFrom: a@example.com\n\nno recipients\n"),
    ("box/3.", "to: c@example.com\nFROM: a@example.com\nDate: Thu, 45 Foo 2002\n\nbad date\n"),
    ("box/4.", "To: c@example.com\nFrom: a@example.com\nDate: Fri, 1 Feb 2002 10:00:00 +0000\n"
     "Content-Type: Multipart/mixed; boundary=b\n\n--b\n"),
]


def test_parse_invented_messages(spark):
    import datetime as dt
    files = spark.createDataFrame([(p, dt.datetime(2002, 3, 1), c) for p, c in MESSAGES],
                                  "path string, modified timestamp_ntz, content string")
    got = {r.row_key: r for r in mail.parse_messages(files).collect()}
    one = got["box/1."]
    assert (one.recipients, one.sender, one.month, one.reason) == \
        ("a@example.com,b@example.com", "a@example.com", "2002-01", None)
    assert one.body == "line one\nline two\n"
    assert got["box/2."].reason == "no_to"
    assert got["box/3."].reason == "bad_date"
    assert got["box/4."].reason == "multipart"


def test_word_count_example(spark):
    df = spark.createDataFrame([(" a  A\ta, a ",), ("",)], "content string")
    assert sorted(tuple(r) for r in mail.word_count(df).collect()) == [("A", 1), ("a", 2), ("a,", 1)]


def test_ngram_examples(spark):
    lines = ["chichi\t1965\t1\t4", "chi nu\t1965\t1\t4", "chi chichi\t1965\t1\t10",
             "nu 1965 1", "nu x 1 2", "nu 1965 x 2", "a b nu 1965 1 2", ""]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    recs = ngrams.parse_ngrams(df)
    assert recs.count() == 3
    hits = ngrams.substring_hits(recs)
    got = sorted((r.year, r.substring, r.value) for r in hits.collect())
    assert got == [(1965, "chi", 4), (1965, "chi", 4), (1965, "chi", 20), (1965, "nu", 4)]
    avg = {(r.substring): r.average for r in ngrams.substring_average(hits).collect()}
    assert avg["chi"] == pytest.approx(28 / 3) and avg["nu"] == 4.0
    by_words = {(r.substring): r.average for r in ngrams.substring_average_by_words(hits).collect()}
    assert by_words["chi"] == 7.0


def test_song_example(spark):
    df = spark.createDataFrame([(1, '1,t,"Doe, J",10.5'), (2, '2,t,"Doe, J",9'), (3, "3,t,Roe,3"),
                                (4, "4,t,Roe"), (5, '5,t,"Say ""Hi""",NaN')], "line_id long, line string")
    parsed = {r.line_id: (r.artist, r.duration) for r in songs.parse_songs(df).collect()}
    assert parsed == {1: ("Doe, J", 10.5), 2: ("Doe, J", 9.0), 3: ("Roe", 3.0), 5: ('Say "Hi"', None)}
    got = [(r.artist, r.max_duration, r.rank) for r in songs.longest_by_artist(songs.parse_songs(df)).collect()]
    assert sorted(got, key=lambda x: x[2]) == [("Doe, J", 10.5, 1), ("Roe", 3.0, 2)]


def test_top_words_within_bounds(spark, sf001):
    got = {r.word: r["count"] for r in mail.approx_top_words(spark, sf001).collect()}
    con = duck(sf001)
    exact = dict(con.execute(f"""
        SELECT word, count(*) FROM (SELECT unnest(regexp_extract_all(body, '[^{mail.WS_CLASS}]+')) AS word
        FROM ({mail.MESSAGES_SQL})) GROUP BY 1""").fetchall())
    total = sum(exact.values())
    ranked = sorted(exact.values(), reverse=True)
    c100 = ranked[min(99, len(ranked) - 1)]
    assert len(got) == min(100, len(exact))
    for w, est in got.items():
        assert exact[w] >= c100 - 0.001 * total
        assert abs(est - exact[w]) <= 0.001 * total
    for w, c in exact.items():
        if c > c100 + 0.001 * total:
            assert w in got


def test_ingest_writes_month_partitions(spark, odd, scratch):
    mail.run_ingest(spark, odd, scratch)
    mail.run_ingest(spark, odd, scratch)
    stored = spark.read.parquet(f"{scratch}/messages")
    assert stored.count() == mail.mail_ingest(spark, odd).count()
    plan = stored.where("month = '2002-02'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan


def test_word_pairs_that_belong_together(spark, odd, sf001):
    for data_dir in (odd, sf001):
        check_against_sql(ngrams.word_pair_association(spark, data_dir), data_dir, ngrams.WORD_PAIR_ASSOCIATION_SQL)
    lines = ["New York\t2000\t900\t1", "new york\t2001\t100\t1", "new car\t2000\t50\t1", "old car\t2000\t500\t1", "old york\t2000\t5\t1",
             "no use\t2000\t0\t1"]
    found = ngrams.pair_association(ngrams.parse_ngrams(spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")))
    assert {(r.word1, r.word2): r.occurrences for r in found.collect()} == {("new", "york"): 1000, ("old", "car"): 500}
    assert ngrams.pair_association(ngrams.parse_ngrams(spark.createDataFrame([], "line_id long, line string"))).count() == 0
