"""Streams over split table files: final tables equal the batch jobs, restarts resume, and
replayed batches change nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quarry.operators import keyed_table
from quarry.plans import bursts, incident_intake, incidents, mail, trades
from quarry.streaming import common
from quarry.streaming import incidents as si
from quarry.streaming import others as so
from tests.oracle import assert_same_rows, check_against_sql, rows_of_spark


def split_table(data_dir, name, out_dir, parts):
    """Write the table as ``parts`` files in stored order (row position ranges)."""
    import pyarrow.parquet as pq
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    size = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * size, size), f"{out_dir}/{name}-{i:03d}.parquet")


def run_in_two_sittings(spark, data_dir, name, scratch, starter, parts=6):
    src = f"{scratch}/src"
    os.makedirs(src)
    split_table(data_dir, name, src, parts)
    landing = f"{scratch}/landing"
    staged = f"{landing}/{name}.parquet"
    os.makedirs(staged)
    files = sorted(f for f in os.listdir(src) if f.startswith(name))
    folder = f"{scratch}/stream"
    # First sitting: half of the files have landed.
    for f in files[: len(files) // 2]:
        os.link(f"{src}/{f}", f"{staged}/{f}")
    for q in _as_list(starter(spark, common.table_stream(spark, landing, name, 1), folder)):
        common.run_until_caught_up(q)
    # Second sitting: the rest land; the stream resumes from its checkpoint.
    for f in files[len(files) // 2:]:
        os.link(f"{src}/{f}", f"{staged}/{f}")
    for q in _as_list(starter(spark, common.table_stream(spark, landing, name, 1), folder)):
        common.run_until_caught_up(q)
    return folder


def _as_list(q):
    return list(q) if isinstance(q, tuple) else [q]


def test_latest_revision_stream(spark, odd, scratch):
    folder = run_in_two_sittings(spark, odd, "incidents", scratch, si.start_latest_revision)
    got = rows_of_spark(si.read_latest_revision(spark, folder))
    want = rows_of_spark(incident_intake.incident_latest_revision(spark, odd))
    assert_same_rows(got, want)


def test_monthly_counts_stream(spark, odd, scratch):
    folder = run_in_two_sittings(spark, odd, "incidents", scratch, si.start_current_incidents)
    got = rows_of_spark(si.read_monthly_counts(spark, folder))
    cur = incidents.load_current(spark, odd).where(F.col("occurred").isNotNull())
    want = rows_of_spark(cur.groupBy(F.year("occurred").cast("int"), F.month("occurred").cast("int")).count())
    assert_same_rows(got, want)


def test_weekly_area_counts_stream(spark, odd, scratch):
    folder = run_in_two_sittings(spark, odd, "incidents", scratch, si.start_current_incidents)
    assert_same_rows(rows_of_spark(si.read_weekly_area_counts(spark, folder)),
                     rows_of_spark(incidents.weekly_counts_by_area(spark, odd)))


def test_burst_stream(spark, odd, scratch):
    folder = run_in_two_sittings(spark, odd, "incidents", scratch, si.start_bursts)
    # Wider gaps than usual, as the small table has few incidents in an area.
    rule = {"gap_hours": 24 * 60, "least": 2}
    want = rows_of_spark(bursts.find_bursts(incidents.load_current(spark, odd), **rule))
    assert len(want) > 100
    assert_same_rows(rows_of_spark(si.read_final_bursts(spark, folder, **rule)), want)
    assert si.read_late_incidents(spark, folder).count() > 0


def test_late_incident_joins_two_bursts(spark, scratch):
    schema = "id long, updated_on string, date string, beat string"
    row = lambda i, day, hour: (i, "01/01/2022 01:00:00 AM", f"{day} {hour:02d}:00:00 AM", "0101")
    early = [row(1, "01/05/2020", 1), row(2, "01/05/2020", 2), row(3, "01/05/2020", 9), row(4, "01/05/2020", 10), row(5, "06/05/2020", 1)]
    for batch_id, rows in [(0, early), (1, [row(6, "01/05/2020", 5)]), (1, [row(6, "01/05/2020", 5)])]:
        si.append_by_lateness(spark.createDataFrame(rows, schema), scratch, batch_id)
    count = lambda found: sorted(r.incidents for r in found.collect())
    assert count(si.read_running_bursts(spark, scratch, least=2)) == [2, 2]
    assert count(si.read_final_bursts(spark, scratch, least=2)) == [5]
    assert [r.id for r in si.read_late_incidents(spark, scratch).collect()] == [6]


def test_mail_stream(spark, odd, scratch):
    folder = run_in_two_sittings(spark, odd, "mail_files", scratch, so.start_mail_ingest)
    assert_same_rows(rows_of_spark(so.read_mail_messages(spark, folder)),
                     rows_of_spark(mail.mail_ingest(spark, odd)))
    assert_same_rows(rows_of_spark(so.read_mail_rejects(spark, folder)),
                     rows_of_spark(mail.mail_rejects(spark, odd)))


def test_ratings_stream(spark, odd, scratch):
    folder = run_in_two_sittings(spark, odd, "ratings", scratch, so.start_item_likes)
    check_against_sql(so.read_item_likes(spark, folder), odd, so.RATINGS_STREAM_ITEM_LIKES_SQL)


def test_trade_stream(spark, odd, scratch):
    folder = run_in_two_sittings(spark, odd, "trade_bars", scratch, so.start_bucket_profit)
    check_against_sql(so.read_bucket_profit(spark, folder), odd, trades.TRADE_BUCKET_PROFIT_SQL)


def test_replayed_batch_changes_nothing(spark, scratch):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    keyed_table.write_batch(df, f"{scratch}/log", 3)
    keyed_table.write_batch(df, f"{scratch}/log", 3)
    assert keyed_table.read_batches(spark, f"{scratch}/log", "a int, b int").count() == 1


@pytest.mark.parametrize("job", [si.incident_stream_monthly_counts, so.ratings_stream_item_likes])
def test_jobs_run_over_whole_table(spark, sf0001, job):
    assert job(spark, sf0001).count() > 0


def test_count_replays_are_harmless(spark, scratch):
    schema = "id long, updated_on string, date string, beat string"
    old, new = "01/01/2022 01:00:00 AM", "01/02/2022 01:00:00 AM"
    january, february, may = (f"{month}/05/2020 01:00:00 PM" for month in ("01", "02", "05"))
    first = spark.createDataFrame([(1, old, january, "0101"), (2, old, january, "0101"), (3, old, None, "0101")], schema)
    # The second batch moves id 1 to February, sends id 2 again unchanged and dates id 3.
    second = spark.createDataFrame([(1, new, february, "0101"), (2, old, january, "0101"), (3, new, may, "0101")], schema)
    path = f"{scratch}/incidents"
    # Both batches are replayed, as after a failure before the offsets were committed.
    for batch, batch_id in ((first, 0), (second, 1), (second, 1), (first, 0)):
        si.append_current(batch, path, batch_id)
    want = [(2020, 1, 1), (2020, 2, 1), (2020, 5, 1)]
    assert sorted(tuple(r) for r in si.read_monthly_counts(spark, scratch).collect()) == want
    keyed_table.compact(spark, path, si.CURRENT_SCHEMA, si.newest_update)
    assert sorted(tuple(r) for r in si.read_monthly_counts(spark, scratch).collect()) == want
