"""Incident counts checked against DuckDB, plus small hand-made cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.functions.datetime import parse_us_timestamp
from quarry.plans import incidents as inc
from tests.oracle import check_against_sql

CASES = [
    (inc.incidents_by_month, inc.INCIDENTS_BY_MONTH_SQL),
    (inc.top_block_prefixes_job, inc.TOP_BLOCK_PREFIXES_SQL),
    (inc.top_blocks_job, inc.TOP_BLOCKS_SQL),
    (inc.yearly_counts_by_area, inc.YEARLY_COUNTS_BY_AREA_SQL),
    (inc.weekly_counts_by_area, inc.WEEKLY_COUNTS_BY_AREA_SQL),
    (inc.weekly_counts_calendar_keyed_job, inc.WEEKLY_COUNTS_CALENDAR_KEYED_SQL),
    (inc.arrest_time_profile_job, inc.ARREST_TIME_PROFILE_SQL),
    (inc.area_index_by_frequency, inc.AREA_INDEX_BY_FREQUENCY_SQL),
    (inc.area_attribute_vs_count, inc.AREA_ATTRIBUTE_VS_COUNT_SQL),
    (inc.incidents_with_area_profile, inc.INCIDENTS_WITH_AREA_PROFILE_SQL),
    (inc.incident_areas_without_profile, inc.INCIDENT_AREAS_WITHOUT_PROFILE_SQL),
    (inc.incident_update_delay_by_year, inc.INCIDENT_UPDATE_DELAY_BY_YEAR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert check_against_sql(job(spark, data_dir), data_dir, sql) > 0


def test_parse_us_timestamp(spark):
    rows = [("03/14/2010 02:30:00 AM",), ("02/30/2010 01:00:00 AM",), ("13/01/2010 01:00:00 AM",),
            ("2013-07-04 25:61:00",), ("",), (None,), ("01/01/2010 00:30:00 AM",),
            ("01/01/2010 12:30:00 AM",), ("01/01/2010 12:00:00 PM",), ("1/1/2010 1:30:00 PM",),
            ("02/29/2012 11:59:59 PM",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string")
           .select(parse_us_timestamp("s")).collect()]
    assert got == [dt.datetime(2010, 3, 14, 2, 30), None, None, None, None, None, None,
                   dt.datetime(2010, 1, 1, 0, 30), dt.datetime(2010, 1, 1, 12, 0), None,
                   dt.datetime(2012, 2, 29, 23, 59, 59)]


def test_week_keys_at_year_boundary(spark):
    raw = spark.createDataFrame(
        [(1, "12/31/2001 10:00:00 AM", "0101"), (2, "01/01/2001 10:00:00 AM", "0101")],
        "id long, date string, beat string")
    cur = raw.withColumns({"occurred": parse_us_timestamp("date"), "area": F.col("beat").cast("int")})
    iso = sorted(tuple(r) for r in inc.weekly_counts(cur).collect())
    assert iso == [(101, dt.date(2001, 1, 1), 2001, 1, 1), (101, dt.date(2001, 12, 31), 2002, 1, 1)]
    cal = [tuple(r) for r in inc.weekly_counts_calendar_keyed(cur).collect()]
    assert cal == [(101, 2001, 1, 2)]


def test_month_shares_sum_to_one(spark, sf001):
    got = inc.incidents_by_month(spark, sf001).agg(F.sum("share")).first()[0]
    assert abs(got - 1.0) < 1e-12


def test_sql_version_equals_dataframe_version(spark, sf001):
    from tests.oracle import assert_same_rows, rows_of_spark
    assert_same_rows(rows_of_spark(inc.incidents_by_month_sql(spark, sf001)),
                     rows_of_spark(inc.incidents_by_month(spark, sf001)))


def test_frequency_index_ties_in_text_order(spark):
    counts = spark.createDataFrame([("9", 5), ("10", 5), ("7", 1), ("8", 6)], "area string, incidents long")
    got = {r.area: r.area_index for r in inc.index_areas_by_frequency(counts).collect()}
    assert got == {"8": 0, "10": 1, "9": 2, "7": 3}


def test_area_year_series_lists_the_yearly_counts(spark, sf001):
    series = {r.area: r for r in inc.area_year_series_job(spark, sf001).collect()}
    counts: dict[int, list[tuple[int, int]]] = {}
    for r in inc.yearly_counts_by_area(spark, sf001).collect():
        counts.setdefault(r.area, []).append((r.year, r.incidents))
    assert {area: [tuple(x) for x in r.series] for area, r in series.items()} == {a: sorted(c) for a, c in counts.items()}
    assert all((r.first_year, r.last_year) == (r.series[0].year, r.series[-1].year) for r in series.values())
