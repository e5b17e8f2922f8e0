"""Near repeats, neighbouring areas, counts as known at the time and totals at all levels."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from quarry.plans import incident_intake, incident_stats, incidents, near_repeats
from tests.oracle import check_against_sql

CASES = [
    (near_repeats.near_repeat_incidents, near_repeats.NEAR_REPEAT_INCIDENTS_SQL),
    (incident_stats.adjacent_area_correlation, incident_stats.ADJACENT_AREA_CORRELATION_SQL),
    (incident_intake.weekly_counts_as_known_job, incident_intake.WEEKLY_COUNTS_AS_KNOWN_SQL),
    (incidents.incident_totals_by_level, incidents.INCIDENT_TOTALS_BY_LEVEL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert check_against_sql(job(spark, data_dir), data_dir, sql) > 0


def test_near_repeats_at_the_limits_of_distance_and_time(spark):
    """Incidents on and around the edges of cells, many at one busy corner."""
    rng = random.Random(4)
    start = dt.datetime(1969, 12, 20)
    steps = [-1001, -1000, -999, -800, -600, 0, 0, 0, 600, 800, 999, 1000, 1001]
    seconds = [0, 0, 1, 3600, 14 * 86400 - 1, 14 * 86400, 14 * 86400 + 1, 30 * 86400]
    rows = [(n, rng.choice(["0110", "110"]), start + dt.timedelta(seconds=rng.choice(seconds) + rng.choice(seconds)),
             rng.choice(steps), rng.choice(steps)) for n in range(400)]
    rows += [(1000, "0110", None, 0, 0), (1001, "0110", start, None, 0), (1002, None, start, 0, 0)]
    table = spark.createDataFrame(rows, "id long, iucr string, occurred timestamp_ntz, x_coordinate int, y_coordinate int")
    got = {r.id: (r.near_repeats, r.next_repeat) for r in near_repeats.near_repeats(table).collect()}
    want = {}
    for a in rows[:400]:
        later = [b[2] for b in rows[:400] if b[1] == a[1] and dt.timedelta(0) < b[2] - a[2] <= dt.timedelta(days=14)
                 and (a[3] - b[3]) ** 2 + (a[4] - b[4]) ** 2 <= 1_000_000]
        if later:
            want[a[0]] = (len(later), min(later))
    assert got == want and len(want) > 100


def test_near_repeats_meet_with_few_copies(spark):
    """Incidents spread evenly over one cell and two spans of time; a copy for each neighbouring cell would make nine rows each."""
    spread = spark.range(8 * 8 * 28).selectExpr(
        "id", "'0110' iucr", "timestamp_ntz'2020-01-01 12:00:00' + make_dt_interval(int(id div 64)) occurred",
        "id % 8 * 500 + 250 x", "id div 8 % 8 * 500 + 250 y")
    earlier, later = near_repeats._earlier_and_later(spread, 1000, 14)
    assert earlier.count() + later.count() <= 4.5 * spread.count()


def test_near_repeats_go_by_the_clock_on_the_wall(spark):
    """The clocks change between these incidents; the second follows fourteen days and half an hour later."""
    table = spark.sql("""SELECT id, '0110' iucr, occurred, 0 x_coordinate, 0 y_coordinate FROM VALUES
                         (1, timestamp_ntz'2020-03-01 12:00:00'), (2, timestamp_ntz'2020-03-15 12:30:00') t(id, occurred)""")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
        assert near_repeats.near_repeats(table).isEmpty()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_copies_of_followers_are_not_gathered_on_the_driver(spark, sf001, capsys):
    near_repeats.near_repeat_incidents(spark, sf001).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_neighbours_share_an_edge_however_their_rings_are_written(spark):
    square = lambda x, y: [(x, y), (x + 1, y), (x + 1, y + 1), (x, y + 1)]
    borders = {1: square(0, 0), 2: square(1, 0), 3: square(1, 1), 4: square(5, 5), 5: None, 6: [*square(2, 0), None],
               7: [(2, 0), (3, None), (2, 1)], 8: []}
    rng = random.Random(1)
    for _ in range(4):
        rows = []
        for beat, ring in borders.items():
            if ring and None not in ring:
                at = rng.randrange(len(ring))
                ring = [*ring[at:], *ring[:at]][::rng.choice([1, -1])]
                ring = [*ring, ring[0]] if rng.random() < 0.5 else ring
            rows.append((beat, ring))
        table = spark.createDataFrame(rows, "beat long, border array<struct<x:int,y:int>>")
        assert sorted(map(tuple, incident_stats.adjacent_areas(table).collect())) == [(1, 2), (2, 3)]


def test_latest_known_counts_are_the_weekly_counts(spark, sf001):
    known = incident_intake.weekly_counts_as_known_job(spark, sf001).where("current > 0").select("area", "week_start", "current")
    weekly = incidents.weekly_counts_by_area(spark, sf001).select("area", "week_start", "incidents")
    assert known.exceptAll(weekly).isEmpty() and weekly.exceptAll(known).isEmpty()


def test_a_correction_moves_an_incident_only_from_then_on(spark):
    day = lambda d: d.strftime("%m/%d/%Y 01:00:00 AM")
    monday, later = dt.date(2020, 3, 2), dt.date(2020, 3, 9)
    # Known in its week, then corrected to the next week half a year later, then to another area two years later.
    rows = [(1, day(monday), day(monday), "0101"), (1, day(later), day(dt.date(2020, 9, 1)), "0101"),
            (1, day(later), day(dt.date(2022, 9, 1)), "0102"), (2, None, day(monday), "0101"), (3, day(monday), day(monday), None)]
    raw = spark.createDataFrame([(*r, "0110", "X", True) for r in rows],
                                "id long, date string, updated_on string, beat string, iucr string, primary_type string, arrest boolean")
    for placed in (False, True):
        got = incident_intake.weekly_counts_as_known(incident_intake.revision_history(raw, placed)).collect()
        assert sorted(map(tuple, got)) == [(101, monday, 1, 0, 0), (101, later, 0, 1, 0), (102, later, 0, 0, 1)]


def test_totals_of_no_incidents(spark):
    none = spark.createDataFrame([], "area int, primary_type string, occurred timestamp_ntz, arrest boolean")
    assert incidents.totals_by_level(none).count() == 0
