"""Bursts of incidents against SQL and at the edges of the gap."""

from __future__ import annotations

import datetime as dt
import random

from quarry.plans import bursts
from tests.conftest import data_root
from tests.oracle import check_against_sql


def test_same_as_sql(spark):
    data_dir = f"{data_root()}/sf0.1"
    check_against_sql(bursts.incident_bursts(spark, data_dir), data_dir, bursts.INCIDENT_BURSTS_SQL)


def test_runs_of_random_times(spark):
    start, dice = dt.datetime(1969, 12, 30), random.Random(5)
    rows = [(dice.choice([1, 2, None]), start + dt.timedelta(hours=dice.randrange(2000))) for _ in range(900)] + [(1, None)]
    want = []
    for area in (1, 2):
        run: list[dt.datetime] = []
        for at in [*sorted(t for a, t in rows if a == area and t), dt.datetime.max]:
            if run and at - run[-1] >= dt.timedelta(hours=6):
                want += [(area, run[0], run[-1], len(run))] if len(run) >= 3 else []
                run = []
            run.append(at)
    incidents = spark.createDataFrame(rows, "area int, occurred timestamp_ntz")
    got = sorted(tuple(r) for r in bursts.find_bursts(incidents).select("area", "started", "ended", "incidents").collect())
    assert got == want and len(want) > 20
