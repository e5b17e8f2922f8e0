"""Chances of an arrest: better than the past share, alike for like incidents, and defined for odd rows."""

from __future__ import annotations

import datetime as dt

from quarry.plans import arrest_forecast as af
from quarry.plans.incident_intake import typed_incidents
from quarry.sources.tables import read_table
from tests.conftest import data_root


def test_better_than_the_past_share(spark):
    incidents = typed_incidents(read_table(spark, f"{data_root()}/sf0.1", "incidents"))
    scored = af.arrest_chances(incidents).persist()
    loss = af.log_loss(scored).first()
    latest = incidents.agg({"occurred": "max"}).first()[0]
    recent = incidents.where(incidents.occurred > latest - dt.timedelta(days=365)).count()
    assert loss.incidents == scored.count() == recent > 1000
    assert loss.model_log_loss < loss.past_share_log_loss
    assert scored.where("probability between 0 and 1").count() == recent


def test_missing_and_new_values(spark):
    schema = ("id long, occurred timestamp_ntz, arrest boolean, iucr string, location_description string, domestic boolean, area int")
    old, new = dt.datetime(2019, 5, 6, 7), dt.datetime(2021, 5, 4, 7)
    past = [(i, old, i % 4 != 0 if i < 40 else i % 4 == 0, "A" if i < 40 else "B", "" if i % 2 else None, None, 1) for i in range(80)]
    recent = [(100, new, True, "A", None, None, 1), (101, new, False, "A", None, None, 1), (102, new, None, "B", None, None, 1),
              (103, new, None, "new", "new", True, 7), (104, new, None, None, None, None, None)]
    scored = {r.id: r.probability for r in af.arrest_chances(spark.createDataFrame(past + recent, schema)).collect()}
    assert set(scored) == {r[0] for r in recent}
    assert scored[100] == scored[101] > 0.5 > scored[102] and all(0 < p < 1 for p in scored.values())
    for rows in (recent, []):
        assert af.arrest_chances(spark.createDataFrame(rows, schema)).count() == 0
