"""Areas found from coordinates: the whole table against SQL, and outlines with points on and around them."""

from __future__ import annotations

import pytest

from quarry.plans import area_lookup
from tests.oracle import check_against_sql

SQUARE = [(0, 0), (0, 10), (10, 10), (10, 0)]
NOTCHED = [(20, 0), (20, 10), (25, 5), (30, 10), (30, 0)]


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_same_as_sql(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    job = area_lookup.incident_area_from_location(spark, data_dir)
    assert check_against_sql(job, data_dir, area_lookup.INCIDENT_AREA_FROM_LOCATION_SQL) > 1000


@pytest.mark.parametrize("change", [list, lambda b: b[::-1], lambda b: b[2:] + b[:2], lambda b: b + b[:1]])
def test_outlines(spark, change):
    borders = [(7, change(SQUARE)), (5, change(NOTCHED)), (3, change([(10, 0), (10, 10), (15, 5)])), (1, None), (2, []),
               (4, [(0, 0), None, (9, 9)]), (6, [(0, 0), (None, 5), (9, 9)]), (8, change([(-10 ** 9, 50), (10 ** 9, 50), (0, 60)]))]
    boundaries = spark.createDataFrame(borders, "beat long, border array<struct<x: int, y: int>>")
    points = {(5, 5): 7, (0, 0): 7, (0, 4): 7, (10, 5): 3, (10, 10): 3, (11, 5): 3, (15, 5): 3, (16, 5): None, (-1, 0): None, (-1, 10): None,
              (25, 5): 5, (25, 6): None, (21, 5): 5, (25, 4): 5, (20, 10): 5, (19, 10): None, (0, 55): 8, (0, 61): None}
    incidents = spark.createDataFrame([(i, 99, x, y) for i, (x, y) in enumerate(points)] + [(50, 1, None, 5), (51, 1, 5, None)],
                                      "id long, area int, x_coordinate int, y_coordinate int")
    got = {r.id: r.located_area for r in area_lookup.locate(incidents, boundaries).collect()}
    assert got == dict(enumerate(points.values()))
    none = area_lookup.locate(incidents, boundaries.limit(0)).collect()
    assert len(none) == len(points) and {r.located_area for r in none} == {None}
