"""The area in which an incident lies, found from its coordinates.

Areas are listed under the cells of a square grid that their borders may reach. An incident meets
the few areas of its own cell and is held against their outlines in whole numbers, so a point on an
outline is recognised exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.incidents import CURRENT_INCIDENTS_SQL, load_current
from quarry.sources.tables import read_table

CELL_FEET = 5_000
#: No area lies in more cells than this along each axis, plus one; larger areas make larger cells.
CELLS_ACROSS = 64


def outlines(boundaries: DataFrame) -> DataFrame:
    """``area``, ``edges`` and the box around them; borders that are null, empty or hold a null are left out."""
    known = ~F.exists("border", lambda p: p.isNull() | p["x"].isNull() | p["y"].isNull()) & (F.size("border") > 0)
    wide = F.transform("border", lambda p: F.struct(p["x"].cast("long").alias("x"), p["y"].cast("long").alias("y")))
    following = F.concat(F.slice("ring", 2, F.size("ring")), F.slice("ring", 1, 1))
    side = lambda pick, axis: pick(F.transform("ring", lambda p: p[axis]))
    return boundaries.where(known).select(F.col("beat").cast("int").alias("area"), wide.alias("ring")).select(
        "area", F.zip_with("ring", following, lambda p, q: F.struct(p.alias("p"), q.alias("q"))).alias("edges"),
        side(F.array_min, "x").alias("left"), side(F.array_max, "x").alias("right"),
        side(F.array_min, "y").alias("bottom"), side(F.array_max, "y").alias("top"))


def holds(edges: Column, x: Column, y: Column) -> Column:
    """Whether the point lies on the closed line of ``edges`` or is enclosed by it."""

    def turn(e):
        """Zero on the line through an edge, else its sign tells the side."""
        return (e["q"]["x"] - e["p"]["x"]) * (y - e["p"]["y"]) - (e["q"]["y"] - e["p"]["y"]) * (x - e["p"]["x"])

    def touches(e):
        within = lambda v, axis: v.between(F.least(e["p"][axis], e["q"][axis]), F.greatest(e["p"][axis], e["q"][axis]))
        return within(x, "x") & within(y, "y") & (turn(e) == 0)

    def crossed(e):
        """Whether a ray from the point towards greater x crosses the edge; a corner counts as above the ray or not."""
        return ((e["p"]["y"] > y) != (e["q"]["y"] > y)) & ((turn(e) > 0) == (e["q"]["y"] > e["p"]["y"]))

    return F.exists(edges, touches) | (F.size(F.filter(edges, crossed)) % 2 == 1)


def locate(incidents: DataFrame, boundaries: DataFrame) -> DataFrame:
    """``id, area, located_area`` of every incident with both coordinates.

    ``area`` is as recorded and has no influence on ``located_area``: the smallest area that holds the
    point, null if there is none.
    """
    shapes = outlines(boundaries)
    extent = shapes.select(F.max(F.greatest(F.col("right") - F.col("left"), F.col("top") - F.col("bottom")))).scalar()
    width = F.greatest(F.lit(CELL_FEET), F.ceil(F.coalesce(extent, F.lit(0)) / F.lit(CELLS_ACROSS)))
    cell = lambda value: F.floor(value / width)
    reached = lambda low, high: F.explode(F.sequence(cell(F.col(low)), cell(F.col(high))))
    # A cell lists the areas around one place, of which there are only a few.
    cells = (shapes.withColumn("cell_x", reached("left", "right")).withColumn("cell_y", reached("bottom", "top"))
             .groupBy("cell_x", "cell_y").agg(F.collect_list(F.struct("area", "edges")).alias("near")))
    x, y = F.col("x_coordinate").cast("long"), F.col("y_coordinate").cast("long")
    placed = (incidents.where("x_coordinate is not null and y_coordinate is not null")
              .select("id", "area", x.alias("x"), y.alias("y"), cell(x).alias("cell_x"), cell(y).alias("cell_y")))
    found = F.filter("near", lambda a: holds(a["edges"], F.col("x"), F.col("y")))
    return (placed.join(cells, ["cell_x", "cell_y"], "left")
            .select("id", "area", F.array_min(F.transform(found, lambda a: a["area"])).alias("located_area")))


def incident_area_from_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded and located area of current incidents, to fill in missing areas and find wrong ones."""
    return locate(load_current(spark, data_dir), read_table(spark, data_dir, "area_boundaries"))


INCIDENT_AREA_FROM_LOCATION_SQL = f"""
WITH cur AS (SELECT id, area, x_coordinate::BIGINT AS x, y_coordinate::BIGINT AS y FROM ({CURRENT_INCIDENTS_SQL})
             WHERE x_coordinate IS NOT NULL AND y_coordinate IS NOT NULL),
corner AS (SELECT beat AS area, border, unnest(range(1, len(border) + 1)) AS i FROM area_boundaries
           WHERE len(list_filter(border, lambda p: p IS NULL OR p.x IS NULL OR p.y IS NULL)) = 0),
edge AS (SELECT area, border[i].x::BIGINT AS px, border[i].y::BIGINT AS py, border[i % len(border) + 1].x::BIGINT AS qx,
                border[i % len(border) + 1].y::BIGINT AS qy FROM corner),
met AS (SELECT id, edge.area,
               bool_or((qx - px) * (y - py) = (qy - py) * (x - px) AND x BETWEEN least(px, qx) AND greatest(px, qx)
                       AND y BETWEEN least(py, qy) AND greatest(py, qy)) AS touches,
               count(*) FILTER ((py > y) != (qy > y) AND x < px + (qx - px) * (y - py) / nullif(qy - py, 0)::DOUBLE) AS crossed
        FROM cur CROSS JOIN edge GROUP BY 1, 2),
located AS (SELECT id, min(area)::INT AS located_area FROM met WHERE touches OR crossed % 2 = 1 GROUP BY 1)
SELECT id, area, located_area FROM cur LEFT JOIN located USING (id)
"""
