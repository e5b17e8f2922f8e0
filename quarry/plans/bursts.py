"""Bursts: runs of incidents in an area that follow each other quickly.

Incidents of an area within one cell of time as long as the gap always belong together, so they
are first counted per area and cell. Only these counts, whose number depends on the time span and
not on the number of incidents, are put in order, so a busy area costs no more than a quiet one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans.incidents import CURRENT_INCIDENTS_SQL, load_current

GAP_HOURS = 6
LEAST_INCIDENTS = 3


def find_bursts(incidents: DataFrame, gap_hours: int = GAP_HOURS, least: int = LEAST_INCIDENTS) -> DataFrame:
    """``area, started, ended, incidents``: runs as long as possible with at least ``least`` incidents.

    Each incident of a run occurred less than ``gap_hours`` after the one before. Incidents without
    an area or a time are in no run.
    """
    gap = gap_hours * 3600
    seconds = lambda column: F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(column))
    cells = (incidents.where("area is not null and occurred is not null")
             .groupBy("area", F.floor(seconds("occurred") / F.lit(gap)).alias("cell"))
             .agg(F.min("occurred").alias("started"), F.max("occurred").alias("ended"), F.count(F.lit(1)).alias("incidents")))
    by_time = Window.partitionBy("area").orderBy("cell")
    apart = seconds("started") - F.lag(seconds("ended")).over(by_time) >= gap
    runs = (cells.withColumn("starts_run", F.coalesce(apart, F.lit(True)).cast("long"))
            .withColumn("run", F.sum("starts_run").over(by_time)))
    return (runs.groupBy("area", "run")
            .agg(F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("incidents").alias("incidents"))
            .where(F.col("incidents") >= least).drop("run"))


def incident_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts among all current incidents."""
    return find_bursts(load_current(spark, data_dir))


INCIDENT_BURSTS_SQL = f"""
WITH cur AS ({CURRENT_INCIDENTS_SQL}),
marked AS (SELECT area, occurred, coalesce(occurred >= lag(occurred) OVER w + INTERVAL {GAP_HOURS} HOUR, true) AS starts_run
           FROM cur WHERE area IS NOT NULL AND occurred IS NOT NULL WINDOW w AS (PARTITION BY area ORDER BY occurred)),
runs AS (SELECT area, occurred, sum(starts_run::INT) OVER (PARTITION BY area ORDER BY occurred, starts_run DESC
                                                           ROWS UNBOUNDED PRECEDING) AS run FROM marked)
SELECT area, min(occurred) AS started, max(occurred) AS ended, count(*) AS incidents
FROM runs GROUP BY area, run HAVING count(*) >= {LEAST_INCIDENTS}
"""
