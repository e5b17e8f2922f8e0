"""Near repeats: incidents followed by another of the same offence close by and soon after.

Incidents meet in cells four times as wide as the distance and as long as the time looked for, so
a follower lies in the same cell or one next to it. The earlier incident is copied to the cells
that it reaches from west to east, the follower from south to north and in time, so neither is
copied to every cell around it. A busy street corner is split over the years, and a frequent
offence over the city; no task holds more than one cell's pairs at a time, and pairs are counted
where they are found, before anything is shuffled again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.incidents import CURRENT_INCIDENTS_SQL, load_current

NEAR_FEET = 1000
SOON_DAYS = 14


def _cell(value: Column, width: int) -> Column:
    return F.floor(value / F.lit(width))


def _earlier_and_later(placed: DataFrame, feet: int, days: int) -> tuple[DataFrame, DataFrame]:
    """``placed`` as the earlier incident and as its follower, in the cells where such a pair meets, once each."""
    width, day = 4 * feet, F.unix_date(F.col("occurred").cast("date"))
    own = lambda c: _cell(F.col(c), width)
    reached = lambda low, high, size: F.explode(F.sequence(_cell(low, size), _cell(high, size)))
    around = lambda c: reached(F.col(c) - feet, F.col(c) + feet, width)
    # Adding days to a time is slow, so it is done once per incident and not for every pair.
    earlier = placed.select("*", (F.col("occurred") + F.make_dt_interval(F.lit(days))).alias("until"),
                            around("x").alias("cell_x"), own("y").alias("cell_y"), _cell(day, days).alias("cell_t"))
    later = placed.select("*", own("x").alias("cell_x"), around("y").alias("cell_y")).select(
        "iucr", F.col("x").alias("next_x"), F.col("y").alias("next_y"), F.col("occurred").alias("next_occurred"),
        "cell_x", "cell_y", reached(day - days, day, days).alias("cell_t"))
    return earlier, later


def near_repeats(incidents: DataFrame, feet: int = NEAR_FEET, days: int = SOON_DAYS) -> DataFrame:
    """Incidents with a near repeat: ``id, iucr, occurred, near_repeats, next_repeat``.

    A near repeat has the same offence code, lies at most ``feet`` away in a straight line and
    occurred later, by at most ``days`` times 24 hours. Incidents without a time, a code or both
    coordinates have none and are none. ``id`` must be unique.
    """
    placed = incidents.select("id", "iucr", "occurred", F.col("x_coordinate").cast("long").alias("x"),
                              F.col("y_coordinate").cast("long").alias("y")).dropna(subset=["iucr", "occurred", "x", "y"])
    earlier, later = _earlier_and_later(placed, feet, days)
    across, up = F.col("next_x") - F.col("x"), F.col("next_y") - F.col("y")
    # Spark's size estimate leaves out the copies and would send them all through the driver to every task.
    return (earlier.join(later.hint("merge"), ["iucr", "cell_x", "cell_y", "cell_t"])
            .where((F.col("next_occurred") > F.col("occurred")) & (F.col("next_occurred") <= F.col("until"))
                   & (across * across + up * up <= feet * feet))
            .groupBy("id", "iucr", "occurred")
            .agg(F.count(F.lit(1)).alias("near_repeats"), F.min("next_occurred").alias("next_repeat")))


def near_repeat_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current incidents followed by another of the same offence within 1,000 feet and 14 days."""
    return near_repeats(load_current(spark, data_dir))


NEAR_REPEAT_INCIDENTS_SQL = f"""
WITH cur AS ({CURRENT_INCIDENTS_SQL})
SELECT a.id, a.iucr, a.occurred, count(*) AS near_repeats, min(b.occurred) AS next_repeat
FROM cur a JOIN cur b ON a.iucr = b.iucr AND b.occurred > a.occurred AND b.occurred <= a.occurred + INTERVAL {SOON_DAYS * 24} HOUR
 AND (a.x_coordinate - b.x_coordinate)::BIGINT ** 2 + (a.y_coordinate - b.y_coordinate)::BIGINT ** 2 <= {NEAR_FEET ** 2}
GROUP BY 1, 2, 3
"""
