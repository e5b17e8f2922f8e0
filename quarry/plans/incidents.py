"""City incident records: intake, current state and counts by time, area and block.

The raw table holds every delivered revision of an incident. Most questions are asked of
the *current* incident: per ``id`` the revision with the greatest ``updated_on``. That
dedup is one shuffle on ``id`` (a key with a handful of rows each, so it cannot skew) and
keeps only the columns the question needs. Later aggregations by area, block or time use
partial (map-side) aggregation, so a hot area such as one beat holding a tenth of all
rows costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.datetime import (iso_week, iso_year, parse_us_timestamp, week_start, year_month)
from quarry.functions.text import lstrip_ws, normalize_spaces, string_prefix
from quarry.operators.dedup import latest_per_key
from quarry.operators.ranking import rank_bounded, top_k
from quarry.sources.tables import read_table

# --------------------------------------------------------------------------------------
# Column helpers


def area_of(beat: Column | str = "beat") -> Column:
    """Area number: the beat text read as an integer (leading zeros dropped)."""
    c = F.col(beat) if isinstance(beat, str) else beat
    return c.try_cast("int")


def with_times(raw: DataFrame) -> DataFrame:
    """Add ``occurred`` and ``updated`` parsed from the 12-hour text columns."""
    return raw.withColumns({
        "occurred": parse_us_timestamp("date"),
        "updated": parse_us_timestamp("updated_on"),
    })


def current_incidents(raw: DataFrame) -> DataFrame:
    """One row per id: the revision with the greatest parseable ``updated_on``.

    Rows equal in id and updated_on are copies, so any of them may stand for the pair.
    Adds ``occurred``, ``updated`` and ``area``.
    """
    parsed = with_times(raw).where(F.col("updated").isNotNull())
    latest = latest_per_key(parsed, ["id"], [F.col("updated").desc()])
    return latest.withColumn("area", area_of("beat"))


def load_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_incidents(read_table(spark, data_dir, "incidents"))


# --------------------------------------------------------------------------------------
# Operators over current incidents


def count_by_month(current: DataFrame) -> DataFrame:
    """Incidents per calendar month, all years pooled, with each month's share."""
    counts = (current.where(F.col("occurred").isNotNull())
              .groupBy(F.month("occurred").cast("int").alias("month"))
              .agg(F.count(F.lit(1)).alias("incidents")))
    # At most twelve rows reach the window.
    total = F.sum("incidents").over(Window.partitionBy())
    return counts.withColumn("share", F.col("incidents") / total)


def top_block_prefixes(current: DataFrame, years: tuple[int, ...] = (2020, 2021, 2022),
                       length: int = 5, k: int = 10) -> DataFrame:
    """Most frequent ``length``-character block prefixes (the masked house number)."""
    counts = (current.where(F.col("year").isin(*years))
              .groupBy(string_prefix(lstrip_ws("block"), length).alias("prefix"))
              .agg(F.count(F.lit(1)).alias("incidents")))
    ranked = top_k(counts, [F.col("incidents").desc(), F.col("prefix").asc()], k)
    return ranked.select("rank", "prefix", "incidents")


def top_blocks(current: DataFrame, from_year: int = 2020, k: int = 10) -> DataFrame:
    """Blocks with the most incidents from ``from_year`` on, by normalised block text."""
    counts = (current.where(F.col("year") >= from_year)
              .groupBy(normalize_spaces("block").alias("block"))
              .agg(F.count(F.lit(1)).alias("incidents")))
    ranked = top_k(counts, [F.col("incidents").desc(), F.col("block").asc()], k)
    return ranked.select("rank", "block", "incidents")


def count_by_area_year(current: DataFrame) -> DataFrame:
    """Incidents per area and year column; empty combinations are absent."""
    return (current.where(F.col("area").isNotNull() & F.col("year").isNotNull())
            .groupBy("area", "year").agg(F.count(F.lit(1)).alias("incidents")))


def area_year_series(yearly: DataFrame) -> DataFrame:
    """One year-ordered list of (year, incidents) per area; a list holds at most one entry per year."""
    return (yearly.groupBy("area")
            .agg(F.sort_array(F.collect_list(F.struct("year", "incidents"))).alias("series"),
                 F.min("year").alias("first_year"), F.max("year").alias("last_year")))


def weekly_counts(current: DataFrame) -> DataFrame:
    """Incidents per area and Monday-start week, with ISO year and week of that week."""
    counts = (current.where(F.col("occurred").isNotNull() & F.col("area").isNotNull())
              .groupBy("area", week_start("occurred").alias("week_start"))
              .agg(F.count(F.lit(1)).alias("incidents")))
    return counts.select("area", "week_start", iso_year("week_start").alias("iso_year"),
                         iso_week("week_start").alias("iso_week"), "incidents")


def weekly_counts_calendar_keyed(current: DataFrame) -> DataFrame:
    """Incidents per area keyed by (calendar year, ISO week number) of the date.

    The pair mixes two calendars on purpose, to reproduce week keys made that way:
    2001-01-01 and 2001-12-31 both land in (2001, 1).
    """
    return (current.where(F.col("occurred").isNotNull() & F.col("area").isNotNull())
            .groupBy("area", F.year("occurred").cast("int").alias("year"),
                     iso_week("occurred").alias("week"))
            .agg(F.count(F.lit(1)).alias("incidents")))


def arrest_time_profile(current: DataFrame) -> DataFrame:
    """Arrests per (hour, weekday with Sunday = 1, month), busiest first."""
    counts = (current.where(F.col("arrest") & F.col("occurred").isNotNull())
              .groupBy(F.hour("occurred").cast("int").alias("hour"),
                       F.dayofweek("occurred").cast("int").alias("weekday"),
                       F.month("occurred").cast("int").alias("month"))
              .agg(F.count(F.lit(1)).alias("arrests")))
    # Bounded: at most 24 x 7 x 12 rows.
    ranked = rank_bounded(counts, [F.col("arrests").desc(), "hour", "weekday", "month"])
    return ranked.withColumn("rank", F.col("rank").cast("long"))


def count_by_area(current: DataFrame) -> DataFrame:
    return (current.where(F.col("area").isNotNull())
            .groupBy("area").agg(F.count(F.lit(1)).alias("incidents")))


def index_areas_by_frequency(area_counts: DataFrame) -> DataFrame:
    """0 for the most frequent area, then 1, ...; ties by the area's decimal text in byte order."""
    # One row per area reaches the window (a few hundred beats).
    ranked = rank_bounded(area_counts, [F.col("incidents").desc(),
                                        F.col("area").cast("string").asc()], "_pos")
    return ranked.select("area", "incidents", (F.col("_pos") - 1).cast("int").alias("area_index"))


TOTAL_COLUMNS = ["area", "primary_type", "month"]


def totals_by_level(current: DataFrame) -> DataFrame:
    """Incidents and arrests by area, offence type and month, with every subtotal.

    ``level`` names the columns that a row counts by, or is 'all'; the others are null. A null
    value is a value of its own, told from a subtotal by ``level`` alone. Incidents are counted once
    per combination of all three columns; the subtotals add up these few rows.
    """
    finest = current.groupBy("area", "primary_type", year_month("occurred").alias("month")).agg(
        F.count(F.lit(1)).alias("incidents"), F.count_if("arrest").alias("arrests"))
    names = F.concat_ws("+", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in TOTAL_COLUMNS])
    totals = finest.cube(*TOTAL_COLUMNS).agg(
        names.alias("level"), F.sum("incidents").alias("incidents"), F.sum("arrests").alias("arrests"))
    return totals.select(F.when(F.col("level") == "", "all").otherwise(F.col("level")).alias("level"),
                         *TOTAL_COLUMNS, "incidents", "arrests").where("incidents is not null")


def update_delay_by_year(current: DataFrame, late_days: int = 365) -> DataFrame:
    """How late records settle: per occurrence year, incidents, mean and maximum days from
    occurrence to the latest update, and the share updated more than ``late_days`` later."""
    days = F.timestamp_diff("SECOND", F.col("occurred"), F.col("updated")) / 86400.0
    return (current.where(F.col("occurred").isNotNull())
            .groupBy(F.year("occurred").cast("int").alias("year"))
            .agg(F.count(F.lit(1)).alias("incidents"), F.avg(days).alias("mean_delay_days"),
                 F.max(days).alias("max_delay_days"),
                 F.avg(F.when(days > late_days, 1.0).otherwise(0.0)).alias("late_share")))


# --------------------------------------------------------------------------------------
# Joins with the area profile


def attribute_vs_count(area_counts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each profiled area's incident total beside its education shares."""
    prof = profiles.select(F.col("beat").cast("int").alias("area"), "percent_bachelors",
                           "percent_high_school", "percent_no_high_school")
    return area_counts.join(prof, "area", "inner")


def with_area_profile(current: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every current incident once, with its area's size and education shares (null if none).

    The profile has one row per beat, a few hundred rows at any scale; Spark broadcasts it
    from its file statistics, and adaptive execution re-checks the size at run time.
    """
    prof = profiles.select(F.col("beat").alias("_beat"), "population", "percent_bachelors",
                           "percent_high_school", "percent_no_high_school")
    joined = current.join(prof, current["area"] == prof["_beat"], "left")
    return joined.select("id", "area", "population", "percent_bachelors",
                         "percent_high_school", "percent_no_high_school")


def areas_without_profile(area_counts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Areas that have incidents and no profile row."""
    prof = profiles.select(F.col("beat").alias("_beat"))
    return area_counts.join(prof, area_counts["area"] == prof["_beat"], "left_anti")


# --------------------------------------------------------------------------------------
# Jobs over a data folder


def incidents_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonality: current incidents per calendar month, all years pooled."""
    return count_by_month(load_current(spark, data_dir))


def incident_totals_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table behind a summary report: totals by area, offence type and month at all levels."""
    return totals_by_level(load_current(spark, data_dir))


def incident_update_delay_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per occurrence year: how long after occurrence incidents received their latest update."""
    return update_delay_by_year(load_current(spark, data_dir))


def incidents_by_month_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seasonality job written in Spark SQL over a view of the current incidents."""
    from quarry.operators.sql import sql_over_views

    return sql_over_views(spark, {"current_incidents": load_current(spark, data_dir)}, """
        SELECT month, incidents, incidents / sum(incidents) OVER () AS share
        FROM (SELECT CAST(month(occurred) AS INT) AS month, count(*) AS incidents
              FROM current_incidents WHERE occurred IS NOT NULL GROUP BY 1)
    """)


def top_block_prefixes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten busiest five-character block prefixes in 2020-2022."""
    return top_block_prefixes(load_current(spark, data_dir))


def top_blocks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten busiest whole blocks from 2020 on."""
    return top_blocks(load_current(spark, data_dir))


def yearly_counts_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_by_area_year(load_current(spark, data_dir))


def area_year_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return area_year_series(count_by_area_year(load_current(spark, data_dir)))


def weekly_counts_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_counts(load_current(spark, data_dir))


def weekly_counts_calendar_keyed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_counts_calendar_keyed(load_current(spark, data_dir))


def arrest_time_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrest_time_profile(load_current(spark, data_dir))


def area_index_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return index_areas_by_frequency(count_by_area(load_current(spark, data_dir)))


def area_attribute_vs_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribute_vs_count(count_by_area(load_current(spark, data_dir)),
                              read_table(spark, data_dir, "area_profiles"))


def incidents_with_area_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_area_profile(load_current(spark, data_dir),
                             read_table(spark, data_dir, "area_profiles"))


def incident_areas_without_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return areas_without_profile(count_by_area(load_current(spark, data_dir)),
                                 read_table(spark, data_dir, "area_profiles"))


# --------------------------------------------------------------------------------------
# The same results as DuckDB SQL, over tables registered under their names (used by the tests).

US_TIMESTAMP_SQL = (
    "CASE WHEN regexp_full_match({c}, '\\d{{2}}/\\d{{2}}/\\d{{4}} (0[1-9]|1[0-2]):[0-5]\\d:[0-5]\\d [AP]M') "
    "THEN try_strptime({c}, '%m/%d/%Y %I:%M:%S %p') END"
)

CURRENT_INCIDENTS_SQL = f"""
SELECT * EXCLUDE (pick) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated DESC) AS pick
  FROM (SELECT *, {US_TIMESTAMP_SQL.format(c='date')} AS occurred,
               {US_TIMESTAMP_SQL.format(c='updated_on')} AS updated,
               TRY_CAST(beat AS INTEGER) AS area
        FROM incidents)
  WHERE updated IS NOT NULL)
WHERE pick = 1
"""

INCIDENTS_BY_MONTH_SQL = f"""
WITH cur AS ({CURRENT_INCIDENTS_SQL}),
m AS (SELECT CAST(month(occurred) AS INTEGER) AS month, count(*) AS incidents
      FROM cur WHERE occurred IS NOT NULL GROUP BY 1)
SELECT month, incidents, incidents / sum(incidents) OVER () AS share FROM m
"""

INCIDENT_TOTALS_BY_LEVEL_SQL = f"""
WITH cur AS (SELECT area, primary_type, strftime(occurred, '%Y-%m') AS month, arrest FROM ({CURRENT_INCIDENTS_SQL}))
""" + " UNION ALL ".join(
    f"SELECT '{'+'.join(by) or 'all'}' AS level, "
    + ", ".join(c if c in by else f"NULL AS {c}" for c in TOTAL_COLUMNS)
    + ", count(*) AS incidents, count(*) FILTER (arrest) AS arrests FROM cur"
    + (f" GROUP BY {', '.join(by)}" if by else " HAVING count(*) > 0")
    for by in ([c for n, c in enumerate(TOTAL_COLUMNS) if level >> n & 1] for level in range(8)))

TOP_BLOCK_PREFIXES_SQL = f"""
WITH cur AS ({CURRENT_INCIDENTS_SQL}),
c AS (SELECT substr(regexp_replace(block, '^\\s+', ''), 1, 5) AS prefix, count(*) AS incidents
      FROM cur WHERE year IN (2020, 2021, 2022) GROUP BY 1)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY incidents DESC, prefix) AS INTEGER) AS rank, prefix, incidents
  FROM c) WHERE rank <= 10
"""

TOP_BLOCKS_SQL = f"""
WITH cur AS ({CURRENT_INCIDENTS_SQL}),
c AS (SELECT regexp_replace(regexp_replace(block, '^\\s+|\\s+$', '', 'g'), ' {{2,}}', ' ', 'g') AS block,
             count(*) AS incidents
      FROM cur WHERE year >= 2020 GROUP BY 1)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY incidents DESC, block) AS INTEGER) AS rank, block, incidents
  FROM c) WHERE rank <= 10
"""

YEARLY_COUNTS_BY_AREA_SQL = f"""
WITH cur AS ({CURRENT_INCIDENTS_SQL})
SELECT area, year, count(*) AS incidents FROM cur
WHERE area IS NOT NULL AND year IS NOT NULL GROUP BY 1, 2
"""

WEEKLY_COUNTS_BY_AREA_SQL = f"""
WITH cur AS ({CURRENT_INCIDENTS_SQL}),
w AS (SELECT area, CAST(date_trunc('week', occurred) AS DATE) AS week_start, count(*) AS incidents
      FROM cur WHERE occurred IS NOT NULL AND area IS NOT NULL GROUP BY 1, 2)
SELECT area, week_start, CAST(isoyear(week_start) AS INTEGER) AS iso_year,
       CAST(week(week_start) AS INTEGER) AS iso_week, incidents FROM w
"""

WEEKLY_COUNTS_CALENDAR_KEYED_SQL = f"""
WITH cur AS ({CURRENT_INCIDENTS_SQL})
SELECT area, CAST(year(occurred) AS INTEGER) AS year, CAST(week(occurred) AS INTEGER) AS week,
       count(*) AS incidents
FROM cur WHERE occurred IS NOT NULL AND area IS NOT NULL GROUP BY 1, 2, 3
"""

ARREST_TIME_PROFILE_SQL = f"""
WITH cur AS ({CURRENT_INCIDENTS_SQL}),
c AS (SELECT CAST(hour(occurred) AS INTEGER) AS hour, CAST(dayofweek(occurred) + 1 AS INTEGER) AS weekday,
             CAST(month(occurred) AS INTEGER) AS month, count(*) AS arrests
      FROM cur WHERE arrest AND occurred IS NOT NULL GROUP BY 1, 2, 3)
SELECT *, row_number() OVER (ORDER BY arrests DESC, hour, weekday, month) AS rank FROM c
"""

AREA_INDEX_BY_FREQUENCY_SQL = f"""
WITH cur AS ({CURRENT_INCIDENTS_SQL}),
c AS (SELECT area, count(*) AS incidents FROM cur WHERE area IS NOT NULL GROUP BY 1)
SELECT area, incidents,
       CAST(row_number() OVER (ORDER BY incidents DESC, CAST(area AS VARCHAR)) - 1 AS INTEGER) AS area_index
FROM c
"""

AREA_ATTRIBUTE_VS_COUNT_SQL = f"""
WITH cur AS ({CURRENT_INCIDENTS_SQL}),
c AS (SELECT area, count(*) AS incidents FROM cur WHERE area IS NOT NULL GROUP BY 1)
SELECT c.area, c.incidents, p.percent_bachelors, p.percent_high_school, p.percent_no_high_school
FROM c JOIN area_profiles p ON p.beat = c.area
"""

INCIDENTS_WITH_AREA_PROFILE_SQL = f"""
WITH cur AS ({CURRENT_INCIDENTS_SQL})
SELECT c.id, c.area, p.population, p.percent_bachelors, p.percent_high_school, p.percent_no_high_school
FROM cur c LEFT JOIN area_profiles p ON p.beat = c.area
"""

INCIDENT_AREAS_WITHOUT_PROFILE_SQL = f"""
WITH cur AS ({CURRENT_INCIDENTS_SQL})
SELECT area, count(*) AS incidents FROM cur
WHERE area IS NOT NULL AND area NOT IN (SELECT beat FROM area_profiles)
GROUP BY 1
"""

INCIDENT_UPDATE_DELAY_BY_YEAR_SQL = f"""
WITH cur AS ({CURRENT_INCIDENTS_SQL}),
d AS (SELECT CAST(year(occurred) AS INTEGER) AS year,
             epoch(updated - occurred) / 86400.0 AS days
      FROM cur WHERE occurred IS NOT NULL)
SELECT year, count(*) AS incidents, avg(days) AS mean_delay_days, max(days) AS max_delay_days,
       avg(CASE WHEN days > 365 THEN 1.0 ELSE 0.0 END) AS late_share
FROM d GROUP BY 1
"""
