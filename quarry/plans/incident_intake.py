"""Incident intake: validation, quarantine, typed table and revision merging.

A raw row is valid when both its occurrence and update times parse as 12-hour text and
its beat is null or four digits. Valid rows become a typed table, one row per id at its
latest valid revision, partitioned by year; the others go to a quarantine with the first
rule they break. Writing replaces the output, so a rerun after a stop never duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.datetime import parse_us_timestamp, week_start
from quarry.functions.text import normalize_spaces
from quarry.operators import keyed_table
from quarry.operators.dedup import latest_per_key
from quarry.plans.incidents import US_TIMESTAMP_SQL, area_of
from quarry.sources.sinks import write_table
from quarry.sources.tables import read_table

FOUR_DIGITS = r"^\d{4}\z"


def rejection_reason(occurred: Column, updated: Column, beat: Column) -> Column:
    """First broken rule, in order: bad_date, bad_updated_on, bad_beat; null when valid."""
    return (F.when(occurred.isNull(), F.lit("bad_date"))
            .when(updated.isNull(), F.lit("bad_updated_on"))
            .when(beat.isNotNull() & ~beat.rlike(FOUR_DIGITS), F.lit("bad_beat")))


def _checked(raw: DataFrame) -> DataFrame:
    occurred = parse_us_timestamp("date")
    updated = parse_us_timestamp("updated_on")
    return raw.withColumns({"occurred": occurred, "updated": updated}).withColumn(
        "reason", rejection_reason(F.col("occurred"), F.col("updated"), F.col("beat")))


def quarantine(raw: DataFrame) -> DataFrame:
    """Raw rows failing validation, as given, with the first rule broken; repeats kept."""
    return (_checked(raw).where(F.col("reason").isNotNull())
            .select("id", "date", "updated_on", "beat", "reason"))


def typed_incidents(raw: DataFrame) -> DataFrame:
    """One typed row per id at its latest valid revision."""
    valid = _checked(raw).where(F.col("reason").isNull())
    latest = latest_per_key(valid, ["id"], [F.col("updated").desc()])
    return latest.select(
        "id", "occurred", "updated", normalize_spaces("block").alias("block"), "iucr",
        "primary_type", "description", "location_description", "arrest", "domestic",
        F.col("beat").cast("int").alias("area"), "district", "ward", "community_area",
        "fbi_code", "x_coordinate", "y_coordinate", "latitude", "longitude",
        F.year("occurred").cast("int").alias("year"))


def run_intake(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the typed table (partitioned by year) and the quarantine under ``out_dir``."""
    raw = read_table(spark, data_dir, "incidents")
    write_table(typed_incidents(raw).hint("rebalance", "year"), f"{out_dir}/incidents", partition_by=["year"])
    write_table(quarantine(raw), f"{out_dir}/quarantine")


# --------------------------------------------------------------------------------------
# Revision merging


def _parsed_revisions(raw: DataFrame) -> DataFrame:
    return (raw.select("id", parse_us_timestamp("updated_on").alias("updated"), "arrest",
                       "primary_type")
            .where(F.col("updated").isNotNull()))


def _resolved(parsed: DataFrame) -> DataFrame:
    w = Window.partitionBy("id").orderBy(F.col("updated").desc())
    whole = Window.partitionBy("id")
    ranked = (parsed.withColumn("_pick", F.row_number().over(w))
              .withColumn("_rev", F.dense_rank().over(w))
              .withColumn("revisions", F.max("_rev").over(whole).cast("long")))
    return (ranked.where(F.col("_pick") == 1)
            .select("id", "updated", "revisions", "arrest", "primary_type"))


def latest_revisions(raw: DataFrame) -> DataFrame:
    """id, latest update time, number of distinct revisions, and the latest arrest and type."""
    return _resolved(_parsed_revisions(raw))


REVISION_SCHEMA = "id long, updated timestamp_ntz, arrest boolean, primary_type string"


def distinct_revisions(rows: DataFrame) -> DataFrame:
    """One row per incident and update time: all that later reads need."""
    return rows.dropDuplicates(["id", "updated"])


def apply_revision_batch(batch: DataFrame, table_path: str, batch_id: int) -> None:
    """Append one batch of raw rows to the stored revisions; a replay changes nothing."""
    keyed_table.write_batch(distinct_revisions(_parsed_revisions(batch)), table_path, batch_id)


def read_revision_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored revisions, resolved as by ``latest_revisions``."""
    return _resolved(keyed_table.read_batches(spark, table_path, REVISION_SCHEMA))


# --------------------------------------------------------------------------------------
# Revision history

HISTORY_SCHEMA = ("id long, valid_from timestamp_ntz, date string, iucr string, primary_type string, "
                  "beat string, arrest boolean")


def _history_rows(raw: DataFrame) -> DataFrame:
    return (raw.select("id", parse_us_timestamp("updated_on").alias("valid_from"), "date", "iucr",
                       "primary_type", "beat", "arrest")
            .where(F.col("valid_from").isNotNull()))


def _with_spans(rows: DataFrame) -> DataFrame:
    """Adds ``valid_to`` and leaves one of each set of copies.

    Copies stand side by side in the order of their times, and all but the last end when they
    start, so one shuffle by id finds both.
    """
    following = F.lead("valid_from").over(Window.partitionBy("id").orderBy("valid_from"))
    others = [c for c in rows.columns if c not in ("id", "valid_from")]
    return (rows.select("id", "valid_from", following.alias("valid_to"), *others)
            .where("valid_to is null or valid_to > valid_from"))


def _with_place(rows: DataFrame) -> DataFrame:
    return rows.withColumns({"area": area_of("beat"), "week_start": week_start(parse_us_timestamp("date"))})


def revision_history(raw: DataFrame, placed: bool = False) -> DataFrame:
    """Every revision with the span in which it was current; ``valid_to`` is null for the latest.

    The state as of a moment is the rows with ``valid_from`` at or before it and ``valid_to`` null
    or after it. Rows whose update time does not parse are left out; copies count once. With
    ``placed``, each revision also has its ``area`` and ``week_start``; they are found before the
    rows are shuffled, so a query that needs only these does not shuffle the texts behind them.
    """
    rows = _history_rows(raw)
    return _with_spans(_with_place(rows) if placed else rows)


def apply_history_batch(batch: DataFrame, table_path: str, batch_id: int) -> None:
    """Append one batch of raw rows to the stored history; a replay changes nothing."""
    keyed_table.write_batch(_history_rows(batch).dropDuplicates(["id", "valid_from"]), table_path, batch_id)


def read_history(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored history, as by ``revision_history``, whatever the order of its batches.

    Spans are found on reading, so a revision that arrives late splits the span it falls into.
    """
    return _with_spans(keyed_table.read_batches(spark, table_path, HISTORY_SCHEMA).drop(keyed_table.BATCH))


# What was known at the time


def weekly_counts_as_known(history: DataFrame, later_weeks: int = 52) -> DataFrame:
    """Incidents per area and Monday-start week as known when the week ended, ``later_weeks``
    after that, and now.

    ``history`` is that of ``revision_history``, placed or not. A revision counts for the area and week that it
    names itself, at every moment after it was made and up to the next one; so the moments at
    which it counts follow from its own row, and a corrected date or beat moves an incident only
    from then on. Revisions without a usable date or beat count nowhere.
    """
    placed = (history if "week_start" in history.columns else _with_place(history)).where(
        F.col("area").isNotNull() & F.col("week_start").isNotNull())

    def known(weeks: int) -> Column:
        moment = F.date_add("week_start", 7 * weeks).cast("timestamp_ntz")
        return F.count_if((F.col("valid_from") < moment) & (F.col("valid_to").isNull() | (F.col("valid_to") >= moment)))

    return (placed.groupBy("area", "week_start")
            .agg(known(1).alias("known_at_end"), known(1 + later_weeks).alias("known_year_later"),
                 F.count_if(F.col("valid_to").isNull()).alias("current"))
            .where(F.greatest("known_at_end", "known_year_later", "current") > 0))


# --------------------------------------------------------------------------------------
# Jobs


def weekly_counts_as_known_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly counts per area that a forecast made back then could have seen, beside today's."""
    return weekly_counts_as_known(revision_history(read_table(spark, data_dir, "incidents"), placed=True))


def incident_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_incidents(read_table(spark, data_dir, "incidents"))


def incident_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarantine(read_table(spark, data_dir, "incidents"))


def incident_latest_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_revisions(read_table(spark, data_dir, "incidents"))


def incident_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return revision_history(read_table(spark, data_dir, "incidents"))


_CHECKED_SQL = f"""
SELECT *, CASE WHEN occurred IS NULL THEN 'bad_date'
               WHEN updated IS NULL THEN 'bad_updated_on'
               WHEN beat IS NOT NULL AND NOT regexp_full_match(beat, '\\d{{4}}') THEN 'bad_beat' END AS reason
FROM (SELECT *, {US_TIMESTAMP_SQL.format(c='date')} AS occurred,
             {US_TIMESTAMP_SQL.format(c='updated_on')} AS updated FROM incidents)
"""

INCIDENT_QUARANTINE_SQL = f"""
SELECT id, date, updated_on, beat, reason FROM ({_CHECKED_SQL}) WHERE reason IS NOT NULL
"""

INCIDENT_INTAKE_SQL = f"""
WITH v AS (SELECT * FROM ({_CHECKED_SQL}) WHERE reason IS NULL),
l AS (SELECT * EXCLUDE (pick) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated DESC) AS pick FROM v)
      WHERE pick = 1)
SELECT id, occurred, updated,
       regexp_replace(regexp_replace(block, '^\\s+|\\s+$', '', 'g'), ' {{2,}}', ' ', 'g') AS block,
       iucr, primary_type, description, location_description, arrest, domestic,
       CAST(beat AS INTEGER) AS area, district, ward, community_area, fbi_code,
       x_coordinate, y_coordinate, latitude, longitude, CAST(year(occurred) AS INTEGER) AS year
FROM l
"""

INCIDENT_LATEST_REVISION_SQL = f"""
WITH p AS (SELECT id, {US_TIMESTAMP_SQL.format(c='updated_on')} AS updated, arrest, primary_type
           FROM incidents)
SELECT id, max(updated) AS updated, count(DISTINCT updated) AS revisions,
       arg_max(arrest, updated) AS arrest, arg_max(primary_type, updated) AS primary_type
FROM p WHERE updated IS NOT NULL GROUP BY id
"""

INCIDENT_REVISION_HISTORY_SQL = f"""
WITH p AS (SELECT id, {US_TIMESTAMP_SQL.format(c='updated_on')} AS valid_from, date, iucr, primary_type, beat, arrest
           FROM incidents),
u AS (SELECT * FROM p WHERE valid_from IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY id, valid_from) = 1)
SELECT id, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to,
       date, iucr, primary_type, beat, arrest
FROM u
"""

# Every moment is answered anew here: per id the last revision before it.
WEEKLY_COUNTS_AS_KNOWN_SQL = f"""
WITH h AS ({INCIDENT_REVISION_HISTORY_SQL}),
r AS (SELECT id, valid_from, TRY_CAST(beat AS INTEGER) AS area,
             CAST(date_trunc('week', {US_TIMESTAMP_SQL.format(c='date')}) AS DATE) AS week_start FROM h),
m AS (SELECT DISTINCT week_start, kind, CASE kind WHEN 0 THEN week_start + 7 WHEN 1 THEN week_start + 371 ELSE DATE '9999-01-01' END AS at
      FROM r, range(3) k(kind) WHERE week_start IS NOT NULL),
k AS (SELECT m.week_start, m.kind, r.id, max_by(r.area, valid_from) FILTER (r.area IS NOT NULL) AS any_area,
             max_by((r.area, r.week_start), valid_from) AS last
      FROM m JOIN r ON r.valid_from < m.at GROUP BY 1, 2, 3)
SELECT last[1] AS area, week_start, count(*) FILTER (kind = 0) AS known_at_end, count(*) FILTER (kind = 1) AS known_year_later,
       count(*) FILTER (kind = 2) AS current
FROM k WHERE last[2] = week_start AND last[1] IS NOT NULL GROUP BY 1, 2
"""
